"""Citation narratives, which are published as numbered lines."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from sitewarden.functions.text import words
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import SKEW_THRESHOLD
from sitewarden.operators.lines import (
    concat_lines_by_key,
    concat_lines_by_range,
    reassemble_text,
)
from sitewarden.operators.multiplicity import (
    SALT,
    MULTIPLICITY,
    salt_and_count_rows,
    replicate_rows,
)
from sitewarden.operators.partitions import get_parallelism
from sitewarden.schemas import CITATION_KEY
from sitewarden.workspace import materialize_as_table

# Used to size a citation's salt buckets: the target output size per task, and the estimated size
# of a row without its narrative.
BYTES_PER_LOT = 16 << 20
BYTES_PER_ROW = 512

_LAYOUT = CITATION_KEY, "line_nr", "line_text"

BM25_SATURATION = 1.2
BM25_LENGTH_WEIGHT = 0.75


def reassemble_narratives(lines: DataFrame) -> DataFrame:
    """Return one row per citation with its full narrative (``line_text``) and ``line_count``."""
    return reassemble_text(lines, *_LAYOUT)


@dataclass(frozen=True)
class Narratives:
    """Narrative lines prepared for a skew-aware join to violations as ``line_text``.

    Apply this join last. A long narrative that is cited many times makes the output far larger
    than the inputs, which Spark cannot anticipate. Such skewed citations are listed in ``heavy``.
    Their rows are salted into buckets, one per task, and should not be shuffled again.
    """

    lines: DataFrame
    heavy: DataFrame | None

    @classmethod
    def cited_by(cls, violations: DataFrame, lines: DataFrame) -> "Narratives":
        """Detect skewed citations in one pass over keys and lengths, without assembling text."""
        lines = lines.select(*CITATION_KEY, "line_nr", "line_text")
        lines = lines.dropna(subset=[*CITATION_KEY, "line_text"])
        lengths = lines.select(*CITATION_KEY, octet_length("line_text").alias("length"))
        row_count = count_if(col("length").isNull())
        text_bytes = coalesce(F.sum("length"), lit(0))
        target_buckets = ceil((text_bytes + BYTES_PER_ROW) / BYTES_PER_LOT * row_count)
        num_buckets = greatest(
            least(target_buckets, row_count, lit(get_parallelism(lines.sparkSession))),
            lit(1),
        )
        skewed_keys = (
            lengths.unionByName(
                violations.select(*CITATION_KEY), allowMissingColumns=True
            )
            .groupBy(*CITATION_KEY)
            .agg(num_buckets.alias("_lots"), F.count("length").alias("lines"))
            .filter((col("_lots") > 1) | (col("lines") > SKEW_THRESHOLD))
            .select(_citation(), "_lots")
        )
        return cls(
            lines, materialize_as_table(skewed_keys) if skewed_keys.count() else None
        )

    def attached_to(self, violations: DataFrame) -> DataFrame:
        """Join each violation to its narrative, leaving ``line_text`` null if it has none."""
        joined = lookup_join(*self._ordinary(violations), CITATION_KEY)
        if self.heavy is None:
            return joined
        return joined.unionByName(
            _forward_fill_narratives(self._in_lots(violations), [], "_task")
        )

    def sorted_into(
        self, violations: DataFrame, inspections: DataFrame, order: Sequence[str]
    ) -> list[DataFrame]:
        """Return violations with narratives as a list of DataFrames, each sorted by ``order``.

        ``order`` names columns of ``inspections``. Each narrative is sorted just ahead of the
        violations that cite it and then forward-filled, so only narrow rows are sorted.
        """
        sort_keys = inspections.select("activity_nr", *order)
        # Range partitioning reads its input twice (sample, shuffle). Materialize to join only once.
        combined = materialize_as_table(
            _union_violations_and_narratives(*self._ordinary(violations), sort_keys)
        )
        parts = [
            _forward_fill_narratives(
                combined.repartitionByRange(*order, *CITATION_KEY), order
            )
        ]
        if self.heavy is not None:
            parts.append(
                _forward_fill_narratives(
                    self._in_lots(violations, sort_keys), order, "_task"
                )
            )
        return parts

    def _ordinary(self, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the violations and assembled narratives of the non-skewed citations."""
        cited, lines = (
            df if self.heavy is None else self._with_heavy(df, "left_anti")
            for df in (violations, self.lines)
        )
        return cited, concat_lines_by_key(lines, *_LAYOUT).drop("line_count")

    def _in_lots(
        self, violations: DataFrame, sort_keys: DataFrame | None = None
    ) -> DataFrame:
        """Partition skewed violations by ``_task``, with a narrative copy in each salt bucket."""
        salted = salt_and_count_rows(self._with_heavy(violations, "inner"), "_lots")
        texts = concat_lines_by_range(
            self._with_heavy(self.lines, "left_semi"), *_LAYOUT
        )
        replicated_texts = (
            self._with_heavy(texts.drop("line_count"), "inner")
            .withColumn(SALT, explode(sequence(lit(0), col("_lots") - 1)))
            .withColumn(MULTIPLICITY, lit(1))
        )
        num_partitions = get_parallelism(violations.sparkSession)
        partition_id = (
            pmod(xxhash64(*CITATION_KEY), lit(num_partitions)) + col(SALT)
        ) % num_partitions
        combined = _union_violations_and_narratives(
            salted, replicated_texts, sort_keys
        ).withColumn("_task", partition_id.cast("int"))
        return replicate_rows(
            combined.drop("_lots", SALT).repartitionById(num_partitions, "_task")
        )

    def _with_heavy(self, df: DataFrame, how: str) -> DataFrame:
        keyed = df.select("*", _citation())
        return lookup_join(keyed, self.heavy, "_citation", how).drop("_citation")


def _citation() -> Column:
    """Build a null-safe struct join key, so an inspection's rows without a citation also match."""
    return struct(*CITATION_KEY).alias("_citation")


def _union_violations_and_narratives(
    cited: DataFrame, texts: DataFrame, sort_keys: DataFrame | None
) -> DataFrame:
    """Union violations and narratives, first joining narratives to ``sort_keys`` if given."""
    if sort_keys is not None:
        texts = lookup_join(texts, sort_keys, "activity_nr", "inner")
    texts = texts.withColumn("_cites", lit(False))
    return cited.withColumn("_cites", lit(True)).unionByName(
        texts, allowMissingColumns=True
    )


def _forward_fill_narratives(
    combined: DataFrame, order: Sequence[str], *extra_keys: str
) -> DataFrame:
    citation_window = Window.partitionBy(*order, *CITATION_KEY, *extra_keys).orderBy(
        "_cites"
    )
    fill_window = citation_window.rowsBetween(Window.unboundedPreceding, 0)
    filled = combined.withColumn("line_text", first("line_text").over(fill_window))
    return filled.filter("_cites").drop("_cites", *extra_keys)


def narrative_defects(lines: DataFrame) -> DataFrame:
    """Find narratives with missing, duplicate, conflicting or unnumbered lines."""
    is_numbered = col("number").isNotNull()
    line_stats = (
        lines.dropna(subset=CITATION_KEY)
        .groupBy(
            *CITATION_KEY, when(col("line_nr") >= 1, col("line_nr")).alias("number")
        )
        .agg(
            F.count("*").alias("rows"),
            (F.count("line_text") > 0).alias("has_text"),
            (F.min("line_text") != F.max("line_text")).alias("conflicts"),
        )
    )
    defects = {
        "missing_lines": coalesce(F.max("number"), lit(0))
        - count_if(is_numbered & col("has_text")),
        "repeated_lines": F.sum(when(is_numbered, col("rows") - 1).otherwise(0)),
        "conflicting_lines": count_if(is_numbered & col("conflicts")),
        "unnumbered_lines": F.sum(when(is_numbered, 0).otherwise(col("rows"))),
    }
    return (
        line_stats.groupBy(*CITATION_KEY)
        .agg(*[count.alias(name) for name, count in defects.items()])
        .filter(greatest(*defects) > 0)
    )


def search_narratives(
    lines: DataFrame, terms: Sequence[str], top_k: int = 50
) -> DataFrame:
    """Return the ``top_k`` narratives matching the search terms, ranked by BM25.

    Words never span lines, so term frequencies are counted per line and no text is shuffled.
    """
    terms = list(dict.fromkeys(term.lower() for term in terms))
    tf_columns = [f"hits_{index}" for index in range(len(terms))]
    tokenized = with_computed_columns(
        lines.dropna(subset=[*CITATION_KEY, "line_text"]), words=words("line_text")
    )
    documents = tokenized.groupBy(*CITATION_KEY).agg(
        F.sum(size("words")).alias("length"),
        *[
            F.sum(size("words") - size(array_remove("words", term))).alias(name)
            for term, name in zip(terms, tf_columns, strict=True)
        ],
    )
    corpus_stats = documents.agg(
        struct(
            F.count("*").alias("documents"),
            avg("length").alias("mean_length"),
            *[count_if(col(name) > 0).alias(name) for name in tf_columns],
        )
    ).scalar()

    def score_term(name: str) -> Column:
        doc_freq = col("corpus")[name]
        idf = log(1 + (col("corpus.documents") - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = col("length") / col("corpus.mean_length")
        length_norm = BM25_SATURATION * (
            1 - BM25_LENGTH_WEIGHT + BM25_LENGTH_WEIGHT * relative_length
        )
        return idf * (BM25_SATURATION + 1) * col(name) / (col(name) + length_norm)

    rank_order = [F.round("score", 9).desc(), *CITATION_KEY]
    top_matches = (
        documents.filter(reduce(operator.or_, [col(name) > 0 for name in tf_columns]))
        .withColumn("corpus", corpus_stats)
        .select(
            *CITATION_KEY,
            reduce(operator.add, map(score_term, tf_columns)).alias("score"),
        )
        .orderBy(*rank_order)
        .limit(top_k)
    )
    return top_matches.select(
        row_number().over(Window.orderBy(*rank_order)).alias("place"), "*"
    )
