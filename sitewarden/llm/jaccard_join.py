"""Exact Jaccard self-join on word n-grams using vertical partitioning, with connected components.

N-grams are ordered globally, rarest first, and split into fragments at every doubling of frequency.
Each document is stored as one segment per fragment. The overlap of two documents is computed per
fragment and summed, so no task needs both full sets (see Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics").

Prefix filtering limits the candidates: similar documents must share an n-gram early in the order,
so only documents in the same prefix bucket are compared. To avoid generating all pairs in a large
group of duplicates, each bucket's members are first compared with one leader, and after that only
with members of other components. Templated pages share many n-grams without being similar, so
buckets that remain oversized are split recursively by the next n-gram their members share. No pair
that could merge two components is ever skipped.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sitewarden.functions.common import or_zero
from sitewarden.llm.corpus import corpus_staging, assign_document_keys, text_or_empty
from sitewarden.llm.exact_dedup import drop_exact_duplicates
from sitewarden.llm.shingles import SliceConfig, find_shared_shingles
from sitewarden.operators.components import connected_components
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import Stage, materialize_as_table, materialize_measuring

_MEMBER_COLUMNS = ("key", "size", "reach", "component")
_SMALL_BUCKET_SIZE = 4
_MAX_GROWTH_FACTOR = 2.0


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose ``width``-word n-gram sets meet the Jaccard ``similarity`` threshold.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer
    than ``width`` words forms a single n-gram; a null or blank text has none and is never linked.
    N-grams are compared by 64-bit hash. Rows with a null or duplicate id are treated as ordinary
    documents, other columns are ignored, and empty input returns no rows.

    The remaining fields only affect performance. Leader comparisons continue while an exhaustive
    comparison would need more than ``direct_pairs`` pairs per bucket member. If they stop making
    progress, buckets are split. Splitting takes many small steps, so it is only worthwhile with at
    least ``divided_pairs`` pairs in total. Each bucket is then compared in tiles of ``tile_size``
    by ``tile_size`` members.
    """

    width: int = 5
    similarity: Fraction = Fraction(3, 4)
    slicing: SliceConfig = SliceConfig()
    direct_pairs: int = 16
    divided_pairs: int = 1_000_000
    tile_size: int = 256

    def __post_init__(self):
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

        Components are the connected components of the similarity graph. Each is identified by its
        smallest non-null ``doc_id``.
        """
        _, members = self._members(docs)
        exploded = members.withColumn("copy", explode(sequence(lit(1), "copies")))
        return exploded.select(
            "doc_id", col("size").alias("n_shingles"), "component_id", "component_size"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each component, breaking ties arbitrarily."""
        key, members = self._members(docs)
        canonical = members.filter(col("key") == col("first_key"))
        keyed_docs = docs.select(key.alias("key"), struct("*").alias("document"))
        has_duplicates = (col("copies") > 1) & (col("size") > 0)
        deduplicated = lookup_join(
            keyed_docs, canonical.filter(~has_duplicates), "key", "left_semi"
        )
        if not canonical.filter(has_duplicates).isEmpty():
            duplicates = lookup_join(
                keyed_docs, canonical.filter(has_duplicates), "key", "left_semi"
            )
            deduplicated = deduplicated.union(duplicates.dropDuplicates(["key"]))
        return deduplicated.select("document.*")

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all similar pairs of distinct texts: ``doc_id, other_id, overlap, jaccard``.

        Identical texts are represented by their ``keep_id`` from ``mark_exact_duplicates``. The
        number of links is quadratic in the size of a near-duplicate cluster, so prefer
        :meth:`components` when individual pairs are not needed.
        """
        with corpus_staging(docs.sparkSession, "jaccard") as stage:
            _, sizes, pairs = self._linked_texts(docs, stage)
            for side in ("key", "other"):
                ids = sizes.select("key", "doc_id").toDF(side, f"id_of_{side}")
                pairs = lookup_join(pairs, ids, side)
            sorted_ids = sort_array(array("id_of_key", "id_of_other"))
            jaccard = col("overlap") / col("either")
            scored_pairs = pairs.select(
                sorted_ids[0], sorted_ids[1], "overlap", jaccard
            )
            return materialize_as_table(
                scored_pairs.toDF("doc_id", "other_id", "overlap", "jaccard")
            )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``component_id`` and ``n_links`` (linked row count) for every row.

        Identical texts are compared once and weighted by their row count. Near-duplicates are as
        expensive as in :meth:`links`.
        """
        with corpus_staging(docs.sparkSession, "jaccard") as stage:
            distinct_docs, sizes, pairs = self._linked_texts(docs, stage)
            digest = sha2(text_or_empty(), 256).alias("digest")
            doc_digests = stage(docs.select(col("doc_id").cast("long"), digest))
            digest_stats = doc_digests.groupBy("digest").agg(
                count("*").alias("copies"), F.min("doc_id").alias("first_id")
            )
            non_blank = distinct_docs.select("key", digest).join(
                sizes.filter("size > 0"), "key", "semi"
            )
            texts = stage(non_blank.join(digest_stats, "digest"))
            with_counts = _with_link_counts(texts, stage(pairs.select("key", "other")))
            component_id = coalesce("component_id", "doc_id").alias("component_id")
            joined = lookup_join(doc_digests, with_counts, "digest")
            return materialize_as_table(
                joined.select("doc_id", component_id, or_zero("n_links"))
            )

    def _linked_texts(self, docs: DataFrame, stage: Stage) -> tuple[DataFrame, ...]:
        """Return the distinct texts with their ``key``, their set sizes, and all similar pairs."""
        _, distinct_docs = assign_document_keys(
            stage(drop_exact_duplicates(docs.select("doc_id", "text")))
        )
        sizes, tokens = find_shared_shingles(
            distinct_docs, self.width, self.slicing, stage
        )
        token_sets = stage(self._ordered_sets(sizes, tokens))
        entries = stage(_filter_unresolved_buckets(self._prefix_entries(token_sets)))
        pairs = self._verified(
            _tiled_pairs(entries, self.tile_size), stage(_build_segments(token_sets))
        )
        return distinct_docs, sizes, pairs

    def _members(self, docs: DataFrame) -> tuple[Column, DataFrame]:
        with corpus_staging(docs.sparkSession, "jaccard") as stage:
            key, keyed_docs = assign_document_keys(docs)
            sizes, tokens = find_shared_shingles(
                keyed_docs, self.width, self.slicing, stage
            )
            labels = self._label(stage(self._ordered_sets(sizes, tokens)), stage)
            component = coalesce("component", "key")
            members = sizes.join(labels, "key", "left").withColumn(
                "component", component
            )
            canonical = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))
            row_count = when(col("size") > 0, col("copies")).otherwise(1)
            component_stats = members.groupBy("component").agg(
                canonical["doc_id"].alias("component_id"),
                canonical["key"].alias("first_key"),
                F.sum(row_count).alias("component_size"),
            )
            return key, materialize_as_table(
                lookup_join(members, component_stats, "component")
            )

    def _ordered_sets(self, sizes: DataFrame, tokens: DataFrame) -> DataFrame:
        """Return the tokens of documents that share enough n-grams to possibly have a link.

        ``rest`` counts the document's n-grams from this token onward in the global order.
        ``profile`` is a fingerprint of the document's token set.
        """
        doc_window = Window.partitionBy("key")
        suffix_window = doc_window.orderBy(desc("frequency"), desc("token"))
        return (
            tokens.join(sizes.select("key", "size"), "key")
            .withColumn("rest", F.sum("weight").over(suffix_window))
            .withColumn("shared", F.sum("weight").over(doc_window))
            .withColumn("profile", bit_xor(xxhash64("token")).over(doc_window))
            .filter(self._is_enough(col("shared"), col("size")))
            .drop("shared")
        )

    def _label(self, token_sets: DataFrame, stage: Stage) -> DataFrame:
        """Assign a ``component`` label to each ``key`` that may have links."""
        segments = stage(_build_segments(token_sets))
        labels = segments.select("key", col("key").alias("component")).distinct()
        entries = self._prefix_entries(token_sets)
        previous_pair_count = float("inf")
        while True:
            entries, member_count, pair_count = materialize_measuring(
                _filter_unresolved_buckets(entries),
                count("*"),
                F.sum(
                    when(_is_outside_largest_component(), col("members").cast("double"))
                ),
                keep=stage,
            )
            if not pair_count:
                return labels
            exceeds_pair_limit = pair_count > self.direct_pairs * member_count
            is_last_pass = (
                not exceeds_pair_limit or pair_count > 0.9 * previous_pair_count
            )
            if (
                is_last_pass
                and exceeds_pair_limit
                and _count_pairs(entries) >= self.divided_pairs
            ):
                entries = self._divided_buckets(
                    self._among(entries, token_sets, stage), stage
                )
            candidates = (
                _tiled_pairs(entries, self.tile_size)
                if is_last_pass
                else _leader_pairs(entries)
            )
            verified = self._verified(candidates, segments)
            links = stage(verified.select("component", "other_component"))
            if not links.isEmpty():
                label_mapping = stage(
                    connected_components(links).toDF("component", "merged")
                )
                labels = stage(_relabel_components(labels, label_mapping))
                entries = _relabel_components(entries, label_mapping)
            if is_last_pass:
                return labels
            entries = _deduplicate_equivalent_members(
                entries.filter("key != leader.key")
            )
            previous_pair_count = pair_count

    def _prefix_entries(self, token_sets: DataFrame) -> DataFrame:
        """Return each document's prefix tokens: those that could be the first shared with a match.

        If a token is the first one shared, the overlap is at most ``rest``, so the other document
        can have at most ``reach`` n-grams.
        """
        max_match_size = self._reach(col("rest"))
        return token_sets.filter(self._is_enough(col("rest"), col("size"))).select(
            "token",
            "profile",
            "key",
            "size",
            max_match_size,
            col("key").alias("component"),
        )

    def _among(
        self, entries: DataFrame, token_sets: DataFrame, stage: Stage
    ) -> DataFrame:
        """Rebuild the ordered sets for only the documents in ``entries``, with their ``component``.

        Tokens that occur in exactly the same subset of these documents are indistinguishable, so
        they are merged.
        """
        docs = stage(entries.select("key", "size", "component").distinct())
        doc_tokens = lookup_join(
            token_sets.select("key", "token", "weight"), docs, "key", "left_semi"
        )
        token_fingerprints = doc_tokens.groupBy("token").agg(
            bit_xor(xxhash64("key")).alias("name"), count("*").alias("frequency")
        )
        merged_tokens = (
            lookup_join(
                doc_tokens, token_fingerprints.filter("frequency > 1"), "token", "inner"
            )
            .groupBy("key", col("name").alias("token"), "frequency")
            .agg(F.sum("weight").alias("weight"))
        )
        return stage(
            self._ordered_sets(docs, merged_tokens).join(docs.drop("size"), "key")
        )

    def _divided_buckets(self, token_sets: DataFrame, stage: Stage) -> DataFrame:
        """Bucket documents by their first few shared tokens, so every similar pair shares a bucket.

        Each bucket is split into one child per possible next shared token, for as long as the
        children are substantially smaller. A pair may initially appear in several children, so the
        cost may grow, but by at most ``_MAX_GROWTH_FACTOR`` times across all steps.
        """
        # A zero-weight sentinel token covers the case where no further tokens are shared.
        token = struct("token", "weight", "rest")
        sentinel = struct(
            *[lit(0).cast("long").alias(name) for name in ("token", "weight", "rest")]
        )
        docs = stage(
            token_sets.groupBy("key", "size", "component").agg(
                array_append(collect_list(token), sentinel).alias("tokens")
            )
        )
        initial_cols = {"token": lit(0), "matched": lit(0), "left": col("size")}
        initial_cols["allowance"] = lit(_MAX_GROWTH_FACTOR)
        entries = stage(
            _filter_unresolved_buckets(self._extended(docs.withColumns(initial_cols)))
        )
        leaf_buckets = []
        while not (
            oversized := entries.filter(col("members") > _SMALL_BUCKET_SIZE)
        ).isEmpty():
            with_tokens = lookup_join(oversized, docs.select("key", "tokens"), "key")
            child_entries = stage(
                _filter_unresolved_buckets(self._extended(with_tokens))
            )
            buckets_to_split = stage(_select_buckets_to_split(oversized, child_entries))
            leaf_buckets.append(
                lookup_join(entries, buckets_to_split, "token", "left_anti")
            )
            parent_buckets = buckets_to_split.withColumnRenamed("token", "parent")
            entries = lookup_join(
                child_entries.drop("allowance"), parent_buckets, "parent", "inner"
            )
        return stage(reduce(DataFrame.unionByName, leaf_buckets, entries))

    def _extended(self, entries: DataFrame) -> DataFrame:
        """Emit an entry for each of a document's ``tokens`` that could be the next shared token.

        ``matched`` counts the n-grams known to be shared, and ``left`` counts the n-grams after the
        last match.
        """

        def is_next_candidate(token: Column) -> Column:
            can_meet_threshold = self._is_enough(
                col("matched") + token["rest"], col("size")
            )
            return can_meet_threshold & (token["rest"] <= col("left"))

        return entries.withColumn(
            "next", explode(F.filter("tokens", is_next_candidate))
        ).select(
            col("token").cast("long").alias("parent"),
            xxhash64("token", "next.token").alias("token"),
            *[
                "key",
                "size",
                self._reach(col("matched") + col("next.rest")),
                "component",
            ],
            "allowance",
            (col("matched") + col("next.weight")).alias("matched"),
            (col("next.rest") - col("next.weight")).alias("left"),
        )

    def _reach(self, max_overlap: Column) -> Column:
        """Return the maximum set size of a similar document, given an upper bound on the overlap."""
        ratio = self._ratio
        scaled_overlap = max_overlap * (ratio.numerator + ratio.denominator)
        return (
            call_function("div", scaled_overlap, lit(ratio.numerator)) - col("size")
        ).alias("reach")

    def _verified(self, candidates: DataFrame, segments: DataFrame) -> DataFrame:
        """Return the candidate pairs ``a, b`` that span two components and meet the threshold."""
        is_eligible = (
            (col("a.component") != col("b.component"))
            & (col("a.size") <= col("b.reach"))
            & (col("b.size") <= col("a.reach"))
        )
        pairs = candidates.filter(is_eligible).select(
            col("a.key").alias("key"),
            col("b.key").alias("other"),
            (col("a.size") + col("b.size")).alias("both_sizes"),
            col("a.component").alias("component"),
            col("b.component").alias("other_component"),
        )
        with_segments = lookup_join(pairs.distinct(), segments, "key", "inner")
        other_segments = segments.toDF("other", "fragment", "other_segment")
        common_weights = map_values(
            map_zip_with("segment", "other_segment", _common_weight)
        )
        partial_overlap = aggregate(
            common_weights, lit(0).cast("long"), lambda acc, x: acc + x
        )
        return (
            lookup_join(with_segments, other_segments, ["other", "fragment"], "inner")
            .groupBy(pairs.columns)
            .agg(F.sum(partial_overlap).alias("overlap"))
            .withColumn("either", col("both_sizes") - col("overlap"))
            .filter(self._is_enough(col("overlap"), col("either")))
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        return overlap * self._ratio.denominator >= total_size * self._ratio.numerator

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)


def _with_link_counts(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to distinct texts with ``key, copies, first_id``."""
    symmetric_pairs = pairs.union(pairs.select("other", "key"))
    neighbours = lookup_join(
        symmetric_pairs, texts.select(col("key").alias("other"), "copies"), "other"
    )
    neighbour_counts = neighbours.groupBy("key").agg(F.sum("copies").alias("partners"))
    labels = connected_components(pairs).toDF("key", "component")
    members = texts.join(
        neighbour_counts.join(labels, "key"), "key", "left"
    ).withColumns(
        {
            "component": coalesce("component", "key"),
            "n_links": col("copies") - 1 + or_zero("partners"),
        }
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "component")


def _build_segments(token_sets: DataFrame) -> DataFrame:
    """Build a token-to-weight map for each document and ``fragment`` of the global order."""
    weights = map_from_entries(collect_list(struct("token", "weight")))
    fragment = floor(log2("frequency")).alias("fragment")
    return token_sets.groupBy("key", fragment).agg(weights.alias("segment"))


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets that still span multiple components, and add bucket statistics.

    The leader is the most central member: the one with the smallest fraction of unshared n-grams.
    """
    entries = entries.drop("members", "largest", "leader")
    centrality = (col("reach") / col("size")).alias("centrality")
    component_stats = entries.groupBy("token", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(struct(centrality, *_MEMBER_COLUMNS)).alias("leader"),
    )
    bucket_stats = component_stats.groupBy("token").agg(
        count("*").alias("components"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.sum("members").alias("members"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("leader").alias("leader"),
    )
    return (
        lookup_join(entries, bucket_stats.filter("components > 1"), "token", "inner")
        .filter("reach >= least_size and size <= most_reach")
        .select(*entries.columns, "members", "largest", "leader")
    )


def _deduplicate_equivalent_members(entries: DataFrame) -> DataFrame:
    """Keep one representative of connected documents with identical similarity to all others."""
    grouped = entries.groupBy("token", "component", "profile", "size", "reach")
    return grouped.agg(F.min("key").alias("key"))


def _is_outside_largest_component() -> Column:
    return col("component") != col("largest")


def _bucket_cost() -> Column:
    """Return an aggregate that estimates a bucket's cost as its entries plus candidate pairs."""
    return (
        count("*").cast("double") * (count_if(_is_outside_largest_component()) + 1)
    ).alias("work")


def _count_pairs(entries: DataFrame) -> float:
    return entries.groupBy("token").agg(_bucket_cost()).agg(F.sum("work")).first()[0]


def _select_buckets_to_split(entries: DataFrame, child_entries: DataFrame) -> DataFrame:
    """Return the ``token`` of each bucket to split and the growth budget left for its children."""
    total_cost = F.sum("work").alias("work")
    cost_per_entry = F.sum("work") / F.sum("entries")

    def aggregate_costs(df: DataFrame, bucket_col: str, output_col: str) -> DataFrame:
        bucket_costs = df.groupBy("parent", "token").agg(
            count("*").alias("entries"), _bucket_cost()
        )
        grouped = bucket_costs.groupBy(col(bucket_col).alias("token"))
        return grouped.agg(
            struct(total_cost, cost_per_entry.alias("size")).alias(output_col)
        )

    growth_budgets = entries.select("token", "allowance").distinct()
    remaining_budget = col("allowance") * col("whole.work") / col("parts.work")
    return (
        aggregate_costs(entries, "token", "whole")
        .join(growth_budgets, "token")
        .join(aggregate_costs(child_entries, "parent", "parts"), "token", "left")
        .select("*", least(remaining_budget, lit(_MAX_GROWTH_FACTOR)).alias("left"))
        .filter("parts is null or left >= 1 and parts.size * 1.5 <= whole.size")
        .select("token", col("left").alias("allowance"))
    )


def _leader_pairs(entries: DataFrame) -> DataFrame:
    return entries.select(struct(*_MEMBER_COLUMNS).alias("a"), col("leader").alias("b"))


def _tiled_pairs(entries: DataFrame, tile_size: int) -> DataFrame:
    """Generate each bucket's unique pairs with at least one member outside its largest component."""
    num_tiles = ceil(col("members") / tile_size)
    tile_index = pmod(xxhash64("key"), num_tiles)
    all_tile_indices = explode(sequence(lit(0), num_tiles - 1))
    member = struct(*_MEMBER_COLUMNS, _is_outside_largest_component().alias("outsider"))
    outside_largest = entries.filter(_is_outside_largest_component()).select(
        "token",
        tile_index.alias("row"),
        all_tile_indices.alias("column"),
        member.alias("a"),
    )
    all_members = entries.select(
        "token",
        all_tile_indices.alias("row"),
        tile_index.alias("column"),
        member.alias("b"),
    )
    pairs = outside_largest.join(all_members, ["token", "row", "column"])
    return pairs.filter(~col("b.outsider") | (col("a.key") < col("b.key")))


def _common_weight(_token: Column, own: Column, other: Column) -> Column:
    return when(own == other, own).otherwise(0)


def _relabel_components(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, label_mapping, "component")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
