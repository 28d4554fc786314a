"""Exact string similarity join by edit distance."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    regexp_replace,
    sequence,
    xxhash64,
)

from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.workspace import materialize_measuring

_LONG_TEXT_THRESHOLD = 64


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    texts: tuple[str, str],
    block: Sequence[str],
    max_distance: int,
    only_if: Column | None = None,
    crowded_above: int = 1024,
) -> DataFrame:
    """Return all row pairs in the same ``block`` whose texts are within ``max_distance`` edits.

    ``texts`` names the text column of each side. The sides must share only the blocking keys in
    ``block``; rows with a null blocking key never match. The result has the columns of both sides
    and ``edit_distance``. ``only_if`` is an extra filter, applied before the costly distance.

    Blocks with at most ``crowded_above`` right rows are compared pairwise. In larger blocks, only
    texts that share a signature are compared; every matching pair is guaranteed to share one.
    """
    block = list(block)
    left, right = left.dropna(subset=block), right.dropna(subset=block)
    skewed_blocks, skewed_block_count = materialize_measuring(
        right.groupBy(*block)
        .count()
        .filter(col("count") > crowded_above)
        .select(*block),
        count("*"),
    )
    if skewed_block_count:
        unskewed_left = lookup_join(left, skewed_blocks, block, "left_anti")
        skewed_sides = [
            lookup_join(side, skewed_blocks, block, "left_semi")
            for side in (left, right)
        ]
        candidates = lookup_join(unskewed_left, right, block, "inner").unionByName(
            _find_candidate_pairs(*skewed_sides, texts, block, max_distance)
        )
    else:
        candidates = lookup_join(left, right, block, "inner")

    if only_if is not None:
        candidates = candidates.filter(only_if)
    candidates = candidates.filter(
        F.abs(length(texts[0]) - length(texts[1])) <= max_distance
    )
    scored_pairs = with_computed_columns(
        candidates, edit_distance=levenshtein(*texts, max_distance)
    )
    return scored_pairs.filter(col("edit_distance") >= 0)


def _find_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    texts: tuple[str, str],
    block: list[str],
    max_edits: int,
) -> DataFrame:
    """Return the row pairs in the same block that share a signature.

    Signatures are numerous, so only hashes are shuffled. A hash collision just adds a candidate.
    """
    left = left.withColumn("_left", xxhash64(*block, texts[0]))
    right = right.withColumn("_right", xxhash64(*block, texts[1]))

    def build_signatures(df: DataFrame, hash_col: str, text_col: str) -> DataFrame:
        df = df.select(hash_col, *block, col(text_col).alias("_rest"))
        # The length ranges overlap so that both texts of a matching pair share a signature scheme.
        short_signatures = _position_deletion_signatures(
            df.filter(length("_rest") <= _LONG_TEXT_THRESHOLD + max_edits), max_edits
        )
        long_signatures = _letter_deletion_signatures(
            df.filter(length("_rest") > _LONG_TEXT_THRESHOLD), max_edits
        )
        return short_signatures.union(long_signatures).select(
            hash_col, xxhash64(*block, "_rest").alias("_signature")
        )

    # Avoid a broadcast join: Spark's size estimates ignore the number of signatures per text.
    signature_matches = lookup_join(
        build_signatures(left, "_left", texts[0]),
        build_signatures(right, "_right", texts[1]).hint("merge"),
        "_signature",
        "inner",
    )
    left_matches = lookup_join(
        left, signature_matches.drop("_signature").distinct(), "_left", "inner"
    )
    return lookup_join(left_matches, right, [*block, "_right"], "inner").drop(
        "_left", "_right"
    )


def _position_deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate every variant of each text with up to ``max_edits`` characters deleted.

    Matching texts share a variant, because deleting the edited characters makes them equal.
    """
    df = df.withColumn("_cut", lit(1))
    for _ in range(max_edits):
        # Deletions proceed left to right; a position past the end is a no-op.
        delete_positions = sequence("_cut", length("_rest") + 1)
        df = df.withColumn("_cut", explode(delete_positions)).withColumn(
            "_rest", overlay("_rest", lit(""), col("_cut"), 1)
        )
    return df.drop("_cut")


def _letter_deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a fixed number of signatures per text, regardless of its length.

    ASCII characters are split into classes, and each signature keeps the characters of two classes.
    An edit affects at most two classes, so ``2 * max_edits + 2`` classes leave at least two
    unaffected, and matching texts share the signature for that pair.
    """
    num_classes = 2 * max_edits + 2
    retained_char_sets = [
        "".join(
            f"\\x{code:02x}" for code in range(128) if code % num_classes in class_pair
        )
        for class_pair in combinations(range(num_classes), 2)
    ]
    signatures = [
        regexp_replace("_rest", f"[^{char_set}]+", "")
        for char_set in retained_char_sets
    ]
    return df.withColumn("_rest", explode(array(*signatures)))
