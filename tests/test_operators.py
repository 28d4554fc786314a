"""Tests for the generic operators, exercising their code paths for large and skewed data."""

import itertools
import math
import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lag, lead, lit, nullif

from sitewarden.functions.geometry import EARTH_RADIUS_METRES
from sitewarden.operators.components import connected_components
from sitewarden.operators.graphs import breadth_first_search, page_rank
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import compute_covering_ranges
from sitewarden.operators.multiplicity import (
    SALT,
    MULTIPLICITY,
    salt_and_count_rows,
    replicate_rows,
)
from sitewarden.operators.proximity import sum_within_radius
from sitewarden.operators.sequences import in_sequence
from sitewarden.operators.similarity import edit_distance_join
from sitewarden.operators.versions import get_earliest_records, get_latest_records
from sitewarden.plans.patterns import find_co_cited_sections, find_frequent_section_sets
from tests.support import assert_same_rows, rows_of


def test_deduplication_keeps_whole_rows_and_breaks_ties_deterministically(spark):
    df = spark.createDataFrame(
        [(1, 1, "old"), (1, 2, None), (2, 1, "a"), (2, 1, "b"), (None, 1, "x")],
        "key int, load_dt int, text string",
    )
    assert rows_of(get_latest_records(df, ["key"])) == [
        (None, 1, "x"),
        (1, 2, None),
        (2, 1, "b"),
    ]
    assert rows_of(get_earliest_records(df, ["key"])) == [
        (None, 1, "x"),
        (1, 1, "old"),
        (2, 1, "a"),
    ]


def test_salting_distributes_duplicates_evenly_and_preserves_counts(spark):
    row_counts = {
        ("hot", 4): 140_003,
        ("rare", 4): 2,
        (None, 3): 7,
        ("whole", 1): 70_000,
    }
    counted = [(*row, count) for row, count in row_counts.items()]
    df = replicate_rows(
        spark.createDataFrame(counted, f"name string, lots int, {MULTIPLICITY} long")
    )
    salted = salt_and_count_rows(df, "lots")
    assert_same_rows(replicate_rows(salted).groupBy("name", "lots").count(), counted)
    hot_key_rows = salted.filter("name = 'hot'")
    assert rows_of(hot_key_rows, SALT) == [(0,), (1,), (2,), (3,)]
    assert rows_of(hot_key_rows, MULTIPLICITY) == [(35_000,), *[(35_001,)] * 3]


@pytest.mark.parametrize("most", [1, 4, 30, 1000])
def test_covering_ranges_exclude_widest_key_gaps(spark, most):
    rng = random.Random(5)
    keys = {
        rng.randrange(-(2**bits), 2**bits) for bits in range(2, 63) for _ in range(3)
    }
    keys = sorted(keys | {-(2**63), 2**63 - 1, 65_535, 65_536, 2**32 - 1, 2**32 + 1})
    gaps = [pair for pair in itertools.pairwise(keys) if pair[1] > pair[0] + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda pair: (pair[0] - pair[1], pair))[: most - 1]
    )
    bounds = [keys[0], *itertools.chain(*widest_gaps), keys[-1]]
    df = spark.createDataFrame(zip([None, *keys, *keys]), "key long")
    assert compute_covering_ranges(df, "key", most) == list(
        zip(bounds[::2], bounds[1::2], strict=True)
    )
    assert compute_covering_ranges(df.filter("key is null"), "key", most) == []


def test_lookup_join_matches_across_integer_types_but_not_on_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "name string, key int")
    lookup = spark.createDataFrame(
        [(1, "one"), (None, "no"), (2**40, "no")], "key long, v string"
    )
    assert rows_of(lookup_join(df, lookup, "key")) == [
        ("a", 1, "one"),
        ("b", None, None),
    ]


def test_blocked_sequence_matches_standard_window_functions(spark):
    df = spark.range(300).select(
        nullif(col("id") % 3, lit(0)).alias("key"),
        (col("id") * col("id")).alias("at"),
        nullif(col("id") % 4, lit(0)).alias("value"),
    )
    block = floor(col("at") / 2500)
    actual = in_sequence(df, ["key"], "at", block, value=col("value"), weight=col("at"))
    window = Window.partitionBy("key").orderBy("at")
    expected = df.select(
        "*",
        lag("value").over(window),
        lead("value").over(window),
        F.sum("at").over(window),
    )
    assert rows_of(actual) == rows_of(expected)


def test_connected_components_merge_chains_and_hubs_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    base_id = 2**60
    chain = [(base_id + n, base_id + n + 1) for n in range(400)]
    hub = [(-1, -n) for n in range(2, 300)]
    edges = spark.createDataFrame(
        [*chain, *hub, *hub, (5, 5), (6, None)], "a long, b long"
    )
    groups = connected_components(edges).groupBy("component")
    actual = rows_of(groups.agg(F.min("node"), F.count("*")).drop("component"))
    assert actual == [(-299, 299), (5, 1), (base_id, 401)]


def test_graph_algorithms_handle_empty_graphs(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    assert rows_of(connected_components(edges)) == []
    assert rows_of(breadth_first_search(edges, nodes.limit(0))) == []
    assert rows_of(page_rank(nodes.limit(0), edges)) == []
    assert_same_rows(page_rank(nodes, edges), [("a", 0.5), ("b", 0.5)])


def test_page_rank_is_unaffected_by_splitting_high_degree_nodes(spark):
    leaves = range(1, 41)
    star = [edge for leaf in leaves for edge in ((0, leaf), (leaf, 0))]
    actual = page_rank(
        spark.range(41), spark.createDataFrame(star, "src long, dst long"), fan_out=8
    )
    hub_rank = (0.15 / 41 + 0.85) / 1.85
    assert_same_rows(
        actual, [(0, hub_rank), *((leaf, (1 - hub_rank) / 40) for leaf in leaves)], 1e-6
    )


def test_breadth_first_search_has_no_depth_limit(spark):
    ring = spark.createDataFrame(
        [(n, (n + 1) % 20) for n in range(20)], "src long, dst long"
    )
    expected = [(0, 0, None), *((n, n, n - 1) for n in range(1, 20))]
    assert rows_of(breadth_first_search(ring, spark.range(1))) == expected


@cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    if a[0] == b[0]:
        return edit_distance(a[1:], b[1:])
    return 1 + min(
        edit_distance(a[1:], b[1:]), edit_distance(a[1:], b), edit_distance(a, b[1:])
    )


@pytest.mark.parametrize("crowded_above", [0, 60, 1000])
def test_edit_distance_join_matches_brute_force_across_skew_thresholds(
    spark, crowded_above
):
    rng = random.Random(1)
    infixes = [
        "",
        "",
        "",
        "the quick brown fox jumps over the lazy dog and runs far away",
    ]

    def make_row():
        prefix, suffix = (
            "".join(rng.choices("abé𝒳", k=rng.randrange(4))) for _ in range(2)
        )
        return rng.choice([1, 1, 1, 2, None]), prefix + rng.choice(infixes) + suffix

    left, right = ({make_row() for _ in range(200)} for _ in range(2))
    actual = edit_distance_join(
        spark.createDataFrame(list(left), "block int, a string"),
        spark.createDataFrame(list(right), "block int, b string"),
        texts=("a", "b"),
        block=["block"],
        max_distance=2,
        crowded_above=crowded_above,
    )
    expected = [
        (left_block, a, b, edit_distance(a, b))
        for (left_block, a), (right_block, b) in itertools.product(left, right)
        if left_block and left_block == right_block and edit_distance(a, b) <= 2
    ]
    assert_same_rows(actual, expected)


def metres_between(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    sin_half_angle = math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_METRES * math.asin(min(1, sin_half_angle))


def test_sum_within_radius_is_exact_for_dense_clusters_pole_and_date_line(spark):
    rng = random.Random(2)
    cluster = [
        (-122 + rng.gauss(0, 0.004), 45 + rng.gauss(0, 0.004)) for _ in range(400)
    ]
    pole = [(rng.uniform(-180, 180), 90 - rng.random() / 100) for _ in range(40)]
    date_line = [(sign * (180 - rng.random() / 100), 0.0) for sign in (1, -1) * 20]
    coords = cluster + pole + date_line
    centres = spark.createDataFrame(coords, "lon double, lat double")
    points = centres.withColumns({"east": col("lon") > -122, "count": lit(1)})
    actual = sum_within_radius(
        centres, points, 600, ["count"], by=["east"], crowded_above=4
    )
    expected = Counter(
        (*a, b[0] > -122) for a in coords for b in coords if metres_between(a, b) <= 600
    )
    assert_same_rows(actual, [(*key, count) for key, count in expected.items()])


def test_co_cited_sections_are_independent_of_tile_size(table):
    rows = [
        {"activity_nr": nr, "standard": f"s{n}"} for nr in (2, 3, 30) for n in range(nr)
    ]
    violations = table("violation", *rows, *rows)
    tiled = rows_of(find_co_cited_sections(violations, tile_size=4))
    assert len(tiled) == 30 * 29 // 2
    assert tiled == rows_of(find_co_cited_sections(violations))


def test_frequent_itemsets_have_no_size_limit(table):
    rows = [
        {"activity_nr": nr, "standard": name}
        for nr in range(5)
        for name in "abcdefghij"
    ]
    actual = find_frequent_section_sets(
        table("violation", *rows, {"activity_nr": 0, "standard": "z"})
    )
    itemsets = [
        items
        for size in range(2, 11)
        for items in itertools.combinations("abcdefghij", size)
    ]
    assert_same_rows(actual, [("|".join(items), len(items), 5) for items in itemsets])


def test_frequent_itemsets_are_independent_of_tile_size(table):
    rows = [
        {"activity_nr": n, "standard": s} for n in range(9) for s in "abcdefg"[n % 3 :]
    ]
    violations = table("violation", *rows)
    tiled = rows_of(find_frequent_section_sets(violations, tile_size=2))
    assert len(tiled) == 2**6 - 7
    assert tiled == rows_of(find_frequent_section_sets(violations))
