"""Tests for query plan properties that matter on a cluster but do not show in small results."""

import io
import random
import re
from contextlib import redirect_stdout
from datetime import date, datetime
from functools import partial, reduce
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, spark_partition_id, when

from sitewarden.jobs import inspections_report
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import has_crowded_key, build_key_range_filter
from sitewarden.operators.lines import reassemble_text
from sitewarden.plans import (
    federal_rules,
    inspections,
    links,
    narratives,
    reports,
    timeline,
    trends,
)
from sitewarden.plans.catalog import combine_catalogs
from sitewarden.plans.locations import filter_gazetteer_by_state, with_locations
from sitewarden.queries import discover_queries
from sitewarden.queries.parameters import INDEX_URL, SCOPE
from sitewarden.queries.statements import build_sql
from sitewarden.sources.snapshots import select_snapshots
from sitewarden.sources.tables import read_table
from sitewarden.workspace import make_unique_path, scratch_folder, get_shared_folder
from tests.support import assert_same_rows, create_duckdb, rows_of, count_shuffled_rows


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def stored(spark, awkward_dir):
    return partial(read_table, spark, str(awkward_dir))


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = (
        spark.range(60_000, numPartitions=8)
        .select(key, F.hash("id"))
        .toDF("key", "value")
    )
    totals = df.groupBy("key").agg(F.sum("value").alias("total"))
    result = (
        lookup_join(df, totals, "key")
        .groupBy("key")
        .agg(F.sum("value") - F.max("total"))
    )
    assert {difference for _, difference in result.collect()} == {0}
    assert "skew=true" in get_query_plan(result)


@pytest.mark.parametrize(
    ("module", "name"),
    [
        (inspections, "inspection_history"),
        (trends, "industry_comparison"),
        (federal_rules, "rule_revisions"),
    ],
)
def test_skew_handling_preserves_results(spark, awkward_dir, monkeypatch, module, name):
    query = partial(discover_queries()[name], spark, str(awkward_dir))
    expected = rows_of(query())
    monkeypatch.setattr(module, "has_crowded_key", lambda *_, **__: True)
    assert rows_of(query()) == expected


def test_key_is_skewed_only_above_threshold(spark):
    df = spark.range(10).withColumn("key", lit(1))
    assert has_crowded_key(df, ["key"], crowded_above=9)
    assert not has_crowded_key(df, ["key"], crowded_above=10)


def test_large_narrative_is_range_partitioned_and_fully_reassembled(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    texts = [None, "", "a\r", "\nb", "é", "𝒳", "ｚ", *map(str, range(50))]
    rows = [
        (rng.choice([1, 1, 1, 2]), rng.choice([None, 1, 2, 10]), rng.choice(texts))
        for _ in range(20_000)
    ]
    lines = spark.createDataFrame([*rows, (3, 1, None)], "key int, nr int, text string")
    result = reassemble_text(lines, ["key"], "nr", "text")
    assert "rangepartitioning" in get_query_plan(result)

    def build_expected_row(key):
        sorted_lines = sorted(
            (nr or 99, text) for k, nr, text in rows if k == key and text is not None
        )
        return (
            key,
            " ".join(re.sub("[\r\n]", " ", text) for _, text in sorted_lines),
            len(sorted_lines),
        )

    assert rows_of(result) == [
        build_expected_row(1),
        build_expected_row(2),
        (3, None, 0),
    ]


def test_reports_and_catalogs_avoid_python_udfs_and_forced_broadcasts(
    stored, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    inputs = map(
        stored, ("inspection", "violation", "violation_gen_duty_std", "standards")
    )
    for df in (
        reports.violations_report(*inputs, SCOPE),
        federal_rules.federal_catalog(
            federal_rules.parse_listed_pages(stored("rule_pages"), INDEX_URL)
        ),
    ):
        assert not re.search(
            "Python|Arrow(Eval|Exec)|Pandas|Broadcast|Cartesian", get_query_plan(df)
        )


def get_downstream_operators(df, operator_name):
    """Return the names of the physical operators downstream of the first matching operator."""
    plan_tree = get_query_plan(df).partition("\n\n")[0]
    ancestors = {}
    for indent, name in re.findall(r"(?m)^([ :+\-]*)(\w+)", plan_tree):
        ancestors = {
            depth: ancestor
            for depth, ancestor in ancestors.items()
            if depth < len(indent)
        }
        if name == operator_name:
            return set(ancestors.values())
        ancestors[len(indent)] = name
    raise AssertionError(f"the plan has no {operator_name}")


def generate_citation_rows(spark, table, name, count, **columns):
    """Generate ``count`` rows for one citation. ``columns`` can use ``id`` as the row index."""
    key = {"activity_nr": lit(1).cast("long"), "citation_id": lit("01")}
    df = spark.range(count).withColumns(key | columns).drop("id")
    return table(name).unionByName(df, allowMissingColumns=True)


def make_report_inputs(table, violations, lines):
    site = {"activity_nr": 1, "site_state": "OR", "open_date": date(2020, 1, 1)}
    catalog = combine_catalogs(table("standards"), table("standards"))
    return table("inspection", site), violations, lines, catalog


@pytest.mark.parametrize("national", [False, True])
@pytest.mark.parametrize(("variants", "broadcast"), [(20_000, -1), (1, -1), (1, "1g")])
def test_long_narrative_on_skewed_citation_is_joined_last(
    spark, table, configure, national, variants, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    line_columns = {"line_nr": col("id"), "line_text": lit("x" * 79)}
    inputs = make_report_inputs(
        table,
        generate_citation_rows(
            spark,
            table,
            "violation",
            20_000,
            standard=(col("id") % variants).cast("string"),
        ),
        generate_citation_rows(
            spark, table, "violation_gen_duty_std", 5000, **line_columns
        ),
    )
    if national:
        report = reduce(
            DataFrame.union, reports.build_national_violations_report(*inputs, "OR")
        )
    else:
        report = reports.violations_report(*inputs, SCOPE)
    assert not {"Exchange", "Sort"} & get_downstream_operators(report, "Window")

    # These rows total 8 GB, twice the session's memory.
    partition_stats = (
        report.groupBy(spark_partition_id(), octet_length("line_text"))
        .count()
        .collect()
    )
    assert {text_bytes for _, text_bytes, _ in partition_stats} == {5000 * 80 - 1}
    assert sum(row_count for *_, row_count in partition_stats) == 20_000
    assert max(row_count for *_, row_count in partition_stats) < 3000


@pytest.mark.parametrize("broadcast", [-1, "1g"])
def test_national_report_does_not_shuffle_violations_with_rule_text(
    spark, table, configure, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    violations = generate_citation_rows(
        spark, table, "violation", 300, standard=lit("A")
    )
    *inputs, _ = make_report_inputs(table, violations, table("violation_gen_duty_std"))
    rule = table(
        "standards", {"standard_paragraph": "A", "paragraph_text": "Guard the blade."}
    )
    (report,) = reports.build_national_violations_report(
        *inputs, combine_catalogs(rule, rule), "OR"
    )
    assert count_shuffled_rows(report, holding="paragraph_text") < 10
    assert rows_of(report, "paragraph_text") == [("Guard the blade.",)] * 300


def test_national_report_range_sampling_does_not_recompute_joins(table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    keys = [
        {"activity_nr": nr, "citation_id": citation_id}
        for nr in (1, 2, None)
        for citation_id in ("01", None)
    ]
    lines = table(
        "violation_gen_duty_std", *[{**key, "line_text": "said"} for key in keys * 2]
    )
    inputs = make_report_inputs(table, table("violation", *keys, *keys), lines)
    (report,) = reports.build_national_violations_report(*inputs, "OR")
    assert "SortMergeJoin" not in get_query_plan(report)
    expected = [("OR", 1, "01", "said said"), ("OR", 1, None, None)] * 2
    columns = "site_state", "activity_nr", "citation_id", "line_text"
    assert_same_rows(report.select(*columns), expected)


def test_national_report_spreads_null_citation_ids_across_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(narratives, "BYTES_PER_LOT", 100 * narratives.BYTES_PER_ROW)
    null_key_df = generate_citation_rows(
        spark, table, "violation", 400, citation_id=lit(None).cast("string")
    )
    inputs = make_report_inputs(table, null_key_df, table("violation_gen_duty_std"))
    _, skewed_df = reports.build_national_violations_report(*inputs, "OR")
    assert (
        rows_of(skewed_df.groupBy(spark_partition_id()).count(), "count")
        == [(100,)] * 4
    )


@pytest.mark.parametrize("name", ["violations_report", "violations_report_all_states"])
def test_splitting_citations_into_buckets_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(narratives, "BYTES_PER_LOT", 2 * narratives.BYTES_PER_ROW)
    expected = create_duckdb(awkward_dir).execute(build_sql(name)).fetchall()
    assert_same_rows(discover_queries()[name](spark, str(awkward_dir)), expected)


def test_block_aggregation_of_skewed_timeline_preserves_results(
    stored, awkward_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    table_names = (
        "inspection",
        "violation",
        "violation_event",
        "accident",
        "accident_injury",
    )
    result = timeline.case_timeline(*map(stored, table_names), crowded_above=15)
    assert "_block" in get_query_plan(result)
    assert_same_rows(
        result,
        create_duckdb(awkward_dir).execute(build_sql("case_timeline")).fetchall(),
    )


@pytest.mark.parametrize("cases", [2000, 1], ids=["ordinary", "crowded"])
def test_large_timeline_keeps_partition_size_bounded(spark, table, cases):
    def generate_table(name, row_count, **columns):
        df = spark.range(row_count).withColumns(
            {"activity_nr": col("id") % cases, **columns}
        )
        return table(name).unionByName(df.drop("id"), allowMissingColumns=True)

    citation_columns = {
        "citation_id": col("id").cast("string"),
        "issuance_date": lit(date(2020, 1, 1)),
    }
    result = timeline.case_timeline(
        generate_table("inspection", cases),
        generate_table("violation", 12_000, **citation_columns),
        *map(table, ("violation_event", "accident", "accident_injury")),
        crowded_above=100,
        entries_per_task=200,
    )
    by_partition = result.withColumn("task", spark_partition_id()).groupBy("task")
    partition_stats = by_partition.agg(F.count("*"), F.sum("step")).collect()
    _, row_counts, step_sums = zip(*partition_stats, strict=True)
    assert (sum(row_counts), sum(step_sums)) == (12_000, 6000 * (12_000 // cases + 1))
    assert max(row_counts) < 1400


def test_key_range_filter_prunes_scan_despite_outlier_keys(spark, tmp_path):
    history = spark.range(1_000_000, numPartitions=4).toDF("activity_nr")
    history.write.option("parquet.page.row.count.limit", 1000).parquet(
        str(tmp_path / "history")
    )
    batch_keys = [17, 400_000, *range(999_000, 999_500, 3)]
    batch = spark.createDataFrame(zip(batch_keys), history.schema)
    scan = spark.read.parquet(str(tmp_path / "history"))
    pruned = scan.where(build_key_range_filter(batch, "activity_nr"))
    assert set(batch_keys) <= {activity_nr for (activity_nr,) in pruned.collect()}
    scan_node = pruned._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numOutputRows").value() <= 3000


def test_violations_are_counted_only_for_reported_inspections(stored):
    geocoded_df = with_locations(stored("inspection"), stored("gazetteer"))
    plan_tree = get_query_plan(
        reports.inspections_report(geocoded_df, stored("violation"))
    ).partition("\n\n")[0]
    assert re.search(r"HashAggregate.*\n.*Project.*\n.*Join LeftSemi", plan_tree)


def test_link_extraction_does_not_shuffle_html(stored):
    exchanges = re.findall(
        r"Exchange\nInput .*", get_query_plan(links.extract_links(stored("rule_pages")))
    )
    assert exchanges
    assert not re.search(r" \[?html#", "".join(exchanges))


def test_other_states_are_not_shuffled_when_scope_exceeds_broadcast_threshold(
    spark, table, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    columns = {
        "activity_nr": col("id"),
        "site_state": when(col("id") % 10 == 0, "OR").otherwise("WA"),
        "open_date": lit(date(2020, 1, 1)),
    }
    versions = generate_citation_rows(
        spark, table, "inspection", 20_000, **columns
    ).drop("citation_id")
    in_scope = inspections.filter_inspections_in_scope(versions, SCOPE)
    assert (
        count_shuffled_rows(in_scope, holding="estab_name") == in_scope.count() == 2000
    )


def test_scope_filter_uses_latest_version_with_ties_duplicates_and_nulls(table):
    early = datetime(2020, 1, 1)
    late = datetime(2020, 2, 1)
    loads_by_inspection = {
        1: [("OR", early), ("OR", early)],
        2: [("OR", early), ("WA", late)],
        3: [("WA", early), ("OR", late)],
        4: [("OR", early), ("WA", early)],
        5: [("CA", early), ("OR", early)],
        6: [("OR", early), (None, late)],
        7: [("OR", None), ("WA", early)],
        8: [("OR", early), ("WA", None)],
        None: [("OR", early)],
    }
    versions = [
        {
            "activity_nr": nr,
            "site_state": state,
            "open_date": date(2020, 1, 1),
            "load_dt": loaded_at,
        }
        for nr, loads in loads_by_inspection.items()
        for state, loaded_at in loads
    ]
    in_scope = inspections.filter_inspections_in_scope(
        table("inspection", *versions), SCOPE
    )
    assert rows_of(in_scope, "activity_nr") == [(1,), (3,), (5,), (8,)]
    assert inspections.filter_inspections_in_scope(table("inspection"), SCOPE).isEmpty()


def test_inspections_run_does_not_shuffle_out_of_state_addresses(
    table, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Disable materialization so the address lookup appears in the plan of the reported rows.
    monkeypatch.setattr(inspections_report, "materialize_as_table", lambda df: df)
    site = {
        "activity_nr": 1,
        "site_city": "Bend",
        "site_state": "OR",
        "open_date": date.max,
    }
    addresses = ["Bend,OR", *[f"{number} North St,York,PA" for number in range(500)]]
    gazetteer = table(
        "gazetteer",
        *[{"address": address, "lon": 1.0, "lat": 2.0} for address in addresses],
    )
    inputs = table("inspection", site), table("violation"), gazetteer
    run = inspections_report.InspectionsRun(*inputs, str(tmp_path), SCOPE)
    assert count_shuffled_rows(run.reported, holding="address_key") < 10
    assert rows_of(run.reported, "address") == [("Bend,OR",)]


@pytest.mark.parametrize("state", ["OR", "or", "New  York", " OR", "", None])
def test_filtering_gazetteer_by_state_preserves_location_matches(table, state):
    sites = [
        {"site_address": street, "site_state": state, "site_zip": zip_code}
        for street in ("1 Elm", None)
        for zip_code in ("97001", None)
    ]
    addresses = [
        " "
        + ",".join(filter(None, site.values())).lower().replace("elm", " elm")
        + "\t"
        for site in sites
    ]
    points = [
        {"address": address, "lon": 1.0, "lat": 2.0}
        for address in [*addresses, *addresses, None]
    ]
    inspections_df = table("inspection", *sites)
    gazetteer = table("gazetteer", *points)
    expected = rows_of(with_locations(inspections_df, gazetteer), "address")
    assert sum(address is not None for (address,) in expected) == (4 if state else 3)
    assert (
        rows_of(
            with_locations(inspections_df, filter_gazetteer_by_state(gazetteer, state)),
            "address",
        )
        == expected
    )


def test_bookmark_filter_is_pushed_down(stored):
    new_inspections = inspections.filter_after_bookmark(stored("inspection"), 17)
    plan = get_query_plan(
        inspections.filter_inspections_in_scope(new_inspections, SCOPE)
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(activity_nr,17\)", plan)


def test_scope_filter_is_pushed_down_to_all_three_record_tables(stored, monkeypatch):
    # Disable materialization so the inspection scan appears in the same plan as the other two.
    monkeypatch.setattr(reports, "materialize_as_table", lambda df: df)
    inputs = map(
        stored, ("inspection", "violation", "violation_gen_duty_std", "standards")
    )
    plan = get_query_plan(reports.violations_report(*inputs, SCOPE))
    pruned_tables = re.findall(
        r"/(\w+)\.parquet\]\nPushedFilters: .*LessThanOrEqual\(activity_nr", plan
    )
    assert set(pruned_tables) == {"inspection", "violation", "violation_gen_duty_std"}
    assert "EqualNullSafe(site_state,OR)" in get_query_plan(
        stored("inspection").where(SCOPE.holds())
    )


def test_snapshot_selection_reads_only_file_paths(stored):
    plan = get_query_plan(select_snapshots(stored("landed_archives"), date(2020, 3, 1)))
    assert set(re.findall("ReadSchema: (.*)", plan)) == {"struct<file_path:string>"}


def test_workspace_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    get_shared_folder(spark)
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert Path(make_unique_path(spark, "work")).parent == tmp_path
    (tmp_path / "other").mkdir()
    with scratch_folder(spark, "work") as scratch:
        spark.range(1).write.parquet(f"{scratch}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_local_session_falls_back_to_warehouse_dir(monkeypatch):
    context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/w"}
    )
    monkeypatch.setenv("SITEWARDEN_WORK_DIR", "/named/")
    assert get_shared_folder(session) == "/named"
    monkeypatch.delenv("SITEWARDEN_WORK_DIR")
    assert get_shared_folder(session) == "file:/w/sitewarden-work"


def test_cluster_session_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
