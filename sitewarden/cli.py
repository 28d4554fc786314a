"""Command-line interface with one subcommand per job, plus one for running named queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from sitewarden.functions.citations import STATE_PREFIX
from sitewarden.jobs.catalogs import refresh_catalog
from sitewarden.jobs.consolidation import consolidate
from sitewarden.jobs.inspections_report import publish_inspections_report
from sitewarden.jobs.location_store import compact_locations
from sitewarden.jobs.nightly import run_nightly
from sitewarden.jobs.report_updates import (
    update_inspections_report,
    update_violations_report,
)
from sitewarden.jobs.retention import (
    list_exports,
    list_location_stores,
    superseded_folders,
)
from sitewarden.jobs.state_reports import RECORD_TABLES, publish_state_reports
from sitewarden.jobs.vacuum import vacuum
from sitewarden.jobs.violations_report import (
    publish_national_report,
    publish_violations_report,
)
from sitewarden.plans.catalog import combine_catalogs, select_catalog_columns
from sitewarden.plans.inspections import Scope
from sitewarden.plans.links import SAFETY_PARTS
from sitewarden.plans.state_rules import StateSite
from sitewarden.queries import discover_queries
from sitewarden.session import build_session
from sitewarden.sources.filesystem import CleanupResult
from sitewarden.sources.snapshots import (
    DEFAULT_LAYOUT,
    ArchiveLayout,
    list_landed_files,
)
from sitewarden.sources.tables import (
    InputError,
    get_lookup_table,
    publish_table,
    read_validated_tables,
)
from sitewarden.streaming import archives, inspections, matching, narratives, violations
from sitewarden.streaming.runner import read_landing_stream, run_streams

Arguments = argparse.Namespace

# Maps each streaming job name to its function and streaming source tables.
STREAMING_JOBS = {
    "archives": (archives.ingest_archives, []),
    "new-inspections": (inspections.report_new_inspections, ["inspection"]),
    "latest-versions": (inspections.keep_latest_versions, ["inspection"]),
    "citation-feed": (violations.feed_new_citations, ["violation"]),
    "violation-counts": (violations.keep_violation_counts, ["violation"]),
    "weekly-citations": (violations.keep_weekly_totals, ["violation"]),
    "narratives": (narratives.keep_narratives, ["violation_gen_duty_std"]),
    "matched-violations": (matching.match_violations, ["inspection", "violation"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a short error message on ``InputError``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{query.__doc__}")
        return
    args.data = args.data or ["."]
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(args.master, spark_conf)
    try:
        args.handler(spark, args)
    except InputError as error:
        parser.exit(1, f"sitewarden: {error}\n")


def _run_nightly(spark: SparkSession, args: Arguments) -> None:
    """Consolidate the day's archives and publish both reports."""
    result = run_nightly(
        _read_landed_files(spark, args),
        *read_validated_tables(
            spark, args.data, "standards", "state_standards", "gazetteer"
        ),
        args.output,
        args.run_date,
        _build_scope(args),
        args.full_history,
        args.append,
        ArchiveLayout(args.prefix),
    )
    _show_load_summary(result.load_log)


def _run_consolidation(spark: SparkSession, args: Arguments) -> None:
    """Load each run date's archives into the consolidated tables, in date order."""
    files_df = _read_landed_files(spark, args)
    layout = ArchiveLayout(args.prefix)
    for run_date in sorted(args.run_date):
        _show_load_summary(
            consolidate(files_df, args.output, run_date, args.full_history, layout)
        )
    _show_cleanup(vacuum(spark, args.output))


def _run_vacuum(spark: SparkSession, args: Arguments) -> None:
    """Rewrite rows from stale offices into a new commit so old commits can be deleted."""
    _show_cleanup(vacuum(spark, args.output, args.min_live_share))


def _run_location_compaction(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in each state's location store."""
    for store in list_location_stores(spark, args.output):
        _show_cleanup(compact_locations(store))


def _run_catalog_refresh(spark: SparkSession, args: Arguments) -> None:
    """Extract both rule catalogs from stored pages and merge them into the lookup table."""
    [pages_df] = read_validated_tables(spark, args.data, "rule_pages")
    lookup_table = get_lookup_table(spark, args.output)
    if args.start_from_catalogs and lookup_table.last_commit() is None:
        lookup_table.replace(select_catalog_columns(_read_catalog(spark, args)))
    site = StateSite(
        args.division_url,
        tuple(args.divisions),
        args.rule_prefix,
        args.section_class,
    )
    merged_df = refresh_catalog(pages_df, args.output, args.index_url, site, args.parts)
    merged_df.groupBy("merge_action").count().show()


def _run_violations_report(spark: SparkSession, args: Arguments) -> None:
    """Publish one state's recent violations with their narratives and rules."""
    inputs = _read_violation_inputs(spark, args)
    publish_violations_report(*inputs, args.output, _build_scope(args))


def _run_state_reports(spark: SparkSession, args: Arguments) -> None:
    """Publish both reports for each requested state, reading the large tables once."""
    [gazetteer_df] = read_validated_tables(spark, args.data, "gazetteer")
    inputs = _read_violation_inputs(spark, args)
    scopes = _build_scopes(args)
    publish_state_reports(*inputs, gazetteer_df, args.output, scopes, args.append)


def _run_report_updates(spark: SparkSession, args: Arguments) -> None:
    """Publish changes to both reports per state, including late-arriving and withdrawn records."""
    [gazetteer_df] = read_validated_tables(spark, args.data, "gazetteer")
    inputs = _read_violation_inputs(spark, args)
    for scope in _build_scopes(args):
        update_violations_report(*inputs, args.output, scope)
        update_inspections_report(*inputs[:2], gazetteer_df, args.output, scope)


def _run_national_report(spark: SparkSession, args: Arguments) -> None:
    """Publish violations for all states and years."""
    inputs = _read_violation_inputs(spark, args)
    publish_national_report(*inputs, args.output, args.rules_state, args.code_prefix)


def _run_inspections_report(spark: SparkSession, args: Arguments) -> None:
    """Publish one state's recent inspections with their violation counts and locations."""
    inputs = read_validated_tables(
        spark, args.data, "inspection", "violation", "gazetteer"
    )
    publish_inspections_report(*inputs, args.output, _build_scope(args), args.append)


def _run_streaming_job(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on ZIP files under <landing> or Parquet files in <landing>/<table>."""
    job, tables = STREAMING_JOBS[args.job]
    job_kwargs = {}
    if job is inspections.report_new_inspections:
        _, gazetteer_df = read_validated_tables(
            spark, args.data, "violation", "gazetteer"
        )
        job_kwargs = {
            "violations": lambda: read_validated_tables(spark, args.data, "violation")[
                0
            ],
            "points": inspections.make_cached_gazetteer_loader(gazetteer_df),
            "scope": _build_scope(args),
        }
    elif job is violations.feed_new_citations:
        catalog_df = _read_catalog(spark, args)
        job_kwargs = {"catalog": catalog_df, "code_prefix": args.code_prefix}
    streams = [read_landing_stream(spark, args.landing, table) for table in tables]
    if job is archives.ingest_archives:
        streams = [archives.watch_landed_files(spark, args.landing)]
        job_kwargs = {"layout": ArchiveLayout(args.prefix), "landing_dir": args.landing}
    run_streams(job(*streams, output_dir=args.output, **job_kwargs), args.every)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query and write Parquet to --output, or show the first rows if it is omitted."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        publish_table(result_df, f"{args.output}/{args.name}")
    else:
        result_df.show()


def _list_superseded(spark: SparkSession, args: Arguments) -> None:
    """List superseded commits, streaming state and exports under --output that can be deleted."""
    for folder in superseded_folders(spark, args.output):
        print(folder)


def _editions(spark: SparkSession, args: Arguments) -> None:
    """List the directory of the current version of each export under --output."""
    for export in list_exports(spark, args.output):
        print(export.current())


def _read_landed_files(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.landing:
        return list_landed_files(spark, args.landing)
    return read_validated_tables(spark, args.data, "landed_archives")[0]


def _read_catalog(spark: SparkSession, args: Arguments) -> DataFrame:
    return combine_catalogs(
        *read_validated_tables(spark, args.data, "standards", "state_standards")
    )


def _read_violation_inputs(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    record_dfs = read_validated_tables(spark, args.data, *RECORD_TABLES)
    return [*record_dfs, _read_catalog(spark, args)]


def _build_scope(args: Arguments) -> Scope:
    if not (args.state and args.opened_after):
        raise InputError("this job needs --state and --opened-after")
    return Scope(args.state, args.opened_after, args.code_prefix)


def _build_scopes(args: Arguments) -> list[Scope]:
    specs = [state.partition("=") for state in args.states]
    return [
        Scope(state, args.opened_after, prefix or STATE_PREFIX)
        for state, _, prefix in specs
    ]


def _show_load_summary(log_df: DataFrame) -> None:
    totals = [F.sum(name).alias(name) for name in ("rows_loaded", "rows_rejected")]
    summary_df = log_df.groupBy("dataset", "status").agg(
        count("*").alias("offices"), *totals
    )
    summary_df.orderBy("dataset", "status").show(30, truncate=False)


def _show_cleanup(cleanup: CleanupResult) -> None:
    for status, folders in (("removed", cleanup.removed), ("superseded", cleanup.left)):
        for folder in folders:
            print(status, folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitewarden")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name: str, handler: Callable[[SparkSession, Arguments], None]):
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        sub.add_argument(
            "--master", help="such as local[*]; leave out under spark-submit"
        )
        sub.add_argument(
            "--conf", action="append", default=[], help="a Spark setting, key=value"
        )
        sub.add_argument(
            "--data",
            action="append",
            help="a folder of input tables, or the output of consolidate or catalog; may repeat",
        )
        sub.add_argument(
            "--output", required=handler is not _run_query, help="folder to write below"
        )
        return sub

    nightly = add_command("nightly", _run_nightly)
    consolidation = add_command("consolidate", _run_consolidation)
    catalog = add_command("catalog", _run_catalog_refresh)
    violations_report = add_command("violations-report", _run_violations_report)
    reports = add_command("reports", _run_state_reports)
    updates = add_command("report-updates", _run_report_updates)
    national_report = add_command("national-report", _run_national_report)
    inspections_report = add_command("inspections-report", _run_inspections_report)
    stream = add_command("stream", _run_streaming_job)
    query = add_command("query", _run_query)
    vacuum_parser = add_command("vacuum", _run_vacuum)
    add_command("maintain-locations", _run_location_compaction)
    add_command("superseded", _list_superseded)
    add_command("editions", _editions)

    for sub, date_nargs in ((nightly, None), (consolidation, "+")):
        sub.add_argument(
            "--run-date", type=date.fromisoformat, nargs=date_nargs, required=True
        )
        sub.add_argument(
            "--landing", help="folder of ZIP files, in place of landed_archives"
        )
        sub.add_argument(
            "--full-history", action="store_true", help="read the old shards too"
        )
    for sub in (nightly, consolidation, stream):
        sub.add_argument(
            "--prefix", default=DEFAULT_LAYOUT.prefix, help="of the archives' names"
        )
    for sub in (
        nightly,
        violations_report,
        national_report,
        inspections_report,
        stream,
    ):
        sub.add_argument(
            "--code-prefix", default=STATE_PREFIX, help="of the state's rule codes"
        )
    for sub in (nightly, violations_report, inspections_report, stream):
        sub.add_argument("--state", required=sub is not stream)
        sub.add_argument(
            "--opened-after", type=date.fromisoformat, required=sub is not stream
        )
    for sub in (nightly, inspections_report, reports):
        sub.add_argument(
            "--append", action="store_true", help="report only above the bookmark"
        )
    for sub in (reports, updates):
        sub.add_argument(
            "--states",
            nargs="+",
            required=True,
            help="each with its code prefix, such as 'CA=SR '",
        )
        sub.add_argument("--opened-after", type=date.fromisoformat, required=True)

    catalog.add_argument("--index-url", required=True)
    catalog.add_argument("--parts", nargs="+", default=SAFETY_PARTS)
    catalog.add_argument(
        "--division-url", required=True, help="with {} for the division number"
    )
    catalog.add_argument(
        "--divisions", nargs="+", type=int, default=StateSite.divisions
    )
    catalog.add_argument(
        "--rule-prefix", default=StateSite.rule_prefix, help="of state rules"
    )
    catalog.add_argument("--section-class", default=StateSite.section_class)
    catalog.add_argument(
        "--start-from-catalogs",
        action="store_true",
        help="fill a new lookup table with the data folder's catalogs first",
    )
    vacuum_parser.add_argument(
        "--min-live-share",
        type=float,
        default=1.0,
        help="leave commits that are this much in use",
    )
    national_report.add_argument(
        "--rules-state", required=True, help="where state rules apply"
    )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument("--landing", required=True)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    return parser
