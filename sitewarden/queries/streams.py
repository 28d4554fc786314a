"""Named queries that replay the stored tables through the streaming jobs.

Each query writes its input to a landing directory in several batches, restarts the job from its
checkpoint for each batch, and returns the job's output table.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sitewarden.queries.parameters import SCOPE
from sitewarden.queries.rules import combine_catalogs
from sitewarden.sources.tables import read_table, read_tables
from sitewarden.streaming import archives, inspections, matching, narratives, violations
from sitewarden.streaming.replay import replay
from sitewarden.streaming.runner import Writers
from sitewarden.workspace import make_temp_output_path


def stream_new_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each newly in-scope inspection once, even if late, with violation count and location."""
    violations_df, gazetteer_df = read_tables(spark, data_dir, "violation", "gazetteer")
    job = partial(
        inspections.report_new_inspections,
        violations=lambda: violations_df,
        points=inspections.make_cached_gazetteer_loader(gazetteer_df),
        scope=SCOPE,
    )
    output_dir = _replay_stream(spark, data_dir, ["inspection"], job)
    return inspections.get_new_inspections_table(spark, output_dir, SCOPE.state).read()


def stream_current_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each inspection as rows are redelivered."""
    output_dir = _replay_stream(
        spark, data_dir, ["inspection"], inspections.keep_latest_versions
    )
    return inspections.get_latest_versions_table(spark, output_dir).read()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each snapshot archive exactly once on arrival and return the ingest log."""
    job = archives.ingest_archives
    output_dir = _replay_stream(
        spark, data_dir, ["landed_archives"], job, arrival="landed_at"
    )
    return archives.get_ingest_log(spark, output_dir).read()


def stream_violation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated feed of new citations, enriched with rule text."""
    job = partial(
        violations.feed_new_citations, catalog=combine_catalogs(spark, data_dir)
    )
    return violations.get_feed_table(
        spark, _replay_stream(spark, data_dir, ["violation"], job)
    ).read()


def stream_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each inspection's violation count and penalty as citations arrive."""
    output_dir = _replay_stream(
        spark, data_dir, ["violation"], violations.keep_violation_counts
    )
    return violations.get_counts_table(spark, output_dir).read()


def stream_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally assemble narratives from lines that arrive out of order."""
    output_dir = _replay_stream(
        spark, data_dir, ["violation_gen_duty_std"], narratives.keep_narratives
    )
    return narratives.get_narratives_table(spark, output_dir).read()


def stream_weekly_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly citation totals by type, counting late reports separately."""
    output_dir = _replay_stream(
        spark, data_dir, ["violation"], violations.keep_weekly_totals
    )
    return violations.get_weekly_totals_table(spark, output_dir).read()


def stream_match_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join violations to their inspections, regardless of which is published first."""
    output_dir = _replay_stream(
        spark, data_dir, ["inspection", "violation"], matching.match_violations
    )
    return matching.get_matches_table(spark, output_dir).read()


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    job: Callable[..., Writers],
    arrival: str = "load_dt",
) -> str:
    output_dir = make_temp_output_path(spark, "stream")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    replay(
        tables, f"{output_dir}/landing", partial(job, output_dir=output_dir), arrival
    )
    return output_dir
