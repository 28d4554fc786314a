"""Join the violation and inspection streams, regardless of which side is published first."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, to_date

from sitewarden.operators.joins import lookup_join
from sitewarden.operators.versions import get_earliest_records
from sitewarden.schemas import BIGINT, TEXT, TIMESTAMP, build_schema
from sitewarden.sources.commits import COMMIT_COLUMN, AppendTable
from sitewarden.sources.ranges import RangePartitionedState
from sitewarden.streaming.runner import Writers, create_batch_writer, staged
from sitewarden.workspace import run_concurrently

PUBLICATIONS_SCHEMA = build_schema(
    activity_nr=BIGINT, estab_name=TEXT, site_state=TEXT, published=TIMESTAMP
)
PENDING_SCHEMA = build_schema(
    activity_nr=BIGINT, citation_id=TEXT, standard=TEXT, load_dt=TIMESTAMP
)


def get_matches_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the output table of :func:`match_violations`."""
    return AppendTable(spark, f"{output_dir}/matched_violations")


def get_pending_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of violations awaiting an inspection. Each batch commits a full snapshot."""
    return AppendTable(spark, f"{output_dir}/waiting_violations", PENDING_SCHEMA)


def match_violations(
    inspections: DataFrame,
    violations: DataFrame,
    output_dir: str,
    max_lead: timedelta = timedelta(days=30),
    max_lag: timedelta = timedelta(days=180),
) -> Writers:
    """Append violations loaded from ``max_lead`` before to ``max_lag`` after their inspection.

    Only an inspection's first publication is used, and inspections must arrive in ``load_dt``
    order. An unmatched violation stays pending until that stream advances ``max_lead`` past it.

    State is stored in tables because a stream-stream join could neither distinguish a first
    publication from one re-sent years later nor split a heavily skewed inspection key.
    """
    spark = inspections.sparkSession
    publication_state = RangePartitionedState(
        spark, f"{output_dir}/first_publications", PUBLICATIONS_SCHEMA, "activity_nr"
    )
    pending_table = get_pending_table(spark, output_dir)
    matches_table = get_matches_table(spark, output_dir)
    combined_df = (
        inspections.withColumnRenamed("load_dt", "published")
        .select(PUBLICATIONS_SCHEMA.names)
        .unionByName(violations.select(PENDING_SCHEMA.names), allowMissingColumns=True)
        .filter(col("activity_nr").isNotNull())
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only the commits of earlier batches are read, so a replay starts from the same state.
        prior_commits = range(batch_id)
        with staged(spark, batch_df) as staged_df:
            publications_df = staged_df.filter(col("published").isNotNull()).select(
                PUBLICATIONS_SCHEMA.names
            )
            violations_df = staged_df.filter(col("published").isNull()).select(
                PENDING_SCHEMA.names
            )
            versions_df = publication_state.around(staged_df, batch_id).unionByName(
                publications_df
            )
            earliest_df = publication_state.replace_ranges(
                get_earliest_records(versions_df, ["activity_nr"], "published"),
                batch_id,
            )

            unmatched_df = violations_df.union(
                pending_table.read_commits(prior_commits[-1:]).drop(COMMIT_COLUMN)
            )
            joined_df = lookup_join(unmatched_df, earliest_df, "activity_nr")
            outputs = [
                (
                    matches_table,
                    _filter_within_match_window(joined_df, max_lead, max_lag),
                ),
                (
                    pending_table,
                    _filter_pending_violations(joined_df, publications_df, max_lead),
                ),
            ]
            run_concurrently(
                spark, [partial(table.append, df, batch_id) for table, df in outputs]
            )

    return [
        create_batch_writer(combined_df, output_dir, "matched_violations", write_batch)
    ]


def _filter_within_match_window(
    joined_df: DataFrame, max_lead: timedelta, max_lag: timedelta
) -> DataFrame:
    published_at = col("published")
    loaded_at = col("load_dt")
    lag_days = datediff(to_date(loaded_at), to_date(published_at)).alias("lag_days")
    return joined_df.filter(
        loaded_at.between(published_at - max_lead, published_at + max_lag)
    ).select(
        "activity_nr", "citation_id", "standard", "estab_name", "site_state", lag_days
    )


def _filter_pending_violations(
    joined_df: DataFrame, publications_df: DataFrame, max_lead: timedelta
) -> DataFrame:
    """Return unmatched violations that an inspection newer than ``publications_df`` could match."""
    is_expired = (
        col("load_dt") + max_lead < publications_df.agg(F.max("published")).scalar()
    )
    unmatched_df = joined_df.filter(col("published").isNull())
    return unmatched_df.filter(~is_expired.eqNullSafe(True)).select(
        PENDING_SCHEMA.names
    )
