"""Streaming jobs over violations.

These jobs do not use watermarks: rows can be published months late and must not be dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    to_date,
    weekday,
    when,
)

from sitewarden.functions.citations import STATE_PREFIX
from sitewarden.functions.common import amount_or_zero
from sitewarden.plans.catalog import with_rule_text
from sitewarden.plans.citations import with_paragraph
from sitewarden.schemas import CITATION_KEY
from sitewarden.sources.commits import AppendTable, KeyedTable
from sitewarden.streaming.runner import (
    Writers,
    create_batch_writer,
    deduplicate_stream,
    staged,
)


def get_feed_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the output table of :func:`feed_new_citations`."""
    return AppendTable(spark, f"{output_dir}/citation_feed")


def get_missing_key_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table where :func:`feed_new_citations` quarantines rows with an incomplete key."""
    return AppendTable(spark, f"{output_dir}/keyless_violations")


def feed_new_citations(
    violations: DataFrame,
    catalog: DataFrame,
    output_dir: str,
    code_prefix: str = STATE_PREFIX,
) -> Writers:
    """Append deduplicated citations, enriched with their normalized code and rule text."""
    spark = violations.sparkSession
    has_key = col("activity_nr").isNotNull() & col("citation_id").isNotNull()
    deduplicated_df = deduplicate_stream(
        violations.filter(has_key), [*CITATION_KEY, "standard"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as staged_df:
            normalized_df = with_paragraph(staged_df, state_prefix=code_prefix)
            enriched_df = with_rule_text(
                normalized_df, catalog, "standard_title", "paragraph_text"
            )
            get_feed_table(spark, output_dir).append(enriched_df, batch_id)

    quarantine_batch = get_missing_key_table(spark, output_dir).append
    return [
        create_batch_writer(deduplicated_df, output_dir, "citation_feed", write_batch),
        create_batch_writer(
            violations.filter(~has_key),
            output_dir,
            "keyless_violations",
            quarantine_batch,
        ),
    ]


def get_counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of :func:`keep_violation_counts`."""
    return KeyedTable(spark, f"{output_dir}/violation_counts", ["activity_nr"])


def keep_violation_counts(violations: DataFrame, output_dir: str) -> Writers:
    """Upsert each inspection's running violation count and total penalty as citations arrive."""
    citation_penalty = when(col("citation_id").isNotNull(), col("current_penalty"))
    counts_df = (
        violations.filter(col("activity_nr").isNotNull())
        .groupBy("activity_nr")
        .agg(
            count("citation_id").alias("violations"),
            amount_or_zero(F.sum(citation_penalty)).alias("penalty"),
            F.max("load_dt").alias("last_load_dt"),
        )
    )
    table = get_counts_table(violations.sparkSession, output_dir)
    return [
        create_batch_writer(counts_df, output_dir, "violation_counts", table.upsert)
    ]


def get_weekly_totals_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of :func:`keep_weekly_totals`."""
    return KeyedTable(
        spark, f"{output_dir}/weekly_citations", ["week_start", "viol_type"]
    )


def get_late_rows_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of rows that :func:`keep_weekly_totals` classifies as late."""
    return AppendTable(spark, f"{output_dir}/late_violations")


def keep_weekly_totals(
    violations: DataFrame, output_dir: str, late_after_days: int = 30
) -> Writers:
    """Upsert totals by issuance week and violation type, counting and storing late rows separately.

    Lateness is computed from each row's own dates, so it does not depend on batch boundaries.
    """
    issued_df = violations.filter(col("issuance_date").isNotNull())
    is_late = datediff(to_date("load_dt"), "issuance_date") > late_after_days
    week_start = date_sub("issuance_date", weekday("issuance_date"))
    totals_df = issued_df.groupBy(week_start.alias("week_start"), "viol_type").agg(
        count_if(~is_late).alias("violations"),
        amount_or_zero(F.sum(when(~is_late, col("initial_penalty")))).alias("penalty"),
        count_if(is_late).alias("late_violations"),
    )
    spark = violations.sparkSession
    totals_table = get_weekly_totals_table(spark, output_dir)
    late_rows_table = get_late_rows_table(spark, output_dir)
    return [
        create_batch_writer(
            totals_df, output_dir, "weekly_citations", totals_table.upsert
        ),
        create_batch_writer(
            issued_df.filter(is_late),
            output_dir,
            "late_violations",
            late_rows_table.append,
        ),
    ]
