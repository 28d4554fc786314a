"""Incrementally reassemble narratives from lines that arrive out of order and months apart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.operators.joins import lookup_join
from sitewarden.plans.narratives import reassemble_narratives
from sitewarden.schemas import CITATION_KEY
from sitewarden.sources.commits import KeyedTable
from sitewarden.sources.ranges import RangePartitionedState
from sitewarden.streaming.runner import Writers, create_batch_writer, staged


def get_narratives_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the output table of :func:`keep_narratives`."""
    return KeyedTable(spark, f"{output_dir}/narratives", CITATION_KEY)


def keep_narratives(lines: DataFrame, output_dir: str) -> Writers:
    """Rebuild and upsert each narrative with new lines, so late lines are ordered by line number.

    Lines are stored in a table rather than in streaming state, where all lines of a narrative would
    be a single value. Each batch reads back only the affected ``activity_nr`` ranges.
    """
    spark = lines.sparkSession
    line_state = RangePartitionedState(
        spark, f"{output_dir}/narrative_lines", lines.schema, "activity_nr"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(spark, batch_df) as staged_df:
            existing_df = line_state.around(staged_df, batch_id)
            merged_df = line_state.replace_ranges(
                existing_df.union(staged_df), batch_id
            )
            citation_keys_df = staged_df.select(CITATION_KEY).distinct()
            upsert_narratives(
                lookup_join(merged_df, citation_keys_df, CITATION_KEY, "left_semi"),
                batch_id,
            )

    def upsert_narratives(affected_lines_df: DataFrame, batch_id: int) -> None:
        last_loads_df = affected_lines_df.groupBy(*CITATION_KEY).agg(
            F.max("load_dt").alias("last_load_dt")
        )
        updates_df = reassemble_narratives(affected_lines_df).join(
            last_loads_df, CITATION_KEY
        )
        get_narratives_table(spark, output_dir).upsert(updates_df, batch_id)

    return [
        create_batch_writer(
            lines.dropna(subset=CITATION_KEY), output_dir, "narratives", write_batch
        )
    ]
