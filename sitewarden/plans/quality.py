"""Data quality checks on the record tables, passed as a mapping of table name to DataFrame."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    to_date,
    to_json,
    when,
    xxhash64,
    year,
)

from sitewarden.functions.common import or_zero
from sitewarden.operators.joins import lookup_join
from sitewarden.plans.trends import SKETCH_PRECISION


class ForeignKey(NamedTuple):
    """A foreign key, mapping each child column to the parent column it references."""

    child: str
    parent: str
    columns: Mapping[str, str]

    def names(self) -> list[Column]:
        """Return the literal columns that identify this foreign key in a result."""
        return [
            lit(self.child).alias("child_table"),
            lit(self.parent).alias("parent_table"),
        ]


_CITATION_JOIN_KEYS = {"activity_nr": "activity_nr", "citation_id": "citation_id"}

FOREIGN_KEYS = (
    ForeignKey("violation", "inspection", {"activity_nr": "activity_nr"}),
    ForeignKey("violation_gen_duty_std", "violation", _CITATION_JOIN_KEYS),
    ForeignKey("violation_event", "violation", _CITATION_JOIN_KEYS),
    ForeignKey("accident_abstract", "accident", {"summary_nr": "summary_nr"}),
    ForeignKey("accident_injury", "accident", {"summary_nr": "summary_nr"}),
    ForeignKey("accident_injury", "inspection", {"rel_insp_nr": "activity_nr"}),
)

# The event date column of each table.
RECORD_DATE_COLUMNS = {
    "accident": "event_date",
    "inspection": "open_date",
    "violation": "issuance_date",
    "violation_event": "hist_date",
}


def find_orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return child rows with null or unmatched keys as JSON, tagged by foreign key and problem."""

    def find_unmatched_rows(fk: ForeignKey) -> DataFrame:
        child, keys = tables[fk.child], list(fk.columns)
        parent_keys = (
            tables[fk.parent].select(*fk.columns.values()).toDF(*keys).distinct()
        )
        has_null = array_contains(array(*[col(key).isNull() for key in keys]), True)
        return lookup_join(child, parent_keys, keys, "left_anti").select(
            *fk.names(),
            when(has_null, "null_key").otherwise("orphan").alias("problem"),
            to_json(struct(*keys)).alias("link_key"),
            to_json(struct(*child.columns)).alias("child_row"),
        )

    return reduce(DataFrame.union, map(find_unmatched_rows, FOREIGN_KEYS))


def summarize_referential_integrity(
    tables: Mapping[str, DataFrame], orphans: DataFrame
) -> DataFrame:
    """Count the child rows of each foreign key and how many of them appear in ``orphans``."""
    join_keys = ["child_table", "parent_table"]
    child_counts = [
        tables[fk.child].agg(*fk.names(), count("*").alias("child_rows"))
        for fk in FOREIGN_KEYS
    ]
    is_orphan = col("problem") == "orphan"
    problem_counts = orphans.groupBy(*join_keys).agg(
        count_if(~is_orphan).alias("null_key_rows"),
        count_if(is_orphan).alias("orphan_rows"),
        count_distinct(when(is_orphan, col("link_key"))).alias("orphan_keys"),
    )
    counts = map(or_zero, ("child_rows", "null_key_rows", "orphan_rows", "orphan_keys"))
    return (
        reduce(DataFrame.union, child_counts)
        .join(problem_counts, join_keys, "left")
        .select(*join_keys, *counts)
    )


def publication_lag(
    tables: Mapping[str, DataFrame], late_after_days: int = 30
) -> DataFrame:
    """Compute the lag from event date to publication date, per table and year.

    This indicates how complete a report's latest weeks are, and how much late-arriving data a
    bookmark skips. Republished rows are counted like any others.
    """
    lags = [
        tables[name].select(
            lit(name).alias("table_name"),
            year(date_column).alias("record_year"),
            datediff(to_date("load_dt"), date_column).alias("days"),
        )
        for name, date_column in RECORD_DATE_COLUMNS.items()
    ]
    return (
        reduce(DataFrame.union, lags)
        .dropna()
        .groupBy("table_name", "record_year")
        .agg(
            count("*").alias("published_rows"),
            count_if(col("days") > late_after_days).alias("late_rows"),
            avg("days").alias("mean_lag_days"),
            F.max("days").alias("max_lag_days"),
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and approximate distinct counts for every column.

    Each table is scanned once.
    """

    def profile_column(name: str, dtype: str) -> Column:
        value = col(name)
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION
        )
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            count_if(value == "" if dtype == "string" else lit(False)).alias(
                "empty_count"
            ),
            hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    profiles = [
        df.agg(
            array(*[profile_column(*column) for column in df.dtypes]).alias("columns")
        ).select(lit(table).alias("table_name"), inline("columns"))
        for table, df in tables.items()
    ]
    return reduce(DataFrame.union, profiles)
