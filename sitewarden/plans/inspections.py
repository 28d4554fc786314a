"""Latest versions, version history and violation counts for inspections."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from sitewarden.functions.citations import STATE_PREFIX
from sitewarden.functions.common import amount_or_zero, or_zero
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import (
    has_crowded_key,
    find_key_gaps,
    gap_sort_order,
    build_key_range_filter,
)
from sitewarden.operators.sequences import epoch_hour, in_sequence
from sitewarden.operators.versions import get_latest_records
from sitewarden.workspace import materialize_as_table


@dataclass(frozen=True)
class Scope:
    """The scope of a report: inspections in one state opened after a given date.

    ``code_prefix`` is the citation code prefix used for that state's own rules.
    """

    state: str
    opened_after: date
    code_prefix: str = STATE_PREFIX

    def holds(self) -> Column:
        """Return whether an inspection row is in scope. Missing values yield false, not null."""
        state = col("site_state")
        open_date = col("open_date")
        return (
            state.eqNullSafe(self.state)
            & open_date.isNotNull()
            & (open_date > self.opened_after)
        )

    def number_ranges(self, inspections: DataFrame) -> Column:
        """Build an ``activity_nr`` range filter covering all in-scope inspections. Triggers a scan.

        Activity numbers increase over time, so Parquet can skip most historical data in any table.
        """
        return build_key_range_filter(
            inspections.filter(self.holds()), "activity_nr", most=4
        )


def loaded_before(cutoff_date: date) -> Column:
    """Return whether a row was published before the start of ``cutoff_date``."""
    return col("load_dt") < lit(cutoff_date).cast("timestamp_ntz")


def current_inspections(inspections: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each inspection. Pass ``columns`` to shuffle only those."""
    if columns:
        inspections = inspections.select("activity_nr", *columns, "load_dt")
    return get_latest_records(inspections, ["activity_nr"])


def filter_inspections_in_scope(inspections: DataFrame, scope: Scope) -> DataFrame:
    """Return inspections whose latest version is in scope, regardless of older versions.

    Ties on load time resolve to the greatest row, independent of scope, so no inspection appears
    in two states. Out-of-scope versions only matter for the few inspections that also have an
    in-scope version. Their activity numbers are materialized first, which triggers a scan.
    """
    keyed_inspections = inspections.filter(col("activity_nr").isNotNull())
    in_scope = scope.holds()
    scope_flags = keyed_inspections.groupBy("activity_nr").agg(
        (F.min(in_scope) < F.max(in_scope)).alias("on_both")
    )
    mixed_scope_keys = materialize_as_table(
        scope_flags.filter("on_both").select("activity_nr")
    )
    versions = keyed_inspections.filter(in_scope).unionByName(
        filter_by_inspections(keyed_inspections.filter(~in_scope), mixed_scope_keys)
    )
    return current_inspections(versions).filter(in_scope)


def compute_arrival_ranges(
    inspections: DataFrame, scope: Scope, most: int
) -> DataFrame:
    """Compute up to ``most`` key ranges per load date, covering newly in-scope inspections.

    An incremental job must read these ranges from the other tables. ``numbers_skipped`` is the
    size of the gap since the previous range, which a single combined range would also read.
    """
    first_loads = inspections.filter(scope.holds()).groupBy("activity_nr")
    first_loads = first_loads.agg(to_date(F.min("load_dt")).alias("load_day"))
    day_window = Window.partitionBy("load_day")
    key_order_window = day_window.orderBy(asc_nulls_first("below"))
    return (
        find_key_gaps(first_loads, "activity_nr", ["load_day"])
        .withColumn("place", row_number().over(day_window.orderBy(*gap_sort_order())))
        .filter(col("place") <= most + 1)
        .select(
            "load_day",
            row_number().over(key_order_window).alias("range_nr"),
            col("above").alias("first_nr"),
            lead("below").over(key_order_window).alias("last_nr"),
            col("width").try_cast("long").alias("numbers_skipped"),
        )
        .filter(col("first_nr").isNotNull())
    )


def filter_after_bookmark(df: DataFrame, bookmark: int | None) -> DataFrame:
    """Filter to ``activity_nr`` above the bookmark, if one is set. Supports predicate pushdown."""
    return df if bookmark is None else df.filter(col("activity_nr") > bookmark)


def filter_by_inspections(df: DataFrame, inspections: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``inspections`` on ``activity_nr``, preserving duplicate rows."""
    return lookup_join(
        df, inspections.select("activity_nr"), "activity_nr", "left_semi"
    )


def count_violations(
    violations: DataFrame, distinct_citations: bool = False
) -> DataFrame:
    """Count ``violations`` with a citation id and sum their ``penalty`` for each inspection."""
    citation_aggs = (
        [count_distinct("citation_id").alias("citations")] if distinct_citations else []
    )
    return (
        violations.filter(
            col("activity_nr").isNotNull() & col("citation_id").isNotNull()
        )
        .groupBy("activity_nr")
        .agg(
            count("*").alias("violations"),
            *citation_aggs,
            F.sum("current_penalty").alias("penalty"),
        )
    )


def with_violation_counts(
    inspections: DataFrame, violations: DataFrame, distinct_citations: bool = False
) -> DataFrame:
    """Join :func:`count_violations` to deduplicated inspections, filling nulls with zero."""
    counts = count_violations(violations, distinct_citations)
    filled_counts = {
        name: or_zero(name)
        for name in ("violations", "citations")
        if name in counts.columns
    }
    return inspections.join(counts, "activity_nr", "left").withColumns(
        {**filled_counts, "penalty": amount_or_zero("penalty")}
    )


def build_version_history(inspections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of inspections, with validity periods and changed columns.

    Consecutive duplicates are collapsed, but reverting to earlier values starts a new version.
    """
    tracked_columns = [
        name for name in inspections.columns if name not in ("activity_nr", "load_dt")
    ]
    keys = ["activity_nr"]
    distinct_records = inspections.select(
        *keys, "load_dt", struct(*tracked_columns).alias("values")
    ).distinct()
    changed_names = [
        when(~col("values")[name].eqNullSafe(col("previous")[name]), name)
        for name in tracked_columns
    ]
    changed_columns = when(col("previous").isNotNull(), concat_ws(",", *changed_names))
    time_bucket = epoch_hour("load_dt") if has_crowded_key(inspections, keys) else None
    version_starts = (
        in_sequence(distinct_records, keys, "load_dt", time_bucket, value=col("values"))
        .filter(~col("values").eqNullSafe(col("previous")))
        .select(*keys, "load_dt", "values", changed_columns.alias("changed_columns"))
    )
    return in_sequence(version_starts, keys, "load_dt", time_bucket).select(
        *keys,
        col("position").cast("int").alias("version_nr"),
        col("load_dt").alias("valid_from"),
        col("following").alias("valid_to"),
        "changed_columns",
        "values.*",
    )


def bookmark_blind_spots(
    inspections: DataFrame, violations: DataFrame, scope: Scope, reported_on: date
) -> DataFrame:
    """Find stale or missing rows at or below the bookmark of a report run on ``reported_on``.

    Append mode never reprocesses those activity numbers, so it misses late-arriving inspections,
    corrections that move an inspection out of scope, and changed violation counts.
    """
    loaded_before_report = loaded_before(reported_on)
    scope_flags = inspections.groupBy("activity_nr").agg(
        max_by(scope.holds(), when(loaded_before_report, col("load_dt"))).alias("then"),
        max_by(scope.holds(), "load_dt").alias("now"),
    )
    was_in_scope = coalesce("then", lit(False))
    is_in_scope = col("now")
    scope_flags = materialize_as_table(scope_flags.filter(was_in_scope | is_in_scope))
    bookmark = scope_flags.agg(F.max(when(was_in_scope, col("activity_nr")))).scalar()
    counts = (
        filter_by_inspections(
            violations.filter(col("citation_id").isNotNull()), scope_flags
        )
        .groupBy("activity_nr")
        .agg(
            count_if(loaded_before_report).alias("count_then"),
            count("*").alias("count_now"),
        )
    )
    problem = (
        when(~was_in_scope, "never_reported")
        .when(~is_in_scope, "left_scope")
        .when(col("count_then") != col("count_now"), "count_changed")
    )
    return (
        scope_flags.filter(col("activity_nr") <= bookmark)
        .join(counts, "activity_nr", "left")
        .select(
            "activity_nr",
            problem.alias("problem"),
            when(was_in_scope, or_zero("count_then")).alias("reported_violations"),
            when(is_in_scope, or_zero("count_now")).alias("current_violations"),
        )
        .filter(col("problem").isNotNull())
    )
