"""Wording history of rule paragraphs (SCD Type 2) and point-in-time lookups for citations.

Rows are reduced to daily granularity before being sorted or collected per page or paragraph. Group
sizes are therefore bounded by the date range, regardless of how often a page is fetched or how
many pages contain a paragraph.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lag,
    lead,
    lit,
    months_between,
    posexplode,
    sequence,
    struct,
    to_date,
    trunc,
    when,
)

from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.versions import get_latest_records
from sitewarden.plans.catalog import RULE_KEY
from sitewarden.plans.citations import with_paragraph
from sitewarden.plans.federal_rules import parse_page_versions
from sitewarden.schemas import CITATION_KEY
from sitewarden.workspace import materialize_as_table


def build_wording_history(pages: DataFrame) -> DataFrame:
    """Return each paragraph's source and text per validity period ``[valid_from, valid_to)``.

    A page's effective version on a given day is its latest fetch with numbered blocks, so an error
    page does not expire any paragraphs. A paragraph's source (``url``, ``fetched_at``) is the
    latest effective fetch that contains it, with ties broken by the lowest URL. Periods never
    overlap, and the current period has a null ``valid_to``.
    """
    source_periods = materialize_as_table(_get_source_periods(pages))
    # Paragraphs without overlapping periods are already final and do not need another shuffle.
    non_overlapping = source_periods.filter(~col("contested")).drop("contested")
    periods = non_overlapping.unionByName(
        _resolve_overlapping_periods(source_periods.filter("contested"))
    )
    return periods.select(RULE_KEY, "valid_from", "valid_to", "source.*").drop("age")


def with_wording_at_citation(violations: DataFrame, history: DataFrame) -> DataFrame:
    """Return each violation with its rule text as of issuance, the current text and a status.

    The status is ``unknown`` if no page contained the rule on the issuance date, and otherwise
    ``removed``, ``reworded`` or ``unchanged``. All violations are joined to the current periods.
    Only those issued within the overall date range of the expired periods are also joined to them.
    """
    expired = history.filter(col("valid_to").isNotNull())
    min_valid_from, max_valid_to = expired.agg(
        F.min("valid_from"), F.max("valid_to")
    ).first()
    issued = col("issuance_date")
    in_expired_range = lit(False)
    if max_valid_to is not None:
        in_expired_range = (
            issued.isNotNull() & (issued >= min_valid_from) & (issued < max_valid_to)
        )

    columns = [*CITATION_KEY, "issuance_date", RULE_KEY]
    citations = with_paragraph(violations).select(*columns)
    enriched = _with_expired_wording(
        citations.filter(in_expired_range), expired
    ).unionByName(citations.filter(~in_expired_range), allowMissingColumns=True)
    current = history.filter(col("valid_to").isNull()).select(
        RULE_KEY, _period_struct().alias("now")
    )
    period_at_issuance = coalesce(
        "then", when(_is_in_period(issued, col("now")), col("now"))
    )
    joined = lookup_join(enriched, current, RULE_KEY).withColumn(
        "then", period_at_issuance
    )
    text_at_issuance = col("then.paragraph_text")
    current_text = col("now.paragraph_text")
    status = (
        when(col("then").isNull(), "unknown")
        .when(col("now").isNull(), "removed")
        .when(text_at_issuance.eqNullSafe(current_text), "unchanged")
        .otherwise("reworded")
    )
    return joined.select(
        *columns,
        "then.url",
        "then.fetched_at",
        text_at_issuance.alias("text_then"),
        current_text.alias("text_now"),
        status.alias("status"),
    )


def _with_expired_wording(citations: DataFrame, expired: DataFrame) -> DataFrame:
    """Add a ``then`` column with the expired period that covers the issuance date, or null.

    The join key is paragraph and month, so each violation has at most 31 candidate periods.
    """
    start_month = trunc("valid_from", "month")
    end_month = trunc("valid_to", "month")
    month_offset = explode(
        sequence(lit(0), months_between(end_month, start_month).cast("int"))
    )
    periods_by_month = (
        expired.withColumn("later", month_offset)
        .groupBy(RULE_KEY, add_months(start_month, col("later")).alias("month"))
        .agg(collect_list(_period_struct()).alias("periods"))
    )
    with_month = citations.withColumn("month", trunc("issuance_date", "month"))
    joined = lookup_join(with_month, periods_by_month, [RULE_KEY, "month"])
    matches = F.filter(
        "periods", lambda period: _is_in_period(col("issuance_date"), period)
    )
    return with_computed_columns(joined, then=get(matches, 0)).select(
        *citations.columns, "then"
    )


def _get_source_periods(pages: DataFrame) -> DataFrame:
    """Return the periods in which each fetch is a candidate ``source`` for a paragraph.

    The ``source`` struct that sorts first has the highest priority. A paragraph is flagged as
    ``contested`` if any two of its periods overlap.
    """
    versions = parse_page_versions(pages).withColumn(
        "valid_from", to_date("fetched_at")
    )
    next_fetch_date = lead("valid_from").over(
        Window.partitionBy("url").orderBy("valid_from")
    )
    period_cols = ["valid_from", "valid_to"]
    blocks = (
        get_latest_records(versions, ["url", "valid_from"], "fetched_at")
        .withColumn("valid_to", next_fetch_date)
        .select(
            "url",
            "fetched_at",
            *period_cols,
            posexplode("blocks").alias("pos", "block"),
        )
    )
    age = (lit("1970-01-01").cast("timestamp_ntz") - col("fetched_at")).alias("age")
    source = F.min(struct(age, "url", "fetched_at", "pos", "block.paragraph_text"))
    paragraph_window = Window.partitionBy(RULE_KEY)
    end_date_window = paragraph_window.orderBy(asc_nulls_last("valid_to"), "valid_from")
    next_from, next_to = (lead(name).over(end_date_window) for name in period_cols)
    overlaps = coalesce(next_from < col("valid_to"), next_from.isNotNull())
    # When periods share an end date, truncate each one at the start of the next.
    truncated_end = when(next_to.eqNullSafe(col("valid_to")), next_from)
    return (
        blocks.filter(col("valid_from").isNotNull())
        .groupBy(f"block.{RULE_KEY}", *period_cols)
        .agg(source.dropFields("pos").alias("source"))
        .withColumns(
            {"contested": overlaps, "valid_to": coalesce(truncated_end, "valid_to")}
        )
        .withColumn("contested", bool_or("contested").over(paragraph_window))
    )


def _resolve_overlapping_periods(source_periods: DataFrame) -> DataFrame:
    """Split overlapping periods into disjoint ones, each with its highest-priority ``source``."""
    boundaries = source_periods.select(
        RULE_KEY, explode(array_compact(array("valid_from", "valid_to"))).alias("day")
    )
    boundaries_by_rule = boundaries.groupBy(RULE_KEY).agg(
        collect_set("day").alias("days")
    )
    active_sources = lookup_join(source_periods, boundaries_by_rule, RULE_KEY).select(
        RULE_KEY,
        explode(F.filter("days", lambda day: _is_in_period(day))).alias("day"),
        "source",
    )
    start_date_window = Window.partitionBy(RULE_KEY).orderBy("valid_from")
    return (
        active_sources.unionByName(boundaries, allowMissingColumns=True)
        .groupBy(RULE_KEY, col("day").alias("valid_from"))
        .agg(F.min("source").alias("source"))
        .withColumn(
            "goes_on", col("source").eqNullSafe(lag("source").over(start_date_window))
        )
        .filter(~col("goes_on"))
        .withColumn("valid_to", lead("valid_from").over(start_date_window))
        .filter(col("source").isNotNull())
        .drop("goes_on")
    )


def _period_struct() -> Column:
    return struct("valid_from", "valid_to", "url", "fetched_at", "paragraph_text")


def _is_in_period(day: Column, period: Column | None = None) -> Column:
    period = struct("valid_from", "valid_to") if period is None else period
    return (period["valid_from"] <= day) & coalesce(day < period["valid_to"], lit(True))
