"""Penalty distributions and changes to penalties after issuance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    months_between,
    percentile_approx,
    sequence,
    struct,
    trunc,
    when,
)

from sitewarden.functions.common import amount_or_zero
from sitewarden.plans.citations import with_section
from sitewarden.schemas import CITATION_KEY

# Sort order for a citation's events. Columns after the first are deterministic tie-breakers.
EVENT_ORDER = ["hist_date", "load_dt", "hist_event", "hist_penalty"]


def citation_outcomes(events: DataFrame) -> DataFrame:
    """Compute each citation's latest status and the reduction from its first to last penalty."""
    history = events.select(*CITATION_KEY, *EVENT_ORDER).dropna(
        subset=[*CITATION_KEY, "hist_date"]
    )
    event = struct(*EVENT_ORDER)
    penalty_event = when(col("hist_penalty").isNotNull(), event)
    return (
        history.distinct()
        .groupBy(*CITATION_KEY)
        .agg(
            count("*").alias("event_count"),
            F.max(event)["hist_event"].alias("last_event"),
            F.max("hist_date").alias("last_date"),
            datediff(F.max("hist_date"), F.min("hist_date")).alias("days_open"),
            F.min(penalty_event)["hist_penalty"].alias("first_penalty"),
            F.max(penalty_event)["hist_penalty"].alias("last_penalty"),
        )
        .withColumn("reduction", col("first_penalty") - col("last_penalty"))
    )


def penalties_at_quarter_end(events: DataFrame) -> DataFrame:
    """Compute citation counts and the total penalty in effect as of each quarter end.

    To avoid replicating citations into every later quarter, each contributes only its quarterly
    delta, and the running total is computed over one row per quarter.
    """
    quarter = trunc("hist_date", "quarter").alias("quarter")
    snapshots = (
        events.dropna(subset=[*CITATION_KEY, "hist_date", "hist_penalty"])
        .groupBy(*CITATION_KEY, quarter)
        .agg(F.max(struct(*EVENT_ORDER))["hist_penalty"].alias("now"))
        .withColumn(
            "was", lag("now").over(Window.partitionBy(*CITATION_KEY).orderBy("quarter"))
        )
    )
    current_penalty = col("now")
    previous_penalty = col("was")
    deltas = snapshots.groupBy("quarter").agg(
        count_if(previous_penalty.isNull()).alias("citations"),
        F.sum(current_penalty - coalesce(previous_penalty, lit(0))).alias("penalty"),
        (count_if(current_penalty == 0) - count_if(previous_penalty == 0)).alias(
            "zeros"
        ),
    )
    quarter_window = Window.orderBy("quarter")
    months_to_next = months_between(
        lead("quarter").over(quarter_window), "quarter"
    ).cast("int")
    totals = deltas.select(
        "quarter",
        coalesce(months_to_next, lit(3)).alias("span"),
        F.sum("citations").over(quarter_window).alias("citations"),
        amount_or_zero(F.sum("penalty").over(quarter_window)).alias("standing_penalty"),
        F.sum("zeros").over(quarter_window).alias("zero_citations"),
    )
    return totals.withColumn(
        "months", explode(sequence(lit(3), "span", lit(3)))
    ).select(
        date_sub(add_months("quarter", col("months")), 1).alias("quarter_end"),
        "citations",
        "standing_penalty",
        "zero_citations",
    )


def estimate_penalty_quantiles(
    violations: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate initial penalty quantiles per section and violation type with mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "initial_penalty", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        with_section(violations.filter(col("initial_penalty") > 0))
        .groupBy("section", "viol_type")
        .agg(
            count("*").alias("penalties"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
