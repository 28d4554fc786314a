"""The timeline of each inspection, from the accident through its citations to settlements."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    stack,
    struct,
    when,
)

from sitewarden.functions.common import amount_or_zero
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import find_skewed_keys
from sitewarden.operators.partitions import get_partition_count
from sitewarden.operators.sequences import assign_range_blocks, in_sequence
from sitewarden.plans.accidents import get_current_accidents
from sitewarden.plans.inspections import current_inspections, filter_by_inspections
from sitewarden.plans.penalties import EVENT_ORDER
from sitewarden.schemas import CITATION_KEY
from sitewarden.workspace import materialize_as_table

# Entry kinds, in the order used to sort entries with the same date.
ENTRY_KINDS = ["accident", "opened", "closed", "cited", "history", "due"]

_CASE_KEY = ["activity_nr"]


def case_timeline(
    inspections: DataFrame,
    violations: DataFrame,
    events: DataFrame,
    accidents: DataFrame,
    injuries: DataFrame,
    crowded_above: int = 100_000,
    entries_per_task: int = 250_000,
) -> DataFrame:
    """Return each inspection's dated entries with ``step`` and the resulting ``standing_penalty``.

    ``standing_penalty`` sums the latest known amount of each citation. It is a running total of
    per-entry deltas, so no step has to read the other citations. Skewed inspections, with more than
    ``crowded_above`` entries, are sorted and summed in blocks across tasks. The partition count
    scales with the data, so each task sorts at most roughly ``entries_per_task`` entries.
    """

    def get_num_partitions(df: DataFrame) -> int:
        return get_partition_count(df.sparkSession, df.count(), entries_per_task)

    entries = materialize_as_table(
        _build_entries(inspections, violations, events, accidents, injuries)
    )
    skewed_keys = materialize_as_table(
        find_skewed_keys(entries, _CASE_KEY, crowded_above)
    )
    num_partitions = get_num_partitions(entries)
    if skewed_keys.isEmpty():
        return _sequence_entries(entries.repartition(num_partitions, *_CASE_KEY))
    non_skewed_entries = lookup_join(
        entries, skewed_keys, _CASE_KEY, "left_anti"
    ).repartition(num_partitions, *_CASE_KEY)
    skewed_entries = materialize_as_table(
        lookup_join(entries, skewed_keys, _CASE_KEY, "left_semi")
    )
    block_tasks = get_num_partitions(skewed_entries)
    blocks = assign_range_blocks(skewed_entries, _CASE_KEY, "entry", blocks=block_tasks)
    return _sequence_entries(non_skewed_entries).union(
        _sequence_entries(blocks, col("block"), block_tasks)
    )


def _build_entries(
    inspections: DataFrame,
    violations: DataFrame,
    events: DataFrame,
    accidents: DataFrame,
    injuries: DataFrame,
) -> DataFrame:
    """Build ``entry`` structs that are unique per ``activity_nr`` and sort chronologically."""

    def unpivot_dates(**dates: str) -> Column:
        pairs = [
            value for kind, name in dates.items() for value in (lit(kind), col(name))
        ]
        return stack(lit(len(dates)), *pairs).alias("entry_kind", "entry_date")

    cases = current_inspections(inspections, "open_date", "close_conf_date")
    links = injuries.select(
        col("rel_insp_nr").alias("activity_nr"), "summary_nr"
    ).distinct()
    linked_accidents = lookup_join(
        links, get_current_accidents(accidents, "event_date"), "summary_nr", "inner"
    )
    citations = (
        violations.dropna(subset=CITATION_KEY)
        .groupBy(*CITATION_KEY)
        .agg(
            F.min("issuance_date").alias("issued"),
            F.max("abate_date").alias("due"),
            F.max("initial_penalty").alias("amount"),
        )
        .select(*CITATION_KEY, "amount", unpivot_dates(cited="issued", due="due"))
        .withColumn("amount", when(col("entry_kind") == "cited", col("amount")))
    )
    history = (
        events.select(*CITATION_KEY, *EVENT_ORDER)
        .dropna(subset=CITATION_KEY)
        .distinct()
    )
    sources = [
        linked_accidents.select(
            "activity_nr", "summary_nr", unpivot_dates(accident="event_date")
        ),
        cases.select(
            "activity_nr", unpivot_dates(opened="open_date", closed="close_conf_date")
        ),
        citations,
        history.select("*", unpivot_dates(history="hist_date")).withColumnRenamed(
            "hist_penalty", "amount"
        ),
    ]
    entry = struct(
        "entry_date",
        array_position(lit(ENTRY_KINDS), col("entry_kind")).alias("kind_nr"),
        *["entry_kind", "summary_nr", "citation_id", "load_dt", "hist_event", "amount"],
    )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
    entries = combined.dropna(subset="entry_date").select(
        "activity_nr", entry.alias("entry")
    )
    return filter_by_inspections(entries, inspections.select("activity_nr").distinct())


def _sequence_entries(
    entries: DataFrame, block: Column | None = None, block_tasks: int | None = None
) -> DataFrame:
    sequence_by_entry = partial(
        in_sequence, order="entry", block=block, block_tasks=block_tasks
    )
    amount = col("entry.amount")
    # Entries without an amount have a zero delta and are excluded from their citation's sequence.
    keyed = entries.withColumn(
        "priced", when(amount.isNotNull(), col("entry.citation_id"))
    )
    delta = coalesce(amount - coalesce("previous", lit(0)), lit(0))
    deltas = sequence_by_entry(keyed, [*_CASE_KEY, "priced"], value=amount).select(
        *entries.columns, delta.alias("change")
    )
    return sequence_by_entry(deltas, _CASE_KEY, standing=col("change")).select(
        "activity_nr",
        col("position").alias("step"),
        *[
            "entry.entry_date",
            "entry.entry_kind",
            "entry.summary_nr",
            "entry.citation_id",
        ],
        *["entry.hist_event", "entry.amount"],
        amount_or_zero("standing").alias("standing_penalty"),
    )
