"""Repair the turn structure of conversations of any length with minimum-cost edits.

Viterbi search is sequential, but its cost vectors converge quickly regardless of the initial vector
(see Maleki et al., "Parallelizing Dynamic Programming Through Rank Convergence"). Each conversation
is therefore split into chunks whose backward passes run in parallel, each speculating that it is
the last chunk. Fix-up passes rerun each chunk from the vector its successor actually computed,
until the old and new vectors differ only by a constant. Once the costs have converged, every chunk
traces its edits.

The speculation always holds for a single-chunk conversation, which needs no fix-up pass and is
shuffled once. Only one symbol per turn is sent to Python; the texts stay in Spark.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    lag,
    left,
    lit,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from sitewarden.llm.corpus import text_or_empty
from sitewarden.llm.tasks import Columns, add_columns, map_batches
from sitewarden.llm.turn_trellis import CLOSING, START, STATES, EditCosts, Trellis
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.keys import find_skewed_keys
from sitewarden.operators.sequences import assign_range_blocks, in_sequence
from sitewarden.workspace import (
    Stage,
    materialize_as_table,
    materialize_measuring,
    staging_area,
)

METRIC_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_CHUNK_KEYS = ["conversation", "part"]
_TRACE_SCHEMA = "cost long, audit string, steps array<struct<edit: string, place: int, role: string>>"
_SYMBOLS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class RepairResult:
    """Traced chunks returned by :func:`repair_conversations`.

    ``whole`` holds single-chunk conversations, and ``parts`` holds the chunks of longer ones.
    """

    whole: DataFrame
    parts: DataFrame

    def edits(self) -> DataFrame:
        """Return one row per edit: ``conv_id, step, edit, turn, role, text, fault``.

        ``edit`` is ``K`` (keep), ``R`` (relabel), ``D`` (delete) or ``I`` (insert), and ``role`` is
        the role after the edit. ``step`` increases within a conversation but is not consecutive.
        An inserted turn has a null ``turn`` and an empty text.
        """
        exploded = self.whole.union(self.parts).select(
            "conv_id", "part", posexplode("edits")
        )
        step = shiftleft("part", 32) + col("pos")
        return exploded.select("conv_id", step.alias("step"), "col.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations: ``conv_id, step, role, text``."""
        return (
            self.edits()
            .filter(col("edit") != "D")
            .select("conv_id", "step", "role", "text")
        )

    def audit(self) -> DataFrame:
        """Return one audit row per conversation.

        The columns are ``conv_id``, the ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256``.
        ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions
        between adjacent turns. ``audit`` is the sequence of edit codes. The digest covers the
        repaired ``role:text`` lines. It must be computed sequentially, so the chunks of a long
        conversation stream through one task, which retains only the audit data.
        """
        retained = F.filter("edits", lambda edit: edit["edit"] != "D")
        lines = transform(
            retained, lambda edit: concat(edit["role"], lit(":"), edit["text"])
        )
        transcript = array_join(lines, "\n").cast("binary").alias("transcript")
        summary_cols = ["conv_id", *METRIC_COLUMNS, "audit"]
        short_audit = self.whole.select(
            *summary_cols, sha2(transcript, 256).alias("repaired_sha256")
        )
        sorted_parts = (
            self.parts.select(*summary_cols, "part", transcript)
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        schema = ", ".join(map(" ".join, short_audit.dtypes))
        return short_audit.union(map_batches(sorted_parts, _merge_parts, schema))


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    chunk_turns: int = 256,
    local_passes: int = 2,
) -> RepairResult:
    """Repair each conversation into an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id, turn, role, text``. Roles are identified by their first letter. A
    turn's fault is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (same
    role and text as an earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    Blank and duplicate turns must be deleted. Any other turn may be kept, relabelled or deleted,
    and empty turns may be inserted. Cost ties go to the repair whose edit codes sort first.

    Turns are ordered by number (nulls first), then role, then text. A null role or text is treated
    as empty, null ids form one conversation, and a repeated row is a duplicate. Texts are read in
    full, other columns are ignored, and empty input returns no rows.

    The last two parameters only affect performance. ``chunk_turns`` is the maximum number of turns
    per chunk. Each fix-up pass propagates a change by one chunk. If the costs have not converged
    after ``local_passes`` passes, for example in a long run of faulty turns, the next pass uses
    vectors propagated across all chunks.
    """
    trellis = Trellis(costs)
    normalized = turns.select(
        "conv_id",
        # Wrap the id in a struct to get a null-safe join key.
        struct("conv_id").alias("conversation"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    skewed_keys = materialize_as_table(
        find_skewed_keys(normalized, ["conversation"], chunk_turns)
    )
    short_chunks = _group_into_chunks(
        _partition_short_conversations(
            lookup_join(normalized, skewed_keys, "conversation", "left_anti")
        )
    )
    boundary_cols = {"after": lit(CLOSING), "state": lit(START), "is_last": lit(True)}
    short_traces = _trace_chunks(short_chunks.withColumns(boundary_cols), trellis)
    if skewed_keys.isEmpty():
        return RepairResult(short_traces, short_traces.limit(0))

    with staging_area(turns.sparkSession, "conversations") as stage:
        skewed_turns = stage(
            lookup_join(normalized, skewed_keys, "conversation", "left_semi")
        )
        chunks = stage(
            _group_into_chunks(
                _partition_long_conversations(skewed_turns, chunk_turns, stage)
            )
        )
        with_costs = _with_costs(
            chunks.select(*_CHUNK_KEYS, "symbols"), trellis, local_passes, stage
        )
        with_states = chunks.join(
            _with_states(with_costs, trellis, stage).drop("symbols"), _CHUNK_KEYS
        )
        return RepairResult(
            short_traces, materialize_as_table(_trace_chunks(with_states, trellis))
        )


def _partition_short_conversations(turns: DataFrame) -> DataFrame:
    """Add ``position``, ``previous``, ``seen`` and ``part`` to the turns of short conversations."""
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "seen")
    flagged = turns.repartition("conv_id").withColumn(
        "seen", row_number().over(duplicate_window) > 1
    )
    return flagged.withColumns(
        {
            "position": row_number().over(turn_window),
            "previous": lag(struct("turn", "role")).over(turn_window),
            "part": lit(0).cast("long"),
        }
    )


def _partition_long_conversations(
    staged_turns: DataFrame, chunk_turns: int, stage: Stage
) -> DataFrame:
    """Add ``position``, ``previous``, ``seen`` and ``part`` to the turns of long conversations.

    Turns are range-partitioned so that each task handles only one range of a conversation.
    """
    # The staged file name and row index distinguish duplicate rows and are stable across retries.
    sort_key = struct(
        "turn", "role", "text", "_metadata.file_name", "_metadata.row_index"
    )
    key_cols = ["conversation"]
    blocks = assign_range_blocks(
        staged_turns.select(*key_cols, sort_key.alias("row")), key_cols, "row", stage
    )
    ordered = in_sequence(
        blocks, key_cols, "row", col("block"), struct("row.turn", "row.role")
    )
    content_key = struct("conversation", "row.role", sha2("row.text", 256)).alias(
        "content"
    )
    columns = (
        "conversation.conv_id",
        "row.turn",
        "row.role",
        "row.text",
        "position",
        "previous",
    )
    numbered = stage(ordered.select(*columns, content_key))
    duplicates = (
        numbered.groupBy("content")
        .agg(F.min("position").alias("first"), count("*").alias("times"))
        .filter(col("times") > 1)
    )
    return lookup_join(numbered, duplicates, "content").withColumns(
        {
            "seen": col("position") > coalesce("first", "position"),
            "part": expr(f"(position - 1) div {chunk_turns}"),
        }
    )


def _group_into_chunks(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per chunk with its sorted ``turns``, ``symbols`` and fault counts."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    role_initial = left("role", lit(1))
    role_code = when(role_initial.isin("s", "u", "a"), role_initial).otherwise("o")
    symbol = (
        when(col("fault").isNull(), role_code)
        .when(col("fault") == "truncated", translate(role_code, "suao", "SUAO"))
        .otherwise("x")
    )
    role_transition = concat(left("previous.role", lit(1)), role_initial)
    gap_size = col("turn").cast("decimal(20)") - col("previous.turn") - 1
    turn = struct("position", symbol.alias("symbol"), "turn", "role", "text", "fault")
    return (
        turns.withColumn("fault", fault)
        .groupBy("conv_id", "part")
        .agg(
            F.sum(greatest(gap_size, lit(0))).try_cast("long").alias("gaps"),
            *[
                count_if(col("fault") == name).alias(name)
                for name in METRIC_COLUMNS[1:4]
            ],
            count_if(~role_transition.isin("su", "ua", "au")).alias("illegal"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .withColumn("conversation", struct("conv_id"))
        .withColumn("symbols", array_join("turns.symbol", ""))
    )


def _with_costs(
    chunks: DataFrame, trellis: Trellis, local_passes: int, stage: Stage
) -> DataFrame:
    """Add the converged cost vector at the end of each chunk (``after``) and an ``is_last`` flag."""

    def run_speculative_pass(symbols: pa.Array) -> Columns:
        return [
            [trellis.backward(sequence, CLOSING)[0] for sequence in symbols.to_pylist()]
        ]

    def run_fixup_pass(*columns: pa.Array) -> Columns:
        return [list(map(trellis.rerun, *[column.to_pylist() for column in columns]))]

    def build_transition_tables(*columns: pa.Array) -> Columns:
        vector_ids = range(len(trellis.vectors))
        runs = zip(*[column.to_pylist() for column in columns], strict=True)
        return [
            [
                [trellis.rerun(sequence, after, *run) for after in vector_ids]
                for sequence, *run in runs
            ]
        ]

    speculative = chunks.withColumn("after", lit(CLOSING))
    chunks = stage(
        add_columns(speculative, ["symbols"], run_speculative_pass, "before int")
    )
    for pass_index in itertools.count():
        start_vectors = chunks.select(*_CHUNK_KEYS, "before")
        if pass_index == local_passes:
            input_cols = ["symbols", "after", "before"]
            transitions = add_columns(
                chunks, input_cols, build_transition_tables, "table array<int>"
            )
            start_vectors = _propagate_across_chunks(transitions, 1, CLOSING, stage)
        corrected = (
            _with_neighbour(chunks, start_vectors, 1)
            .withColumnsRenamed({"after": "assumed", "before": "found"})
            .withColumn("after", coalesce("neighbour", lit(CLOSING)))
            .withColumn("is_last", col("neighbour").isNull())
        )
        chunks, changed_count = materialize_measuring(
            add_columns(
                corrected,
                ["symbols", "after", "assumed", "found"],
                run_fixup_pass,
                "before int",
            ),
            count_if(col("before") != col("found")),
            keep=stage,
        )
        chunks = chunks.drop("assumed", "found", "neighbour")
        if not changed_count:
            return chunks.drop("before")


def _with_states(chunks: DataFrame, trellis: Trellis, stage: Stage) -> DataFrame:
    """Add each chunk's entry ``state`` on the minimum-cost path."""

    def build_transition_tables(symbols: pa.Array, end_vectors: pa.Array) -> Columns:
        runs = zip(symbols.to_pylist(), end_vectors.to_pylist(), strict=True)
        return [
            [[trellis.trace(*run, state)[-1].state for state in STATES] for run in runs]
        ]

    transitions = add_columns(
        chunks, ["symbols", "after"], build_transition_tables, "table array<int>"
    )
    with_entry_state = _with_neighbour(
        chunks, _propagate_across_chunks(transitions, -1, START, stage), -1
    )
    return with_entry_state.withColumn("state", coalesce("neighbour", lit(START))).drop(
        "neighbour"
    )


def _propagate_across_chunks(
    chunks: DataFrame, offset: int, initial: int, stage: Stage
) -> DataFrame:
    """Resolve each chunk's output from its ``table``, which maps every possible input to an output.

    A chunk's input is the output of the chunk at ``part + offset``, or ``initial`` if there is
    none. Tables are composed by recursive doubling until every output is independent of its input.
    """
    transitions = chunks.select(*_CHUNK_KEYS, "table")
    is_unresolved = array_min("table") != array_max("table")
    while True:
        transitions, unresolved_count = materialize_measuring(
            transitions, count_if(is_unresolved), keep=stage
        )
        if not unresolved_count:
            return transitions.select(*_CHUNK_KEYS, col("table")[0])
        inputs = coalesce("neighbour", array_repeat(lit(initial), size("table")))
        composed = transform(inputs, lambda value: get("table", value)).alias("table")
        transitions = _with_neighbour(transitions, transitions, offset).select(
            *_CHUNK_KEYS, composed
        )
        offset *= 2


def _with_neighbour(chunks: DataFrame, values: DataFrame, offset: int) -> DataFrame:
    """Add the value of the chunk at ``part + offset`` as ``neighbour``, or null if there is none."""
    shifted = values.toDF(*_CHUNK_KEYS, "neighbour").withColumn(
        "part", col("part") - offset
    )
    return chunks.join(shifted, _CHUNK_KEYS, "left")


def _trace_chunks(chunks: DataFrame, trellis: Trellis) -> DataFrame:
    def build_edit(step: Column) -> Column:
        turn = get("turns", step["place"])
        return struct(
            step["edit"].alias("edit"),
            turn["turn"].alias("turn"),
            coalesce(step["role"], turn["role"]).alias("role"),
            coalesce(turn["text"], lit("")).alias("text"),
            turn["fault"].alias("fault"),
        )

    input_cols = ["symbols", "after", "state", "is_last"]
    traced = add_columns(
        chunks,
        input_cols,
        partial(_trace_batch, trellis),
        _TRACE_SCHEMA,
        _SYMBOLS_PER_BATCH,
    )
    edits = transform("steps", build_edit).alias("edits")
    return traced.select("conv_id", "part", *METRIC_COLUMNS, "audit", edits)


def _trace_batch(trellis: Trellis, *columns: pa.Array) -> Columns:
    costs, audits, steps = [], [], []
    for symbols, after, state, is_last in zip(
        *[c.to_pylist() for c in columns], strict=True
    ):
        moves = trellis.trace(symbols, after, state)
        if is_last:
            moves.append(trellis.closing(moves[-1].state))
        costs.append(sum(move.cost for move in moves))
        audits.append("".join(move.edits for move in moves))
        steps.append(
            [
                (edit, None if edit == "I" else turn_index, role)
                for turn_index, move in enumerate(moves)
                for edit, role in zip(move.edits, move.roles, strict=True)
            ]
        )
    return costs, audits, steps


def _merge_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for conv_id, parts in itertools.groupby(chunks, lambda chunk: chunk["conv_id"]):
        totals, audit, digest, separator = (
            dict.fromkeys(METRIC_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in parts:
            totals = {name: total + (part[name] or 0) for name, total in totals.items()}
            audit.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        yield [
            [value]
            for value in (conv_id, *totals.values(), "".join(audit), digest.hexdigest())
        ]
