"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from sitewarden.llm import conversation_repair
from sitewarden.llm.conversation_repair import repair_conversations
from sitewarden.llm.turn_trellis import CLOSING, START, SYMBOLS, EditCosts, Trellis
from tests.support import assert_same_rows, rows_of, stored_rows

CHEAP_INSERTS = EditCosts(rerole=2, delete=3, insert=1, truncated=2)


def find_min_cost_repair(turns, costs):
    """Return (cost, audit, repaired turns) by best-first search over (role, text, fault) edits."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, pos, initials, repaired = heapq.heappop(queue)
        if (pos, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        visited.add((pos, initials[-1:]))
        options = [("I", costs.insert, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            role, text, fault = turns[pos]
            options.append(("D", costs.delete, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                options.append(("K", penalty, [(role, text)]))
                options += [
                    ("R", penalty + costs.rerole, [(r, text)])
                    for r in ("user", "assistant")
                ]
        for edit, edit_cost, added in options:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            next_pos = pos + (edit != "I")
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    next_pos,
                    next_initials,
                    (*repaired, *added),
                ),
            )


def compute_expected_audits(rows, costs=EditCosts()):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns = []
        for *_, role, text in sorted(conv_rows):
            stripped = text.strip(" \t\n\v\f\r")
            fault = None if stripped.endswith(tuple(".!?")) else "truncated"
            fault = (
                "duplicate" if (role, text) in [turn[:2] for turn in turns] else fault
            )
            turns.append((role, text, fault if stripped else "blank"))
        turn_numbers = {turn for has_number, turn, *_ in conv_rows if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            [fault for *_, fault in turns].count, ("blank", "duplicate", "truncated")
        )
        transitions = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
        illegal_transitions = sum(
            pair not in ("su", "ua", "au") for pair in transitions
        )
        cost, audit, repaired = find_min_cost_repair(turns, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(("part", "fault", "cost", "conversation"), lit("x"))
    )


def generate_malformed_rows(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    edge_cases = [
        None,
        "",
        " \n",
        "Same.",
        "Same.",
        "cut of",
        "Fine?\t\r",
        "\xa0",
        "Ünï 𝒳!",
    ]
    rows = []
    for conv_id in [None, *range(40)]:
        n_turns = rng.choice([1, 2, 3, 3, 4, 9, 30])
        for index in range(n_turns):
            turn = rng.choice([index] * 6 + [None, -7, rng.randrange(n_turns), 2**40])
            text = rng.choice([f"Turn {index}."] * 12 + edge_cases)
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return [
        *rows,
        (50, 0, "user", "long " * 400_000 + "."),
        (50, 1, "assistant", "Yes."),
    ]


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS, EditCosts(0, 1, 1, 0)])
def test_short_sequences_get_min_cost_audit_with_lexicographic_tie_break(costs):
    trellis = Trellis(costs)
    faults = {"x": "blank", **dict.fromkeys("SUAO", "truncated")}
    for length in range(1, 5):
        for symbols in map("".join, itertools.product(SYMBOLS, repeat=length)):
            turns = [(symbol.lower(), "", faults.get(symbol)) for symbol in symbols]
            moves = trellis.trace(symbols, CLOSING, START)
            moves.append(trellis.closing(moves[-1].state))
            actual = sum(move.cost for move in moves), "".join(
                move.edits for move in moves
            )
            assert actual == find_min_cost_repair(turns, costs)[:2]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("user", "Hello."),
    ]
    turns += [("user", None), ("user", "And then")]
    rows = [(1, 2 * index, *turn) for index, turn in enumerate(turns)]
    repair = repair_conversations(make_conversations_df(spark, rows))
    assert rows_of(repair.audit())[0][:-1] == (1, 5, 1, 1, 1, 4, 7, "KKDRDD")
    assert rows_of(repair.turns(), "step", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (3, "assistant", "Hello."),
    ]
    faults = rows_of(repair.edits().filter("edit = 'D'"), "turn", "fault")
    assert faults == [(4, "duplicate"), (8, "blank"), (10, "truncated")]


@pytest.mark.parametrize(
    ("costs", "chunk_turns"), [(EditCosts(), 256), (EditCosts(), 2), (CHEAP_INSERTS, 5)]
)
def test_malformed_row_repair_is_independent_of_chunk_size(spark, costs, chunk_turns):
    rows = generate_malformed_rows(chunk_turns)
    expected = list(compute_expected_audits(rows, costs))
    repair = repair_conversations(
        make_conversations_df(spark, rows), costs, chunk_turns
    )
    assert_same_rows(repair.audit(), expected)

    lines = defaultdict(list)
    for conv_id, _, role, text in rows_of(repair.turns()):
        lines[conv_id].append(f"{role}:{text}")
    for conv_id, *_, digest in expected:
        assert hashlib.sha256("\n".join(lines[conv_id]).encode()).hexdigest() == digest


@pytest.mark.parametrize(("ending", "most_passes"), [(".", 2), ("", 20)])
def test_long_conversation_is_repaired_within_pass_limit(
    spark, monkeypatch, ending, most_passes
):
    # Without terminal punctuation, all middle turns are deleted and no vector converges.
    middle = [
        (1, n, ("user", "assistant")[n % 2], f"Turn {n}{ending}") for n in range(1, 599)
    ]
    rows = [(1, 0, "user", "First?"), *middle, (1, 599, "assistant", "Last.")]
    materialize_spy = Mock(wraps=conversation_repair.materialize_measuring)
    monkeypatch.setattr(conversation_repair, "materialize_measuring", materialize_spy)
    repair = repair_conversations(make_conversations_df(spark, rows), chunk_turns=9)
    assert repair.parts.count() == 67
    assert materialize_spy.call_count <= most_passes
    assert_same_rows(repair.audit(), compute_expected_audits(rows))


def test_sample_conversations_match_reference_audits(spark, data_root):
    rows = [
        tuple(row.values())
        for row in stored_rows(data_root / "sf0.01", "conversations")
    ]
    assert_same_rows(
        repair_conversations(make_conversations_df(spark, rows)).audit(),
        compute_expected_audits(rows),
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(make_conversations_df(spark, []))
    assert repair.audit().collect() == repair.edits().collect() == []
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)
