"""Viterbi steps for repairing a sequence of turns to match system?, (user, assistant)+.

Each turn is encoded as one symbol: ``s``, ``u``, ``a`` or ``o`` (other) for its role, uppercase if
its text is truncated, or ``x`` if it must be deleted. A cost vector holds the cost of repairing the
rest of a conversation from each state. Vectors that differ only by a constant produce the same
edits, so they share an ID. Only a few dozen are reachable, so all transitions are precomputed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

SYMBOLS = "suaoSUAOx"
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# ID of the cost vector at the end of a conversation.
CLOSING = 0


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert - 1, self.truncated) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Move(NamedTuple):
    """One-letter edit codes, the role each edit assigns, the total cost and the resulting state."""

    edits: str
    roles: tuple[str | None, ...]
    cost: int
    state: int

    def then(self, edit: str, role: str | None, cost: int, state: int) -> "Move":
        """Return a copy of this move with one edit appended."""
        return Move(self.edits + edit, (*self.roles, role), self.cost + cost, state)


class Trellis:
    """Maps a turn and the cost vector after it to the preceding vector and best move per state."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._closings = [
            next(
                move
                for move in self._insertions(state)
                if move.state in (START, AFTER_ASSISTANT)
            )
            for state in STATES
        ]
        self.vectors = [tuple(move.cost for move in self._closings)]
        self._before: dict[tuple[int, str], int] = {}
        self._best: dict[tuple[int, str], list[Move]] = {}
        id_by_vector = {self.vectors[CLOSING]: CLOSING}
        for vector_id, next_costs in enumerate(self.vectors):
            for symbol in SYMBOLS:
                # No move's edits are a prefix of another's, so breaking ties per move also gives
                # the lexicographically smallest edit sequence overall.
                best_by_state = [
                    min(
                        (m.cost + next_costs[m.state], m)
                        for m in self._moves(state, symbol)
                    )
                    for state in STATES
                ]
                vector = tuple(
                    total - best_by_state[START][0] for total, _ in best_by_state
                )
                if vector not in id_by_vector:
                    id_by_vector[vector] = len(id_by_vector)
                    self.vectors.append(vector)
                self._before[vector_id, symbol] = id_by_vector[vector]
                self._best[vector_id, symbol] = [move for _, move in best_by_state]

    def backward(self, symbols: str, end_id: int) -> list[int]:
        """Return the ID of the cost vector before each turn, followed by ``end_id``."""
        vector_ids = [end_id]
        for symbol in reversed(symbols):
            vector_ids.append(self._before[vector_ids[-1], symbol])
        return vector_ids[::-1]

    def rerun(
        self, symbols: str, end_id: int, assumed_end_id: int, cached_start_id: int
    ) -> int:
        """Recompute the ID of the cost vector before the turns, working backward from ``end_id``.

        ``cached_start_id`` is the result of an earlier pass from ``assumed_end_id``. It is returned
        as soon as both passes reach the same vector ID, since their remaining steps are identical.
        """
        for symbol in reversed(symbols):
            if end_id == assumed_end_id:
                return cached_start_id
            end_id = self._before[end_id, symbol]
            assumed_end_id = self._before[assumed_end_id, symbol]
        return end_id

    def trace(self, symbols: str, end_id: int, state: int) -> list[Move]:
        """Return each turn's move on the minimum-cost path from ``state``, with ties by edits."""
        moves = []
        for symbol, vector_id in zip(
            symbols, self.backward(symbols, end_id)[1:], strict=True
        ):
            moves.append(self._best[vector_id, symbol][state])
            state = moves[-1].state
        return moves

    def closing(self, state: int) -> Move:
        """Return the insertions needed to complete a conversation that ends in ``state``."""
        return self._closings[state]

    def _insertions(self, state: int) -> Iterator[Move]:
        """Yield moves with zero, one and two insertions. A third would repeat the first's state."""
        move = Move("", (), 0, state)
        for _ in range(3):
            yield move
            role, next_state = _due(move.state)
            move = move.then("I", role, self._costs.insert, next_state)

    def _moves(self, state: int, symbol: str) -> Iterator[Move]:
        truncation_penalty = self._costs.truncated * symbol.isupper()
        for move in self._insertions(state):
            role, next_state = _due(move.state)
            yield move.then("D", None, self._costs.delete, move.state)
            if symbol != "x":
                yield move.then(
                    "R", role, truncation_penalty + self._costs.rerole, next_state
                )
            if symbol.lower() == role[0]:
                yield move.then("K", None, truncation_penalty, next_state)
            if symbol.lower() == "s" and move.state == START:
                yield move.then("K", None, truncation_penalty, AFTER_SYSTEM)


def _due(state: int) -> tuple[str, int]:
    """Return the next expected role and the state it leads to."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )
