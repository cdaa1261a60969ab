"""Find the minimum-cost edits that repair the role sequence of a conversation segment, using the Viterbi algorithm.

A conversation is valid if it is empty, or if it has an optional system turn followed by user/assistant
pairs. Each row is encoded as a *symbol*: s, u or a for its role, or o for any other role, in uppercase
if its text is truncated. Blank and duplicate rows are encoded as b and d and must be deleted.

A *cost vector* packs the minimum remaining cost from each state into the bytes of an integer, normalized
by subtracting the smallest. Costs that differ only by a constant share a vector, so few distinct vectors exist.
"""

import functools
from collections.abc import Iterator, Sequence

START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
BLANK, DUPLICATE = "b", "d"

# Delete, Insert, Keep and Reassign role. A truncated row incurs an extra cost unless it is deleted.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

# Indexed by state: the expected role, the next state, and the number of turns missing if no rows remain.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)
_N_MISSING_TURNS = (0, 2, 1, 0)

TERMINAL_COST_VECTOR = int.from_bytes(
    bytes(EDIT_COSTS["I"] * n for n in _N_MISSING_TURNS)
)

# An edit code and, for an Insert or Reassign, the role it assigns.
Edit = tuple[str, str | None]


class RoleSequenceSolver:
    """Viterbi solver for segments of role symbols, with memoized forward and backward steps."""

    def __init__(self):
        self._step_back = functools.cache(_step_back)
        self._step_on = functools.cache(_step_on)

    def trail(self, symbols: str, end_vector: int) -> list[int]:
        """Run the backward pass and return the cost vector before each row, followed by ``end_vector``."""
        vectors = [end_vector]
        for symbol in reversed(symbols):
            vectors.append(self._step_back(symbol, vectors[-1]))
        return vectors[::-1]

    def rerun(self, symbols: str, vector: int, previous_vectors: Sequence[int]) -> int:
        """Recompute the cost vector before the first row, stopping early on a match with ``previous_vectors``."""
        for i in reversed(range(len(symbols))):
            if vector == previous_vectors[i + 1]:
                return previous_vectors[0]
            vector = self._step_back(symbols[i], vector)
        return vector

    def trace(
        self, symbols: str, state: int, end_vector: int, closes: bool = False
    ) -> tuple[list[Edit], int]:
        """Return the minimum-cost edits from ``state`` and the final state, breaking ties by edit code.

        ``end_vector`` is the cost vector after the last row. If ``closes`` is true, the segment ends its
        conversation and any missing turns are appended.
        """
        edits = []
        for symbol, after in zip(
            symbols, self.trail(symbols, end_vector)[1:], strict=True
        ):
            row_edits, state = self._step_on(symbol, state, after)
            edits += row_edits
        while closes and _N_MISSING_TURNS[state]:
            edits.append(("I", _EXPECTED_ROLE[state]))
            state = _NEXT_STATE[state]
        return edits, state


def _iter_transitions(
    symbol: str, state: int, after: int, max_inserts: int = 2
) -> Iterator[tuple[int, list[Edit], int]]:
    """Yield (remaining cost, edits, next state) for each way to consume one row. A third insert is never optimal."""
    costs = after.to_bytes(len(STATES))
    truncation_cost = TRUNCATION_COST * symbol.isupper()
    yield EDIT_COSTS["D"] + costs[state], [("D", None)], state
    if symbol not in (BLANK, DUPLICATE):
        yield EDIT_COSTS["R"] + truncation_cost + costs[_NEXT_STATE[state]], [
            ("R", _EXPECTED_ROLE[state])
        ], _NEXT_STATE[state]
        valid_transitions = {
            _EXPECTED_ROLE[state][0]: _NEXT_STATE[state],
            "s": INSTRUCTED if state == START else None,
        }
        if (state_if_kept := valid_transitions.get(symbol.lower())) is not None:
            yield EDIT_COSTS["K"] + truncation_cost + costs[state_if_kept], [
                ("K", None)
            ], state_if_kept
    if max_inserts:
        for cost, edits, next_state in _iter_transitions(
            symbol, _NEXT_STATE[state], after, max_inserts - 1
        ):
            yield EDIT_COSTS["I"] + cost, [
                ("I", _EXPECTED_ROLE[state]),
                *edits,
            ], next_state


def _step_back(symbol: str, after: int) -> int:
    costs = [min(_iter_transitions(symbol, state, after))[0] for state in STATES]
    return int.from_bytes(bytes(cost - min(costs) for cost in costs))


def _step_on(symbol: str, state: int, after: int) -> tuple[list[Edit], int]:
    return min(_iter_transitions(symbol, state, after))[1:]
