"""Find the minimum-cost edit script that makes a conversation's roles alternate, row by row.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant
pairs. The dynamic programming state is the role of the last turn in the repaired prefix. For each
state, the search keeps the cheapest edit script that reaches it, breaking ties lexicographically.
Scripts are never stored: their costs and relative order are enough to continue the search, and 12
bits of backpointers per row are enough to reconstruct the optimal script.
"""

from __future__ import annotations

from collections.abc import Iterator

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}

# K: keep the row, R: change its role, D: delete it, I: insert an empty turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1
UNUSABLE_FAULTS = ("blank", "duplicate")

# Reachable (state, cost relative to the minimum) pairs, in lexicographic order of edit script.
Frontier = tuple[tuple[int, int], ...]
INITIAL_FRONTIER: Frontier = ((NOTHING, 0),)

# Roles of the empty turns needed to complete a conversation that ends in each state.
_CLOSING_ROLES = {
    NOTHING: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}
# Any state can match another's continuation with two insertions and a deletion, so a state with a
# larger cost gap is never optimal. Pruning leaves few frontiers, so transitions can be memoized.
_PRUNING_MARGIN = 2 * EDIT_COSTS["I"] + EDIT_COSTS["D"]
# Backpointer layout: two bits for the previous state and one flag bit for a deleted row.
_POINTER_BITS, _DELETED = 3, 4


def edit_cost(edit: str, fault: str | None) -> int:
    return EDIT_COSTS[edit] + TRUNCATION_COST * (fault == "truncated" and edit in "KR")


def advance_frontier(
    frontier: Frontier, initial: str, fault: str | None
) -> tuple[Frontier, int]:
    """Return the next frontier and the backpointers for a row whose role starts with `initial`."""
    best_by_state = {}
    for rank, (state, cost) in enumerate(frontier):
        for edits, next_state in _iter_transitions(state, initial, fault):
            candidate = (
                cost + sum(edit_cost(edit, fault) for edit in edits),
                rank,
                edits,
                state,
            )
            best_by_state[next_state] = min(
                candidate, best_by_state.get(next_state, candidate)
            )
    min_cost = min(best_by_state.values())[0]
    sorted_states = sorted(best_by_state, key=lambda state: best_by_state[state][1:])
    relative_costs = (
        (state, best_by_state[state][0] - min_cost) for state in sorted_states
    )
    backpointers = sum(
        (prev_state | _DELETED * (edits == "D")) << (_POINTER_BITS * state)
        for state, (_, _, edits, prev_state) in best_by_state.items()
    )
    return (
        tuple(entry for entry in relative_costs if entry[1] <= _PRUNING_MARGIN),
        backpointers,
    )


def final_state(frontier: Frontier) -> int:
    """Return the optimal state after the last row, accounting for the cost of closing turns."""
    return min(
        frontier,
        key=lambda entry: entry[1] + EDIT_COSTS["I"] * len(_CLOSING_ROLES[entry[0]]),
    )[0]


def backtrack_step(backpointers: int, state: int) -> tuple[int, bool]:
    """Return the state that preceded `state` and whether the row was deleted."""
    backpointer = backpointers >> (_POINTER_BITS * state)
    return backpointer & (_DELETED - 1), bool(backpointer & _DELETED)


def next_expected_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def closing_roles(state: int) -> list[str]:
    return [ROLES[missing_role] for missing_role in _CLOSING_ROLES[state]]


def _iter_transitions(
    state: int, initial: str, fault: str | None
) -> Iterator[tuple[str, int]]:
    """Yield (edits, next state) for a row. Double inserts and insert-then-delete are never optimal."""
    yield "D", state
    if fault in UNUSABLE_FAULTS:
        return
    if state == NOTHING and initial == "s":
        yield "K", SYSTEM
    for next_state, role in ROLES.items():
        insertion = "" if next_state == next_expected_role(state) else "I"
        yield insertion + ("K" if initial == role[0] else "R"), next_state
