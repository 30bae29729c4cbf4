"""Minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using dynamic programming over runs.

Each turn is encoded as one symbol: the initial of its role (``s``, ``u``, ``a``, or ``o`` for any other role), in
upper case if the turn is truncated, or ``-`` if it must be deleted. Each symbol maps to a min-plus transition matrix
over the grammar's four states. A run of identical symbols is processed by binary exponentiation, using one cached
matrix power per set bit of the run length.

An audit string encodes the edits by their initials: Delete, Insert, Keep and Rerole (reassign the role). It fully
determines the repair, because only one role can be inserted or assigned in each state.
"""

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, reduce
from itertools import groupby
from math import inf

Costs = tuple[float, ...]
CostMatrix = tuple[Costs, ...]

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1
FORCED_DELETE = "-"

STATES = START, OPENED, ASKED, ANSWERED = range(4)
NEXT_STATE = {
    (START, "s"): OPENED,
    (START, "u"): ASKED,
    (OPENED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# Indexed by state: the expected next role, and the edits needed to end the conversation.
EXPECTED_ROLES = "uuau"
CLOSING_EDITS = ("", "II", "I", "")
CLOSING_COSTS = tuple(INSERT_COST * len(edits) for edits in CLOSING_EDITS)


@cache
def _candidate_edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """Return ``(edits, cost, next_state)`` for each way to consume one turn, in ASCII order.

    At most two inserts are considered, because a third would only form a cycle.
    """
    candidates = []
    initial = symbol.lower()
    penalty = TRUNCATED_COST * symbol.isupper()
    for inserts in ("", "I", "II"):
        insert_cost = INSERT_COST * len(inserts)
        next_state = NEXT_STATE[state, EXPECTED_ROLES[state]]
        candidates.append((inserts + "D", insert_cost + DELETE_COST, state))
        if symbol != FORCED_DELETE:
            candidates.append(
                (inserts + "R", insert_cost + REROLE_COST + penalty, next_state)
            )
        if (state, initial) in NEXT_STATE:
            candidates.append(
                (inserts + "K", insert_cost + penalty, NEXT_STATE[state, initial])
            )
        state = next_state
    return sorted(candidates)


def propagate_costs_backward(matrix: Sequence[Sequence[float]], after: Costs) -> Costs:
    """Return each state's minimum cost-to-go before a transition, given the cost-to-go ``after`` it."""
    return tuple(
        min(step_cost + cost_to_go for step_cost, cost_to_go in zip(row, after))
        for row in matrix
    )


def _min_plus_product(first: CostMatrix, second: CostMatrix) -> CostMatrix:
    return tuple(
        zip(*(propagate_costs_backward(first, column) for column in zip(*second)))
    )


@cache
def power(symbol: str, exponent: int) -> CostMatrix:
    """Return the minimum state-to-state costs for ``2 ** exponent`` consecutive turns of one symbol."""
    if exponent:
        return _min_plus_product(
            power(symbol, exponent - 1), power(symbol, exponent - 1)
        )
    return tuple(
        tuple(
            min(
                (
                    cost
                    for _, cost, end in _candidate_edits(symbol, state)
                    if end == target
                ),
                default=inf,
            )
            for target in STATES
        )
        for state in STATES
    )


def _decompose_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split each run into power-of-two segments, yielding ``(symbol, exponent)`` for each."""
    for symbol, run in groupby(symbols):
        length = sum(1 for _ in run)
        yield from (
            (symbol, exponent)
            for exponent in range(length.bit_length())
            if length >> exponent & 1
        )


def transition_matrix(symbols: str) -> CostMatrix:
    """Return the minimum state-to-state costs for a non-empty sequence of turns."""
    return reduce(
        _min_plus_product, (power(*segment) for segment in _decompose_runs(symbols))
    )


def _normalize_costs(costs: Costs) -> Costs:
    """Subtract the minimum cost to improve cache hits. Only cost differences affect which edits are chosen."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(2**14)
def _trace_run_edits(
    symbol: str, exponent: int, state: int, after: Costs
) -> tuple[str, int, int]:
    if not exponent:
        return min(
            _candidate_edits(symbol, state),
            key=lambda candidate: candidate[1] + after[candidate[2]],
        )
    midpoint_costs = _normalize_costs(
        propagate_costs_backward(power(symbol, exponent - 1), after)
    )
    first_edits, first_cost, state = _trace_run_edits(
        symbol, exponent - 1, state, midpoint_costs
    )
    second_edits, second_cost, state = _trace_run_edits(
        symbol, exponent - 1, state, after
    )
    return first_edits + second_edits, first_cost + second_cost, state


@lru_cache(2**14)
def cheapest_edits(
    symbols: str, state: int = START, after: Costs | None = None
) -> tuple[str, int, int]:
    """Return ``(audit, cost, last_state)`` for the minimum-cost repair, breaking ties by ASCII order of the audit.

    If more turns follow, ``after`` is their minimum cost from each state. Otherwise the closing edits are appended.
    """
    steps, cost_to_go = [], after or CLOSING_COSTS
    for segment in reversed([*_decompose_runs(symbols)]):
        steps.append((segment, _normalize_costs(cost_to_go)))
        cost_to_go = propagate_costs_backward(power(*segment), cost_to_go)
    audit, total_cost = "", 0
    for segment, cost_to_go in reversed(steps):
        edits, cost, state = _trace_run_edits(*segment, state, cost_to_go)
        audit = audit + edits
        total_cost = total_cost + cost
    return (
        (audit, total_cost, state)
        if after
        else (audit + CLOSING_EDITS[state], total_cost + CLOSING_COSTS[state], state)
    )


def replay_edits(
    symbols: str, state: int, audit: str
) -> Iterator[tuple[int | None, str | None]]:
    """Yield ``(source_index, new_role_initial)`` for each repaired turn.

    The index is ``None`` for an inserted turn, and the initial is ``None`` for a turn that keeps its role.
    """
    source_index = 0
    for edit in audit:
        if edit != "D":
            yield None if edit == "I" else source_index, (
                None if edit == "K" else EXPECTED_ROLES[state]
            )
            state = NEXT_STATE[
                state,
                symbols[source_index].lower() if edit == "K" else EXPECTED_ROLES[state],
            ]
        source_index += edit != "I"
