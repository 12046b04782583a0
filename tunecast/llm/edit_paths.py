"""The cheapest edits that give a conversation a legal order of roles, worked out on whole arrays of rows.

A conversation may begin with one system turn; then user and assistant alternate, ending with the
assistant. Going through its rows, a repair is in one of four states, by the last role so far. Costs
come from (min, +) products of 4x4 matrices whose spans double in each round. The arcs of cheapest
repairs then form a graph whose nodes are ranked by the first 1, 2, 4, ... letters of their least
audit, with pointers that double along, so long conversations take few rounds too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.array(["D", "I", "K", "R"])  # in the order that decides between equally cheap repairs
COSTS = np.array([2, 5, 0, 1])
TRUNCATED_COST = 5
FINE, MUST_GO, TRUNCATED = range(3)

# The state that an inserted or changed turn leads to: the role that may follow each state, never a second system turn.
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
# What is left to pay at the end of a conversation in each state, for turns to insert.
END = np.array([0, 10, 5, 0])
_NEVER = 1 << 40


def kind_of(role: int, fault: int) -> int:
    """The number by which a row is known here: its role (START for any other role) and fault."""
    return role * 3 + fault


def _arcs() -> tuple[np.ndarray, np.ndarray]:
    """Cost and next state of deleting, keeping or changing each kind of row in each state."""
    cost, to = np.full((12, 4, 4), _NEVER), np.zeros((12, 4, 4), np.int64)
    for role in range(4):
        for fault in (FINE, MUST_GO, TRUNCATED):
            kind, extra = kind_of(role, fault), TRUNCATED_COST if fault == TRUNCATED else 0
            for state in range(4):
                cost[kind, DELETE, state], to[kind, DELETE, state] = COSTS[DELETE], state
                if fault == MUST_GO:
                    continue
                cost[kind, REROLE, state], to[kind, REROLE, state] = COSTS[REROLE] + extra, FOLLOWING[state]
                if role == FOLLOWING[state] or (role == SYSTEM and state == START):
                    cost[kind, KEEP, state], to[kind, KEEP, state] = COSTS[KEEP] + extra, role
    return cost, to


ARC_COST, ARC_TO = _arcs()


def _steps() -> np.ndarray:
    """The least cost from each state before a kind of row to each state after it, turns inserted before it included."""
    direct = np.full((12, 4, 4), _NEVER)
    for kind, letter, state in np.ndindex(12, 4, 4):
        to = ARC_TO[kind, letter, state]
        direct[kind, state, to] = min(direct[kind, state, to], ARC_COST[kind, letter, state])
    one = direct[:, FOLLOWING] + COSTS[INSERT]
    return np.minimum(direct, np.minimum(one, one[:, FOLLOWING] + COSTS[INSERT]))


STEPS = _steps()


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs over two spans of rows, one after the other."""
    out = a[:, :, 0, None] + b[:, None, 0]
    for middle in range(1, 4):
        np.minimum(out, a[:, :, middle, None] + b[:, None, middle], out=out)
    return np.minimum(out, _NEVER)


def span_costs(kinds: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Least costs from each row to the end of its part, `stop` (exclusive), from any state to any other."""
    costs, reach = STEPS[kinds], np.arange(1, len(kinds) + 1)
    while True:
        open_ = np.flatnonzero(reach < stop)
        if not len(open_):
            return costs
        costs[open_] = joined(costs[open_], costs[reach[open_]])
        reach[open_] = reach[reach[open_]]


@dataclass
class Paths:
    """The graph of cheapest repairs of several parts. Part p with rows [a, b) has the layers a + p to b + p of four nodes."""

    layer: np.ndarray  # of each row
    final: np.ndarray  # layer after the last row of each part
    letter: np.ndarray  # of the least audit at each node; -1 where it ends
    jumps: list[np.ndarray]  # the nodes 1, 2, 4, ... letters further on

    def exits(self, part_start: np.ndarray) -> np.ndarray:
        """Per part, the state in which the least repair leaves it when it enters in each of the four states."""
        return self.jumps[-1][part_start[:, None] * 4 + np.arange(4)] % 4

    def visited(self, entries: np.ndarray) -> np.ndarray:
        """Which nodes the least repairs from some nodes pass, as (layer, state)."""
        on = np.zeros(len(self.letter), bool)
        on[entries] = True
        for jump in reversed(self.jumps):
            on[jump[on]] = True
        return on.reshape(-1, 4)


def find_paths(kinds: np.ndarray, start: np.ndarray, stop: np.ndarray, ends: np.ndarray, closed: np.ndarray) -> Paths:
    """Rank the cheapest repairs of parts [start, stop) whose ends cost `ends` by state; closed parts end a conversation."""
    part = np.repeat(np.arange(len(start)), stop - start)
    layer, final = np.arange(len(kinds)) + part, stop + np.arange(len(start))
    costs = np.zeros((len(kinds) + len(start), 4), np.int64)
    costs[final] = ends
    costs[layer] = (span_costs(kinds, stop[part]) + ends[part][:, None, :]).min(axis=2)
    nodes = np.arange(costs.size)
    to, cost = np.tile(nodes, (4, 1)), np.full((4, costs.size), _NEVER)
    places = (layer[:, None] * 4 + np.arange(4)).ravel()
    for letter in (DELETE, KEEP, REROLE):
        to[letter, places] = ((layer[:, None] + 1) * 4 + ARC_TO[kinds, letter]).ravel()
        cost[letter, places] = ARC_COST[kinds, letter].ravel()
    may_insert = np.ones(len(costs), bool)
    may_insert[final[~closed]] = False
    to[INSERT] = nodes - nodes % 4 + FOLLOWING[nodes % 4]
    cost[INSERT, np.repeat(may_insert, 4)] = COSTS[INSERT]
    left = costs.ravel()
    best = cost + left[to] == left  # the arcs of cheapest repairs; those of one node have different letters
    ends_here = ~best.any(axis=0)
    first = np.where(ends_here, -1, best.argmax(axis=0))
    rank, jump = first + 1, np.where(ends_here, nodes, to[first, nodes])
    jumps = [jump]
    while (jump[jump] != jump).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
        jumps.append(jump)
    # The least audit begins with the least letter, and of equal letters the one that leads to the least rest.
    order = np.where(best, np.arange(4)[:, None] * (rank.max() + 1) + rank[to], _NEVER).argmin(axis=0)
    return Paths(layer, final, np.where(ends_here, -1, order), jumps)
