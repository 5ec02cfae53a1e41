"""Find the minimum-cost edits that give conversations a valid role order, solving each shared suffix once.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs. The
required edits depend only on its *signature*, which has one symbol per turn: 's', 'u' or 'a' for the role's
initial, or 'o' for any other role; upper case if the turn is truncated; and 'x' if the turn must be deleted.

Reversed signatures are minimized into a directed acyclic word graph (DAWG) with one node per distinct suffix.
For each grammar state, a node stores the cost-to-go and the best audit (edit script) suffix. That suffix is
the node's own edits followed by its successor's suffix for the resulting state, so it is shared too.

Input is sorted by reversed signature, so all signatures through a node are consecutive and only the latest
path has to stay in memory (Daciuk et al., *Incremental Construction of Minimal Acyclic Automata*, 2000).
"""

import math
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

from factorloom.operators.frames import require_positive

OTHER_ROLE, MUST_GO = "o", "x"

# A zero-cost symbol that is copied to the audit, so edits can be mapped back to the parts of a long conversation.
PART_SEPARATOR = "|"
_END = ""

# Grammar states. Each has transitions for the roles it accepts, and one expected next role (user or assistant).
START, INSTRUCTED, ASKED, ANSWERED = STATES = range(4)
_TRANSITIONS = (
    {"s": INSTRUCTED, "u": ASKED},
    {"u": ASKED},
    {"a": ANSWERED},
    {"u": ASKED},
)
_STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)
_COMPLETE = (START, ANSWERED)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; a truncated turn adds a ``truncated`` penalty unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        require_positive(rerole=self.rerole, delete=self.delete, insert=self.insert)
        if self.truncated < 0:
            raise ValueError(f"truncated must not be negative, not {self.truncated}")


DEFAULT_COSTS = EditCosts()


class RepairPath(NamedTuple):
    """A path through one node: its ``cost`` to go, the one-letter codes of its ``edits``, and the resulting ``state``.

    Two paths from the same state differ within their own edits, so the smaller tuple starts the smaller audit.
    """

    cost: float
    edits: str
    state: int


def _best_path_without_inserts(
    symbol: str, state: int, costs_to_go: tuple[float, ...], costs: EditCosts
) -> RepairPath:
    if symbol == _END:
        return RepairPath(0 if state in _COMPLETE else math.inf, "", state)
    candidates = [RepairPath(costs.delete + costs_to_go[state], "D", state)]
    if symbol != MUST_GO:
        penalty = costs.truncated * symbol.isupper()
        rerole_state = _STATE_AFTER_EXPECTED_ROLE[state]
        candidates.append(
            RepairPath(
                penalty + costs.rerole + costs_to_go[rerole_state], "R", rerole_state
            )
        )
        if (keep_state := _TRANSITIONS[state].get(symbol.lower())) is not None:
            candidates.append(
                RepairPath(penalty + costs_to_go[keep_state], "K", keep_state)
            )
    return min(candidates)


def _find_best_paths(
    symbol: str, costs_to_go: tuple[float, ...], costs: EditCosts
) -> list[RepairPath]:
    """Return the best path through a node for each state, given its successor's costs-to-go."""
    if symbol == PART_SEPARATOR:
        return [
            RepairPath(costs_to_go[state], PART_SEPARATOR, state) for state in STATES
        ]
    paths = direct_paths = [
        _best_path_without_inserts(symbol, state, costs_to_go, costs)
        for state in STATES
    ]
    # A third consecutive insert would only return to the state reached after the first.
    for _ in range(2):
        after_insert = (paths[state] for state in _STATE_AFTER_EXPECTED_ROLE)
        paths = list(
            map(
                min,
                direct_paths,
                [
                    RepairPath(costs.insert + p.cost, f"I{p.edits}", p.state)
                    for p in after_insert
                ],
            )
        )
    return paths


class SuffixGraph:
    """Repairs signatures in any order, solving each node only once if they are sorted by reversed signature.

    Each node stores its minimum cost separately and its path costs relative to that minimum. Nodes with equal
    paths can then share them, so a million-turn signature needs only a few dozen megabytes.
    """

    def __init__(self, costs: EditCosts = DEFAULT_COSTS):
        self._costs, self._known = costs, {}
        self._backwards = ""
        self._least = [0]
        self._ways = [tuple(_find_best_paths(_END, (), costs))]
        self.nodes = 1

    def repair(self, signature: str) -> tuple[int, str]:
        """Return the minimum cost and its audit string, breaking ties by ASCII order."""
        reversed_signature = signature[::-1]
        common_length = len(commonprefix([reversed_signature, self._backwards]))
        del self._least[common_length + 1 :], self._ways[common_length + 1 :]
        for symbol in reversed_signature[common_length:]:
            self._add_node(symbol)
        self._backwards = reversed_signature

        state, audit = START, []
        for paths in reversed(self._ways):
            _, edits, state = paths[state]
            audit.append(edits)
        return self._least[-1] + self._ways[-1][START].cost, "".join(audit)

    def _add_node(self, symbol: str) -> None:
        key = symbol, tuple(path.cost for path in self._ways[-1])
        if key not in self._known:
            paths = _find_best_paths(*key, self._costs)
            cost_delta = min(paths).cost
            self._known[key] = cost_delta, tuple(
                path._replace(cost=path.cost - cost_delta) for path in paths
            )
        cost_delta, paths = self._known[key]
        self._least.append(self._least[-1] + cost_delta)
        self._ways.append(paths)
        self.nodes += 1
