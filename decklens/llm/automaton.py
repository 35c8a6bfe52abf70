"""Compile multiple regular expressions into one minimal byte-level deterministic finite automaton (DFA).

Patterns are parsed by Python's `re`. Literals, character classes, groups, `(?i:...)`, alternation and greedy
quantifiers are supported; anchors, lookarounds and backreferences raise ValueError.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from re import _compiler, _parser

import numpy as np

LANE_BYTES = 256
MAX_PATTERNS = 63


@dataclass(frozen=True)
class Automaton:
    """A DFA with `transitions[state, byte]` and start state 0. Bit `i` of `accepts[state]` means pattern `i` matched."""

    transitions: np.ndarray
    accepts: np.ndarray
    # The dead state, from which no match is possible, or -1 if there is none.
    dead_end: int

    @classmethod
    def compile(cls, patterns: Sequence[str], find_starts: bool = False) -> "Automaton":
        """Build a DFA anchored at the first byte or, with `find_starts`, a reverse DFA accepting at each match start."""
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"an automaton holds at most {MAX_PATTERNS} patterns")
        nfa = _Nfa(backwards=find_starts)
        if find_starts:
            nfa.moves[0].append(((True,) * 256, 0))
        final_states = [
            nfa.sequence(tree := _parser.parse(regex.encode()), 0, tree.state.flags)
            for regex in patterns
        ]
        transitions, accepts = _minimise_dfa(*nfa.subsets(final_states))
        is_dead = (transitions.T == np.arange(len(accepts))).all(axis=0) & (
            accepts == 0
        )
        return cls(transitions, accepts, int(np.flatnonzero(is_dead).max(initial=-1)))

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorised lanes, each speculatively starting in state 0. A lane whose actual start
        state differs is then recomputed until the two state sequences converge, normally within a byte or two.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        row_offsets = self.transitions.ravel() << 8
        state = 0
        states = np.empty(lanes.shape, np.int32)
        for step, column in enumerate(lanes):
            states[step] = state = row_offsets.take(state + column.astype(np.int64))
        states = states.T.ravel()[: len(data)] >> 8

        table = memoryview(self.transitions)
        data_view = memoryview(data)
        state_view = memoryview(states)
        for lane in np.flatnonzero(states[LANE_BYTES - 1 :: LANE_BYTES]).tolist():
            pos = (lane + 1) * LANE_BYTES
            while pos < len(data_view) and state_view[pos] != (
                state := table[state_view[pos - 1], data_view[pos]]
            ):
                state_view[pos], pos = state, pos + 1
        return states


class _Nfa:
    """An NFA built by Thompson's construction. States are integers; each transition has a mask of matching bytes."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.new_states = count(1)
        self.moves: dict[int, list[tuple[tuple[bool, ...], int]]] = defaultdict(list)
        self.free_moves: dict[int, list[int]] = defaultdict(list)

    def sequence(self, nodes: _parser.SubPattern, state: int, flags: int) -> int:
        for node in reversed(nodes) if self.backwards else nodes:
            state = self._node(node, self._after(state), flags)
        return self._after(state)

    def subsets(self, final_states: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
        masks = np.array(
            [
                (True,) * 256,
                *{mask for moves in self.moves.values() for mask, _ in moves},
            ]
        )
        _, class_bytes, class_ids = np.unique(
            masks, axis=1, return_index=True, return_inverse=True
        )
        dfa_states, rows = [self._closure([0])], []
        state_ids = {dfa_states[0]: 0}
        for subset in dfa_states:
            moves = [move for state in subset for move in self.moves[state]]
            targets = [
                self._closure(target for mask, target in moves if mask[byte])
                for byte in class_bytes.tolist()
            ]
            for target in targets:
                if state_ids.setdefault(target, len(dfa_states)) == len(dfa_states):
                    dfa_states.append(target)
            rows.append([state_ids[target] for target in targets])
        accepts = [
            sum(1 << bit for bit, state in enumerate(final_states) if state in subset)
            for subset in dfa_states
        ]
        return np.array(rows)[:, class_ids.ravel()], np.array(accepts)

    def _node(self, node: tuple, state: int, flags: int) -> int:
        match node:
            case _parser.SUBPATTERN, (_, added_flags, removed_flags, subpattern):
                return self.sequence(
                    subpattern, state, (flags | added_flags) & ~removed_flags
                )
            case _parser.BRANCH, (_, alternatives):
                return self._after(
                    *[
                        self.sequence(subpattern, state, flags)
                        for subpattern in alternatives
                    ]
                )
            case _parser.MAX_REPEAT, (min_repeats, max_repeats, subpattern):
                end_states = [state]
                for _ in range(
                    min_repeats + 1 if max_repeats == _parser.MAXREPEAT else max_repeats
                ):
                    end_states.append(self.sequence(subpattern, end_states[-1], flags))
                if max_repeats == _parser.MAXREPEAT:
                    self.free_moves[end_states[-1]].append(end_states[-2])
                return self._after(*end_states[min_repeats:])
            case _parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _:
                byte_pattern = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                mask = tuple(
                    bool(byte_pattern.match(bytes([byte]))) for byte in range(256)
                )
                self.moves[state].append((mask, target := next(self.new_states)))
                return target
        raise ValueError(f"an automaton cannot match {node[0]}")

    def _after(self, *states: int) -> int:
        target = next(self.new_states)
        for state in states:
            self.free_moves[state].append(target)
        return target

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited = frontier = set(states)
        while (
            frontier := {
                target for state in frontier for target in self.free_moves[state]
            }
            - visited
        ):
            visited |= frontier
        return frozenset(visited)


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm: refine groups until each group's states transition to the same groups."""
    group_ids = np.zeros(len(accepts), np.int32)
    num_groups = 0
    while num_groups <= group_ids.max():
        num_groups, signature_ids = group_ids.max() + 1, {}
        signatures = zip(accepts.tolist(), map(bytes, group_ids[transitions]))
        group_ids = np.array(
            [signature_ids.setdefault(sig, len(signature_ids)) for sig in signatures],
            np.int32,
        )
    representatives = np.unique(group_ids, return_index=True)[1]
    return (
        np.ascontiguousarray(group_ids[transitions[representatives]]),
        accepts[representatives],
    )
