"""Deterministic finite automata (DFAs) over UTF-8 bytes, compiled from a list of regular expressions.

Patterns may use literals, ASCII character classes and their negations, groups, alternation, greedy quantifiers
and `(?i:...)`. Anchors, lookarounds and backreferences are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from re import _parser as syntax

import numpy as np

# This byte never occurs in valid UTF-8. It resets any state to the start state, so it can delimit texts.
SEPARATOR = 0xFF
# Bounded quantifiers in multiple rules cause state explosion. Above this limit, check lengths after matching instead.
MAX_STATES = 20_000
# Long inputs are split into lanes of this many bytes, which are processed in lockstep with vectorized operations.
LANE_BYTES = 1000

_ASCII = frozenset(range(0x80))
_UTF8_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
# Lead bytes of 2-, 3- and 4-byte UTF-8 sequences.
_UTF8_LEAD_BYTES = (
    frozenset(range(0xC0, 0xE0)),
    frozenset(range(0xE0, 0xF0)),
    frozenset(range(0xF0, 0xF8)),
)


@dataclass(frozen=True)
class Automaton:
    """A minimal DFA with start state 0."""

    byte_class: (
        np.ndarray
    )  # byte -> equivalence class (column of `moves`); bytes that no pattern distinguishes share one
    moves: np.ndarray  # transition table: state, byte class -> next state
    accepts: (
        np.ndarray
    )  # state, pattern -> whether the state is accepting for that pattern
    dead: int  # the dead state, from which no match is possible, or -1 if there is none

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each byte.

        Each lane is first run speculatively from state 0. If the previous lane ended in a different state, the
        lane is rerun from that state until it converges with its earlier trace, usually within a few bytes.
        """
        num_lanes = -(-len(data) // LANE_BYTES)
        classes = np.resize(self.byte_class[data], (num_lanes, LANE_BYTES)).T.copy()
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        trace = np.empty(classes.shape, np.uint16)
        state = np.zeros(num_lanes, np.int32)
        for step in range(LANE_BYTES):
            trace[step] = state = transitions[state * num_classes + classes[step]]

        start_states = np.zeros(num_lanes, np.int32)
        while len(
            stale_lanes := np.flatnonzero(trace[-1, :-1] != start_states[1:]) + 1
        ):
            start_states[stale_lanes] = state = trace[-1, stale_lanes - 1].astype(
                np.int32
            )
            for step in range(LANE_BYTES):
                state = transitions[state * num_classes + classes[step, stale_lanes]]
                differs = state != trace[step, stale_lanes]
                state = state[differs]
                stale_lanes = stale_lanes[differs]
                if not len(stale_lanes):
                    break
                trace[step, stale_lanes] = state
        return trace.T.ravel()[: len(data)]

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the first pattern's longest match at `start`, or `start` if there is no match."""
        state, end = 0, start
        for position in range(start, len(data)):
            state = self.moves.item(state, self.byte_class.item(data[position]))
            if state == self.dead:
                break
            if self.accepts.item(state, 0):
                end = position + 1
        return end


def build_match_automaton(pattern: str) -> Automaton:
    """Build a forward DFA for one pattern, anchored at the start of the match."""
    return _minimise_dfa(*_determinise(_NFA([pattern], backwards=False), restart=False))


def build_reverse_automaton(patterns: Sequence[str]) -> Automaton:
    """Build a DFA that scans text backwards and accepts a pattern at every position where a match of it starts."""
    return _minimise_dfa(*_determinise(_NFA(patterns, backwards=True), restart=True))


class _NFA:
    """An NFA for a list of patterns, built with Thompson's construction. Node 0 is the start node."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        self.direction = -1 if backwards else 1
        self.free: list[list[int]] = [[]]
        self.edges: list[list[tuple[frozenset[int], int]]] = [[]]
        parse_trees = map(syntax.parse, patterns)
        self.ends = [
            self._after(self._sequence(tree, 0, bool(tree.state.flags & re.I)))
            for tree in parse_trees
        ]

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        """Return the epsilon closure of `nodes`."""
        visited = set(nodes)
        stack = list(visited)
        while stack:
            unvisited = set(self.free[stack.pop()]) - visited
            visited |= unvisited
            stack.extend(unvisited)
        return frozenset(visited)

    def _after(self, *sources: int) -> int:
        self.free.append([])
        self.edges.append([])
        for source in sources:
            self.free[source].append(len(self.free) - 1)
        return len(self.free) - 1

    def _read(self, node: int, *byte_sets: frozenset[int]) -> int:
        for byte_set in byte_sets[:: self.direction]:
            target = self._after()
            self.edges[node].append((byte_set, target))
            node = target
        return node

    def _sequence(self, items: Iterable[tuple], node: int, ignore_case: bool) -> int:
        for opcode, value in list(items)[:: self.direction]:
            node = self._item(opcode, value, node, ignore_case)
        return node

    def _item(self, opcode: object, value: object, node: int, ignore_case: bool) -> int:
        match opcode, value:
            case syntax.LITERAL, code_point if code_point not in _ASCII:
                return self._read(
                    node, *(frozenset([byte]) for byte in chr(code_point).encode())
                )
            case syntax.LITERAL, _:
                return self._read(
                    node, _expand_char_class([(opcode, value)], ignore_case)
                )
            case syntax.NOT_LITERAL, code_point:
                return self._any_but(
                    _expand_char_class([(syntax.LITERAL, code_point)], ignore_case),
                    node,
                )
            case syntax.IN, [(syntax.NEGATE, _), *items]:
                return self._any_but(_expand_char_class(items, ignore_case), node)
            case syntax.IN, items:
                multibyte_items = [
                    item
                    for item in items
                    if item[0] is syntax.LITERAL and item[1] not in _ASCII
                ]
                ascii_bytes = _expand_char_class(
                    (item for item in items if item not in multibyte_items), ignore_case
                )
                return self._after(
                    self._read(node, ascii_bytes),
                    *(self._item(*item, node, ignore_case) for item in multibyte_items),
                )
            case syntax.SUBPATTERN, (_, added_flags, removed_flags, items):
                return self._sequence(
                    items,
                    node,
                    bool(ignore_case or added_flags & re.I)
                    and not removed_flags & re.I,
                )
            case syntax.BRANCH, (_, branches):
                return self._after(
                    *(self._sequence(items, node, ignore_case) for items in branches)
                )
            case syntax.MAX_REPEAT, (min_count, max_count, items):
                return self._repeat(items, min_count, max_count, node, ignore_case)
        raise ValueError(f"A rule cannot use {opcode}")

    def _any_but(self, excluded: frozenset[int], node: int) -> int:
        multibyte_ends = [
            self._read(node, lead_bytes, *[_UTF8_CONTINUATION_BYTES] * num_continuation)
            for num_continuation, lead_bytes in enumerate(_UTF8_LEAD_BYTES, 1)
        ]
        return self._after(self._read(node, _ASCII - excluded), *multibyte_ends)

    def _repeat(
        self,
        items: Iterable[tuple],
        min_count: int,
        max_count: int,
        node: int,
        ignore_case: bool,
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(items, node, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop_node = self._after(node)
            self.free[self._sequence(items, loop_node, ignore_case)].append(loop_node)
            return self._after(loop_node)
        exit_nodes = [node]
        for _ in range(max_count - min_count):
            exit_nodes.append(self._sequence(items, exit_nodes[-1], ignore_case))
        return self._after(*exit_nodes)


def _expand_char_class(items: Iterable[tuple], ignore_case: bool) -> frozenset[int]:
    """Return the set of bytes in a character class."""
    byte_set: set[int] = set()
    for opcode, value in items:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            raise ValueError(f"A rule cannot use {value}; list the characters instead")
        byte_set.update(
            range(value[0], value[1] + 1) if opcode is syntax.RANGE else [value]
        )
    if not byte_set <= _ASCII:
        raise ValueError(
            "A rule cannot use characters beyond ASCII in a range or a negated class"
        )
    return frozenset(byte_set).union(bytes(byte_set).swapcase() if ignore_case else b"")


def _determinise(nfa: _NFA, restart: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction. With `restart`, a new match may begin after every byte."""
    labels = [
        frozenset([SEPARATOR]),
        *dict.fromkeys(byte_set for edges in nfa.edges for byte_set, _ in edges),
    ]
    membership = np.array([[byte in label for label in labels] for byte in range(256)])
    _, representatives, byte_class = np.unique(
        membership, axis=0, return_index=True, return_inverse=True
    )

    columns_by_label = {
        label: [
            column
            for column, byte in enumerate(representatives.tolist())
            if byte in label
        ]
        for label in labels
    }
    subsets = [nfa.closure([0])]
    state_ids, transitions = {subsets[0]: 0}, []

    @cache
    def get_or_add_state(targets: frozenset[int]) -> int:
        reachable = nfa.closure([*targets, 0] if restart else targets)
        if reachable not in state_ids:
            state_ids[reachable] = len(subsets)
            subsets.append(reachable)
        return state_ids[reachable]

    for subset in subsets:
        targets: list[list[int]] = [[] for _ in representatives]
        for byte_set, target in (edge for node in subset for edge in nfa.edges[node]):
            for column in columns_by_label[byte_set]:
                targets[column].append(target)
        transitions.append([get_or_add_state(frozenset(nodes)) for nodes in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The rules need over {MAX_STATES} states; replace counted repeats by length checks"
            )
    accepts = np.array(
        [[end in subset for end in nfa.ends] for subset in subsets], bool
    )
    return byte_class.ravel().astype(np.uint8), np.array(transitions), accepts


def _minimise_dfa(
    byte_class: np.ndarray, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimise a DFA with Moore's algorithm: split groups of states until each contains only equivalent states."""
    state_group = np.zeros(len(transitions), np.int64)
    num_groups = 0
    while state_group.max() + 1 != num_groups:
        num_groups, group_ids = state_group.max() + 1, {}
        signatures = np.column_stack([accepts, state_group, state_group[transitions]])
        state_group = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
    representatives = np.unique(state_group, return_index=True)[1]
    transitions = state_group[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    dead_states = np.flatnonzero(
        (transitions == np.arange(num_groups)[:, None]).all(axis=1)
        & ~accepts.any(axis=1)
    )
    return Automaton(
        byte_class,
        transitions,
        accepts,
        int(dead_states[0]) if len(dead_states) else -1,
    )
