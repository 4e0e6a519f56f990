"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's `re` parser, converted to a Glushkov position automaton, determinised by subset
construction and minimised by Moore's partition refinement. Position sets and rule sets are integer bitmasks.
"""

import re
from collections.abc import Iterator, Sequence
from re import _constants as ops
from re import _parser as parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit the texts in a block.
SEPARATOR = 0xFF
MAX_RULES = 63
MAX_STATES = 100_000
LANE_BYTES = 512

_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


class Automaton(NamedTuple):
    """A byte-level DFA with start state 0.

    `transitions[state, byte_classes[byte]]` is the next state, and `accepts[state]` is the bitmask of accepted rules.
    """

    byte_classes: np.ndarray
    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively from the start state. Lanes whose
        actual initial state differs are then rerun until they converge with the states already computed.
        """
        padded = np.concatenate(
            [data, np.full(-len(data) % LANE_BYTES, SEPARATOR, np.uint8)]
        )
        classes = np.ascontiguousarray(
            self.byte_classes[padded].reshape(-1, LANE_BYTES).T
        )
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states = np.empty(classes.shape, np.int32)
        current = np.zeros(classes.shape[1], np.int32)
        for step in range(LANE_BYTES):
            states[step] = current = table.take(current * n_classes + classes[step])

        lanes = np.flatnonzero(current[:-1])
        while len(lanes):
            current, lanes = states[-1, lanes], lanes + 1
            for step in range(LANE_BYTES):
                current = table.take(current * n_classes + classes[step, lanes])
                changed = current != states[step, lanes]
                current, lanes = current[changed], lanes[changed]
                if not len(lanes):
                    break
                states[step, lanes] = current
            lanes = lanes[lanes < classes.shape[1] - 1]
        return states.T.ravel()[: len(data)]

    def live_rules(self) -> np.ndarray:
        """Return, for each state, the bitmask of rules accepted in it or in any state reachable from it."""
        live = self.accepts
        while True:
            next_live = live | np.bitwise_or.reduce(live[self.transitions], axis=1)
            if np.array_equal(next_live, live):
                return live
            live = next_live


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string (`optional`)."""

    optional: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _byte_set(items: list, ignore_case: bool) -> set[int]:
    members, negated = set(), False
    for op, value in items:
        if op is ops.NEGATE:
            negated = True
        elif op is ops.CATEGORY:
            members.update(
                b"".join(re.findall(_CATEGORIES[value.name], bytes(range(256))))
            )
        else:
            members.update(
                range(value[0], value[1] + 1) if op is ops.RANGE else [value]
            )
    if ignore_case:
        members.update(bytes(members).swapcase())
    return (set(range(256)) - members if negated else members) - {SEPARATOR}


class _PositionAutomaton:
    """Glushkov NFA builder that tracks the positions matching each byte and the follow set of each position."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.reading = [0] * 256
        self.follow: list[int] = []

    def sequence(self, items, ignore_case: bool) -> _Fragment:
        ordered = list(items)[:: -1 if self.backwards else 1]
        return self._chain(
            [self._item(op, value, ignore_case) for op, value in ordered]
        )

    def _item(self, op, value, ignore_case: bool) -> _Fragment:
        if op is ops.SUBPATTERN:
            _, add_flags, del_flags, body = value
            if (add_flags | del_flags) & ~re.IGNORECASE:
                raise ValueError("Only the flag i is supported")
            return self.sequence(
                body, bool((ignore_case or add_flags) and not del_flags)
            )
        if op is ops.BRANCH:
            optional, first, last = zip(
                *(self.sequence(branch, ignore_case) for branch in value[1]),
                strict=True,
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if op is ops.MAX_REPEAT:
            return self._repeat(*value, ignore_case)
        if op in (ops.LITERAL, ops.IN):
            return self._position(
                _byte_set(value if op is ops.IN else [(op, value)], ignore_case)
            )
        if op in (ops.NOT_LITERAL, ops.ANY):
            excluded = ord("\n") if op is ops.ANY else value
            return self._position(
                _byte_set([(ops.NEGATE, None), (ops.LITERAL, excluded)], ignore_case)
            )
        raise ValueError(f"A finite automaton cannot take {op}")

    def _position(self, accepted_bytes: set[int]) -> _Fragment:
        position_bit = 1 << len(self.follow)
        self.follow.append(0)
        for byte in accepted_bytes:
            self.reading[byte] |= position_bit
        return _Fragment(False, position_bit, position_bit)

    def _repeat(
        self, min_count: int, max_count: int, body, ignore_case: bool
    ) -> _Fragment:
        unbounded = max_count == ops.MAXREPEAT
        copies = [
            self.sequence(body, ignore_case)
            for _ in range(max(min_count, 1) if unbounded else max_count)
        ]
        if unbounded:
            self._connect(copies[-1], copies[-1])
        return self._chain(
            copies[:min_count]
            + [copy._replace(optional=True) for copy in copies[min_count:]]
        )

    def _connect(self, source: _Fragment, target: _Fragment) -> None:
        for position in _iter_set_bits(source.last):
            self.follow[position] |= target.first

    def _chain(self, fragments: list[_Fragment]) -> _Fragment:
        combined = _Fragment()
        for fragment in fragments:
            self._connect(combined, fragment)
            combined = _Fragment(
                combined.optional and fragment.optional,
                combined.first | (fragment.first if combined.optional else 0),
                fragment.last | (combined.last if fragment.optional else 0),
            )
        return combined


def compile_patterns(
    patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile the patterns into one minimal DFA, where bit i of `accepts` corresponds to pattern i.

    With `anywhere`, matches are unanchored and may start at any byte. With `backwards`, the DFA reads reversed input.
    Patterns must be ASCII and may use character classes, groups, alternation, greedy quantifiers and the `i` flag.
    """
    if len(patterns) > MAX_RULES:
        raise ValueError(f"An automaton holds at most {MAX_RULES} patterns")
    nfa = _PositionAutomaton(backwards)
    rules = [
        nfa.sequence(parser.parse(f"(?:{pattern})".encode("ascii")), False)
        for pattern in patterns
    ]
    start_positions = sum(rule.first for rule in rules)
    class_ids = {
        mask: class_id for class_id, mask in enumerate(dict.fromkeys(nfa.reading))
    }

    # Subset construction: each DFA state is keyed by its candidate next positions and the rules it accepts.
    subsets = [
        (
            start_positions,
            sum(rule.optional << rule_id for rule_id, rule in enumerate(rules)),
        )
    ]
    state_ids = {subsets[0]: 0}
    successors = {}
    transitions = []
    for candidates, _ in subsets:
        for matched in (candidates & mask for mask in class_ids):
            if matched not in successors:
                follow_mask, accept_mask = subsets[0] if anywhere else (0, 0)
                for position in _iter_set_bits(matched):
                    follow_mask |= nfa.follow[position]
                accept_mask |= sum(
                    bool(matched & rule.last) << rule_id
                    for rule_id, rule in enumerate(rules)
                )
                successors[matched] = state_ids.setdefault(
                    (follow_mask, accept_mask), len(state_ids)
                )
                if len(state_ids) > len(subsets):
                    subsets.append((follow_mask, accept_mask))
            transitions.append(successors[matched])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )

    byte_classes = np.array([class_ids[mask] for mask in nfa.reading], np.uint8)
    accepts = np.array([accept_mask for _, accept_mask in subsets], np.int64)
    return _minimise(
        Automaton(
            byte_classes,
            np.array(transitions, np.int32).reshape(len(subsets), -1),
            accepts,
        )
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Merge equivalent states. Partition blocks are numbered by first occurrence, so the start state stays 0."""
    blocks, n_blocks = dfa.accepts, 0
    while True:
        block_ids = {}
        signatures = np.column_stack([blocks, blocks[dfa.transitions]])
        blocks = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures],
            np.int32,
        )
        if len(block_ids) == n_blocks:
            representatives = np.unique(blocks, return_index=True)[1]
            return Automaton(
                dfa.byte_classes,
                blocks[dfa.transitions[representatives]],
                dfa.accepts[representatives],
            )
        n_blocks = len(block_ids)
