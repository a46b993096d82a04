"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, escapes, classes, ``.``, groups, ``|``, and the quantifiers ``* + ? {m} {m,} {m,n}``.
They must be ASCII, and ``.`` and negated classes match a single byte. Compilation follows the standard steps:
Glushkov's position automaton, subset construction, and Moore's minimisation by partition refinement.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from listpulse.llm.words import translate

# This byte never occurs in valid UTF-8 and no pattern matches it, so it terminates every match.
SEPARATOR_BYTE = b"\xff"

_MAX_STATES = 20_000
_LANE_BYTES = 256
_TOKEN_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\(\?:|.",
    re.DOTALL,
)
_UNSUPPORTED_PATTERN = re.compile(r"[*+?^$]|\{\d.*|\\[bBAZz0-9]")
_QUANTIFIER_BOUNDS = {"*": (0, None), "+": (1, None), "?": (0, 1)}


class Pattern(NamedTuple):
    """A regular expression and whether it matches ASCII letters case-insensitively."""

    source: str
    ignore_case: bool = False


@dataclass(frozen=True)
class Automaton:
    """A DFA whose start state is 0.

    Attributes:
        classes: the equivalence class of each byte; bytes that no pattern distinguishes share a class.
        transitions: the next state, indexed by state and byte class.
        accepted: for each state, a bitmask of the patterns it accepts.
    """

    classes: bytes
    transitions: np.ndarray
    accepted: np.ndarray

    @classmethod
    def anchored(cls, pattern: Pattern) -> Automaton:
        """Build a DFA that accepts at the end of each match anchored at the start of the input."""
        return (
            _PositionAutomaton([pattern], backwards=False)
            .determinised(anywhere=False)
            .minimised()
        )

    @classmethod
    def start_finder(cls, patterns: Sequence[Pattern]) -> Automaton:
        """Build a DFA that scans text in reverse and accepts wherever a match of any pattern starts."""
        if len(patterns) > 63:
            raise ValueError("One automaton takes at most 63 patterns")
        return (
            _PositionAutomaton(patterns, backwards=True)
            .determinised(anywhere=True)
            .minimised()
        )

    def minimised(self) -> Automaton:
        """Return the minimal DFA, obtained by merging equivalent states."""
        blocks, num_blocks = self.accepted, 0
        while True:
            signatures = np.column_stack([blocks, blocks[self.transitions]])
            block_ids: dict[bytes, int] = {}
            blocks = np.array(
                [
                    block_ids.setdefault(row.tobytes(), len(block_ids))
                    for row in signatures
                ],
                np.int32,
            )
            if len(block_ids) == num_blocks:
                break
            num_blocks = len(block_ids)
        representatives = np.unique(blocks, return_index=True)[1]
        return Automaton(
            self.classes,
            blocks[self.transitions[representatives]],
            self.accepted[representatives],
        )

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte.

        The input is split into lanes that run in lockstep, each speculatively starting in state 0. If the
        previous lane ended in a different state, the lane is rescanned until the two runs converge.
        """
        num_classes = self.transitions.shape[1]
        table = (self.transitions * num_classes).ravel()
        classes = np.zeros(-(-len(data) // _LANE_BYTES) * _LANE_BYTES, np.uint8)
        classes[: len(data)] = translate(data, self.classes)
        steps = classes.reshape(-1, _LANE_BYTES).T.astype(table.dtype, order="C")
        current = np.zeros(steps.shape[1], table.dtype)
        for step in steps:
            current = table.take(current + step, out=step, mode="clip")
        row_offsets = steps.T.ravel()

        offsets_view = memoryview(row_offsets)
        classes_view = memoryview(classes)
        table_view = memoryview(table)
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for position in range(lane_start, len(data)):
                row_offset = table_view[
                    offsets_view[position - 1] + classes_view[position]
                ]
                if row_offset == offsets_view[position]:
                    break
                offsets_view[position] = row_offset
        return row_offsets[: len(data)] // num_classes

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if there is no match.

        ``data`` must end with :data:`SEPARATOR_BYTE`.
        """
        transitions = memoryview(self.transitions)
        accepted = memoryview(self.accepted)
        dead_state = transitions[0, self.classes[SEPARATOR_BYTE[0]]]
        state, position, end = 0, start, start
        while state != dead_state:
            state = transitions[state, self.classes[data[position]]]
            position = position + 1
            if accepted[state]:
                end = position
        return end


class _Fragment(NamedTuple):
    """A sub-expression: whether it matches the empty string, and its first and last positions as bitsets."""

    empty: bool = True
    first: int = 0
    last: int = 0


class _PositionAutomaton:
    """The Glushkov automaton of a list of patterns, with one state per position that consumes a byte."""

    def __init__(self, patterns: Sequence[Pattern], backwards: bool):
        self._backwards = backwards
        self._follows: list[int] = []
        self._consumers = [0] * 256
        self._wholes = []
        for pattern in patterns:
            self._pattern = pattern
            self._tokens = [*_TOKEN_PATTERN.findall(pattern.source), ")"]
            self._cursor = 0
            self._wholes.append(self._group())
            if (
                self._cursor != len(self._tokens)
                or self._wholes[-1].empty
                or not pattern.source.isascii()
            ):
                raise ValueError(
                    f"{pattern.source!r} is unbalanced, not ASCII, or matches the empty text"
                )

    def determinised(self, anywhere: bool) -> Automaton:
        """Build a DFA by subset construction. Each state pairs the possible next positions with an accept mask."""
        class_masks = list(dict.fromkeys(self._consumers))
        first = sum(root.first for root in self._wholes)
        states = [(first, 0)]
        state_ids = {(first, 0): 0}
        target_ids = {}
        transitions = []
        for active, _ in states:
            for matched in {
                active & class_mask for class_mask in class_masks
            } - target_ids.keys():
                next_positions = first if anywhere else 0
                for position in _iter_set_bits(matched):
                    next_positions |= self._follows[position]
                state = next_positions, sum(
                    1 << bit
                    for bit, root in enumerate(self._wholes)
                    if matched & root.last
                )
                if state not in state_ids:
                    state_ids[state] = len(states)
                    states.append(state)
                target_ids[matched] = state_ids[state]
            transitions.append(
                [target_ids[active & class_mask] for class_mask in class_masks]
            )
            if len(states) > _MAX_STATES:
                raise ValueError(
                    "The patterns need too many states; use fewer counted repeats"
                )
        classes = bytes(map(class_masks.index, self._consumers))
        return Automaton(
            classes,
            np.array(transitions, np.int32),
            np.array([accepted for _, accepted in states], np.int64),
        )

    def _group(self) -> _Fragment:
        """Parse alternatives up to and including the closing parenthesis."""
        alternatives = [_Fragment()]
        while (token := self._next()) != ")":
            if token == "|":
                alternatives.append(_Fragment())
            else:
                alternatives[-1] = self._chain(
                    alternatives[-1], self._repeated(self._cursor - 1)
                )
        empty, first, last = map(sum, zip(*alternatives, strict=True))
        return _Fragment(empty > 0, first, last)

    def _repeated(self, start: int) -> _Fragment:
        """Parse an atom and its optional quantifier. A counted quantifier re-parses the atom for each copy."""
        copies = [self._atom(start)]
        token = self._next()
        if match := re.fullmatch(r"\{(\d+)(,?)(\d*)\}", token):
            min_count, max_count = int(match[1]), (
                int(match[3]) if match[3] else None if match[2] else int(match[1])
            )
        elif token in _QUANTIFIER_BOUNDS:
            min_count, max_count = _QUANTIFIER_BOUNDS[token]
        else:
            self._cursor -= 1
            return copies[0]
        saved_cursor = self._cursor
        copies += [self._atom(start) for _ in range(1, max_count or min_count)]
        self._cursor = saved_cursor
        if max_count is None:
            self._link(copies[-1].last, copies[-1].first)
        result = _Fragment()
        for index, copy in enumerate(copies[:max_count]):
            result = self._chain(
                result, copy._replace(empty=copy.empty or index >= min_count)
            )
        return result

    def _atom(self, start: int) -> _Fragment:
        self._cursor = start
        token = self._next()
        if token in ("(", "(?:"):
            return self._group()
        if _UNSUPPORTED_PATTERN.fullmatch(token):
            raise ValueError(
                f"{self._pattern.source!r} uses {token!r} in a way that an automaton cannot match"
            )
        position_mask = 1 << len(self._follows)
        self._follows.append(0)
        flags = re.IGNORECASE if self._pattern.ignore_case else 0
        for byte in b"".join(
            re.findall(token.encode(), bytes(range(SEPARATOR_BYTE[0])), flags)
        ):
            self._consumers[byte] |= position_mask
        return _Fragment(False, position_mask, position_mask)

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        if self._backwards:
            left, right = right, left
        self._link(left.last, right.first)
        return _Fragment(
            left.empty and right.empty,
            left.first | (right.first if left.empty else 0),
            right.last | (left.last if right.empty else 0),
        )

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self._follows[position] |= targets

    def _next(self) -> str:
        if self._cursor == len(self._tokens):
            raise ValueError(f"{self._pattern.source!r} is unbalanced")
        self._cursor += 1
        return self._tokens[self._cursor - 1]


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
