"""Probabilistic automaton inference from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994).

Transitions are keyed by character class, so random strings share paths even in a small sample. Each state also
counts individual characters, so fixed prefixes and restricted alphabets are still learned.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np

END = ""
# Maximum characters per string in vectorised scoring. Few strings still have a valid path after this many steps.
_BATCH_STEPS = 32
_CLASS_OF = {
    char: chars
    for chars in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for char in chars
}


@dataclass(eq=False)
class _State:
    chars: Counter[str] = field(default_factory=Counter)
    classes: Counter[str] = field(default_factory=Counter)
    moves: dict[str, _State] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton. Each state maps a character or ``END`` to ``(log2 probability, next state)``."""

    states: tuple[dict[str, tuple[float, int]], ...]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of the string, or ``-inf`` if the automaton rejects it."""
        state, total = 0, 0.0
        for char in (*text, END):
            if char not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][char]
            total += log_prob
        return total

    def trace(self, text: str) -> np.ndarray:
        """Return observed and expected log2 probabilities for each character and ``END``. The text must be accepted."""
        state, steps = 0, []
        for char in (*text, END):
            expected, (log_prob, state) = (
                self._mean_bits[state],
                self.states[state][char],
            )
            steps.append((log_prob, expected))
        return np.array(steps).T

    def ceilings(
        self, char_codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on ``log_likelihood`` for each non-empty span of ASCII codes."""
        log_probs, next_states = self._tables
        totals = np.zeros(len(starts))
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        for step in range(_BATCH_STEPS):
            indices = states * 128 + char_codes[starts[active] + step]
            totals[active] += log_probs[indices]
            can_advance = np.isfinite(log_probs[indices]) & (
                starts[active] + step + 1 < ends[active]
            )
            active = active[can_advance]
            states = next_states[indices[can_advance]]
        return totals

    @cached_property
    def _mean_bits(self) -> list[float]:
        return [
            sum(log_prob * 2**log_prob for log_prob, _ in transitions.values())
            for transitions in self.states
        ]

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        entries = [
            transitions.get(chr(code), (-math.inf, 0))
            for transitions in self.states
            for code in range(128)
        ]
        return tuple(map(np.array, zip(*entries)))


def infer_automaton(examples: Iterable[str], significance: float = 0.05) -> Automaton:
    """Build a prefix tree from the examples and merge states that are compatible under a Hoeffding test.

    Uses red-blue state merging, taking the most frequent frontier (blue) state first. It is merged into the closest
    compatible finalised (red) state, or promoted to red if there is none.
    """
    red_states = [_build_prefix_tree(examples)]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _frontier(red_states):
        parent, symbol = max(
            frontier, key=lambda edge: edge[0].moves[edge[1]].classes.total()
        )
        blue_state = parent.moves[symbol]
        matches = [
            red_state
            for red_state in red_states
            if _are_compatible(red_state, blue_state, hoeffding_factor)
        ]
        if matches:
            parent.moves[symbol] = min(
                matches, key=lambda red_state: _distance(red_state, blue_state)
            )
            _merge_subtree(parent.moves[symbol], blue_state)
        else:
            red_states.append(blue_state)
    state_ids = {state: state_id for state_id, state in enumerate(red_states)}
    return Automaton(tuple(_transitions(state, state_ids) for state in red_states))


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in (*example, END):
            symbol = _CLASS_OF.get(char, char)
            state.chars[char] += 1
            state.classes[symbol] += 1
            if char != END:
                state = state.moves.get(symbol) or state.moves.setdefault(
                    symbol, _State()
                )
    return root


def _frontier(red_states: list[_State]) -> list[tuple[_State, str]]:
    red_set = set(red_states)
    return [
        (state, symbol)
        for state in red_states
        for symbol, target in state.moves.items()
        if target not in red_set
    ]


def _frequency_diffs(first: Counter[str], second: Counter[str]) -> list[float]:
    totals = first.total(), second.total()
    return [
        abs(first[key] / totals[0] - second[key] / totals[1])
        for key in sorted(first.keys() | second.keys())
    ]


def _distance(first: _State, second: _State) -> float:
    return sum(_frequency_diffs(first.chars, second.chars)) + sum(
        _frequency_diffs(first.classes, second.classes)
    )


def _are_compatible(
    red_state: _State, blue_state: _State, hoeffding_factor: float
) -> bool:
    """Return whether the two states and all corresponding descendants have frequencies within the Hoeffding bound."""
    stack = [(red_state, blue_state)]
    while stack:
        first, second = stack.pop()
        bound = hoeffding_factor * (
            first.classes.total() ** -0.5 + second.classes.total() ** -0.5
        )
        if bound >= 1:
            continue
        if (
            max(
                _frequency_diffs(first.chars, second.chars)
                + _frequency_diffs(first.classes, second.classes)
            )
            > bound
        ):
            return False
        stack += [
            (first.moves[symbol], target)
            for symbol, target in second.moves.items()
            if symbol in first.moves
        ]
    return True


def _merge_subtree(red_state: _State, blue_state: _State) -> None:
    """Merge the subtree rooted at ``blue_state`` into the automaton at ``red_state``."""
    stack = [(red_state, blue_state)]
    while stack:
        destination, source = stack.pop()
        destination.chars.update(source.chars)
        destination.classes.update(source.classes)
        for symbol, target in source.moves.items():
            if destination.moves.setdefault(symbol, target) is not target:
                stack.append((destination.moves[symbol], target))


def _transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    table = {}
    for symbol, count in state.classes.items():
        class_chars = list(symbol) or [END]
        # Witten-Bell smoothing: states with more distinct characters give more probability mass to unseen ones.
        n_distinct = sum(char in state.chars for char in class_chars)
        for char in class_chars:
            p_char = (state.chars[char] + n_distinct / len(class_chars)) / (
                count + n_distinct
            )
            table[char] = math.log2(
                count / state.classes.total() * p_char
            ), state_ids.get(state.moves.get(symbol), 0)
    return table
