"""Probabilistic automata, inferred from example strings by merging the states of a prefix tree.

Implements ALERGIA from Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a
State Merging Method" (1994): two states are merged unless their suffix distributions differ by
more than the Hoeffding bound.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# End-of-string marker.
END_SYMBOL = "\0"

# Classes of characters that a random generator treats alike. Estimating the frequency of a class
# takes far fewer examples than estimating the frequency of each of its characters.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
)
_CHAR_CLASS_BY_SYMBOL = {
    symbol: char_class for char_class in _CHAR_CLASSES for symbol in char_class
}
_UNSEEN_LOG_PROB = math.log(1e-6)


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    next: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton; ``arcs[state][symbol]`` is (log probability, next state)."""

    arcs: list[dict[str, tuple[float, int]]]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.01) -> "Automaton":
        """Learn from at least one example. A higher ``significance`` merges fewer states."""
        bound_factor = math.sqrt(math.log(2 / significance) / 2)
        state_ids = {_build_prefix_tree(examples): 0}
        while frontier := [
            (parent, symbol)
            for parent in state_ids
            for symbol, child in parent.next.items()
            if child not in state_ids
        ]:
            parent, symbol = max(frontier, key=lambda arc: arc[0].counts[arc[1]])
            child = parent.next[symbol]
            if compatible := [
                state
                for state in state_ids
                if _is_compatible(state, child, bound_factor)
            ]:
                subtree_counts = _count_subtree_symbols(child)
                parent.next[symbol] = max(
                    compatible, key=lambda state: _score_state(state, subtree_counts)
                )
                _merge_subtree(child, parent.next[symbol])
            else:
                state_ids[child] = len(state_ids)
        return cls([_build_transitions(state, state_ids) for state in state_ids])

    def log_likelihood(self, text: str) -> float:
        """Return a string's log probability. A symbol with no transition incurs a fixed penalty."""
        total, state = 0.0, 0
        for symbol in text + END_SYMBOL:
            log_prob, state = self.arcs[state].get(symbol) or (_UNSEEN_LOG_PROB, state)
            total += log_prob
        return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.next.setdefault(symbol, _State())
        state.counts[END_SYMBOL] += 1
    return root


def _count_by_class(counts: Counter) -> Counter:
    class_counts = Counter()
    for symbol, count in counts.items():
        class_counts[_CHAR_CLASS_BY_SYMBOL.get(symbol, symbol)] += count
    return class_counts


def _is_compatible(state: _State, subtree: _State, bound_factor: float) -> bool:
    """Check recursively that symbol and class frequencies agree within the Hoeffding bound."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = bound_factor * (n**-0.5 + m**-0.5)
        if bound >= 1:
            continue
        symbol_counts = left.counts, right.counts
        for a, b in (symbol_counts, map(_count_by_class, symbol_counts)):
            if any(abs(a[key] / n - b[key] / m) > bound for key in a.keys() | b.keys()):
                return False
        stack += [
            (left.next[key], child)
            for key, child in right.next.items()
            if key in left.next
        ]
    return True


def _count_subtree_symbols(subtree: _State) -> Counter:
    symbol_counts, stack = Counter(), [subtree]
    while stack:
        state = stack.pop()
        symbol_counts.update(state.counts)
        stack += state.next.values()
    return symbol_counts


def _score_state(state: _State, symbol_counts: Counter) -> float:
    """Return the log likelihood of symbol counts under a state, used to rank compatible states."""
    log_probs = _log_probabilities(state)
    return sum(
        count * log_probs.get(symbol, _UNSEEN_LOG_PROB)
        for symbol, count in symbol_counts.items()
    )


def _merge_subtree(source_root: _State, target_root: _State) -> None:
    stack = [(source_root, target_root)]
    while stack:
        source, target = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if target.next.setdefault(symbol, child) is not child:
                stack.append((child, target.next[symbol]))


def _log_probabilities(state: _State) -> dict[str, float]:
    """Return symbol log probabilities, smoothed within each character class.

    Each class keeps its total probability. The more distinct symbols observed in a class, the
    more probability each unseen symbol receives.
    """
    total, log_probs = state.counts.total(), {}
    for char_class, count in _count_by_class(state.counts).items():
        num_seen = sum(symbol in state.counts for symbol in char_class)
        for symbol in char_class:
            prob_in_class = (state.counts[symbol] + num_seen / len(char_class)) / (
                count + num_seen
            )
            log_probs[symbol] = math.log(prob_in_class * count / total)
    return log_probs


def _build_transitions(
    state: _State, state_ids: dict[_State, int]
) -> dict[str, tuple[float, int]]:
    default_target = (
        state.next[max(state.next, key=state.counts.get)] if state.next else state
    )
    return {
        symbol: (log_prob, state_ids[state.next.get(symbol, default_target)])
        for symbol, log_prob in _log_probabilities(state).items()
    }
