"""A generalised suffix automaton of word sequences (Blumer et al., 1985), stored as flat arrays.

It accepts every word-level substring of every sequence, using at most two states per word. Streaming a text through it
yields, at each word, the length of the longest substring that ends there and occurs in an indexed sequence.
"""

from __future__ import annotations

import itertools
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """An automaton whose state s represents substrings of up to ``lengths[s]`` words and has suffix link ``links[s]``."""

    def __init__(self, sequences: Iterable[list[int]]):
        self.lengths = array("i", [0])
        self.links = array("i", [-1])
        transitions = [{}]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(transitions, state, word)
        self._bounds = array(
            "i", itertools.accumulate(map(len, transitions), initial=0)
        )
        self._words = array(
            "Q", (word for outgoing in transitions for word in sorted(outgoing))
        )
        self._targets = array(
            "i",
            (outgoing[word] for outgoing in transitions for word in sorted(outgoing)),
        )

    def stream(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        bounds = self._bounds
        edge_labels = self._words
        state = 0
        length = 0
        for word in words:
            while True:
                edge = bisect_left(edge_labels, word, bounds[state], bounds[state + 1])
                if edge < bounds[state + 1] and edge_labels[edge] == word:
                    state, length = self._targets[edge], length + 1
                    break
                if not state:
                    break
                state = self.links[state]
                length = self.lengths[state]
            yield state, length

    def shortest_first(self) -> list[int]:
        """Return the non-root states sorted by length, so that each follows the target of its suffix link."""
        return sorted(range(1, len(self.lengths)), key=self.lengths.__getitem__)

    def _extend(self, transitions: list[dict], last_state: int, word: int) -> int:
        if word in transitions[last_state]:
            return self._follow(transitions, last_state, word)
        new_state = self._add_state(transitions, {}, self.lengths[last_state] + 1, 0)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word], state = new_state, self.links[state]
        if state >= 0:
            self.links[new_state] = self._follow(transitions, state, word)
        return new_state

    def _follow(self, transitions: list[dict], state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = transitions[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add_state(
            transitions,
            dict(transitions[target]),
            self.lengths[state] + 1,
            self.links[target],
        )
        self.links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word], state = clone, self.links[state]
        return clone

    def _add_state(
        self, transitions: list[dict], outgoing: dict, length: int, suffix_link: int
    ) -> int:
        transitions.append(outgoing)
        self.lengths.append(length)
        self.links.append(suffix_link)
        return len(transitions) - 1
