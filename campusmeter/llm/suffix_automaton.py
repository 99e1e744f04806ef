"""A word-level generalised suffix automaton (Blumer et al., 1985) that accepts every substring of its texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A substring index. ``ends[state]`` lists the (text index, exclusive end) of the state's occurrences."""

    def __init__(self, texts: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for text in texts:
            state = 0
            for word in text:
                state = self._extend(state, word)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for text_index, text in enumerate(texts):
            for end, (state, _) in enumerate(self.matching_statistics(text), 1):
                for suffix_state, _ in self.suffixes(state, end):
                    self.ends[suffix_state].append((text_index, end))

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                length = length + 1
            yield state, length

    def suffixes(
        self, state: int, length: int, min_length: int = 1
    ) -> Iterator[tuple[int, int]]:
        """Yield (state, length) for a match and its suffix-link ancestors, down to ``min_length`` words."""
        while state and length >= min_length:
            yield state, length
            state = self._link[state]
            length = self._longest[state]

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone
