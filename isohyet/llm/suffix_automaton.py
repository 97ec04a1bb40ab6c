"""A generalized suffix automaton over words (Blumer et al., "Complete inverted files", 1987).

Each state represents the substrings (word sequences) with the same end positions in the items. They are suffixes
of the state's longest substring, and the shortest is one word longer than the longest substring of its suffix link.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

_NONE = -1


class Item(NamedTuple):
    """A text to search for. Any ``window`` consecutive words from it count as an occurrence."""

    name: str | None
    words: Sequence[bytes]
    window: int


class Occurrence(NamedTuple):
    """A window of the named items, ending at ``end`` (exclusive) within a match of ``match_length`` words so far."""

    end: int
    window: int
    match_length: int
    names: tuple[str | None, ...]


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, using about 100 bytes per indexed word."""

    vocabulary: dict[bytes, int]
    longest: array
    link: array
    first_edge: array
    edge_word: array
    edge_target: array
    # Per state: the windows it represents, and the nearest state on its suffix-link path (inclusive) that has any.
    windows: list[tuple[tuple[int, tuple[str | None, ...]], ...]]
    nearest_window: array

    @classmethod
    def of(cls, items: Sequence[Item]) -> "SuffixAutomaton":
        """Build an automaton over all items, in time linear in the total word count."""
        vocabulary, builder = {}, _AutomatonBuilder()
        for item in items:
            builder.add(
                vocabulary.setdefault(word, len(vocabulary)) for word in item.words
            )
        automaton = cls(
            vocabulary,
            builder.longest,
            builder.link,
            array("i", accumulate(map(len, builder.edges), initial=0)),
            array(
                "i", (word_id for edges in builder.edges for word_id in sorted(edges))
            ),
            array(
                "i",
                (
                    edges[word_id]
                    for edges in builder.edges
                    for word_id in sorted(edges)
                ),
            ),
            [()] * len(builder.edges),
            array("i", [_NONE]) * len(builder.edges),
        )
        builder.edges.clear()
        automaton._mark_windows(items)
        return automaton

    def matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest match with any item that ends at that word."""
        state = length = 0
        for word in words:
            state, length = self._advance(state, length, word)
            yield state, length

    def occurrences(self, words: Iterable[bytes]) -> Iterator[Occurrence]:
        """Yield every occurrence of an item's window in ``words``."""
        for end, (state, length) in enumerate(self.matches(words), 1):
            window_state = self.nearest_window[state]
            while window_state != _NONE:
                for window, names in self.windows[window_state]:
                    if window <= length:
                        yield Occurrence(end, window, length, names)
                window_state = self.nearest_window[self.link[window_state]]

    def _advance(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        word_id = self.vocabulary.get(word)
        while word_id is not None and state != _NONE:
            end = self.first_edge[state + 1]
            edge = bisect_left(self.edge_word, word_id, self.first_edge[state], end)
            if edge < end and self.edge_word[edge] == word_id:
                return self.edge_target[edge], min(length, self.longest[state]) + 1
            state = self.link[state]
        return 0, 0

    def _mark_windows(self, items: Sequence[Item]) -> None:
        names_by_window: dict[tuple[int, int], dict[str | None, None]] = {}
        for item in items:
            state = length = 0
            for word in item.words:
                state, length = self._advance(state, length, word)
                if length >= item.window:
                    while self.longest[self.link[state]] >= item.window:
                        state = self.link[state]
                    names_by_window.setdefault((state, item.window), {})[
                        item.name
                    ] = None
        # Nearly all windows of an item have the same entry, so intern the entries to save memory.
        interned = {}
        for (state, window), names in names_by_window.items():
            entry = (*self.windows[state], (window, tuple(names)))
            self.windows[state] = interned.setdefault(entry, entry)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self.nearest_window[state] = (
                state if self.windows[state] else self.nearest_window[self.link[state]]
            )


class _AutomatonBuilder:
    """Online suffix automaton construction, restarting from the root state for each item."""

    def __init__(self) -> None:
        self.longest = array("i", [0])
        self.link = array("i", [_NONE])
        self.edges: list[dict[int, int]] = [{}]

    def add(self, word_ids: Iterable[int]) -> None:
        state = 0
        for word_id in word_ids:
            state = (
                self._exact_target(state, word_id)
                if word_id in self.edges[state]
                else self._extend(state, word_id)
            )

    def _extend(self, state: int, word_id: int) -> int:
        new_state = self._new_state(self.longest[state] + 1, 0, {})
        while state != _NONE and word_id not in self.edges[state]:
            self.edges[state][word_id] = new_state
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exact_target(state, word_id)
        return new_state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus the word, cloning the target if needed."""
        target = self.edges[state][word_id]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.link[target], dict(self.edges[target])
        )
        self.link[target] = clone
        while state != _NONE and self.edges[state].get(word_id) == target:
            self.edges[state][word_id] = clone
            state = self.link[state]
        return clone

    def _new_state(self, max_length: int, link: int, edges: dict[int, int]) -> int:
        self.longest.append(max_length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1
