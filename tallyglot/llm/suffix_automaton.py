"""A generalised suffix automaton over sequences of word IDs (Blumer et al., 1987)."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

NONE = -1


class SuffixAutomaton:
    """Recognises every substring of every item, in space linear in their total length.

    A *window* of item ``i`` is an n-gram of ``window_sizes[i]`` words. Each distinct window is
    indexed once, at the state that represents it, along with the items that contain it. All tables
    are flat integer arrays, so the automaton is cheap to serialise and keep in memory.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        self._longest = array("i", [0])
        self._link = array("i", [NONE])
        edges = [{}]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(edges, state, word)
        self._first_edge = array("i", accumulate(map(len, edges), initial=0))
        self._edge_word = array(
            "i", (word for out_edges in edges for word in sorted(out_edges))
        )
        self._edge_target = array(
            "i", (out_edges[word] for out_edges in edges for word in sorted(out_edges))
        )
        edges.clear()
        self._note_windows(items, window_sizes)

    def windows_in(self, words: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Scan ``words`` and yield ``start, end, window, match_length`` for each matching window.

        ``match_length`` is the length of the longest substring of any item that ends at ``end``.
        """
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (target := self._follow(state, word)) == NONE and state:
                state = self._link[state]
                match_length = self._longest[state]
            if target == NONE:
                continue
            state, match_length = target, match_length + 1
            window = self._first_window[state]
            while window != NONE:
                if self._window_words[window] <= match_length:
                    yield end - self._window_words[window], end, window, match_length
                window = self._next_window[window]

    def items_with(self, window: int) -> Sequence[int]:
        """Return the indices of the items that contain ``window``."""
        return self._holders[
            self._first_holder[window] : self._first_holder[window + 1]
        ]

    def _follow(self, state: int, word: int) -> int:
        end = self._first_edge[state + 1]
        edge = bisect_left(self._edge_word, word, self._first_edge[state], end)
        return (
            self._edge_target[edge]
            if edge < end and self._edge_word[edge] == word
            else NONE
        )

    def _extend(self, edges: list[dict], last: int, word: int) -> int:
        if word in edges[last]:
            return self._exact_successor(edges, last, word)
        new_state = self._add_state(edges, self._longest[last] + 1, 0, {})
        while last != NONE and word not in edges[last]:
            edges[last][word] = new_state
            last = self._link[last]
        if last != NONE:
            self._link[new_state] = self._exact_successor(edges, last, word)
        return new_state

    def _exact_successor(self, edges: list[dict], state: int, word: int) -> int:
        """Return the state whose longest string is ``state``'s plus ``word``, cloning if needed."""
        target = edges[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(edges, length, self._link[target], dict(edges[target]))
        self._link[target] = clone
        while state != NONE and edges[state].get(word) == target:
            edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, edges: list[dict], max_length: int, link: int, out_edges: dict
    ) -> int:
        self._longest.append(max_length)
        self._link.append(link)
        edges.append(out_edges)
        return len(edges) - 1

    def _note_windows(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        """Build a linked list per state of its own windows, then those of its suffix links."""
        items_by_state = defaultdict(list)
        for index, (item, size) in enumerate(zip(items, window_sizes, strict=True)):
            state = 0
            for end, word in enumerate(item, 1):
                state = self._follow(state, word)
                while self._longest[self._link[state]] >= size:
                    state = self._link[state]
                if end >= size:
                    items_by_state[state].append(index)

        self._first_window = array("i", [NONE]) * len(self._link)
        self._next_window, self._window_words = array("i"), array("i")
        self._first_holder, self._holders = array("i", [0]), array("i")
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            head = self._first_window[self._link[state]]
            item_indices = set(items_by_state.pop(state, ()))
            for size in sorted({window_sizes[index] for index in item_indices}):
                self._next_window.append(head)
                head = len(self._window_words)
                self._window_words.append(size)
                self._holders.extend(
                    index for index in item_indices if window_sizes[index] == size
                )
                self._first_holder.append(len(self._holders))
            self._first_window[state] = head
