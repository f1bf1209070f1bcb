"""A generalised suffix automaton over the words of benchmark items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class ItemAutomaton:
    """Matches any contiguous word sequence that occurs in an item, in amortised constant time per word.

    Words are integer IDs. A *window* is ``window_size`` consecutive words of an item, or the whole item if shorter.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[int]]], window_size: int):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows = self._index_windows(items, window_size)

    def read(
        self, words: Iterable[int]
    ) -> tuple[int, list[tuple[int, int, frozenset[str]]]]:
        """Return the longest match length, and the start, end and item IDs of every window occurrence."""
        longest_match, occurrences = 0, []
        for end, (state, match_length) in enumerate(self._walk(words), 1):
            if match_length > longest_match:
                longest_match = match_length
            for length, item_ids in self._windows[state]:
                if length <= match_length:
                    occurrences.append((end - length, end, item_ids))
        return longest_match, occurrences

    def _walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state after each word and the length of the longest match ending at that word."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def _new_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._new_state(self._longest[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _index_windows(
        self, items: Sequence[tuple[str, Sequence[int]]], window_size: int
    ) -> list[tuple]:
        """Return, for each state, the length and item IDs of every window that is a suffix of its longest sequence."""
        states_by_length = sorted(
            range(1, len(self._links)), key=self._longest.__getitem__
        )
        last_window_state = list(range(len(self._links)))
        for state in states_by_length:
            if self._longest[self._links[state]] >= window_size:
                last_window_state[state] = last_window_state[self._links[state]]

        items_by_state = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            length = min(window_size, len(words))
            for state, match_length in self._walk(words):
                if match_length >= length:
                    items_by_state[last_window_state[state]][length].add(item_id)

        windows = [()] * len(self._links)
        for state in states_by_length:
            state_windows = tuple(
                (length, frozenset(ids))
                for length, ids in items_by_state.get(state, {}).items()
            )
            windows[state] = windows[self._links[state]] + state_windows
        return windows
