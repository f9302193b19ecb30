"""A generalised suffix automaton that accepts every substring of a set of sequences."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from math import inf

_ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """Finds every window (n-gram) of the indexed sequences in one pass over a token stream.

    The automaton is stored in flat arrays, using about 60 bytes per indexed token.

    Args:
        sequences: lists of unsigned 64-bit tokens.
        window_sizes: the window size for each sequence, in tokens.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        builder = _AutomatonBuilder(sequences)
        self._windows = array("i", window_sizes)
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)
        self._move_offsets = array("i", accumulate(map(len, builder.moves), initial=0))
        self._tokens = array("Q")
        self._targets = array("i")
        for transitions in builder.moves:
            for token in sorted(transitions):
                self._tokens.append(token)
                self._targets.append(transitions[token])
        self._mark_windows(sequences)

    def longest_matches(
        self, tokens: Iterable[int], max_length: float = inf
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest indexed suffix's state and length at each token, up to `max_length`."""
        state, length = _ROOT, 0
        for token in tokens:
            while (target := self._move(state, token)) == _NO_STATE and state != _ROOT:
                state = self._links[state]
                length = self._lengths[state]
            if target != _NO_STATE:
                state = target
                length = min(length + 1, max_length)
                while self._lengths[self._links[state]] >= length:
                    state = self._links[state]
            yield state, length

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and sequence index of each window occurrence."""
        for end, (state, length) in enumerate(self.longest_matches(tokens), start=1):
            state = self._nearest_marked[state]
            while state != _ROOT:
                marks_start, marks_end = self._mark_offsets[state : state + 2]
                for seq_idx in self._marks[marks_start:marks_end]:
                    if self._windows[seq_idx] <= length:
                        yield end - self._windows[seq_idx], end, seq_idx
                state = self._nearest_marked[self._links[state]]

    def _move(self, state: int, token: int) -> int:
        end = self._move_offsets[state + 1]
        idx = bisect_left(self._tokens, token, self._move_offsets[state], end)
        return (
            self._targets[idx]
            if idx < end and self._tokens[idx] == token
            else _NO_STATE
        )

    def _mark_windows(self, sequences: Sequence[Sequence[int]]) -> None:
        """Mark each state with the sequences whose windows it matches.

        Also record the nearest marked state along each state's suffix links.
        """
        marks: list[list[int]] = [[] for _ in self._links]
        for seq_idx, (tokens, window_size) in enumerate(
            zip(sequences, self._windows, strict=True)
        ):
            matches = self.longest_matches(tokens, window_size)
            for state in {state for state, length in matches if length == window_size}:
                marks[state].append(seq_idx)
        self._mark_offsets = array("i", accumulate(map(len, marks), initial=0))
        self._marks = array(
            "i", (seq_idx for seq_indices in marks for seq_idx in seq_indices)
        )
        nearest = self._nearest_marked = array("i", [_ROOT]) * len(marks)
        for state in sorted(range(1, len(marks)), key=self._lengths.__getitem__):
            nearest[state] = state if marks[state] else nearest[self._links[state]]


class _AutomatonBuilder:
    """Builds the automaton online, tracking transitions, suffix link and max length per state."""

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [_NO_STATE]
        self.lengths = [0]
        for tokens in sequences:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add({}, _ROOT, self.lengths[state] + 1)
        while state != _NO_STATE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state != _NO_STATE:
            self.links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest string is `state`'s plus `token`, cloning if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state != _NO_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone
