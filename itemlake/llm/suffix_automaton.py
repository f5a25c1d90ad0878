"""Generalised suffix automaton over token sequences (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the input sequences, using at most two states per token.

    Each state represents the substrings that share the same end positions. ``places[state]`` lists those positions as
    (sequence index, exclusive end) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_idx, sequence in enumerate(sequences):
            for state, end in self.matching_statistics(sequence):
                while state > 0:
                    self.places[state].append((sequence_idx, end))
                    state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        transitions, state, length = self.moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is that of ``state`` plus ``token``, cloning if necessary."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while state >= 0 and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
