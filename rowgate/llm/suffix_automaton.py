"""Suffix automaton for substring matching against a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A generalized suffix automaton (Blumer et al., 1987), with size linear in the input length.

    Each state represents the substrings that share a set of end positions. ``longest[state]`` is
    the length of the longest one, ``link[state]`` is the suffix link, and ``moves[state]`` holds
    the outgoing transitions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_id, end))
        #: The end positions (endpos set) of each state, as ``(sequence_id, end)`` pairs.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.moves]
        for state, sequence_id, end in prefixes:
            while state > 0:
                self.ends[state].add((sequence_id, end))
                state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest suffix found in any sequence, per token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def places(self, state: int) -> Iterator[tuple[int, int, int]]:
        """Yield the positions where a suffix of the state's longest substring ends.

        Each is a ``(sequence_id, end, length)`` tuple for the longest suffix ending there.
        """
        seen: set[tuple[int, int]] = set()
        while state > 0:
            for sequence_id, end in sorted(self.ends[state] - seen):
                yield sequence_id, end, self.longest[state]
            seen, state = self.ends[state], self.link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_target(last, token)
        state = self._add(self.longest[last] + 1, {}, 0)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact_target(last, token)
        return state

    def _exact_target(self, source: int, token: int) -> int:
        """Return the state whose longest substring is the source's followed by ``token``.

        Clones the transition's target if it also represents longer substrings.
        """
        target = self.moves[source][token]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add(
            self.longest[source] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(token) == target:
            self.moves[source][token] = clone
            source = self.link[source]
        return clone

    def _add(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.longest.append(max_length)
        self.moves.append(transitions)
        self.link.append(suffix_link)
        return len(self.moves) - 1
