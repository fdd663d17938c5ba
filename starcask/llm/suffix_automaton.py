"""A generalized suffix automaton that indexes every substring of multiple token sequences.

The construction follows Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and
Analysis" (1987). It has at most two states per token.
"""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions; state 0 is the empty string.

    Attributes:
        moves: Transitions of each state, mapping a token to the next state.
        longest: Length of each state's longest substring.
        links: Suffix link of each state, pointing to the state of the longest suffix with more end
            positions; -1 for state 0.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.longest, self.links = [0], [-1]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def follow(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        links = self.links
        max_lengths = self.longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def windows(self, sequence: Iterable[int], length: int) -> Iterator[int]:
        """Yield the state of each ``length``-token window. The sequence must already be indexed."""
        state = 0
        for num_tokens, token in enumerate(sequence, start=1):
            state = self.moves[state][token]
            while self.longest[self.links[state]] >= length:
                state = self.links[state]
            if num_tokens >= length:
                yield state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add(self.longest[last] + 1, 0, {})
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is this state's plus ``token``; clone if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, max_length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.longest.append(max_length)
        self.links.append(link)
        return len(self.moves) - 1
