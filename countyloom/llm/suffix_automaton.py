"""An array-backed generalised suffix automaton over the words of test items.

It accepts every contiguous word sequence in an item (Blumer et al., "The smallest automaton
recognizing the subwords of a text", 1985). Streaming a text through it gives, at each word, the
longest match against any item that ends at that word, in amortised constant time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np

from countyloom.llm.batches import lengths_to_offsets


class _AutomatonBuilder:
    """Builds each state's transitions, suffix link and maximum length. State 0 is the empty string."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.depths = [0]

    def _new_state(self, depth: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.depths) - 1

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the target of `state` on `symbol`, cloning it unless it is exactly one deeper."""
        target = self.moves[state][symbol]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._new_state(depth, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, symbol: int) -> int:
        """Append a symbol to the item prefix at `state`, and return the new prefix's state."""
        if symbol in self.moves[state]:
            return self._exact_target(state, symbol)
        new_state = self._new_state(self.depths[state] + 1, 0, {})
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, symbol)
        return new_state


def _to_int32_array(values: Iterable[int]) -> np.ndarray:
    return np.fromiter(values, np.int32)


class Match(NamedTuple):
    """The lengths of the longest window and of the full match ending at word `end` (exclusive)."""

    end: int
    window_words: int
    run_words: int


class SuffixAutomaton(NamedTuple):
    """A suffix automaton over items that marks each state at which an item's window ends.

    A window is `window` consecutive symbols of an item, or the whole item if it is shorter.
    """

    # CSR layout: first_move[s]:first_move[s + 1] slices state s's sorted symbols and their targets.
    first_move: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray
    # The nearest marked state on each state's suffix link chain, including itself; 0 if none.
    nearest_mark: np.ndarray
    # The items with a window at state s are owners[first_owner[s]:first_owner[s + 1]].
    first_owner: np.ndarray
    owners: np.ndarray
    window: int
    shortest_window: int

    @classmethod
    def of(cls, items: Sequence[Sequence[int]], window: int) -> SuffixAutomaton:
        """Build the automaton from symbol sequences, in time linear in their total length."""
        builder = _AutomatonBuilder()
        prefix_states = [
            list(accumulate(item, builder.extend, initial=0))[1:] for item in items
        ]
        links, depths = builder.links, builder.depths
        states_by_depth = sorted(range(1, len(depths)), key=depths.__getitem__)

        window_state = list(range(len(depths)))
        for state in states_by_depth:
            if depths[links[state]] >= window:
                window_state[state] = window_state[links[state]]
        items_by_mark = defaultdict(list)
        for item_index, states in enumerate(prefix_states):
            for state in {
                window_state[end] for end in states[window - 1 :] or states[-1:]
            }:
                items_by_mark[state].append(item_index)
        nearest_mark = [0] * len(depths)
        for state in states_by_depth:
            nearest_mark[state] = (
                state if state in items_by_mark else nearest_mark[links[state]]
            )

        owners = [items_by_mark.get(state, ()) for state in range(len(depths))]
        return cls(
            first_move=lengths_to_offsets(_to_int32_array(map(len, builder.moves))),
            symbols=_to_int32_array(
                symbol
                for transitions in builder.moves
                for symbol in sorted(transitions)
            ),
            targets=_to_int32_array(
                transitions[symbol]
                for transitions in builder.moves
                for symbol in sorted(transitions)
            ),
            links=_to_int32_array(links),
            depths=_to_int32_array(depths),
            nearest_mark=_to_int32_array(nearest_mark),
            first_owner=lengths_to_offsets(_to_int32_array(map(len, owners))),
            owners=_to_int32_array(chain.from_iterable(owners)),
            window=window,
            shortest_window=min([window, *(len(item) for item in items if item)]),
        )

    def stream(self, text: Iterable[int], visited_marks: set[int]) -> Iterator[Match]:
        """Yield a match wherever a window ends in `text`, adding its states to `visited_marks`."""
        offsets, symbols, targets, links, depths, nearest_mark = map(
            memoryview, self[:6]
        )
        state = match_length = 0
        for end, symbol in enumerate(text, 1):
            while True:
                stop = offsets[state + 1]
                transition = bisect_left(symbols, symbol, offsets[state], stop)
                if transition < stop and symbols[transition] == symbol:
                    state = targets[transition]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = depths[state]

            mark = nearest_mark[state]
            # A state covers substrings of several lengths, so its window may exceed the match.
            if mark and match_length < min(depths[mark], self.window):
                mark = nearest_mark[links[mark]]
            if mark:
                yield Match(end, min(depths[mark], self.window), match_length)
            while mark and mark not in visited_marks:
                visited_marks.add(mark)
                mark = nearest_mark[links[mark]]

    def items_of(self, marks: Iterable[int]) -> set[int]:
        """Return the indices of the items that have a window at any of the given marked states."""
        offsets = memoryview(self.first_owner)
        owners = memoryview(self.owners)
        return {
            item for mark in marks for item in owners[offsets[mark] : offsets[mark + 1]]
        }
