"""Find maximal periodic runs in a word sequence using a suffix automaton and a link-cut tree.

The suffix links from the latest state to the root cover every suffix of the words read so far.
The link-cut tree (Sleator and Tarjan) divides that path into preferred paths whose states share the
same last end position, stored as the path's colour. Appending a word runs an access operation that
visits each of these paths once and merges them under one colour, in amortised logarithmic time.

If a preferred path's longest suffix has ``length`` words and last ended ``distance <= length``
words ago, the two occurrences overlap or are adjacent. A square (tandem repeat) then ends here, in
a run that extends ``length + distance`` words back. Since there is no closer occurrence, the
distance is the smallest period of that run.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

# State 0 is a null sentinel, so missing links and children need no special handling.
_ROOT = 1


def iter_periodic_runs(
    symbols: Sequence[Hashable], min_length: int, min_repeats: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and smallest period of each maximal run, ordered by end position.

    A run must span at least ``min_length`` symbols and ``min_repeats`` full periods (minimum two).
    """
    automaton = SuffixAutomaton()
    for end, symbol in enumerate(symbols, start=1):
        for match_length, period in automaton.append(symbol):
            length = match_length + period
            run_continues = end < len(symbols) and symbols[end] == symbols[end - period]
            if not run_continues and length >= max(min_length, min_repeats * period):
                yield end - length, length, period


class SuffixAutomaton:
    """An online suffix automaton that tracks the last end position of each state.

    Each preferred path of the suffix link tree is a splay tree, with shorter states to the left.
    Its root stores the path's colour, and the root's parent pointer is the path-parent pointer.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}, {}]
        self._length = [0, 0]
        self._link = [0, 0]
        self._colour = [0, 0]
        self._parent = [0, 0]
        self._left = [0, 0]
        self._right = [0, 0]
        self._newest = _ROOT

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol and return the match length and distance of each square ending at it."""
        transitions = self._moves
        length = self._length
        link = self._link
        state = self._newest
        new_state = self._new_state(length[self._newest] + 1, {})
        while state and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = link[state]
        target = transitions[state][symbol] if state else _ROOT
        if state and length[target] > length[state] + 1:
            original = target
            target = self._split(target, length[state] + 1)
            while transitions[state].get(symbol) == original:
                transitions[state][symbol] = target
                state = link[state]
        link[new_state] = self._parent[new_state] = target
        self._newest = new_state
        return self._access(new_state)

    def _new_state(self, length: int, transitions: dict[Hashable, int]) -> int:
        self._moves.append(transitions)
        self._length.append(length)
        for column in (self._link, self._colour, self._parent, self._left, self._right):
            column.append(0)
        return len(self._moves) - 1

    def _split(self, state: int, length: int) -> int:
        """Clone ``state`` for suffixes of up to ``length`` symbols, on the same preferred path."""
        clone = self._new_state(length, self._moves[state].copy())
        self._link[clone], self._link[state] = self._link[state], clone
        self._splay(state)
        left_child = self._left[clone] = self._left[state]
        self._parent[left_child], self._parent[clone], self._left[state] = (
            clone,
            state,
            clone,
        )
        return clone

    def _access(self, new_state: int) -> list[tuple[int, int]]:
        """Merge and recolour the path from ``new_state`` to the root, returning squares found."""
        length = self._length
        colour = self._colour
        parent = self._parent
        right = self._right
        end = length[new_state]
        child = new_state
        squares = []
        while state := parent[child]:
            self._splay(state)
            distance = end - colour[state]
            if distance <= length[state]:
                squares.append((length[state], distance))
            # Longer states on this path are not current suffixes, so they keep their colour.
            colour[right[state]] = colour[state]
            right[state], child = child, state
        colour[child] = end
        return squares

    def _splay(self, state: int) -> None:
        """Move a state to the root of its splay tree."""
        parents = self._parent
        left = self._left
        right = self._right
        while left[parent := parents[state]] == state or right[parent] == state:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == state)
                    else state
                )
            self._rotate(state)

    def _rotate(self, state: int) -> None:
        parents = self._parent
        left = self._left
        right = self._right
        parent = parents[state]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = state
        elif right[grandparent] == parent:
            right[grandparent] = state
        same_side, opposite_side = (
            (left, right) if left[parent] == state else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[state]
        opposite_side[state] = parent
        parents[inner_child], parents[parent], parents[state] = (
            parent,
            state,
            grandparent,
        )
        self._colour[state] = self._colour[parent]
