"""Sorting many suffixes by their first bytes, shallow first and then deep.

Most suffixes differ early.  A multikey sort, eight bytes as one key, orders
them to a shallow depth.  Suffixes that still agree there usually agree for
long, so the groups left go into blind tries: a node knows only the next
position at which its members differ, and whatever lies between is skipped.
The tries of all groups grow together, a level at a time.
"""

from __future__ import annotations

import numpy as np

#: Bytes of one key, and the depth to which the multikey sort goes.
KEY = 8
SHALLOW = 2 * KEY

_STEPS = np.array([1 << 8 * k for k in range(1, KEY)], dtype=np.uint64)


class Suffixes:
    """Suffixes of ``text`` that begin at ``starts``, compared by their first ``depth`` bytes.

    ``order`` sorts them, and ``new`` marks, in that order, each that differs
    from the one before it.  Every suffix has at least ``depth`` bytes, which
    is at least ``SHALLOW``.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self.text = np.concatenate((text, np.zeros(KEY, dtype=np.uint8)))
        self.keys = np.ndarray(len(self.text) - KEY + 1, ">u8", self.text.data, 0, (1,))
        self.starts, self.depth = starts, depth
        first = self._key(starts, 0)
        self.order = np.argsort(first)
        first = first[self.order]
        self.new = np.ones(len(starts), dtype=bool)
        self.new[1:] = first[1:] != first[:-1]
        for at in range(KEY, SHALLOW, KEY):
            tied = self._tied(np.arange(len(starts)))
            self._split(tied, self._key(starts[self.order[tied]], at))
        self._grow_tries()

    def _key(self, starts: np.ndarray, at: int) -> np.ndarray:
        """The bytes of each suffix from ``at`` on as one number, zero beyond the depth."""
        key = self.keys[starts + at].astype(np.uint64)
        beyond = at + KEY - self.depth
        return key >> np.uint64(8 * beyond) if beyond > 0 else key

    def _tied(self, places: np.ndarray) -> np.ndarray:
        """Of ascending places in the order, those that agree with a neighbour."""
        after = np.append(self.new[1:], True)
        return places[~(self.new[places] & after[places])]

    def _split(self, places: np.ndarray, keys: np.ndarray) -> None:
        """Order each group of agreeing places by ``keys`` and part those that differ."""
        group = np.cumsum(self.new[places])
        by = np.lexsort((keys, group))
        self.order[places] = self.order[places[by]]
        keys = keys[by]
        self.new[places[1:]] |= keys[1:] != keys[:-1]

    def _grow_tries(self) -> None:
        places = self._tied(np.arange(len(self.order)))
        while len(places):
            heads = np.flatnonzero(self.new[places])
            size = np.diff(np.append(heads, len(places)))
            member = self.starts[self.order[places]]
            branch = np.minimum.reduceat(self._agreeing(member, np.repeat(member[heads], size)), heads)
            deeper = np.repeat(branch < self.depth, size)  # the members of other groups are equal throughout
            places, at = places[deeper], (member + np.repeat(branch, size))[deeper]
            if len(places):
                self._split(places, self.text[at])
                places = self._tied(places)

    def _agreeing(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many of their first bytes two suffixes share, ``SHALLOW`` at least."""
        shared = np.full(len(one), self.depth)
        left = np.flatnonzero(one != other)
        for at in range(SHALLOW, self.depth, KEY):
            change = self._key(one[left], at) ^ self._key(other[left], at)
            differ = change != 0
            width = min(KEY, self.depth - at)
            shared[left[differ]] = at + width - 1 - np.searchsorted(_STEPS, change[differ], side="right")
            left = left[~differ]
        return shared
