"""The transitions of a finite-state machine, looked up for many places of a text at once."""

from __future__ import annotations

import numpy as np

_FREE = np.int64(-1)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Transitions:
    """A hash table in numpy: (state, symbol) to the next state and a value that goes with it."""

    def __init__(self, bits: int = 16):
        self.size, self.bits = 0, bits
        self.keys = np.full(1 << bits, _FREE)
        self.states = np.zeros(1 << bits, np.int32)
        self.values = np.zeros(1 << bits, np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each key, or the free one where it would go, and whether it is there."""
        mask = np.int64(len(self.keys) - 1)
        place = ((keys.view(np.uint64) * _SPREAD) >> np.uint64(64 - self.bits)).view(np.int64)
        held = self.keys[place]
        there = held == keys
        open_ = np.flatnonzero(~there & (held != _FREE))
        while len(open_):
            place[open_] = (place[open_] + 1) & mask
            held = self.keys[place[open_]]
            there[open_] = held == keys[open_]
            open_ = open_[(held != keys[open_]) & (held != _FREE)]
        return place, there

    def add(self, keys: np.ndarray, states: np.ndarray, values: np.ndarray) -> None:
        """Store keys that are not there yet."""
        if 2 * (self.size + len(keys)) > len(self.keys):
            used = self.keys != _FREE
            old = self.keys[used], self.states[used], self.values[used]
            self.__init__(max(self.bits + 1, int(4 * (self.size + len(keys))).bit_length()))
            self.add(*old)
        self.size += len(keys)
        while len(keys):
            place, _ = self.find(keys)
            _, first = np.unique(place, return_index=True)
            self.keys[place[first]], self.states[place[first]], self.values[place[first]] = keys[first], states[first], values[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, states, values = keys[rest], states[rest], values[rest]
