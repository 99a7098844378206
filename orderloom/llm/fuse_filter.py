"""A static filter for 64-bit keys: Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022)."""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from orderloom.llm.words import GOLDEN_RATIO_64, distinct, mix64


@dataclass(frozen=True)
class FuseFilter:
    """A membership filter with no false negatives and a 1/256 false positive rate, using 9 to 10 bits per key.

    Each key maps to one slot in each of three adjacent segments. The XOR of those three bytes is its fingerprint.
    """

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "FuseFilter":
        keys = distinct(keys)
        # Sizing parameters from the paper for a 3-wise filter.
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(capacity / segment_length), 3)
        candidates = (
            cls(seed, segment_length, np.zeros(num_segments * segment_length, np.uint8))
            for seed in count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        slots, fingerprints = self._place(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' slot indices, with shape `(3, len(keys))`, and their fingerprints."""
        hashes = mix64(keys.view(np.uint64) + np.uint64(self.seed))
        offsets = mix64(hashes + GOLDEN_RATIO_64)
        length = self.segment_length
        first_segment = (hashes >> 8) % (len(self.table) // length - 2)
        slots = [
            (first_segment + i) * length + (offsets >> 20 * i) % length
            for i in range(3)
        ]
        return np.stack(slots).view(np.int64), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign the slots in reverse. Return False if peeling fails."""
        slots, fingerprints = self._place(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        # When a slot has only one key left, the sum of its key indices is that key's index.
        index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(index_sums, affected_slots, np.tile(peeled, 3))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[:, peeled]]
            )
        return True
