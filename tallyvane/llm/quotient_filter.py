"""A counting quotient filter over 32-bit fingerprints, built and read in bulk.

A fingerprint's high bits (the quotient) determine its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run starting at the first free slot at or after the
home slot (Pandey et al., "A General-Purpose Counting Filter", 2017). Scanning the slots recovers
the fingerprints in sorted order, so filters of any size can be merged losslessly.
"""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

FINGERPRINT_BITS = 32

_MAX_LOAD = 0.95
_COUNTER = np.dtype("<i8")


class CountingQuotientFilter(NamedTuple):
    """A counting quotient filter with primitive fields, so it can be stored as a DataFrame row."""

    remainder_bits: int
    # Bit vectors marking the home slots that have a run, and the last slot of each run.
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    # Only counts above 1 are stored: ``counted`` marks their slots, ``counters`` is in slot order.
    counted: bytes
    counters: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> Self:
        """Build the smallest filter holding ``fingerprints`` with their ``counts`` (default 1)."""
        distinct, inverse_indices = np.unique(
            fingerprints.astype(np.int64), return_inverse=True
        )
        totals = np.zeros(len(distinct), _COUNTER)
        np.add.at(totals, inverse_indices, 1 if counts is None else counts)
        quotient_bits = min(
            int(len(distinct) / _MAX_LOAD).bit_length(), FINGERPRINT_BITS
        )
        remainder_bits = FINGERPRINT_BITS - quotient_bits
        quotients, remainders = np.divmod(distinct, 1 << remainder_bits)
        ranks = np.arange(len(distinct))
        slots = ranks + np.maximum.accumulate(quotients - ranks)
        table = np.zeros(slots.max(initial=-1) + 1, _slot_type(remainder_bits))
        table[slots] = remainders
        return cls(
            remainder_bits,
            occupied=_pack_bit_vector(quotients),
            run_ends=_pack_bit_vector(slots[np.diff(quotients, append=-1) != 0]),
            remainders=table.tobytes(),
            counted=_pack_bit_vector(slots[totals > 1]),
            counters=totals[totals > 1].tobytes(),
        )

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge one or more filters. Equivalent to building a filter from their combined inputs."""
        fingerprints, counts = zip(*(cqf.entries() for cqf in filters))
        return cls.build(np.concatenate(fingerprints), np.concatenate(counts))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The n-th occupied home slot corresponds to the n-th run.
        home_slots = _set_bit_positions(self.occupied)
        run_ends = _set_bit_positions(self.run_ends)
        run_lengths = np.minimum(
            run_ends - home_slots + 1, np.diff(run_ends, prepend=-1)
        )
        slots = np.arange(run_lengths.sum()) + np.repeat(
            run_ends + 1 - np.cumsum(run_lengths), run_lengths
        )
        remainders = np.frombuffer(self.remainders, _slot_type(self.remainder_bits))[
            slots
        ]
        counts = np.ones(len(slots), _COUNTER)
        counted_indices = np.searchsorted(slots, _set_bit_positions(self.counted))
        counts[counted_indices] = np.frombuffer(self.counters, _COUNTER)
        return (
            np.repeat(home_slots, run_lengths) << self.remainder_bits | remainders,
            counts,
        )


def _slot_type(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << remainder_bits) - 1).newbyteorder("<")


def _pack_bit_vector(positions: np.ndarray) -> bytes:
    bits = np.zeros(positions.max(initial=-1) + 1, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _set_bit_positions(bit_vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bit_vector, np.uint8)))
