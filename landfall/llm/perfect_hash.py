"""A minimal perfect hash function using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are 128-bit hashes, passed as high and low 64-bit halves, and are assigned to buckets averaging two keys each. Each
bucket stores a *pilot*: the first seed that maps its keys to free slots. A singleton bucket's pilot directly encodes a
remaining slot instead. ``n`` keys therefore fill exactly ``n`` slots, and a lookup reads a single pilot.
"""

import numpy as np

PILOT_DTYPE = np.dtype("<i4")
_UINT64_MASK = (1 << 64) - 1


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_slot(high: int, low: int, pilot: int, num_slots: int) -> int:
    """Return a key's slot, given the pilot of bucket ``high % bucket_count(num_slots)``."""
    return ~pilot if pilot < 0 else _mix_hash(high, low, pilot) % num_slots


def build(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the hash function and return the pilot of each bucket and the slot of each key."""
    num_keys = len(high)
    if len(np.unique(np.column_stack([high, low]), axis=0)) < num_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = (high % np.uint64(bucket_count(num_keys))).astype(np.intp)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    by_bucket = np.argsort(buckets, kind="stable")
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    slots = np.zeros(num_keys, np.intp)
    occupied = np.zeros(num_keys, bool)

    # Place the largest buckets first, while most slots are free. The pilot search is vectorised per bucket size.
    for size in range(sizes.max(), 1, -1):
        pending = by_bucket[sizes[buckets[by_bucket]] == size].reshape(-1, size)
        pilot = 0
        while len(pending):
            candidate_slots = (
                _mix_hash(high[pending], low[pending], pilot) % np.uint64(num_keys)
            ).astype(np.intp)
            is_first_occurrence = np.zeros(candidate_slots.size, bool)
            is_first_occurrence[np.unique(candidate_slots, return_index=True)[1]] = True
            can_place = (
                is_first_occurrence.reshape(candidate_slots.shape)
                & ~occupied[candidate_slots]
            ).all(axis=1)
            pilots[buckets[pending[can_place, 0]]] = pilot
            slots[pending[can_place]] = candidate_slots[can_place]
            occupied[candidate_slots[can_place]] = True
            pending, pilot = pending[~can_place], pilot + 1

    singletons = np.flatnonzero(sizes[buckets] == 1)
    slots[singletons] = np.flatnonzero(~occupied)
    pilots[buckets[singletons]] = ~slots[singletons]
    return pilots, slots


def _mix_hash(high, low, pilot: int):
    """Mix a key with a pilot using the SplitMix64 constants. Python ints and unsigned arrays give identical results."""
    mixed = low ^ ((pilot + 1) * 0x9E3779B97F4A7C15 & _UINT64_MASK)
    mixed = ((mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK) ^ high
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return mixed ^ mixed >> 31
