"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

import itertools
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import xxhash

_UINT64_MASK = (1 << 64) - 1
_MULTIPLIER = 0x9E3779B97F4A7C15


def build_displacements(keys: Sequence[bytes]) -> np.ndarray:
    """Build the displacement table that ``lookup_slots`` uses to map each key to a unique slot below len(keys).

    Keys are hashed into len(keys) buckets, which are processed largest first. Each bucket stores the first
    seed that maps all its keys to distinct free slots. A single-key bucket stores a free slot directly,
    encoded as a negative number.
    """
    hashes = _hash_strings(keys).tolist()
    if len(set(hashes)) < len(keys):
        raise ValueError("The keys must be distinct")
    buckets = defaultdict(list)
    for key_hash in hashes:
        buckets[key_hash % len(keys)].append(key_hash)
    displacements = np.zeros(len(keys), np.int32)
    free_slots = set(range(len(keys)))
    for bucket, bucket_hashes in sorted(
        buckets.items(), key=lambda item: -len(item[1])
    ):
        if len(bucket_hashes) == 1:
            displacements[bucket] = ~free_slots.pop()
            continue
        for seed in itertools.count():
            slots = {
                _compute_slots(key_hash, seed, len(keys)) for key_hash in bucket_hashes
            }
            if len(slots) == len(bucket_hashes) and slots <= free_slots:
                displacements[bucket] = seed
                free_slots -= slots
                break
    return displacements


def lookup_slots(strings: Sequence[bytes], displacements: np.ndarray) -> np.ndarray:
    """Return the slot of each string. A string outside the key set maps to an arbitrary key's slot."""
    hashes = _hash_strings(strings)
    seeds = displacements[hashes % len(displacements)]
    displaced_slots = _compute_slots(
        hashes, seeds.astype(np.uint64), len(displacements)
    )
    return np.where(seeds < 0, ~seeds, displaced_slots.astype(np.int32))


def _hash_strings(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def _compute_slots[Numbers: (int, np.ndarray)](
    hashes: Numbers, seeds: Numbers, n_slots: int
) -> Numbers:
    return (
        ((hashes ^ seeds * _MULTIPLIER) * _MULTIPLIER & _UINT64_MASK) >> 32
    ) % n_slots
