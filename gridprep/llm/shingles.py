"""Build sets of hashed word shingles and count the shingles exclusive to each set."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from gridprep.llm.batches import split_words, iter_text_batches
from gridprep.llm.packed_shuffle import BUNDLE_SCHEMA, PackedShuffle, KeyValueArrays
from gridprep.operators.joins import get_parallelism

# Shingles hash to [0, 2^63). Ownership is tracked only below this limit, a consistent 3/8 sample across
# documents. For most documents, that is enough to show that over a fifth of their shingles are exclusive.
TRACKED_HASH_LIMIT = 3 << 60

_SHARED_OWNER = -1


def build_shingle_sets(texts: pa.BinaryArray, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``n_words``-word shingles, after ASCII lowercasing.

    A text shorter than ``n_words`` words has one shingle, and a text with no words has none.
    """
    words, offsets = split_words(
        pc.ascii_lower(texts.view(pa.string())).view(pa.binary())
    )
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    ngram_hashes = _hash_ngrams(word_hashes, n_words)
    shingle_sets = []
    for start, end in itertools.pairwise(offsets.tolist()):
        if end - start >= n_words:
            shingles = np.sort(ngram_hashes[start : end - n_words + 1])
            shingle_sets.append(
                shingles[np.append(True, shingles[1:] != shingles[:-1])]
            )
        else:
            shingle_sets.append(
                _hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
    return shingle_sets


def compute_set_digests(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the two halves of each set's 128-bit digest. The first is made non-negative and used as the set key."""
    halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    return halves[::2] & (1 << 63) - 1, halves[1::2]


def count_exclusive_shingles(
    texts: DataFrame, n_words: int, n_texts: int, n_shingles: int
) -> DataFrame:
    """Return ``n_own``, a lower bound on the exclusive shingles per ``set_key``, omitting sets where it is 0.

    ``n_shingles`` is the total across all texts. The first shuffle groups by shingle, and the second
    sums the exclusive shingle counts by set.
    """
    n_tracked = n_shingles * TRACKED_HASH_LIMIT >> 63
    n_tasks = get_parallelism(texts)
    by_shingle = PackedShuffle(
        _merge_shingle_owners, TRACKED_HASH_LIMIT, n_tracked, n_tasks
    )
    by_owner = PackedShuffle(
        _sum_by_owner, 1 << 63, min(n_tracked, n_texts * by_shingle.n_buckets), n_tasks
    )

    def emit_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, batch in iter_text_batches(batches):
            shingle_sets = build_shingle_sets(batch, n_words)
            shingles = np.concatenate(shingle_sets)
            owners = np.repeat(
                compute_set_digests(shingle_sets)[0], list(map(len, shingle_sets))
            )
            is_tracked = shingles < TRACKED_HASH_LIMIT
            yield from by_shingle.bundle(
                shingles[is_tracked], owners[is_tracked]
            ).to_batches()

    def count_by_owner(_: np.ndarray, owners: np.ndarray) -> pa.Table:
        return by_owner.bundle(
            *np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        )

    partial_counts = by_shingle.gather(
        texts.selectExpr("binary(text) AS text").mapInArrow(
            emit_shingle_owners, BUNDLE_SCHEMA
        ),
        count_by_owner,
        BUNDLE_SCHEMA,
    )
    return by_owner.gather(
        partial_counts,
        lambda *totals: pa.table(totals, ["set_key", "n_own"]),
        "set_key long, n_own long",
    )


def _hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 29
    return (hashes >> 1).view(np.int64)


def _merge_shingle_owners(shingles: np.ndarray, owners: np.ndarray) -> KeyValueArrays:
    """Return the sorted, distinct shingles and their owners, using ``_SHARED_OWNER`` where there are several."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_first = np.diff(shingles, prepend=-1) != 0
    distinct = shingles[is_first]
    merged_owners = owners[is_first]
    shared_shingles = shingles[1:][~is_first[1:] & (owners[1:] != owners[:-1])]
    merged_owners[np.searchsorted(distinct, shared_shingles)] = _SHARED_OWNER
    return distinct, merged_owners


def _sum_by_owner(owners: np.ndarray, counts: np.ndarray) -> KeyValueArrays:
    distinct, inverse = np.unique(owners, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)
