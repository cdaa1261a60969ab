"""Encode words as fixed-width hashes, so that word n-grams can be processed as byte windows."""

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import BinaryType

from gridprep.llm.batches import to_binary_array, to_flat_bytes

CODE_BYTES = 8

# Approximate number of bytes encoded per chunk, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 1 << 17

# Words up to this length use the vectorized hash, which consumes eight bytes at a time.
_SHORT_WORD_BYTES = 24

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def with_coded_words(texts: DataFrame) -> DataFrame:
    """Replace each non-null ``text`` with the concatenated hashes of its words.

    Words are delimited by ASCII whitespace.
    """

    def encode_batch(batch: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(batch.cast(pa.binary()))
        chunk_bounds = [
            *np.unique(offsets[:-1] // _CHUNK_SIZE, return_index=True)[1],
            len(batch),
        ]
        offset_chunks = (
            offsets[start : end + 1] for start, end in itertools.pairwise(chunk_bounds)
        )
        return pa.concat_arrays(
            [
                _encode_words(data[chunk[0] : chunk[-1]], chunk - chunk[0])
                for chunk in offset_chunks
            ]
        )

    return texts.withColumn(
        "text", arrow_udf(encode_batch, BinaryType())(expr("binary(text)"))
    )


def _encode_words(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    # Insert a space at each text boundary so that words from adjacent texts do not merge.
    padded = np.insert(data, offsets, ord(" "))
    is_space = (padded == ord(" ")) | (padded - np.uint8(0x09) <= 0x0D - 0x09)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = word_bounds[::2]
    stops = word_bounds[1::2]
    codes = _hash_words(padded.tobytes() + bytes(8), starts, stops - starts)
    return to_binary_array(
        codes.view(np.uint8),
        CODE_BYTES * np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            chunks[starts[remaining] + offset]
            & _PREFIX_MASKS[np.minimum(lengths[remaining] - offset, 8)]
        )
        hashes[remaining] = _mix64(hashes[remaining] ^ chunk)
    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    long_words = (
        data[start : start + n]
        for start, n in zip(
            starts[long_indices].tolist(), lengths[long_indices].tolist(), strict=True
        )
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_indices)
    )
    return hashes


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
