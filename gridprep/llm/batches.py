"""Utilities for processing whole texts inside Spark tasks, in batches of a few megabytes."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

# Target bytes of text per batch. A longer text is never split and is processed on its own.
BATCH_BYTES = 2 << 20

# Number of distinct words whose results are cached per task.
WORD_CACHE_SIZE = 500_000

# Pre-tokenization pattern used by byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Punctuation that ends a word when it follows one of the letters a-z.
TRAILING_PUNCTUATION = b".,"

# Non-ASCII Unicode whitespace code points.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _UNICODE_SPACES
]

TextFunction = Callable[[pa.BinaryArray], Sequence[pa.Array | np.ndarray | list]]


def map_texts(
    df: DataFrame, init_task: Callable[[], TextFunction], output_ddl: str
) -> DataFrame:
    """Replace the non-null ``text`` column with the columns declared in ``output_ddl``.

    Each task calls ``init_task`` once to create a function that maps UTF-8 texts to those columns.
    """
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_fn = None
        for batch, texts in iter_text_batches(batches):
            text_fn = text_fn or init_task()
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *text_fn(texts)],
                schema=arrow_schema,
            )

    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        process_batches, schema
    )


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.BinaryArray]]:
    """Split Spark's Arrow batches by text size and yield each slice with its ``text`` column as binary."""
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for start, length in split_by_weight(
            pc.binary_length(texts).to_numpy(), batch_bytes
        ):
            yield batch.slice(start, length), texts.slice(start, length)


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, length)`` slices that total about ``target_weight`` each, with at most 1,000 rows."""
    slice_ids = (
        np.cumsum(
            np.clip(weights, target_weight // 1000 + 1, target_weight), dtype=np.int64
        )
        // target_weight
    )
    _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
    return zip(starts.tolist(), lengths.tolist(), strict=True)


def to_flat_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated values and the offsets that delimit them."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from a byte buffer and offsets. This is the inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    return (
        size + (int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() // -8
    )


def split_words(texts: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    words = word_lists.values.view(pa.binary())
    is_empty = pc.equal(pc.binary_length(words), 0)
    offsets = word_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(
        pc.indices_nonzero(is_empty).to_numpy(), offsets
    )
    return words.filter(pc.invert(is_empty)).dictionary_encode(), offsets


def pre_tokenizer() -> Callable[[str], list[str]]:
    """Return a function that splits a word by ``PRE_TOKEN_PATTERN``. Most words are one pre-token and skip the regex.

    Regex engines disagree on recently added Unicode letters. Python treats those as non-printable,
    so words containing them fall back to the regex engine of the ``tokenizers`` library.
    """
    find_all = regex.compile(PRE_TOKEN_PATTERN).findall
    fallback_split = pre_tokenizers.Split(
        Regex(PRE_TOKEN_PATTERN), "isolated"
    ).pre_tokenize_str

    def pre_tokenize(word: str) -> list[str]:
        if word.removeprefix(" ").isalpha():
            return [word]
        return (
            find_all(word)
            if word.strip().isprintable()
            else [piece for piece, _ in fallback_split(word)]
        )

    return pre_tokenize


def bytes_to_unicode() -> list[str]:
    """Map each byte to its character in tokenizer files: visible Latin-1 as is, the rest from U+0100 onwards."""
    placeholders = itertools.count(0x100)
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(placeholders))
        for byte in range(256)
    ]


class WordCache:
    """Applies an expensive word-level function to whole texts, caching the result for each distinct word.

    A word includes its leading whitespace, so concatenating the words reproduces the text.
    Trailing punctuation counts as a separate word. No pre-token crosses a word boundary, regardless of
    what follows, so tokenizers can process words independently.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], Sequence[bytes]],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Return the concatenated per-word results for each text."""
        data, offsets = to_flat_bytes(texts)
        word_offsets = _find_word_boundaries(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        results = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        result_data, result_offsets = to_flat_bytes(results.take(words.indices))
        return to_binary_array(
            result_data, result_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words tend to appear early, so keep the older half and evict the rest.
            self._known = dict(
                itertools.islice(self._known.items(), self._capacity // 2)
            )
        results = list(map(self._known.get, words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._compute([words[i] for i in miss_indices]), strict=True
        ):
            results[i] = self._known[words[i]] = result
        return results


def _is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text edges, trailing punctuation after a-z, and ASCII whitespace after non-whitespace."""
    is_space = _is_ascii_whitespace(data)
    is_punct = np.logical_or.reduce([data == punct for punct in TRAILING_PUNCTUATION])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] | is_punct[1:] & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
