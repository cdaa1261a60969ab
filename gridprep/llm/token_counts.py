"""Compute exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Each prefix is counted as if it were encoded on its own. This can differ from the number of full-text
tokens it contains, and can decrease as the prefix grows, so truncating a text to a token budget
requires either these counts or repeated encoding.
"""

import itertools
import json
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when

from gridprep.llm.batches import (
    TRAILING_PUNCTUATION,
    TextFunction,
    WordCache,
    bytes_to_unicode,
    common_prefix_length,
    to_flat_bytes,
    map_texts,
    pre_tokenizer,
)
from gridprep.llm.corpus import select_keyed_texts

_NO_MERGE = 1 << 30

# The only pre-tokens with a prefix that is not itself a single pre-token.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and ``prefix_tokens``, where element n is the token count of the first n code points.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. No tokens are added, and a special
    token in the text counts as one token. Persist the result to query any budget later with
    ``longest_prefix``. Null and empty texts yield [0]. There is one output row per input row, including
    duplicates and null ids, so empty input gives empty output. All other columns are ignored.
    """
    return _map_prefix_counts(
        docs,
        tokenizer_file,
        lambda prefix_counts: [prefix_counts],
        "prefix_tokens array<int>",
    )


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, or null if ``budget`` < 0."""
    return array_max(
        transform(prefix_tokens, lambda count, n_chars: when(count <= budget, n_chars))
    )


def count_tokens(docs: DataFrame, tokenizer_file: str, budget: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``budget_chars``, the longest prefix length within ``budget``.

    The budget is evaluated in the same task that computes the prefix counts. Edge cases are handled
    as in ``prefix_token_counts``; all three values are 0 for a null or empty text.
    """
    if budget < 0:
        raise ValueError("budget must not be negative")

    def summarize_counts(prefix_counts: list[np.ndarray]) -> list[list]:
        return [
            [counts[-1] for counts in prefix_counts],
            [np.flatnonzero(counts <= budget)[-1] for counts in prefix_counts],
        ]

    n_bytes_expr = "bigint(octet_length(text)) AS n_bytes"
    return _map_prefix_counts(
        docs,
        tokenizer_file,
        summarize_counts,
        "n_tokens long, budget_chars long",
        n_bytes_expr,
    )


def _map_prefix_counts(
    docs: DataFrame,
    tokenizer_file: str,
    build_columns: Callable[[list[np.ndarray]], list],
    added_schema: str,
    *passthrough_exprs: str,
) -> DataFrame:
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_merges(tokenizer_file))

    def init_task() -> TextFunction:
        counter = PrefixCounter(*vocabulary.value)
        return lambda texts: build_columns(counter.tables(texts))

    return map_texts(
        select_keyed_texts(docs).selectExpr("doc_id", *passthrough_exprs, "text"),
        init_task,
        added_schema,
    )


def read_merges(tokenizer_file: str) -> tuple[list[tuple[int, int]], list[str]]:
    """Read a tokenizer's merges and special tokens. Byte b has token id b, and merge i produces id 256 + i."""
    tokenizer = json.loads(Path(tokenizer_file).read_text("utf-8"))
    model = tokenizer["model"]
    pre_tokenizer_config = tokenizer.get("pre_tokenizer") or {}
    special_tokens = tokenizer.get("added_tokens", [])
    unsupported = [
        tokenizer.get("normalizer"),
        pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config.get("add_prefix_space")
        or not pre_tokenizer_config.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in special_tokens
            for name in ("lstrip", "rstrip", "single_word")
        ),
        *(
            regex.search(
                rf"[\s{TRAILING_PUNCTUATION.decode()}]|^\p{{L}}*$", token["content"]
            )
            for token in special_tokens
        ),
    ]
    if any(unsupported):
        raise ValueError(f"Not a plain byte-level BPE tokenizer: {tokenizer_file}")

    token_ids = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in token_ids or right not in token_ids or left + right in token_ids:
            raise ValueError(
                f"The merge {merge!r} does not make a new token from earlier ones"
            )
        merges.append((token_ids[left], token_ids[right]))
        token_ids[left + right] = len(token_ids)
    return merges, [token["content"] for token in special_tokens]


class PrefixCounter:
    """Count prefix tokens by dynamic programming: count(prefix) = count(prefix without its last token) + 1.

    Merges are applied in order of the token ids they produce. To find the last token after appending a
    byte, repeatedly merge it with the earliest intermediate form of the preceding token for which that
    merge takes priority over the form's own merge with its left neighbour.
    """

    def __init__(self, merges: list[tuple[int, int]], special_tokens: list[str]):
        self._sizes = [1] * 256
        self._merged_with: list[dict[int, int]] = [{} for _ in range(256 + len(merges))]
        # Per token: the intermediate forms along the right edge of its merge tree, as (form, replacing token).
        self._forms = [((byte, _NO_MERGE),) for byte in range(256)]
        for token, (left, right) in enumerate(merges, 256):
            self._sizes.append(self._sizes[left] + self._sizes[right])
            self._merged_with[right][left] = token
            self._forms.append(
                (*self._forms[right][:-1], (right, token), (token, _NO_MERGE))
            )
        self._pre_tokens = pre_tokenizer()
        self._blanks = regex.compile(r"(?<!\s)\s{2,}+(?=\S)").finditer
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._find_special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        ).search
        self._words = WordCache(self._steps_of_words)
        # Cached DP table for the most recent pre-token: each prefix's last-token forms, count and count delta.
        self._piece = b""
        self._last_forms = [()]
        self._counts = [0]
        self._steps = []

    def tables(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        """Return the token counts of each text's prefixes of 0, 1, 2, ... code points."""
        data, offsets = to_flat_bytes(texts)
        cumulative_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(
            to_flat_bytes(self._words(texts))[0].view(np.int16),
            dtype=np.int32,
            out=cumulative_counts[1:],
        )
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        return [
            cumulative_counts[start : end + 1][is_char_boundary[start : end + 1]]
            - cumulative_counts[start]
            for start, end in itertools.pairwise(offsets.tolist())
        ]

    def _steps_of_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's per-byte token count deltas. Sorting the words maximizes reuse of cached prefixes."""
        deltas_by_word = {
            word: array("h", self._word_steps(word.decode())).tobytes()
            for word in sorted(words)
        }
        return [deltas_by_word[word] for word in words]

    def _word_steps(self, word: str) -> list[int]:
        if word.removeprefix(" ").isalpha():
            return self._piece_steps(word.encode())
        deltas, start = [], 0
        while special_match := self._find_special(word, start):
            # A special token is counted as ordinary text until its last byte.
            deltas += self._ordinary_steps(word[start : special_match.end()])
            deltas[-1] += 1 - sum(deltas[-len(special_match[0].encode()) :])
            start = special_match.end()
        return deltas + self._ordinary_steps(word[start:])

    def _ordinary_steps(self, word: str) -> list[int]:
        pre_tokens = self._pre_tokens(word)
        deltas = []
        for pre_token in pre_tokens:
            pre_token_deltas = self._piece_steps(pre_token.encode())
            deltas += (
                [1, 1, sum(pre_token_deltas) - 2]
                if pre_token in _LONG_CONTRACTIONS
                else pre_token_deltas
            )
        n_chars = n_bytes = 0
        for whitespace in self._blanks(word) if len(pre_tokens) > 1 else ():
            # A whitespace run is a single pre-token until the following text splits off its last character.
            n_chars, n_bytes = whitespace.end(), n_bytes + len(
                word[n_chars : whitespace.end()].encode()
            )
            whitespace_deltas = self._piece_steps(whitespace[0].encode())
            span = slice(n_bytes - len(whitespace_deltas), n_bytes)
            deltas[n_bytes] += sum(deltas[span]) - sum(whitespace_deltas)
            deltas[span] = whitespace_deltas
        return deltas

    def _piece_steps(self, pre_token: bytes) -> list[int]:
        sizes = self._sizes
        merged_with = self._merged_with
        forms = self._forms
        last_forms = self._last_forms
        counts = self._counts
        deltas = self._steps
        n_cached, self._piece = common_prefix_length(pre_token, self._piece), pre_token
        del last_forms[n_cached + 1 :], counts[n_cached + 1 :], deltas[n_cached:]
        for start, token in enumerate(pre_token[n_cached:], n_cached):
            while True:
                merges_by_left = merged_with[token]
                for left, replaced_by in last_forms[start]:
                    if left in merges_by_left and merges_by_left[left] < replaced_by:
                        token = merges_by_left[left]
                        start -= sizes[left]
                        break
                else:
                    break
            count = counts[start] + 1
            deltas.append(count - counts[-1])
            counts.append(count)
            last_forms.append(forms[token])
        return deltas.copy()
