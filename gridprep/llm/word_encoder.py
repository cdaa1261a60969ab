"""Encode batches of individual words with a tokenizer from the ``tokenizers`` library."""

import json
import os
import re
from array import array

import regex
from tokenizers import Tokenizer

from gridprep.llm.batches import bytes_to_unicode

# Normalizers and pre-tokenizers supported by the fast path: lowercase the word, then split it with a regex.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}


class WordEncoder:
    """Encode each word to the same token ids as the library, packed as unsigned 32-bit integers.

    For a single word, the library spends most of its time tracking offsets through normalization and
    pre-tokenization. If that pipeline is supported and the word is in Latin script (so it needs no
    Unicode normalization), a fast path passes its pieces directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._spellings = bytes_to_unicode()
        pattern = _get_split_pattern(json.loads(tokenizer_json))
        added_tokens = (
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._pieces = regex.compile(pattern or "").findall
        self._needs_all_steps = re.compile(
            "|".join([r"[^\x00-\u024f]", *added_tokens]) if pattern else ""
        ).search

    def __call__(self, words: list[bytes]) -> list[bytes]:
        return [array("I", self._ids(word.decode())).tobytes() for word in words]

    def _ids(self, word: str) -> list[int]:
        if self._needs_all_steps(word):
            return self._tokenizer.encode(word, add_special_tokens=False).ids
        return [
            token.id
            for piece in self._pieces(word.lower())
            for token in self._tokenize(
                piece.encode().decode("latin-1").translate(self._spellings)
            )
        ]


def _get_split_pattern(config: dict) -> str | None:
    """Return the pre-tokenizer's split regex, or None if the fast path does not support this tokenizer."""
    normalizers = (config.get("normalizer") or {}).get("normalizers")
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    supports_fast_path = (
        normalizers == _LOWERCASE_NORMALIZERS
        and len(pre_tokenizers) == 2
        and _SPLIT_PRE_TOKENIZER.items() <= pre_tokenizers[0].items()
        and _BYTE_LEVEL_PRE_TOKENIZER.items() <= pre_tokenizers[1].items()
        and not any(token["normalized"] for token in config["added_tokens"])
    )
    return pre_tokenizers[0]["pattern"].get("Regex") if supports_fast_path else None
