"""Test byte-level BPE encoding against tiktoken, and decoding with a round trip."""

import itertools
import random

import pytest
import tiktoken
from tokenizers import pre_tokenizers

from gridprep.llm.batches import PRE_TOKEN_PATTERN, pre_tokenizer
from gridprep.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from gridprep.llm.perfect_hash import build_displacements, lookup_slots
from gridprep.llm.queries import tokenizer_path
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows
from tests.support import frame, collect_sorted_rows

TEXT_FRAGMENTS = (
    *" \n\t'.!0aelrvsté日😀\u00a0\u2003\x1f\x00",
    "  ",
    "the",
    "ing",
    "'re",
    "aaa",
    "привет",
    "==",
)


@pytest.fixture(scope="module")
def file():
    return tokenizer_path("byte_bpe_multi_50k.tiktoken")


def test_token_ids_match_tiktoken_and_round_trip(spark, file):
    rng = random.Random(1)
    rows = [
        *enumerate(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60)))
            for _ in range(2500)
        ),
        *make_edge_case_rows(),
    ]
    encoding = tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN,
        mergeable_ranks=read_ranks(file),
        special_tokens={},
    )
    expected = (
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert collect_sorted_rows(
        decode_ids(encode_texts(documents(spark, rows), file), file)
    ) == sort_rows(expected)


def test_pre_tokenizer_matches_tiktoken_and_tokenizers_for_every_code_point():
    # With these ranks, the contraction is a single token only if it follows a letter, number or space.
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"'s": 256}
    encoding = tiktoken.Encoding(
        "test", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    reference_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    pre_tokenize = pre_tokenizer()
    for code_points in itertools.batched(
        itertools.chain(range(0xD800), range(0xE000, 0x110000)), 4096
    ):
        words = [f"a{chr(code_point)}'s0" for code_point in code_points]
        pre_tokens, text = [
            pre_token for word in words for pre_token in pre_tokenize(word)
        ], "".join(words)
        assert list(map(len, pre_tokens)) == [
            stop - start for _, (start, stop) in reference_split(text)
        ]
        assert pre_tokens.count("'s") == encoding.encode_ordinary(text).count(256)


def test_invalid_token_ids_decode_to_null(spark, file):
    ranks = read_ranks(file)
    rows = [
        (1, None),
        (2, []),
        (3, [ranks[b"a"], None]),
        (4, [-1]),
        (5, [10**6]),
        (6, [ranks[b"a"], ranks[b"\xc3"]]),
    ]
    encoded_df = frame(
        spark,
        [(*row, "other") for row in rows],
        "doc_id long, ids array<int>, decoded string",
    )
    expected = [(1, None), (2, b""), (3, None), (4, None), (5, None), (6, b"a\xc3")]
    assert (
        collect_sorted_rows(
            decode_ids(encoded_df.coalesce(1), file), "doc_id", "decoded"
        )
        == expected
    )


def test_empty_input(spark, file):
    assert (
        collect_sorted_rows(decode_ids(encode_texts(documents(spark, []), file), file))
        == []
    )


@pytest.mark.parametrize("n_keys", [1, 2, 3, 64, 5000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = [b"key %d" % i for i in range(n_keys)]
    displacements = build_displacements(keys)
    assert sorted(lookup_slots(keys, displacements)) == list(range(n_keys))
    assert 0 <= lookup_slots([b"another"], displacements)[0] < n_keys
