"""Byte-level BPE encoding and decoding using a token ranks file."""

import base64
import itertools
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridprep.llm.batches import (
    BATCH_BYTES,
    TextFunction,
    WordCache,
    to_binary_array,
    split_by_weight,
    to_flat_bytes,
    map_texts,
    pre_tokenizer,
)
from gridprep.llm.corpus import select_keyed_texts
from gridprep.llm.perfect_hash import build_displacements, lookup_slots


def encode_texts(
    docs: DataFrame, ranks_file: str, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document in full and return ``doc_id`` and ``ids``, plus ``decoded`` if ``round_trip`` is set.

    Each line of ``ranks_file`` holds a base64 token and its rank. Pre-tokens are encoded independently,
    and there are no special tokens. Merges of equal rank are applied leftmost first. Null and empty texts
    produce no ids. Every input row produces one output row, including duplicates and rows with a null id,
    so empty input gives empty output. All other columns are ignored, regardless of their names.
    """
    ranks = read_ranks(ranks_file)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (ranks, build_displacements(list(ranks)))
    )

    def init_task() -> TextFunction:
        cached_encoder = WordCache(BytePairEncoder(*broadcast_vocab.value).encode_words)
        decode_table = _build_decode_table(broadcast_vocab.value[0])

        def encode(texts: pa.BinaryArray) -> list[pa.Array]:
            data, offsets = to_flat_bytes(cached_encoder(texts))
            ids = pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))
            return [ids, _decode_id_lists(ids, decode_table)] if round_trip else [ids]

        return encode

    output_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_texts(
        select_keyed_texts(docs).select("doc_id", "text"), init_task, output_ddl
    )


def decode_ids(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing it if it already exists.

    The result is binary because an id sequence may end partway through a character. It is null if ``ids``
    is null, contains a null, or contains an id missing from ``ranks_file``.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(
        read_ranks(ranks_file)
    )

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = _build_decode_table(broadcast_ranks.value)
        for id_lists in batches:
            for start, length in split_by_weight(
                4 * id_lists.value_lengths().fill_null(0).to_numpy(), BATCH_BYTES
            ):
                yield _decode_id_lists(id_lists.slice(start, length), decode_table)

    return encoded_df.withColumn("decoded", decode("ids"))


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file, which must include all 256 single-byte tokens."""
    lines = filter(None, map(bytes.split, Path(ranks_file).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"Some bytes have no token in {ranks_file}")
    return ranks


class BytePairEncoder:
    """Encodes in-vocabulary pre-tokens with a perfect hash lookup and falls back to BPE merges for the rest."""

    def __init__(self, ranks: dict[bytes, int], displacements: np.ndarray):
        self._ranks = ranks
        self._displacements = displacements
        slot_order = np.argsort(lookup_slots(list(ranks), displacements))
        self._slot_tokens = np.array(list(ranks), object)[slot_order]
        self._slot_ranks = np.array(list(ranks.values()))[slot_order]
        self._byte_ranks = [ranks[bytes([byte])] for byte in range(256)]
        self._pair_ranks = [
            [ranks.get(bytes([a, b])) for b in range(256)] for a in range(256)
        ]
        self._pre_tokens = pre_tokenizer()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        pieces_by_word = [self._pre_tokens(word.decode()) for word in words]
        pieces = [
            piece.encode() for word_pieces in pieces_by_word for piece in word_pieces
        ]
        slots = lookup_slots(pieces, self._displacements)
        matched_ranks = np.where(
            self._slot_tokens[slots] == np.array(pieces, object),
            self._slot_ranks[slots],
            -1,
        )
        ids = (
            array("i", [rank] if rank >= 0 else self._merge(piece))
            for piece, rank in zip(pieces, matched_ranks.tolist(), strict=True)
        )
        return [
            b"".join(itertools.islice(ids, len(word_pieces)))
            for word_pieces in pieces_by_word
        ]

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair until no pair forms a token, in O(n log n).

        Parts form a doubly linked list over byte positions. Heap entries are encoded as ``rank * size + start``
        and deleted lazily: a popped entry is skipped if its rank no longer matches ``merge_ranks[start]``.
        """
        get_rank = self._ranks.get
        pair_ranks = self._pair_ranks
        size = len(piece)
        ids = list(map(self._byte_ranks.__getitem__, piece))
        next_pos = [*range(1, size + 1)]
        prev_pos = [*range(-1, size)]
        merge_ranks = [pair_ranks[a][b] for a, b in itertools.pairwise(piece)] + [None]
        heap = [
            rank * size + start
            for start, rank in enumerate(merge_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, start = divmod(heappop(heap), size)
            if merge_ranks[start] != rank:
                continue
            middle = next_pos[start]
            next_pos[start] = end = next_pos[middle]
            ids[start], prev_pos[end] = rank, start
            ids[middle] = merge_ranks[middle] = merge_ranks[start] = None
            if start:
                merge_ranks[prev_pos[start]] = rank = get_rank(
                    piece[prev_pos[start] : end]
                )
                if rank is not None:
                    heappush(heap, rank * size + prev_pos[start])
            if end < size:
                merge_ranks[start] = rank = get_rank(piece[start : next_pos[end]])
                if rank is not None:
                    heappush(heap, rank * size + start)
        return [rank for rank in ids if rank is not None]


def _build_decode_table(ranks: dict[bytes, int]) -> pa.BinaryArray:
    """Return the tokens indexed by id, followed by a null sentinel for unknown ids."""
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(map(token_by_rank.get, range(max(token_by_rank) + 2)), pa.binary())


def _decode_id_lists(
    id_lists: pa.ListArray, decode_table: pa.BinaryArray
) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = decode_table.take(
        np.where((ids >= 0) & (ids < len(decode_table)), ids, len(decode_table) - 1)
    )
    row_offsets = np.append(
        0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    n_unknown = np.diff(
        np.searchsorted(pc.indices_nonzero(tokens.is_null()).to_numpy(), row_offsets)
    )
    data, token_offsets = to_flat_bytes(tokens)
    return pc.if_else(
        pc.and_(id_lists.is_valid(), n_unknown == 0),
        to_binary_array(data, token_offsets[row_offsets]),
        None,
    )
