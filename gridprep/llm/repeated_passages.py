"""Exact substring deduplication: remove every passage that repeats in a corpus, using sharded suffix arrays."""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.functions.sql import to_columns, let
from gridprep.llm.batches import map_texts
from gridprep.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    stored,
)
from gridprep.llm.fragments import FRAGMENT_SCHEMA, split_into_fragments
from gridprep.llm.shard_search import Fragment, find_repeated_parts
from gridprep.llm.spilling_queue import SpillingQueue
from gridprep.llm.word_codes import CODE_BYTES, with_coded_words
from gridprep.operators.joins import get_parallelism, spread
from gridprep.sources.filesystem import qualify_path
from gridprep.sources.workspace import new_scratch_folder

# Number of ranges per Arrow batch that a shard returns to Spark.
OUTPUT_BATCH_ROWS = 10_000

_PART_KEY = (*DOCUMENT_KEY, "base")


@dataclass(frozen=True)
class ShardLimits:
    """Tuning settings for sharding the work. They do not affect the results."""

    # Average number of fragments per shard.
    shard_fragments: int = 25_000
    # An anchor with more distinct fragments than this is split using longer anchors.
    anchor_fragments: int = 5_000
    # Number of tuples each of a shard's queues holds in memory.
    queue_items: int = 50_000
    # Whether duplicate fragments also go through the suffix sort, instead of being detected by digest.
    sort_copies: bool = False


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    limits: ShardLimits = ShardLimits(),
    word_window: int | None = None,
) -> DataFrame:
    """Return doc_id, ``n_bytes``, the removed ``spans`` (start, stop) and the ``kept`` bytes for each row.

    A byte of a UTF-8 text is removed if it is part of a ``window``-byte substring that also occurs at another
    position, in the same document or another. All occurrences are removed, including overlapping ones. Spans
    are maximal and sorted. They may split a character, so ``kept`` may not be valid UTF-8.

    With ``word_window``, the input is also deduplicated by words, delimited by ASCII whitespace. A word and
    its leading whitespace are removed if it is part of a sequence of that many words that also occurs at
    another position, regardless of byte length or spacing. This adds two columns: the maximal
    ``word_spans`` (start, stop) as word offsets, and the ``text`` with those spans removed.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows count as
    repeats of each other. Null and duplicate ids are passed through, other columns are ignored, and empty
    input returns no rows.
    """
    byte_exprs = (
        "bigint(octet_length(text)) AS n_bytes",
        "spans",
        f"binary({_remove_byte_spans('spans')}) AS kept",
    )
    word_exprs = (
        ()
        if word_window is None
        else ("word_spans", f"{_remove_word_spans('word_spans')} AS text")
    )
    with_spans = _add_repeated_spans(
        select_keyed_texts(docs).select("doc_id", "text"), window, limits, word_window
    )
    return with_spans.selectExpr("whole.doc_id", *byte_exprs, *word_exprs)


def strip_repeats(
    docs: DataFrame,
    window: int = 400,
    limits: ShardLimits = ShardLimits(),
    most_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from each ``text``, leaving other columns unchanged.

    With ``most_words``, repeated passages of more than that many words are also removed, regardless of byte
    length. Spans are then found with a window sized for that many one-letter words, and removed if they exceed
    ``most_words`` words or reach ``window`` bytes. Adjacent repeats merge into one span. Words in a span are
    delimited by ASCII whitespace, so a partial word at either end counts.

    A character is removed only if all its bytes are, so texts remain valid UTF-8. A document whose entire
    text is removed is dropped. Null and empty texts pass through unchanged.
    """

    def snap_to_char_boundary(offset: str, step: int) -> str:
        candidates = (f"{offset} + {step * k}" for k in range(4))
        cases = (
            f"WHEN substring(bytes, {pos} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {pos}"
            for pos in candidates
        )
        return f"CASE {' '.join(cases)} END"

    aligned_span = f"named_struct('start', {snap_to_char_boundary('s.start', 1)}, 'stop', {snap_to_char_boundary('s.stop', -1)})"
    spans_to_remove = (
        f"filter(transform(spans, s -> {aligned_span}), s -> s.start < s.stop)"
    )
    stripped_text = expr(
        f"IF(size(spans) = 0, whole.text, {_remove_byte_spans(spans_to_remove)})"
    )
    search_window = window if most_words is None else min(window, 2 * most_words + 1)
    with_spans = _add_repeated_spans(docs, search_window, limits)
    if search_window < window:
        with_spans = with_spans.withColumn(
            "spans", expr(_filter_long_spans(window, most_words))
        )
    remaining_docs = with_spans.where(
        "NOT exists(spans, s -> s.stop - s.start = octet_length(text))"
    )
    return remaining_docs.select(
        col("whole").withField("text", stripped_text).alias("whole")
    ).select("whole.*")


def _filter_long_spans(min_bytes: int, most_words: int) -> str:
    """Build a SQL expression that keeps the ``spans`` with at least ``min_bytes`` bytes or over ``most_words`` words."""
    n_words = r"regexp_count(string(substring(bytes, s.start + 1, s.stop - s.start)), r'[^\x20\x09-\x0D]+')"
    is_long = f"s.stop - s.start >= {min_bytes:d} OR {n_words} > {most_words:d}"
    return let("bytes", "binary(text)", f"filter(spans, s -> {is_long})")


def _remove_byte_spans(spans: str) -> str:
    """Build a SQL expression that removes the sorted ``spans`` from the text. ``spans`` may reference its ``bytes``."""
    start = "nvl(get(cuts, i - 1).stop, 0)"
    stop = "nvl(get(cuts, i).start, length(bytes))"
    segments = f"transform(sequence(0, size(cuts)), i -> string(substring(bytes, {start} + 1, {stop} - {start})))"
    return let(
        "bytes", "binary(text)", let("cuts", spans, f"array_join({segments}, '')")
    )


def _remove_word_spans(spans: str) -> str:
    """Build a SQL expression that removes the sorted word ``spans`` from the text, including leading whitespace."""
    words = r"regexp_extract_all(text, r'[\x20\x09-\x0D]*+[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+', 0)"
    start = f"nvl(get({spans}, i - 1).stop, 0)"
    stop = f"nvl(get({spans}, i).start, size(words))"
    segments = f"transform(sequence(0, size({spans})), i -> array_join(slice(words, {start} + 1, {stop} - {start}), ''))"
    remaining_text = let("words", words, f"array_join({segments}, '')")
    return f"IF(size({spans}) = 0, text, {remaining_text})"


def _add_repeated_spans(
    docs: DataFrame, window: int, limits: ShardLimits, word_window: int | None = None
) -> DataFrame:
    """Return each row of ``docs`` as the struct ``whole``, with its non-null ``text`` and its repeated ``spans``.

    With ``word_window``, the same search runs on the word codes to produce ``word_spans``.
    The documents are shuffled once, then joined first to the fragments to extract and then to their spans.
    """
    if window < 1:
        raise ValueError("window must be positive")
    if word_window is not None and word_window < 1:
        raise ValueError("word_window must be positive")
    # Wrap the row in an array so that column pruning is identical for both joins and they reuse one shuffle.
    keyed_docs = select_keyed_texts(docs, array(struct("*")).alias("box")).fillna(
        0, "doc_id"
    )
    texts = (
        spread(keyed_docs.drop("text"), *DOCUMENT_KEY)
        .selectExpr(*DOCUMENT_KEY, "element_at(box, 1) AS whole")
        .selectExpr("*", "nvl(string(whole.text), '') AS text")
    )
    parts = keyed_docs.selectExpr(*DOCUMENT_KEY, "0 AS base", "text")
    with_spans = _join_spans(
        texts,
        _find_repeated_ranges(parts, texts, window, _anchor_sizes(window), limits),
        "spans",
    )
    if word_window is None:
        return with_spans
    code_window = CODE_BYTES * word_window
    code_ranges = _find_repeated_ranges(
        parts, texts, code_window, _anchor_sizes(code_window), limits, with_coded_words
    )
    # Trim to whole words: a range may extend into the code of a different word if some bytes match by chance.
    word_offset_exprs = (
        f"int((start + {CODE_BYTES - 1}) div {CODE_BYTES}) AS start",
        f"int(stop div {CODE_BYTES}) AS stop",
    )
    word_ranges = code_ranges.selectExpr(*DOCUMENT_KEY, *word_offset_exprs).where(
        f"stop - start >= {word_window:d}"
    )
    return _join_spans(with_spans, word_ranges, "word_spans")


def _anchor_sizes(window: int) -> list[int]:
    return sorted({(window + 3) // 4, window - window // 16, window})


def _join_spans(texts: DataFrame, ranges: DataFrame, output_col: str) -> DataFrame:
    """Merge overlapping or adjacent ``ranges`` into sorted, maximal spans and join them to ``texts`` as ``output_col``."""
    over_template = "OVER (PARTITION BY doc_id, text_key ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    spans = (
        ranges.selectExpr(
            "*", f"start > max(stop) {over_template.format('1 PRECEDING')} AS opens"
        )
        .selectExpr(
            "*", f"count_if(opens) {over_template.format('CURRENT ROW')} AS span"
        )
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(*to_columns("min(start) AS start", "max(stop) AS stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(expr(f"sort_array(collect_list(struct(start, stop))) AS {output_col}"))
    )
    joined = texts.join(spans.hint("merge"), list(DOCUMENT_KEY), "left")
    return joined.withColumn(output_col, coalesce(output_col, array()))


def _find_repeated_ranges(
    parts: DataFrame,
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    limits: ShardLimits,
    encode_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return document ranges (start, stop) that together cover all repeated windows of ``parts``.

    Each part starts at offset ``base`` in its document, and ``texts`` holds the same parts for byte lookups.
    For both, the search and its offsets refer to the ``text`` produced by ``encode_fn``.
    Bytes are sent to a shard only for candidates: fragments that share an anchor with a different fragment.
    Skewed (``crowded``) anchors are processed recursively with longer anchors. This terminates because an
    anchor that spans the whole window has only one distinct fragment.
    """
    anchor_bytes, *longer_anchor_sizes = anchor_sizes
    fragments = stored(
        _classify_fragments(encode_fn(parts), window, anchor_bytes, limits)
    )
    ranges = fragments.where("repeats_whole").selectExpr(
        *DOCUMENT_KEY, "base + start AS start", "base + start + length AS stop"
    )
    join_keys = [name for name in _PART_KEY if name in texts.columns]

    def group_fragments(candidates: DataFrame) -> DataFrame:
        fields = "anchor, lead, start, length, base + start AS place"
        return candidates.groupBy(*join_keys).agg(
            expr(f"collect_list(struct({fields})) AS wanted")
        )

    def fetch_fragment_bytes(source: DataFrame, fragment_lists: DataFrame) -> DataFrame:
        exploded = encode_fn(source.join(fragment_lists, join_keys)).selectExpr(
            *DOCUMENT_KEY, "binary(text) AS bytes", "inline(wanted)"
        )
        fragment_exprs = (
            "place AS base",
            "substring(bytes, start + 1, length) AS text",
        )
        return exploded.selectExpr(*DOCUMENT_KEY, "anchor", "lead", *fragment_exprs)

    counts_by_skew = dict(
        fragments.where("wanted").groupBy("crowded").count().collect()
    )
    if n_unskewed := counts_by_skew.get(False):
        unskewed_fragments = fetch_fragment_bytes(
            texts,
            group_fragments(fragments.where("wanted AND NOT crowded")).hint("merge"),
        )
        shards = unskewed_fragments.repartition(
            max(get_parallelism(texts), n_unskewed // limits.shard_fragments), "anchor"
        )
        ranges = ranges.unionByName(_search_shards(shards, window, limits.queue_items))
    if counts_by_skew.get(True):
        fragment_lists = broadcast_if_small(
            stored(group_fragments(fragments.where("wanted AND crowded")))
        )
        skewed_parts = stored(
            fetch_fragment_bytes(parts, fragment_lists).select(*_PART_KEY, "text")
        )
        ranges = ranges.unionByName(
            _find_repeated_ranges(
                skewed_parts, skewed_parts, window, longer_anchor_sizes, limits
            )
        )
    return ranges


def _classify_fragments(
    parts: DataFrame, window: int, anchor_bytes: int, limits: ShardLimits
) -> DataFrame:
    """Return the fragments that are exact duplicates (``repeats_whole``) or suffix sort candidates (``wanted``).

    Uses a single shuffle of the fragment hashes by anchor. Among identical fragments, only one is a candidate.
    Fragments that can be classified within their batch need not be co-located with the rest of their anchor:
    duplicates, and all but one fragment of a hot (``busy``) anchor. These are salted by document via ``lane``,
    so each anchor receives only a few rows per batch, regardless of how many documents share it.
    """
    with_fragments = map_texts(
        parts,
        lambda: lambda batch: [split_into_fragments(batch, window, anchor_bytes)],
        f"cut array<{FRAGMENT_SCHEMA}>",
    )
    fragments = with_fragments.selectExpr(*_PART_KEY, "inline(cut)")
    if limits.sort_copies:
        return fragments.selectExpr(
            "*", "false AS repeats_whole", "true AS wanted", "false AS crowded"
        )
    salted = fragments.selectExpr(
        "* EXCEPT (aside)", "IF(aside, hash(doc_id, text_key) | 1, 0) AS lane"
    )
    per_anchor = "PARTITION BY anchor, lane"
    by_digest = f"OVER ({per_anchor} ORDER BY digest)"
    return (
        spread(salted, "anchor", "lane")
        .selectExpr(
            "*",
            f"has_copy OR digest <=> lag(digest) {by_digest} OR digest <=> lead(digest) {by_digest} AS repeats_whole",
            f"NOT is_copy AND NOT digest <=> lag(digest) {by_digest} AS is_first",
        )
        .selectExpr(
            "*",
            f"count_if(is_first) OVER ({per_anchor}) AS n_distinct",
            f"bool_and(repeats_whole) OVER ({per_anchor}) AS settled",
            f"bool_or(busy) OVER ({per_anchor}) AS busy_somewhere",
        )
        .selectExpr(
            *_PART_KEY,
            *("start", "length", "lead", "anchor", "repeats_whole"),
            "is_first AND (busy_somewhere OR n_distinct > 1 AND NOT settled) AS wanted",
            f"busy_somewhere OR n_distinct > {limits.anchor_fragments:d} AND {anchor_bytes < window} AS crowded",
        )
        .where("repeats_whole OR wanted")
    )


def _search_shards(shards: DataFrame, window: int, queue_items: int) -> DataFrame:
    """Stream each partition through a suffix sort whose queues spill to the shared scratch directory."""
    spark = shards.sparkSession
    queue_factory = functools.partial(
        SpillingQueue, qualify_path(spark, new_scratch_folder(spark)), queue_items
    )
    output_schema = StructType.fromDDL(
        "doc_id long, text_key long, start int, stop int"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            Fragment(anchor, text, lead, (doc_id, text_key, base + lead))
            for batch in batches
            for anchor, text, lead, doc_id, text_key, base in zip(
                *batch.to_pydict().values(), strict=True
            )
        )
        ranges = (
            (doc_id, text_key, offset - before, offset + after)
            for (doc_id, text_key, offset), before, after in find_repeated_parts(
                fragments, window, queue_factory
            )
        )
        for rows in itertools.batched(ranges, OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=arrow_schema)

    return shards.select("anchor", "text", "lead", *DOCUMENT_KEY, "base").mapInArrow(
        search_partition, output_schema
    )
