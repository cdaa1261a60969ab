"""Pack tokenized documents into fixed-length sequences, splitting as few documents as possible."""

from collections.abc import Sequence
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, count, desc, lit

from gridprep.llm.batches import TextFunction, WordCache, map_texts
from gridprep.llm.corpus import select_keyed_texts, stored
from gridprep.llm.word_encoder import WordEncoder
from gridprep.operators.ordering import range_partition_and_sort

# Approximate cap on the slots generated per pending chunk, regardless of how large the gaps are.
SLOTS_PER_CHUNK = 4


class _Run(NamedTuple):
    """``n_rows`` consecutive chunks or gaps of equal size in one sorted partition, starting at position ``first``."""

    first: int
    size: int
    is_gap: bool
    n_rows: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it into chunks of up to ``capacity`` tokens.

    Each row has doc_id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). ``tokenizer_file`` is the JSON file of a
    tokenizer that splits on whitespace and between letters and punctuation. A null or empty text yields
    one chunk containing only ``end_id``. Every row is a document, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def init_task() -> TextFunction:
        cache = WordCache(WordEncoder(tokenizer_json.value))
        return lambda texts: [cache(texts)]

    tokenized = map_texts(
        select_keyed_texts(docs).select("doc_id", "text"), init_task, "ids binary"
    )
    chunk_bytes = 4 * capacity
    chunks_expr = f"transform(sequence(1, length(ids), {chunk_bytes}), at -> substring(ids, at, {chunk_bytes}))"
    return (
        tokenized.withColumn("ids", concat("ids", lit(end_id.to_bytes(4, "little"))))
        .selectExpr("doc_id", f"posexplode({chunks_expr}) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            "length(ids) DIV 4 AS length",
            "ids",
        )
    )


def pack_best_fit(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each chunk of ``length`` tokens, replacing existing values.

    Runs best-fit decreasing bin packing in supersteps. A gap is a sequence's free space. Each superstep:

    1. range-partitions and sorts the pending chunks and open gaps by descending size, and opens as many
       new sequences as the pending chunks are guaranteed to need;
    2. gives each gap one slot, or as many slots as the longest pending chunk fits into it;
    3. scans all partitions in parallel. Each chunk requests the nearest preceding slot, which is in the
       smallest gap that fits it. On a conflict the first-ranked chunk gets the slot, and the others
       fall back to the next larger slots;
    4. shrinks each gap by the tokens assigned to it. Unassigned chunks carry over to the next superstep.

    Placement is independent of partitioning and row order. Offsets are contiguous. Ties in length are
    broken by row hash, and duplicate rows are placed separately. A chunk whose length is null, below 1
    or above ``capacity`` gets nulls. Other columns are passed through regardless of their names, and
    empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    item_exprs = (
        "monotonically_increasing_id() AS item",
        "bigint(length) AS size",
        "xxhash64(*) AS tie",
    )
    items = stored(
        chunks.drop("sequence_id", "offset").selectExpr(
            *item_exprs, "struct(*) AS piece"
        )
    )
    rows = items.filter(col("size").between(1, capacity)).selectExpr(
        "item", "size", "tie", "false AS is_gap"
    )
    placements, n_sequences, is_done = [], 0, False
    while not is_done:
        step_result, n_sequences, is_done = _superstep(rows, capacity, n_sequences)
        placements.append(
            step_result.filter("offset IS NOT NULL").select(
                "item", "sequence_id", "offset"
            )
        )
        rows = step_result.filter("offset IS NULL AND size > 0").select(*rows.columns)
    all_placements = reduce(DataFrame.union, placements).hint("merge")
    return items.join(all_placements, "item", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def _superstep(
    rows: DataFrame, capacity: int, n_sequences: int
) -> tuple[DataFrame, int, bool]:
    """Run one superstep and return the updated rows, the total sequence count, and whether all chunks are placed.

    A gap's ``item`` is its sequence id. The scan pushes slots onto a stack, and each chunk pops the top one.
    A partition only needs the stack height left by the preceding partitions, which can be derived from the run
    counts. Only those are collected to the driver: at most two per size, plus one per partition.
    """
    spark = rows.sparkSession
    sorted_rows = range_partition_and_sort(
        rows, [desc("size"), desc("is_gap"), "tie", "item"]
    )
    ranked = stored(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS position",
        )
    )
    run_counts = (
        ranked.groupBy("part", "size", "is_gap")
        .agg(F.min("position"), count("*"))
        .collect()
    )
    runs = sorted(
        (_Run(first, size, is_gap, n_rows), partition_id)
        for partition_id, size, is_gap, first, n_rows in run_counts
    )
    pending_runs, gap_runs = (
        [run for run, _ in runs if run.is_gap is is_gap] for is_gap in (False, True)
    )
    if not pending_runs:
        return (
            rows.selectExpr(
                "*", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
            ),
            n_sequences,
            True,
        )

    new_gap_run = _Run(
        n_sequences,
        capacity,
        True,
        _min_new_sequences(pending_runs, gap_runs, capacity),
    )
    new_gaps = spark.range(
        new_gap_run.first, new_gap_run.first + new_gap_run.n_rows
    ).selectExpr(
        "id AS item",
        f"{capacity}L AS size",
        "id AS tie",
        "true AS is_gap",
        "-1 AS part",
        "id AS position",
    )
    max_chunk_size = pending_runs[0].size
    n_pending = sum(run.n_rows for run in pending_runs)
    max_slots = SLOTS_PER_CHUNK * -(
        n_pending
        // -sum(
            run.n_rows for run in (new_gap_run, *gap_runs) if run.size >= max_chunk_size
        )
    )
    run_starts, height, min_height = [], 0, 0
    for run, partition_id in [(new_gap_run, -1), *runs]:
        height_delta = (
            min(max(run.size // max_chunk_size, 1), max_slots) if run.is_gap else -1
        )
        run_starts.append(
            {
                **run._asdict(),
                "part": partition_id,
                "height": height,
                "rise": height_delta,
            }
        )
        height += height_delta * run.n_rows
        min_height = min(min_height, height)
    stack_heights = broadcast(spark.createDataFrame(pa.Table.from_pylist(run_starts)))
    assignments = _assign_slots(
        ranked.unionByName(new_gaps).join(stack_heights, ["part", "size", "is_gap"])
    )
    return (
        stored(_update_gaps(assignments, capacity)),
        n_sequences + new_gap_run.n_rows,
        min_height == 0,
    )


def _min_new_sequences(
    pending_runs: Sequence[_Run], gap_runs: Sequence[_Run], capacity: int
) -> int:
    """Return a lower bound on the number of new sequences needed.

    The bound uses the total pending tokens, and the tokens and count of the chunks that fit no gap.
    """
    usable_capacity = sum(
        run.size * run.n_rows for run in gap_runs if run.size >= pending_runs[-1].size
    )
    bounds = [
        0,
        -(
            (sum(run.size * run.n_rows for run in pending_runs) - usable_capacity)
            // -capacity
        ),
    ]
    n_chunks = n_tokens = 0
    for run in pending_runs:
        if not gap_runs or run.size > gap_runs[0].size:
            n_chunks = n_chunks + run.n_rows
            n_tokens = n_tokens + run.size * run.n_rows
            bounds += [-(n_tokens // -capacity), -(n_chunks // -(capacity // run.size))]
    return max(bounds)


def _assign_slots(rows: DataFrame) -> DataFrame:
    """Assign each chunk the ``sequence_id`` of the slot last pushed at the stack level it pops from."""
    height_before = "height + (position - first) * rise"
    levels_expr = f"explode(IF(is_gap, sequence({height_before} + 1, {height_before} + rise), array({height_before}))) AS level"
    slot_expr = (
        "lag(IF(is_gap, item, NULL)) OVER (PARTITION BY level ORDER BY part, position)"
    )
    return (
        rows.selectExpr("*", levels_expr)
        .selectExpr(
            "item",
            "size",
            "tie",
            "is_gap",
            "part",
            "position",
            "level",
            f"level > {height_before} + 1 AS is_spare",
        )
        .selectExpr("*", f"IF(is_gap, item, {slot_expr}) AS sequence_id")
        .filter("NOT is_spare")
    )


def _update_gaps(assignments: DataFrame, capacity: int) -> DataFrame:
    """Give assigned chunks contiguous offsets and shrink their gaps. Each pending chunk gets its own window partition."""
    window_spec = "PARTITION BY sequence_id, nvl2(sequence_id, NULL, item) ORDER BY part, position"
    remaining_template = f"sum(IF(is_gap, size, -size)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND {{}})"
    return assignments.selectExpr(
        "item",
        f"IF(is_gap, {remaining_template.format('UNBOUNDED FOLLOWING')}, size) AS size",
        "tie",
        "is_gap",
        "sequence_id",
        f"IF(is_gap OR sequence_id IS NULL, NULL, {capacity} - size - {remaining_template.format('CURRENT ROW')}) AS offset",
    )
