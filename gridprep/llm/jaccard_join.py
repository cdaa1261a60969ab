"""Exact near-duplicate grouping using a Jaccard similarity join with multiple prefix filters.

Under any global ordering of shingles, two sets with a Jaccard similarity of at least t share a shingle
among the first ``size - ceil(t * size) + 1`` of each. Since this holds for every ordering, a candidate
pair must pass the prefix filter of each one before it is verified (Rong et al., 2013).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gridprep.functions.sql import to_columns
from gridprep.llm.batches import BATCH_BYTES, split_by_weight, map_texts
from gridprep.llm.corpus import (
    DOCUMENT_KEY,
    broadcast_if_small,
    materialize_and_clean_up,
    select_keyed_texts,
    skew_safe_join,
    document_join_condition,
    stored,
)
from gridprep.llm.jaccard_tiles import EDGE_SCHEMA, Tile
from gridprep.llm.shingles import (
    count_exclusive_shingles,
    compute_set_digests,
    build_shingle_sets,
)
from gridprep.operators.components import connected_components
from gridprep.operators.joins import salted_join

# Target shingles per side of a tile, the unit of work for comparing sets. Each set adds an overhead of 100.
DEFAULT_TILE_SHINGLES = 300_000


def find_near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    n_orders: int = 3,
    tile_shingles: int = DEFAULT_TILE_SHINGLES,
) -> DataFrame:
    """Return the document key, ``n_shingles``, ``component_id`` and ``leads`` flag for each row of ``docs``.

    Two documents share an edge when the Jaccard similarity of their sets of ``n_words``-word shingles is
    at least ``percent`` %. ``component_id`` is the smallest doc_id in the connected component, and ``leads``
    marks that document as the representative. Shingles are compared by 63-bit hash; everything else is exact.

    Identical sets are deduplicated, and sets with too many exclusive shingles to match are pruned.
    Each remaining set is first blocked with its pivot, the candidate with the lowest fraction of exclusive
    shingles, which connects large near-duplicate groups in linear work. Candidates still in different
    components are then compared in bounded tiles. Candidate pairs are never materialized as rows: tiles
    return only the edges that merge components.

    A null, empty or blank text has no shingles and forms its own component. Rows with a null id are
    matched, but represent a component only if it has no non-null id. Rows that share an id are matched
    on their own texts, with ties for representative going to the smaller text hash. Duplicate rows each get
    the same result. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    doc_digests, sets = _prepare_shingle_sets(docs, n_words, percent, n_orders)

    def find_spanning_edges(blocks: DataFrame) -> DataFrame:
        tiles = _group_into_tiles(sets, blocks, tile_shingles)
        return tiles.applyInArrow(
            lambda table: Tile(table, percent).spanning_links(), EDGE_SCHEMA
        )

    edges = stored(find_spanning_edges(_block_by_pivot(sets)))
    components = _components(edges)
    cross_component_blocks = stored(_block_across_components(sets, components))
    if not cross_component_blocks.isEmpty():
        components = _components(
            edges.unionByName(find_spanning_edges(cross_component_blocks))
        )
    return _assign_groups(doc_digests, components)


def find_near_duplicate_pairs(
    docs: DataFrame,
    n_words: int = 5,
    percent: int = 80,
    n_orders: int = 3,
    tile_shingles: int = DEFAULT_TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity join, returning classes of identical shingle sets and all edges between classes.

    The first DataFrame maps each row's doc_id to its ``class_id``, the smallest id with the same shingles.
    The second has ``class_a`` <= ``class_b``, ``n_common`` and ``n_union``. It grows quadratically with group
    size, unlike the output of ``find_near_duplicate_groups``. Edge cases are handled as in that function.
    """
    doc_digests, sets = _prepare_shingle_sets(docs, n_words, percent, n_orders)
    members = _assign_prefix_pivots(sets).select("host", "set_key", "size").distinct()
    tiles = _group_into_tiles(
        sets,
        stored(members.selectExpr("*", "set_key AS component", "true AS probes")),
        tile_shingles,
    )
    edges = stored(
        tiles.applyInArrow(
            lambda table: Tile(table, percent).all_links(), EDGE_SCHEMA
        ).distinct()
    )
    class_ids = stored(
        doc_digests.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"))
    )
    for side in "ab":
        edges = skew_safe_join(edges, class_ids.toDF(side, f"id_{side}"), [side])
    classes = skew_safe_join(doc_digests, class_ids, ["set_key"], "left").selectExpr(
        "doc_id", "nvl(class_id, doc_id) AS class_id"
    )
    endpoint_exprs = (
        "IF(id_a > id_b, id_b, id_a) AS class_a",
        "IF(id_a > id_b, id_a, id_b) AS class_b",
    )
    return classes, edges.selectExpr(*endpoint_exprs, "n_common", "n_union")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the representative of each group from ``find_near_duplicate_groups``, with all its columns.

    Rows with the same doc_id and text are deduplicated to one.
    """

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            find_near_duplicate_groups(docs, n_words, percent)
            .groupBy(*DOCUMENT_KEY, "leads")
            .count()
        )
        return key_counts.filter("NOT leads OR count > 1")

    duplicate_keys = materialize_and_clean_up(docs.sparkSession, find_duplicate_keys)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys),
        document_join_condition(docs, duplicate_keys),
        "left_anti",
    )
    repeated_keys = duplicate_keys.filter("leads")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_keys),
        document_join_condition(docs, repeated_keys),
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _prepare_shingle_sets(
    docs: DataFrame, n_words: int, percent: int, n_orders: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set size and digest, and the distinct candidate sets with their prefixes."""
    if not (n_words > 0 and 0 < percent <= 100 and n_orders > 0):
        raise ValueError(
            "n_words and n_orders must be positive, and percent lie in 1..100"
        )

    def summarize_sets(texts: pa.BinaryArray) -> list:
        sets = build_shingle_sets(texts, n_words)
        return [list(map(len, sets)), *compute_set_digests(sets)]

    doc_digests = stored(
        map_texts(
            select_keyed_texts(docs),
            lambda: summarize_sets,
            "n_shingles long, set_key long, set_check long",
        )
    )
    return doc_digests, stored(
        _add_prefixes(
            _build_candidate_sets(docs, doc_digests, n_words, percent),
            percent,
            n_orders,
        )
    )


def _build_candidate_sets(
    docs: DataFrame, doc_digests: DataFrame, n_words: int, percent: int
) -> DataFrame:
    """Return the distinct sets that could have a match, with ``size``, ``shared`` shingles and their ``frequencies``."""
    n_texts, n_shingles = doc_digests.selectExpr(
        "count(*)", "nvl(sum(n_shingles), 0)"
    ).first()
    exclusive_counts = count_exclusive_shingles(
        select_keyed_texts(docs), n_words, n_texts, n_shingles
    )
    distinct_sets = (
        doc_digests.filter("n_shingles > 0")
        .dropDuplicates(["set_key"])
        .join(exclusive_counts, "set_key", "left")
    )
    candidate_keys = stored(
        distinct_sets.filter(
            f"100 * (n_shingles - nvl(n_own, 0)) >= {percent} * n_shingles"
        ).select(*DOCUMENT_KEY)
    )

    def build_keyed_sets(texts: pa.BinaryArray) -> list:
        sets = build_shingle_sets(texts, n_words)
        return [compute_set_digests(sets)[0], list(map(len, sets)), sets]

    texts = select_keyed_texts(
        docs.join(
            broadcast_if_small(candidate_keys),
            document_join_condition(docs, candidate_keys),
            "left_semi",
        )
    ).select("text")
    full_sets = map_texts(
        texts, lambda: build_keyed_sets, "set_key long, size int, shingles array<long>"
    )
    postings = stored(full_sets.dropDuplicates(["set_key"])).selectExpr(
        "set_key", "size", "explode(shingles) AS shingle"
    )
    frequencies = stored(postings.groupBy("shingle").count().filter("count > 1"))
    return (
        salted_join(postings, frequencies, ["shingle"])
        .groupBy("set_key", "size")
        .agg(
            *to_columns(
                "collect_list(shingle) AS shared", "collect_list(count) AS frequencies"
            )
        )
        .filter(f"100L * size(shared) >= {percent}L * size")
    )


def _add_prefixes(sets: DataFrame, percent: int, n_orders: int) -> DataFrame:
    """Replace ``frequencies`` with prefix_0, prefix_1, ... and ``oddness``, the fraction of exclusive shingles.

    Every ordering starts with the shingles exclusive to one set, which need not be stored, and continues
    from rare to frequent. The orderings differ in how they permute shingles of similar frequency.
    """
    prefix_cols = [f"prefix_{order}" for order in range(n_orders)]
    multipliers = np.random.default_rng(0).integers(1 << 61, 1 << 62, n_orders) * 2 + 1

    def compute_prefixes(
        size: int, shared: np.ndarray, frequencies: np.ndarray
    ) -> list[np.ndarray]:
        length = len(shared) + percent * size // -100 + 1
        sort_keys = [frequencies, *[np.frexp(frequencies)[1]] * (n_orders - 1)]
        return [
            shared[np.lexsort((shared * multiplier, key))[:length]]
            for multiplier, key in zip(multipliers, sort_keys, strict=True)
        ]

    def add_prefix_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start, length in split_by_weight(
                input_batch["size"].to_numpy(), BATCH_BYTES // 8
            ):
                batch = input_batch.slice(start, length)
                list_columns = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("shared", "frequencies")
                )
                columns = zip(
                    *map(compute_prefixes, batch["size"].to_pylist(), *list_columns),
                    strict=True,
                )
                prefix_arrays = [
                    pa.array(column, pa.list_(pa.int64())) for column in columns
                ]
                yield pa.record_batch(
                    [*batch.columns[:3], *prefix_arrays],
                    ["set_key", "size", "shared", *prefix_cols],
                )

    schema = ", ".join(
        [
            "set_key long",
            "size int",
            *(f"{name} array<long>" for name in ("shared", *prefix_cols)),
        ]
    )
    exclusive_fraction = "1 - size(shared) / size + set_key / 1e27 AS oddness"
    return (
        sets.select("set_key", "size", "shared", "frequencies")
        .mapInArrow(add_prefix_columns, schema)
        .selectExpr("*", exclusive_fraction)
    )


def _assign_prefix_pivots(sets: DataFrame) -> DataFrame:
    """Return a row per set and shared prefix shingle, with that shingle's pivot (lowest ``oddness``) as ``host``."""
    postings = sets.selectExpr(
        "set_key", "size", "oddness", "explode(prefix_0) AS shingle"
    )
    pivots = postings.groupBy("shingle").agg(
        *to_columns(
            "min_by(set_key, oddness) AS host",
            "min(oddness) AS host_oddness",
            "count(*) AS n",
        )
    )
    return skew_safe_join(
        postings, stored(pivots.filter("n > 1").drop("n")), ["shingle"]
    )


def _block_by_pivot(sets: DataFrame) -> DataFrame:
    """Build candidate blocks by assigning each set to whichever of its pivots has the lowest ``oddness``."""
    assignments = (
        _assign_prefix_pivots(sets)
        .groupBy("set_key", "size")
        .agg(expr("min_by(host, host_oddness) AS host"))
    )
    non_pivots = assignments.filter("set_key <> host")
    members = non_pivots.selectExpr(
        "host", "stack(2, set_key, size, host, 0) AS (set_key, size)"
    ).distinct()
    return stored(
        members.selectExpr("*", "set_key AS component", "set_key = host AS probes")
    )


def _block_across_components(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Block the sets that share a prefix shingle across components, keyed by the largest of those components."""
    labelled_sets = sets.join(broadcast_if_small(components), "set_key", "left")
    postings = labelled_sets.selectExpr(
        "set_key",
        "size",
        "nvl(component, set_key) AS component",
        "nvl(n_sets, 1) + nvl(component, set_key) / 1e20 AS weight",
        "explode(prefix_0) AS shingle",
    )
    block_keys = postings.groupBy("shingle").agg(
        *to_columns(
            "max_by(component, weight) AS host",
            "min(component) < max(component) AS mixed",
        )
    )
    members = skew_safe_join(
        postings, stored(block_keys.filter("mixed").drop("mixed")), ["shingle"]
    )
    return members.selectExpr(
        "host", "set_key", "size", "component", "component <> host AS probes"
    ).distinct()


def _group_into_tiles(
    sets: DataFrame, blocks: DataFrame, tile_shingles: int
) -> GroupedData:
    """Partition blocks into tiles so that each member shares a tile with every probe-side member (``probes``).

    Each block is split into a grid, with probe-side members along the rows and all members along the columns.
    """
    grids = blocks.groupBy("host").agg(
        expr(f"sum(IF(probes, size + 100, 0)) DIV {tile_shingles} AS last_row"),
        expr(f"sum(size + 100) DIV {tile_shingles} AS last_column"),
    )
    multi_tile_grids = stored(grids.filter("last_column > 0"))
    row_index = "pmod(hash(set_key), last_row + 1)"
    column_index = "pmod(set_key, last_column + 1)"
    column_tiles = (
        f"transform(sequence(0, last_row), r -> r * (last_column + 1) + {column_index})"
    )
    row_tiles = (
        f"transform(sequence(0, last_column), c -> {row_index} * (last_column + 1) + c)"
    )
    tile_assignments = (
        skew_safe_join(blocks, multi_tile_grids, ["host"], "left")
        .fillna(0, ["last_row", "last_column"])
        .selectExpr(
            "host",
            "set_key",
            "component",
            f"explode(IF(probes, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile",
        )
    )
    return sets.join(broadcast_if_small(stored(tile_assignments)), "set_key").groupBy(
        "host", "tile"
    )


def _components(edges: DataFrame) -> DataFrame:
    return stored(
        connected_components(edges).selectExpr(
            "node AS set_key", "lowest AS component", "size AS n_sets"
        )
    )


def _assign_groups(doc_digests: DataFrame, components: DataFrame) -> DataFrame:
    """Group matched sets by component and unmatched sets by full digest, then pick each group's representative."""
    group_cols = ["group_key", "group_check"]
    members = skew_safe_join(
        doc_digests.filter("n_shingles > 0"), components, ["set_key"], "left"
    ).selectExpr(
        "*",
        "nvl(component, set_key) AS group_key",
        "nvl2(component, 0, set_check) AS group_check",
    )
    representatives = members.groupBy(*group_cols).agg(
        *to_columns(
            "min(struct(doc_id IS NULL, doc_id, text_key)) AS first", "count(*) AS n"
        )
    )
    representatives = stored(
        representatives.filter("n > 1").selectExpr(
            *group_cols, "first.doc_id AS first_id", "first.text_key AS first_text"
        )
    )
    assigned = skew_safe_join(members, representatives, group_cols, "left")
    return assigned.unionByName(
        doc_digests.filter("n_shingles = 0"), allowMissingColumns=True
    ).selectExpr(
        *DOCUMENT_KEY,
        "n_shingles",
        "nvl(first_id, doc_id) AS component_id",
        "first_text IS NULL OR first_id <=> doc_id AND first_text = text_key AS leads",
    )
