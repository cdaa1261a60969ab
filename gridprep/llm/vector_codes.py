"""Product quantization to one byte per subvector, with codebooks trained by dual-tree k-means over all rows.

All arithmetic uses integers, so sums are order-independent and results are deterministic under any
partitioning or task retry. Each Lloyd iteration shuffles only one partial sum per task and codebook cell, never a vector.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, size
from pyspark.sql.types import StructType

from gridprep.functions.sql import to_columns
from gridprep.llm.batches import to_binary_array
from gridprep.llm.box_trees import (
    ClusterAssignment,
    KDTree,
    NearestCentroidSearch,
    squared_norms,
)
from gridprep.llm.corpus import stored

# Each subvector's centroid index must fit in one byte.
MAX_CENTROIDS = 256

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids in units of 1 / ``scale``; ``entries`` is indexed by subvector, centroid and dimension.

    The codebooks hold at most as many values as 256 vectors, regardless of table size.
    """

    entries: np.ndarray
    scale: int

    @property
    def n_components(self) -> int:
        """The dimension of the full vectors."""
        return self.entries.shape[0] * self.entries.shape[2]


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_CENTROIDS,
    n_rounds: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Split each ``embedding`` into ``n_parts`` equal contiguous subvectors and train one codebook per subspace.

    Each component x is quantized to floor(``scale`` * x). Centroids are initialized from the vectors with
    the smallest ``vec_id``. Each iteration assigns every subvector to its nearest centroid (the lower
    index on ties) and updates each non-empty cluster's centroid to the floor of its mean.

    Vectors are dropped if they are null or empty, contain a null or non-finite component, cannot be split
    evenly, or differ in dimension from the first valid vector. Quantized values are clipped to
    2^30.5 / sqrt(dimension) in magnitude so that distances fit in 64 bits. Null ids sort last, equal ids
    are ordered by vector, and duplicate rows are counted separately. With fewer than ``n_entries`` vectors
    there is one centroid per vector, and none for empty input. Other columns are ignored.
    """
    if not (
        n_parts > 0 and 0 < n_entries <= MAX_CENTROIDS and n_rounds >= 0 and scale > 0
    ):
        raise ValueError(
            f"n_parts and scale must be positive, n_rounds not negative, n_entries in 1..{MAX_CENTROIDS}"
        )
    id_order = asc_nulls_last("vec_id")
    valid_vectors = _filter_finite_vectors(vectors).filter(
        f"size(embedding) % {n_parts:d} = 0"
    )
    first_row = (
        valid_vectors.orderBy(id_order, "embedding").select(size("embedding")).first()
    )
    if first_row is None:
        return Codebooks(np.zeros((n_parts, 0, 0), np.int64), scale)
    points = stored(_quantize_vectors(valid_vectors, first_row[0], scale))
    seeds = np.array(
        [row.point for row in points.orderBy(id_order, "point").take(n_entries)],
        np.int64,
    )
    entries = seeds.reshape(len(seeds), n_parts, -1).swapaxes(0, 1).copy()
    for _ in range(n_rounds):
        entries = _run_lloyd_iteration(points.select("point"), entries)
    return Codebooks(entries, scale)


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, carried: Sequence[str] = ()
) -> DataFrame:
    """Return vec_id, the ``carried`` passthrough columns, ``code`` and quantization ``error`` for each vector.

    The code has one byte per subvector, the index of its nearest centroid. The error is the sum of squared
    distances to those centroids. Invalid vectors, ties and duplicates are handled as in ``train_codebooks``.
    """
    points = _quantize_vectors(
        _filter_finite_vectors(vectors, carried),
        codebooks.n_components,
        codebooks.scale,
    )
    schema = StructType(
        [*points.drop("point").schema, *StructType.fromDDL("code binary, error long")]
    )
    encoded = points.mapInArrow(partial(_encode_batches, codebooks.entries), schema)
    return encoded.toDF("vec_id", *carried, "code", "error")


def decode_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return vec_id and the ``embedding`` reconstructed from each ``code``. Null codes decode to null.

    Each component is restored to the midpoint of its quantization interval.
    """
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)

    @arrow_udf("array<float>")
    def decode_batch(column: pa.Array) -> pa.Array:
        vectors = (
            code and centroids[np.arange(len(centroids)), list(code)].ravel()
            for code in column.to_pylist()
        )
        return pa.array(vectors, pa.list_(pa.float32()))

    return codes.select("vec_id", decode_batch("code").alias("embedding"))


def _filter_finite_vectors(
    vectors: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    passthrough_cols = (
        vectors[name].alias(f"carried_{index}") for index, name in enumerate(carried)
    )
    df = vectors.select(
        "vec_id", *passthrough_cols, col("embedding").cast("array<double>")
    )
    # NaN sorts above infinity, so the upper bound rejects it too.
    is_finite = (
        "array_min(embedding) > double('-inf') AND array_max(embedding) < double('inf')"
    )
    return df.filter(
        f"{is_finite} AND size(array_compact(embedding)) = size(embedding)"
    )


def _quantize_vectors(vectors: DataFrame, n_components: int, scale: int) -> DataFrame:
    limit = math.isqrt((2**61 - 1) // max(n_components, 1))
    point_expr = f"transform(embedding, x -> int(least(greatest(floor({scale:d}D * x), -{limit}), {limit})))"
    return vectors.filter(f"size(embedding) = {n_components:d}").selectExpr(
        "* EXCEPT (embedding)", f"{point_expr} AS point"
    )


def _run_lloyd_iteration(points: DataFrame, entries: np.ndarray) -> np.ndarray:
    means = (
        points.mapInArrow(
            partial(_compute_partial_sums, entries), "cell long, total long, n long"
        )
        .groupBy("cell")
        .agg(*to_columns("sum(CAST(total AS decimal(20))) AS total", "sum(n) AS n"))
        .selectExpr("cell", "(total - pmod(total, n)) DIV n AS mean")
        .toArrow()
    )
    updated_entries = entries.copy()
    updated_entries.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return updated_entries


def _assign_centroids(
    entries: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list[ClusterAssignment]]]:
    """Yield each non-empty batch with its subvectors and their cluster assignments, grouped by subspace."""
    searches = []
    for batch in filter(len, batches):
        searches = searches or list(map(NearestCentroidSearch, entries))
        flat_values = batch["point"].flatten().to_numpy().astype(np.int64)
        subvectors = flat_values.reshape(len(batch), len(entries), -1).swapaxes(0, 1)
        yield batch, subvectors, [
            search.assign(KDTree(points))
            for search, points in zip(searches, subvectors, strict=True)
        ]


def _compute_partial_sums(entries: np.ndarray, batches: Batches) -> Batches:
    totals = np.zeros_like(entries)
    counts = np.zeros_like(entries)
    for _, _, assignments in _assign_centroids(entries, batches):
        totals += [assignment.sums for assignment in assignments]
        counts += [assignment.counts[:, None] for assignment in assignments]
    nonempty_cells = np.flatnonzero(counts)
    yield pa.record_batch(
        [nonempty_cells, totals.flat[nonempty_cells], counts.flat[nonempty_cells]],
        ["cell", "total", "n"],
    )


def _encode_batches(entries: np.ndarray, batches: Batches) -> Batches:
    for batch, subvectors, assignments in _assign_centroids(entries, batches):
        centroid_ids = np.stack(
            [assignment.nearest for assignment in assignments], axis=1
        )
        residuals = (
            subvectors.swapaxes(0, 1) - entries[np.arange(len(entries)), centroid_ids]
        )
        code = to_binary_array(
            centroid_ids.astype(np.uint8).ravel(),
            len(entries) * np.arange(len(batch) + 1),
        )
        error = pa.array(squared_norms(residuals.reshape(len(batch), -1)))
        yield batch.drop_columns("point").append_column("code", code).append_column(
            "error", error
        )
