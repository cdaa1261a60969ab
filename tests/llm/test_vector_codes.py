"""Test the dual-tree search and end-to-end product quantization against brute-force distance computation."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gridprep.llm import queries
from gridprep.llm.box_trees import KDTree, NearestCentroidSearch
from gridprep.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.llm.corpora import sort_rows
from tests.support import (
    make_arrow_table,
    frame,
    collect_sorted_rows,
    run_sql,
    sample_folder,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1)


def reference_quantization(
    vectors: list[list[float]], n_subspaces: int, n_centroids: int, n_iterations: int
):
    """Return the codebooks, codes and quantization errors. The vectors must be sorted by ID."""
    points = np.array([[math.floor(1024 * x) for x in vector] for vector in vectors])
    codebooks, codes, errors = [], [], 0
    for subvectors in np.split(points, n_subspaces, axis=1):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(n_iterations):
            assignments, _ = reference_nearest(subvectors, centroids)
            for centroid_id in set(assignments):
                centroids[centroid_id] = (
                    subvectors[assignments == centroid_id].sum(axis=0)
                    // (assignments == centroid_id).sum()
                )
        assignments, squared_distances = reference_nearest(subvectors, centroids)
        codebooks.append(centroids)
        codes.append(assignments)
        errors += squared_distances
    return (
        np.array(codebooks),
        [bytes(code) for code in np.array(codes).T.tolist()],
        errors.tolist(),
    )


@pytest.mark.parametrize("width", [1, 2, 16])
@pytest.mark.parametrize("spread", [2, 1000])
def test_search_finds_nearest_centroid_and_breaks_ties_by_lowest_index(width, spread):
    rng = np.random.default_rng(width * spread)
    for n_points, n_centroids in [
        (1, 1),
        (1, 7),
        (3, 256),
        (700, 1),
        (1000, 3),
        (2999, 256),
    ]:
        points, centroids = (
            rng.integers(-spread, spread, (n, width)) for n in (n_points, n_centroids)
        )
        result = NearestCentroidSearch(centroids).assign(KDTree(points, leaf_points=8))
        assignments, _ = reference_nearest(points, centroids)
        assert result.nearest.tolist() == assignments.tolist()
        assert (
            result.counts.tolist()
            == np.bincount(assignments, minlength=n_centroids).tolist()
        )
        assert result.sums.tolist() == [
            points[assignments == centroid_id].sum(axis=0).tolist()
            for centroid_id in range(n_centroids)
        ]


def test_search_prunes_distance_computations_for_clustered_points():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-10_000, 10_000, (32, 4))
    points = centroids[rng.integers(0, 32, 20_000)] + rng.integers(-20, 20, (20_000, 4))
    result = NearestCentroidSearch(centroids).assign(KDTree(points, leaf_points=16))
    assert result.nearest.tolist() == reference_nearest(points, centroids)[0].tolist()
    assert result.n_distances < len(points)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(2)
    vec_ids = [*range(-5, 200), 2**63 - 1]
    valid_rows = [
        (vec_id, [rng.randrange(-8, 8) / 4096 for _ in range(6)], rng.choice([None, 1]))
        for vec_id in vec_ids
    ]
    valid_rows = [
        valid_rows[0],
        *valid_rows,
        (None, [-0.0, 0.5, -1e-9, 0.0, 3.0, -3.0], 2),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 8,
        *(
            [invalid_value, *[0.0] * 5]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    rows = valid_rows + [(50, vector, 1) for vector in invalid_vectors]
    rng.shuffle(rows)
    colliding_columns = dict.fromkeys(
        ["point", "code", "error", "cell", "carried_0", "x"], lit("other")
    )
    vectors_df = (
        frame(spark, rows, VECTORS_SCHEMA).withColumns(colliding_columns).repartition(5)
    )

    expected_codebooks, codes, errors = reference_quantization(
        [vector for _, vector, _ in valid_rows], 2, 16, 3
    )
    codebooks = train_codebooks(vectors_df, n_parts=2, n_entries=16, n_rounds=3)
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    expected = [
        (row[0], row[2], "other", code, error)
        for row, code, error in zip(valid_rows, codes, errors, strict=True)
    ]
    assert collect_sorted_rows(
        encode_vectors(vectors_df, codebooks, ["label", "point"])
    ) == sort_rows(expected)


def test_vectors_round_trip_when_fewer_than_codebook_size(spark):
    vectors_df = frame(
        spark,
        [(1, [0.25, -1.5, 3.0, 0.0], 0), (2, [1.0, 1.0, -2.0, 0.75], 0)],
        VECTORS_SCHEMA,
    )
    codebooks = train_codebooks(vectors_df, n_parts=2)
    codes_df = encode_vectors(vectors_df, codebooks)
    assert collect_sorted_rows(codes_df) == [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    decoded_df = decode_vectors(
        codes_df.union(frame(spark, [(3, None, 0)], "a long, b binary, c long")),
        codebooks,
    )
    bin_midpoints = [
        (vec_id, [x + 1 / 2048 for x in vector])
        for vec_id, vector in collect_sorted_rows(vectors_df, "vec_id", "embedding")
    ]
    assert collect_sorted_rows(decoded_df) == [*bin_midpoints, (3, None)]


def test_large_components_are_clamped_to_avoid_distance_overflow(spark):
    vectors_df = frame(
        spark, [(1, [3e38, 3e38], 0), (2, [-3e38, -3e38], 0)], VECTORS_SCHEMA
    )
    codebooks = train_codebooks(vectors_df, n_parts=1, n_entries=1, n_rounds=0)
    assert collect_sorted_rows(encode_vectors(vectors_df, codebooks), "error") == [
        (0,),
        (8 * (2**30 - 1) ** 2,),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_handles_input_without_vectors(spark, tmp_path, rows):
    pq.write_table(
        make_arrow_table(rows, VECTORS_SCHEMA), tmp_path / "embeddings.parquet"
    )
    assert collect_sorted_rows(queries.vector_codes(spark, str(tmp_path))) == []


def test_vector_codes_on_sample_data_with_null_labels(spark, tmp_path):
    sql = (
        "SELECT vec_id, embedding, nullif(label, 3) AS label FROM embeddings ORDER BY 1"
    )
    table = run_sql(sql, sample_folder("sf0.01"))
    pq.write_table(table[::-1], tmp_path / "embeddings.parquet")
    vec_ids, vectors, labels = table.to_pydict().values()
    codebooks, codes, errors = reference_quantization(vectors, 4, 256, 4)
    error_by_label = Counter()
    for label, error in zip(labels, errors, strict=True):
        error_by_label[label] += error
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    assert collect_sorted_rows(queries.vector_codes(spark, str(tmp_path))) == [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(
            vec_ids, codes, errors, labels, strict=True
        )
    ]
