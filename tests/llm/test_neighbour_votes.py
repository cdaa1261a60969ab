"""Test k-NN scoring against a reference implementation, and its accuracy on held-out documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gridprep.llm import neighbour_votes
from gridprep.llm.corpus import read_corpus_table, stored
from gridprep.llm.neighbour_votes import (
    fit_knn,
    filter_by_knn_score,
    score_with_knn,
    compute_term_weights,
)
from gridprep.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import frame, collect_sorted_rows, sample_folder

LABELS_SCHEMA = "doc_id long, label int"


def test_held_out_accuracy(spark):
    data_dir = sample_folder("sf0.01")
    held_out_df = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    y_pred, y_true = np.array(
        collect_sorted_rows(held_out_df, "predicted", "quality")
    ).T
    assert np.mean(y_pred[y_true == 1]) >= 0.97
    assert np.mean(y_pred[y_true == 0]) <= 0.2


def test_scores_match_reference_weighted_vote(spark):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 30)) for i in range(400)]
    labels_df = frame(spark, [(i, rng.randrange(2)) for i in range(100)], LABELS_SCHEMA)
    docs = documents(spark, rows)
    model = fit_knn(docs, labels_df, max_examples=60, n_dimensions=20)
    assert model.examples.shape == (60, 20)

    def reference_score(text: str) -> float:
        vector = (
            compute_term_weights(pa.array([text.encode()]))[0].astype(float)
            @ model.projection
        )
        similarities = np.minimum(
            model.examples @ vector / np.linalg.norm(vector), 0.999
        )
        nearest = np.argsort(-similarities)[:5]
        return np.average(
            model.labels[nearest],
            weights=similarities[nearest] / (1 - similarities[nearest]),
        )

    scores = collect_sorted_rows(
        score_with_knn(docs, model, n_neighbours=5), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        [reference_score(text) for _, text in rows], abs=1e-3
    )


def l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)


def reference_byte_class(byte: int) -> int:
    char = bytes([byte])
    class_matches = (
        char.islower() or byte > 127,
        char.isupper(),
        char.isdigit(),
        char == b" ",
        char.isspace(),
    )
    return class_matches.index(True) + 1 if any(class_matches) else 0


def plain_terms(text: str | None) -> np.ndarray:
    feature_sizes = (
        neighbour_votes.PAIR_TERMS,
        neighbour_votes.SHAPE_TERMS,
        neighbour_votes.RECURRENCE_TERMS,
    )
    bigram_counts, shape_counts, recurrence_counts = map(np.zeros, feature_sizes)
    text_bytes, last_seen = (text or "").encode(), {}
    for first, second in itertools.pairwise(text_bytes):
        bigram_counts[
            (256 * first + second)
            * 0x9E3779B1
            % 2**32
            // 2**16
            * len(bigram_counts)
            // 2**16
        ] += 1
        shape_counts[
            6 * reference_byte_class(first) + reference_byte_class(second)
        ] += 1
    for position, word in enumerate(text_bytes.split()):
        recurrence_counts[(position - last_seen.get(word, position)).bit_length()] += 1
        last_seen[word] = position
    return l2_normalize(
        np.concatenate(
            [
                l2_normalize(np.sqrt(counts))
                for counts in (bigram_counts, shape_counts, recurrence_counts)
            ]
        )
    )


def test_term_weights_match_reference():
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(3), 2000)]
    batch_weights = compute_term_weights(
        pa.array([(text or "").encode() for text in texts])
    )
    assert batch_weights == pytest.approx(
        np.array(list(map(plain_terms, texts))), abs=1e-6
    )


def test_fit_and_scores_match_reference_svd(spark):
    rng = random.Random(4)
    transforms = (
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 8,
    )
    texts = [
        rng.choice(transforms)(generate_text(rng, rng.randint(20, 80)))
        for _ in range(150)
    ]
    labels = np.array([rng.randrange(2) for _ in range(60)])
    term_weights = np.array(list(map(plain_terms, texts)))
    idf = 1 + np.log(61 / (1 + (term_weights[:60] > 0).sum(axis=0)))
    components = np.linalg.svd(
        [l2_normalize(row * idf) for row in term_weights[:60]], full_matrices=False
    ).Vh[:12]
    vectors = np.array([l2_normalize(components @ (row * idf)) for row in term_weights])

    docs = documents(spark, enumerate(texts))
    model = fit_knn(
        docs,
        frame(spark, list(enumerate(labels.tolist())), LABELS_SCHEMA),
        n_dimensions=12,
    )
    scores = collect_sorted_rows(
        score_with_knn(docs, model, n_neighbours=5), "doc_id", "score"
    )
    for (_, score), similarities in zip(scores, vectors @ vectors[:60].T, strict=True):
        # The training examples' term weights are stored in half precision, which may reorder nearly tied neighbours.
        candidates = np.flatnonzero(similarities > np.sort(similarities)[-5] - 2e-5)
        vote_weights = 1 / (1 - np.minimum(similarities, 0.999)) - 1
        neighbour_sets = map(list, itertools.combinations(candidates, 5))
        assert (
            min(
                abs(
                    score
                    - np.average(labels[neighbours], weights=vote_weights[neighbours])
                )
                for neighbours in neighbour_sets
            )
            < 0.005
        )


def test_term_weights_use_full_text_and_are_independent_of_batch():
    texts = [(text or "").encode() for text in (*EDGE_CASE_TEXTS, "one one", "x y x")]
    batch_weights = compute_term_weights(pa.array(texts))
    assert batch_weights == pytest.approx(
        np.vstack([compute_term_weights(pa.array([text])) for text in texts])
    )
    long_text = generate_text(random.Random(2), 20_000)
    assert not np.allclose(
        *compute_term_weights(
            pa.array([long_text.encode(), long_text.encode() + b"###"])
        )
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (1, "good words here"),
        (2, "BAD!! BAD!!"),
        (3, "BAD!! BAD!!"),
        (4, "unlabelled"),
        *make_edge_case_rows(),
    ]
    labels_df = frame(
        spark,
        [(1, 1), (1, 1), (2, 0), (3, 1), (4, None), (None, 0), (77, 0)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, rows)
    scores = collect_sorted_rows(
        score_with_knn(docs, fit_knn(docs, labels_df), n_neighbours=1),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert [score_by_id[1], score_by_id[2], score_by_id[3]] == pytest.approx(
        [1, 0.5, 0.5]
    )
    assert [score_by_id[10_000], score_by_id[10_001]] == pytest.approx([2 / 3, 2 / 3])


def test_filter_matches_scores_and_does_not_shuffle(spark):
    docs = stored(
        documents(
            spark,
            [
                (1, "good words here"),
                (2, "BAD!! BAD!!"),
                (3, "BAD!! BAD!!!"),
                *make_edge_case_rows(),
            ],
        )
    )
    model = fit_knn(docs, frame(spark, [(1, 1), (2, 0)], LABELS_SCHEMA))
    filtered_df = filter_by_knn_score(docs, model, least_score=0.5)
    assert filtered_df.columns == docs.columns
    actual_ids = collect_sorted_rows(filtered_df, "doc_id")
    assert actual_ids == collect_sorted_rows(
        score_with_knn(docs, model).filter("score >= 0.5"), "doc_id"
    )
    assert {(1,), (10_000,), (None,)} <= set(actual_ids) and not {(2,), (3,)} & set(
        actual_ids
    )
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_empty_inputs(spark):
    empty_df = documents(spark, [])
    model = fit_knn(empty_df, frame(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(score_with_knn(empty_df, model)) == []
    assert filter_by_knn_score(empty_df, model, 0.3).collect() == []
    assert collect_sorted_rows(
        score_with_knn(documents(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
