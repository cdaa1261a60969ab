"""Score documents by the labels of their k nearest neighbours (k-NN) in a latent semantic space."""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, coalesce, lit, xxhash64

from gridprep.llm.batches import (
    TextFunction,
    to_binary_array,
    to_flat_bytes,
    map_texts,
    split_words,
    iter_text_batches,
)
from gridprep.llm.corpus import DOCUMENT_KEY, select_keyed_texts, stored

# Byte classes: lower-case or non-ASCII, upper-case, digit, space and other whitespace. All other bytes are class 0.
_CLASS_RANGES = (
    [*range(0x61, 0x7B), *range(0x80, 0x100)],
    range(0x41, 0x5B),
    range(0x30, 0x3A),
    [0x20],
    range(0x09, 0x0E),
)
_N_CLASSES = len(_CLASS_RANGES) + 1
_BYTE_CLASSES = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CLASS_RANGES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

# There are three feature groups: hashed byte bigrams, byte-class bigrams, and the log-bucketed distance from
# each word to its previous occurrence. None depends on a language or a vocabulary.
PAIR_TERMS = 956
SHAPE_TERMS = _N_CLASSES**2
RECURRENCE_TERMS = 32
N_TERMS = PAIR_TERMS + SHAPE_TERMS + RECURRENCE_TERMS

# Number of documents whose cosine similarities to all examples are held in memory at once.
SCORING_BATCH_ROWS = 256


@dataclass(frozen=True)
class KnnModel:
    """A projection from term weights to latent vectors, plus the training examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_knn(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    n_dimensions: int = 64,
) -> KnnModel:
    """Fit the latent space on labelled documents, which also serve as the k-NN training examples.

    ``labels`` has doc_id and a ``label`` of 0 or 1. The examples are the ``max_examples`` labelled
    documents with the smallest id hashes. This bounds the data collected to the driver (2 KB per example)
    and later broadcast (``n_dimensions`` floats per example). The latent space is the truncated singular
    value decomposition of their TF-IDF matrix.

    Null labels, null ids and labels for unknown documents are ignored. Multiple labels for one id are
    averaged, and each row with that id becomes an example. If there are no examples, the model is empty.
    """
    mean_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    labelled_docs = select_keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
    features = stored(
        map_texts(labelled_docs, lambda: _pack_term_weights, "terms binary")
    )
    sample = (
        features.orderBy(*sort_keys, "text_key")
        .limit(max_examples)
        .select("label", "terms")
        .toArrow()
    )

    term_weights = (
        np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float16)
        .reshape(-1, N_TERMS)
        .astype(np.float32)
    )
    idf = (
        1
        + np.log((1 + len(term_weights)) / (1 + np.count_nonzero(term_weights, axis=0)))
    ).astype(np.float32)
    tfidf = _normalize_rows(term_weights * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(n_dimensions, len(term_weights))]
    )
    return KnnModel(
        projection,
        _normalize_rows(term_weights @ projection),
        sample["label"].to_numpy(),
    )


def score_with_knn(
    docs: DataFrame, model: KnnModel, n_neighbours: int = 9
) -> DataFrame:
    """Return the document key and a ``score`` from 0 to 1 for each row of ``docs``, based only on its text.

    Cosine similarities between each full text and all examples are computed exactly, in batches. The
    score is the similarity-weighted mean label of the ``n_neighbours`` nearest examples, including all
    examples tied with the k-th nearest.

    A text with no similar example, such as a null or empty one, gets the mean label of the examples. An
    empty model scores every text 0.5. Duplicate rows and null ids are preserved, and empty input returns
    no rows. Other columns are ignored regardless of name.
    """
    scorer_factory = _make_scorer_factory(docs, model, n_neighbours)
    return map_texts(select_keyed_texts(docs), scorer_factory, "score double").select(
        *DOCUMENT_KEY, "score"
    )


def filter_by_knn_score(
    docs: DataFrame, model: KnnModel, least_score: float, n_neighbours: int = 9
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``least_score``, with all their columns.

    Each row is scored in the task that reads it, so no text is shuffled. Scores, including those for
    edge cases, match ``score_with_knn``.
    """
    scorer_factory = _make_scorer_factory(docs, model, n_neighbours)

    @arrow_udf("double")
    def score_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_texts = scorer_factory()
        for _, texts in iter_text_batches(
            pa.record_batch([column], ["text"]) for column in columns
        ):
            yield pa.array(*score_texts(texts))

    text = coalesce(docs["text"].cast("string"), lit(""))
    return docs.filter(score_udf(text.cast("binary")) >= least_score)


def _make_scorer_factory(
    docs: DataFrame, model: KnnModel, n_neighbours: int
) -> Callable[[], TextFunction]:
    """Broadcast the model and return a factory that each task calls to create its scoring function."""
    if n_neighbours < 1:
        raise ValueError("n_neighbours must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def create_scorer() -> TextFunction:
        projection, examples, labels = broadcast_model.value

        def score_texts(texts: pa.BinaryArray) -> list[np.ndarray]:
            vectors = _normalize_rows(compute_term_weights(texts) @ projection)
            batches = np.split(
                vectors, range(SCORING_BATCH_ROWS, len(vectors), SCORING_BATCH_ROWS)
            )
            return [
                np.concatenate(
                    [
                        _weighted_vote(batch @ examples.T, labels, n_neighbours)
                        for batch in batches
                    ]
                )
            ]

        return score_texts

    return create_scorer


def compute_term_weights(texts: pa.BinaryArray) -> np.ndarray:
    """Return an L2-normalized row of square-root term frequencies per text, weighting feature groups equally."""
    data, offsets = to_flat_bytes(texts)
    bigram_hashes = (data[:-1].astype(np.uint32) << 8 | data[1:]) * np.uint32(
        0x9E3779B1
    )
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    feature_groups = (
        _count_bigrams(
            (bigram_hashes >> 16) * np.uint32(PAIR_TERMS) >> 16, PAIR_TERMS, offsets
        ),
        _count_bigrams(
            byte_classes[:-1] * _N_CLASSES + byte_classes[1:], SHAPE_TERMS, offsets
        ),
        _count_recurrences(texts),
    )
    return _normalize_rows(
        np.hstack(
            [
                _normalize_rows(np.sqrt(counts, dtype=np.float32))
                for counts in feature_groups
            ]
        )
    )


def _count_bigrams(
    term_ids: np.ndarray, n_terms: int, offsets: np.ndarray
) -> np.ndarray:
    """Count the bigram terms in each text, excluding bigrams that cross a text boundary."""
    spans = zip(offsets[:-1], np.maximum(offsets[1:] - 1, 0), strict=True)
    return np.array(
        [np.bincount(term_ids[start:end], minlength=n_terms) for start, end in spans]
    )


def _count_recurrences(texts: pa.BinaryArray) -> np.ndarray:
    words, offsets = split_words(texts)
    sorted_keys = np.sort(
        words.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(words))
    )
    positions = sorted_keys & 0xFFFFFFFF
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        positions
    ]
    gaps = np.diff(sorted_keys, prepend=-(1 << 32))
    _, gap_buckets = np.frexp(
        np.where(positions - gaps >= offsets[text_indices], gaps, 0)
    )
    counts = np.bincount(
        text_indices * RECURRENCE_TERMS + gap_buckets,
        minlength=len(texts) * RECURRENCE_TERMS,
    )
    return counts.reshape(-1, RECURRENCE_TERMS)


def _pack_term_weights(texts: pa.BinaryArray) -> list[pa.Array]:
    data = compute_term_weights(texts).astype(np.float16).view(np.uint8)
    return [to_binary_array(data.ravel(), np.arange(len(texts) + 1) * data.shape[1])]


def _weighted_vote(
    cosines: np.ndarray, labels: np.ndarray, n_neighbours: int
) -> np.ndarray:
    if not len(labels):
        return np.full(len(cosines), 0.5)
    kth_index = max(len(labels) - n_neighbours, 0)
    threshold = np.maximum(
        np.partition(cosines, kth_index, axis=1)[:, kth_index, None], np.float32(1e-6)
    )
    rows, neighbours = np.divmod(np.flatnonzero(cosines >= threshold), len(labels))
    # Weight by the odds, s / (1 - s), so that one much closer neighbour outweighs several distant ones.
    similarity = np.minimum(cosines[rows, neighbours].astype(np.float64), 0.999)
    weights = similarity / (1 - similarity)
    weighted_sum, total_weight = (
        np.bincount(rows, values, len(cosines))
        for values in (weights * labels[neighbours], weights)
    )
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(cosines), labels.mean()),
        where=total_weight > 0,
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )
