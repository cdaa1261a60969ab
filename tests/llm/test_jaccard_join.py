"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridprep.llm import packed_shuffle, shingles
from gridprep.llm.corpus import select_keyed_texts
from gridprep.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def plain_set(text: str | None, n_words: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def reference_groups(
    rows: list[tuple], n_words: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = [plain_set(text, n_words) for _, text in rows]
    groups = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            a
            and groups[i] != groups[j]
            and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    min_id_by_group = {}
    for doc_id, group in sorted(
        (row[0], group)
        for row, group in zip(rows, groups, strict=True)
        if row[0] is not None
    ):
        min_id_by_group.setdefault(group, doc_id)
    return sort_rows(
        (row[0], len(shingle_set), min_id_by_group.get(group))
        for row, shingle_set, group in zip(rows, shingle_sets, groups, strict=True)
    )


def collect_duplicate_groups(spark, rows: list[tuple], **options) -> list[tuple]:
    return collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), **options),
        "doc_id",
        "n_shingles",
        "component_id",
    )


def test_groups_match_reference_for_duplicates_chains_clusters_and_edge_cases(spark):
    rng = random.Random(1)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 120)
    dense_cluster = [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(150)
    ]
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: replace_random_words(rng, text, 3),
            initial=generate_text(rng, 200),
        )
    )
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    words = [f"w{i}" for i in range(104)]
    threshold_cases = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    normalization_cases = [
        "Two  Words",
        "two\twords\n",
        "two words more",
        "É b",
        "é b",
        "one",
    ]
    texts = [
        *dense_cluster,
        *edit_chain,
        *shared_prefix_texts,
        *threshold_cases,
        *normalization_cases,
        *[generate_text(rng, 50)] * 30,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, base_text)]
    assert collect_duplicate_groups(
        spark, rows, tile_shingles=4000
    ) == reference_groups(rows)


def test_dense_overlaps_with_non_default_settings(spark, nothing_is_small):
    rng = random.Random(2)
    rows = [
        (i, " ".join(rng.choices("abcdefg", k=rng.randint(1, 16)))) for i in range(400)
    ]
    expected = reference_groups(rows, n_words=2, percent=45)
    assert 50 < len({row[2] for row in expected}) < 350
    assert (
        collect_duplicate_groups(
            spark, rows, n_words=2, percent=45, n_orders=4, tile_shingles=5000
        )
        == expected
    )


def test_join_returns_all_similar_pairs_between_exact_duplicate_groups(spark):
    rng = random.Random(5)
    base_text = generate_text(rng, 150)
    texts = [replace_random_words(rng, base_text, rng.randint(1, 3)) for _ in range(80)]
    rows = [*enumerate(texts), (90, texts[7]), (91, None), (92, "")]
    exact_groups_df, edges_df = find_near_duplicate_pairs(
        documents(spark, rows), tile_shingles=4000
    )
    assert collect_sorted_rows(exact_groups_df) == [
        *((i, i) for i in range(80)),
        (90, 7),
        (91, 91),
        (92, 92),
    ]
    pairs = itertools.combinations(enumerate(map(plain_set, texts)), 2)
    overlaps = [(i, j, len(a & b), len(a | b)) for (i, a), (j, b) in pairs]
    expected = [overlap for overlap in overlaps if 100 * overlap[2] >= 80 * overlap[3]]
    assert 500 < len(expected) < len(overlaps)
    assert collect_sorted_rows(edges_df) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(3)
    a, b, c = (generate_text(rng, 100) for _ in range(3))
    expected = [(1, a), (3, b), (None, c), (6, None), (7, "")]
    docs = documents(
        spark,
        [
            *expected,
            (2, replace_random_words(rng, a, 1)),
            (None, a),
            (3, b),
            (4, b),
            (None, c),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input(spark):
    assert collect_duplicate_groups(spark, []) == []


@pytest.mark.parametrize("most_parts", [512, 3])
def test_exclusive_shingle_counts_match_for_single_and_multiple_shuffles(
    spark, monkeypatch, most_parts
):
    monkeypatch.setattr(packed_shuffle, "MOST_PARTS", most_parts)
    monkeypatch.setattr(packed_shuffle, "BUCKET_PAIRS", 70)
    rng = random.Random(4)
    base_text = generate_text(rng, 200)
    texts = [
        base_text,
        base_text,
        *(replace_random_words(rng, base_text, 9) for _ in range(10)),
        *(generate_text(rng, 100) for _ in range(10)),
    ]
    shingle_sets = shingles.build_shingle_sets(
        pa.array([text.encode() for text in set(texts)]), 5
    )
    shingle_counts = Counter(np.concatenate(shingle_sets).tolist())
    exclusive_counts = (
        sum(
            shingle_counts[shingle] == 1 and shingle < shingles.TRACKED_HASH_LIMIT
            for shingle in shingle_set.tolist()
        )
        for shingle_set in shingle_sets
    )
    expected = [
        row
        for row in zip(
            shingles.compute_set_digests(shingle_sets)[0].tolist(),
            exclusive_counts,
            strict=True,
        )
        if row[1]
    ]

    counts_df = shingles.count_exclusive_shingles(
        select_keyed_texts(documents(spark, enumerate(texts))), 5, len(texts), 4000
    )
    assert collect_sorted_rows(counts_df) == sorted(expected)
