"""Test the base quality rules against pure Python and the robust estimates against NumPy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from gridprep.llm.quality_rules import evaluate_quality_rules, compute_text_statistics
from gridprep.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.support import frame, collect_sorted_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    random_texts = (
        "".join(
            rng.choices(["a", "b", "#", " ", " ", "\n", "\t"], k=rng.randrange(200))
        )
        for _ in range(200)
    )
    rows = [
        *enumerate(random_texts),
        *make_edge_case_rows(),
        (900, "a b c d e x a b c d e"),
        (901, "z z z z z z"),
    ]
    expected = sort_rows((doc_id, *reference_statistics(text)) for doc_id, text in rows)
    assert (
        collect_sorted_rows(
            compute_text_statistics(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_repeated_word_ratio_fails_above_20_percent(spark):
    def make_text(n_unique_words: int) -> str:
        return " ".join(
            ["a b c d e", *(f"w{i}" for i in range(n_unique_words)), "a b c d e"]
        )

    statistics_df = compute_text_statistics(
        documents(spark, [(1, make_text(40)), (2, make_text(39))])
    )
    assert collect_sorted_rows(
        statistics_df, "n_words", "n_repeat_words", "base_failed"
    ) == [(49, 10, True), (50, 10, False)]


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(2)

    def make_table_text() -> str:
        return generate_text(rng, 150).replace(" ", " | ")

    clean_rows = [
        (i, generate_text(rng, rng.randint(12, 400)), "en", "web") for i in range(150)
    ]
    outlier_table_rows = [(1000 + i, make_table_text(), "en", "web") for i in range(30)]
    uppercase_rows = [
        (2000 + i, generate_text(rng, 150).upper(), "en", "web") for i in range(5)
    ]
    inlier_table_rows = [(3000 + i, make_table_text(), "en", None) for i in range(30)]
    small_group_rows = [
        (4000, generate_text(rng, 80), "fr", "web"),
        (4001, make_table_text(), "fr", "web"),
    ]
    null_language_rows = [
        (5000 + i, generate_text(rng, 60), None, "web") for i in range(100)
    ]
    rows = [
        *clean_rows,
        *outlier_table_rows,
        *uppercase_rows,
        *inlier_table_rows,
        *small_group_rows,
        *null_language_rows,
        *make_edge_case_rows(),
    ]

    result_df = evaluate_quality_rules(documents(spark, rows), least_group=20)
    outlier_ids = {
        row[0] for row in (*outlier_table_rows, *uppercase_rows, small_group_rows[1])
    }
    expected = [
        (row[0], row[0] not in outlier_ids and not reference_statistics(row[1])[-1])
        for row in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "kept") == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def reference_features(text: str) -> list[float]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = (
        reference_statistics(text)
    )
    smoothed_words = n_words + 20
    smoothed_chars = word_chars + 100
    smoothed_lines = sum(bool(line.strip()) for line in text.split("\n")) + 5
    ratios = [
        n_symbols / smoothed_words,
        sum(map(str.isupper, text)) / smoothed_chars,
        n_dup_lines / smoothed_lines,
        n_repeat_words / smoothed_words,
    ]
    return [np.log(smoothed_chars / smoothed_words), *np.log1p(ratios)]


def reference_mahalanobis(
    points: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    return np.sqrt(
        ((points - mean) @ np.linalg.inv(covariance) * (points - mean)).sum(axis=1)
    )


def reference_mcd_estimate(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum covariance determinant estimate (75% support) using exact C-steps from 50 random starts."""
    rng = np.random.default_rng(0)
    chi2_samples = np.sort(rng.chisquare(5, 400_000))
    consistency_factor = chi2_samples.mean() / chi2_samples[:300_000].mean()
    estimates = []
    for _ in range(50):
        subset = rng.choice(points, 6, replace=False)
        for _ in range(15):
            estimate = subset.mean(axis=0), consistency_factor * np.cov(
                subset.T, bias=True
            ) + 0.05**2 * np.eye(5)
            subset = points[
                np.argsort(reference_mahalanobis(points, *estimate))[
                    : round(0.75 * len(points))
                ]
            ]
        estimates.append(estimate)
    return min(estimates, key=lambda estimate: np.linalg.det(estimate[1]))


def test_distances_and_kept_flags_match_reference_mcd(spark):
    rng = random.Random(6)
    styles = (str, str.upper, lambda text: text.replace(" ", " | "))
    style_counts = {"web": (108, 6, 6), "sheets": (8, 0, 72), "rare": (7, 1, 0)}
    source_styles = [
        (source, styles[style_index])
        for source, counts in style_counts.items()
        for style_index, n in enumerate(counts)
        for _ in range(n)
    ]
    rows = [
        (i, style(generate_text(rng, rng.randint(100, 200))), "en", source)
        for i, (source, style) in enumerate(source_styles)
    ]
    points = np.array([reference_features(row[1]) for row in rows])
    expected = np.zeros(len(rows))
    global_mean, global_covariance = reference_mcd_estimate(points)
    for source in style_counts:
        source_mask = np.array([row[3] == source for row in rows])
        mean, covariance = reference_mcd_estimate(points[source_mask])
        shrinkage = 1 / (1 + (source_mask.sum() / 10) ** 2)
        mean_diff = global_mean - mean
        shrunk_covariance = (1 - shrinkage) * (
            covariance + shrinkage * np.outer(mean_diff, mean_diff)
        ) + shrinkage * global_covariance
        expected[source_mask] = reference_mahalanobis(
            points[source_mask], mean + shrinkage * mean_diff, shrunk_covariance
        )

    result_df = evaluate_quality_rules(documents(spark, rows), least_group=10)
    _, distances, kept_flags = zip(
        *collect_sorted_rows(result_df, "doc_id", "distance", "kept"), strict=True
    )
    assert distances == pytest.approx(expected, rel=0.05, abs=0.1)
    # For five-dimensional normal data, the squared distance exceeds 35.888 with probability 1e-6.
    assert (
        list(kept_flags) == list(expected**2 <= 35.888)
        and kept_flags.count(False) == 21
    )


def test_shrinkage_decreases_smoothly_with_group_size(spark):
    rng = random.Random(5)
    table_text = generate_text(rng, 150).replace(" ", " | ")
    group_sizes = (1, 40, 99, 100)
    rows = [(0, generate_text(rng, 100), "en", "web") for _ in range(1000)]
    rows += [
        (size, table_text, "fr", f"tables{size}")
        for size in group_sizes
        for _ in range(size)
    ]
    result_df = (
        evaluate_quality_rules(documents(spark, rows))
        .where("doc_id > 0")
        .select("doc_id", "kept", "distance")
    )
    actual = result_df.distinct().orderBy("doc_id").collect()
    assert [(row.doc_id, row.kept) for row in actual] == [
        (1, False),
        (40, True),
        (99, True),
        (100, True),
    ]
    distance_1, distance_40, distance_99, distance_100 = (
        row.distance for row in actual
    )
    assert distance_1 > distance_40 > distance_99 > distance_100 > 0.98 * distance_99


def test_shrunk_estimate_matches_mixture_moments(spark):
    model = RobustCovariance(2, coverage=0.75, least_deviation=0.1)
    schema = "scope string, m0 double, m1 double, l0_0 double, l1_0 double, l1_1 double"
    target = frame(spark, [("all", -3.0, 4.0, 1.0, -1.0, 2.0)], schema).first()
    row = model.shrunk(
        frame(spark, [("own", 1.0, 2.0, 2.0, 1.0, 1.0)], schema), target, "0.25D"
    ).first()
    cholesky_factor = np.array([[row.l0_0, 0], [row.l1_0, row.l1_1]])
    within_covariance = 0.75 * np.array([[4, 2], [2, 2]]) + 0.25 * np.array(
        [[1, -1], [-1, 5]]
    )
    assert [row.m0, row.m1] == pytest.approx([0, 2.5])
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(
        within_covariance + 0.75 * 0.25 * np.outer([-4, 2], [-4, 2])
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_valid_documents(spark, rows):
    result_df = evaluate_quality_rules(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "distance", "kept") == [
        (doc_id, None, False) for doc_id, _ in rows
    ]


def test_estimate_is_robust_to_masking_by_clustered_outliers(spark, nothing_is_small):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -2], covariance, 4000),
            rng.normal([8, -5], 0.2, (800, 2)),
        ]
    )
    model = RobustCovariance(2, coverage=0.75, least_deviation=0.01)
    points_df = frame(
        spark,
        [("all", *point) for point in points.tolist()],
        "scope string, x0 double, x1 double",
    )
    estimate_df = model.fit(points_df)
    row = estimate_df.first()
    cholesky_factor = np.array([[row.l0_0, 0], [row.l1_0, row.l1_1]])
    assert [row.m0, row.m1] == pytest.approx([5, -2], abs=0.1)

    scored_points = np.array(
        collect_sorted_rows(
            model.with_distance(points_df.join(estimate_df, "scope")), "x0", "x1", "d2"
        )
    )
    centred = scored_points[:, :2] - [row.m0, row.m1]
    assert scored_points[:, 2] == pytest.approx(
        np.sum(
            centred @ np.linalg.inv(cholesky_factor @ cholesky_factor.T) * centred,
            axis=1,
        )
    )
    support_points = scored_points[np.argsort(scored_points[:, 2])[:3600], :2]
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(
        model.widening * np.cov(support_points.T), rel=0.05
    )
    assert 800 <= np.sum(scored_points[:, 2] > chi_square_quantile(0.999, 2)) <= 810


def test_estimate_is_independent_of_convergence_in_other_scopes(spark):
    rng = np.random.default_rng(4)
    model = RobustCovariance(2, coverage=0.75, least_deviation=0.01)
    quick_rows = [("quick", *point) for point in rng.normal(size=(300, 2)).tolist()]
    slow_rows = [
        ("slow", *point) for point in rng.lognormal(sigma=2, size=(300, 2)).tolist()
    ]
    isolated_df, combined_df = (
        model.fit(frame(spark, rows, "scope string, x0 double, x1 double"))
        .where("scope = 'quick'")
        .drop("scope")
        for rows in (quick_rows, quick_rows + slow_rows)
    )
    assert combined_df.first().asDict() == pytest.approx(
        isolated_df.first().asDict(), rel=1e-9
    )


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == pytest.approx(20.515, abs=1e-3)
