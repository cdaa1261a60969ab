"""Test URL rules and template trees against hand-computed results and a reference implementation."""

import random
import re
from collections import Counter

import pytest

from gridprep.llm.queries import URL_RULES
from gridprep.llm.url_templates import UrlRule, classify_urls
from tests.llm.corpora import sort_rows
from tests.support import frame, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, host string, shape string"


def pages(spark, rows):
    return frame(spark, [(*row, "other", "other") for row in rows], PAGES_SCHEMA)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/d" * 3000
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/15#top": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.com/de/http://b.org/": (
            "a.com",
            "/de/http://b.org/",
            "com/de/",
            "block",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://É.COM/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        f"http://deep.net{deep_path}": ("deep.net", deep_path, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (12, None), (None, "")]
    actual = collect_sorted_rows(
        classify_urls(pages(spark, rows), URL_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == sort_rows((page_id, *expected[url]) for page_id, url in rows)


def test_templates_generalise_paths_merge_branches_and_block_urls(
    spark, nothing_is_small
):
    tag_names = [a + b for a in "abcde" for b in "vwxy"]
    labelled_urls = [
        *((f"http://shop.net/news/{i}.html", False) for i in range(30)),
        *((f"http://shop.net/blog/{i}.html", i == 0) for i in range(20)),
        *((f"http://shop.net/tag/{name}", True) for name in tag_names),
        *((f"http://shop.net/cart/{i}", True) for i in range(3)),
    ]
    expected_unlabelled = {
        "http://shop.net/blog/777.html": ("/{news}/*.html", 3 / 54, "allow"),
        "http://shop.net/tag/unseen": ("/tag/*", 22 / 25, "block"),
        "http://shop.net/tag/0a1b2c3d-4e5f": ("/tag/*", 22 / 25, "block"),
        "http://shop.net/tag/kept": ("/tag/*", 22 / 25, "allow"),
        "http://shop.net/cart/9": ("/cart/*", 5 / 7, "allow"),
        "http://other.net/tag/unseen": ("/*/*", 0.5, "allow"),
    }
    urls = [*expected_unlabelled, *(url for url, _ in labelled_urls)]
    labels = [
        (page_id, is_bad)
        for page_id, (_, is_bad) in enumerate(labelled_urls, len(expected_unlabelled))
    ]
    labels = frame(
        spark,
        [*labels, labels[-1], (0, None), (None, True)],
        "page_id long, bad boolean",
    )
    classified_df = classify_urls(
        pages(spark, enumerate(urls)),
        [UrlRule("allow", "shop.net", "/tag/kept")],
        labels,
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "template", "purity", "verdict"
    )
    assert [row[1:] for row in actual[: len(expected_unlabelled)]] == [
        pytest.approx(row) for row in expected_unlabelled.values()
    ]


def test_unlabelled_templates_fall_back_to_nearest_labelled_ancestor(
    spark, nothing_is_small
):
    rules = [UrlRule("block", "net", "/ads/banner/"), UrlRule("allow", "net", "/news/")]
    matched_urls = [
        *(
            f"http://{host}/ads/banner/{i}"
            for host in ("shop.net", "spam.net")
            for i in range(16)
        ),
        *(f"http://shop.net/news/{i}" for i in range(30)),
        *(f"http://small.net/ads/banner/{i}" for i in range(4)),
    ]
    expected_unmatched = {
        "http://shop.net/ads/popup/1": (18 / 20, "block"),
        "http://shop.net/ads": (18 / 20, "block"),
        "http://shop.net/about/team": (18 / 50, "allow"),
        "http://spam.net/about/team": (18 / 20, "block"),
        "http://small.net/ads/popup/1": (6 / 8, "allow"),
        "http://other.net/ads/popup/1": (0.5, "allow"),
    }
    unmatched_df = classify_urls(
        pages(spark, enumerate([*expected_unmatched, *matched_urls])), rules
    ).filter("rule IS NULL")
    actual = collect_sorted_rows(unmatched_df, "page_id", "purity", "verdict")
    assert [row[1:] for row in actual] == [
        pytest.approx(row) for row in expected_unmatched.values()
    ]


def reference_template_tree(
    host: str, paths: list[str], labels: list[bool | None]
) -> list[tuple]:
    """Return the verdict, template and purity for each path of a host, using URL_RULES and the default settings."""

    def get_rule_verdict(path: str) -> str | None:
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (
            max(matching_rules, key=lambda rule: len(rule.host + rule.path)).verdict
            if matching_rules
            else None
        )

    def group_labels_by_prefix(split_paths: list[tuple]) -> dict[tuple, list[bool]]:
        labels_by_prefix = {}
        for segments, is_bad in zip(split_paths, effective_labels, strict=True):
            for depth in range(len(segments) * (is_bad is not None)):
                labels_by_prefix.setdefault(segments[: depth + 1], []).append(is_bad)
        return labels_by_prefix

    def get_merged_segment(node: tuple) -> str:
        siblings = [
            (len(node_labels), sum(node_labels), prefix[-1])
            for prefix, node_labels in branch_labels.items()
            if prefix[:-1] == node[:-1]
        ]
        if node not in branch_labels or len(siblings) < 2:
            return node[-1]
        (n, n_bad), (largest_n, largest_n_bad, largest_segment) = (
            len(branch_labels[node]),
            sum(branch_labels[node]),
        ), max(siblings)
        pooled_rate = (n_bad + largest_n_bad) / (n + largest_n)
        is_similar = (n_bad / n - largest_n_bad / largest_n) ** 2 <= 4 * pooled_rate * (
            1 - pooled_rate
        ) * (1 / n + 1 / largest_n)
        return f"{{{largest_segment}}}" if is_similar else node[-1]

    effective_labels = [
        (
            get_rule_verdict(p) and get_rule_verdict(p) == "block"
            if is_bad is None
            else is_bad
        )
        for p, is_bad in zip(paths, labels, strict=True)
    ]
    split_paths = [re.sub("[0-9]+", "*", path).split("/") for path in paths]
    support = Counter(
        depth_and_segment
        for segments in split_paths
        for depth_and_segment in enumerate(segments)
    )
    split_paths = [
        tuple(
            s if support[depth, s] >= 3 or not s else "*"
            for depth, s in enumerate(segments)
        )
        for segments in split_paths
    ]
    branch_labels = group_labels_by_prefix(split_paths)
    # A trailing None sentinel distinguishes a template (leaf) from the branch with the same path.
    split_paths = [
        (
            *(
                get_merged_segment(segments[: depth + 1])
                for depth in range(len(segments))
            ),
            None,
        )
        for segments in split_paths
    ]
    labels_by_prefix = group_labels_by_prefix(split_paths)
    results = []
    for path, segments in zip(paths, split_paths, strict=True):
        node_labels = next(
            (
                labels_by_prefix[segments[:depth]]
                for depth in range(len(segments), 0, -1)
                if segments[:depth] in labels_by_prefix
            ),
            [],
        )
        purity = (sum(node_labels) + 2) / (len(node_labels) + 4)
        results.append(
            (
                get_rule_verdict(path) or ("block" if purity >= 0.8 else "allow"),
                "/".join(segments[:-1]),
                purity,
            )
        )
    return results


def test_random_paths_and_very_deep_path_match_reference_tree(spark):
    rng = random.Random(1)
    rows = []
    label_rows = []
    expected = []
    segments = [
        "en",
        "es",
        "de",
        "fr",
        "ads",
        "ads",
        "news",
        "",
        "p1",
        "p22",
        "17",
        "zq",
        "zx",
    ]
    for host in (
        "example.org",
        "a.example.org",
        "x.com",
        "y.net",
        "z.net",
        "quiet.net",
    ):
        paths = [
            "/".join(["", *rng.choices(segments, k=rng.randrange(4))])
            for _ in range(rng.randrange(40, 300))
        ]
        labels = [
            rng.choice([None, rng.random() < (0.95 if "ads" in path else 0.1)])
            for path in paths
        ]
        labels = [None] * len(paths) if host == "quiet.net" else labels
        expected += reference_template_tree(host, paths, labels)
        label_rows += enumerate(labels, len(rows))
        rows += enumerate((f"https://{host}{path}" for path in paths), len(rows))
    rows.append((len(rows), "https://deep.net" + "/x" * 100_000))
    expected.append(("allow", "/*" * 100_000, 0.5))
    classified_df = classify_urls(
        pages(spark, rows),
        URL_RULES,
        frame(spark, label_rows, "page_id long, bad boolean"),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df, "page_id", "verdict", "template", "purity"
        )
    ] == expected


def test_handles_empty_input_and_no_rules(spark):
    assert collect_sorted_rows(classify_urls(pages(spark, []), [])) == []


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org", "/")
