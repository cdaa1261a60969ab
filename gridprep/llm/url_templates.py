"""Classify URLs by explicit rules, falling back to the label purity of their path template."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    translate,
    unhex,
    xxhash64,
)

from gridprep.functions.sql import to_columns, literal
from gridprep.llm.corpus import skew_safe_join, stored

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Matches the variable parts of a path segment: long hexadecimal ids and numbers.
_VARIABLE_PATTERN = (
    "(?<![0-9A-Za-z])(?=[A-Fa-f-]{0,35}[0-9])[0-9A-Fa-f-]{8,}+(?![0-9A-Za-z])|[0-9]+"
)


@dataclass(frozen=True)
class UrlRule:
    """An 'allow' or 'block' rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labels: DataFrame | None = None,
    min_support: int = 3,
    merge_z_threshold: float = 2.0,
    smoothing: float = 4.0,
    block_threshold: float = 0.8,
) -> DataFrame:
    """Return page_id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each page.

    The longest matching rule wins, with ties going to the first listed. Unmatched URLs are classified
    with a per-host path trie, trained on the rule verdicts and on ``labels`` (page_id and a boolean
    ``bad``). Explicit labels override rule verdicts as training data:

    1. Numbers and ids are replaced with ``*``, as are segments that occur at a given depth in fewer
       than ``min_support`` of the host's pages.
    2. A labelled branch is merged into the sibling with the most labels, as ``{sibling}``, if a
       two-proportion test of their labels gives a z-score of at most ``merge_z_threshold``.
    3. A template's purity is its fraction of bad labels after adding ``smoothing`` evenly split
       pseudo-counts. Templates with a purity of at least ``block_threshold`` are blocked.
    4. An unlabelled template inherits the purity of the deepest labelled subtree on its path, up to
       the whole host. If the host has no labels, the purity is 0.5.

    A null URL, or one without '://', has an empty host and path. Null labels are ignored, and a page
    with multiple labels is bad if any of them is. Duplicate rows are counted and returned separately,
    null ids are preserved, other columns are ignored, and empty input returns no rows. URLs are never
    truncated; time and memory are linear in URL length.
    """
    normalized = _apply_rules(_parse_urls(pages), rules).withColumn(
        "shape", regexp_replace("path", _VARIABLE_PATTERN, "*")
    )
    urls = normalized.withColumn("leaf", unhex(md5(concat("host", "shape"))))
    labelled_urls = urls.selectExpr("*", "ruling.verdict = 'block' AS bad")
    if labels is not None:
        page_labels = stored(
            labels.groupBy("page_id").agg(bool_or("bad").alias("given"))
        )
        labelled_urls = skew_safe_join(
            labelled_urls, page_labels, ["page_id"], "left"
        ).withColumn("bad", coalesce("given", "bad"))
    count_aggs = to_columns(
        "count(*) AS n_pages", "count(bad) AS n_labels", "count_if(bad) AS n_bad"
    )
    leaves = stored(labelled_urls.groupBy("leaf", "host", "shape").agg(*count_aggs))
    # Reference the host and leaf by hash so that a long URL is not copied to every exploded segment row.
    segments = leaves.withColumn("site", xxhash64("host")).selectExpr(
        "* EXCEPT (host, shape)", "posexplode(split(shape, '/')) AS (depth, segment)"
    )
    purities = stored(
        _compute_purities(
            _merge_similar_segments(
                _generalise_rare_segments(segments, min_support), merge_z_threshold
            ),
            smoothing,
        )
    )
    return skew_safe_join(urls, purities, ["leaf"], "left").selectExpr(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        f"nvl(ruling.verdict, IF(purity >= {block_threshold}, 'block', 'allow')) AS verdict",
        "template",
        "purity",
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.select("page_id", lower_host.alias("host"), path.alias("path"))


def _apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add a ``ruling`` struct with the longest matching rule and its verdict, or null if none matches."""
    when_clauses = (
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN named_struct('rule', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)})"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    null_struct = "CAST(NULL AS struct<rule: string, verdict: string>)"
    return urls.withColumn(
        "ruling", expr(f"CASE {' '.join(when_clauses)} END" if rules else null_struct)
    )


def _generalise_rare_segments(segments: DataFrame, min_support: int) -> DataFrame:
    segment_keys = ["site", "depth", "segment"]
    support = segments.groupBy(*segment_keys).agg(F.sum("n_pages").alias("support"))
    frequent_segments = stored(support.filter(col("support") >= min_support))
    return _build_path_trie(
        skew_safe_join(segments, frequent_segments, segment_keys, "left"),
        "IF(support > 0 OR segment = '', segment, '*')",
    )


def _merge_similar_segments(segments: DataFrame, merge_z_threshold: float) -> DataFrame:
    branch_keys = ["parent", "segment"]
    labelled = segments.filter("n_labels > 0").groupBy(*branch_keys)
    branches = stored(
        labelled.agg(*to_columns("sum(n_labels) AS n", "sum(n_bad) AS bad"))
    )
    sibling_groups = branches.groupBy("parent").agg(
        *to_columns("max(struct(n, bad, segment)) AS main", "count(*) AS size")
    )
    merge_targets = sibling_groups.filter("size > 1").selectExpr(
        "parent", "main.n AS main_n", "main.bad AS main_bad", "main.segment AS main"
    )
    pooled_rate = "((bad + main_bad) / (n + main_n))"
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * (1 / n + 1 / main_n)"
    is_similar = f"pow(bad / n - main_bad / main_n, 2) <= {literal(float(merge_z_threshold) ** 2)} * {variance}"
    merged = skew_safe_join(branches, stored(merge_targets), ["parent"]).filter(
        is_similar
    )
    joined = skew_safe_join(
        segments, stored(merged.select(*branch_keys, "main")), branch_keys, "left"
    )
    return _build_path_trie(joined, "nvl('{' || main || '}', segment)")


def _compute_purities(segments: DataFrame, smoothing: float) -> DataFrame:
    """Return each leaf's ``template`` and ``purity``, using the nearest labelled branch for unlabelled templates."""

    def build_purity_expr(condition: str) -> str:
        bad_count, label_count = (
            f"sum({column}) FILTER (WHERE {condition})"
            for column in ("n_bad", "n_labels")
        )
        return (
            f"({bad_count} + {literal(smoothing / 2)}) / ({label_count} + {smoothing})"
        )

    purity_aggs = to_columns(
        f"{build_purity_expr('true')} AS of_branch",
        f"{build_purity_expr('is_last')} AS of_template",
    )
    nodes = stored(segments.filter("n_labels > 0").groupBy("node").agg(*purity_aggs))
    template_purity = "max(of_template) FILTER (WHERE is_last)"
    branch_purity = "max_by(of_branch, nvl2(of_branch, depth, NULL))"
    template_expr = (
        "array_join(sort_array(collect_list(struct(depth, segment))).segment, '/')"
    )
    return (
        skew_safe_join(segments, nodes, ["node"], "left")
        .groupBy("leaf")
        .agg(
            *to_columns(
                f"{template_expr} AS template",
                f"coalesce({template_purity}, {branch_purity}, 0.5D) AS purity",
            )
        )
    )


def _build_path_trie(segments: DataFrame, segment_expr: str) -> DataFrame:
    """Replace ``segment`` with ``segment_expr`` and add cumulative path hashes as the ``node`` and ``parent`` ids."""
    path_window = "OVER (PARTITION BY leaf ORDER BY depth)"
    return stored(
        segments.selectExpr(
            "site", "leaf", "n_labels", "n_bad", "depth", f"{segment_expr} AS segment"
        )
        .selectExpr("*", "xxhash64(site, depth, segment) AS mark")
        .selectExpr(
            "*",
            f"site ^ bit_xor(mark) {path_window} AS node",
            f"lead(depth) {path_window} IS NULL AS is_last",
        )
        .selectExpr("* EXCEPT (mark)", "node ^ mark AS parent")
    )
