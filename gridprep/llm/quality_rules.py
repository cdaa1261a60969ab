"""Quality filtering of documents whose text statistics are outliers for their language and source."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridprep.functions.sql import let, literal
from gridprep.llm.corpus import DOCUMENT_KEY, select_keyed_texts, skew_safe_join, stored
from gridprep.llm.robust_covariance import RobustCovariance, chi_square_quantile

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# A document's feature vector. Each ratio is smoothed as if the text had 20 extra ordinary five-letter
# words, or five extra lines, so that sampling noise in short texts does not make them look like outliers.
FEATURE_EXPRS = (
    "ln((word_chars + 100) / (n_words + 20))",
    "log1p(n_symbols / (n_words + 20))",
    "log1p(n_capitals / (word_chars + 100))",
    "log1p(n_dup_lines / (n_lines + 5))",
    "log1p(n_repeat_words / (n_words + 20))",
)

_GLOBAL_SCOPE = ""


def evaluate_quality_rules(
    docs: DataFrame,
    coverage: float = 0.75,
    false_alarm_rate: float = 1e-6,
    min_std: float = 0.05,
    least_group: int = 100,
) -> DataFrame:
    """Return the ``compute_text_statistics`` columns, ``distance`` and a ``kept`` flag for each row of ``docs``.

    ``docs`` requires doc_id, text, lang and source. For each language and source, a minimum covariance
    determinant (MCD) estimate is fitted to all documents that pass the base rules, with ``coverage`` as
    the support fraction. A document is kept if it passes the base rules and its Mahalanobis distance is
    within the threshold that normally distributed data exceed with probability ``false_alarm_rate``.
    ``min_std`` is a floor on each feature's standard deviation.

    The estimate for a group of n documents is shrunk towards the global estimate, which has weight
    1 / (1 + (n / ``least_group``)^2), so the group's own dominates from ``least_group`` documents upwards.
    Squaring prevents an outlier in a small group from inflating the covariance enough to mask itself.

    A null language or source forms a regular group. Null and empty texts have no words and fail the base
    rules. Duplicate rows are each counted and returned; identical feature vectors share their weight in the
    fit. Null ids are passed through. The distance is null if no document passes the base rules,
    and empty input returns no rows. Other columns are ignored regardless of their names.
    """
    statistics = stored(compute_text_statistics(docs, "lang", "source"))
    features = statistics.selectExpr(
        "*",
        "to_json(struct(lang, source)) AS scope",
        *(f"{expr} AS x{i}" for i, expr in enumerate(FEATURE_EXPRS)),
    )
    model = RobustCovariance(len(FEATURE_EXPRS), coverage, min_std)
    train_features = features.filter("NOT base_failed")
    estimates = model.fit(
        train_features.unionByName(
            train_features.withColumn("scope", lit(_GLOBAL_SCOPE))
        )
    )
    if (
        global_estimate := estimates.filter(col("scope") == _GLOBAL_SCOPE)
        .drop("scope")
        .first()
    ):
        with_counts = estimates.join(
            train_features.groupBy("scope").agg(F.expr("count(*) AS n")), "scope"
        )
        prior = literal(float(least_group) ** 2)
        estimates = model.shrunk(
            with_counts, global_estimate, f"{prior} / ({prior} + pow(n, 2))"
        )
    joined = skew_safe_join(features, estimates, ["scope"], "left")
    if global_estimate:
        # A group whose documents all fail the base rules has no estimate, so fall back to the global one.
        joined = joined.fillna(global_estimate.asDict())
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_alarm_rate, len(FEATURE_EXPRS))
    )
    scored = model.with_distance(joined).selectExpr(
        *statistics.drop("lang", "source").columns, "sqrt(d2) AS distance"
    )
    return scored.selectExpr(
        "*", f"NOT base_failed AND distance <= {literal(max_distance)} AS kept"
    )


def compute_text_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each document's key, the ``passthrough_cols`` and statistics over its full text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines`` counts
    lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by any word 5-gram that occurs more than once. ``base_failed`` flags texts with
    fewer than ten words, or with more than 20% of their words in repeated 5-grams.
    """
    normalized = select_keyed_texts(docs, *passthrough_cols).selectExpr(
        "*",
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' ')) AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]') AS lines",
    )
    count_exprs = {
        "n_words": "IF(words = '', 0, length(words) - letters + 1)",
        "word_chars": "letters",
        "n_symbols": _count_chars("[#*$%&|<>]"),
        "n_capitals": _count_chars(r"\p{Lu}"),
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(),
    }
    return (
        normalized.selectExpr("*", "length(replace(words, ' ')) AS letters")
        .selectExpr(
            *DOCUMENT_KEY,
            *passthrough_cols,
            *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
        )
        .selectExpr(
            "*",
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed",
        )
    )


def _count_chars(pattern: str) -> str:
    return f"length(words) - length(regexp_replace(words, {literal(pattern)}, ''))"


def _count_repeated_words() -> str:
    """Build a SQL expression that counts the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent. Each repeated n-gram contributes its words up to the start of
    the next repeated one, so overlaps are counted once.
    """
    ngram_pattern = " ".join(["[^ ]++"] * REPEAT_WINDOW)
    ngrams = f"regexp_extract_all(words, '(?<![^ ])(?=({ngram_pattern}))[^ ]++ ', 1)"
    sorted_ngrams = "sort_array(transform(windows, (phrase, place) -> named_struct('phrase', phrase, 'place', place)))"
    repeated_ngrams = """filter(sorted, (item, i) ->
        item.phrase = get(sorted, i - 1).phrase OR item.phrase = get(sorted, i + 1).phrase)"""
    positions = let("sorted", sorted_ngrams, f"sort_array({repeated_ngrams}.place)")
    word_counts = f"transform(places, (place, i) -> least({REPEAT_WINDOW}, get(places, i + 1) - place))"
    n_covered = let(
        "places", positions, f"aggregate({word_counts}, 0, (total, n) -> total + n)"
    )
    return let(
        "windows",
        ngrams,
        f"IF(size(array_distinct(windows)) = size(windows), 0, {n_covered})",
    )
