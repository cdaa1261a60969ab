"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrame operations.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's points whose
covariance has the smallest determinant (Rousseeuw and Van Driessen, 1999). A concentration step
(C-step) refits on the points closest to the current estimate and never increases the determinant.
A variance floor keeps the estimate defined when most points share a coordinate value (Boudt et al., 2020).
"""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit

from gridprep.functions.sql import to_columns, literal
from gridprep.llm.corpus import skew_safe_join, stored
from gridprep.operators.ordering import get_first_per_group

# Points are aggregated into distance buckets (shells), this many per doubling of the squared distance.
# Each step therefore shuffles only a few hundred rows per group, regardless of group size.
SHELLS_PER_DOUBLING = 16

# An estimate has converged once a step reduces its log-determinant by no more than this.
TOLERANCE = 0.01


class RobustCovariance:
    """Fit and apply MCD estimates for points with a string ``scope`` and coordinates x0, x1, ...

    An estimate is a row with the ``scope``, the means m0, m1, ... and the Cholesky factor l0_0,
    l1_0, ... of the covariance. ``coverage`` is the fraction of a scope's points used to compute it.
    """

    def __init__(self, n_dimensions: int, coverage: float, least_deviation: float):
        if not (0.5 <= coverage < 1 and least_deviation > 0):
            raise ValueError(
                "coverage must lie in [0.5, 1) and least_deviation be positive"
            )
        self.axes = range(n_dimensions)
        self.coverage = coverage
        self.floor = least_deviation**2
        # Consistency factor: the central subset of a normal sample underestimates the covariance by this ratio.
        self.widening = coverage / chi_square_cdf(
            chi_square_quantile(coverage, n_dimensions), n_dimensions + 2
        )

    def fit(self, points: DataFrame) -> DataFrame:
        """Return the best estimate per scope from two initializations: the mean and the median.

        Converged estimates are not updated again, so scopes are independent of each other. The loop
        terminates for any number of scopes because the variance floor bounds every log-determinant from below.
        """
        is_improving = f"(log_det < last_log_det - {TOLERANCE})"
        active_df = stored(self._starts(points))
        converged_dfs = []
        while not (converged_dfs and active_df.isEmpty()):
            updated_df = stored(self._concentrated(points, active_df))
            active_df = updated_df.filter(is_improving)
            converged_dfs.append(updated_df.filter(f"{is_improving} IS NOT TRUE"))
        best_df = get_first_per_group(
            reduce(DataFrame.unionByName, converged_dfs),
            ["scope"],
            "struct(log_det, start)",
        )
        return stored(best_df.drop("start", "log_det", "last_log_det"))

    def shrunk(self, estimates: DataFrame, target: Row, weight: str) -> DataFrame:
        """Shrink each estimate toward ``target``, whose mixture weight is the SQL expression ``weight``.

        The mixture covariance includes the difference between the two means, so shifting a scope's
        mean does not turn its own points into outliers.
        """

        def covariance_expr(i: int, j: int) -> str:
            scope_cov = " + ".join(f"l{i}_{k} * l{j}_{k}" for k in range(j + 1))
            target_cov = sum(
                target[f"l{i}_{k}"] * target[f"l{j}_{k}"] for k in range(j + 1)
            )
            mixture_cov = f"(1 - weight) * ({scope_cov} + weight * gap{i} * gap{j}) + weight * {literal(target_cov)}"
            # Both Cholesky factors already include the variance floor; subtract it because _factored adds it again.
            return f"{mixture_cov} - {literal(self.floor * (i == j))} AS c{i}_{j}"

        mean_diffs = (f"{literal(target[f'm{i}'])} - m{i} AS gap{i}" for i in self.axes)
        mixtures = estimates.selectExpr(
            "*", f"{weight} AS weight", *mean_diffs
        ).selectExpr(
            "scope",
            *(f"m{i} + weight * gap{i} AS m{i}" for i in self.axes),
            *itertools.starmap(covariance_expr, self._triangle()),
        )
        return stored(self._factored(mixtures).drop("log_det"))

    def with_distance(self, df: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis distance ``d2`` to points already joined to an estimate."""
        for i in self.axes:
            substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            df = df.selectExpr(
                "*", f"(x{i} - m{i}{substitution_terms}) / l{i}_{i} AS z{i}"
            )
        return df.selectExpr(
            "*", " + ".join(f"z{i} * z{i}" for i in self.axes) + " AS d2"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        # Round to reduce cardinality, which keeps the median's aggregation state small.
        stats_df = points.groupBy("scope").agg(
            *to_columns(*(f"avg(x{i}) AS mean{i}" for i in self.axes)),
            *to_columns(
                *(f"median(rint(100 * x{i})) / 100 AS median{i}" for i in self.axes)
            ),
            *to_columns(
                *(f"covar_pop(x{i}, x{j}) AS s{i}_{j}" for i, j in self._triangle())
            ),
        )
        initial_df = stats_df.selectExpr(
            "*", "explode(array(0, 1)) AS start"
        ).selectExpr(
            "scope",
            "start",
            *(f"IF(start = 0, mean{i}, median{i}) AS m{i}" for i in self.axes),
            *(f"IF(start = 0, s{i}_{j}, 0) AS c{i}_{j}" for i, j in self._triangle()),
        )
        return self._factored(initial_df).withColumn("log_det", lit(math.inf))

    def _concentrated(self, points: DataFrame, estimates: DataFrame) -> DataFrame:
        keys = ["scope", "start", "last_log_det"]
        terms = {f"s{i}": f"x{i}" for i in self.axes} | {
            f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._triangle()
        }
        shells_df = (
            self.with_distance(skew_safe_join(points, estimates, ["scope"]))
            .withColumn("last_log_det", col("log_det"))
            .groupBy(
                *keys, expr(f"floor({SHELLS_PER_DOUBLING} * log2(d2 + 1e-4)) AS shell")
            )
            .agg(
                *to_columns(
                    "count(*) AS n",
                    *(f"sum({term}) AS {name}" for name, term in terms.items()),
                )
            )
        )
        partition_clause = f"PARTITION BY {', '.join(keys)}"
        subset_size = f"{literal(self.coverage)} * sum(n) OVER ({partition_clause})"
        n_closer = f"sum(n) OVER ({partition_clause} ORDER BY shell) - n"
        moments_df = (
            shells_df.selectExpr(
                "*", f"least(1, ({subset_size} - ({n_closer})) / n) AS share"
            )
            .filter("share > 0")
            .groupBy(*keys)
            .agg(
                *to_columns(
                    *(
                        f"sum(share * {name}) / sum(share * n) AS {name}"
                        for name in terms
                    )
                )
            )
        )
        covariances = (
            f"{literal(self.widening)} * (s{i}_{j} - s{i} * s{j}) AS c{i}_{j}"
            for i, j in self._triangle()
        )
        return self._factored(
            moments_df.selectExpr(
                *keys, *(f"s{i} AS m{i}" for i in self.axes), *covariances
            )
        )

    def _factored(self, estimates: DataFrame) -> DataFrame:
        """Add the variance floor and replace the covariance columns with the Cholesky factor and log-determinant."""
        for j in self.axes:
            residuals = {
                i: f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
                for i in self.axes[j:]
            }
            pivot = f"sqrt({residuals.pop(j)} + {literal(self.floor)})"
            below_diagonal = (
                f"({value}) / {pivot} AS l{i}_{j}" for i, value in residuals.items()
            )
            estimates = estimates.selectExpr(
                "*", f"{pivot} AS l{j}_{j}", *below_diagonal
            )
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in self.axes)
        return estimates.selectExpr("*", f"{log_det} AS log_det").drop(
            *(f"c{i}_{j}" for i, j in self._triangle())
        )

    def _triangle(self) -> Iterator[tuple[int, int]]:
        return ((i, j) for i in self.axes for j in range(i + 1))


def chi_square_cdf(x: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_x = dof / 2, x / 2
    total = term = math.exp(shape * math.log(half_x) - half_x - math.lgamma(shape + 1))
    for k in itertools.count(1):
        term *= half_x / (shape + k)
        if total + term == total:
            break
        total += term
    return total


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
