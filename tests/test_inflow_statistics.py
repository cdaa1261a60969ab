"""Test the accuracy bounds and invariants of inflow estimates and fitted models."""

import bisect
import math
from statistics import NormalDist

import numpy as np
import pytest

from gridprep.plans.forecast.jobs import early_stage_inflows, inflow_probabilities
from gridprep.plans.inflows.jobs import inflow_exceedance_quantiles, scenario_classes
from gridprep.plans.inflows.statistics import compute_exceedance_quantiles
from gridprep.statements import load_statement
from tests.support import collect_sorted_rows, run_sql, write_study

HISTORY_SQL = """(SELECT DISTINCT *, (week_no + 3) // 4 AS month FROM inflows
    WHERE source_no = 3 AND plant IS NOT NULL AND NOT isnan(q) AND week_no BETWEEN 1 AND 48)"""


def test_probabilities_match_fitted_model(spark, folder):
    models = {
        (row["case_id"], row["plant"], row["stage"]): row
        for row in run_sql(load_statement("inflow_log_model"), folder).to_pylist()
    }
    rows = inflow_probabilities(spark, folder).collect()
    assert len(rows) == sum(model["n_scenarios"] for model in models.values())
    for row in rows:
        model = models[row.case_id, row.plant, row.stage]
        expected = NormalDist(model["mu"], model["sigma"]).cdf(
            math.log(max(row.q, 0.01))
        )
        assert row.probability == pytest.approx(expected, abs=1e-7)


def test_constant_flow_is_preserved_exactly(spark, awkward):
    near_constant_df = early_stage_inflows(spark, awkward).where("abs(q - 7.7) < 1e-9")
    assert set(collect_sorted_rows(near_constant_df, "q")) == {(7.7,)}


def test_quantiles_are_observed_values_within_rank_error(spark, folder):
    groups = run_sql(
        f"SELECT plant, month, list(q ORDER BY q) AS qs FROM {HISTORY_SQL} GROUP BY ALL",
        folder,
    )
    flows_by_group = {
        (row["plant"], row["month"]): row["qs"] for row in groups.to_pylist()
    }
    for row in inflow_exceedance_quantiles(spark, folder).collect():
        flows = flows_by_group.pop((row.plant, row.hydro_month))
        assert (row.n_values, row.q_min, row.q_max) == (len(flows), flows[0], flows[-1])
        for probability, q in (
            (0.05, row.q_dry),
            (0.5, row.q_median),
            (0.95, row.q_wet),
        ):
            ranks = range(
                bisect.bisect_left(flows, q) + 1, bisect.bisect_right(flows, q) + 1
            )
            assert (
                min(abs(rank - probability * len(flows)) for rank in ranks)
                <= 0.001 * len(flows) + 1
            )
    assert not flows_by_group


def test_merged_sketches_stay_accurate_across_many_cases(spark):
    inflows_df = spark.range(100_000).selectExpr(
        "id AS case_id",
        "3 AS source_no",
        "1L AS seq",
        "'A' AS plant",
        "1 AS scenario",
        "1 AS week_no",
        "1D * id AS q",
    )
    [estimates] = collect_sorted_rows(
        compute_exceedance_quantiles(inflows_df), "q_dry", "q_median", "q_wet"
    )
    assert estimates == pytest.approx((5_000, 50_000, 95_000), abs=101)


def test_clustering_converges_and_is_no_worse_than_terciles(spark, folder):
    def compute_inertia(profiles, labels):
        return sum(
            profiles[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    monthly_means = run_sql(
        f"SELECT case_id, scenario, month, avg(q) AS q FROM {HISTORY_SQL} GROUP BY ALL",
        folder,
    )
    profiles_pdf = (
        monthly_means.to_pandas()
        .pivot(index=["case_id", "scenario"], columns="month", values="q")
        .fillna(0)
    )
    clusters_pdf = (
        scenario_classes(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index(["case_id", "scenario"])
    )
    assert sorted(clusters_pdf.index) == sorted(profiles_pdf.index)
    for _, case_pdf in clusters_pdf.sort_index().groupby("case_id"):
        profiles, labels = (
            profiles_pdf.loc[case_pdf.index].to_numpy(),
            case_pdf.class_no.to_numpy() - 1,
        )
        assert case_pdf.mean_flow.to_numpy() == pytest.approx(profiles.mean(axis=1))
        centroids = np.stack(
            [profiles[labels == k].mean(axis=0) for k in range(labels.max() + 1)]
        )
        assert len(centroids) <= 3 and (np.diff(centroids.mean(axis=1)) >= 0).all()
        assert (
            np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
            == labels
        ).all()
        terciles = (
            3
            * (case_pdf.mean_flow.rank(method="first").to_numpy() - 1)
            // len(case_pdf)
        )
        assert (
            compute_inertia(profiles, labels)
            <= compute_inertia(profiles, terciles) + 1e-9
        )


def test_identical_scenarios_share_a_cluster(spark, tmp_path):
    flows = [(1, 3, n, "A", n, 1, q) for n, q in enumerate([0.1] * 7 + [90.0], start=1)]
    clusters_df = scenario_classes(
        spark, write_study(tmp_path, inflows=[*flows, (2, 3, 1, "A", 1, 1, 5.0)])
    )
    assert [
        row[2]
        for row in collect_sorted_rows(clusters_df, "case_id", "scenario", "class_no")
    ] == [1] * 7 + [2, 1]
