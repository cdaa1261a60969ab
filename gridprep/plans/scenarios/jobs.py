"""Entry points for the scenario tables.

Unless documented otherwise, each job covers the cases that have stages and whose settings specify
at least one simulation and no more simulations than scenarios.
"""

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.scenarios import assignment
from gridprep.plans.scenarios.assignment import ScenarioRules
from gridprep.plans.sheets.settings import HAS_POSITIVE_COUNTS
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput

_SIMULATION_KEY = ("case_id", "stage", "simulation")


def scenario_index(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Return each simulation's historical scenario per stage, starting from both the last and first scenarios.

    Reports the cases whose settings are missing or unusable.
    """
    study = Study(spark, folder)
    JobOutput(spark, out_dir).report("unusable_settings", study.unusable_settings)
    scenario_from_first = assignment.historical_scenario_sql(from_first=True)
    return assignment.scenario_index(study.usable_stages).selectExpr(
        *_SIMULATION_KEY,
        "hydro_month",
        "scenario",
        f"{scenario_from_first} AS scenario_from_first",
    )


def pinned_scenario_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly programme's index, in which the dry, median and wet simulations keep their scenario."""
    index = assignment.scenario_index(
        Study(spark, folder).usable_stages, ScenarioRules(pinned=True)
    )
    return index.select(*_SIMULATION_KEY, "scenario", "pinned")


def simulation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the openings (scenario branches) available to each simulation in each stage."""
    return assignment.simulation_openings(Study(spark, folder).usable_stages).drop(
        "lane"
    )


def shared_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the openings that all simulations share in each stage."""
    return assignment.shared_openings(Study(spark, folder).usable_stages)


def monthly_programme_openings(spark: SparkSession, folder: str) -> DataFrame:
    """Branches when the first four stages have only one; simulation 0 holds the shared ones."""
    stages = Study(spark, folder).usable_stages
    rules = ScenarioRules(single_early_opening=True)
    columns = ("case_id", "simulation", "stage", "openings")
    shared = assignment.shared_openings(stages, rules).selectExpr(
        "*", "0 AS simulation"
    )
    return (
        assignment.simulation_openings(stages, rules)
        .select(*columns)
        .union(shared.select(*columns))
    )


def random_scenario_index(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Assign distinct random scenarios in every stage, capping the simulations at the number of scenarios."""
    study = Study(spark, folder)
    stages = assignment.usable_stages(
        study.calendar, study.settings, HAS_POSITIVE_COUNTS
    )
    index = assignment.scenario_index(
        stages, ScenarioRules(random_index=True, seed=seed)
    )
    return index.select(*_SIMULATION_KEY, "scenario")


def random_opening_draws(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw random openings in every draw mode for cases with non-negative simulation and scenario counts."""
    study = Study(spark, folder)
    stages = assignment.usable_stages(
        study.calendar, study.settings, "n_sims >= 0 AND n_scenarios >= 0"
    )
    return assignment.draw_openings(stages, seed)
