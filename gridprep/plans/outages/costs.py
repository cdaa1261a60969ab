"""Variable costs of thermal plants and unserved-energy units."""

from pyspark.sql import DataFrame

from gridprep.functions.numeric import round_half_away, weighted_mean
from gridprep.operators.joins import SaltPlan
from gridprep.plans.catalogs.entities import deduplicate_plants
from gridprep.plans.outages.overrides import (
    filter_overridden_entities,
    get_sheet_overrides,
    aggregate_overrides_by_stage,
)


def stage_costs(
    date_overrides: DataFrame,
    plants: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Return the mean daily cost for each stage where an override differs from the nominal cost.

    An override counts as a change even if later ones supersede it. Changes are detected by comparing
    the minimum and maximum of all costs that overlap the stage, including the nominal cost.
    """
    overrides = get_sheet_overrides(date_overrides, "cost")
    nominal = (
        deduplicate_plants(plants)
        .filter("plant_type IN ('T', 'F')")
        .selectExpr("case_id", "plant AS entity", "nvl(unit_cost, 0) AS unit_cost")
    )
    costs = aggregate_overrides_by_stage(
        overrides,
        filter_overridden_entities(nominal, overrides),
        calendar,
        salt_plan,
        summaries=["min(unit_cost) AS lowest", "max(unit_cost) AS highest"],
        aggregates=[
            f"{weighted_mean('unit_cost', 'n_days')} AS unit_cost",
            "min(lowest) AS lowest",
            "max(highest) AS highest",
        ],
    )
    return costs.filter(
        f"{round_half_away('lowest', 2)} <> {round_half_away('highest', 2)}"
    ).selectExpr("case_id", "entity AS plant", "stage", "hydro_month", "unit_cost")
