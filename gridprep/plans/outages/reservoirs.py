"""Convert reservoir level restrictions to scaled volumes per stage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trim

from gridprep.functions.curves import evaluate_curve
from gridprep.functions.numeric import inclusive_range, nearest_exponent, weighted_mean
from gridprep.functions.sql import to_columns
from gridprep.operators.joins import SALTED_CASE_KEYS, SaltPlan
from gridprep.operators.ordering import get_last_per_group
from gridprep.operators.runs import find_anchored_runs, filter_with_placeholder
from gridprep.plans.catalogs.entities import IS_RESERVOIR, deduplicate_plants
from gridprep.plans.curves.evaluation import CurveLookup
from gridprep.plans.outages.overrides import (
    filter_overridden_entities,
    get_sheet_overrides,
    aggregate_overrides_by_stage,
)

# Scaled volumes are written with seven decimal places, so differences below this are ignored.
VOLUME_TOLERANCE = 5e-8


def reservoir_bounds(
    date_overrides: DataFrame,
    plants: DataFrame,
    calendar: DataFrame,
    curves: CurveLookup,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Return the mean minimum and maximum volume per stage for each restricted reservoir."""
    overrides = get_sheet_overrides(date_overrides, "reservoir")
    bounds = aggregate_overrides_by_stage(
        _convert_levels_to_volumes(overrides, curves, "min", "max"),
        filter_overridden_entities(_get_reservoirs(plants), overrides),
        calendar,
        salt_plan,
        [_scaled_mean_sql("vol_min"), _scaled_mean_sql("vol_max")],
    )
    return bounds.selectExpr(
        "case_id", "entity AS plant", "stage", "hydro_month", "vol_min", "vol_max"
    )


def build_bound_runs(bounds: DataFrame) -> DataFrame:
    """Compress ``reservoir_bounds`` into numbered stage ranges. Null bounds never compare equal."""

    def continues_run_sql(first: str, row: str) -> str:
        return " AND ".join(
            _volumes_match_sql(f"{first}.{bound}", f"{row}.{bound}")
            for bound in ("vol_min", "vol_max")
        )

    return find_anchored_runs(
        bounds, ["case_id", "plant"], "stage", continues_run_sql
    ).selectExpr(
        "case_id",
        "plant",
        "run_no",
        "first.stage AS first_stage",
        "last.stage AS last_stage",
        "first.vol_min",
        "first.vol_max",
    )


def expand_bound_runs(
    runs: DataFrame, calendar: DataFrame, salt_plan: SaltPlan
) -> DataFrame:
    """Expand possibly edited bound runs to their case's stages, keeping the highest ``run_no`` where they overlap."""
    months = expr(
        "sort_array(collect_list(struct(stage, hydro_month))).hydro_month AS months"
    )
    complete_runs = runs.dropna(subset=["plant", "first_stage", "last_stage"])
    stage_range = inclusive_range(
        "greatest(first_stage, 1)", "least(last_stage, size(months))"
    )
    stage_bounds = (
        salt_plan.fan_out(
            complete_runs, calendar.groupBy("case_id").agg(months), "plant"
        )
        .selectExpr("*", f"explode({stage_range}) AS stage")
        .selectExpr(
            *SALTED_CASE_KEYS,
            "plant",
            "stage",
            "run_no",
            "element_at(months, stage) AS hydro_month",
            "vol_min",
            "vol_max",
        )
    )
    return get_last_per_group(
        stage_bounds, [*SALTED_CASE_KEYS, "plant", "stage"], "run_no"
    ).drop("lane", "run_no")


def get_soft_override_spans(date_overrides: DataFrame) -> DataFrame:
    """Return the first override position and latest end date for each trimmed name on the soft sheet."""
    grouped_overrides = get_sheet_overrides(date_overrides, "soft").groupBy(
        "case_id", trim("entity").alias("plant")
    )
    return grouped_overrides.agg(
        *to_columns("min(seq) AS first_override", "max(end_date) AS latest_end")
    )


def soft_minimums(
    date_overrides: DataFrame,
    plants: DataFrame,
    calendar: DataFrame,
    curves: CurveLookup,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Return the minimum volume and its violation penalty for stages where the minimum differs from nominal.

    Names are trimmed on both sides of the join. A reservoir without such stages keeps a placeholder row with stage 0.
    """
    overrides = get_sheet_overrides(date_overrides, "soft").withColumn(
        "entity", trim("entity")
    )
    nominal = _get_reservoirs(plants.withColumn("plant", trim("plant"))).selectExpr(
        "* EXCEPT (vol_max)", "vol_min / scale AS nominal_min", "0D AS unit_cost"
    )
    minimums = aggregate_overrides_by_stage(
        _convert_levels_to_volumes(overrides, curves, "min"),
        filter_overridden_entities(nominal, overrides),
        calendar,
        salt_plan,
        [
            _scaled_mean_sql("vol_min"),
            f"{weighted_mean('unit_cost', 'n_days')} AS penalty",
            "max(nominal_min) AS nominal_min",
        ],
    )
    return filter_with_placeholder(
        minimums.withColumnRenamed("entity", "plant"),
        keys=["case_id", "plant"],
        order="stage",
        values=["vol_min", "penalty"],
        keep=f"({_volumes_match_sql('vol_min', 'nominal_min')}) IS NOT TRUE",
    )


def _get_reservoirs(plants: DataFrame) -> DataFrame:
    scale = f"pow(10, nvl({nearest_exponent('vol_max')}, 0))"
    return deduplicate_plants(plants, IS_RESERVOIR).selectExpr(
        "case_id", "plant AS entity", "vol_min", "vol_max", f"{scale} AS scale"
    )


def _convert_levels_to_volumes(
    overrides: DataFrame, curves: CurveLookup, *bounds: str
) -> DataFrame:
    level_columns = ", ".join(f"level_{bound}" for bound in bounds)
    volume_exprs = (
        f"{evaluate_curve('volume_curve', f'level_{bound}')} AS vol_{bound}"
        for bound in bounds
    )
    return curves.attach(overrides, "entity", "volume").selectExpr(
        f"* EXCEPT (volume_curve, {level_columns})", *volume_exprs
    )


def _scaled_mean_sql(volume_column: str) -> str:
    return f"{weighted_mean(volume_column, 'n_days')} / max(scale) AS {volume_column}"


def _volumes_match_sql(left: str, right: str) -> str:
    return f"abs({left} - {right}) < {VOLUME_TOLERANCE}D"
