"""Clean, impute and round catalog data for the simulator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from gridprep.functions.cells import as_integer, as_number
from gridprep.functions.curves import evaluate_curve
from gridprep.functions.numeric import nearest_exponent, round_half_away
from gridprep.functions.sql import map_lookup
from gridprep.operators.joins import lookup_join
from gridprep.operators.ordering import get_last_per_group, with_row_number
from gridprep.plans.catalogs import entities
from gridprep.plans.curves.evaluation import CurveLookup
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.extraction import extract_sheet_rows

VOLUME_KINDS = ("ini", "fin", "min", "max")

# Input volumes are in hm3 and are scaled by the power of ten nearest to the maximum volume in m3.
_SCALE_EXPONENT = nearest_exponent("greatest(vol_max * 1e6, 1)")


def bus_list(buses: DataFrame) -> DataFrame:
    """Drop bus rows containing nulls and number the rest in input order."""
    numbered_buses = with_row_number(buses.dropna(), ["case_id"], "bus_no")
    return numbered_buses.selectExpr(
        "case_id", "int(bus_no) AS bus_no", "bus_id", "bus"
    )


def line_config(grid_lines: DataFrame) -> DataFrame:
    """Drop line rows containing nulls, number the rest in input order, and round limits and impedances."""
    return with_row_number(grid_lines.dropna(), ["case_id"], "line_no").selectExpr(
        "case_id",
        "int(line_no) AS line_no",
        "line_name",
        *(
            f"{round_half_away(column, 1)} AS {column}"
            for column in ("limit_ab", "limit_ba")
        ),
        "bus_a",
        "bus_b",
        "kv",
        *(f"{round_half_away(column, 3)} AS {column}" for column in ("r_ohm", "x_ohm")),
        "losses",
        "n_segments",
        "operative",
    )


def plant_config(plants: DataFrame, curves: CurveLookup) -> DataFrame:
    """Return simulated plants with defaults filled in, numbered by class and then ``seq``, which is retained."""
    zero_fill_cols = [
        "bus_id",
        "gen_to",
        "spill_to",
        "unit_cost",
        "first_week_inflow",
        "p_min",
        "p_max",
    ]
    classified_plants = (
        plants.filter(entities.IS_SIMULATED)
        .fillna(0, zero_fill_cols)
        .fillna(False, ["future_cost", "independent"])
        .selectExpr(
            "*",
            f"{map_lookup('plant_type', entities.PLANT_CLASS_BY_TYPE)} AS plant_class",
        )
    )
    default_spill_expr = (
        "IF(plant_class IN ('thermal', 'battery', 'shortage'), 0, NULL)"
    )
    curve_efficiency_expr = f"nvl({evaluate_curve('efficiency_curve', 'level_ini')}, 0)"
    imputed_plants = curves.attach(classified_plants, "plant", "efficiency").selectExpr(
        "* EXCEPT (efficiency_curve, efficiency, spill_min, spill_max)",
        f"nvl(efficiency, IF({entities.IS_RESERVOIR}, {curve_efficiency_expr}, NULL)) AS efficiency",
        f"nvl(spill_min, {default_spill_expr}) AS spill_min",
        f"nvl(spill_max, {default_spill_expr}) AS spill_max",
        f"{map_lookup('plant_class', entities.CLASS_RANKS)} AS class_rank",
    )
    one_decimal_cols = ("first_week_inflow", "p_min", "p_max", "spill_min", "spill_max")
    return with_row_number(
        imputed_plants, ["case_id"], "plant_no", first_by=["class_rank"]
    ).selectExpr(
        "case_id",
        "seq",
        "int(plant_no) AS plant_no",
        "plant_id",
        "plant",
        "plant_class",
        "bus_id",
        "least(bus_id, 1) AS single_bus_id",
        "gen_to",
        "spill_to",
        "future_cost",
        "independent",
        f"{round_half_away('unit_cost', 1)} AS unit_cost",
        f"{round_half_away('efficiency', 3)} AS efficiency",
        *(f"{round_half_away(column, 1)} AS {column}" for column in one_decimal_cols),
    )


def build_reservoir_config(plants: DataFrame, curves: CurveLookup) -> DataFrame:
    """Impute missing reservoir volumes from the corresponding water levels, then scale all volumes."""
    reservoirs = plants.filter(f"{entities.IS_RESERVOIR} AND plant_id IS NOT NULL")
    id_cols = ["case_id", "seq", "plant_id", "plant"]
    imputed_volume_exprs = (
        f"IF(vol_{kind} IS NULL, {evaluate_curve('volume_curve', f'level_{kind}')}, NULL) AS fit_{kind}"
        for kind in VOLUME_KINDS
    )
    imputed_count_expr = " + ".join(
        f"int(fit_{kind} IS NOT NULL)" for kind in VOLUME_KINDS
    )
    return (
        curves.attach(reservoirs, "plant", "volume")
        .selectExpr("*", *imputed_volume_exprs)
        .selectExpr(
            *id_cols,
            *(
                f"coalesce(vol_{kind}, fit_{kind}, 0) AS vol_{kind}"
                for kind in VOLUME_KINDS
            ),
            f"{imputed_count_expr} AS n_imputed",
        )
        .selectExpr("*", f"pow(10, {_SCALE_EXPONENT}) AS scale_factor")
        .selectExpr(
            *id_cols,
            "scale_factor",
            *(
                f"vol_{kind} * 1e6 / scale_factor AS vol_{kind}"
                for kind in VOLUME_KINDS
            ),
            "n_imputed",
        )
    )


def build_reservoir_summary(plants: DataFrame) -> DataFrame:
    """Return reservoir storage limits in dam3. Missing second-week bounds default to the nominal bounds."""
    return (
        plants.filter("plant_type IN ('E', 'A') AND plant_id IS NOT NULL")
        .fillna(0, ["bus_id", "efficiency", "vol_min", "vol_max"])
        .selectExpr(
            "case_id",
            "seq",
            "plant_id",
            "trim(plant) AS plant",
            "plant_type",
            "bus_id",
            "vol_min * 1000 AS min_dam3",
            "vol_max * 1000 AS max_dam3",
            "nvl(week2_vmin, vol_min) * 1000 AS week2_min_dam3",
            "nvl(week2_vmax, vol_max) * 1000 AS week2_max_dam3",
            f"{_SCALE_EXPONENT} AS scale_exponent",
            "efficiency",
        )
    )


def battery_config(cells: DataFrame) -> DataFrame:
    """Parse the battery sheet into typed columns and apply each battery's latest bus correction."""
    numeric_cols = ("discharge_eff", "cap_min", "cap_max", "charge_eff")
    batteries = (
        extract_sheet_rows(
            cells, registry.BATTERIES, **dict.fromkeys(numeric_cols, as_number)
        )
        .filter(f"{as_number('battery_id')} IS NOT NULL")
        .fillna(0, numeric_cols)
        .withColumn("battery", trim("battery"))
    )
    bus_corrections = (
        extract_sheet_rows(cells, registry.CORRECTIONS)
        .filter(
            f"target = 'battery' AND action = 'set' AND {as_number('amount')} IS NOT NULL"
        )
        .selectExpr("case_id", "name AS battery", "row_no AS seq", "amount AS new_bus")
    )
    join_keys = ["case_id", "battery"]
    return lookup_join(
        batteries, get_last_per_group(bus_corrections, join_keys), join_keys, "left"
    ).selectExpr(
        "case_id",
        "row_no",
        f"{as_integer('battery_id', 'bigint')} AS battery_id",
        "battery",
        f"{as_integer('nvl(new_bus, bus_id)', 'bigint')} AS bus_id",
        "discharge_eff",
        "cap_min",
        "cap_max",
        "trim(charger) AS charger",
        "charge_eff",
        "new_bus IS NOT NULL AS patched",
    )
