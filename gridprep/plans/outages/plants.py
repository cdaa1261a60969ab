"""Plant power limits derived from block ranges, dated outages and renewable energy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.cells import as_integer, as_number
from gridprep.functions.dates import HOURS
from gridprep.functions.numeric import round_like_spreadsheet
from gridprep.functions.sql import matching_labels, literal, is_in, map_lookup
from gridprep.operators.joins import (
    SaltPlan,
    plan_salting_by_workload,
    lookup_join,
    spread,
)
from gridprep.operators.ordering import get_last_per_group, with_pass_number
from gridprep.operators.overlay import (
    NOMINAL_LAYER,
    resolve_effective_days,
    build_distinct_day_bitmaps,
    each_day,
    union_with_nominal,
)
from gridprep.operators.ranges import split_ranges
from gridprep.plans.calendars.stages import explode_blocks, explode_days
from gridprep.plans.catalogs.entities import (
    IS_GENERATOR,
    IS_SIMULATED,
    deduplicate_plants,
)
from gridprep.plans.outages.overrides import plant_outages
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.extraction import extract_sheet_rows

POWER_COLUMNS = ("p_min", "p_max")

_PLANT_KEYS = ["case_id", "plant"]


def get_outage_ranges(block_ranges: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the block ranges that have both bounds and reference a simulated plant, with power limits rounded."""
    simulated_plants = plants.filter(
        f"{IS_SIMULATED} AND plant_type <> 'F'"
    ).selectExpr("case_id", "trim(plant) AS plant")
    ranges = (
        block_ranges.filter(
            "sheet = 'plant' AND first_block IS NOT NULL AND last_block IS NOT NULL"
        )
        .selectExpr(
            "case_id",
            "seq",
            "trim(entity) AS plant",
            "first_block",
            "last_block",
            *(
                f"nvl({round_like_spreadsheet(column, 2)}, 0) AS {column}"
                for column in POWER_COLUMNS
            ),
        )
        .filter("plant RLIKE '^[A-Za-z_-]'")
    )
    return lookup_join(ranges, simulated_plants.distinct(), _PLANT_KEYS, "left_semi")


def plan_outage_salting(block_ranges: DataFrame) -> SaltPlan:
    """Allocate salt buckets in proportion to the number of blocks that each case's plant ranges cover."""
    n_blocks = "sum(greatest(double(last_block) - first_block + 1, 0))"
    return plan_salting_by_workload(block_ranges.filter("sheet = 'plant'"), n_blocks)


def explode_outage_blocks(
    ranges: DataFrame, calendar: DataFrame, salt_plan: SaltPlan
) -> DataFrame:
    """Explode the output of ``get_outage_ranges`` to one row per block, distinguishing overlaps by ``pass_no``.

    Ranges are split into chunks across salt buckets, so even a single long range is processed in parallel.
    """
    chunks = split_ranges(
        with_pass_number(ranges, _PLANT_KEYS, "first_block", "pass_no"),
        "first_block",
        "last_block",
    )
    block_months = (
        explode_blocks(calendar)
        .groupBy("case_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(block, label_month))).label_month AS months"
            )
        )
    )
    return (
        salt_plan.fan_out(chunks, block_months, "seq", "first_block")
        .selectExpr("*", "explode(sequence(first_block, last_block)) AS block")
        .selectExpr(
            "case_id",
            "seq",
            "block",
            "plant",
            "int(pass_no) AS pass_no",
            "IF(block BETWEEN 1 AND size(months), element_at(months, block), 1) AS hydro_month",
            *POWER_COLUMNS,
        )
    )


def daily_limits(
    date_overrides: DataFrame,
    plants: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
) -> DataFrame:
    """Return every generator's limits for each stage day, with the outage that set them.

    A null power limit in the effective outage falls back to the nominal value, not to an earlier outage's.
    """
    nominal = deduplicate_plants(plants, IS_GENERATOR).selectExpr(
        "case_id", "plant AS entity", *POWER_COLUMNS
    )
    horizon = build_distinct_day_bitmaps(calendar, "start_date", "last_date")
    is_nominal = f"layer = {NOMINAL_LAYER}"
    over_clause = "OVER (PARTITION BY entity, case_id, origin)"
    sheet_by_rank = {rank: sheet for sheet, rank in registry.OUTAGE_RANKS.items()}
    layers = union_with_nominal(plant_outages(date_overrides), nominal)
    limits = resolve_effective_days(layers, horizon, salt_plan).selectExpr(
        "case_id",
        "entity AS plant",
        "origin",
        "days",
        f"bool_or({is_nominal}) {over_clause} AS known",
        *(
            f"nvl({column}, max(IF({is_nominal}, {column}, NULL)) {over_clause}) AS {column}"
            for column in POWER_COLUMNS
        ),
        f"{map_lookup('layer', sheet_by_rank)} AS sheet",
        f"IF({is_nominal}, NULL, seq) AS outage_seq",
    )
    return each_day(limits.filter("known")).select(
        *_PLANT_KEYS, "cal_date", *POWER_COLUMNS, "sheet", "outage_seq"
    )


def compute_renewable_power(
    cells: DataFrame, plants: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Distribute each renewable plant's minimum and maximum stage energy evenly over the stage's hours."""
    sheet_rows = extract_sheet_rows(
        cells,
        registry.RENEWABLES,
        stage=as_integer,
        least_mwh=as_number,
        most_mwh=as_number,
    )
    energy = get_last_per_group(sheet_rows.dropna(), [*_PLANT_KEYS, "stage"], "row_no")
    known_plants = plants.filter("plant_id IS NOT NULL").select(*_PLANT_KEYS).distinct()
    power = lookup_join(
        energy.join(known_plants, _PLANT_KEYS, "left_semi"),
        calendar,
        ["case_id", "stage"],
    ).selectExpr(
        *_PLANT_KEYS,
        "stage",
        "start_date",
        "last_date",
        "least_mwh / (24 * n_days) AS p_min",
        "most_mwh / (24 * n_days) AS p_max",
    )
    return explode_days(spread(power, *_PLANT_KEYS, "start_date")).selectExpr(
        *_PLANT_KEYS,
        "stage",
        "cal_date",
        f"explode({literal(HOURS)}) AS hour_no",
        *POWER_COLUMNS,
    )


def validate_outage_rows(
    date_overrides: DataFrame, plants: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return every row of the outage sheets with a ``valid`` flag and any failed checks in ``reasons``."""
    nominal = deduplicate_plants(plants).selectExpr(
        "case_id", "plant AS entity", "p_max AS nominal_max", "true AS known"
    )
    failure_conditions = {
        "incomplete": "entity IS NULL OR start_date IS NULL OR end_date IS NULL",
        "unknown_plant": "entity IS NOT NULL AND known IS NULL",
        "expired": "end_date < case_start",
        "inverted": "start_date > end_date",
        "above_nominal": "round(greatest(p_min, p_max), 8) > round(nominal_max, 8)",
        "min_above_max": "p_min > p_max",
    }
    outages = lookup_join(
        date_overrides.filter(is_in("sheet", registry.OUTAGE_SHEETS)),
        cases,
        ["case_id"],
    )
    passthrough_columns = (
        "case_id",
        "sheet",
        "seq",
        "entity AS plant",
        "start_date",
        "end_date",
        *POWER_COLUMNS,
    )
    return (
        lookup_join(outages, nominal, ["case_id", "entity"], "left")
        .selectExpr(
            *passthrough_columns, f"{matching_labels(failure_conditions)} AS reasons"
        )
        .selectExpr("*", "size(reasons) = 0 AS valid")
    )
