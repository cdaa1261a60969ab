"""Build the stage calendar and the tables derived from it.

The number of stages, periods and holidays in a case is bounded by its planning horizon, regardless of
the number of buses and plants. Per-case window partitions and arrays over the calendar are therefore small.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from gridprep.functions import dates
from gridprep.functions.numeric import wrap_index
from gridprep.functions.sql import to_columns, matching_labels, literal, is_in
from gridprep.operators.joins import spread

YEARLY_DISCOUNT_RATE = 0.10

STAGE_ORDER_WINDOW = "OVER (PARTITION BY case_id ORDER BY stage)"

_SHEET_ORDER_WINDOW = "OVER (PARTITION BY case_id ORDER BY seq)"
_HAS_VALID_DATES = "start_date IS NOT NULL AND n_days >= 1"
_HAS_INVALID_BLOCK_COUNT = f"NOT {is_in('n_blocks', dates.BLOCK_WIDTHS)}"


def build_stage_calendar(stages: DataFrame, keep_blockless: bool = False) -> DataFrame:
    """Build a calendar with one row per stage, renumbered from 1, excluding rejected cases.

    Set ``keep_blockless`` to include rows without a block count, which extend the cost horizon
    beyond the simulation horizon.
    """
    valid_stages = stages.filter(f"stage IS NOT NULL AND {_HAS_VALID_DATES}")
    if not keep_blockless:
        valid_stages = valid_stages.filter("n_blocks IS NOT NULL")
    starts_hydro_year = "cal_month = 4 AND previous_month <> 4"
    return (
        valid_stages.selectExpr(
            "case_id",
            f"row_number() {_SHEET_ORDER_WINDOW} AS stage",
            "start_date",
            f"{dates.last_date('start_date', 'n_days')} AS last_date",
            "n_days",
            "n_blocks",
            f"int(sum(n_blocks) {_SHEET_ORDER_WINDOW}) AS last_block",
            "month(start_date) AS cal_month",
            f"lag(month(start_date)) {_SHEET_ORDER_WINDOW} AS previous_month",
            f"{dates.hydro_month('start_date')} AS hydro_month",
            f"{dates.label_month('month_label')} AS label_month",
            f"first(start_date) {_SHEET_ORDER_WINDOW} AS case_start",
            f"count_if({_HAS_INVALID_BLOCK_COUNT}) OVER (PARTITION BY case_id) AS n_bad",
        )
        .filter("n_bad = 0")
        .selectExpr(
            "* EXCEPT (n_bad)",
            "last_block - n_blocks + 1 AS first_block",
            f"int(1 + count_if({starts_hydro_year}) {STAGE_ORDER_WINDOW}) AS hydro_year",
        )
    )


def get_calendar_cases(calendar: DataFrame) -> DataFrame:
    """Return one row per case in the calendar, with its start date."""
    return calendar.filter("stage = 1").select("case_id", "case_start")


def slice_stages(
    calendar: DataFrame, skip: int = 0, take: int | None = None
) -> DataFrame:
    """Skip each case's first ``skip`` stages and return the next ``take`` (all if None), without renumbering."""
    remaining_stages = calendar.filter(f"stage > {skip}")
    return (
        remaining_stages
        if take is None
        else remaining_stages.filter(f"stage <= {skip + take}")
    )


def rejected_cases(stages: DataFrame) -> DataFrame:
    """Return the cases excluded from all jobs, each with its first stage that has an unsupported block count."""
    return (
        stages.filter(
            f"stage IS NOT NULL AND {_HAS_VALID_DATES} AND {_HAS_INVALID_BLOCK_COUNT}"
        )
        .groupBy("case_id")
        .agg(
            *to_columns(
                "count(*) AS n_bad_stages",
                "min(seq) AS seq",
                "min_by(n_blocks, seq) AS n_blocks",
            )
        )
    )


def stage_calendar(
    calendar: DataFrame, yearly_rate: float = YEARLY_DISCOUNT_RATE
) -> DataFrame:
    """Format stages for the simulator. The discount factor compounds each time the month changes."""
    first_month_stage_count = "count_if(months = 0) OVER (PARTITION BY case_id)"
    week_no_expr = wrap_index(
        f"4 * month(case_start) - {first_month_stage_count} + stage",
        str(dates.WEEKS_PER_YEAR),
    )
    return calendar.selectExpr(
        "*", f"count_if(cal_month <> previous_month) {STAGE_ORDER_WINDOW} AS months"
    ).selectExpr(
        "case_id",
        "stage",
        "start_date",
        "hydro_year",
        "hydro_month",
        "stage >= 3 AND hydro_month >= 7 AS snowmelt",
        "24 * n_days AS n_hours",
        f"pow({literal(1.0 + yearly_rate)}, months / 12) AS discount",
        "concat(n_blocks, ' Bloques') AS stage_label",
        f"{week_no_expr} AS week_no",
    )


def build_target_periods(energy_targets: DataFrame) -> DataFrame:
    """Return the date ranges that have an energy target, each with an array of its case's holidays."""
    return (
        spread(energy_targets, "case_id")
        .selectExpr("*", "collect_set(holiday) OVER (PARTITION BY case_id) AS holidays")
        .filter(f"month_label IS NOT NULL AND {_HAS_VALID_DATES}")
        .selectExpr(
            "case_id",
            "seq AS period_seq",
            "start_date",
            f"{dates.last_date('start_date', 'n_days')} AS last_date",
            "n_days",
            "gwh_r",
            "gwh_l",
            "gwh_ld",
            "holidays",
        )
    )


def explode_days(df: DataFrame) -> DataFrame:
    """Explode each stage or period into one row per ``cal_date``."""
    return df.selectExpr("*", "explode(sequence(start_date, last_date)) AS cal_date")


def explode_hours(stage_days: DataFrame) -> DataFrame:
    """Explode each stage day into one row per hour, with the block it belongs to."""
    local_block_expr = dates.local_block("n_blocks", "hour_no")
    return stage_days.selectExpr(
        "*", f"explode({literal(dates.HOURS)}) AS hour_no"
    ).selectExpr(
        "*",
        f"{local_block_expr} AS local_block",
        f"first_block - 1 + {local_block_expr} AS block",
    )


def explode_blocks(stages: DataFrame) -> DataFrame:
    """Explode each stage into one row per block, with its duration."""
    return stages.selectExpr(
        "*", f"posexplode({dates.block_widths('n_blocks')}) AS (position, width)"
    ).selectExpr(
        "* EXCEPT (position, width)",
        "position + 1 AS local_block",
        "first_block + position AS block",
        "width * n_days AS n_hours",
    )


def join_days_to_stages(
    calendar: DataFrame, days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each stage to the rows of ``days`` whose ``cal_date`` falls within it.

    Forces a sort-merge join on case to avoid a broadcast, since Spark underestimates the size of exploded tables.
    """
    join_condition = expr(
        "case_id = day_case AND cal_date BETWEEN start_date AND last_date"
    )
    days = days.withColumnRenamed("case_id", "day_case").hint("merge")
    return calendar.join(days, join_condition, how).drop("day_case")


def _filter_overlapping_periods(
    df: DataFrame, start_col: str, end_col: str, energy_targets: DataFrame
) -> DataFrame:
    periods = build_target_periods(energy_targets).selectExpr(
        "case_id AS period_case", "start_date AS since", "last_date AS till"
    )
    overlaps_period = expr(
        f"case_id = period_case AND {start_col} <= till AND {end_col} >= since"
    )
    return df.join(periods.hint("merge"), overlaps_period, "left_semi")


def get_covered_days(calendar: DataFrame, energy_targets: DataFrame) -> DataFrame:
    """Return the stage days that fall within at least one energy target period."""
    days = explode_days(spread(calendar, "case_id"))
    return _filter_overlapping_periods(days, "cal_date", "cal_date", energy_targets)


def build_hourly_calendar(calendar: DataFrame, energy_targets: DataFrame) -> DataFrame:
    """Build the hourly calendar with day types, blocks, and day and year numbers from the case's earliest date."""
    holidays = energy_targets.groupBy("case_id").agg(
        collect_set("holiday").alias("holidays")
    )
    stages = calendar.join(holidays, "case_id", "left").selectExpr(
        "*", "min(start_date) OVER (PARTITION BY case_id) AS earliest"
    )
    days = explode_days(spread(stages, "case_id", "stage")).selectExpr(
        "* EXCEPT (holidays)",
        f"{literal(dates.DAY_TYPES)}[{dates.day_type_index('cal_date', 'holidays')}] AS day_type",
        "dayofyear(cal_date) AS day_of_year",
        "year(cal_date) - year(earliest) + 1 AS year_no",
    )
    return explode_hours(days).selectExpr(
        "case_id",
        "stage",
        "cal_date",
        "hour_no",
        "day_type",
        "local_block",
        "block",
        "label_month AS hydro_month",
        "24 * (day_of_year - 1) + hour_no AS hour_of_year",
        "year_no",
        "datediff(cal_date, earliest) + 1 AS day_no",
    )


def hour_index(covered_days: DataFrame) -> DataFrame:
    """Map each hour of ``covered_days`` to its block, keyed by the day's calendar year, month and day."""
    days_with_date_parts = covered_days.selectExpr(
        "case_id",
        "first_block",
        "n_blocks",
        "year(cal_date) AS cal_year",
        "month(cal_date) AS cal_month",
        "day(cal_date) AS cal_day",
    )
    return explode_hours(days_with_date_parts).select(
        "case_id", "cal_year", "cal_month", "cal_day", "hour_no", "block"
    )


def block_catalog(calendar: DataFrame, energy_targets: DataFrame) -> DataFrame:
    """Return the blocks of stages that have any demand. Years and months are derived from the stage labels."""
    starts_hydro_year = (
        "stage > 1 AND label_month = 1 AND previous_label IS DISTINCT FROM 1"
    )
    stages = calendar.selectExpr(
        "*", f"lag(label_month) {STAGE_ORDER_WINDOW} AS previous_label"
    ).selectExpr(
        "*",
        f"int(1 + count_if({starts_hydro_year}) {STAGE_ORDER_WINDOW}) AS label_year",
    )
    return explode_blocks(
        _filter_overlapping_periods(stages, "start_date", "last_date", energy_targets)
    ).selectExpr(
        "case_id",
        "block",
        "row_number() OVER (PARTITION BY case_id ORDER BY block) AS block_index",
        "stage",
        "n_hours",
        "label_year AS hydro_year",
        "label_month AS hydro_month",
        "format_string('Bloque %02d', local_block) AS block_label",
    )


def find_melt_season(calendar: DataFrame) -> DataFrame:
    """Find the start (October) and end (April) of the first snowmelt season, using -1 for a missing boundary."""
    is_season_end = "melts AND cal_month = 4 AND previous_month = 3"
    is_season_start = "melts AND cal_month = 10 AND previous_month = 9 AND n_closed = 0"
    return (
        calendar.selectExpr("*", "month(case_start) NOT BETWEEN 4 AND 7 AS melts")
        .selectExpr("*", f"count_if({is_season_end}) {STAGE_ORDER_WINDOW} AS n_closed")
        .groupBy("case_id")
        .agg(
            *to_columns(
                f"nvl(max(stage) FILTER (WHERE {is_season_start}), -1) AS start_stage",
                f"nvl(min(stage) FILTER (WHERE {is_season_end}), -1) AS end_stage",
                f"nvl(max(first_block) FILTER (WHERE {is_season_start}), -1) AS start_block",
                f"nvl(min(first_block) FILTER (WHERE {is_season_end}), -1) AS end_block",
            )
        )
    )


def find_calendar_problems(stages: DataFrame) -> DataFrame:
    """Validate the stage sheet rows that have a stage number, returning one row per rule violation."""
    numbered_stages = stages.filter("stage IS NOT NULL")
    completeness_rules = {
        "no_blocks": "n_blocks IS NULL",
        "no_dates": f"({_HAS_VALID_DATES}) IS NOT TRUE",
    }
    consistency_rules = {
        "bad_block_count": _HAS_INVALID_BLOCK_COUNT,
        "bad_label": f"{dates.label_month('month_label')} IS NULL",
        "bad_end": f"end_date IS DISTINCT FROM {dates.last_date('start_date', 'n_days')}",
        "renumbered": "stage <> position",
        "gap": "start_date > due",
        "overlap": "start_date < due",
    }
    complete_stages = numbered_stages.filter(
        f"{_HAS_VALID_DATES} AND n_blocks IS NOT NULL"
    ).selectExpr(
        "*",
        f"row_number() {_SHEET_ORDER_WINDOW} AS position",
        f"lag(date_add(start_date, n_days)) {_SHEET_ORDER_WINDOW} AS due",
    )

    def find_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
        return df.selectExpr(
            "case_id", "seq", f"explode({matching_labels(rules)}) AS problem"
        )

    violations = find_violations(numbered_stages, completeness_rules).unionByName(
        find_violations(complete_stages, consistency_rules)
    )
    return violations.selectExpr("*", "problem = 'bad_block_count' AS fatal")
