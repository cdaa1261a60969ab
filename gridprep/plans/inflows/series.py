"""Scenario flows, and their means over days and stages.

The inflow table is by far the largest input. The first step uses map-side aggregation to pivot
flows into twelve-element arrays, which also deduplicates rows. Stage means are computed from those
arrays with a few (week, number of days) weights, so no step produces a row per scenario and day. A
second shuffle partitions the plants into salt buckets (``lane``), and that partitioning is reused
for the series aggregation, the calendar join and the forecast model.

The largest group held in memory is one plant of one case, at 48 flows per scenario and source.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.dates import WEEKS_PER_MONTH, WEEKS_PER_YEAR, flow_weeks_between
from gridprep.functions.numeric import round_half_away
from gridprep.functions.sql import array_of, to_columns, is_in
from gridprep.operators.joins import SALTED_CASE_KEYS, SaltPlan

# Flow sources: explicit values for the early stages, first year, second year and history.
EXPLICIT, FIRST_YEAR, SECOND_YEAR, HISTORY = SOURCES = range(4)
WEEKLY_SOURCES = (FIRST_YEAR, SECOND_YEAR, HISTORY)

N_EARLY_STAGES = 4
HM3_PER_FLOW_DAY = 0.0864

PLANT_KEYS = ["case_id", "plant"]
SERIES_KEYS = [*PLANT_KEYS, "scenario"]


def pivot_monthly_flows(inflows: DataFrame) -> DataFrame:
    """Pivot inflows to one row per plant, scenario, source and ``week_in_month`` (0 to 3).

    ``months`` holds that week's flow in each hydro month, or null where it is missing. Rows with a
    week outside 1 to 48 are grouped under a null ``week_in_month``.
    """
    is_valid_week = f"week_no BETWEEN 1 AND {WEEKS_PER_YEAR}"
    months_expr = array_of(
        f"max(q) FILTER (WHERE month_index = {index})" for index in range(12)
    )
    return (
        inflows.dropna(subset=[*SERIES_KEYS, "source_no", "week_no"])
        .selectExpr(
            "*",
            f"IF({is_valid_week}, (week_no - 1) % {WEEKS_PER_MONTH}, NULL) AS week_in_month",
            f"IF({is_valid_week}, (week_no - 1) div {WEEKS_PER_MONTH}, -1) AS month_index",
        )
        .groupBy(*SERIES_KEYS, "source_no", "week_in_month")
        .agg(*to_columns(f"{months_expr} AS months", "min(seq) AS seq"))
    )


def build_flow_series(
    inflows: DataFrame, salt_plan: SaltPlan, sources: Collection[int] = SOURCES
) -> DataFrame:
    """Return one row per plant and scenario that has first-year flows, with the plant's salt bucket ``lane``.

    ``weekly`` holds the flows of the given sources; read it with ``weekly_flow_sql``.
    """
    # Out-of-range weeks get a separate negative slot, which is never read.
    slot_expr = f"nvl({WEEKS_PER_MONTH} * source_no + week_in_month, -1 - source_no)"
    weekly_expr = array_of(
        f"by_slot[{index}]" for index in range(WEEKS_PER_MONTH * len(SOURCES))
    )
    return (
        salt_plan.deal(
            pivot_monthly_flows(inflows.filter(is_in("source_no", sources))), "plant"
        )
        .groupBy(*SERIES_KEYS, "lane")
        .agg(
            *to_columns(
                f"map_from_entries(collect_list(struct({slot_expr}, months))) AS by_slot",
                f"min(seq) FILTER (WHERE source_no = {FIRST_YEAR}) AS seq",
            )
        )
        .filter("seq IS NOT NULL")
        .selectExpr(*SERIES_KEYS, "lane", "seq", f"{weekly_expr} AS weekly")
    )


def weekly_flow_sql(weekly_expr: str, source_expr: str) -> str:
    """Return SQL for a source's flow in ``week``, an element of ``flow_weeks_between``; null if missing."""
    return f"{weekly_expr}[{WEEKS_PER_MONTH} * {source_expr} + week.week_in_month][week.month_index]"


def get_series_keys(inflows: DataFrame) -> DataFrame:
    """Return the keys of the rows in ``build_flow_series``, without aggregating the flows."""
    return (
        inflows.filter(f"source_no = {FIRST_YEAR} AND plant IS NOT NULL")
        .select(*SERIES_KEYS)
        .distinct()
    )


def with_stage_weeks(calendar: DataFrame) -> DataFrame:
    """Add the ``weeks`` that each stage overlaps and the ``source_no`` used for its hydro year."""
    return calendar.selectExpr(
        "*",
        f"least(hydro_year, {HISTORY}) AS source_no",
        f"{flow_weeks_between('start_date', 'last_date')} AS weeks",
    )


def flow_days_sql(flow_expr: str) -> str:
    """Return SQL that sums ``flow_expr``, evaluated per ``week``, over all days in ``weeks``.

    The sum is null if any flow is null.
    """
    return f"aggregate(weeks, 0D, (total, week) -> total + ({flow_expr}) * week.n_days)"


def compute_stage_flows(
    series: DataFrame,
    calendar: DataFrame,
    salt_plan: SaltPlan,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Compute the rounded mean ``flows`` per plant and stage, aligned with the ascending ``scenarios`` array.

    In the early stages, an explicit value replaces the mean. If ``overrides`` has a row for the
    series and stage, its ``q`` takes precedence, even when it is null.
    """
    # Explicit values are numbered by stage, so they are stored in the first month's week slots.
    explicit_expr = f"IF(stage <= {N_EARLY_STAGES}, one.weekly[{WEEKS_PER_MONTH * EXPLICIT} + stage - 1][0], NULL)"
    flow_expr = f"coalesce({explicit_expr}, {flow_days_sql(weekly_flow_sql('one.weekly', 'source_no'))} / n_days)"
    if overrides is not None:
        overrides_by_stage = expr(
            "map_from_entries(collect_list(struct(stage, q))) AS chosen"
        )
        series = salt_plan.deal(
            series.drop("lane").join(
                overrides.groupBy(*SERIES_KEYS).agg(overrides_by_stage),
                SERIES_KEYS,
                "left",
            ),
            "plant",
        )
        flow_expr = (
            f"IF(map_contains_key(one.chosen, stage), one.chosen[stage], {flow_expr})"
        )
    return salt_plan.join(
        _collect_series_by_plant(series), with_stage_weeks(calendar)
    ).selectExpr(
        "* EXCEPT (series, weeks)",
        "series.scenario AS scenarios",
        f"transform(transform(series, one -> {flow_expr}), q -> {round_half_away('q', 2)}) AS flows",
    )


def block_inflows(flows: DataFrame) -> DataFrame:
    """Explode the output of ``compute_stage_flows`` to one row per plant and block."""
    block_expr = "explode(sequence(first_block, last_block)) AS block"
    return flows.selectExpr(*PLANT_KEYS, block_expr, "stage", "hydro_month", "flows")


def daily_inflows(
    inflows: DataFrame, calendar: DataFrame, salt_plan: SaltPlan
) -> DataFrame:
    """Return all scenarios' flows per plant and stage day, building the array only once per week."""
    series = build_flow_series(inflows, salt_plan, WEEKLY_SOURCES)
    date_expr = "explode(sequence(week.first_date, date_add(week.first_date, week.n_days - 1))) AS cal_date"
    flows_expr = (
        f"transform(series, one -> {weekly_flow_sql('one.weekly', 'source_no')})"
    )
    flows_by_week_expr = (
        f"transform(weeks, week -> named_struct('week', week, 'flows', {flows_expr}))"
    )
    return (
        salt_plan.join(_collect_series_by_plant(series), with_stage_weeks(calendar))
        .selectExpr(*PLANT_KEYS, "stage", "source_no", f"inline({flows_by_week_expr})")
        .selectExpr(
            *PLANT_KEYS, "stage", date_expr, "week.week_no", "source_no", "flows"
        )
    )


def _collect_series_by_plant(series: DataFrame) -> DataFrame:
    """Aggregate to one row per plant, with its ``series`` sorted by scenario and its minimum ``seq``."""
    fields = ", ".join(
        column
        for column in series.columns
        if column not in (*SALTED_CASE_KEYS, "plant", "seq")
    )
    scenario_comparator = "(a, b) -> int(signum(bigint(a.scenario) - b.scenario))"
    return series.groupBy(*SALTED_CASE_KEYS, "plant").agg(
        *to_columns(
            f"array_sort(collect_list(struct({fields})), {scenario_comparator}) AS series",
            "min(seq) AS seq",
        )
    )
