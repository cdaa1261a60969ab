"""Scale load shapes to energy targets.

A bus's hourly demand is the sum over sectors of its weight times a *rate* that depends only on
the day. Either factor can therefore be pre-aggregated, over days or over buses, before the join.
Only the hourly output has a row per bus and hour, and it is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions import dates
from gridprep.functions.sql import array_of, to_columns
from gridprep.operators.joins import SALTED_CASE_KEYS, SaltPlan
from gridprep.plans.calendars.stages import (
    explode_days,
    build_target_periods,
    join_days_to_stages,
)
from gridprep.plans.demand.shapes import SECTORS, by_slot

_SECTOR_MW_EXPRS = {
    sector: f"nvl(weights_{sector}[slot], 0) * rate_{sector}" for sector in SECTORS
}
_TOTAL_MW_EXPR = " + ".join(_SECTOR_MW_EXPRS.values())
_RATE_SUM_EXPRS = [f"sum(rate_{sector}) AS rate_{sector}" for sector in SECTORS]
_WEIGHT_SUM_EXPRS = [
    f"nvl(sum(weight_{sector}), 0) AS weight_{sector}" for sector in SECTORS
]


@dataclass(frozen=True)
class LoadModel:
    """The two factors of demand: ``shapes`` per bus and hour, and ``rates`` per period and day."""

    shapes: DataFrame
    rates: DataFrame
    lanes: SaltPlan

    def per_shape(self, timeline: DataFrame) -> DataFrame:
        """Join each bus and hour to every ``timeline`` row of the same case, salting by bus."""
        return self.lanes.fan_out(self.shapes, timeline, "bus")


def load_model(
    shapes: DataFrame, energy_targets: DataFrame, salt_plan: SaltPlan
) -> LoadModel:
    """Build a load model whose rates (MW per unit of weight) match each period's energy target.

    Every day of a period uses the weights of the month in which the period starts.
    """
    weight_cols = ", ".join(f"weight_{sector}" for sector in SECTORS)
    weight_totals = (
        by_slot(shapes)
        .groupBy("case_id", "slot")
        .agg(*to_columns(*_WEIGHT_SUM_EXPRS))
        .groupBy("case_id")
        .agg(expr(f"sort_array(collect_list(struct(slot, {weight_cols}))) AS totals"))
    )
    slot_expr = (
        f"4 * (month(start_date) - 1) + {dates.day_type_index('cal_date', 'holidays')}"
    )
    rate_exprs = (
        f"""nvl(try_divide(1000 * gwh_{sector}, sum(totals[slot].weight_{sector})
            OVER (PARTITION BY case_id, period_seq)), 0) AS rate_{sector}"""
        for sector in SECTORS
    )
    periods_with_totals = build_target_periods(energy_targets).join(
        weight_totals.hint("merge"), "case_id", "left"
    )
    days = explode_days(periods_with_totals).selectExpr("*", f"{slot_expr} AS slot")
    return LoadModel(
        shapes,
        days.selectExpr("case_id", "period_seq", "cal_date", "slot", *rate_exprs),
        salt_plan,
    )


def compute_hourly_bus_demand(model: LoadModel) -> DataFrame:
    """Compute MW per period, bus, day and hour, by sector and in total.

    Each bus's hours are emitted day by day, so days of the same type within a period produce long
    repeated sequences that compress well.
    """
    salted_shapes = (
        model.shapes
        if "lane" in model.shapes.columns
        else model.lanes.deal(model.shapes, "bus")
    )
    weight_cols = ", ".join(f"weights_{sector}" for sector in SECTORS)
    buses = salted_shapes.groupBy(*SALTED_CASE_KEYS, "bus").agg(
        expr(f"sort_array(collect_list(struct(hour_no, {weight_cols}))) AS hours")
    )
    bus_hours = model.lanes.join(buses, model.rates).selectExpr(
        "* EXCEPT (hours)", "inline(hours)"
    )
    return bus_hours.selectExpr(
        "case_id",
        "period_seq",
        "bus",
        "cal_date",
        "hour_no",
        *(f"{mw_expr} AS mw_{sector}" for sector, mw_expr in _SECTOR_MW_EXPRS.items()),
        f"{_TOTAL_MW_EXPR} AS mw",
    )


def compute_block_energy(
    model: LoadModel, calendar: DataFrame, extra_aggs: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mwh`` and any ``extra_aggs`` over the shapes, per bus and block, within the bus's salted partition.

    ``n_demand_hours`` counts the block's hours that have demand; ``n_period_hours`` counts such an
    hour once for each period that covers it.
    """
    stage_cols = ["case_id", "stage", "label_month", "n_days"]
    rates = model.rates.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY case_id, cal_date ORDER BY period_seq) AS copy_no",
    )
    stage_rates = (
        join_days_to_stages(calendar, rates)
        .groupBy(*stage_cols, "first_block", "n_blocks", "slot")
        .agg(
            *to_columns(
                *_RATE_SUM_EXPRS,
                "count(*) AS period_days",
                "count_if(copy_no = 1) AS days",
            )
        )
    )
    return (
        model.per_shape(stage_rates)
        .selectExpr("*", f"{dates.local_block('n_blocks', 'hour_no')} AS local_block")
        .groupBy(*stage_cols, "first_block", "n_blocks", "lane", "bus", "local_block")
        .agg(
            *to_columns(
                f"sum({_TOTAL_MW_EXPR}) AS mwh",
                "sum(period_days) AS n_period_hours",
                "sum(days) AS n_demand_hours",
                *extra_aggs,
            )
        )
        .selectExpr(
            "* EXCEPT (first_block, n_blocks, lane, local_block, n_days)",
            "first_block + local_block - 1 AS block",
            f"element_at({dates.block_widths('n_blocks')}, local_block) * n_days AS n_hours",
        )
    )


def system_demand(model: LoadModel, calendar: DataFrame) -> DataFrame:
    """Compute total MW across all buses for every hour of the stage days covered by a period."""
    weight_totals = (
        by_slot(model.shapes)
        .groupBy("case_id", "slot", "hour_no")
        .agg(*to_columns(*_WEIGHT_SUM_EXPRS))
    )
    mw_expr = " + ".join(f"weight_{sector} * rate_{sector}" for sector in SECTORS)
    hourly_mw_expr = array_of(
        f"nvl(sum(mw) FILTER (WHERE hour_no = {hour}), 0)" for hour in dates.HOURS
    )
    return (
        join_days_to_stages(calendar, model.rates)
        .join(weight_totals.hint("merge"), ["case_id", "slot"], "left")
        .selectExpr("*", f"{mw_expr} AS mw")
        .groupBy("case_id", "stage", "first_block", "n_blocks", "cal_date")
        .agg(expr(f"{hourly_mw_expr} AS hourly"))
        .selectExpr("*", "posexplode(hourly) AS (position, mw)")
        .selectExpr(
            "case_id",
            "stage",
            "cal_date",
            "position + 1 AS hour_no",
            f"first_block - 1 + {dates.local_block('n_blocks', 'position + 1')} AS block",
            "mw",
        )
    )
