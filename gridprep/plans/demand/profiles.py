"""Non-linear statistics of each bus's hourly demand: peaks, quantiles and threshold exceedances.

These need every hourly value, but not one row per hour. Each salt bucket of buses is cogrouped with a
copy of its case's daily rates, and NumPy computes and summarises their product for many buses at once.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridprep.functions.dates import HOURS
from gridprep.operators.joins import SALTED_CASE_KEYS
from gridprep.plans.demand.model import LoadModel
from gridprep.plans.demand.shapes import SECTORS
from gridprep.sources.schemas import SHAPE_COLUMNS

# Points of the load-duration curve, as percentiles of hourly demand.
PERCENTILES = {"base_mw": 5, "median_mw": 50, "high_mw": 95}

# Maximum number of hourly values held in memory per batch, unless a single bus has more.
MAX_BATCH_VALUES = 1 << 20

_STATISTICS_SCHEMA = f"""case_id bigint, bus string, threshold_mw double, span int, n_hours int, peak_mw double,
    mean_mw double, {", ".join(f"{name} double" for name in PERCENTILES)}, hours_above int, mwh_above double"""


def compute_hourly_statistics(
    model: LoadModel, span_expr: str, thresholds: DataFrame | None = None
) -> DataFrame:
    """Compute hourly demand statistics per bus and span.

    ``span_expr`` maps each day of the model's rates to an integer grouping key, such as its stage.
    Overlapping periods are summed within an hour. ``hours_above`` and ``mwh_above`` are relative to
    the bus's ``threshold_mw`` in ``thresholds``, which defaults to 0.
    """
    if thresholds is None:
        shapes = model.shapes.selectExpr("*", "0D AS threshold_mw")
    else:
        shapes = model.shapes.join(thresholds, ["case_id", "bus"], "left").fillna(
            {"threshold_mw": 0.0}
        )
    weight_exprs = ", ".join(
        f"nvl(weights_{sector}, array_repeat(0D, {len(SHAPE_COLUMNS)}))"
        for sector in SECTORS
    )
    shapes = shapes.selectExpr(
        "case_id",
        "bus",
        "hour_no",
        "threshold_mw",
        f"concat({weight_exprs}) AS weights",
    )
    rates = model.rates.selectExpr(
        "case_id",
        f"{span_expr} AS span",
        "unix_date(cal_date) AS day",
        "slot",
        *(f"rate_{sector}" for sector in SECTORS),
    )
    schema = to_arrow_schema(StructType.fromDDL(_STATISTICS_SCHEMA))

    def compute_group_statistics(
        group_shapes: pa.Table, group_rates: pa.Table
    ) -> pa.Table:
        batches = (
            _iter_statistics_batches(group_shapes, group_rates)
            if len(group_shapes) and len(group_rates)
            else ()
        )
        return pa.Table.from_batches(
            [pa.record_batch(batch, schema=schema) for batch in batches], schema
        ).combine_chunks()

    cogrouped = (
        model.lanes.deal(shapes, "bus")
        .groupBy(*SALTED_CASE_KEYS)
        .cogroup(model.lanes.copy(rates).groupBy(*SALTED_CASE_KEYS))
    )
    return cogrouped.applyInArrow(compute_group_statistics, _STATISTICS_SCHEMA)


def load_duration_quantiles(model: LoadModel) -> DataFrame:
    """Compute exact quantiles of each bus's load-duration curve per calendar year."""
    return compute_hourly_statistics(model, "year(cal_date)").selectExpr(
        "case_id",
        "bus",
        "span AS cal_year",
        "bigint(n_hours) AS n_hours",
        "peak_mw",
        "mean_mw",
        *PERCENTILES,
    )


def _iter_statistics_batches(shapes: pa.Table, rates: pa.Table) -> Iterator[dict]:
    """Yield the statistics columns for one batch of buses and one span at a time."""
    rates = rates.sort_by([(name, "ascending") for name in rates.column_names])
    span, day, slot = (rates[name].to_numpy() for name in ("span", "day", "slot"))
    sector_rates = np.array([rates[f"rate_{sector}"].to_numpy() for sector in SECTORS])
    day_starts = np.flatnonzero(np.r_[True, (np.diff(span) != 0) | (np.diff(day) != 0)])
    span_ids, span_starts = np.unique(span[day_starts], return_index=True)

    shapes = shapes.sort_by("bus")
    bus_codes = (
        pc.rank(shapes["bus"], tiebreaker="dense").to_numpy().astype(np.int64) - 1
    )
    buses_per_batch = max(MAX_BATCH_VALUES // (len(HOURS) * len(rates)), 1)
    batch_offsets = np.searchsorted(
        bus_codes, range(0, bus_codes[-1] + 1 + buses_per_batch, buses_per_batch)
    )
    for start, end in itertools.pairwise(batch_offsets):
        batch = shapes[start:end]
        _, bus_starts, bus_indices = np.unique(
            bus_codes[start:end], return_index=True, return_inverse=True
        )
        weights = (
            pc.list_flatten(batch["weights"])
            .fill_null(0)
            .to_numpy()
            .reshape(len(batch), len(SECTORS), -1)
        )
        mw = np.full((len(bus_starts), len(HOURS), len(day_starts)), np.nan)
        period_day_mw = np.einsum("hst,st->ht", weights[:, :, slot], sector_rates)
        mw[bus_indices, batch["hour_no"].to_numpy() - 1] = np.add.reduceat(
            period_day_mw, day_starts, axis=1
        )
        bus_columns = {
            name: batch[name].take(bus_starts).combine_chunks()
            for name in ("case_id", "bus", "threshold_mw")
        }
        for span_id, span_mw in zip(
            span_ids, np.split(mw, span_starts[1:], axis=2), strict=True
        ):
            n_hours = np.bincount(bus_indices) * span_mw.shape[2]
            statistics = _compute_row_statistics(
                span_mw.reshape(len(bus_starts), -1),
                n_hours,
                bus_columns["threshold_mw"].to_numpy(),
            )
            yield bus_columns | {"span": np.full(len(bus_starts), span_id)} | statistics


def _compute_row_statistics(
    mw: np.ndarray, n_hours: np.ndarray, thresholds: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute statistics for each row (bus) of ``mw``, where NaN marks a missing hour."""
    sorted_mw = np.sort(mw, axis=1)
    bus_indices = np.arange(len(mw))
    excess = np.fmax(sorted_mw - thresholds[:, None], 0)
    return {
        "n_hours": n_hours,
        "peak_mw": sorted_mw[bus_indices, n_hours - 1],
        "mean_mw": np.nansum(sorted_mw, axis=1) / n_hours,
        **{
            name: sorted_mw[bus_indices, (percentile * n_hours - 1) // 100]
            for name, percentile in PERCENTILES.items()
        },
        "hours_above": np.count_nonzero(excess, axis=1),
        "mwh_above": excess.sum(axis=1),
    }
