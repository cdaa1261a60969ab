"""Assemble the steps of the four-week model for a study."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from gridprep.plans.forecast import bands, first_weeks, log_model
from gridprep.plans.inflows.series import (
    FIRST_YEAR,
    SECOND_YEAR,
    build_flow_series,
    compute_stage_flows,
)
from gridprep.plans.study import Study
from gridprep.sources.workspace import materialize

# Inputs that drive the first four stages: the snowmelt forecast (unconditioned), both forecasts and
# the observed first week (conditioned), or four observed weeks (observed).
ForecastMode = Literal["unconditioned", "conditioned", "observed"]


@dataclass(frozen=True)
class FourWeekModel:
    """The four-week model for a study. ``series`` must include the first- and second-year flows."""

    study: Study
    series: DataFrame

    @classmethod
    def of(cls, study: Study) -> "FourWeekModel":
        """Create the model from only the first- and second-year flows that it needs."""
        return cls(
            study,
            study.reusable(
                build_flow_series(
                    study.inflows, study.flow_lanes, (FIRST_YEAR, SECOND_YEAR)
                )
            ),
        )

    def early_flows(self) -> DataFrame:
        return log_model.early_flows(
            self.series, self.study.calendar, self.study.flow_lanes
        )

    def conditioned_flows(self) -> DataFrame:
        return log_model.conditioned_flows(self.early_flows(), self.study.plants)

    def volumes(self, melt_only: bool = False) -> DataFrame:
        flags = None if melt_only else self.study.flags
        return bands.rank_scenario_volumes(
            self.series, self.study.plants, self.study.calendar, flags
        )

    def maps(self, melt_only: bool = False) -> DataFrame:
        return bands.resolve_plant_scenario_maps(
            self.volumes(melt_only), self.study.plants
        )

    def first_weeks(self, mode: ForecastMode) -> DataFrame:
        study = self.study
        if mode == "unconditioned":
            return first_weeks.unconditioned(
                self.early_flows(), self.maps(melt_only=True)
            )
        if mode == "conditioned":
            calendar = first_weeks.with_melt_forecast(study.calendar, study.flags)
            early_flows = log_model.early_flows(
                self.series, calendar, study.flow_lanes, ["in_season"]
            )
            return first_weeks.conditioned(
                log_model.conditioned_flows(early_flows, study.plants), self.maps()
            )
        if mode == "observed":
            return first_weeks.observed(
                self.series, study.plants, study.calendar, study.flow_lanes
            )
        raise ValueError(f"No such mode: {mode}")


def compute_stage_flows_for_mode(study: Study, mode: ForecastMode | None) -> DataFrame:
    """Compute stage flows, taking the early stages from the model, or from the input sheet if ``mode`` is None."""
    series = build_flow_series(study.inflows, study.flow_lanes)
    if mode is None:
        return compute_stage_flows(series, study.calendar, study.flow_lanes)
    series = materialize(series)
    return compute_stage_flows(
        series,
        study.calendar,
        study.flow_lanes,
        FourWeekModel(study, series).first_weeks(mode),
    )
