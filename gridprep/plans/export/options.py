"""Configuration options for exports."""

from dataclasses import dataclass

from gridprep.plans.forecast.model import ForecastMode
from gridprep.plans.scenarios.assignment import ScenarioRules


@dataclass(frozen=True)
class ExportOptions:
    """Export settings. By default, an export uses explicit early flows and historical scenarios.

    Attributes:
        four_week: Use the snowmelt forecast for the flows of the first four stages.
        conditioned: Base those flows on both forecasts and the observed first week.
        monthly_programme: Use observed flows for the first four stages, without branching.
        pinned: Keep the scenarios of the dry, median and wet simulations fixed for the first twelve months.
        from_first: Start simulations on the first scenarios instead of the last.
        random_index: Randomly assign scenarios to simulations in every stage.
        random_openings: If set, sample openings at random using this mode, one of ``DRAW_MODES``.
        seed: Random seed for the randomized options.
        single_bus: Connect every plant to bus 1.
        corrected_demand: Apply the planners' corrections to demand.
        omit_water_rules: Omit extractions, spills, and efficiency, seepage and power curves.
        most_periods: Optional upper limit that guards against typos. If a row specifies more days,
            blocks or simulations than this, the files that read that row are rejected for its case.
    """

    four_week: bool = False
    conditioned: bool = False
    monthly_programme: bool = False
    pinned: bool = False
    from_first: bool = False
    random_index: bool = False
    random_openings: str | None = None
    seed: int = 0
    single_bus: bool = False
    corrected_demand: bool = False
    omit_water_rules: bool = False
    most_periods: int | None = None

    def __post_init__(self) -> None:
        if self.conditioned and self.monthly_programme:
            raise ValueError(
                "conditioned and monthly_programme both set the first four stages"
            )
        self.scenario_rules()

    def first_weeks_mode(self) -> ForecastMode | None:
        """The options that concern the flows of the first four stages."""
        if self.monthly_programme:
            return "observed"
        if self.conditioned:
            return "conditioned"
        return "unconditioned" if self.four_week else None

    def scenario_rules(self) -> ScenarioRules:
        """Return the options that apply to the scenario tables."""
        return ScenarioRules(
            from_first=self.from_first,
            random_index=self.random_index,
            pinned=self.pinned,
            single_early_opening=self.monthly_programme,
            random_openings=self.random_openings,
            seed=self.seed,
        )


DEFAULT_OPTIONS = ExportOptions()
