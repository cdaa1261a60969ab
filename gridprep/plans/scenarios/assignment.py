"""Assign each simulation its scenario and its openings (the scenarios it may branch to).

Every value is a pure function of the case's settings, the stage and the simulation. Random draws
hash their key with a seed, so they do not depend on partitioning, retries or other cases, and the
tables are consistent with each other without being joined.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridprep.functions.numeric import inclusive_range, wrap_index
from gridprep.functions.sql import literal
from gridprep.operators.joins import spread
from gridprep.plans.calendars.stages import STAGE_ORDER_WINDOW
from gridprep.plans.inflows.series import N_EARLY_STAGES
from gridprep.plans.sheets.settings import HAS_VALID_COUNTS

# Openings are drawn once per stage or per calendar year, either per simulation or shared by all.
DRAW_MODES = ("stage_each", "stage_shared", "year_each", "year_shared")

# Approximate number of openings per stage in one salt bucket of a case's simulations.
OPENINGS_PER_SALT_BUCKET = 1 << 14

_IS_RAINY_SEASON = "cal_month BETWEEN 4 AND 9"
_YEAR_OFFSET_EXPR = "year(start_date) - year(case_start)"


@dataclass(frozen=True)
class ScenarioRules:
    """Options for scenario assignment. The defaults use no random draws.

    ``from_first`` starts the simulations on the first scenarios instead of the last.
    ``random_index`` resamples the scenarios in every stage. ``pinned`` keeps the dry, median and wet
    simulations on their own scenario through the first twelve months. ``single_early_opening``
    disables branching in the first four stages. ``random_openings`` is one of ``DRAW_MODES``.
    """

    from_first: bool = False
    random_index: bool = False
    pinned: bool = False
    single_early_opening: bool = False
    random_openings: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if self.random_openings not in (None, *DRAW_MODES):
            raise ValueError(f"random_openings must be one of {DRAW_MODES}")


HISTORICAL_RULES = ScenarioRules()


def usable_stages(
    calendar: DataFrame, settings: DataFrame, condition: str = HAS_VALID_COUNTS
) -> DataFrame:
    """Join stages to their case's settings, keeping only cases whose settings satisfy ``condition``."""
    return calendar.join(settings.filter(condition), "case_id")


def scenario_index(
    stages: DataFrame, rules: ScenarioRules = HISTORICAL_RULES
) -> DataFrame:
    """Return one row per stage and ``simulation``, with its ``scenario`` and ``pinned`` flag."""
    simulation_ranges = stages.selectExpr("*", "1 AS first_sim", "n_sims AS last_sim")
    return _build_scenario_index(
        spread(simulation_ranges, "case_id", "stage"), rules
    ).drop("first_sim", "last_sim")


def _build_scenario_index(stages: DataFrame, rules: ScenarioRules) -> DataFrame:
    """Explode each row into simulations ``first_sim`` to ``last_sim`` and assign their scenarios."""
    if rules.random_index:
        sample = _random_sample_sql(rules.seed, "'index'", "0", "stage")
        sample_slice = f"slice({sample}, first_sim, last_sim - first_sim + 1)"
        return stages.selectExpr(
            "*", f"posexplode({sample_slice}) AS (position, scenario)"
        ).selectExpr(
            "* EXCEPT (position)",
            "first_sim + position AS simulation",
            "false AS pinned",
        )
    simulations = stages.selectExpr(
        "*", "explode(sequence(first_sim, last_sim)) AS simulation"
    )
    scenario = historical_scenario_sql(rules.from_first)
    if not rules.pinned:
        return simulations.selectExpr("*", f"{scenario} AS scenario", "false AS pinned")
    return simulations.selectExpr(
        "*", f"{_pinned_simulations_sql()} AS pins"
    ).selectExpr(
        "* EXCEPT (pins)",
        f"coalesce({_scenario_with_pins_sql()}, {scenario}) AS scenario",
        "array_contains(pins, simulation) AS pinned",
    )


def historical_scenario_sql(from_first: bool) -> str:
    """Return SQL for a simulation's scenario, which advances by one every hydro year and wraps around."""
    offset = "0" if from_first else "n_scenarios - n_sims"
    return wrap_index(f"bigint({offset}) + simulation + hydro_year - 1", "n_scenarios")


def _pinned_simulations_sql() -> str:
    """Return SQL for the array of a stage's pinned simulations: three distinct numbers, or empty."""
    pin_numbers = "array(dry_no, median_no, wet_no)"
    has_valid_pins = (
        f"size(array_distinct(filter({pin_numbers}, n -> n BETWEEN 1 AND n_sims))) = 3"
    )
    months_elapsed = f"12 * ({_YEAR_OFFSET_EXPR}) + cal_month - month(case_start)"
    return f"IF(hydro_year >= 2 AND {months_elapsed} < 12 AND {has_valid_pins}, {pin_numbers}, array())"


def _scenario_with_pins_sql() -> str:
    """Return SQL in which a pinned simulation keeps its number and the one before consecutive pins skips them."""

    def next_unpinned_sql(after: str) -> str:
        return f"array_min(array_except(sequence({after} + 1, {after} + 4), pins))"

    next_unpinned = next_unpinned_sql("simulation")
    return f"""CASE WHEN array_contains(pins, simulation) THEN simulation
        WHEN array_contains(pins, simulation + 1)
            THEN IF({next_unpinned} <= n_scenarios, {next_unpinned}, IF(array_contains(pins, 1), 2, 1))
        WHEN simulation = n_scenarios AND array_contains(pins, 1) THEN {next_unpinned_sql("0")} END"""


def simulation_openings(
    stages: DataFrame, rules: ScenarioRules = HISTORICAL_RULES
) -> DataFrame:
    """Return each simulation's openings: a draw in the rainy season, otherwise its own scenario repeated.

    A stage has ``n_sims`` squared openings, so simulations are distributed across tasks in salt buckets
    that shrink as ``n_sims`` grows. ``lane`` identifies the bucket and partitions the result.
    """
    bucket_size = f"int(greatest({OPENINGS_PER_SALT_BUCKET} div n_sims, 1))"
    buckets = stages.selectExpr(
        "*", f"explode(sequence(1, n_sims, {bucket_size})) AS first_sim"
    ).selectExpr(
        "*", f"first_sim + least({bucket_size} - 1, n_sims - first_sim) AS last_sim"
    )
    openings = f"""IF({_IS_RAINY_SEASON},
        {_opening_draws_sql(rules, "simulation", "stage", "start_date")}, array_repeat(scenario, n_sims))"""
    if rules.single_early_opening:
        openings = f"IF(stage <= {N_EARLY_STAGES}, array(IF({_IS_RAINY_SEASON}, 1, scenario)), {openings})"
    return _build_scenario_index(
        spread(buckets, "case_id", "first_sim"), rules
    ).selectExpr(
        "case_id",
        "simulation",
        "stage",
        "hydro_month",
        f"{openings} AS openings",
        "first_sim AS lane",
    )


def shared_openings(
    stages: DataFrame, rules: ScenarioRules = HISTORICAL_RULES
) -> DataFrame:
    """Return the openings shared by all simulations, which are those drawn for the first simulation.

    January to March reuse the previous December's draw, so that it changes only in April.
    """
    current_stage = "struct(stage, start_date)"
    last_december_stage = (
        f"last(IF(cal_month = 12, {current_stage}, NULL), true) {STAGE_ORDER_WINDOW}"
    )
    reuses_december_draw = f"cal_month <= 3 AND {_YEAR_OFFSET_EXPR} >= 1"
    openings = _opening_draws_sql(rules, "1", "drawn.stage", "drawn.start_date")
    if rules.single_early_opening:
        reuses_december_draw += f" AND NOT (stage = {N_EARLY_STAGES + 1} AND cal_month = 1 AND previous_month = 1)"
        openings = f"IF(stage <= {N_EARLY_STAGES}, array(1), {openings})"
    return stages.selectExpr(
        "*",
        f"coalesce(IF({reuses_december_draw}, {last_december_stage}, NULL), {current_stage}) AS drawn",
    ).selectExpr(
        "case_id",
        "stage",
        "hydro_month",
        "drawn.stage AS draw_stage",
        f"{openings} AS openings",
    )


def draw_openings(stages: DataFrame, seed: int) -> DataFrame:
    """Draw random openings for all four modes, one row per opening. An empty draw yields scenario 0."""
    simulations = (
        f"IF(endswith(draw_mode, 'each'), {inclusive_range('1', 'n_sims')}, array(0))"
    )
    sample = _random_sample_sql(seed, "draw_mode", "simulation", "period_no")
    draw = f"IF(least(n_sims, n_scenarios) > 0, {sample}, array(0))"
    draw_keys = ["case_id", "draw_mode", "simulation", "period_no"]
    periods = stages.selectExpr(
        "*", f"explode({literal(DRAW_MODES)}) AS draw_mode"
    ).selectExpr(
        "case_id",
        "n_sims",
        "n_scenarios",
        "draw_mode",
        "IF(startswith(draw_mode, 'stage'), stage, year(start_date)) AS period_no",
    )
    return (
        spread(periods.distinct(), "case_id", "period_no")
        .selectExpr("*", f"explode({simulations}) AS simulation")
        .selectExpr(*draw_keys, f"posexplode({draw}) AS (position, scenario)")
        .selectExpr(*draw_keys, "position + 1 AS opening", "scenario")
    )


def _opening_draws_sql(
    rules: ScenarioRules, simulation: str, stage: str, start_date: str
) -> str:
    """Return SQL for a stage's openings: by default the last ``n_sims`` scenarios, shifted by one each year."""
    mode = rules.random_openings
    if mode is None:
        unwrapped_index = (
            f"bigint(n_scenarios - n_sims) + k + year({start_date}) - year(case_start)"
        )
        return f"transform(sequence(1, n_sims), k -> {wrap_index(unwrapped_index, 'n_scenarios')})"
    return _random_sample_sql(
        rules.seed,
        literal(mode),
        simulation if mode.endswith("each") else "0",
        stage if mode.startswith("stage") else f"year({start_date})",
    )


def _random_sample_sql(seed: int, namespace: str, simulation: str, period: str) -> str:
    """Return SQL that uniformly samples up to ``n_sims`` scenarios without replacement by sorting on a hash."""
    sort_key = (
        f"xxhash64({seed:d}L, case_id, {namespace}, {simulation}, {period}, candidate)"
    )
    shuffled = f"""sort_array(transform(sequence(1, n_scenarios),
        candidate -> named_struct('ticket', {sort_key}, 'candidate', candidate)))"""
    return f"slice({shuffled}.candidate, 1, n_sims)"
