"""Layouts of the bus, line, plant and battery files. The simulator dictates field widths and constant fields."""

from pyspark.sql import DataFrame

from gridprep.functions.sql import literal
from gridprep.functions.text import (
    format_fixed,
    format_flag,
    gap,
    joined,
    left_align,
    single_quote,
    whole,
)
from gridprep.plans.catalogs.config import VOLUME_KINDS
from gridprep.plans.catalogs.entities import CLASS_RANKS
from gridprep.plans.export.pages import (
    SectionLayout,
    TextFile,
    format_comment,
    text_file,
)

# Hard-coded because the workbooks do not provide them: line losses are modelled and split between
# both ends, the slack angle is fixed, and all unit-commitment features are disabled.
_LINE_MODEL = "          T             'M'         1000.d0"
_COMMITMENT_MODEL = "  F      F        F            F          00"
_PLANT_COMMITMENT = "1    F       F       F       F"
_PLANT_RAMP_STAGES = "          0           0"
_PLANT_START_STOP = "             0.0    0.0 F       0"

# Shortage units are listed after the batteries, under the same heading.
_CLASS_HEADINGS = {
    "reservoir": "Reservoirs",
    "series": "Hydro plants in series",
    "run_of_river": "Run-of-river plants",
    "thermal": "Thermal and renewable plants",
    "battery": "Batteries and shortage units",
}
_CLASS_COUNT_WIDTHS = {
    "reservoir": 14,
    "series": 13,
    "shortage": 10,
    "run_of_river": 11,
    "battery": 11,
}


def build_bus_file(bus_list: DataFrame) -> TextFile:
    """Build the bus file: the bus count, followed by each bus's number and name."""
    header = [
        format_comment("Bus catalog"),
        format_comment("Buses"),
        joined(gap(5), whole("n_rows")),
        format_comment("Number       Name"),
    ]
    detail = joined(whole("bus_no", 8), gap(7), single_quote("bus"))
    return text_file(bus_list, header, [detail], ["bus_no"])


def build_line_file(line_config: DataFrame) -> TextFile:
    """Build the line file: the line count and loss model, followed by one row per transmission line."""
    header = [
        format_comment("Line catalog"),
        format_comment("Lines, losses, loss allocation, slack angle"),
        joined(whole("n_rows", 12), literal(_LINE_MODEL)),
        format_comment("Lines"),
        format_comment(
            "Name, limits A-B and B-A, buses A and B, kV, R, X, losses, segments, operative"
        ),
    ]
    detail = joined(
        left_align(single_quote("line_name"), 48),
        format_fixed("limit_ab", 10, 1),
        format_fixed("limit_ba", 11, 1),
        whole("bus_a", 9),
        whole("bus_b", 9),
        format_fixed("kv", 10, 1),
        format_fixed("r_ohm", 8, 3),
        format_fixed("x_ohm", 8, 3),
        format_flag("losses", 7),
        whole("n_segments", 12),
        format_flag("operative", 13),
    )
    return text_file(line_config, header, [detail], ["line_no"])


def build_plant_file(
    plant_config: DataFrame, reservoir_config: DataFrame, single_bus: bool = False
) -> TextFile:
    """Build the plant file: counts by class, followed by eight lines per plant, grouped by class.

    Reservoir records also include their volumes.
    """
    class_counts = (
        whole(f"n_{name}", width) for name, width in _CLASS_COUNT_WIDTHS.items()
    )
    header = [
        format_comment("Plant catalog"),
        format_comment(
            " Plants    Reservoirs    In series  Shortage Run-of-river Batteries"
        ),
        joined(whole("n_rows", 9), *class_counts),
        format_comment("Unit commitment"),
        literal(_COMMITMENT_MODEL),
        format_comment("Plants"),
    ]
    reservoir_fields = joined(
        *(format_fixed(f"vol_{kind}", 11, 7) for kind in VOLUME_KINDS),
        gap(2),
        left_align("concat('1.0E+', try_cast(rint(log10(scale_factor)) AS int))", 7),
        format_flag("future_cost", 7),
    )
    detail = [
        format_comment(
            "Number, name, commitment flags, independent hydrology, ramp stages"
        ),
        joined(
            whole("plant_id", 5),
            gap(1),
            left_align(joined(single_quote("plant"), gap(1)), 50),
            literal(_PLANT_COMMITMENT),
            format_flag("independent", 12),
            literal(_PLANT_RAMP_STAGES),
        ),
        format_comment("Least and most power, least and most spill"),
        joined(
            f"IF(p_min < 0, {format_fixed('p_min', 16, 1, zero_fill=6)}, {format_fixed('p_min', 16, 1, zero_fill=5)})",
            format_fixed("p_max", 7, 1, zero_fill=5),
            format_fixed("spill_min", 8, 1, zero_fill=5),
            format_fixed("spill_max", 8, 1, zero_fill=5),
        ),
        format_comment("Start and stop costs, initial state"),
        literal(_PLANT_START_STOP),
        format_comment(
            "Cost, efficiency, bus, water links, initial power, inflow; a reservoir's volumes"
        ),
        joined(
            format_fixed("unit_cost", 16, 1),
            format_fixed("efficiency", 7, 3),
            whole("single_bus_id" if single_bus else "bus_id", 7),
            whole("gen_to", 7),
            whole("spill_to", 7),
            literal("    0.0  "),
            format_fixed("first_week_inflow", 6, 1, zero_fill=6),
            f"IF(plant_class = 'reservoir', {reservoir_fields}, '')",
        ),
    ]
    volumes = reservoir_config.drop("plant_id", "plant")
    titles = {
        CLASS_RANKS[name]: format_comment(title)
        for name, title in _CLASS_HEADINGS.items()
    }
    return text_file(
        plant_config.join(volumes, ["case_id", "seq"], "left"),
        header,
        detail,
        order=["plant_no"],
        sections=SectionLayout(
            part=f"{literal(CLASS_RANKS)}[plant_class]", titles=titles
        ),
        counts={
            f"n_{name}": f"int(plant_class = '{name}')" for name in _CLASS_COUNT_WIDTHS
        },
    )


def build_battery_file(battery_config: DataFrame) -> TextFile:
    """Build the battery file: each battery with its single charger, bus, efficiency and capacity limits."""

    def join_with_spaces(*fields: str) -> str:
        return f"concat_ws({gap(5)}, {', '.join(fields)})"

    header = [
        format_comment("Battery catalog"),
        format_comment("Batteries, most chargers per battery"),
        joined(whole("n_rows"), gap(10), literal("1")),
        format_comment("Batteries"),
    ]
    detail = [
        join_with_spaces(whole("battery_id"), "nvl(battery, 'nan')"),
        format_comment("Chargers"),
        joined(gap(10), literal("1")),
        format_comment("Charger, charging efficiency"),
        join_with_spaces("''", "nvl(charger, 'nan')", format_fixed("charge_eff", 1, 2)),
        format_comment("Bus, discharging efficiency, least and most capacity"),
        join_with_spaces(
            whole("nvl(bus_id, 0)"),
            format_fixed("discharge_eff", 1, 2),
            format_fixed("cap_min", 1, 1),
            format_fixed("cap_max", 1, 1),
        ),
    ]
    return text_file(battery_config, header, detail, ["row_no"])
