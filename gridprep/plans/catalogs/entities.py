"""Deduplicate catalogs by name or ID, keeping the first eligible row."""

from pyspark.sql import DataFrame

from gridprep.functions.sql import is_in
from gridprep.operators.ordering import get_first_per_group

# Plant type codes for each simulator plant class, with classes listed in file order.
TYPES_BY_PLANT_CLASS = {
    "reservoir": ("E",),
    "series": ("S", "R"),
    "run_of_river": ("P", "M"),
    "thermal": ("T",),
    "battery": ("BAT",),
    "shortage": ("F",),
}

PLANT_CLASS_BY_TYPE = {
    code: name for name, codes in TYPES_BY_PLANT_CLASS.items() for code in codes
}
CLASS_RANKS = {name: rank for rank, name in enumerate(TYPES_BY_PLANT_CLASS)}

IS_RESERVOIR = "plant_type = 'E'"
IS_SIMULATED = f"plant_id IS NOT NULL AND {is_in('plant_type', PLANT_CLASS_BY_TYPE)}"
IS_HYDRO = "plant_id IS NOT NULL AND plant_type IN ('E', 'A', 'S', 'R', 'P', 'M')"
IS_GENERATOR = "plant_id IS NOT NULL AND nvl(plant_type, '') NOT IN ('X', 'F', 'R')"


def deduplicate_plants(plants: DataFrame, condition: str = "true") -> DataFrame:
    """Filter plants by ``condition`` and keep the first row per case and exact plant name."""
    return get_first_per_group(
        plants.filter(f"plant IS NOT NULL AND ({condition})"), ["case_id", "plant"]
    )


def get_complete_buses(buses: DataFrame, key_col: str) -> DataFrame:
    """Drop rows containing nulls and keep the first row per case and ``key_col`` (``bus`` or ``bus_id``)."""
    return get_first_per_group(buses.dropna(), ["case_id", key_col])


def get_complete_lines(grid_lines: DataFrame) -> DataFrame:
    """Drop rows containing nulls and keep the first row per case and exact line name."""
    return get_first_per_group(grid_lines.dropna(), ["case_id", "line_name"])
