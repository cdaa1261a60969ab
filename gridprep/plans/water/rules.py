"""Parse water limits and the piecewise linear curves of hydro plants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridprep.functions.cells import as_integer, as_number
from gridprep.functions.sql import to_columns
from gridprep.operators.joins import lookup_join
from gridprep.operators.ordering import with_row_number, with_position
from gridprep.plans.catalogs.entities import deduplicate_plants
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.extraction import extract_sheet_rows

_PLANT_KEY = ["case_id", "plant"]
_SEGMENT_PARSERS = {"volume": as_number, "slope": as_number, "intercept": as_number}
_SEGMENT_ARRAY_COLUMNS = {
    "volumes": "volume",
    "slopes": "slope",
    "intercepts": "intercept",
}


def extraction_limits(cells: DataFrame) -> DataFrame:
    """Return each plant's maximum extraction flow and the destination of the extracted water."""
    return extract_sheet_rows(cells, registry.EXTRACTIONS, max_flow=as_number)


def spill_rules(cells: DataFrame) -> DataFrame:
    """Return each reservoir's spill threshold volume and spill cost."""
    return extract_sheet_rows(
        cells, registry.SPILLS, volume=as_number, spill_cost=as_number
    )


def efficiency_segments(cells: DataFrame, plants: DataFrame) -> DataFrame:
    """Return efficiency segments with their plant ID and nominal efficiency, keeping unmatched rows."""
    segments = extract_sheet_rows(
        cells,
        registry.EFFICIENCY,
        mean_eff=as_number,
        scale_factor=as_number,
        **_SEGMENT_PARSERS,
    )
    plant_lookup = deduplicate_plants(plants).selectExpr(
        *_PLANT_KEY, "plant_id", "efficiency AS nominal_eff"
    )
    return lookup_join(segments, plant_lookup, _PLANT_KEY, "left").select(
        *segments.columns, "plant_id", "nominal_eff"
    )


def seepage_curves(cells: DataFrame, plants: DataFrame) -> DataFrame:
    """Return one seepage curve per known in-service plant, with the ID of its downstream plant."""
    array_cols = {
        "segment_nos": "segment_no",
        **_SEGMENT_ARRAY_COLUMNS,
        "offsets": "intercept - slope * volume",
    }
    curves = _aggregate_by_plant(
        _extract_seepage_rows(cells),
        ["downstream", "mean_seepage", "n_segments"],
        array_cols,
    )
    known_plants = _get_in_service_plants(plants)
    downstream = known_plants.toDF("case_id", "downstream", "downstream_id")
    return lookup_join(
        curves.join(known_plants, _PLANT_KEY),
        downstream,
        ["case_id", "downstream"],
        "left",
    ).select(
        *_PLANT_KEY,
        "plant_id",
        "downstream",
        "downstream_id",
        "mean_seepage",
        "n_segments",
        *array_cols,
    )


def unknown_seepage_names(cells: DataFrame, plants: DataFrame) -> DataFrame:
    """Return a row for each missing or unknown plant name, or unknown downstream name, in the seepage sheet."""
    names = (
        _extract_seepage_rows(cells)
        .unpivot(["case_id", "row_no"], ["plant", "downstream"], "field", "name")
        .filter("name IS NOT NULL OR field = 'plant'")
    )
    known_names = _get_in_service_plants(plants).selectExpr("case_id", "plant AS name")
    return lookup_join(names, known_names, ["case_id", "name"], "left_anti")


def power_curves(cells: DataFrame) -> DataFrame:
    """Return one curve of maximum power against volume per plant."""
    segments = extract_sheet_rows(
        cells, registry.POWER_CURVES, n_segments=as_integer, **_SEGMENT_PARSERS
    )
    return _aggregate_by_plant(
        segments, ["reservoir", "n_segments"], _SEGMENT_ARRAY_COLUMNS
    )


def add_plant_numbers(curves: DataFrame) -> DataFrame:
    """Add ``plant_no``, the row number within each case when sorted by plant name in code point order."""
    positioned = with_position(curves, _PLANT_KEY, curves.columns)
    non_key_cols = (column for column in curves.columns if column not in _PLANT_KEY)
    return with_row_number(positioned, ["case_id"], "plant_no", "position").selectExpr(
        *_PLANT_KEY, "int(plant_no) AS plant_no", *non_key_cols
    )


def _extract_seepage_rows(cells: DataFrame) -> DataFrame:
    int_parsers = {"n_segments": as_integer, "segment_no": as_integer}
    return extract_sheet_rows(
        cells,
        registry.SEEPAGE,
        mean_seepage=as_number,
        **int_parsers,
        **_SEGMENT_PARSERS,
    )


def _get_in_service_plants(plants: DataFrame) -> DataFrame:
    in_service = "plant_id IS NOT NULL AND plant_type IS DISTINCT FROM 'X'"
    return deduplicate_plants(plants, in_service).select(*_PLANT_KEY, "plant_id")


def _aggregate_by_plant(
    df: DataFrame, scalar_cols: Sequence[str], array_cols: Mapping[str, str]
) -> DataFrame:
    """Group by plant, taking the first non-null value of each scalar column and collecting arrays in sheet order."""
    struct_fields = ", ".join(f"{expr} AS {name}" for name, expr in array_cols.items())
    first_value_exprs = (
        f"min_by({c}, row_no) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in scalar_cols
    )
    return (
        df.filter("plant IS NOT NULL")
        .groupBy(*_PLANT_KEY)
        .agg(
            *to_columns(
                *first_value_exprs,
                f"sort_array(collect_list(struct(row_no, {struct_fields}))) AS segments",
            )
        )
        .selectExpr(
            *_PLANT_KEY,
            *scalar_cols,
            *(f"segments.{name} AS {name}" for name in array_cols),
        )
    )
