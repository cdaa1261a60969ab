"""Extract case-level settings, which workbooks store as label-value rows."""

from pyspark.sql import DataFrame

from gridprep.functions.cells import as_flag, as_integer
from gridprep.functions.sql import to_columns, literal
from gridprep.plans.sheets import registry
from gridprep.plans.sheets.extraction import extract_sheet_rows

# Row index of each numeric setting on the settings sheet, and label of each flag on the data sheet.
SETTING_ROWS = {"n_sims": 1, "n_scenarios": 3, "dry_no": 4, "median_no": 5, "wet_no": 6}
FLAG_LABELS = {
    "melt_flag": "Flag Pronóstico Deshielo",
    "week2_flag": "Flag Pronóstico 2s",
}

HAS_VALID_COUNTS = "coalesce(n_sims BETWEEN 1 AND n_scenarios, false)"
# Random sampling allows more simulations than scenarios.
HAS_POSITIVE_COUNTS = "coalesce(n_sims >= 1 AND n_scenarios >= 1, false)"


def extract_scenario_settings(cells: DataFrame) -> DataFrame:
    """Extract simulation and scenario counts and pinned scenario numbers for cases with a settings sheet."""
    layout = registry.SETTINGS
    setting_exprs = (
        f"max(value) FILTER (WHERE row_no = {row_no}) AS {name}"
        for name, row_no in SETTING_ROWS.items()
    )
    return (
        cells.filter(f"sheet = {literal(layout.name)} AND col_no = {layout.last_col}")
        .selectExpr("case_id", "row_no", f"{as_integer('cell_text')} AS value")
        .groupBy("case_id")
        .agg(*to_columns(*setting_exprs))
    )


def extract_forecast_flags(cells: DataFrame) -> DataFrame:
    """Extract both forecast flags, each from the first row with its label, or null if there is none."""
    flag_exprs = (
        f"min_by(value, row_no) FILTER (WHERE label = {literal(label)}) AS {name}"
        for name, label in FLAG_LABELS.items()
    )
    return (
        extract_sheet_rows(cells, registry.FLAGS, value=as_flag)
        .groupBy("case_id")
        .agg(*to_columns(*flag_exprs))
    )


def extract_case_settings(cells: DataFrame) -> DataFrame:
    """Return one row of settings for every case in ``cells``."""
    return (
        cells.select("case_id")
        .distinct()
        .join(extract_scenario_settings(cells), "case_id", "left")
        .join(extract_forecast_flags(cells), "case_id", "left")
        .fillna(False, list(FLAG_LABELS))
        .selectExpr("*", f"{HAS_VALID_COUNTS} AS usable")
    )


def unusable_settings(cases: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the cases excluded from the scenario tables, with their missing or invalid counts."""
    return (
        cases.join(settings, "case_id", "left")
        .filter(f"NOT {HAS_VALID_COUNTS}")
        .select("case_id", "n_sims", "n_scenarios")
    )
