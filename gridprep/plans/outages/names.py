"""Check the names referenced by overrides and block ranges against their catalogs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridprep.functions.sql import to_columns, matching_labels, literal, map_lookup
from gridprep.plans.catalogs.entities import IS_RESERVOIR

IS_UNKNOWN = "status = 'unknown'"

# The catalog each sheet's names are checked against. Unlisted sheets default to the plants catalog.
_CATALOG_BY_SHEET = {"line": "lines", "reservoir": "reservoirs", "soft": "reservoirs"}


def get_name_references(df: DataFrame, origin: str) -> DataFrame:
    """Return the entity names that ``df`` references, tagged with the source table name ``origin``."""
    named_rows = df.filter("entity IS NOT NULL")
    return named_rows.selectExpr(
        "case_id", f"{literal(origin)} AS origin", "sheet", "seq", "entity"
    )


def get_plant_catalog_entries(plants: DataFrame) -> DataFrame:
    """Return the entries of the plants and reservoirs catalogs."""
    catalogs = matching_labels({"plants": "true", "reservoirs": IS_RESERVOIR})
    return plants.selectExpr(
        "case_id", f"explode({catalogs}) AS catalog", "plant AS entity", "seq"
    )


def get_line_catalog_entries(grid_lines: DataFrame) -> DataFrame:
    """Return the entries of the lines catalog, excluding lines with null fields."""
    return grid_lines.dropna().selectExpr(
        "case_id", "'lines' AS catalog", "line_name AS entity", "seq"
    )


def checked_names(references: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Return one row per name and referencing sheet, with its match count and status in that sheet's catalog."""
    catalog_keys = ["case_id", "catalog", "entity"]
    reference_keys = ["case_id", "origin", "sheet", "entity"]
    match_counts = catalog_entries.groupBy(*catalog_keys).agg(
        *to_columns("count(*) AS n_matches", "min(seq) AS catalog_seq")
    )
    status_expr = (
        "CASE n_matches WHEN 0 THEN 'unknown' WHEN 1 THEN 'known' ELSE 'ambiguous' END"
    )
    return (
        references.groupBy(*reference_keys)
        .agg(*to_columns("count(*) AS n_rows", "min(seq) AS first_seq"))
        .withColumn(
            "catalog", expr(f"nvl({map_lookup('sheet', _CATALOG_BY_SHEET)}, 'plants')")
        )
        .join(match_counts, catalog_keys, "left")
        .fillna({"n_matches": 0})
        .selectExpr(
            *reference_keys,
            "n_rows",
            "first_seq",
            "n_matches",
            "catalog_seq",
            f"{status_expr} AS status",
        )
    )
