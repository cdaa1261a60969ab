"""Job entry points for processing raw workbook cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridprep.plans.sheets import extraction, outage_editions, settings, workbook
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import SCHEMAS
from gridprep.sources.stored_table import Folders, StoredTable
from gridprep.sources.tables import read_table
from gridprep.sources.workspace import materialize

# Part of the cell table's storage layout: changing it requires reloading the cells into a new table.
CELL_PARTITIONING = Folders.by_case(16)


def cell_table(spark: SparkSession, out_dir: str | None) -> StoredTable:
    """Return the table that ``ingest_sheet_cells`` writes to ``out_dir``; see ``StoredTable.read_case``."""
    schema = StructType.fromDDL(SCHEMAS["sheet_cells"])
    return JobOutput(spark, out_dir).table(
        "sheet_cells", schema, ["case_id"], CELL_PARTITIONING
    )


def ingest_sheet_cells(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest the non-empty cells of a Parquet, CSV or JSON export and return a profile of each sheet.

    Stored cells are overwritten for the cases in the export; other cases are unchanged.
    """
    cells = read_table(spark, folder, "sheet_cells", file_format)
    stored_cells = cell_table(spark, out_dir).replace(
        cells.filter(extraction.IS_FILLED).distinct(), cells
    )
    empty_cells = cells.filter(f"NOT {extraction.IS_FILLED}").distinct()
    return extraction.profile_sheets(stored_cells.unionByName(empty_cells))


def import_workbooks(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
    aliases: workbook.WorkbookNames = workbook.DEFAULT_ALIASES,
) -> DataFrame:
    """Build a new folder of typed input tables from ``workbook_cells``, and profile their fields.

    Missing headers and unparseable cells produce nulls and are reported in that folder.
    """
    output = JobOutput(spark, out_dir)
    cells = read_table(spark, folder, "workbook_cells", file_format)
    return workbook.profile_fields(
        workbook.import_cells(cells, output.folder, output, aliases)
    )


def extract_sheet_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the rows of every registered table, using the alias if a case lacks the canonical sheet."""
    return extraction.extract_table_rows(Study(spark, folder).cells)


def infer_sheet_layouts(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Infer the layouts of unregistered sheets and insert new ones into ``sheet_layouts``."""
    layouts = materialize(extraction.infer_layouts(Study(spark, folder).cells))
    layout_table = JobOutput(spark, out_dir).table(
        "sheet_layouts", layouts.schema, ["case_id", "sheet"]
    )
    layout_table.insert_new(layouts)
    return layouts


def case_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row of simulation settings and forecast flags per case."""
    return settings.extract_case_settings(Study(spark, folder).cells)


def outage_sheet_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the five manually edited outage sheets into one typed table."""
    return outage_editions.extract_outage_rows(Study(spark, folder).cells)


def outage_sheet_merge(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite stored outage sheets with each case's incoming versions and return the updated table.

    If ``plant_outages`` does not exist yet, it is first seeded from the typed overrides.
    """
    study = Study(spark, folder)
    seed_rows = outage_editions.outages_from_overrides(study.date_overrides).selectExpr(
        "*", "'old' AS edition"
    )
    table = JobOutput(spark, out_dir).table(
        "plant_outages", seed_rows.schema, ["case_id", "sheet"]
    )
    if table.is_new():
        table.replace(seed_rows)
    incoming_rows = outage_editions.extract_outage_rows(study.cells).selectExpr(
        "*", "'new' AS edition"
    )
    table.replace(incoming_rows, outage_editions.find_delivered_sheets(study.cells))
    return table.read()
