"""Entry points that export case folders: all files, a selection, or a single file."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.export.calendar_files import HOUR_INDEX_FILE
from gridprep.plans.export.case_files import (
    ALL_FILES,
    CATALOG_FILES,
    WATER_RULE_FILES,
    CaseFileBuilder,
)
from gridprep.plans.export.folders import export_files
from gridprep.plans.export.options import DEFAULT_OPTIONS, ExportOptions
from gridprep.plans.export.pages import write_and_number_lines
from gridprep.plans.sheets.workbook import WorkbookNames, import_cells
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.tables import read_table
from gridprep.sources.workspace import new_scratch_folder

logger = logging.getLogger(__name__)

# Sheet and file names commonly used by Spanish-speaking teams; the defaults for ``export_from_workbooks``.
SPANISH_SHEET_NAMES = WorkbookNames(
    second_names={"RiegoA": "ConvenioA", "RiegoB": "ConvenioB"}
)
SPANISH_FILE_NAMES = {
    "stage_calendar.dat": "etapas.dat",
    "block_demand.dat": "demanda.dat",
    "block_inflows.dat": "caudales.dat",
    "agreement_a.dat": "riego_a.dat",
    HOUR_INDEX_FILE: "horas.csv",
}


def export_all(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
    file_names: Mapping[str, str] | None = None,
    given: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Export the full set of simulator files for every case that has stages.

    Returns the completed files and their row counts. Rejected cases, unknown names and files that cannot
    be built from their case's values are reported without failing the job; any other failure is raised
    at the end. Reruns are idempotent: they skip completed files and produce identical bytes. ``file_names``
    renames output files, and ``given`` supplies tables, such as stored curves or edited runs, as in ``Study``.
    """
    study = Study(spark, folder, shared=True, given=given)
    exported = export_files(study, JobOutput(spark, out_dir), None, options, file_names)
    return exported.filter("status = 'written'").select(
        "case_id", "file_name", "n_rows"
    )


def refresh_folders(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    options: ExportOptions = DEFAULT_OPTIONS,
    file_names: Mapping[str, str] | None = None,
    given: Mapping[str, DataFrame] | None = None,
    on_stale: Callable[[str], None] | None = None,
) -> DataFrame:
    """Incrementally update existing case folders to match a full export.

    Uses the manifest to rebuild only files that have changed inputs, are missing, were edited or previously failed.
    Returns each file's ``status``: 'added', 'changed' or 'same', with ``n_rows``; 'failed'; or, if a full export
    would not produce it, 'removed' once ``on_stale`` has cleaned it up and 'stale' until then.
    ``inputs_changed`` indicates whether any of the case's input rows changed since the last full export.
    """
    study = Study(spark, folder, shared=True, given=given)
    exported = export_files(
        study, JobOutput(spark, out_dir), None, options, file_names, on_stale
    )
    return exported.filter("status <> 'kept'").selectExpr(
        "case_id",
        "file_name",
        "inputs_changed",
        "nvl(change, status) AS status",
        "n_rows",
    )


def export_selected(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    requested: Collection[str],
    options: ExportOptions = DEFAULT_OPTIONS,
    file_names: Mapping[str, str] | None = None,
    given: Mapping[str, DataFrame] | None = None,
    on_stale: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild the ``requested`` files and the hour index in new or existing case folders.

    Files are requested by default name, with or without '.dat'; unknown names are ignored. See ``export_files``
    for the returned statuses, and for ``on_stale``, which cleans up optional files that have become empty.
    """
    name_by_alias = {
        alias: name for name in ALL_FILES for alias in (name, name.removesuffix(".dat"))
    }
    for unknown_name in sorted(set(requested) - name_by_alias.keys()):
        logger.warning(
            "Ignoring the request for %s: there is no such file", unknown_name
        )
    selected = {HOUR_INDEX_FILE, *map(name_by_alias.get, requested)}
    names = [name for name in ALL_FILES if name in selected]
    study = Study(spark, folder, shared=True, given=given)
    exported = export_files(
        study, JobOutput(spark, out_dir), names, options, file_names, on_stale
    )
    return exported.filter("status <> 'removed'").select(
        "case_id", "file_name", "status", "n_rows"
    )


def export_from_workbooks(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    options: ExportOptions = DEFAULT_OPTIONS,
    file_names: Mapping[str, str] = SPANISH_FILE_NAMES,
    sheet_names: WorkbookNames = SPANISH_SHEET_NAMES,
    curves: DataFrame | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Import raw workbook cells and export complete simulator folders, using the caller's sheet and file names.

    ``folder`` must contain ``workbook_cells`` and, unless ``curves`` is provided, ``curve_segments``. Returns the
    written files, as ``export_all`` does, plus their default names. Also reports missing headers, unparseable
    cells and workbooks that produce no folder.
    """
    output = JobOutput(spark, out_dir)
    staging_dir = new_scratch_folder(spark)
    cells = read_table(spark, folder, "workbook_cells", file_format)
    import_cells(cells, staging_dir, output, sheet_names)
    given = {
        "curve_segments": (
            read_table(spark, folder, "curve_segments") if curves is None else curves
        )
    }
    study = Study(spark, staging_dir, shared=True, given=given)
    exported = export_files(study, output, None, options, file_names)
    output.report(
        "cases_without_folder",
        cells.select("case_id").distinct().join(study.cases, "case_id", "left_anti"),
    )
    return exported.filter("status = 'written'").select(
        "case_id", "default_name", "file_name", "n_rows"
    )


def _export_numbered_lines(
    study: Study,
    names: Collection[str],
    cases: DataFrame,
    out_dir: str | None,
    options: ExportOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the files for ``cases`` and return their numbered data lines, with ``file_name`` if there are several."""
    files = {name: CaseFileBuilder(study, options).text_file(name) for name in names}
    lines = write_and_number_lines(files, cases, JobOutput(study.spark, out_dir))
    return lines if len(names) > 1 else lines.drop("file_name")


def file_lines(
    spark: SparkSession, folder: str, names: Collection[str], out_dir: str | None = None
) -> DataFrame:
    """Write the named '.dat' files for every case that has stages, and return their numbered data lines."""
    study = Study(spark, folder, shared=True)
    return _export_numbered_lines(study, names, study.cases, out_dir)


def stage_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's stage calendar as fixed-width text."""
    return file_lines(spark, folder, ["stage_calendar.dat"], out_dir)


def demand_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's block demand, listing buses without demand last."""
    return file_lines(spark, folder, ["block_demand.dat"], out_dir)


def inflow_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's block inflows, with all scenarios on one line."""
    return file_lines(spark, folder, ["block_inflows.dat"], out_dir)


def cost_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's stage costs, in catalog order."""
    return file_lines(spark, folder, ["stage_costs.dat"], out_dir)


def line_outage_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's line outages, in catalog order."""
    return file_lines(spark, folder, ["line_outage_blocks.dat"], out_dir)


def plant_outage_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's plant outages, followed by its shortage limits."""
    return file_lines(spark, folder, ["plant_outage_blocks.dat"], out_dir)


def opening_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the simulation openings for cases with valid settings."""
    study = Study(spark, folder, shared=True)
    return _export_numbered_lines(
        study,
        ["simulation_openings.dat"],
        study.usable_stages.filter("stage = 1"),
        out_dir,
    )


def catalog_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's block, bus, line and battery catalogs, keyed by ``file_name``."""
    return file_lines(spark, folder, CATALOG_FILES, out_dir)


def water_rule_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's five water rule files, keyed by ``file_name``, skipping those without rows."""
    return file_lines(spark, folder, WATER_RULE_FILES, out_dir)


def reservoir_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each case's reservoir bounds and soft minimums, keyed by ``file_name``."""
    return file_lines(
        spark, folder, ["reservoir_bounds.dat", "soft_minimums.dat"], out_dir
    )


def scenario_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the scenario index and shared openings of cases with valid settings, keyed by ``file_name``."""
    study = Study(spark, folder, shared=True)
    cases = study.usable_stages.filter("stage = 1")
    return _export_numbered_lines(
        study, ["scenario_index.dat", "shared_openings.dat"], cases, out_dir
    )


def plant_file_lines(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    single_bus: bool = False,
) -> DataFrame:
    """Write and return the plant catalog, including reservoir volumes, for every case that has one."""
    study = Study(spark, folder)
    cases = study.plants.select("case_id").distinct()
    return _export_numbered_lines(
        study,
        ["plant_config.dat"],
        cases,
        out_dir,
        ExportOptions(single_bus=single_bus),
    )


def agreement_file_lines(
    spark: SparkSession, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return, by ``file_name``, the irrigation agreements of every case that has any."""
    study = Study(spark, folder)
    return _export_numbered_lines(
        study,
        ["agreement_a.dat", "agreement_b.dat"],
        study.cells.select("case_id").distinct(),
        out_dir,
    )
