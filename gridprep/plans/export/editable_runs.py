"""Write reservoir and line runs for planners to edit, and export case files from the edited tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridprep.plans.export.folders import export_files
from gridprep.plans.export.options import DEFAULT_OPTIONS
from gridprep.plans.outages.lines import LIMIT_COLUMNS
from gridprep.plans.study import Study
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import RUN_SCHEMAS
from gridprep.sources.tables import read_table, write_table

RUN_FILES = ("reservoir_bounds.dat", "line_outage_blocks.dat")


def write_runs(
    spark: SparkSession,
    folder: str,
    runs_dir: str,
    file_format: str = "csv",
    given: Mapping[str, DataFrame] | None = None,
) -> None:
    """Write the ``reservoir_bound_runs`` and ``line_outage_runs`` tables to a new folder.

    Runs are numbered from 1 per reservoir or line, ordered by start. Planners may edit, add and delete rows.
    """
    study = Study(spark, folder, shared=True, given=given)
    for name in RUN_SCHEMAS:
        runs = getattr(study, name)
        write_table(
            runs.sortWithinPartitions(*runs.columns[:3]), runs_dir, name, file_format
        )


def read_runs(
    spark: SparkSession, runs_dir: str, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Read the tables written by ``write_runs``. The result can be passed to any export as ``given``."""
    return {
        name: read_table(spark, runs_dir, name, file_format) for name in RUN_SCHEMAS
    }


def export_runs(
    spark: SparkSession,
    folder: str,
    runs: Mapping[str, DataFrame],
    out_dir: str | None = None,
) -> DataFrame:
    """Write the reservoir and line files from edited ``runs``, and return the resulting stage and block values.

    Where runs overlap, the higher run number takes precedence. Reservoir runs are clipped to their case's
    stages. A non-operative line run has limits of 0, and manual block ranges still override all runs. If any
    file fails, the others are written before the error is raised.
    """
    study = Study(spark, folder, shared=True, given=runs)
    file_statuses = export_files(
        study, JobOutput(spark, out_dir), RUN_FILES, DEFAULT_OPTIONS
    )
    if failed := file_statuses.filter("status = 'failed'").first():
        raise ValueError(
            f"Case {failed.case_id} got no {failed.file_name}; the report lists every such file"
        )
    reservoir_stages = study.run_bounds.selectExpr(
        "case_id",
        "'reservoir' AS kind",
        "plant AS name",
        "stage AS period_no",
        "vol_min",
        "vol_max",
    )
    line_blocks = study.line_outage_blocks.selectExpr(
        "case_id",
        "'line' AS kind",
        "line_name AS name",
        "block AS period_no",
        *LIMIT_COLUMNS,
        "operative",
        "origin",
    )
    return reservoir_stages.unionByName(line_blocks, allowMissingColumns=True)
