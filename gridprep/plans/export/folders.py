"""Incrementally export case folders: find pending files, build and write them, and report each file's status.

Files are built concurrently and written in a few batches, each of which is then recorded in the manifest.
An interrupted run therefore loses only the batch in progress.
"""

import hashlib
import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gridprep.functions.sql import to_columns, literal, is_in, map_lookup
from gridprep.operators.joins import make_case_filter
from gridprep.plans.export import isolation
from gridprep.plans.export.case_files import (
    ALL_FILES,
    FILE_BATCHES,
    WATER_RULE_FILES,
    CaseFileBuilder,
)
from gridprep.plans.export.manifest import (
    WHOLE_CASE_KEY,
    Manifest,
    get_shared_input_fingerprints,
    compute_input_digests,
)
from gridprep.plans.export.options import ExportOptions
from gridprep.plans.export.pages import PageTable, write_pages
from gridprep.plans.sheets.registry import OUTAGE_SHEETS
from gridprep.plans.study import Study
from gridprep.plans.water import agreements, rules
from gridprep.session import COMPACT_PLAN_SETTINGS, running_together, unless_set
from gridprep.sources.case_folders import (
    FILE_KEY,
    Batches,
    case_folder,
    list_files_for_cases,
)
from gridprep.sources.filesystem import open_filesystem
from gridprep.sources.output import JobOutput
from gridprep.sources.workspace import materialize

logger = logging.getLogger(__name__)

# For each file, the (table, sheet) pairs whose entity names are looked up in a catalog.
_REFERENCE_SHEETS_BY_FILE = {
    "stage_costs.dat": [("date_overrides", "cost")],
    "reservoir_bounds.dat": [("date_overrides", "reservoir")],
    "soft_minimums.dat": [("date_overrides", "soft")],
    "line_outage_blocks.dat": [("date_overrides", "line"), ("block_ranges", "line")],
    "plant_outage_blocks.dat": [
        ("block_ranges", "plant"),
        *(("date_overrides", sheet) for sheet in OUTAGE_SHEETS),
    ],
}
_SCENARIO_FILES = (
    "scenario_index.dat",
    "simulation_openings.dat",
    "shared_openings.dat",
)

_OUTCOME_COLUMN_TYPES = {"error": "string", "n_rows": "bigint", "differs": "boolean"}


def export_files(
    study: Study,
    output: JobOutput,
    names: Collection[str] | None,
    options: ExportOptions,
    file_names: Mapping[str, str] | None = None,
    on_stale: Callable[[str], None] | None = None,
) -> DataFrame:
    """Export files for every case with stages: rebuild ``names``, or all missing and outdated files if it is None.

    Returns one row per case and file with its ``default_name``, its ``file_name`` on disk (which ``file_names``
    can override) and its ``status``:

    - 'written': includes ``n_rows`` and a ``change`` of 'added', 'changed' or 'same'. ``rebuilt`` indicates whether
      this run built the file. A file whose content is unchanged is not overwritten.
    - 'failed': the case has values that are invalid for this file. Any existing file is left unchanged.
    - 'kept': the file was not requested.
    - 'stale': the file is optional and its case no longer has rows or, when ``names`` is None, its case no longer
      has stages. This library only deletes files it created in the same run, so cleanup is up to the caller:
      ``on_stale`` is called in Spark tasks with each stale file's URI, possibly twice. If the file no longer
      exists afterwards, its status is 'removed'.

    When ``names`` is None, ``inputs_changed`` indicates whether any row of the case changed since the last full export.
    Invalid input and failed, stale and removed files are reported. Errors that are not specific to a case, such as
    an unreadable table, a lost cluster or a full disk, are raised after all other work has finished.
    """
    with unless_set(study.spark, COMPACT_PLAN_SETTINGS):
        return _ExportRun(
            study, output, names, options, _resolve_file_names(file_names or {})
        ).run(on_stale)


class _ExportRun:
    """A single run of ``export_files``. ``errors`` collects exceptions, keyed by the file or report that failed."""

    def __init__(
        self,
        study: Study,
        output: JobOutput,
        names: Collection[str] | None,
        options: ExportOptions,
        resolved_names: dict,
    ):
        self.given = study
        self.study = isolation.sanitize_study(study, options)
        self.output = output
        self.options = options
        self.on_disk = resolved_names
        self.is_whole = names is None
        self.names = ALL_FILES if names is None else names
        self.built = [
            name
            for name in self.names
            if not (options.omit_water_rules and name in WATER_RULE_FILES)
        ]
        self.manifest = Manifest(output)
        self.errors: dict[str, Exception] = {}

    def run(self, on_stale: Callable[[str], None] | None) -> DataFrame:
        file_states = self._survey()
        files = self._statuses(file_states, self._build_and_write(file_states))
        if on_stale:
            files = files.mapInArrow(
                partial(_handle_stale_files, on_stale), files.schema
            )
        files = materialize(files)
        self._report(files)
        if self.errors:
            raise ExceptionGroup(
                f"Everything is written except {', '.join(self.errors)}",
                list(self.errors.values()),
            )
        if not (
            changed_cases := file_states.filter(
                f"file_name = '{WHOLE_CASE_KEY}' AND NOT same_inputs"
            )
        ).isEmpty():
            self.manifest.record(changed_cases)
        self.manifest.tidy()
        return files.drop("error", "path", "is_refused")

    def _survey(self) -> DataFrame:
        """Return each case file's on-disk state and whether it is requested (``due``) and needs a build (``pending``)."""
        cases = self.study.cases
        try:
            digests = compute_input_digests(self.given, self.built, self.is_whole)
            return self._compared(
                cases,
                digests,
                get_shared_input_fingerprints(self.given, self.built, self.options),
            )
        except (PySparkException, Py4JJavaError) as error:
            logger.error(
                "Cannot read all input, so no file counts as finished", exc_info=error
            )
            self.errors["the manifest"] = error
            return self._compared(cases, None, {})

    def _compared(
        self,
        cases: DataFrame,
        digests: DataFrame | None,
        shared_fingerprints: Mapping[str, str],
    ) -> DataFrame:
        records = self.manifest.records()
        cases_to_list = (
            cases.select("case_id").union(records.select("case_id"))
            if self.is_whole
            else cases
        )
        requested_files = cases.selectExpr(
            "case_id", f"explode({literal(self.names)}) AS default_name", "true AS due"
        )
        by_default_name = [
            requested_files.selectExpr(
                "*", "bigint(NULL) AS digest", "string(NULL) AS refusal"
            )
        ]
        if digests is not None:
            rejected_files = isolation.find_rejected_files(
                self.given, self.built, self.options
            )
            by_default_name += [
                digests,
                rejected_files.withColumnRenamed("error", "refusal"),
            ]
        file_name_expr = f"nvl({map_lookup('default_name', self.on_disk)}, default_name) AS file_name"
        file_metadata = _union_by_name(
            _union_by_name(*by_default_name).selectExpr(
                "* EXCEPT (default_name)", file_name_expr
            ),
            records.selectExpr(
                *FILE_KEY,
                "inputs AS old_inputs",
                "n_rows",
                "size AS old_size",
                "modified AS old_modified",
            ),
            list_files_for_cases(cases_to_list, self.output.folder),
        )
        salts = {
            self.on_disk[name]: hashlib.sha256(text.encode()).hexdigest()[:16]
            for name, text in shared_fingerprints.items()
        }
        salt = map_lookup(
            "file_name",
            {
                WHOLE_CASE_KEY: "" if self.is_whole and digests is not None else None,
                **salts,
            },
        )
        is_unmodified = (
            "n_rows IS NULL OR size <=> old_size AND modified <=> old_modified"
        )
        is_enabled = is_in("file_name", map(self.on_disk.get, self.built))
        return materialize(
            file_metadata.groupBy(*FILE_KEY)
            .agg(
                *to_columns(
                    *(
                        f"max({column}) AS {column}"
                        for column in file_metadata.drop(*FILE_KEY).columns
                    )
                )
            )
            .selectExpr("*", f"nvl2({salt}, xxhash64({salt}, digest), NULL) AS inputs")
            .filter(f"file_name <> '{WHOLE_CASE_KEY}' OR inputs IS NOT NULL")
            .selectExpr("*", "nvl(inputs = old_inputs, false) AS same_inputs")
            .selectExpr(
                "*",
                f"due AND {is_enabled} AND same_inputs AND ({is_unmodified}) AS finished",
            )
            .selectExpr(
                "*",
                f"nvl(due AND {is_enabled} AND refusal IS NULL AND NOT finished, false) AS pending",
            )
        )

    def _build_and_write(self, file_states: DataFrame) -> list[DataFrame]:
        """Build and write the pending files and save the input reports. Return DataFrames of per-file outcomes."""
        pending_names_agg = expr("collect_list(IF(pending, file_name, NULL)) AS own")
        pending_by_case = (
            file_states.filter("due").groupBy("case_id").agg(pending_names_agg)
        )
        # explode_outer yields a null for cases with no pending files.
        pending_names = {
            name
            for (name,) in pending_by_case.selectExpr("explode_outer(own)")
            .distinct()
            .collect()
        }
        pending_batches = [
            [name for name in names if self.on_disk[name] in pending_names]
            for names in FILE_BATCHES
        ]
        pending_files, study = (
            file_states.filter("pending").select(*FILE_KEY, "inputs"),
            self.study,
        )
        if None in pending_names and any(pending_batches):
            study = study.narrowed(
                make_case_filter(pending_files.select("case_id").distinct())
            )
        reports = _get_input_reports(self.study, self.built)

        def build(name: str) -> None:
            if name in reports:
                self.output.report(name, reports[name]())
            else:
                pages.add(
                    self.on_disk[name],
                    CaseFileBuilder(study, self.options).text_file(name),
                )

        build_order = [*(name for names in pending_batches for name in names), *reports]
        with PageTable(self.output.spark) as pages, running_together(
            self.output.spark, build, build_order
        ) as futures:
            outcomes = [
                df
                for names in pending_batches
                for df in self._write_round(names, futures, pages, pending_files)
            ]
        self.errors |= {
            name: error for name in reports if (error := futures[name].exception())
        }
        return outcomes

    def _write_round(
        self,
        names: Collection[str],
        futures: Mapping[str, Future],
        pages: PageTable,
        pending_files: DataFrame,
    ) -> list[DataFrame]:
        self.errors |= {
            name: error for name in names if (error := futures[name].exception())
        }
        ready_names = [self.on_disk[name] for name in names if name not in self.errors]
        outcomes = []
        try:
            if ready_names:
                written = write_pages(
                    *pages.framed(ready_names, pending_files), self.output
                )
                attempted = pending_files.filter(is_in("file_name", ready_names)).join(
                    written, FILE_KEY, "left"
                )
                self.manifest.record(attempted.filter("error IS NULL"))
                outcomes.append(written)
        except (PySparkException, Py4JJavaError, OSError) as error:
            self.errors = dict.fromkeys(names, error) | self.errors
        for name in self.errors.keys() & names:
            logger.error("Cannot write %s", name, exc_info=self.errors[name])
            failed = pending_files.filter(is_in("file_name", [self.on_disk[name]]))
            outcomes.append(failed.withColumn("error", lit(str(self.errors[name]))))
        return outcomes

    def _statuses(self, file_states: DataFrame, outcomes: list[DataFrame]) -> DataFrame:
        null_columns = (
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _OUTCOME_COLUMN_TYPES.items()
        )
        all_outcomes = _union_by_name(
            file_states.limit(0).selectExpr(*FILE_KEY, *null_columns), *outcomes
        ).select(*FILE_KEY, *_OUTCOME_COLUMN_TYPES)
        input_changes = file_states.filter(
            f"file_name = '{WHOLE_CASE_KEY}'"
        ).selectExpr("case_id", "NOT same_inputs AS inputs_changed")
        was_exported = f"{self.is_whole} AND old_size IS NOT NULL AND {is_in('file_name', self.on_disk.values())}"
        status = f"""CASE WHEN error IS NOT NULL OR due AND refusal IS NOT NULL THEN 'failed'
            WHEN n_shown IS NOT NULL THEN 'written'
            WHEN size IS NOT NULL THEN IF(due OR {was_exported}, 'stale', 'kept') END"""
        change = "CASE WHEN size IS NULL THEN 'added' WHEN differs THEN 'changed' ELSE 'same' END"
        return (
            file_states.join(
                all_outcomes.withColumnRenamed("n_rows", "n_built"), FILE_KEY, "left"
            )
            .selectExpr("*", "IF(finished, n_rows, n_built) AS n_shown")
            .selectExpr("*", f"{status} AS status")
            .filter("status IS NOT NULL")
            .join(input_changes, "case_id", "left")
            .selectExpr(
                "case_id",
                f"{map_lookup('file_name', {resolved_name: name for name, resolved_name in self.on_disk.items()})} AS default_name",
                "file_name",
                "status",
                "IF(status = 'written', n_shown, NULL) AS n_rows",
                f"IF(status = 'written', {change}, NULL) AS change",
                "pending AS rebuilt",
                "inputs_changed",
                "nvl(error, refusal) AS error",
                "refusal IS NOT NULL AS is_refused",
                f"concat({literal(case_folder(self.output.folder, ''))}, case_id, '/', file_name) AS path",
            )
        )

    def _report(self, files: DataFrame) -> None:
        files_to_report = files.filter("status IN ('failed', 'stale', 'removed')")
        self.output.report(
            "failed_or_stale_files",
            files_to_report.select(*FILE_KEY, "status", "error", "path"),
        )
        is_write_failure = f"status = 'failed' AND NOT is_refused AND NOT {is_in('default_name', self.errors)}"
        if failure := files_to_report.filter(is_write_failure).first():
            self.errors[failure.path] = OSError(
                f"Cannot write {failure.path}: {failure.error}"
            )


def _resolve_file_names(file_names: Mapping[str, str]) -> dict[str, str]:
    resolved_names = {name: file_names.get(name, name) for name in ALL_FILES}
    if unknown := file_names.keys() - resolved_names.keys():
        raise ValueError(f"No such case files: {sorted(unknown)}")
    if len({WHOLE_CASE_KEY, *resolved_names.values()}) <= len(resolved_names):
        raise ValueError("Two files would have the same name, or one would have none")
    return resolved_names


def _get_input_reports(
    study: Study, files: Collection[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return report builders for the inputs that ``files`` read, so that no table is read only for validation."""
    reports = {"rejected_cases": lambda: study.rejected_cases}
    if sheets := [
        sheet for name in files for sheet in _REFERENCE_SHEETS_BY_FILE.get(name, [])
    ]:
        reports["unknown_names"] = lambda: study.unknown_names(sheets)
    if any(name in files for name in _SCENARIO_FILES):
        reports["unusable_settings"] = lambda: study.unusable_settings
    if "seepage_curves.dat" in files:
        reports["unknown_seepage_names"] = lambda: rules.unknown_seepage_names(
            study.cells, study.plants
        )
    if "agreement_b.dat" in files:
        reports["unreadable_agreement_values"] = (
            lambda: agreements.find_unparseable_values(
                study.cells, agreements.SECOND_AGREEMENT
            )
        )
    return reports


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _handle_stale_files(on_stale: Callable[[str], None], batches: Batches) -> Batches:
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["status"] == "stale":
                on_stale(row["path"])
                filesystem, path = open_filesystem(row["path"])
                row["status"] = (
                    "stale" if filesystem.get_file_info(path).is_file else "removed"
                )
        yield pa.RecordBatch.from_pylist(rows, batch.schema)
