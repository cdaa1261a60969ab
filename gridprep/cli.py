"""Command-line interface to import workbooks and curves, export case folders, compare exports, or run a job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

import gridprep.plans
from gridprep.plans.curves.loading import (
    get_curve_table,
    load_knots,
    load_segments,
    get_quarantine_table,
)
from gridprep.plans.export.editable_runs import read_runs, write_runs
from gridprep.plans.export.inflow_comparison import INFLOW_FILE, compare_inflow_files
from gridprep.plans.export.jobs import export_selected, refresh_folders
from gridprep.plans.export.options import ExportOptions
from gridprep.plans.export.reconcile import reconcile_folders
from gridprep.plans.scenarios.assignment import DRAW_MODES
from gridprep.plans.sheets.jobs import import_workbooks
from gridprep.plans.sheets.workbook import WorkbookNames
from gridprep.session import build_session
from gridprep.sources.case_folders import case_folder
from gridprep.sources.tables import FORMAT_OPTIONS
from gridprep.streaming.costs import stream_daily_costs
from gridprep.streaming.inflows import stream_inflow_ingest
from gridprep.streaming.storage import stream_daily_storage


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all entry points that require only a session and an input folder, keyed by name."""
    jobs = [stream_daily_costs, stream_daily_storage, stream_inflow_ingest]
    for module_info in pkgutil.iter_modules(gridprep.plans.__path__, "gridprep.plans."):
        if module_info.ispkg:
            module = importlib.import_module(f"{module_info.name}.jobs")
            functions = (
                function
                for _, function in inspect.getmembers(module, inspect.isfunction)
            )
            jobs += [
                job
                for job in functions
                if job.__module__ == module.__name__ and _is_job(job)
            ]
    return {job.__name__: job for job in sorted(jobs, key=lambda job: job.__name__)}


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "folder"]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridprep", description=gridprep.__doc__)
    subparsers = parser.add_subparsers(required=True)

    import_parser = subparsers.add_parser(
        "import", help="build the input tables from exported workbook cells"
    )
    import_parser.set_defaults(command=_import)
    import_parser.add_argument("cells", help="folder that holds workbook_cells.FORMAT")
    import_parser.add_argument("folder", help="new folder of input tables")
    import_parser.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")
    import_parser.add_argument(
        "--sheets",
        nargs="+",
        default=[],
        type=_pair,
        metavar="OWN=USUAL",
        help="second names of sheets",
    )
    import_parser.add_argument(
        "--headers",
        nargs="+",
        default=[],
        type=_pair,
        metavar="SHEET.FIELD=TEXT",
        help="own headers",
    )

    curves_parser = subparsers.add_parser(
        "curves", help="load reservoir curves from surveyed knots or ready segments"
    )
    curves_parser.set_defaults(command=_load_curves)
    curves_parser.add_argument("file", help="file or folder of records")
    curves_parser.add_argument("store", help="folder of the stored curves")
    curves_parser.add_argument(
        "--segments", action="store_true", help="the records are segments, not knots"
    )
    curves_parser.add_argument("--format", choices=["csv", "json"], default="csv")

    runs_parser = subparsers.add_parser(
        "runs", help="write reservoir and line runs as CSV, for editing"
    )
    runs_parser.set_defaults(command=_write_runs)
    runs_parser.add_argument("folder", help="folder of input tables")
    runs_parser.add_argument("runs_dir", help="new folder for the runs")
    runs_parser.add_argument(
        "--curves", help="folder of stored curves, instead of the input's own"
    )

    export_parser = subparsers.add_parser(
        "export",
        help="write a folder of simulator files per case, or whatever has changed in one",
        epilog=inspect.getdoc(ExportOptions),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    export_parser.set_defaults(command=_export)
    export_parser.add_argument("folder", help="folder of input tables")
    export_parser.add_argument("out_dir", help="folder that holds the case folders")
    export_parser.add_argument(
        "--files", nargs="+", help="build only these files, changed or not"
    )
    export_parser.add_argument(
        "--names",
        nargs="+",
        default=[],
        type=_pair,
        metavar="DEFAULT=OWN",
        help="own file names",
    )
    export_parser.add_argument(
        "--curves", help="folder of stored curves, instead of the input's own"
    )
    export_parser.add_argument("--runs", help="folder of edited runs")
    for option in fields(ExportOptions):
        if option.type is bool:
            export_parser.add_argument(
                f"--{option.name.replace('_', '-')}", action="store_true"
            )
        elif option.type in (int, int | None):
            export_parser.add_argument(
                f"--{option.name.replace('_', '-')}", type=int, default=option.default
            )
    export_parser.add_argument("--random-openings", choices=DRAW_MODES)

    reconcile_parser = subparsers.add_parser(
        "reconcile", help="compare two exports byte for byte"
    )
    reconcile_parser.set_defaults(command=_reconcile)
    reconcile_parser.add_argument("actual")
    reconcile_parser.add_argument("expected")
    reconcile_parser.add_argument(
        "--relist",
        action="store_true",
        help="list the case folders instead of reading their index",
    )

    inflows_parser = subparsers.add_parser(
        "compare-inflows", help="compare the flows in two exports' inflow files"
    )
    inflows_parser.set_defaults(command=_compare_inflows)
    inflows_parser.add_argument("actual")
    inflows_parser.add_argument("expected")
    inflows_parser.add_argument(
        "out_dir",
        help="folder for the flows that were read, the differing pairs and the report",
    )
    inflows_parser.add_argument(
        "--hundredths",
        type=int,
        default=1,
        help="the difference that still counts as rounding",
    )
    inflows_parser.add_argument(
        "--name", default=INFLOW_FILE, help="the inflow file's name"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job and save its result as Parquet"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("folder", help="folder of input tables")
    run_parser.add_argument("result", help="new folder for the result")
    run_parser.add_argument(
        "--out-dir", help="folder of the job's stored tables, files and reports"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _pair(argument: str) -> tuple[str, str]:
    key, value = argument.split("=", 1)
    return key, value


def _import(arguments: argparse.Namespace) -> int:
    headers = defaultdict(dict)
    for qualified_field, header_text in arguments.headers:
        sheet, _, field = qualified_field.rpartition(".")
        headers[sheet][field] = header_text
    aliases = WorkbookNames(dict(arguments.sheets), headers)
    profile_df = import_workbooks(
        build_session(), arguments.cells, arguments.folder, arguments.format, aliases
    )
    profile_df.select("case_id", "table_name", "n_rows").distinct().groupBy(
        "table_name"
    ).sum("n_rows").show()
    return 0


def _load_curves(arguments: argparse.Namespace) -> int:
    spark = build_session()
    loader = load_segments if arguments.segments else load_knots
    loader(spark, arguments.file, arguments.store, arguments.format)
    quarantine_df = get_quarantine_table(spark, arguments.store).read()
    return _summarise_statuses(
        quarantine_df.filter(quarantine_df.source == arguments.file).selectExpr(
            "reason AS status"
        ),
        acceptable=set(),
    )


def _read_stored_curves(arguments: argparse.Namespace) -> dict[str, DataFrame]:
    return (
        {"curve_segments": get_curve_table(build_session(), arguments.curves).read()}
        if arguments.curves
        else {}
    )


def _write_runs(arguments: argparse.Namespace) -> int:
    write_runs(
        build_session(),
        arguments.folder,
        arguments.runs_dir,
        given=_read_stored_curves(arguments),
    )
    return 0


def _export(arguments: argparse.Namespace) -> int:
    spark = build_session()
    options = ExportOptions(
        **{f.name: getattr(arguments, f.name) for f in fields(ExportOptions)}
    )
    table_overrides = _read_stored_curves(arguments) | (
        read_runs(spark, arguments.runs) if arguments.runs else {}
    )
    export_kwargs = {
        "options": options,
        "file_names": dict(arguments.names),
        "given": table_overrides,
    }
    if arguments.files:
        status_df = export_selected(
            spark, arguments.folder, arguments.out_dir, arguments.files, **export_kwargs
        )
    else:
        status_df = refresh_folders(
            spark, arguments.folder, arguments.out_dir, **export_kwargs
        )
    for row in status_df.filter("status IN ('failed', 'stale')").toLocalIterator():
        print(
            f"{row.status}\t{case_folder(arguments.out_dir, row.case_id)}/{row.file_name}"
        )
    return _summarise_statuses(
        status_df, acceptable={"written", "kept", "added", "changed", "same"}
    )


def _reconcile(arguments: argparse.Namespace) -> int:
    status_df = reconcile_folders(
        build_session(), arguments.actual, arguments.expected, arguments.relist
    )
    return _summarise_statuses(status_df, acceptable={"equal"})


def _compare_inflows(arguments: argparse.Namespace) -> int:
    status_df = compare_inflow_files(
        build_session(),
        arguments.actual,
        arguments.expected,
        arguments.hundredths,
        arguments.out_dir,
        arguments.name,
    )
    return _summarise_statuses(status_df, acceptable={"agrees"})


def _summarise_statuses(status_df: DataFrame, acceptable: set[str]) -> int:
    counts = dict(status_df.groupBy("status").count().collect())
    for status, count in sorted(counts.items()):
        print(f"{status}: {count}")
    return 0 if acceptable.issuperset(counts) else 1


def _run(arguments: argparse.Namespace) -> int:
    job = discover_jobs()[arguments.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    job_kwargs = {"out_dir": arguments.out_dir} if accepts_out_dir else {}
    job(build_session(), arguments.folder, **job_kwargs).write.parquet(arguments.result)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0
