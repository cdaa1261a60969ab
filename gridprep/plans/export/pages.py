"""Represent text files as tables of pages so they can be sorted and written across the cluster.

A page is a small chunk of consecutive lines, with sort keys that give its position in the file. Nulls sort
first, which puts a file's header before its sections and a section's heading before its rows. Lines
that start with '#' are comments.

A page stores its lines as ``runs``: line prefixes (``starts``) that share a suffix (``ending``). Text repeated
on many lines is therefore stored and sorted once, and expanded only by the task that writes it.

Each file's rows are grouped into pages by a separate job and stored in a shared ``PageTable``. Headers and
headings include counts, so they are generated afterwards from that table, for all its files at once.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from gridprep.functions.sql import array_of, to_columns, literal, is_in
from gridprep.operators.joins import lookup_join, get_parallelism
from gridprep.operators.ordering import with_row_number
from gridprep.sources.case_folders import FILE_KEY, raise_on_error, write_case_files
from gridprep.sources.output import JobOutput
from gridprep.sources.workspace import (
    materialize,
    new_scratch_folder,
    remove_scratch_folder,
)

# Maximum number of consecutive values of the leading sort key per page. A page covers fewer values
# if its lines would otherwise exceed PAGE_BYTES.
KEYS_PER_PAGE = 256
PAGE_BYTES = 32 << 10

# Pages compress so well that Parquet's size limit alone would allow row groups that are too large once decompressed.
PAGES_PER_ROW_GROUP = 512

_SORT_KEY_TYPES = {"part": "int", "rank": "bigint", "name": "string", "page": "bigint"}
_PAGE_LINES_EXPR = "flatten(transform(runs, run -> IF(run.ending = '', run.starts, transform(run.starts, s -> s || run.ending))))"
_PAGE_TEXT_EXPR = rf"array_join({_PAGE_LINES_EXPR}, '\n') AS line_text"


@dataclass(frozen=True)
class SectionLayout:
    """Defines how a file's rows are grouped into sections.

    Sections are ordered by ``part``, ``rank`` and ``name``. Their ``heading`` lines may reference ``part``, the
    ``shown`` columns (constant within a section), ``n_printed`` and the file's ``facts``. Each entry in ``titles``
    is written at the start of its part, even if the part is empty.
    """

    heading: Sequence[str] = ()
    shown: Sequence[str] = ()
    part: str = "0"
    rank: str = "0"
    name: str = "''"
    titles: Mapping[int, str] = field(default_factory=dict)


SINGLE_SECTION = SectionLayout()


@dataclass(frozen=True)
class FileTemplate:
    """A file's header and section layout, and the ``counts`` and ``facts`` columns they may reference."""

    header: Sequence[str]
    sections: SectionLayout
    counts: Sequence[str]
    facts: Sequence[str]
    optional: bool


@dataclass(frozen=True)
class TextFile:
    """A per-case text file: its data pages plus any per-case facts rows (``body``), and its template (``frame``)."""

    body: DataFrame
    frame: FileTemplate


def format_comment(text: str) -> str:
    """Return a comment line as a SQL literal. The simulator skips lines by position, so never add or omit one."""
    return literal(f"# {text}")


def text_file(
    df: DataFrame,
    header: Sequence[str],
    detail: Sequence[str] | str,
    order: Sequence[str],
    sections: SectionLayout = SINGLE_SECTION,
    counts: Mapping[str, str] | None = None,
    facts: DataFrame | None = None,
    optional: bool = False,
    ending: str | None = None,
    line_bytes: str = "1",
) -> TextFile:
    """Define a file that is written for every case or, if ``optional``, only for cases with rows.

    Each row emits its non-null ``detail`` lines, sorted by the integer keys in ``order``. If ``ending`` is
    set, ``detail`` is an array of line prefixes that share that suffix. For files with potentially long lines,
    pass the estimated line size as ``line_bytes``; it must not decrease within a section.

    The ``header`` lines may reference ``n_sections`` and the per-case sums defined in ``counts``, where
    ``n_rows`` defaults to the row count. The header and headings may also reference ``facts``: extra integer
    columns per case, which default to 0 and are never joined to the data rows.
    """
    # Rows are sorted and copied when collected into a page, so each stores its text in the flattest type possible.
    sorted_runs = f"sort_array(collect_list(struct({', '.join(order)}, run))).run"
    if ending:
        run = _run_struct_sql(detail, ending)
        first_line = "run.starts[0]"
        runs = sorted_runs
    elif len(detail) == 1:
        run = detail[0]
        first_line = "run"
        runs = _single_run_sql(sorted_runs)
    else:
        run = array_of(detail)
        first_line = "run[0]"
        runs = _single_run_sql(f"flatten({sorted_runs})")
    counts = {
        "n_rows": "1",
        "n_printed": f"int({first_line} IS NOT NULL)",
        **(counts or {}),
    }
    keys_per_page = f"greatest(least({PAGE_BYTES} div greatest({line_bytes}, 1), {KEYS_PER_PAGE}), 1)"
    sort_exprs = (
        sections.part,
        sections.rank,
        sections.name,
        f"{order[0]} - pmod({order[0]}, {keys_per_page})",
    )
    sort_keys = (
        f"CAST({expr} AS {dtype}) AS {name}"
        for expr, (name, dtype) in zip(sort_exprs, _SORT_KEY_TYPES.items(), strict=True)
    )
    body = (
        df.selectExpr("*", *sort_keys, f"{run} AS run")
        .groupBy("case_id", *_SORT_KEY_TYPES, *sections.shown)
        .agg(
            *to_columns(
                f"{runs} AS runs",
                *(f"sum({expr}) AS {name}" for name, expr in counts.items()),
            )
        )
    )
    if facts is not None:
        body = body.unionByName(facts, allowMissingColumns=True)
    fact_cols = [] if facts is None else facts.drop("case_id").columns
    return TextFile(
        body, FileTemplate(header, sections, list(counts), fact_cols, optional)
    )


class PageTable:
    """Stages the pages of several files in a new scratch folder, which is removed when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_folder(spark)
        self._files: dict[str, tuple[FileTemplate, StructType]] = {}

    def __enter__(self) -> "PageTable":
        return self

    def __exit__(self, *_: object) -> None:
        remove_scratch_folder(self._spark, self._folder)

    def add(self, file_name: str, file: TextFile) -> None:
        """Compute and store a file's data pages. Safe to call from multiple threads."""
        pages = file.body.withColumn("file_name", lit(file_name))
        pages.write.option(
            "parquet.block.row.count.limit", PAGES_PER_ROW_GROUP
        ).parquet(self._folder_of(file_name))
        self._files[file_name] = file.frame, pages.schema

    def framed(
        self, file_names: Iterable[str], requested: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Add headers and headings to the named files for the ``requested`` (``case_id``, ``file_name``) pairs.

        Returns all pages globally sorted, including those of cases that were not requested, and ``n_rows`` for
        each requested file that should be written.
        """
        templates = {name: self._files[name][0] for name in file_names}
        fields = {
            column.name: column for name in templates for column in self._files[name][1]
        }
        staged = self._spark.read.schema(StructType(list(fields.values()))).parquet(
            *map(self._folder_of, templates)
        )
        count_cols = _flatten_distinct(
            template.counts for template in templates.values()
        )
        facts = staged.filter("part IS NULL").select(
            *FILE_KEY,
            *_flatten_distinct(template.facts for template in templates.values()),
        )
        body = staged.filter("part IS NOT NULL")
        sums = to_columns(*(f"sum({name}) AS {name}" for name in count_cols))
        heading_cols = _flatten_distinct(
            template.sections.shown for template in templates.values()
        )
        sections = body.groupBy(*FILE_KEY, "part", "rank", "name", *heading_cols).agg(
            *sums
        )

        totals = sections.groupBy(*FILE_KEY).agg(count("*").alias("n_sections"), *sums)
        is_required = is_in(
            "file_name",
            (name for name, template in templates.items() if not template.optional),
        )
        file_stats = (
            requested.filter(is_in("file_name", templates))
            .select(*FILE_KEY)
            .join(totals, FILE_KEY, "left")
        )
        file_stats = materialize(
            file_stats.filter(f"n_sections > 0 OR {is_required}")
            .join(facts, FILE_KEY, "left")
            .fillna(0)
        )
        headers_expr = _case_by_file_sql(
            {name: _headers_sql(template) for name, template in templates.items()}
        )
        pages = _select_page_columns(body.filter("size(runs[0].starts) > 0"), "runs")
        pages = pages.union(
            _select_page_columns(
                file_stats.selectExpr(*FILE_KEY, f"inline({headers_expr})"),
                _single_run_sql("lines"),
            )
        )
        if headings := {
            name: array_of(t.sections.heading)
            for name, t in templates.items()
            if t.sections.heading
        }:
            heading_rows = lookup_join(
                sections.filter(is_in("file_name", headings)), facts, FILE_KEY, "left"
            )
            pages = pages.union(
                _select_page_columns(
                    heading_rows.fillna(0, facts.columns),
                    _single_run_sql(_case_by_file_sql(headings)),
                )
            )
        sort_keys = [*FILE_KEY, *_SORT_KEY_TYPES]
        sorted_pages = pages.repartitionByRange(
            get_parallelism(pages), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        return sorted_pages, file_stats.select(*FILE_KEY, "n_rows")

    def _folder_of(self, file_name: str) -> str:
        return f"{self._folder}/{file_name.encode().hex()}"


def write_pages(pages: DataFrame, files: DataFrame, output: JobOutput) -> DataFrame:
    """Write the output of ``PageTable.framed``. Returns the result of ``write_case_files``, with ``n_rows``."""
    return write_case_files(
        pages.selectExpr(*FILE_KEY, _PAGE_TEXT_EXPR), output.folder, only=files
    )


def write_files(
    files: Mapping[str, TextFile], cases: DataFrame, output: JobOutput
) -> None:
    """Write the named files for the given ``cases``."""
    with PageTable(output.spark) as table:
        raise_on_error(write_pages(*_apply_file_templates(table, files, cases), output))


def write_and_number_lines(
    files: Mapping[str, TextFile], cases: DataFrame, output: JobOutput
) -> DataFrame:
    """Write the files as ``write_files`` does, and return their non-comment lines, numbered from 1.

    The pages are sorted once and reused for both writing and numbering.
    """
    with PageTable(output.spark) as table:
        pages, row_counts = _apply_file_templates(table, files, cases)
        pages = materialize(
            pages.select(
                *FILE_KEY, "runs", monotonically_increasing_id().alias("position")
            )
        )
    raise_on_error(write_pages(pages, row_counts, output))

    def drop_comments_sql(lines: str) -> str:
        return f"filter({lines}, line -> line NOT LIKE '#%')"

    pages_with_counts = lookup_join(
        pages, row_counts, FILE_KEY, "left_semi"
    ).selectExpr("*", f"size({drop_comments_sql('flatten(runs.starts)')}) AS n")
    return (
        with_row_number(pages_with_counts, FILE_KEY, "last_no", "position", weight="n")
        .selectExpr(
            *FILE_KEY,
            "last_no - n + 1 AS first_no",
            f"posexplode({drop_comments_sql(_PAGE_LINES_EXPR)}) AS (i, line_text)",
        )
        .selectExpr(*FILE_KEY, "first_no + i AS line_no", "line_text")
    )


def _apply_file_templates(
    table: PageTable, files: Mapping[str, TextFile], cases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    for name, file in files.items():
        table.add(name, file)
    return table.framed(
        files,
        cases.selectExpr("case_id", f"explode({literal(list(files))}) AS file_name"),
    )


def _headers_sql(template: FileTemplate) -> str:
    """Build a SQL array of (``part``, ``lines``) structs for the file header and each part title."""
    lines_by_part = {
        None: template.header,
        **{part: [title] for part, title in template.sections.titles.items()},
    }
    return array_of(
        f"struct(int({literal(part)}) AS part, {array_of(lines)} AS lines)"
        for part, lines in lines_by_part.items()
    )


def _case_by_file_sql(values: Mapping[str, str]) -> str:
    return f"CASE file_name {' '.join(f'WHEN {literal(name)} THEN {value}' for name, value in values.items())} END"


def _flatten_distinct(lists: Iterable[Sequence[str]]) -> list[str]:
    return list(dict.fromkeys(name for names in lists for name in names))


def _run_struct_sql(prefixes: str, ending: str = "''") -> str:
    return f"named_struct('starts', {prefixes}, 'ending', {ending})"


def _single_run_sql(lines: str) -> str:
    return f"array({_run_struct_sql(f'array_compact({lines})')})"


def _select_page_columns(df: DataFrame, runs: str) -> DataFrame:
    existing_cols = df.columns
    sort_keys = (
        f"CAST({c if c in existing_cols else 'NULL'} AS {dtype}) AS {c}"
        for c, dtype in _SORT_KEY_TYPES.items()
    )
    return df.selectExpr(*FILE_KEY, *sort_keys, f"{runs} AS runs")
