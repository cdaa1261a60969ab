"""Manifest of completed export files, used by later runs to determine which files need rebuilding.

Each record stores a digest of the input rows, curves and options the file was built from, plus the file's
size and modification time. A file is up to date as long as all of these still match. The record is
written after the file, so an interruption between the two only causes that file to be rebuilt.

A digest is the XOR of the 64-bit hashes of the distinct rows, so it is unaffected by row order and
duplicate rows.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, expr
from pyspark.sql.types import StructType

from gridprep.functions.sql import literal, is_in, map_lookup
from gridprep.operators.joins import semi_join
from gridprep.plans.export.case_files import CURVES, FILE_INPUTS, INFLOWS
from gridprep.plans.export.options import ExportOptions
from gridprep.plans.study import Study
from gridprep.sources.case_folders import FILE_KEY
from gridprep.sources.case_index import MANIFEST_DIR
from gridprep.sources.output import JobOutput
from gridprep.sources.schemas import RUN_SCHEMAS
from gridprep.sources.workspace import materialize

# Included in every digest. Increment it when a library change alters the output bytes for the same input.
LAYOUT_VERSION = 1

# Sentinel file name for the digest that covers all of a case's input.
WHOLE_CASE_KEY = ""

_MANIFEST_SCHEMA = "case_id bigint, file_name string, inputs bigint, n_rows bigint, size bigint, modified bigint"


class Manifest:
    """The ``_manifest/files`` table in an export folder.

    An optional file that is skipped for a case is recorded with null ``n_rows``, so it also counts as complete.
    """

    def __init__(self, output: JobOutput):
        self._table = output.table(
            f"{MANIFEST_DIR}/files", StructType.fromDDL(_MANIFEST_SCHEMA), FILE_KEY
        )

    def records(self) -> DataFrame:
        """Return the latest record for each case and file."""
        return self._table.read()

    def record(self, completed_files: DataFrame) -> None:
        """Upsert records by case and file in a single commit."""
        self._table.replace(completed_files)

    def tidy(self) -> None:
        """Compact recent commits so that reads stay cheap as runs accumulate."""
        self._table.merge_recent()


def compute_input_digests(
    study: Study, names: Collection[str], include_case_digests: bool
) -> DataFrame:
    """Compute the ``digest`` of each file's input rows, if it has any, per ``case_id`` and ``default_name``.

    Only those rows are read, unless ``include_case_digests`` also requests whole-case digests.
    Only hashes are shuffled.
    """
    consumers_by_table: dict[str, dict[str | None, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for name in names:
        for table, sheet in FILE_INPUTS[name]:
            if table != CURVES.table and (
                table not in RUN_SCHEMAS or table in study.given
            ):
                consumers_by_table[table][sheet].append(name)
    file_groups, partial_digests = [], []
    for table, files_by_sheet in consumers_by_table.items():
        full_table_files = [
            *files_by_sheet.pop(None, []),
            *([WHOLE_CASE_KEY] if include_case_digests else []),
        ]
        group_ids = {
            sheet: len(file_groups) + 1 + offset
            for offset, sheet in enumerate(files_by_sheet)
        }
        group_id_expr = (
            f"nvl({map_lookup('sheet', group_ids)}, {len(file_groups)})"
            if files_by_sheet
            else len(file_groups)
        )
        file_groups += [
            full_table_files,
            *(
                [*full_table_files, *sheet_files]
                for sheet_files in files_by_sheet.values()
            ),
        ]
        df = (
            study.table(table)
            if full_table_files
            else study.table(table).filter(is_in("sheet", files_by_sheet))
        )
        partial_digests.append(
            _compute_partial_digests(table, df, f"{group_id_expr} AS audience")
        )
    xor_digest = bit_xor("digest").alias("digest")
    return (
        reduce(DataFrame.union, partial_digests)
        .distinct()
        .groupBy("case_id", "audience")
        .agg(xor_digest)
        .selectExpr(
            "case_id",
            f"explode({literal(file_groups)}[audience]) AS default_name",
            "digest",
        )
        .groupBy("case_id", "default_name")
        .agg(xor_digest)
    )


def get_shared_input_fingerprints(
    study: Study, names: Collection[str], options: ExportOptions
) -> Mapping[str, str]:
    """Map each default file name to a fingerprint of the file's inputs that are shared by all cases."""
    curve_dependent_files = [name for name in names if CURVES in FILE_INPUTS[name]]
    fingerprints = dict.fromkeys(names, f"{LAYOUT_VERSION} {options}")
    if curve_dependent_files:
        hashes = study.curve_segments.selectExpr(
            f"{_row_hash_sql(CURVES.table, study.curve_segments)} AS digest"
        )
        digest = hashes.distinct().agg(bit_xor("digest")).first()[0]
        fingerprints |= {
            name: f"{fingerprints[name]} {digest}" for name in curve_dependent_files
        }
    return fingerprints


def _compute_partial_digests(
    table: str, df: DataFrame, group_id_expr: str
) -> DataFrame:
    """Return partial digests per ``case_id`` and ``audience``; the XOR of the distinct values is the full digest.

    Inflows are by far the largest table, so their hashes are pre-aggregated before the shuffle, in buckets
    of 64 weeks per series. A bucket with as many distinct weeks as rows cannot contain duplicates. Only the
    remaining buckets return one hash per row, for the caller to deduplicate.
    """
    hash_exprs = ["case_id", group_id_expr, f"{_row_hash_sql(table, df)} AS digest"]
    if table != INFLOWS.table:
        return df.selectExpr(*hash_exprs)
    bucket_expr = "xxhash64(case_id, plant, scenario, source_no, shiftright(week_no, 6)) AS bundle"
    bucketed = df.selectExpr(
        *hash_exprs, bucket_expr, "shiftleft(1L, nvl(week_no, 0) & 63) AS week_bit"
    )
    xor_digest = bit_xor("digest").alias("digest")
    aggregated = materialize(
        bucketed.groupBy("case_id", "audience", "bundle")
        .agg(xor_digest, expr("count(*) > bit_count(bit_or(week_bit)) AS repeats"))
        .groupBy("case_id", "audience", expr("IF(repeats, bundle, NULL) AS bundle"))
        .agg(xor_digest)
    )
    row_hashes = semi_join(bucketed, aggregated.select("bundle").dropna())
    return (
        aggregated.filter("bundle IS NULL")
        .drop("bundle")
        .unionByName(row_hashes.drop("bundle", "week_bit"))
    )


def _row_hash_sql(table: str, df: DataFrame) -> str:
    """Build a row hash expression. Spark's hash skips nulls, so a bitmask of the null columns is hashed too."""
    null_mask = " | ".join(
        f"IF(`{column}` IS NULL, {1 << index}L, 0L)"
        for index, column in enumerate(df.columns)
    )
    return f"xxhash64({literal(table)}, {null_mask}, *)"
