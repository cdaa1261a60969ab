"""Batch and streaming readers for the input tables. NaN is converted to null on read."""

import re

from pyspark.sql import DataFrame, SparkSession

from gridprep.sources.schemas import RUN_SCHEMAS, SCHEMAS

# Text formats preserve line breaks and surrounding whitespace, and fail fast on malformed records.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``folder/name.file_format``, a file or a folder of files, with its declared schema."""
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {sorted(FORMAT_OPTIONS)}, not {file_format!r}"
        )
    path = f"{folder}/{name}.{file_format}"
    options = FORMAT_OPTIONS[file_format]
    return _normalize_table(
        spark.read.load(path, file_format, (SCHEMAS | RUN_SCHEMAS)[name], **options)
    )


def write_table(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> None:
    """Write ``df`` to a new ``folder/name.file_format`` that round-trips through ``read_table``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    df.write.options(**FORMAT_OPTIONS[file_format], **whitespace_options).save(
        f"{folder}/{name}.{file_format}", file_format
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``folder/name.parquet``, a file or a folder of files, as a stream."""
    # A streaming source must be a folder or a glob; using a glob also supports a single file.
    escaped_folder = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(folder))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _normalize_table(reader.parquet(f"{escaped_folder}/{{{name}.parquet}}"))


def _normalize_table(df: DataFrame) -> DataFrame:
    columns = [
        f"nanvl({name}, NULL) AS {name}" if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    # Joins infer this filter anyway. Applying it explicitly keeps all plan branches that scan the
    # same table identical, so that Spark can reuse their shuffle exchanges.
    return df.filter(f"{df.columns[0]} IS NOT NULL").selectExpr(*columns)
