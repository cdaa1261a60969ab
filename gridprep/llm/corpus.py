"""Utilities for reading a corpus, keying its documents, and materializing derived tables."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridprep.operators.joins import salted_join, spread
from gridprep.sources.workspace import (
    ScratchFolder,
    new_scratch_folder,
    remove_scratch_folder,
)

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ("doc_id", "text_key")

# Maximum estimated size of a table to broadcast.
BROADCAST_BYTES = 32 << 20

# Files up to this size are cheap to shuffle.
SMALL_FILE_BYTES = 24 << 20

# Scratch folders created so far within the innermost active ``materialize_and_clean_up`` call.
_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("scratch")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``, which may be a single file or a directory.

    A single small file is repartitioned, since it likely has one row group that only one task can read.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    if (
        len(df.inputFiles()) == 1
        and df.filter(f"_metadata.file_size > {SMALL_FILE_BYTES}").isEmpty()
    ):
        return spread(df, df.columns[0])
    return df


def select_keyed_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select the document key, ``text`` with nulls replaced by empty strings, and any ``extra_columns``."""
    text = coalesce(docs["text"].cast("string"), lit(""))
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        _hash_text(docs).alias("text_key"),
        text.alias("text"),
        *extra_columns,
    )


def document_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Return the null-safe condition for joining documents to a materialized table on the document key."""
    return docs["doc_id"].eqNullSafe(keyed_df["doc_id"]) & (
        _hash_text(docs) == keyed_df["text_key"]
    )


def anti_join_documents(docs: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``keyed_df``, preserving all columns."""
    keys_df = broadcast_if_small(stored(keyed_df.select(*DOCUMENT_KEY)))
    return docs.join(keys_df, document_join_condition(docs, keys_df), "left_anti")


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet at a new ``path``, by default a shared scratch folder, and read it back.

    Like a checkpoint, the result survives executor loss, and downstream reads benefit from column pruning.
    """
    if path is None:
        _scratch_folders.get([]).append(path := new_scratch_folder(df.sparkSession))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame], path: str | None = None
) -> DataFrame:
    """Materialize the result of ``build``, then delete the intermediate tables it wrote to scratch folders."""
    token = _scratch_folders.set(folders := [])
    try:
        try:
            result = build()
        finally:
            _scratch_folders.reset(token)
        return stored(result, path)
    finally:
        for folder in folders:
            remove_scratch_folder(spark, folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is small; otherwise its joins shuffle."""
    return broadcast(df) if _is_broadcastable(df) else df


def skew_safe_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``skewed_df`` to a materialized lookup table, broadcasting it if small and salting the join otherwise."""
    return (
        skewed_df.join(broadcast(lookup_df), list(on), how)
        if _is_broadcastable(lookup_df)
        else salted_join(skewed_df, lookup_df, on, how)
    )


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes = " + ".join(
        _estimate_bytes(field.name, field.dataType) for field in df.schema
    )
    return df.selectExpr(f"nvl(sum(8L + {row_bytes}), 0)").first()[0] <= BROADCAST_BYTES


def _estimate_bytes(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates the in-row size of ``value`` in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_bytes(f"{value}.{field.name}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"nvl(aggregate({value}, 24L, (n, item) -> n + {_estimate_bytes('item', kind.elementType)}), 8)"
    return (
        f"8L + nvl(octet_length({value}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8L"
    )


def _hash_text(docs: DataFrame) -> Column:
    return xxhash64(coalesce(docs["text"].cast("string"), lit("")))
