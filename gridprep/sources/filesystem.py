"""Filesystem helpers that behave the same on the driver and on executors."""

import os
import re

from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]+:/")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` against Spark's default filesystem so that executors resolve it to the same location."""
    path = os.fspath(path)
    if _SCHEME_PATTERN.match(path):
        return path.rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(f"A path on {default_fs} must be absolute: {path}")
    return default_fs.rstrip("/") + path.rstrip("/")


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem for a qualified path, and the path within that filesystem."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def is_folder(uri: str) -> bool:
    """Return whether a folder exists at the qualified path."""
    files, path = open_filesystem(uri)
    return files.get_file_info(path).type == fs.FileType.Directory


def require_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified path, raising ``NotADirectoryError`` if it is not a folder."""
    if not is_folder(uri := qualify_path(spark, path)):
        raise NotADirectoryError(uri)
    return uri


def children(files: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """List a folder non-recursively, returning an empty list if it does not exist."""
    return files.get_file_info(fs.FileSelector(path, allow_not_found=True))
