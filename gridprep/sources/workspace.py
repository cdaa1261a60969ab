"""Manage the shared folder used for checkpoints and, by default, job output."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridprep.sources.filesystem import is_folder, open_filesystem, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="gridprep-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


class ScratchFolder(str):
    """A path generated by ``new_scratch_folder`` in this process, so it cannot contain unrelated files."""


def new_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return a new, unique path in the shared folder."""
    return ScratchFolder(f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}")


def remove_scratch_folder(spark: SparkSession, folder: ScratchFolder) -> None:
    """Delete a folder from ``new_scratch_folder`` that is no longer in use. Any other path raises ``ValueError``."""
    if not isinstance(folder, ScratchFolder):
        raise ValueError(f"Not a folder of this run: {folder}")
    if is_folder(uri := qualify_path(spark, folder)):
        fs, path = open_filesystem(uri)
        fs.delete_dir(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
