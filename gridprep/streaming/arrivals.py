"""Incrementally process the files that have arrived since the last run."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from gridprep.sources.output import JobOutput
from gridprep.sources.stored_table import StoredTable

FILES_PER_BATCH = 1000


def process_new_files(
    stream_df: DataFrame,
    update_fn: Callable[[DataFrame], object],
    tables: Collection[StoredTable],
    output: JobOutput,
    name: str,
) -> None:
    """Call ``update_fn`` on each micro-batch of new files, and return once all are processed.

    The checkpoint is stored in the output folder, so a later run resumes where this one stopped.
    Recent versions of the updated ``tables`` are compacted after each batch to keep reads fast.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        update_fn(batch_df)
        for table in tables:
            table.merge_recent()

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output.folder}/_progress/{name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
