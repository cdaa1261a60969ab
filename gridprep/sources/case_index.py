"""Index the case folders under a root so that readers can avoid listing it.

Listing a single folder cannot be parallelized, however many entries it has. Each write therefore records its
new case folders in a Parquet table before creating them, and that table can be read in parallel.
"""

import re
import uuid
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gridprep.sources.filesystem import children, is_folder, open_filesystem

# Siblings of the case folders: one for internal metadata, and one for reports of invalid input.
MANIFEST_DIR = "_manifest"
REPORTS_DIR = "_reports"

_CASE_FOLDER_PATTERN = re.compile(r"case_id=(0|-?[1-9]\d*)")
_INDEX_TABLE_PATH = f"{MANIFEST_DIR}/folders"
_VALIDITY_MARKER_PATH = f"{_INDEX_TABLE_PATH}/_SEAL"


@dataclass(frozen=True)
class CaseIndex:
    """Index of the case folders under the qualified path ``root``.

    Each write ends by storing the root's modification time in a validity marker. A folder added externally
    invalidates the marker, and the root is then listed again. Object stores have no folder modification
    time, so external additions are not detected there.
    """

    root: str

    def case_ids(self, spark: SparkSession, relist: bool = False) -> DataFrame:
        """Return every ``case_id`` that has a folder. May include duplicates and cases whose folder was deleted."""
        if self._is_sealed() and not relist:
            return spark.read.schema("case_id bigint").parquet(
                f"{self.root}/{_INDEX_TABLE_PATH}"
            )
        return spark.range(1, numPartitions=1).mapInArrow(self._list, "case_id bigint")

    def open(self, spark: SparkSession) -> None:
        """Create the index if needed and backfill any folders it may have missed. Call before a write."""
        if not self._is_sealed():
            files, path = open_filesystem(self.root)
            is_new = not is_folder(self.root)
            for folder in (_INDEX_TABLE_PATH, REPORTS_DIR):
                files.create_dir(f"{path}/{folder}")
            if not is_new:
                self.case_ids(spark, relist=True).write.mode("append").parquet(
                    f"{self.root}/{_INDEX_TABLE_PATH}"
                )

    def note(self, case_ids: Collection[int]) -> None:
        """Append cases to the index. Call from a task before it creates their folders."""
        if case_ids:
            files, path = open_filesystem(self.root)
            file_name = f"{uuid.uuid4().hex}.parquet"
            table = pa.table({"case_id": pa.array(case_ids, pa.int64())})
            pq.write_table(
                table, f"{path}/{_INDEX_TABLE_PATH}/.{file_name}", filesystem=files
            )
            files.move(
                f"{path}/{_INDEX_TABLE_PATH}/.{file_name}",
                f"{path}/{_INDEX_TABLE_PATH}/{file_name}",
            )

    def seal(self) -> None:
        """Mark the index as valid for the root's current modification time. Call after a write."""
        files, path = open_filesystem(self.root)
        with files.open_output_stream(f"{path}/{_VALIDITY_MARKER_PATH}") as marker:
            marker.write(self._stamp())

    def _is_sealed(self) -> bool:
        files, path = open_filesystem(self.root)
        if not files.get_file_info(f"{path}/{_VALIDITY_MARKER_PATH}").is_file:
            return False
        with files.open_input_stream(f"{path}/{_VALIDITY_MARKER_PATH}") as marker:
            return marker.read() == self._stamp()

    def _stamp(self) -> bytes:
        files, path = open_filesystem(self.root)
        return str(files.get_file_info(path).mtime_ns).encode()

    def _list(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            folders = (
                entry
                for entry in children(*open_filesystem(self.root))
                if not entry.is_file
            )
            matches = (
                _CASE_FOLDER_PATTERN.fullmatch(folder.base_name) for folder in folders
            )
            yield pa.record_batch(
                {
                    "case_id": pa.array(
                        [int(match[1]) for match in matches if match], pa.int64()
                    )
                }
            )
