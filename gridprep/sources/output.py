"""Output location for a job run's tables and its reports of invalid input."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from gridprep.sources.case_index import REPORTS_DIR
from gridprep.sources.filesystem import qualify_path
from gridprep.sources.stored_table import Folders, StoredTable
from gridprep.sources.workspace import new_scratch_folder

logger = logging.getLogger(__name__)


class JobOutput:
    """A job's output folder. Defaults to a new scratch folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = qualify_path(spark, folder or new_scratch_folder(spark))
        self.run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        logger.info("Run %s writes to %s", self.run, self.folder)

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        folders: Folders | None = None,
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, key, folders)

    def replace_cases(self, name: str, df: DataFrame, cases: DataFrame) -> DataFrame:
        """Overwrite all stored rows for ``cases`` with ``df``, and return the written rows."""
        return self.table(name, df.schema, ["case_id"]).replace(df, cases)

    def report(self, name: str, findings: DataFrame) -> None:
        """Write findings as Parquet to ``_reports/name/run=...``, and log a warning if there are any."""
        path = f"{self.folder}/{REPORTS_DIR}/{name}/run={self.run}"
        observation = Observation()
        findings.observe(observation, count("*").alias("rows")).write.parquet(path)
        if observation.get["rows"]:
            logger.warning(
                "%s: %d found, listed in %s", name, observation.get["rows"], path
            )
