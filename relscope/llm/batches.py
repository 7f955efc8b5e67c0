"""Named batches of changes in a folder that all executors share.

Every attempt to write a batch has a folder of its own, which Spark marks
as complete once all tasks have written.  Of a batch's complete attempts
only the first by name counts, so a batch that was cut short, repeated or
written twice at once is counted exactly once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def files_below(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder; nothing if it doesn't exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in files.listStatus(target)] if files.exists(target) else []


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Folders of tables below ``folder`` that were written to the end, by name."""
    return sorted(path for path in files_below(spark, folder) if any(file.endswith("/_SUCCESS") for file in files_below(spark, path)))


class BatchFolder:
    """One subfolder for each batch, by the batch's name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def add(self, batch: str, changes: DataFrame) -> bool:
        """Write a batch of changes; False if a batch of that name was written before."""
        path = f"{self.folder}/{batch}"
        if complete_tables(self.spark, path):
            return False
        changes.write.parquet(f"{path}/{uuid.uuid4().hex}")
        return True

    def tables(self) -> dict[str, str]:
        """The table that counts of every batch."""
        found = {batch.rsplit("/", 1)[1]: complete_tables(self.spark, batch) for batch in files_below(self.spark, self.folder)}
        return {batch: attempts[0] for batch, attempts in sorted(found.items()) if attempts}
