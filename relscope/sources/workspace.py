"""Intermediate tables in the folder that all executors share.

A table written here survives lost executors, is computed once however
often it is read, and has a size that the planner knows, so that Spark can
decide by itself whether a join may broadcast it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: The folder of each application that this process has run.
_FOLDERS: dict[str, str] = {}


def application_folder(spark: SparkSession) -> str:
    """This application's own folder, deleted when it ends.

    It lies below ``spark.checkpoint.dir``, or in local mode, if that is
    unset, in the machine's temporary folder.
    """
    application = spark.sparkContext.applicationId
    if application not in _FOLDERS:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = f"{(root or tempfile.gettempdir()).rstrip('/')}/relscope-{uuid.uuid4().hex}"
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files.mkdirs(folder)
        files.deleteOnExit(folder)
        _FOLDERS[application] = path
    return _FOLDERS[application]


def new_folder(spark: SparkSession, label: str) -> str:
    """Path for a new folder in the application's own one."""
    return f"{application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
