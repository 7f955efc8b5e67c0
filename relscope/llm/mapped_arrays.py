"""NumPy arrays that Spark tasks wrote, mapped into the memory of every worker.

Arrays travel as rows of a table in the shared folder.  Spark brings the
table's files to each executor once, where they are unpacked beside
themselves and mapped, so all workers of a machine share one copy and the
system keeps in memory only what is used.
"""

from __future__ import annotations

import io
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from relscope.sources.workspace import new_folder

#: Columns of the table.
SCHEMA = "name string, data binary"


def packed(array: np.ndarray) -> bytes:
    """An array as the table holds it."""
    np.save(file := io.BytesIO(), array)
    return file.getvalue()


def ship(arrays: DataFrame, label: str) -> tuple[str, ...]:
    """Write rows of name and packed array and have Spark bring them to all executors; returns the files' names."""
    spark = arrays.sparkSession
    folder = new_folder(spark, label)
    arrays.write.option("compression", "none").parquet(folder)
    files = spark.read.schema(SCHEMA).parquet(folder).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return tuple(os.path.basename(file) for file in files)


def load(files: tuple[str, ...]) -> dict[str, np.ndarray]:
    """On an executor, the arrays of shipped files by name."""
    arrays = {}
    for file in files:
        folder = SparkFiles.get(file) + "-arrays"
        if not os.path.isdir(folder):
            _unpack(SparkFiles.get(file), folder)
        for name in os.listdir(folder):
            arrays[name.removesuffix(".npy")] = np.load(os.path.join(folder, name), mmap_mode="r")
    return arrays


def _unpack(file: str, folder: str) -> None:
    """Write a file's arrays beside it; if two workers do so at once, the first to finish wins."""
    own = tempfile.mkdtemp(dir=os.path.dirname(file))
    for batch in pq.ParquetFile(file).iter_batches(batch_size=1):
        with open(os.path.join(own, batch["name"][0].as_py() + ".npy"), "wb") as out:
            out.write(batch["data"][0].as_buffer())
    try:
        os.rename(own, folder)
    except OSError:
        if not os.path.isdir(folder):
            raise
