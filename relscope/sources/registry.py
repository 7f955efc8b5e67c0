"""Registry of named Parquet tables and lazy loading by name.

A table is registered under a name and resolves to a Parquet path (one file
or a folder of part files).  Loading is lazy: only the schema and, to reject
empty tables, a single row are read here; every analytic then scans just the
columns it needs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

LOGGER = logging.getLogger(__name__)

# The tables of a search-relevance data set: graded judgments, the product
# catalog and the origin of each query.
RELEVANCE_TABLES = ("query_judgments", "product_catalog", "query_sources")


@dataclass
class TableRegistry:
    """Maps table names to Parquet paths.

    ``TableRegistry.from_folder(base, names)`` registers ``base/<name>.parquet``
    for each name, the layout of a folder holding one dataset per table.
    """

    paths: dict[str, str] = field(default_factory=dict)

    @classmethod
    def from_folder(cls, base_dir: str, names=RELEVANCE_TABLES) -> "TableRegistry":
        base = base_dir.rstrip("/")
        return cls({name: f"{base}/{name}.parquet" for name in names})

    def register(self, name: str, path: str) -> None:
        self.paths[name] = path

    def path(self, name: str) -> str | None:
        return self.paths.get(name)

    def names(self) -> list[str]:
        return list(self.paths)


def _as_registry(source: TableRegistry | str) -> TableRegistry:
    return source if isinstance(source, TableRegistry) else TableRegistry.from_folder(source)


LOAD_STATUS_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("loaded", BooleanType(), False),
        StructField("row_count", LongType(), True),
        StructField("column_count", IntegerType(), True),
    ]
)
