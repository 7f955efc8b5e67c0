"""Keeps the column profile of a growing table from stored summaries of its deliveries.

A summary has one row per delivery and column: rows, missing cells and a
HyperLogLog sketch of the distinct values.  Summaries add up, so the profile
of everything delivered so far never reads an earlier delivery again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relscope.operators.profile import _missing_sql, _prepare, _value_sql

#: Base-2 logarithm of a sketch's registers: 16 KB at most, and a standard error of about 0.8 %.
SKETCH_SIZE = 14

_SUMMARY = "delivery date, column_name string, n_rows bigint, n_missing bigint, sketch binary"


class ProfileStore:
    """Summaries of deliveries in a folder that all executors share; one process at a time may add to it.

    Every call of :meth:`take` adds one file, which Spark makes visible only
    when it is complete, so an interrupted call can be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def summaries(self) -> DataFrame:
        """All stored summaries; none if nothing was taken yet."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], _SUMMARY)
        return self.spark.read.schema(_SUMMARY).parquet(self.folder)

    def take(self, rows: DataFrame, delivery: str) -> None:
        """Summarize rows by the date in column ``delivery``, which is not profiled itself.

        Rows of deliveries that were taken before are ignored.  Rows without
        a date are one delivery of their own.
        """
        taken = self.summaries().select(F.col("delivery").alias("taken")).distinct()
        rows = rows.join(taken, F.col(delivery).eqNullSafe(F.col("taken")), "left_anti")
        names = [name for name in rows.columns if name != delivery]
        safe, (date, *cols) = _prepare(rows.select(delivery, *[f"`{name}`" for name in names]))
        fields = []
        for c in cols:
            # The sketch leaves out empty strings, but not their hashes.
            value = _value_sql(c)
            sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {SKETCH_SIZE})"
            fields.append(f"struct(count(1) AS n_rows, {_missing_sql(c)} AS n_missing, {sketch} AS sketch) AS {c.key}")
        summaries = safe.groupBy(F.col(date.key).alias("delivery")).agg(*map(F.expr, fields))
        entries = [
            F.struct(F.lit(c.name).alias("column_name"), *[F.col(c.key)[field].alias(field) for field in ("n_rows", "n_missing", "sketch")])
            for c in cols
        ]
        summaries.select("delivery", F.inline(F.array(*entries))).repartition(1).write.mode("append").parquet(self.folder)

    def profiles(self) -> DataFrame:
        """After each dated delivery, the profile of it and all before it; undated rows count as the first.

        Columns: delivery, column_name, n_rows, n_missing, approx_unique.
        """
        so_far = Window.partitionBy("column_name").orderBy(F.asc_nulls_first("delivery")).rowsBetween(Window.unboundedPreceding, 0)
        return (
            self.summaries()
            .select(
                "delivery",
                "column_name",
                F.sum("n_rows").over(so_far).alias("n_rows"),
                F.sum("n_missing").over(so_far).alias("n_missing"),
                F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("approx_unique"),
            )
            .where("delivery IS NOT NULL")
        )


def incremental_profile(judgments: DataFrame, times: DataFrame, store: ProfileStore) -> DataFrame:
    """The profile of the judgments at the end of each month in which some were made.

    Every judgment belongs to the month of its time; months that the store
    has already taken are not read into it again.
    """
    months = times.select("example_id", F.trunc(F.col("judged_at").cast("date"), "month").alias("month_taken"))
    store.take(judgments.join(months, "example_id", "left").select(*judgments.columns, "month_taken"), "month_taken")
    return store.profiles().withColumnRenamed("delivery", "month")
