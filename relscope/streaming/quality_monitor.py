"""Watches judgments as they arrive and flags days with poor search results.

Judgments and their times are two streams of files.  Each judgment waits in
the stream's state for its time, and each time for its judgment, so it
doesn't matter which comes first or how late the other is.  Every
micro-batch then adds its counts per locale and day to a table.  The flags
come from that table, which grows with days and batches, not judgments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.operators.labels import LABEL

#: Days in a window, and the percentages beyond which its results are flagged.
WINDOW_DAYS = 7
LEAST_EXACT, MOST_IRRELEVANT = 20, 30

_COUNTS = "batch bigint, product_locale string, day date, n_labeled bigint, n_exact bigint, n_irrelevant bigint"


class QualityMonitor:
    """A monitor that keeps its progress and counts below ``folder``, which all executors share.

    A new monitor on the same folder goes on where the last one stopped.
    As no judgment or time is ever too late, the state holds a few dozen
    bytes for each one seen; keep it in RocksDB, as ``build_session`` does,
    so that it need not fit in memory.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.counts, self.progress = spark, f"{folder}/counts", f"{folder}/progress"

    def process(self, judgments: DataFrame, times: DataFrame) -> None:
        """Take everything that has arrived in the two streams and wait until it is counted.

        Judgments that repeat an ``example_id`` are copies and count once;
        those without a label, and times that are null, are left out.
        """
        labeled = judgments.where(F.col(LABEL).isNotNull()).select("example_id", "product_locale", LABEL)
        dated = times.where(F.col("judged_at").isNotNull()).select("example_id", F.col("judged_at").cast("date").alias("day"))
        found = labeled.dropDuplicates(["example_id"]).join(dated.dropDuplicates(["example_id"]), "example_id")
        query = (
            found.writeStream.foreachBatch(self._add_counts)
            .option("checkpointLocation", self.progress)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _add_counts(self, found: DataFrame, batch: int) -> None:
        counts = found.groupBy(F.lit(batch).alias("batch"), "product_locale", "day").agg(
            F.count("*").alias("n_labeled"),
            F.count_if(F.col(LABEL) == "E").alias("n_exact"),
            F.count_if(F.col(LABEL) == "I").alias("n_irrelevant"),
        )
        counts.write.mode("append").parquet(self.counts)

    def flags(self) -> DataFrame:
        """One row per locale and day whose last WINDOW_DAYS days hold a labeled judgment.

        Columns: product_locale, day, n_labeled, pct_exact, pct_irrelevant,
        low_exact (exact results occur, but are rare), high_irrelevant.
        """
        # A batch that was interrupted and repeated has written the same counts twice.
        counts = self.spark.read.schema(_COUNTS).parquet(self.counts).dropDuplicates(["batch", "product_locale", "day"])
        days = F.explode(F.sequence("day", F.date_add("day", WINDOW_DAYS - 1))).alias("day")
        sums = [F.sum(name).alias(name) for name in ("n_labeled", "n_exact", "n_irrelevant")]
        windows = counts.groupBy("product_locale", "day").agg(*sums)
        windows = windows.select("product_locale", days, "n_labeled", "n_exact", "n_irrelevant").groupBy("product_locale", "day")
        exact, irrelevant = (F.col(name) * 100.0 / F.col("n_labeled") for name in ("n_exact", "n_irrelevant"))
        return windows.agg(*sums).select(
            "product_locale",
            "day",
            "n_labeled",
            exact.alias("pct_exact"),
            irrelevant.alias("pct_irrelevant"),
            ((F.col("n_exact") > 0) & (exact < LEAST_EXACT)).alias("low_exact"),
            (irrelevant > MOST_IRRELEVANT).alias("high_irrelevant"),
        )


# Reference SQL (DuckDB, over views named after the tables), as one batch.

LIVE_QUALITY_MONITOR_SQL = """
WITH j AS (SELECT DISTINCT example_id, product_locale, esci_label, judged_at::DATE AS made
           FROM query_judgments JOIN judgment_times USING (example_id)
           WHERE esci_label IS NOT NULL AND judged_at IS NOT NULL),
d AS (SELECT DISTINCT product_locale, (made + i::INTEGER)::DATE AS day FROM j, range(7) AS r(i)),
w AS (SELECT d.product_locale, day, count(*) AS n_labeled,
             count(*) FILTER (WHERE esci_label = 'E') * 100.0::DOUBLE / count(*) AS pct_exact,
             count(*) FILTER (WHERE esci_label = 'I') * 100.0::DOUBLE / count(*) AS pct_irrelevant
      FROM d JOIN j ON j.product_locale = d.product_locale AND made BETWEEN day - 6 AND day GROUP BY ALL)
SELECT *, pct_exact > 0 AND pct_exact < 20 AS low_exact, pct_irrelevant > 30 AS high_irrelevant FROM w
"""
