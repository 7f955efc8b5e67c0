"""Spark session settings suited to the profiling and relevance jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Adaptive execution coalesces the many small
# post-aggregation partitions and splits skewed join partitions (one query
# can hold a large share of all judgments); the UI stays off because jobs run
# unattended.  Streams keep their state in RocksDB, on disk where it outgrows
# the memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str | None = None,
    app_name: str = "relscope",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the package's default settings.

    ``master`` is left to the launcher (spark-submit) when ``None``.
    ``shuffle_partitions`` should be sized so one post-shuffle partition fits
    comfortably in executor memory at the data size being processed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
