"""Search-query statistics over normalized query text.

A normalized query is lower-cased by full Unicode rules and stripped of
outer white space (see :func:`relscope.functions.normalize_query`).  Figures
are weighted by judgment row, not by distinct query, as in the source data
each judged (query, product) pair is one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relscope.functions.text import normalize_query, text_length

QUERY = "query"


def normalized_queries(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """``(example_id, query, normalized_query)`` for every judgment row."""
    return judgments.select("example_id", F.col(query_col).alias("query"), normalize_query(query_col).alias("normalized_query"))


def query_lengths(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """``(example_id, query_length)``: code points of the raw query."""
    return judgments.select("example_id", text_length(query_col).alias("query_length"))


def query_counts(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """``(query, n)``: rows per normalized query, the null group included.

    Every query statistic derives from this table, so a report scans and
    shuffles the judgments once, with map-side combining, and the rest works
    on one row per distinct query.
    """
    q = normalize_query(query_col)
    return judgments.groupBy(q.alias("query")).agg(F.count(F.lit(1)).alias("n"))


def query_summary(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """One row: ``total_queries``, ``unique_queries`` and ``avg_query_length``
    of the normalized queries."""
    counts = query_counts(judgments, query_col)
    present = F.col("query").isNotNull()
    weighted_length = F.sum(F.when(present, text_length("query").cast("bigint") * F.col("n")))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_queries"),
        F.count("query").cast("bigint").alias("unique_queries"),
        F.try_divide(weighted_length.cast("double"), F.sum(F.when(present, F.col("n"))).cast("double")).alias(
            "avg_query_length"
        ),
    )


def total_queries(judgments: DataFrame) -> DataFrame:
    return judgments.agg(F.count(F.lit(1)).alias("total_queries"))


def unique_queries(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    return judgments.agg(F.count_distinct(normalize_query(query_col)).alias("unique_queries"))


def avg_query_length(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    return judgments.agg(F.avg(text_length(normalize_query(query_col))).alias("avg_query_length"))


def raw_unique_queries(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """Distinct non-null raw query values, without normalization."""
    return judgments.agg(F.count_distinct(F.col(query_col)).alias("unique_queries"))


def raw_avg_query_length(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """Mean code-point length of the raw non-null queries."""
    return judgments.agg(F.avg(text_length(query_col)).alias("avg_query_length"))


def length_histogram(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """``(len, cnt)``: rows per normalized query length, null queries left out."""
    counts = query_counts(judgments, query_col)
    return (
        counts.where(F.col("query").isNotNull())
        .groupBy(text_length("query").alias("len"))
        .agg(F.sum("n").alias("cnt"))
    )


def query_length_distribution(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and exact quartiles
    of normalized query length.

    Computed from the length histogram: the scan is reduced to one row per
    distinct length before anything reaches a single task, and the quartiles
    are exact (``percentile`` with frequencies, linear interpolation).  The
    variance comes from exact integer moments,
    ``(n * sum(len^2) - sum(len)^2) / (n * (n - 1))``, in 38-digit decimals.
    """
    hist = length_histogram(judgments, query_col)
    exact = "decimal(38,0)"
    length = F.col("len").cast(exact)
    sums = hist.agg(
        F.sum("cnt").alias("n"),
        F.sum(length * F.col("cnt").cast(exact)).alias("s1"),
        F.sum(length * length * F.col("cnt").cast(exact)).alias("s2"),
        F.min("len").alias("min_length"),
        F.percentile(F.col("len"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).alias("qs"),
        F.max("len").alias("max_length"),
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    n_exact = F.col("n").cast(exact)
    spread = (n_exact * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    pairs = (n_exact * (n_exact - F.lit(1).cast(exact))).cast("double")
    return sums.select(
        n.alias("n"),
        F.try_divide(F.col("s1").cast("double"), F.col("n").cast("double")).alias("mean"),
        F.when(n >= 2, F.sqrt(spread / pairs)).alias("std"),
        F.col("min_length").cast("int").alias("min_length"),
        F.col("qs")[0].alias("p25"),
        F.col("qs")[1].alias("p50"),
        F.col("qs")[2].alias("p75"),
        F.col("max_length").cast("int").alias("max_length"),
    )


def query_frequencies(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """``(query, n)``: rows per non-null normalized query."""
    return query_counts(judgments, query_col).where(F.col("query").isNotNull())


def most_common_queries(judgments: DataFrame, k: int = 10, query_col: str = QUERY) -> DataFrame:
    """The ``k`` most frequent normalized queries, ties by text ascending.

    Planned as a top-k (``TakeOrderedAndProject``): each partition keeps its
    own best ``k`` and only those reach the final task.
    """
    return query_frequencies(judgments, query_col).orderBy(F.desc("n"), F.asc("query")).limit(k)


def ranked_top_queries(judgments: DataFrame, k: int = 5, query_col: str = QUERY) -> DataFrame:
    """The ``k`` most frequent normalized queries numbered from 1."""
    top = most_common_queries(judgments, k, query_col)
    order = Window.orderBy(F.desc("n"), F.asc("query"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "query", "n")


def query_variants(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """Normalized queries typed in two or more distinct raw forms.

    Rows are first reduced to ``(normalized, raw, n)``, so the second
    grouping sees one row per raw form.
    """
    q = normalize_query(query_col)
    forms = (
        judgments.where(F.col(query_col).isNotNull())
        .groupBy(q.alias("normalized_query"), F.col(query_col).alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        forms.groupBy("normalized_query")
        .agg(F.count(F.lit(1)).alias("n_forms"), F.sum("n").alias("n_rows"))
        .where(F.col("n_forms") >= 2)
    )


def locale_query_overlap(judgments: DataFrame, query_col: str = QUERY) -> DataFrame:
    """Normalized queries typed in two or more product locales, one row per
    (query, locale) with the rows of that locale and the query's locales.

    Rows are first reduced to ``(normalized query, locale, n)`` with
    map-side combining, so the window that counts a query's locales sees at
    most one row per locale, however many judgments the query holds.
    """
    q = normalize_query(query_col)
    per_locale = (
        judgments.where(F.col(query_col).isNotNull())
        .groupBy(q.alias("normalized_query"), F.col("product_locale"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    n_locales = F.count(F.lit(1)).over(Window.partitionBy("normalized_query"))
    return (
        per_locale.select("*", n_locales.alias("n_locales"))
        .where(F.col("n_locales") >= 2)
        .select("normalized_query", "product_locale", "n_rows", "n_locales")
    )


def heaviest_queries(judgments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` query ids with most rows, their share of all rows and rank.

    The row total is a scalar subquery, and the ranking runs on the ``k``
    rows left by the top-k, so no step gathers all queries in one task.
    """
    per_query = judgments.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"))
    total = judgments.agg(F.count(F.lit(1)).cast("double")).scalar()
    top = per_query.orderBy(F.desc("n"), F.asc("query_id")).limit(k)
    order = Window.orderBy(F.desc("n"), F.asc("query_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "query_id",
        "n",
        (F.col("n").cast("double") / total * F.lit(100.0)).alias("share"),
    )


def products_per_query(judgments: DataFrame) -> DataFrame:
    """Per query id: its rows and its distinct non-null products.

    Reduced to distinct ``(query_id, product_id)`` pairs with their row
    counts first, so a query holding a large share of rows is pre-aggregated
    on every partition instead of landing whole in one task.
    """
    pairs = judgments.groupBy("query_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("query_id").agg(
        F.sum("n").alias("n_rows"),
        F.count("product_id").alias("n_products"),
    )


def queries_without_source(judgments: DataFrame, sources: DataFrame) -> DataFrame:
    """Judged query ids with no row in the sources table, with their rows.

    The judgments are reduced to one row per query id before the anti join,
    so the join input grows with the number of queries, not of judgments.
    """
    per_query = judgments.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_query.join(sources.select("query_id"), "query_id", "left_anti")


def source_distribution(sources: DataFrame) -> DataFrame:
    """Rows and share of all rows per source value as stored (nulls grouped)."""
    counts = sources.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    total = sources.agg(F.count(F.lit(1)).cast("double")).scalar()
    return counts.withColumn("pct", F.col("n").cast("double") / total * F.lit(100.0))


# Reference SQL (DuckDB, over views named after the tables) stating what the
# query statistics return; the tests compare the operators with it.  The
# normalized query strips the same white-space code points as
# ``normalize_query``, spelled as ``chr`` calls.

_WS_SQL = " || ".join(f"chr({code})" for code in (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
    8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
    8232, 8233, 8239, 8287, 12288,
))

_NORMALIZED_SQL = f"trim(lower(query), {_WS_SQL})"

TOTAL_QUERIES_SQL = "SELECT count(*)::BIGINT AS total_queries FROM query_judgments"

UNIQUE_QUERIES_SQL = f"SELECT count(DISTINCT {_NORMALIZED_SQL})::BIGINT AS unique_queries FROM query_judgments"

AVG_QUERY_LENGTH_SQL = f"SELECT avg(length({_NORMALIZED_SQL})) AS avg_query_length FROM query_judgments"

RAW_UNIQUE_QUERIES_SQL = "SELECT count(DISTINCT query)::BIGINT AS unique_queries FROM query_judgments"

RAW_AVG_QUERY_LENGTH_SQL = "SELECT avg(length(query)) AS avg_query_length FROM query_judgments"

QUERIES_PER_PRODUCT_SQL = """
SELECT count(*)::DOUBLE / nullif(count(DISTINCT product_id), 0)::DOUBLE AS queries_per_product
FROM query_judgments
"""

QUERY_LENGTH_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT length({_NORMALIZED_SQL}) AS len FROM query_judgments)
SELECT count(len)::BIGINT AS n, avg(len) AS mean, stddev_samp(len) AS std, min(len)::INTEGER AS min_length,
       quantile_cont(len, 0.25) AS p25, quantile_cont(len, 0.5) AS p50, quantile_cont(len, 0.75) AS p75,
       max(len)::INTEGER AS max_length
FROM l
"""

MOST_COMMON_QUERIES_SQL = f"""
SELECT {_NORMALIZED_SQL} AS query, count(*)::BIGINT AS n FROM query_judgments
WHERE query IS NOT NULL GROUP BY 1 ORDER BY n DESC, query LIMIT 10
"""

RANKED_TOP_QUERIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, query))::INTEGER AS rank, query, n FROM (
  SELECT {_NORMALIZED_SQL} AS query, count(*)::BIGINT AS n FROM query_judgments
  WHERE query IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 5
"""

NORMALIZE_QUERY_SQL = f"SELECT example_id, query, {_NORMALIZED_SQL} AS normalized_query FROM query_judgments"

TEXT_LENGTH_SQL = "SELECT example_id, length(query)::INTEGER AS query_length FROM query_judgments"

QUERY_VARIANTS_SQL = f"""
SELECT {_NORMALIZED_SQL} AS normalized_query, count(DISTINCT query)::BIGINT AS n_forms, count(*)::BIGINT AS n_rows
FROM query_judgments WHERE query IS NOT NULL GROUP BY 1 HAVING count(DISTINCT query) >= 2
"""

LOCALE_QUERY_OVERLAP_SQL = f"""
SELECT normalized_query, product_locale, n_rows, n_locales
FROM (SELECT normalized_query, product_locale, n_rows,
             count(*) OVER (PARTITION BY normalized_query)::BIGINT AS n_locales
      FROM (SELECT {_NORMALIZED_SQL} AS normalized_query, product_locale, count(*)::BIGINT AS n_rows
            FROM query_judgments WHERE query IS NOT NULL GROUP BY 1, 2))
WHERE n_locales >= 2
"""

HEAVIEST_QUERIES_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, query_id))::INTEGER AS rank, query_id, n,
       n::DOUBLE / (SELECT count(*) FROM query_judgments)::DOUBLE * 100 AS share
FROM (SELECT query_id, count(*)::BIGINT AS n FROM query_judgments GROUP BY query_id)
ORDER BY rank LIMIT 10
"""

PRODUCTS_PER_QUERY_SQL = """
SELECT query_id, count(*)::BIGINT AS n_rows, count(DISTINCT product_id)::BIGINT AS n_products
FROM query_judgments GROUP BY query_id
"""

QUERIES_WITHOUT_SOURCE_SQL = """
SELECT query_id, count(*)::BIGINT AS n_rows FROM query_judgments
WHERE query_id NOT IN (SELECT query_id FROM query_sources) GROUP BY query_id
"""

SOURCE_DISTRIBUTION_SQL = """
SELECT source, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM query_sources)::DOUBLE * 100 AS pct
FROM query_sources GROUP BY source
"""
