"""Month-to-month drift of relevance labels and of the mix of queries.

Every judgment takes the time at which it was made; the rest works on one
row per month and label or query.  Two months are compared by their total
variation distance: the percentage of rows that would have to change for
one month's mix to become the other's, which is 100 less what both share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_WEIGHTS
from relscope.functions.text import normalize_query
from relscope.operators.labels import LABEL, score_expr
from relscope.operators.search import _NORMALIZED_SQL


def _monthly_counts(judgments: DataFrame, times: DataFrame, item: Column) -> DataFrame:
    """``(month, item, n)``: judgment rows per month and non-null item."""
    month = F.trunc(F.col("judged_at").cast("date"), "month").alias("month")
    dated = times.where(F.col("judged_at").isNotNull()).select("example_id", month)
    rows = judgments.select("example_id", item.alias("item")).where(F.col("item").isNotNull())
    return rows.join(dated, "example_id").groupBy("month", "item").agg(F.count(F.lit(1)).alias("n"))


def _mix_by_month(counts: DataFrame) -> DataFrame:
    """Per month with rows: ``n_rows``, distinct items, items never seen before and their rows, and the shift."""
    months = counts.groupBy("month").agg(F.sum("n").alias("n_rows"))
    # One row per month, so a window over all of them stays small.
    months = months.withColumn("previous", F.lag("month").over(Window.orderBy("month")))
    history = Window.partitionBy("item").orderBy("month")
    pct = F.col("n") * 100.0 / F.col("n_rows")
    items = (
        counts.join(months, "month")
        .withColumn("pct", pct)
        .withColumn("last_month", F.lag("month").over(history))
        .withColumn("last_pct", F.lag("pct").over(history))
    )
    shared = F.when(F.col("last_month") == F.col("previous"), F.least("pct", "last_pct")).otherwise(0.0)
    new = F.col("last_month").isNull()
    return items.groupBy("month").agg(
        F.first("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(new).alias("n_new"),
        F.coalesce(F.sum(F.when(new, F.col("n"))), F.lit(0)).alias("new_rows"),
        F.when(F.first("previous").isNotNull(), F.greatest(F.lit(0.0), 100.0 - F.sum(shared))).alias("shift"),
    )


def label_drift(judgments: DataFrame, times: DataFrame) -> DataFrame:
    """Per month: labeled rows, label shares, the relevance score and the shift of labels.

    Rows without a time or label are left out.  ``label_shift`` compares all
    labels as stored with those of the latest earlier month that has rows;
    it is null for the first month.
    """
    counts = _monthly_counts(judgments, times, F.col(LABEL))
    per_label = [F.sum(F.when(F.col("item") == x, F.col("n")).otherwise(0)).alias(x) for x in LABEL_WEIGHTS]
    shares = counts.groupBy("month").agg(F.sum("n").alias("n_labeled"), *per_label)
    shares = shares.select(
        "month", "n_labeled", *[(F.col(x) * 100.0 / F.col("n_labeled")).alias(f"pct_{x.lower()}") for x in LABEL_WEIGHTS]
    )
    pcts = [f"pct_{x.lower()}" for x in LABEL_WEIGHTS]
    return shares.join(_mix_by_month(counts), "month").select(
        "month", "n_labeled", *pcts, score_expr(*map(F.col, pcts)).alias("quality_score"), F.col("shift").alias("label_shift")
    )


def query_mix_drift(judgments: DataFrame, times: DataFrame) -> DataFrame:
    """Per month: rows, distinct normalized queries, queries in no earlier month, and the shift of the mix.

    Rows without a time or query are left out; ``mix_shift`` is null for the
    first month.
    """
    mix = _mix_by_month(_monthly_counts(judgments, times, normalize_query("query")))
    return mix.select(
        "month",
        "n_rows",
        F.col("n_items").alias("n_queries"),
        F.col("n_new").alias("n_new_queries"),
        (F.col("new_rows") * 100.0 / F.col("n_rows")).alias("pct_new_rows"),
        F.col("shift").alias("mix_shift"),
    )


# Reference SQL (DuckDB, over views named after the tables).  The shift is
# written as its definition, half the sum of absolute differences.

_SHIFT_SQL = """
counts AS (SELECT month, item, count(*) AS n FROM dated GROUP BY ALL),
months AS (SELECT month, sum(n) AS n_rows, lag(month) OVER (ORDER BY month) AS previous FROM counts GROUP BY month),
pcts AS (SELECT month, item, n * 100.0::DOUBLE / n_rows AS pct FROM counts JOIN months USING (month)),
pairs AS (SELECT month, item, pct FROM pcts
          UNION ALL SELECT m.month, p.item, -p.pct FROM months m JOIN pcts p ON p.month = m.previous),
shifts AS (SELECT month, sum(abs(d)) / 2 AS shift FROM (SELECT month, item, sum(pct) AS d FROM pairs GROUP BY ALL)
           GROUP BY month)
"""

LABEL_DRIFT_SQL = f"""
WITH dated AS (SELECT date_trunc('month', judged_at)::DATE AS month, esci_label AS item
               FROM query_judgments JOIN judgment_times USING (example_id)
               WHERE judged_at IS NOT NULL AND esci_label IS NOT NULL),
{_SHIFT_SQL},
shares AS (SELECT month, count(*) AS n_labeled,
                  count(*) FILTER (WHERE item = 'E') * 100.0::DOUBLE / count(*) AS pct_e,
                  count(*) FILTER (WHERE item = 'S') * 100.0::DOUBLE / count(*) AS pct_s,
                  count(*) FILTER (WHERE item = 'C') * 100.0::DOUBLE / count(*) AS pct_c,
                  count(*) FILTER (WHERE item = 'I') * 100.0::DOUBLE / count(*) AS pct_i
           FROM dated GROUP BY month)
SELECT month, n_labeled, pct_e, pct_s, pct_c, pct_i,
       greatest(0.0, least(100.0, pct_e + 0.8 * pct_s + 0.6 * pct_c - 0.5 * pct_i)) AS quality_score,
       CASE WHEN previous IS NOT NULL THEN shift END AS label_shift
FROM shares JOIN months USING (month) JOIN shifts USING (month)
"""

QUERY_MIX_DRIFT_SQL = f"""
WITH dated AS (SELECT date_trunc('month', judged_at)::DATE AS month, {_NORMALIZED_SQL} AS item
               FROM query_judgments JOIN judgment_times USING (example_id)
               WHERE judged_at IS NOT NULL AND query IS NOT NULL),
{_SHIFT_SQL},
firsts AS (SELECT item, min(month) AS month FROM dated GROUP BY item),
news AS (SELECT month, count(*) AS n_new, sum(n) AS new_rows FROM firsts JOIN counts USING (month, item) GROUP BY month),
sizes AS (SELECT month, count(*) AS n_queries FROM counts GROUP BY month)
SELECT month, n_rows::BIGINT AS n_rows, n_queries, coalesce(n_new, 0) AS n_new_queries,
       coalesce(new_rows, 0) * 100.0::DOUBLE / n_rows AS pct_new_rows,
       CASE WHEN previous IS NOT NULL THEN shift END AS mix_shift
FROM months JOIN sizes USING (month) JOIN shifts USING (month) LEFT JOIN news USING (month)
"""
