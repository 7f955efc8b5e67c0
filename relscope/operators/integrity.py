"""Integrity checks on judgments and catalog rows.

These find the rows a data team would review before training or evaluating
a ranker: pairs judged with conflicting labels, catalog ids listed more than
once, and catalog text that is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.operators.profile import _prepare, row_digest_sql

CATALOG_TEXT = {
    "pct_no_title": "product_title",
    "pct_no_description": "product_description",
    "pct_no_bullets": "product_bullet_point",
    "pct_no_brand": "product_brand",
    "pct_no_color": "product_color",
}


def conflicting_judgments(judgments: DataFrame) -> DataFrame:
    """(query, product) pairs whose non-null labels take two or more values.

    One aggregation on the pair: rows are counted and the distinct labels
    gathered as a set, which is combined on each partition before the
    shuffle, so a pair judged many times sends one small set per partition
    and the pairs are shuffled once.
    """
    pairs = (
        judgments.where(F.col("product_id").isNotNull())
        .groupBy("query_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("esci_label")).alias("labels"),
        )
    )
    return pairs.where(F.size("labels") >= 2)


def repeated_catalog_ids(catalog: DataFrame) -> DataFrame:
    """Catalog ids on two or more rows, with their locales and exact copies.

    One scan: rows are counted by id, locale and a digest of the whole row,
    and these counts by id.  Exact copies are rows beyond the distinct ones.
    A null id counts as one id.
    """
    safe, cols = _prepare(catalog)
    keys = {c.name: c.key for c in cols}
    distinct_rows = (
        safe.selectExpr(
            f"{keys['product_id']} AS product_id",
            f"{keys['product_locale']} AS product_locale",
            f"{row_digest_sql(cols)} AS digest",
        )
        .groupBy("product_id", "product_locale", "digest")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        distinct_rows.groupBy("product_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.size(F.collect_set("product_locale")).cast("bigint").alias("n_locales"),
            (F.sum("n") - F.count(F.lit(1))).alias("exact_copies"),
        )
        .where(F.col("n_rows") >= 2)
    )


def catalog_text_completeness_by_locale(catalog: DataFrame) -> DataFrame:
    """Per locale: share of rows whose title, description, bullets, brand or
    color is null or the empty string (white space alone is a value)."""
    n_rows = F.count(F.lit(1))
    shares = [
        (F.count_if(F.col(c).isNull() | (F.col(c) == F.lit(""))).cast("double") / n_rows.cast("double") * F.lit(100.0)).alias(out)
        for out, c in CATALOG_TEXT.items()
    ]
    return catalog.groupBy("product_locale").agg(n_rows.alias("n_rows"), *shares)


# Reference SQL (DuckDB, over views named after the tables) for the checks.

CONFLICTING_JUDGMENTS_SQL = """
SELECT query_id, product_id, count(*)::BIGINT AS n_rows,
       list_sort(list_distinct(list(esci_label) FILTER (WHERE esci_label IS NOT NULL))) AS labels
FROM query_judgments WHERE product_id IS NOT NULL
GROUP BY query_id, product_id
HAVING count(DISTINCT esci_label) >= 2
"""

REPEATED_CATALOG_IDS_SQL = """
WITH d AS (SELECT product_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM product_catalog) GROUP BY product_id)
SELECT c.product_id, count(*)::BIGINT AS n_rows, count(DISTINCT c.product_locale)::BIGINT AS n_locales,
       (count(*) - any_value(d.n_distinct))::BIGINT AS exact_copies
FROM product_catalog c JOIN d ON c.product_id IS NOT DISTINCT FROM d.product_id
GROUP BY c.product_id HAVING count(*) >= 2
"""

CATALOG_TEXT_COMPLETENESS_BY_LOCALE_SQL = """
SELECT product_locale, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE product_title IS NULL OR product_title = '')::DOUBLE / count(*)::DOUBLE * 100 AS pct_no_title,
  count(*) FILTER (WHERE product_description IS NULL OR product_description = '')::DOUBLE / count(*)::DOUBLE * 100
    AS pct_no_description,
  count(*) FILTER (WHERE product_bullet_point IS NULL OR product_bullet_point = '')::DOUBLE / count(*)::DOUBLE * 100
    AS pct_no_bullets,
  count(*) FILTER (WHERE product_brand IS NULL OR product_brand = '')::DOUBLE / count(*)::DOUBLE * 100 AS pct_no_brand,
  count(*) FILTER (WHERE product_color IS NULL OR product_color = '')::DOUBLE / count(*)::DOUBLE * 100 AS pct_no_color
FROM product_catalog GROUP BY product_locale
"""
