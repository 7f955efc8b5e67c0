"""Composite reports built from the operators.

Each report returns a dict of named result DataFrames plus one flat
``report`` DataFrame with the columns
``(section, table_name, item, metric, value_num, value_text)``, so a whole
analysis can be written out as one table or compared row by row.  All parts
stay lazy; where several parts read the same table, identical partial
aggregates are reused by the planner's exchange reuse.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.functions.text import text_length
from relscope.operators import labels, overlap, profile, search
from relscope.plans import insights
from relscope.sources.audit import audit_parquet_files, read_valid_files, scan_valid_files
from relscope.sources.registry import TableRegistry, load_table

LOGGER = logging.getLogger(__name__)

REPORT_COLUMNS = ["section", "table_name", "item", "metric", "value_num", "value_text"]
REPORT_SCHEMA = "section string, table_name string, item string, metric string, value_num double, value_text string"
JUDGMENTS = "query_judgments"
CATALOG = "product_catalog"


def melt(df: DataFrame, section: str, table_name: Column | str | None, item: Column | str | None, metrics: list[str]) -> DataFrame:
    """Flatten metric columns of ``df`` into report rows, one per metric.

    Numeric metrics go to ``value_num``, others to ``value_text``.
    ``table_name`` and ``item`` name a column of ``df``, or are a Column.
    """
    types = dict(df.dtypes)
    entries = []
    for m in metrics:
        numeric = types[m] in ("bigint", "int", "double", "float", "smallint", "tinyint") or types[m].startswith("decimal")
        num = f"CAST(`{m}` AS double)" if numeric else "CAST(NULL AS double)"
        text = "CAST(NULL AS string)" if numeric else f"CAST(`{m}` AS string)"
        entries.append(f"named_struct('metric', '{m}', 'value_num', {num}, 'value_text', {text})")
    base = df
    labels = {}
    for key, v in (("_table_name", table_name), ("_item", item)):
        if v is None:
            labels[key] = "CAST(NULL AS string)"
        elif isinstance(v, str):
            labels[key] = f"CAST(`{v}` AS string)"
        else:
            base = base.withColumn(key, v.cast("string"))
            labels[key] = f"`{key}`"
    return base.selectExpr(
        f"'{section}' AS section",
        f"{labels['_table_name']} AS table_name",
        f"{labels['_item']} AS item",
        "inline(array(" + ", ".join(entries) + "))",
    )


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def business_metrics(judgments: DataFrame) -> DataFrame:
    """Per non-null label: rows and share of all rows, with the raw query
    figures of the whole table repeated on each row.

    Label rows and the row total come from one (label, n) count table; the
    raw query and product figures come from per-query and per-product count
    tables (one row per distinct value), read as scalar subqueries.  Without
    a query column the query and product figures are null, without a product
    column the product figure is.
    """
    per_label = labels.label_counts_and_shares(judgments)
    if "query" not in judgments.columns:
        return per_label.select(
            "*",
            F.lit(None).cast("bigint").alias("raw_unique_queries"),
            F.lit(None).cast("double").alias("raw_avg_query_length"),
            F.lit(None).cast("double").alias("queries_per_product"),
        )
    per_query = judgments.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("query").isNotNull()
    raw = per_query.agg(
        F.count("query").cast("bigint").alias("raw_unique_queries"),
        F.try_divide(
            F.sum(F.when(present, text_length("query").cast("bigint") * F.col("n"))).cast("double"),
            F.sum(F.when(present, F.col("n"))).cast("double"),
        ).alias("raw_avg_query_length"),
    )
    # Both figures in one value, so that the subquery runs once.
    raw = raw.select(F.struct("*")).scalar()
    products = F.lit(None).cast("double")
    if "product_id" in judgments.columns:
        per_product = judgments.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        products = per_product.agg(F.try_divide(F.sum("n").cast("double"), F.count("product_id").cast("double"))).scalar()
    return per_label.select(
        "esci_label",
        "n",
        "pct_of_rows",
        raw["raw_unique_queries"].alias("raw_unique_queries"),
        raw["raw_avg_query_length"].alias("raw_avg_query_length"),
        products.alias("queries_per_product"),
    )


def table_report(df: DataFrame, table_name: str) -> DataFrame:
    """Flat profile of one table: shape, size, duplicates and per-column metrics.

    Three aggregates over the table: cell metrics with the logical size
    (one pass feeds both the column rows and the size row), distinct
    counts, and the duplicate-row count.
    """
    columns, size = profile.table_profile_and_size(df, table_name)
    dups = profile.duplicate_summary(df, table_name)
    metrics = ["n_missing", "pct_missing", "n_unique", "avg_length", "max_length", "min_length", "n_empty"]
    return union_all(
        [
            melt(size, "profile", "table_name", None, ["row_count", "column_count", "size_bytes", "size_mb"]),
            melt(dups, "profile", "table_name", None, ["n_duplicates", "pct_duplicates"]),
            melt(columns, "profile", "table_name", "column_name", ["data_type", *metrics]),
        ]
    )


def dataset_relationships(judgments: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Product-id overlap, or a zero-row result when there is no catalog.

    A table without a product column has no ids.
    """
    if catalog is None:
        return judgments.sparkSession.createDataFrame(
            [], "common_products bigint, train_only_products bigint, products_only_products bigint"
        )
    sides = [
        df if "product_id" in df.columns else df.limit(0).select(F.lit(None).cast("string").alias("product_id"))
        for df in (judgments, catalog)
    ]
    return overlap.dataset_relationships(*sides)


def dataset_profile(judgments: DataFrame, catalog: DataFrame | None = None, timestamp: str | None = None) -> DataFrame:
    """Profile of the judgments and (if given) catalog tables, their product-id
    overlap, the label and query figures of the judgments, and a run timestamp.

    ``timestamp`` fixes the stamp (ISO text); by default it is the time the
    plan runs.
    """
    spark = judgments.sparkSession
    stamp = F.lit(timestamp) if timestamp is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    parts = [
        spark.range(1).select(
            F.lit("run").alias("section"),
            F.lit(None).cast("string").alias("table_name"),
            F.lit(None).cast("string").alias("item"),
            F.lit("timestamp").alias("metric"),
            F.lit(None).cast("double").alias("value_num"),
            stamp.alias("value_text"),
        ),
        table_report(judgments, JUDGMENTS),
    ]
    if "esci_label" in judgments.columns:
        bm = business_metrics(judgments)
        parts.append(
            melt(
                bm,
                "business_metrics",
                F.lit(JUDGMENTS),
                "esci_label",
                ["n", "pct_of_rows", "raw_unique_queries", "raw_avg_query_length", "queries_per_product"],
            )
        )
    if catalog is not None:
        parts.append(table_report(catalog, CATALOG))
        rel = dataset_relationships(judgments, catalog)
        parts.append(melt(rel, "relationships", None, None, ["common_products", "train_only_products", "products_only_products"]))
    return union_all(parts)


def label_analysis(judgments: DataFrame) -> dict[str, DataFrame]:
    """The tables behind a relevance-label dashboard.

    ``distribution`` (rows per label), ``shares`` (share of labeled rows),
    ``query_length`` (box statistics per label; left out without a query
    column), ``score`` and ``insights`` (label rules), plus ``report``.
    Without a label column every part is empty.
    """
    spark = judgments.sparkSession
    if "esci_label" not in judgments.columns:
        empty = spark.createDataFrame([], REPORT_SCHEMA)
        return {"report": empty}
    out = {
        "distribution": labels.label_distribution(judgments),
        "shares": labels.label_pct_of_labeled(judgments),
        "score": labels.quality_score(judgments),
        "insights": insights.label_insights(judgments).drop("seq"),
    }
    parts = [
        melt(out["distribution"], "labels", F.lit(JUDGMENTS), "esci_label", ["n"]),
        melt(out["shares"], "labels", F.lit(JUDGMENTS), "esci_label", ["pct"]),
        melt(out["score"], "labels", F.lit(JUDGMENTS), None, ["quality_score"]),
        melt(out["insights"], "insights", F.lit(JUDGMENTS), "code", ["value", "message"]),
    ]
    if "query" in judgments.columns:
        out["query_length"] = labels.query_length_by_label(judgments)
        box = ["n", "min_length", "q1", "median", "q3", "max_length", "whisker_low", "whisker_high", "n_outliers"]
        parts.append(melt(out["query_length"], "query_length_by_label", F.lit(JUDGMENTS), "esci_label", box))
    out["report"] = union_all(parts)
    return out


def query_analysis(judgments: DataFrame) -> dict[str, DataFrame]:
    """Search-query summary: totals, length statistics, top queries and the
    two query rules, plus ``report``.  Empty without a query column."""
    spark = judgments.sparkSession
    if "query" not in judgments.columns:
        empty = spark.createDataFrame([], REPORT_SCHEMA)
        return {"report": empty}
    out = {
        "summary": search.query_summary(judgments),
        "length_distribution": search.query_length_distribution(judgments),
        "most_common": search.most_common_queries(judgments),
        "insights": insights.query_insights(judgments).drop("seq"),
    }
    dist = ["n", "mean", "std", "min_length", "p25", "p50", "p75", "max_length"]
    out["report"] = union_all(
        [
            melt(out["summary"], "queries", F.lit(JUDGMENTS), None, ["total_queries", "unique_queries", "avg_query_length"]),
            melt(out["length_distribution"], "query_length", F.lit(JUDGMENTS), None, dist),
            melt(out["most_common"], "most_common_queries", F.lit(JUDGMENTS), "query", ["n"]),
            melt(out["insights"], "insights", F.lit(JUDGMENTS), "code", ["value", "message"]),
        ]
    )
    return out


def headline_figures(judgments: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """One row with the report's main figures, whatever columns there are.

    A figure without its column is null.  The query figures also need
    labels, since they belong to the label report, and rows per product need
    queries.  Judgments without product ids have none in common with the
    catalog; without a catalog that number is unknown.
    """

    def figure(needed: set[str], value: str, kind: str) -> Column:
        return F.expr(value if needed <= set(judgments.columns) else f"cast(null as {kind})")

    per_product = "try_divide(cast(count(1) as double), count(distinct product_id))"
    out = judgments.agg(
        F.count(F.lit(1)).alias("n_rows"),
        figure({"query", "esci_label"}, "count(distinct query)", "bigint").alias("raw_unique_queries"),
        figure({"query", "esci_label", "product_id"}, per_product, "double").alias("queries_per_product"),
    )
    score, common = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    if "esci_label" in judgments.columns:
        score = labels.quality_score(judgments).scalar()
    if catalog is not None:
        common = overlap.common_products(overlap.distinct_products(judgments), overlap.distinct_products(catalog)).scalar()
    return out.select(
        "n_rows", score.alias("quality_score"), "raw_unique_queries", "queries_per_product", common.alias("common_products")
    )


def headline_report(spark: SparkSession, source: TableRegistry) -> DataFrame:
    """The main figures from the valid files of both tables, with the number of files rejected.

    Every file is validated first; damaged ones are logged with the reason
    and left out.  Without any valid file of judgments there are no rows to
    count, and without one of the catalog no products to compare.
    """
    tables, n_rejected = {}, 0
    for name in (JUDGMENTS, CATALOG):
        rejected, tables[name] = scan_valid_files(spark, source.path(name))
        for file, status in rejected.collect():
            LOGGER.warning("table %s: left out %s (%s)", name, file, status)
            n_rejected += 1
    judgments = spark.createDataFrame([], "product_id string") if tables[JUDGMENTS] is None else tables[JUDGMENTS]
    return headline_figures(judgments, tables[CATALOG]).select(F.lit(n_rejected).cast("bigint").alias("n_rejected"), "*")


def complete_analysis(
    spark: SparkSession,
    source: TableRegistry | str,
    audit: bool = True,
    timestamp: str | None = None,
) -> DataFrame:
    """The whole report as one flat DataFrame.

    Audits the Parquet files of both tables, reads the valid ones, profiles
    them, compares their product ids, analyses labels and queries, applies
    every rule and states the overall score.  A damaged file is named in the
    audit section and its rows are left out.  Judgments without any valid
    file are an error; a catalog without one leaves its parts out.  With
    ``audit=False`` all files are taken to be valid.
    """
    registry = source if isinstance(source, TableRegistry) else TableRegistry.from_folder(source)
    parts, tables = [], {}
    for name in (JUDGMENTS, CATALOG):
        if audit and registry.path(name):
            # One small row per file, kept because both the report and the choice of files need it.
            files = audit_parquet_files(spark, [registry.path(name)]).cache()
            parts.append(melt(files, "audit", "file", "status", ["size_bytes", "n_rows"]))
            tables[name] = read_valid_files(spark, registry.path(name), files)[1]
        else:
            tables[name] = load_table(spark, registry, name)
    judgments, catalog = tables[JUDGMENTS], tables[CATALOG]
    if judgments is None:
        raise ValueError("the judgments table is required and could not be loaded")
    parts.append(dataset_profile(judgments, catalog, timestamp))
    parts.append(label_analysis(judgments)["report"])
    parts.append(query_analysis(judgments)["report"])
    summary = insights.summary_insight(judgments)
    parts.append(melt(summary, "summary", F.lit(JUDGMENTS), "code", ["value", "value_text", "message"]))
    return union_all(parts)


# Reference SQL (DuckDB, over views named after the tables) for the
# business metrics of the judgments table.
BUSINESS_METRICS_SQL = """
SELECT esci_label, count(*)::BIGINT AS n,
       count(*)::DOUBLE / (SELECT count(*) FROM query_judgments)::DOUBLE * 100 AS pct_of_rows,
       (SELECT count(DISTINCT query) FROM query_judgments)::BIGINT AS raw_unique_queries,
       (SELECT avg(length(query)) FROM query_judgments) AS raw_avg_query_length,
       (SELECT count(*)::DOUBLE / nullif(count(DISTINCT product_id), 0)::DOUBLE FROM query_judgments)
         AS queries_per_product
FROM query_judgments WHERE esci_label IS NOT NULL GROUP BY esci_label
"""
