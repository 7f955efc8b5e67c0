"""Plan checks: every job stays in the JVM, avoids cross products and reads
only the columns it needs."""

import os
import re

import pytest

from relscope import jobs
from relscope.operators.profile import unique_counts

# Jobs whose plans are built without running Spark jobs first.
LAZY_JOBS = [
    "text_columns", "filter_by_label", "normalize_query", "text_length", "stringify", "label_name",
    "table_shape", "column_types", "table_size", "missing_values", "missing_percentage", "total_missing_cells",
    "duplicate_rows", "duplicate_percentage", "unique_counts", "text_length_stats", "empty_strings",
    "catalog_totals", "quality_check", "table_profile", "shared_table_profile", "label_distribution",
    "label_pct_of_rows", "label_pct_of_labeled", "quality_score", "quality_score_by_locale",
    "quality_score_by_split", "quality_score_by_task_set", "quality_score_by_query_length", "brand_quality_score", "label_scorecard", "product_judgment_load", "unknown_labels", "query_label_mix",
    "label_distribution_by_source", "query_length_by_label", "business_metrics", "raw_unique_queries",
    "raw_avg_query_length", "queries_per_product", "total_queries", "unique_queries", "avg_query_length",
    "query_length_distribution", "most_common_queries", "ranked_top_queries", "query_variants", "locale_query_overlap",
    "heaviest_queries", "products_per_query", "queries_without_source", "source_distribution",
    "distinct_products", "dataset_relationships", "common_products", "train_only_products",
    "products_only_products", "catalog_coverage_by_locale", "unmatched_judgments", "conflicting_judgments",
    "repeated_catalog_ids", "catalog_text_completeness_by_locale", "exact_match_insight", "irrelevant_insight",
    "conversion_loss_insight", "cross_sell_insight", "short_query_insight", "query_diversity_insight",
    "summary_insight", "all_insights", "dataset_profile", "label_analysis", "query_analysis",
]

FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_job_stays_in_jvm_without_cross_products(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize(
    "name, schemas",
    [
        ("quality_score", {"struct<esci_label:string>"}),
        ("label_distribution", {"struct<esci_label:string>"}),
        ("most_common_queries", {"struct<query:string>"}),
        ("dataset_relationships", {"struct<product_id:string>"}),
        ("products_per_query", {"struct<query_id:bigint,product_id:string>"}),
    ],
)
def test_scans_read_only_needed_columns(spark, data_root, name, schemas):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == schemas


def test_catalog_completeness_skips_the_id_column(spark, data_root):
    plan = plan_of(jobs.catalog_text_completeness_by_locale(spark, os.path.join(data_root, "sf0.001")))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all("product_id" not in s for s in schemas)


def test_label_filter_reaches_the_scan(spark, data_root):
    plan = plan_of(jobs.filter_by_label(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(esci_label), EqualTo(esci_label,E)]" in plan


def test_file_audit_is_the_only_python_step(spark, data_root):
    plan = plan_of(jobs.audit_parquet_files(spark, os.path.join(data_root, "sf0.001")))
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan


def test_distinct_counts_shuffle_no_long_text(spark, data_root):
    catalog = spark.read.parquet(os.path.join(data_root, "sf0.001", "product_catalog.parquet"))
    plan = plan_of(unique_counts(catalog, "product_catalog"))
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\], functions", plan)
    # All columns are strings; what is grouped and sent on are their digests.
    assert any("sha2" in key for key in keys) and not any(re.search(r"\bc\d+#", key) for key in keys)
