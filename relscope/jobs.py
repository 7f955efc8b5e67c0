"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
tables as ``<name>.parquet`` and returns the result DataFrame.

These are the entry points a scheduler or a notebook calls; each reads the
tables it needs, whole, and hands the work to the operators.  Table names:
``query_judgments`` (graded query-product pairs), ``product_catalog`` (one
listing per product and locale), ``query_sources`` (how each query was made)
and ``judgment_times`` (when each judgment was made).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.functions.text import label_name as label_name_expr
from relscope.functions.text import stringify as stringify_expr
from relscope.operators import (
    classifier,
    dependencies,
    drift,
    inclusion,
    incremental,
    integrity,
    labels,
    matching,
    near_copies,
    overlap,
    profile,
    search,
    segments,
    serving,
    spelling,
    two_tower,
    uncertainty,
)
from relscope.plans import insights, publish, report
from relscope.sources import audit, registry
from relscope.sources.registry import RELEVANCE_TABLES, TableRegistry
from relscope.sources.workspace import new_folder
from relscope.streaming.quality_monitor import QualityMonitor

JUDGMENTS = "query_judgments"
CATALOG = "product_catalog"
SOURCES = "query_sources"
TIMES = "judgment_times"
JUDGMENTS_SCHEMA = (
    "example_id bigint, query string, query_id bigint, product_id string, product_locale string, "
    "esci_label string, small_version int, large_version int, split string"
)

# Tables of other data sets that may share keys with these or each other.
JOINABLE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")

# Tables of other data sets that the generic profile also covers.
SHARED_TABLES = ("documents", "events", "embeddings", "conversations")


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _tables(spark: SparkSession, base_dir: str, names=RELEVANCE_TABLES) -> dict[str, DataFrame]:
    return {name: _read(spark, base_dir, name) for name in names}


# Sources


def load_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The judgments table as stored, from its valid files; the reason is
    logged and no rows are returned when there is nothing to read."""
    df = registry.load_table(spark, TableRegistry.from_folder(base_dir), JUDGMENTS, audit=True)
    return spark.createDataFrame([], JUDGMENTS_SCHEMA) if df is None else df


def load_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which registered tables loaded, with their row and column counts."""
    return registry.load_catalog(spark, TableRegistry.from_folder(base_dir))[1]


def audit_parquet_files(spark: SparkSession, base_dir: str, extra_paths: tuple[str, ...] = ()) -> DataFrame:
    """Status of every Parquet file of the three tables, plus ``extra_paths``."""
    reg = TableRegistry.from_folder(base_dir)
    return audit.audit_parquet_files(spark, [reg.path(n) for n in RELEVANCE_TABLES] + list(extra_paths))


def scan_valid_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invalid files of the judgments table's folder (none when all are valid)."""
    return audit.scan_valid_files(spark, TableRegistry.from_folder(base_dir).path(JUDGMENTS))[0]


# Projections and scalar functions


def text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.text_columns(_read(spark, base_dir, JUDGMENTS))


def filter_by_label(spark: SparkSession, base_dir: str, label: str = "E") -> DataFrame:
    return labels.filter_by_label(_read(spark, base_dir, JUDGMENTS), label)


def normalize_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.normalized_queries(_read(spark, base_dir, JUDGMENTS))


def text_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.query_lengths(_read(spark, base_dir, JUDGMENTS))


def stringify(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _read(spark, base_dir, JUDGMENTS)
    return df.select("example_id", stringify_expr("esci_label").alias("label_text"))


def label_name(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _read(spark, base_dir, JUDGMENTS)
    return df.select("example_id", label_name_expr("esci_label").alias("label_name"))


# Profiling of the three tables


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.table_shape, _tables(spark, base_dir))


def column_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.column_types, _tables(spark, base_dir))


def table_size(spark: SparkSession, base_dir: str) -> DataFrame:
    out = profile.for_tables(profile.table_size, _tables(spark, base_dir))
    return out.select("table_name", "size_bytes", "size_mb")


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.missing_values, _tables(spark, base_dir))


def missing_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.missing_percentage, _tables(spark, base_dir))


def total_missing_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.total_missing_cells, _tables(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.duplicate_rows, _tables(spark, base_dir))


def duplicate_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.duplicate_percentage, _tables(spark, base_dir))


def unique_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = profile.for_tables(profile.unique_counts, _tables(spark, base_dir))
    return out.select("table_name", "column_name", "n_unique")


def approx_unique_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.approx_unique_counts, _tables(spark, base_dir))


def text_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.text_length_stats, _tables(spark, base_dir))


def empty_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.empty_strings, _tables(spark, base_dir))


def catalog_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.catalog_totals(_tables(spark, base_dir))


def quality_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.quality_check, _tables(spark, base_dir))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.table_profile, _tables(spark, base_dir))


def shared_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.for_tables(profile.shared_table_profile, _tables(spark, base_dir, SHARED_TABLES))


# Relevance labels


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_distribution(_read(spark, base_dir, JUDGMENTS))


def label_pct_of_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_pct_of_rows(_read(spark, base_dir, JUDGMENTS))


def label_pct_of_labeled(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_pct_of_labeled(_read(spark, base_dir, JUDGMENTS))


def label_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of labeled rows per label, with the table's score."""
    return labels.label_scorecard(_read(spark, base_dir, JUDGMENTS))


def quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.quality_score(_read(spark, base_dir, JUDGMENTS))


def quality_score_by_locale(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.quality_score_by_locale(_read(spark, base_dir, JUDGMENTS))


def quality_score_by_query_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.quality_score_by_query_length(_read(spark, base_dir, JUDGMENTS))


def quality_score_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.quality_score_by_split(_read(spark, base_dir, JUDGMENTS))


def quality_score_by_task_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.quality_score_by_task_set(_read(spark, base_dir, JUDGMENTS))


def product_judgment_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, share of all rows and label shares per judged product and locale."""
    return labels.product_judgment_load(_read(spark, base_dir, JUDGMENTS))


def brand_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label shares and relevance score per catalog brand."""
    return labels.brand_quality_score(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def unknown_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.unknown_labels(_read(spark, base_dir, JUDGMENTS))


def query_label_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.query_label_mix(_read(spark, base_dir, JUDGMENTS))


def label_distribution_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_distribution_by_source(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, SOURCES))


def query_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.query_length_by_label(_read(spark, base_dir, JUDGMENTS))


def business_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.business_metrics(_read(spark, base_dir, JUDGMENTS))


def raw_unique_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.raw_unique_queries(_read(spark, base_dir, JUDGMENTS))


def raw_avg_query_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.raw_avg_query_length(_read(spark, base_dir, JUDGMENTS))


def queries_per_product(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _read(spark, base_dir, JUDGMENTS)
    return df.agg(
        F.try_divide(F.count(F.lit(1)).cast("double"), F.count_distinct("product_id").cast("double")).alias(
            "queries_per_product"
        )
    )


# Search queries


def total_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.total_queries(_read(spark, base_dir, JUDGMENTS))


def unique_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.unique_queries(_read(spark, base_dir, JUDGMENTS))


def avg_query_length(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.avg_query_length(_read(spark, base_dir, JUDGMENTS))


def query_length_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.query_length_distribution(_read(spark, base_dir, JUDGMENTS))


def most_common_queries(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return search.most_common_queries(_read(spark, base_dir, JUDGMENTS), k)


def ranked_top_queries(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return search.ranked_top_queries(_read(spark, base_dir, JUDGMENTS), k)


def query_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.query_variants(_read(spark, base_dir, JUDGMENTS))


def locale_query_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.locale_query_overlap(_read(spark, base_dir, JUDGMENTS))


def heaviest_queries(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return search.heaviest_queries(_read(spark, base_dir, JUDGMENTS), k)


def products_per_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.products_per_query(_read(spark, base_dir, JUDGMENTS))


def queries_without_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.queries_without_source(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, SOURCES))


def source_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.source_distribution(_read(spark, base_dir, SOURCES))


def search_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent queries for everything a user may have typed so far."""
    return serving.search_suggestions(_read(spark, base_dir, JUDGMENTS))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """5 to 20 listed products for every query, the judged ones first."""
    return serving.product_recommendations(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def brand_searches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches that name a catalog brand, and how well its own and other products answer them."""
    return matching.brand_searches(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def text_ranking_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How good a ranking of each query's products by their titles is."""
    return matching.text_ranking_evaluation(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def relevance_classifier(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Grades of the test split by a model learned from the train split.

    The model is saved to ``model_path``; without one it lasts until the
    application ends.
    """
    path = model_path or new_folder(spark, "relevance-model")
    return classifier.relevance_classifier(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG), path)


# Publishing


def publish_judged_listings(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The clean table of judged listings, written with its quarantine and the rejected files.

    The tables are written below ``folder``; without one they last until
    the application ends.
    """
    target = folder or new_folder(spark, "judged-listings")
    return publish.publish_judged_listings(spark, TableRegistry.from_folder(base_dir), target)


# Drift


def label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label shares, score and shift of labels from month to month."""
    return drift.label_drift(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, TIMES))


def query_mix_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """New queries and shift of the query mix from month to month."""
    return drift.query_mix_drift(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, TIMES))


# Product overlap


def distinct_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.distinct_products(_read(spark, base_dir, JUDGMENTS))


def dataset_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.dataset_relationships(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def common_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.common_products(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def train_only_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.train_only_products(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def products_only_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.products_only_products(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def catalog_coverage_by_locale(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.catalog_coverage_by_locale(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def unmatched_judgments(spark: SparkSession, base_dir: str) -> DataFrame:
    return overlap.unmatched_judgments(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


# Integrity


def conflicting_judgments(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.conflicting_judgments(_read(spark, base_dir, JUDGMENTS))


def repeated_catalog_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.repeated_catalog_ids(_read(spark, base_dir, CATALOG))


def catalog_text_completeness_by_locale(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.catalog_text_completeness_by_locale(_read(spark, base_dir, CATALOG))


# Rules


def exact_match_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.exact_match_insight(_read(spark, base_dir, JUDGMENTS))


def irrelevant_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.irrelevant_insight(_read(spark, base_dir, JUDGMENTS))


def conversion_loss_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.conversion_loss_insight(_read(spark, base_dir, JUDGMENTS))


def cross_sell_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.cross_sell_insight(_read(spark, base_dir, JUDGMENTS))


def short_query_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.short_query_insight(_read(spark, base_dir, JUDGMENTS))


def query_diversity_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.query_diversity_insight(_read(spark, base_dir, JUDGMENTS))


def summary_insight(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.summary_insight(_read(spark, base_dir, JUDGMENTS))


def all_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return insights.all_insights(_read(spark, base_dir, JUDGMENTS))


# Models and searches for likeness


def two_tower_recommender(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Where a retrieval model learned from the train split ranks the products that match held-out queries."""
    tables = _read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG)
    return two_tower.two_tower_recommender(*tables, model_path or new_folder(spark, "two-tower-model"))


def misspelled_queries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queries that look like misspellings, with the more frequent one that was probably meant."""
    return spelling.misspelled_queries(_read(spark, base_dir, JUDGMENTS))


def near_copy_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of listings whose descriptions are near copies of each other."""
    return near_copies.near_copy_listings(_read(spark, base_dir, CATALOG))


def join_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose values all occur in a column of another table, and whether that one is a key."""
    return inclusion.join_candidates(_tables(spark, base_dir, (JUDGMENTS, CATALOG, SOURCES, TIMES, *JOINABLE_TABLES)))


def quality_score_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each locale's relevance score with a 95 % interval that allows for judgments of one query being alike."""
    return uncertainty.quality_score_interval(_read(spark, base_dir, JUDGMENTS))


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The smallest keys of each table and the smallest column sets that determine another column."""
    found = [dependencies.column_dependencies(df, name) for name, df in _tables(spark, base_dir, (JUDGMENTS, CATALOG, SOURCES, TIMES)).items()]
    return reduce(DataFrame.unionAll, found)


def unusual_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The broadest groups of judgments whose relevance score is far from the overall one."""
    return segments.unusual_segments(*(_read(spark, base_dir, name) for name in (JUDGMENTS, CATALOG, SOURCES)))


# Growing tables


def incremental_profile(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Column profile of the judgments after each month, from stored summaries of the months."""
    store = incremental.ProfileStore(spark, store_path or new_folder(spark, "profile-store"))
    return incremental.incremental_profile(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, TIMES), store)


def live_quality_monitor(spark: SparkSession, base_dir: str, monitor_path: str | None = None) -> DataFrame:
    """Locales and days whose last seven days have too few exact or too many irrelevant results.

    Run again with the same ``monitor_path``, it reads only files that are new.
    """
    # A stream's plain path must be a folder; a pattern may lead to a single file too.
    streams = [
        spark.readStream.schema(_read(spark, base_dir, name).schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet*")
        for name in (JUDGMENTS, TIMES)
    ]
    monitor = QualityMonitor(spark, monitor_path or new_folder(spark, "quality-monitor"))
    monitor.process(*streams)
    return monitor.flags()


# Reports


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.dataset_profile(_read(spark, base_dir, JUDGMENTS), _read(spark, base_dir, CATALOG))


def label_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.label_analysis(_read(spark, base_dir, JUDGMENTS))["report"]


def query_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.query_analysis(_read(spark, base_dir, JUDGMENTS))["report"]


def complete_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.complete_analysis(spark, TableRegistry.from_folder(base_dir))


# Reference SQL (DuckDB, over views named after the tables) for the jobs
# defined directly in this module.

LOAD_TABLE_SQL = "SELECT * FROM query_judgments"

TEXT_COLUMNS_SQL = "SELECT query, product_id, product_locale, esci_label, split FROM query_judgments"

STRINGIFY_SQL = "SELECT example_id, coalesce(esci_label, 'None') AS label_text FROM query_judgments"

LABEL_SCORECARD_SQL = """
WITH c AS (SELECT esci_label, count(*)::BIGINT AS n FROM query_judgments WHERE esci_label IS NOT NULL GROUP BY esci_label),
s AS (SELECT CASE WHEN sum(n) = 0 THEN 0.0 ELSE greatest(0.0, least(100.0,
        coalesce(sum(n) FILTER (WHERE esci_label = 'E'), 0)::DOUBLE / sum(n)::DOUBLE * 100 * 1.0
        + coalesce(sum(n) FILTER (WHERE esci_label = 'S'), 0)::DOUBLE / sum(n)::DOUBLE * 100 * 0.8
        + coalesce(sum(n) FILTER (WHERE esci_label = 'C'), 0)::DOUBLE / sum(n)::DOUBLE * 100 * 0.6
        - coalesce(sum(n) FILTER (WHERE esci_label = 'I'), 0)::DOUBLE / sum(n)::DOUBLE * 100 * 0.5)) END AS quality_score
      FROM c)
SELECT c.esci_label, c.n, c.n::DOUBLE / (SELECT sum(n) FROM c)::DOUBLE * 100 AS pct, s.quality_score
FROM c, s ORDER BY c.n DESC, c.esci_label
"""

LABEL_NAME_SQL = """
SELECT example_id,
       CASE esci_label WHEN 'E' THEN 'Exact' WHEN 'S' THEN 'Substitute' WHEN 'C' THEN 'Complement'
                       WHEN 'I' THEN 'Irrelevant' ELSE esci_label END AS label_name
FROM query_judgments
"""
