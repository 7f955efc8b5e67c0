"""Reference SQL per job, for checking the jobs against DuckDB.

Each statement runs over views named after the tables (``query_judgments``,
``product_catalog``, ``query_sources``, ``judgment_times``) and states what the job of the same
name returns.  Jobs whose output SQL cannot state exactly (composite
reports, rule messages, file audits, estimates) have no entry.
"""

from relscope import jobs
from relscope.operators import drift, integrity, labels, matching, profile, search, segments, serving, spelling
from relscope.plans import publish, report
from relscope.streaming import quality_monitor

ORACLE_SQL: dict[str, str] = {
    "load_table": jobs.LOAD_TABLE_SQL,
    "text_columns": jobs.TEXT_COLUMNS_SQL,
    "filter_by_label": labels.FILTER_BY_LABEL_SQL,
    "normalize_query": search.NORMALIZE_QUERY_SQL,
    "text_length": search.TEXT_LENGTH_SQL,
    "stringify": jobs.STRINGIFY_SQL,
    "label_name": jobs.LABEL_NAME_SQL,
    "label_scorecard": jobs.LABEL_SCORECARD_SQL,
    "table_shape": profile.TABLE_SHAPE_SQL,
    "column_types": profile.COLUMN_TYPES_SQL,
    "table_size": profile.TABLE_SIZE_SQL,
    "missing_values": profile.MISSING_VALUES_SQL,
    "missing_percentage": profile.MISSING_PERCENTAGE_SQL,
    "total_missing_cells": profile.TOTAL_MISSING_CELLS_SQL,
    "duplicate_rows": profile.DUPLICATE_ROWS_SQL,
    "duplicate_percentage": profile.DUPLICATE_PERCENTAGE_SQL,
    "unique_counts": profile.UNIQUE_COUNTS_SQL,
    "text_length_stats": profile.TEXT_LENGTH_STATS_SQL,
    "empty_strings": profile.EMPTY_STRINGS_SQL,
    "catalog_totals": profile.CATALOG_TOTALS_SQL,
    "quality_check": profile.QUALITY_CHECK_SQL,
    "table_profile": profile.TABLE_PROFILE_SQL,
    "business_metrics": report.BUSINESS_METRICS_SQL,
    "label_distribution": labels.LABEL_DISTRIBUTION_SQL,
    "label_pct_of_rows": labels.LABEL_PCT_OF_ROWS_SQL,
    "label_pct_of_labeled": labels.LABEL_PCT_OF_LABELED_SQL,
    "raw_unique_queries": search.RAW_UNIQUE_QUERIES_SQL,
    "raw_avg_query_length": search.RAW_AVG_QUERY_LENGTH_SQL,
    "queries_per_product": search.QUERIES_PER_PRODUCT_SQL,
    "query_length_by_label": labels.QUERY_LENGTH_BY_LABEL_SQL,
    "quality_score": labels.QUALITY_SCORE_SQL,
    "total_queries": search.TOTAL_QUERIES_SQL,
    "unique_queries": search.UNIQUE_QUERIES_SQL,
    "avg_query_length": search.AVG_QUERY_LENGTH_SQL,
    "query_length_distribution": search.QUERY_LENGTH_DISTRIBUTION_SQL,
    "most_common_queries": search.MOST_COMMON_QUERIES_SQL,
    "ranked_top_queries": search.RANKED_TOP_QUERIES_SQL,
    "quality_score_by_locale": labels.QUALITY_SCORE_BY_LOCALE_SQL,
    "quality_score_by_split": labels.QUALITY_SCORE_BY_SPLIT_SQL,
    "quality_score_by_query_length": labels.QUALITY_SCORE_BY_QUERY_LENGTH_SQL,
    "quality_score_by_task_set": labels.QUALITY_SCORE_BY_TASK_SET_SQL,
    "label_distribution_by_source": labels.LABEL_DISTRIBUTION_BY_SOURCE_SQL,
    "unknown_labels": labels.UNKNOWN_LABELS_SQL,
    "brand_quality_score": labels.BRAND_QUALITY_SCORE_SQL,
    "product_judgment_load": labels.PRODUCT_JUDGMENT_LOAD_SQL,
    "query_variants": search.QUERY_VARIANTS_SQL,
    "locale_query_overlap": search.LOCALE_QUERY_OVERLAP_SQL,
    "query_label_mix": labels.QUERY_LABEL_MIX_SQL,
    "conflicting_judgments": integrity.CONFLICTING_JUDGMENTS_SQL,
    "repeated_catalog_ids": integrity.REPEATED_CATALOG_IDS_SQL,
    "queries_without_source": search.QUERIES_WITHOUT_SOURCE_SQL,
    "source_distribution": search.SOURCE_DISTRIBUTION_SQL,
    "products_per_query": search.PRODUCTS_PER_QUERY_SQL,
    "heaviest_queries": search.HEAVIEST_QUERIES_SQL,
    "search_suggestions": serving.SEARCH_SUGGESTIONS_SQL,
    "product_recommendations": serving.PRODUCT_RECOMMENDATIONS_SQL,
    "misspelled_queries": spelling.MISSPELLED_QUERIES_SQL,
    "brand_searches": matching.BRAND_SEARCHES_SQL,
    "text_ranking_evaluation": matching.TEXT_RANKING_EVALUATION_SQL,
    "publish_judged_listings": publish.PUBLISH_JUDGED_LISTINGS_SQL,
    "unusual_segments": segments.UNUSUAL_SEGMENTS_SQL,
    "live_quality_monitor": quality_monitor.LIVE_QUALITY_MONITOR_SQL,
    "label_drift": drift.LABEL_DRIFT_SQL,
    "query_mix_drift": drift.QUERY_MIX_DRIFT_SQL,
    "catalog_text_completeness_by_locale": integrity.CATALOG_TEXT_COMPLETENESS_BY_LOCALE_SQL,
}
