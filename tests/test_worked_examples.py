"""Results worked out by hand for the small tables of ``worked.py``."""

from datetime import date

import pytest

from relscope import jobs
from tests.worked import executed_scans, write_tables

THIRD = 100 / 3

EXPECTED = {
    "query_label_mix": [(1, 4, 1, 1, 0, 2, 0, 0, 20), (2, 2, 0, 0, 0, 0, 1, 1, 0), (3, 1, 0, 0, 1, 0, 0, 0, 60)],
    "label_distribution_by_source": [
        ("organic", "E", 1, 25), ("organic", "S", 1, 25), ("organic", "I", 2, 50), (None, "e", 1, 50), (None, "C", 1, 50),
    ],
    "unknown_labels": [("e", 1), (None, 1)],
    "brand_quality_score": [("acme", 3, 3, THIRD, THIRD, 0, 0, 60), (None, 4, 3, 0, 0, THIRD, 2 * THIRD, 0)],
    "product_judgment_load": [
        ("A", "us", 3, 300 / 7, 3, THIRD, THIRD, 0, 0, 60),
        ("B", "us", 2, 200 / 7, 2, 0, 0, 0, 100, 0),
        ("Z", "es", 1, 100 / 7, 1, 0, 0, 100, 0, 60),
        (None, "es", 1, 100 / 7, 0, None, None, None, None, 0),
    ],
    "label_scorecard": [("I", 2, THIRD, 70 / 3), *((x, 1, THIRD / 2, 70 / 3) for x in ("C", "E", "S", "e"))],
    "query_variants": [("red shoe", 2, 5)],
    "heaviest_queries": [(1, 1, 4, 400 / 7), (2, 2, 2, 200 / 7), (3, 3, 1, 100 / 7)],
    "products_per_query": [(1, 4, 2), (2, 2, 1), (3, 1, 1)],
    "queries_without_source": [(3, 1)],
    "source_distribution": [("organic", 1, THIRD), ("template", 1, THIRD), (None, 1, THIRD)],
    "catalog_coverage_by_locale": [("us", 2, 0, 0), ("es", 0, 1, 1), ("jp", 0, 0, 0)],
    "label_drift": [
        (date(2023, 1, 1), 3, THIRD, 0, 0, 2 * THIRD, 0, None), (date(2023, 3, 1), 2, 0, 50, 0, 0, 40, 100),
    ],
    "query_mix_drift": [(date(2023, 1, 1), 3, 1, 1, 100, None), (date(2023, 3, 1), 2, 1, 0, 0, 0)],
    "search_suggestions": [
        *(("us", "red shoe"[:end], 1, "red shoe", 5) for end in range(1, 9)),
        *(("es", "mesa"[:end], 1, "mesa", 1) for end in range(1, 5)),
    ],
    "product_recommendations": [(1, "us", 1, "A", 0.9, "judged")],
    "text_ranking_evaluation": [("red shoe", "us", 2, 1), ("mesa", "es", 1, 1)],
    "conflicting_judgments": [(1, "A", 2, ["E", "S"])],
    "catalog_text_completeness_by_locale": [
        ("us", 3, 2 * THIRD, 0, 100, 2 * THIRD, 2 * THIRD), ("es", 1, 0, 100, 0, 0, 100), ("jp", 1, 100, 100, 100, 100, 100),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("worked"))


@pytest.mark.parametrize("name", EXPECTED)
def test_result(spark, folder, name):
    found = [tuple(row) for row in getattr(jobs, name)(spark, folder).collect()]
    assert len(found) == len(EXPECTED[name])
    for row in EXPECTED[name]:
        close = [pytest.approx(x) if isinstance(x, (int, float)) else x for x in row]
        assert any(list(other) == close for other in found), row


@pytest.mark.parametrize(
    "name, most", [("label_scorecard", 1), ("label_analysis", 2), ("business_metrics", 3), ("complete_analysis", 10)]
)
def test_reports_scan_judgments_no_more_than_needed(spark, folder, name, most):
    scans = executed_scans(getattr(jobs, name)(spark, folder))
    assert 1 <= scans.count("query_judgments") <= most
