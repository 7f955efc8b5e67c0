"""Brands named in queries, and the ranking of products by their titles, on rows worked out by hand."""

import math

import pytest

from relscope.operators.matching import brand_searches, text_ranking_evaluation

JUDGMENTS = "query string, query_id bigint, product_id string, product_locale string, esci_label string"


def test_brands_are_named_by_whole_terms_in_order(spark):
    rows = [
        ("Blue-Sky  lamp", 1, "a", "us", "E"), ("Blue-Sky  lamp", 1, "a", "us", "E"), ("blue sky", 2, "a", "es", "E"),
        ("lamp BLUE", 3, None, "us", None), ("sky blue", 3, "b", "us", "I"), ("bluesky", 4, "a", "us", "E"), (None, 5, "a", "us", "E"),
        ("--", 6, "a", "us", "E"),
    ]
    catalog = [("a", "us", "Blue sky!"), ("a", "us", "Blue sky!"), ("b", "us", "BLUE"), ("c", "us", "?"), ("d", "us", None), ("e", "us", "rare")]
    found = brand_searches(
        spark.createDataFrame(rows, JUDGMENTS), spark.createDataFrame(catalog, "product_id string, product_locale string, product_brand string")
    )
    assert {tuple(row) for row in found.collect()} == {("blue sky", 2, 3, 2, 100.0, 100.0), ("blue", 3, 5, 1, 0.0, 75.0)}


def test_ranking_puts_matching_titles_first(spark):
    rows = [
        ("red lamp", 1, "a", "us", "E"), ("Red lamp ", 2, "b", "us", "S"), ("red lamp", 1, "b", "us", "I"),
        ("red lamp", 1, "z", "us", "C"), ("red lamp", 1, None, "us", "E"), ("hat", 3, "a", "us", "I"), ("!", 4, "a", "us", "E"),
    ]
    catalog = [("a", "us", "Chair"), ("b", "us", "lamp, red"), ("b", "us", "lamp, red"), ("c", "us", None)]
    found = text_ranking_evaluation(
        spark.createDataFrame(rows, JUDGMENTS), spark.createDataFrame(catalog, "product_id string, product_locale string, product_title string")
    )
    # The order is b, a, z with gains 0.8, 1 and 0.6; the best one would be a, b, z.
    rest = 0.6 / 2
    ndcg = (0.8 + 1 / math.log2(3) + rest) / (1 + 0.8 / math.log2(3) + rest)
    assert {row["query"]: (row["n_products"], row["ndcg"]) for row in found.collect()} == {
        "red lamp": (3, pytest.approx(ndcg)), "hat": (1, None),
    }
