import pytest

from relscope.operators import labels
from relscope.plans import insights

SCHEMA = "example_id bigint, query string, query_id bigint, product_id string, esci_label string"


def judgments(spark, label_counts, query="q"):
    # Judgments made up for the test: one row per requested label occurrence.
    rows, i = [], 0
    for label, n in label_counts.items():
        for _ in range(n):
            i += 1
            rows.append((i, query, 1, f"P{i % 3}", label))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(
    "counts, score",
    [
        ({"E": 5, "S": 3, "C": 1, "I": 1}, 75),
        ({"E": 1, "e": 2, "E ": 1, None: 3}, 25),
        ({"I": 10}, 0),
        ({None: 4}, 0),
        ({"exact": 2, "": 1}, 0),
        ({"E": 10, "S": 10}, 90),
    ],
)
def test_quality_score(spark, counts, score):
    assert labels.quality_score(judgments(spark, counts)).first().quality_score == pytest.approx(score)


def test_score_of_empty_table_is_zero(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert labels.quality_score(empty).first().quality_score == 0.0


def test_two_denominators(spark):
    df = judgments(spark, {"E": 2, "S": 1, None: 1})
    rows = {r.esci_label: r.pct for r in labels.label_pct_of_rows(df).collect()}
    labeled = {r.esci_label: r.pct for r in labels.label_pct_of_labeled(df).collect()}
    assert rows == {"E": 50.0, "S": 25.0}
    assert labeled["E"] == pytest.approx(200 / 3) and sum(labeled.values()) == pytest.approx(100.0)


def test_label_distribution_order_and_ties(spark):
    df = judgments(spark, {"S": 2, "C": 2, "E": 3, None: 5})
    assert [(r.esci_label, r.n) for r in labels.label_distribution(df).collect()] == [("E", 3), ("C", 2), ("S", 2)]


def codes(df):
    return sorted(r.code for r in df.collect())


@pytest.mark.parametrize(
    "counts, expected",
    [
        ({"E": 19, "S": 81}, ["low_exact"]),
        ({"E": 20, "S": 80}, []),  # exactly 20 is not below 20
        ({"E": 40, "S": 60}, []),  # exactly 40 is not above 40
        ({"E": 41, "S": 59}, ["strong_exact"]),
        ({"S": 100}, []),  # E never occurs: no exact-match finding
    ],
)
def test_exact_match_thresholds(spark, counts, expected):
    assert codes(insights.exact_match_insight(judgments(spark, counts))) == expected


def test_irrelevant_and_conversion_loss(spark):
    fires = judgments(spark, {"I": 31, "E": 69})
    silent = judgments(spark, {"I": 30, "E": 70})
    assert codes(insights.irrelevant_insight(fires)) == ["high_irrelevant"]
    loss = insights.conversion_loss_insight(fires).first()
    assert loss.value == pytest.approx(31 * 0.15)
    assert codes(insights.irrelevant_insight(silent)) == []
    assert codes(insights.conversion_loss_insight(silent)) == []


def test_cross_sell_fires_whenever_c_occurs(spark):
    assert codes(insights.cross_sell_insight(judgments(spark, {"C": 1, "E": 999}))) == ["cross_sell"]
    assert codes(insights.cross_sell_insight(judgments(spark, {"c": 1, "E": 9}))) == []


def test_query_rules(spark):
    short = judgments(spark, {"E": 3}, query=" abc ")  # mean normalized length 3
    assert codes(insights.short_query_insight(short)) == ["short_queries"]
    ten = judgments(spark, {"E": 3}, query="abcdefghij")
    assert codes(insights.short_query_insight(ten)) == []
    rows = [(i, f"query {i}", i, "P", "E") for i in range(10)]
    diverse = spark.createDataFrame(rows, SCHEMA)
    assert codes(insights.query_diversity_insight(diverse)) == ["high_diversity"]
    assert codes(insights.query_diversity_insight(ten)) == []


def test_summary_rounds_half_to_even(spark):
    # 36.25 is exact in binary, so one-decimal rounding goes to the even digit.
    df = spark.createDataFrame([(36.25,), (0.05,), (100.0,)], "quality_score double")
    got = [r.t for r in df.select(insights.one_decimal(df.quality_score).alias("t")).collect()]
    assert got == [f"{36.25:.1f}", f"{0.05:.1f}", "100.0"]


def test_all_insights_sequence(spark):
    df = judgments(spark, {"E": 10, "I": 40, "C": 5}, query="ab")
    got = [(r.seq, r.code) for r in insights.all_insights(df).collect()]
    assert got == [(1, "low_exact"), (2, "high_irrelevant"), (3, "conversion_loss"), (4, "cross_sell"),
                   (5, "short_queries"), (7, "overall_quality")]


def test_query_length_box_matches_numpy(spark):
    import numpy as np

    lengths = [1, 2, 3, 10, 10, 11, 40, 2, 5]
    rows = [(i, "x" * n, 1, "P", "E") for i, n in enumerate(lengths)]
    box = labels.query_length_by_label(spark.createDataFrame(rows, SCHEMA)).first()
    q1, med, q3 = np.percentile(lengths, [25, 50, 75])
    assert (box.q1, box.median, box.q3) == (q1, med, q3)
    iqr = q3 - q1
    inside = [x for x in lengths if q1 - 1.5 * iqr <= x <= q3 + 1.5 * iqr]
    assert (box.whisker_low, box.whisker_high) == (min(inside), max(inside))
    assert box.n_outliers == len(lengths) - len(inside)


def test_quality_score_by_query_length_groups_normalized_lengths(spark):
    rows = [
        ("Ab ", "E"),
        ("ab", "I"),
        ("\tab\n", None),
        ("abc", "S"),
        ("abc", "e"),
        (None, "C"),
        ("  ", "E"),
    ]
    df = spark.createDataFrame(rows, "query string, esci_label string")
    got = {r.query_length: r for r in labels.quality_score_by_query_length(df).collect()}
    assert sorted(got, key=lambda k: (k is None, k)) == [0, 2, 3, None]
    assert (got[2].n_rows, got[2].n_labeled, got[2].pct_e, got[2].pct_i) == (3, 2, 50.0, 50.0)
    assert got[2].quality_score == pytest.approx(25.0)
    assert (got[3].n_rows, got[3].n_labeled, got[3].pct_s) == (2, 2, 50.0)
    assert got[3].quality_score == pytest.approx(40.0)
    assert (got[None].n_rows, got[None].pct_c) == (1, 100.0)
    assert got[0].quality_score == pytest.approx(100.0)
    assert sum(r.n_rows for r in got.values()) == len(rows)
