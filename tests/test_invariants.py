"""Invariants that hold for any judgments table, checked on random small ones."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relscope.operators import labels, profile, search

SCHEMA = "example_id bigint, query string, query_id bigint, product_id string, esci_label string"

LABEL_VALUES = ["E", "S", "C", "I", "e", "E ", "exact", "", None]
QUERY_VALUES = ["usb cable", "USB Cable", " usb cable\t", "mug", "", "  ", None, "ΣΟΦΟΣ"]
PRODUCT_VALUES = ["A", "B", "b", "C ", None]

rows = st.lists(
    st.tuples(
        st.integers(1, 5),
        st.sampled_from(QUERY_VALUES),
        st.integers(1, 4),
        st.sampled_from(PRODUCT_VALUES),
        st.sampled_from(LABEL_VALUES),
    ),
    max_size=40,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def brute_score(data):
    labeled = [r[4] for r in data if r[4] is not None]
    if not labeled:
        return 0.0
    pct = {x: labeled.count(x) / len(labeled) * 100 for x in "ESCI"}
    return max(0.0, min(100.0, pct["E"] * 1.0 + pct["S"] * 0.8 + pct["C"] * 0.6 + pct["I"] * -0.5))


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_label_invariants(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    shares = [r.pct for r in labels.label_pct_of_labeled(df).collect()]
    if any(r[4] is not None for r in data):
        assert sum(shares) == pytest.approx(100.0)
    else:
        assert shares == []
    score = labels.quality_score(df).first().quality_score
    assert 0.0 <= score <= 100.0
    assert score == pytest.approx(brute_score(data), abs=1e-9)


@SETTINGS
@given(data=rows, parts=st.integers(1, 5))
def test_duplicate_law_and_partitioning(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA)
    one = profile.duplicate_rows(df.coalesce(1), "t").first().n_duplicates
    many = profile.duplicate_rows(df.repartition(parts), "t").first().n_duplicates
    assert one == many == len(data) - len(set(data))


@SETTINGS
@given(data=rows)
def test_query_invariants(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    normalized = [None if r[1] is None else r[1].lower().strip() for r in data]
    present = [q for q in normalized if q is not None]
    summary = search.query_summary(df).first()
    assert summary.total_queries == len(data)
    assert summary.unique_queries == len(set(present))
    if present:
        assert summary.avg_query_length == pytest.approx(sum(len(q) for q in present) / len(present))
    counts = {}
    for q in present:
        counts[q] = counts.get(q, 0) + 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [(r.query, r.n) for r in search.most_common_queries(df).collect()] == want
