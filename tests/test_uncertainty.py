import itertools

from relscope.operators.uncertainty import quality_score_interval

WEIGHTS = {"E": 1.0, "S": 0.8, "C": 0.6, "I": -0.5}


def plain_score(labels):
    labels = [label for label in labels if label is not None]
    total = sum(WEIGHTS.get(label, 0) for label in labels)
    return max(0.0, min(100.0, 100 * total / len(labels))) if labels else 0.0


def test_interval_matches_all_possible_resamples(spark):
    queries = {
        "us": [["E"] * 9, ["E", "I", "S"], ["I"] * 4, [None, "C"], ["S", "e"]],
        "es": [["I", "I", "E"]],
        "jp": [[None], [None, None]],
        "de": [[label] * n for label, n in (("E", 1), ("S", 2), ("C", 3), ("I", 4), ("E", 30))],
    }
    rows = [(locale, number, label) for locale, groups in queries.items() for number, labels in enumerate(groups) for label in labels]
    frame = spark.createDataFrame(rows, "product_locale string, query_id long, esci_label string")
    found = {row["product_locale"]: row for row in quality_score_interval(frame).collect()}
    assert found.keys() == queries.keys()
    for locale, groups in queries.items():
        row = found[locale]
        assert row["n_queries"] == len(groups)
        assert abs(row["quality_score"] - plain_score(sum(groups, []))) < 1e-9
        scores = sorted(plain_score(sum(drawn, [])) for drawn in itertools.product(groups, repeat=len(groups)))

        def between(value, low, high, scores=scores):
            return scores[int(low * (len(scores) - 1))] - 1e-9 <= value <= scores[int(high * (len(scores) - 1)) + (len(scores) > 1)] + 1e-9

        assert between(row["score_low"], 0.015, 0.035) and between(row["score_high"], 0.965, 0.985)
    assert quality_score_interval(frame.limit(0)).count() == 0
