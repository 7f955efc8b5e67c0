import pytest

from relscope.plans import insights, report
from relscope.sources import registry

SCHEMA = "example_id bigint, query string, query_id bigint, product_id string, esci_label string"


def judgments(spark):
    # Judgments made up for the test, with copies, nulls and a lower-case label.
    rows = [
        (1, "Red Shoes", 1, "A", "E"),
        (2, " red shoes", 1, "B", "S"),
        (3, None, 2, None, "I"),
        (3, None, 2, None, "I"),
        (4, "", 3, "C", None),
        (5, "mug", 4, "Z", "e"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def metrics(df):
    return {(r.section, r.item, r.metric): (r.value_num, r.value_text) for r in df.collect()}


def test_dataset_profile_without_catalog(spark):
    out = metrics(report.dataset_profile(judgments(spark), None, timestamp="2024-01-01T00:00:00"))
    assert out[("run", None, "timestamp")] == (None, "2024-01-01T00:00:00")
    assert out[("profile", None, "row_count")][0] == 6
    assert out[("profile", None, "n_duplicates")][0] == 1
    assert out[("profile", "query", "n_missing")][0] == 2
    assert not any(k[0] == "relationships" for k in out)
    assert out[("business_metrics", "I", "n")][0] == 2


def test_dataset_relationships_and_catalog(spark):
    catalog = spark.createDataFrame([("A",), ("C",), ("Q",)], "product_id string")
    out = metrics(report.dataset_profile(judgments(spark), catalog, timestamp="t"))
    assert out[("relationships", None, "common_products")][0] == 2
    assert out[("relationships", None, "train_only_products")][0] == 3  # B, Z and the null id
    assert out[("relationships", None, "products_only_products")][0] == 1


def test_label_analysis_parts(spark):
    parts = report.label_analysis(judgments(spark))
    assert {r.esci_label: r.n for r in parts["distribution"].collect()} == {"E": 1, "S": 1, "I": 2, "e": 1}
    assert sum(r.pct for r in parts["shares"].collect()) == pytest.approx(100.0)
    score = parts["score"].first().quality_score
    assert score == pytest.approx(max(0.0, 20.0 + 0.8 * 20.0 - 0.5 * 40.0))
    assert {r.code for r in parts["insights"].collect()} == {"high_irrelevant", "conversion_loss"}
    assert parts["report"].count() > 0


def test_label_analysis_without_label_column(spark):
    df = judgments(spark).drop("esci_label")
    assert set(report.label_analysis(df)) == {"report"}
    assert report.label_analysis(df)["report"].count() == 0
    assert insights.summary_insight(df).count() == 0


def test_label_analysis_without_query_column(spark):
    parts = report.label_analysis(judgments(spark).drop("query"))
    assert "query_length" not in parts
    assert parts["distribution"].count() == 4


def test_query_analysis(spark):
    parts = report.query_analysis(judgments(spark))
    summary = parts["summary"].first()
    assert (summary.total_queries, summary.unique_queries) == (6, 3)
    assert summary.avg_query_length == pytest.approx((9 + 9 + 0 + 3) / 4)
    assert [(r.query, r.n) for r in parts["most_common"].collect()] == [("red shoes", 2), ("", 1), ("mug", 1)]
    assert report.query_analysis(judgments(spark).drop("query"))["report"].count() == 0


def test_zero_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    q = report.query_analysis(empty)["summary"].first()
    assert (q.total_queries, q.unique_queries, q.avg_query_length) == (0, 0, None)
    assert insights.query_diversity_insight(empty).count() == 0
    assert insights.summary_insight(empty).first().value == 0.0


def test_complete_analysis_requires_judgments(spark, tmp_path):
    missing = registry.TableRegistry({"query_judgments": str(tmp_path / "absent.parquet")})
    with pytest.raises(ValueError):
        report.complete_analysis(spark, missing, audit=False)


def test_complete_analysis_on_sample(spark, data_root):
    out = report.complete_analysis(spark, f"{data_root}/sf0.001", timestamp="t")
    sections = {r.section for r in out.select("section").distinct().collect()}
    assert sections == {
        "audit", "run", "profile", "business_metrics", "relationships", "labels", "insights",
        "query_length_by_label", "queries", "query_length", "most_common_queries", "summary",
    }


def test_complete_analysis_without_catalog(spark, data_root, tmp_path):
    reg = registry.TableRegistry(
        {
            "query_judgments": f"{data_root}/sf0.001/query_judgments.parquet",
            "product_catalog": str(tmp_path / "no_catalog.parquet"),
        }
    )
    out = report.complete_analysis(spark, reg, timestamp="t")
    sections = {r.section for r in out.select("section").distinct().collect()}
    assert "relationships" not in sections and "labels" in sections
    audit_rows = {(r.item, r.table_name.endswith("no_catalog.parquet")) for r in out.where("section = 'audit'").collect()}
    assert ("missing", True) in audit_rows
    tables = {r.table_name for r in out.where("section = 'profile'").select("table_name").distinct().collect()}
    assert tables == {"query_judgments"}
