"""Publishing judged listings and learning to grade them, with made-up rows and damaged files."""

import os

import pytest
from pyspark.ml import PipelineModel

from relscope import jobs
from relscope.operators.classifier import labeled_pairs, predict_labels, relevance_classifier, weighted_facts
from tests.test_damaged_tables import damage, only_file
from tests.worked import write_tables


def test_examples_are_published_or_quarantined_once(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in")
    extra = spark.createDataFrame([(7, "hat", 4, None, "us", "E", 1, 1, "test")], spark.read.parquet(f"{folder}/query_judgments.parquet").schema)
    extra.coalesce(1).write.mode("append").parquet(f"{folder}/query_judgments.parquet")
    out = str(tmp_path / "out")
    published = {row["example_id"]: row for row in jobs.publish_judged_listings(spark, folder, out).collect()}
    assert sorted(published) == [1, 2, 3]
    assert tuple(published[2])[2:] == ("Red Shoe", "B", "us", "I", "train", "", "Blue", None, None, "")
    quarantine = sorted(map(tuple, spark.read.parquet(f"{out}/quarantine").collect()))
    assert quarantine == [(4, "unknown_label"), (5, "null_query"), (6, "not_listed"), (7, "null_product")]
    assert spark.read.parquet(f"{out}/rejected_files").count() == 0


def test_damaged_files_are_reported_and_skipped(spark, tmp_path):
    folder = write_tables(spark, tmp_path / "in")
    damage(only_file(folder, "product_catalog"), "truncated")
    out = str(tmp_path / "out")
    assert jobs.publish_judged_listings(spark, folder, out).count() == 0
    assert {row["reason"] for row in spark.read.parquet(f"{out}/quarantine").collect()} == {"unknown_label", "null_query", "not_listed"}
    assert [row["status"] for row in spark.read.parquet(f"{out}/rejected_files").collect()] == ["unreadable"]


def pairs(spark, split, rows):
    """Judgments of queries that a title either repeats (Exact) or has nothing of (Irrelevant)."""
    judgments = [(i, f"word{i} thing{i}", f"p{i}", "us", "E" if i % 2 else "I", split) for i in rows]
    catalog = [(f"p{i}", "us", f"word{i} thing{i}" if i % 2 else "other", None, None, None, None) for i in rows]
    return (
        spark.createDataFrame(judgments, "example_id long, query string, product_id string, product_locale string, esci_label string, split string"),
        spark.createDataFrame(catalog, "product_id string, product_locale string, product_title string, product_description string, "
                              "product_bullet_point string, product_brand string, product_color string"),
    )


def test_model_grades_queries_it_has_never_seen(spark, tmp_path):
    (train, known), (test, new) = pairs(spark, "train", range(40)), pairs(spark, "test", range(40, 60))
    path = str(tmp_path / "model")
    judgments, catalog = train.union(test).union(test), known.union(new).union(new)
    found = relevance_classifier(judgments, catalog, path).collect()
    assert len(found) == 20 and all(row["predicted_label"] == row["esci_label"] for row in found)
    again = predict_labels(PipelineModel.load(path), labeled_pairs(test, catalog))
    assert sorted(again.collect()) == sorted(found)


def test_without_train_rows_nothing_is_graded(spark, tmp_path):
    found = relevance_classifier(*pairs(spark, "test", range(4)), str(tmp_path / "model"))
    assert found.columns == ["example_id", "esci_label", "predicted_label"] and found.count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_model_is_no_worse_than_the_commonest_label(spark, data_root, dataset):
    rows = jobs.relevance_classifier(spark, os.path.join(data_root, dataset)).collect()
    hits = sum(row["predicted_label"] == row["esci_label"] for row in rows)
    assert hits >= sum(row["esci_label"] == "E" for row in rows) - 0.05 * len(rows)


def test_pairs_with_equal_facts_and_label_are_learned_as_one_row(spark):
    rows = [(["locale us"], "E")] * 5 + [(["locale us"], "I")] * 2 + [(["locale jp"], "E")]
    found = weighted_facts(spark.createDataFrame(rows, "facts array<string>, esci_label string")).collect()
    assert sorted(map(tuple, found)) == [(["locale jp"], "E", 1.0), (["locale us"], "E", 5.0), (["locale us"], "I", 2.0)]
