"""Loading and reporting with absent, empty and damaged files, all made up for the tests."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from relscope import jobs
from relscope.plans import report
from tests.worked import write_tables


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(spark, tmp_path)


def only_file(folder, table):
    (name,) = [name for name in os.listdir(f"{folder}/{table}.parquet") if name.endswith(".parquet")]
    return f"{folder}/{table}.parquet/{name}"


def damage(path, how):
    with open(path, "rb") as file:
        data = bytearray(file.read())
    if how == "truncated":
        data = data[: len(data) // 2]
    else:  # the footer stays whole, the first page does not
        data[4:60] = b"\xff" * 56
    os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    with open(path, "wb") as file:
        file.write(data)


def status(spark, folder):
    return {row.table_name: tuple(row)[1:] for row in jobs.load_catalog(spark, folder).collect()}


@pytest.mark.parametrize("how", ["truncated", "pages"])
def test_a_damaged_table_is_left_out(spark, folder, how):
    damage(only_file(folder, "query_judgments"), how)
    assert status(spark, folder) == {
        "query_judgments": (False, None, None), "product_catalog": (True, 5, 7), "query_sources": (True, 3, 2)}
    table = jobs.load_table(spark, folder)
    assert (table.count(), len(table.columns)) == (0, 9)


def test_absent_and_empty_tables_are_left_out(spark, folder, caplog):
    shutil.move(f"{folder}/query_judgments.parquet", f"{folder}/elsewhere")
    path = only_file(folder, "product_catalog")
    pq.write_table(pq.read_table(path).slice(0, 0), path)
    os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    found = status(spark, folder)
    assert [found[name][0] for name in ("query_judgments", "product_catalog", "query_sources")] == [False, False, True]
    assert jobs.load_table(spark, folder).count() == 0
    assert "query_judgments" in caplog.text


def add_bad_file(folder, table):
    good = only_file(folder, table)
    bad = good.replace("part-", "part-bad-")
    with open(good, "rb") as source, open(bad, "wb") as out:
        out.write(source.read()[:400])
    return os.path.basename(bad)


def test_one_bad_file_does_not_hide_the_good_one(spark, folder):
    complete = {tuple(row) for row in jobs.complete_analysis(spark, folder).collect() if row.section not in ("audit", "run")}
    bad = add_bad_file(folder, "query_judgments")
    assert not status(spark, folder)["query_judgments"][0]
    assert jobs.load_table(spark, folder).count() == 7
    rows = jobs.complete_analysis(spark, folder).collect()
    named = {os.path.basename(row.table_name): row.item for row in rows if row.section == "audit"}
    assert named[bad] == "unreadable" and sorted(named.values()) == ["unreadable", "valid", "valid"]
    assert {tuple(row) for row in rows if row.section not in ("audit", "run")} == complete
    figures = {(row.section, row.item, row.metric): row.value_num for row in rows}
    assert figures["labels", None, "quality_score"] == pytest.approx(70 / 3)
    assert figures["relationships", None, "common_products"] == 3  # A, B and the null id


def test_report_without_a_readable_catalog(spark, folder):
    damage(only_file(folder, "product_catalog"), "truncated")
    rows = jobs.complete_analysis(spark, folder).collect()
    assert {row.item for row in rows if row.section == "audit"} == {"valid", "unreadable"}
    assert not [row for row in rows if row.section == "relationships" or row.table_name == "product_catalog"]


@pytest.mark.parametrize("column, overlap", [("query", (3, 1, 0)), ("product_id", (0, 0, 3))])
def test_profile_without_a_column(spark, folder, column, overlap):
    judgments = spark.read.parquet(f"{folder}/query_judgments.parquet").drop(column)
    catalog = spark.read.parquet(f"{folder}/product_catalog.parquet")
    rows = report.dataset_profile(judgments, catalog).collect()
    assert tuple(row.value_num for row in rows if row.section == "relationships") == overlap
    figures = {row.metric: row.value_num for row in rows if row.section == "business_metrics"}
    assert figures["queries_per_product"] is None
    assert figures["raw_unique_queries"] == (None if column == "query" else 3)
    judgments.write.mode("overwrite").parquet(f"{folder}/narrow/query_judgments.parquet")
    assert jobs.complete_analysis(spark, f"{folder}/narrow").count() > 0
