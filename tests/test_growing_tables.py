"""Tables that arrive piece by piece end up with the results of the whole table."""

import os
import shutil
from datetime import date

import duckdb
import pytest

from relscope import jobs
from relscope.operators.incremental import ProfileStore
from relscope.streaming.quality_monitor import LIVE_QUALITY_MONITOR_SQL
from tests.conftest import as_rows, sort_key


def test_deliveries_add_up_and_count_once(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path / "store"))
    schema = "at date, `a.b` string, n long, x double"
    first, second = date(2024, 1, 1), date(2024, 2, 1)
    store.take(spark.createDataFrame([(second, "a", 1, None), (second, "", 1, 0.5), (None, "b", None, float("nan"))], schema), "at")
    again = [(second, "new", 5, 5.0), (first, "a", 2, None), (first, None, 3, None)]
    store.take(spark.createDataFrame(again, schema), "at")
    store.take(spark.createDataFrame(again, schema), "at")
    assert {tuple(row) for row in store.profiles().collect()} == {
        (first, "a.b", 3, 1, 2), (first, "n", 3, 1, 2), (first, "x", 3, 3, 0),
        (second, "a.b", 5, 1, 3), (second, "n", 5, 1, 3), (second, "x", 5, 4, 1),
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_monthly_profiles_match_a_recount(spark, data_root, dataset):
    folder = os.path.join(data_root, dataset)
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE j AS SELECT j.*, date_trunc('month', judged_at)::DATE AS made
                    FROM '{folder}/query_judgments.parquet' j LEFT JOIN '{folder}/judgment_times.parquet' USING (example_id)""")
    found = {(row["month"], row["column_name"]): row for row in jobs.incremental_profile(spark, folder).collect()}
    months = [row[0] for row in con.execute("SELECT DISTINCT made FROM j WHERE made IS NOT NULL").fetchall()]
    columns = [row[0] for row in con.execute("DESCRIBE j").fetchall() if row[0] != "made"]
    assert set(found) == {(month, column) for month in months for column in columns}
    for (month, column), row in found.items():
        rows, filled, distinct = con.execute(
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM j WHERE made IS NULL OR made <= ?", [month]
        ).fetchall()[0]
        assert (row["n_rows"], row["n_missing"]) == (rows, rows - filled)
        assert row["approx_unique"] == pytest.approx(distinct, rel=0 if distinct <= 100 else 0.05)


def test_monitor_goes_on_after_a_restart_with_late_files(spark, data_root, tmp_path):
    source, arriving = os.path.join(data_root, "odd"), tmp_path / "arriving"
    tables = ("query_judgments", "judgment_times")
    parts = {}
    for name in tables:
        split = tmp_path / "parts" / name
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3, "example_id").write.parquet(str(split))
        parts[name] = sorted(split.glob("*.parquet"))
        (arriving / f"{name}.parquet").mkdir(parents=True)
    judgments, times = (parts[name] for name in tables)
    # Judgments come before their times, after them, and a second time.
    for step, files in enumerate([(judgments[:2], times[2:]), (judgments[:1], times[:1]), (judgments[2:], times[1:2])]):
        for name, new in zip(tables, files, strict=True):
            for path in new:
                shutil.copy(path, arriving / f"{name}.parquet" / f"{step}-{path.name}")
        found = jobs.live_quality_monitor(spark, str(arriving), str(tmp_path / "monitor"))
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'")
    expected = as_rows(con.execute(LIVE_QUALITY_MONITOR_SQL).fetchall())
    assert sorted(as_rows(found.collect()), key=sort_key) == sorted(expected, key=sort_key)
