"""Every job with reference SQL returns what the SQL returns, on the samples
and on the copy of the tables with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from relscope import jobs
from relscope.oracles import ORACLE_SQL
from tests.conftest import as_rows, sort_key

TABLES = ("query_judgments", "product_catalog", "query_sources", "judgment_times")
ORDERED = {"label_distribution", "label_scorecard", "most_common_queries", "ranked_top_queries", "heaviest_queries"}
DATASETS = ("sf0.01", "odd")


def duck(folder):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, dataset, name):
    folder = os.path.join(data_root, dataset)
    got_df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    cur = con.execute(ORACLE_SQL[name])
    want_cols = [d[0] for d in cur.description]
    want = as_rows(cur.fetchall())
    assert got_df.columns == want_cols
    got = as_rows(got_df.collect())
    if name not in ORDERED:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert got == want
