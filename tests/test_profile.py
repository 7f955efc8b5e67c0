import math

import pytest

from relscope.operators import profile


@pytest.fixture()
def odd_table(spark):
    rows = [
        (1, "a", 1.0, [1, 2], {"k": 1}),
        (1, "a", 1.0, [1, 2], {"k": 1}),  # exact copy
        (2, None, float("nan"), None, None),
        (2, None, float("nan"), None, None),  # copy with null and NaN
        (3, "", None, [2, 1], {"k": 2}),
        (None, "  ", 2.0, [], {}),
    ]
    return spark.createDataFrame(rows, "id bigint, `odd.name` string, x double, arr array<int>, m map<string,int>")


def by_column(df, field):
    return {r.column_name: r[field] for r in df.collect()}


def test_missing_counts_nan_as_missing(spark, odd_table):
    got = by_column(profile.missing_values(odd_table, "t"), "n_missing")
    assert got == {"id": 1, "odd.name": 2, "x": 3, "arr": 2, "m": 2}


def test_unique_counts_nested_and_nan(spark, odd_table):
    got = by_column(profile.unique_counts(odd_table, "t"), "n_unique")
    assert got == {"id": 3, "odd.name": 3, "x": 2, "arr": 3, "m": 3}


def test_duplicates_treat_null_and_nan_as_equal(spark, odd_table):
    assert profile.duplicate_rows(odd_table, "t").first().n_duplicates == 2
    pct = profile.duplicate_percentage(odd_table, "t").first().pct_duplicates
    assert pct == pytest.approx(2 / 6 * 100)


def test_duplicates_law(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/query_judgments.parquet")
    n_dup = profile.duplicate_rows(df, "j").first().n_duplicates
    assert n_dup + df.distinct().count() == df.count()


def test_text_stats_null_is_none(spark, odd_table):
    stats = profile.text_length_stats(odd_table, "t").first()
    assert stats.column_name == "odd.name"
    assert stats.max_length == 4 and stats.min_length == 0
    assert stats.avg_length == pytest.approx((1 + 1 + 4 + 4 + 0 + 2) / 6)
    assert profile.empty_strings(odd_table, "t").first().n_empty == 1


def test_text_stats_can_skip_nulls(spark, odd_table):
    stats = profile.text_length_stats(odd_table, "t", skip_nulls=True).first()
    assert (stats.max_length, stats.min_length) == (2, 0)
    assert stats.avg_length == pytest.approx((1 + 1 + 0 + 2) / 4)


def test_text_columns_keeps_odd_names(spark, odd_table):
    assert profile.text_columns(odd_table).columns == ["odd.name"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b bigint")
    prof = {r.column_name: r for r in profile.table_profile(empty, "e").collect()}
    assert prof["a"].n_rows == 0 and prof["a"].pct_missing is None and prof["a"].avg_length is None
    assert prof["b"].n_unique == 0
    assert profile.duplicate_percentage(empty, "e").first().pct_duplicates is None
    assert profile.table_shape(empty, "e").first().row_count == 0


def test_table_size_widths(spark):
    df = spark.createDataFrame([(1, 2, "é"), (None, 3, None)], "a bigint, b int, s string")
    size = profile.table_size(df, "t").first()
    assert size.size_bytes == 8 + 4 * 2 + 2
    assert size.size_mb == pytest.approx(18 / 1048576)


def test_approx_unique_small_columns_exact(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/query_judgments.parquet")
    approx = by_column(profile.approx_unique_counts(df, "j"), "approx_unique")
    exact = by_column(profile.unique_counts(df, "j"), "n_unique")
    for col, n in exact.items():
        if n <= 100:
            assert approx[col] == n
        else:
            assert math.isclose(approx[col], n, rel_tol=0.10)


def test_duplicates_compare_values_at_every_depth(spark):
    values = [
        "double('NaN') AS x, array(map('a', 0D, 'b', 1D)) AS m, 'a' AS s, CAST(NULL AS string) AS t",
        "double('NaN') AS x, array(map('b', 1D, 'a', -0D)) AS m, 'a' AS s, CAST(NULL AS string) AS t",  # equal
        "double('NaN') AS x, array(map('b', 1D, 'a', 2D)) AS m, 'a' AS s, CAST(NULL AS string) AS t",
        "double('NaN') AS x, array(map('a', 0D, 'b', 1D)) AS m, CAST(NULL AS string) AS s, 'a' AS t",
        "CAST(NULL AS double) AS x, array(map('a', 0D, 'b', 1D)) AS m, 'a' AS s, CAST(NULL AS string) AS t",
        "0D AS x, CAST(NULL AS array<map<string, double>>) AS m, 'a' AS s, 'null' AS t",
        "-0D AS x, CAST(NULL AS array<map<string, double>>) AS m, 'a' AS s, 'null' AS t",  # equal
        "0D AS x, CAST(NULL AS array<map<string, double>>) AS m, 'a' AS s, NULL AS t",
    ]
    df = spark.sql(" UNION ALL ".join(f"SELECT {row}" for row in values))
    assert profile.duplicate_rows(df, "t").first().n_duplicates == 2


def test_repeated_ids(spark):
    from relscope.operators import integrity

    rows = [
        ("A", "us", "t"), ("A", "us", "t"), ("A", "es", "t"),
        ("B", "us", "x"),
        (None, "us", "n"), (None, "us", "n"),
    ]
    df = spark.createDataFrame(rows, "product_id string, product_locale string, title string")
    want = {("A", 3, 2, 1), (None, 2, 1, 1)}
    got = {tuple(r) for r in integrity.repeated_catalog_ids(df).collect()}
    assert got == want


def test_small_cardinalities_are_exact(spark):
    df = spark.range(3000).selectExpr("id", "id % 7 AS few", "IF(id % 2 = 0, double('NaN'), 1D) AS x", "CAST(NULL AS string) AS s")
    got = {row.column_name: row.approx_unique for row in profile.approx_unique_counts(df, "t").collect()}
    assert (got["few"], got["x"], got["s"]) == (7, 1, 0) and got["id"] == pytest.approx(3000, rel=0.1)


@pytest.mark.parametrize("table", ["query_judgments", "product_catalog", "query_sources"])
def test_one_pass_profile_and_size_match_separate_jobs(spark, data_root, table):
    df = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
    columns, size = profile.table_profile_and_size(df, table)
    assert sorted(columns.collect()) == sorted(profile.table_profile(df, table).collect())
    assert size.collect() == profile.table_size(df, table).collect()


def test_one_pass_size_of_an_empty_table(spark, odd_table):
    empty = odd_table.limit(0)
    _, size = profile.table_profile_and_size(empty, "t")
    assert size.collect() == profile.table_size(empty, "t").collect()
    assert size.first().row_count == 0 and size.first().size_bytes == 0
