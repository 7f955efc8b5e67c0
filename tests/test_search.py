from relscope.operators import search


def test_locale_query_overlap_counts_normalized_queries_per_locale(spark):
    rows = [
        (1, "Shoes", "us"),
        (2, " shoes ", "us"),
        (3, "SHOES", "jp"),
        (4, "shoes", "es"),
        (5, "lamp", "us"),
        (6, "lamp", "us"),
        (7, None, "us"),
        (8, None, "jp"),
        (9, "", "us"),
        (10, " ", "jp"),
        (11, "Straße", "es"),
        (12, "STRASSE", "us"),
    ]
    df = spark.createDataFrame(rows, "example_id bigint, query string, product_locale string")
    got = sorted(tuple(r) for r in search.locale_query_overlap(df).collect())
    assert got == [
        ("", "jp", 1, 2),
        ("", "us", 1, 2),
        ("shoes", "es", 1, 3),
        ("shoes", "jp", 1, 3),
        ("shoes", "us", 2, 3),
    ]


def test_locale_query_overlap_keeps_every_row_of_a_hot_query(spark):
    rows = [(i, "hot" if i % 3 else "Hot ", "us" if i % 2 else "jp") for i in range(3000)]
    df = spark.createDataFrame(rows, "example_id bigint, query string, product_locale string")
    got = {r.product_locale: r.n_rows for r in search.locale_query_overlap(df).collect()}
    assert got == {"us": 1500, "jp": 1500}
