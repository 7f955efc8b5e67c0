"""Recommendations: ties, copies, lists that are filled up and lists that cannot be."""

from relscope.operators.serving import product_recommendations, search_suggestions


def test_short_lists_are_filled_with_popular_products_the_query_does_not_name(spark):
    rows = [
        (1, 1, "us", "p1", "E"), (2, 1, "us", "p2", "S"), (3, 1, "us", "p2", "E"), (4, 1, "us", "p3", "I"),
        (5, 2, "us", "p3", "E"), (6, 2, "us", "p4", "E"), (7, 3, "us", "p3", "E"), (7, 3, "us", "p3", "E"),
        (8, 3, "us", "p5", "E"), (9, 4, "us", None, None), (10, 5, "es", "p1", "E"), (11, 2, "us", "gone", "E"),
    ]
    judgments = spark.createDataFrame(
        rows, "example_id bigint, query_id bigint, product_locale string, product_id string, esci_label string"
    )
    catalog = spark.createDataFrame([("us", f"p{i}") for i in (1, 2, 3, 3, 4, 5, 6)], "product_locale string, product_id string")
    lists = {}
    for row in product_recommendations(judgments, catalog).orderBy("query_id", "position").collect():
        lists.setdefault(row["query_id"], []).append((row["position"], row["product_id"], row["relevance"], row["origin"]))
    # p3 matches two queries exactly, the others one.
    assert lists == {
        1: [(1, "p1", 1.0, "judged"), (2, "p2", 0.9, "judged"), (3, "p4", None, "popular"), (4, "p5", None, "popular")],
        2: [(1, "p3", 1.0, "judged"), (2, "p4", 1.0, "judged"), *((i, f"p{p}", None, "popular") for i, p in ((3, 1), (4, 2), (5, 5)))],
        3: [(1, "p3", 1.0, "judged"), (2, "p5", 1.0, "judged"), *((i, f"p{p}", None, "popular") for i, p in ((3, 1), (4, 2), (5, 4)))],
        4: [(i + 1, f"p{p}", None, "popular") for i, p in enumerate((3, 1, 2, 4, 5))],
    }


def test_suggestions_keep_the_most_frequent_queries_and_whole_characters(spark):
    queries = ["a😀", "A😀 ", "ab", "aa", None, "", "　"]
    judgments = spark.createDataFrame([("us", q) for q in queries], "product_locale string, query string")
    found = {tuple(row)[1:] for row in search_suggestions(judgments, k=2).collect()}
    assert found == {("a", 1, "a😀", 2), ("a", 2, "aa", 1), ("a😀", 1, "a😀", 2), ("ab", 1, "ab", 1), ("aa", 1, "aa", 1)}


def test_keys_are_cut_to_their_best_rows_before_the_shuffle(spark):
    judgments = spark.range(9).selectExpr("'us' product_locale", "string(id) query")
    plan = search_suggestions(judgments)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_recommendations_read_the_judgments_once_and_keep_rows_without_a_query_id(spark, tmp_path):
    rows = [(1, 1, "us", "p1", "E"), (2, None, "us", "p1", "E"), (3, None, "us", "p2", "S"), (4, 2, None, "p1", "E"), (5, 2, "us", None, "E"), (5, 2, "us", None, "E")]
    schema = "example_id bigint, query_id bigint, product_locale string, product_id string, esci_label string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/judgments")
    catalog = spark.createDataFrame([("us", "p1"), ("us", "p2")], "product_locale string, product_id string")
    found = product_recommendations(spark.read.parquet(f"{tmp_path}/judgments"), catalog)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "us", 1, "p1", 1.0, "judged"),
        (2, "us", 1, "p1", None, "popular"),
        (None, "us", 1, "p1", 1.0, "judged"),
        (None, "us", 1, "p1", None, "popular"),
        (None, "us", 2, "p2", 0.8, "judged"),
    ]
    assert "example_id" not in found._jdf.queryExecution().optimizedPlan().toString()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "LeftAnti" in line]
