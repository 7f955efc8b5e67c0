"""Small relevance tables made up for the tests, with copies, nulls and dirty labels."""

from datetime import datetime

JUDGMENTS = [
    (1, "Red Shoe", 1, "A", "us", "E", 1, 1, "train"),
    (2, "Red Shoe", 1, "B", "us", "I", 1, 1, "train"),
    (2, "Red Shoe", 1, "B", "us", "I", 1, 1, "train"),
    (3, "Red Shoe", 1, "A", "us", "S", 1, 1, "train"),
    (4, " red shoe", 2, "A", "us", "e", 0, 1, "test"),
    (5, None, 2, None, "es", None, 0, 1, "test"),
    (6, "mesa", 3, "Z", "es", "C", 0, 1, "test"),
]
CATALOG = [
    ("A", "Shoe", "Red", "", "Acme", "Red", "us"),
    ("A", "Zapato", None, "x", " ACME", None, "es"),
    ("B", "", "Blue", None, None, "", "us"),
    ("B", "", "Blue", None, None, "", "us"),
    (None, None, None, None, None, None, "jp"),
]
SOURCES = [(1, "organic"), (2, None), (9, "template")]
TIMES = [
    (1, datetime(2023, 1, 5)),
    (2, datetime(2023, 1, 31, 23, 59, 59)),
    (3, datetime(2023, 3, 1)),
    (4, datetime(2023, 3, 2)),
    (5, datetime(2023, 3, 5)),
    (6, None),
    (9, datetime(2023, 4, 1)),
]

SCHEMAS = {
    "query_judgments": "example_id bigint, query string, query_id bigint, product_id string, product_locale string, "
    "esci_label string, small_version int, large_version int, split string",
    "product_catalog": "product_id string, product_title string, product_description string, product_bullet_point string, "
    "product_brand string, product_color string, product_locale string",
    "query_sources": "query_id bigint, source string",
    "judgment_times": "example_id bigint, judged_at timestamp_ntz",
}


def write_tables(spark, folder):
    """Write the tables below ``folder``, one file each."""
    for (name, schema), rows in zip(SCHEMAS.items(), (JUDGMENTS, CATALOG, SOURCES, TIMES), strict=True):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def executed_scans(df):
    """Names of the tables that a finished query has scanned, one for each scan that ran."""
    found = []

    def visit(plan):
        name = plan.nodeName()
        if name.startswith("AdaptiveSparkPlan"):
            return visit(plan.executedPlan())
        if name.endswith("QueryStage"):
            return visit(plan.plan())
        if name.startswith("Scan parquet"):
            found.append(plan.relation().location().rootPaths().head().getName().removesuffix(".parquet"))
        if not name.startswith("Reused"):
            for below in (plan.children(), plan.subqueries()):
                for i in range(below.size()):
                    visit(below.apply(i))
        return None

    df.collect()
    visit(df._jdf.queryExecution().executedPlan())
    return found
