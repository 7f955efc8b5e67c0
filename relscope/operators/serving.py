"""Tables that a shop's search serves from: query suggestions and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_WEIGHTS
from relscope.functions.text import normalize_query
from relscope.operators.search import _NORMALIZED_SQL
from relscope.sources.workspace import materialize

LOCALE, PRODUCT = "product_locale", "product_id"

#: Leading characters of a product id that split the popularity ranking into parts.
_PREFIX_LENGTH = 5


def search_suggestions(judgments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent queries of a locale for everything typed so far.

    Queries are normalized; null and empty ones are left out.  Every
    beginning of a query is a key.  Spark keeps the best ``k`` of each key
    on every partition before the shuffle, so a first letter that a third of
    all queries share costs no more than any other key.
    """
    counts = (
        judgments.groupBy(LOCALE, normalize_query("query").alias("suggestion"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("suggestion") != "")
    )
    typed = counts.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("suggestion"))))
    typed = typed.withColumn("typed", F.substring("suggestion", F.lit(1), F.col("end")))
    order = Window.partitionBy(LOCALE, "typed").orderBy(F.desc("n_rows"), "suggestion")
    ranked = typed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select(LOCALE, "typed", "position", "suggestion", "n_rows")


def popular_products(weighed: DataFrame) -> DataFrame:
    """``(product_locale, rank, product_id)``: products by the number of queries they match exactly.

    A locale may have any number of products, so none is sorted in one
    piece: products with equal counts and equal beginnings of their ids are
    ranked among themselves, and the sizes of these parts give the ranks at
    which they start.
    """
    part = [LOCALE, "n", "prefix"]
    products = (
        weighed.where(F.col("n_exact") > 0)
        .groupBy(LOCALE, PRODUCT)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("prefix", F.substring(PRODUCT, 1, _PREFIX_LENGTH))
    )
    before = Window.partitionBy(LOCALE).orderBy(F.desc("n"), "prefix").rowsBetween(Window.unboundedPreceding, -1)
    starts = products.groupBy(*part).agg(F.count(F.lit(1)).alias("size"))
    starts = starts.select(*part, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy(*part).orderBy(PRODUCT))
    return products.withColumn("within", within).join(starts, part).select(
        LOCALE, (F.col("start") + F.col("within")).alias("rank"), PRODUCT
    )


def product_recommendations(judgments: DataFrame, catalog: DataFrame, least: int = 5, most: int = 20) -> DataFrame:
    """A list of ``least`` to ``most`` listed products for each query id and locale.

    Products judged relevant for the query come first, by their mean label
    weight.  A shorter list is filled with the locale's most popular
    products that no judgment of the query names; it stays shorter only if
    there are none left.  Copies of a judgment count once.  An intermediate
    table goes to the folder that ``spark.checkpoint.dir`` names.
    """
    key = [LOCALE, "query_id"]
    # Weights in tenths are whole numbers, so equal means are equal to the last bit.
    tenths = F.coalesce(*[F.when(F.col("esci_label") == x, round(10 * w)) for x, w in LABEL_WEIGHTS.items()])
    judged = judgments.select("example_id", *key, PRODUCT, "esci_label").dropDuplicates(["example_id"])
    named = judged.groupBy(*key, PRODUCT).agg(
        (F.sum(tenths).cast("double") / (F.count(tenths) * 10)).alias("relevance"),
        F.count_if(F.col("esci_label") == "E").alias("n_exact"),
    )
    listed = catalog.select(LOCALE, PRODUCT).distinct().withColumn("listed", F.lit(True))
    # Ranking, counting, popularity and the search for free products all read this table.
    named = materialize(named.join(listed, [LOCALE, PRODUCT], "left"), "named-products")
    weighed = named.where("listed")

    best = Window.partitionBy(*key).orderBy(F.desc("relevance"), PRODUCT)
    chosen = weighed.where(F.col("relevance") > 0).withColumn("position", F.row_number().over(best))
    chosen = chosen.where(F.col("position") <= most)

    # A list that lacks m products and names n finds them among the m + n most popular ones.
    # Judgments without a query id are no list whose products could be counted.
    suitable = F.count_if(F.col("listed") & (F.col("relevance") > 0) & F.col("query_id").isNotNull())
    short = named.groupBy(*key).agg(F.count(PRODUCT).alias("names"), F.least(suitable, F.lit(most)).alias("have"))
    short = short.where(F.col("have") < least)
    tried = short.withColumn("rank", F.explode(F.sequence(F.lit(1), least - F.col("have") + F.col("names"))))
    # The planner judges the written table by its packed size, and would broadcast what grows with the judgments.
    free = tried.join(popular_products(weighed).hint("merge"), [LOCALE, "rank"])
    free = free.join(named.select(*key, PRODUCT).hint("merge"), [*key, PRODUCT], "left_anti")
    position = F.col("have") + F.row_number().over(Window.partitionBy(*key).orderBy("rank"))
    filled = free.withColumn("position", position).where(F.col("position") <= least)

    columns = ["query_id", LOCALE, F.col("position").cast("int").alias("position"), PRODUCT]
    return chosen.select(*columns, "relevance", F.lit("judged").alias("origin")).unionByName(
        filled.select(*columns, F.lit(None).cast("double").alias("relevance"), F.lit("popular").alias("origin"))
    )


# Reference SQL (DuckDB, over views named after the tables).

SEARCH_SUGGESTIONS_SQL = f"""
WITH c AS (SELECT product_locale, {_NORMALIZED_SQL} AS suggestion, count(*) AS n_rows FROM query_judgments GROUP BY ALL),
t AS (SELECT *, substring(suggestion, 1, unnest(range(1, length(suggestion) + 1))::INTEGER) AS typed FROM c
      WHERE suggestion <> '')
SELECT product_locale, typed,
       (row_number() OVER (PARTITION BY product_locale, typed ORDER BY n_rows DESC, suggestion))::INTEGER AS position,
       suggestion, n_rows
FROM t QUALIFY position <= 10
"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH j AS (SELECT DISTINCT example_id, query_id, product_locale, product_id, esci_label FROM query_judgments),
w AS (SELECT *, CASE esci_label WHEN 'E' THEN 10 WHEN 'S' THEN 8 WHEN 'C' THEN 6 WHEN 'I' THEN -5 END AS weight FROM j),
named AS (SELECT query_id, product_locale, product_id, sum(weight)::DOUBLE / (count(weight) * 10) AS relevance,
                 count(*) FILTER (WHERE esci_label = 'E') AS n_exact
          FROM w GROUP BY ALL),
listed AS (SELECT * FROM named SEMI JOIN product_catalog USING (product_id, product_locale)),
judged AS (SELECT query_id, product_locale, product_id, relevance,
                  row_number() OVER (PARTITION BY query_id, product_locale ORDER BY relevance DESC, product_id) AS position
           FROM listed WHERE relevance > 0 QUALIFY position <= 20),
lists AS (SELECT n.query_id, n.product_locale,
                 (SELECT count(*) FROM judged j WHERE j.query_id = n.query_id AND j.product_locale = n.product_locale) AS have
          FROM (SELECT DISTINCT query_id, product_locale FROM named) n),
popular AS (SELECT product_locale, product_id, count(*) AS n FROM listed WHERE n_exact > 0 GROUP BY ALL),
filled AS (SELECT l.query_id, l.product_locale, p.product_id,
                  have + row_number() OVER (PARTITION BY l.query_id, l.product_locale ORDER BY n DESC, p.product_id) AS position
           FROM lists l JOIN popular p ON l.product_locale = p.product_locale AND have < 5
           ANTI JOIN named x ON x.query_id = l.query_id AND x.product_locale = l.product_locale AND x.product_id = p.product_id
           QUALIFY position <= 5)
SELECT query_id, product_locale, position::INTEGER AS position, product_id, relevance, 'judged' AS origin FROM judged
UNION ALL SELECT query_id, product_locale, position::INTEGER, product_id, NULL, 'popular' FROM filled
"""
