"""How the words of queries match the catalog's texts: named brands and ranking by titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_WEIGHTS
from relscope.functions.text import terms

LISTING = ["product_id", "product_locale"]

# The ranking function's constants: how fast repeated terms stop counting, and how much long titles lose.
_SATURATION, _LENGTH_PENALTY = 1.2, 0.75


def _joined_terms(text: str) -> Column:
    """The text's terms joined by single spaces; null if it has none."""
    return F.nullif(F.array_join(terms(text), " "), F.lit(""))


def brand_searches(judgments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per brand named in a query: queries, rows, and exact shares of the brand's own and of other products.

    A brand is named if all its terms stand in the query next to each other
    and in order; a query may name several brands and counts for each.
    Distinct queries are cut into runs of terms as long as some brand, and
    the runs are joined to the brands, so judgments meet brands only after
    both are reduced.  A product is a brand's own if it is listed under it
    in the judgment's locale.
    """
    own = catalog.select(_joined_terms("product_brand").alias("brand"), *LISTING).where("brand is not null").distinct()
    brands = own.select("brand").distinct()
    lengths = brands.agg(F.collect_set(F.size(F.split("brand", " ")))).scalar()

    rows = (
        judgments.select(_joined_terms("query").alias("terms"), "query_id", *LISTING, "esci_label")
        .where("terms is not null")
        .groupBy("terms", "query_id", *LISTING)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("esci_label") == "E").alias("n_exact"))
    )
    words = F.split("terms", " ")
    runs = rows.select("terms").distinct().withColumn("length", F.explode(lengths))
    runs = runs.where(F.size(words) >= F.col("length"))
    runs = runs.withColumn("start", F.explode(F.sequence(F.lit(1), F.size(words) - F.col("length") + 1)))
    runs = runs.select("terms", F.array_join(F.slice(words, F.col("start"), F.col("length")), " ").alias("brand"))
    named = runs.join(brands, "brand", "left_semi").distinct()

    is_own = F.col("own").isNotNull()
    found = rows.join(named, "terms").join(own.withColumn("own", F.lit(True)), ["brand", *LISTING], "left")
    per_query = found.groupBy("brand", "query_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_exact").alias("n_exact"),
        F.sum(F.when(is_own, F.col("n")).otherwise(0)).alias("n_own"),
        F.sum(F.when(is_own, F.col("n_exact")).otherwise(0)).alias("own_exact"),
    )
    sums = per_query.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n_queries"), *[F.sum(c).alias(c) for c in ("n_rows", "n_exact", "n_own", "own_exact")]
    )
    return sums.selectExpr(
        "brand",
        "n_queries",
        "n_rows",
        "n_own",
        "try_divide(own_exact * 100D, n_own) as pct_exact_own",
        "try_divide((n_exact - own_exact) * 100D, n_rows - n_own) as pct_exact_other",
    )


def text_ranking_evaluation(judgments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank each query's judged products by their titles and measure the ranking against the labels.

    Titles are scored by BM25 over all listings.  The measure is the
    normalized discounted cumulative gain, with a product's best label as
    its gain (irrelevant and unknown labels: 0); it is null if no product
    has any gain.  Queries with the same terms in a locale are one query.

    Term statistics are gathered once for each distinct query and joined to
    its products as one array, so no pair is copied for each of its terms.
    """
    listings = catalog.dropDuplicates(LISTING).select(*LISTING, F.coalesce(terms("product_title"), F.array()).alias("title"))
    size = listings.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("title")).alias("mean"))
    frequency = listings.select(F.explode(F.array_distinct("title")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n")
    )
    gains = {label: weight for label, weight in LABEL_WEIGHTS.items() if weight > 0}
    gain = F.coalesce(*[F.when(F.col("esci_label") == x, w) for x, w in gains.items()], F.lit(0.0))
    pairs = (
        judgments.where(F.col("product_id").isNotNull())
        .select(_joined_terms("query").alias("query"), *LISTING, gain.alias("gain"))
        .where("query is not null")
        .groupBy("query", *LISTING)
        .agg(F.max("gain").alias("gain"))
    )
    rarity = F.log(1 + (size.select("n").scalar() - F.col("n") + 0.5) / (F.col("n") + 0.5))
    queries = pairs.select("query").distinct().withColumn("term", F.explode(F.array_distinct(F.split("query", " "))))
    queries = queries.join(frequency, "term").groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("term", rarity.alias("rarity")))).alias("weights")
    )

    relative = F.size("title") / size.select("mean").scalar()
    damping = _SATURATION * (1 - _LENGTH_PENALTY) + F.lit(_SATURATION * _LENGTH_PENALTY) * relative

    def add(total: Column, weight: Column) -> Column:
        count = F.size(F.filter("title", lambda term: term == weight["term"]))
        return total + F.when(count > 0, weight["rarity"] * (_SATURATION + 1) * count / (count + F.col("damping"))).otherwise(0.0)

    scored = (
        pairs.join(listings, LISTING, "left")
        .join(queries, "query", "left")
        .withColumn("damping", damping)
        .withColumn("score", F.round(F.coalesce(F.aggregate("weights", F.lit(0.0), add), F.lit(0.0)), 6))
        .select("query", "product_locale", "product_id", "gain", "score")
    )
    group = Window.partitionBy("query", "product_locale")
    ranked = scored.withColumn("rank", F.row_number().over(group.orderBy(F.desc("score"), "product_id")))
    ranked = ranked.withColumn("best_rank", F.row_number().over(group.orderBy(F.desc("gain"))))
    reached, best = (F.sum(F.col("gain") / F.log2(F.col(rank) + 1)) for rank in ("rank", "best_rank"))
    return ranked.groupBy("query", "product_locale").agg(
        F.count(F.lit(1)).alias("n_products"), F.try_divide(reached, best).alias("ndcg")
    )


# Reference SQL (DuckDB, over views named after the tables).

_TERMS_SQL = r"regexp_extract_all(lower({}), '[\p{{L}}\p{{M}}\p{{N}}]+')"

BRAND_SEARCHES_SQL = f"""
WITH own AS (SELECT DISTINCT array_to_string({_TERMS_SQL.format("product_brand")}, ' ') AS brand, product_id, product_locale
             FROM product_catalog WHERE len({_TERMS_SQL.format("product_brand")}) > 0),
q AS (SELECT query, ' ' || array_to_string({_TERMS_SQL.format("query")}, ' ') || ' ' AS terms
      FROM (SELECT DISTINCT query FROM query_judgments WHERE query IS NOT NULL)),
named AS (SELECT query, brand FROM q JOIN (SELECT DISTINCT brand FROM own) ON contains(terms, ' ' || brand || ' ')),
found AS (SELECT n.brand, query_id, coalesce(esci_label = 'E', false) AS exact, o.brand IS NOT NULL AS is_own
          FROM query_judgments j JOIN named n USING (query)
          LEFT JOIN own o ON o.brand = n.brand AND o.product_id = j.product_id AND o.product_locale = j.product_locale)
SELECT brand, count(DISTINCT query_id) AS n_queries, count(*) AS n_rows, count(*) FILTER (WHERE is_own) AS n_own,
       avg(exact::INTEGER) FILTER (WHERE is_own) * 100 AS pct_exact_own,
       avg(exact::INTEGER) FILTER (WHERE NOT is_own) * 100 AS pct_exact_other
FROM found GROUP BY brand
"""

TEXT_RANKING_EVALUATION_SQL = f"""
WITH l AS (SELECT product_id, product_locale, coalesce({_TERMS_SQL.format("any_value(product_title)")}, []) AS title
           FROM product_catalog GROUP BY product_id, product_locale),
size AS (SELECT count(*) AS n_all, avg(len(title)) AS mean FROM l),
tf AS (SELECT product_id, product_locale, len(title) AS len, term, count(*) AS f
       FROM (SELECT *, unnest(title) AS term FROM l) GROUP BY ALL),
df AS (SELECT term, count(*) AS n FROM tf GROUP BY term),
pairs AS (SELECT array_to_string({_TERMS_SQL.format("query")}, ' ') AS query, product_locale, product_id,
                 max(CASE esci_label WHEN 'E' THEN 1.0 WHEN 'S' THEN 0.8 WHEN 'C' THEN 0.6 ELSE 0 END)::DOUBLE AS gain
          FROM query_judgments WHERE product_id IS NOT NULL AND len({_TERMS_SQL.format("query")}) > 0 GROUP BY ALL),
words AS (SELECT query, unnest(list_distinct(string_split(query, ' '))) AS term FROM (SELECT DISTINCT query FROM pairs)),
scores AS (SELECT query, product_locale, product_id,
                  sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)) AS score
           FROM pairs JOIN words USING (query) JOIN tf USING (product_id, product_locale, term) JOIN df USING (term), size
           GROUP BY ALL),
ranked AS (SELECT query, product_locale, gain,
                  row_number() OVER (PARTITION BY query, product_locale
                                     ORDER BY round(coalesce(score, 0), 6) DESC, product_id) AS rank,
                  row_number() OVER (PARTITION BY query, product_locale ORDER BY gain DESC) AS best
           FROM pairs LEFT JOIN scores USING (query, product_locale, product_id))
SELECT query, product_locale, count(*) AS n_products,
       sum(gain / log2(rank + 1)) / nullif(sum(gain / log2(best + 1)), 0) AS ndcg
FROM ranked GROUP BY query, product_locale
"""
