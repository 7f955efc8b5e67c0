"""Finds where search results are unusually good or bad.

A segment is all judgments that meet some conditions, such as a locale and
a brand.  One that holds a given share of all rows can only have conditions
that each hold that share, and at most a hundred values of a column can
hold a hundredth of the rows.  So all rarer values are forgotten before
conditions are combined, which leaves a table of combinations whose size
does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_WEIGHTS
from relscope.operators.labels import LABEL
from relscope.sources.workspace import materialize

ATTRIBUTES = ("product_locale", "split", "small_version", "source", "product_brand", "product_color")


def _score(n_rows: Column | int, tenths: Column | int) -> Column:
    """Quality score from the rows and the sum of their labels' weights in tenths."""
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.lit(tenths) * 10.0 / F.lit(n_rows)))


def _parts(conditions: str, whole: bool) -> Column:
    """All non-empty selections of an array's elements, in its order, with or without the whole array."""
    last = f"shiftleft(1, size({conditions})) - {1 if whole else 2}"
    chosen = f"filter({conditions}, (condition, i) -> getbit(mask, i) = 1)"
    return F.expr(f"filter(transform(sequence(0, {last}), mask -> {chosen}), part -> size(part) > 0)")


def unusual_segments(
    judgments: DataFrame, catalog: DataFrame, sources: DataFrame, least_pct: int = 1, least_distance: float = 10.0
) -> DataFrame:
    """The broadest segments whose quality score is far from that of all labeled rows.

    Conditions are values of ATTRIBUTES as stored; null, also where a
    judgment has no source or listing, is a value of its own.  A segment
    stands out if it holds at least ``least_pct`` percent of the labeled
    rows and its score is at least ``least_distance`` points from theirs;
    it is left out if some of its conditions alone give one that stands out.
    Rows of a listing, and of a query id in ``sources``, are taken as copies.

    Columns: segment (its conditions, joined by AND), n_rows, quality_score.
    """
    tenths = F.coalesce(*[F.when(F.col(LABEL) == x, round(10 * w)) for x, w in LABEL_WEIGHTS.items()], F.lit(0))
    # One row per query and product, so that a query or product with many judgments doesn't weigh on a join.
    pairs = (
        judgments.where(F.col(LABEL).isNotNull())
        .groupBy("query_id", "product_id", *ATTRIBUTES[:3])
        .agg(F.count("*").alias("n"), F.sum(tenths).alias("tenths"))
    )
    listings = catalog.select("product_id", "product_locale", *ATTRIBUTES[4:]).dropDuplicates(["product_id", "product_locale"])
    described = pairs.join(listings, ["product_id", "product_locale"], "left")
    described = described.join(sources.select("query_id", "source").dropDuplicates(["query_id"]), "query_id", "left")
    conditions = [
        F.coalesce(F.concat(F.lit(f"{name}="), F.col(name).cast("string")), F.lit(f"{name} IS NULL")).alias(name)
        for name in ATTRIBUTES
    ]
    total = [F.sum("n").alias("n"), F.sum("tenths").alias("tenths")]
    rows = materialize(described.select(*conditions, "n", "tenths").groupBy(*ATTRIBUTES).agg(*total), "segment-rows")

    overall = rows.agg(*total).first()
    n_all, least = overall["n"] or 0, F.col("n") * 100 >= (overall["n"] or 0) * least_pct
    frequent = rows.select(F.explode(F.array(*ATTRIBUTES)).alias("condition"), "n").groupBy("condition").agg(F.sum("n").alias("n"))
    # At most 100 / least_pct conditions of each attribute.
    kept = [row["condition"] for row in frequent.where(least).select("condition").collect()]
    common = F.array(*[F.when(F.col(name).isin(kept), F.col(name)) for name in ATTRIBUTES])
    combined = rows.groupBy(F.array_compact(common).alias("conditions")).agg(*total)
    segments = combined.select(F.explode(_parts("conditions", whole=True)).alias("conditions"), "n", "tenths")
    segments = segments.groupBy("conditions").agg(*total).where(least)
    scored = segments.select("conditions", "n", _score(F.col("n"), F.col("tenths")).alias("quality_score"))
    far = F.abs(F.col("quality_score") - _score(max(n_all, 1), overall["tenths"] or 0)) >= least_distance
    unusual = materialize(scored.where(far), "unusual-segments")

    inner = unusual.select("conditions", F.explode(_parts("conditions", whole=False)).alias("part"))
    narrower = inner.join(unusual.select(F.col("conditions").alias("part")), "part", "left_semi").select("conditions")
    return unusual.join(narrower, "conditions", "left_anti").select(
        F.array_join("conditions", " AND ").alias("segment"), F.col("n").alias("n_rows"), "quality_score"
    )


# Reference SQL (DuckDB, over views named after the tables): every combination of attributes, without forgetting any.

UNUSUAL_SEGMENTS_SQL = """
WITH r AS (SELECT j.product_locale, split, small_version, source, product_brand, product_color, esci_label
           FROM query_judgments j
           LEFT JOIN query_sources s ON s.query_id = j.query_id
           LEFT JOIN (SELECT DISTINCT product_id, product_locale, product_brand, product_color FROM product_catalog) c
             ON c.product_id = j.product_id AND c.product_locale = j.product_locale
           WHERE esci_label IS NOT NULL),
g AS (SELECT list_filter([
               CASE WHEN grouping(product_locale) = 0 THEN coalesce('product_locale=' || product_locale, 'product_locale IS NULL') END,
               CASE WHEN grouping(split) = 0 THEN coalesce('split=' || split, 'split IS NULL') END,
               CASE WHEN grouping(small_version) = 0 THEN coalesce('small_version=' || small_version, 'small_version IS NULL') END,
               CASE WHEN grouping(source) = 0 THEN coalesce('source=' || source, 'source IS NULL') END,
               CASE WHEN grouping(product_brand) = 0 THEN coalesce('product_brand=' || product_brand, 'product_brand IS NULL') END,
               CASE WHEN grouping(product_color) = 0 THEN coalesce('product_color=' || product_color, 'product_color IS NULL') END
             ], lambda x: x IS NOT NULL) AS conditions,
             count(*) AS n_rows,
             greatest(0.0, least(100.0, sum(CASE esci_label WHEN 'E' THEN 10 WHEN 'S' THEN 8 WHEN 'C' THEN 6 WHEN 'I' THEN -5
                                            ELSE 0 END) * 10.0::DOUBLE / count(*))) AS quality_score
      FROM r GROUP BY CUBE (product_locale, split, small_version, source, product_brand, product_color)),
o AS (SELECT n_rows AS n_all, quality_score AS score_all FROM g WHERE len(conditions) = 0),
u AS (SELECT g.* FROM g, o WHERE len(conditions) > 0 AND n_rows * 100 >= n_all AND abs(quality_score - score_all) >= 10)
SELECT array_to_string(conditions, ' AND ') AS segment, n_rows, quality_score FROM u
WHERE NOT EXISTS (SELECT 1 FROM u AS b WHERE len(b.conditions) < len(u.conditions) AND list_has_all(u.conditions, b.conditions))
"""
