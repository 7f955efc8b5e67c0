"""Relevance-label aggregates: counts, shares and the weighted quality score.

Labels are taken exactly as stored: case and spaces matter, values other
than E/S/C/I are labels of their own, and null is no label.  Every figure
comes from one grouped aggregate over the judgments (partial aggregation
runs before the shuffle, so a hot label or query costs nothing extra); the
shares and the score are then computed on that tiny result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_WEIGHTS, LABELS
from relscope.functions.text import normalize_query, text_length
from relscope.operators.search import _NORMALIZED_SQL

LABEL = "esci_label"


def _label_counts(judgments: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows per label value, the null group included: ``(esci_label, n)``."""
    return judgments.groupBy(F.col(label_col).alias(LABEL)).agg(F.count(F.lit(1)).alias("n"))


def _labeled(counts: DataFrame) -> DataFrame:
    """The counts of non-null labels.

    The condition also reads ``n``, which keeps it above the aggregate, so
    that all figures of a report share one count of the whole table.
    """
    return counts.where(F.when(F.col("n") > 0, F.col(LABEL)).isNotNull())


def label_distribution(judgments: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows per non-null label, largest first, ties by label ascending."""
    return _labeled(_label_counts(judgments, label_col)).orderBy(F.desc("n"), F.asc(LABEL))


def _share(n: Column, total: Column) -> Column:
    # n / total * 100 in double precision, in that order, so strict
    # threshold comparisons see the same value a plain division would.
    return F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0)


def label_pct_of_rows(judgments: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Each label's share of all rows, null labels included in the denominator.

    The row total is a scalar subquery, so no step gathers the label groups
    into one task, however many distinct label values there are.
    """
    counts = _label_counts(judgments, label_col)
    total = counts.agg(F.sum("n")).scalar()
    return _labeled(counts).select(LABEL, _share(F.col("n"), total).alias("pct"))


def label_pct_of_labeled(judgments: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Each label's share of the rows with a non-null label."""
    counts = _labeled(_label_counts(judgments, label_col))
    labeled = counts.agg(F.sum("n")).scalar()
    return counts.select(LABEL, _share(F.col("n"), labeled).alias("pct"))


def label_scorecard(judgments: DataFrame) -> DataFrame:
    """Rows and share of labeled rows per label with the table's score, from one count of the labels."""
    counts = _labeled(_label_counts(judgments))
    labeled = counts.agg(F.sum("n")).scalar()
    score = quality_score(judgments).scalar()
    return counts.select(LABEL, "n", _share(F.col("n"), labeled).alias("pct"), score.alias("quality_score")).orderBy(
        F.desc("n"), F.asc(LABEL)
    )


def label_counts_and_shares(judgments: DataFrame) -> DataFrame:
    """Rows per non-null label and their share of all rows, from one count of the labels."""
    counts = _label_counts(judgments)
    total = counts.agg(F.sum("n")).scalar()
    return _labeled(counts).select(LABEL, "n", _share(F.col("n"), total).alias("pct_of_rows"))


def score_expr(pct_e: Column, pct_s: Column, pct_c: Column, pct_i: Column) -> Column:
    """Weighted score of the four label shares, clamped to 0-100.

    An absent share adds 0.  The weighted terms are added in the order
    E, S, C, I; nulls are replaced before clamping because ``least`` and
    ``greatest`` skip nulls.
    """
    total = F.lit(0.0)
    for label, pct in zip(LABELS, (pct_e, pct_s, pct_c, pct_i)):
        total = total + F.coalesce(pct, F.lit(0.0)) * F.lit(LABEL_WEIGHTS[label])
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), total))


def label_shares(judgments: DataFrame, by: list[str] | None = None, label_col: str = LABEL) -> DataFrame:
    """Per group: rows, labeled rows, E/S/C/I counts and shares of labeled
    rows, and the score.

    Columns: the ``by`` keys, ``n_rows``, ``n_labeled``, ``n_e`` .. ``n_i``,
    ``pct_e`` .. ``pct_i`` (null when nothing is labeled) and
    ``quality_score`` (0 when nothing is labeled).  With keys, one
    aggregation counts each label conditionally, combined on each partition
    before a single shuffle on the keys, so a hot key sends one row per
    partition.  Without keys the counts are read off the shared
    (label, n) table.  The share expressions are generated as SQL.
    """
    by = by or []
    if by:
        label = F.col(label_col)
        counted = judgments.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(label).alias("n_labeled"),
            *[F.count_if(label == F.lit(x)).alias(f"n_{x.lower()}") for x in LABELS],
        )
    else:
        aggs = [
            "CAST(sum(n) AS bigint) AS n_rows",
            f"CAST(coalesce(sum(CASE WHEN {LABEL} IS NOT NULL THEN n END), 0) AS bigint) AS n_labeled",
        ] + [
            f"CAST(coalesce(sum(CASE WHEN {LABEL} = '{x}' THEN n END), 0) AS bigint) AS n_{x.lower()}"
            for x in LABELS
        ]
        counted = _label_counts(judgments, label_col).agg(*[F.expr(a) for a in aggs])
    shares = [
        f"try_divide(CAST(n_{x.lower()} AS double), CAST(n_labeled AS double)) * 100.0D AS pct_{x.lower()}"
        for x in LABELS
    ]
    with_shares = counted.selectExpr("*", *shares)
    return with_shares.withColumn("quality_score", score_expr(*[F.col(f"pct_{x.lower()}") for x in LABELS]))


def _group_shares(judgments: DataFrame, by: list[str]) -> DataFrame:
    cols = [*by, "n_rows", "n_labeled", "pct_e", "pct_s", "pct_c", "pct_i", "quality_score"]
    return label_shares(judgments, by).select(*cols)


def quality_score(judgments: DataFrame, label_col: str = LABEL) -> DataFrame:
    """One row: the weighted relevance score of the whole table."""
    return label_shares(judgments, label_col=label_col).select("quality_score")


def quality_score_by_locale(judgments: DataFrame) -> DataFrame:
    """Label shares and score per product locale."""
    return _group_shares(judgments, ["product_locale"])


def quality_score_by_split(judgments: DataFrame) -> DataFrame:
    """Label shares and score per train/test split."""
    return _group_shares(judgments, ["split"])


def quality_score_by_task_set(judgments: DataFrame) -> DataFrame:
    """Label shares and score for the reduced task set (1) versus the rest (0)."""
    return _group_shares(judgments, ["small_version"])


def quality_score_by_query_length(judgments: DataFrame, query_col: str = "query") -> DataFrame:
    """Label shares and score per normalized query length in code points.

    Shows whether short or long searches are served worse.  Rows with a
    null query form the null-length group, so every judgment is counted.
    Label counts are combined per partition in one aggregation on the
    length, so the shuffle carries one row per length and partition.
    """
    lengths = judgments.select(
        text_length(normalize_query(query_col)).alias("query_length"), F.col(LABEL)
    )
    return _group_shares(lengths, ["query_length"])


def unknown_labels(judgments: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Rows per label value that is null or not exactly one of E, S, C, I."""
    label = F.col(label_col)
    return (
        judgments.where(label.isNull() | ~label.isin(*LABELS))
        .groupBy(label.alias(LABEL))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def query_label_mix(judgments: DataFrame) -> DataFrame:
    """Per query id: rows by label and the query's weighted score.

    The score is ``(1.0 n_e + 0.8 n_s + 0.6 n_c - 0.5 n_i) / labeled x 100``
    clamped to 0-100, and 0 with no labeled row.  A hot query id is
    pre-aggregated on each partition before the shuffle.
    """
    label = F.col(LABEL)
    counted = judgments.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(label == F.lit(x)).alias(f"n_{x.lower()}") for x in LABELS],
        F.count_if(label.isNotNull() & ~label.isin(*LABELS)).alias("n_other"),
        F.count_if(label.isNull()).alias("n_null"),
    )
    labeled = F.col("n_rows") - F.col("n_null")
    shares = [_share(F.col(f"n_{x.lower()}"), labeled) for x in LABELS]
    return counted.withColumn("quality_score", score_expr(*shares))


def label_distribution_by_source(judgments: DataFrame, sources: DataFrame) -> DataFrame:
    """Label counts and shares per query source.

    Judgments are first reduced to ``(query_id, label, n)``, so the join
    with the sources table sees one row per query and label, not one per
    judgment.  Queries without a source row, or with a null source, fall in
    the null group.  ``pct`` is over the labeled rows of each source.
    """
    per_query = (
        judgments.where(F.col(LABEL).isNotNull())
        .groupBy("query_id", LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    source_of = sources.select("query_id", "source")
    joined = per_query.join(source_of, "query_id", "left")
    per_source = joined.groupBy("source", LABEL).agg(F.sum("n").alias("n"))
    return per_source.withColumn(
        "pct", _share(F.col("n"), F.sum("n").over(Window.partitionBy("source")))
    )


def query_length_by_label(judgments: DataFrame, query_col: str = "query", label_col: str = LABEL) -> DataFrame:
    """Box-plot statistics of raw query length per label.

    Built from one (label, length) histogram, whose size is bounded by the
    number of labels times the number of distinct lengths.  Quartiles are
    exact and linearly interpolated (``percentile`` with frequencies),
    computed by a window partitioned by label, and the whiskers and outliers
    then aggregate the same partitions, so the histogram is shuffled once.
    """
    hist = (
        judgments.where(F.col(label_col).isNotNull() & F.col(query_col).isNotNull())
        .groupBy(F.col(label_col).alias(LABEL), text_length(query_col).alias("len"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    per_label = Window.partitionBy(LABEL)
    qs = F.percentile(F.col("len"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("cnt")).over(per_label)
    with_box = hist.select("*", qs.alias("qs")).select(
        LABEL,
        "len",
        "cnt",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    low = F.col("q1") - F.lit(1.5) * iqr
    high = F.col("q3") + F.lit(1.5) * iqr
    outside = (F.col("len") < low) | (F.col("len") > high)
    return with_box.groupBy(LABEL).agg(
        F.sum("cnt").cast("bigint").alias("n"),
        F.min("len").alias("min_length"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.max("len").alias("max_length"),
        F.min(F.when(F.col("len") >= low, F.col("len"))).alias("whisker_low"),
        F.max(F.when(F.col("len") <= high, F.col("len"))).alias("whisker_high"),
        F.coalesce(F.sum(F.when(outside, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_outliers"),
    )


def product_judgment_load(judgments: DataFrame) -> DataFrame:
    """Per judged (product_id, product_locale): rows, their share of all
    judgment rows, and the label shares and score of those rows.

    Exposes products judged by a large share of rows.  Label counts are
    combined per partition in one aggregation on (product, locale), so a
    hot product sends one row per partition to the shuffle; the row total
    is a scalar subquery.  A null product id is one group per locale.
    """
    shares = label_shares(judgments, ["product_id", "product_locale"])
    total = judgments.agg(F.count(F.lit(1)).cast("double")).scalar()
    return shares.select(
        "product_id",
        "product_locale",
        "n_rows",
        (F.col("n_rows").cast("double") / total * F.lit(100.0)).alias("share"),
        "n_labeled",
        "pct_e",
        "pct_s",
        "pct_c",
        "pct_i",
        "quality_score",
    )


PRODUCT_JUDGMENT_LOAD_SQL = """
SELECT product_id, product_locale, count(*)::BIGINT AS n_rows,
       count(*)::DOUBLE / (SELECT count(*) FROM query_judgments)::DOUBLE * 100 AS share,
       count(esci_label)::BIGINT AS n_labeled,
       count(*) FILTER (WHERE esci_label = 'E')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_e,
       count(*) FILTER (WHERE esci_label = 'S')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_s,
       count(*) FILTER (WHERE esci_label = 'C')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_c,
       count(*) FILTER (WHERE esci_label = 'I')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_i,
       CASE WHEN count(esci_label) = 0 THEN 0.0 ELSE greatest(0.0, least(100.0,
         (count(*) FILTER (WHERE esci_label = 'E') * 1.0 + count(*) FILTER (WHERE esci_label = 'S') * 0.8
          + count(*) FILTER (WHERE esci_label = 'C') * 0.6 - count(*) FILTER (WHERE esci_label = 'I') * 0.5)
         / count(esci_label) * 100)) END AS quality_score
FROM query_judgments GROUP BY product_id, product_locale
"""


def brand_quality_score(judgments: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label shares and score per catalog brand.

    Each judgment takes the brand of its (product_id, product_locale)
    listing; brands are compared after lower-casing and stripping outer
    white space, and judgments of unlisted products or listings without a
    brand fall in the null group.  The judgments are reduced to rows per
    (product, locale, label) before the join, so a product judged by a large
    share of rows is one row per label on the join's input; the catalog is
    reduced to one brand per listing (repeated listings are copies).
    """
    per_product = judgments.groupBy("product_id", "product_locale", LABEL).agg(F.count(F.lit(1)).alias("n"))
    brands = (
        catalog.where(F.col("product_id").isNotNull())
        .select("product_id", "product_locale", F.btrim(F.lower("product_brand")).alias("brand"))
        .where(F.col("brand").isNotNull() & (F.col("brand") != F.lit("")))
        .groupBy("product_id", "product_locale")
        .agg(F.min("brand").alias("brand"))
    )
    joined = per_product.join(brands, ["product_id", "product_locale"], "left")
    label = F.col(LABEL)
    counted = joined.groupBy("brand").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(label.isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_labeled"),
        *[
            F.coalesce(F.sum(F.when(label == F.lit(x), F.col("n"))), F.lit(0)).alias(f"n_{x.lower()}")
            for x in LABELS
        ],
    )
    shares = [_share(F.col(f"n_{x.lower()}"), F.col("n_labeled")).alias(f"pct_{x.lower()}") for x in LABELS]
    return counted.select("brand", "n_rows", "n_labeled", *shares).withColumn(
        "quality_score", score_expr(*(F.col(f"pct_{x.lower()}") for x in LABELS))
    )


BRAND_QUALITY_SCORE_SQL = """
WITH b AS (
  SELECT product_id, product_locale, min(trim(lower(product_brand))) AS brand FROM product_catalog
  WHERE product_id IS NOT NULL AND product_brand IS NOT NULL AND trim(lower(product_brand)) <> ''
  GROUP BY product_id, product_locale),
j AS (
  SELECT b.brand, q.esci_label FROM query_judgments q
  LEFT JOIN b ON q.product_id = b.product_id AND q.product_locale = b.product_locale)
SELECT brand, count(*)::BIGINT AS n_rows, count(esci_label)::BIGINT AS n_labeled,
       count(*) FILTER (WHERE esci_label = 'E')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_e,
       count(*) FILTER (WHERE esci_label = 'S')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_s,
       count(*) FILTER (WHERE esci_label = 'C')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_c,
       count(*) FILTER (WHERE esci_label = 'I')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_i,
       CASE WHEN count(esci_label) = 0 THEN 0.0 ELSE greatest(0.0, least(100.0,
         (count(*) FILTER (WHERE esci_label = 'E') * 1.0 + count(*) FILTER (WHERE esci_label = 'S') * 0.8
          + count(*) FILTER (WHERE esci_label = 'C') * 0.6 - count(*) FILTER (WHERE esci_label = 'I') * 0.5)
         / count(esci_label) * 100)) END AS quality_score
FROM j GROUP BY brand
"""


def filter_by_label(judgments: DataFrame, label: str = "E", label_col: str = LABEL) -> DataFrame:
    """The judgments whose label equals ``label`` exactly; filter pushed to the scan."""
    return judgments.where(F.col(label_col) == F.lit(label))


# Reference SQL (DuckDB, over views named after the tables) stating what the
# label aggregates return; the tests compare the operators with it.

LABEL_DISTRIBUTION_SQL = """
SELECT esci_label, count(*)::BIGINT AS n
FROM query_judgments WHERE esci_label IS NOT NULL
GROUP BY esci_label ORDER BY n DESC, esci_label
"""

LABEL_PCT_OF_ROWS_SQL = """
SELECT esci_label, count(*)::DOUBLE / (SELECT count(*) FROM query_judgments)::DOUBLE * 100 AS pct
FROM query_judgments WHERE esci_label IS NOT NULL GROUP BY esci_label
"""

LABEL_PCT_OF_LABELED_SQL = """
SELECT esci_label,
       count(*)::DOUBLE / (SELECT count(esci_label) FROM query_judgments)::DOUBLE * 100 AS pct
FROM query_judgments WHERE esci_label IS NOT NULL GROUP BY esci_label
"""

_SHARES_SQL = """
SELECT {keys} count(*)::BIGINT AS n_rows, count(esci_label)::BIGINT AS n_labeled,
       count(*) FILTER (WHERE esci_label = 'E')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_e,
       count(*) FILTER (WHERE esci_label = 'S')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_s,
       count(*) FILTER (WHERE esci_label = 'C')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_c,
       count(*) FILTER (WHERE esci_label = 'I')::DOUBLE / nullif(count(esci_label), 0)::DOUBLE * 100 AS pct_i
FROM query_judgments {group}
"""

_SCORE_SQL = """
SELECT *, greatest(0.0, least(100.0,
       coalesce(pct_e, 0) * 1.0 + coalesce(pct_s, 0) * 0.8 + coalesce(pct_c, 0) * 0.6 + coalesce(pct_i, 0) * -0.5))
       AS quality_score
FROM ({shares})
"""

QUALITY_SCORE_SQL = "SELECT quality_score FROM (" + _SCORE_SQL.format(shares=_SHARES_SQL.format(keys="", group="")) + ")"

QUALITY_SCORE_BY_LOCALE_SQL = _SCORE_SQL.format(
    shares=_SHARES_SQL.format(keys="product_locale,", group="GROUP BY product_locale")
)

QUALITY_SCORE_BY_QUERY_LENGTH_SQL = _SCORE_SQL.format(
    shares=_SHARES_SQL.format(
        keys=f"length({_NORMALIZED_SQL}) AS query_length,", group="GROUP BY 1"
    )
)

QUALITY_SCORE_BY_SPLIT_SQL = _SCORE_SQL.format(shares=_SHARES_SQL.format(keys="split,", group="GROUP BY split"))

QUALITY_SCORE_BY_TASK_SET_SQL = _SCORE_SQL.format(
    shares=_SHARES_SQL.format(keys="small_version,", group="GROUP BY small_version")
)

UNKNOWN_LABELS_SQL = """
SELECT esci_label, count(*)::BIGINT AS n FROM query_judgments
WHERE esci_label IS NULL OR esci_label NOT IN ('E', 'S', 'C', 'I')
GROUP BY esci_label
"""

QUERY_LABEL_MIX_SQL = """
SELECT query_id, n_rows, n_e, n_s, n_c, n_i, n_other, n_null,
       CASE WHEN n_rows = n_null THEN 0.0 ELSE greatest(0.0, least(100.0,
            (1.0 * n_e + 0.8 * n_s + 0.6 * n_c - 0.5 * n_i) / (n_rows - n_null) * 100)) END AS quality_score
FROM (
  SELECT query_id, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE esci_label = 'E')::BIGINT AS n_e,
         count(*) FILTER (WHERE esci_label = 'S')::BIGINT AS n_s,
         count(*) FILTER (WHERE esci_label = 'C')::BIGINT AS n_c,
         count(*) FILTER (WHERE esci_label = 'I')::BIGINT AS n_i,
         count(*) FILTER (WHERE esci_label NOT IN ('E', 'S', 'C', 'I'))::BIGINT AS n_other,
         count(*) FILTER (WHERE esci_label IS NULL)::BIGINT AS n_null
  FROM query_judgments GROUP BY query_id)
"""

LABEL_DISTRIBUTION_BY_SOURCE_SQL = """
WITH j AS (
  SELECT s.source, q.esci_label
  FROM query_judgments q LEFT JOIN query_sources s ON q.query_id = s.query_id
  WHERE q.esci_label IS NOT NULL)
SELECT source, esci_label, count(*)::BIGINT AS n,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY source)::DOUBLE * 100 AS pct
FROM j GROUP BY source, esci_label
"""

QUERY_LENGTH_BY_LABEL_SQL = """
WITH l AS (
  SELECT esci_label, length(query) AS len FROM query_judgments
  WHERE esci_label IS NOT NULL AND query IS NOT NULL),
b AS (
  SELECT esci_label, count(*)::BIGINT AS n, min(len)::INTEGER AS min_length,
         quantile_cont(len, 0.25) AS q1, quantile_cont(len, 0.5) AS median,
         quantile_cont(len, 0.75) AS q3, max(len)::INTEGER AS max_length
  FROM l GROUP BY esci_label)
SELECT b.esci_label, b.n, b.min_length, b.q1, b.median, b.q3, b.max_length,
       min(l.len) FILTER (WHERE l.len >= b.q1 - 1.5 * (b.q3 - b.q1))::INTEGER AS whisker_low,
       max(l.len) FILTER (WHERE l.len <= b.q3 + 1.5 * (b.q3 - b.q1))::INTEGER AS whisker_high,
       count(*) FILTER (WHERE l.len < b.q1 - 1.5 * (b.q3 - b.q1) OR l.len > b.q3 + 1.5 * (b.q3 - b.q1))::BIGINT
         AS n_outliers
FROM b JOIN l USING (esci_label)
GROUP BY b.esci_label, b.n, b.min_length, b.q1, b.median, b.q3, b.max_length
"""

FILTER_BY_LABEL_SQL = "SELECT * FROM query_judgments WHERE esci_label = 'E'"
