"""One clean table of judged query-product pairs, with everything else quarantined."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relscope.functions.labels import LABELS
from relscope.sources.audit import scan_valid_files
from relscope.sources.registry import TableRegistry

LOGGER = logging.getLogger(__name__)

LISTING = ["product_id", "product_locale"]
LISTING_TEXTS = ["product_title", "product_description", "product_bullet_point", "product_brand", "product_color"]
JUDGMENT = ["example_id", "query_id", "query", *LISTING, "esci_label", "split"]

# What stands in for a table without any readable file.
_NO_JUDGMENTS = "example_id bigint, query_id bigint, query string, product_id string, product_locale string, esci_label string, split string"
_NO_LISTINGS = ", ".join(f"{name} string" for name in LISTING + LISTING_TEXTS)


def split_judged_listings(judgments: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into ``(published, quarantined)``.

    An example qualifies if it has a query, a known label and a product that
    is listed in its locale.  ``published`` has the judgment's columns and
    the listing's texts as stored; ``quarantined`` the ``example_id`` and the
    first ``reason`` that fits.  Copies of examples and of listings count
    once.  Only examples that may qualify meet the catalog, so null products
    never gather in one partition of the join.
    """
    known = F.coalesce(F.col("esci_label").isin(*LABELS), F.lit(False))
    fault = (
        F.when(F.col("query").isNull(), "null_query")
        .when(~known, "unknown_label")
        .when(F.col("product_id").isNull(), "null_product")
    )
    examples = judgments.select(*JUDGMENT).dropDuplicates(["example_id"]).withColumn("reason", fault)
    complete = examples.where(F.col("reason").isNull())
    listings = catalog.select(*LISTING, *LISTING_TEXTS).dropDuplicates(LISTING)
    published = complete.join(listings, LISTING).select(*JUDGMENT, *LISTING_TEXTS)
    unlisted = complete.join(catalog.select(*LISTING).distinct(), LISTING, "left_anti")
    quarantined = examples.where(F.col("reason").isNotNull()).select("example_id", "reason").unionByName(
        unlisted.select("example_id", F.lit("not_listed").alias("reason"))
    )
    return published, quarantined


def publish_judged_listings(spark: SparkSession, source: TableRegistry, folder: str) -> DataFrame:
    """Validate the files, publish what qualifies and return the published table.

    Writes three tables below ``folder``, which must not have them yet:
    ``judged_listings``, ``quarantine`` and ``rejected_files``, the damaged
    files with the reason each was skipped.
    """
    bad_judgments, judgments = scan_valid_files(spark, source.path("query_judgments"))
    bad_listings, catalog = scan_valid_files(spark, source.path("product_catalog"))
    rejected = bad_judgments.unionByName(bad_listings)
    for file, status in rejected.collect():
        LOGGER.warning("left out %s (%s)", file, status)
    published, quarantined = split_judged_listings(
        spark.createDataFrame([], _NO_JUDGMENTS) if judgments is None else judgments,
        spark.createDataFrame([], _NO_LISTINGS) if catalog is None else catalog,
    )
    rejected.write.parquet(f"{folder}/rejected_files")
    quarantined.write.parquet(f"{folder}/quarantine")
    published.write.parquet(f"{folder}/judged_listings")
    return spark.read.schema(published.schema).parquet(f"{folder}/judged_listings")


# Reference SQL (DuckDB, over views named after the tables) for the published table.
PUBLISH_JUDGED_LISTINGS_SQL = """
SELECT DISTINCT example_id, query_id, query, j.product_id, j.product_locale, esci_label, split,
       product_title, product_description, product_bullet_point, product_brand, product_color
FROM query_judgments j
JOIN (SELECT DISTINCT * FROM product_catalog) c ON c.product_id = j.product_id AND c.product_locale = j.product_locale
WHERE query IS NOT NULL AND esci_label IN ('E', 'S', 'C', 'I')
"""
