"""relscope: table profiling and search-relevance analytics on Spark.

The package works on two kinds of input: any flat (or nested) table, which it
profiles column by column, and a table of graded (query, product) relevance
judgments with an optional product catalog, which it summarizes into label
shares, a weighted quality score, query statistics, catalog coverage and
rule-based findings.

Every analytic function takes DataFrames and returns a lazy DataFrame built
from built-in Spark SQL expressions, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans partial (map-side) aggregation before
each shuffle.  Nothing collects input rows to the Spark driver.
"""

from relscope.session import build_session

__all__ = ["build_session"]
