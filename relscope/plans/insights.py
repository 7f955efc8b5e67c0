"""Threshold rules that turn label shares and query statistics into findings.

Each rule is the last projection of a one-row aggregate and yields zero or
one ``(code, value, message)`` row.  Comparisons are strict and use the
unrounded value; messages show it to one decimal (``format_number`` rounds
the exact binary value half to even).  Label rules fire only when their
label occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relscope.operators.labels import label_shares
from relscope.operators.search import query_summary


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds, in percent of labeled rows unless stated."""

    low_exact: float = 20.0
    strong_exact: float = 40.0
    high_irrelevant: float = 30.0
    conversion_loss_rate: float = 0.15
    short_query_chars: float = 10.0
    high_diversity_ratio: float = 0.8


DEFAULT = Thresholds()

INSIGHT_COLUMNS = ["code", "value", "message"]


def one_decimal(c: Column) -> Column:
    """Text of a number rounded to one decimal, half to even on its binary value."""
    return F.format_number(c, 1)


def _message(*parts) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def _rules(source: DataFrame, rules: list[tuple[int, str, Column, Column, Column]]) -> DataFrame:
    """Evaluate several rules on a one-row aggregate in one projection.

    Each rule is ``(seq, code, fires, value, message)``; the candidate
    findings are laid out as an array of structs, exploded, and kept where
    they fire, so a group of rules costs one branch of the plan.
    """
    entries = [
        F.struct(
            F.lit(seq).cast("int").alias("seq"),
            F.lit(code).alias("code"),
            value.cast("double").alias("value"),
            message.alias("message"),
            F.coalesce(fires, F.lit(False)).alias("fires"),
        )
        for seq, code, fires, value, message in rules
    ]
    return source.select(F.inline(F.array(*entries))).where(F.col("fires")).drop("fires")


def _label_counts_and_shares(judgments: DataFrame) -> DataFrame:
    return label_shares(judgments)


def _label_rules(t: Thresholds) -> dict[str, tuple[int, str, Column, Column, Column]]:
    e, i, c = F.col("pct_e"), F.col("pct_i"), F.col("pct_c")
    e_occurs, i_occurs = F.col("n_e") > 0, F.col("n_i") > 0
    loss = i * F.lit(t.conversion_loss_rate)
    high_i = i_occurs & (i > F.lit(t.high_irrelevant))
    return {
        "low_exact": (
            1, "low_exact", e_occurs & (e < F.lit(t.low_exact)), e,
            _message("Exact matches are only ", one_decimal(e), "% of labeled judgments: search relevance can improve"),
        ),
        "strong_exact": (
            1, "strong_exact", e_occurs & (e > F.lit(t.strong_exact)), e,
            _message("Exact matches reach ", one_decimal(e), "% of labeled judgments: search quality is good"),
        ),
        "high_irrelevant": (
            2, "high_irrelevant", high_i, i,
            _message("Irrelevant results make up ", one_decimal(i), "% of labeled judgments: the largest gain is here"),
        ),
        "conversion_loss": (
            3, "conversion_loss", high_i, loss,
            _message("Irrelevant results may cost about ", one_decimal(loss), "% of conversions"),
        ),
        "cross_sell": (
            4, "cross_sell", F.col("n_c") > 0, c,
            _message("Complements are ", one_decimal(c), "% of labeled judgments: room for cross-selling"),
        ),
    }


def _query_rules(t: Thresholds) -> dict[str, tuple[int, str, Column, Column, Column]]:
    m = F.col("avg_query_length")
    ratio = F.try_divide(F.col("unique_queries").cast("double"), F.col("total_queries").cast("double"))
    return {
        "short_queries": (
            5, "short_queries", m.isNotNull() & (m < F.lit(t.short_query_chars)), m,
            _message("Searches average ", one_decimal(m), " characters: short queries may need suggestions"),
        ),
        "high_diversity": (
            6, "high_diversity", ratio.isNotNull() & (ratio > F.lit(t.high_diversity_ratio)), ratio,
            _message("Distinct queries are ", one_decimal(ratio * F.lit(100.0)), "% of judgment rows: broad product discovery"),
        ),
    }


def _label_findings(judgments: DataFrame, codes: list[str], t: Thresholds) -> DataFrame:
    rules = _label_rules(t)
    return _rules(_label_counts_and_shares(judgments), [rules[c] for c in codes])


def _query_findings(judgments: DataFrame, codes: list[str], t: Thresholds) -> DataFrame:
    rules = _query_rules(t)
    return _rules(query_summary(judgments), [rules[c] for c in codes])


def exact_match_insight(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """``low_exact`` when the E share is under 20%, ``strong_exact`` over 40%."""
    return _label_findings(judgments, ["low_exact", "strong_exact"], t).drop("seq")


def irrelevant_insight(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """``high_irrelevant`` when the I share is over 30%."""
    return _label_findings(judgments, ["high_irrelevant"], t).drop("seq")


def conversion_loss_insight(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """``conversion_loss`` = I share x 0.15, only when the I rule fires."""
    return _label_findings(judgments, ["conversion_loss"], t).drop("seq")


def cross_sell_insight(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """``cross_sell`` with the C share whenever complements occur."""
    return _label_findings(judgments, ["cross_sell"], t).drop("seq")


def label_insights(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """All label rules (seq 1-4) from one aggregate."""
    return _label_findings(judgments, list(_label_rules(t)), t)


def short_query_insight(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """``short_queries`` when the mean normalized query length is under 10."""
    return _query_findings(judgments, ["short_queries"], t).drop("seq")


def query_diversity_insight(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """``high_diversity`` when distinct normalized queries exceed 80% of rows."""
    return _query_findings(judgments, ["high_diversity"], t).drop("seq")


def query_insights(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Both query rules (seq 5-6) from one aggregate."""
    return _query_findings(judgments, list(_query_rules(t)), t)


def summary_insight(judgments: DataFrame) -> DataFrame:
    """``overall_quality``: the score with its one-decimal text.

    Present whenever the table has a label column (score 0 with no labels).
    """
    if "esci_label" not in judgments.columns:
        return judgments.sparkSession.createDataFrame(
            [], "code string, value double, value_text string, message string"
        )
    score = label_shares(judgments).select("quality_score")
    text = one_decimal(F.col("quality_score"))
    return score.select(
        F.lit("overall_quality").alias("code"),
        F.col("quality_score").alias("value"),
        text.alias("value_text"),
        _message("Overall relevance score: ", text, " out of 100").alias("message"),
    )


def all_insights(judgments: DataFrame, t: Thresholds = DEFAULT) -> DataFrame:
    """Every rule's finding as one list ordered by ``seq`` (1-7)."""
    summary = summary_insight(judgments).select(F.lit(7).cast("int").alias("seq"), *INSIGHT_COLUMNS)
    out = label_insights(judgments, t).unionByName(query_insights(judgments, t)).unionByName(summary)
    return out.orderBy("seq", "code")
