"""How certain the quality score of each locale is.

Judgments of one query are alike, so the score is computed again and again
from queries drawn with replacement, each with all of its judgments.
Queries with equal label counts are one class with a weight, and classes
are dealt to tasks; how many draws fall to each task is itself drawn, from
numbers that all tasks generate alike.  The sums are thus those of plain
draws from all queries, while no task sees more than its classes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.functions.labels import LABEL_WEIGHTS
from relscope.sources.workspace import materialize

#: Resamples of each locale; the interval's ends then lie within half a percentile of the true ones.
RESAMPLES = 10_000

#: Tasks that share the classes of a locale.
PARTS = 16

_DRAWN_CELLS = 1 << 22


def quality_score_interval(judgments: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """``(product_locale, n_queries, quality_score, score_low, score_high)``: a 95 % interval for each locale's score.

    The interval's ends are the 2.5th and 97.5th percentile of the scores of
    ``resamples`` resamples of the locale's query ids.  Repeated rows count
    each time; without labels a score is 0.  The same judgments give the
    same interval.
    """
    points = F.coalesce(*[F.when(F.col("esci_label") == label, round(10 * weight)) for label, weight in LABEL_WEIGHTS.items()], F.lit(0))
    queries = judgments.groupBy("product_locale", "query_id").agg(
        F.coalesce(F.sum(F.when(F.col("esci_label").isNotNull(), points)), F.lit(0)).alias("points"), F.count("esci_label").alias("labeled")
    )
    classes = queries.groupBy("product_locale", "points", "labeled").agg(F.count("*").alias("queries"))
    classes = materialize(classes.withColumn("part", F.pmod(F.xxhash64("points", "labeled"), F.lit(PARTS))), "query-classes")
    sizes: dict[str | None, np.ndarray] = {}
    for row in classes.groupBy("product_locale", "part").agg(F.sum("queries").alias("n")).collect():
        sizes.setdefault(row["product_locale"], np.zeros(PARTS, np.int64))[row["part"]] = row["n"]

    def draw(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        locale, part = key[0].as_py(), key[1].as_py()
        own, seed = sizes[locale], zlib.crc32(str(locale).encode())
        draws = np.random.default_rng(seed).multinomial(own.sum(), own / own.sum(), resamples)[:, part]
        order = np.lexsort((rows["labeled"].to_numpy(), rows["points"].to_numpy()))
        chances = rows["queries"].to_numpy()[order] / own[part]
        values = np.stack([rows["points"].to_numpy()[order], rows["labeled"].to_numpy()[order]], axis=1)
        rng, sums, step = np.random.default_rng([seed, part]), [], max(1, _DRAWN_CELLS // len(order))
        for at in range(0, resamples, step):
            sums.append(rng.multinomial(draws[at : at + step], chances) @ values)
        sums = np.concatenate(sums)
        return pa.table({"product_locale": pa.array([locale] * resamples, pa.string()), "turn": np.arange(resamples), "points": sums[:, 0], "labeled": sums[:, 1]})

    drawn = classes.groupBy("product_locale", "part").applyInArrow(draw, "product_locale string, turn long, points long, labeled long")
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), F.coalesce(F.try_divide(F.sum("points") * 10, F.sum("labeled")), F.lit(0.0))))
    scores = drawn.groupBy("product_locale", "turn").agg(score.alias("score"))
    ends = scores.groupBy(F.col("product_locale").alias("locale")).agg(F.percentile("score", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    weighed = classes.select("product_locale", "queries", (F.col("points") * F.col("queries")).alias("points"), (F.col("labeled") * F.col("queries")).alias("labeled"))
    exact = weighed.groupBy("product_locale").agg(F.sum("queries").alias("n_queries"), score.alias("quality_score"))
    return exact.join(ends, F.col("product_locale").eqNullSafe(F.col("locale"))).select(
        "product_locale", "n_queries", "quality_score", F.col("ends")[0].alias("score_low"), F.col("ends")[1].alias("score_high")
    )
