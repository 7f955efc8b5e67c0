"""Searches that look like misspellings of more frequent ones.

Two texts that are at most two edits apart become equal if up to two
characters are deleted from each.  Every search is therefore entered in an
index under all such shortened forms, and only searches that meet there are
compared.  The number of forms grows with the square of a search's length, so
longer searches are cut into five parts instead, of which two edits leave three
as they were: they are entered under what is left when any two are blanked out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.functions.text import normalize_query
from relscope.sources.workspace import materialize

#: Most insertions, deletions and replacements of one character between a misspelling and what was meant.
MOST_EDITS = 2

#: Searches of up to this many characters are entered under their shortened forms.
#: Of longer ones, at least a dozen characters must agree, so that few meet by chance.
SHORT = 20

#: Parts of longer searches.
PARTS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Factors that move the hash of a piece of text back by -MOST_EDITS to MOST_EDITS places.
_MOVES = np.array([pow(0x9E3779B97F4A7C15, -n, 1 << 64) for n in range(-MOST_EDITS, MOST_EDITS + 1)], np.uint64)


def _sums(text: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of a text."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(len(text), _BASE)), dtype=np.uint64)
    return np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64))


def shortened_keys(text: np.ndarray) -> np.ndarray:
    """Hashes of a text without up to two of its characters."""
    sums, size = _sums(text), len(text)
    # What stands behind one or two deleted characters moves forward.
    ones = sums[:size] + (sums[size] - sums[1:]) * _INVERSE
    i, j = np.triu_indices(size, 1)
    twos = sums[i] + (sums[j] - sums[i + 1]) * _INVERSE + (sums[size] - sums[j + 1]) * _INVERSE * _INVERSE
    return np.unique(np.concatenate([sums[size:], ones, twos]))


def part_keys(text: np.ndarray, searched: bool) -> np.ndarray:
    """Hashes of a text without any two of its parts; if ``searched``, as all texts up to two edits away may have them.

    Edits change the lengths of the two parts that they fall into, and so
    move what stands behind these.
    """
    sums, size = _sums(text), len(text)
    reach = np.arange(-MOST_EDITS, MOST_EDITS + 1) if searched else np.zeros(1, np.int64)
    one, two, more, again = (axis.ravel() for axis in np.meshgrid(np.arange(PARTS), np.arange(PARTS), reach, reach))
    possible = (one < two) & (abs(more) + abs(again) <= MOST_EDITS)
    one, two, more, again = one[possible], two[possible], more[possible], again[possible]
    both = more + again
    length = size - both  # of the other text, whose parts count
    before = sums[length * one // PARTS]
    between = sums[length * two // PARTS + more] - sums[length * (one + 1) // PARTS + more]
    behind = sums[size] - sums[length * (two + 1) // PARTS + both]
    name = ((length * PARTS + one) * PARTS + two).astype(np.uint64)
    return np.unique((before + between * _MOVES[more + MOST_EDITS] + behind * _MOVES[both + MOST_EDITS]) ^ name * _BASE)


def _keys(searched: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                keys = []
                for query in part.column(1).to_pylist():
                    text = np.frombuffer(query.encode("utf-32-le"), "<u4")
                    kinds = [shortened_keys(text)] if len(text) <= SHORT else []
                    # Of two searches of different kinds, the shorter one is entered both ways.
                    kinds += [part_keys(text, searched)] if len(text) > SHORT - MOST_EDITS else []
                    keys.append(np.concatenate(kinds))
                row = np.repeat(np.arange(len(part)), [len(found) for found in keys])
                values = pa.array(np.concatenate(keys).view(np.int64) ^ part.column(0).to_numpy()[row])
                yield pa.RecordBatch.from_arrays([part.column(2).take(row), part.column(3).take(row), values], names=["id", "n_rows", "key"])

    return run


def misspelled_queries(judgments: DataFrame) -> DataFrame:
    """``(product_locale, query, n_rows, suggestion, suggestion_rows, edits)`` for likely misspellings.

    Queries are normalized; null and empty ones are left out.  A query is
    listed if another one of its locale has more rows and is at most
    MOST_EDITS edits away.  The suggestion is the one with fewest edits,
    then most rows, then the first by code point.
    """
    counts = judgments.select("product_locale", normalize_query("query").alias("query")).where("query <> ''")
    counts = counts.groupBy("product_locale", "query").agg(F.count("*").alias("n_rows"))
    counts = materialize(counts.withColumn("id", F.xxhash64("product_locale", "query")), "query-counts")
    # A search has hundreds of keys, so few searches are work for many tasks.
    tasks = int(judgments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = counts.select(F.xxhash64("product_locale").alias("place"), "query", "id", "n_rows").repartition(tasks, "id")
    wrong = columns.mapInArrow(_keys(True), "id long, n_rows long, key long").alias("wrong")
    meant = columns.mapInArrow(_keys(False), "id long, n_rows long, key long").alias("meant")
    # The planner takes the keys for as few as the searches, and would broadcast them.
    pairs = wrong.hint("merge").join(meant, (F.col("wrong.key") == F.col("meant.key")) & (F.col("wrong.n_rows") < F.col("meant.n_rows")))
    pairs = pairs.select(F.col("wrong.id").alias("id"), F.col("meant.id").alias("meant")).distinct()
    suggestions = counts.select(
        F.col("id").alias("meant"), F.col("product_locale").alias("place"), F.col("query").alias("suggestion"), F.col("n_rows").alias("suggestion_rows")
    )
    close = (
        pairs.join(counts, "id")
        .join(suggestions, "meant")
        .withColumn("edits", F.levenshtein("query", "suggestion", MOST_EDITS))
        .where("edits >= 0 and place = product_locale")
    )
    best = F.min_by(F.struct("suggestion", "suggestion_rows", "edits"), F.struct("edits", -F.col("suggestion_rows"), "suggestion"))
    return (
        close.groupBy("product_locale", "query", "n_rows")
        .agg(best.alias("best"))
        .select("product_locale", "query", "n_rows", "best.suggestion", "best.suggestion_rows", "best.edits")
    )


# Reference SQL (DuckDB, over views named after the tables): compares all pairs of queries.

_SPACE = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(12288)"

MISSPELLED_QUERIES_SQL = f"""
WITH c AS (SELECT product_locale, trim(lower(query), {_SPACE}) AS query, count(*) AS n_rows FROM query_judgments GROUP BY ALL)
SELECT a.product_locale, a.query, a.n_rows, b.query AS suggestion, b.n_rows AS suggestion_rows,
       levenshtein(a.query, b.query)::INTEGER AS edits
FROM c a JOIN c b ON a.product_locale = b.product_locale AND b.n_rows > a.n_rows AND a.query <> '' AND b.query <> ''
     AND abs(length(a.query) - length(b.query)) <= 2 AND levenshtein(a.query, b.query) <= 2
QUALIFY row_number() OVER (PARTITION BY a.product_locale, a.query ORDER BY edits, b.n_rows DESC, b.query) = 1
"""
