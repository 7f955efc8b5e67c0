"""Finds the keys of an unknown table and which of its columns determine others.

Sets of columns are tried from the smallest up.  A set determines a column
if no group of rows that agree in the set differs in that column, so one
grouping by a set settles all its columns at once, and all sets of a size
share one pass over the table.  What smaller sets have shown spares the
larger ones: a set that holds a key, or a column that its others determine,
can't be the smallest of anything and is never tried.  Two rows are enough to
show that a set doesn't determine a column, and the columns in which they agree
answer this for sets of every size.  So pairs of some rows are compared once
before, and the whole table is asked only about what they leave open.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from relscope.operators.profile import _canonical_sql, _Column, _prepare
from relscope.sources.workspace import materialize

#: Rows for each column that are compared before the whole table is asked.
WITNESSES = 20_000

#: Each of these rows is compared with so many before it, in each order.
NEIGHBOURS = 4

_RESULT = "table_name string, determinant string, dependent string"


def _codes_sql(c: _Column) -> list[str]:
    """SQL of two independent hashes of a cell, so that groups rest on 128 bits."""
    value = c.key
    if isinstance(c.dtype, (ArrayType, MapType, StructType)):
        value = f"to_json(named_struct('v', {_canonical_sql(c.key, c.dtype)}), map('ignoreNullFields', 'false'))"
    return [f"xxhash64({value}) AS a{c.position}", f"xxhash64(1, {value}) AS b{c.position}"]


def _undetermined(codes: DataFrame, questions: dict[frozenset[int], list[int]]) -> dict[frozenset[int], set[int]]:
    """For each set, those of the columns asked about in which rows that agree in the set differ."""
    sets = [columns for columns, asked in questions.items() if asked]
    found = {columns: set() for columns in questions}
    if not sets:
        return found
    slots = range(max(len(questions[columns]) for columns in sets))

    def group(number: int, columns: frozenset[int]) -> str:
        keys = [f"xxhash64({', '.join(f'{part}{c}' for c in sorted(columns)) or '0'})" for part in "ab"]
        asked = [f"a{c}" for c in questions[columns]] + ["cast(null as bigint)"] * len(slots)
        values = ", ".join(f"'v{i}', {asked[i]}" for i in slots)
        return f"named_struct('number', {number}, 'k1', {keys[0]}, 'k2', {keys[1]}, {values})"

    copies = codes.selectExpr(f"inline(array({', '.join(group(i, s) for i, s in enumerate(sets))}))")
    groups = copies.groupBy("number", "k1", "k2").agg(*[F.expr(f"min(v{i}) <> max(v{i})").alias(f"v{i}") for i in slots])
    for row in groups.groupBy("number").agg(*[F.bool_or(f"v{i}").alias(f"v{i}") for i in slots]).collect():
        columns = sets[row["number"]]
        found[columns] = {c for i, c in enumerate(questions[columns]) if row[f"v{i}"]}
    return found


def _witnesses(codes: DataFrame, columns: Iterable[int], share: int) -> DataFrame:
    """Some rows of the table; for every column, rows that have one of a few values in it."""
    chosen = " OR ".join(f"pmod(a{c}, {share}) = 0" for c in columns)
    return materialize(codes.where(chosen).select(*[f"a{c}" for c in columns]).limit(WITNESSES * len(columns)), "witnesses")


def _agreements(rows: DataFrame, columns: list[int]) -> list[frozenset[int]]:
    """Sets of columns such that two of the rows agree in these and differ in all others.

    The rows are sorted by the columns from each one on, and neighbours with
    the same value in that one are compared, as they agree in many others.
    """
    places = [f"c{i}" for i in range(len(columns))]
    orders = [columns[i:] + columns[:i] for i in range(len(columns))]
    copies = [f"named_struct('number', {i}, {', '.join(f"'c{k}', a{c}" for k, c in enumerate(order))})" for i, order in enumerate(orders)]
    before = Window.partitionBy("number", "c0").orderBy(*places)
    earlier = F.array(*[F.lag(F.struct(*places), n).over(before) for n in range(1, NEIGHBOURS + 1)])
    pairs = rows.selectExpr(f"inline(array({', '.join(copies)}))").withColumn("earlier", earlier).withColumn("earlier", F.explode("earlier"))
    same = [(F.col(c) == F.col(f"earlier.{c}")).alias(c) for c in places]
    found = pairs.where("earlier IS NOT NULL").select("number", *same).distinct().collect()
    return list({frozenset(c for c, agree in zip(orders[number], agreed, strict=True) if agree) for number, *agreed in found})


def column_dependencies(df: DataFrame, table_name: str) -> DataFrame:
    """The smallest column sets that determine a column, and the smallest keys.

    ``determinant`` holds the set's names in ascending order, joined by
    commas; it is empty where a column has the same value in all rows.
    ``dependent`` is the determined column, or ``*`` for a key, which
    determines all others; copies of whole rows don't matter.  Null equals
    null.  A table without rows gives no row.  The work doubles with every
    further column in the worst case, so it suits tables of up to about
    twenty columns.
    """
    safe, cols = _prepare(df)
    names = {c.position: c.name for c in cols}
    found: list[tuple[frozenset[int], str]] = []
    everything = frozenset(names)
    if cols:
        written = Observation()
        codes = safe.selectExpr(*[sql for c in cols for sql in _codes_sql(c)])
        varies = [F.expr(f"min(a{c}) <> max(a{c})").alias(f"v{c}") for c in names]
        codes = materialize(codes.observe(written, F.count(F.lit(1)).alias("rows"), *varies), "column-codes")
        seen = written.get
        if not seen["rows"]:
            return df.sparkSession.createDataFrame([], _RESULT)
        share = seen["rows"] // WITNESSES
        agreements = _agreements(_witnesses(codes, names, share) if share > 1 else codes, list(names))
    # What each set that is worth extending determines.
    open_sets: dict[frozenset[int], frozenset[int]] = {}
    level = [frozenset()] if cols else []
    while level:
        known = [frozenset().union(*(open_sets[s - {c}] for c in s)) for s in level]
        questions = {}
        for columns, determined in zip(level, known, strict=True):
            refuted = frozenset().union(*(everything - agreed for agreed in agreements if columns <= agreed))
            questions[columns] = sorted(everything - columns - determined - refuted)
        # Writing the codes has shown already which columns the empty set determines.
        undetermined = _undetermined(codes, questions) if any(level) else {frozenset(): {c for c in names if seen[f"v{c}"]}}
        open_sets = {}
        for number, columns in enumerate(level):
            determined = known[number] | (set(questions[columns]) - undetermined[columns])
            found += [(columns, names[c]) for c in determined - known[number]]
            if columns | determined == everything:
                found.append((columns, "*"))
            else:
                open_sets[columns] = determined
        larger = {s | {c} for s in open_sets for c in everything - s - open_sets[s]}
        level = [
            s for s in sorted(larger, key=sorted) if all(s - {c} in open_sets and c not in open_sets[s - {c}] for c in s)
        ]
    rows = [(table_name, ",".join(sorted(names[c] for c in columns)), dependent) for columns, dependent in found]
    return df.sparkSession.createDataFrame(rows, _RESULT)
