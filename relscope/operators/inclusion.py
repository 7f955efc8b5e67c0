"""Finds out how unknown tables can be joined.

All tables are turned into one that leads from each value to the columns
that hold it.  Values found in the same columns are counted together, which
leaves a small table however large the others are; from it follows which
column's values all occur in another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, IntegerType, LongType, ShortType, StringType, TimestampNTZType, TimestampType

from relscope.sources.workspace import materialize


def _kind(dtype: DataType) -> str | None:
    """Values of different kinds never match; other types take no part."""
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        return "integer"
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return "timestamp"
    return "string" if isinstance(dtype, StringType) else None


def _cells(df: DataFrame, columns: list[tuple[int, str, str]]) -> DataFrame:
    """``(column, value)`` for all cells of numbered columns; long values stand for themselves by their digest."""
    safe = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    cells = []
    for number, name, kind in columns:
        text = F.concat(F.lit(kind[0]), F.col(f"c{df.columns.index(name)}").cast("string"))
        value = F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))
        cells.append(F.struct(F.lit(number).alias("column"), value.alias("value")))
    return safe.select(F.inline(F.array(*cells)))


def join_candidates(tables: dict[str, DataFrame]) -> DataFrame:
    """Ordered pairs of columns of different tables where the second holds every value of the first.

    Integer, string and timestamp columns take part; nulls are ignored, and
    a column without values has no row as the first.  Columns: table_name,
    column_name, other_table, other_column, n_values (distinct values of
    the first), pct_used (of the second's distinct values), other_is_key
    (the second has neither nulls nor repeated values).
    """
    columns: list[tuple[str, str]] = []
    cells = None
    for table_name, df in tables.items():
        own = []
        for field in df.schema:
            if kind := _kind(field.dataType):
                own.append((len(columns), field.name, kind))
                columns.append((table_name, field.name))
        if own:
            cells = _cells(df, own) if cells is None else cells.union(_cells(df, own))
    result = "table_name string, column_name string, other_table string, other_column string, n_values long, pct_used double, other_is_key boolean"
    if cells is None:
        return next(iter(tables.values())).sparkSession.createDataFrame([], result)
    held = cells.groupBy("value", "column").agg((F.count("*") > 1).alias("repeated"))
    places = F.array_sort(F.collect_list(F.struct("column", "repeated")))
    shared = held.groupBy("value").agg(places.alias("columns")).groupBy(F.isnull("value").alias("missing"), "columns")
    shared = materialize(shared.agg(F.count("*").alias("n")), "shared-values")

    one = shared.select("missing", "n", "columns", F.inline("columns"))
    sizes = one.groupBy("column").agg(
        F.sum(F.when(~F.col("missing"), F.col("n"))).alias("n_values"), (~F.bool_or(F.col("missing") | F.col("repeated"))).alias("is_key")
    )
    both = one.where(~F.col("missing")).select("n", F.col("column").alias("a"), F.explode("columns.column").alias("b"))
    common = both.groupBy("a", "b").agg(F.sum("n").alias("n_common"))
    first = sizes.select(F.col("column").alias("a"), "n_values")
    second = sizes.select(F.col("column").alias("b"), F.col("n_values").alias("other_values"), "is_key")

    def name(column: str, part: int) -> F.Column:
        return F.array(*[F.lit(names[part]) for names in columns])[F.col(column)]

    found = common.join(first, "a").join(second, "b").where((F.col("n_common") == F.col("n_values")) & (name("a", 0) != name("b", 0)))
    return found.select(
        name("a", 0).alias("table_name"),
        name("a", 1).alias("column_name"),
        name("b", 0).alias("other_table"),
        name("b", 1).alias("other_column"),
        "n_values",
        (F.col("n_values") / F.col("other_values") * 100).alias("pct_used"),
        F.col("is_key").alias("other_is_key"),
    )
