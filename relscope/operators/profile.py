"""Generic table profiling: shape, size, missing cells, distinct values,
duplicate rows and text-length statistics for any schema.

Columns are renamed by position before expressions are generated, so names
with dots, spaces or clashes with our own names are safe.  Each metric
family is one aggregate over the table:

* cell metrics (missing cells, sizes, text lengths, empty strings) need no
  shuffle beyond the one-row partial/final aggregate;
* distinct counts shuffle the per-partition distinct values of each column,
  long texts as digests;
* duplicate rows are grouped by a 256-bit digest of the whole row.

A cell is missing when null, or NaN in a floating column.  The empty string
and white space are values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


# Columns counted per distinct-count aggregate; each distinct column adds one
# copy of every row to the aggregate's input, so wide tables go in batches.
DISTINCT_BATCH_COLUMNS = 16

# Estimates at or below this are recounted exactly by approx_unique_counts.
EXACT_RECOUNT_BELOW = 1000


@dataclass(frozen=True)
class _Column:
    name: str
    position: int
    dtype: DataType
    key: str

    @property
    def is_text(self) -> bool:
        return isinstance(self.dtype, StringType)

    @property
    def ref(self) -> Column:
        return F.col(self.key)


def _prepare(df: DataFrame) -> tuple[DataFrame, list[_Column]]:
    cols = [
        _Column(field.name, i + 1, field.dataType, f"c{i + 1}")
        for i, field in enumerate(df.schema.fields)
    ]
    return df.toDF(*[c.key for c in cols]), cols


def _sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def _value_sql(c: "_Column") -> str:
    """SQL of the column's non-missing value: NaN becomes null, maps their
    sorted entries (so they can be compared and counted)."""
    if _is_float(c.dtype):
        return f"nanvl({c.key}, CAST(NULL AS {c.dtype.simpleString()}))"
    if isinstance(c.dtype, MapType):
        return f"array_sort(map_entries({c.key}))"
    return c.key


def _distinct_sql(c: "_Column") -> str:
    """SQL of a value that is as distinct as the column's, in at most 32 bytes for strings.

    Long strings stand for themselves by their digest, which no short one equals.
    """
    if isinstance(c.dtype, StringType):
        return f"if(octet_length({c.key}) < 32, cast({c.key} AS binary), unhex(sha2({c.key}, 256)))"
    return _value_sql(c)


def _missing_sql(c: "_Column") -> str:
    """SQL counting the column's missing cells."""
    if _is_float(c.dtype):
        return f"(count(1) - count({_value_sql(c)}))"
    return f"(count(1) - count({c.key}))"


def _bytes_sql(c: "_Column") -> str:
    """SQL of the logical bytes of the column's non-null cells."""
    width = _fixed_width(c.dtype)
    if width is not None:
        return f"count({c.key}) * {width}"
    if isinstance(c.dtype, (StringType, BinaryType)):
        return f"coalesce(sum(octet_length({c.key})), 0)"
    return f"coalesce(sum(length(to_json({c.key}))), 0)"


def _unpivot_sql(table_name: str, cols: list["_Column"], fields: list[tuple[str, str, callable]]) -> list[str]:
    """``selectExpr`` arguments turning a one-row aggregate into one row per
    column; ``fields`` holds ``(name, sql type, fn(column) -> SQL or None)``."""
    entries = []
    for c in cols:
        parts = [f"'column_name', {_sql_str(c.name)}", f"'position', {c.position}"]
        for name, sql_type, fn in fields:
            value = fn(c)
            parts.append(f"'{name}', CAST({'NULL' if value is None else value} AS {sql_type})")
        entries.append("named_struct(" + ", ".join(parts) + ")")
    return [f"{_sql_str(table_name)} AS table_name", "inline(array(" + ", ".join(entries) + "))"]


def _fixed_width(dtype: DataType) -> int | None:
    if isinstance(dtype, (LongType, DoubleType, TimestampType, TimestampNTZType)):
        return 8
    if isinstance(dtype, (IntegerType, FloatType, DateType)):
        return 4
    if isinstance(dtype, ShortType):
        return 2
    if isinstance(dtype, (ByteType, BooleanType)):
        return 1
    if isinstance(dtype, DecimalType):
        return 8 if dtype.precision <= 18 else 16
    return None


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, row_count, column_count)``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def column_types(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, position, data_type)`` from the schema."""
    rows = [(table_name, f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string"
    )


def table_size(df: DataFrame, table_name: str) -> DataFrame:
    """Logical data size: UTF-8 bytes of strings, fixed widths otherwise.

    Also carries ``row_count`` and ``column_count`` from the same pass.
    """
    return _rows_and_bytes(df).selectExpr(
        f"{_sql_str(table_name)} AS table_name",
        "row_count",
        f"CAST({len(df.columns)} AS int) AS column_count",
        "size_bytes",
        "CAST(size_bytes AS double) / 1048576.0 AS size_mb",
    )

def _cell_stats(
    df: DataFrame, table_name: str, text: bool = True, skip_nulls: bool = False, sizes: bool = False
) -> DataFrame:
    """One row per column: rows, missing cells and (text columns) length stats.

    Lengths take a null as the text ``None`` (length 4) unless
    ``skip_nulls`` is set, in which case nulls are left out of the length
    statistics.  With ``sizes`` the same pass also gives each column's
    logical bytes as ``n_bytes``.  The whole aggregate is generated as SQL
    text and planned in one call.
    """
    safe, cols = _prepare(df)
    aggs = ["count(1) AS n_rows"]
    for c in cols:
        aggs.append(f"{_missing_sql(c)} AS {c.key}_missing")
        if sizes:
            aggs.append(f"{_bytes_sql(c)} AS {c.key}_bytes")
        if text and c.is_text:
            length = f"length({c.key})" if skip_nulls else f"length(coalesce({c.key}, 'None'))"
            aggs += [
                f"avg({length}) AS {c.key}_avg",
                f"max({length}) AS {c.key}_max",
                f"min({length}) AS {c.key}_min",
                f"count(CASE WHEN {c.key} = '' THEN 1 END) AS {c.key}_empty",
            ]
    one = safe.selectExpr(*aggs)

    def text_field(suffix):
        return lambda c: f"{c.key}_{suffix}" if (text and c.is_text) else None

    fields = [
        ("data_type", "string", lambda c: _sql_str(c.dtype.simpleString())),
        ("n_rows", "bigint", lambda c: "n_rows"),
        ("n_missing", "bigint", lambda c: f"{c.key}_missing"),
        ("avg_length", "double", text_field("avg")),
        ("max_length", "int", text_field("max")),
        ("min_length", "int", text_field("min")),
        ("n_empty", "bigint", text_field("empty")),
    ]
    if sizes:
        fields.append(("n_bytes", "bigint", lambda c: f"{c.key}_bytes"))
    return one.selectExpr(*_unpivot_sql(table_name, cols, fields))


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_missing)``."""
    return _cell_stats(df, table_name, text=False).select("table_name", "column_name", "n_missing")


def _pct(n: Column, total: Column) -> Column:
    return F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0)


def missing_percentage(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, pct_missing)``; null for a table with no rows."""
    stats = _cell_stats(df, table_name, text=False)
    return stats.select("table_name", "column_name", _pct(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"))


def total_missing_cells(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, n_missing)`` summed over all columns."""
    safe, cols = _prepare(df)
    total = " + ".join(_missing_sql(c) for c in cols) or "0"
    return safe.selectExpr(f"{_sql_str(table_name)} AS table_name", f"CAST({total} AS bigint) AS n_missing")


def text_columns(df: DataFrame) -> DataFrame:
    """The table's string columns, in stored order, values unchanged."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, StringType)])


def text_length_stats(df: DataFrame, table_name: str, skip_nulls: bool = False) -> DataFrame:
    """Mean, longest and shortest length of each string column.

    A null counts as the text ``None`` (length 4) by default; with
    ``skip_nulls=True`` nulls are left out instead.
    """
    stats = _cell_stats(df, table_name, skip_nulls=skip_nulls).where(F.col("data_type") == "string")
    return stats.select("table_name", "column_name", "avg_length", "max_length", "min_length")


def empty_strings(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_empty)`` for each string column."""
    stats = _cell_stats(df, table_name).where(F.col("data_type") == "string")
    return stats.select("table_name", "column_name", "n_empty")


def unique_counts(df: DataFrame, table_name: str, batch_columns: int = DISTINCT_BATCH_COLUMNS) -> DataFrame:
    """Exact distinct non-missing values per column.

    Columns are counted ``batch_columns`` at a time, so the row copies the
    planner makes for several distinct aggregates stay bounded on wide
    tables.
    """
    safe, cols = _prepare(df)
    parts = []
    for start in range(0, len(cols), batch_columns):
        batch = cols[start : start + batch_columns]
        one = safe.selectExpr(*[f"count(DISTINCT {_distinct_sql(c)}) AS {c.key}_unique" for c in batch])
        fields = [("n_unique", "bigint", lambda c: f"{c.key}_unique")]
        parts.append(one.selectExpr(*_unpivot_sql(table_name, batch, fields)))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, position int, n_unique bigint"
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_unique_counts(df: DataFrame, table_name: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-missing values per column.

    All columns are estimated with HyperLogLog++ sketches in one pass (no
    distinct shuffle).  Columns whose estimate is at most
    ``EXACT_RECOUNT_BELOW`` are then recounted exactly in a second pass that
    gathers their few values in sets, so small cardinalities are always
    exact.  The one-row estimate is brought to the driver to choose those
    columns.
    """
    safe, cols = _prepare(df)
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, approx_unique double"
        )
    estimate = safe.selectExpr(
        *[f"approx_count_distinct({_value_sql(c)}, {rsd}) AS {c.key}" for c in cols]
    ).first()
    small = [c for c in cols if estimate[c.key] <= EXACT_RECOUNT_BELOW]
    exact = {}
    if small:
        counted = safe.selectExpr(*[f"size(collect_set({_value_sql(c)})) AS {c.key}" for c in small]).first()
        exact = {c.key: counted[c.key] for c in small}
    rows = [(table_name, c.name, float(exact.get(c.key, estimate[c.key]))) for c in cols]
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string, approx_unique double")


def _canonical_sql(value: str, dtype: DataType, depth: int = 0) -> str:
    """SQL that renders equal values alike at every depth.

    Map entries are sorted, -0.0 becomes 0.0, and timestamps keep their
    microseconds.
    """
    item = f"x{depth}"
    if _is_float(dtype):
        return f"(CAST({value} AS double) + 0.0D)"
    if isinstance(dtype, TimestampType):
        return f"unix_micros({value})"
    if isinstance(dtype, TimestampNTZType):
        return f"CAST({value} AS string)"
    if isinstance(dtype, ArrayType):
        return f"transform({value}, {item} -> {_canonical_sql(item, dtype.elementType, depth + 1)})"
    if isinstance(dtype, MapType):
        key = _canonical_sql(f"{item}.key", dtype.keyType, depth + 1)
        entry = _canonical_sql(f"{item}.value", dtype.valueType, depth + 1)
        return f"array_sort(transform(map_entries({value}), {item} -> named_struct('k', {key}, 'v', {entry})))"
    if isinstance(dtype, StructType):
        fields = [
            f"'f{i}', {_canonical_sql(f'{value}.`{field.name}`', field.dataType, depth)}" for i, field in enumerate(dtype)
        ]
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))" if fields else f"{value} IS NULL"
    return value


def row_digest_sql(cols: list[_Column]) -> str:
    """SQL of a 256-bit digest of a whole row of :func:`_prepare` columns.

    The row is rendered as JSON with its nulls, so a null differs from every
    text and no two values run together; NaN equals NaN.
    """
    fields = ", ".join(f"'{c.key}', {_canonical_sql(c.key, c.dtype)}" for c in cols)
    if not fields:
        return "CAST(NULL AS binary)"
    return f"unhex(sha2(to_json(named_struct({fields}), map('ignoreNullFields', 'false')), 256))"


def _duplicate_totals(df: DataFrame) -> DataFrame:
    """One row: ``n_duplicates`` and ``n_rows``.

    Rows are grouped by their digest, so the shuffle carries 32 bytes and a
    count per distinct row, whatever the table's width or size.
    """
    safe, cols = _prepare(df)
    groups = safe.selectExpr(f"{row_digest_sql(cols)} AS digest").groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum(F.col("n") - F.lit(1)), F.lit(0)).cast("bigint").alias("n_duplicates"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, n_rows, n_duplicates, pct_duplicates)`` in one plan."""
    return _duplicate_totals(df).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_duplicates",
        _pct(F.col("n_duplicates"), F.col("n_rows")).alias("pct_duplicates"),
    )


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, n_duplicates)``: rows equal to an earlier row in every column."""
    return _duplicate_totals(df).select(F.lit(table_name).alias("table_name"), "n_duplicates")


def duplicate_percentage(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, pct_duplicates)``; null for a table with no rows."""
    return _duplicate_totals(df).select(
        F.lit(table_name).alias("table_name"),
        _pct(F.col("n_duplicates"), F.col("n_rows")).alias("pct_duplicates"),
    )


def quality_check(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, n_missing, n_duplicates)`` side by side."""
    missing = total_missing_cells(df, table_name)
    dups = _duplicate_totals(df).select("n_duplicates").scalar()
    return missing.select("table_name", "n_missing", dups.alias("n_duplicates"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per-column profile: missing cells and share, distinct values and, for
    string columns, length statistics and empty strings."""
    return _column_profile(_cell_stats(df, table_name), df, table_name)


def _column_profile(cells: DataFrame, df: DataFrame, table_name: str) -> DataFrame:
    uniques = unique_counts(df, table_name).select("position", "n_unique")
    return (
        cells.join(uniques, "position")
        .select(
            "table_name",
            "column_name",
            "data_type",
            "n_rows",
            "n_missing",
            _pct(F.col("n_missing"), F.col("n_rows")).alias("pct_missing"),
            "n_unique",
            "avg_length",
            "max_length",
            "min_length",
            "n_empty",
        )
    )


def table_profile_and_size(df: DataFrame, table_name: str) -> tuple[DataFrame, DataFrame]:
    """``(table_profile, table_size)`` of one table from one cell-metrics pass.

    The size row sums the per-column logical bytes of the same aggregate
    that gives the column profile, so a report holding both reads the table
    once for them instead of twice.
    """
    if not df.columns:
        return table_profile(df, table_name), table_size(df, table_name)
    cells = _cell_stats(df, table_name, sizes=True)
    size = cells.groupBy("table_name").agg(
        F.max("n_rows").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.sum("n_bytes").cast("bigint").alias("size_bytes"),
    ).select("*", (F.col("size_bytes").cast("double") / F.lit(1048576.0)).alias("size_mb"))
    return _column_profile(cells, df, table_name), size


def shared_table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Generic per-column profile with the table's duplicate-row count.

    Handles nested columns (arrays compared element by element, maps by
    their sorted entries) and NaN in floating columns.
    """
    cells = _cell_stats(df, table_name, text=False)
    uniques = unique_counts(df, table_name).select("position", "n_unique")
    dups = _duplicate_totals(df).select("n_duplicates").scalar()
    return cells.join(uniques, "position").select(
        "table_name", "column_name", "n_rows", "n_missing", "n_unique", dups.alias("n_duplicates")
    )


def _rows_and_bytes(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and logical ``size_bytes`` in a single pass."""
    safe, cols = _prepare(df)
    total = " + ".join(_bytes_sql(c) for c in cols) or "0"
    return safe.selectExpr("count(1) AS row_count", f"CAST({total} AS bigint) AS size_bytes")


def catalog_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """One row: rows and logical size (MiB) summed over all tables."""
    stacked = None
    for df in tables.values():
        part = _rows_and_bytes(df)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.agg(
        F.sum("row_count").cast("bigint").alias("total_rows"),
        (F.sum("size_bytes").cast("double") / F.lit(1048576.0)).alias("total_size_mb"),
    )


def for_tables(fn, tables: dict[str, DataFrame], **kwargs) -> DataFrame:
    """Apply a per-table profile function to each table and stack the results."""
    out = None
    for name, df in tables.items():
        part = fn(df, name, **kwargs)
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB) for profiling the three tables of a relevance data
# set, built from their column lists below; the tests compare the operators
# with it.  Column names and stored types of each table, in stored order:
_RELEVANCE_SCHEMAS = {
    "query_judgments": [
        ("example_id", "bigint"), ("query", "string"), ("query_id", "bigint"), ("product_id", "string"),
        ("product_locale", "string"), ("esci_label", "string"), ("small_version", "int"),
        ("large_version", "int"), ("split", "string"),
    ],
    "product_catalog": [
        ("product_id", "string"), ("product_title", "string"), ("product_description", "string"),
        ("product_bullet_point", "string"), ("product_brand", "string"), ("product_color", "string"),
        ("product_locale", "string"),
    ],
    "query_sources": [("query_id", "bigint"), ("source", "string")],
}

_SQL_WIDTH = {"bigint": 8, "double": 8, "int": 4}


def _per_column_sql(select) -> str:
    return "\nUNION ALL\n".join(
        select(t, c, dt, i + 1) for t, cols in _RELEVANCE_SCHEMAS.items() for i, (c, dt) in enumerate(cols)
    )


def _per_table_sql(select) -> str:
    return "\nUNION ALL\n".join(select(t, cols) for t, cols in _RELEVANCE_SCHEMAS.items())


def _duck_bytes_sql(cols) -> str:
    return " + ".join(
        f'coalesce(sum(strlen("{c}")), 0)' if dt == "string" else f'count("{c}") * {_SQL_WIDTH[dt]}' for c, dt in cols
    )


TABLE_SHAPE_SQL = _per_table_sql(
    lambda t, cols: f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, {len(cols)}::INTEGER AS column_count FROM {t}"
)

COLUMN_TYPES_SQL = _per_column_sql(
    lambda t, c, dt, pos: f"SELECT '{t}' AS table_name, '{c}' AS column_name, {pos}::INTEGER AS position, '{dt}' AS data_type"
)

TABLE_SIZE_SQL = _per_table_sql(
    lambda t, cols: f"SELECT '{t}' AS table_name, ({_duck_bytes_sql(cols)})::BIGINT AS size_bytes, "
    f"({_duck_bytes_sql(cols)})::DOUBLE / 1048576 AS size_mb FROM {t}"
)

CATALOG_TOTALS_SQL = (
    "SELECT sum(row_count)::BIGINT AS total_rows, sum(size_bytes)::DOUBLE / 1048576 AS total_size_mb FROM ("
    + _per_table_sql(lambda t, cols: f"SELECT count(*) AS row_count, ({_duck_bytes_sql(cols)}) AS size_bytes FROM {t}")
    + ")"
)

MISSING_VALUES_SQL = _per_column_sql(
    lambda t, c, dt, pos: f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f'(count(*) - count("{c}"))::BIGINT AS n_missing FROM {t}'
)

MISSING_PERCENTAGE_SQL = _per_column_sql(
    lambda t, c, dt, pos: f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f'(count(*) - count("{c}"))::DOUBLE / nullif(count(*), 0)::DOUBLE * 100 AS pct_missing FROM {t}'
)

TOTAL_MISSING_CELLS_SQL = _per_table_sql(
    lambda t, cols: f"SELECT '{t}' AS table_name, ("
    + " + ".join(f'(count(*) - count("{c}"))' for c, _ in cols)
    + f")::BIGINT AS n_missing FROM {t}"
)

DUPLICATE_ROWS_SQL = _per_table_sql(
    lambda t, cols: f"SELECT '{t}' AS table_name, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS n_duplicates FROM {t}"
)

DUPLICATE_PERCENTAGE_SQL = _per_table_sql(
    lambda t, cols: f"SELECT '{t}' AS table_name, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::DOUBLE / nullif(count(*), 0)::DOUBLE * 100 "
    f"AS pct_duplicates FROM {t}"
)

QUALITY_CHECK_SQL = _per_table_sql(
    lambda t, cols: f"SELECT '{t}' AS table_name, ("
    + " + ".join(f'(count(*) - count("{c}"))' for c, _ in cols)
    + f")::BIGINT AS n_missing, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS n_duplicates "
    f"FROM {t}"
)

UNIQUE_COUNTS_SQL = _per_column_sql(
    lambda t, c, dt, pos: f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f'count(DISTINCT "{c}")::BIGINT AS n_unique FROM {t}'
)

_TEXT_STATS = (
    "avg(length(coalesce(\"{c}\", 'None'))) AS avg_length, max(length(coalesce(\"{c}\", 'None')))::INTEGER AS max_length, "
    "min(length(coalesce(\"{c}\", 'None')))::INTEGER AS min_length, "
    "count(*) FILTER (WHERE \"{c}\" = '')::BIGINT AS n_empty"
)

TEXT_LENGTH_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, " + _TEXT_STATS.format(c=c).rsplit(", count(*)", 1)[0] + f" FROM {t}"
    for t, cols in _RELEVANCE_SCHEMAS.items()
    for c, dt in cols
    if dt == "string"
)

EMPTY_STRINGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" = '')::BIGINT AS n_empty FROM {t}"
    for t, cols in _RELEVANCE_SCHEMAS.items()
    for c, dt in cols
    if dt == "string"
)

TABLE_PROFILE_SQL = _per_column_sql(
    lambda t, c, dt, pos: f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{dt}' AS data_type, "
    f'count(*)::BIGINT AS n_rows, (count(*) - count("{c}"))::BIGINT AS n_missing, '
    f'(count(*) - count("{c}"))::DOUBLE / nullif(count(*), 0)::DOUBLE * 100 AS pct_missing, '
    f'count(DISTINCT "{c}")::BIGINT AS n_unique, '
    + (
        _TEXT_STATS.format(c=c)
        if dt == "string"
        else "NULL::DOUBLE AS avg_length, NULL::INTEGER AS max_length, NULL::INTEGER AS min_length, NULL::BIGINT AS n_empty"
    )
    + f" FROM {t}"
)
