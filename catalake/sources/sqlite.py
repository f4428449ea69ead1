"""Parallel SQLite snapshot reader built on Spark's Python Data Source API.

The driver only opens the file to read table metadata and rowid bounds; executors read the rows.
A table is split into rowid ranges, one input partition each, and every partition streams rows
with ``fetchmany`` and yields Arrow record batches. Views and ``WITHOUT ROWID`` tables, which have
no rowid to split on, are read as one partition.

SQLite lets any value sit in any column, so each value's stored kind is checked against the
column's Spark type; a value that does not fit raises an error naming the table and column rather
than turning into NULL. The file must be readable at the same path on every executor (a shared
mount, or a file shipped with ``SparkContext.addFile``).
"""

from __future__ import annotations

import datetime as _dt
import math
import pathlib
import sqlite3
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    IsNull,
    LessThan,
    LessThanOrEqual,
    Not,
)

from catalake.functions.columns import spark_type_for_declared

FORMAT_NAME = "catalake_sqlite"
ROWS_PER_PARTITION = 200_000
FETCH_ROWS = 10_000

# Stored SQLite kinds (as ``typeof`` names them) that fit each Spark type.
ALLOWED_KINDS = {
    "bigint": ("integer",),
    "double": ("real", "integer"),
    "string": ("text",),
    "date": ("text",),
    "timestamp_ntz": ("text",),
    "binary": ("blob",),
}

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("bad_values", T.LongType()),
        T.StructField("first_bad_rowid", T.LongType()),
    ]
)


class SQLiteValueError(ValueError):
    """A stored value does not fit its column's type."""


def quote_identifier(name: str) -> str:
    """SQLite identifier quoting: wrap in double quotes, doubling any inside."""
    return '"' + name.replace('"', '""') + '"'


def connect(path: str) -> sqlite3.Connection:
    """Open a snapshot read-only and immutable (no locks, no journal) for parallel readers."""
    uri = pathlib.Path(path).absolute().as_uri() + "?mode=ro&immutable=1"
    return sqlite3.connect(uri, uri=True, check_same_thread=False)


def table_columns(conn: sqlite3.Connection, table: str) -> list[tuple[int, str, str]]:
    """``(position, name, declared type)`` of each column, positions starting at 1."""
    rows = conn.execute(f"PRAGMA table_info({quote_identifier(table)})").fetchall()
    return [(int(r[0]) + 1, r[1], r[2] or "") for r in rows]


def object_type(conn: sqlite3.Connection, table: str) -> str | None:
    row = conn.execute("SELECT type FROM sqlite_master WHERE name = ? AND type IN ('table', 'view')", (table,)).fetchone()
    return row[0] if row else None


def rowid_alias(conn: sqlite3.Connection, table: str, column_names: Sequence[str]) -> str | None:
    """A name that reaches the table's rowid, or ``None`` for views and ``WITHOUT ROWID`` tables."""
    if object_type(conn, table) != "table":
        return None
    lowered = {c.lower() for c in column_names}
    for alias in ("rowid", "_rowid_", "oid"):
        if alias in lowered:
            continue
        try:
            conn.execute(f"SELECT {alias} FROM {quote_identifier(table)} LIMIT 0")
        except sqlite3.OperationalError:
            return None
        return alias
    return None


def infer_schema(path: str, table: str) -> T.StructType:
    """Spark schema of a snapshot table from its declared column types."""
    with connect(path) as conn:
        cols = table_columns(conn, table)
    if not cols:
        raise ValueError(f"table {table!r} not found in {path}")
    return T.StructType([T.StructField(name, spark_type_for_declared(decl), True) for _, name, decl in cols])


class RowidRange(InputPartition):
    """Rows whose rowid lies in ``[low, high]``; ``low is None`` means the whole object."""

    def __init__(self, index: int, low: int | None, high: int | None):
        super().__init__(index)
        self.low = low
        self.high = high


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.DateType):
        return pa.date32()
    if isinstance(dt, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.StringType):
        return pa.string()
    raise TypeError(f"unsupported Spark type for SQLite columns: {dt.simpleString()}")


def _kind(v) -> str:
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "real"
    if isinstance(v, str):
        return "text"
    if isinstance(v, bytes):
        return "blob"
    return type(v).__name__


def _converter(table: str, column: str, dt: T.DataType):
    """A function turning one stored value into the Spark type's Python value, or raising."""

    def bad(v):
        raise SQLiteValueError(
            f"table {table!r}, column {column!r}: stored {_kind(v)} value {v!r} does not fit {dt.simpleString()}"
        )

    if isinstance(dt, (T.LongType, T.IntegerType)):
        def conv(v):
            return v if v is None or (type(v) is int) else bad(v)
    elif isinstance(dt, T.DoubleType):
        def conv(v):
            if v is None or type(v) is float:
                return v
            return float(v) if type(v) is int else bad(v)
    elif isinstance(dt, T.StringType):
        def conv(v):
            return v if v is None or type(v) is str else bad(v)
    elif isinstance(dt, T.DateType):
        def conv(v):
            if v is None:
                return None
            if type(v) is str:
                try:
                    return _dt.date.fromisoformat(v)
                except ValueError:
                    pass
            return bad(v)
    elif isinstance(dt, T.TimestampNTZType):
        def conv(v):
            if v is None:
                return None
            if type(v) is str:
                try:
                    ts = _dt.datetime.fromisoformat(v)
                    if ts.tzinfo is None:
                        return ts
                except ValueError:
                    pass
            return bad(v)
    elif isinstance(dt, T.BinaryType):
        def conv(v):
            return v if v is None or type(v) is bytes else bad(v)
    else:
        raise TypeError(f"unsupported Spark type for SQLite columns: {dt.simpleString()}")
    return conv


def _partitions(path: str, table: str, column_names: Sequence[str], wanted: int | None, rows_per_partition: int) -> tuple[str | None, list[RowidRange]]:
    with connect(path) as conn:
        alias = rowid_alias(conn, table, column_names)
        if alias is None:
            return None, [RowidRange(0, None, None)]
        source = quote_identifier(table)
        rows, last = conn.execute(f"SELECT count(*), max({alias}) FROM {source}").fetchone()
        if not rows:
            return alias, [RowidRange(0, 0, -1)]
        # Every range begins at a rowid that exists and holds as many rows, however far apart rowids are.
        size = math.ceil(rows / min(rows, wanted or math.ceil(rows / rows_per_partition)))
        numbered = f"SELECT {alias} AS place, row_number() OVER (ORDER BY {alias}) - 1 AS i FROM {source}"
        starts = [place for (place,) in conn.execute(f"SELECT place FROM ({numbered}) WHERE i % {size} = 0 ORDER BY place")]
    ends = [start - 1 for start in starts[1:]] + [last]
    return alias, [RowidRange(i, *ends_at) for i, ends_at in enumerate(zip(starts, ends, strict=True))]


_COMPARISONS = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}


def filter_condition(f: Filter, schema: T.StructType) -> tuple[str, list] | None:
    """SQL and parameters that keep at least the rows that pass the filter; None if there is none.

    Only numbers and text compare alike in SQLite and Spark, so filters on other columns stay with Spark.
    """
    if isinstance(f, Not):
        return None
    types = {field.name: field.dataType for field in schema.fields}
    if len(f.attribute) != 1 or f.attribute[0] not in types:
        return None
    column = quote_identifier(f.attribute[0])
    if isinstance(f, (IsNull, IsNotNull)):
        return f"{column} IS {'NOT ' * isinstance(f, IsNotNull)}NULL", []
    if not isinstance(types[f.attribute[0]], (T.LongType, T.IntegerType, T.DoubleType, T.StringType)):
        return None
    if type(f) in _COMPARISONS:
        return f"{column} {_COMPARISONS[type(f)]} ? COLLATE BINARY", [f.value]
    if isinstance(f, In) and 0 < len(f.value) <= 500:
        return f"{column} COLLATE BINARY IN ({', '.join('?' * len(f.value))})", list(f.value)
    return None


class SQLiteReader(DataSourceReader):
    def __init__(self, options: dict, schema: T.StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.mode = options.get("mode", "rows")
        self.wanted = int(options["partitions"]) if options.get("partitions") else None
        self.rows_per_partition = int(options.get("rowsPerPartition", ROWS_PER_PARTITION))
        self.schema = schema
        with connect(self.path) as conn:
            cols = table_columns(conn, self.table)
        if not cols:
            raise ValueError(f"table {self.table!r} not found in {self.path}")
        self.declared = {name: decl for _, name, decl in cols}
        if self.mode == "rows":
            absent = [f.name for f in schema.fields if f.name not in self.declared]
            if absent:
                raise ValueError(f"table {self.table!r} has no column(s): {', '.join(absent)}")
        self.conditions: list[tuple[str, list]] = []
        self.alias, self.ranges = _partitions(self.path, self.table, list(self.declared), self.wanted, self.rows_per_partition)

    def partitions(self) -> Sequence[InputPartition]:
        return self.ranges

    def _where(self, partition: RowidRange) -> tuple[str, list]:
        conditions = list(self.conditions)
        if partition.low is not None and self.alias is not None:
            conditions.append((f"{self.alias} BETWEEN ? AND ?", [partition.low, partition.high]))
        where = " AND ".join(sql for sql, _ in conditions)
        return where and f" WHERE {where}", [value for _, values in conditions for value in values]

    def read(self, partition: RowidRange) -> Iterator[pa.RecordBatch]:
        if self.mode == "violations":
            yield from self._violations(partition)
            return
        fields = self.schema.fields
        convs = [_converter(self.table, f.name, f.dataType) for f in fields]
        arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType), True) for f in fields])
        select = ", ".join(quote_identifier(f.name) for f in fields) if fields else "1"
        where, params = self._where(partition)
        conn = connect(self.path)
        try:
            cur = conn.execute(f"SELECT {select} FROM {quote_identifier(self.table)}{where}", params)
            while True:
                rows = cur.fetchmany(FETCH_ROWS)
                if not rows:
                    break
                if not fields:
                    continue
                columns = list(zip(*rows))
                arrays = [pa.array([conv(v) for v in col], type=at.type) for col, conv, at in zip(columns, convs, arrow_schema)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        finally:
            conn.close()

    def _violations(self, partition: RowidRange) -> Iterator[tuple]:
        names = list(self.declared)
        allowed = [ALLOWED_KINDS[spark_type_for_declared(self.declared[c]).simpleString()] for c in names]
        rowid = self.alias or "NULL"
        kinds = ", ".join(f"typeof({quote_identifier(c)})" for c in names)
        where, params = self._where(partition)
        bad = [0] * len(names)
        first: list[int | None] = [None] * len(names)
        conn = connect(self.path)
        try:
            cur = conn.execute(f"SELECT {rowid}, {kinds} FROM {quote_identifier(self.table)}{where}", params)
            while True:
                rows = cur.fetchmany(FETCH_ROWS)
                if not rows:
                    break
                for row in rows:
                    rid = row[0]
                    for i, k in enumerate(row[1:]):
                        if k != "null" and k not in allowed[i]:
                            bad[i] += 1
                            if rid is not None and (first[i] is None or rid < first[i]):
                                first[i] = rid
        finally:
            conn.close()
        for i, c in enumerate(names):
            if bad[i]:
                yield (c, bad[i], first[i])


class FilteringSQLiteReader(SQLiteReader):
    """A reader that leaves out rows inside SQLite. Values in those rows are not checked."""

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            condition = filter_condition(f, self.schema)
            if condition:
                self.conditions.append(condition)
            yield f  # Spark applies every filter again, which costs little on the rows that are left


class SQLiteDataSource(DataSource):
    """``spark.read.format("catalake_sqlite")`` with options ``path``, ``table`` and optionally
    ``partitions``, ``rowsPerPartition`` and ``mode`` (``rows`` or ``violations``)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> T.StructType:
        if self.options.get("mode", "rows") == "violations":
            return VIOLATION_SCHEMA
        return infer_schema(self.options["path"], self.options["table"])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        pushes = self.options.get("pushFilters") == "true" and self.options.get("mode", "rows") == "rows"
        return (FilteringSQLiteReader if pushes else SQLiteReader)(dict(self.options), schema)


_REGISTERED: set[int] = set()


def register(spark: SparkSession) -> None:
    """Register the SQLite source with ``spark`` (once per session).

    The package is pickled by value into the source so executors need not have it installed.
    """
    key = id(spark)
    if key in _REGISTERED:
        return
    from pyspark import cloudpickle

    import catalake

    cloudpickle.register_pickle_by_value(catalake)
    spark.dataSource.register(SQLiteDataSource)
    _REGISTERED.add(key)


def read_sqlite(
    spark: SparkSession,
    path: str,
    table: str,
    schema: T.StructType | str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Read every row of ``table`` in the snapshot at ``path`` in parallel.

    Types follow the declared column types unless ``schema`` is given, in which case only its
    columns are read, in its order and with its types. ``partitions`` fixes the number of rowid
    ranges; by default there is one per ``ROWS_PER_PARTITION`` rows. With the Spark setting
    ``spark.sql.python.filterPushdown.enabled``, SQLite itself leaves out rows that filters on numbers,
    text or NULLs exclude.
    """
    register(spark)
    reader = spark.read.format(FORMAT_NAME).option("path", str(path)).option("table", table)
    # Spark refuses a source that takes filters unless this setting is on.
    reader = reader.option("pushFilters", spark.conf.get("spark.sql.python.filterPushdown.enabled", "false"))
    if partitions:
        reader = reader.option("partitions", str(int(partitions)))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load()


def type_violations(spark: SparkSession, path: str, table: str, partitions: int | None = None) -> DataFrame:
    """Per column of ``table``: values whose stored kind does not fit the declared type.

    Each partition counts its own violations; Spark then sums the counts and keeps the smallest
    rowid. Columns without violations are not listed.
    """
    from pyspark.sql import functions as F

    register(spark)
    reader = spark.read.format(FORMAT_NAME).option("path", str(path)).option("table", table).option("mode", "violations")
    if partitions:
        reader = reader.option("partitions", str(int(partitions)))
    return (
        reader.load()
        .groupBy("column_name")
        .agg(F.sum("bad_values").cast("bigint").alias("bad_values"), F.min("first_bad_rowid").alias("first_bad_rowid"))
    )
