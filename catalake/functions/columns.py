"""Scalar column expressions and the declared-type mapping used on ingestion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def full_path(prefix: Column | str, path: Column | str) -> Column:
    """Download link ``prefix + '/' + path`` that is never NULL.

    A NULL side counts as empty text, and nothing is trimmed or merged: a prefix ending in ``/``
    gives ``//``, a missing prefix gives a leading ``/`` and a missing path a trailing ``/``.
    Spark's ``concat`` would return NULL for a NULL side, so both sides are coalesced first.
    """
    prefix = F.col(prefix) if isinstance(prefix, str) else prefix
    path = F.col(path) if isinstance(path, str) else path
    return F.concat(F.coalesce(prefix, F.lit("")), F.lit("/"), F.coalesce(path, F.lit("")))


# Declared SQLite column type -> Spark type, matched case-insensitively, first rule wins.
# Substring rules follow SQLite's type-affinity rules; DATE and DATETIME/TIMESTAMP are exact names.
_SUBSTRING_RULES: list[tuple[tuple[str, ...], T.DataType]] = [
    (("INT",), T.LongType()),
    (("CHAR", "CLOB", "TEXT"), T.StringType()),
    (("REAL", "FLOA", "DOUB", "DEC", "NUM"), T.DoubleType()),
]


def spark_type_for_declared(declared: str | None) -> T.DataType:
    """Spark type that a SQLite column of the given declared type is read as.

    INT -> bigint; CHAR, CLOB, TEXT -> string; REAL, FLOA, DOUB, DEC, NUM -> double;
    DATE -> date; DATETIME, TIMESTAMP -> timestamp_ntz; BOOL -> bigint; BLOB or empty -> binary;
    anything else -> string.
    """
    text = (declared or "").strip().upper()
    for needles, dtype in _SUBSTRING_RULES:
        if any(n in text for n in needles):
            return dtype
    if text == "DATE":
        return T.DateType()
    if text in ("DATETIME", "TIMESTAMP"):
        return T.TimestampNTZType()
    if "BOOL" in text:
        return T.LongType()
    if text == "" or "BLOB" in text:
        return T.BinaryType()
    return T.StringType()


def declared_type_column(declared: Column) -> Column:
    """The same mapping as :func:`spark_type_for_declared`, as a Spark expression giving the type name.

    Used to label a distributed schema listing without leaving the JVM.
    """
    u = F.upper(F.trim(F.coalesce(declared, F.lit(""))))
    return (
        F.when(u.contains("INT"), F.lit("bigint"))
        .when(u.contains("CHAR") | u.contains("CLOB") | u.contains("TEXT"), F.lit("string"))
        .when(
            u.contains("REAL") | u.contains("FLOA") | u.contains("DOUB") | u.contains("DEC") | u.contains("NUM"),
            F.lit("double"),
        )
        .when(u == "DATE", F.lit("date"))
        .when(u.isin("DATETIME", "TIMESTAMP"), F.lit("timestamp_ntz"))
        .when(u.contains("BOOL"), F.lit("bigint"))
        .when((u == "") | u.contains("BLOB"), F.lit("binary"))
        .otherwise(F.lit("string"))
    )


def named(column: str) -> Column:
    """The column of exactly this name, whatever dots or backticks it holds."""
    return F.col("`" + column.replace("`", "``") + "`")
