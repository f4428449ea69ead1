"""Data-quality checks that return report DataFrames instead of aborting.

Every check measures with one aggregation (map-side combined, so no group or row ever reaches a
single task whole) and reports a non-NULL ``passed`` column. :func:`require` turns a report into an
exception for jobs that must stop at a failed check.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.columns import named
from pyspark.sql import types as T


# Types whose values are equal exactly if their JSON text is, alone or in arrays. Others aren't: 0.0 equals -0.0.
_EQUAL_AS_TEXT = re.compile(r"(array<)*(tinyint|smallint|int|bigint|decimal\(\d+,\d+\)|string|boolean|binary|date|timestamp|timestamp_ntz)>*")
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class CheckFailed(RuntimeError):
    """Raised by :func:`require` when a report holds a failed row."""


def _n(c: Column) -> Column:
    return c.cast("bigint")


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Row count against the count of distinct non-NULL ``key`` values; equal passes.

    Catches join fan-out, repeated keys and NULL keys alike. An empty table passes. It never
    deduplicates: the measurement is of the table as given.
    """
    return df.agg(
        _n(F.count(F.lit(1))).alias("total_rows"),
        _n(F.count_distinct(named(key))).alias("distinct_keys"),
    ).withColumn("passed", F.col("total_rows") == F.col("distinct_keys"))


def check_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Whether two tables have the same number of rows, whatever their contents.

    Both sides are tagged and counted in a single aggregation, so no join is needed.
    """
    tagged = left.select(F.lit(True).alias("__left")).unionByName(right.select(F.lit(False).alias("__left")))
    return tagged.agg(
        _n(F.count_if(F.col("__left"))).alias("left_rows"),
        _n(F.count_if(~F.col("__left"))).alias("right_rows"),
    ).withColumn("passed", F.col("left_rows") == F.col("right_rows"))


def check_non_empty(df: DataFrame, name: str | None = None) -> DataFrame:
    """Passes when ``df`` has at least one row, whatever its values (an all-NULL row counts).

    Only one row is ever read, so the check stays cheap on any table size.
    """
    out = df.limit(1).agg((F.count(F.lit(1)) > 0).alias("passed"))
    if name is not None:
        out = out.select(F.lit(name).alias("input_name"), "passed")
    return out


def check_no_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: how many values are missing; any missing value fails that column.

    Missing is NULL, or NaN in a floating-point column. Text and integer columns count NULL only
    (``isnan`` on text would raise under ANSI mode). An empty table passes every column.
    """
    cols = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(cols):
        cond = named(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(named(c))
        aggs.append(_n(F.count_if(cond)).alias(f"__m{i}"))
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing")) for i, c in enumerate(cols)])
        ).alias("s")
    )
    return stacked.select("s.column_name", F.coalesce("s.missing", F.lit(0).cast("bigint")).alias("missing")).withColumn(
        "passed", F.col("missing") == 0
    )


def check_no_orphans(df: DataFrame, columns: Sequence[str], table_name: str | None = None) -> DataFrame:
    """Per column: count NULL values; passes when there are none.

    No lookup is made, so a dangling but non-NULL reference passes; NaN is not NULL. To find
    dangling keys, attach the parent first and check one of its never-NULL columns.
    """
    cols = list(columns)
    wide = df.agg(*[_n(F.count_if(named(c).isNull())).alias(f"__n{i}") for i, c in enumerate(cols)])
    rows = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("s")
    ).select("s.column_name", "s.nulls")
    rows = rows.withColumn("passed", F.col("nulls") == 0)
    if table_name is not None:
        rows = rows.select(F.lit(table_name).alias("table_name"), "*")
    return rows


def check_nonzero(df: DataFrame, column: str | None = None) -> DataFrame:
    """Whether a query result is neither empty nor all zero (its first column by default).

    Negative values and NULLs pass; no rows fails, and so does a column of non-NULL zeros only.
    """
    c = named(column or df.columns[0])
    return df.agg(
        _n(F.count(F.lit(1))).alias("rows"),
        _n(F.count_if(c == 0)).alias("zeros"),
        _n(F.count_if(c.isNull())).alias("nulls"),
    ).withColumn("passed", (F.col("rows") > 0) & (F.col("zeros") < F.col("rows")))


def _schema_signature(df: DataFrame) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields]


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Column names, order and types are identical (nullability is ignored)."""

    def strip(dt: T.DataType) -> str:
        return dt.simpleString()

    return [(n, strip(t)) for n, t in _schema_signature(left)] == [(n, strip(t)) for n, t in _schema_signature(right)]


def row_digests(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The rows of ``df`` with ``columns``, all by default, replaced by 128 bits of their SHA-256 digest.

    Columns whose equal values may differ as text, like floating-point numbers, stay beside it.
    """
    types = dict(df.dtypes)
    digested = [c for c in (df.columns if columns is None else columns) if _EQUAL_AS_TEXT.fullmatch(types[c])]
    text = F.to_json(F.struct(*map(named, digested)), {"ignoreNullFields": "false", **_EXACT_TIMES}) if digested else F.lit("")
    return df.select(F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("__digest"), *[named(c) for c in df.columns if c not in digested])


def multiset_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: rows of ``left`` not matched one for one in ``right`` (``left_only``), the reverse
    (``right_only``), and both row counts (``left_rows``, ``right_rows``).

    Rows compare on all columns, by position, with NULL equal to NULL and arrays element by element.
    Both sides are tagged and grouped in a single shuffle; partial aggregation collapses repeated
    rows map-side, so a heavily repeated row costs one record per task. Rows are grouped by 128 bits of
    a SHA-256 digest, so however wide they are, each moves a few bytes.
    """
    names = [f"__c{i}" for i in range(len(left.columns))]
    l = left.toDF(*names).withColumn("__side", F.lit(1))
    r = right.toDF(*names).withColumn("__side", F.lit(-1))
    both = row_digests(l.unionByName(r), names)
    grouped = both.groupBy(*[c for c in both.columns if c != "__side"]).agg(
        F.count_if(F.col("__side") == 1).alias("__l"), F.count_if(F.col("__side") == -1).alias("__r")
    )
    return grouped.agg(
        _n(F.coalesce(F.sum(F.greatest(F.col("__l") - F.col("__r"), F.lit(0))), F.lit(0))).alias("left_only"),
        _n(F.coalesce(F.sum(F.greatest(F.col("__r") - F.col("__l"), F.lit(0))), F.lit(0))).alias("right_only"),
        _n(F.coalesce(F.sum("__l"), F.lit(0))).alias("left_rows"),
        _n(F.coalesce(F.sum("__r"), F.lit(0))).alias("right_rows"),
    )


def check_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two tables as multisets of rows with identical column names and types.

    ``same_schema`` compares names, order and types; ``left_only`` / ``right_only`` count rows not
    matched one for one. Row order never matters; ``[1, 1]`` against ``[1]`` fails.
    """
    schema_ok = same_schema(left, right)
    if len(left.columns) == len(right.columns) and schema_ok:
        diff = multiset_difference(left, right)
    elif len(left.columns) == len(right.columns):
        diff = multiset_difference(
            left.select([named(c).cast("string") for c in left.columns]),
            right.select([named(c).cast("string") for c in right.columns]),
        )
    else:
        diff = check_row_counts(left, right).select(
            F.col("left_rows").alias("left_only"), F.col("right_rows").alias("right_only")
        )
    return diff.select(
        F.lit(schema_ok).alias("same_schema"),
        "left_only",
        "right_only",
        (F.lit(schema_ok) & (F.col("left_only") == 0) & (F.col("right_only") == 0)).alias("passed"),
    )


def missing_from(required: DataFrame, present: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Required rows with no exactly equal match in ``present``; extras in ``present`` are ignored."""
    keys = [on] if isinstance(on, str) else list(on)
    return required.select(*keys).distinct().join(present.select(*keys).distinct(), keys, "left_anti")


def require(report: DataFrame, what: str) -> DataFrame:
    """Raise :class:`CheckFailed` naming ``what`` and the failing rows when any row has not passed.

    Returns the report unchanged otherwise. Only failing rows are brought to the driver; a report has
    one row per dataset or snapshot.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        detail = "; ".join(str(r.asDict()) for r in failed)
        raise CheckFailed(f"{what} failed: {detail}")
    return report
