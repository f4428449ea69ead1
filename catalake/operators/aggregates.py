"""Grouped aggregates used by the curated datasets and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalake.functions.columns import named


def distinct_sorted_values(value: Column | str) -> Column:
    """Aggregate: the distinct values of ``value`` in a group, NULL kept as one element.

    Sorted ascending with NULL last. ``collect_set`` alone drops NULLs, so each value is wrapped in
    a one-field struct (a struct holding NULL is itself non-NULL) and unwrapped after sorting; the
    set aggregate combines map-side, so a hot group never ships its raw rows to one task.
    """
    value = F.col(value) if isinstance(value, str) else value
    wrapped = F.collect_set(F.struct(value.alias("v")))
    return F.array_sort(F.transform(wrapped, lambda s: s.getField("v")))


def collect_distinct(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Group on ``keys`` (NULL keys group together) and list each group's distinct ``value``s.

    NULL is kept as an element and the list is sorted ascending with NULL last.
    """
    return df.groupBy(*keys).agg(distinct_sorted_values(value).alias(alias or value))


def class_sets(files: DataFrame, key: str = "resource_id", value: str = "rdataclass") -> DataFrame:
    """Per non-NULL ``key``: the sorted distinct ``value``s (NULL kept) and the number of rows."""
    return (
        files.where(named(key).isNotNull())
        .groupBy(key)
        .agg(distinct_sorted_values(value).alias(value), F.count(F.lit(1)).alias("n_files"))
    )


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row with the exact number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def distinct_value_counts(df: DataFrame) -> DataFrame:
    """Per column: the table's row count and the exact count of distinct non-NULL values.

    All columns are measured in a single aggregation pass. Text compares exactly.
    """
    cols = df.columns
    if not cols:
        raise ValueError("distinct_value_counts needs at least one column")
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_distinct(named(c)).alias(f"__d{i}") for i, c in enumerate(cols)
    ]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__d{i}").cast("bigint").alias("distinct_values"))
                for i, c in enumerate(cols)
            ]
        )
    ).alias("s")
    return wide.select(F.col("__rows").cast("bigint").alias("rows"), stack).select(
        "s.column_name", "rows", "s.distinct_values"
    )
