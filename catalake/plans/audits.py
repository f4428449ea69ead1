"""Profiles and audits of raw and curated catalog tables.

Every audit reads whole tables and aggregates map-side before any shuffle: reference columns are
first reduced to (value, count) pairs, so a key owning a large share of rows never lands in one
task, and only distinct values meet the target ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.columns import named
from catalake.operators.checks import check_no_orphans, check_non_empty, multiset_difference
from catalake.operators.joins import encoded_key
from catalake.plans.curated import RESOURCE_ATTRIBUTES

# The raw tables every catalog snapshot must hold.
RAW_TABLES = [
    "resources",
    "rdatapaths",
    "statuses",
    "location_prefixes",
    "recipes",
    "release_versions",
    "input_sources",
    "tags",
]

# Reference columns: (table, column, target table); every target is keyed by its id column.
REFERENCES = [
    ("resources", "status_id", "statuses"),
    ("resources", "location_prefix_id", "location_prefixes"),
    ("resources", "recipe_id", "recipes"),
    ("rdatapaths", "resource_id", "resources"),
    ("release_versions", "resource_id", "resources"),
    ("input_sources", "resource_id", "resources"),
    ("tags", "resource_id", "resources"),
]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its exact row count, repeated and all-NULL rows included."""
    return _union(
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def nonempty_report(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named input: passed when it has at least one row, whatever its values."""
    return _union([check_non_empty(df, name) for name, df in inputs.items()])


def raw_key_audit(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """Per table: rows, NULL keys, distinct non-NULL keys, whether the key is unique, non-emptiness."""
    frames = []
    for name, df in tables.items():
        frames.append(
            df.agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.count_if(named(key).isNull()).cast("bigint").alias("null_ids"),
                F.count_distinct(named(key)).cast("bigint").alias("distinct_ids"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _union(frames).withColumns(
        {"unique": F.col("rows") == F.col("distinct_ids"), "nonempty": F.col("rows") > 0}
    )


def repeated_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """``(key, copies)`` for every group of two or more rows equal in every column.

    Grouping on all columns treats NULL as equal to NULL; partial aggregation folds copies
    map-side. Rows that only share a key are not reported.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies")).where(F.col("__copies") > 1)
    return counted.groupBy(key).agg(F.sum("__copies").cast("bigint").alias("copies"))


def repeated_rows_report(tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """``(table_name, id, copies)`` for exact repeated rows in any of the tables."""
    return _union(
        [repeated_rows(df, key).select(F.lit(name).alias("table_name"), F.col(key).alias("id"), "copies") for name, df in tables.items()]
    )


def reference_profile(df: DataFrame, column: str, target: DataFrame, target_key: str = "id") -> DataFrame:
    """One row: rows, NULL references, dangling references and distinct dangling values.

    The referencing column is first reduced to distinct values with their counts (map-side), then
    left-joined to the distinct target keys; only distinct values ever shuffle.
    """
    counts = df.groupBy(F.col(column).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    keys = target.select(F.col(target_key).alias("__ref")).where(F.col("__ref").isNotNull()).distinct().withColumn("__hit", F.lit(True))
    joined = counts.join(keys, "__ref", "left")
    dangling = F.col("__ref").isNotNull() & F.col("__hit").isNull()
    return joined.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(dangling, F.col("__n"))), F.lit(0)).cast("bigint").alias("dangling_refs"),
        F.count_if(dangling).cast("bigint").alias("dangling_keys"),
    )


def dangling_reference_report(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """Per reference column: rows, NULL references, dangling references and dangling values."""
    return _union(
        [
            reference_profile(tables[t], c, tables[target]).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*")
            for t, c, target in references
        ]
    )


def null_reference_report(tables: Mapping[str, DataFrame], references: Sequence[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """Per reference column: NULL count and whether there are none; no lookup is made."""
    by_table: dict[str, list[str]] = {}
    for t, c, _ in references:
        by_table.setdefault(t, []).append(c)
    return _union([check_no_orphans(tables[t], cols, table_name=t) for t, cols in by_table.items()])


def dangling_values(df: DataFrame, column: str, target: DataFrame, target_key: str = "id", count_alias: str = "n_resources") -> DataFrame:
    """Distinct non-NULL values of ``column`` that equal no ``target_key``, with their row counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(count_alias))
    keys = target.select(F.col(target_key).alias(column)).where(F.col(column).isNotNull())
    return counts.join(keys, column, "left_anti")


def orphan_files(rdatapaths: DataFrame, resources: DataFrame) -> DataFrame:
    """Files whose ``resource_id`` is NULL (``null_key``) or matches no resource (``dangling``).

    The distinct resource ids meet the files through an encoded key, so they are shuffled on
    their own and a resource owning many files can be split across tasks.
    """
    ids = resources.select("id").where(F.col("id").isNotNull()).distinct().select(encoded_key(F.col("id")).alias("__key"))
    files = rdatapaths.select(F.col("id").alias("rdatapath_id"), "resource_id", "rdatapath", "rdataclass")
    unmatched = files.join(ids, encoded_key(files["resource_id"]) == ids["__key"], "left_anti")
    return unmatched.select(
        "rdatapath_id",
        "resource_id",
        "rdatapath",
        "rdataclass",
        F.when(F.col("resource_id").isNull(), F.lit("null_key")).otherwise(F.lit("dangling")).alias("reason"),
    )


def resources_without_files(resources: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """Distinct resources that no file row points at (files with NULL ``resource_id`` match nothing)."""
    used = rdatapaths.select(F.col("resource_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return resources.select("id", "ah_id", "title").distinct().join(used, "id", "left_anti").withColumnRenamed("id", "resource_id")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL values and rows whose array holds a NULL element (0 for scalars)."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(named(c).isNull()).alias(f"__n{i}"))
        if types[c].startswith("array"):
            aggs.append(F.count_if(F.exists(named(c), lambda x: x.isNull())).alias(f"__e{i}"))
        else:
            aggs.append(F.lit(0).alias(f"__e{i}"))
    wide = df.agg(*aggs)
    items = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").cast("bigint").alias("nulls"), F.col(f"__e{i}").cast("bigint").alias("null_elements"))
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.col("__rows").cast("bigint").alias("rows"), F.explode(F.array(*items)).alias("s")).select(
        "s.column_name", "rows", "s.nulls", "s.null_elements"
    )


# Columns resource_full shares with resource_downloadlinks, as (full name, links name).
SHARED_LINK_COLUMNS = [
    ("rdatapath_id", "rdatapath_id"),
    ("resource_id", "resource_id"),
    ("ah_id", "ah_id"),
    ("title", "title"),
    ("description", "description"),
    ("status", "status"),
    ("location_prefix", "location_prefix"),
    ("rdatapath", "rdatapath"),
    ("full_path", "full_path"),
    ("dispatchclass", "dispatchclass"),
    ("file_rdataclass", "rdataclass"),
]


def downloadlinks_full_consistency(downloadlinks: DataFrame, full: DataFrame) -> DataFrame:
    """Multiset comparison of the columns ``resource_full`` shares with ``resource_downloadlinks``."""
    left = full.select(*[F.col(a) for a, _ in SHARED_LINK_COLUMNS])
    right = downloadlinks.select(*[F.col(b) for _, b in SHARED_LINK_COLUMNS])
    diff = multiset_difference(left, right)
    return diff.select("left_only", "right_only", ((F.col("left_only") == 0) & (F.col("right_only") == 0)).alias("passed"))


def metadata_full_consistency(metadata: DataFrame, full: DataFrame) -> DataFrame:
    """Per metadata column of ``resource_full``: rows differing from their resource's metadata row.

    NULL equals NULL and arrays compare element by element (null-safe equality). ``orphans``
    counts ``resource_full`` rows matching no metadata row.
    """
    compared = [*RESOURCE_ATTRIBUTES, "status", "location_prefix", "rdataclass"]
    meta = metadata.select(
        encoded_key(F.col("resource_id"), mask=2).alias("__mid"), *[F.col(c).alias(f"__m_{c}") for c in compared]
    ).withColumn("__hit", F.lit(True))
    detail = full.select("resource_id", *compared)
    joined = detail.join(meta, encoded_key(detail["resource_id"], mask=2) == meta["__mid"], "left")
    hit = F.col("__hit").isNotNull()
    aggs = [F.count_if(~hit).cast("bigint").alias("__orphans")]
    aggs += [F.count_if(hit & ~F.col(c).eqNullSafe(F.col(f"__m_{c}"))).cast("bigint").alias(f"__x{i}") for i, c in enumerate(compared)]
    wide = joined.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"__x{i}").alias("mismatches")) for i, c in enumerate(compared)]
    return wide.select(F.col("__orphans").alias("orphans"), F.explode(F.array(*items)).alias("s")).select(
        "s.column_name", "s.mismatches", "orphans"
    )

