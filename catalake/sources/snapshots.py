"""Discovering, validating and exporting catalog snapshots.

Listings run on executors: a DataFrame of snapshot paths is mapped through SQLite's own catalog,
so many snapshots are inspected in parallel and an unreadable file becomes an error row instead of
a failed job. Exports copy every table to ``<root>/<name>.parquet`` with one Spark job per table,
submitted concurrently, and verify the outputs before returning a row-count manifest.
"""

from __future__ import annotations

import os
import sqlite3
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalake.functions.columns import declared_type_column
from catalake.operators.checks import CheckFailed, require
from catalake.sources import sqlite as sq
from catalake.sources.tables import dataset_path, holds_data, write_table

# The tables every catalog snapshot must contain.
REQUIRED_TABLES = [
    "release_versions",
    "input_sources",
    "location_prefixes",
    "rdatapaths",
    "recipes",
    "resources",
    "statuses",
    "tags",
]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("declared_type", T.StringType()),
    ]
)


def database_name(path: str) -> str:
    """A snapshot's name: its file name without the extension."""
    return os.path.splitext(os.path.basename(path))[0]


def _list_one(path: str) -> list[tuple]:
    db = database_name(path)
    try:
        conn = sq.connect(path)
        try:
            rows = conn.execute(
                "SELECT name, type FROM sqlite_master WHERE type IN ('table', 'view') "
                "AND substr(name, 1, 7) <> 'sqlite_' ORDER BY name"
            ).fetchall()
        finally:
            conn.close()
    except (sqlite3.Error, OSError) as exc:
        return [(path, db, None, None, f"{type(exc).__name__}: {exc}" or "unreadable")]
    return [(path, db, name, kind, None) for name, kind in rows]


def _paths_frame(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    frame = spark.createDataFrame([(str(p),) for p in paths], "path string")
    return frame.repartition(max(1, min(len(paths), spark.sparkContext.defaultParallelism)))


def list_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """User tables and views of many snapshots: ``(path, database, name, type, error)``.

    Internal ``sqlite_*`` tables are skipped. An unreadable file gives one row with a NULL name
    and a non-empty error message.
    """

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [r for p in batch["path"] for r in _list_one(p)]
            yield pd.DataFrame(rows, columns=LISTING_SCHEMA.fieldNames())

    sq.register(spark)
    return _paths_frame(spark, paths).mapInPandas(listing, LISTING_SCHEMA)


def schema_inventory(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every column of every table and view: position, name, declared type and Spark type."""

    def columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for p in batch["path"]:
                with sq.connect(p) as conn:
                    names = [n for (n,) in conn.execute(
                        "SELECT name FROM sqlite_master WHERE type IN ('table', 'view') AND substr(name, 1, 7) <> 'sqlite_'"
                    )]
                    for n in names:
                        rows += [(p, n, pos, c, decl) for pos, c, decl in sq.table_columns(conn, n)]
            yield pd.DataFrame(rows, columns=COLUMNS_SCHEMA.fieldNames())

    sq.register(spark)
    inv = _paths_frame(spark, paths).mapInPandas(columns, COLUMNS_SCHEMA)
    return inv.withColumn("spark_type", declared_type_column(F.col("declared_type")))


def check_snapshots(spark: SparkSession, paths: Sequence[str], required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """One row per distinct path: readable, number of tables (without views), sorted missing required names, passed.

    Names compare exactly; extra tables are ignored. An unreadable file fails with all required
    names missing.
    """
    paths = list(dict.fromkeys(map(str, paths)))
    listing = list_tables(spark, paths)
    req = F.array(*[F.lit(n) for n in sorted(set(required))])
    per_path = listing.groupBy("path").agg(
        F.max(F.col("error").isNull()).alias("__readable"),
        F.count_if(F.col("type") == "table").cast("bigint").alias("__n"),
        F.collect_set("name").alias("__names"),
    )
    inputs = spark.createDataFrame([(p, database_name(p)) for p in paths], "path string, database string")
    # A readable file without any table lists no rows, so every path is kept from the inputs.
    joined = inputs.join(per_path, "path", "left")
    names = F.coalesce(F.col("__names"), F.array().cast("array<string>"))
    return joined.select(
        "path",
        "database",
        F.coalesce(F.col("__readable"), F.lit(True)).alias("readable"),
        F.coalesce(F.col("__n"), F.lit(0).cast("bigint")).alias("n_tables"),
        F.array_sort(F.array_except(req, names)).alias("missing"),
    ).withColumn("passed", F.col("readable") & (F.col("n_tables") > 0) & (F.size("missing") == 0))


def _check_name(name: str) -> str:
    if name is None or "/" in name or "\\" in name or name in ("", ".", ".."):
        raise ValueError(f"refusing to export table named {name!r}: it contains a path separator")
    return name


def export_tables(
    spark: SparkSession,
    path: str,
    root: str,
    tables: Sequence[str],
    partitions: int | None = None,
    max_parallel_jobs: int = 4,
) -> DataFrame:
    """Copy the named tables of one snapshot to ``<root>/<name>.parquet``; returns ``(table_name, rows)``.

    Each table is one Spark job (rowid-range partitions read on executors, Parquet written by
    the same tasks); up to ``max_parallel_jobs`` tables are copied at the same time. Row counts
    come from observed metrics of the write itself, so no second pass is made.
    """
    for t in tables:
        _check_name(t)

    def copy(table: str) -> tuple[str, int]:
        obs = Observation(f"export_{abs(hash((path, table)))}")
        df = sq.read_sqlite(spark, path, table, partitions=partitions).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_table(df, root, table)
        return table, int(obs.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, max_parallel_jobs)) as pool:
        counts = list(pool.map(copy, tables))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def check_outputs(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    """Per dataset under ``root``: exists, has data bytes above zero, passed."""
    found = [(n, holds_data(spark, dataset_path(root, n))) for n in names]
    rows = [(n, data is not None, bool(data), bool(data)) for n, data in found]
    return spark.createDataFrame(rows, "dataset string, exists boolean, nonempty boolean, passed boolean")


def export_database(spark: SparkSession, path: str, root: str, partitions: int | None = None) -> DataFrame:
    """Copy every user table of the snapshot at ``path`` to ``<root>/<name>.parquet``.

    Fails when the listing is empty or unreadable, or when any output is missing or has no bytes
    afterwards. Returns the manifest ``(table_name, rows)``.
    """
    listing = list_tables(spark, [path]).select("name", "error").collect()
    errors = [r.error for r in listing if r.error]
    if errors:
        raise CheckFailed(f"snapshot {path} is unreadable: {errors[0]}")
    names = [r.name for r in listing if r.name is not None]
    if not names:
        raise CheckFailed(f"snapshot {path} lists no tables")
    manifest = export_tables(spark, path, root, names, partitions=partitions)
    require(check_outputs(spark, root, names), f"export outputs under {root}")
    return manifest


__all__ = [
    "REQUIRED_TABLES",
    "check_outputs",
    "check_snapshots",
    "dataset_path",
    "export_database",
    "export_tables",
    "list_tables",
    "schema_inventory",
]


def export_snapshots(spark: SparkSession, targets: Sequence[tuple[str, str]], required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """Export several snapshots in one job, each ``(snapshot path, output root)`` into its own root.

    All snapshots are checked first (in parallel, on executors) and the job fails before any
    export if one of them fails. Roots must differ, so equal table names never overwrite each
    other. Returns ``(snapshot, table_name, rows)``.
    """
    roots = [r.rstrip("/") for _, r in targets]
    if len(set(roots)) != len(roots):
        raise ValueError("each snapshot needs its own output root")
    require(check_snapshots(spark, [p for p, _ in targets], required), "snapshot check")

    def one(target: tuple[str, str]) -> DataFrame:
        path, root = target
        return export_database(spark, path, root).select(F.lit(database_name(path)).alias("snapshot"), "table_name", "rows")

    with ThreadPoolExecutor(max_workers=max(1, min(4, len(targets)))) as pool:
        manifests = list(pool.map(one, targets))
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out
