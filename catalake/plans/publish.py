"""Gated publishing of the curated catalog, and the end-to-end refresh from a snapshot.

``publish_catalog`` measures all three grain gates and writes the three curated datasets only if every
gate holds. ``refresh_catalog`` validates a
snapshot, exports all of its tables and publishes from the export.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from catalake.operators.checks import CheckFailed, require
from catalake.plans import curated as C
from catalake.sources.snapshots import REQUIRED_TABLES, check_outputs, check_snapshots, export_database
from catalake.sources.tables import read_table, remove_own_folder, require_datasets, shared_scratch_root, shuffles_removed, write_table

CURATED_DATASETS = ["resource_full", "resource_downloadlinks", "resource_metadata"]


class GateFailed(CheckFailed):
    """A publish gate did not hold; nothing was published."""


def build_curated(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(resource_metadata, resource_downloadlinks, resource_full)`` from the four input tables."""
    args = (tables["resources"], tables["statuses"], tables["location_prefixes"], tables["rdatapaths"])
    meta = C.resource_metadata(*args)
    return meta, C.resource_downloadlinks(*args), C.resource_full_over(meta, *args)


def read_inputs(spark: SparkSession, root: str, names: Sequence[str] = C.CURATED_INPUTS) -> dict[str, DataFrame]:
    """The named input datasets under ``root``; fails naming every absent one."""
    require_datasets(spark, root, names)
    return {n: read_table(spark, root, n) for n in names}


def _gate(row: Row, number: int, what: str, left: str, right: str) -> int:
    if not row["passed"]:
        raise GateFailed(f"gate {number} failed: {what} ({left}={row[left]}, {right}={row[right]}); nothing was published")
    return int(row[left])


def _metadata_gate(meta: DataFrame) -> int:
    return _gate(C.gate_metadata_grain(meta).first(), 1, "resource_metadata must hold one row per resource_id", "total_rows", "distinct_keys")


def _links_gate(links: DataFrame) -> int:
    return _gate(C.gate_downloadlinks_grain(links).first(), 2, "resource_downloadlinks must hold one row per rdatapath_id", "total_rows", "distinct_keys")


def _full_gate(full: DataFrame, links: DataFrame) -> int:
    return _gate(C.gate_full_rowcount(full, links).first(), 3, "resource_full must have as many rows as resource_downloadlinks", "left_rows", "right_rows")


def write_checked(tables: Mapping[str, DataFrame], stage: Callable[[DataFrame, str], DataFrame], write: Callable[[DataFrame, str], DataFrame]) -> dict[str, int]:
    """Build the curated datasets, check the gates and write what holds; returns the row counts.

    ``stage`` writes the metadata somewhere readers don't look yet, ``write`` a dataset to its place. Both
    return it as read from there. The gates join the ids of files and resources alone, and the first that
    fails ends the work before ``write`` is called. Once they hold, every file has one resource at most:
    the wide rows of ``resource_full`` are joined once, and ``resource_downloadlinks`` is taken from them.
    """
    args = (tables["resources"], tables["statuses"], tables["location_prefixes"], tables["rdatapaths"])
    meta, links = stage(C.resource_metadata(*args), "resource_metadata"), C.resource_downloadlinks(*args)
    n_meta, n_links = _metadata_gate(meta), _links_gate(links)
    n_full = _full_gate(C.resource_full_over(meta, *args), links)
    write(meta, "resource_metadata")
    full = write(C.resource_full_of_unique(meta, tables["rdatapaths"]), "resource_full")
    write(C.downloadlinks_of_full(full), "resource_downloadlinks")
    return {"resource_full": n_full, "resource_downloadlinks": n_links, "resource_metadata": n_meta}


def publish_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Build, gate and write the curated datasets from in-memory tables; returns ``(dataset, rows)``.

    Only the metadata, which ``resource_full`` needs too, is kept in scratch space. Only if all gates hold
    are datasets written to ``out``, replacing older ones of the same names, and verified. They are
    complete at different times, so readers who need datasets of one publish together use a
    ``VersionedCatalog``.
    """
    staging = shared_scratch_root(spark, "staging")

    def writer(root: str) -> Callable[[DataFrame, str], DataFrame]:
        def written(df: DataFrame, name: str) -> DataFrame:
            write_table(df, root, name)
            return read_table(spark, root, name)

        return written

    try:
        with shuffles_removed(spark):
            counts = write_checked(tables, writer(staging), writer(out))
    finally:
        remove_own_folder(spark, staging)
    require(check_outputs(spark, out, CURATED_DATASETS), f"curated outputs under {out}")
    return spark.createDataFrame(list(counts.items()), "dataset string, rows bigint")


def publish_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the curated catalog from the four input datasets under ``root`` into ``out``.

    ``out`` defaults to ``root``. Fails naming every absent input, or naming the first failed
    gate (writing nothing). Returns one row per dataset with its row count.
    """
    tables = read_inputs(spark, root)
    return publish_tables(spark, tables, out or root)


def gate_outcome(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: the counts gates 1 and 2 compare and the outcome a publish would have.

    ``outcome`` is ``publishes`` or ``stops at gate N`` for the first gate that fails.
    """
    meta, links, full = build_curated(tables)
    report = C.gate_report(meta, links, full)
    first_failed = F.min(F.when(~F.col("passed"), F.col("gate")))
    row = report.agg(
        F.max(F.when(F.col("gate") == 1, F.col("measured"))).alias("g1_rows"),
        F.max(F.when(F.col("gate") == 1, F.col("expected"))).alias("g1_keys"),
        F.max(F.when(F.col("gate") == 2, F.col("measured"))).alias("g2_rows"),
        F.max(F.when(F.col("gate") == 2, F.col("expected"))).alias("g2_keys"),
        first_failed.alias("__failed"),
    )
    outcome = F.when(F.col("__failed").isNull(), F.lit("publishes")).otherwise(F.concat(F.lit("stops at gate "), F.col("__failed").cast("string")))
    return row.select("g1_rows", "g1_keys", "g2_rows", "g2_keys", outcome.alias("outcome"))


def refresh_catalog(spark: SparkSession, snapshot: str, root: str, required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """Validate a snapshot, export every table into ``root``, then publish the curated datasets.

    Stops at the first failed step. Returns ``(dataset, kind, rows)`` for the raw exports and the
    curated datasets.
    """
    require(check_snapshots(spark, [snapshot], required), f"snapshot check of {snapshot}")
    raw = export_database(spark, snapshot, root)
    curated = publish_catalog(spark, root)
    return raw.select(F.col("table_name").alias("dataset"), F.lit("raw").alias("kind"), "rows").unionByName(
        curated.select("dataset", F.lit("curated").alias("kind"), "rows")
    )


def refresh_catalogs(spark: SparkSession, targets: Sequence[tuple[str, str]], required: Sequence[str] = REQUIRED_TABLES) -> DataFrame:
    """Refresh several catalogs, each ``(snapshot path, output root)`` into its own root.

    Catalogs run one after another and independently: a failure in one leaves the others'
    outputs as they are, and is raised after all have run. Returns ``(catalog, dataset, kind,
    rows)`` with the row counts read back from each catalog's root.
    """
    import os

    from catalake.sources.tables import read_table

    roots = [r.rstrip("/") for _, r in targets]
    if len(set(roots)) != len(roots):
        raise ValueError("each catalog needs its own output root")
    frames, errors = [], []
    for path, root in targets:
        catalog = os.path.splitext(os.path.basename(path))[0]
        try:
            manifest = refresh_catalog(spark, path, root, required).collect()
        except Exception as exc:
            errors.append(f"{catalog}: {exc}")
            continue
        for r in manifest:
            frames.append(
                read_table(spark, root, r["dataset"]).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                    F.lit(catalog).alias("catalog"), F.lit(r["dataset"]).alias("dataset"), F.lit(r["kind"]).alias("kind"), "rows"
                )
            )
    if errors:
        raise CheckFailed("catalog refresh failed for " + "; ".join(errors))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
