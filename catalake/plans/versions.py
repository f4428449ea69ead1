"""Published catalogs kept as versions, which readers see whole.

A version is a list of Parquet files per curated dataset. Publishing writes new files to a folder of
their own, checks the gates on what was written, and only then adds an entry to the catalog's log.
Readers follow the log's latest entry, so they never see datasets of two versions together. Going back
to an earlier version adds an entry that names its files again.

An update rewrites only the files that hold changed rows. Datasets are written as their joins leave
them, with the rows of a resource together, so changes to few resources touch few files and wide rows
aren't shuffled again. One publisher may work on a catalog at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.plans.publish import write_checked
from catalake.sources import tables as T

ROW_IDS = {"resource_metadata": "resource_id", "resource_downloadlinks": "rdatapath_id", "resource_full": "rdatapath_id"}


def row_digest(columns: list[str]) -> Column:
    """A digest that two rows share only if all columns are equal, NULL being equal to NULL."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256))


class VersionedCatalog:
    """The curated datasets published under ``root``, in all their versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # Reading

    def _entry(self, version: int | None = None) -> dict | None:
        """The log's latest entry, of one version if given. Entries are small: file names, no rows."""
        numbers = sorted((n for n in T.file_names(self.spark, f"{self.root}/log") if n.endswith(".json")), reverse=True)
        for name in numbers:
            entry = json.loads(T.read_text(self.spark, f"{self.root}/log/{name}"))
            if version in (None, entry["version"]):
                return entry | {"number": int(name.removesuffix(".json")), "last": max(entry["last"], entry["version"])}
        return None

    def current(self) -> int | None:
        """The number of the version that readers see; None before the first publish."""
        entry = self._entry()
        return entry and entry["version"]

    def open(self, version: int | None = None) -> dict[str, DataFrame]:
        """All datasets of one version, the current one by default."""
        entry = self._entry(version)
        if entry is None:
            raise ValueError(f"no version {version or ''} is published under {self.root}")
        return {name: self._read(files) for name, files in entry["datasets"].items()}

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[T.escaped(f"{self.root}/{f}") for f in files])

    # Publishing

    def _write(self, df: DataFrame, name: str, folder: str) -> list[str]:
        """Write a dataset; returns its files, relative to the root."""
        T.write_table(df, f"{self.root}/{folder}", name)
        files = [f"{folder}/{name}.parquet/{f}" for f in T.file_names(self.spark, f"{self.root}/{folder}/{name}.parquet") if f.startswith("part-")]
        if not files or not T.holds_data(self.spark, f"{self.root}/{folder}/{name}.parquet"):
            raise OSError(f"{name} was not written under {self.root}/{folder}")
        return files

    def _append(self, version: int, datasets: Mapping[str, list[str]]) -> int:
        """Make ``datasets`` what readers see. The entry appears under its name when it is complete."""
        latest = self._entry() or {"number": 0, "last": 0}
        entry = {"version": version, "last": max(latest["last"], version), "datasets": datasets}
        T.write_text(self.spark, f"{self.root}/log/{latest['number'] + 1:09d}.json", json.dumps(entry))
        return version

    def _next_version(self) -> int:
        return (self._entry() or {"last": 0})["last"] + 1

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Publish the curated datasets of the four input tables as a new version; returns its number.

        If a gate fails, what was written is removed and readers keep the current version.
        """
        folder, files = f"data-{uuid.uuid4().hex}", {}

        def written(df: DataFrame, name: str) -> DataFrame:
            files[name] = self._write(df, name, folder)
            return self._read(files[name])

        try:
            write_checked(tables, written, lambda df, name: df if name in files else written(df, name))
        except BaseException:
            T.remove_own_folder(self.spark, f"{self.root}/{folder}")
            raise
        return self._append(self._next_version(), {name: files[name] for name in ROW_IDS})

    def restore(self, version: int) -> int:
        """Make an earlier version current again, without building or copying anything."""
        entry = self._entry(version)
        if entry is None:
            raise ValueError(f"no version {version} is published under {self.root}")
        return self._append(version, entry["datasets"])

    def update(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Bring the current version up to date with newer input tables; returns the changed rows.

        One row per ``dataset``, ``row_id`` and ``change`` (``insert``, ``update`` or ``delete``). Rows
        are compared by digests of all columns, so only ids and digests are shuffled. Files without a
        changed row stay as they are and belong to the new version too; the others are written again.
        Without any change there is no new version. If a gate fails, nothing changes.
        """
        folder, fresh, staged = f"data-{uuid.uuid4().hex}", {}, {}

        def built(df: DataFrame, name: str) -> DataFrame:
            # The links are a selection of resource_full's columns, so they needn't be written to be compared.
            if name != "resource_downloadlinks" and name not in staged:
                staged[name] = self._write(df, name, folder)
                df = self._read(staged[name])
            fresh[name] = df
            return df

        try:
            write_checked(tables, built, built)
            entry = self._entry()
            if entry is None:
                raise ValueError(f"nothing is published under {self.root} yet")
            changes = {name: T.stored(self._changes(name, entry["datasets"][name], fresh[name]), "changes") for name in ROW_IDS}
            files = dict(entry["datasets"])
            for name, changed in changes.items():
                if not changed.isEmpty():
                    files[name] = self._rewritten(name, files[name], fresh[name], staged.get(name), changed)
        except BaseException:
            T.remove_own_folder(self.spark, f"{self.root}/{folder}")
            raise
        for name in staged:
            if files[name] != staged[name]:
                T.remove_own_folder(self.spark, f"{self.root}/{folder}/{name}.parquet")
        if files != entry["datasets"]:
            self._append(self._next_version(), files)
        listed = [changed.select("dataset", "row_id", "change") for changed in changes.values()]
        return listed[0].union(listed[1]).union(listed[2])

    def _changes(self, name: str, files: list[str], fresh: DataFrame) -> DataFrame:
        """The rows that differ between the dataset's files and ``fresh``, with the file that holds them."""
        row_id, old = F.col(ROW_IDS[name]).alias("row_id"), self._read(files)
        old = old.select(row_id, F.substring(row_digest(old.columns), 1, 16).alias("old"), F.col("_metadata.file_name").alias("file"))
        both = old.join(fresh.select(row_id, F.substring(row_digest(fresh.columns), 1, 16).alias("new")), "row_id", "full")
        kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
        return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.lit(name).alias("dataset"), "row_id", kind.alias("change"), "file")

    def _rewritten(self, name: str, files: list[str], fresh: DataFrame, staged: list[str] | None, changed: DataFrame) -> list[str]:
        """The dataset's files after its changes; ``staged`` are those of ``fresh`` if it was written."""
        key, folder = ROW_IDS[name], f"data-{uuid.uuid4().hex}"
        touched = {r.file for r in changed.where("file IS NOT NULL").select("file").distinct().collect()}
        opened = [f for f in files if f.rsplit("/", 1)[1] in touched]
        if len(opened) == len(files):  # no old file stays, so no row has to be picked
            return staged or self._write(fresh, name, folder)
        rows = fresh.join(changed.where("change <> 'delete'").select(F.col("row_id").alias(key)), key, "left_semi")
        if opened:
            rows = rows.unionByName(self._read(opened).join(changed.select(F.col("row_id").alias(key)), key, "left_anti"))
        return [f for f in files if f not in opened] + self._write(rows, name, folder)
