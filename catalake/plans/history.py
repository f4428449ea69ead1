"""The history of every resource, built from successive snapshots of the catalog.

A snapshot shows the catalog of one day. The history keeps each state of a resource once, with the
period in which the snapshots showed it. It only grows: taking in snapshots writes the states that
begin and the dates of those that end, and earlier snapshots are never read again.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.plans.versions import row_digest
from catalake.sources import tables as T

_LAST = -1  # the place of the last snapshot taken in before; new ones count from 0


class ResourceHistory:
    """The history kept under ``root``. One writer may work on it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _entry(self) -> dict:
        """The log's latest entry: the last snapshot's date and the folders written so far."""
        names = [n for n in T.file_names(self.spark, f"{self.root}/log") if n.endswith(".json")]
        return json.loads(T.read_text(self.spark, f"{self.root}/log/{max(names)}")) if names else {"through": None, "folders": []}

    def _read(self, folders: list[str], name: str) -> DataFrame:
        return self.spark.read.parquet(*[T.escaped(f"{self.root}/{folder}/{name}.parquet") for folder in folders])

    def through(self) -> dt.date | None:
        """The date of the last snapshot taken in; None for a new history."""
        last = self._entry()["through"]
        return last and dt.date.fromisoformat(last)

    def periods(self) -> DataFrame:
        """All states: the snapshots' columns, ``valid_from`` (the first snapshot that shows the state) and
        ``valid_to`` (the first one after it that doesn't, NULL while it lasts)."""
        folders = self._entry()["folders"]
        if not folders:
            raise ValueError(f"no snapshot was taken in under {self.root} yet")
        return self._read(folders, "begun").join(self._read(folders, "ended"), ["digest", "valid_from"], "left").drop("digest")

    def take_in(self, snapshots: Mapping[dt.date, DataFrame]) -> None:
        """Add later snapshots, one or many; the outcome is the same either way.

        A state lasts while successive snapshots hold an equal row, NULL being equal to NULL. A
        resource that vanishes and returns unchanged gets a second period, and exact copies of a row
        count once. Every snapshot has the same columns, ``resource_id`` among them, and is computed once.
        If writing fails, the history stays as it was.
        """
        entry, dates = self._entry(), sorted(snapshots)
        if not dates:
            return
        if entry["through"] and dates[0].isoformat() <= entry["through"]:
            raise ValueError(f"the snapshot of {dates[0]} is not later than the last one taken in, of {entry['through']}")

        frames, columns = [snapshots[date] for date in dates], snapshots[dates[0]].columns
        rows = [df.select("resource_id", row_digest(columns).alias("digest"), F.lit(i).alias("place"), F.lit(None).cast("date").alias("since"), F.struct(*columns).alias("row")) for i, df in enumerate(frames)]
        shown = reduce(DataFrame.union, rows)
        if entry["folders"]:
            ended = self._read(entry["folders"], "ended").select("digest", "valid_from")
            lasting = self._read(entry["folders"], "begun").select("resource_id", "digest", "valid_from").join(ended, ["digest", "valid_from"], "left_anti")
            shown = shown.union(lasting.select("resource_id", "digest", F.lit(_LAST), F.col("valid_from"), F.lit(None)))

        # A period begins at a place without the one before it, and ends at the first place missing after it.
        # Snapshots whose rows lie together by resource, as joins leave them, are grouped without another shuffle.
        places = shown.groupBy("resource_id", "digest").agg(F.array_sort(F.collect_set("place")).alias("places"), F.max("since").alias("since"), F.first("row", ignorenulls=True).alias("row"))
        begins = F.filter("places", lambda i: ~F.array_contains("places", i - 1))
        ends = F.filter(F.transform("places", lambda i: i + 1), lambda i: ~F.array_contains("places", i))
        periods = F.filter(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda run: (run["begin"] != _LAST) | (run["end"] < len(dates)))
        states = T.stored(places.select("digest", "since", periods.alias("runs"), "row").where(F.size("runs") > 0), "states")
        day = F.array(*map(F.lit, dates))
        valid_from = F.when(F.col("run.begin") == _LAST, F.col("since")).otherwise(F.get(day, F.col("run.begin")))
        runs = states.select("*", F.explode("runs").alias("run")).select("digest", "row", F.col("run.begin").alias("place"), valid_from.alias("valid_from"), F.get(day, F.col("run.end")).alias("valid_to"))
        begun = runs.where(F.col("place") != _LAST).select("row.*", "digest", "valid_from")
        folder = f"data-{uuid.uuid4().hex}"
        try:
            T.write_table(begun, f"{self.root}/{folder}", "begun")
            T.write_table(runs.where("valid_to IS NOT NULL").select("digest", "valid_from", "valid_to"), f"{self.root}/{folder}", "ended")
        except BaseException:
            T.remove_own_folder(self.spark, f"{self.root}/{folder}")
            raise
        latest = {"through": dates[-1].isoformat(), "folders": [*entry["folders"], folder]}
        T.write_text(self.spark, f"{self.root}/log/{len(latest['folders']):09d}.json", json.dumps(latest))
