"""Intermediate tables of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalake.sources.tables import shared_scratch_root

# Shuffle files go once a table is written, and Python gets long texts in batches of a few megabytes.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


class Scratch:
    """Tables in a new folder under ``spark.checkpoint.dir``.

    A stored table cuts the lineage: a lost executor costs the work since the last one. Its shuffle
    files are removed as soon as it is written, so a job of many steps needs the disk of the largest.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root = spark, shared_scratch_root(spark, label)

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the table ``name`` and return it as read from there."""
        before = {key: self.spark.conf.get(key) for key in _SETTINGS}
        for key, value in _SETTINGS.items():
            self.spark.conf.set(key, value)
        try:
            df.write.parquet(f"{self.root}/{name}")
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")
