"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch of documents is reduced to one
row per digest, anti-joined with the index by a sort-merge join that reads the index bucket by
bucket without shuffling it, and what is new is appended. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.llm.scratch import Scratch

BUCKETS = 64


def normalized(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty.

    ``lower`` would also change letters beyond A-Z, so it serves texts of one-byte characters only.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


class DigestIndex:
    """Digests of all texts seen so far, kept at ``path`` in a folder that all executors share.

    Opening the same path again, also in a later session, continues the same index. The number of
    buckets is fixed when the index is first made.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, keep_row BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def append_new(self, groups: DataFrame) -> None:
        """Add the rows of ``groups`` (one per digest) whose digest the index doesn't hold."""
        known = self.spark.table(self.table).select("digest")
        fresh = groups.join(known.hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").select("digest", "keep_id", "keep_row", "batch").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """All entries, read as plain files so that a join may split a digest with many documents."""
        return self.spark.read.schema("digest BINARY, keep_id BIGINT, keep_row BIGINT, batch STRING").parquet(self.path)


def mark_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Register a batch of documents and tell which of them stay.

    Texts are equal when they are identical after lower-casing A-Z; null equals empty. Of equal
    texts in the batch, the row with the largest id stays, unless an earlier batch brought the text
    already: then none stays. Rows that repeat both id and text count as copies too, so exactly one
    stays; a null id is smaller than any other. Returns one row per input row: the id, ``keep_id``
    (id of the row that stays, from whichever batch), ``group_size`` (equal texts in this batch),
    ``kept`` and ``text_sha256`` (hex). An empty batch gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "digests")
    batch = scratch.root.rsplit("/", 1)[-1]
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.unhex(F.sha2(normalized(F.col(f"`{text_col}`")), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = scratch.stored(rows, "rows")

    groups = rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("keep"), F.count("*").alias("group_size"))
    groups = groups.select("digest", "group_size", F.col("keep.id").alias("keep_id"), F.col("keep.row").alias("keep_row"), F.lit(batch).alias("batch"))
    groups = scratch.stored(groups, "groups")
    index.append_new(groups)

    stays = groups.select("digest", "group_size").join(index.entries(), "digest")
    # Sizes of this batch's groups and the index meet first, then the rows: a digest of many rows can be split there.
    stays = stays.select(F.hex("digest").alias("stays_sha256"), "group_size", "keep_id", "keep_row", "batch")
    rows = rows.withColumn("text_sha256", F.hex("digest"))
    return rows.join(stays, rows.text_sha256 == stays.stays_sha256).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("batch") == batch) & (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower("text_sha256").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`mark_copies` keeps, with all their columns.

    Rows are found again by id and digest together, so a text with many copies is spread over tasks.
    """
    kept = mark_copies(docs, index, id_col, text_col).where("kept").select(F.col(f"`{id_col}`").alias("__id"), F.col("text_sha256").alias("__digest"))
    digest = F.sha2(normalized(F.col(f"`{text_col}`")), 256)
    found = docs.withColumn("__row_digest", digest).join(kept, (F.col("__row_digest") == F.col("__digest")) & F.col(f"`{id_col}`").cast("long").eqNullSafe(F.col("__id")))
    return found.dropDuplicates(["__digest", "__id"]).select(*[F.col(f"`{c}`") for c in docs.columns])
