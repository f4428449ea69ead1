"""Curated outputs maintained while file rows arrive as a stream.

``stream_download_links`` joins each micro-batch of file rows to the static resources and lookup
tables and appends download links to a Parquet sink; the file sink's commit log and the query
checkpoint make a restart resume from the last completed batch without losing or repeating rows.

``stream_class_sets`` keeps each resource's class set and file count in Spark's state store. Every
micro-batch emits only the resources it changed; they are written to a changelog partitioned by
batch id (rewriting a replayed batch replaces its own partition), and the current state is the
latest changelog row per resource. Every so many batches the state is written out whole; readers begin
with the latest such state, so reading costs as much as the state and not as much as its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalake.operators.aggregates import distinct_sorted_values
from catalake.plans.curated import resource_downloadlinks
from catalake.sources.tables import file_names, path_exists

COMPACT_EVERY = 20
STATES = "_states"
"""The folder of whole states in a changelog; Spark's readers pass over names with an underscore."""

FILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rdatapath", T.StringType()),
        T.StructField("rdataclass", T.StringType()),
        T.StructField("resource_id", T.LongType()),
        T.StructField("dispatchclass", T.StringType()),
    ]
)


def file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType = FILE_SCHEMA,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """File rows read as a stream from the Parquet files arriving in the folder ``source``.

    ``file_glob`` keeps only matching file names, so a single-file dataset can be streamed from
    the folder that holds it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def dataset_stream(spark: SparkSession, root: str, name: str, schema: T.StructType = FILE_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the dataset ``<root>/<name>.parquet``, whether a folder of part files or one file."""
    from catalake.sources.tables import _jvm_path, dataset_path

    path = dataset_path(root, name)
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return file_stream(spark, path, schema, max_files_per_trigger)
    return file_stream(spark, root, schema, max_files_per_trigger, file_glob=f"{name}.parquet")


def stream_download_links(
    files: DataFrame,
    resources: DataFrame,
    statuses: DataFrame,
    location_prefixes: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the download-links stream; returns the ``StreamingQuery``.

    With ``available_now`` the query consumes what has arrived and stops.
    """
    links = resource_downloadlinks(resources, statuses, location_prefixes, files)
    writer = links.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def class_set_updates(files: DataFrame) -> DataFrame:
    """Stateful aggregation: per non-NULL ``resource_id``, sorted distinct classes and file count."""
    return (
        files.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id")
        .agg(distinct_sorted_values("rdataclass").alias("rdataclass"), F.count(F.lit(1)).cast("bigint").alias("n_files"))
    )


def stream_class_sets(files: DataFrame, changelog: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the class-set stream writing changed resources to ``changelog``; returns the query.

    After every ``compact_every`` batches the whole state is written as well.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changelog)
        )
        if (batch_id + 1) % compact_every == 0:
            state = current_class_sets(batch.sparkSession, changelog, before=batch_id)
            state.write.mode("overwrite").parquet(f"{changelog}/{STATES}/{batch_id}")

    writer = class_set_updates(files).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_class_sets(spark: SparkSession, changelog: str, before: int | None = None) -> DataFrame:
    """The latest state per resource from a class-set changelog.

    Reads the last complete state and the batches after it. ``before`` passes over the states of that
    batch and later ones.
    """
    written = [int(n) for n in file_names(spark, f"{changelog}/{STATES}") if path_exists(spark, f"{changelog}/{STATES}/{n}/_SUCCESS")]
    base = max((n for n in written if before is None or n < before), default=-1)
    batches = [n for n in file_names(spark, changelog) if n.startswith("batch_id=") and int(n.removeprefix("batch_id=")) > base]
    columns = "resource_id BIGINT, rdataclass ARRAY<STRING>, n_files BIGINT"
    log = spark.createDataFrame([], f"{columns}, batch_id BIGINT")
    if batches:
        log = spark.read.schema(f"{columns}, batch_id BIGINT").option("basePath", changelog).parquet(*[f"{changelog}/{n}" for n in batches])
    if base >= 0:
        log = log.unionByName(spark.read.schema(columns).parquet(f"{changelog}/{STATES}/{base}").withColumn("batch_id", F.lit(base).cast("bigint")))
    latest = log.groupBy("resource_id").agg(F.max_by(F.struct("rdataclass", "n_files"), F.col("batch_id")).alias("s"))
    return latest.select("resource_id", "s.rdataclass", "s.n_files")
