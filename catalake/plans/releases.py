"""Releases of the catalog: a download catalog for each, and what changes from one to the next."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalake.operators.checks import CheckFailed
from catalake.operators.joins import encoded_key
from catalake.plans.curated import resource_downloadlinks
from catalake.sources.tables import holds_data, read_table, write_table

LINKS_FOLDER = "release_links"


def carried_resources(releases: DataFrame, resources: DataFrame) -> DataFrame:
    """Distinct ``(release_version, resource_id)`` of known resources; releases compare as exact text."""
    known = resources.select(F.col("id").alias("resource_id"))
    return releases.where("release_version IS NOT NULL").select("release_version", "resource_id").distinct().join(known, "resource_id", "left_semi")


def publish_releases(spark: SparkSession, tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write the download links of each release as a dataset under ``out``; returns a row per release.

    A link is written once for every release that carries its resource, all in one job: rows go to
    their release's folder, and Spark deals large releases to several tasks and gathers small ones.
    Folders are numbered, and the dataset ``releases`` maps each release's text to its ``dataset``,
    because text in a folder name would come back changed (``3.10`` as the number 3.1). A release
    that carries nothing gets an empty dataset with all columns. Returns ``release_version``,
    ``resources`` carried and ``files`` written.
    """
    names = [r[0] for r in tables["release_versions"].where("release_version IS NOT NULL").select("release_version").distinct().orderBy("release_version").collect()]
    numbers = spark.createDataFrame(list(enumerate(names)), "release_no INT, release_version STRING")
    carried = carried_resources(tables["release_versions"], tables["resources"]).join(numbers, "release_version")
    links = resource_downloadlinks(tables["resources"], tables["statuses"], tables["location_prefixes"], tables["rdatapaths"])
    # A key of its own lets Spark split a resource that owns many files.
    by_resource = carried.select(encoded_key(F.col("resource_id"), mask=2).alias("__carried"), "release_no")
    routed = links.join(by_resource, encoded_key(links["resource_id"], mask=2) == by_resource["__carried"]).drop("__carried")
    root = f"{out.rstrip('/')}/{LINKS_FOLDER}"
    routed.hint("rebalance", "release_no").write.mode("overwrite").partitionBy("release_no").parquet(root)

    written = spark.read.schema(routed.schema).parquet(root).groupBy("release_no").agg(F.count("*").alias("files"))
    files = {r.release_no: r.files for r in written.collect()}
    for number in range(len(names)):
        if number not in files:
            spark.createDataFrame([], links.schema).write.mode("overwrite").parquet(f"{root}/release_no={number}")
    failed = [name for number, name in enumerate(names) if not holds_data(spark, f"{root}/release_no={number}")]
    if failed:
        raise CheckFailed(f"releases without a written dataset under {root}: {', '.join(failed)}")

    resources = carried.groupBy("release_no").agg(F.count("*").alias("resources"))
    counted = spark.createDataFrame([(i, name, files.get(i, 0), f"{LINKS_FOLDER}/release_no={i}") for i, name in enumerate(names)], "release_no INT, release_version STRING, files BIGINT, dataset STRING")
    report = counted.join(resources, "release_no", "left").select("release_version", F.coalesce("resources", F.lit(0)).cast("bigint").alias("resources"), "files", "dataset")
    write_table(report, out, "releases")
    return read_table(spark, out, "releases").select("release_version", "resources", "files")


def read_release(spark: SparkSession, out: str, release_version: str) -> DataFrame:
    """The download links published for one release, named by its exact text."""
    found = read_table(spark, out, "releases").where(F.col("release_version") == F.lit(release_version)).first()
    if found is None:
        raise ValueError(f"no release {release_version!r} is published under {out}")
    return spark.read.parquet(f"{out.rstrip('/')}/{found.dataset}")


def _number(version: Column, part: int) -> Column:
    """Orders digits of any length like the numbers they stand for."""
    digits = F.regexp_replace(F.split_part(version, F.lit("."), F.lit(part)), "^0+(?=.)", "")
    return F.struct(F.char_length(digits), digits)


def release_changes(releases: DataFrame, resources: DataFrame) -> DataFrame:
    """The resources that each release adds or drops against the one before it.

    Releases are those named by two numbers with a dot between them, in the order of these numbers, so
    3.9 comes before 3.10. A release that carries nothing keeps its place. Each carried resource counts
    for its release and, as what was there before, for the next one; grouping these tells the changes.
    """
    numbered = releases.where(F.col("release_version").rlike(r"^[0-9]+\.[0-9]+\z"))
    version = F.col("release_version")
    in_order = Window.orderBy(_number(version, 1), _number(version, 2), version)  # one row per release
    order = numbered.select("release_version").distinct().select("release_version", F.lag("release_version").over(in_order).alias("previous_version"), F.lead("release_version").over(in_order).alias("next_version"))
    carried = carried_resources(numbered, resources)
    now = carried.select("release_version", "resource_id", F.lit(1).alias("now"), F.lit(0).alias("before"))
    after = carried.join(order, "release_version").where("next_version IS NOT NULL").select("next_version", "resource_id", F.lit(0), F.lit(1))
    changed = now.union(after).groupBy("release_version", "resource_id").agg(F.max("now").alias("now"), F.max("before").alias("before")).where("now <> before")
    titled = changed.join(resources.select(F.col("id").alias("resource_id"), "title"), "resource_id").join(order, "release_version")
    return titled.select("release_version", "resource_id", "previous_version", F.when(F.col("now") == 1, "added").otherwise("dropped").alias("change"), "title")
