"""Profiles of the catalog's side tables: release versions, input source types and tags.

They describe the raw values before any cleaning, so a curator can see what a cleaning rule would
merge or split. Each profile groups map-side first: a resource or a value holding a large share of
the rows collapses to one partial row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalake.operators.aggregates import distinct_sorted_values


def resource_release_versions(resources: DataFrame, releases: DataFrame) -> DataFrame:
    """One row per distinct resource id: its release versions and the release rows naming it.

    ``release_versions`` holds the distinct versions compared as text (``"3.9"`` sorts after
    ``"3.14"``), ascending with a NULL version kept and last; a resource no release row names gets
    an empty list and 0 rows. Release rows with a NULL or dangling ``resource_id`` name no resource
    and are left out. Versions are aggregated per resource before they meet the resources, so the
    join is one-to-one whatever the number of releases of one resource.
    """
    sets = (
        releases.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id")
        .agg(
            distinct_sorted_values("release_version").alias("release_versions"),
            F.count(F.lit(1)).alias("n_release_rows"),
        )
    )
    ids = resources.select(F.col("id").alias("resource_id")).distinct()
    return ids.join(sets, "resource_id", "left").select(
        "resource_id",
        F.coalesce(F.col("release_versions"), F.array().cast("array<string>")).alias("release_versions"),
        F.coalesce(F.col("n_release_rows"), F.lit(0)).cast("bigint").alias("n_release_rows"),
    )


def source_type_profile(sources: DataFrame, column: str = "sourcetype") -> DataFrame:
    """Per value of ``column`` exactly as stored (NULL is a value): rows and distinct resources,
    next to the value trimmed of spaces and lower-cased, the rows of that normalized value and how
    many stored variants share it.

    Stored values are counted in one aggregation; the normalized totals are a window over those
    counts, which hold one row per distinct stored value, not over the source rows.
    """
    stored = sources.groupBy(F.col(column).alias(column)).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.col("resource_id")).cast("bigint").alias("resources"),
    )
    normalized = f"normalized_{column}"
    by_normalized = Window.partitionBy(normalized)
    return stored.withColumn(normalized, F.lower(F.trim(F.col(column)))).select(
        column,
        normalized,
        "rows",
        "resources",
        F.sum("rows").over(by_normalized).cast("bigint").alias("normalized_rows"),
        F.count(F.lit(1)).over(by_normalized).cast("bigint").alias("variants"),
    )


def tag_frequencies(tags: DataFrame, column: str = "tag") -> DataFrame:
    """Per value of ``column`` as stored (NULL is a value): rows with exact repeated rows counted
    once, rows as stored, and distinct non-NULL resources.

    Rows are first grouped on every column (exact copies fold together, NULL equal to NULL), then
    per tag; a tag carried by a third of all rows is reduced map-side in both steps.
    """
    copies = tags.groupBy(*tags.columns).agg(F.count(F.lit(1)).alias("__copies"))
    return copies.groupBy(column).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("__copies").cast("bigint").alias("stored_rows"),
        F.count_distinct(F.col("resource_id")).cast("bigint").alias("resources"),
    )


def resource_source_summary(resources: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per distinct resource id: what it was built from.

    ``n_sources`` counts the input_sources rows naming it, ``total_sourcesize`` sums their known
    sizes (NULL when none is known), ``latest_source_modified`` is the latest known modification
    time, and ``sourcetypes`` lists the distinct types as stored, ascending with NULL kept and last.
    A resource without sources gets 0, NULL, NULL and an empty list. Sources are aggregated per
    resource before they meet the resources, so the join is one-to-one.
    """
    per_resource = (
        sources.where(F.col("resource_id").isNotNull())
        .groupBy("resource_id")
        .agg(
            F.count(F.lit(1)).alias("n_sources"),
            F.sum("sourcesize").alias("total_sourcesize"),
            F.max("sourcelastmodifieddate").alias("latest_source_modified"),
            distinct_sorted_values("sourcetype").alias("sourcetypes"),
        )
    )
    ids = resources.select(F.col("id").alias("resource_id")).distinct()
    return ids.join(per_resource, "resource_id", "left").select(
        "resource_id",
        F.coalesce(F.col("n_sources"), F.lit(0)).cast("bigint").alias("n_sources"),
        F.col("total_sourcesize").cast("bigint").alias("total_sourcesize"),
        "latest_source_modified",
        F.coalesce(F.col("sourcetypes"), F.array().cast("array<string>")).alias("sourcetypes"),
    )


def resource_tag_sets(resources: DataFrame, tags: DataFrame) -> DataFrame:
    """Per resource row: its distinct tags as stored, and its tag rows with exact copies counted once.

    Tags are sorted ascending with NULL kept and last; a resource without tag rows gets an empty list
    and 0. Tags are aggregated per resource before they meet the resources.
    """
    rows = tags.where(F.col("resource_id").isNotNull()).distinct()
    sets = rows.groupBy("resource_id").agg(distinct_sorted_values("tag").alias("tags"), F.count("*").alias("tag_rows"))
    return resources.select(F.col("id").alias("resource_id")).join(sets, "resource_id", "left").select(
        "resource_id", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"), F.coalesce("tag_rows", F.lit(0)).cast("bigint").alias("tag_rows")
    )
