"""The three curated catalog datasets and the grain gates that guard their publication.

``resource_metadata``       one row per resource, with decoded status and prefix and the sorted
                            set of its files' classes (``[NULL]`` for a resource without files);
``resource_downloadlinks``  one row per file, with its resource's title, description, status
                            and a never-NULL download link;
``resource_full``           one row per file, with every resource attribute, the resource's
                            class set and the file's own class and link.

Nothing is filtered, trimmed or recased. Lookups whose id matches several rows fan out, and
exact duplicate resources collapse in ``resource_metadata``; the gates measure both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalake.functions.columns import full_path
from catalake.operators.aggregates import collect_distinct
from catalake.operators.checks import check_row_counts, check_unique
from catalake.operators.joins import attach_parent, encoded_key, lookup

# The twelve resource attributes the curated datasets carry, in published column order.
RESOURCE_ATTRIBUTES = [
    "ah_id",
    "title",
    "dataprovider",
    "species",
    "taxonomyid",
    "genome",
    "description",
    "coordinate_1_based",
    "maintainer",
    "rdatadateadded",
    "rdatadateremoved",
    "preparerclass",
]

METADATA_COLUMNS = ["resource_id", *RESOURCE_ATTRIBUTES, "status", "location_prefix", "rdataclass"]
DOWNLOADLINKS_COLUMNS = [
    "rdatapath_id",
    "resource_id",
    "ah_id",
    "title",
    "description",
    "status",
    "location_prefix",
    "rdatapath",
    "full_path",
    "rdataclass",
    "dispatchclass",
]
FULL_COLUMNS = [
    "rdatapath_id",
    "resource_id",
    *RESOURCE_ATTRIBUTES,
    "status",
    "location_prefix",
    "rdataclass",
    "rdatapath",
    "full_path",
    "file_rdataclass",
    "dispatchclass",
]

CURATED_INPUTS = ["resources", "statuses", "location_prefixes", "rdatapaths"]


def decoded_resources(resources: DataFrame, statuses: DataFrame, location_prefixes: DataFrame, attributes: list[str]) -> DataFrame:
    """Resources with ``attributes`` plus their decoded ``status`` and ``location_prefix``.

    Spark broadcasts the lookup tables while they are smaller than
    ``spark.sql.autoBroadcastJoinThreshold``, so decoding then shuffles no resources.
    """
    base = resources.select("id", *attributes, "status_id", "location_prefix_id")
    with_status = lookup(base, statuses, "status_id", "id", ["status"])
    decoded = lookup(with_status, location_prefixes, "location_prefix_id", "id", ["location_prefix"])
    return decoded.drop("status_id", "location_prefix_id")


def resource_class_sets(rdatapaths: DataFrame) -> DataFrame:
    """Per non-NULL ``resource_id`` of the files: the sorted distinct classes, NULL kept."""
    files = rdatapaths.select("resource_id", "rdataclass").where(F.col("resource_id").isNotNull())
    return collect_distinct(files, ["resource_id"], "rdataclass")


def resource_metadata(resources: DataFrame, statuses: DataFrame, location_prefixes: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """One row per distinct resource (id, twelve attributes, status, prefix) with its class set.

    Classes are aggregated per ``resource_id`` on the files alone (combined map-side, so a
    resource owning a large share of all files is no hot spot) and then joined to the decoded
    resources. Wide text is therefore never repeated per file. Exact copies of a resource collapse
    after the join, where they already lie together, so wide rows are shuffled only once.
    """
    decoded = decoded_resources(resources, statuses, location_prefixes, RESOURCE_ATTRIBUTES)
    sets = resource_class_sets(rdatapaths)
    joined = decoded.withColumnRenamed("id", "resource_id").join(sets, "resource_id", "left").dropDuplicates()
    no_files = F.array(F.lit(None).cast("string"))
    return joined.select(
        "resource_id",
        *RESOURCE_ATTRIBUTES,
        "status",
        "location_prefix",
        F.coalesce(F.col("rdataclass"), no_files).alias("rdataclass"),
    )


def resource_downloadlinks(resources: DataFrame, statuses: DataFrame, location_prefixes: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """One row per file with its resource's title, description, status and download link.

    Orphan files keep their own ``resource_id`` and get NULL resource columns.
    """
    parent = link_side(resources, statuses, location_prefixes)
    files = rdatapaths.select("id", "resource_id", "rdatapath", "rdataclass", "dispatchclass")
    joined = attach_parent(files, parent, "resource_id", "id", ["ah_id", "title", "description", "status", "location_prefix"])
    return joined.select(
        F.col("id").alias("rdatapath_id"),
        "resource_id",
        "ah_id",
        "title",
        "description",
        "status",
        "location_prefix",
        "rdatapath",
        full_path("location_prefix", "rdatapath").alias("full_path"),
        "rdataclass",
        "dispatchclass",
    )


def link_side(resources: DataFrame, statuses: DataFrame, location_prefixes: DataFrame) -> DataFrame:
    """Per resource row: what a download link takes from its resource (id, ah_id, title,
    description, decoded status and prefix)."""
    decoded = decoded_resources(resources, statuses, location_prefixes, ["ah_id", "title", "description"])
    return decoded.where(F.col("id").isNotNull())


def resource_full_from_tables(resources: DataFrame, statuses: DataFrame, location_prefixes: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """``resource_full`` built straight from the four input tables with a single join on the files.

    ``resource_full`` is ``resource_downloadlinks`` joined to ``resource_metadata`` on
    ``resource_id``. Both sides of that product hang off the resource, so they are first joined
    with each other at resource size (``link rows x metadata rows`` per id, exactly the fan-out
    of the two-step join), and the files meet the result in one sort-merge join. A resource that
    owns a large share of the files is then a skewed partition of a single join, which adaptive
    execution splits; two chained joins on the same key would leave it to one task.
    """
    meta = resource_metadata(resources, statuses, location_prefixes, rdatapaths)
    return resource_full_over(meta, resources, statuses, location_prefixes, rdatapaths)


def resource_full_over(metadata: DataFrame, resources: DataFrame, statuses: DataFrame, location_prefixes: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """``resource_full`` from an already computed ``resource_metadata`` and the input tables."""
    links = link_side(resources, statuses, location_prefixes).select(
        F.col("id").alias("__rid"), F.col("location_prefix").alias("__link_prefix")
    )
    per_resource = links.join(metadata, links["__rid"] == metadata["resource_id"], "left").drop("resource_id")
    # The resource side is already hashed on the plain id; the encoded key gives it a shuffle
    # stage of its own, so adaptive execution can split a resource owning many files.
    per_resource = per_resource.withColumn("__rkey", encoded_key(F.col("__rid")))
    files = rdatapaths.select(
        F.col("id").alias("rdatapath_id"), "resource_id", "rdatapath", F.col("rdataclass").alias("file_rdataclass"), "dispatchclass"
    )
    joined = files.join(per_resource, encoded_key(files["resource_id"]) == per_resource["__rkey"], "left")
    return joined.select(
        "rdatapath_id",
        "resource_id",
        *RESOURCE_ATTRIBUTES,
        "status",
        "location_prefix",
        "rdataclass",
        "rdatapath",
        full_path("__link_prefix", "rdatapath").alias("full_path"),
        "file_rdataclass",
        "dispatchclass",
    )


def resource_full_of_unique(metadata: DataFrame, rdatapaths: DataFrame) -> DataFrame:
    """``resource_full`` where gates 1 and 2 hold.

    Each file then has one link, whose resource has one row in ``metadata`` with the same prefix. So the
    files are joined to that alone.
    """
    files = rdatapaths.select("id", "resource_id", "rdatapath", "rdataclass", "dispatchclass")
    joined = attach_parent(files, metadata.withColumnRenamed("rdataclass", "__classes"), "resource_id", "resource_id", [*RESOURCE_ATTRIBUTES, "status", "location_prefix", "__classes"])
    renamed = {
        "rdatapath_id": F.col("id"),
        "rdataclass": F.col("__classes"),
        "full_path": full_path("location_prefix", "rdatapath"),
        "file_rdataclass": F.col("rdataclass"),
    }
    return joined.select(*[renamed.get(c, F.col(c)).alias(c) for c in FULL_COLUMNS])


def downloadlinks_of_full(full: DataFrame) -> DataFrame:
    """``resource_downloadlinks`` where gates 1 and 2 hold: ``resource_full`` repeats all of its columns."""
    return full.select(*[F.col("file_rdataclass" if c == "rdataclass" else c).alias(c) for c in DOWNLOADLINKS_COLUMNS])


def resource_full_over_views_sql() -> str:
    """SQL composing ``resource_full`` from the registered views of the two other datasets.

    The resource's side is joined on a struct, which gives it a shuffle of its own: Spark can then
    split a resource that owns many files.
    """
    of_file = {"file_rdataclass": "links.rdataclass", **{c: f"links.{c}" for c in ("rdatapath_id", "resource_id", "rdatapath", "full_path", "dispatchclass")}}
    columns = ", ".join(f"{of_file.get(c, f'meta.{c}')} AS {c}" for c in FULL_COLUMNS)
    key = "CASE WHEN {0}.resource_id IS NOT NULL THEN struct({0}.resource_id AS key) END"
    return f"SELECT {columns} FROM resource_downloadlinks AS links LEFT JOIN resource_metadata AS meta ON {key.format('links')} = {key.format('meta')}"


def gate_metadata_grain(metadata: DataFrame) -> DataFrame:
    """Gate 1: one ``resource_metadata`` row per distinct non-NULL ``resource_id``."""
    return check_unique(metadata, "resource_id")


def gate_downloadlinks_grain(downloadlinks: DataFrame) -> DataFrame:
    """Gate 2: one ``resource_downloadlinks`` row per distinct non-NULL ``rdatapath_id``."""
    return check_unique(downloadlinks, "rdatapath_id")


def gate_full_rowcount(full: DataFrame, downloadlinks: DataFrame) -> DataFrame:
    """Gate 3: ``resource_full`` has as many rows as ``resource_downloadlinks``."""
    return check_row_counts(full, downloadlinks)


def gate_report(metadata: DataFrame, downloadlinks: DataFrame, full: DataFrame) -> DataFrame:
    """All three gates as rows ``(gate, dataset, measured, expected, passed)``, failed or not."""
    g1 = gate_metadata_grain(metadata).select(
        F.lit(1).alias("gate"), F.lit("resource_metadata").alias("dataset"),
        F.col("total_rows").alias("measured"), F.col("distinct_keys").alias("expected"),
    )
    g2 = gate_downloadlinks_grain(downloadlinks).select(
        F.lit(2).alias("gate"), F.lit("resource_downloadlinks").alias("dataset"),
        F.col("total_rows").alias("measured"), F.col("distinct_keys").alias("expected"),
    )
    g3 = gate_full_rowcount(full, downloadlinks).select(
        F.lit(3).alias("gate"), F.lit("resource_full").alias("dataset"),
        F.col("left_rows").alias("measured"), F.col("right_rows").alias("expected"),
    )
    return g1.unionByName(g2).unionByName(g3).withColumn("passed", F.col("measured") == F.col("expected"))
