"""Catalog jobs: each takes a SparkSession and the root folder holding the raw catalog tables
(``<root>/<name>.parquet``) and returns the job's result as a DataFrame.

Jobs that publish write into a fresh folder under the cluster's shared ``spark.checkpoint.dir``;
their results are read back from there, so they stay valid after the job returns.
"""

from __future__ import annotations

import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalake.operators import checks as Q
from catalake.operators import aggregates as G
from catalake.operators.joins import attach_parent, attach_summary, expand_children, lookup
from catalake.plans import audits as A
from catalake.plans import curated as C
from catalake.plans import findings as N
from catalake.plans import profiles as P
from catalake.plans import releases as L
from catalake.plans import search as X
from catalake.plans.cleaning import publish_cleaned
from catalake.plans.publish import CURATED_DATASETS, build_curated, publish_catalog, read_inputs
from catalake.sources.snapshots import check_outputs
from catalake.sources.tables import read_table, register_views, shared_scratch_root, stored
from catalake.functions.columns import full_path
from catalake.streaming import files as S


SQL_DIR = pathlib.Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over the raw tables as named views."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in A.RAW_TABLES}


def _curated(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return build_curated(read_inputs(spark, root))


def _args(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    t = read_inputs(spark, root)
    return t["resources"], t["statuses"], t["location_prefixes"], t["rdatapaths"]


# Curated datasets


def resource_metadata(spark: SparkSession, root: str) -> DataFrame:
    """One row per resource with decoded status, prefix and its files' class set."""
    return C.resource_metadata(*_args(spark, root))


def resource_downloadlinks(spark: SparkSession, root: str) -> DataFrame:
    """One row per file with its resource's title, description, status and download link."""
    return C.resource_downloadlinks(*_args(spark, root))


def resource_full(spark: SparkSession, root: str) -> DataFrame:
    """One row per file with every resource attribute, the class set and the file's own class."""
    return C.resource_full_from_tables(*_args(spark, root))


def resource_full_from_views(spark: SparkSession, root: str) -> DataFrame:
    """``resource_full`` composed by SQL over the registered curated views."""
    meta, links, _ = _curated(spark, root)
    register_views({"resource_metadata": meta, "resource_downloadlinks": links})
    return spark.sql(C.resource_full_over_views_sql())


# Building blocks of the curated datasets


def status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each resource's status id decoded into its status name; unmatched ids give NULL."""
    r = read_table(spark, root, "resources").select(F.col("id").alias("resource_id"), "status_id")
    return lookup(r, read_table(spark, root, "statuses"), "status_id", "id", ["status"])


def location_prefix_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each resource's location prefix id decoded into the prefix URL, exactly as stored."""
    r = read_table(spark, root, "resources").select(F.col("id").alias("resource_id"), "location_prefix_id")
    return lookup(r, read_table(spark, root, "location_prefixes"), "location_prefix_id", "id", ["location_prefix"])


def resource_files_expand(spark: SparkSession, root: str) -> DataFrame:
    """One row per (resource, file); a resource without files is one NULL-padded row."""
    r = read_table(spark, root, "resources").select(F.col("id").alias("resource_id"))
    f = read_table(spark, root, "rdatapaths")
    return expand_children(r, f, "resource_id", "resource_id", {"id": "rdatapath_id", "rdatapath": "rdatapath", "rdataclass": "rdataclass"})


def file_parent_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each file with its resource's attributes; orphan files keep NULL resource columns."""
    f = read_table(spark, root, "rdatapaths").select(F.col("id").alias("rdatapath_id"), "resource_id")
    r = read_table(spark, root, "resources")
    return attach_parent(f, r, "resource_id", "id", ["ah_id", "title", "status_id", "location_prefix_id"])


def resource_class_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per resource id of the files: the sorted distinct classes (NULL kept) and the file count."""
    return G.class_sets(read_table(spark, root, "rdatapaths"))


def file_class_summary_attach(spark: SparkSession, root: str) -> DataFrame:
    """Each file with its resource's full class set; files without a resource get NULL."""
    files = read_table(spark, root, "rdatapaths")
    summary = C.resource_class_sets(files)
    detail = files.select(F.col("id").alias("rdatapath_id"), "resource_id", F.col("rdataclass").alias("file_rdataclass"))
    return attach_summary(detail, summary, "resource_id", ["rdataclass"])


def file_full_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each file's never-NULL download link from its resource's prefix and its relative path."""
    files = read_table(spark, root, "rdatapaths").select(F.col("id").alias("rdatapath_id"), "resource_id", "rdatapath")
    prefixes = lookup(
        read_table(spark, root, "resources").select("id", "location_prefix_id"),
        read_table(spark, root, "location_prefixes"),
        "location_prefix_id",
        "id",
        ["location_prefix"],
    )
    joined = attach_parent(files, prefixes, "resource_id", "id", ["location_prefix"])
    return joined.select("rdatapath_id", "location_prefix", "rdatapath", full_path("location_prefix", "rdatapath").alias("full_path"))


def file_columns_rename(spark: SparkSession, root: str) -> DataFrame:
    """File columns selected, ordered and renamed to the curated names."""
    f = read_table(spark, root, "rdatapaths")
    return f.select(F.col("id").alias("rdatapath_id"), "resource_id", "rdatapath", F.col("rdataclass").alias("file_rdataclass"), "dispatchclass")


def files_of_class(spark: SparkSession, root: str, rdataclass: str = "GRanges") -> DataFrame:
    """File rows whose class equals ``rdataclass`` exactly; NULL classes never match."""
    return read_table(spark, root, "rdatapaths").where(F.col("rdataclass") == F.lit(rdataclass))


def files_without_path(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose relative path is NULL (an empty path is not NULL)."""
    return read_table(spark, root, "rdatapaths").where(F.col("rdatapath").isNull())


def links_of_status(spark: SparkSession, root: str, status: str = "Removed") -> DataFrame:
    """Download links of every file whose resource's decoded status equals ``status`` exactly."""
    return C.resource_downloadlinks(*_args(spark, root)).where(F.col("status") == F.lit(status))


# Referential audits


def resources_without_files(spark: SparkSession, root: str) -> DataFrame:
    """Resources that no file row points at."""
    return A.resources_without_files(read_table(spark, root, "resources"), read_table(spark, root, "rdatapaths"))


def orphan_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose resource id is NULL or matches no resource."""
    return A.orphan_files(read_table(spark, root, "rdatapaths"), read_table(spark, root, "resources"))


def dangling_status_refs(spark: SparkSession, root: str) -> DataFrame:
    """Status ids used by resources that no status row defines, with their resource counts."""
    return A.dangling_values(read_table(spark, root, "resources"), "status_id", read_table(spark, root, "statuses"))


def dangling_prefix_refs(spark: SparkSession, root: str) -> DataFrame:
    """Location prefix ids used by resources that no prefix row defines, with resource counts."""
    return A.dangling_values(read_table(spark, root, "resources"), "location_prefix_id", read_table(spark, root, "location_prefixes"))


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Per reference column: rows, NULL references, dangling references and dangling values."""
    return A.dangling_reference_report(_raw(spark, root))


def null_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Per reference column: NULL count; dangling non-NULL references pass."""
    return A.null_reference_report(_raw(spark, root))


# Profiles of the raw tables


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of every raw catalog table."""
    return A.table_row_counts(_raw(spark, root))


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per resources column: the row count and the exact distinct non-NULL count."""
    return G.distinct_value_counts(read_table(spark, root, "resources"))


def raw_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, NULL ids, distinct ids, uniqueness and non-emptiness of ``id``."""
    return A.raw_key_audit(_raw(spark, root))


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows in any raw table, with their number of copies."""
    return A.repeated_rows_report(_raw(spark, root))


def missing_value_check(spark: SparkSession, root: str) -> DataFrame:
    """Per resources column: missing values (NULL, or NaN in float columns) and pass/fail."""
    return Q.check_no_missing(read_table(spark, root, "resources"))


def dataset_nonempty_check(spark: SparkSession, root: str) -> DataFrame:
    """Non-emptiness of every raw table and of the statuses named 'Unknown'."""
    t = _raw(spark, root)
    inputs = dict(t)
    inputs["statuses_unknown"] = t["statuses"].where(F.col("status") == "Unknown")
    return A.nonempty_report(inputs)


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether ``id`` identifies the rows of tags."""
    return Q.check_unique(read_table(spark, root, "tags"), "id")


def row_count_match(spark: SparkSession, root: str) -> DataFrame:
    """Whether rdatapaths and resource_full have the same number of rows."""
    args = _args(spark, root)
    return Q.check_row_counts(args[3], C.resource_full_from_tables(*args))


def nonzero_result_check(spark: SparkSession, root: str) -> DataFrame:
    """Non-zero check of coordinate_1_based over all resources and over those removed before added."""
    r = read_table(spark, root, "resources")
    variants = {
        "all": r,
        "removed": r.where(F.col("rdatadateremoved") < F.col("rdatadateadded")),
    }
    frames = [Q.check_nonzero(df.select("coordinate_1_based")).select(F.lit(v).alias("variant"), "*") for v, df in variants.items()]
    return frames[0].unionByName(frames[1])


def table_equality_check(spark: SparkSession, root: str) -> DataFrame:
    """tags compared as a multiset with tags keeping each distinct row once."""
    tags = read_table(spark, root, "tags")
    return Q.check_equal(tags, tags.distinct())


def resource_release_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: its distinct release versions as text (sorted, NULL kept) and release rows."""
    return P.resource_release_versions(read_table(spark, root, "resources"), read_table(spark, root, "release_versions"))


def source_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """input_sources counted by source type as stored and after trimming and lower-casing."""
    return P.source_type_profile(read_table(spark, root, "input_sources"))


def resource_source_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: its input sources' count, total known size, latest change and types."""
    return P.resource_source_summary(read_table(spark, root, "resources"), read_table(spark, root, "input_sources"))


def tag_frequency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tag as stored: rows with exact copies counted once, stored rows and resources."""
    return P.tag_frequencies(read_table(spark, root, "tags"))


def resource_tag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per resource: its distinct tags as stored and its tag rows, exact copies counted once."""
    return P.resource_tag_sets(read_table(spark, root, "resources"), read_table(spark, root, "tags"))


# Reports for curators


def resource_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Resources removed before they were added, or dated earlier than one before them in their batch."""
    return N.date_anomalies(read_table(spark, root, "resources"))


def source_host_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Per upstream host: its URLs, the resources that depend on it, and those that have no other host."""
    return N.host_dependencies(read_table(spark, root, "resources"), read_table(spark, root, "input_sources"))


def unusable_download_links(spark: SparkSession, root: str) -> DataFrame:
    """Files whose download link lacks a part or is shared with other files."""
    return N.unusable_links(C.resource_downloadlinks(*_args(spark, root)))


def taxonomy_repair(spark: SparkSession, root: str) -> DataFrame:
    """Resources with a missing or unusual species or taxonomy id, and the usual value."""
    return N.taxonomy_repairs(read_table(spark, root, "resources"))


def resource_rebuild_plan(spark: SparkSession, root: str) -> DataFrame:
    """Resources whose sources changed after they were added, and what a rebuild involves."""
    return N.rebuild_plan(*[read_table(spark, root, n) for n in ("resources", "input_sources", "recipes", "rdatapaths")])


def newest_genome_files(spark: SparkSession, root: str) -> DataFrame:
    """Download links of the newest public resource for every genome and class of data."""
    return N.newest_files(C.resource_full_from_tables(*_args(spark, root)))


def release_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The resources that each release adds and drops against the release before it."""
    return L.release_changes(read_table(spark, root, "release_versions"), read_table(spark, root, "resources"))


def catalog_search_index(spark: SparkSession, root: str) -> DataFrame:
    """The keyword index of the catalog, written to a fresh shared folder and read back."""
    path = f"{shared_scratch_root(spark, 'search')}/index"
    X.write_index(X.search_index(read_table(spark, root, "resources"), read_table(spark, root, "tags")), path)
    return spark.read.parquet(path)


# Curated audits and gates


def curated_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per resource_full column, with arrays holding a NULL element counted apart."""
    return A.null_profile(C.resource_full_from_tables(*_args(spark, root)))


def downloadlinks_full_consistency(spark: SparkSession, root: str) -> DataFrame:
    """resource_full repeats resource_downloadlinks exactly on their shared columns."""
    _, links, full = _curated(spark, root)
    return A.downloadlinks_full_consistency(links, full)


def metadata_full_consistency(spark: SparkSession, root: str) -> DataFrame:
    """resource_full rows carry exactly their resource's metadata."""
    meta, _, full = _curated(spark, root)
    return A.metadata_full_consistency(meta, full)


def metadata_grain_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate 1 on the given tables."""
    return C.gate_metadata_grain(C.resource_metadata(*_args(spark, root)))


def downloadlinks_grain_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate 2 on the given tables."""
    return C.gate_downloadlinks_grain(C.resource_downloadlinks(*_args(spark, root)))


def full_rowcount_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate 3 on the given tables."""
    _, links, full = _curated(spark, root)
    return C.gate_full_rowcount(full, links)


def publish_gate_report(spark: SparkSession, root: str) -> DataFrame:
    """All three publish gates with the counts they compare."""
    meta, links, full = _curated(spark, root)
    return C.gate_report(meta, links, full)


# Reading, writing and publishing


def raw_table_read(spark: SparkSession, root: str, name: str = "input_sources") -> DataFrame:
    """One exported table read back by name."""
    return read_table(spark, root, name)


def catalog_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the curated catalog from ``root`` into a fresh shared folder; row-count manifest."""
    out = shared_scratch_root(spark, "publish")
    return publish_catalog(spark, root, out)


def catalog_clean_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish a cleaned copy of the raw tables into a fresh shared folder; what was cleaned, per table."""
    return publish_cleaned(spark, _raw(spark, root), shared_scratch_root(spark, "cleaned"))


def release_catalog_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the download links of every release as a dataset of its own into a fresh shared folder."""
    tables = read_inputs(spark, root, [*C.CURATED_INPUTS, "release_versions"])
    return L.publish_releases(spark, tables, shared_scratch_root(spark, "releases"))


def curated_outputs_check(spark: SparkSession, root: str) -> DataFrame:
    """Publish, then confirm each curated dataset exists with a non-zero byte size."""
    out = shared_scratch_root(spark, "publish")
    publish_catalog(spark, root, out)
    return check_outputs(spark, out, CURATED_DATASETS)


def written_output_readback(spark: SparkSession, root: str) -> DataFrame:
    """Publish, read the datasets back and compare them with the same datasets built in memory."""
    out = shared_scratch_root(spark, "publish")
    publish_catalog(spark, root, out)
    meta, links, full = _curated(spark, root)
    built = {"resource_full": full, "resource_downloadlinks": links, "resource_metadata": meta}
    frames = []
    for name in CURATED_DATASETS:
        back = read_table(spark, out, name)
        same = Q.same_schema(back, built[name])
        diff = Q.multiset_difference(back, built[name])
        frames.append(
            diff.select(
                F.lit(name).alias("dataset"),
                F.col("left_rows").alias("rows"),
                F.lit(same).alias("same_schema"),
                (F.lit(same) & (F.col("left_only") == 0) & (F.col("right_only") == 0)).alias("equal"),
            )
        )
    return A._union(frames)


def republish_idempotence(spark: SparkSession, root: str) -> DataFrame:
    """Publish twice into the same folder; the second publish must equal the first."""
    out = shared_scratch_root(spark, "publish")
    publish_catalog(spark, root, out)
    # The second publish replaces the first one's files, so digests of its rows are kept.
    first = {name: stored(Q.row_digests(read_table(spark, out, name)), "first-publish") for name in CURATED_DATASETS}
    publish_catalog(spark, root, out)
    frames = []
    for name in CURATED_DATASETS:
        diff = Q.multiset_difference(first[name], Q.row_digests(read_table(spark, out, name)))
        frames.append(
            diff.select(
                F.lit(name).alias("dataset"),
                F.col("left_rows").alias("rows_first"),
                F.col("right_rows").alias("rows_second"),
                ((F.col("left_only") == 0) & (F.col("right_only") == 0)).alias("equal"),
            )
        )
    return A._union(frames)


# Streams


def file_link_stream(spark: SparkSession, root: str) -> DataFrame:
    """Download links maintained from rdatapaths read as a stream; the accumulated sink."""
    work = shared_scratch_root(spark, "link-stream")
    t = read_inputs(spark, root)
    files = S.dataset_stream(spark, root, "rdatapaths")
    q = S.stream_download_links(files, t["resources"], t["statuses"], t["location_prefixes"], f"{work}/links", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(_links_schema(spark, root)).parquet(f"{work}/links")


def _links_schema(spark: SparkSession, root: str):
    return C.resource_downloadlinks(*_args(spark, root)).schema


def class_set_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-resource class sets maintained from rdatapaths read as a stream; the final state."""
    work = shared_scratch_root(spark, "class-stream")
    files = S.dataset_stream(spark, root, "rdatapaths")
    q = S.stream_class_sets(files, f"{work}/changes", f"{work}/checkpoint")
    q.awaitTermination()
    return S.current_class_sets(spark, f"{work}/changes")
