"""Refreshes, audits and publishing jobs on a small catalog with rows worked out by hand."""

import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from catalake.plans import audits, jobs
from catalake.plans.publish import build_curated, refresh_catalog, refresh_catalogs
from catalake.sources.snapshots import REQUIRED_TABLES
from catalake.sources.tables import read_table, write_table
from tests.catalog_fixture import RDATAPATHS, RDATAPATHS_DDL, RESOURCES, RESOURCES_DDL, catalog


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    for name, df in catalog(spark).items():
        write_table(df, folder, name)
    return folder


def snapshot(path, resources):
    """A SQLite snapshot of the small catalog, with the other required tables empty."""
    rows = {"resources": resources, "rdatapaths": RDATAPATHS, "statuses": [(1, "Public"), (2, "Removed")], "location_prefixes": [(1, "https://a.example"), (2, "https://b.example/"), (3, None)]}
    ddl = {"resources": RESOURCES_DDL, "rdatapaths": RDATAPATHS_DDL, "statuses": "id bigint, status string", "location_prefixes": "id bigint, location_prefix string"}
    conn = sqlite3.connect(path)
    for table in REQUIRED_TABLES:
        columns = ddl.get(table, "id bigint").replace(" string", " text")
        conn.execute(f"CREATE TABLE {table} ({columns})")
        for row in rows.get(table, []):
            conn.execute(f"INSERT INTO {table} VALUES ({', '.join('?' * len(row))})", [str(v) if hasattr(v, "isoformat") else v for v in row])
    conn.commit()
    conn.close()
    return path


def test_refresh(spark, scratch):
    one = snapshot(os.path.join(scratch, "one.sqlite"), RESOURCES)
    manifest = {(r.dataset, r.kind): r.rows for r in refresh_catalog(spark, one, f"{scratch}/one").collect()}
    raw = {"resources": 5, "rdatapaths": 9, "statuses": 2, "location_prefixes": 3, "recipes": 0, "tags": 0, "input_sources": 0, "release_versions": 0}
    curated = {"resource_full": 9, "resource_downloadlinks": 9, "resource_metadata": 5}
    assert manifest == {(n, "raw"): c for n, c in raw.items()} | {(n, "curated"): c for n, c in curated.items()}
    links = {r.rdatapath_id: (r.full_path, r.status, r.title) for r in read_table(spark, f"{scratch}/one", "resource_downloadlinks").collect()}
    assert links[10] == ("https://a.example/a.bin", "Public", "title 1") and links[18] == ("/g.bin", None, None)

    two = snapshot(os.path.join(scratch, "two.sqlite"), RESOURCES[:2])
    both = {(r.catalog, r.dataset): r.rows for r in refresh_catalogs(spark, [(one, f"{scratch}/a"), (two, f"{scratch}/b")]).collect()}
    assert len(both) == 22 and both["one", "resource_metadata"] == 5 and both["two", "resource_metadata"] == 2 and both["two", "resource_full"] == 9


def test_null_profile(spark, root):
    profile = {r.column_name: (r.rows, r.nulls, r.null_elements) for r in jobs.curated_null_profile(spark, root).collect()}
    assert len(profile) == 21
    # Files 17 and 18 have no resource, and those of resources 4 and 5 no known status or prefix.
    assert profile["resource_id"] == (9, 1, 0) and profile["ah_id"] == (9, 2, 0) and profile["status"] == (9, 4, 0)
    assert profile["location_prefix"] == (9, 4, 0) and profile["rdataclass"] == (9, 2, 3) and profile["rdatapath"] == (9, 2, 0) and profile["full_path"] == (9, 0, 0)


def test_consistency_audits_find_damage(spark, root):
    assert tuple(jobs.downloadlinks_full_consistency(spark, root).first()) == (0, 0, True)
    found = {r.column_name: (r.mismatches, r.orphans) for r in jobs.metadata_full_consistency(spark, root).collect()}
    assert len(found) == 15 and set(found.values()) == {(0, 2)}

    meta, links, full = build_curated(catalog(spark))
    damaged = full.withColumn("title", F.when(F.col("rdatapath_id") == 13, "other").otherwise(F.col("title"))).where("rdatapath_id <> 15")
    assert tuple(audits.downloadlinks_full_consistency(links, damaged).first()) == (1, 2, False)
    found = {r.column_name: r.mismatches for r in audits.metadata_full_consistency(meta, damaged).collect()}
    assert found.pop("title") == 1 and set(found.values()) == {0}


def test_publishing_jobs(spark, root):
    assert sorted(r.rdatapath_id for r in jobs.links_of_status(spark, root).collect()) == [13, 14]
    assert tuple(jobs.row_count_match(spark, root).first()) == (9, 9, True)
    counts = {"resource_full": 9, "resource_downloadlinks": 9, "resource_metadata": 5}
    assert {tuple(r) for r in jobs.written_output_readback(spark, root).collect()} == {(n, c, True, True) for n, c in counts.items()}
    assert {tuple(r) for r in jobs.republish_idempotence(spark, root).collect()} == {(n, c, c, True) for n, c in counts.items()}
