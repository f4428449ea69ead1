import os
import time

import pytest
from pyspark.sql import functions as F

from catalake.operators.checks import CheckFailed, check_equal
from catalake.plans import publish
from catalake.plans.publish import CURATED_DATASETS, GateFailed, publish_catalog, publish_tables
from catalake.sources.snapshots import check_outputs
from catalake.sources.tables import MissingDatasets, data_bytes, dataset_inventory, read_table, write_table
from tests.catalog_fixture import RDATAPATHS, RESOURCES, catalog


def test_publish_writes_three_datasets(spark, scratch):
    root = os.path.join(scratch, "in")
    for name, df in catalog(spark).items():
        write_table(df, root, name)
    manifest = {r.dataset: r.rows for r in publish_catalog(spark, root).collect()}
    assert manifest == {"resource_full": 9, "resource_downloadlinks": 9, "resource_metadata": 5}
    assert all(r.passed for r in check_outputs(spark, root, CURATED_DATASETS).collect())
    meta = read_table(spark, root, "resource_metadata")
    assert dict(meta.dtypes)["rdataclass"] == "array<string>"


def test_wide_datasets_are_written_once(spark, scratch, monkeypatch):
    written, write = [], publish.write_table
    monkeypatch.setattr(publish, "write_table", lambda df, root, name: written.append(name) or write(df, root, name))
    publish_tables(spark, catalog(spark), os.path.join(scratch, "out"))
    assert written.count("resource_full") == written.count("resource_downloadlinks") == 1


def test_missing_inputs_named(spark, scratch):
    root = os.path.join(scratch, "partial")
    t = catalog(spark)
    write_table(t["resources"], root, "resources")
    write_table(t["rdatapaths"], root, "rdatapaths")
    with pytest.raises(MissingDatasets, match="statuses, location_prefixes"):
        publish_catalog(spark, root)


def test_failed_gate_writes_nothing_and_keeps_old_outputs(spark, scratch):
    out = os.path.join(scratch, "out")
    publish_tables(spark, catalog(spark), out)
    before = {n: read_table(spark, out, n).collect() for n in CURATED_DATASETS}
    bad = catalog(spark, RESOURCES, RDATAPATHS + [RDATAPATHS[0]])
    with pytest.raises(GateFailed, match="gate 2"):
        publish_tables(spark, bad, out)
    for n in CURATED_DATASETS:
        assert check_equal(read_table(spark, out, n), spark.createDataFrame(before[n], read_table(spark, out, n).schema)).first().passed
    fresh = os.path.join(scratch, "fresh")
    with pytest.raises(GateFailed, match="gate 1"):
        publish_tables(spark, catalog(spark, RESOURCES, RDATAPATHS, [(1, "Public"), (1, "Other")]), fresh)
    assert not os.path.exists(fresh)


def test_empty_inputs_publish_empty_datasets(spark, scratch):
    out = os.path.join(scratch, "empty")
    tables = {n: df.where(F.lit(False)) for n, df in catalog(spark).items()}
    manifest = {r.dataset: r.rows for r in publish_tables(spark, tables, out).collect()}
    assert manifest == {n: 0 for n in CURATED_DATASETS}
    assert [len(read_table(spark, out, n).columns) for n in CURATED_DATASETS] == [21, 11, 16]
    assert all(data_bytes(spark, f"{out}/{n}.parquet") > 0 for n in CURATED_DATASETS)


def test_inventory_zero_byte_and_missing(spark, scratch):
    root = os.path.join(scratch, "inv")
    write_table(catalog(spark)["statuses"], root, "statuses")
    open(os.path.join(root, "tags.parquet"), "wb").close()
    os.makedirs(os.path.join(root, "_meta.parquet"))
    rows = {(r.root, r.name): r for r in dataset_inventory(spark, [(root, "statuses"), (root, "tags"), (root, "recipes"), (root, "_meta"), ("file://" + root, "statuses"), (root + "/nowhere", "x")]).collect()}
    assert rows[(root, "statuses")].exists and rows[(root, "statuses")].bytes > 0
    assert rows[(root, "tags")].exists and rows[(root, "tags")].bytes == 0
    assert not rows[(root, "recipes")].exists and rows[(root, "recipes")].bytes is None
    assert rows[(root, "_meta")].exists and rows[(root, "_meta")].bytes == 0
    assert rows[("file://" + root, "statuses")].bytes == rows[(root, "statuses")].bytes
    assert not rows[(root + "/nowhere", "x")].exists
    with pytest.raises(CheckFailed):
        from catalake.operators.checks import require

        require(check_outputs(spark, root, ["statuses", "tags"]), "outputs")


def test_write_table_replaces(spark, scratch):
    root = os.path.join(scratch, "w")
    t = catalog(spark)
    write_table(t["rdatapaths"], root, "tags")
    write_table(t["statuses"], root, "tags")
    back = read_table(spark, root, "tags")
    assert back.columns == ["id", "status"] and back.count() == 2
    with pytest.raises(ValueError):
        write_table(t["statuses"], root, "../escape")


def test_publish_leaves_no_shuffled_rows_on_disk(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}

    before = shuffled()
    publish_tables(spark, catalog(spark), os.path.join(scratch, "out"))
    end = time.time() + 10  # Spark removes files in the background
    while shuffled() - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffled() - before
