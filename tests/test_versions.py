"""Versions of a published catalog, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from catalake.operators.checks import check_equal
from catalake.plans.publish import GateFailed, build_curated
from catalake.plans.versions import ROW_IDS, VersionedCatalog
from tests.catalog_fixture import RDATAPATHS, RESOURCES, catalog


def changed(resources=RESOURCES, **columns):
    """The resources with other values in the named places of some rows: place_row=value."""
    rows = [list(r) for r in resources]
    for name, value in columns.items():
        place, row = map(int, name.removeprefix("p").split("_"))
        rows[row][place] = value
    return [tuple(r) for r in rows]


def same_as_full_publish(spark, found, tables):
    meta, links, full = build_curated(tables)
    return all(check_equal(found[n], df).first().passed for n, df in {"resource_metadata": meta, "resource_downloadlinks": links, "resource_full": full}.items())


def test_versions_are_seen_whole_and_can_return(spark, scratch):
    published, old, new = VersionedCatalog(spark, scratch), catalog(spark), catalog(spark, changed(p2_0="new title"))
    assert published.current() is None
    assert (published.publish(old), published.publish(new), published.current()) == (1, 2, 2)
    opened = published.open()
    with pytest.raises(GateFailed, match="gate 2"):
        published.publish(catalog(spark, rdatapaths=[*RDATAPATHS, RDATAPATHS[0]]))
    assert published.current() == 2 and same_as_full_publish(spark, published.open(), new)
    assert published.restore(1) == published.current() == 1
    assert same_as_full_publish(spark, published.open(), old) and same_as_full_publish(spark, published.open(2), new)
    assert same_as_full_publish(spark, opened, new), "a reader keeps the version that it opened"
    assert published.publish(new) == 3
    with pytest.raises(ValueError):
        published.open(9)


def test_publishing_does_not_shuffle_finished_rows(spark, scratch, monkeypatch):
    tables = catalog(spark)
    monkeypatch.setattr(type(tables["resources"]), "repartitionByRange", None)
    published = VersionedCatalog(spark, scratch)
    published.publish(tables)
    assert list(published.open()) == list(ROW_IDS) and same_as_full_publish(spark, published.open(), tables)


def test_a_failed_publish_leaves_no_files(spark, scratch, tmp_path):
    with pytest.raises(GateFailed, match="gate 1"):
        VersionedCatalog(spark, scratch).publish(catalog(spark, statuses=[(1, "Public"), (1, "Other")]))
    assert not list(tmp_path.rglob("*.parquet"))


def test_update_lists_changes_and_equals_a_full_publish(spark, scratch):
    published = VersionedCatalog(spark, scratch)
    published.publish(catalog(spark))
    # Resource 1 moves a value to a column that was NULL, 2 goes with its files, 6 is new, file 12 changes its class.
    resources = [r for r in changed(p14_0=dt.date(2020, 1, 1), p13_0=None) if r[0] != 2] + [(6, *RESOURCES[2][1:])]
    files = [(12, "c.bin", "Z", 1, "d12") if f[0] == 12 else f for f in RDATAPATHS if f[3] != 2] + [(20, "n", "N", 6, "d")]
    new = catalog(spark, resources, files)
    changes = {tuple(r) for r in published.update(new).collect()}
    assert changes == {
        ("resource_metadata", 1, "update"), ("resource_metadata", 2, "delete"), ("resource_metadata", 6, "insert"),
        ("resource_downloadlinks", 12, "update"), ("resource_downloadlinks", 13, "delete"), ("resource_downloadlinks", 14, "delete"), ("resource_downloadlinks", 20, "insert"),
        *(("resource_full", i, "update") for i in (10, 11, 12)), *(("resource_full", i, "delete") for i in (13, 14)), ("resource_full", 20, "insert"),
    }
    assert published.current() == 2 and same_as_full_publish(spark, published.open(), new)
    assert published.update(new).count() == 0 and published.current() == 2
    with pytest.raises(GateFailed, match="gate 2"):
        published.update(catalog(spark, resources, [*files, files[0]]))
    assert published.current() == 2 and same_as_full_publish(spark, published.open(), new)


def test_update_keeps_files_without_changes(spark, scratch):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        many = [(i, f"R{i}", *RESOURCES[0][2:]) for i in range(1, 400)]
        published = VersionedCatalog(spark, scratch)
        published.publish(catalog(spark, many, [(i, "p", "A", i, "d") for i in range(1, 400)]))
        before = published._entry()["datasets"]
        many[5] = (6, "other", *many[5][2:])
        assert published.update(catalog(spark, many, [(i, "p", "A", i, "d") for i in range(1, 400)])).count() == 3
        after = published._entry()["datasets"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert all(len(set(before[n]) - set(after[n])) == 1 < len(before[n]) for n in ROW_IDS)
    assert published.open()["resource_full"].where(F.col("ah_id") == "other").count() == 1


def test_empty_catalog(spark, scratch):
    published, empty = VersionedCatalog(spark, scratch), {n: df.where("false") for n, df in catalog(spark).items()}
    with pytest.raises(ValueError):
        published.update(catalog(spark))
    published.publish(empty)
    assert [len(df.columns) for df in published.open().values()] == [16, 11, 21]
    assert published.update(catalog(spark)).count() == 5 + 9 + 9 and published.update(empty).count() == 23
    assert all(df.isEmpty() for df in published.open().values())
