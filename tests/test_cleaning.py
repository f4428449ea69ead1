"""Cleaning of the raw tables, on rows made up for the tests."""

from catalake.operators.checks import check_equal
from catalake.plans import audits
from catalake.plans.cleaning import publish_cleaned
from catalake.sources.tables import read_table
from tests.catalog_fixture import RDATAPATHS, RESOURCES, catalog


def given(spark):
    providers = ["Lab", "lab ", "LAB", "lab", None]
    resources = [(*r[:3], p, *r[4:]) for r, p in zip(RESOURCES, providers, strict=True)]
    tables = catalog(spark, [*resources, resources[0]], [*RDATAPATHS, RDATAPATHS[7]])
    tags = [(1, " x", 1), (1, " x", 1), (2, "X", 1), (3, "\tx", 2), (4, None, 3), (5, "x", None), (6, "X", 2)]
    tables["tags"] = spark.createDataFrame(tags, "id BIGINT, tag STRING, resource_id BIGINT")
    tables["recipes"] = spark.createDataFrame([(1, "r", None)], "id BIGINT, recipe STRING, package STRING")
    tables["release_versions"] = spark.createDataFrame([(1, "3.1", 77)], "id BIGINT, release_version STRING, resource_id BIGINT")
    tables["input_sources"] = spark.createDataFrame([(1, "FASTA", 1), (2, "fasta", 1), (3, " ", 1)], "id BIGINT, sourcetype STRING, resource_id BIGINT")
    return {name: tables[name] for name in audits.RAW_TABLES}


def test_cleaned_tables(spark, scratch):
    tables = given(spark)
    report = {r.table_name: tuple(r)[1:] for r in publish_cleaned(spark, tables, scratch).collect()}
    assert report == {
        "resources": (6, 1, 0, 3, 5), "rdatapaths": (10, 1, 2, 0, 7), "statuses": (2, 0, 0, 0, 2), "location_prefixes": (3, 0, 0, 0, 3), "recipes": (1, 0, 0, 0, 1),
        "release_versions": (1, 0, 1, 0, 0), "input_sources": (3, 0, 0, 2, 3), "tags": (7, 1, 1, 1, 5),
    }
    cleaned = {name: read_table(spark, f"{scratch}/tables", name) for name in tables}
    assert all(cleaned[name].dtypes == df.dtypes for name, df in tables.items())
    assert {r.id: r.dataprovider for r in cleaned["resources"].collect()} == {1: "lab", 2: "lab", 3: "lab", 4: "lab", 5: None}
    assert {r.id: r.tag for r in cleaned["tags"].collect()} == {1: "X", 2: "X", 3: "\tx", 4: None, 6: "X"}
    assert {r.id: r.sourcetype for r in cleaned["input_sources"].collect()} == {1: "FASTA", 2: "FASTA", 3: ""}
    assert [tuple(r) for r in read_table(spark, f"{scratch}/quarantine", "tags").collect()] == [(5, "x", None)]
    again = publish_cleaned(spark, cleaned, f"{scratch}/again")
    assert {(r.repeats, r.quarantined, r.respelled) for r in again.collect()} == {(0, 0, 0)}
    assert all(check_equal(read_table(spark, f"{scratch}/again/tables", name), df).first().passed for name, df in cleaned.items())
