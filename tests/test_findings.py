"""Reports for curators, the keyword index and the catalogs of releases, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from catalake.operators.running import running
from catalake.plans import findings, releases, search
from catalake.plans.curated import resource_downloadlinks
from tests.catalog_fixture import RESOURCES_DDL, catalog


@pytest.fixture()
def small_parts(spark):
    """Settings under which even small groups are dealt to several parts."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("kind", ["sum", "max"])
def test_running_over_groups_that_span_parts(spark, small_parts, kind):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.choice([None, *range(50)])) for i in range(600)]
    frame = spark.createDataFrame(rows, "g INT, i BIGINT, v BIGINT")
    got = {r.i: r.before for r in running(frame, "g", ["i"], "v", kind, "before").collect()}
    assert len(got) == len(rows)
    for g, i, _ in rows:
        earlier = [v for h, j, v in rows if h == g and j < i and v is not None]
        assert got[i] == (sum(earlier) if kind == "sum" else max(earlier, default=None))


def test_a_large_group_is_not_sorted_in_one_task(spark, small_parts):
    frame = spark.range(4_000).select(F.lit(1).alias("g"), "id", F.lit(1).alias("v"))
    result = running(frame, "g", ["id"], "v", "sum", "before")
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(__part" in plan and result.agg(F.max("before")).first()[0] == 3_999
    parts = frame.repartitionByRange("g", "id").groupBy(F.spark_partition_id()).count()
    assert parts.count() == 8


def test_date_anomalies(spark):
    day = lambda n: n and dt.date(2020, 1, n)
    # id, batch, added, removed
    given = [(1, 7, 5, None), (2, 7, 5, 4), (3, 7, None, 1), (4, 7, 3, 3), (5, 7, 9, None), (6, 7, 6, 5), (7, None, 2, 1), (8, None, 1, None), (9, 8, 1, None)]
    columns = {"id": 0, "record_id": 15, "rdatadateadded": 13, "rdatadateremoved": 14}
    rows = []
    for i, batch, added, removed in given:
        row = [None] * 17
        for name, value in zip(columns, (i, batch, day(added), day(removed)), strict=True):
            row[columns[name]] = value
        rows.append(tuple(row))
    found = findings.date_anomalies(spark.createDataFrame(rows, RESOURCES_DDL)).collect()
    assert {(r.resource_id, r.removed_before_added, r.late_in_batch, r.days_late) for r in found} == {
        (2, True, False, None), (4, False, True, 2), (6, True, True, 3), (7, True, False, None),
    }


def test_unusable_links(spark):
    tables = catalog(
        spark,
        rdatapaths=[(1, "a", "A", 1, "d"), (2, "a", "A", 3, "d"), (3, "A", "A", 1, "d"), (4, None, "A", 1, "d"), (5, " ", "A", 2, "d"), (6, "x", "A", None, "d"), (7, "x", "A", 99, "d"), (8, "b", "A", 1, "d")],
    )
    links = resource_downloadlinks(tables["resources"], tables["statuses"], tables["location_prefixes"], tables["rdatapaths"])
    got = {r.rdatapath_id: (r.full_path, r.no_prefix, r.no_path, r.same_link) for r in findings.unusable_links(links).collect()}
    assert got == {
        1: ("https://a.example/a", False, False, 2), 2: ("https://a.example/a", False, False, 2), 4: ("https://a.example/", False, True, 1),
        5: ("https://b.example// ", False, True, 1), 6: ("/x", True, False, 2), 7: ("/x", True, False, 2),
    }


def test_urls_and_hosts(spark):
    texts = {
        "https://User:pw@Ex.org:8080/a,b?c=http://x": [("https://User:pw@Ex.org:8080/a,b?c=http://x", "ex.org")],
        " ftp://a.b/x , http://c:d,https://e": [("ftp://a.b/x", "a.b"), ("http://c:d", "c:d"), ("https://e", "e")],
        "file:///tmp/x": [("file:///tmp/x", None)],
        "plain,text": [("plain,text", None)],
        ",http://q#f": [("http://q#f", "q")],
        " \n": [],
        None: [],
    }
    frame = spark.createDataFrame([(t,) for t in texts], "t STRING")
    urls = findings.urls_in(F.col("t"))
    rows = frame.select("t", F.transform(urls, lambda u: F.struct(u.alias("u"), findings.host_of(u).alias("h"))).alias("found")).collect()
    assert {r.t: [tuple(x) for x in r.found or []] for r in rows} == texts


def test_host_dependencies(spark):
    resources = spark.createDataFrame([(i,) for i in (1, 2, 3)], "id BIGINT")
    sources = spark.createDataFrame([(1, "http://a/1,http://b/1"), (1, "http://a/1"), (2, "http://a/2"), (3, "nowhere"), (None, "http://a/3"), (9, "http://c/1")], "resource_id BIGINT, sourceurl STRING")
    assert {tuple(r) for r in findings.host_dependencies(resources, sources).collect()} == {("a", 3, 2, 1), ("b", 1, 1, 0), (None, 1, 1, 1), ("c", 1, 0, 0)}


def test_search(spark, scratch):
    resources = spark.createDataFrame(
        [(1, "Größe ΔT_2", "the Mouse mouse", "Mus", None, "mm10"), (2, "mouse-2", "", None, "Lab", "mm10")],
        "id BIGINT, title STRING, description STRING, species STRING, dataprovider STRING, genome STRING",
    )
    tags = spark.createDataFrame([(1, 1, "MOUSE"), (2, 1, "MOUSE"), (3, 5, "lost"), (4, None, "lost")], "id BIGINT, resource_id BIGINT, tag STRING")
    search.write_index(search.search_index(resources, tags), f"{scratch}/index")
    got = {(r.term, r.resource_id): r.fields for r in spark.read.parquet(f"{scratch}/index").collect()}
    assert got[("mouse", 1)] == ["description", "tag"] and got[("größe", 1)] == ["title"] and got[("δt", 1)] == ["title"] and got[("2", 2)] == ["title"]
    assert not any(term == "lost" for term, _ in got) and len(got) == 11
    find = lambda words: {r.resource_id: r.fields for r in search.find_resources(spark, f"{scratch}/index", words).collect()}
    assert find("Mouse, MM10!") == {1: ["description", "genome", "tag"], 2: ["genome", "title"]}
    assert find("größe mouse") == {1: ["description", "tag", "title"]} and find("absent mouse") == {} and find("?") == {}


def test_releases_keep_their_text_and_links(spark, scratch):
    tables = catalog(spark)
    pairs = [("3.1", 1), ("3.10", 1), ("3.10", 1), ("3.10", 2), ("3.2", 3), ("4/x", None), ("", 99), (None, 1)]
    tables["release_versions"] = spark.createDataFrame([(i, v, r) for i, (v, r) in enumerate(pairs)], "id BIGINT, release_version STRING, resource_id BIGINT")
    report = {r.release_version: (r.resources, r.files) for r in releases.publish_releases(spark, tables, scratch).collect()}
    assert report == {"3.1": (1, 3), "3.10": (2, 5), "3.2": (1, 0), "4/x": (0, 0), "": (0, 0)}
    links = resource_downloadlinks(tables["resources"], tables["statuses"], tables["location_prefixes"], tables["rdatapaths"])
    for version, owners in {"3.1": [1], "3.10": [1, 2], "3.2": [3], "4/x": [], "": []}.items():
        back = releases.read_release(spark, scratch, version)
        assert back.dtypes == links.dtypes
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, links.where(F.col("resource_id").isin(owners)).collect()))
    with pytest.raises(ValueError, match="9.9"):
        releases.read_release(spark, scratch, "9.9")


def test_newest_files(spark):
    day = lambda n: n and dt.date(2024, 1, n)
    # file, resource, genome, class, added, removed, status
    rows = [
        (1, 1, "g", "A", day(1), None, "Public"), (2, 2, "g", "A", day(5), None, "Public"), (3, 2, "g", "A", day(5), None, "Public"), (4, 2, "g", "B", day(5), None, "Public"),
        (5, 3, "g", "A", day(9), day(9), "Public"), (6, 4, "g", "A", day(9), None, "Removed"), (7, 5, "g", "B", day(5), None, "Public"), (8, 6, None, "A", day(9), None, "Public"),
        (9, 7, "h", None, day(9), None, "Public"), (10, 7, "G", "A", day(1), None, "Public"), (11, 8, "h", "A", None, None, "Public"),
    ]
    full = spark.createDataFrame(rows, "rdatapath_id BIGINT, resource_id BIGINT, genome STRING, file_rdataclass STRING, rdatadateadded DATE, rdatadateremoved DATE, status STRING")
    full = full.select("*", *[F.lit("x").alias(c) for c in ("ah_id", "title", "full_path")])
    assert sorted(r.rdatapath_id for r in findings.newest_files(full).collect()) == [2, 3, 7, 10]


def test_release_changes_follow_the_numbers(spark):
    resources = spark.createDataFrame([(i, f"t{i}") for i in (1, 2, 3)], "id BIGINT, title STRING")
    pairs = [("3.9", 1), ("3.9", 2), ("3.10", 2), ("3.10", 2), ("3.11", None), ("3.12", 2), ("devel", 3), ("3.12", 9), ("3.9\n", 3), (None, 1)]
    changes = releases.release_changes(spark.createDataFrame(pairs, "release_version STRING, resource_id BIGINT"), resources).collect()
    assert {tuple(r) for r in changes} == {
        ("3.9", 1, None, "added", "t1"), ("3.9", 2, None, "added", "t2"), ("3.10", 1, "3.9", "dropped", "t1"), ("3.11", 2, "3.10", "dropped", "t2"), ("3.12", 2, "3.11", "added", "t2"),
    }
