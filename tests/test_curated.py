import pytest
from pyspark.sql import functions as F

from catalake.operators import checks as Q
from catalake.plans import curated as C
from catalake.plans.publish import build_curated, gate_outcome
from catalake.sources.tables import write_table
from tests.catalog_fixture import RDATAPATHS, RESOURCES, catalog


def by_key(rows, key):
    return {r[key]: r for r in rows}


def test_resource_metadata_edge_cases(spark):
    meta, _, _ = build_curated(catalog(spark))
    assert meta.columns == C.METADATA_COLUMNS
    rows = by_key(meta.collect(), "resource_id")
    assert len(rows) == 5
    expect = {
        1: ("R1", "Public", "https://a.example", ["A", "B"]),
        2: ("R2", "Removed", "https://b.example/", ["A", None]),
        3: ("R3", "Public", "https://a.example", [None]),
        4: ("R4", None, None, ["C"]),
        5: ("R5", None, None, [None]),
    }
    for rid, (ah, status, prefix, classes) in expect.items():
        r = rows[rid]
        assert (r.ah_id, r.status, r.location_prefix, r.rdataclass) == (ah, status, prefix, classes)
    assert rows[1].taxonomyid == 1001 and rows[1].maintainer == "maintainer 1"


def test_resource_full_and_links_edge_cases(spark):
    _, links, full = build_curated(catalog(spark))
    assert links.columns == C.DOWNLOADLINKS_COLUMNS
    assert full.columns == C.FULL_COLUMNS
    rows = by_key(full.collect(), "rdatapath_id")
    expect = {
        10: (1, "R1", "Public", "https://a.example/a.bin", "B", ["A", "B"]),
        11: (1, "R1", "Public", "https://a.example/b.bin", "A", ["A", "B"]),
        12: (1, "R1", "Public", "https://a.example/c.bin", "A", ["A", "B"]),
        13: (2, "R2", "Removed", "https://b.example//d.bin", "A", ["A", None]),
        14: (2, "R2", "Removed", "https://b.example//", None, ["A", None]),
        15: (4, "R4", None, "/e.bin", "C", ["C"]),
        16: (5, "R5", None, "/", None, [None]),
        17: (99, None, None, "/f.bin", "A", None),
        18: (None, None, None, "/g.bin", "B", None),
    }
    assert set(rows) == set(expect)
    for fid, (rid, ah, status, path, cls, arr) in expect.items():
        r = rows[fid]
        assert (r.resource_id, r.ah_id, r.status, r.full_path, r.file_rdataclass, r.rdataclass) == (rid, ah, status, path, cls, arr)
    link_rows = by_key(links.collect(), "rdatapath_id")
    assert link_rows[13].description == "description 2" and link_rows[13].rdataclass == "A"
    assert 3 not in {r.resource_id for r in link_rows.values()}


def mutate(spark, case):
    res, files = list(RESOURCES), list(RDATAPATHS)
    statuses = [(1, "Public"), (2, "Removed")]
    t = catalog(spark)
    if case == "M1":
        statuses.append((1, "Other"))
    elif case == "M2":
        res.append(RESOURCES[0])
    elif case == "M3":
        res.append(RESOURCES[2])
    elif case == "M4":
        res.append((None, *RESOURCES[2][1:]))
    elif case == "M5":
        files.append(RDATAPATHS[0])
    t = catalog(spark, res, files, statuses)
    if case == "M6":
        t = {n: df.limit(0) for n, df in t.items()}
    return t


@pytest.mark.parametrize(
    "case,g1,g2,outcome",
    [
        ("M0", (5, 5), (9, 9), "publishes"),
        ("M1", (7, 5), (12, 9), "stops at gate 1"),
        ("M2", (5, 5), (12, 9), "stops at gate 2"),
        ("M3", (5, 5), (9, 9), "publishes"),
        ("M4", (6, 5), (9, 9), "stops at gate 1"),
        ("M5", (5, 5), (10, 9), "stops at gate 2"),
        ("M6", (0, 0), (0, 0), "publishes"),
    ],
)
def test_gate_mutations(spark, case, g1, g2, outcome):
    r = gate_outcome(mutate(spark, case)).first()
    assert (r.g1_rows, r.g1_keys) == g1
    assert (r.g2_rows, r.g2_keys) == g2
    assert r.outcome == outcome


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_lookups_broadcast_and_no_python_udfs(spark, scratch):
    tables = {name: spark.read.parquet(write_table(df, scratch, name)) for name, df in catalog(spark).items()}
    meta, links, full = build_curated(tables)
    for df in (meta, links, full):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in meta._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in links._jdf.queryExecution().sparkPlan().toString()


def test_curated_sql_over_views_matches(spark):
    from catalake.sources.tables import register_views
    from catalake.operators.checks import check_equal

    meta, links, full = build_curated(catalog(spark))
    register_views({"resource_metadata": meta, "resource_downloadlinks": links})
    composed = spark.sql(C.resource_full_over_views_sql())
    assert check_equal(composed, full).first().passed


def test_checked_datasets_come_from_one_join(spark):
    tables = catalog(spark)
    meta, links, full = build_curated(tables)
    unique = C.resource_full_of_unique(meta, tables["rdatapaths"])
    assert Q.check_equal(unique, full).first().passed
    assert Q.check_equal(C.downloadlinks_of_full(unique), links).first().passed


def test_metadata_shuffles_resources_once(spark):
    tables = catalog(spark)
    tables["resources"] = tables["resources"].union(tables["resources"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lookups = {n: F.broadcast(tables[n]) for n in ("statuses", "location_prefixes")}
        meta = build_curated(tables | lookups)[0]
        plan = meta._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(") == 2  # the resources and the files' classes
        assert meta.count() == 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
