import pytest
from pyspark.sql import functions as F

from catalake.functions.columns import declared_type_column, full_path, spark_type_for_declared
from catalake.operators.aggregates import class_sets, collect_distinct, distinct_value_counts
from catalake.operators.checks import CheckFailed, check_no_missing, check_unique, require
from catalake.operators.joins import attach_parent, attach_summary, expand_children, lookup
from catalake.sources.tables import read_table, write_table


def test_full_path_never_null(spark):
    df = spark.createDataFrame([("p", "x"), ("p/", "x"), (None, "x"), ("p", None), (None, None), ("ünï", "dïr/é")], "a string, b string")
    got = [r.f for r in df.select(full_path("a", "b").alias("f")).collect()]
    assert got == ["p/x", "p//x", "/x", "p/", "/", "ünï/dïr/é"]


def test_collect_distinct_keeps_null_sorted_last(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "a"), (2, None), (None, "z"), (None, "Z")], "k bigint, v string")
    got = {r.k: r.v for r in collect_distinct(df, ["k"], "v").collect()}
    assert got == {1: ["a", "b", None], 2: [None], None: ["Z", "z"]}


def test_class_sets_counts_files(spark):
    df = spark.createDataFrame([(1, "b"), (1, None), (None, "a")], "resource_id bigint, rdataclass string")
    rows = class_sets(df).collect()
    assert [(r.resource_id, r.rdataclass, r.n_files) for r in rows] == [(1, ["b", None], 2)]


def test_lookup_fans_out_and_keeps_unmatched(spark):
    df = spark.createDataFrame([(1, 1), (2, 5), (3, None)], "id bigint, fk bigint")
    dim = spark.createDataFrame([(1, "x"), (1, "y")], "id bigint, name string")
    got = sorted((r.id, r.name) for r in lookup(df, dim, "fk", "id", ["name"]).collect())
    assert got == [(1, "x"), (1, "y"), (2, None), (3, None)]


def test_expand_children_and_attach_parent(spark):
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    child = spark.createDataFrame([(10, 1), (11, 1), (12, None), (13, 9)], "cid bigint, pid bigint")
    got = sorted(expand_children(parent, child, "id", "pid").collect(), key=lambda r: (r.id, r.cid or 0))
    assert [(r.id, r.cid) for r in got] == [(1, 10), (1, 11), (2, None), (2, None)]
    attached = attach_parent(child, spark.createDataFrame([(1, "a")], "id bigint, name string"), "pid", "id", ["name"])
    assert sorted((r.cid, r.name) for r in attached.collect()) == [(10, "a"), (11, "a"), (12, None), (13, None)]


def test_distinct_value_counts_exact(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), ("a ", None), ("", None)], "s string, n bigint")
    got = {r.column_name: (r.rows, r.distinct_values) for r in distinct_value_counts(df).collect()}
    assert got == {"s": (4, 4), "n": (4, 1)}


def test_declared_type_mapping(spark):
    cases = {
        "INTEGER": "bigint", "int": "bigint", "BIGINT": "bigint", "VARCHAR(10)": "string", "TEXT": "string",
        "CLOB": "string", "REAL": "double", "FLOAT": "double", "DOUBLE PRECISION": "double", "NUMERIC": "double",
        "DECIMAL(10,2)": "double", "DATE": "date", "DATETIME": "timestamp_ntz", "TIMESTAMP": "timestamp_ntz",
        "BOOLEAN": "bigint", "BLOB": "binary", "": "binary", "JSON": "string",
    }
    for decl, want in cases.items():
        assert spark_type_for_declared(decl).simpleString() == want, decl
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.t for r in df.select("d", declared_type_column(F.col("d")).alias("t")).collect()}
    assert got == cases


def test_parents_and_summaries_join_on_text_keys(spark):
    child = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "z")], "cid bigint, k string")
    parent = spark.createDataFrame([("a", "x"), (None, "y")], "k string, name string")
    expected = [(1, "x"), (2, "x"), (3, None), (4, None)]
    assert sorted((r.cid, r.name) for r in attach_parent(child, parent, "k", "k", ["name"]).select("cid", "name").collect()) == expected
    assert sorted((r.cid, r.name) for r in attach_summary(child, parent, "k").collect()) == expected


def test_a_frequent_text_key_is_split(spark, scratch):
    spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 10 < 7, 'hot', concat('k', id)) AS k", "repeat(uuid(), 4) AS filler").write.parquet(f"{scratch}/child")
    spark.range(0, 60_000, 1, 4).selectExpr("if(id = 0, 'hot', concat('k', id)) AS k", "id AS n").write.parquet(f"{scratch}/parent")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        parent = spark.read.parquet(f"{scratch}/parent").groupBy("k").agg({"n": "max"}).withColumnRenamed("max(n)", "n")
        joined = attach_summary(spark.read.parquet(f"{scratch}/child"), parent, "k")
        assert sum(r.n == 0 for r in joined.collect()) == 42_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_column_names_may_hold_dots(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "`a.b` bigint, `c``d` string")
    assert {r.column_name: r.distinct_values for r in distinct_value_counts(df).collect()} == {"a.b": 2, "c`d": 1}
    assert check_unique(df, "a.b").first().passed
    assert [r.passed for r in check_no_missing(df).collect()].count(False) >= 1


def test_dataset_names_may_look_like_patterns(spark, scratch):
    for i, name in enumerate(["a[1]", "x{y}", "q*", "qq", "a1"]):
        write_table(spark.range(i + 1), scratch, name)
    assert [read_table(spark, scratch, name).count() for name in ["a[1]", "x{y}", "q*", "qq", "a1"]] == [1, 2, 3, 4, 5]


def test_every_failed_row_is_named(spark):
    report = spark.range(30).selectExpr("concat('part', id, '.') AS name", "false AS passed")
    with pytest.raises(CheckFailed) as failure:
        require(report, "outputs")
    assert all(f"part{i}." in str(failure.value) for i in range(30))
