import datetime as dt
import os
import sqlite3

import pytest
from pyspark.sql import functions as F

from catalake.operators.checks import CheckFailed, check_equal
from catalake.sources import snapshots as S
from catalake.sources.sqlite import SQLiteValueError, read_sqlite, type_violations
from catalake.sources.tables import read_table

EIGHT = S.REQUIRED_TABLES


def make_db(path, tables=EIGHT, extra_sql=()):
    conn = sqlite3.connect(path)
    for t in tables:
        conn.execute(f'CREATE TABLE "{t}" (id INTEGER, value TEXT)')
        conn.executemany(f'INSERT INTO "{t}" VALUES (?, ?)', [(i, f"{t}-{i}") for i in range(1, 4)])
    for stmt in extra_sql:
        conn.execute(stmt)
    conn.commit()
    conn.close()
    return path


def test_snapshot_checks(spark, scratch):
    good = make_db(os.path.join(scratch, "good.sqlite"))
    ninth = make_db(os.path.join(scratch, "ninth.sqlite"), EIGHT + ["extra"])
    notags = make_db(os.path.join(scratch, "notags.sqlite"), [t for t in EIGHT if t != "tags"])
    zero = os.path.join(scratch, "zero.sqlite")
    open(zero, "wb").close()
    html = os.path.join(scratch, "page.sqlite")
    with open(html, "w") as fh:
        # Made-up web page standing in for a failed download.
        fh.write("<html><body>Service unavailable</body></html>")
    rows = {os.path.basename(r.path): r for r in S.check_snapshots(spark, [good, ninth, notags, zero, html]).collect()}
    assert rows["good.sqlite"].passed and rows["ninth.sqlite"].passed
    assert rows["notags.sqlite"].missing == ["tags"] and not rows["notags.sqlite"].passed
    assert rows["zero.sqlite"].readable and rows["zero.sqlite"].n_tables == 0 and not rows["zero.sqlite"].passed
    assert not rows["page.sqlite"].readable and len(rows["page.sqlite"].missing) == 8


def test_listing_reports_unreadable_file(spark, scratch):
    good = make_db(os.path.join(scratch, "cat.sqlite"), ["a"], ["CREATE VIEW v AS SELECT * FROM a"])
    html = os.path.join(scratch, "bad.sqlite")
    with open(html, "w") as fh:
        fh.write("<html></html>")
    rows = S.list_tables(spark, [good, html]).collect()
    assert sorted((r.database, r.name, r.type) for r in rows if r.error is None) == [("cat", "a", "table"), ("cat", "v", "view")]
    bad = [r for r in rows if r.error]
    assert len(bad) == 1 and bad[0].database == "bad" and bad[0].name is None


def test_export_writes_every_table(spark, scratch):
    path = make_db(os.path.join(scratch, "snap.sqlite"), EIGHT + ["ninth"], ["CREATE TABLE empty_one (x INTEGER)"])
    root = os.path.join(scratch, "out")
    manifest = {r.table_name: r.rows for r in S.export_database(spark, path, root).collect()}
    assert len(manifest) == 10 and manifest["empty_one"] == 0 and manifest["tags"] == 3
    empty = read_table(spark, root, "empty_one")
    assert empty.dtypes == [("x", "bigint")] and empty.count() == 0
    again = {r.table_name: r.rows for r in S.export_database(spark, path, root).collect()}
    assert again == manifest and read_table(spark, root, "tags").count() == 3


def test_export_fails_on_empty_listing(spark, scratch):
    zero = os.path.join(scratch, "zero.sqlite")
    open(zero, "wb").close()
    with pytest.raises(CheckFailed, match="lists no tables"):
        S.export_database(spark, zero, os.path.join(scratch, "out"))


def test_odd_objects_read_each_row_once(spark, scratch):
    path = os.path.join(scratch, "odd.sqlite")
    conn = sqlite3.connect(path)
    conn.execute('CREATE TABLE "order items" (id INTEGER, name TEXT)')
    conn.execute('CREATE TABLE "_meta" (id INTEGER, name TEXT)')
    conn.execute("CREATE TABLE keyed (id INTEGER PRIMARY KEY, name TEXT) WITHOUT ROWID")
    conn.execute("CREATE TABLE sparse (id INTEGER, name TEXT)")
    conn.execute("CREATE TABLE shadow (rowid TEXT, name TEXT)")
    rows = [(i, f"n{i}") for i in range(50)]
    for t in ("order items", "_meta", "keyed"):
        conn.executemany(f'INSERT INTO "{t}" VALUES (?, ?)', rows)
    conn.executemany("INSERT INTO sparse (rowid, id, name) VALUES (?, ?, ?)", [(i * 1000003 - 500000000, i, n) for i, n in rows])
    conn.executemany("INSERT INTO shadow VALUES (?, ?)", [(f"r{i}", n) for i, n in rows])
    conn.execute("CREATE VIEW sparse_view AS SELECT * FROM sparse")
    conn.commit()
    conn.close()
    expected = spark.createDataFrame(rows, "id bigint, name string")
    for t in ("order items", "_meta", "keyed", "sparse", "sparse_view"):
        for parts in (1, 3, 7):
            assert check_equal(read_sqlite(spark, path, t, partitions=parts), expected).first().passed, (t, parts)
    assert read_sqlite(spark, path, "shadow", partitions=4).count() == 50
    root = os.path.join(scratch, "out")
    manifest = {r.table_name: r.rows for r in S.export_database(spark, path, root).collect()}
    assert manifest == {"order items": 50, "_meta": 50, "keyed": 50, "sparse": 50, "shadow": 50, "sparse_view": 50}
    assert all(r.passed for r in S.check_outputs(spark, root, list(manifest)).collect())


def test_types_and_round_trip(spark, scratch):
    path = os.path.join(scratch, "types.sqlite")
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE t (i INTEGER, s TEXT, r REAL, d DATE, ts DATETIME, b BLOB, flag BOOLEAN)")
    conn.executemany(
        "INSERT INTO t VALUES (?, ?, ?, ?, ?, ?, ?)",
        [
            (1, " Mixed Case ", 1.5, "2024-02-29", "2024-02-29 23:59:59.123456", b"\x00\x01", 1),
            (None, None, None, None, None, None, None),
            (-(2**62), "ünïcode", 2, "1999-12-31", "2000-01-01T00:00:00", b"", 0),
        ],
    )
    conn.commit()
    conn.close()
    df = read_sqlite(spark, path, "t", partitions=2)
    assert df.dtypes == [("i", "bigint"), ("s", "string"), ("r", "double"), ("d", "date"), ("ts", "timestamp_ntz"), ("b", "binary"), ("flag", "bigint")]
    rows = sorted(df.collect(), key=lambda r: (r.i is None, r.i or 0))
    assert rows[0].s == "ünïcode" and rows[0].r == 2.0 and rows[0].ts == dt.datetime(2000, 1, 1)
    assert rows[1].s == " Mixed Case " and rows[1].d == dt.date(2024, 2, 29) and rows[1].ts == dt.datetime(2024, 2, 29, 23, 59, 59, 123456)
    assert rows[2].i is None and rows[2].b is None
    projected = read_sqlite(spark, path, "t", schema="d string, i bigint")
    assert projected.columns == ["d", "i"] and sorted(r.d or "" for r in projected.collect()) == ["", "1999-12-31", "2024-02-29"]
    with pytest.raises(Exception, match="nope"):
        read_sqlite(spark, path, "t", schema="nope string").collect()


def test_bad_value_raises_and_is_reported(spark, scratch):
    path = os.path.join(scratch, "bad.sqlite")
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE t (id INTEGER, n INTEGER, s TEXT)")
    conn.executemany("INSERT INTO t VALUES (?, ?, ?)", [(1, 10, "a"), (2, "ten", "b"), (3, 2.5, "c"), (4, None, "d")])
    conn.commit()
    conn.close()
    with pytest.raises(Exception, match="column 'n'"):
        read_sqlite(spark, path, "t").collect()
    got = {r.column_name: (r.bad_values, r.first_bad_rowid) for r in type_violations(spark, path, "t", partitions=3).collect()}
    assert got == {"n": (2, 2)}
    assert issubclass(SQLiteValueError, ValueError)


def test_schema_inventory(spark, scratch):
    path = make_db(os.path.join(scratch, "inv.sqlite"), ["a"], ["CREATE TABLE b (x DATE, y DATETIME, z)"])
    rows = sorted((r.table_name, r.position, r.column_name, r.declared_type, r.spark_type) for r in S.schema_inventory(spark, [path]).collect())
    assert rows == [
        ("a", 1, "id", "INTEGER", "bigint"),
        ("a", 2, "value", "TEXT", "string"),
        ("b", 1, "x", "DATE", "date"),
        ("b", 2, "y", "DATETIME", "timestamp_ntz"),
        ("b", 3, "z", "", "binary"),
    ]


def test_export_rejects_path_separators(spark, scratch):
    path = make_db(os.path.join(scratch, "sep.sqlite"), ["a/b"])
    with pytest.raises(ValueError, match="path separator"):
        S.export_database(spark, path, os.path.join(scratch, "out"))
    assert F is not None


def test_a_far_off_rowid_leaves_all_partitions_filled(spark, scratch):
    path = os.path.join(scratch, "far.sqlite")
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE t (v INTEGER)")
    conn.executemany("INSERT INTO t (rowid, v) VALUES (?, ?)", [(i, i) for i in [-(2**62), *range(1, 999), 2**62]])
    conn.commit()
    conn.close()
    rows = read_sqlite(spark, path, "t", partitions=8).groupBy(F.spark_partition_id()).count().collect()
    assert [r["count"] for r in rows] == [125] * 8


def test_filters_reach_sqlite(spark, scratch):
    path = os.path.join(scratch, "filters.sqlite")
    conn = sqlite3.connect(path)
    conn.execute("CREATE TABLE t (id INTEGER, name TEXT COLLATE NOCASE, day DATE)")
    conn.executemany("INSERT INTO t VALUES (?, ?, ?)", [(1, "a", "2020-01-01"), (2, "A", None), (3, None, "2021-01-01"), (None, "b", "2021-01-01"), ("bad", "c", None)])
    conn.commit()
    conn.close()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        table = read_sqlite(spark, path, "t")
        found = lambda condition: sorted(str(r.name) for r in table.where(condition).collect())
        # The value that doesn't fit its column is met only where SQLite passes its row on.
        assert found("name = 'a'") == ["a"] and found("name IN ('a', 'b') AND id IS NULL") == ["b"] and found("name IS NULL") == ["None"]
        assert found("name < 'b'") == ["A", "a"] and found("name < 'b' AND day = DATE'2020-01-01'") == ["a"]
        with pytest.raises(Exception, match="does not fit"):
            found("day IS NULL")
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")
