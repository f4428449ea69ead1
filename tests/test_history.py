"""Histories of resources from successive snapshots."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from catalake.plans.history import ResourceHistory

SCHEMA = "resource_id BIGINT, status STRING, rdataclass ARRAY<STRING>"
DAYS = [dt.date(2020, 1, d) for d in (1, 5, 6, 20, 30)]


def taken_in(spark, root, snapshots, steps):
    history = ResourceHistory(spark, root)
    frames = {day: spark.createDataFrame(rows, SCHEMA) for day, rows in zip(DAYS, snapshots)}
    for step in steps:
        history.take_in({DAYS[i]: frames[DAYS[i]] for i in step})
    return sorted(((r.resource_id, r.status, tuple(r.rdataclass), r.valid_from, r.valid_to) for r in history.periods().collect()), key=repr)


def test_periods_of_a_small_catalog(spark, scratch):
    same, old, new = (1, None, [None]), (2, "Reviewed", ["GRanges"]), (2, "Retired", ["GRanges"])
    gone = (3, "Public", ["a", None])
    got = taken_in(spark, scratch, [[same, old, gone], [same, old, old], [same, new, gone], [same, new], [same, old]], [[0, 1, 2], [3], [4]])
    expected = [
        (1, None, (None,), DAYS[0], None),
        (2, "Reviewed", ("GRanges",), DAYS[0], DAYS[2]),
        (2, "Retired", ("GRanges",), DAYS[2], DAYS[4]),
        (2, "Reviewed", ("GRanges",), DAYS[4], None),
        (3, "Public", ("a", None), DAYS[0], DAYS[1]),
        (3, "Public", ("a", None), DAYS[2], DAYS[3]),
    ]
    assert got == sorted(expected, key=repr)
    with pytest.raises(ValueError, match="not later"):
        ResourceHistory(spark, scratch).take_in({DAYS[4]: spark.createDataFrame([], SCHEMA)})
    assert ResourceHistory(spark, scratch).through() == DAYS[4]


def test_one_by_one_or_all_at_once(spark, scratch):
    rng = random.Random(4)
    snapshots = [[(i, rng.choice("ab"), [rng.choice("xy")]) for i in range(40) if rng.random() < 0.8] for _ in DAYS]
    snapshots[3] = []
    expected = []
    for row in {(i, s, c[0]) for rows in snapshots for i, s, c in rows}:
        shown = [(row[0], row[1], [row[2]]) in rows for rows in snapshots]
        for at, there in enumerate(shown):
            if there and not (at and shown[at - 1]):
                end = next((day for day, still in zip(DAYS[at:], shown[at:]) if not still), None)
                expected.append((row[0], row[1], (row[2],), DAYS[at], end))
    expected.sort(key=repr)
    assert taken_in(spark, f"{scratch}/all", snapshots, [range(5)]) == expected
    assert taken_in(spark, f"{scratch}/each", snapshots, [[i] for i in range(5)]) == expected


def test_a_new_history_has_no_periods(spark, scratch):
    history = ResourceHistory(spark, scratch)
    assert history.through() is None
    with pytest.raises(ValueError, match="no snapshot"):
        history.periods()


def test_each_snapshot_is_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    def seen(status):
        computed.add(1)
        return status

    once = F.udf(seen, "string").asNondeterministic()
    frames = {day: spark.createDataFrame([(i, "Public", ["a"]) for i in range(20)], SCHEMA).withColumn("status", once("status")) for day in DAYS[:3]}
    ResourceHistory(spark, scratch).take_in(frames)
    assert computed.value == 60
