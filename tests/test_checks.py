import datetime as dt
import math

import pytest

from catalake.operators import checks as Q


def one(spark, values, ddl="v bigint"):
    return spark.createDataFrame([(v,) for v in values], ddl)


@pytest.mark.parametrize("values,passed", [([], True), ([1, 2], True), ([1, 1], False), ([1, None], False)])
def test_check_unique(spark, values, passed):
    assert Q.check_unique(one(spark, values), "v").first().passed is passed


@pytest.mark.parametrize("left,right,passed", [(0, 0, True), (9, 9, True), (9, 12, False)])
def test_check_row_counts(spark, left, right, passed):
    a = one(spark, list(range(left)))
    b = one(spark, [x * 7 for x in range(right)])
    r = Q.check_row_counts(a, b).first()
    assert (r.left_rows, r.right_rows, r.passed) == (left, right, passed)


def test_check_non_empty(spark):
    assert Q.check_non_empty(one(spark, [None])).first().passed is True
    assert Q.check_non_empty(one(spark, [])).first().passed is False


@pytest.mark.parametrize(
    "values,ddl,passed",
    [([], "v bigint", True), ([""], "v string", True), ([0.0], "v double", True), ([1, None], "v bigint", False), ([math.nan], "v double", False)],
)
def test_check_no_missing(spark, values, ddl, passed):
    r = Q.check_no_missing(one(spark, values, ddl)).first()
    assert r.passed is passed and r.column_name == "v"


@pytest.mark.parametrize("values,ddl,passed", [([], "v bigint", True), ([99], "v bigint", True), ([math.nan], "v double", True), ([None], "v bigint", False)])
def test_check_no_orphans(spark, values, ddl, passed):
    assert Q.check_no_orphans(one(spark, values, ddl), ["v"]).first().passed is passed


@pytest.mark.parametrize(
    "values,passed",
    [([0, 1], True), ([-1], True), ([None], True), ([0, None], True), ([], False), ([0, 0], False)],
)
def test_check_nonzero(spark, values, passed):
    assert Q.check_nonzero(one(spark, values)).first().passed is passed


def test_check_equal(spark):
    a = one(spark, [3, 1, 2])
    b = one(spark, [1, 2, 3])
    assert Q.check_equal(a, b).first().passed is True
    r = Q.check_equal(one(spark, [1, 1]), one(spark, [1])).first()
    assert (r.same_schema, r.left_only, r.right_only, r.passed) == (True, 1, 0, False)
    r = Q.check_equal(one(spark, [1]), one(spark, [1.0], "v double")).first()
    assert r.same_schema is False and r.passed is False


def test_check_equal_nulls_and_arrays(spark):
    ddl = "k bigint, a array<string>"
    a = spark.createDataFrame([(None, ["x", None]), (1, None)], ddl)
    b = spark.createDataFrame([(1, None), (None, ["x", None])], ddl)
    assert Q.check_equal(a, b).first().passed is True
    c = spark.createDataFrame([(1, None), (None, [None, "x"])], ddl)
    assert Q.check_equal(a, c).first().passed is False


def test_missing_from(spark):
    req = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "name string")
    present = spark.createDataFrame([("a",), ("B",), ("z",)], "name string")
    assert sorted(r.name for r in Q.missing_from(req, present, "name").collect()) == ["b", "c"]


def test_require_raises_naming(spark):
    with pytest.raises(Q.CheckFailed, match="my check"):
        Q.require(Q.check_unique(one(spark, [1, 1]), "v"), "my check")


def test_wide_rows_are_compared_without_moving_them(spark):
    ddl = "k int, t timestamp_ntz, x double, s string, a array<string>"
    at = dt.datetime(2020, 1, 1, 0, 0, 0, 1)
    left = spark.createDataFrame([(1, at, 0.0, "long text", ["a", None]), (1, at, 0.0, "long text", ["a", None])], ddl)
    right = spark.createDataFrame([(1, at, -0.0, "long text", ["a", None]), (1, at.replace(microsecond=2), 0.0, "long text", ["a", None])], ddl)
    diff = Q.multiset_difference(left, right)
    assert tuple(diff.first()) == (1, 1, 2, 2), "zeros are equal whatever their sign, times differ by a microsecond"
    moved = [line for line in diff._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert len(moved) == 1 and "__c3" not in moved[0] and "__c4" not in moved[0]
