"""Column functions and generic operators on small rows built here, with odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundflow.functions import full_match, parse_decimal
from fundflow.operators import (
    drop_marker_rows,
    exclude_values,
    keep_matching,
    quarantine,
    reconcile,
    top_n_per_group,
    unpivot_periods,
)
from fundflow.plans.change_orders import csv_fields, metric_name
from fundflow.plans.targets import label_type


def _one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v"))).first()[0]


def test_csv_fields(spark):
    line = ' District ,"12,345",, 141 ,"say ""hi""",x,'
    assert _one(spark, csv_fields, line) == ["District", "12,345", None, "141", 'say "hi"', "x", None]
    assert _one(spark, csv_fields, "") == [None]


def test_metric_name(spark):
    assert _one(spark, metric_name, "11 - Border ($1.5B)") == "11_Border_($1.5B)"
    assert _one(spark, metric_name, "4 - Urban Links") == "4_Urban_Links"


def test_plain_numbers(spark):
    values = ["12", "-3.50", "+7", "1,234", "n/a", "1e5", " 5", "5.", ".5", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string")
           .select(parse_decimal("v")).collect()]
    assert got == [12.0, -3.5, 7.0, None, None, None, None, None, None, None]


def test_full_match_is_whole_and_case_insensitive(spark):
    df = spark.createDataFrame([("AB09",), ("ab09x",), ("x09\n",), (None,)], "v string")
    got = [r[0] for r in df.select(full_match("v", ".*09")).collect()]
    assert got == [True, False, False, None]


def test_label_type(spark):
    labels = ["ABC - Austin", " Xyz MPO ", "abc - x", "Rural Statewide", "Carbon Flex", "AB - x"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in labels], "v string")
           .select(label_type(F.col("v"))).collect()]
    assert got == ["DISTRICT", "MPO", "OTHER", "STATEWIDE", "OTHER", "OTHER"]


def test_filters_and_nulls(spark):
    df = spark.createDataFrame([(" canceled ",), ("Active",), (None,), ("CANCELLED",)], "s string")
    assert sorted(r.s or "" for r in exclude_values(df, "s", ["CANCELLED", "CANCELED"]).collect()) == [
        "", "Active"]
    assert [r.s for r in keep_matching(df, {"s": "active"}).collect()] == ["Active"]
    assert [r.s for r in drop_marker_rows(df, "s", "Active").collect()] == [" canceled ", "CANCELLED"]
    clean, bad = quarantine(df, F.coalesce(F.col("s").isNull(), F.lit(False)))
    assert clean.count() + bad.count() == df.count()


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, None)], "k string, fy_2026 double, fy_2027 double")
    rows = sorted(tuple(r) for r in unpivot_periods(df, ["k"], ["fy_2026", "fy_2027"]).collect())
    assert rows == [("a", 2026, 1.0), ("a", 2027, None)]


def test_reconcile_keeps_both_sides(spark):
    left = spark.createDataFrame([("x", 1.0), ("y", None), (None, 5.0)], "k string, a double")
    right = spark.createDataFrame([("x", 2.0), ("z", 3.0), (None, 4.0)], "k string, b double")
    rows = sorted((r.k or "", r.a, r.b) for r in reconcile(left, right, ["k"], ["a"], ["b"]).collect())
    assert rows == [("", 0.0, 4.0), ("", 5.0, 0.0), ("x", 1.0, 2.0), ("y", 0.0, 0.0), ("z", 0.0, 3.0)]


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("g", i, float(i % 3)) for i in range(10)] + [(None, 1, 1.0)],
                               "g string, id int, v double")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2)
    assert sorted((r.g or "", r.rank, r.id) for r in got.collect()) == [
        ("", 1, 1), ("g", 1, 2), ("g", 2, 5)]


def test_backfill_columns(spark):
    from fundflow.operators.reshape import backfill_columns
    df = spark.createDataFrame([("a", None), ("b", "kept"), ("c", None)], "k string, x string")
    got = backfill_columns(df, "k", {"x": {"a": "A"}, "y": {"b": "B"}}).collect()
    assert sorted(tuple(r) for r in got) == [("a", "A", ""), ("b", "kept", "B"), ("c", "", "")]
