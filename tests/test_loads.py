"""Typed loads through the warehouse: failure keeps the old rows, repeats are stable.

Sheet rows built here are made up for the test, with deliberately bad values.
"""

from __future__ import annotations

import pytest
from helpers import frame
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundflow import jobs
from fundflow.sources.feeds import COST_OVERRUNS, TARGET_SHEET, LoadError, feed_type_report, load_feed
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import scan_table


def _sheet(spark, small_dir, rows):
    return frame(spark, scan_table(spark, small_dir, "target_sheet"), rows)


def test_load_replaces_only_after_success(spark, small_dir, scratch):
    store = Warehouse(spark, scratch)
    good = _sheet(spark, small_dir, [
        dict(category="1", district_mpo_division="AUS - Austin", carryovers="10", fy_2026="5"),
        dict(category="1", district_mpo_division="TOTAL", carryovers="NULL", fy_2026="null"),
        dict(category="2", district_mpo_division="Null", carryovers="", fy_2026=" 7")])
    # " 7" is not a plain number: fields of this sheet are not trimmed.
    with pytest.raises(LoadError):
        load_feed(good, TARGET_SHEET, store)
    assert store.read("target_sheet").count() == 0
    fixed = _sheet(spark, small_dir, [
        dict(category="1", district_mpo_division="AUS - Austin", carryovers="10", fy_2026="5"),
        dict(category="2", district_mpo_division="Null", carryovers="", fy_2026="-7.25")])
    assert load_feed(fixed, TARGET_SHEET, store) == 2
    bad = _sheet(spark, small_dir, [dict(category="1", carryovers="abc")])
    with pytest.raises(LoadError):
        load_feed(bad, TARGET_SHEET, store)
    rows = sorted((r.category, r.district_mpo_division, r.carryovers, r.fy_2026)
                  for r in store.read("target_sheet").collect())
    assert rows == [("1", "AUS - Austin", 10.0, 5.0), ("2", "Null", None, -7.25)]


def test_load_is_repeatable(spark, small_dir, scratch):
    store = Warehouse(spark, scratch)
    raw = scan_table(spark, small_dir, "cost_overruns")
    load_feed(raw, COST_OVERRUNS, store)
    first = store.read("cost_overruns").drop("ingested_at").collect()
    load_feed(raw, COST_OVERRUNS, store)
    again = store.read("cost_overruns").drop("ingested_at").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert len(first) == raw.count()
    assert store.read("cost_overruns").select("ingested_at").distinct().count() == 1


def test_header_only_feed_gives_empty_typed_table(spark, small_dir, scratch):
    store = Warehouse(spark, scratch)
    empty = _sheet(spark, small_dir, [])
    assert load_feed(empty, TARGET_SHEET, store) == 0
    assert store.read("target_sheet").columns[-1] == "ingested_at"


def test_type_report_counts(spark, small_dir):
    rows = _sheet(spark, small_dir, [dict(carryovers="1,5", fy_2026="x"), dict(carryovers="2")])
    got = {r.column_name: (r.bad_values, r.null_values)
           for r in feed_type_report(rows, TARGET_SHEET).collect()}
    assert got["carryovers"] == (1, 0) and got["fy_2026"] == (1, 1) and got["fy_2035"] == (0, 2)
    assert len(got) == 11


def test_append_keeps_earlier_rows_until_a_replace(spark, scratch):
    store = Warehouse(spark, scratch)
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,), (3,)], "x int")
    assert store.append("t", one) == 1
    assert store.append("t", two) == 3
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.replace("t", one)
    assert [r.x for r in store.read("t").collect()] == [1]


def test_tables_refreshed_together_change_together_or_not_at_all(spark, scratch):
    store = Warehouse(spark, scratch)
    one, two = spark.range(1), spark.range(2)
    assert store.replace_all({"a": one, "b": one}) == {"a": 1, "b": 1}
    # A made-up failure while the second table is written.
    failing = two.select(F.when(F.col("id") >= 0, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(PySparkException):
        store.replace_all({"a": two, "b": failing})
    assert (store.read("a").count(), store.read("b").count()) == (1, 1)
    store.append("a", two)
    assert store.replace_all({"a": two, "b": two}) == {"a": 2, "b": 2}
    assert (store.read("a").count(), store.read("b").count()) == (2, 2)


def test_line_steps_are_stored_and_outputs_published(spark, small_dir):
    store = Warehouse.in_shared_folder(spark)
    for job, table in ((jobs.eligible_lines, "eligible_lines"), (jobs.rejected_lines, "rejected_lines")):
        rows = job(spark, small_dir)
        assert rows.count() == store.read(table).count() > 0
    summary = jobs.funding_summary(spark, small_dir)
    assert spark.table("funding_summary").columns == spark.table("funding_summary_secure").columns == summary.columns


def test_session_settings_keep_caller_values():
    from fundflow.session import RECOMMENDED, configure
    seen = {}

    class Recorder:
        def config(self, key, value):
            seen[key] = value
            return self

    configure(Recorder(), {"spark.sql.session.timeZone": "Europe/Paris"})
    assert seen["spark.sql.session.timeZone"] == "Europe/Paris"
    assert seen["spark.sql.adaptive.enabled"] == RECOMMENDED["spark.sql.adaptive.enabled"]
