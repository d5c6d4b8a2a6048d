"""Full rebuild of the outputs: publishing, and a failed load that changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundflow.plans.maintenance import build_all_outputs
from fundflow.sources.feeds import LoadError
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import TABLES, scan_table


def _copy_tables(spark, src, dst, target_sheet=None):
    for name in TABLES:
        df = target_sheet if (name == "target_sheet" and target_sheet is not None) else scan_table(
            spark, src, name)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_build_publishes_and_survives_a_bad_load(spark, small_dir, scratch):
    good, bad = os.path.join(scratch, "good"), os.path.join(scratch, "bad")
    _copy_tables(spark, small_dir, good)
    # A made-up unparseable carryover in one row of the sheet.
    sheet = scan_table(spark, small_dir, "target_sheet")
    broken = sheet.withColumn("carryovers", F.when(F.col("category") == "1", F.lit("1O0"))
                              .otherwise(F.col("carryovers")))
    _copy_tables(spark, small_dir, bad, broken)
    store = Warehouse(spark, os.path.join(scratch, "wh"))

    sizes = {r.output_name: r.row_count for r in build_all_outputs(spark, good, store).collect()}
    assert set(sizes) == {"project_detail", "funding_summary", "variance_report"}
    for name, n in sizes.items():
        assert spark.table(name).count() == n
        assert spark.table(f"{name}_secure").count() == n
    summary = spark.table("funding_summary").collect()

    with pytest.raises(LoadError):
        build_all_outputs(spark, bad, store)
    assert spark.table("funding_summary").collect() == summary
    assert store.read("funding_summary").count() == sizes["funding_summary"]
