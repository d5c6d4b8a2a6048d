"""Keyed award store and streaming ingestion: order, split and restarts do not matter."""

from __future__ import annotations

import gzip
import os

import pytest
from helpers import frame
from pyspark.sql import functions as F

from fundflow.plans import change_orders as co
from fundflow.plans import lines as ln
from fundflow.plans.audits import letting_adjustments
from fundflow.plans.maintenance import award_rows, latest_awards, merge_awards
from fundflow.sources.csv_files import stream_landed_lines
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import scan_table
from fundflow.streaming import ingest


def _rows(df):
    return sorted(map(str, df.collect()))


def test_merge_in_any_split_gives_same_store(spark, small_dir, scratch):
    lettings = scan_table(spark, small_dir, "lettings")
    whole = latest_awards(award_rows(lettings))
    store = Warehouse(spark, scratch)
    part = F.pmod(F.xxhash64("csj", "pid"), F.lit(3))
    for i in (2, 0, 1):
        merge_awards(store, "awards", award_rows(lettings.where(part == i)))
    merge_awards(store, "awards", award_rows(lettings.where(part == 0)))
    assert _rows(store.read("awards")) == _rows(whole)
    keys = store.read("awards").groupBy("csj", "funding_line_no", "category", "work_program").count()
    assert keys.where("count > 1").count() == 0


def test_a_merge_rewrites_only_the_divisions_of_its_keys(spark, small_dir, scratch):
    awards = latest_awards(award_rows(scan_table(spark, small_dir, "lettings")))
    store = Warehouse(spark, scratch)
    merge_awards(store, "awards", awards)
    before, rows = {part.table: part for part in store.parts("awards")}, _rows(store.read("awards"))
    one = awards.where(F.col("timestamp").isNotNull()).limit(1).withColumn("timestamp", F.expr("timestamp + INTERVAL 1 DAY"))
    newer = spark.createDataFrame(one.collect(), awards.schema)
    assert merge_awards(store, "awards", newer) == 1
    after = {part.table: part for part in store.parts("awards")}
    assert len([table for table in after if after[table] != before[table]]) == 1
    assert set(_rows(store.read("awards"))) - set(rows) == set(_rows(newer))
    assert store.read("awards").count() == len(rows)
    assert merge_awards(store, "awards", newer.limit(0)) == 0


def _stage(spark, small_dir, landing):
    files = scan_table(spark, small_dir, "change_order_files")
    order = (files.groupBy("file_path").agg(F.min("landed_at").alias("t"))
             .orderBy("t", "file_path").collect())
    for i, row in enumerate(order):
        files.where(F.col("file_path") == row["file_path"]).coalesce(1).write.parquet(
            f"{landing}/{i:05d}")
    return files


def test_stream_survives_restart_without_duplicates(spark, small_dir, scratch):
    landing, ckpt = (os.path.join(scratch, d) for d in ("landing", "ckpt"))
    files = _stage(spark, small_dir, landing)
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    # A second start with the same checkpoint finds nothing new.
    for _ in range(2):
        lines = ingest.landed_lines(spark, landing, files_per_batch=3)
        ingest.stream_change_orders(lines, ckpt, store).awaitTermination()
    got = store.read("change_orders_long").drop("ingested_at")
    expected = co.load_change_orders(files).drop("ingested_at")
    assert _rows(got) == _rows(expected)


def test_delivered_sheets_are_appended_once_as_they_land(spark, scratch):
    """Plain and gzip sheets, one of them with an old modification time, and a batch replayed after a failure."""
    landing, ckpt = (os.path.join(scratch, d) for d in ("landing", "ckpt"))
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    os.makedirs(landing)

    def run():
        lines = stream_landed_lines(spark, landing, ".*change_orders.*", files_per_batch=1)
        ingest.stream_change_orders(lines, ckpt, store).awaitTermination()
        return sorted((os.path.basename(row.file_path), row.district, row.metric_name, row.metric_value)
                      for row in store.read("change_orders_long").collect())

    with open(f"{landing}/change_orders_2026_02.csv", "w") as sheet:
        sheet.write("District,1 - Upkeep,8 - Safety\r\nAUSTIN,4,1\r\n")
    with open(f"{landing}/readme.txt", "w") as other:
        other.write("District,1 - Upkeep\nAUSTIN,9\n")
    first = [("change_orders_2026_02.csv", "AUSTIN", "1_Upkeep", 4.0), ("change_orders_2026_02.csv", "AUSTIN", "8_Safety", 1.0)]
    assert run() == first
    with gzip.open(f"{landing}/change_orders_2026_01.csv.gz", "wt") as sheet:
        sheet.write("8 - Safety,district\n2,WACO\n")
    os.utime(f"{landing}/change_orders_2026_01.csv.gz", (1_000_000_000, 1_000_000_000))
    both = [("change_orders_2026_01.csv.gz", "WACO", "8_Safety", 2.0), *first]
    assert run() == both
    # The last batch was written, but the stream stopped before it noted that.
    commits = f"{ckpt}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert run() == both


def test_refresh_keeps_newest_sheet(spark, small_dir, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    files = _stage(spark, small_dir, landing)
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    rebuilt = []
    q = ingest.refresh_on_arrival(spark, landing, ckpt, store, rebuild=lambda s: rebuilt.append(1),
                                  files_per_batch=2)
    q.awaitTermination()
    newest = co.newest_files(files).first()["file_path"]
    got = store.read("change_orders")
    assert {r.file_path for r in got.select("file_path").distinct().collect()} == {newest}
    expected = co.load_change_orders(files.where(F.col("file_path") == newest))
    assert _rows(got.drop("ingested_at")) == _rows(expected.drop("ingested_at"))
    assert rebuilt


def test_award_stream_resumes_after_restart(spark, small_dir, scratch):
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    lettings = scan_table(spark, small_dir, "lettings")
    part = F.pmod(F.xxhash64(*lettings.columns), F.lit(3))
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    # Two chunks land, the stream runs and stops; the last chunk lands later.
    for i in (0, 1):
        lettings.where(part == i).coalesce(1).write.parquet(f"{landing}/{i:05d}")
    ingest.stream_latest_awards(spark, landing, ckpt, store, files_per_batch=1).awaitTermination()
    lettings.where(part == 2).coalesce(1).write.parquet(f"{landing}/00002")
    ingest.stream_latest_awards(spark, landing, ckpt, store, files_per_batch=1).awaitTermination()
    assert _rows(store.read("awards")) == _rows(latest_awards(award_rows(lettings)))


def _awards(spark, folder, amounts, charges, times: int = 1):
    """Lettings and overrun charges of one line, each of them repeated."""
    lettings = frame(spark, scan_table(spark, folder, "lettings"), [
        dict(let_year="2026", csj="A", funding_line_no="1", category="1", work_program="10", actual_let_date="1/5/2026", funding_amount=a) for a in amounts])
    overruns = frame(spark, scan_table(spark, folder, "cost_overruns"), [
        dict(control_section_job_csj="A", funding_line_number="1", funding_category="1", work_program_code="10",
             force_account_waterfall=force, incentive_disincentive_waterfall=incentive) for force, incentive in charges])
    repeated = lambda rows: rows.crossJoin(spark.range(times)).drop("id")
    return repeated(lettings), repeated(overruns)


@pytest.mark.parametrize("amounts, charges", [
    (["10.25", "7"], [("1", "2"), ("-3", "0.5")]), (["10", None], [("-20", "1"), ("1", None)]), ([None], [("1", "2")]), (["-5"], [("1", "2"), ("2", "2")])])
def test_awards_by_key_follow_from_all_pairs(spark, small_dir, amounts, charges):
    feeds = _awards(spark, small_dir, amounts, charges)
    totals = [row.new_total or 0.0 for row in ln.actual_amounts(*feeds).collect()]
    assert len(totals) == len(amounts) * len(charges)
    assert [row.new_total for row in ln.best_awards(*feeds).collect()] == [max(totals)]
    assert [(row.awards, float(row.awarded)) for row in ln.award_sums(*feeds).collect()] == [(len(totals), sum(totals))]


def test_repeated_awards_are_not_multiplied_out(spark, small_dir):
    """200,000 lettings and as many charges of one line make 40 billion pairs."""
    times = 200_000
    feeds = _awards(spark, small_dir, ["10"], [("1", "2")], times)
    lines = frame(spark, scan_table(spark, small_dir, "project_lines"), [
        dict(csj="A", funding_line_number=line, funding_category="1", work_program_code="10", estimated_fiscal_year=2026, authorized_amount=4.0)
        for line in ("1", "2")])
    [row] = letting_adjustments(lines, ln.award_sums(*feeds)).collect()
    pairs = times * times
    assert tuple(row) == ("A", pairs + 1, 4.0 * pairs + 4.0, 13.0 * pairs, 9.0 * pairs - 4.0)
    assert [row.new_total for row in ln.best_awards(*feeds).collect()] == [13.0]
