"""Stored steps: only stale ones are rebuilt, all become visible together, and other sessions read the outputs."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fundflow import jobs
from fundflow.plans.outputs import OUTPUTS, Reconciliation
from fundflow.plans.refresh import STEPS, publish_outputs, refresh, report
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import Feeds, delivered_versions

LINES_ONLY = {"extract_project_lines", "eligible_lines"}


def test_a_new_report_refreshes_what_depends_on_it(spark, small_dir, scratch):
    store, feeds = Warehouse(spark, scratch), Feeds.from_folder(spark, small_dir)
    versions = delivered_versions(spark, small_dir)
    none = replace(feeds, lettings=feeds.lettings.limit(0))
    assert refresh(store, none, versions | {"lettings": "none"}) == dict.fromkeys(STEPS, True)
    publish_outputs(store)
    before = {name: store.version(name) for name in STEPS}
    old = spark.newSession().table("funding_summary").collect()

    # A made-up failure in the last output: the target sheet of this run cannot be read.
    stop = F.raise_error(F.lit("stop")).cast("string")
    failing = replace(feeds, target_sheet=feeds.target_sheet.withColumn("fy_2026", stop))
    with pytest.raises(Exception, match="stop"):
        refresh(store, failing, versions)
    assert {name: store.version(name) for name in STEPS} == before
    assert spark.newSession().table("funding_summary").collect() == old

    rebuilt = refresh(store, feeds, versions)
    assert rebuilt == {name: name not in LINES_ONLY for name in STEPS}
    assert {name for name in STEPS if store.version(name) == before[name]} == LINES_ONLY
    assert refresh(store, feeds, versions) == dict.fromkeys(STEPS, False)

    outputs = publish_outputs(store)
    run = Reconciliation(feeds)
    for name in OUTPUTS:
        rows = getattr(run, name)
        for view in (name, f"{name}_secure"):
            published = spark.newSession().table(view)
            assert published.columns == rows.columns
            assert published.exceptAll(rows).count() == rows.exceptAll(published).count() == 0
    assert outputs["funding_summary"].first() == run.funding_summary.first()
    sizes = {row.relation: (row.refreshed, row.rows) for row in report(store, rebuilt).collect()}
    assert sizes == {name: (rebuilt[name], getattr(run, step.attribute).count()) for name, step in STEPS.items()}


def test_the_summary_alone_stores_no_enriched_lines(spark, small_dir, scratch, monkeypatch):
    store = Warehouse(spark, scratch)
    monkeypatch.setattr(jobs, "_warehouse", lambda session: store)
    summed = jobs.funding_summary(spark, small_dir)
    assert set(store.current()) == {"eligible_lines", "funding_summary"}
    whole = Reconciliation(Feeds.from_folder(spark, small_dir))
    whole.enriched_amounts = whole.enriched
    assert summed.collect() == whole.funding_summary.collect()


def test_a_session_without_a_shared_folder_gets_the_same_rows(spark, small_dir, monkeypatch):
    published = jobs.variance_report(spark, small_dir)
    monkeypatch.setattr(jobs, "configured_folder", lambda session: None)
    rows = jobs.variance_report(spark, small_dir)
    assert rows.columns == published.columns
    assert rows.exceptAll(published).count() == published.exceptAll(rows).count() == 0


def test_versions_follow_the_files(spark, small_dir, scratch):
    before = delivered_versions(spark, small_dir)
    assert len(before) == 7 and before == delivered_versions(spark, small_dir)
    for name in before:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.write.parquet(f"{scratch}/{name}.parquet")
    copied = delivered_versions(spark, scratch)
    spark.read.parquet(f"{small_dir}/lettings.parquet").limit(3).write.mode("append").parquet(f"{scratch}/lettings.parquet")
    assert {name for name, version in delivered_versions(spark, scratch).items() if version != copied[name]} == {"lettings"}
