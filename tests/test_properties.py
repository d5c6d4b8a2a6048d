"""Properties of the whole reconciliation: empty inputs, partitioning, conservation."""

from __future__ import annotations

from helpers import bag
from pyspark.sql import functions as F

from fundflow.plans.outputs import Reconciliation
from fundflow.sources.tables import TABLES, Feeds, scan_table


def test_empty_inputs_give_empty_outputs(spark, small_dir):
    feeds = Feeds(**{t: scan_table(spark, small_dir, t).limit(0) for t in TABLES})
    run = Reconciliation(feeds)
    assert run.project_detail.count() == 0
    assert run.variance_report.count() == 0
    assert run.funding_summary.count() == 0
    assert run.funding_summary.columns[-1] == "change_orders_amount"


def test_partitioning_does_not_change_results(spark, small_dir):
    plain = Reconciliation(Feeds.from_folder(spark, small_dir))
    tables = {t: scan_table(spark, small_dir, t) for t in TABLES}
    tables["project_lines"] = tables["project_lines"].repartition(7, "county")
    tables["lettings"] = tables["lettings"].repartition(3)
    shuffled = Reconciliation(Feeds(**tables))
    for name in ("funding_summary", "variance_report", "classified"):
        assert bag(getattr(plain, name).collect()) == bag(getattr(shuffled, name).collect())


def test_quarantine_conserves_lines_and_money(spark, small_dir):
    run = Reconciliation(Feeds.from_folder(spark, small_dir))
    assert run.enriched.count() == run.labelled.count() + run.rejected.count()
    total = run.programmed.agg(F.sum("total_authorized_amount")).first()[0]
    lines = run.labelled.agg(F.sum("authorized_amount")).first()[0]
    assert abs(total - lines) < 1e-6
    keys = run.classified.groupBy("csj", "funding_category", "work_program_code", "pid_code",
                                  "funding_line_number").count()
    assert keys.where("count > 1").count() == 0
