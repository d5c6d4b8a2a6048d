"""Physical-plan checks: the hot path stays in the JVM and joins are planned as intended."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fundflow import jobs
from fundflow.plans.audits import top_projects_per_label
from fundflow.plans.names import repair_mpo_names, repaired_lines
from fundflow.plans.outputs import Reconciliation
from fundflow.sources.tables import Feeds


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _steps(spark, folder) -> Reconciliation:
    return Reconciliation(Feeds.from_folder(spark, folder))


@pytest.mark.parametrize("step", [
    lambda steps: steps.funding_summary, lambda steps: steps.project_detail, lambda steps: steps.variance_report,
    lambda steps: steps.classified, lambda steps: top_projects_per_label(steps.labelled)])
def test_no_python_and_no_pair_joins(spark, small_dir, step):
    plan = _plan(step(_steps(spark, small_dir)))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_rules_are_broadcast_and_lines_reduced_before_the_shuffle(spark, small_dir):
    plan = _plan(_steps(spark, small_dir).classified)
    assert "BroadcastHashJoin" in plan
    assert "partial_min(struct(" in plan


def test_whole_lines_are_shuffled_once_however_many_awards(spark, small_dir):
    steps = _steps(spark, small_dir)
    steps.stored_lines = True
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many awards
    try:
        plan = _plan(steps.line_per_key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffled) > 1
    assert [columns for columns in shuffled if "_first" in columns] == []
    assert len([columns for columns in shuffled if "min#" in columns]) == 1


def test_adjusted_lines_are_shuffled_once_however_many_awards(spark, small_dir):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many awards
    try:
        plan = _plan(_steps(spark, small_dir).adjusted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len([columns for columns in shuffled if "project_description" in columns]) == 1


def test_lines_are_not_shuffled_to_repair_their_names(spark, small_dir):
    steps = _steps(spark, small_dir)
    stored = spark.createDataFrame([], steps.classified.schema)
    repairs = repair_mpo_names(steps.eligible, steps.feeds.mpo_lookup)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the number of names were unknown
    try:
        plan = _plan(repaired_lines(stored, repairs, steps.feeds.mpo_lookup))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and [columns for columns in shuffled if "project_description" in columns] == []


@pytest.mark.parametrize("output, scans", [("project_detail", 1), ("variance_report", 1), ("funding_summary", 2)])
def test_project_lines_are_read_once_or_twice(spark, small_dir, output, scans):
    plan = _plan(getattr(_steps(spark, small_dir), output))
    assert len(re.findall(r"Location: .*project_lines\.parquet", plan)) == scans


def test_scans_prune_columns_and_push_filters(spark, small_dir):
    plan = _plan(_steps(spark, small_dir).eligible)
    assert "PushedFilters: [IsNotNull(estimated_fiscal_year)" in plan
    assert "GreaterThanOrEqual(estimated_fiscal_year,2026)" in plan


@pytest.mark.parametrize("step", [
    lambda steps: steps.programmed, lambda steps: steps.balanced, lambda steps: steps.enriched_amounts,
    lambda steps: top_projects_per_label(steps.labelled_amounts)])
def test_sums_read_no_descriptions(spark, small_dir, step):
    plan = _plan(step(_steps(spark, small_dir)))
    assert "authorized_amount" in plan
    assert "project_description" not in plan


def test_only_the_output_is_globally_sorted(spark, small_dir):
    plan = _plan(jobs.funding_summary(spark, small_dir))
    assert plan.count("rangepartitioning") == 1
