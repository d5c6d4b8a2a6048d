"""Classification rules and pools on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest
from helpers import bag, frame

from fundflow import jobs
from fundflow.config import DEFAULT
from fundflow.plans import lines as ln
from fundflow.plans import targets as tg
from fundflow.sources.feeds import COST_OVERRUNS, LoadError, load_feed, typed_view
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import scan_table

# position, parent category, exact code, code pattern, exact PID, PID pattern, new category
RULES = [
    (1, "1", None, None, None, None, "plain"),
    (2, "1", None, "7.*", None, None, "pattern"),
    (3, "1", "70A", None, None, None, "exact"),
    (4, "1", None, None, "TE", None, "pid"),
    (5, "1", None, None, None, "s[rt]s", "pid pattern"),
    (6, "1", None, "70.*", None, "X", "two patterns"),
    (7, "2", "only", None, None, None, "never plain"),
]

# category, code, PID -> new category, rank, rules of that rank
EXPECTED = {
    ("1", "10", None): ("plain", 1, 1),
    ("1", None, None): ("plain", 1, 1),
    ("1", "71", None): ("pattern", 2, 1),
    ("1", "a71", None): ("plain", 1, 1),
    ("1", "70b", "X"): ("pattern", 2, 2),
    ("1", "70A", None): ("exact", 3, 1),
    ("1", "70a", None): ("pattern", 2, 2),
    ("1", "70A", "TE"): ("exact", 3, 2),
    ("1", None, "TE"): ("pid", 3, 1),
    ("1", "10", "SRS"): ("pid pattern", 2, 1),
    ("1", "10", "SRSX"): ("plain", 1, 1),
    ("2", "other", None): (None, None, 0),
    ("9", "10", None): (None, None, 0),
    (None, "10", None): (None, None, 0),
}


def test_the_most_specific_rule_wins_and_then_the_oldest(spark, small_dir):
    at = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    names = ("rule_position", "category_parent", "work_program_exact", "work_program_regex", "pid_exact", "pid_regex", "new_category")
    rows = [dict(zip(names, rule, strict=True), org_scope="District", is_active=True, valid_from=at) for rule in RULES]
    rows += [dict(rows[2], rule_position=8, is_active=False), dict(rows[2], rule_position=9, valid_to=at)]
    rules = frame(spark, scan_table(spark, small_dir, "category_rules"), rows)
    lines = frame(spark, scan_table(spark, small_dir, "project_lines"), [
        dict(csj="A", funding_category=c, work_program_code=w, pid_code=p, estimated_fiscal_year=2027) for c, w, p in EXPECTED])
    none = jobs.actual_amounts(spark, small_dir).limit(0)
    found = ln.with_best_rule(ln.line_per_key(lines, none), ln.active_rules(rules)).collect()
    assert len(found) == len(EXPECTED)
    for row in found:
        category, rank, tied = EXPECTED[row.funding_category, row.work_program_code, row.pid_code]
        assert (row.category, row._rank, row._tied) == (category or row.funding_category, rank, tied)
        assert row.org_scope == ("District" if category else None)


def test_lines_without_descriptions_are_the_same_lines(spark, small_dir):
    """Lines of equal keys differ in places, amounts and descriptions; some of their projects have awards."""
    lines = frame(spark, scan_table(spark, small_dir, "project_lines"), [
        dict(csj=csj, funding_line_number="1", funding_category="1", work_program_code="10", estimated_fiscal_year=year, authorized_amount=amount,
             district_division_abbr=place, district_division="D" if n % 2 else None, mpo_description="M" if n % 3 else None,
             project_id=f"P{(7 * n) % 5}", project_description=f"text {(5 * n) % 7}")
        for csj in "ABC" for n, (year, amount, place) in enumerate(itertools.product((2026, 2027, None), (5.0, 8.0, None), ("X", "Y", None)))
        if csj != "C" or year != 2026])
    awards = spark.createDataFrame([("A", "1", "1", "10", 3.0), ("B", "2", "1", "10", 4.0), ("C", "1", "1", "10", 4.0)],
                                   "csj string, funding_line_number string, category string, work_program string, new_total double")
    whole, short = ln.line_per_key(lines, awards), ln.line_per_key(lines, awards, places_only=True)
    assert set(whole.columns) - set(short.columns) >= {"project_description", "project_id", "orig_authorized_amount"}
    assert bag(whole.select(*short.columns).collect()) == bag(short.collect())
    assert {(row.csj, row.authorized_amount) for row in short.collect()} == {("A", 3.0), ("B", 0.0), ("C", 8.0)}
    assert bag(ln.line_per_key(lines, awards, stored=True).select(*whole.columns).collect()) == bag(whole.collect())


def test_targets_are_reported_under_the_scopes_of_their_category(spark, small_dir):
    """Labels of every shape in categories with one scope, with two and with none."""
    scopes = [("A", "District"), ("A", "MPO"), ("9", "Division"), ("10CR", "Statewide"), ("A", "District")]
    rules = frame(spark, scan_table(spark, small_dir, "category_rules"), [
        dict(rule_position=n, category_parent=c, new_category=c, org_scope=s, is_active=True) for n, (c, s) in enumerate(scopes)])
    labels = [("A", "AUS - Austin"), ("A", "AUS - Small mpo "), ("A", "Rural Statewide pool"), ("9", "Flexible"), ("10CR", "Flexible"),
              ("10CR", "Statewide"), ("B", "AUS - Austin"), (None, "aus - Austin")]
    rows = [(c, label, year, 7.0, 10.0 * n) for n, (c, label) in enumerate(labels) for year in (2026, 2027)]
    targets = spark.createDataFrame(rows + rows[:1], "category string, district_mpo_division string, fy int, carryovers double, total_targets double")
    scoped = tg.scoped_targets(targets, rules)
    types = {(r.category, r.district_mpo_division): r.org_type for r in scoped.collect()}
    assert list(types[label] for label in labels) == ["DISTRICT", "MPO", "STATEWIDE", "OTHER", "OTHER", "STATEWIDE", "DISTRICT", "OTHER"]
    assert {(r.category, r.fy, r.carryovers) for r in scoped.collect()} == {(c, y, 7.0 if y == 2026 else 0.0) for c, _ in labels for y in (2026, 2027)}
    assert {r.expected_org_type for r in scoped.where("category = 'A'").collect()} == {"District", "MPO"}
    assert {r.expected_org_type for r in scoped.where("category = 'B' OR category IS NULL").collect()} == {None}
    fitting = sorted((r.category, r.district_mpo_division, r.fy, r.total_targets) for r in tg.normal_targets(scoped).collect())
    assert fitting == sorted((c, label, y, 10.0 * labels.index((c, label))) for c, label in (
        ("A", "AUS - Austin"), ("A", "AUS - Small mpo "), ("9", "Flexible"), ("10CR", "Flexible"), ("10CR", "Statewide")) for y in (2026, 2027))


def test_programmed_money_and_targets_meet_by_key(spark):
    programmed = spark.createDataFrame([("1", "x", 2026, 5.0), ("1", "X", 2026, 6.0), ("1", None, 2026, 7.0), ("2", "x", 2026, None)],
                                       "category string, district_mpo_division string, fy int, total_authorized_amount double")
    normal = spark.createDataFrame([("1", "x", 2026, 50.0, 1.0), ("1", None, 2026, 70.0, None), ("3", "x", 2027, None, 2.0)],
                                   "category string, district_mpo_division string, fy int, total_targets double, carryovers double")
    assert {tuple(r) for r in tg.programmed_vs_target(programmed, normal).collect()} == {
        ("1", "x", 2026, 5.0, 50.0, 1.0), ("1", "X", 2026, 6.0, 0.0, 0.0), ("1", None, 2026, 7.0, 0.0, 0.0), ("1", None, 2026, 0.0, 70.0, 0.0),
        ("2", "x", 2026, 0.0, 0.0, 0.0), ("3", "x", 2027, 0.0, 0.0, 2.0)}


def test_pools_give_what_their_members_take(spark):
    rows = [("4R", "AUS - Austin", 2026, 70.0, 0.0, 0.0), ("4R", "ELP - El Paso", 2026, 30.0, 5.0, 0.0), ("1", "AUS - Austin", 2026, 9.0, 8.0, 1.0),
            ("12", "HOU - Houston", 2027, 4.0, 0.0, 0.0), ("12", "Statewide Other", 2027, 0.0, 50.0, 0.0)]
    pools = [("4R", "Statewide Rural", 2026, 2.0, 1000.0, "STATEWIDE", "District"), ("12", "Statewide Strategic Priority", 2027, 0.0, 100.0, "STATEWIDE", "District")]
    totals = spark.createDataFrame(rows, "category string, district_mpo_division string, fy int, total_authorized_amount double, total_targets double, carryovers double")
    exceptions = spark.createDataFrame(pools, "category string, district_mpo_division string, fy int, carryovers double, total_targets double, org_type string, expected_org_type string")
    found = {(row.category, row.district_mpo_division): row.total_targets for row in tg.balanced_totals_traced(totals, exceptions, DEFAULT).collect()}
    assert found == {
        ("4R", "AUS - Austin"): 70.0, ("4R", "ELP - El Paso"): 30.0, ("4R", "Statewide Rural"): 900.0, ("1", "AUS - Austin"): 8.0,
        ("12", "HOU - Houston"): 4.0, ("12", "Statewide Other"): 50.0, ("12", "Statewide Strategic Priority"): 96.0,
    }


def test_a_value_that_does_not_parse_stops_the_run(spark, small_dir, scratch):
    """The amount 1,100 is deliberately malformed."""
    rows = frame(spark, scan_table(spark, small_dir, "cost_overruns"), [dict(control_section_job_csj="A", authorized_amount="1,100")])
    with pytest.raises(Exception, match="a value of authorized_amount does not parse"):
        typed_view(rows, COST_OVERRUNS).collect()
    with pytest.raises(LoadError, match="authorized_amount"):
        load_feed(rows, COST_OVERRUNS, Warehouse(spark, scratch))
