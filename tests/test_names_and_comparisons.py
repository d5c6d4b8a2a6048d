"""Repaired organisation names against a brute-force search, and comparisons of programmed money worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import frame

from fundflow import jobs
from fundflow.plans import lines as ln, names
from fundflow.plans.maintenance import extend_rules
from fundflow.sources.feeds import LETTINGS, load_with_rejects, rejected_fields
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import scan_table


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_a_search_of_all_pairs(spark, small_dir):
    rng = random.Random(7)
    known = ["".join(rng.choice("abé c") for _ in range(rng.randrange(3, 9))) for _ in range(12)] + [" Abcabc ", "x\U0001f600yz"]
    seen = {known[0].upper() + " ", None, "", "zzzzzzzzzzzzzz", "xyz"}
    for _ in range(80):  # made-up misspellings, some with an invisible character
        letters = list(rng.choice(known))
        for _ in range(rng.randrange(1, 6)):
            letters.insert(rng.randrange(len(letters) + 1), rng.choice("ab​"))
            letters.pop(rng.randrange(len(letters)))
        seen.add("".join(letters))
    lookup = frame(spark, scan_table(spark, small_dir, "mpo_lookup"), [dict(mpo_description=k) for k in known])
    eligible = frame(spark, scan_table(spark, small_dir, "project_lines"), [
        dict(mpo_description=name, authorized_amount=amount) for name in seen for amount in (1.5, None)])

    form = lambda text: text.strip(" ").lower()
    expected = {}
    for name in seen - {None}:
        if form(name) not in map(form, known):
            distance, nearest = min((edits(form(name), form(k)), k) for k in known)
            expected[name] = (nearest if distance <= 3 else None, distance, 2, 1.5)
    found = {row[0]: tuple(row[1:]) for row in names.repair_mpo_names(eligible, lookup).collect()}
    assert found == expected


def test_repairs_move_money_out_of_the_rejected_lines(spark, small_dir):
    changes = jobs.apply_mpo_repairs(spark, small_dir).collect()
    stored = Warehouse.in_shared_folder(spark).read("repaired_lines")
    before = jobs.classified_lines(spark, small_dir)
    assert stored.drop("mpo_description").withColumnRenamed("delivered_mpo_description", "mpo_description").select(
        *before.columns).exceptAll(before).count() == 0
    rejected = lambda lines: sum(row.authorized_amount or 0 for row in lines.where(
        "org_scope IS NULL OR (org_scope = 'MPO' AND mpo_description IS NULL)").collect())
    assert changes
    assert sum(row.programmed_after - row.programmed_before for row in changes) == pytest.approx(rejected(before) - rejected(stored), abs=0.1)


def test_only_awards_reported_since_change_the_summary(spark, small_dir):
    changes = jobs.summary_changes(spark, small_dir)
    rows = changes.collect()
    assert rows and {row.fy for row in rows} == {2026}
    after = {}
    for row in jobs.funding_summary(spark, small_dir).where("fy = 2026").collect():
        key = (row.category, row.district_mpo_division)
        money = after.get(key, (0, 0))
        after[key] = (money[0] + row.total_authorized_amount, money[1] + row.total_targets)
    for row in rows:
        assert (row.programmed_after, row.target_after) == pytest.approx(after[row.category, row.district_mpo_division])
    if not scan_table(spark, small_dir, "lettings").where("timestamp IS NULL OR trim(timestamp) = ''").count():
        assert jobs.summary_changes(spark, small_dir, dt.datetime(2100, 1, 1)).count() == 0


def test_traced_money_adds_up(spark, small_dir):
    rows = jobs.trace_programmed_money(spark, small_dir).collect()
    assert len(rows) == scan_table(spark, small_dir, "project_lines").select("estimated_fiscal_year").distinct().count()
    for r in rows:
        assert r.source - r.outside_plan - r.ineligible + r.award_change - r.collapsed == pytest.approx(r.rejected + r.reported, abs=0.01)
        assert r.estimated_fiscal_year == 2026 or r.award_change == 0


DAY = dt.datetime(2026, 1, 10, 12, tzinfo=dt.timezone.utc)


def _rules(spark, small_dir, rows):
    template = scan_table(spark, small_dir, "category_rules")
    return frame(spark, template, [dict(rule_position=n, category_parent="1", is_active=True) | row for n, row in enumerate(rows)])


def _lines(spark, small_dir, rows):
    lines = frame(spark, scan_table(spark, small_dir, "project_lines"), [
        dict(csj=str(n), funding_category=c, work_program_code=w, authorized_amount=a, estimated_fiscal_year=2027) for n, (c, w, a) in enumerate(rows)])
    return ln.line_per_key(lines, jobs.actual_amounts(spark, small_dir).limit(0))


def test_faulty_rows_are_set_aside_and_the_rest_loaded(spark, small_dir, scratch):
    """Amounts and dates of some rows are deliberately malformed."""
    rows = [dict(csj=" A ", category="1", funding_amount=" 5 "), dict(csj=" B ", category="1", funding_amount=" 1,5 ", let_date="5/40/2026"),
            dict(csj="C", funding_amount="NULL"), dict(csj="D", tdc_pct="1.5"), dict(csj="D", tdc_pct="1.5")]
    store = Warehouse(spark, scratch)
    raw = frame(spark, scan_table(spark, small_dir, "lettings"), rows)
    assert load_with_rejects(raw, LETTINGS, store) == {"lettings": 2, "lettings_rejects": 3}
    assert sorted((r.csj, r.funding_amount) for r in store.read("lettings").collect()) == [("A", 5.0), ("C", None)]
    rejects = store.read("lettings_rejects")
    assert sorted(r.csj for r in rejects.collect()) == [" B ", "D", "D"]
    assert sorted(map(tuple, rejected_fields(rejects, LETTINGS, ["csj"]).collect())) == [
        ("B", "funding_amount", "1,5", "number"), ("B", "let_date", "5/40/2026", "date"),
        ("D", "tdc_pct", "1.5", "whole number"), ("D", "tdc_pct", "1.5", "whole number")]
