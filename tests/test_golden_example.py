"""A small worked example through all three outputs, with values derived by hand.

All rows are made up for the test: a handful of projects, lettings, targets and
one change-order sheet that exercise awarded amounts, classification ties,
organisation merges, pools, exceptions and change-order families.
"""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import frame

from fundflow.plans.outputs import Reconciliation
from fundflow.sources.tables import Feeds, scan_table

HGAC = "Houston-Galveston Area Council of Government"

# The seeded classification rules: (parent, wp exact, wp regex, pid exact, new category, scope).
RULES = [
    ("1", None, None, None, "1", "District"), ("2", None, None, None, "2", "MPO"),
    ("4", "04CN", None, None, "4R", "District"), ("4", "043C", None, None, "4U", "District"),
    ("4", "1904U", None, None, "4U", "District"), ("5", None, None, None, "5", "MPO"),
    ("6", None, None, None, "6", "Statewide"), ("7", None, None, None, "7", "MPO"),
    ("8", None, None, None, "8", "Statewide"), ("9", None, ".*09", None, "9", "MPO"),
    ("9", None, ".*FX", None, "9", "Division"), ("9", None, ".*JA", None, "9", "Division"),
    ("9", None, ".*TP", None, "9", "Division"), ("9", None, None, "BRA", "9", "Division"),
    ("9", None, None, "TE", "9", "Division"), ("9", None, None, "SRS", "9", "Division"),
    ("9", "FRH09M", None, None, "9", "MPO"), ("10", "10CBNM", None, None, "10CR", "MPO"),
    ("10", "10CBNS", None, None, "10CR", "Statewide"), ("10", None, None, None, "10", "Statewide"),
    ("11", "11SF", None, None, "11SF", "District"), ("11", "11PES", None, None, "11ES", "District"),
    ("11", "16B11", None, None, "11", "Division"), ("11", "COCO", None, None, "11", "Division"),
    ("11", None, ".*11", None, "11", "District"), ("12", None, None, None, "12", "District"),
    ("DA", None, None, None, "DA", "District"),
]

LOOKUP = [
    (HGAC, "HGAC MPO", "Houston", "HOU/BMT", "[BMT & HOU] HGAC TMA"),
    (HGAC, "HGAC MPO", "Beaumont", "HOU/BMT", "[BMT & HOU] HGAC TMA"),
    ("South East Texas Regional Planning Commission", "SETRPC MPO", "Beaumont", "BMT", ""),
    ("Capital Area Metropolitan Planning Organization", "CAMPO MPO", "Austin", "AUS",
     "[AUS] CAMPO TMA"),
]

# csj, line, abbr, district, category, wp, mpo, year, amount, stage, alternative delivery
LINES = [
    ("A", "1", "AUS", "Austin", "1", "101", None, 2026, 100.0, "Active", None),
    ("A", "2", "AUS", "Austin", "1", "101", None, 2026, 50.0, "Active", None),
    ("A", "3", "AUS", "Austin", "1", "101", None, 2026, 30.0, "Active", None),
    ("B", "1", "AUS", "Austin", "1", "101", None, 2027, 200.0, "Active", " Yes "),
    ("C", "1", "HOU", "Houston", "2", "2M", HGAC, 2026, 300.0, "Active", None),
    ("D", "1", "BMT", "Beaumont", "2", "2M", HGAC, 2026, 40.0, "Active", None),
    ("E", "1", "ELP", "El Paso", "4", "04CN", None, 2026, 70.0, "Active", None),
    ("F", "1", "AUS", "Austin", "11", "16B11", None, 2026, 25.0, "Active", None),
    ("G", "1", "AUS", "Austin", "2", "2M", None, 2026, 10.0, "Active", None),
    ("H", "1", "AUS", "Austin", "11", "77XY", None, 2026, 11.0, "Active", None),
    ("I", "1", "AUS", "Austin", "4", "04ZZ", None, 2026, 12.0, "Active", None),
    ("J", "1", "AUS", "Austin", "3", "3L", None, 2026, 13.0, "Active", None),
    ("K", "1", "AUS", "Austin", "1", "101", None, 2026, 14.0, " canceled ", None),
    ("L", "1", "AUS", "Austin", "1", "101", None, 2036, 15.0, "Active", None),
]

# csj, line, category, wp, funding amount, actual let date, force account, incentive
AWARDS = [
    ("A", "1", "1", "101", "110", "10/1/2025", "5", "-2"),
    ("A", "2", "1", "101", "55", "10/1/2025", "", "1"),
    ("B", "1", "1", "101", "999", "10/1/2025", "0", "0"),
    ("C", "1", "2", "2M", "888", "", "0", "0"),
]

TARGETS = [
    ("1", "AUS - Austin", "10", "500", "600"), ("1", "TOTAL", "10", "500", "600"),
    ("2", "HOU/BMT - HGAC MPO", "0", "400", ""), ("4R", "Statewide Rural", "5", "1000", "900"),
    ("8", "Safety A", "1", "10", "20"), ("8", "Safety B", "2", "30", "40"),
    ("10CR", "Carbon Flex", "0", "7", "8"), ("11SF", "Statewide Safety", "9", "9", "9"),
]

SHEET = [
    "District,1 - Upkeep,2 - Metro,2 - Urban,8 - Safety,3 - Local",
    "AUSTIN,4,,,1,99",
    "EL PASO,6,,,n/a,",
    "[BMT & HOU] HGAC TMA,,2,3,,",
    "NOWHERE,8,,,,",
]


@pytest.fixture(scope="module")
def run(spark, small_dir):
    def template(name):
        return scan_table(spark, small_dir, name)

    at = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    rules = frame(spark, template("category_rules"), [
        dict(rule_position=i + 1, category_parent=p, work_program_exact=we, work_program_regex=wr,
             pid_exact=pe, new_category=nc, org_scope=sc, is_active=True, valid_from=at)
        for i, (p, we, wr, pe, nc, sc) in enumerate(RULES)])
    lookup = frame(spark, template("mpo_lookup"), [
        dict(mpo_description=a, mpo_short=b, district=c, district_abbr=d, change_orders_mpo=e)
        for a, b, c, d, e in LOOKUP])
    lines = frame(spark, template("project_lines"), [
        dict(csj=c, funding_line_number=ln, district_division_abbr=ab, district_division=di,
             funding_category=cat, work_program_code=wp, mpo_description=mpo,
             estimated_fiscal_year=y, authorized_amount=amt, project_stage=st,
             alternative_delivery=alt, funding_group_name="Construction",
             funding_approval_status_description="Approved")
        for c, ln, ab, di, cat, wp, mpo, y, amt, st, alt in LINES])
    lettings = frame(spark, template("lettings"), [
        dict(let_year="2026", csj=c, funding_line_no=ln, category=cat, work_program=wp,
             funding_amount=fa, actual_let_date=d) for c, ln, cat, wp, fa, d, _, _ in AWARDS])
    overruns = frame(spark, template("cost_overruns"), [
        dict(control_section_job_csj=c, funding_line_number=ln, funding_category=cat,
             work_program_code=wp, force_account_waterfall=f, incentive_disincentive_waterfall=i)
        for c, ln, cat, wp, _, _, f, i in AWARDS])
    targets = frame(spark, template("target_sheet"), [
        dict(category=c, district_mpo_division=lbl, carryovers=co, fy_2026=a, fy_2027=b)
        for c, lbl, co, a, b in TARGETS])
    files = frame(spark, template("change_order_files"), [
        dict(file_path="landing/change_orders/change_orders_2026_01.csv", line_no=i + 1,
             line_text=t, landed_at=at) for i, t in enumerate(SHEET)])
    return Reconciliation(Feeds(lines, lettings, overruns, targets, rules, lookup, files))


def test_project_detail(run):
    rows = [(r.district_mpo_division, r.district, r.csj, r.category, r.fy, r.authorized_amount,
             r.orig_authorized_amount, r.db_or_dbb) for r in run.project_detail.collect()]
    # Rows equal in the sort keys may come in any order.
    assert sorted(rows[:3]) == sorted([("AUS - Austin", "Austin", "A", "1", 2026, a, o, "DBB")
                                       for a, o in [(113.0, 100.0), (0.0, 50.0), (0.0, 30.0)]])
    assert rows[3:] == [
        ("AUS - Austin", "Austin", "B", "1", 2027, 200.0, 200.0, "DB"),
        ("ELP - El Paso", "El Paso", "E", "4R", 2026, 70.0, 70.0, "DBB"),
        ("HOU/BMT - HGAC MPO", "Beaumont", "D", "2", 2026, 40.0, 40.0, "DBB"),
        ("HOU/BMT - HGAC MPO", "Houston", "C", "2", 2026, 300.0, 300.0, "DBB"),
        ("Rider 11B Program", "Austin", "F", "11", 2026, 25.0, 25.0, "DBB"),
    ]


def test_variance_report(run):
    rows = {(r.csj, r.category, r.org_scope, r.error_description)
            for r in run.variance_report.collect()}
    assert rows == {
        ("H", "11", None, "Category & Work Program Mismatch"),
        ("G", "2", "MPO", "Missing MPO Description for MPO Category"),
        ("I", "4", None, "Other Error, Needs further investigation"),
    }


def test_funding_summary(run):
    rows = run.funding_summary.collect()
    assert len(rows) == 63
    early = sorted((r.category, r.district_mpo_division or "", r.fy, r.total_authorized_amount,
                    r.total_targets, r.carryovers, r.targets_carryovers_combined,
                    r.change_orders_amount) for r in rows if r.fy <= 2027)
    assert early == sorted([
        ("1", "AUS - Austin", 2026, 113.0, 500.0, 10.0, 510.0, 4.0),
        ("1", "AUS - Austin", 2027, 200.0, 600.0, 0.0, 600.0, 0.0),
        ("1", "ELP - El paso", 2026, 0.0, 0.0, 0.0, 0.0, 6.0),
        ("1", "", 2026, 0.0, 0.0, 0.0, 0.0, 8.0),
        ("10CR", "Carbon Flex", 2026, 0.0, 7.0, 0.0, 7.0, 0.0),
        ("10CR", "Carbon Flex", 2027, 0.0, 8.0, 0.0, 8.0, 0.0),
        ("10CR", "Carbon Flex", 2027, 0.0, 8.0, 0.0, 8.0, 0.0),
        ("11", "Rider 11B Program", 2026, 25.0, 0.0, 0.0, 0.0, 0.0),
        ("2", "HOU/BMT - HGAC MPO", 2026, 340.0, 400.0, 0.0, 400.0, 5.0),
        ("2", "HOU/BMT - HGAC MPO", 2027, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("4R", "ELP - El Paso", 2026, 70.0, 70.0, 0.0, 70.0, 0.0),
        ("4R", "Statewide Rural", 2026, 0.0, 930.0, 5.0, 935.0, 0.0),
        ("4R", "Statewide Rural", 2027, 0.0, 900.0, 0.0, 900.0, 0.0),
        ("8", "Traffic Division", 2026, 0.0, 40.0, 3.0, 43.0, 1.0),
        ("8", "Traffic Division", 2027, 0.0, 60.0, 0.0, 60.0, 0.0),
    ])
    later = [r for r in rows if r.fy == 2030]
    assert len(later) == 6
    assert sorted((r.category, r.total_targets is None, r.targets_carryovers_combined is None)
                  for r in later) == [("1", False, False), ("10CR", False, False),
                                      ("10CR", True, True), ("2", False, False),
                                      ("4R", True, True), ("8", False, False)]
