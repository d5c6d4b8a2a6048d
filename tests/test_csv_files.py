"""Reading delivered CSV files: positional feeds, legacy encodings and landed sheets.

All file contents are made up for the test.
"""

from __future__ import annotations

import gzip
import os

from fundflow.plans import change_orders as co
from fundflow.sources.csv_files import read_csv_positional, read_landed_lines
from fundflow.sources.feeds import LETTINGS, TARGET_SHEET, load_feed, typed_view
from fundflow.sources.store import Warehouse


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_positional_feed_pads_short_rows_and_drops_extra(spark, scratch):
    path = os.path.join(scratch, "targets", "targets.csv")
    _write(path, 'Category,Label,Carry\n'
                 '1,"AUS - Austin, East",10,1,2,3,4,5,6,7,8,9,10,99,extra\n'
                 '2,"say ""hi""",NULL\n'
                 '3,Null,\n')
    raw = read_csv_positional(spark, path, TARGET_SHEET)
    rows = {r.category: r for r in raw.collect()}
    assert rows["1"].district_mpo_division == "AUS - Austin, East"
    assert rows["1"].fy_2035 == "10"
    assert rows["2"].district_mpo_division == 'say "hi"' and rows["2"].fy_2026 is None
    store = Warehouse(spark, os.path.join(scratch, "wh"))
    assert load_feed(raw, TARGET_SHEET, store) == 3
    typed = {r.category: r for r in store.read("target_sheet").collect()}
    assert typed["2"].carryovers is None and typed["3"].district_mpo_division == "Null"
    assert typed["1"].carryovers == 10.0


def test_windows_1252_lettings(spark, scratch):
    path = os.path.join(scratch, "lettings", "let.csv")
    header = ",".join(LETTINGS.names)
    fields = [""] * len(LETTINGS.names)
    fields[LETTINGS.names.index("project_description")] = "“Bridge” deck"
    fields[LETTINGS.names.index("timestamp")] = "1/5/2026 7:03"
    fields[LETTINGS.names.index("let_year")] = " 2026 "
    _write(path, header + "\n" + ",".join(fields) + "\n", encoding="cp1252")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    raw = read_csv_positional(spark, path, LETTINGS, encoding="windows-1252")
    row = typed_view(raw, LETTINGS).first()
    assert row.project_description == "“Bridge” deck"
    assert str(row.timestamp) == "2026-01-05 07:03:00"
    assert row.let_year == 2026


def test_landed_sheets_by_name(spark, scratch):
    folder = os.path.join(scratch, "landing")
    _write(os.path.join(folder, "change_orders_2026_01.csv"),
           "District,1 - Upkeep,8 - Safety\nAUSTIN,4,1\n\"EL PASO\",\"1,5\",\n")
    with gzip.open(os.path.join(folder, "change_orders_2026_02.csv.gz"), "wt") as f:
        f.write("8 - Safety,district\n2,AUSTIN\n")
    _write(os.path.join(folder, "readme.txt"), "Monthly change orders.\n")
    lines = read_landed_lines(spark, folder, ".*change_orders.*")
    long = co.load_change_orders(lines).collect()
    got = sorted((os.path.basename(r.file_path), r.district, r.metric_name, r.metric_value)
                 for r in long)
    assert got == [
        ("change_orders_2026_01.csv", "AUSTIN", "1_Upkeep", 4.0),
        ("change_orders_2026_01.csv", "AUSTIN", "8_Safety", 1.0),
        ("change_orders_2026_01.csv", "EL PASO", "1_Upkeep", 0.0),
        ("change_orders_2026_02.csv.gz", "AUSTIN", "8_Safety", 2.0),
    ]
