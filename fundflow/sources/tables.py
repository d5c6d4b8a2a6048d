"""Scans of the stored input tables.

Inputs live as one Parquet dataset per table in a folder given by the caller.
Reading through ``spark.read.parquet`` lets Catalyst push filters and column
pruning into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "project_lines",
    "lettings",
    "cost_overruns",
    "target_sheet",
    "category_rules",
    "mpo_lookup",
    "change_order_files",
)


# Project-line columns as extracted upstream; the amounts and the year are typed.
_PROJECT_LINES = """
    district_division_abbr string, district_division string, mpo_description string,
    funding_category string, authorized_amount double, project_id string, csj string,
    ccsj string, estimated_fiscal_year int, responsible_district_name string, county string,
    highway string, project_description string, limits_from string, limits_to string,
    let_schedule_fiscal_year string, let_type_description string,
    waterfall_force_account_charge double, waterfall_incentives_disincentives_charge double,
    project_stage string, funding_line_number string, work_program_code string, pid_code string,
    funding_approval_status_description string, funding_group_name string,
    alternative_delivery string"""


def _text_table(spec_name: str) -> str:
    from fundflow.sources.feeds import FEEDS
    return ", ".join(f"`{c}` string" for c in FEEDS[spec_name].names)


def declared_schema(name: str) -> str | None:
    """DDL of an input table as delivered (the text feeds are all text)."""
    if name == "project_lines":
        return _PROJECT_LINES
    if name in ("lettings", "cost_overruns", "target_sheet"):
        return _text_table(name)
    return {
        "category_rules": "rule_position bigint, category_parent string, "
                          "work_program_exact string, work_program_regex string, pid_exact string, "
                          "pid_regex string, new_category string, org_scope string, "
                          "comments string, is_active boolean, valid_from timestamp, "
                          "valid_to timestamp",
        "mpo_lookup": "mpo_description string, mpo_short string, district string, "
                      "district_abbr string, change_orders_mpo string",
        "change_order_files": "file_path string, line_no int, line_text string, "
                              "landed_at timestamp",
    }.get(name)


def scan_table(spark: SparkSession, folder: str, name: str, infer: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema, which spares a job per
    table to infer it; ``infer=True`` (or an unknown name) reads the schema
    from the files.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    ddl = None if infer else declared_schema(name)
    return spark.read.schema(ddl).parquet(path) if ddl else spark.read.parquet(path)


@dataclass(frozen=True)
class Feeds:
    """The seven input relations of one reconciliation run."""

    project_lines: DataFrame
    lettings: DataFrame
    cost_overruns: DataFrame
    target_sheet: DataFrame
    category_rules: DataFrame
    mpo_lookup: DataFrame
    change_order_files: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(**{t: scan_table(spark, folder, t) for t in TABLES})


def delivered_versions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Per input table of ``folder`` a text that changes when its files do: their paths, sizes and times.

    Only the file listing is read, never the files.
    """
    root = folder.rstrip("/")
    files = spark.read.format("binaryFile").load([f"{root}/{t}.parquet" for t in TABLES])
    table = F.regexp_extract("path", rf"({'|'.join(TABLES)})\.parquet(?:/[^/]*)?$", 1)
    state = F.xxhash64("path", "length", F.col("modificationTime").cast("double"))
    found = files.groupBy(table.alias("name")).agg(F.count("*").alias("n"), F.bit_xor(state).alias("state"))
    return {row["name"]: f"{row['n']} files {row['state']:x}" for row in found.collect()}
