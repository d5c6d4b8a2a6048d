"""Typed loading of the delivered text feeds.

The target sheet, the cost-overrun report and the lettings report arrive as
text, bound to their declared columns by position.  Loading cleans the
fields (optional trimming, null tokens), parses each typed column and checks
that every delivered value parsed.  A load with any unparseable value fails
as a whole and leaves the stored table untouched.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.config import DEFAULT
from fundflow.functions.numbers import MDY_DATE, MDY_TIMESTAMP, PLAIN_DECIMAL, PLAIN_WHOLE
from fundflow.functions.text import sql_literal
from fundflow.sources.store import Warehouse, load_start, ntz_literal

log = logging.getLogger(__name__)

_SPARK_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


class LoadError(RuntimeError):
    """A delivered value does not fit its declared type; nothing was stored."""


@dataclass(frozen=True)
class FeedSpec:
    """Declared columns of a positional feed and how its fields are cleaned."""

    name: str
    columns: tuple[tuple[str, str], ...]
    trim: bool = False
    null_tokens: tuple[str, ...] = DEFAULT.null_tokens

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def typed_columns(self) -> list[tuple[str, str]]:
        return [(c, t) for c, t in self.columns if t != "string"]

    def schema(self, with_audit: bool = True) -> T.StructType:
        fields = [T.StructField(c, _SPARK_TYPES[t]) for c, t in self.columns]
        if with_audit:
            fields.append(T.StructField("ingested_at", T.TimestampNTZType()))
        return T.StructType(fields)


def _spec(name: str, text: str, trim: bool = False) -> FeedSpec:
    cols = []
    for item in text.split(","):
        parts = item.split()
        cols.append((parts[0], parts[1] if len(parts) > 1 else "string"))
    return FeedSpec(name, tuple(cols), trim)


# Targets and carryovers sheet, in file order.
TARGET_SHEET = _spec("target_sheet", """
    category, district_mpo_division, carryovers double, fy_2026 double, fy_2027 double,
    fy_2028 double, fy_2029 double, fy_2030 double, fy_2031 double, fy_2032 double,
    fy_2033 double, fy_2034 double, fy_2035 double""")

# Cost-overrun report, in file order.
COST_OVERRUNS = _spec("cost_overruns", """
    district_division, let_schedule_fiscal_year int, project_estimated_let_date date, highway,
    controlling_project_id_ccsj, control_section_job_csj, funding_line_number bigint,
    funding_approval_status_description, fixed_funds, funding_category, work_program_code,
    estimated_fiscal_year int, filter_for_2_4_12_csj, funding_group_name, let_type_description,
    authorized_amount double, force_account_waterfall double, incentive_disincentive_waterfall double,
    low_bid_by_csj double, waterfall_funding_line_amount double""")

# Contract-award (lettings) report, in file order; its fields are trimmed.
LETTINGS = _spec("lettings", """
    let_year int, district, category, analysis_report_description, funding_amount double,
    cat_series double, appn_code, ccsj, csj, district_let_date date, letting_code,
    approved_let_date date, actual_let_date date, est_lowbid double, project_number, pid,
    fixed_flag, fed_pct double, state_pct double, local_pct double, federal_amount double,
    state_amount double, local_amount double, let_date date, mpo_cd_dscr, county, work_program,
    utp_authority, project_description, highway, row_csj, toll_flag, func_class bigint,
    project_class, nhs_flag, comments, state_source, est_cost double, cda_code,
    funding_line_no bigint, limit_from, limit_to, appl_pct double, fpaa,
    bid_received_until_date date, planned_let_date date, funds_subgroupling, fund_grouping,
    let_type_description, mnte_ordr_dt date, mnte_ordr_nbr, nepa_clear_dt date,
    proj_class_dscr, project_id, proj_cnty_1, proj_stage, project_subtype, proj_type,
    row_project_id, seal_flag, short_description, timestamp timestamp_ntz, tdc,
    tdc_pct bigint""", trim=True)

FEEDS = {s.name: s for s in (TARGET_SHEET, COST_OVERRUNS, LETTINGS)}


def _matches(v: str, regex: str) -> str:
    return f"regexp_like({v}, {sql_literal(chr(92) + 'A(?:' + regex + ')' + chr(92) + 'z')})"


def parse_sql(v: str, type_: str) -> str:
    """SQL expression parsing cleaned text ``v`` into ``type_``; a wrong form gives NULL."""
    if type_ == "string":
        return v
    if type_ == "double":
        return f"CASE WHEN {_matches(v, PLAIN_DECIMAL)} THEN try_cast({v} AS DOUBLE) END"
    if type_ in ("int", "bigint"):
        return f"CASE WHEN {_matches(v, PLAIN_WHOLE)} THEN try_cast({v} AS {type_.upper()}) END"
    if type_ == "date":
        return (f"CASE WHEN {_matches(v, MDY_DATE)} "
                f"THEN to_date(try_to_timestamp({v}, 'M/d/yyyy')) END")
    if type_ == "timestamp_ntz":
        return (f"CASE WHEN {_matches(v, MDY_TIMESTAMP)} "
                f"THEN CAST(try_to_timestamp({v}, 'M/d/yyyy H:mm') AS TIMESTAMP_NTZ) END")
    raise ValueError(f"unsupported type {type_!r}")


def clean_sql(name: str, spec: FeedSpec) -> str:
    """SQL expression of a field after the feed's trimming and null tokens."""
    v = f"trim(`{name}`)" if spec.trim else f"`{name}`"
    tokens = ", ".join(sql_literal(t) for t in spec.null_tokens)
    return f"CASE WHEN {v} IN ({tokens}) THEN NULL ELSE {v} END"


def bind_by_position(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Name the raw text fields by position: missing ones are NULL, extra ones dropped."""
    have = raw.columns
    exprs = [f"CAST(`{have[i]}` AS STRING) AS `{name}`" if i < len(have)
             else f"CAST(NULL AS STRING) AS `{name}`" for i, name in enumerate(spec.names)]
    return raw.selectExpr(*exprs)


def _wanted(spec: FeedSpec, columns) -> list[tuple[str, str]]:
    if columns is None:
        return list(spec.columns)
    types = dict(spec.columns)
    return [(c, types[c]) for c in columns]


def clean_fields(bound: DataFrame, spec: FeedSpec, columns=None) -> DataFrame:
    """Apply the feed's trimming and null tokens to every (or every wanted) field."""
    return bound.selectExpr(*[f"{clean_sql(c, spec)} AS `{c}`" for c, _ in _wanted(spec, columns)])


DOES_NOT_PARSE = "does not parse"


def typed_view(raw: DataFrame, spec: FeedSpec, columns=None) -> DataFrame:
    """The feed as typed rows; a value that is set but does not parse stops the run, naming its column.

    ``columns`` restricts the result to the named columns, in that order; only these are checked.  Rows of a loaded
    feed, which have their types already, are taken as they are.
    """
    if set(spec.columns) <= set(raw.dtypes):
        return raw.select(*[c for c, _ in _wanted(spec, columns)])

    def typed(name: str, type_: str) -> str:
        if type_ == "string":
            return f"`{name}`"
        stop = f"raise_error({sql_literal(f'{spec.name}: a value of {name} {DOES_NOT_PARSE}')})"
        return f"CASE WHEN `{name}` IS NOT NULL THEN coalesce({parse_sql(f'`{name}`', type_)}, {stop}) END AS `{name}`"

    cleaned = clean_fields(bind_by_position(raw, spec), spec, columns)
    return cleaned.selectExpr(*[typed(c, t) for c, t in _wanted(spec, columns)])


def bad_value_counts(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row: per typed column, the counts of unparseable and of NULL values."""
    cleaned = clean_fields(bind_by_position(raw, spec), spec, [c for c, _ in spec.typed_columns])
    aggs = []
    for c, t in spec.typed_columns:
        aggs.append(f"count(CASE WHEN `{c}` IS NOT NULL AND ({parse_sql(f'`{c}`', t)}) IS NULL "
                    f"THEN 1 END) AS `bad__{c}`")
        aggs.append(f"count(CASE WHEN `{c}` IS NULL THEN 1 END) AS `null__{c}`")
    return cleaned.selectExpr(*aggs)


def feed_type_report(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Long form of ``bad_value_counts``: feed, column_name, bad_values, null_values."""
    wide = bad_value_counts(raw, spec)
    stack = ", ".join(f"'{c}', `bad__{c}`, `null__{c}`" for c, _ in spec.typed_columns)
    return wide.selectExpr(
        f"stack({len(spec.typed_columns)}, {stack}) as (column_name, bad_values, null_values)"
    ).selectExpr(f"'{spec.name}' AS feed", "column_name", "CAST(bad_values AS BIGINT) AS bad_values",
                 "CAST(null_values AS BIGINT) AS null_values")


def load_feed(raw: DataFrame, spec: FeedSpec, store: Warehouse, table: str | None = None,
              mode: str = "replace") -> int:
    """Type, stamp and store a feed in one pass; returns the number of rows in the table.

    The target table is created from the declared schema when missing.  A bad
    value raises ``LoadError``; nothing is published and the stored rows stay
    as they were.
    """
    table = table or spec.name
    started = load_start()
    store.ensure(table, spec.schema())
    rows = stamp_ingested(typed_view(raw, spec), started)
    try:
        n = store.replace(table, rows) if mode == "replace" else store.append(table, rows)
    except PySparkException as error:
        found = re.search(rf"{spec.name}: a value of \w+ {DOES_NOT_PARSE}", str(error))
        if not found:
            raise
        raise LoadError(found[0]) from error
    log.info("loaded %d rows into %s", n, table)
    return n


# What a field of each type should have held, as told to those who mend a report.
EXPECTED = {"double": "number", "int": "whole number", "bigint": "whole number", "date": "date", "timestamp_ntz": "timestamp"}


def failed_fields_sql(spec: FeedSpec) -> str:
    """List of a row's fields that are set but do not parse: column_name, raw_value (cleaned) and expected."""
    failures = []
    for c, t in spec.typed_columns:
        v = clean_sql(c, spec)
        failures.append(f"CASE WHEN ({v}) IS NOT NULL AND ({parse_sql(f'({v})', t)}) IS NULL "
                        f"THEN named_struct('column_name', '{c}', 'raw_value', {v}, 'expected', '{EXPECTED[t]}') END")
    return f"array_compact(array({', '.join(failures)}))"


def load_with_rejects(raw: DataFrame, spec: FeedSpec, store: Warehouse, table: str | None = None) -> dict[str, int]:
    """Load a report that may hold faulty values; returns how many rows each of two tables then has.

    Rows that parse completely replace the typed ``table``.  A row with any
    faulty field is set aside whole, as delivered, in ``<table>_rejects``,
    with the list of its faults in ``failed``.  The report is read and tested
    once, and both tables change together.
    """
    table, started = table or spec.name, load_start()
    tested = store.read_parts([store.write(f"{table}_delivered", bind_by_position(raw, spec).selectExpr(
        "*", f"{failed_fields_sql(spec)} AS failed"))])
    good = typed_view(tested.where("size(failed) = 0").drop("failed"), spec)
    sizes = store.replace_all({table: stamp_ingested(good, started), f"{table}_rejects": tested.where("size(failed) > 0")})
    log.info("loaded %s", ", ".join(f"{n} rows into {name}" for name, n in sizes.items()))
    return sizes


def rejected_fields(rejects: DataFrame, spec: FeedSpec, keys: list[str]) -> DataFrame:
    """One row per faulty field of the rows set aside, with the cleaned key columns of its row."""
    return rejects.selectExpr(*[f"{clean_sql(c, spec)} AS `{c}`" for c in keys], "inline(failed)")


def stamp_ingested(df: DataFrame, at, column: str = "ingested_at") -> DataFrame:
    """Set the load time: appended when the column is missing, filled where it is NULL."""
    stamp = ntz_literal(at)
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), stamp))
    return df.withColumn(column, stamp)
