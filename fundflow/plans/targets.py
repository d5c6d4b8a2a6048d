"""Targets and carryovers: reshape the sheet, route it, reconcile with programming.

Everything here is bounded by categories x labels x years, whatever the size
of the project lines, so the shuffles are small; the only join that touches
line-derived data (``programmed_vs_target``) runs after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.config import DEFAULT, Programme
from fundflow.functions.numbers import MONEY, exact_sum
from fundflow.functions.text import full_match, sql_literal
from fundflow.operators.filters import drop_marker_rows
from fundflow.operators.joins import reconcile
from fundflow.operators.reshape import unpivot_periods
from fundflow.operators.rules import first_match
from fundflow.plans.lines import active_rules
from fundflow.sources.feeds import TARGET_SHEET, typed_view

TARGET_COLUMNS = ["category", "district_mpo_division", "fy", "carryovers", "total_targets"]
SCOPED_COLUMNS = TARGET_COLUMNS + ["org_type", "expected_org_type"]
BALANCED_COLUMNS = ["category", "district_mpo_division", "fy", "total_authorized_amount",
                    "total_targets", "carryovers", "targets_carryovers_combined"]


def targets_long(target_sheet: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """One row per category, label, fiscal year and carryover, with the summed target.

    Marker rows and NULL labels are dropped; statewide programmes get their
    fixed label; the collapsed categories are first summed per label and year.
    Carryover is part of the key, so rows sharing a label count equal
    carryovers once and stay apart when carryovers differ.
    """
    sheet = typed_view(target_sheet, TARGET_SHEET)
    sheet = drop_marker_rows(sheet, "district_mpo_division", cfg.marker_label)
    label = first_match([(F.col("category") == c, F.lit(lbl)) for c, lbl in cfg.target_labels],
                        F.col("district_mpo_division"))
    sheet = sheet.withColumn("district_mpo_division", label)
    periods = [f"fy_{y}" for y in cfg.years]
    long = unpivot_periods(sheet, ["category", "district_mpo_division", "carryovers"], periods,
                           "fy", "targets")
    # One aggregation: collapsed categories are summed per label and year
    # (carryovers too); other rows group by their carryover value.
    collapse = F.coalesce(F.col("category").isin(list(cfg.collapsed_target_categories)),
                          F.lit(False))
    keyed = long.select("category", "district_mpo_division", "fy", "targets", "carryovers",
                        collapse.alias("_collapse"),
                        F.when(~collapse, F.col("carryovers")).alias("_carry_key"))
    g = keyed.groupBy("category", "district_mpo_division", "fy", "_collapse", "_carry_key").agg(
        exact_sum("targets").alias("total_targets"), exact_sum("carryovers").alias("_carry_sum"))
    carry = F.when(F.col("_collapse"), F.col("_carry_sum")).otherwise(F.col("_carry_key"))
    return g.select("category", "district_mpo_division", "fy", carry.alias("carryovers"),
                    "total_targets")


def label_type(label: Column) -> Column:
    """MPO, DISTRICT, STATEWIDE or OTHER, from the shape of the trimmed label."""
    t = F.trim(label)
    return first_match([
        (F.upper(F.right(t, F.lit(3))) == "MPO", F.lit("MPO")),
        (full_match(t, "[A-Z]{3} - (?s:.+)", ignore_case=False), F.lit("DISTRICT")),
        (t.ilike("%statewide%"), F.lit("STATEWIDE")),
    ], F.lit("OTHER"))


def scoped_targets(targets: DataFrame, category_rules: DataFrame,
                   cfg: Programme = DEFAULT) -> DataFrame:
    """Targets with the label's organisation type and each scope expected for the category.

    Carryovers count in the base year only.  The row repeats once per distinct
    (category, scope) of the current rules, or appears once with no scope.
    """
    scopes = (active_rules(category_rules)
              .select(F.col("new_category").alias("_scope_category"),
                      F.col("org_scope").alias("expected_org_type")).distinct())
    t = targets.select(
        "category", "district_mpo_division", "fy",
        F.when(F.col("fy") == cfg.base_year, F.col("carryovers")).otherwise(F.lit(0.0))
        .alias("carryovers"),
        "total_targets", label_type(F.col("district_mpo_division")).alias("org_type"))
    joined = t.join(scopes, t["category"] == scopes["_scope_category"], "left")
    return joined.select(*SCOPED_COLUMNS)


def _type_fits(cfg: Programme) -> Column:
    org, exp, cat = F.lower(F.col("org_type")), F.lower(F.col("expected_org_type")), F.col("category")
    allowed = None
    for c, scope in cfg.other_allowed:
        term = (cat == c) & (exp == scope.lower())
        allowed = term if allowed is None else allowed | term
    return (org == exp) | ((org == "other") & allowed)


def normal_targets(scoped: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Distinct targets whose label type fits a scope of their category, plus allowances."""
    return scoped.where(_type_fits(cfg)).distinct()


def exception_targets(scoped: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Mismatched targets still reported, under three policies.

    From the distinct mismatched rows: categories reported when non-zero;
    pooled categories with a statewide label against a district scope, summed
    per label and year; and categories accepted with an OTHER label against a
    statewide scope.  The policies cover disjoint categories, so one
    aggregation serves all three (the first and last group by every column).
    """
    def listed(categories) -> str:
        return f"category IN ({', '.join(sql_literal(c) for c in categories)})"

    mismatched = scoped.where("lower(org_type) <> lower(expected_org_type)").distinct()
    nonzero = (f"coalesce({listed(cfg.exception_nonzero_categories)} "
               "AND (carryovers <> 0 OR total_targets <> 0), false)")
    pooled = (f"coalesce({listed(cfg.exception_pooled_categories)} AND lower(org_type) = "
              "'statewide' AND lower(expected_org_type) = 'district', false)")
    other = (f"coalesce({listed(cfg.exception_other_categories)} AND lower(org_type) = 'other' "
             "AND lower(expected_org_type) = 'statewide', false)")
    keyed = mismatched.where(f"{nonzero} OR {pooled} OR {other}").selectExpr(
        *SCOPED_COLUMNS, f"{pooled} AS _pooled",
        f"CASE WHEN NOT {pooled} THEN carryovers END AS _c_key",
        f"CASE WHEN NOT {pooled} THEN total_targets END AS _t_key")
    g = keyed.groupBy("category", "district_mpo_division", "fy", "org_type", "expected_org_type",
                      "_pooled", "_c_key", "_t_key").agg(
        exact_sum("carryovers").alias("_c_sum"), exact_sum("total_targets").alias("_t_sum"))
    return g.selectExpr(
        "category", "district_mpo_division", "fy",
        "CASE WHEN _pooled THEN _c_sum ELSE _c_key END AS carryovers",
        "CASE WHEN _pooled THEN _t_sum ELSE _t_key END AS total_targets",
        "org_type", "expected_org_type")


def programmed_vs_target(programmed: DataFrame, normal: DataFrame) -> DataFrame:
    """Full reconciliation of programmed totals and conforming targets by category,
    label (case-sensitive) and year; an absent side or NULL measure counts 0."""
    keys = ["category", "district_mpo_division", "fy"]
    j = reconcile(programmed, normal, keys, ["total_authorized_amount"],
                  ["total_targets", "carryovers"])
    return j.select("category", "district_mpo_division", "fy", "total_authorized_amount",
                    "total_targets", "carryovers")


def balanced_totals_traced(pvt: DataFrame, exceptions: DataFrame,
                           cfg: Programme = DEFAULT) -> DataFrame:
    """``balanced_totals`` plus ``_member``, ``_pool`` and ``_target_before``
    (the target before pool allocation)."""
    ex = exceptions.selectExpr("category", "district_mpo_division", "fy",
                               "0D AS total_authorized_amount", "total_targets", "carryovers")
    rows = pvt.unionByName(ex)
    pooled = ", ".join(sql_literal(c) for c, _, _ in cfg.pools)
    member = (f"coalesce(category IN ({pooled}) AND NOT district_mpo_division ILIKE "
              f"{sql_literal(cfg.member_exclusion_prefix + '%')}, false)")
    pool = " OR ".join(
        f"(category = {sql_literal(c)} AND "
        + (f"district_mpo_division = {sql_literal(exact)}" if exact is not None
           else f"district_mpo_division ILIKE {sql_literal(prefix + '%')}") + ")"
        for c, exact, prefix in cfg.pools)
    rows = rows.selectExpr(
        "category", "district_mpo_division", "fy", "total_authorized_amount",
        f"CASE WHEN {member} THEN total_authorized_amount ELSE total_targets END AS total_targets",
        "carryovers", f"{member} AS _member", f"coalesce({pool}, false) AS _pool",
        "total_targets AS _target_before")
    window = "OVER (PARTITION BY category, fy)"
    allocated = (f"CASE WHEN _pool AND fy IS NOT NULL "
                 f"AND count(CASE WHEN _member THEN 1 END) {window} > 0 "
                 f"THEN total_targets - CAST(sum(CASE WHEN _member THEN "
                 f"CAST(total_targets AS {MONEY}) END) {window} AS DOUBLE) "
                 f"ELSE total_targets END")
    out = rows.selectExpr("category", "district_mpo_division", "fy", "total_authorized_amount",
                          f"{allocated} AS total_targets", "carryovers", "_member", "_pool",
                          "_target_before")
    return out.selectExpr(
        "category", "district_mpo_division", "fy", "total_authorized_amount", "total_targets",
        "carryovers", "total_targets + carryovers AS targets_carryovers_combined",
        "_member", "_pool", "_target_before")


def balanced_totals(pvt: DataFrame, exceptions: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Append exception targets and allocate the statewide pools.

    Members of a pooled category (labels not starting with the statewide
    prefix) get their programmed amount as target; the yearly total of those
    targets is taken off each pool row of the category.  Computed with a
    window over (category, year) instead of a self-join.
    """
    return balanced_totals_traced(pvt, exceptions, cfg).select(*BALANCED_COLUMNS)
