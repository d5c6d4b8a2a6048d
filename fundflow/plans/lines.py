"""Project funding lines: extraction, awarded amounts, classification, labels.

The line relations are the large ones.  Every step is a narrow projection or
filter except the one window that keeps a single row per line key (one
shuffle on a high-cardinality key); the lookups (rules, organisations) are
small reference tables joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.config import DEFAULT, LabelRule, Programme
from fundflow.functions.numbers import exact_sum, to_money
from fundflow.functions.text import sql_case, sql_literal
from fundflow.operators.filters import (
    exclude_values,
    filter_horizon,
    fiscal_year_of,
    keep_matching,
    quarantine,
)
from fundflow.operators.rules import first_match
from fundflow.sources.feeds import COST_OVERRUNS, LETTINGS, typed_view

# The 26 project-line columns, in the order of the upstream extract.
PROJECT_COLUMNS = [
    "district_division_abbr", "district_division", "mpo_description", "funding_category",
    "authorized_amount", "project_id", "csj", "ccsj", "estimated_fiscal_year",
    "responsible_district_name", "county", "highway", "project_description", "limits_from",
    "limits_to", "let_schedule_fiscal_year", "let_type_description",
    "waterfall_force_account_charge", "waterfall_incentives_disincentives_charge",
    "project_stage", "funding_line_number", "work_program_code", "pid_code",
    "funding_approval_status_description", "funding_group_name", "alternative_delivery",
]
ADJUSTED_COLUMNS = PROJECT_COLUMNS + ["orig_authorized_amount"]
CLASSIFIED_COLUMNS = ADJUSTED_COLUMNS + ["category", "org_scope"]
LINE_KEY = ["csj", "funding_category", "work_program_code", "pid_code", "funding_line_number"]
ACTUAL_KEY = ["csj", "funding_line_number", "category", "work_program"]
OVERRUN_KEY_COLUMNS = ["control_section_job_csj", "funding_line_number", "funding_category",
                       "work_program_code"]
ENRICHED_COLUMNS = [
    "parent_category", "category", "district_division_abbr", "district_division",
    "mpo_description", "mpo_short", "authorized_amount", "project_id", "csj", "ccsj",
    "estimated_fiscal_year", "responsible_district_name", "county", "highway",
    "project_description", "limits_from", "limits_to", "let_schedule_fiscal_year",
    "let_type_description", "waterfall_force_account_charge",
    "waterfall_incentives_disincentives_charge", "project_stage", "funding_line_number",
    "work_program_code", "pid_code", "funding_approval_status_description",
    "funding_group_name", "alternative_delivery", "orig_authorized_amount", "org_scope",
]
REJECTED_COLUMNS = ENRICHED_COLUMNS + ["error_description"]
LABELLED_COLUMNS = [
    "district_mpo_division", "district", "csj", "county", "highway", "limits_from", "limits_to",
    "project_description", "category", "fy", "let_type_description", "let_sch_fy",
    "authorized_amount", "orig_authorized_amount", "db_or_dbb", "parent_category",
]


# -- extraction ---------------------------------------------------------------
def _not_cancelled(df: DataFrame, cfg: Programme) -> DataFrame:
    return exclude_values(df, "project_stage", cfg.cancelled_stages)


def extract_project_lines(project_lines: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Lines of the planning horizon whose project is not cancelled (NULL stage kept)."""
    lines = filter_horizon(project_lines.select(*PROJECT_COLUMNS), "estimated_fiscal_year",
                           cfg.base_year, cfg.horizon_years)
    return _not_cancelled(lines, cfg)


def rolling_horizon_lines(project_lines: DataFrame, as_of, cfg: Programme = DEFAULT) -> DataFrame:
    """As ``extract_project_lines`` but for the horizon starting at the fiscal year of ``as_of``.

    ``as_of`` is a date or a date Column (e.g. ``F.current_date()``); the
    fiscal year turns over in the configured start month.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    first = fiscal_year_of(day, cfg.fiscal_year_start_month)
    lines = filter_horizon(project_lines.select(*PROJECT_COLUMNS), "estimated_fiscal_year",
                           first, cfg.horizon_years)
    return _not_cancelled(lines, cfg)


def eligible_lines(extracted: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Approved construction lines, without the excluded categories (NULL category kept)."""
    kept = keep_matching(extracted, {"funding_group_name": cfg.funding_group,
                                     "funding_approval_status_description": cfg.approval_status})
    return exclude_values(kept, "funding_category", cfg.excluded_categories)


# -- awarded amounts ----------------------------------------------------------
def awarded_lettings(lettings: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Typed lettings with an actual let date, in the base year, not right of way."""
    let = typed_view(lettings, LETTINGS, ["csj", "funding_line_no", "category", "work_program",
                                          "funding_amount", "actual_let_date", "let_year"])
    return let.where(F.col("actual_let_date").isNotNull()
                     & (F.col("let_year") == cfg.base_year)
                     & (F.col("category") != cfg.right_of_way_category))


def _awards_and_charges(lettings: DataFrame, cost_overruns: DataFrame, cfg: Programme) -> tuple[DataFrame, DataFrame]:
    """Awarded lettings and overrun charges, both by csj, line (as unpadded text), category and work program."""
    let = awarded_lettings(lettings, cfg).select(
        "csj", F.col("funding_line_no").cast("string").alias("funding_line_number"),
        "category", "work_program", "funding_amount")
    ovr = typed_view(cost_overruns, COST_OVERRUNS, OVERRUN_KEY_COLUMNS + [
        "force_account_waterfall", "incentive_disincentive_waterfall"]).select(
        F.col("control_section_job_csj").alias("csj"),
        F.col("funding_line_number").cast("string").alias("funding_line_number"),
        F.col("funding_category").alias("category"),
        F.col("work_program_code").alias("work_program"),
        "force_account_waterfall", "incentive_disincentive_waterfall")
    return let, ovr


_NEW_TOTAL = "funding_amount + force_account_waterfall + incentive_disincentive_waterfall"


def actual_amounts(lettings: DataFrame, cost_overruns: DataFrame,
                   cfg: Programme = DEFAULT) -> DataFrame:
    """Awarded lettings joined to their overrun charges, with each line's new total.

    Inner join on csj, line (as unpadded text), category and work program;
    repeated keys multiply.  ``new_total`` is NULL when any part is NULL.
    """
    let, ovr = _awards_and_charges(lettings, cost_overruns, cfg)
    joined = let.join(ovr, ACTUAL_KEY, "inner")
    return joined.select("csj", "funding_line_number", "work_program", "category",
                         "funding_amount", "force_account_waterfall",
                         "incentive_disincentive_waterfall", F.expr(_NEW_TOTAL).alias("new_total"))


def best_awards(lettings: DataFrame, cost_overruns: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Per key of ``actual_amounts`` its highest ``new_total``, where a missing total counts as 0.

    With given charges the highest award has the highest total, so repeated
    lettings shrink to one row per key before they meet their charges.
    """
    let, ovr = _awards_and_charges(lettings, cost_overruns, cfg)
    highest = let.groupBy(*ACTUAL_KEY).agg(F.max("funding_amount").alias("funding_amount"),
                                           F.max(F.col("funding_amount").isNull()).alias("_missing"))
    total = F.expr(f"greatest(coalesce({_NEW_TOTAL}, 0D), if(_missing, 0D, NULL))")
    return highest.join(ovr, ACTUAL_KEY, "inner").groupBy(*ACTUAL_KEY).agg(F.max(total).alias("new_total"))


def award_sums(lettings: DataFrame, cost_overruns: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Per key of ``actual_amounts`` the number of its rows, ``awards``, and the sum of ``new_total``, ``awarded``.

    Both follow from counts and sums of either side, so repeated keys are
    never multiplied out.
    """
    let, ovr = _awards_and_charges(lettings, cost_overruns, cfg)
    charge = to_money("force_account_waterfall") + to_money("incentive_disincentive_waterfall")
    lets = let.groupBy(*ACTUAL_KEY).agg(F.count(F.lit(1)).alias("_lets"), F.count("funding_amount").alias("_amounts"),
                                        F.sum(to_money("funding_amount")).alias("_amount"))
    charges = ovr.groupBy(*ACTUAL_KEY).agg(F.count(F.lit(1)).alias("_overruns"), F.count(charge).alias("_charges"),
                                           F.sum(charge).alias("_charge"))
    return lets.join(charges, ACTUAL_KEY, "inner").selectExpr(
        *ACTUAL_KEY, "_lets * _overruns AS awards",
        "coalesce(_amount * _charges, 0) + coalesce(_charge * _amounts, 0) AS awarded")


# A line and the award of its project, line number, category and work program.
_SAME_AWARD = "csj = _a_csj AND funding_line_number = _a_line AND funding_category = _a_cat AND work_program_code = _a_wp"


def _awards_by_key(lines: DataFrame, actuals: DataFrame) -> DataFrame:
    """The distinct keys of lines in projects with awards, once for each of their awards, and once without any."""
    keys = lines.select("csj", "funding_line_number", "funding_category", "work_program_code").distinct()
    own = actuals.selectExpr("csj AS _a_csj", "funding_line_number AS _a_line", "category AS _a_cat",
                             "work_program AS _a_wp", "new_total AS _new_total")
    return keys.join(actuals.select("csj"), "csj", "left_semi").join(own, F.expr(_SAME_AWARD), "left").selectExpr(
        "csj AS _let_csj", "funding_line_number AS _let_line", "funding_category AS _let_cat",
        "work_program_code AS _let_wp", "_a_csj", "_new_total")


def adjusted_lines_traced(eligible: DataFrame, actuals: DataFrame,
                          cfg: Programme = DEFAULT) -> DataFrame:
    """``adjusted_lines`` plus ``_let`` (line of a let project), ``_matched`` (an
    actual matched the line) and ``_new_total`` (that actual's total).

    Only base-year lines can have awards, so only they are joined; the year
    tests of both parts reach the scan.  Their keys are read apart and take the
    awards to them: if there are too many awards to broadcast, whole lines are
    shuffled for one join, dealt by the full key.
    """
    lines = eligible.withColumn("orig_authorized_amount", F.col("authorized_amount"))
    year = F.col("estimated_fiscal_year")
    base, others = lines.where(year == cfg.base_year), lines.where(year.isNull() | (year != cfg.base_year))
    matched = base.join(_awards_by_key(base, actuals), F.expr(
        "csj = _let_csj AND funding_line_number <=> _let_line AND funding_category <=> _let_cat "
        "AND work_program_code <=> _let_wp"), "left")
    let = F.col("_let_csj").isNotNull()
    amount = F.when(let, F.coalesce(F.col("_new_total"), F.lit(0.0))).otherwise(
        F.col("authorized_amount"))
    return matched.select(
        *[amount.alias(c) if c == "authorized_amount" else F.col(c) for c in ADJUSTED_COLUMNS],
        let.alias("_let"), F.col("_a_csj").isNotNull().alias("_matched"), "_new_total",
    ).unionByName(others.select(*ADJUSTED_COLUMNS, F.lit(False).alias("_let"), F.lit(False).alias("_matched"),
                                F.lit(None).cast("double").alias("_new_total")))


def adjusted_lines(eligible: DataFrame, actuals: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Base-year lines of let projects take their awarded total (0 without one);
    all lines keep their original amount in ``orig_authorized_amount``."""
    return adjusted_lines_traced(eligible, actuals, cfg).select(*ADJUSTED_COLUMNS)


# -- classification -----------------------------------------------------------
def active_rules(category_rules: DataFrame) -> DataFrame:
    """Current rule versions: active and not closed; ``valid_from`` is not compared."""
    return (category_rules.where(F.col("is_active") & F.col("valid_to").isNull())
            .drop("valid_to"))


def rule_rank(rules: DataFrame) -> Column:
    """3 for a rule with an exact test, 2 with only a regex test, 1 with none."""
    exact = rules["work_program_exact"].isNotNull() | rules["pid_exact"].isNotNull()
    regex = rules["work_program_regex"].isNotNull() | rules["pid_regex"].isNotNull()
    return F.when(exact, 3).when(regex, 2).otherwise(1)


def rules_by_category(rules: DataFrame, *by: str) -> DataFrame:
    """One row per parent category (and value of ``by``) with its rules as a list; patterns match a whole code."""
    whole = lambda regex: F.concat(F.lit(r"(?i)\A(?:"), regex, F.lit(r")\z"))
    rule = F.struct(
        rule_rank(rules).alias("rank"), (-F.col("rule_position")).alias("age"), "rule_position", "new_category", "org_scope",
        "work_program_exact", whole(F.col("work_program_regex")).alias("work_program_regex"),
        "pid_exact", whole(F.col("pid_regex")).alias("pid_regex"))
    return (rules.where(F.col("category_parent").isNotNull())
            .groupBy(F.col("category_parent").alias("_parent"), *[F.col(c).alias(f"_of_{c}") for c in by]).agg(F.collect_set(rule).alias("_rules")))


RULE_CODES = ["funding_category", "work_program_code", "pid_code"]

# Rules of a line's category that have no test or pass one.
_CANDIDATES = """filter(_rules, r -> r.rank = 1
    OR coalesce(work_program_code = r.work_program_exact, false) OR coalesce(pid_code = r.pid_exact, false)
    OR coalesce(regexp_like(work_program_code, r.work_program_regex), false)
    OR coalesce(regexp_like(pid_code, r.pid_regex), false))"""

OTHER_COLUMNS = [c for c in ADJUSTED_COLUMNS
                 if c not in LINE_KEY and c not in ("estimated_fiscal_year", "authorized_amount")]
# The first of these: with the keys, year and amount, all that scopes and labels are made from.
PLACE_COLUMNS = OTHER_COLUMNS[:OTHER_COLUMNS.index("mpo_description") + 1]


def _nulls_last(columns: list[str]) -> str:
    """Struct fields whose order is that of the columns, ascending with NULLs last."""
    return ", ".join(f"`{c}` IS NULL AS `no_{c}`, `{c}`" for c in columns)


def awards_by_line_key(eligible: DataFrame, awards: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Line keys of base-year lines in projects with awards, with each of their awards as ``_award``, 0 without one.

    Only key columns are read and shuffled.
    """
    keys = eligible.where(F.col("estimated_fiscal_year") == cfg.base_year).select(*LINE_KEY)
    let = keys.join(awards.select("csj"), "csj", "left_semi")
    own = awards.selectExpr("csj AS _a_csj", "funding_line_number AS _a_line", "category AS _a_cat",
                            "work_program AS _a_wp", "new_total")
    return let.join(own, F.expr(_SAME_AWARD), "left").selectExpr(*LINE_KEY, "coalesce(new_total, 0D) AS _award")


def first_lines(lines: DataFrame, cfg: Programme = DEFAULT, others: list[str] = OTHER_COLUMNS,
                awards: DataFrame | None = None) -> DataFrame:
    """Per line key, its first line by year, amount (descending) and ``others``, as ``_first``, and the first of
    its base-year lines by ``others``, as ``_base``.

    Both are minima of one aggregation, so repeated rows and hot keys shrink before the shuffle.  It also finds the
    highest of ``awards_by_line_key``, if these are given, as ``_award``.
    """
    amount = ("authorized_amount IS NULL AS no_amount, NOT isnan(authorized_amount) AS is_number, "
              "-authorized_amount AS less, authorized_amount")
    first = f"min(struct({_nulls_last(['estimated_fiscal_year'])}, {amount}, {_nulls_last(others)}))"
    base = f"min(struct({_nulls_last(others)})) FILTER (WHERE estimated_fiscal_year = {cfg.base_year})"
    lines = lines.withColumn("orig_authorized_amount", F.col("authorized_amount"))
    if awards is None:
        return lines.groupBy(*LINE_KEY).agg(F.expr(first).alias("_first"), F.expr(base).alias("_base"))
    rows = lines.unionByName(awards, allowMissingColumns=True)
    return rows.groupBy(*LINE_KEY).agg(F.expr(f"{first} FILTER (WHERE _award IS NULL)").alias("_first"),
                                       F.expr(base).alias("_base"), F.max("_award").alias("_award"))


def line_per_key(eligible: DataFrame, actuals: DataFrame, cfg: Programme = DEFAULT, places_only: bool = False,
                 stored: bool = False) -> DataFrame:
    """One adjusted line per line key: the first by year, then amount (descending), then its other columns.

    The lines are reduced to one row per key before awards are joined: all
    lines of a key share the same awards.  In projects with awards, the
    amounts of a key's base-year lines are all replaced by its best award, so
    their other columns alone decide which line stays.

    Delivered lines are read once; if there are too many awards to broadcast,
    the reduced lines are shuffled again for each join with them.  ``stored``
    lines are cheap to read, so their keys are read apart and take the awards
    to the lines: whole lines are then shuffled once, however many awards.

    ``places_only`` leaves out all columns after ``PLACE_COLUMNS``, so that
    sums do not shuffle descriptions.  The others keep their values: the first
    line in the order of all columns also comes first by the leading ones.
    """
    others = PLACE_COLUMNS if places_only else OTHER_COLUMNS
    if stored:
        keys = first_lines(eligible, cfg, others, awards_by_line_key(eligible, actuals, cfg))
        let = "_award IS NOT NULL"
    else:
        keys, let = _with_awards(first_lines(eligible, cfg, others), actuals), "_let_csj IS NOT NULL"
    chosen = keys.selectExpr(*LINE_KEY, "_first", "_base", "_award",
                             f"{let} AND _first.estimated_fiscal_year = {cfg.base_year} AS _awarded")
    values = {c: f"if(_awarded, _base.`{c}`, _first.`{c}`)" for c in others}
    values |= {c: f"`{c}`" for c in LINE_KEY} | {"estimated_fiscal_year": "_first.estimated_fiscal_year",
                                                 "authorized_amount": "if(_awarded, coalesce(_award, 0D), _first.authorized_amount)"}
    return chosen.selectExpr(*[f"{values[c]} AS `{c}`" for c in ADJUSTED_COLUMNS if c in values])


def _with_awards(keys: DataFrame, actuals: DataFrame) -> DataFrame:
    """Adds the best award of each line key, ``_award``, and its project if that has any award, ``_let_csj``."""
    awards = (actuals.groupBy(F.col("csj").alias("_a_csj"),
                              F.col("funding_line_number").alias("_a_line"),
                              F.col("category").alias("_a_cat"),
                              F.col("work_program").alias("_a_wp"))
              .agg(F.max(F.coalesce(F.col("new_total"), F.lit(0.0))).alias("_award")))
    # Projects with any award, from the same aggregate (the award join runs once).
    let_projects = awards.select(F.col("_a_csj").alias("_let_csj")).distinct()
    j = keys.join(let_projects, F.col("csj") == F.col("_let_csj"), "left")
    return j.join(awards, F.expr(_SAME_AWARD), "left")


def with_best_rule(lines: DataFrame, rules: DataFrame, *by: str) -> DataFrame:
    """Adds the refined ``category`` and ``org_scope`` of each row's codes, with the winner's ``_rule_position``,
    ``_rank`` and ``_tied`` (candidates sharing the winning rank).

    The highest rank wins, then the rule introduced first.  Rows without a
    rule keep their funding category and have no scope.  Columns in ``by``
    must be equal in a row and its rules, such as the day they are in force.
    """
    same = " AND ".join(["funding_category = _parent", *[f"`{c}` = `_of_{c}`" for c in by]])
    ruled = lines.join(rules_by_category(rules, *by), F.expr(same), "left")
    ruled = ruled.selectExpr(*[f"`{c}`" for c in lines.columns], f"{_CANDIDATES} AS _candidates")
    return ruled.selectExpr("*", "array_max(_candidates) AS _rule").selectExpr(
        *[f"`{c}`" for c in lines.columns],
        "coalesce(_rule.new_category, funding_category) AS category", "_rule.org_scope AS org_scope",
        "_rule.rule_position AS _rule_position", "_rule.rank AS _rank",
        "coalesce(size(filter(_candidates, r -> r.rank = _rule.rank)), 0) AS _tied")


# -- organisations, quarantine and labels -------------------------------------
def repair_target(mpo_lookup: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """One row: whether any lookup description matches the repair pattern, and the
    replacement when exactly one does.  A global aggregate, so always one row."""
    found = (mpo_lookup.where(F.col("mpo_description").ilike(cfg.mpo_repair_pattern))
             .agg(F.countDistinct("mpo_description").alias("_n"),
                  F.min("mpo_description").alias("_min")))
    return found.select((F.col("_n") > 0).alias("_repair_key"),
                        F.when(F.col("_n") == 1, F.col("_min")).alias("_repaired"))


def enriched_lines(classified: DataFrame, mpo_lookup: DataFrame,
                   cfg: Programme = DEFAULT) -> DataFrame:
    """Attach the organisation short name; the old category becomes ``parent_category``.

    A description matching the repair pattern is replaced by the one lookup
    description matching it.  Descriptions then match the lookup trimmed and
    lower-cased (inner spaces count), against its distinct (description,
    short name) pairs.
    """
    desc = F.col("mpo_description")
    flagged = classified.withColumn("_repair_key", F.when(desc.ilike(cfg.mpo_repair_pattern),
                                                          F.lit(True)))
    target = F.broadcast(repair_target(mpo_lookup, cfg))
    lines = (flagged.join(target, "_repair_key", "left")
             .withColumn("mpo_description", F.coalesce(F.col("_repaired"), desc)))
    pairs = mpo_lookup.select(
        F.lower(F.trim("mpo_description")).alias("_mpo_key"), "mpo_short").distinct()
    joined = lines.join(pairs, F.lower(F.trim(lines["mpo_description"])) == pairs["_mpo_key"],
                        "left")
    return joined.select(*[F.col("funding_category").alias("parent_category")
                           if c == "parent_category" else F.col(c) for c in ENRICHED_COLUMNS
                           if c in ("parent_category", *joined.columns)])


def _unplaced(df: DataFrame) -> Column:
    """No scope, or MPO scope without a description.  Never NULL."""
    scope = F.col("org_scope")
    return scope.isNull() | ((scope == "MPO") & F.col("mpo_description").isNull())


def rejected_lines(enriched: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Lines that cannot be placed under an organisation, with their first reason."""
    _, bad = quarantine(enriched, _unplaced(enriched))
    wp, cat = F.col("work_program_code"), F.col("category")
    reason = first_match([
        (wp.isNotNull() & cat.isNotNull() & ~F.lower(wp).contains(F.lower(cat)),
         F.lit(cfg.reject_mismatch)),
        ((F.col("org_scope") == "MPO") & F.col("mpo_description").isNull(),
         F.lit(cfg.reject_missing_mpo)),
    ], F.lit(cfg.reject_other))
    return bad.select(*ENRICHED_COLUMNS, reason.alias("error_description"))


def _label_rule(rule: LabelRule) -> str:
    """SQL condition under which a fixed programme label applies."""
    wp, pid = "work_program_code", "pid_code"
    wp_tests = []
    if rule.wp_like is not None:
        wp_tests.append(f"{wp} ILIKE {sql_literal(rule.wp_like)}")
    if rule.wp_equals is not None:
        wp_tests.append(f"{wp} = {sql_literal(rule.wp_equals)}")
    pid_tests = []
    if rule.pid_in:
        pid_tests.append(f"{pid} IN ({', '.join(sql_literal(p) for p in rule.pid_in)})")
    if rule.pid_not is not None:
        pid_tests.append(f"({pid} IS NULL OR {pid} <> {sql_literal(rule.pid_not)})")
    tests = [" AND ".join(t) for t in (wp_tests, pid_tests) if t]
    joiner = " OR " if rule.wp_or_pid else " AND "
    cond = f"category = {sql_literal(rule.category)}"
    return f"{cond} AND ({joiner.join(tests)})" if tests else cond


def line_label_sql(cfg: Programme = DEFAULT) -> str:
    """Reporting label of a line: district, organisation, fixed programme, else district name.

    A NULL part of a composed label makes the label NULL.
    """
    branches = [
        ("lower(org_scope) = 'district'", "concat(district_division_abbr, ' - ', district_division)"),
        ("lower(org_scope) = 'mpo' AND mpo_short IS NOT NULL",
         "concat(district_division_abbr, ' - ', mpo_short)"),
    ]
    branches += [(_label_rule(r), sql_literal(r.label)) for r in cfg.line_labels]
    return sql_case(branches, "district_division")


def merged_labels(mpo_lookup: DataFrame) -> DataFrame:
    """Member labels of multi-district organisations and the merged label they fold into.

    ``ABC - Short MPO`` becomes ``ABC/DEF - Short MPO`` for every lookup row
    whose abbreviation lists several districts.
    """
    multi = mpo_lookup.where(F.col("district_abbr").contains("/"))
    members = multi.select(
        F.explode(F.split("district_abbr", "/")).alias("_member"), "district_abbr", "mpo_short")
    pairs = members.select(
        F.concat("_member", F.lit(" - "), "mpo_short").alias("_member_label"),
        F.concat("district_abbr", F.lit(" - "), "mpo_short").alias("_merged_label"))
    return pairs.groupBy("_member_label").agg(F.min("_merged_label").alias("_merged_label"))


def _with_label(enriched: DataFrame, mpo_lookup: DataFrame, cfg: Programme) -> DataFrame:
    """Accepted lines with their reporting label, ``district_mpo_division``."""
    good, _ = quarantine(enriched, _unplaced(enriched))
    merge = merged_labels(mpo_lookup)
    labelled = good.selectExpr("*", f"{line_label_sql(cfg)} AS _label")
    joined = labelled.join(merge, labelled["_label"] == merge["_member_label"], "left")
    return joined.selectExpr("*", "coalesce(_merged_label, _label) AS district_mpo_division")


def labelled_lines(enriched: DataFrame, mpo_lookup: DataFrame,
                   cfg: Programme = DEFAULT) -> DataFrame:
    """Accepted lines with reporting label and delivery method (DB or DBB)."""
    delivery_values = ", ".join(sql_literal(v) for v in cfg.design_build_values)
    return _with_label(enriched, mpo_lookup, cfg).selectExpr(
        "district_mpo_division",
        "district_division AS district", "csj", "county", "highway", "limits_from", "limits_to",
        "project_description", "category", "estimated_fiscal_year AS fy", "let_type_description",
        "let_schedule_fiscal_year AS let_sch_fy", "authorized_amount", "orig_authorized_amount",
        f"CASE WHEN lower(trim(alternative_delivery)) IN ({delivery_values}) "
        f"THEN {sql_literal(cfg.design_build)} ELSE {sql_literal(cfg.design_bid_build)} END "
        "AS db_or_dbb", "parent_category")


def labelled_amounts(enriched: DataFrame, mpo_lookup: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """The columns of ``labelled_lines`` that sums per label need; the lines may lack descriptions."""
    return _with_label(enriched, mpo_lookup, cfg).selectExpr(
        "district_mpo_division", "csj", "category", "estimated_fiscal_year AS fy", "authorized_amount", "parent_category")


def programmed_totals(labelled: DataFrame) -> DataFrame:
    """Exact sum of programmed amounts per parent category, category, label and year."""
    return (labelled.groupBy("parent_category", "category", "district_mpo_division", "fy")
            .agg(exact_sum("authorized_amount").alias("total_authorized_amount")))
