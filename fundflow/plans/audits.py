"""Audit and reporting queries over the reconciliation relations.

They explain where money moves (awarded lettings, collapsed duplicates,
statewide pools), where the feeds disagree (unmatched keys, unknown names,
missing targets) and summarise the published outputs.  All are aggregations
or anti/semi joins on the relations of ``Reconciliation``; none collects data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.config import DEFAULT, Programme
from fundflow.functions.numbers import exact_sum, to_money
from fundflow.operators.ranking import top_n_per_group
from fundflow.operators.reshape import union_all
from fundflow.plans.lines import (
    ACTUAL_KEY,
    LINE_KEY,
    OVERRUN_KEY_COLUMNS,
    active_rules,
    awarded_lettings,
)
from fundflow.plans.change_orders import file_inventory
from fundflow.plans.names import only_organisation
from fundflow.sources.feeds import COST_OVERRUNS, LETTINGS, typed_view


def _diff(a: str, b: str) -> Column:
    """Exact difference of two money columns, as DOUBLE."""
    return (to_money(a) - to_money(b)).cast("double")


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = term if cond is None else cond & term
    return cond


# -- awarded lettings ---------------------------------------------------------
def letting_adjustments(eligible: DataFrame, awards: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Per let project: base-year amount before and after the awarded totals.

    ``awards`` are the ``award_sums``.  A line counts once for each of its
    awards, as in ``adjusted_lines``; lines are summed by key before they meet
    them, so no line is repeated.
    """
    keys = {"csj": "csj", "funding_line_number": "funding_line_number", "category": "funding_category", "work_program": "work_program_code"}
    lines = (eligible.where(F.col("estimated_fiscal_year") == cfg.base_year)
             .groupBy(*[F.col(column).alias(key) for key, column in keys.items()])
             .agg(F.count(F.lit(1)).alias("_lines"), F.sum(to_money("authorized_amount")).alias("_original")))
    let = lines.join(awards.select("csj").distinct(), "csj", "left_semi").join(awards, list(keys), "left")
    agg = let.groupBy("csj").agg(
        F.expr("sum(_lines * coalesce(awards, 1))").alias("lines"),
        F.expr("sum(_original * coalesce(awards, 1))").cast("double").alias("original_total"),
        F.expr("sum(_lines * coalesce(awarded, 0))").cast("double").alias("adjusted_total"))
    return agg.withColumn("change", _diff("adjusted_total", "original_total"))


def vanished_let_amounts(adjusted_traced: DataFrame) -> DataFrame:
    """Base-year lines of let projects zeroed for want of a usable awarded total."""
    reason = (F.when(~F.col("_matched"), F.lit("no matching actual"))
              .when(F.col("_new_total").isNull(), F.lit("actual total missing")))
    return (adjusted_traced.where(F.col("_let")).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("csj", "funding_line_number", "funding_category", "work_program_code",
                    "orig_authorized_amount", "reason"))


def unmatched_actuals(lettings: DataFrame, cost_overruns: DataFrame, eligible: DataFrame,
                      actuals: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Awards reaching no project line: lettings without overrun rows, and actuals
    without an eligible line of the same key."""
    let = awarded_lettings(lettings, cfg).select(
        "csj", F.col("funding_line_no").cast("string").alias("funding_line_number"),
        "category", "work_program")
    ovr = typed_view(cost_overruns, COST_OVERRUNS, OVERRUN_KEY_COLUMNS).select(
        F.col("control_section_job_csj").alias("csj"),
        F.col("funding_line_number").cast("string").alias("funding_line_number"),
        F.col("funding_category").alias("category"),
        F.col("work_program_code").alias("work_program"))
    no_overrun = let.join(ovr, ACTUAL_KEY, "left_anti").select(
        F.lit("letting").alias("source"), "csj", "funding_line_number", "category", "work_program",
        F.lit("no overrun row").alias("reason"))
    lines = eligible.select(F.col("csj").alias("_l_csj"), F.col("funding_line_number").alias("_l_line"),
                            F.col("funding_category").alias("_l_cat"),
                            F.col("work_program_code").alias("_l_wp"))
    a = actuals
    cond = ((a["csj"] == lines["_l_csj"]) & (a["funding_line_number"] == lines["_l_line"])
            & (a["category"] == lines["_l_cat"]) & (a["work_program"] == lines["_l_wp"]))
    no_line = a.join(lines, cond, "left_anti").select(
        F.lit("actual").alias("source"), "csj", "funding_line_number", "category", "work_program",
        F.lit("no project line").alias("reason"))
    return union_all(no_overrun, no_line)


# -- classification -----------------------------------------------------------
def collapsed_duplicate_lines(adjusted: DataFrame, classified: DataFrame) -> DataFrame:
    """Line keys holding several funding rows, with the money the de-duplication drops."""
    groups = (adjusted.groupBy(*LINE_KEY)
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.countDistinct("estimated_fiscal_year").alias("years"),
                   exact_sum("authorized_amount").alias("total_amount"))
              .where(F.col("rows") >= 2))
    kept = classified.select(*[F.col(k).alias(f"_k_{k}") for k in LINE_KEY],
                             F.col("authorized_amount").alias("kept_amount"))
    j = groups.join(kept, _null_safe(groups, kept, LINE_KEY, "_k_"), "left")
    return j.select(*LINE_KEY, "rows", "years", "total_amount", "kept_amount",
                    _diff("total_amount", "kept_amount").alias("dropped_amount"))


def rule_coverage(classified_traced: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Lines and money won by each active rule, plus the lines no rule takes."""
    won = (classified_traced.groupBy(F.col("_rule_position").alias("_won_position"))
           .agg(F.count(F.lit(1)).alias("lines"), exact_sum("authorized_amount").alias("amount")))
    rules = active_rules(category_rules).select("rule_position", "new_category", "org_scope")
    spark = category_rules.sparkSession
    none = spark.createDataFrame([(None, None, None)], rules.schema)
    every = rules.unionByName(none)
    j = every.join(won, every["rule_position"].eqNullSafe(won["_won_position"]), "left")
    return j.select("rule_position", "new_category", "org_scope",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "amount")


def rule_ties(classified_traced: DataFrame) -> DataFrame:
    """Line keys whose winning rank is shared by several rules (rule order decides)."""
    return classified_traced.where(F.col("_tied") >= 2).select(
        *LINE_KEY, F.col("_rank").cast("int").alias("rank"),
        F.col("_tied").cast("int").alias("tied_rules"),
        F.col("_rule_position").alias("chosen_rule_position"))


def funding_by_scope(enriched: DataFrame) -> DataFrame:
    """Programmed lines and money per owning scope and year (NULL scope = unplaced)."""
    return enriched.groupBy("org_scope", "estimated_fiscal_year").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("authorized_amount").alias("total_authorized_amount"))


# -- targets and totals -------------------------------------------------------
def target_gaps(pvt: DataFrame) -> DataFrame:
    """Combinations programmed without a target, or targeted without programming."""
    p, t = F.col("total_authorized_amount"), F.col("total_targets")
    gap = F.when((p > 0) & (t == 0), F.lit("no target")).when((t > 0) & (p == 0),
                                                                 F.lit("not programmed"))
    return (pvt.withColumn("gap_type", gap).where(F.col("gap_type").isNotNull())
            .select("category", "district_mpo_division", "fy", "total_authorized_amount",
                    "total_targets", "gap_type"))


def over_programmed(balanced: DataFrame) -> DataFrame:
    """Labels and years programmed beyond target plus carryover."""
    comb, p = F.col("targets_carryovers_combined"), F.col("total_authorized_amount")
    return balanced.where(comb.isNotNull() & (p > comb)).select(
        "category", "district_mpo_division", "fy", "total_authorized_amount",
        "targets_carryovers_combined", (p - comb).alias("excess"))


def pool_conservation(balanced_traced: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Per pooled category and year: pools, member total, pool targets before and after."""
    rows = balanced_traced.where(F.col("category").isin([c for c, _, _ in cfg.pools]))
    pool, member = F.col("_pool"), F.col("_member")
    zero = F.lit(0.0)
    return rows.groupBy("category", "fy").agg(
        F.count(F.when(pool, 1)).alias("pools"),
        F.coalesce(exact_sum(F.when(member, F.col("total_targets"))), zero).alias("members_total"),
        F.coalesce(exact_sum(F.when(pool, F.col("_target_before"))), zero).alias("pool_before"),
        F.coalesce(exact_sum(F.when(pool, F.col("total_targets"))), zero).alias("pool_after"))


def fold_carryover(pvt: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Summary variant: the base year labelled as including carryovers, added to programming."""
    fy = F.when(F.col("fy") == cfg.base_year, F.lit(f"{cfg.base_year} + Carryovers")).otherwise(
        F.col("fy").cast("string"))
    return pvt.select("category", "district_mpo_division", fy.alias("fy"),
                      (F.col("total_authorized_amount") + F.col("carryovers"))
                      .alias("total_authorized_amount"), "total_targets")


def unmatched_change_order_districts(co_labelled: DataFrame, balanced: DataFrame,
                                     cfg: Programme = DEFAULT) -> DataFrame:
    """Change-order districts that reach no label, or no base-year total."""
    base = balanced.where(F.col("fy") == cfg.base_year).select(
        F.col("category").alias("_b_cat"), F.lower("district_mpo_division").alias("_b_label"))
    labelled = co_labelled.where(F.col("district_mpo_division").isNotNull())
    no_total = labelled.join(base, (labelled["category"] == base["_b_cat"])
                             & (F.lower(labelled["district_mpo_division"]) == base["_b_label"]),
                             "left_anti").withColumn("reason", F.lit("no matching total"))
    no_label = co_labelled.where(F.col("district_mpo_division").isNull()).withColumn(
        "reason", F.lit("no label"))
    both = union_all(no_label, no_total)
    return both.groupBy("district", "reason").agg(
        F.count(F.lit(1)).alias("metrics"), exact_sum("change_orders_amount").alias("amount"))


# -- published outputs --------------------------------------------------------
def summary_key_duplicates(summary: DataFrame) -> DataFrame:
    """Keys of the funding summary occurring more than once."""
    return (summary.groupBy("category", "district_mpo_division", "fy")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def detail_summary_consistency(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Programmed amount per key in the project detail against the funding summary."""
    keys = ["category", "district_mpo_division", "fy"]
    d = detail.groupBy(*keys).agg(exact_sum("authorized_amount").alias("detail_total"))
    s = summary.groupBy(*keys).agg(F.sum(to_money("total_authorized_amount")).alias("_s"))
    s = s.select(*[F.col(k).alias(f"_s_{k}") for k in keys], "_s")
    cond = None
    for k in keys:
        term = d[k] == s[f"_s_{k}"]
        cond = term if cond is None else cond & term
    j = d.join(s, cond, "left")
    summary_total = F.coalesce(F.col("_s"), F.lit(0).cast("decimal(38,6)"))
    return j.select(*keys, "detail_total", summary_total.cast("double").alias("summary_total"),
                    (summary_total - to_money("detail_total")).cast("double").alias("difference"))


def rejected_by_reason(variance: DataFrame) -> DataFrame:
    """Unplaced lines and money per reason and district."""
    return variance.groupBy("error_description", "district_division").agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("authorized_amount").alias("authorized_amount"),
        exact_sum("orig_authorized_amount").alias("orig_authorized_amount"))


def top_projects_per_label(detail: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest projects of each label by programmed amount over the horizon.

    Projects are summed first (partial aggregation), then ranked per label
    with a window whose per-task limit is applied before the shuffle.
    """
    totals = (detail.where(F.col("csj").isNotNull())
              .groupBy("district_mpo_division", "csj")
              .agg(exact_sum("authorized_amount").alias("total_authorized_amount"))
              .where(F.col("total_authorized_amount").isNotNull()))
    ranked = top_n_per_group(totals, ["district_mpo_division"],
                             [F.col("total_authorized_amount").desc(), F.col("csj").asc()], n)
    return ranked.select("district_mpo_division", F.col("rank").cast("int"), "csj",
                         "total_authorized_amount")


def programmed_by_district(detail: DataFrame) -> DataFrame:
    """Programmed and original money per district and year, with the number of projects."""
    return detail.groupBy("district", "fy").agg(
        F.countDistinct("csj").alias("projects"),
        exact_sum("authorized_amount").alias("authorized_amount"),
        exact_sum("orig_authorized_amount").alias("orig_authorized_amount"))


def delivery_method_share(detail: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Share of programmed money delivered by design-build per label and year."""
    m = F.col("db_or_dbb")
    agg = detail.groupBy("district_mpo_division", "fy").agg(
        F.coalesce(exact_sum(F.when(m == cfg.design_build, F.col("authorized_amount"))),
                   F.lit(0.0)).alias("db_amount"),
        F.coalesce(exact_sum(F.when(m == cfg.design_bid_build, F.col("authorized_amount"))),
                   F.lit(0.0)).alias("dbb_amount"))
    total = F.col("db_amount") + F.col("dbb_amount")
    return agg.withColumn("db_share", F.when(total != 0, F.col("db_amount") / total))


def approx_distinct_projects(detail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog estimate of distinct projects per label and year."""
    return detail.groupBy("district_mpo_division", "fy").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("csj", rsd).alias("approx_projects"))


def approx_amount_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    amt = F.col("authorized_amount")
    return (detail.where(amt.isNotNull()).groupBy("category")
            .agg(F.count(amt).alias("lines"),
                 F.percentile_approx(amt, 0.5, accuracy).alias("p50"),
                 F.percentile_approx(amt, 0.9, accuracy).alias("p90")))


# -- organisations ------------------------------------------------------------
def impute_missing_mpo(enriched: DataFrame, mpo_lookup: DataFrame) -> DataFrame:
    """Propose an organisation for MPO-scoped lines without one, when their district has one."""
    cands = only_organisation(mpo_lookup)
    lines = enriched.where((F.col("org_scope") == "MPO") & F.col("mpo_description").isNull())
    j = lines.join(cands, F.lower(F.trim(lines["district_division"])) == cands["_d_key"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return j.select("csj", "funding_line_number", "category", "district_division",
                    "estimated_fiscal_year", "authorized_amount", n.alias("candidate_count"),
                    F.when(n == 1, F.col("_desc")).alias("imputed_mpo_description"))


def unknown_mpo_names(eligible: DataFrame, mpo_lookup: DataFrame) -> DataFrame:
    """Organisation names on eligible lines against the lookup, compared exactly."""
    seen = (eligible.where(F.col("mpo_description").isNotNull())
            .groupBy("mpo_description").agg(F.count(F.lit(1)).alias("lines")))
    known = (mpo_lookup.where(F.col("mpo_description").isNotNull())
             .select(F.col("mpo_description").alias("_known")).distinct())
    j = seen.join(known, seen["mpo_description"] == known["_known"], "full")
    return j.select(F.coalesce("mpo_description", "_known").alias("mpo_description"),
                    F.col("mpo_description").isNotNull().alias("in_lines"),
                    F.col("_known").isNotNull().alias("in_lookup"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def observed_abbreviations(project_lines: DataFrame) -> DataFrame:
    """Per district (trimmed, lower-cased): the abbreviation on most lines, ties to the smallest."""
    counts = (project_lines.where(F.col("district_division_abbr").isNotNull()
                                  & F.col("district_division").isNotNull())
              .groupBy(F.lower(F.trim("district_division")).alias("_d_key"),
                       F.col("district_division_abbr").alias("_abbr"))
              .agg(F.count(F.lit(1)).alias("_n")))
    return top_n_per_group(counts, ["_d_key"], [F.col("_n").desc(), F.col("_abbr").asc()], 1,
                           rank_col=None).select("_d_key", "_abbr")


def merge_update_mpo_abbr(mpo_lookup: DataFrame, project_lines: DataFrame) -> DataFrame:
    """Lookup rows with the abbreviation of single-district rows updated from the
    project lines; no row is added or removed."""
    src = observed_abbreviations(project_lines)
    j = mpo_lookup.join(src, F.lower(F.trim(mpo_lookup["district"])) == src["_d_key"], "left")
    single = ~F.coalesce(F.col("district_abbr").contains("/"), F.lit(False))
    abbr = F.when(single & F.col("_abbr").isNotNull(), F.col("_abbr")).otherwise(
        F.col("district_abbr"))
    return j.select("mpo_description", "mpo_short", "district", abbr.alias("district_abbr"),
                    "change_orders_mpo")


def check_reference_constraints(mpo_lookup: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Lookup rows violating their not-null and uniqueness constraints, one row per key."""
    lk_key = F.concat(F.coalesce("mpo_description", F.lit("")), F.lit("|"),
                      F.coalesce("district", F.lit("")))
    parts = []
    for c in ("mpo_description", "mpo_short", "district"):
        parts.append(mpo_lookup.where(F.col(c).isNull()).select(
            F.lit("mpo_lookup").alias("table_name"), F.lit(f"not_null:{c}").alias("constraint_name"),
            lk_key.alias("key_value")))
    for c in ("category_parent", "new_category"):
        parts.append(category_rules.where(F.col(c).isNull()).select(
            F.lit("category_rules").alias("table_name"),
            F.lit(f"not_null:{c}").alias("constraint_name"),
            F.col("rule_position").cast("string").alias("key_value")))
    nulls = union_all(*parts).groupBy("table_name", "constraint_name", "key_value").agg(
        F.count(F.lit(1)).alias("rows"))
    dups = (mpo_lookup.groupBy("mpo_description", "district").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit("mpo_lookup").alias("table_name"),
                    F.lit("unique:mpo_description,district").alias("constraint_name"),
                    lk_key.alias("key_value"), "rows"))
    return union_all(nulls, dups)


def supersede_rules(category_rules: DataFrame, category: str, at, new_scope: str) -> DataFrame:
    """Close a category's open rules at ``at`` and append successors with ``new_scope``.

    Successors get rule positions after the table's maximum, in the closed
    rules' order.  The rule table is small configuration, so its maximum
    position is read as one scalar.
    """
    open_ = ((F.col("category_parent") == category) & F.col("is_active")
             & F.col("valid_to").isNull())
    open_ = F.coalesce(open_, F.lit(False))
    at_c = F.lit(at).cast("timestamp")
    closed = category_rules.select(
        *[F.when(open_, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
          else F.when(open_, at_c).otherwise(F.col(c)).alias(c) if c == "valid_to"
          else F.col(c) for c in category_rules.columns])
    top = category_rules.agg(F.max("rule_position")).first()[0] or 0
    succ = category_rules.where(open_)
    w = Window.orderBy("rule_position")
    succ = succ.select(*[
        (F.lit(top) + F.row_number().over(w)).cast("bigint").alias(c) if c == "rule_position"
        else F.lit(new_scope).alias(c) if c == "org_scope"
        else F.lit(True).alias(c) if c == "is_active"
        else at_c.alias(c) if c == "valid_from"
        else F.lit(None).cast(T.TimestampType()).alias(c) if c == "valid_to"
        else F.col(c) for c in category_rules.columns])
    return closed.unionByName(succ)


def publish_rules(category_rules: DataFrame, at) -> DataFrame:
    """Rules with their declared defaults: active when unset, valid from ``at`` when unset."""
    return category_rules.select(*[
        F.coalesce(F.col(c), F.lit(True)).alias(c) if c == "is_active"
        else F.coalesce(F.col(c), F.lit(at).cast("timestamp")).alias(c) if c == "valid_from"
        else F.col(c) for c in category_rules.columns])


def publish_lookup(mpo_lookup: DataFrame) -> DataFrame:
    """Organisation lookup with the change-order alias defaulting to the empty string."""
    return mpo_lookup.withColumn("change_orders_mpo",
                                 F.coalesce(F.col("change_orders_mpo"), F.lit("")))


def late_awards(lettings: DataFrame) -> DataFrame:
    """Per district of the lettings report: awards whose actual let date is after the
    report's own timestamp (they arrived late), against all awards with both dates."""
    let = typed_view(lettings, LETTINGS, ["district", "actual_let_date", "timestamp",
                                         "funding_amount"])
    dated = let.where(F.col("actual_let_date").isNotNull() & F.col("timestamp").isNotNull())
    late = F.col("actual_let_date") > F.to_date(F.col("timestamp"))
    return dated.groupBy("district").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count(F.when(late, 1)).alias("late_awards"),
        exact_sum(F.when(late, F.col("funding_amount"))).alias("late_amount"))


def change_order_trend(long: DataFrame, files: DataFrame, cfg: Programme = DEFAULT) -> DataFrame:
    """Every landed snapshot's value per district and metric, in landing order, with the
    change from the previous snapshot that reported the same district and metric."""
    inventory = file_inventory(files, cfg).select("file_path", "landed_at")
    per_file = (long.groupBy("district", "metric_name", "file_path")
                .agg(exact_sum("metric_value").alias("metric_value"))
                .join(inventory, "file_path"))
    w = Window.partitionBy("district", "metric_name").orderBy("landed_at", "file_path")
    previous = F.lag("metric_value").over(w)
    return per_file.select(
        "district", "metric_name", "file_path", "landed_at",
        F.row_number().over(w).cast("int").alias("revision"), "metric_value",
        (to_money("metric_value") - to_money(previous)).cast("double").alias("change"))
