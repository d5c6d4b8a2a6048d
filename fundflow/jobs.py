"""Ready-to-run jobs: each reads the input tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the seven
input tables as Parquet (see ``fundflow.sources.tables``).  Jobs that store
tables use a warehouse in the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.config import DEFAULT
from fundflow.operators.reshape import union_all
from fundflow.plans import audits as au
from fundflow.plans import change_orders as co
from fundflow.plans import lines as ln
from fundflow.plans import comparisons, hierarchy, maintenance, names, refresh
from fundflow.plans.outputs import Reconciliation
from fundflow.sources.feeds import (
    COST_OVERRUNS,
    LETTINGS,
    TARGET_SHEET,
    LoadError,
    feed_type_report,
    load_feed,
    typed_view,
)
from fundflow.sources.store import Warehouse, configured_folder, load_start, ntz_literal
from fundflow.sources.tables import Feeds, delivered_versions, scan_table

log = logging.getLogger(__name__)


def _run(spark: SparkSession, folder: str) -> Reconciliation:
    return Reconciliation(Feeds.from_folder(spark, folder), DEFAULT)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.in_shared_folder(spark)


def _current(spark: SparkSession, folder: str, *steps: str) -> Warehouse:
    """The warehouse with the named steps up to date: only those whose inputs have changed are rebuilt."""
    store = _warehouse(spark)
    refresh.refresh(store, Feeds.from_folder(spark, folder), delivered_versions(spark, folder), steps)
    return store


def _run_stored(spark: SparkSession, folder: str) -> Reconciliation:
    """As ``_run``, but from the stored eligible lines if the session names a shared folder."""
    run = _run(spark, folder)
    if configured_folder(spark):
        run.eligible, run.stored_lines = eligible_lines(spark, folder), True
    return run


def _output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A published output, built from the stored enriched lines that all outputs share.

    The summary needs sums alone.  It reads enriched lines that are stored and current, but where there are none it sums
    the eligible lines without their descriptions, which costs less than storing whole lines first.

    A session that names no shared folder gets the same rows, but nothing is stored or published.
    """
    if not configured_folder(spark):
        log.warning("%s is not published: spark.checkpoint.dir is not set", name)
        return getattr(_run(spark, folder), name)
    whole = [] if name == "funding_summary" else ["enriched_lines"]
    store = _current(spark, folder, "eligible_lines", *whole, name)
    return refresh.publish_outputs(store, [name])[name]


# -- project lines ------------------------------------------------------------
def extract_project_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Project lines inside the planning horizon whose project is not cancelled, stored as a table."""
    return _current(spark, folder, "extract_project_lines").read("extract_project_lines")


def eligible_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Approved construction lines of the horizon, without cancelled, withdrawn and right-of-way categories.

    They are stored as a table.
    """
    return _current(spark, folder, "eligible_lines").read("eligible_lines")


def rolling_horizon_lines(spark: SparkSession, folder: str,
                          as_of: _dt.date = _dt.date(2026, 10, 1)) -> DataFrame:
    """Lines of the ten-year horizon that starts at the fiscal year of ``as_of`` (turning over in September)."""
    return ln.rolling_horizon_lines(Feeds.from_folder(spark, folder).project_lines, as_of, DEFAULT)


def active_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of the classification rules."""
    return _run(spark, folder).rules


def actual_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Awarded base-year lettings joined to their overrun charges, with each let line's new total."""
    return _run(spark, folder).actuals


def adjusted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with base-year estimates of let projects replaced by awarded totals, original amount kept."""
    return _run(spark, folder).adjusted


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One line per key with its refined category and owning scope from the versioned rules, stored as a table."""
    return _current(spark, folder, "eligible_lines", "classified_lines").read("classified_lines")


def enriched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Classified lines with the planning organisation's short name, stored as a table."""
    return _current(spark, folder, "eligible_lines", "enriched_lines").read("enriched_lines")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be placed under an organisation, with the first reason, stored as a table."""
    return _current(spark, folder, "eligible_lines", "rejected_lines").read("rejected_lines")


def labelled_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines with reporting label and delivery method."""
    return _run_stored(spark, folder).labelled


def programmed_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed amount per parent category, category, label and fiscal year."""
    return _run_stored(spark, folder).programmed


# -- targets ------------------------------------------------------------------
def targets_long(spark: SparkSession, folder: str) -> DataFrame:
    """The target sheet as one row per category, label, year and carryover."""
    return _run(spark, folder).targets


def scoped_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets with the label's organisation type and the scopes expected for the category."""
    return _run(spark, folder).scoped


def normal_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets whose label type fits a scope of their category (plus agreed allowances)."""
    return _run(spark, folder).normal


def exception_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Mismatched targets still reported under the three exception policies."""
    return _run(spark, folder).exceptions


def programmed_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed amounts beside conforming targets and carryovers, either side kept."""
    return _run_stored(spark, folder).programmed_vs_target


def balanced_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals with exception targets appended and statewide pools allocated to members."""
    return _run_stored(spark, folder).balanced


# -- change orders ------------------------------------------------------------
def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of landed files: landing time, lines, whether the load reads it, the newest one."""
    return co.landed_files(Feeds.from_folder(spark, folder).change_order_files, DEFAULT)


def change_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each read change-order sheet's metric columns in file order."""
    return co.change_order_headers(Feeds.from_folder(spark, folder).change_order_files, DEFAULT)


def unparsed_change_order_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Change-order cells that count as 0 because they are not plain numbers."""
    return co.unparsed_change_order_cells(Feeds.from_folder(spark, folder).change_order_files,
                                          DEFAULT)


def change_orders_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """The newest change-order sheet mapped to categories and reporting labels."""
    return _run(spark, folder).change_orders_by_label


def totals_with_change_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced totals with base-year change orders attached."""
    return _run_stored(spark, folder).totals_with_change_orders


def district_label_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """How each change-order district resolves to an abbreviation, a name and a label."""
    r = _run(spark, folder)
    return co.district_label_crosswalk(r.current_change_orders, r.eligible,
                                       r.feeds.mpo_lookup, DEFAULT)


def change_order_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The two newest change-order sheets compared per district and metric."""
    r = _run(spark, folder)
    return co.change_order_snapshot_diff(r.change_orders, r.feeds.change_order_files, DEFAULT)


# -- outputs ------------------------------------------------------------------
def project_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Published project-level output, sorted by label, district, project, category and year."""
    return _output(spark, folder, "project_detail")


def funding_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Published summary per category, label and year: programmed, target, carryover, combined, change orders."""
    return _output(spark, folder, "funding_summary")


def variance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Published report of lines that could not be classified, with the reason."""
    return _output(spark, folder, "variance_report")


def summary_changes(spark: SparkSession, folder: str,
                    since: _dt.datetime = _dt.datetime(2026, 3, 1)) -> DataFrame:
    """Programmed amounts and targets of the summary that changed through awards reported after ``since``.

    Awards change base-year money alone, so only base-year lines are read.
    """
    feeds = Feeds.from_folder(spark, folder)
    lines = feeds.project_lines.where(F.col("estimated_fiscal_year") == DEFAULT.base_year)
    lettings = typed_view(feeds.lettings, LETTINGS)
    # Change orders are no part of the comparison.
    after = replace(feeds, project_lines=lines, lettings=lettings, change_order_files=feeds.change_order_files.where("false"))
    before = replace(after, lettings=lettings.where(F.col("timestamp") <= ntz_literal(since)))
    summary = lambda f: Reconciliation(f, DEFAULT).totals_with_change_orders.where(F.col("fy") == DEFAULT.base_year)
    return comparisons.changed_amounts(summary(before), summary(after), ["category", "district_mpo_division", "fy"],
                                       {"total_authorized_amount": "programmed", "total_targets": "target"})


def cumulative_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each category stays within its money: every year's surplus or shortfall is carried forward."""
    r = _run_stored(spark, folder)
    return comparisons.cumulative_balance(r.programmed, r.targets, DEFAULT)


def trace_programmed_money(spark: SparkSession, folder: str) -> DataFrame:
    """Each fiscal year's money from the project system to the summary, and where it is dropped or changed."""
    store = _current(spark, folder, *refresh.STEPS)
    steps = {name: store.read(name) for name in refresh.STEPS}
    return comparisons.trace_money(steps, scan_table(spark, folder, "project_lines"))


# -- audits -------------------------------------------------------------------
def letting_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Per let project, base-year amount before and after awarded totals."""
    r = _run(spark, folder)
    return au.letting_adjustments(r.eligible, ln.award_sums(r.feeds.lettings, r.feeds.cost_overruns), DEFAULT)


def vanished_let_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Base-year let lines set to 0 for want of a usable awarded total."""
    return au.vanished_let_amounts(_run(spark, folder).adjusted_traced)


def unmatched_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Awards reaching no project line, and lettings without an overrun row."""
    r = _run(spark, folder)
    return au.unmatched_actuals(r.feeds.lettings, r.feeds.cost_overruns, r.eligible, r.actuals,
                                DEFAULT)


def collapsed_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line keys where several rows collapse into one, with the money dropped."""
    r = _run_stored(spark, folder)
    return au.collapsed_duplicate_lines(r.adjusted, r.classified)


def rule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and money won by each active rule, and by no rule."""
    r = _run_stored(spark, folder)
    return au.rule_coverage(r.classified_traced, r.feeds.category_rules)


def rule_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Line keys where rule order decides between rules of equal rank."""
    return au.rule_ties(_run_stored(spark, folder).classified_traced)


def funding_by_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed lines and money per owning scope and year."""
    return au.funding_by_scope(_run_stored(spark, folder).enriched_amounts)


def target_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations programmed without a target, or targeted without programming."""
    return au.target_gaps(_run_stored(spark, folder).programmed_vs_target)


def over_programmed(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and years programmed beyond target plus carryover."""
    return au.over_programmed(_run_stored(spark, folder).balanced)


def pool_conservation(spark: SparkSession, folder: str) -> DataFrame:
    """Per pooled category and year, pool targets before and after allocation."""
    return au.pool_conservation(_run_stored(spark, folder).balanced_traced, DEFAULT)


def fold_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Summary variant with the base year including carryovers in the programmed amount."""
    return au.fold_carryover(_run_stored(spark, folder).programmed_vs_target, DEFAULT)


def unmatched_change_order_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Change-order districts that reach no label or no base-year total."""
    r = _run_stored(spark, folder)
    return au.unmatched_change_order_districts(r.change_orders_by_label, r.balanced, DEFAULT)


def summary_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the funding summary that occur more than once."""
    return au.summary_key_duplicates(_run_stored(spark, folder).totals_with_change_orders)


def detail_summary_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed amount per key in the project detail against the funding summary."""
    r = _run_stored(spark, folder)
    return au.detail_summary_consistency(r.labelled, r.totals_with_change_orders)


def rejected_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Unplaced lines and money per reason and district."""
    r = _run_stored(spark, folder)
    return au.rejected_by_reason(r.rejected.where(r.rejected["category"] != DEFAULT.dropped_category))


def top_projects_per_label(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest projects of each reporting label."""
    return au.top_projects_per_label(_run_stored(spark, folder).labelled_amounts)


def programmed_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed and original money per district and year, with project counts."""
    return au.programmed_by_district(_run_stored(spark, folder).labelled)


def delivery_method_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of programmed money delivered by design-build per label and year."""
    return au.delivery_method_share(_run_stored(spark, folder).labelled, DEFAULT)


def approx_distinct_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct projects per label and year (HyperLogLog)."""
    return au.approx_distinct_projects(_run_stored(spark, folder).labelled_amounts)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category."""
    return au.approx_amount_quantiles(_run_stored(spark, folder).labelled)


def impute_missing_mpo(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed organisation for MPO-scoped lines without one, when the district has one."""
    r = _run_stored(spark, folder)
    return au.impute_missing_mpo(r.enriched_amounts, r.feeds.mpo_lookup)


def unknown_mpo_names(spark: SparkSession, folder: str) -> DataFrame:
    """Organisation names on eligible lines against the lookup, compared exactly."""
    r = _run(spark, folder)
    return au.unknown_mpo_names(r.eligible, r.feeds.mpo_lookup)


def repair_mpo_names(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt organisation names on eligible lines, with the likely right name and the money they affect."""
    r = _run(spark, folder)
    return names.repair_mpo_names(r.eligible, r.feeds.mpo_lookup)


def apply_mpo_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed totals that change once misspelt and missing organisations are put right on the lines.

    The repaired lines are stored with the delivered name beside the repaired one.
    """
    store = _current(spark, folder, "eligible_lines", "classified_lines")
    feeds, lines = Feeds.from_folder(spark, folder), store.read("classified_lines")
    repairs = names.repair_mpo_names(store.read("eligible_lines"), feeds.mpo_lookup)
    store.replace("repaired_lines", names.repaired_lines(lines, repairs, feeds.mpo_lookup))
    before, after = Reconciliation(feeds, DEFAULT), Reconciliation(feeds, DEFAULT)
    before.classified, after.classified = lines, store.read("repaired_lines")
    return comparisons.changed_amounts(before.programmed, after.programmed, ["category", "district_mpo_division", "fy"],
                                       {"total_authorized_amount": "programmed"})


def check_reference_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows breaking their not-null and uniqueness constraints."""
    f = Feeds.from_folder(spark, folder)
    return au.check_reference_constraints(f.mpo_lookup, f.category_rules)


def supersede_rules(spark: SparkSession, folder: str, category: str = "12",
                    at: _dt.datetime = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc),
                    new_scope: str = "Statewide") -> DataFrame:
    """Rules with a category's open versions closed at ``at`` and successors appended."""
    return au.supersede_rules(Feeds.from_folder(spark, folder).category_rules, category, at,
                              new_scope)


# Rules to add: lines of two codes that no rule takes yet.
NEW_RULES = (
    {"category_parent": "4", "work_program_exact": "04ZZ", "new_category": "4R", "org_scope": "District"},
    {"category_parent": "11", "work_program_regex": "77.*", "new_category": "11", "org_scope": "District"},
)


def extend_category_rules(spark: SparkSession, folder: str, new: Sequence[Mapping[str, str]] = NEW_RULES) -> DataFrame:
    """Add rules to the stored ones, and report the lines and money that they move to another category or scope."""
    r = _run_stored(spark, folder)
    # The rules of this job start as delivered: a new warehouse folder for each run.
    store = Warehouse.in_shared_folder(spark, f"fundflow-rules-{uuid.uuid4().hex[:12]}")
    rules = maintenance.extend_rules(store, r.feeds.category_rules, new, load_start())
    return comparisons.moved_lines(r.line_per_key, r.rules, ln.active_rules(rules))


def rule_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Programmed lines and money per category and scope under the rules of every day on which they changed."""
    r = _run_stored(spark, folder)
    return comparisons.rule_change_history(r.line_per_key, r.feeds.category_rules)


def check_feed_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and typed column, the counts of unparseable and empty values."""
    f = Feeds.from_folder(spark, folder)
    return union_all(feed_type_report(f.target_sheet, TARGET_SHEET),
                     feed_type_report(f.cost_overruns, COST_OVERRUNS),
                     feed_type_report(f.lettings, LETTINGS))


# -- loads and stored tables --------------------------------------------------
def _loaded(spark: SparkSession, folder: str, spec, store: Warehouse | None = None) -> DataFrame:
    """Load one feed into the warehouse and return the stored rows (none if the load fails)."""
    store = store or _warehouse(spark)
    raw = scan_table(spark, folder, spec.name)
    try:
        load_feed(raw, spec, store)
    except LoadError:
        return spark.createDataFrame([], spec.schema())
    return store.read(spec.name)


def load_target_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Load the target sheet into the warehouse; no rows if any value fails to parse."""
    return _loaded(spark, folder, TARGET_SHEET)


def load_cost_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cost-overrun report into the warehouse; no rows if any value fails to parse."""
    return _loaded(spark, folder, COST_OVERRUNS)


def load_lettings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lettings report into the warehouse; no rows if any value fails to parse."""
    return _loaded(spark, folder, LETTINGS)


def load_change_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every landed change-order sheet into the long table and store it."""
    store = _warehouse(spark)
    files = scan_table(spark, folder, "change_order_files")
    rows = store.replace("change_orders_long", co.load_change_orders(files, load_start(), DEFAULT))
    log.info("loaded %d rows into change_orders_long", rows)
    return store.publish("change_orders_long")


def publish_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and publish the rule and organisation tables with their defaults."""
    return maintenance.publish_reference_tables(_warehouse(spark), Feeds.from_folder(spark, folder),
                                                load_start())


def merge_update_mpo_abbr(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the organisation lookup with abbreviations observed on project lines."""
    f = Feeds.from_folder(spark, folder)
    return maintenance.merge_update_lookup(_warehouse(spark), f.mpo_lookup, f.project_lines)


def upsert_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the lettings report into the keyed store of awards."""
    # The store of this job starts empty: a new warehouse folder for each run.
    store = Warehouse.in_shared_folder(spark, f"fundflow-awards-{uuid.uuid4().hex[:12]}")
    return maintenance.upsert_awards(store, "awards", scan_table(spark, folder, "lettings"))


def build_all_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds, rebuild and publish the three outputs, and report their sizes."""
    return maintenance.build_all_outputs(spark, folder, _warehouse(spark), DEFAULT)


# -- project hierarchy --------------------------------------------------------
def controlling_project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's ultimate controlling project and its distance to it."""
    return hierarchy.controlling_project_rollup(scan_table(spark, folder, "project_lines"))


def late_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, awards whose actual let date is after the report timestamp."""
    return au.late_awards(scan_table(spark, folder, "lettings"))


def change_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed sheet's value per district and metric, with the change between sheets."""
    r = _run(spark, folder)
    return au.change_order_trend(r.change_orders, r.feeds.change_order_files, DEFAULT)
