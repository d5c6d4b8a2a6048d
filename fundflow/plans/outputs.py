"""The whole reconciliation as one object, and the three published outputs.

``Reconciliation`` wires the plan functions together from the seven input
relations.  Each attribute is a lazy DataFrame, so asking for one output
builds one logical plan that Catalyst optimises as a whole.  An attribute may
be set to a stored copy of its rows; what follows from it then reads that.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.config import DEFAULT, Programme
from fundflow.plans import change_orders as co
from fundflow.plans import lines as ln
from fundflow.plans import targets as tg
from fundflow.sources.tables import Feeds

log = logging.getLogger(__name__)

PROJECT_DETAIL_COLUMNS = ln.LABELLED_COLUMNS[:-1]
FUNDING_SUMMARY_COLUMNS = tg.BALANCED_COLUMNS + ["change_orders_amount"]
VARIANCE_COLUMNS = ln.REJECTED_COLUMNS


# Published order of each output: ascending, NULLs last.
OUTPUT_ORDER = {
    "project_detail": ["district_mpo_division", "district", "csj", "category", "fy"],
    "funding_summary": ["category", "district_mpo_division", "fy"],
    "variance_report": ["category", "district_division", "estimated_fiscal_year"],
}
OUTPUTS = tuple(OUTPUT_ORDER)
OUTPUT_COLUMNS = {"project_detail": PROJECT_DETAIL_COLUMNS, "funding_summary": FUNDING_SUMMARY_COLUMNS,
                  "variance_report": VARIANCE_COLUMNS}


def sort_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def published(name: str, rows: DataFrame) -> DataFrame:
    """The columns of an output in its order."""
    return sort_rows(rows.select(*OUTPUT_COLUMNS[name]), OUTPUT_ORDER[name])


@dataclass
class Reconciliation:
    """All relations of one run, derived lazily from the input feeds.

    ``change_orders_long`` may hold change orders that are parsed already; else
    the landed files are parsed, of which the outputs need the newest alone.
    ``stored_lines`` says that ``eligible`` was set to its stored copy.
    """

    feeds: Feeds
    cfg: Programme = DEFAULT
    change_orders_long: DataFrame | None = None
    stored_lines: bool = False

    # -- lines --
    @cached_property
    def extracted(self) -> DataFrame:
        return ln.extract_project_lines(self.feeds.project_lines, self.cfg)

    @cached_property
    def eligible(self) -> DataFrame:
        return ln.eligible_lines(self.extracted, self.cfg)

    @cached_property
    def actuals(self) -> DataFrame:
        return ln.actual_amounts(self.feeds.lettings, self.feeds.cost_overruns, self.cfg)

    @cached_property
    def adjusted_traced(self) -> DataFrame:
        return ln.adjusted_lines_traced(self.eligible, self.actuals, self.cfg)

    @cached_property
    def adjusted(self) -> DataFrame:
        return ln.adjusted_lines(self.eligible, self.actuals, self.cfg)

    @cached_property
    def rules(self) -> DataFrame:
        return ln.active_rules(self.feeds.category_rules)

    @cached_property
    def best_awards(self) -> DataFrame:
        return ln.best_awards(self.feeds.lettings, self.feeds.cost_overruns, self.cfg)

    @cached_property
    def line_per_key(self) -> DataFrame:
        return ln.line_per_key(self.eligible, self.best_awards, self.cfg, stored=self.stored_lines)

    @cached_property
    def classified_traced(self) -> DataFrame:
        return ln.with_best_rule(self.line_per_key, self.rules)

    @cached_property
    def classified(self) -> DataFrame:
        return self.classified_traced.select(*ln.CLASSIFIED_COLUMNS)

    @cached_property
    def enriched(self) -> DataFrame:
        return ln.enriched_lines(self.classified, self.feeds.mpo_lookup, self.cfg)

    @cached_property
    def rejected(self) -> DataFrame:
        return ln.rejected_lines(self.enriched, self.cfg)

    @cached_property
    def labelled(self) -> DataFrame:
        return ln.labelled_lines(self.enriched, self.feeds.mpo_lookup, self.cfg)

    @cached_property
    def enriched_amounts(self) -> DataFrame:
        """Enriched lines without their descriptions, for sums; whole lines where these are at hand or were set."""
        if vars(self).keys() & {"line_per_key", "classified_traced", "classified", "enriched"}:
            return self.enriched
        lines = ln.line_per_key(self.eligible, self.best_awards, self.cfg, places_only=True, stored=self.stored_lines)
        return ln.enriched_lines(ln.with_best_rule(lines, self.rules), self.feeds.mpo_lookup, self.cfg)

    @cached_property
    def labelled_amounts(self) -> DataFrame:
        return ln.labelled_amounts(self.enriched_amounts, self.feeds.mpo_lookup, self.cfg)

    @cached_property
    def programmed(self) -> DataFrame:
        return ln.programmed_totals(self.labelled_amounts)

    # -- targets --
    @cached_property
    def targets(self) -> DataFrame:
        return tg.targets_long(self.feeds.target_sheet, self.cfg)

    @cached_property
    def scoped(self) -> DataFrame:
        return tg.scoped_targets(self.targets, self.feeds.category_rules, self.cfg)

    @cached_property
    def normal(self) -> DataFrame:
        return tg.normal_targets(self.scoped, self.cfg)

    @cached_property
    def exceptions(self) -> DataFrame:
        return tg.exception_targets(self.scoped, self.cfg)

    @cached_property
    def programmed_vs_target(self) -> DataFrame:
        return tg.programmed_vs_target(self.programmed, self.normal)

    @cached_property
    def balanced_traced(self) -> DataFrame:
        return tg.balanced_totals_traced(self.programmed_vs_target, self.exceptions, self.cfg)

    @cached_property
    def balanced(self) -> DataFrame:
        return self.balanced_traced.select(*tg.BALANCED_COLUMNS)

    # -- change orders --
    @cached_property
    def change_orders(self) -> DataFrame:
        if self.change_orders_long is not None:
            return self.change_orders_long
        return co.load_change_orders(self.feeds.change_order_files, None, self.cfg)

    @cached_property
    def current_change_orders(self) -> DataFrame:
        if self.change_orders_long is not None:
            return co.snapshot(self.change_orders_long, self.feeds.change_order_files, self.cfg)
        newest = co.snapshot(self.feeds.change_order_files, self.feeds.change_order_files, self.cfg)
        return co.load_change_orders(newest, None, self.cfg)

    @cached_property
    def change_orders_by_label(self) -> DataFrame:
        return co.change_orders_by_label(self.current_change_orders, self.eligible,
                                         self.feeds.mpo_lookup, self.cfg)

    @cached_property
    def totals_with_change_orders(self) -> DataFrame:
        return co.totals_with_change_orders(self.balanced, self.change_orders_by_label, self.cfg)

    # -- outputs --
    @cached_property
    def project_detail(self) -> DataFrame:
        """Accepted lines with label, amounts and delivery method."""
        return published("project_detail", self.labelled)

    @cached_property
    def funding_summary(self) -> DataFrame:
        """Programmed, target, carryover, combined and change orders per category, label, year."""
        return published("funding_summary", self.totals_with_change_orders)

    @cached_property
    def reported_variances(self) -> DataFrame:
        """Unplaced lines without the excluded category (or none)."""
        return self.rejected.where(F.col("category") != self.cfg.dropped_category)

    @cached_property
    def variance_report(self) -> DataFrame:
        """Unplaced lines with their reason."""
        return published("variance_report", self.reported_variances)
