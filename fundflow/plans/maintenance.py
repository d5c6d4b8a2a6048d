"""Jobs that change stored tables: reference-table publishing, lookup merges,
the keyed store of awards, and the full rebuild of the three outputs.

Every write goes through ``Warehouse``: new rows are written to a new part
and become visible only after the write has committed, so a failure at any
step leaves the previous tables readable.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.config import DEFAULT, Programme
from fundflow.operators.ranking import best_per_key
from fundflow.plans import audits as au
from fundflow.plans import change_orders as co
from fundflow.plans.lines import active_rules
from fundflow.plans.outputs import OUTPUTS
from fundflow.plans.refresh import publish_outputs, refresh
from fundflow.sources.feeds import COST_OVERRUNS, LETTINGS, TARGET_SHEET, load_feed, typed_view
from fundflow.sources.store import Warehouse, load_start
from fundflow.sources.tables import Feeds, delivered_versions

log = logging.getLogger(__name__)

AWARD_KEY = ["csj", "funding_line_no", "category", "work_program"]
AWARD_COLUMNS = AWARD_KEY + ["let_year", "actual_let_date", "funding_amount", "pid", "timestamp"]


def award_order() -> list:
    """Which award survives for a key: newest report time, then larger amount, then
    later let date, then smallest PID (NULLs lose each comparison)."""
    return [F.col("timestamp").desc_nulls_last(), F.col("funding_amount").desc_nulls_last(),
            F.col("actual_let_date").desc_nulls_last(), F.col("pid").asc_nulls_last(),
            F.col("let_year").asc_nulls_last()]


# -- reference tables ---------------------------------------------------------
def publish_reference_tables(store: Warehouse, feeds: Feeds, at: _dt.datetime) -> DataFrame:
    """Create the rule and organisation tables when missing, fill their defaults,
    and publish them with the view of current rules."""
    store.ensure("category_rules", feeds.category_rules.schema)
    store.ensure("mpo_lookup", feeds.mpo_lookup.schema)
    store.replace("category_rules", au.publish_rules(feeds.category_rules, at))
    store.replace("mpo_lookup", au.publish_lookup(feeds.mpo_lookup))
    store.publish("mpo_lookup")
    rules = store.publish("category_rules")
    active_rules(rules).createOrReplaceTempView("category_rules_current")
    return rules


def extend_rules(store: Warehouse, category_rules: DataFrame, new: Sequence[Mapping[str, str]],
                 at: _dt.datetime) -> DataFrame:
    """Add rules given as literal rows to the stored rules, all of them or none, and return the rules.

    The stored table starts as ``category_rules`` when it is missing.  New
    rules follow the stored ones in order of introduction; they are active
    from ``at`` on.  A rule without parent or new category refuses them all.
    """
    for number, rule in enumerate(new, 1):
        missing = [c for c in ("category_parent", "new_category") if not rule.get(c)]
        unknown = sorted(set(rule) - set(category_rules.columns))
        if missing or unknown:
            raise ValueError(f"rule {number} of {len(new)}: missing {missing}, unknown {unknown}; no rule was added")
    if not store.exists("category_rules"):
        store.replace("category_rules", category_rules)
    rules = store.read("category_rules")
    last = rules.agg(F.max("rule_position")).first()[0] or 0
    given = [{"is_active": True, "valid_from": at, **rule, "rule_position": last + number} for number, rule in enumerate(new, 1)]
    added = store.spark.createDataFrame([tuple(rule.get(c) for c in rules.columns) for rule in given], rules.schema)
    store.append("category_rules", added)
    return store.read("category_rules")


def merge_update_lookup(store: Warehouse, mpo_lookup: DataFrame,
                        project_lines: DataFrame) -> DataFrame:
    """Rewrite the organisation lookup with abbreviations observed on project lines."""
    merged = au.merge_update_mpo_abbr(mpo_lookup, project_lines)
    store.replace("mpo_lookup", merged)
    return store.publish("mpo_lookup")


# -- keyed store of awards ----------------------------------------------------
def latest_awards(rows: DataFrame) -> DataFrame:
    """One award per key (NULLs equal): the newest by ``award_order()``.

    The order is total, so merging batches in any split or order, or merging
    the same batch twice, gives the same rows.
    """
    return best_per_key(rows.select(*AWARD_COLUMNS), AWARD_KEY, award_order())


def award_rows(lettings: DataFrame) -> DataFrame:
    """Typed award columns of a lettings report."""
    return typed_view(lettings, LETTINGS, AWARD_COLUMNS)


def merge_awards(store: Warehouse, table: str, batch: DataFrame) -> int:
    """Upsert typed award rows into ``table``: new keys are inserted and a key's row is replaced by a newer one.

    Returns how many divisions of the table were rewritten; the others keep
    their files.  The store changes only if the write succeeds.
    """
    schema = award_rows(batch.sparkSession.createDataFrame([], LETTINGS.schema(False))).schema
    store.ensure(table, schema)
    return store.merge(table, batch.select(*AWARD_COLUMNS), AWARD_KEY, latest_awards)


def upsert_awards(store: Warehouse, table: str, lettings: DataFrame) -> DataFrame:
    merge_awards(store, table, award_rows(lettings))
    return store.publish(table)


# -- change-order snapshot and outputs ----------------------------------------
def store_snapshot(store: Warehouse, files: DataFrame, cfg: Programme = DEFAULT,
                   table: str = "change_orders") -> int:
    """Replace the stored change orders by the long rows of the newest matching file."""
    newest = F.broadcast(co.newest_files(files, cfg))
    lines = files.join(newest, "file_path", "left_semi")
    return store.replace(table, co.load_change_orders(lines, load_start(), cfg))


def build_all_outputs(spark: SparkSession, folder: str, store: Warehouse,
                      cfg: Programme = DEFAULT) -> DataFrame:
    """Load the feeds, rebuild and publish the three outputs, and report their sizes.

    Stops at the first failing load (nothing is published then).  The outputs
    are built from the loaded tables; the enriched lines that all three read
    are stored once.
    """
    feeds = Feeds.from_folder(spark, folder)
    for spec, raw in ((TARGET_SHEET, feeds.target_sheet), (COST_OVERRUNS, feeds.cost_overruns),
                      (LETTINGS, feeds.lettings)):
        n = load_feed(raw, spec, store)
        log.info("%s: %d rows loaded", spec.name, n)
    log.info("change orders: %d rows in the current snapshot",
             store_snapshot(store, feeds.change_order_files, cfg))
    counts = rebuild_outputs(spark, folder, store, cfg)
    return spark.createDataFrame([(name, counts[name]) for name in OUTPUTS],
                                 "output_name string, row_count bigint")


def rebuild_outputs(spark: SparkSession, folder: str, store: Warehouse,
                    cfg: Programme = DEFAULT, snapshot_table: str = "change_orders") -> dict:
    """Refresh and publish the three outputs from the loaded feeds of the store (those it lacks are read from
    ``folder``) and its change-order snapshot; returns their row counts."""
    loaded = [spec.name for spec in (TARGET_SHEET, COST_OVERRUNS, LETTINGS) if store.exists(spec.name)]
    feeds = replace(Feeds.from_folder(spark, folder), **{name: store.read(name) for name in loaded})
    versions = delivered_versions(spark, folder) | {name: store.version(name) for name in loaded}
    versions["change_order_files"] = store.version(snapshot_table)
    refresh(store, feeds, versions, ("eligible_lines", "enriched_lines", *OUTPUTS), cfg, store.read(snapshot_table))
    publish_outputs(store)
    current = store.current()
    return {name: current[name][-1].rows for name in OUTPUTS}
