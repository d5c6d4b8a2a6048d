"""Keeps stored steps and published outputs current, rebuilding only what its inputs have made stale.

Every stored table records the version of each delivered table that it depends on.  A refresh compares these with the
versions at hand, writes the stale tables anew (each from the stored steps before it) and makes all of them visible in
one commit, so readers see either the previous state or the new one, also after a failure.  Tables whose inputs have
not changed keep their stored version.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.config import DEFAULT, Programme
from fundflow.functions.numbers import exact_sum
from fundflow.operators.reshape import union_all
from fundflow.plans.outputs import OUTPUT_COLUMNS, OUTPUT_ORDER, OUTPUTS, Reconciliation, sort_rows
from fundflow.sources.store import Warehouse
from fundflow.sources.tables import Feeds

log = logging.getLogger(__name__)

_AWARDED = ("project_lines", "lettings", "cost_overruns")
_ENRICHED = (*_AWARDED, "category_rules", "mpo_lookup")


@dataclass(frozen=True)
class Step:
    """A stored relation: its attribute in ``Reconciliation`` and the delivered tables it depends on."""

    attribute: str
    inputs: tuple[str, ...]
    amount: str = "authorized_amount"


# In the order in which they are built from each other.
STEPS = {
    "extract_project_lines": Step("extracted", ("project_lines",)),
    "eligible_lines": Step("eligible", ("project_lines",)),
    "adjusted_lines": Step("adjusted", _AWARDED),
    "classified_lines": Step("classified", (*_AWARDED, "category_rules")),
    "enriched_lines": Step("enriched", _ENRICHED),
    "rejected_lines": Step("rejected", _ENRICHED),
    # Outputs are sorted when they are read.
    "project_detail": Step("labelled", _ENRICHED),
    "funding_summary": Step("totals_with_change_orders", (*_ENRICHED, "target_sheet", "change_order_files"), "total_authorized_amount"),
    "variance_report": Step("reported_variances", _ENRICHED),
}


def refresh(store: Warehouse, feeds: Feeds, versions: Mapping[str, str], names: Iterable[str] = tuple(STEPS),
            cfg: Programme = DEFAULT, change_orders_long: DataFrame | None = None) -> dict[str, bool]:
    """Bring the named tables up to date; returns for each whether it had to be rebuilt.

    ``versions`` tells the state of each table in ``feeds``: any text that changes when the rows do.
    """
    names, current = set(names), store.current()
    run = Reconciliation(feeds, cfg, change_orders_long)
    written, rebuilt = [], {}
    for name, step in STEPS.items():
        wanted = {i: versions[i] for i in step.inputs} | {"programme": repr(cfg)}
        stored = current.get(name, [])
        stale = not stored or stored[-1].built_from != wanted
        if stale and name not in names:
            continue
        if name in names:
            rebuilt[name] = stale
        if stale:
            rows = getattr(run, step.attribute)
            stored = [store.write(name, rows.select(*OUTPUT_COLUMNS.get(name, rows.columns)), wanted)]
            written += stored
            log.info("%s: %d rows rebuilt", name, stored[0].rows)
        if name not in OUTPUTS:
            setattr(run, step.attribute, store.read_parts(stored))
            run.stored_lines |= name == "eligible_lines"
    if written:
        store.commit(written)
    return rebuilt


def publish_outputs(store: Warehouse, names: Iterable[str] = OUTPUTS) -> dict[str, DataFrame]:
    """Point the catalog's view of each stored output, and its restricted twin, at the current rows; returns these.

    Views of the catalog are open to other sessions.  The twin has the same rows under a name of its own, so that
    access can be granted separately.
    """
    current = store.current()
    for name in names:
        order = ", ".join(f"`{c}` ASC NULLS LAST" for c in OUTPUT_ORDER[name])
        columns = ", ".join(f"`{c}`" for c in OUTPUT_COLUMNS[name])
        for view in (name, f"{name}_secure"):
            store.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {columns} "
                            f"FROM parquet.`{store.path(current[name][-1])}` ORDER BY {order}")
    return {name: sort_rows(store.read_parts(current[name]), OUTPUT_ORDER[name]) for name in names}


def report(store: Warehouse, rebuilt: Mapping[str, bool]) -> DataFrame:
    """relation, refreshed, rows and amount of each stored table, read back from the store."""
    def measured(name: str, refreshed: bool) -> DataFrame:
        return store.read(name).agg(F.count("*").alias("rows"), exact_sum(STEPS[name].amount).alias("amount")).select(
            F.lit(name).alias("relation"), F.lit(refreshed).alias("refreshed"), "rows", "amount")

    return union_all(*[measured(name, refreshed) for name, refreshed in rebuilt.items()])
