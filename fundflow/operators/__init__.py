"""Reusable DataFrame operators: each takes and returns DataFrames and knows no
domain constants; the reconciliation plans in ``fundflow.plans`` configure them."""

from fundflow.operators.filters import (
    drop_marker_rows,
    exclude_values,
    fiscal_year_of,
    filter_horizon,
    keep_matching,
    quarantine,
)
from fundflow.operators.joins import reconcile
from fundflow.operators.ranking import best_per_key, top_n_per_group
from fundflow.operators.reshape import union_all, unpivot_periods
from fundflow.operators.rules import first_match

__all__ = [
    "best_per_key",
    "drop_marker_rows",
    "exclude_values",
    "filter_horizon",
    "first_match",
    "fiscal_year_of",
    "keep_matching",
    "quarantine",
    "reconcile",
    "top_n_per_group",
    "union_all",
    "unpivot_periods",
]
