"""Full reconciliation of two keyed relations.

Lookups are left to the planner: a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, and adaptive execution
re-checks the real size at run time (converting a planned shuffle join when a
derived lookup turns out small, and splitting skewed partitions otherwise).
An explicit ``broadcast`` hint is only used for relations whose size is bounded
by construction, such as the one-row result of a global aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str],
              left_measures: Sequence[str], right_measures: Sequence[str],
              fill: float = 0.0) -> DataFrame:
    """Full outer join on equal keys (NULL keys never match).

    Key values come from the left side when it is present, else from the
    right; measures of an absent side, and NULL measures, become ``fill``.
    """
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *left_measures)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *right_measures)
    cond = None
    for k in keys:
        term = F.col(f"_l_{k}") == F.col(f"_r_{k}")
        cond = term if cond is None else cond & term
    j = l.join(r, cond, "full")
    return j.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[F.coalesce(F.col(m), F.lit(fill)).alias(m) for m in left_measures],
        *[F.coalesce(F.col(m), F.lit(fill)).alias(m) for m in right_measures],
    )
