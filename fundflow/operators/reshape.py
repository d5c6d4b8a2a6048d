"""Reshaping: wide period columns to rows, and positional unions."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_periods(df: DataFrame, ids: Sequence[str], periods: Sequence[str],
                    period_col: str = "fy", value_col: str = "value") -> DataFrame:
    """Turn period columns such as ``fy_2026`` into rows, keeping NULL cells.

    The period is the integer after the last ``_`` of the column name.  Spark
    plans this as one ``Expand`` with no shuffle.
    """
    long = df.unpivot(list(ids), list(periods), "_period_name", value_col)
    year = F.element_at(F.split(F.col("_period_name"), "_"), -1).cast("int")
    return long.select(*ids, year.alias(period_col), value_col)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def backfill_columns(df: DataFrame, key: str, mappings: dict[str, dict[str, str]],
                     default: str = "") -> DataFrame:
    """Add (or fill) columns from per-column maps of key value to column value.

    ``mappings`` is ``{column: {key value: column value}}``; rows whose key is
    not mapped get ``default`` where the column is NULL.
    """
    out = df
    for column, mapping in mappings.items():
        pairs = [F.lit(x) for kv in mapping.items() for x in kv]
        looked_up = F.try_element_at(F.create_map(*pairs), F.col(key)) if pairs else F.lit(None)
        current = F.col(column) if column in df.columns else F.lit(None).cast("string")
        out = out.withColumn(column, F.coalesce(current, looked_up, F.lit(default)))
    return out
