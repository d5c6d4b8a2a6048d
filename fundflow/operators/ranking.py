"""Top-1 and top-n per group with a fully specified order.

``row_number() == 1`` over a window lets Catalyst insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most
``n`` rows per key: a hot key is cut down before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys`` (NULLs group together): the first under ``order``.

    ``order`` holds sort Columns, or SQL sort items such as ``"year ASC NULLS
    LAST"`` (cheaper to build for long orderings).
    """
    return top_n_per_group(df, keys, order, 1, rank_col=None)


def _row_number(keys: Sequence[str], order: Sequence[Column | str]) -> Column:
    if all(isinstance(o, str) for o in order):
        partition = ", ".join(f"`{k}`" for k in keys)
        return F.expr(f"row_number() OVER (PARTITION BY {partition} ORDER BY {', '.join(order)})")
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """The first ``n`` rows per group under ``order``, numbered 1..n without gaps."""
    ranked = df.withColumn("_rn", _row_number(keys, order)).where(F.col("_rn") <= n)
    if rank_col is None:
        return ranked.drop("_rn")
    return ranked.withColumnRenamed("_rn", rank_col)
