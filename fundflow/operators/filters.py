"""Row filters with explicit NULL behaviour."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.text import ieq, norm_upper


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose trimmed, upper-cased value is in ``values``; NULL is kept."""
    return df.where(~F.coalesce(norm_upper(col), F.lit("")).isin([v.upper() for v in values]))


def keep_matching(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Keep rows whose trimmed values equal the given ones, ignoring case; NULL fails."""
    cond = None
    for col, value in conditions.items():
        term = ieq(col, value)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def filter_horizon(df: DataFrame, col: str, first: int | Column, years: int) -> DataFrame:
    """Inclusive range of ``years`` fiscal years starting at ``first``; NULL is dropped."""
    first_c = first if isinstance(first, Column) else F.lit(first)
    return df.where(F.col(col).between(first_c, first_c + (years - 1)))


def fiscal_year_of(day: Column, start_month: int) -> Column:
    """Fiscal year of a date: the calendar year, plus one from ``start_month`` on."""
    return F.year(day) + (F.month(day) >= start_month).cast("int")


def drop_marker_rows(df: DataFrame, col: str, value: str) -> DataFrame:
    """Drop marker rows equal to ``value`` (case-sensitive); NULL is dropped too."""
    return df.where(F.col(col) != value)


def quarantine(df: DataFrame, bad: Column) -> tuple[DataFrame, DataFrame]:
    """Exact split into (clean, bad) rows; ``bad`` must never evaluate to NULL."""
    return df.where(~bad), df.where(bad)
