"""Text predicates and transforms with the semantics the feeds need.

All are JVM-side Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_upper(c: Column | str) -> Column:
    """Trimmed (spaces only) and upper-cased text."""
    return F.upper(F.trim(_col(c)))


def ieq(c: Column | str, value: str) -> Column:
    """Trimmed, case-insensitive equality; NULL input gives NULL (filters drop it)."""
    return F.lower(F.trim(_col(c))) == value.lower()


def ilike(c: Column | str, pattern: str) -> Column:
    """Case-insensitive LIKE in which ``%`` is any text and ``_`` any one character."""
    return _col(c).ilike(pattern)


def full_match(c: Column | str, pattern: Column | str, ignore_case: bool = True) -> Column:
    """Whole-value regular-expression match.

    Spark's ``regexp_like`` finds a substring and ``$`` accepts a trailing
    newline, so the pattern is wrapped in ``\\A(?:...)\\z``.  ``pattern`` may
    be a literal string or a column holding patterns.
    """
    prefix = "(?i)\\A(?:" if ignore_case else "\\A(?:"
    pat = F.lit(prefix + pattern + ")\\z") if isinstance(pattern, str) else F.concat(
        F.lit(prefix), _col(pattern), F.lit(")\\z"))
    return F.regexp_like(_col(c), pat)


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_case(branches: Iterable[tuple[str, str]], default: str = "NULL") -> str:
    """``CASE WHEN c1 THEN v1 ... ELSE default END`` from SQL fragments.

    Expressions written as SQL text are parsed once in the JVM, which keeps
    plan construction cheap for long decision lists.
    """
    whens = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    return f"(CASE {whens} ELSE {default} END)" if whens else default
