"""Parsing of delivered text into numbers and dates, and exact money sums.

Parsers return NULL for a value that does not have the declared form; the
loaders compare the raw and parsed values to find rejects.  Money is summed
as DECIMAL so that totals do not depend on row order or partitioning, then
returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"
# Whole number: optional sign and digits.
PLAIN_WHOLE = r"[+-]?[0-9]+"
# Month/day/year date and month/day/year hour:minute timestamp.
MDY_DATE = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
MDY_TIMESTAMP = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"

# Precision used for exact sums of money.
MONEY = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(c: Column, regex: str) -> Column:
    return F.regexp_like(c, F.lit("\\A(?:" + regex + ")\\z"))


def is_plain_decimal(c: Column | str) -> Column:
    return _matches(_col(c), PLAIN_DECIMAL)


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text to DOUBLE; anything else to NULL."""
    c = _col(c)
    return F.when(_matches(c, PLAIN_DECIMAL), c.try_cast("double"))


def to_money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a DOUBLE money column, NULL when all inputs are NULL."""
    return F.sum(to_money(c)).cast("double")
