"""Column expressions built from Spark built-ins, shared by all operators."""

from fundflow.functions.text import (
    full_match,
    ieq,
    ilike,
    norm_upper,
)
from fundflow.functions.numbers import (
    PLAIN_DECIMAL,
    PLAIN_WHOLE,
    exact_sum,
    is_plain_decimal,
    parse_decimal,
    to_money,
)

__all__ = [
    "PLAIN_DECIMAL",
    "PLAIN_WHOLE",
    "exact_sum",
    "full_match",
    "ieq",
    "ilike",
    "is_plain_decimal",
    "norm_upper",
    "parse_decimal",
    "to_money",
]
