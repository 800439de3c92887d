"""Guarded integer parsing.

A token is an integer when it is exactly one optional ``+`` or ``-`` followed by one or
more ASCII digits, with nothing around it.  A bare cast would accept padding such as
``' 7'``, so the shape is checked first and the value is then cast with ``try_cast``,
which yields NULL for values outside the signed 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TOKEN_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_token(c: Column | str) -> Column:
    """True when the string is an optional sign and ASCII digits (any magnitude)."""
    return F.coalesce(_col(c).rlike(INT_TOKEN_PATTERN), F.lit(False))


def parse_int32(c: Column | str) -> Column:
    """The token as INT, or NULL when it is not sign-and-digits or not in 32-bit range."""
    s = _col(c)
    return F.when(is_int_token(s), s.try_cast("int"))
