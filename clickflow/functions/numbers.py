"""Numeric casts of raw text fields.

A raw price or quantity may be a JSON number or a string holding one. Only
text in JSON number syntax (surrounding white space allowed) is accepted, so
``"NaN"``, ``"1d"`` or ``"0x10"`` give NULL instead of a Java parse result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.json_lines import once

JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

_INT_MIN = -2_147_483_648
_INT_MAX = 2_147_483_647


def to_double(text: Column) -> Column:
    """JSON-number text → double; anything else → NULL."""
    return F.when(text.rlike(JSON_NUMBER), F.trim(text).try_cast("double"))


def to_int_truncated(text: Column) -> Column:
    """JSON-number text → int truncated toward zero; NULL outside the int range."""
    truncated = once(to_double(text), lambda d: F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)))
    return once(truncated, lambda t: F.when(t.between(_INT_MIN, _INT_MAX), t.cast("int")))


def is_whole(d: Column) -> Column:
    return d == F.floor(d)
