"""Typed readings of leaf text with its JSON kind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^-?\d+$"
_DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"


def as_bigint(text: Column, kind: Column) -> Column:
    """A JSON integer as bigint: a number written without fraction or exponent, in range."""
    return F.when((kind == "number") & text.rlike(_INT_TEXT), text.try_cast("bigint"))


def as_double(text: Column, kind: Column, allow_decimal_string: bool = False) -> Column:
    """A JSON number as double (NaN kept); optionally also a string holding a decimal number."""
    number = F.when(kind == "number", text.try_cast("double"))
    if allow_decimal_string:
        number = F.coalesce(number, F.when((kind == "string") & text.rlike(_DECIMAL_TEXT),
                                           text.try_cast("double")))
    return number


def as_string(text: Column, kind: Column) -> Column:
    """A JSON string's text; null for any other kind."""
    return F.when(kind == "string", text)
