"""Conversion of text and binary-floating values into the exact staging types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wide enough to hold any value the target types accept with room for the
# digits that rounding looks at, so rounding happens once, half up.
_WIDE = T.DecimalType(38, 18)


def text_to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``: spaces around are ignored, the
    value rounds half up to ``scale`` places; empty, malformed or too large
    text gives null."""
    wide = F.trim(col).try_cast(_WIDE)
    return F.round(wide, scale).try_cast(T.DecimalType(precision, scale))


def text_to_int(col: Column) -> Column:
    """Text to int, rounding half up (``'2.5'`` gives 3); malformed or out of
    range text gives null."""
    wide = F.trim(col).try_cast(_WIDE)
    return F.round(wide, 0).try_cast(T.IntegerType())


def double_to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Binary double to ``decimal(precision, scale)``, rounding half up on the
    shortest decimal text of the double; NaN, infinities and values too large
    for the type give null."""
    return col.try_cast(T.DecimalType(precision, scale))
