"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flatten_newlines(col: Column) -> Column:
    """Replace each line feed (U+000A) with one space; carriage returns and all
    other characters stay, nothing is trimmed and null stays null."""
    return F.replace(col, F.lit("\n"), F.lit(" "))


def null_word_to_null(col: Column, word: str = "null") -> Column:
    """Map the whole value ``word`` to null.

    A whole-table import without null options writes SQL NULL in text columns
    as the literal word ``null``; values that merely contain it stay."""
    return F.when(col == F.lit(word), F.lit(None).cast("string")).otherwise(col)


def normalize_spelling(col: Column) -> Column:
    """Lower-case, trim white space at both ends and collapse inner runs of
    white space to one space: the form under which spelling variants such as
    ``'Books'`` and ``' books '`` coincide."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))
