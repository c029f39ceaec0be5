"""Parsing of the free-text sale time into a minute.

Point-of-sale exports write the time as ``M/d/yyyy H:mm`` with many
variations. The accepted form is: optional leading spaces, month, ``/``, day,
``/``, four-digit year, one space, hour, ``:``, minute (month, day, hour and
minute one or two digits), then end of text or a non-digit. Seconds and
suffixes such as ``PM`` are ignored. Impossible dates, hour > 23 and
minute > 59 give null, as do year 0000, two-digit years and ISO text.

The parse is pure column arithmetic (a regular expression and a cast), so it
stays inside whole-stage code generation,
needs no session setting such as the legacy time parser, and is independent
of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted form with its month, day, year, hour and minute, or else any text
# at all, which leaves the five groups empty. Year 0000 does not exist as a sale
# year and gives null.
_TIME = (
    r"(?s)\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9].*+)?\z"
    r"|\A.*+\z"
)


def parse_minute(text: Column | str) -> Column:
    """Return the ``timestamp_ntz`` minute a sale-time text denotes, or null.

    One regular expression reorders the text to ``yyyy-M-d H:m:00``, which a cast
    reads; impossible dates, hour > 23 and minute > 59 give null, and so does the
    form without digits that other texts become. Catalyst copies this
    expression into any filter on its result, where common subexpressions are
    not shared, so it refers to the text and to each step only once."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(col, _TIME, "$3-$1-$2 $4:$5:00").try_cast("timestamp_ntz")
