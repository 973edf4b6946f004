"""Strict parsers for booking text fields.

Every parser is a native column expression (a regular-expression gate plus a
``try_`` conversion), so it runs inside whole-stage code generation and never
throws under ANSI mode: text that is not in an accepted form becomes NULL.
With ``strict`` such text stops the job instead; NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes. [0-9] rather than \d so only ASCII digits qualify,
# and \z because $ would also accept a final line break.
TIME_OF_DAY_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
TRAVEL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked(parsed: Column, text: Column, strict: bool) -> Column:
    if not strict:
        return parsed
    message = F.concat(F.lit("not in an accepted form: "), text)
    return F.when(parsed.isNull() & text.isNotNull(), F.raise_error(message)).otherwise(parsed)


def blank_to_null(c: Column | str) -> Column:
    """The text itself, or NULL when it is NULL or the empty string."""
    return F.nullif(_col(c), F.lit(""))


def parse_time_of_day(c: Column | str, strict: bool = False) -> Column:
    """``H:M:S`` (one or two digits each, a valid clock time) as ``HH:MM:SS``.

    Anything else, including ``24:00:00``, ``10:00``, fractions and
    surrounding spaces, gives NULL. The zero-padded result sorts in time order.
    """
    c = _col(c)
    parts = F.split(c, ":")
    h, m, s = (parts.getItem(i).try_cast("int") for i in (0, 1, 2))
    valid = c.rlike(TIME_OF_DAY_PATTERN) & (h <= 23) & (m <= 59) & (s <= 59)
    padded = [F.lpad(x.cast("string"), 2, "0") for x in (h, m, s)]
    return _checked(F.when(valid, F.concat_ws(":", *padded)), c, strict)


def parse_travel_date(c: Column | str, date_format: str | None = None, strict: bool = False) -> Column:
    """``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` as a ``timestamp_ntz``.

    The pattern fixes the exact shape (two-digit fields, one space, nothing
    around it); the cast then rejects dates missing from the calendar and
    clock times out of range. The time part is kept, never truncated.
    ``date_format``, a Spark datetime pattern, replaces both forms.
    """
    c = _col(c)
    if date_format:
        parsed = F.try_to_timestamp(c, F.lit(date_format)).cast("timestamp_ntz")
    else:
        parsed = F.when(c.rlike(TRAVEL_DATE_PATTERN), c.try_cast("timestamp_ntz"))
    return _checked(parsed, c, strict)


def parse_int32(c: Column | str, strict: bool = False) -> Column:
    """An optional minus sign and decimal digits that fit 32 bits, else NULL."""
    c = _col(c)
    return _checked(F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int")), c, strict)
