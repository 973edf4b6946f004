"""Identifier labels and the repeatable check-in lead time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def prefixed_label(prefix: Column | str, n: Column | str) -> Column:
    """A label such as ``F12`` or ``E7``: the prefix and the number, unpadded."""
    prefix = F.lit(prefix) if isinstance(prefix, str) else prefix
    n = F.col(n) if isinstance(n, str) else n
    return F.concat(prefix, n.cast("string"))


def label_number(label: Column | str) -> Column:
    """The trailing number of a label, so that ``F2`` sorts before ``F10``."""
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_extract(label, r"([0-9]+)$", 1).try_cast("long")


def checkin_lead_seconds(flight_id: Column | str, seat_num: Column | str) -> Column:
    """Seconds between check-in and departure, from 0 to 86,399.

    The first eight hexadecimal digits of the MD5 of ``Flight_ID|seat_num``
    taken modulo one day, so a rerun gives the same check-in times.
    """
    digest = F.md5(F.concat_ws("|", flight_id, seat_num))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % SECONDS_PER_DAY


def minus_seconds(ts: Column | str, seconds: Column) -> Column:
    """A timestamp moved back by a number of seconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("SECOND", -seconds, ts)
