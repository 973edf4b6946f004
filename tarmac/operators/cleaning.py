"""Cleaning raw booking rows into the typed, ordered passenger table.

Rules:

* a delivery is identified by ``(source_file, row_no)``; copies count once;
* the ten booking fields treat the empty string as NULL;
* ``travelDate``, ``bookingTime``, ``npass`` and ``age`` are parsed strictly
  (see :mod:`tarmac.functions.parsing`), bad text becoming NULL;
* rows with ``npass = 0`` go, then rows with a NULL in any of the ten fields;
  negative parties stay (they get no seat later);
* ``PassengerID`` numbers the kept rows 0, 1, 2, ... by travelDate,
  bookingTime, source_file, row_no;
* ``Flight_ID`` is ``F<n>``: flights are distinct (source, dest, travelDate),
  numbered from 1 in order of their lowest PassengerID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    blank_to_null,
    parse_int32,
    parse_time_of_day,
    parse_travel_date,
    prefixed_label,
)
from tarmac.operators.ids import dense_ids
from tarmac.operators.joins import join_dimension

DELIVERY_KEY = ["source_file", "row_no"]

#: The ten fields of a booking row, in the order of the passenger table.
BOOKING_FIELDS = [
    "firstname",
    "lastname",
    "address",
    "age",
    "source",
    "dest",
    "travelDate",
    "class",
    "bookingTime",
    "npass",
]

#: The passenger table's columns.
PASSENGER_COLUMNS = [
    "PassengerID",
    "firstname",
    "lastname",
    "address",
    "age",
    "source",
    "dest",
    "travelDate",
    "class",
    "bookingTime",
    "npass",
    "Flight_ID",
]

FLIGHT_KEY = ["source", "dest", "travelDate"]
BOOKING_ORDER = ["travelDate", "bookingTime", "source_file", "row_no"]


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivered row: identical copies collapse.

    A row delivered twice is identical in every column, so a plain
    ``distinct`` over the columns at hand gives one row per
    ``(source_file, row_no)``. Grouping on every column keeps the aggregation
    hash-based with map-side combining, where keeping ``first()`` of each
    text column for a key would force a sort-based aggregation.
    """
    return raw.distinct()


def typed_fields(raw: DataFrame) -> dict[str, Column]:
    """The ten booking fields, blank-as-NULL and parsed."""
    text = {f: blank_to_null(f) for f in BOOKING_FIELDS}
    typed = dict(text)
    typed["travelDate"] = parse_travel_date(text["travelDate"])
    typed["bookingTime"] = parse_time_of_day(text["bookingTime"])
    typed["age"] = parse_int32(text["age"])
    typed["npass"] = parse_int32(text["npass"])
    return typed


def parse_bookings(raw: DataFrame, keep=("source_file", "row_no", "file_time")) -> DataFrame:
    """Typed booking rows: the kept columns and the ten parsed fields."""
    typed = typed_fields(raw)
    present = [c for c in keep if c in raw.columns]
    return raw.select(*present, *[typed[f].alias(f) for f in BOOKING_FIELDS])


def keep_valid(typed: DataFrame) -> DataFrame:
    """Drop empty parties, then rows with any NULL field; negative parties stay."""
    complete = F.lit(True)
    for f in BOOKING_FIELDS:
        complete = complete & F.col(f).isNotNull()
    return typed.filter((F.col("npass") != 0) & complete)


def valid_bookings(raw: DataFrame) -> DataFrame:
    """Distinct deliveries that pass cleaning, typed, not yet numbered."""
    return keep_valid(parse_bookings(distinct_deliveries(raw)))


def number_bookings(valid: DataFrame, order=BOOKING_ORDER) -> DataFrame:
    """Add gap-free PassengerIDs in booking order; repeated deliveries count once."""
    return dense_ids(valid, list(order), "PassengerID", distinct=True)


def flights_of(bookings: DataFrame) -> DataFrame:
    """Distinct flights numbered by their lowest PassengerID: Flight_ID, source, dest, travelDate.

    The grouping runs with map-side partial aggregation, so a flight holding a
    large share of the bookings costs one row per map task before the shuffle.
    """
    firsts = bookings.groupBy(*FLIGHT_KEY).agg(F.min("PassengerID").alias("first_booking"))
    numbered = dense_ids(firsts, ["first_booking"], "flight_no", start=1)
    return numbered.select(prefixed_label("F", "flight_no").alias("Flight_ID"), *FLIGHT_KEY)


def attach_flight_ids(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Look up each booking's Flight_ID (many-to-one)."""
    return join_dimension(bookings, flights, FLIGHT_KEY, "inner")


def passenger_table(numbered: DataFrame, flights: DataFrame) -> DataFrame:
    """The passenger table: numbered bookings with their flight, in its column order."""
    return attach_flight_ids(numbered, flights).select(*PASSENGER_COLUMNS)


def clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw booking rows to (passenger table, flights with their route key)."""
    numbered = number_bookings(keep_valid(parse_bookings(raw, DELIVERY_KEY)))
    flights = flights_of(numbered)
    return passenger_table(numbered, flights), flights


REJECTION_REASONS = [
    "npass_zero",
    "missing_field",
    "bad_npass",
    "bad_age",
    "bad_travel_date",
    "bad_booking_time",
]


def rejection_reason(raw: DataFrame) -> Column:
    """The first reason cleaning drops a raw row, or NULL when it is kept."""
    typed = typed_fields(raw)
    missing = F.lit(False)
    for f in BOOKING_FIELDS:
        missing = missing | blank_to_null(f).isNull()
    return (
        F.when(typed["npass"] == 0, "npass_zero")
        .when(missing, "missing_field")
        .when(typed["npass"].isNull(), "bad_npass")
        .when(typed["age"].isNull(), "bad_age")
        .when(typed["travelDate"].isNull(), "bad_travel_date")
        .when(typed["bookingTime"].isNull(), "bad_booking_time")
    )
