"""Check-ins and the wide denormalized table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import checkin_lead_seconds, minus_seconds

CHECK_IN_COLUMNS = [
    "check_in_ID",
    "Flight_ID",
    "PassengerID",
    "travelDate",
    "checkInDate",
    "class",
    "seat_num",
]

WIDE_COLUMNS = [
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
    "res_ID",
    "seat_num",
    "check_in_ID",
    "checkInDate",
]


def check_in_table(reservations: DataFrame, lead_seconds: Column | None = None) -> DataFrame:
    """One check-in per reserved seat, ``lead_seconds`` before departure.

    The default lead is a hash of flight and seat, so reruns agree; it lies
    within the 24 hours before travelDate.
    """
    lead = lead_seconds if lead_seconds is not None else checkin_lead_seconds("Flight_ID", "seat_num")
    return reservations.select(
        F.col("res_ID").alias("check_in_ID"),
        "Flight_ID",
        "PassengerID",
        "travelDate",
        minus_seconds("travelDate", lead).alias("checkInDate"),
        "class",
        "seat_num",
    )


def wide_table(passenger: DataFrame, reservations: DataFrame, check_in: DataFrame | None = None) -> DataFrame:
    """Bookings, seats and check-ins in one sixteen-column table.

    One row per seat granted plus one row per booking without a seat. The
    booking columns come from the booking except ``class``, which is the
    cabin granted (NULL without a seat). When ``check_in`` is omitted the
    default check-in of each seat is derived in place, without a join.
    """
    seats = reservations.select("PassengerID", "res_ID", "seat_num", F.col("class").alias("__granted"), "Flight_ID")
    if check_in is None:
        seats = seats.withColumn("check_in_ID", F.col("res_ID")).withColumn(
            "__lead", checkin_lead_seconds("Flight_ID", "seat_num")
        )
    else:
        seats = seats.join(
            check_in.select(F.col("check_in_ID").alias("res_ID"), "check_in_ID", "checkInDate"),
            "res_ID",
            "left",
        )
    joined = passenger.join(seats.drop("Flight_ID"), "PassengerID", "left")
    check_in_date = (
        F.when(F.col("res_ID").isNotNull(), minus_seconds("travelDate", F.col("__lead")))
        if check_in is None
        else F.col("checkInDate")
    )
    return joined.select(
        *[
            F.col("__granted").alias("class")
            if c == "class"
            else check_in_date.alias("checkInDate")
            if c == "checkInDate"
            else F.col(c)
            for c in WIDE_COLUMNS
        ]
    )
