"""Granting seats while booking files arrive.

Bookings are served in order of arrival, and a granted seat is never moved or
taken back. What a flight has given away so far is its state: each batch reads
the seats taken in every cabin of the flights it books, lets them stand first
in line as bookings of exactly these seats, and allocates the new bookings
behind them. So the result is the same however files fall into batches, as long
as they arrive in order of time and name.

Every batch writes its own folders and reads only those of earlier batches. A
batch that is repeated after a stop therefore grants the same seats again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.allocation import Cabin, seat_grants
from tarmac.operators.cleaning import DELIVERY_KEY, FLIGHT_KEY
from tarmac.session import prepare
from tarmac.streaming import bookings as arriving

_FLIGHT = "source string, dest string, travelDate timestamp_ntz"
_DAY = "travel_day"
BOOKINGS = f"source_file string, row_no long, {_FLIGHT}, npass int"
RESERVATIONS = f"source_file string, row_no long, {_FLIGHT}, class string, seat_num string, pos int, {_DAY} date"
#: The order in which bookings are served.
ARRIVAL = ["file_time", "source_file", "bookingTime", "row_no"]


def _taken(new: DataFrame, days: list[dt.date], tables_dir: str, batch_id: int) -> DataFrame:
    """Seats that earlier batches granted per cabin, on the flights that ``new`` books on these travel days."""
    earlier = arriving.read_batches(new.sparkSession, f"{tables_dir}/reservations", RESERVATIONS)
    earlier = earlier.where((F.col(arriving.BATCH_COLUMN) < batch_id) & F.col(_DAY).isin(days))
    booked = new.select(*FLIGHT_KEY).distinct()
    return earlier.join(booked, FLIGHT_KEY, "left_semi").groupBy(*FLIGHT_KEY, "class").agg(F.count(F.lit(1)).cast("int").alias("npass"))


def served(new: DataFrame, taken: DataFrame, plan: list[Cabin]) -> DataFrame:
    """The seats of new bookings (RESERVATIONS' columns), given the seats already ``taken`` per flight and cabin."""
    in_line = new.select(*FLIGHT_KEY, "class", "npass", F.struct(F.lit(1).alias("turn"), *ARRIVAL).alias("PassengerID"))
    first = taken.select(*FLIGHT_KEY, "class", "npass", F.struct(
        F.lit(0).alias("turn"), F.lit(None).cast("timestamp_ntz").alias("file_time"), F.lit("").alias("source_file"),
        F.col("class").alias("bookingTime"), F.lit(0).cast("long").alias("row_no"),
    ).alias("PassengerID"))
    flights = first.unionByName(in_line).withColumn("Flight_ID", F.struct(*FLIGHT_KEY))
    return seat_grants(flights, plan).where("PassengerID.turn = 1").select(
        "PassengerID.source_file", "PassengerID.row_no", "Flight_ID.*", "class", "seat_num", "pos", F.to_date("travelDate").alias(_DAY)
    )


def grant_batch(batch: DataFrame, batch_id: int, plan: list[Cabin], tables_dir: str, seen_dir: str) -> None:
    """Serve one batch of raw booking rows and write its bookings and reservations."""
    folder = f"{arriving.BATCH_COLUMN}={batch_id}"
    with arriving.first_deliveries(batch, batch_id, seen_dir) as rows:
        new = arriving.typed(rows.where("reason is null"))
        days = arriving.rows_by_day(new.select(F.to_date("travelDate").alias(_DAY)), _DAY)
        seats = served(new, _taken(new, list(days), tables_dir, batch_id), plan)
        dealt = arriving.dealt_by_day(seats, _DAY, max(days.values(), default=0))
        dealt.write.mode("overwrite").partitionBy(_DAY).parquet(f"{tables_dir}/reservations/{folder}")
        new.select(*DELIVERY_KEY, *FLIGHT_KEY, "npass").write.mode("overwrite").parquet(f"{tables_dir}/bookings/{folder}")


def grant_seats(
    spark: SparkSession, landing_dir: str, plan: list[Cabin], tables_dir: str, checkpoint_location: str, files_per_trigger: int | None = None
) -> None:
    """Serve the bookings of newly landed files, adding to the bookings and reservations tables in ``tables_dir``."""
    prepare(spark)
    seen = arriving.seen_dir_of(checkpoint_location)
    stream = arriving.booking_file_stream(spark, landing_dir, files_per_trigger)
    arriving.run_batches(stream, lambda batch, batch_id: grant_batch(batch, batch_id, plan, tables_dir, seen), checkpoint_location)


def reservations_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per seat granted so far."""
    return arriving.read_batches(spark, f"{tables_dir}/reservations", RESERVATIONS).drop(arriving.BATCH_COLUMN, _DAY)


def granted_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking served so far with its seats in grant order, none when it got no seat."""
    placed = F.sort_array(F.collect_list(F.struct("pos", "seat_num")))
    seats = reservations_table(spark, tables_dir).groupBy(*DELIVERY_KEY).agg(F.transform(placed, lambda s: s["seat_num"]).alias("seats"))
    bookings = arriving.read_batches(spark, f"{tables_dir}/bookings", BOOKINGS).drop(arriving.BATCH_COLUMN)
    found = bookings.join(seats, DELIVERY_KEY, "left")
    return found.withColumn("seats", F.coalesce("seats", F.array().cast("array<string>")))
