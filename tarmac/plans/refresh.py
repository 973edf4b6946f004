"""Keeping saved reservation tables up to date as booking files arrive.

The saved tables are split by travel day. A delivery changes only the days it
has bookings for, and on these days only the flights it books: their seats are
served again in booking order, all others are copied. Ids once given stay. A
booking whose seats stay the same keeps its reservations; one whose seats
change gets new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import label_number, prefixed_label
from tarmac.operators import allocation, cleaning
from tarmac.operators.ids import dense_ids
from tarmac.operators.joins import join_dimension
from tarmac.operators.running import size_before
from tarmac.session import prepare
from tarmac.sources.catalog import kept
from tarmac.sources.datasets import BOOKING_REQUESTS, CABINS, read_table
from tarmac.sources.saved_tables import SavedTables

_FIELDS = (
    "firstname string, lastname string, address string, age int, source string, dest string, "
    "travelDate timestamp_ntz, class string, bookingTime string, npass int"
)
#: The passenger table also keeps where each booking came from, to recognise repeated deliveries.
PASSENGER = f"PassengerID long, {_FIELDS}, Flight_ID string, source_file string, row_no long"
FLIGHTS = "Flight_ID string, source string, destination string, travelDate timestamp_ntz"
RESERVATIONS = "res_ID long, Flight_ID string, PassengerID long, class string, travelDate timestamp_ntz, seat_num string"
#: How many ids of each kind were given so far.
GIVEN = "passengers long, flights long, reservations long"
CHANGES = (
    "source_file string, row_no long, source string, dest string, travelDate timestamp_ntz, "
    "seats_before array<string>, seats_after array<string>"
)

#: Deliveries from here on update the tables of the earlier ones.
FIRST_UPDATE = "2100-01-01 00:00:00"


_SEATS = "array<struct<class:string,seat_num:string>>"


def _by_flight(rows: DataFrame, order: str, name: str) -> DataFrame:
    """One row per flight: its travelDate and a map from PassengerID to the booking's seats in order."""
    placed = F.sort_array(F.collect_list(F.struct(order, "class", "seat_num")))
    bookings = rows.groupBy("Flight_ID", "PassengerID").agg(F.transform(placed, lambda s: F.struct(s["class"], s["seat_num"])).alias("seats"), F.max("travelDate").alias("day"))
    return bookings.groupBy("Flight_ID").agg(F.map_from_entries(F.collect_list(F.struct("PassengerID", "seats"))).alias(name), F.max("day").alias(f"{name}_date"))


def _changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per flight with the bookings whose seats differ, by PassengerID, each with its seats before and after.

    A flight's seats are few, and the allocation leaves them in one task. So
    only the seats from before are moved to compare them.
    """
    none = F.array().cast(_SEATS)
    no_bookings = F.map_from_entries(F.array().cast(f"array<struct<PassengerID:bigint,seats:{_SEATS}>>"))
    flights = after.join(before, "Flight_ID", "full").select(
        "Flight_ID", F.coalesce("after_date", "before_date").alias("travelDate"), *[F.coalesce(c, no_bookings).alias(c) for c in ("before", "after")]
    )
    seats_of = lambda side, booking: F.coalesce(F.try_element_at(F.col(side), booking), none).alias(side)
    bookings = F.transform(
        F.sort_array(F.array_union(F.map_keys("before"), F.map_keys("after"))), lambda p: F.struct(p.alias("PassengerID"), seats_of("before", p), seats_of("after", p))
    )
    return flights.select("Flight_ID", "travelDate", F.filter(bookings, lambda b: b["before"] != b["after"]).alias("bookings")).where(F.size("bookings") > 0)


def _served(bookings: DataFrame, plan: list[allocation.Cabin]) -> DataFrame:
    """Seats in booking order, which differs from the order of ids once later files have come."""
    turn = F.struct("bookingTime", "source_file", "row_no", F.col("PassengerID").alias("id"))
    return allocation.seat_grants(bookings.withColumn("PassengerID", turn), plan).withColumn("PassengerID", F.col("PassengerID.id"))


def deliver(tables: SavedTables, delivery: DataFrame, cabins: DataFrame) -> DataFrame:
    """Add a delivery of raw booking rows to the saved passenger, flights and reservations tables.

    Returns the bookings saved before whose seats changed, with their seats
    before and after in grant order. Rows that were delivered before change
    nothing. All three tables change at once, when the work is complete.
    """
    spark = tables.spark
    plan = allocation.cabin_plan(cabins)
    valid = cleaning.keep_valid(cleaning.parse_bookings(delivery, cleaning.DELIVERY_KEY))
    days = [r[0] for r in valid.select(F.to_date("travelDate").cast("string")).distinct().collect()]
    known = tables.read("passenger", PASSENGER, days)
    new = valid
    if not known.isEmpty():
        delivered = delivery.select(*cleaning.DELIVERY_KEY)
        repeated = kept(known.select(*cleaning.DELIVERY_KEY).join(delivered, cleaning.DELIVERY_KEY, "left_semi"))
        new = valid.join(repeated, cleaning.DELIVERY_KEY, "left_anti")
    given = tables.read("ids_given", GIVEN).first() or (0, 0, 0)
    numbered = dense_ids(new, cleaning.BOOKING_ORDER, "PassengerID", start=given[0], distinct=True)
    n_new = numbered.count()
    if not n_new:
        return spark.createDataFrame([], CHANGES)

    flights = tables.read("flights", FLIGHTS, days).withColumnRenamed("destination", "dest")
    booked = kept(numbered.groupBy(*cleaning.FLIGHT_KEY).agg(F.min("PassengerID").alias("first")))
    unknown = booked.join(flights, cleaning.FLIGHT_KEY, "left_anti")
    opened = dense_ids(unknown, ["first"], "number", start=given[1] + 1).select(prefixed_label("F", "number").alias("Flight_ID"), *cleaning.FLIGHT_KEY)
    flights = kept(flights.unionByName(opened))
    touched = kept(flights.join(booked, cleaning.FLIGHT_KEY, "left_semi").select("Flight_ID"))

    added = cleaning.attach_flight_ids(numbered, flights)
    passengers = known.unionByName(added)
    bookings = join_dimension(passengers, touched, "Flight_ID", "left_semi")
    reservations = tables.read("reservations", RESERVATIONS, days)
    before = _by_flight(join_dimension(reservations, touched, "Flight_ID", "left_semi"), "res_ID", "before")
    changed = kept(_changed(before, _by_flight(_served(bookings, plan), "pos", "after")))

    seats = changed.select("Flight_ID", "travelDate", F.flatten(F.transform("bookings", lambda b: F.transform(
        b["after"], lambda s: F.struct(b["PassengerID"].alias("PassengerID"), s["class"].alias("class"), s["seat_num"].alias("seat_num"))
    ))).alias("seats"))
    sizes = seats.select("Flight_ID", label_number("Flight_ID").alias("number"), F.size("seats").alias("n"))
    firsts = kept(size_before(sizes, "number", "n", "first").select("Flight_ID", "first"))
    placed = join_dimension(seats, firsts, "Flight_ID").select("Flight_ID", "travelDate", "first", F.posexplode("seats").alias("pos", "seat"))
    granted = placed.select(
        (F.col("first") + F.col("pos") + given[2]).alias("res_ID"), "Flight_ID", "seat.PassengerID", "seat.class", "travelDate", "seat.seat_num"
    )
    moved = kept(changed.select(F.inline("bookings")).where(F.col("PassengerID") < given[0]))
    stayed = reservations.join(moved, "PassengerID", "left_anti")

    day = F.to_date("travelDate")
    tables.save("passenger", passengers, day, days)
    tables.save("flights", flights.withColumnRenamed("dest", "destination"), day, days)
    tables.save("reservations", stayed.unionByName(granted), day, days)
    n_seats = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tables.save("ids_given", spark.createDataFrame([(given[0] + n_new, given[1] + opened.count(), given[2] + n_seats)], GIVEN))
    tables.commit()
    labels = lambda seats: F.transform(seats, lambda s: s["seat_num"])
    return known.join(moved, "PassengerID").select(
        "source_file", "row_no", "source", "dest", "travelDate", labels("before").alias("seats_before"), labels("after").alias("seats_after")
    )


def reservation_refresh(spark: SparkSession, data_dir: str, since: str = FIRST_UPDATE) -> DataFrame:
    """Save the tables of the files that arrived before ``since``, then update them with the later files.

    Returns the earlier bookings whose seats changed. Later sessions find the
    tables with ``refreshed_tables``.
    """
    prepare(spark)
    raw, cabins = read_table(spark, data_dir, BOOKING_REQUESTS), read_table(spark, data_dir, CABINS)
    early = F.col("file_time") < F.lit(since).cast("timestamp_ntz")
    tables = refreshed_tables(spark, data_dir)
    tables.drop_all()
    tables.commit()
    deliver(tables, raw.where(early), cabins)
    return deliver(tables, raw.where(~early), cabins)


def refreshed_tables(spark: SparkSession, data_dir: str) -> SavedTables:
    """The tables that ``reservation_refresh`` keeps for a data folder."""
    return SavedTables.for_input(spark, data_dir, "refreshed")
