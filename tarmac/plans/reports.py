"""Operational reports over the reservation tables.

Every report reads the same :class:`ReservationSystem`. Seat counts are
aggregated per flight (or per booking) before they meet another table, so
joins carry one row per key instead of one row per seat, and groupings over a
hot flight combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import label_number
from tarmac.operators import allocation
from tarmac.operators.joins import join_dimension
from tarmac.plans.reservation_system import CLEAN_BOOKINGS_SQL, ReservationSystem
from tarmac.sources import codes
from tarmac.sources.datasets import AIRPORT_CODES, read_table

#: The reports' route and dates, as in the saved report queries.
DEFAULT_SOURCE = "EWR"
DEFAULT_DEST = "LAX"
SCHEDULE_FROM = "2100-01-01 00:00:00"
SCHEDULE_TO = "2100-01-07 00:00:00"
# The busiest-routes report compares dates as text, so its upper bound
# '2100-01-07' admits only travel days 1 to 6 January.
TOP_ROUTES_FROM = "2100-01-01 00:00:00"
TOP_ROUTES_BEFORE = "2100-01-07 00:00:00"


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _since(start: str | None) -> Column:
    return F.lit(True) if start is None else F.col("travelDate") >= _ts(start)


def seats_per_flight(system: ReservationSystem) -> DataFrame:
    """Flight_ID and seats: the number of seats granted on each flight with any."""
    return system.flight_totals.where("seats > 0").select("Flight_ID", "seats")


def flights_with_seats(system: ReservationSystem) -> DataFrame:
    """Every flight with its seat count, 0 for flights without seats."""
    return system.flight_totals.select("Flight_ID", "source", F.col("dest").alias("destination"), "travelDate", "seats")


def flight_schedule(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    dest: str = DEFAULT_DEST,
    start: str | None = SCHEDULE_FROM,
    end: str | None = SCHEDULE_TO,
) -> DataFrame:
    """Distinct flights between two airports with departure in [start, end]; a bound may be None."""
    flights = ReservationSystem.from_dir(spark, data_dir).flight_totals
    return flights.filter(
        (F.col("source") == source)
        & (F.col("dest") == dest)
        & _since(start)
        & (F.lit(True) if end is None else F.col("travelDate") <= _ts(end))
    ).select("Flight_ID", "source", "dest", "travelDate")


def top_routes(
    spark: SparkSession,
    data_dir: str,
    start: str | None = TOP_ROUTES_FROM,
    before: str | None = TOP_ROUTES_BEFORE,
    k: int = 3,
) -> DataFrame:
    """The k directed routes with the most booking requests in [start, before); a bound may be None."""
    bookings = ReservationSystem.from_dir(spark, data_dir).valid
    return (
        bookings.filter(_since(start) & (F.lit(True) if before is None else F.col("travelDate") < _ts(before)))
        .groupBy("source", "dest")
        .agg(F.count(F.lit(1)).alias("total_requests"))
        .orderBy(F.desc("total_requests"), "source", "dest")
        .limit(k)
    )


def _route_availability(system: ReservationSystem, source: str, dest: str) -> DataFrame:
    route = system.flight_totals.filter((F.col("source") == source) & (F.col("dest") == dest))
    return route.select("Flight_ID", "travelDate", (F.lit(system.capacity) - F.col("seats")).cast("int").alias("seats_available"))


def seat_availability(
    spark: SparkSession,
    data_dir: str,
    source: str = DEFAULT_SOURCE,
    dest: str = DEFAULT_DEST,
    limit: int = 100,
) -> DataFrame:
    """Free seats per flight of a route in date order, full flights included, first ``limit``."""
    system = ReservationSystem.from_dir(spark, data_dir)
    return (
        _route_availability(system, source, dest)
        .orderBy("travelDate", label_number("Flight_ID"))
        .limit(limit)
    )


def next_available_flight(
    spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE, dest: str = DEFAULT_DEST
) -> DataFrame:
    """The earliest flight of a route that still has a free seat."""
    system = ReservationSystem.from_dir(spark, data_dir)
    return (
        _route_availability(system, source, dest)
        .filter(F.col("seats_available") > 0)
        .orderBy("travelDate", label_number("Flight_ID"))
        .limit(1)
    )


def flight_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats reserved over total seats, per flight with any reservation, to four places."""
    system = ReservationSystem.from_dir(spark, data_dir)
    ratio = F.col("seats").cast("decimal(20,0)") / F.lit(system.capacity).cast("decimal(20,0)")
    return seats_per_flight(system).select(
        "Flight_ID", F.round(ratio, 4).cast("double").alias("percent_full")
    )


def route_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean occupancy of all flights per directed route; flights without seats count 0."""
    system = ReservationSystem.from_dir(spark, data_dir)
    return (
        flights_with_seats(system)
        .groupBy("source", "destination")
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.avg(F.col("seats") / F.lit(float(system.capacity))).alias("avg_occupancy"),
        )
    )


def route_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking requests per directed route over all dates."""
    bookings = ReservationSystem.from_dir(spark, data_dir).valid
    return bookings.groupBy("source", "dest").agg(F.count(F.lit(1)).alias("total_requests"))


def daily_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested against granted seats per travel day and route."""
    flights = ReservationSystem.from_dir(spark, data_dir).per_flight
    return flights.groupBy(F.to_date("travelDate").alias("travel_day"), "source", "dest").agg(
        F.sum("bookings").alias("bookings"),
        F.sum("seats_requested").alias("seats_requested"),
        F.sum("seats").alias("seats_granted"),
    )


def route_demand_by_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested against granted seats per route and requested cabin, and how many lie in another cabin."""
    system = ReservationSystem.from_dir(spark, data_dir)
    cabin = allocation.requested_cabin("class", system.plan).alias("cabin")
    bookings = system.passenger.select("PassengerID", "source", "dest", "npass", cabin)
    key = ["source", "dest", "cabin"]
    requested = bookings.groupBy(*key).agg(F.sum(F.greatest(F.lit(0), "npass").cast("long")).alias("seats_requested"))
    taken = system.seat_grants.groupBy("PassengerID", F.col("class").alias("taken")).agg(F.count(F.lit(1)).alias("seats"))
    granted = bookings.join(taken, "PassengerID").groupBy(*key).agg(
        F.sum("seats").alias("granted"), F.sum(F.when(F.col("taken") != F.col("cabin"), F.col("seats")).otherwise(0)).alias("overflowed")
    )
    seats_granted = F.coalesce("granted", F.lit(0))
    return requested.join(granted, key, "left").select(
        *key, "seats_requested", seats_granted.alias("seats_granted"), F.coalesce("overflowed", F.lit(0)).alias("seats_overflowed"),
        (F.col("seats_requested") - seats_granted).alias("seats_denied"),
    )


def booking_lead_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days before travel each route's bookings arrive, and the share in hand by then."""
    bookings = ReservationSystem.from_dir(spark, data_dir).valid
    lead = F.datediff(F.to_date("travelDate"), F.to_date("file_time")).alias("lead_days")
    counts = bookings.groupBy("source", "dest", lead).agg(F.count(F.lit(1)).alias("bookings"))
    route = Window.partitionBy("source", "dest")
    share = F.sum("bookings").over(route.orderBy(F.desc("lead_days"))) / F.sum("bookings").over(route)
    return counts.withColumn("arrived_share", share)


def cabin_rows(system: ReservationSystem) -> Column:
    """One struct per configured cabin, to expand each flight into its cabins."""
    return F.explode(
        F.array(
            *[
                F.struct(F.lit(c.class_type).alias("cabin"), F.lit(c.max_seats).alias("max_seats"))
                for c in system.plan
            ]
        )
    ).alias("cab")


def cabin_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats taken and left in every cabin of every flight."""
    system = ReservationSystem.from_dir(spark, data_dir)
    taken = system.seat_grants.groupBy("Flight_ID", F.col("class").alias("cabin")).agg(
        F.count(F.lit(1)).alias("taken")
    )
    grid = system.flights.select("Flight_ID", cabin_rows(system)).select(
        "Flight_ID", "cab.cabin", "cab.max_seats"
    )
    return grid.join(taken, ["Flight_ID", "cabin"], "left").select(
        "Flight_ID",
        "cabin",
        F.coalesce("taken", F.lit(0)).cast("int").alias("seats_taken"),
        F.greatest(F.lit(0), F.col("max_seats") - F.coalesce("taken", F.lit(0))).cast("int").alias("seats_left"),
    )


def cabin_fill_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flight and cabin, the booking that took its last seat and where."""
    system = ReservationSystem.from_dir(spark, data_dir)
    caps = F.create_map(*[x for c in system.plan for x in (F.lit(c.class_type), F.lit(c.max_seats))])
    last = system.seat_grants.filter(F.col("seat_no") == caps[F.col("class")]).select(
        "Flight_ID",
        F.col("class").alias("cabin"),
        F.col("PassengerID").alias("filled_by"),
        F.col("pos").cast("int").alias("fill_position"),
    )
    grid = system.flights.select("Flight_ID", cabin_rows(system)).select("Flight_ID", "cab.cabin")
    return grid.join(last, ["Flight_ID", "cabin"], "left")


def overflow_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, seats granted in a cabin other than the one requested."""
    grants = ReservationSystem.from_dir(spark, data_dir).seat_grants
    return (
        grants.filter(F.col("requested") != F.col("class"))
        .groupBy("Flight_ID", "requested", F.col("class").alias("granted"))
        .agg(F.count(F.lit(1)).alias("seats"))
    )


def unseated_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that got no seat or fewer seats than their party size."""
    grants = ReservationSystem.from_dir(spark, data_dir).booking_grants
    return grants.filter((F.col("granted") == 0) | (F.col("granted") < F.col("npass"))).select(
        "PassengerID",
        "Flight_ID",
        "npass",
        F.col("granted").cast("int").alias("seats_granted"),
        F.when(F.col("granted") == 0, "none").otherwise("partial").alias("status"),
    )


def split_party_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parties whose seats lie in two or more cabins, with seats per cabin."""
    grants = ReservationSystem.from_dir(spark, data_dir).seat_grants

    def seats_in(cabin: str) -> Column:
        return F.sum(F.when(F.col("class") == cabin, 1).otherwise(0)).cast("int")

    per_booking = grants.groupBy("PassengerID", "Flight_ID").agg(
        seats_in("first").alias("first_seats"),
        seats_in("business").alias("business_seats"),
        seats_in("economy").alias("economy_seats"),
        F.size(F.collect_set("class")).cast("int").alias("n_cabins"),
    )
    return per_booking.filter(F.col("n_cabins") >= 2)


def oversold_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose requested seats exceed those granted, with the denied demand."""
    system = ReservationSystem.from_dir(spark, data_dir)
    positive = F.col("npass") > 0
    requested = system.passenger.groupBy("Flight_ID").agg(
        F.coalesce(F.sum(F.when(positive, F.col("npass").cast("long"))), F.lit(0)).alias("seats_requested"),
        F.count_if(positive).alias("bookings"),
    )
    served = allocation.admit(system.passenger, system.plan).where("granted > 0").groupBy("Flight_ID").agg(F.count(F.lit(1)).alias("served"))
    granted = F.least(F.col("seats_requested"), F.lit(system.capacity).cast("long"))
    return (
        requested.withColumns({"seats_granted": granted, "seats_denied": F.col("seats_requested") - granted})
        .filter(F.col("seats_denied") > 0)
        .join(served, "Flight_ID", "left")
        .select(
            "Flight_ID", "seats_requested", "seats_granted", "seats_denied",
            (F.col("bookings") - F.coalesce("served", F.lit(0))).alias("bookings_unserved"),
        )
    )


def unknown_airport_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned bookings whose origin or destination is not in the airport list."""
    system = ReservationSystem.from_dir(spark, data_dir)
    known = codes.airport_list(read_table(spark, data_dir, AIRPORT_CODES)).distinct()
    src = known.select(F.col("IATA_code").alias("source"), F.lit(True).alias("source_known"))
    dst = known.select(F.col("IATA_code").alias("dest"), F.lit(True).alias("dest_known"))
    looked_up = join_dimension(
        join_dimension(system.passenger.select("PassengerID", "source", "dest"), src, "source", "left"),
        dst,
        "dest",
        "left",
    )
    return (
        looked_up.select(
            "PassengerID",
            "source",
            "dest",
            F.coalesce("source_known", F.lit(False)).alias("source_known"),
            F.coalesce("dest_known", F.lit(False)).alias("dest_known"),
        )
        .filter(~F.col("source_known") | ~F.col("dest_known"))
    )


def approx_distinct_travellers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (firstname, lastname, address) travellers per directed route.

    HyperLogLog++ sketches merge map-side, so a hot route never gathers its
    travellers in one task; ``rsd`` 0.01 keeps the estimate well inside 5%.
    """
    passenger = ReservationSystem.from_dir(spark, data_dir).valid
    traveller = F.struct("firstname", "lastname", "address")
    return passenger.groupBy("source", "dest").agg(
        F.greatest(F.lit(1), F.approx_count_distinct(traveller, rsd)).cast("long").alias("est_travellers")
    )


# --- the same reports in plain SQL (DuckDB dialect), used to test the jobs -----

ROUTE_REQUEST_COUNTS_SQL = f"""
SELECT source, dest, count(*) AS total_requests FROM ({CLEAN_BOOKINGS_SQL}) GROUP BY source, dest
"""

TOP_ROUTES_SQL = f"""
SELECT source, dest, count(*) AS total_requests
FROM ({CLEAN_BOOKINGS_SQL})
WHERE travelDate >= TIMESTAMP '{TOP_ROUTES_FROM}' AND travelDate < TIMESTAMP '{TOP_ROUTES_BEFORE}'
GROUP BY source, dest
ORDER BY total_requests DESC, source, dest
LIMIT 3
"""

FLIGHT_SCHEDULE_SQL = f"""
SELECT DISTINCT Flight_ID, source, dest, travelDate
FROM ({CLEAN_BOOKINGS_SQL})
WHERE source = '{DEFAULT_SOURCE}' AND dest = '{DEFAULT_DEST}'
  AND travelDate BETWEEN TIMESTAMP '{SCHEDULE_FROM}' AND TIMESTAMP '{SCHEDULE_TO}'
"""

UNKNOWN_AIRPORT_BOOKINGS_SQL = f"""
WITH p AS ({CLEAN_BOOKINGS_SQL}),
known AS (SELECT DISTINCT iata_code AS code FROM airport_codes WHERE iata_code IS NOT NULL AND iata_code <> ''),
flags AS (
  SELECT PassengerID, source, dest,
         source IN (SELECT code FROM known) AS source_known,
         dest IN (SELECT code FROM known) AS dest_known
  FROM p
)
SELECT * FROM flags WHERE NOT source_known OR NOT dest_known
"""

#: Seats granted per flight: the sum of each booking's granted seats, since a
#: flight's seat total does not depend on which cabins the seats fall in.
_ADMITTED_SQL = f"""
WITH p AS ({CLEAN_BOOKINGS_SQL}),
cap AS (SELECT sum(max_seats) AS c FROM cabins),
prior AS (
  SELECT *, coalesce(sum(CASE WHEN npass > 0 THEN CAST(npass AS BIGINT) END) OVER (
           PARTITION BY Flight_ID ORDER BY PassengerID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM p
)
SELECT *, CASE WHEN npass < 1 THEN 0 ELSE greatest(0, least(npass, (SELECT c FROM cap) - before)) END AS granted
FROM prior
"""

_FLIGHT_SEATS_SQL = f"""
SELECT Flight_ID, any_value(source) AS source, any_value(dest) AS dest, any_value(travelDate) AS travelDate,
       sum(granted) AS seats
FROM ({_ADMITTED_SQL}) GROUP BY Flight_ID
"""

FLIGHT_OCCUPANCY_SQL = f"""
SELECT Flight_ID, round(seats / (SELECT sum(max_seats) FROM cabins), 4) AS percent_full
FROM ({_FLIGHT_SEATS_SQL}) WHERE seats > 0
"""

ROUTE_OCCUPANCY_SQL = f"""
SELECT source, dest AS destination, count(*) AS n_flights,
       avg(seats / (SELECT sum(max_seats) FROM cabins)) AS avg_occupancy
FROM ({_FLIGHT_SEATS_SQL}) GROUP BY source, dest
"""

_ROUTE_AVAILABILITY_SQL = f"""
SELECT Flight_ID, travelDate,
       CAST((SELECT sum(max_seats) FROM cabins) - seats AS INTEGER) AS seats_available
FROM ({_FLIGHT_SEATS_SQL})
WHERE source = '{DEFAULT_SOURCE}' AND dest = '{DEFAULT_DEST}'
"""

SEAT_AVAILABILITY_SQL = f"""
SELECT * FROM ({_ROUTE_AVAILABILITY_SQL})
ORDER BY travelDate, CAST(substr(Flight_ID, 2) AS BIGINT) LIMIT 100
"""

NEXT_AVAILABLE_FLIGHT_SQL = f"""
SELECT * FROM ({_ROUTE_AVAILABILITY_SQL}) WHERE seats_available > 0
ORDER BY travelDate, CAST(substr(Flight_ID, 2) AS BIGINT) LIMIT 1
"""

DAILY_ROUTE_DEMAND_SQL = f"""
SELECT CAST(travelDate AS DATE) AS travel_day, source, dest, count(*) AS bookings,
       CAST(coalesce(sum(CASE WHEN npass > 0 THEN npass END), 0) AS BIGINT) AS seats_requested,
       CAST(sum(granted) AS BIGINT) AS seats_granted
FROM ({_ADMITTED_SQL}) GROUP BY CAST(travelDate AS DATE), source, dest
"""

OVERSOLD_FLIGHTS_SQL = f"""
SELECT * FROM (
  SELECT Flight_ID,
         CAST(coalesce(sum(CASE WHEN npass > 0 THEN npass END), 0) AS BIGINT) AS seats_requested,
         CAST(sum(granted) AS BIGINT) AS seats_granted,
         CAST(coalesce(sum(CASE WHEN npass > 0 THEN npass END), 0) - sum(granted) AS BIGINT) AS seats_denied,
         count(*) FILTER (WHERE npass > 0 AND granted = 0) AS bookings_unserved
  FROM ({_ADMITTED_SQL}) GROUP BY Flight_ID
) WHERE seats_denied > 0
"""

UNSEATED_BOOKINGS_SQL = f"""
SELECT PassengerID, Flight_ID, npass, CAST(granted AS INTEGER) AS seats_granted,
       CASE WHEN granted = 0 THEN 'none' ELSE 'partial' END AS status
FROM ({_ADMITTED_SQL}) WHERE granted = 0 OR granted < npass
"""
