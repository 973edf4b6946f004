"""Moving denied seats to later flights of the same route.

Denied seats wait in line, those of earlier flights first, and every flight
with room takes the first in line. Nobody has to walk the line: with all denied
seats of a route numbered in order, the seats that a flight takes are a range
of numbers, which follows from running totals of denied seats and room. A
booking's denied seats are a range too, and where two ranges meet, seats move.

A route with many bookings is split by time: flights pass on what waits from
one day to the next, and the bookings of one flight their demand from one
booking time to the next. Ranges meet in bins of one flight's seats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_dimension
from tarmac.operators.running import total_before

ROUTE = ["source", "dest"]
_BEFORE = (Window.unboundedPreceding, -1)


def _waiting(flights: DataFrame) -> DataFrame:
    """Add ``waiting``: the denied seats in line when a flight is reached.

    With s the running total of denied seats less room, the line is as long as s lies above its least value so far
    (or above 0). Days are reduced to their total and least value, which pass on to later days.
    """
    change, within = F.col("denied") - F.col("room"), Window.partitionBy(*ROUTE, "day").orderBy("travelDate")
    local = flights.withColumn("s", F.sum(change).over(within))  # up to and with this flight
    local = local.withColumns({"own_s": F.coalesce(F.lag("s").over(within), F.lit(0)), "own_least": F.min("s").over(within.rowsBetween(*_BEFORE))})
    days, order = local.groupBy(*ROUTE, "day").agg(F.sum(change).alias("total"), F.min("s").alias("least")), Window.partitionBy(*ROUTE).orderBy("day")
    days = days.withColumn("day_s", F.coalesce(F.sum("total").over(order.rowsBetween(*_BEFORE)), F.lit(0)))
    days = days.withColumn("day_least", F.min(F.col("day_s") + F.col("least")).over(order.rowsBetween(*_BEFORE)))
    joined = join_dimension(local, days.select(*ROUTE, "day", "day_s", "day_least"), [*ROUTE, "day"])
    least = F.least(F.lit(0), "day_least", F.col("day_s") + F.col("own_least"))  # least() passes over NULL
    return joined.withColumn("waiting", F.col("day_s") + F.col("own_s") - least).drop("s", "own_s", "own_least", "day_s", "day_least")


def rebooked(passenger: DataFrame, capacity: int) -> DataFrame:
    """Where each booking's denied seats go: PassengerID, Flight_ID, new_flight (NULL: nowhere) and seats.

    ``passenger`` is the passenger table; every flight seats ``capacity`` and serves its bookings by PassengerID.
    """
    if capacity < 1:  # no flight has room, and every seat is denied
        denied = passenger.where("npass > 0")
        return denied.select("PassengerID", "Flight_ID", F.lit(None).cast("string").alias("new_flight"), F.col("npass").cast("long").alias("seats"))
    asked = F.greatest(F.lit(0), F.col("npass")).cast("long")
    flights = passenger.groupBy("Flight_ID", *ROUTE, "travelDate").agg(F.sum(asked).alias("asked")).withColumns({
        "room": F.greatest(F.lit(0), capacity - F.col("asked")), "denied": F.greatest(F.lit(0), F.col("asked") - capacity), "day": F.to_date("travelDate"),
    })
    flights = _waiting(total_before(flights, F.col("denied"), ROUTE, "day", ["travelDate"], "first_denied"))
    # seats taken so far are all that were denied less those in line
    flights = flights.withColumns({"first_taken": F.col("first_denied") - F.col("waiting"), "taken": F.least("waiting", "room")}).checkpoint()
    moved = flights.groupBy(*ROUTE).agg(F.sum("taken").alias("moved"))

    demand = passenger.where("npass > 0").select("PassengerID", "Flight_ID", "bookingTime", "npass")
    demand = total_before(demand, F.col("npass"), ["Flight_ID"], "bookingTime", ["PassengerID"], "prior")
    demand = demand.where(F.col("prior") + F.col("npass") > capacity)
    full = join_dimension(flights.where("denied > 0"), moved, ROUTE).select("Flight_ID", *ROUTE, "first_denied", "moved")
    own = join_dimension(demand, full, "Flight_ID").select(
        "PassengerID", "Flight_ID", *ROUTE, "moved",
        (F.col("first_denied") + F.greatest(F.lit(0), F.col("prior") - capacity)).alias("low"),
        (F.col("first_denied") + F.col("prior") + F.col("npass") - capacity).alias("high"),
    ).checkpoint()
    bins = lambda low, high: F.explode(F.sequence(F.floor(low / capacity), F.floor((high - 1) / capacity))).alias("bin")
    wanted = own.where("low < moved").select("*", bins(F.col("low"), F.least("high", "moved")))
    offers = flights.where("taken > 0").select(*ROUTE, F.col("Flight_ID").alias("new_flight"), "first_taken", "taken")
    offers = offers.select("*", bins(F.col("first_taken"), F.col("first_taken") + F.col("taken")))
    start, end = F.greatest("low", "first_taken"), F.least("high", F.col("first_taken") + F.col("taken"))
    met = wanted.join(offers, [*ROUTE, "bin"]).where((start < end) & (F.col("bin") == F.floor(start / capacity)))
    left = own.where("high > moved").select("PassengerID", "Flight_ID", F.lit(None).cast("string").alias("new_flight"), (F.col("high") - F.greatest("low", "moved")).alias("seats"))
    return met.select("PassengerID", "Flight_ID", "new_flight", (end - start).alias("seats")).unionByName(left)
