"""First-come, first-served seat allocation with cabin overflow.

Rules (one flight at a time; flights are independent and start empty):

1. bookings are served in PassengerID order, each asking for ``npass`` seats;
   a party of less than one asks for none;
2. a booking requests the cabin whose ``class_type`` equals its class exactly;
   anything else requests the default cabin (``economy``);
3. each seat goes to the requested cabin while it has room, otherwise to the
   cabin with room of lowest ``overflow_rank``; when every cabin is full the
   rest of the booking and all later bookings get nothing;
4. seats are numbered 1, 2, 3 per flight and cabin in grant order and labelled
   with the cabin's prefix (``E7``).

Plan, for a cluster where one flight may hold a third of all bookings:

* **Admission.** A flight has ``C`` seats (the sum of ``max_seats``), and every
  positive booking takes at least one, so only the first ``C`` positive
  bookings of a flight can be seated. ``row_number() <= C`` per flight is
  planned as a ``WindowGroupLimit``: each map task keeps at most ``C`` rows
  per flight before the shuffle, so a hot flight never reaches one task whole.
  The seats granted follow from the running demand before each booking.
* **Seats.** Admitted bookings explode into seat positions ``prior+1 ..``, at
  most ``C`` rows per flight.
* **Overflow.** A seat's cabin changes only where some cabin fills. Start with
  every seat in its requested cabin, find the position at which each cabin
  reaches capacity, reassign every seat with those fill positions, and repeat.
  Each pass fixes the next cabin to fill, so ``len(cabins) - 1`` passes give
  the exact seat-by-seat result. All windows are partitioned by flight (or by
  flight and cabin), which the single shuffle on Flight_ID already satisfies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import label_number, prefixed_label
from tarmac.operators.joins import join_dimension
from tarmac.operators.running import size_before
from tarmac.sources.catalog import kept

#: Cabin that bookings with an unknown class request.
DEFAULT_CABIN = "economy"

RESERVATION_COLUMNS = ["res_ID", "Flight_ID", "PassengerID", "class", "travelDate", "seat_num"]


@dataclass(frozen=True)
class Cabin:
    class_type: str
    seat_prefix: str
    max_seats: int
    overflow_rank: int


def cabin_plan(cabins: DataFrame) -> list[Cabin]:
    """The cabin settings, in overflow order. The table is small configuration."""
    rows = cabins.select("class_type", "seat_prefix", "max_seats", "overflow_rank").collect()
    plan = sorted(
        (Cabin(r.class_type, r.seat_prefix, int(r.max_seats), int(r.overflow_rank)) for r in rows),
        key=lambda c: (c.overflow_rank, c.class_type),
    )
    if len({c.class_type for c in plan}) != len(plan):
        raise ValueError("cabin names must be unique")
    return plan


def capacity(plan: list[Cabin]) -> int:
    return sum(c.max_seats for c in plan)


def requested_cabin(cls: Column | str, plan: list[Cabin], default: str = DEFAULT_CABIN) -> Column:
    """The cabin a booking asks for: its class when that names a cabin exactly."""
    cls = F.col(cls) if isinstance(cls, str) else cls
    return F.when(cls.isin([c.class_type for c in plan]), cls).otherwise(F.lit(default))


def admit(bookings: DataFrame, plan: list[Cabin]) -> DataFrame:
    """Seats granted to each booking that can get any, before cabins are considered.

    Returns Flight_ID, PassengerID, travelDate, class, npass, prior (the
    positive demand of earlier bookings on the flight) and granted, for the
    first ``C`` positive bookings of every flight. Later bookings get nothing.
    """
    cap = capacity(plan)
    by_flight = Window.partitionBy("Flight_ID").orderBy("PassengerID")
    head = (
        bookings.filter(F.col("npass") > 0)
        .select("Flight_ID", "PassengerID", "travelDate", "class", "npass")
        .withColumn("__rank", F.row_number().over(by_flight))
        .filter(F.col("__rank") <= cap)
        .drop("__rank")
    )
    prior = F.coalesce(
        F.sum(F.col("npass").cast("long")).over(
            by_flight.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0).cast("long"),
    )
    granted = F.greatest(F.lit(0), F.least(F.col("npass").cast("long"), F.lit(cap) - F.col("prior")))
    return head.withColumn("prior", prior).withColumn("granted", granted.cast("int"))


def admitted_per_booking(bookings: DataFrame, plan: list[Cabin]) -> DataFrame:
    """PassengerID, Flight_ID, requested (npass) and granted for every booking."""
    granted = admit(bookings, plan).select("PassengerID", "granted")
    return (
        bookings.select("PassengerID", "Flight_ID", F.col("npass").alias("requested"))
        .join(granted, "PassengerID", "left")
        .select(
            "PassengerID",
            "Flight_ID",
            "requested",
            F.coalesce("granted", F.lit(0)).cast("int").alias("granted"),
        )
    )


def _fill_positions(seats: DataFrame, cabin_col: str, plan: list[Cabin]) -> DataFrame:
    """Add ``__fill_<i>``: the position where cabin i reaches capacity under ``cabin_col``."""
    per_cabin = Window.partitionBy("Flight_ID", cabin_col).orderBy("pos")
    per_flight = Window.partitionBy("Flight_ID")
    seats = seats.withColumn("__rn", F.row_number().over(per_cabin))
    for i, c in enumerate(plan):
        hit = (F.col(cabin_col) == c.class_type) & (F.col("__rn") == c.max_seats)
        seats = seats.withColumn(f"__fill_{i}", F.max(F.when(hit, F.col("pos"))).over(per_flight))
    return seats.drop("__rn")


def _reassign(plan: list[Cabin], cap: int) -> Column:
    """Cabin of each seat given the fill positions: requested if it has room, else overflow."""
    pos = F.col("pos")
    req = F.col("requested")
    room = {c.class_type: pos <= F.coalesce(F.col(f"__fill_{i}"), F.lit(cap + 1)) for i, c in enumerate(plan)}
    req_has_room = F.lit(False)
    for c in plan:
        req_has_room = req_has_room | ((req == c.class_type) & room[c.class_type])
    choice = F.when(req_has_room, req)
    for c in plan:  # plan is in overflow order
        choice = choice.when(room[c.class_type], F.lit(c.class_type))
    return choice.otherwise(req)


def seat_grants(bookings: DataFrame, plan: list[Cabin], default: str = DEFAULT_CABIN) -> DataFrame:
    """One row per seat granted.

    Columns: Flight_ID, PassengerID, travelDate, requested, class (granted
    cabin), pos (place in the flight's grant order, from 1), seat_no and
    seat_num.
    """
    cap = capacity(plan)
    seats = (
        admit(bookings, plan)
        .filter(F.col("granted") > 0)
        .select(
            "Flight_ID",
            "PassengerID",
            "travelDate",
            requested_cabin("class", plan, default).alias("requested"),
            F.explode(
                F.sequence(
                    (F.col("prior") + 1).cast("int"),
                    (F.col("prior") + F.col("granted")).cast("int"),
                )
            ).alias("pos"),
        )
        .withColumn("class", F.col("requested"))
    )
    for _ in range(max(len(plan) - 1, 0)):
        seats = _fill_positions(seats, "class", plan)
        seats = seats.withColumn("class", _reassign(plan, cap)).drop(
            *[f"__fill_{i}" for i in range(len(plan))]
        )
    prefix = F.create_map(*[x for c in plan for x in (F.lit(c.class_type), F.lit(c.seat_prefix))])
    seat_no = F.row_number().over(Window.partitionBy("Flight_ID", "class").orderBy("pos"))
    return (
        seats.withColumn("seat_no", seat_no)
        .withColumn("seat_num", prefixed_label(prefix[F.col("class")], F.col("seat_no")))
    )


def reservations(grants: DataFrame, bookings: DataFrame, plan: list[Cabin]) -> DataFrame:
    """Number the seats as reservations: res_ID by flight number, PassengerID, grant order.

    A flight's seats are already in this order, and its bookings tell how many
    it has. So only flights are put in order, and no seat moves.
    """
    requested = F.sum(F.col("npass").cast("long"))
    sizes = bookings.where("npass > 0").groupBy("Flight_ID").agg(F.least(requested, F.lit(capacity(plan)).cast("long")).alias("__seats"))
    flights = size_before(sizes.withColumn("__flight_no", label_number("Flight_ID")), "__flight_no", "__seats", "__first")
    numbered = join_dimension(grants, kept(flights.select("Flight_ID", "__first")), "Flight_ID")
    return kept(numbered.withColumn("res_ID", F.col("__first") + F.col("pos") - 1).drop("__first"))
