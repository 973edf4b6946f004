"""Seat allocation against a seat-by-seat simulation in plain Python."""

import os
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tarmac.operators import allocation
from tarmac.plans.reservation_system import ReservationSystem
from tarmac.sources.datasets import AIRPORT_CODES, BOOKING_REQUESTS, CABINS, read_table

RAW_SCHEMA = (
    "source_file string, row_no long, file_time timestamp_ntz, firstname string, lastname string, "
    "address string, age string, source string, dest string, travelDate string, class string, "
    "bookingTime string, npass string"
)
CABIN_SCHEMA = "class_type string, seat_prefix string, max_seats int, overflow_rank int"


def simulate(passengers, cabins):
    """Seats granted one at a time: (Flight_ID, PassengerID, class, seat_num) in res_ID order."""
    cabins = sorted(cabins, key=lambda c: (c[3], c[0]))
    cap = {c[0]: c[2] for c in cabins}
    prefix = {c[0]: c[1] for c in cabins}
    flights = defaultdict(list)
    for p in passengers:
        flights[p["Flight_ID"]].append(p)
    seats = []
    for flight in sorted(flights, key=lambda f: int(f[1:])):
        taken = defaultdict(int)
        for p in sorted(flights[flight], key=lambda p: p["PassengerID"]):
            wanted = p["class"] if p["class"] in cap else "economy"
            for _ in range(max(p["npass"], 0)):
                if taken[wanted] < cap[wanted]:
                    cabin = wanted
                else:
                    cabin = next((c[0] for c in cabins if taken[c[0]] < cap[c[0]]), None)
                if cabin is None:
                    break
                taken[cabin] += 1
                seats.append((flight, p["PassengerID"], cabin, f"{prefix[cabin]}{taken[cabin]}"))
    return seats


def check(system):
    passengers = [r.asDict() for r in system.passenger.collect()]
    cabins = [tuple(r) for r in system.cabins.select("class_type", "seat_prefix", "max_seats", "overflow_rank").collect()]
    expected = simulate(passengers, cabins)
    got = system.reservations.orderBy("res_ID").collect()
    assert [r.res_ID for r in got] == list(range(len(got)))
    assert [(r.Flight_ID, r.PassengerID, r["class"], r.seat_num) for r in got] == expected
    granted = {r.PassengerID: r.granted for r in system.admitted.collect()}
    per_booking = defaultdict(int)
    for seat in expected:
        per_booking[seat[1]] += 1
    assert all(granted[p["PassengerID"]] == per_booking[p["PassengerID"]] for p in passengers)


def made_up_bookings(n_rows, seed):
    """Made-up booking rows for a few flights, with odd classes and party sizes."""
    rng = random.Random(seed)
    classes = ["economy", "business", "first", "First", "premium", " economy"]
    sizes = ["1", "2", "3", "5", "8", "-2", "0", "13"]
    rows = []
    for i in range(n_rows):
        day = rng.choice(["2100-01-01", "2100-01-02"])
        rows.append(
            (
                "made_up.xml",
                i + 1,
                None,
                f"name{i}",
                "last",
                "1 Road",
                "30",
                "AAA",
                rng.choice(["BBB", "CCC"]),
                day,
                rng.choice(classes),
                f"{rng.randrange(24)}:{rng.randrange(60)}:{rng.randrange(60)}",
                rng.choice(sizes),
            )
        )
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_overflow_with_small_cabins(spark, seed):
    raw = spark.createDataFrame(made_up_bookings(120, seed), RAW_SCHEMA)
    cabins = spark.createDataFrame(
        [("first", "F", 3, 1), ("business", "B", 5, 2), ("economy", "E", 7, 3)], CABIN_SCHEMA
    )
    check(ReservationSystem(raw, cabins))


def test_check_ins_and_wide_table(spark):
    raw = spark.createDataFrame(made_up_bookings(40, 4), RAW_SCHEMA)
    cabins = [("first", "F", 3, 1), ("business", "B", 5, 2), ("economy", "E", 7, 3)]
    system = ReservationSystem(raw, spark.createDataFrame(cabins, CABIN_SCHEMA))
    passengers = {r.PassengerID: r.asDict() for r in system.passenger.collect()}
    seats = list(enumerate(simulate(passengers.values(), cabins)))
    check_ins = {r.check_in_ID: r for r in system.check_in.collect()}
    assert {k: (r.Flight_ID, r.PassengerID, r["class"], r.seat_num) for k, r in check_ins.items()} == dict(seats)
    assert all(timedelta(0) <= r.travelDate - r.checkInDate <= timedelta(days=1) for r in check_ins.values())
    unseated = set(passengers) - {seat[1] for _, seat in seats}
    expected = [(p, k, k, cabin, seat, check_ins[k].checkInDate) for k, (_, p, cabin, seat) in seats]
    expected += [(p, None, None, None, None, None) for p in unseated]
    wide = system.wide.collect()
    got = [(r.PassengerID, r.res_ID, r.check_in_ID, r["class"], r.seat_num, r.checkInDate) for r in wide]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert all(r[c] == passengers[r.PassengerID][c] for r in wide for c in ("firstname", "dest", "travelDate", "npass", "Flight_ID"))


def test_cabin_order_follows_overflow_rank(spark):
    raw = spark.createDataFrame(made_up_bookings(60, 3), RAW_SCHEMA)
    cabins = spark.createDataFrame(
        [("economy", "E", 4, 2), ("first", "F", 2, 3), ("business", "B", 3, 1)], CABIN_SCHEMA
    )
    check(ReservationSystem(raw, cabins))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shipped_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    system = ReservationSystem(
        read_table(spark, path, BOOKING_REQUESTS), read_table(spark, path, CABINS), read_table(spark, path, AIRPORT_CODES)
    )
    check(system)
    cap = {r.class_type: r.max_seats for r in system.cabins.collect()}
    over = system.reservations.groupBy("Flight_ID", "class").count().collect()
    assert all(r["count"] <= cap[r["class"]] for r in over)


def test_reservations_are_numbered_flight_by_flight(spark):
    bookings = spark.createDataFrame([("F2", 0, 2), ("F2", 1, -1), ("F10", 2, 9), ("F3", 3, 1)], "Flight_ID string, PassengerID long, npass int")
    grants = spark.createDataFrame([("F10", 1), ("F10", 2), ("F10", 3), ("F3", 1), ("F2", 1), ("F2", 2)], "Flight_ID string, pos int")
    numbered = allocation.reservations(grants, bookings, [allocation.Cabin("economy", "E", 3, 1)])
    assert [tuple(r) for r in numbered.orderBy("res_ID").select("res_ID", "Flight_ID", "pos").collect()] == [
        (0, "F2", 1), (1, "F2", 2), (2, "F3", 1), (3, "F10", 1), (4, "F10", 2), (5, "F10", 3)
    ]
