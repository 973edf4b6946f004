"""Denied seats moved to later flights against a replay that moves one seat at a time."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from tarmac.operators.rebooking import rebooked
from tarmac.plans.reservation_system import ReservationSystem

SCHEMA = "PassengerID long, Flight_ID string, source string, dest string, travelDate timestamp_ntz, bookingTime string, npass int"


def replay(bookings, capacity):
    taken, flights, moved = Counter(), {}, Counter()
    denied = []
    for p, flight, source, dest, at, _, npass in sorted(bookings):
        flights[source, dest, at] = flight
        granted = max(0, min(npass, capacity - taken[flight]))
        taken[flight] += granted
        denied += [(p, flight, source, dest, at)] * max(0, npass - granted)
    for p, flight, source, dest, at in denied:
        later = (f for (s, d, t), f in sorted(flights.items()) if (s, d) == (source, dest) and t > at and taken[f] < capacity)
        new = next(later, None)
        taken[new] += new is not None
        moved[p, flight, new] += 1
    return dict(moved)


def found(df):
    rows = df.collect()
    own = {(r.PassengerID, r.Flight_ID, r.new_flight): r.seats for r in rows}
    assert len(own) == len(rows)
    return own


@pytest.mark.parametrize("seed", range(4))
def test_random_routes(spark, seed):
    """Made-up bookings: two routes, several flights a day, parties of all sizes."""
    chance, rows = random.Random(seed), []
    times = sorted(dt.datetime(2100, 1, chance.randint(1, 6), chance.choice([0, 9, 18])) for _ in range(150))
    names = {}
    for k, at in enumerate(times):
        route = ("A", chance.choice("BC"))
        flight = names.setdefault((*route, at), f"F{len(names)}")
        rows.append((k, flight, *route, at, f"{k // 9:02}:00:00", chance.choice([-3, 1, 1, 2, 5, 14])))
    capacity = (1, 7, 20, 40)[seed]
    assert found(rebooked(spark.createDataFrame(rows, SCHEMA), capacity)) == replay(rows, capacity)


def test_no_seats_and_no_bookings(spark):
    one = spark.createDataFrame([(1, "F1", "A", "B", dt.datetime(2100, 1, 1), "10:00:00", 2)], SCHEMA)
    assert found(rebooked(one, 0)) == {(1, "F1", None): 2}
    assert rebooked(one, 5).count() == rebooked(one.limit(0), 5).count() == 0


def test_given_bookings(spark, data_root):
    system = ReservationSystem.from_dir(spark, os.path.join(data_root, "sf0.001"))
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    rows = [tuple(r) for r in system.passenger.select(*names).collect()]
    assert found(rebooked(system.passenger, 20)) == replay(rows, 20)
