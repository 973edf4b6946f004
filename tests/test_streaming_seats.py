"""Seats granted to arriving files against a seat-by-seat replay."""

import datetime as dt
import random
from collections import defaultdict

from tarmac.operators.allocation import Cabin
from tarmac.streaming import bookings as streaming
from tarmac.streaming import seats
from tests.test_allocation import simulate

PLAN = [Cabin("first", "F", 3, 1), Cabin("business", "B", 5, 2), Cabin("economy", "E", 9, 3)]


def made_up_files():
    """Made-up booking files in order of arrival, with a refused row in each."""
    chance, files = random.Random(4), []
    for n in range(8):
        at = dt.datetime(2100, 1, 1 + n // 3, 8)
        rows = [
            (f"file{n}", k, at, "Ann", "Lee", "1 Road", "30", "AAA", chance.choice("BC"), "2100-02-01", chance.choice(["first", "business", "economy", "odd"]),
             f"1{chance.randint(0, 3)}:00:00", str(chance.choice([-1, 1, 1, 2, 4])))
            for k in range(6)
        ]
        files.append([*rows, (f"file{n}", 9, at, *["x"] * 10)])
    return files


def replay(files):
    rows = sorted((r for own in files for r in own if r[1] != 9), key=lambda r: (r[2], r[0], r[11], r[1]))
    passengers = [{"PassengerID": k, "Flight_ID": f"F{ord(r[8])}", "class": r[10], "npass": int(r[12])} for k, r in enumerate(rows)]
    own = defaultdict(list)
    for _, k, _, seat in simulate(passengers, [(c.class_type, c.seat_prefix, c.max_seats, c.overflow_rank) for c in PLAN]):
        own[k].append(seat)
    return {(r[0], r[1]): own[k] for k, r in enumerate(rows)}


def land(spark, rows, path):
    spark.createDataFrame(rows, streaming.BOOKING_FILE_SCHEMA).coalesce(1).write.parquet(path)


def test_seats_do_not_depend_on_batches(spark, scratch):
    files, found = made_up_files(), []
    for name, waves in {"one": [range(8)], "three": [range(1), range(1, 5), range(5, 8)]}.items():
        root = f"{scratch}/{name}"
        for wave in waves:
            copies = files[wave[0] - 1] if wave[0] else []  # the last file comes again
            land(spark, [*copies, *[r for n in wave for r in files[n]]], f"{root}/landing/wave_{wave[0]}")
            seats.grant_seats(spark, f"{root}/landing/*", PLAN, f"{root}/tables", f"{root}/checkpoint")
        found.append({(r.source_file, r.row_no): r.seats for r in seats.granted_bookings(spark, f"{root}/tables").collect()})
    assert found[0] == found[1] == replay(files)
    assert [] in found[0].values()


def test_a_repeated_batch_grants_the_same_seats(spark, scratch):
    files = made_up_files()
    batches = [spark.createDataFrame([r for own in part for r in own], streaming.BOOKING_FILE_SCHEMA) for part in (files[:3], files[3:])]
    for number in (0, 0, 1, 1):  # each stopped after its work and before it was recorded as done
        seats.grant_batch(batches[number], number, PLAN, f"{scratch}/tables", f"{scratch}/seen")
    assert {(r.source_file, r.row_no): r.seats for r in seats.granted_bookings(spark, f"{scratch}/tables").collect()} == replay(files)
    assert seats.reservations_table(spark, f"{scratch}/tables").count() == 2 * sum(c.max_seats for c in PLAN)
