"""Saved tables across sessions, ad-hoc SQL over two folders, and the refresh of reservation tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.plans import refresh, reservation_system, sql_console
from tarmac.plans.reservation_system import ReservationSystem
from tarmac.sources.datasets import BOOKING_REQUESTS, CABINS, read_table
from tarmac.sources.saved_tables import SavedTables


def test_parts_change_together_on_commit(spark, scratch):
    tables = SavedTables(spark, scratch)
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n int")
    tables.save("t", rows, rows.k, ["a", "b"])
    assert tables.read("t", rows.schema).count() == 0
    tables.commit()
    tables.save("t", rows.where("n = 2").selectExpr("k", "n * 10 n"), rows.k, ["b"])
    tables.save("t", rows.where("false"), rows.k, ["a"])
    later = SavedTables(spark.newSession(), scratch)
    assert sorted(map(tuple, later.read("t").collect())) == [("a", 1), ("b", 2)]
    tables.commit()
    assert list(map(tuple, later.read("t").collect())) == [("b", 20)]
    assert later.read("t", rows.schema, ["a"]).count() == 0
    with pytest.raises(KeyError):
        later.read("never saved")


def test_queries_see_their_own_folder(spark, data_root, small_dir):
    other = os.path.join(data_root, "odd")
    query = "SELECT (SELECT count(*) FROM passenger), (SELECT count(*) FROM booking_requests), (SELECT max(res_ID) FROM normalized.Reservations)"
    first = [sql_console.run_sql(spark, folder, query).first() for folder in (small_dir, other)]
    assert first[0] != first[1]
    reservation_system.clean_bookings(spark, small_dir)
    assert [sql_console.run_sql(spark, folder, query).first() for folder in (small_dir, other)] == first
    later = spark.newSession()
    assert {"passenger", "class", "seats", "airports", "flights", "reservations", "check_in"} <= set(sql_console.open_tables(later, small_dir))
    assert later.sql(query).first() == first[0]


def contents(passenger, flights, reservations):
    """The tables without their ids: bookings with their flight and seats in grant order."""
    seats, routes = defaultdict(list), {r.Flight_ID: (r.source, r.destination, r.travelDate) for r in flights.collect()}
    for r in sorted(reservations.collect(), key=lambda r: r.res_ID):
        seats[r.PassengerID].append((r["class"], r.seat_num))
    rows = passenger.collect()
    assert len({r.PassengerID for r in rows}) == len(rows) and len(set(routes.values())) == len(routes)
    fields = [c for c in reservation_system.cleaning.PASSENGER_COLUMNS if c not in ("PassengerID", "Flight_ID")]
    return sorted(((*[r[c] for c in fields], routes[r.Flight_ID], tuple(seats[r.PassengerID])) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_tables_equal_a_whole_build(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw, cabins = read_table(spark, path, BOOKING_REQUESTS), read_table(spark, path, CABINS)
    changes = refresh.reservation_refresh(spark, path).collect()
    tables = refresh.refreshed_tables(spark.newSession(), path)
    saved = [tables.read(name) for name in ("passenger", "flights", "reservations")]
    whole, early = ReservationSystem(raw, cabins), ReservationSystem(raw.where(f"file_time < '{refresh.FIRST_UPDATE}'"), cabins)
    assert contents(*saved) == contents(whole.passenger, whole.flights, whole.reservations)

    def seats(system):
        """Seats by delivery key, in the order of the cleaned bookings."""
        keys = [tuple(r) for r in system.valid.orderBy(*reservation_system.cleaning.BOOKING_ORDER).select("source_file", "row_no").collect()]
        own = {key: [] for key in keys}
        for r in system.reservations.orderBy("res_ID").collect():
            own[keys[r.PassengerID]].append(r.seat_num)
        return own

    before, after = seats(early), seats(whole)
    assert {(r.source_file, r.row_no): (r.seats_before, r.seats_after) for r in changes} == {
        key: (own, after[key]) for key, own in before.items() if own != after[key]
    }
    first_ids = {(r.source_file, r.row_no): r.PassengerID for r in saved[0].collect()}
    assert {first_ids[key] for key in before} == set(range(len(before)))

    files = tables.paths()
    assert refresh.deliver(tables, raw.where(f"file_time >= '{refresh.FIRST_UPDATE}'"), cabins).count() == 0
    assert tables.paths() == files


def test_new_seats_are_compared_without_moving_them(spark):
    def seats(order, rows):
        df = spark.createDataFrame(rows, f"Flight_ID string, PassengerID long, {order} long, class string, seat_num string")
        return refresh._by_flight(df.withColumn("travelDate", F.lit("2100-01-01").cast("timestamp_ntz")).repartition(4, "Flight_ID"), order, {"res_ID": "before", "pos": "after"}[order])

    before = seats("res_ID", [("F1", 1, 5, "first", "F1"), ("F1", 2, 6, "first", "F2"), ("F2", 3, 7, "economy", "E1")])
    after = seats("pos", [("F1", 1, 1, "first", "F1"), ("F1", 4, 2, "first", "F2"), ("F3", 5, 1, "economy", "E1")])
    changed = refresh._changed(before, after)
    assert changed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # those of the test's own rows
    labels = lambda seats: [s.seat_num for s in seats]
    got = {(r.Flight_ID, b.PassengerID): (labels(b.before), labels(b.after)) for r in changed.collect() for b in r.bookings}
    assert got == {("F1", 2): (["F2"], []), ("F1", 4): ([], ["F2"]), ("F2", 3): (["E1"], []), ("F3", 5): ([], ["E1"])}
