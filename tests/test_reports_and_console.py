import os

import pytest

from tarmac.plans import normalization, reports, reservation_system, sql_console
from tarmac.plans.reservation_system import ReservationSystem
from tarmac.sources.csv_io import read_csv_inferred


def test_seats_by_total_equal_allocated_seats(spark, small_dir):
    system = ReservationSystem.from_dir(spark, small_dir)
    allocated = {r[0]: r[1] for r in system.reservations.groupBy("Flight_ID").count().collect()}
    assert {r[0]: r[1] for r in reports.seats_per_flight(system).collect()} == allocated


def test_cabin_demand_adds_up_to_daily_demand(spark, small_dir):
    by_cabin = reports.route_demand_by_cabin(spark, small_dir).groupBy("source", "dest").sum("seats_requested", "seats_granted")
    daily = reports.daily_route_demand(spark, small_dir).groupBy("source", "dest").sum("seats_requested", "seats_granted")
    assert sorted(map(tuple, by_cabin.collect())) == sorted(map(tuple, daily.collect()))


def test_all_bookings_are_in_hand_at_the_lowest_lead(spark, small_dir):
    rows = reports.booking_lead_days(spark, small_dir).collect()
    lowest = {}
    for r in sorted(rows, key=lambda r: -r.lead_days):
        assert r.arrived_share >= lowest.get((r.source, r.dest), 0)
        lowest[r.source, r.dest] = r.arrived_share
    assert set(lowest.values()) == {1.0}
    assert sum(r.bookings for r in rows) == ReservationSystem.from_dir(spark, small_dir).valid.count()


def test_console_reads_only_and_builds_once(spark, small_dir):
    first = sql_console.run_sql(spark, small_dir, "SELECT COUNT(*) AS n FROM passenger")
    path = spark.table("passenger").inputFiles()
    assert first.first().n > 0
    sql_console.run_sql(spark, small_dir, "SELECT 1")
    assert spark.table("passenger").inputFiles() == path
    with pytest.raises(ValueError):
        sql_console.run_sql(spark, small_dir, "WITH t AS (SELECT * FROM seats) INSERT INTO seats SELECT * FROM t")


def test_split_tables_leave_the_loaded_ones(spark, small_dir):
    reservation_system.flights_table(spark, small_dir)
    normalization.normalize_and_replace(spark, small_dir).collect()
    assert "destination" in spark.table("flights").columns
    assert "dest" in spark.table("normalized.Flights").columns


def test_inferred_time_of_day_stays_text(spark, scratch):
    path = os.path.join(scratch, "times")
    spark.createDataFrame([("21:39:30", 1)], "bookingTime string, n int").write.option("header", True).csv(path)
    assert dict(read_csv_inferred(spark, path).dtypes)["bookingTime"] == "string"
