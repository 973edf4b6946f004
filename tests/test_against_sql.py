"""Each job against the plain SQL statement of its result, run by DuckDB.

Both sides read the same parquet tables; results are compared as multisets.
The odd folder holds a small copy of the tables with NULLs, repeated rows and
repeated keys.
"""

import os

import duckdb
import pytest

from tarmac.plans import loading, normalization, reports, reservation_system, sql_console
from tarmac.sources.datasets import PROJECT_TABLES

CASES = {
    "clean_bookings": (reservation_system.clean_bookings, reservation_system.CLEAN_BOOKINGS_SQL),
    "parse_time_of_day": (reservation_system.parse_time_of_day, reservation_system.PARSE_TIME_OF_DAY_SQL),
    "parse_travel_date": (reservation_system.parse_travel_date, reservation_system.PARSE_TRAVEL_DATE_SQL),
    "parse_party_size": (reservation_system.parse_party_size, reservation_system.PARSE_PARTY_SIZE_SQL),
    "duplicate_deliveries": (reservation_system.duplicate_deliveries, reservation_system.DUPLICATE_DELIVERIES_SQL),
    "booking_quarantine": (reservation_system.booking_quarantine, reservation_system.BOOKING_QUARANTINE_SQL),
    "flights_table": (reservation_system.flights_table, reservation_system.FLIGHTS_TABLE_SQL),
    "class_table": (reservation_system.class_table, reservation_system.CLASS_TABLE_SQL),
    "seats_table": (reservation_system.seats_table, reservation_system.SEATS_TABLE_SQL),
    "airport_list": (reservation_system.airport_list, reservation_system.AIRPORT_LIST_SQL),
    "passenger_preview": (reservation_system.passenger_preview, reservation_system.PASSENGER_PREVIEW_SQL),
    "admit_bookings": (reservation_system.admit_bookings, reservation_system.ADMIT_BOOKINGS_SQL),
    "route_request_counts": (reports.route_request_counts, reports.ROUTE_REQUEST_COUNTS_SQL),
    "top_routes": (reports.top_routes, reports.TOP_ROUTES_SQL),
    "flight_schedule": (reports.flight_schedule, reports.FLIGHT_SCHEDULE_SQL),
    "unknown_airport_bookings": (reports.unknown_airport_bookings, reports.UNKNOWN_AIRPORT_BOOKINGS_SQL),
    "flight_occupancy": (reports.flight_occupancy, reports.FLIGHT_OCCUPANCY_SQL),
    "route_occupancy": (reports.route_occupancy, reports.ROUTE_OCCUPANCY_SQL),
    "seat_availability": (reports.seat_availability, reports.SEAT_AVAILABILITY_SQL),
    "next_available_flight": (reports.next_available_flight, reports.NEXT_AVAILABLE_FLIGHT_SQL),
    "daily_route_demand": (reports.daily_route_demand, reports.DAILY_ROUTE_DEMAND_SQL),
    "oversold_flights": (reports.oversold_flights, reports.OVERSOLD_FLIGHTS_SQL),
    "unseated_bookings": (reports.unseated_bookings, reports.UNSEATED_BOOKINGS_SQL),
    "strict_file_load": (loading.strict_file_load, loading.STRICT_FILE_LOAD_SQL),
    "null_key_rows": (normalization.null_key_rows, normalization.NULL_KEY_ROWS_SQL),
    "duplicate_keys": (normalization.duplicate_keys, normalization.DUPLICATE_KEYS_SQL),
    "check_1nf": (normalization.check_1nf, normalization.CHECK_1NF_SQL),
    "validate_dependencies": (normalization.validate_dependencies, normalization.VALIDATE_DEPENDENCIES_SQL),
    "check_2nf": (normalization.check_2nf, normalization.CHECK_2NF_SQL),
    "fd_discovery": (normalization.fd_discovery, normalization.FD_DISCOVERY_SQL),
    "attribute_closure": (normalization.attribute_closure, normalization.ATTRIBUTE_CLOSURE_SQL),
    "superkey_check": (normalization.superkey_check, normalization.SUPERKEY_CHECK_SQL),
    "check_3nf": (normalization.check_3nf, normalization.CHECK_3NF_SQL),
    "decompose_passengers": (normalization.decompose_passengers, normalization.DECOMPOSE_PASSENGERS_SQL),
    "decompose_flights": (normalization.decompose_flights, normalization.DECOMPOSE_FLIGHTS_SQL),
    "decompose_reservations": (normalization.decompose_reservations, normalization.DECOMPOSE_RESERVATIONS_SQL),
    "decompose_check_ins": (normalization.decompose_check_ins, normalization.DECOMPOSE_CHECK_INS_SQL),
    "decompose_link": (normalization.decompose_link, normalization.DECOMPOSE_LINK_SQL),
    "decomposition_rejoin_check": (
        normalization.decomposition_rejoin_check,
        normalization.DECOMPOSITION_REJOIN_CHECK_SQL,
    ),
    "top_reservations": (sql_console.top_reservations_sql, sql_console.TOP_RESERVATIONS_TEXT_SQL),
    "insert_reservation": (sql_console.insert_reservation, sql_console.INSERT_RESERVATION_SQL),
    "delete_reservation": (sql_console.delete_reservation, sql_console.DELETE_RESERVATION_SQL),
}


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _rows(records):
    return sorted((tuple(_value(v) for v in r) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for table in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    expected = _duck(folder).execute(sql)
    assert got.columns == [d[0] for d in expected.description]
    assert _rows(got.collect()) == _rows(expected.fetchall())
