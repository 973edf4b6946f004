"""Jobs over spreadsheet rows: dense values, named columns and the reservation build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.checkin import wide_table
from tarmac.operators.cleaning import BOOKING_FIELDS
from tarmac.plans.reservation_system import ReservationSystem
from tarmac.session import prepare
from tarmac.sources import csv_io, spreadsheet
from tarmac.sources.catalog import TableStore
from tarmac.sources.datasets import AIRPORT_CODES, CABINS, SHEET_ROWS, read_table


def sheet_rows_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spreadsheet row with its sparse cells expanded into dense values."""
    prepare(spark)
    return spreadsheet.expand_cells(read_table(spark, data_dir, SHEET_ROWS))


def sheet_header_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of ten values, columns named by their file's header row."""
    return spreadsheet.promote_header(sheet_rows_expand(spark, data_dir), BOOKING_FIELDS)


def sheet_reservation_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole reservation build starting from spreadsheet rows.

    Writes the seven tables and the wide CSV export, and returns the wide rows.
    """
    bookings = sheet_header_promote(spark, data_dir)
    system = ReservationSystem(
        bookings, read_table(spark, data_dir, CABINS), read_table(spark, data_dir, AIRPORT_CODES)
    )
    store = TableStore.for_input(spark, data_dir, scope="sheets")
    tables = system.publish(store)
    wide = wide_table(tables["passenger"], tables["reservations"], tables["check_in"])
    target = output_dir or store.path("wide_csv")
    csv_io.write_wide_csv(wide, target)
    return csv_io.read_wide_csv(spark, target)
