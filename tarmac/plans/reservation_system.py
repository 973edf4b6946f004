"""The reservation build: raw booking rows to passenger, flight, seat,
reservation and check-in tables and the wide export.

:class:`ReservationSystem` cleans its input once and derives every table from
that one cleaning, so ids agree across tables. Each job function below takes
``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and returns
one table as a DataFrame; jobs that publish a table write it through a
:class:`~tarmac.sources.catalog.TableStore` first.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import prefixed_label
from tarmac.operators import allocation, checkin, cleaning, discovery, rebooking
from tarmac.operators.ids import dense_ids
from tarmac.session import prepare
from tarmac.sources import codes, csv_io
from tarmac.sources.catalog import TableStore, kept
from tarmac.sources.datasets import AIRPORT_CODES, BOOKING_REQUESTS, CABINS, read_table
from tarmac.sources.saved_tables import SavedTables


class ReservationSystem:
    """All tables of one reservation build, derived lazily from one cleaning."""

    def __init__(self, raw_bookings: DataFrame, cabins: DataFrame, airport_codes: DataFrame | None = None):
        self.raw = raw_bookings
        self.cabins = cabins
        self.airport_codes = airport_codes

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "ReservationSystem":
        prepare(spark)
        return cls(
            read_table(spark, data_dir, BOOKING_REQUESTS),
            read_table(spark, data_dir, CABINS),
            read_table(spark, data_dir, AIRPORT_CODES),
        )

    @cached_property
    def plan(self) -> list[allocation.Cabin]:
        return allocation.cabin_plan(self.cabins)

    @cached_property
    def capacity(self) -> int:
        return allocation.capacity(self.plan)

    @property
    def valid(self) -> DataFrame:
        """The cleaned bookings before they are numbered."""
        return cleaning.valid_bookings(self.raw)

    @property
    def per_flight(self) -> DataFrame:
        """One row per flight: its key, first booking, bookings, seats requested and seats granted.

        Seats go to whoever comes first until the flight is full, so their
        number needs no allocation.
        """
        requested = F.coalesce(F.sum(F.when(F.col("npass") > 0, F.col("npass").cast("long"))), F.lit(0))
        totals = self.valid.groupBy(*cleaning.FLIGHT_KEY).agg(
            F.min(F.struct(*cleaning.BOOKING_ORDER)).alias("first_booking"),
            F.count(F.lit(1)).alias("bookings"),
            requested.alias("seats_requested"),
        )
        return totals.withColumn("seats", F.least("seats_requested", F.lit(self.capacity).cast("long")))

    @cached_property
    def flight_totals(self) -> DataFrame:
        """``per_flight`` with the Flight_ID, numbered by first booking."""
        order = [F.col(f"first_booking.{c}") for c in cleaning.BOOKING_ORDER]
        numbered = dense_ids(self.per_flight, order, "flight_no", start=1)
        return numbered.withColumn("Flight_ID", prefixed_label("F", "flight_no")).drop("first_booking", "flight_no")

    @cached_property
    def _cleaned(self) -> tuple[DataFrame, DataFrame]:
        return cleaning.clean(self.raw)

    @property
    def passenger(self) -> DataFrame:
        """PassengerID, the ten typed fields and Flight_ID."""
        return self._cleaned[0]

    @property
    def flight_keys(self) -> DataFrame:
        """Flight_ID, source, dest, travelDate."""
        return self._cleaned[1]

    @property
    def flights(self) -> DataFrame:
        """The flights table: Flight_ID, source, destination, travelDate."""
        return self.flight_keys.select(
            "Flight_ID", "source", F.col("dest").alias("destination"), "travelDate"
        )

    @property
    def classes(self) -> DataFrame:
        """Distinct requested cabin names, exactly as written."""
        return self.valid.select(F.col("class").alias("Class_type")).distinct()

    @property
    def seats(self) -> DataFrame:
        """Capacity of each cabin."""
        return self.cabins.select(F.col("class_type").alias("Class_type"), "max_seats")

    @property
    def airports(self) -> DataFrame:
        return codes.airport_list(self.airport_codes)

    @property
    def booking_grants(self) -> DataFrame:
        """The passenger table plus ``granted``, the seats each booking received."""
        granted = allocation.admit(self.passenger, self.plan).select("PassengerID", "granted")
        return self.passenger.join(granted, "PassengerID", "left").withColumn(
            "granted", F.coalesce("granted", F.lit(0))
        )

    @property
    def admitted(self) -> DataFrame:
        return self.booking_grants.select(
            "PassengerID", "Flight_ID", F.col("npass").alias("requested"), "granted"
        )

    @property
    def seat_grants(self) -> DataFrame:
        """Seat rows with their grant position, not numbered."""
        return allocation.seat_grants(self.passenger, self.plan)

    @cached_property
    def grants(self) -> DataFrame:
        """The seat grants numbered as reservations (res_ID)."""
        return allocation.reservations(self.seat_grants, self.passenger, self.plan)

    @property
    def reservations(self) -> DataFrame:
        return self.grants.select(*allocation.RESERVATION_COLUMNS)

    @property
    def check_in(self) -> DataFrame:
        return checkin.check_in_table(self.reservations)

    @property
    def wide(self) -> DataFrame:
        return checkin.wide_table(self.passenger, self.reservations)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The seven tables by name, not written."""
        passenger, reservations = self.passenger, self.reservations
        return {
            "passenger": passenger,
            "class": passenger.select(F.col("class").alias("Class_type")).distinct(),
            "seats": self.seats,
            "airports": self.airports,
            "flights": self.flights,
            "reservations": reservations,
            "check_in": checkin.check_in_table(reservations),
        }

    def publish(self, store: TableStore) -> dict[str, DataFrame]:
        """Write the seven tables and save them by name for later sessions; a rerun replaces them."""
        passenger = store.write(self.passenger, "passenger")
        out = {
            "passenger": passenger,
            "class": store.write(passenger.select(F.col("class").alias("Class_type")).distinct(), "class"),
            "seats": store.write(self.seats, "seats"),
            "flights": store.write(self.flights, "flights"),
            "reservations": store.write(self.reservations, "reservations"),
        }
        if self.airport_codes is not None:
            out["airports"] = store.write(self.airports, "airports")
        out["check_in"] = store.write(checkin.check_in_table(out["reservations"]), "check_in")
        saved = SavedTables(store.spark, f"{store.root}/loaded")
        saved.adopt({name: store.written[name] for name in out})
        saved.commit()
        return out


# --- jobs -----------------------------------------------------------------


def _system(spark: SparkSession, data_dir: str) -> ReservationSystem:
    return ReservationSystem.from_dir(spark, data_dir)


def clean_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passenger table: cleaned, ordered bookings with PassengerID and Flight_ID."""
    system = _system(spark, data_dir)
    return TableStore.for_input(spark, data_dir).write(system.passenger, "passenger")


def flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight: Flight_ID, source, destination, travelDate."""
    system = _system(spark, data_dir)
    flights = system.flight_totals.select("Flight_ID", "source", F.col("dest").alias("destination"), "travelDate")
    return TableStore.for_input(spark, data_dir).write(flights, "flights")


def class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested cabin names as written in the cleaned bookings."""
    system = _system(spark, data_dir)
    return TableStore.for_input(spark, data_dir).write(system.classes, "class")


def seats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity per cabin, from the cabin settings."""
    prepare(spark)
    seats = read_table(spark, data_dir, CABINS).select(
        F.col("class_type").alias("Class_type"), "max_seats"
    )
    return TableStore.for_input(spark, data_dir).write(seats, "seats")


def airport_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airports table: one row per non-empty line of the code list."""
    prepare(spark)
    airports = codes.airport_list(read_table(spark, data_dir, AIRPORT_CODES))
    return TableStore.for_input(spark, data_dir).write(airports, "airports")


def admit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats each booking is granted on its flight, before cabins are considered."""
    return _system(spark, data_dir).admitted


def rebook_denied_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where travellers without a seat can go: the next flights of their route that still have room."""
    system = _system(spark, data_dir)
    return rebooking.rebooked(system.passenger, system.capacity)


def allocate_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reservations table: one row per seat granted."""
    system = _system(spark, data_dir)
    return TableStore.for_input(spark, data_dir).write(system.reservations, "reservations")


def check_in_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check_in table: one check-in per reserved seat."""
    system = _system(spark, data_dir)
    return TableStore.for_input(spark, data_dir).write(system.check_in, "check_in")


def wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen-column denormalized table."""
    return _system(spark, data_dir).wide


def passenger_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` passengers in PassengerID order."""
    system = _system(spark, data_dir)
    first = system.valid.orderBy(*cleaning.BOOKING_ORDER).limit(n)
    numbered = first.withColumn("PassengerID", F.row_number().over(Window.orderBy(*cleaning.BOOKING_ORDER)).cast("long") - 1)
    return cleaning.passenger_table(numbered, system.flight_totals.select("Flight_ID", *cleaning.FLIGHT_KEY))


def reservation_system_build(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole build: write the seven tables, export the wide CSV, return the wide rows."""
    system = _system(spark, data_dir)
    store = TableStore.for_input(spark, data_dir)
    tables = system.publish(store)
    wide = checkin.wide_table(tables["passenger"], tables["reservations"])
    target = output_dir or store.path("wide_csv")
    csv_io.write_wide_csv(wide, target)
    return csv_io.read_wide_csv(spark, target)


def wide_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the wide table as CSV with a header, and read it back losslessly."""
    system = _system(spark, data_dir)
    target = output_dir or TableStore.for_input(spark, data_dir).path("wide_csv")
    csv_io.write_wide_csv(system.wide, target)
    return csv_io.read_wide_csv(spark, target)


def csv_read_inferred(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export the wide table, then read the CSV back with types inferred from its text."""
    system = _system(spark, data_dir)
    target = output_dir or TableStore.for_input(spark, data_dir).path("wide_csv_inferred")
    csv_io.write_wide_csv(system.wide, target)
    return csv_io.read_csv_inferred(spark, target)


def table_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the seven tables that refer to a unique column of another one."""
    return discovery.table_links(_system(spark, data_dir).tables)


# --- row-level views of the raw bookings -------------------------------------


def _distinct_raw(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """One row per delivered row, with only the delivery key and ``fields`` read."""
    prepare(spark)
    raw = read_table(spark, data_dir, BOOKING_REQUESTS).select(*cleaning.DELIVERY_KEY, *fields)
    return cleaning.distinct_deliveries(raw)


def parse_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row's raw bookingTime and its zero-padded time of day (or NULL)."""
    from tarmac.functions import parse_time_of_day as parse

    return _distinct_raw(spark, data_dir, "bookingTime").select(
        "source_file", "row_no", F.col("bookingTime").alias("raw"), parse("bookingTime").alias("booking_time")
    )


def parse_travel_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row's raw travelDate and its parsed timestamp (or NULL)."""
    from tarmac.functions import parse_travel_date as parse

    return _distinct_raw(spark, data_dir, "travelDate").select(
        "source_file", "row_no", F.col("travelDate").alias("raw"), parse("travelDate").alias("travel_date")
    )


def parse_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row's party size and age as 32-bit integers (or NULL)."""
    from tarmac.functions import parse_int32

    return _distinct_raw(spark, data_dir, "npass", "age").select(
        "source_file", "row_no", parse_int32("npass").alias("npass"), parse_int32("age").alias("age")
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows delivered more than once, with the number of copies."""
    prepare(spark)
    raw = read_table(spark, data_dir, BOOKING_REQUESTS)
    return (
        raw.groupBy(*cleaning.DELIVERY_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def quarantined(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that cleaning drops, with the first reason and their raw fields."""
    distinct = cleaning.distinct_deliveries(raw)
    return distinct.select(
        "source_file", "row_no", cleaning.rejection_reason(distinct).alias("reason"), *cleaning.BOOKING_FIELDS
    ).filter(F.col("reason").isNotNull())


def booking_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected booking rows with the first reason, written to the quarantine table."""
    prepare(spark)
    rejected = quarantined(read_table(spark, data_dir, BOOKING_REQUESTS))
    return TableStore.for_input(spark, data_dir).write(rejected, "booking_quarantine")


#: The four dependencies declared for the wide table.
WIDE_DEPENDENCIES = (
    ("PassengerID", ("firstname", "lastname", "address", "age", "class", "bookingTime", "npass")),
    ("Flight_ID", ("source", "dest", "travelDate")),
    ("res_ID", ("seat_num",)),
    ("check_in_ID", ("checkInDate",)),
)


def wide_table_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table's four dependencies tested on its rows; split parties break PassengerID -> class."""
    from tarmac.operators.dependencies import _union_all, violations

    # read once for each dependency; rows of a passenger stay together, so the first one moves no row
    wide = _system(spark, data_dir).wide.persist()
    parts = [
        violations(wide, [lhs], list(attrs)).select(
            F.lit(lhs).alias("lhs"), "attr", "holds", "violating_groups"
        )
        for lhs, attrs in WIDE_DEPENDENCIES
    ]
    try:
        return kept(_union_all(parts))
    finally:
        wide.unpersist()


# --- the same tables in plain SQL (DuckDB dialect), used to test the jobs ------

#: Distinct deliveries with the ten fields blank-as-NULL and strictly parsed.
TYPED_BOOKINGS_SQL = """
SELECT source_file, row_no, file_time,
  NULLIF(firstname, '') AS firstname,
  NULLIF(lastname, '') AS lastname,
  NULLIF(address, '') AS address,
  CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS age,
  NULLIF(source, '') AS source,
  NULLIF(dest, '') AS dest,
  CASE WHEN regexp_full_match(travelDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
        AND (length(travelDate) = 10 OR substr(travelDate, 12, 2) <= '23')
       THEN TRY_CAST(travelDate AS TIMESTAMP) END AS travelDate,
  NULLIF(class, '') AS class,
  CASE WHEN regexp_full_match(bookingTime, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
        AND TRY_CAST(split_part(bookingTime, ':', 1) AS INTEGER) <= 23
        AND TRY_CAST(split_part(bookingTime, ':', 2) AS INTEGER) <= 59
        AND TRY_CAST(split_part(bookingTime, ':', 3) AS INTEGER) <= 59
       THEN lpad(split_part(bookingTime, ':', 1), 2, '0') || ':' ||
            lpad(split_part(bookingTime, ':', 2), 2, '0') || ':' ||
            lpad(split_part(bookingTime, ':', 3), 2, '0') END AS bookingTime,
  CASE WHEN regexp_full_match(npass, '-?[0-9]+') THEN TRY_CAST(npass AS INTEGER) END AS npass
FROM (SELECT DISTINCT * FROM booking_requests)
"""

#: The passenger table: valid bookings numbered in booking order, with flight ids.
CLEAN_BOOKINGS_SQL = f"""
WITH typed AS ({TYPED_BOOKINGS_SQL}),
kept AS (
  SELECT * FROM typed
  WHERE npass <> 0 AND firstname IS NOT NULL AND lastname IS NOT NULL AND address IS NOT NULL
    AND age IS NOT NULL AND source IS NOT NULL AND dest IS NOT NULL AND travelDate IS NOT NULL
    AND class IS NOT NULL AND bookingTime IS NOT NULL AND npass IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY travelDate, bookingTime, source_file, row_no) - 1 AS PassengerID
  FROM kept
),
flights AS (
  SELECT source, dest, travelDate,
         'F' || CAST(row_number() OVER (ORDER BY min(PassengerID)) AS VARCHAR) AS Flight_ID
  FROM numbered GROUP BY source, dest, travelDate
)
SELECT n.PassengerID, n.firstname, n.lastname, n.address, n.age, n.source, n.dest, n.travelDate,
       n.class, n.bookingTime, n.npass, f.Flight_ID
FROM numbered n JOIN flights f USING (source, dest, travelDate)
"""

PARSE_TIME_OF_DAY_SQL = f"""
SELECT t.source_file, t.row_no, r.bookingTime AS raw, t.bookingTime AS booking_time
FROM ({TYPED_BOOKINGS_SQL}) t
JOIN (SELECT DISTINCT source_file, row_no, bookingTime FROM booking_requests) r USING (source_file, row_no)
"""

PARSE_TRAVEL_DATE_SQL = f"""
SELECT t.source_file, t.row_no, r.travelDate AS raw, t.travelDate AS travel_date
FROM ({TYPED_BOOKINGS_SQL}) t
JOIN (SELECT DISTINCT source_file, row_no, travelDate FROM booking_requests) r USING (source_file, row_no)
"""

PARSE_PARTY_SIZE_SQL = f"SELECT source_file, row_no, npass, age FROM ({TYPED_BOOKINGS_SQL})"

DUPLICATE_DELIVERIES_SQL = """
SELECT source_file, row_no, count(*) AS copies
FROM booking_requests GROUP BY source_file, row_no HAVING count(*) > 1
"""

BOOKING_QUARANTINE_SQL = f"""
WITH raw AS (SELECT DISTINCT * FROM booking_requests),
typed AS ({TYPED_BOOKINGS_SQL}),
reasons AS (
  SELECT r.*,
    CASE
      WHEN t.npass = 0 THEN 'npass_zero'
      WHEN NULLIF(r.firstname, '') IS NULL OR NULLIF(r.lastname, '') IS NULL OR NULLIF(r.address, '') IS NULL
        OR NULLIF(r.age, '') IS NULL OR NULLIF(r.source, '') IS NULL OR NULLIF(r.dest, '') IS NULL
        OR NULLIF(r.travelDate, '') IS NULL OR NULLIF(r.class, '') IS NULL
        OR NULLIF(r.bookingTime, '') IS NULL OR NULLIF(r.npass, '') IS NULL THEN 'missing_field'
      WHEN t.npass IS NULL THEN 'bad_npass'
      WHEN t.age IS NULL THEN 'bad_age'
      WHEN t.travelDate IS NULL THEN 'bad_travel_date'
      WHEN t.bookingTime IS NULL THEN 'bad_booking_time'
    END AS reason
  FROM raw r JOIN typed t USING (source_file, row_no)
)
SELECT source_file, row_no, reason, firstname, lastname, address, age, source, dest, travelDate,
       class, bookingTime, npass
FROM reasons WHERE reason IS NOT NULL
"""

FLIGHTS_TABLE_SQL = f"""
SELECT DISTINCT Flight_ID, source, dest AS destination, travelDate FROM ({CLEAN_BOOKINGS_SQL})
"""

CLASS_TABLE_SQL = f"SELECT DISTINCT class AS Class_type FROM ({CLEAN_BOOKINGS_SQL})"

SEATS_TABLE_SQL = "SELECT class_type AS Class_type, max_seats FROM cabins"

AIRPORT_LIST_SQL = "SELECT iata_code AS IATA_code FROM airport_codes WHERE iata_code IS NOT NULL AND iata_code <> ''"

PASSENGER_PREVIEW_SQL = f"SELECT * FROM ({CLEAN_BOOKINGS_SQL}) WHERE PassengerID < 5"

#: Seats granted per booking before cabins: the flight's capacity minus the
#: positive demand of the earlier bookings, clamped to the party size.
ADMIT_BOOKINGS_SQL = f"""
WITH p AS ({CLEAN_BOOKINGS_SQL}),
cap AS (SELECT sum(max_seats) AS c FROM cabins),
prior AS (
  SELECT PassengerID, Flight_ID, npass,
         coalesce(sum(CASE WHEN npass > 0 THEN CAST(npass AS BIGINT) END) OVER (
           PARTITION BY Flight_ID ORDER BY PassengerID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM p
)
SELECT PassengerID, Flight_ID, npass AS requested,
       CAST(CASE WHEN npass < 1 THEN 0 ELSE greatest(0, least(npass, (SELECT c FROM cap) - before)) END AS INTEGER) AS granted
FROM prior
"""
