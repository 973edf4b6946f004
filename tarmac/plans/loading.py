"""Checks before booking data is loaded: whole files in strict mode, and the declared widths of columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac.functions import blank_to_null
from tarmac.operators import cleaning
from tarmac.operators.joins import join_dimension
from tarmac.plans.reservation_system import TYPED_BOOKINGS_SQL, ReservationSystem
from tarmac.session import prepare
from tarmac.sources.catalog import new_run_id
from tarmac.sources.datasets import BOOKING_REQUESTS, read_table
from tarmac.sources.saved_tables import SavedTables

BOOKINGS = "bookings"
#: Declared widths of text columns in characters; all others have DEFAULT_WIDTH.
WIDTHS = {"firstname": 50, "lastname": 50, "address": 50, "Class_type": 50, "IATA_code": 10}
DEFAULT_WIDTH = 20


def stops_load(typed: dict[str, Column]) -> Column:
    """Whether a row stops a strict load: an unreadable travel date, or a missing or unreadable party size."""
    return (blank_to_null("travelDate").isNotNull() & typed["travelDate"].isNull()) | typed["npass"].isNull()


def file_verdicts(raw: DataFrame) -> DataFrame:
    """Per source_file: its rows, those that stop the load, the first of them, and how many rows are loaded."""
    typed = cleaning.typed_fields(raw)
    complete = reduce(lambda a, b: a & b, [typed[f].isNotNull() for f in cleaning.BOOKING_FIELDS])
    rows = cleaning.distinct_deliveries(raw).select(
        "source_file", "row_no", stops_load(typed).alias("stops"), (complete & (typed["npass"] != 0)).alias("kept")
    )
    files = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if("stops").alias("n_stopping"),
        F.min(F.when(F.col("stops"), F.col("row_no"))).alias("first_stop_row"), F.count_if("kept").alias("n_kept"),
    )
    accepted = files.withColumn("accepted", F.col("n_stopping") == 0)
    return accepted.withColumn("n_loaded", F.when(F.col("accepted"), F.col("n_kept")).otherwise(0)).drop("n_kept")


def load_files(tables: SavedTables, raw: DataFrame, name: str = BOOKINGS) -> DataFrame:
    """Add the cleaned bookings of all acceptable files to a saved table; returns the verdict on every file.

    A file is loaded whole or not at all: the rows become part of the table in one step after all are written, and a
    job that stops before leaves the table as it was. Files that the table already has are not loaded again.
    """
    verdicts = file_verdicts(raw).checkpoint()
    valid = cleaning.valid_bookings(raw.select(*cleaning.DELIVERY_KEY, *cleaning.BOOKING_FIELDS))
    accepted = verdicts.where("accepted").select("source_file")
    fresh = accepted.join(tables.read(name, valid.schema).select("source_file").distinct(), "source_file", "left_anti")
    load = new_run_id()
    tables.save(name, join_dimension(valid, fresh, "source_file", "left_semi"), F.lit(load), [load])
    tables.commit()
    return verdicts


def strict_tables(spark: SparkSession, data_dir: str) -> SavedTables:
    """The table that ``strict_file_load`` fills for a data folder."""
    return SavedTables.for_input(spark, data_dir, "strict")


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a data folder's booking files in strict mode into an empty table."""
    prepare(spark)
    tables = strict_tables(spark, data_dir)
    tables.drop_all()
    return load_files(tables, read_table(spark, data_dir, BOOKING_REQUESTS))


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _too_long(column: str) -> Column:
    return F.coalesce(F.length(f"`{column}`") > WIDTHS.get(column, DEFAULT_WIDTH), F.lit(False))


def column_widths(df: DataFrame, table: str) -> DataFrame:
    """One row per text column: its declared width, its longest value and how many values are too long."""
    found = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.lit(WIDTHS.get(c, DEFAULT_WIDTH)).alias("max_chars"),
            F.max(F.length(f"`{c}`")).alias("longest"), F.count_if(_too_long(c)).alias("n_too_long"),
        )
        for c in text_columns(df)
    ])
    return df.agg(found.alias("found")).select(F.lit(table).alias("table_name"), F.inline("found"))


def rows_too_long(df: DataFrame, table: str) -> DataFrame:
    """Rows with a value that is too long: the table, the columns concerned and the row as JSON."""
    columns = F.array_compact(F.array(*[F.when(_too_long(c), F.lit(c)) for c in text_columns(df)]))
    return df.select(F.lit(table).alias("table_name"), columns.alias("columns"), F.to_json(F.struct("*")).alias("row")).where(F.size("columns") > 0)


def rows_that_fit(df: DataFrame) -> DataFrame:
    """What is left to load."""
    return df.where(~reduce(lambda a, b: a | b, map(_too_long, text_columns(df)), F.lit(False)))


def load_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all seven reservation tables with their declared widths; rows that are too long go to ``too_long``."""
    tables = ReservationSystem.from_dir(spark, data_dir).tables
    saved = SavedTables.for_input(spark, data_dir, "checked")
    saved.save("too_long", reduce(DataFrame.unionByName, [rows_too_long(df, name) for name, df in tables.items()]))
    saved.commit()
    return reduce(DataFrame.unionByName, [column_widths(df, name) for name, df in tables.items()])


# --- results in plain SQL (DuckDB dialect), used to test the jobs ---------------

STRICT_FILE_LOAD_SQL = f"""
WITH rows AS (
  SELECT t.source_file, t.row_no,
    (NULLIF(r.travelDate, '') IS NOT NULL AND t.travelDate IS NULL) OR t.npass IS NULL AS stops,
    t.npass <> 0 AND t.firstname IS NOT NULL AND t.lastname IS NOT NULL AND t.address IS NOT NULL AND t.age IS NOT NULL
      AND t.source IS NOT NULL AND t.dest IS NOT NULL AND t.travelDate IS NOT NULL AND t.class IS NOT NULL
      AND t.bookingTime IS NOT NULL AS kept
  FROM ({TYPED_BOOKINGS_SQL}) t
  JOIN (SELECT DISTINCT source_file, row_no, travelDate FROM booking_requests) r USING (source_file, row_no)
)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (stops) AS n_stopping, min(row_no) FILTER (stops) AS first_stop_row,
       count(*) FILTER (stops) = 0 AS accepted,
       CASE WHEN count(*) FILTER (stops) = 0 THEN count(*) FILTER (kept) ELSE 0 END AS n_loaded
FROM rows GROUP BY source_file
"""
