"""CSV export of the wide table and reading exported CSV back.

The writer keeps text exactly: quotes are doubled (RFC 4180), leading and
trailing spaces are kept (Spark trims them on write by default), line breaks
are quoted, NULL is written as an unquoted empty field and timestamps keep
their seconds. Reading with the same options and the table's schema gives the
rows back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}

#: Reading tells the two empty fields apart: an unquoted empty field is NULL
#: and a quoted one (``""``) the empty string. The reader maps a field to NULL
#: when it equals ``nullValue`` and a quoted empty field to ``emptyValue``, so
#: ``nullValue`` is set to a character that never occurs in the text.
READ_OPTIONS = dict(CSV_OPTIONS, nullValue="\u0000", emptyValue="")

WIDE_SCHEMA = StructType(
    [
        StructField("PassengerID", LongType()),
        StructField("firstname", StringType()),
        StructField("lastname", StringType()),
        StructField("address", StringType()),
        StructField("age", IntegerType()),
        StructField("source", StringType()),
        StructField("dest", StringType()),
        StructField("travelDate", TimestampNTZType()),
        StructField("class", StringType()),
        StructField("bookingTime", StringType()),
        StructField("npass", IntegerType()),
        StructField("Flight_ID", StringType()),
        StructField("res_ID", LongType()),
        StructField("seat_num", StringType()),
        StructField("check_in_ID", LongType()),
        StructField("checkInDate", TimestampNTZType()),
    ]
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with one header line each and no index column."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a known schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV with a header, inferring column types from the text."""
    opts = dict(READ_OPTIONS, inferSchema="true")
    opts.pop("timestampNTZFormat")
    # without a format, a time of day would be read as a timestamp on today's date
    opts["timestampFormat"] = "yyyy-MM-dd HH:mm:ss"
    return spark.read.options(**opts).option("preferDate", "false").csv(path)


def write_wide_csv(wide: DataFrame, path: str) -> None:
    write_csv(wide.select(*WIDE_SCHEMA.fieldNames()), path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, WIDE_SCHEMA)
