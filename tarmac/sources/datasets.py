"""Reading the input tables of a data folder.

A data folder holds one parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOKING_REQUESTS = "booking_requests"
SHEET_ROWS = "sheet_rows"
LEGACY_MANIFEST = "legacy_manifest"
MANUAL_EDITS = "manual_edits"
AIRPORT_CODES = "airport_codes"
CABINS = "cabins"
FD_DECLARATIONS = "fd_declarations"

PROJECT_TABLES = (
    BOOKING_REQUESTS,
    SHEET_ROWS,
    LEGACY_MANIFEST,
    MANUAL_EDITS,
    AIRPORT_CODES,
    CABINS,
    FD_DECLARATIONS,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(spark: SparkSession, data_dir: str, names=PROJECT_TABLES) -> None:
    """Expose input tables to Spark SQL under their own names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
