"""Structured Streaming over booking files as they arrive.

Booking files land in a folder in arrival (``file_time``) order. Each job
here is a restartable incremental run: it processes every file that landed
since the last run, records its progress in a checkpoint folder and stops
(``availableNow``), so a scheduler can start it after each delivery, or a
cluster can run it continuously with a processing-time trigger instead.

Exactly once, end to end:

* **No doubled rows.** A row delivered twice is identical in every column,
  ``file_time`` included. Each batch is compared with the delivery keys that
  earlier batches saw on the same arrival days, however late a file comes.
* **No lost or doubled output.** Sinks are ``foreachBatch`` writers that put
  each micro-batch into its own ``batch=<id>`` folder with overwrite. A batch
  replayed after a failure rewrites the same folder, and the checkpoint makes
  a restart continue after the last committed batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tarmac.operators import cleaning

#: Schema of arriving booking files: the delivery key, arrival time and the
#: ten booking fields as text.
BOOKING_FILE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("row_no", LongType()),
        StructField("file_time", TimestampNTZType()),
        *[StructField(f, StringType()) for f in cleaning.BOOKING_FIELDS],
    ]
)

BATCH_COLUMN = "batch"
#: Rows of one day that a task writes, on average.
TASK_ROWS = 500_000
#: Delivery keys seen so far, by the day their file arrived.
SEEN_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("row_no", LongType()), StructField("arrival_day", DateType())]
)


def booking_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the parquet booking files landing in ``landing_dir``, oldest files first."""
    reader = spark.readStream.schema(BOOKING_FILE_SCHEMA).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(landing_dir)


def with_reason(rows: DataFrame) -> DataFrame:
    """Raw rows plus ``reason``: why cleaning rejects the row, NULL when it is kept."""
    return rows.withColumn("reason", cleaning.rejection_reason(rows))


def rows_by_day(rows: DataFrame, day: str) -> dict[dt.date | None, int]:
    """How many rows each day has."""
    return dict(map(tuple, rows.groupBy(day).count().collect()))


def dealt_by_day(rows: DataFrame, day: str, most: int, key: Sequence[str] = cleaning.DELIVERY_KEY) -> DataFrame:
    """Rows dealt out to be written by day: a day with ``most`` rows takes several tasks, others have few files."""
    return rows.repartition(F.col(day), F.pmod(F.xxhash64(*key), F.lit(most // TASK_ROWS + 1)))


@contextmanager
def first_deliveries(batch: DataFrame, batch_id: int, seen_dir: str) -> Iterator[DataFrame]:
    """The batch's rows that no earlier batch delivered, each once, with the reason why cleaning rejects them.

    They are kept while the caller works with them. Their keys are recorded in ``seen_dir``.
    """
    spark = batch.sparkSession
    rows = batch.withColumn("arrival_day", F.to_date("file_time"))
    days = rows_by_day(rows, "arrival_day")
    earlier = read_batches(spark, seen_dir, SEEN_SCHEMA).where((F.col(BATCH_COLUMN) < batch_id) & F.col("arrival_day").isin(list(days)))
    new = with_reason(rows.distinct().join(earlier, SEEN_SCHEMA.fieldNames(), "left_anti")).persist()
    try:
        keys = dealt_by_day(new.select(*SEEN_SCHEMA.fieldNames()), "arrival_day", max(days.values(), default=0))
        keys.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{seen_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        yield new.drop("arrival_day")
    finally:
        new.unpersist()


def typed(rows: DataFrame) -> DataFrame:
    """Accepted rows with their fields parsed, in the bookings table's columns."""
    fields = cleaning.typed_fields(rows)
    return rows.select("source_file", "row_no", "file_time", *[fields[f].alias(f) for f in cleaning.BOOKING_FIELDS])


def late_rows(valid: DataFrame) -> DataFrame:
    """Valid rows whose file arrived at or after the end of the travel day, with whole hours late."""
    day_end = F.to_timestamp_ntz(F.date_add(F.to_date("travelDate"), 1))
    seconds = F.unix_timestamp(F.col("file_time").cast("timestamp")) - F.unix_timestamp(day_end.cast("timestamp"))
    return valid.filter(F.col("file_time") >= day_end).select(
        "source_file",
        "row_no",
        "travelDate",
        "file_time",
        F.floor(seconds / F.lit(3600)).cast("long").alias("hours_late"),
    )


def _batch_writer(targets: dict[str, Callable[[DataFrame], DataFrame]], seen_dir: str):
    """A foreachBatch function writing each target's rows of new deliveries to ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch, batch_id, seen_dir) as checked:
            for path, derive in targets.items():
                derive(checked).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def seen_dir_of(checkpoint_location: str) -> str:
    """Where a job keeps the delivery keys it has seen."""
    return f"{checkpoint_location.rstrip('/')}-deliveries"


def _run(stream: DataFrame, targets, checkpoint_location: str) -> None:
    run_batches(stream, _batch_writer(targets, seen_dir_of(checkpoint_location)), checkpoint_location)


def run_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_location: str) -> None:
    """Hand everything that has newly landed to ``write`` in batches, and stop."""
    query = (
        stream.writeStream
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Every batch written under ``path``, as one table (empty before the first batch)."""
    if isinstance(schema, str):
        with_batch = f"{schema}, {BATCH_COLUMN} long"
    else:
        with_batch = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    try:
        return spark.read.schema(with_batch).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], with_batch)


def _accepted(rows: DataFrame) -> DataFrame:
    return typed(rows.filter(F.col("reason").isNull()))


def ingest_bookings(
    spark: SparkSession, landing_dir: str, bookings_dir: str, quarantine_dir: str, checkpoint_location: str
) -> None:
    """Process newly landed files: typed rows to the bookings table, rejects to the quarantine."""
    rejected = ["source_file", "row_no", "reason", *cleaning.BOOKING_FIELDS]
    targets = {bookings_dir: _accepted, quarantine_dir: lambda b: b.filter(F.col("reason").isNotNull()).select(*rejected)}
    _run(booking_file_stream(spark, landing_dir), targets, checkpoint_location)


def track_late_bookings(spark: SparkSession, landing_dir: str, late_dir: str, checkpoint_location: str) -> None:
    """Process newly landed files, appending the valid rows that arrived after their travel day."""
    _run(booking_file_stream(spark, landing_dir), {late_dir: lambda b: late_rows(_accepted(b))}, checkpoint_location)


def update_route_demand(spark: SparkSession, landing_dir: str, totals_dir: str, checkpoint_location: str) -> None:
    """Process newly landed files, adding each batch's request counts per directed route."""
    counts = F.count(F.lit(1)).alias("total_requests")
    targets = {totals_dir: lambda b: _accepted(b).groupBy("source", "dest").agg(counts)}
    _run(booking_file_stream(spark, landing_dir), targets, checkpoint_location)


def current_route_demand(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The running count of every route: the sum of all batches."""
    schema = StructType(
        [
            StructField("source", StringType()),
            StructField("dest", StringType()),
            StructField("total_requests", LongType()),
        ]
    )
    updates = read_batches(spark, totals_dir, schema)
    return updates.groupBy("source", "dest").agg(F.sum("total_requests").alias("total_requests"))


def ingested_bookings(spark: SparkSession, bookings_dir: str) -> DataFrame:
    """The bookings table written by :func:`ingest_bookings`."""
    schema = StructType(
        [
            StructField("source_file", StringType()),
            StructField("row_no", LongType()),
            StructField("file_time", TimestampNTZType()),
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
        ]
    )
    return read_batches(spark, bookings_dir, schema).drop(BATCH_COLUMN)


def late_bookings_table(spark: SparkSession, late_dir: str) -> DataFrame:
    """The late rows written by :func:`track_late_bookings`."""
    schema = StructType(
        [
            StructField("source_file", StringType()),
            StructField("row_no", LongType()),
            StructField("travelDate", TimestampNTZType()),
            StructField("file_time", TimestampNTZType()),
            StructField("hours_late", LongType()),
        ]
    )
    return read_batches(spark, late_dir, schema).drop(BATCH_COLUMN)
