"""Ad-hoc SQL over the loaded and normalized tables, and keyed row changes.

The reservation build's tables are registered under their own names. The
tables split off the legacy export live in the ``normalized`` database,
because Spark table names ignore case and ``Flights`` would otherwise clash
with ``flights``.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import edits
from tarmac.plans import normalization
from tarmac.plans.normalization import NORMALIZED_DB
from tarmac.plans.reservation_system import ReservationSystem
from tarmac.session import prepare
from tarmac.sources.catalog import TableStore
from tarmac.sources.datasets import MANUAL_EDITS, PROJECT_TABLES, register_views, read_table
from tarmac.sources.saved_tables import WHOLE, SavedTables

#: Session settings with this prefix and a folder of saved tables say that the session built them.
BUILT = "tarmac.sql.built."

#: The saved sample query: the five reservations with the greatest key.
TOP_RESERVATIONS_SQL = f"SELECT * FROM {NORMALIZED_DB}.Reservations ORDER BY res_ID DESC LIMIT 5"

#: Default ad-hoc query: seats granted against requests per route, busiest first.
DEFAULT_QUERY = """
SELECT p.source, p.dest,
       COUNT(DISTINCT p.PassengerID) AS bookings,
       COUNT(r.res_ID) AS seats_granted
FROM passenger p LEFT JOIN reservations r ON r.PassengerID = p.PassengerID
GROUP BY p.source, p.dest
ORDER BY seats_granted DESC, p.source, p.dest
"""

SAMPLE_RESERVATION = ("E1", "EX")


def register_loaded(spark: SparkSession, data_dir: str, store: TableStore) -> dict:
    """Write the reservation build's tables and expose them under their names."""
    return ReservationSystem.from_dir(spark, data_dir).publish(store)


def _text_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The split tables with every column as text."""
    return {name: df for name, (_, df) in normalization.decomposition(spark, data_dir, as_strings=True).items()}


def _saved(spark: SparkSession, data_dir: str) -> tuple[SavedTables, SavedTables]:
    """The loaded and the split tables of a data folder."""
    return SavedTables.for_input(spark, data_dir), SavedTables.for_input(spark, data_dir, NORMALIZED_DB)


def build_tables(spark: SparkSession, data_dir: str) -> None:
    """Build and save the loaded and the split tables of a data folder."""
    store = TableStore.for_input(spark, data_dir)
    register_loaded(spark, data_dir, store)
    _, split = _saved(spark, data_dir)
    split.adopt(normalization.write_normalized(_text_tables(spark, data_dir), store))
    split.commit()


def open_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Let SQL read a data folder's input tables and the tables saved for it, also by an earlier session."""
    register_views(spark, data_dir, PROJECT_TABLES)
    loaded, split = _saved(spark, data_dir)
    paths = {name: parts[WHOLE] for name, parts in split.paths().items()}
    normalization.point_normalized(spark, paths)
    return [*PROJECT_TABLES, *loaded.register(), *[f"{NORMALIZED_DB}.{name}" for name in paths]]


def run_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Run a read-only query over the input, loaded and normalized tables of a data folder.

    The session's first query on a folder builds the loaded and split tables.
    Every query sees its own folder's tables, whatever ran before.
    """
    prepare(spark)
    built = BUILT + _saved(spark, data_dir)[0].root
    if not spark.conf.get(built, None):
        build_tables(spark, data_dir)
        spark.conf.set(built, "true")
    open_tables(spark, data_dir)
    try:
        spark.sql(f"SELECT * FROM (\n{query}\n)")  # only a query can stand here, so nothing is written
    except ParseException as error:
        raise ValueError("only queries that read tables are accepted") from error
    return spark.sql(query)


def reservations_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split Reservations table with every column as text."""
    return normalization.decomposition(spark, data_dir, as_strings=True)["Reservations"][1]


def top_reservations_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved sample query over the text-typed Reservations table."""
    prepare(spark)
    reservations = {"Reservations": reservations_as_text(spark, data_dir)}
    normalization.register_normalized(spark, reservations, TableStore.for_input(spark, data_dir))
    return spark.sql(TOP_RESERVATIONS_SQL)


def _sample_row(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([SAMPLE_RESERVATION], "res_ID string, seat_num string")


def insert_reservation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Insert the sample reservation, guarded by the key, and save a new version."""
    prepare(spark)
    store = store or TableStore.for_input(spark, data_dir)
    table, _ = edits.insert_rows(reservations_as_text(spark, data_dir), _sample_row(spark), "res_ID")
    saved, _ = store.write_version(table, "Reservations_edited")
    return saved


def delete_reservation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Delete the sample reservation again, restoring the table, and save a new version."""
    prepare(spark)
    store = store or TableStore.for_input(spark, data_dir)
    inserted = insert_reservation(spark, data_dir, store)
    table = edits.delete_rows(inserted, F.col("res_ID") == SAMPLE_RESERVATION[0])
    saved, _ = store.write_version(table, "Reservations_edited")
    return saved


def reservation_edits_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply the clerks' edits to Reservations in one merge; rejected edits are recorded."""
    prepare(spark)
    store = store or TableStore.for_input(spark, data_dir)
    base = reservations_as_text(spark, data_dir)
    clerk = read_table(spark, data_dir, MANUAL_EDITS).filter(F.col("relation") == "Reservations")
    table, rejected = edits.apply_edits(base, clerk, "res_ID", ["seat_num"])
    store.write_version(rejected, "Reservations_rejected_edits")
    saved, _ = store.write_version(table, "Reservations_edited")
    return saved


# --- results in plain SQL (DuckDB dialect), used to test the jobs ---------------

RESERVATIONS_AS_TEXT_SQL = f"""
SELECT CAST(res_ID AS VARCHAR) AS res_ID, seat_num FROM ({normalization.DECOMPOSE_RESERVATIONS_SQL})
"""

TOP_RESERVATIONS_TEXT_SQL = f"SELECT * FROM ({RESERVATIONS_AS_TEXT_SQL}) ORDER BY res_ID DESC LIMIT 5"

INSERT_RESERVATION_SQL = f"""
SELECT * FROM ({RESERVATIONS_AS_TEXT_SQL}) UNION ALL SELECT '{SAMPLE_RESERVATION[0]}', '{SAMPLE_RESERVATION[1]}'
"""

DELETE_RESERVATION_SQL = RESERVATIONS_AS_TEXT_SQL
