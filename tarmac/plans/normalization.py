"""Normalization jobs over the wide legacy export.

The declarations (keys and functional dependencies of each relation) live in
the ``fd_declarations`` table. They are configuration: a handful of rows that
decide which columns the checks group by, read once per job; they don't grow
with the data. All measuring happens on the data in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import dependencies as deps
from tarmac.operators import discovery, repair
from tarmac.operators.dependencies import Dependency
from tarmac.operators.joins import join_spreading_nulls
from tarmac.session import prepare
from tarmac.sources.catalog import TableStore, kept
from tarmac.sources.datasets import FD_DECLARATIONS, LEGACY_MANIFEST, SHEET_ROWS, read_table
from tarmac.sources.saved_tables import SavedTables

#: The dependencies the legacy export is split by, and the row order that
#: decides which row's values a split table keeps.
SPLIT_DECLARATIONS = (2, 3, 4, 5)
SPLIT_ORDER = ("PassengerID", "res_ID")
#: The split tables by their determinant.
SPLIT_NAMES = {"PassengerID": "Passengers", "Flight_ID": "Flights", "res_ID": "Reservations", "check_in_ID": "check_ins"}
#: The split tables' database: table names ignore case, so they would hide the loaded ones.
NORMALIZED_DB = "normalized"


class Declarations:
    """Keys and dependencies declared for one relation."""

    def __init__(self, rows):
        self.keys = [list(r.lhs) for r in rows if r.kind == "key"]
        self.fds = [Dependency(int(r.decl_id), tuple(r.lhs), tuple(r.rhs)) for r in rows if r.kind == "fd"]
        self.all = [Dependency(int(r.decl_id), tuple(r.lhs), tuple(r.rhs)) for r in rows]

    @classmethod
    def load(cls, declarations: DataFrame, relation: str) -> "Declarations":
        rows = (
            declarations.filter(F.col("relation") == relation)
            .select("decl_id", "kind", "lhs", "rhs")
            .orderBy("decl_id")
            .collect()
        )
        return cls(rows)

    @property
    def key(self) -> list[str]:
        if not self.keys:
            raise ValueError("no key declared")
        return self.keys[0]

    def fds_with_ids(self, ids) -> list[Dependency]:
        wanted = set(ids)
        return [fd for fd in self.fds if fd.decl_id in wanted]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Declarations]:
    prepare(spark)
    manifest = read_table(spark, data_dir, LEGACY_MANIFEST)
    decls = Declarations.load(read_table(spark, data_dir, FD_DECLARATIONS), LEGACY_MANIFEST)
    return manifest, decls


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- shape and first normal form -------------------------------------------------


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's type with the row and column counts of the legacy export."""
    prepare(spark)
    return deps.profile(read_table(spark, data_dir, LEGACY_MANIFEST))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the legacy export with a NULL in any declared key column."""
    manifest, decls = _inputs(spark, data_dir)
    return deps.null_key_rows(manifest, decls.key)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key values found in more than one row."""
    manifest, decls = _inputs(spark, data_dir)
    return deps.duplicate_keys(manifest, decls.key)


def non_atomic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding lists, maps or records, over the spreadsheet rows, declarations and export."""
    prepare(spark)
    tables = {name: read_table(spark, data_dir, name) for name in (SHEET_ROWS, FD_DECLARATIONS, LEGACY_MANIFEST)}
    found = deps.non_atomic_columns(tables)
    return found if found is not None else _empty(spark, "table_name string, column_name string, n bigint")


def check_1nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """First normal form of the legacy export under its declared key."""
    manifest, decls = _inputs(spark, data_dir)
    return deps.check_1nf(manifest, decls.key)


# --- dependencies -----------------------------------------------------------------


def validate_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared dependency tested against the rows, with violation counts."""
    manifest, decls = _inputs(spark, data_dir)
    return deps.validate_dependencies(manifest, decls.fds)


def attribute_closure(spark: SparkSession, data_dir: str, columns=("PassengerID",)) -> DataFrame:
    """Columns that ``columns`` determine in the data."""
    prepare(spark)
    return deps.attribute_closure(read_table(spark, data_dir, LEGACY_MANIFEST), list(columns))


def fd_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """All single-column dependencies that hold in the legacy export."""
    prepare(spark)
    return deps.discover_dependencies(read_table(spark, data_dir, LEGACY_MANIFEST))


def superkey_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each declared column set: does it hold a key, and is it unique in the data."""
    manifest, decls = _inputs(spark, data_dir)
    return deps.superkey_check(manifest, decls.all, decls.keys)


def declared_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closure of each declared column set under the declared dependencies.

    Computed in Spark from the declarations alone: every declaration row
    carries the relation's dependency list (a window over the relation), and a
    fixed number of passes, one per dependency, grows the closure with the
    right side of every dependency whose left side it already contains.
    """
    prepare(spark)
    manifest_columns = read_table(spark, data_dir, LEGACY_MANIFEST).columns
    decl = read_table(spark, data_dir, FD_DECLARATIONS).filter(F.col("relation") == LEGACY_MANIFEST)
    fd_struct = F.when(F.col("kind") == "fd", F.struct("lhs", "rhs"))
    with_fds = decl.withColumn(
        "fds", F.collect_list(fd_struct).over(Window.partitionBy("relation"))
    )

    def one_pass(closure, _):
        return F.aggregate(
            F.col("fds"),
            closure,
            lambda acc, fd: F.when(
                F.size(F.array_except(fd["lhs"], acc)) == 0, F.array_union(acc, fd["rhs"])
            ).otherwise(acc),
        )

    closure = F.aggregate(
        F.sequence(F.lit(0), F.size("fds")), F.array_distinct(F.col("lhs")), one_pass
    )
    every = F.array(*[F.lit(c) for c in manifest_columns])
    return with_fds.select(
        F.col("decl_id").cast("int").alias("decl_id"), F.array_sort(closure).alias("closure")
    ).withColumn("is_superkey", F.size(F.array_except(every, F.col("closure"))) == 0)


def approx_fd_strength(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """How nearly each declared dependency holds, from HyperLogLog++ distinct estimates.

    Sketches merge map-side, so no exact distinct count is shuffled; strength
    is 1 when every lhs combination has one attr value.
    """
    manifest, decls = _inputs(spark, data_dir)
    fds = [fd for fd in decls.fds if fd.rhs]
    if not fds:
        return _empty(spark, "decl_id int, attr string, est_lhs_values bigint, est_pairs bigint, strength double")
    aggs = []
    for j, fd in enumerate(fds):
        lhs = F.struct(*[F.col(f"`{c}`") for c in fd.lhs])
        aggs.append(F.approx_count_distinct(lhs, rsd).alias(f"__l{j}"))
        aggs += [
            F.approx_count_distinct(F.struct(lhs, F.col(f"`{a}`")), rsd).alias(f"__p{j}_{i}")
            for i, a in enumerate(fd.rhs)
        ]
    rows = F.array(
        *[
            F.struct(
                F.lit(fd.decl_id).cast("int").alias("decl_id"),
                F.lit(a).alias("attr"),
                F.col(f"__l{j}").cast("long").alias("est_lhs_values"),
                F.col(f"__p{j}_{i}").cast("long").alias("est_pairs"),
            )
            for j, fd in enumerate(fds)
            for i, a in enumerate(fd.rhs)
        ]
    )
    return (
        manifest.agg(*aggs)
        .select(F.explode(rows).alias("r"))
        .select("r.*")
        .withColumn("strength", F.col("est_lhs_values") / F.col("est_pairs"))
    )


# --- normal forms -----------------------------------------------------------------


def check_2nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial dependencies that break second normal form, with evidence."""
    manifest, decls = _inputs(spark, data_dir)
    found = deps.check_2nf(manifest, decls.keys, decls.fds)
    return found if found is not None else _empty(
        spark, "decl_id int, lhs array<string>, attr string, holds boolean, violating_groups bigint"
    )


def check_3nf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependencies that break third normal form, labelled partial or transitive."""
    manifest, decls = _inputs(spark, data_dir)
    found = deps.check_3nf(manifest, decls.keys, decls.fds)
    return found if found is not None else _empty(
        spark,
        "decl_id int, lhs array<string>, attr string, kind string, holds boolean, violating_groups bigint",
    )


def _pair_detail(pairs) -> str | None:
    texts = sorted(",".join(p[0].lhs) + " -> " + p[1] for p in pairs)
    return "; ".join(texts) if texts else None


def normalization_audit(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """A verdict per normal form, plus the shape, a sample and the key's declared closure.

    The verdicts for 2NF and 3NF follow from the declarations; the data
    supplies the first normal form checks. Shape, sample and closure are
    written as side tables of the audit run.
    """
    manifest, decls = _inputs(spark, data_dir)
    store = store or TableStore.for_input(spark, data_dir)
    store.write(deps.profile(manifest), "audit_profile")
    store.write(manifest.orderBy(*[F.col(c).asc_nulls_last() for c in SPLIT_ORDER]).limit(5), "audit_sample")
    closure = declared_closure(spark, data_dir)
    key_decl = [d.decl_id for d in decls.all if list(d.lhs) == decls.key and not d.rhs]
    store.write(closure.filter(F.col("decl_id").isin(key_decl)), "audit_key_closure")

    second = deps.second_nf_pairs(decls.fds, decls.keys)
    third = deps.third_nf_pairs(decls.fds, decls.keys)
    first = deps.check_1nf(manifest, decls.key).select(
        F.lit("1NF").alias("normal_form"),
        "ok",
        (F.col("n_null_key_rows") + F.col("n_duplicate_rows")).cast("long").alias("violations"),
        F.col("reason").alias("detail"),
    )
    verdicts = spark.createDataFrame(
        [
            ("2NF", not second, len(second), _pair_detail(second)),
            ("3NF", not third, len(third), _pair_detail(third)),
        ],
        "normal_form string, ok boolean, violations bigint, detail string",
    )
    return first.unionByName(verdicts)


# --- decomposition ----------------------------------------------------------------


def decomposition(spark: SparkSession, data_dir: str, as_strings: bool = False) -> dict[str, tuple[list[str], DataFrame]]:
    """The legacy export split by its declared dependencies, with the link table."""
    manifest, decls = _inputs(spark, data_dir)
    fds = decls.fds_with_ids(SPLIT_DECLARATIONS)
    tables = deps.decompose(manifest, decls.keys, fds, SPLIT_ORDER, SPLIT_NAMES, declared=decls.fds)
    if as_strings:
        tables = {
            name: (key, df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]))
            for name, (key, df) in tables.items()
        }
    return tables


def decompose_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Passengers table split off the legacy export."""
    return decomposition(spark, data_dir)["Passengers"][1]


def decompose_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Flights table split off the legacy export."""
    return decomposition(spark, data_dir)["Flights"][1]


def decompose_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Reservations table split off the legacy export."""
    return decomposition(spark, data_dir)["Reservations"][1]


def decompose_check_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check_ins table split off the legacy export."""
    return decomposition(spark, data_dir)["check_ins"][1]


def decompose_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link table of key (and uncovered) columns tying the split tables together."""
    return decomposition(spark, data_dir)["links"][1]


def decomposition_rejoin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows lost or invented when the split tables are joined back together."""
    manifest, _ = _inputs(spark, data_dir)
    tables = decomposition(spark, data_dir)
    joined = tables.pop("links")[1]
    for key, df in tables.values():
        joined = join_spreading_nulls(joined, df, key)
    joined = joined.select(*manifest.columns)
    original = manifest.distinct()
    lost = original.subtract(joined).select(F.lit("lost").alias("side"), "*")
    spurious = joined.subtract(original).select(F.lit("spurious").alias("side"), "*")
    return lost.unionByName(spurious)


def point_normalized(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Expose written tables as ``normalized.<name>``, in place of earlier ones."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {NORMALIZED_DB}")
    for name, path in paths.items():
        spark.sql(f"DROP TABLE IF EXISTS {NORMALIZED_DB}.`{name}`")
        spark.sql(f"CREATE TABLE {NORMALIZED_DB}.`{name}` USING parquet LOCATION '{path}'")
    return {name: spark.table(f"{NORMALIZED_DB}.`{name}`") for name in paths}


def write_normalized(tables: dict[str, DataFrame], store: TableStore) -> dict[str, str]:
    """Write the split tables; returns each one's folder."""
    paths = {name: store.path(f"{NORMALIZED_DB}/{name}") for name in tables}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def register_normalized(spark: SparkSession, tables: dict[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Write tables and expose them as ``normalized.<name>``, in place of earlier ones."""
    return point_normalized(spark, write_normalized(tables, store))


def normalize_and_replace(
    spark: SparkSession, data_dir: str, store: TableStore | None = None, as_strings: bool = False
) -> DataFrame:
    """Split the legacy export and replace the resulting tables, queryable as ``normalized.<name>``.

    A table already in third normal form is written unchanged as the single
    table. Returns table_name, key_columns, columns and n_rows per table.
    """
    store = store or TableStore.for_input(spark, data_dir)
    tables = decomposition(spark, data_dir, as_strings=as_strings)
    if "input" in tables:
        tables = {LEGACY_MANIFEST: tables["input"]}
    summaries = []
    written_tables = register_normalized(spark, {name: df for name, (_, df) in tables.items()}, store)
    for name, (key, _) in tables.items():
        written = written_tables[name]
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.array(*[F.lit(k) for k in key]).alias("key_columns"),
                F.array(*[F.lit(c) for c in written.columns]).alias("columns"),
                "n_rows",
            )
        )
    return deps._union_all(summaries)


# --- discovery and repair ---------------------------------------------------------


def minimal_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies a row of the legacy export."""
    prepare(spark)
    return discovery.minimal_keys(read_table(spark, data_dir, LEGACY_MANIFEST))


def minimal_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minimal dependency in the legacy export, on any number of columns."""
    prepare(spark)
    return discovery.minimal_dependencies(read_table(spark, data_dir, LEGACY_MANIFEST))


def dependency_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set few rows aside so that the dependencies hold by which the export is split.

    Saves the remaining rows as ``manifest`` and the others as ``set_aside``, and returns the latter's keys.
    """
    manifest, decls = _inputs(spark, data_dir)
    fds = [(fd.lhs, fd.rhs) for fd in decls.fds_with_ids(SPLIT_DECLARATIONS)]
    judged = kept(repair.set_aside(kept(manifest.distinct()), fds, SPLIT_ORDER))
    tables = repaired_tables(spark, data_dir)
    tables.save("manifest", judged.where("not aside").drop("aside"))
    tables.save("set_aside", judged.where("aside").drop("aside"))
    tables.commit()
    return tables.read("set_aside").select(*SPLIT_ORDER)


def repaired_tables(spark: SparkSession, data_dir: str) -> SavedTables:
    """The tables that ``dependency_repair`` saves for a data folder."""
    return SavedTables.for_input(spark, data_dir, "repaired")


# --- results in plain SQL (DuckDB dialect), used to test the jobs ---------------
# They state the results for the shipped declarations: the key (PassengerID,
# Flight_ID, res_ID, check_in_ID) and the split by dependencies 2 to 5.

NULL_KEY_ROWS_SQL = """
SELECT * FROM legacy_manifest
WHERE PassengerID IS NULL OR Flight_ID IS NULL OR res_ID IS NULL OR check_in_ID IS NULL
"""

DUPLICATE_KEYS_SQL = """
SELECT PassengerID, Flight_ID, res_ID, check_in_ID, count(*) AS n
FROM legacy_manifest GROUP BY PassengerID, Flight_ID, res_ID, check_in_ID HAVING count(*) > 1
"""

DECOMPOSE_PASSENGERS_SQL = """
SELECT PassengerID, firstname, lastname, address, age, class, bookingTime, npass FROM (
  SELECT *, row_number() OVER (PARTITION BY PassengerID ORDER BY res_ID NULLS LAST) AS rn
  FROM legacy_manifest WHERE PassengerID IS NOT NULL
) WHERE rn = 1
"""

DECOMPOSE_FLIGHTS_SQL = """
SELECT Flight_ID, source, dest, travelDate FROM (
  SELECT *, row_number() OVER (PARTITION BY Flight_ID ORDER BY PassengerID NULLS LAST, res_ID NULLS LAST) AS rn
  FROM legacy_manifest WHERE Flight_ID IS NOT NULL
) WHERE rn = 1
"""

DECOMPOSE_RESERVATIONS_SQL = """
SELECT res_ID, seat_num FROM (
  SELECT *, row_number() OVER (PARTITION BY res_ID ORDER BY PassengerID NULLS LAST) AS rn
  FROM legacy_manifest WHERE res_ID IS NOT NULL
) WHERE rn = 1
"""

DECOMPOSE_CHECK_INS_SQL = """
SELECT check_in_ID, checkInDate FROM (
  SELECT *, row_number() OVER (PARTITION BY check_in_ID ORDER BY PassengerID NULLS LAST, res_ID NULLS LAST) AS rn
  FROM legacy_manifest WHERE check_in_ID IS NOT NULL
) WHERE rn = 1
"""

DECOMPOSE_LINK_SQL = "SELECT DISTINCT PassengerID, Flight_ID, res_ID, check_in_ID FROM legacy_manifest"

DECOMPOSITION_REJOIN_CHECK_SQL = f"""
WITH joined AS (
  SELECT l.PassengerID, p.firstname, p.lastname, p.address, p.age, f.source, f.dest, f.travelDate,
         p.class, p.bookingTime, p.npass, l.Flight_ID, l.res_ID, r.seat_num, l.check_in_ID, c.checkInDate
  FROM ({DECOMPOSE_LINK_SQL}) l
  LEFT JOIN ({DECOMPOSE_PASSENGERS_SQL}) p ON p.PassengerID = l.PassengerID
  LEFT JOIN ({DECOMPOSE_FLIGHTS_SQL}) f ON f.Flight_ID = l.Flight_ID
  LEFT JOIN ({DECOMPOSE_RESERVATIONS_SQL}) r ON r.res_ID = l.res_ID
  LEFT JOIN ({DECOMPOSE_CHECK_INS_SQL}) c ON c.check_in_ID = l.check_in_ID
),
original AS (SELECT DISTINCT * FROM legacy_manifest)
SELECT 'lost' AS side, * FROM (SELECT * FROM original EXCEPT SELECT * FROM joined)
UNION ALL
SELECT 'spurious' AS side, * FROM (SELECT * FROM joined EXCEPT SELECT * FROM original)
"""

CHECK_1NF_SQL = """
WITH stats AS (
  SELECT count(*) FILTER (WHERE PassengerID IS NULL OR Flight_ID IS NULL OR res_ID IS NULL OR check_in_ID IS NULL)
           AS n_null_key_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT PassengerID, Flight_ID, res_ID, check_in_ID
                                            FROM legacy_manifest)) AS n_duplicate_rows
  FROM legacy_manifest
)
SELECT n_null_key_rows = 0 AND n_duplicate_rows = 0 AS ok,
       CASE WHEN n_null_key_rows > 0 THEN 'Primary key has null values.'
            WHEN n_duplicate_rows > 0 THEN 'Found duplicate values in keys.' END AS reason,
       n_null_key_rows, n_duplicate_rows
FROM stats
"""

#: The shipped dependencies of legacy_manifest (decl_id, lhs, rhs), as the
#: SQL statements below assume them.
SHIPPED_DEPENDENCIES = (
    (2, ("PassengerID",), ("firstname", "lastname", "address", "age", "class", "bookingTime", "npass")),
    (3, ("Flight_ID",), ("source", "dest", "travelDate")),
    (4, ("res_ID",), ("seat_num",)),
    (5, ("check_in_ID",), ("checkInDate",)),
    (6, ("source", "dest", "travelDate"), ("Flight_ID",)),
    (7, ("Flight_ID", "seat_num"), ("res_ID",)),
    (8, ("res_ID",), ("check_in_ID",)),
)
#: Columns of the shipped key (PassengerID, Flight_ID, res_ID, check_in_ID).
SHIPPED_PRIME = ("PassengerID", "Flight_ID", "res_ID", "check_in_ID")


def _pair_evidence_sql(decl_id: int, lhs: tuple[str, ...], attr: str) -> str:
    group = ", ".join(lhs)
    names = ", ".join(f"'{c}'" for c in lhs)
    return f"""
SELECT CAST({decl_id} AS INTEGER) AS decl_id, [{names}] AS lhs, '{attr}' AS attr,
       count(*) FILTER (WHERE d > 1) = 0 AS holds,
       count(*) FILTER (WHERE d > 1) AS violating_groups,
       CAST((SELECT count(*) FROM legacy_manifest) - sum(d) AS BIGINT) AS redundant_rows
FROM (SELECT {group}, count(DISTINCT {{'v': {attr}}}) AS d FROM legacy_manifest GROUP BY {group})"""


VALIDATE_DEPENDENCIES_SQL = "\nUNION ALL".join(
    _pair_evidence_sql(d, lhs, a) for d, lhs, rhs in SHIPPED_DEPENDENCIES for a in rhs
)

#: Non-prime dependents of a determinant that is a proper part of the key:
#: the partial dependencies, which here are also every 3NF violation.
_PARTIAL_PAIRS = [
    (d, lhs, a)
    for d, lhs, rhs in SHIPPED_DEPENDENCIES
    if set(lhs) < set(SHIPPED_PRIME)
    for a in rhs
    if a not in SHIPPED_PRIME
]

CHECK_2NF_SQL = "\nUNION ALL\n".join(
    f"SELECT decl_id, lhs, attr, holds, violating_groups FROM ({_pair_evidence_sql(d, lhs, a)})"
    for d, lhs, a in _PARTIAL_PAIRS
)

CHECK_3NF_SQL = "\nUNION ALL\n".join(
    f"SELECT decl_id, lhs, attr, 'partial' AS kind, holds, violating_groups FROM ({_pair_evidence_sql(d, lhs, a)})"
    for d, lhs, a in _PARTIAL_PAIRS
)

#: The sixteen columns of legacy_manifest, in table order.
MANIFEST_COLUMNS = (
    "PassengerID", "firstname", "lastname", "address", "age", "source", "dest", "travelDate",
    "class", "bookingTime", "npass", "Flight_ID", "res_ID", "seat_num", "check_in_ID", "checkInDate",
)


def _determines_sql(lhs: str, rhs: str) -> str:
    return (
        f"SELECT '{lhs}' AS lhs, '{rhs}' AS rhs, max(d) <= 1 AS holds FROM "
        f"(SELECT count(DISTINCT {{'v': {rhs}}}) AS d FROM legacy_manifest GROUP BY {lhs})"
    )


FD_DISCOVERY_SQL = (
    "SELECT lhs, rhs FROM (\n"
    + "\nUNION ALL\n".join(_determines_sql(a, b) for a in MANIFEST_COLUMNS for b in MANIFEST_COLUMNS if a != b)
    + "\n) WHERE holds"
)

ATTRIBUTE_CLOSURE_SQL = (
    "SELECT rhs AS attr, holds AS determined FROM (\n"
    + "\nUNION ALL\n".join(_determines_sql("PassengerID", b) for b in MANIFEST_COLUMNS if b != "PassengerID")
    + "\n)"
)

#: Every shipped declaration of legacy_manifest with its column set: the key
#: (decl 1) and the dependencies.
_SHIPPED_COLUMN_SETS = ((1, SHIPPED_PRIME),) + tuple((d, lhs) for d, lhs, _ in SHIPPED_DEPENDENCIES)

SUPERKEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({d} AS INTEGER) AS decl_id, {str(set(SHIPPED_PRIME) <= set(lhs)).upper()} AS contains_key, "
    f"count(*) = count(DISTINCT {{{', '.join(repr(c) + ': ' + c for c in lhs)}}}) AS unique_in_data "
    f"FROM legacy_manifest"
    for d, lhs in _SHIPPED_COLUMN_SETS
)
