"""Writing result tables and making them queryable.

Each job run writes its tables into its own version folder
``<root>/<table>/<run id>`` and points a temporary view of the table's name at
it. A rerun therefore replaces every table as seen by SQL, never appends to
it, and never deletes what an earlier run wrote: older versions stay intact
until an operator retires them. Reading the written files back also cuts the
lineage of everything computed before the write.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import checkpoint_dir


def shared_base(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep their working tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """The rows, written compressed to the shared working folder and read back.

    Later steps do not compute them again and read only the columns they use, and
    Spark knows their size, so a small table is broadcast in joins.
    """
    path = f"{shared_base(df.sparkSession)}/tarmac-work/kept-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_tables_root(spark: SparkSession, data_dir: str) -> str:
    """A per-input folder for result tables beside the shared checkpoint folder."""
    digest = hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    leaf = data_dir.rstrip("/").rsplit("/", 1)[-1] or "data"
    return f"{shared_base(spark)}/tarmac-tables/{leaf}-{digest}"


def new_run_id() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Result tables of one job run under a root folder."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()
        self.written: dict[str, str] = {}

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, scope: str = "") -> "TableStore":
        root = default_tables_root(spark, data_dir)
        return cls(spark, f"{root}/{scope}" if scope else root)

    def path(self, name: str, version: str | None = None) -> str:
        return f"{self.root}/{name}/{version or self.run_id}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Write a table for this run, register it as a view and return it re-read."""
        path = self.path(name)
        df.write.mode("overwrite").format(fmt).save(path)
        self.written[name] = path
        out = self.spark.read.format(fmt).load(path)
        out.createOrReplaceTempView(name)
        return out

    def write_version(self, df: DataFrame, name: str) -> tuple[DataFrame, str]:
        """Save a changed table as a new version; earlier versions stay untouched."""
        version = new_run_id()
        path = self.path(name, version)
        df.write.mode("errorifexists").parquet(path)
        self.written[name] = path
        out = self.spark.read.parquet(path)
        out.createOrReplaceTempView(name)
        return out, version
