"""Named tables that later sessions can read and later jobs can change in part.

A table consists of parts, for instance one for each travel day. ``save``
writes new files and touches no old ones; ``commit`` then adds one small file
to the log of releases, which makes everything saved since the last commit
current at once. A job that stops before it commits has changed nothing. One
job at a time may write to a folder of tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.sources.catalog import default_tables_root, new_run_id

_LOG = "release long, name string, part string, path string"
_PART = "saved_part"
#: The part of a table that has no parts.
WHOLE = ""


class SavedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._saved: list[tuple[str, str, str | None]] = []

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, scope: str = "loaded") -> "SavedTables":
        return cls(spark, f"{default_tables_root(spark, data_dir)}/{scope}")

    def _releases(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/releases")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG)

    def paths(self) -> dict[str, dict[str, str]]:
        """The folder of every table's current parts."""
        latest = self._releases().groupBy("name", "part").agg(F.max_by("path", "release").alias("path")).where("path is not null")
        found: dict[str, dict[str, str]] = {}
        for name, part, path in latest.collect():
            found.setdefault(name, {})[part] = path
        return found

    def read(self, name: str, schema: StructType | str | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or some of its parts. With a schema, what was never saved is an empty table."""
        own = self.paths().get(name, {})
        chosen = sorted(own) if parts is None else sorted(set(parts) & set(own))
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if chosen:
            return reader.parquet(*[own[part] for part in chosen])
        if schema is None:
            raise KeyError(f"no saved table {name} in {self.root}")
        return self.spark.createDataFrame([], schema)

    def save(self, name: str, df: DataFrame, by: Column | None = None, parts: Iterable[str] = (WHOLE,)) -> None:
        """Write a table whole, or with ``by`` the parts listed; a listed part without rows becomes empty."""
        path = f"{self.root}/{name}/{new_run_id()}"
        if by is None:
            df.write.option("compression", "zstd").parquet(path)
            self._saved.append((name, WHOLE, path))
            return
        df.withColumn(_PART, by.cast("string")).write.option("compression", "zstd").partitionBy(_PART).parquet(path)
        written = self.spark.read.schema(StructType([*df.schema.fields, StructField(_PART, StringType())])).parquet(path)
        filled = {r[0] for r in written.select(_PART).distinct().collect()}
        self._saved += [(name, part, f"{path}/{_PART}={part}" if part in filled else None) for part in parts]

    def adopt(self, paths: dict[str, str]) -> None:
        """Take tables that were already written elsewhere; they are not moved."""
        self._saved += [(name, WHOLE, path) for name, path in paths.items()]

    def drop_all(self) -> None:
        """Forget all current tables with the next commit; their files stay."""
        self._saved += [(name, part, None) for name, parts in self.paths().items() for part in parts]

    def commit(self) -> None:
        """Make everything saved since the last commit current."""
        last = self._releases().agg(F.max("release")).first()[0]
        rows = {(name, part): path for name, part, path in self._saved}  # the last one saved counts
        log = [((last or 0) + 1, name, part, path) for (name, part), path in rows.items()]
        self.spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")
        self._saved = []

    def register(self) -> list[str]:
        """Let SQL read the tables under their names; returns the names."""
        found = self.paths()
        for name, parts in found.items():
            self.spark.read.parquet(*[parts[part] for part in sorted(parts)]).createOrReplaceTempView(name)
        return sorted(found)
