"""Rows kept where they were read, so that later decisions reach them without moving their texts.

The rows of a table are written once to the shared working folder. Every row
has an address: the task that wrote it (``part``) and its place there
(``row``). With ``pieces`` the rows of a task are dealt to so many parts, which
keeps parts small. The files are bucketed by ``part``, so a join on it leaves the
stored rows in place and moves only the other side: one bitmap per part.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import buckets, working_path

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its low 33 bits
# a bitmap ends with its last marked row, and a part without marks has none
_MARKED = "coalesce(shiftright(get(_words, cast(row div 64 as int)), cast(row % 64 as int)) & 1 = 1, false)"


def _bitmap(rows: pa.Table) -> pa.Table:
    places = np.unique(rows.column("row").to_numpy())
    words = np.zeros(int(places[-1]) // 64 + 1, np.uint64)
    np.bitwise_or.at(words, places // 64, np.uint64(1) << (places % 64).astype(np.uint64))
    return pa.table({"part": rows.column("part")[:1], "_words": pa.array([words.view(np.int64)], pa.list_(pa.int64()))})


class RowStore:
    """``rows`` has the stored columns with ``part`` and ``row``."""

    def __init__(self, df: DataFrame, pieces: int = 1):
        spark = df.sparkSession
        name = f"rows_{uuid.uuid4().hex}"
        row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
        placed = df.withColumns({"part": (F.spark_partition_id() * pieces + row % pieces).cast("int"), "row": row})
        writer = placed.write.format("parquet").option("compression", "zstd").option("path", working_path(spark, "rows"))
        writer.bucketBy(buckets(spark), "part").saveAsTable(name)
        self.rows = spark.table(name)
        spark.sql(f"DROP TABLE {name}")  # the files stay: they belong to the working folder

    def _joined(self, addresses: DataFrame, how: str) -> DataFrame:
        marks = addresses.select("part", "row").groupBy("part").applyInArrow(_bitmap, "part int, _words array<long>")
        return self.rows.join(marks, "part", how)

    def at(self, addresses: DataFrame) -> DataFrame:
        """The stored rows at these addresses."""
        return self._joined(addresses, "inner").where(_MARKED).drop("_words")

    def without(self, addresses: DataFrame) -> DataFrame:
        """The stored rows at all other addresses."""
        return self._joined(addresses, "left").where(f"not {_MARKED}").drop("_words")
