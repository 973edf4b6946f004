"""Gap-free row numbers in a global order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order, sorted inside each
partition and tagged with their position there; the per-partition counts (one
row per partition, a proven small bound) give each partition's offset, which
is broadcast back. Range boundaries come from sampling the whole order, so a
hot value of a leading column is still split across partitions.

The tagged rows are written to the shared checkpoint folder, compressed and by
column, before the counts are taken, so the counts and the positions always
come from the same data, and a lost executor cannot renumber anything. The
number of partitions grows with the rows, which bounds what one task holds. The
input is persisted while it is counted, the range boundaries are sampled and
the rows are written, so its plan runs once instead of once per job.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.catalog import shared_base

_POS = "__pos"
_PART = "__part"
_OFF = "__offset"
#: Rows that one task sorts, on average.
PARTITION_ROWS = 500_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    start: int = 0,
    num_partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name`` numbering the rows start, start+1, ... in ``order``.

    ``order`` must be a total order (unique over the rows) for the numbering
    to be repeatable. With ``distinct``, copies of a row count once: the order
    brings them to one partition, so removing them moves no row again.
    """
    spark = df.sparkSession
    path = f"{shared_base(spark)}/tarmac-work/numbered-{uuid.uuid4().hex}"
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), source.count() // PARTITION_ROWS)
        dealt = source.repartitionByRange(n, *order)
        tagged = (dealt.distinct() if distinct else dealt).sortWithinPartitions(*order).withColumn(_POS, F.monotonically_increasing_id())
        tagged.write.option("compression", "zstd").parquet(path)
    finally:
        source.unpersist()
    tagged = spark.read.schema(tagged.schema).parquet(path)
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    offsets = (
        tagged.groupBy(part.alias(_PART))
        .agg(F.count(F.lit(1)).alias("__n"))
        .select(
            _PART,
            F.coalesce(
                F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias(_OFF),
        )
    )
    return (
        tagged.withColumn(_PART, part)
        .join(F.broadcast(offsets), _PART, "inner")
        .withColumn(name, (F.col(_OFF) + local + F.lit(start)).cast("long"))
        .drop(_POS, _PART, _OFF)
    )
