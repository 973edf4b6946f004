"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import join_dimension

#: Groups that one task adds up.
_BLOCK_GROUPS = 4096


def total_before(df: DataFrame, value: Column, group: Sequence[str], block: str, order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before in ``order``.

    ``block`` is a column by which ``order`` starts. A group is split at its blocks: each is summed by
    itself, and one row for each block passes the total on to the next.
    """
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    valued = df.withColumn("__value", value.cast("long"))
    sums = valued.groupBy(*group, block).agg(F.sum("__value").alias("__sum"))
    passed = sums.select(*group, block, F.sum("__sum").over(before(Window.partitionBy(*group).orderBy(block))).alias("__passed"))
    own = F.sum("__value").over(before(Window.partitionBy(*group, block).orderBy(*order)))
    joined = join_dimension(valued.withColumn("__own", own), passed, [*group, block])
    return joined.withColumn(name, F.coalesce("__passed", F.lit(0)) + F.coalesce("__own", F.lit(0))).drop("__value", "__own", "__passed")


def size_before(groups: DataFrame, number: str, size: str, name: str) -> DataFrame:
    """Add ``name``: the total ``size`` of the groups with a lower ``number``; the numbers are unique."""
    blocks = groups.withColumn("__block", F.floor(F.col(number) / _BLOCK_GROUPS))
    return total_before(blocks, F.col(size), [], "__block", ["__block", number], name).drop("__block")
