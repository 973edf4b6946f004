"""Setting aside few rows so that declared dependencies hold.

Two rows conflict when they agree on a dependency's left side and differ on
its right. If conflicting rows are taken away in pairs until no two are left,
at most twice as many rows go as must go, for every solution has to take one of
each pair. Within a group that agrees on the left side, rows of different
values can be paired in any way, so counting suffices: pairs are never formed,
and a group of any size is split over many tasks. Afterwards rows come back
that conflict with nothing that stayed. Only rows of groups in conflict are
moved for this, which are few in most tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.joins import join_dimension
from tarmac.operators.running import total_before
from tarmac.sources.catalog import kept

Dependency = tuple[Sequence[str], Sequence[str]]
_BLOCKS = 1024


def _sides(fd: Dependency) -> tuple[Column, Column]:
    return tuple(F.struct(*[F.col(f"`{c}`") for c in side]) for side in fd)


def _classes(rows: DataFrame) -> DataFrame:
    """For each group x: its rows, its most frequent value y, and how many rows have that."""
    counts = rows.groupBy("__x", "__y").agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy("__x").agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__values"), F.max(F.struct("__n", "__y")).alias("__most"))


def _groups_in_conflict(rows: DataFrame, fd: Dependency) -> DataFrame:
    """The left sides x on which rows agree that differ on the right side."""
    x, y = _sides(fd)
    values = rows.select(x.alias("__x"), y.alias("__y")).distinct().groupBy("__x").agg(F.count(F.lit(1)).alias("__values"))
    return kept(values.where("__values > 1").select("__x"))


def _paired(rows: DataFrame, fd: Dependency, groups: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows, by ``key``, that pairing takes away for one dependency."""
    x, y = _sides(fd)
    own = join_dimension(rows.select(*key, x.alias("__x"), y.alias("__y")), groups, "__x", "left_semi")
    split = _classes(own).where("__values > 1").select("__x", "__rows", "__most")
    in_conflict = join_dimension(own, split, "__x").withColumns({"__common": F.col("__y") == F.col("__most.__y"), "__block": F.pmod(F.xxhash64(*key), F.lit(_BLOCKS))})
    placed = total_before(in_conflict, F.lit(1), ["__x", "__common"], "__block", ["__block", *key], "__place")
    others = F.col("__rows") - F.col("__most.__n")
    # a value that most rows have loses one row for each other; else all rows find a partner but one, if their number is odd
    left_over = F.col("__common") & (F.col("__place") == 0) & (F.col("__rows") % 2 == 1)
    gone = F.when(F.col("__most.__n") > others, ~F.col("__common") | (F.col("__place") < others)).otherwise(~left_over)
    return placed.where(gone).select(*key)


def set_aside(rows: DataFrame, fds: Sequence[Dependency], key: Sequence[str]) -> DataFrame:
    """``rows`` with ``aside``: whether the row goes so that all dependencies hold on the others.

    ``key`` identifies a row. NULL is a value equal to itself. At most twice the least possible number of rows go, and
    none that conflicts with no other.
    """
    by_key = lambda df, other: [df[k].eqNullSafe(other[k]) for k in key]
    groups = [_groups_in_conflict(rows, fd) for fd in fds]
    left, taken = rows, []
    for fd, own in zip(fds, groups):
        gone = kept(_paired(left, fd, own, key))
        left = left.join(gone, by_key(left, gone), "left_anti")
        taken.append(gone)
    gone = reduce(DataFrame.unionByName, taken).withColumn("__gone", F.lit(True))
    marked = rows.join(gone, by_key(rows, gone), "left").select(*[rows[c] for c in rows.columns], F.col("__gone").isNull().alias("__stays"))
    fits = rows.withColumn("__fits", F.lit(True))
    for fd, own in zip(fds, groups):
        x, y = _sides(fd)
        # the value of the rows that stay, or where none does, the most frequent one
        in_conflict = join_dimension(marked.select(x.alias("__x"), y.alias("__y"), "__stays"), own, "__x", "left_semi")
        counts = in_conflict.groupBy("__x", "__y").agg(F.struct(F.max("__stays").alias("__stays"), F.count(F.lit(1)).alias("__n")).alias("__weight"))
        best = kept(counts.groupBy("__x").agg(F.max(F.struct("__weight", "__y"))["__y"].alias("__best")))
        joined = join_dimension(fits.withColumns({"__x": x, "__y": y}), best, "__x", "left")
        agrees = F.col("__best").isNull() | (F.col("__y") == F.col("__best"))
        fits = joined.withColumn("__fits", F.col("__fits") & agrees).drop("__x", "__y", "__best")
    return fits.withColumn("aside", ~F.col("__fits")).drop("__fits")
