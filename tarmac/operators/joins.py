"""Joins of a fact table with a dimension that has one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(facts: DataFrame, dimension: DataFrame, on, how: str = "inner") -> DataFrame:
    """Look up each fact's dimension row.

    Spark broadcasts the dimension while it is below the session's size
    threshold; otherwise adaptive execution splits skewed keys of the facts.
    """
    return facts.join(dimension, on, how)


def join_spreading_nulls(facts: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """A left join for keys that are often NULL.

    NULL keys match nothing, yet all of them would go to one task. A second
    join column, a hash of the row where a key is NULL, deals them to all tasks.
    """
    without_key = reduce(or_, [F.col(f"`{k}`").isNull() for k in on])
    spread = F.when(without_key, F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns])).otherwise(F.lit(0).cast("long"))
    salted = facts.withColumn("__spread", spread)
    return salted.join(dimension.withColumn("__spread", F.lit(0).cast("long")), [*on, "__spread"], "left").drop("__spread")
