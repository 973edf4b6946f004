"""Row changes to a keyed table: guarded inserts, deletes and a batch of edits.

Parquet tables have no row-level DELETE or key constraint, so a change
produces a new table (written by the caller as a new version) and the key is
guarded here: an insert with a NULL key or a key already present is rejected.

A batch of edits is applied as if one at a time in edit order, yet as one
merge: edits to different keys never interact, and for one key the outcome
follows from where each insert falls relative to the deletes and inserts
before it (see :func:`apply_edits`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_rows(table: DataFrame, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Append rows by column name unless their key is NULL, repeated or already present.

    Returns (new table, rejected rows with a reason).
    """
    k = F.col(key)
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1").select(key)
    present = table.select(key).distinct()
    null_key = rows.filter(k.isNull()).withColumn("reason", F.lit("null_key"))
    candidates = rows.filter(k.isNotNull())
    duplicate = candidates.join(present.unionByName(repeated), key, "left_semi").withColumn(
        "reason", F.lit("duplicate_key")
    )
    accepted = candidates.join(present.unionByName(repeated), key, "left_anti")
    return table.unionByName(accepted, allowMissingColumns=True), null_key.unionByName(duplicate)


def delete_rows(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is NULL stay."""
    return table.filter(~F.coalesce(predicate, F.lit(False)))


def apply_edits(
    table: DataFrame,
    edits: DataFrame,
    key: str,
    values: Sequence[str],
    order: str = "edit_id",
    op: str = "op",
) -> tuple[DataFrame, DataFrame]:
    """Apply insert/delete edits in ``order`` with the key guarded; returns (table, rejected).

    For an insert, let d be the latest earlier delete and i the latest earlier
    insert of the same key. The key is absent just before it exactly when a
    delete follows the last insert (d > i), or when there is neither and the
    key was not in the table; only then is the insert accepted. A key ends up
    present when its last accepted insert comes after its last delete, or
    when it was present and never deleted; its values are those of that
    insert, or the original ones.
    """
    k = F.col(key)
    kind = F.lower(F.col(op))
    ed = edits.select(F.col(order).alias("__id"), kind.alias("__op"), k.alias(key), *values)
    ed = ed.filter(F.col("__op").isin("insert", "delete"))
    present = table.select(key).distinct().withColumn("__present", F.lit(True))

    keyed = ed.filter(k.isNotNull()).join(present, key, "left")
    earlier = Window.partitionBy(key).orderBy("__id").rowsBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn(
        "__prev_del", F.max(F.when(F.col("__op") == "delete", F.col("__id"))).over(earlier)
    ).withColumn("__prev_ins", F.max(F.when(F.col("__op") == "insert", F.col("__id"))).over(earlier))
    absent_before = F.when(
        F.col("__prev_del").isNotNull(),
        F.col("__prev_ins").isNull() | (F.col("__prev_ins") < F.col("__prev_del")),
    ).otherwise(F.col("__prev_ins").isNull() & F.col("__present").isNull())
    inserts = keyed.filter(F.col("__op") == "insert").withColumn("__accepted", absent_before)

    rejected = (
        inserts.filter(~F.col("__accepted"))
        .select(F.col("__id").alias(order), key, F.lit("duplicate_key").alias("reason"))
        .unionByName(
            ed.filter(k.isNull() & (F.col("__op") == "insert")).select(
                F.col("__id").alias(order), key, F.lit("null_key").alias("reason")
            )
        )
    )

    last_delete = keyed.filter(F.col("__op") == "delete").groupBy(key).agg(F.max("__id").alias("__last_del"))
    last_insert = (
        inserts.filter("__accepted")
        .groupBy(key)
        .agg(F.max_by(F.struct("__id", *values), F.col("__id")).alias("__ins"))
    )
    touched = last_delete.join(last_insert, key, "full")
    inserted_wins = F.col("__ins").isNotNull() & (
        F.col("__last_del").isNull() | (F.col("__ins.__id") > F.col("__last_del"))
    )
    revived = touched.filter(inserted_wins).select(key, *[F.col("__ins").getField(v).alias(v) for v in values])
    deleted_or_replaced = touched.filter(F.col("__last_del").isNotNull() | inserted_wins).select(key)
    kept = table.join(deleted_or_replaced, key, "left_anti")
    return kept.unionByName(revived.select(*table.columns)), rejected
