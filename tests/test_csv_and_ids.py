"""CSV round trip of the wide table, and gap-free ids on a skewed order."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tarmac.operators import ids
from tarmac.operators.ids import dense_ids
from tarmac.sources import csv_io


def test_wide_csv_round_trip(spark, scratch):
    # Made-up traveller rows with text that CSV writers tend to damage.
    texts = ['a, "quoted" name', " lead and trail ", "line\nbreak", "", "Zoë Ñandú 石中", None]
    rows = []
    for i, text in enumerate(texts):
        rows.append(
            (i, text, text, text, 30, "EWR", "LAX", dt.datetime(2100, 1, 3, 8, 30, 15), None if i % 2 else "economy",
             "09:05:07", 2, f"F{i}", None if i == 3 else i, None if i == 3 else f"E{i}", None if i == 3 else i,
             None if i == 3 else dt.datetime(2100, 1, 2, 23, 59, 59))
        )
    wide = spark.createDataFrame(rows, csv_io.WIDE_SCHEMA)
    path = os.path.join(scratch, "wide_csv")
    csv_io.write_wide_csv(wide, path)
    back = csv_io.read_wide_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, wide.collect()), key=repr)
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(csv_io.WIDE_SCHEMA.fieldNames())


def test_dense_ids_on_a_hot_value(spark):
    hot = spark.range(0, 5000).select(F.lit("hot").alias("k"), F.col("id").alias("v"))
    cold = spark.range(0, 300).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    df = hot.unionByName(cold)
    numbered = dense_ids(df, ["k", "v"], "n", start=1, num_partitions=6).collect()
    ordered = sorted(numbered, key=lambda r: (r.k, r.v))
    assert [r.n for r in ordered] == list(range(1, len(ordered) + 1))


def test_more_rows_are_numbered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ids, "PARTITION_ROWS", 50)
    numbered = dense_ids(spark.range(5000).withColumn("k", F.pmod(F.xxhash64("id"), F.lit(7))), ["k", "id"], "n")
    assert len(numbered.inputFiles()) > 50
    rows = numbered.orderBy("k", "id").collect()
    assert [r.n for r in rows] == list(range(5000))


def test_copies_are_removed_where_rows_are_numbered(spark):
    rows = spark.range(600).select((F.col("id") % 200).alias("k"), (F.col("id") % 200).cast("string").alias("text"))
    numbered = dense_ids(rows, ["k"], "n", num_partitions=5, distinct=True).collect()
    assert sorted((r.n, r.k, r.text) for r in numbered) == [(k, k, str(k)) for k in range(200)]
