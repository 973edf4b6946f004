"""Keyed row edits against applying the edits one at a time."""

import random

import pytest

from tarmac.operators import edits


def replay(table, batch):
    state = dict(table)
    rejected = []
    for edit_id, op, key, seat in sorted(batch):
        if op.lower() == "insert":
            if key is None or key in state:
                rejected.append(edit_id)
            else:
                state[key] = seat
        elif op.lower() == "delete":
            state.pop(key, None)
    return state, rejected


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_batch_merge_equals_sequential(spark, seed):
    rng = random.Random(seed)
    table = {str(i): f"E{i}" for i in range(8)}
    keys = [str(i) for i in range(12)] + ["E1", None]
    batch = [
        (i, rng.choice(["insert", "INSERT", "delete", "Delete"]), rng.choice(keys), f"S{i}") for i in range(40)
    ]
    base = spark.createDataFrame(sorted(table.items()), "res_ID string, seat_num string")
    clerk = spark.createDataFrame(batch, "edit_id long, op string, res_ID string, seat_num string")
    result, rejected = edits.apply_edits(base, clerk, "res_ID", ["seat_num"])
    expected, expected_rejected = replay(table, batch)
    assert {r.res_ID: r.seat_num for r in result.collect()} == expected
    assert result.count() == len(expected)
    assert sorted(r.edit_id for r in rejected.collect()) == sorted(expected_rejected)


def test_insert_guard_and_delete(spark):
    base = spark.createDataFrame([("1", "E1"), ("2", "E2")], "res_ID string, seat_num string")
    rows = spark.createDataFrame([("2", "B9"), (None, "B8"), ("E1", "EX")], "res_ID string, seat_num string")
    table, rejected = edits.insert_rows(base, rows, "res_ID")
    assert sorted(map(tuple, table.collect()), key=str) == sorted([("1", "E1"), ("2", "E2"), ("E1", "EX")], key=str)
    assert sorted((r.res_ID, r.reason) for r in rejected.collect() if r.res_ID) == [("2", "duplicate_key")]
    from pyspark.sql import functions as F

    back = edits.delete_rows(table, F.col("res_ID") == "E1")
    assert sorted(map(tuple, back.collect())) == [("1", "E1"), ("2", "E2")]
