"""Keys, dependencies, links and repairs against trying everything on small made-up tables."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarmac.operators import discovery, repair


def made_up_rows(seed, n=40):
    chance = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b = chance.choice([None, "x", "X", "x "]), chance.randint(0, 4)
        rows.append((a, b, chance.choice([None, b % 2]), f"{a}{b}" if b else None, 7, chance.randint(0, 9)))
    return rows + rows[:3]


NAMES = ["b", "a", "row", "test", "value", "c0"]  # names that the search uses too


def smallest(holds, columns):
    found = []
    for size in range(len(columns) + 1):
        found += [own for own in combinations(columns, size) if not any(set(x) <= set(own) for x in found) and holds(own)]
    return found


@pytest.mark.parametrize("seed, first_rows", [(1, 20_000), (2, 3), (3, 1)])
def test_minimal_sets_equal_trying_all(spark, monkeypatch, seed, first_rows):
    monkeypatch.setattr(discovery, "FIRST_ROWS", first_rows)
    rows = made_up_rows(seed)
    df = spark.createDataFrame(rows, "b string, a int, row int, test string, value int, c0 int")
    place = {c: k for k, c in enumerate(NAMES)}
    part = lambda row, own: tuple(row[place[c]] for c in own)
    count = lambda own: len({part(r, own) for r in rows})
    keys = smallest(lambda own: count(own) == count(NAMES), sorted(NAMES))
    assert {tuple(r.key_columns): r.has_null for r in discovery.minimal_keys(df).collect()} == {
        own: any(v is None for r in rows for v in part(r, own)) for own in keys
    }
    if seed < 3:
        expected = {(own, c) for c in NAMES for own in smallest(lambda own, c=c: count(own) == count((*own, c)), sorted(set(NAMES) - {c}))}
        assert {(tuple(r.lhs), r.rhs) for r in discovery.minimal_dependencies(df).collect()} == expected


def test_one_row_needs_no_key(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a int, b int")
    for own in (df, df.limit(0)):
        assert [tuple(r) for r in discovery.minimal_keys(own).collect()] == [([], False)]


def test_links_between_tables(spark):
    people = spark.createDataFrame([(1, "a", 5), (2, "A", 5), (3, None, None)], "id int, name string, team int")
    teams = spark.createDataFrame([(5, "a"), (6, "b"), (7, "A")], "team int, title string")
    longer = spark.createDataFrame([(5,), (6,), (7,)], "team long")
    found = {tuple(r) for r in discovery.table_links({"people": people, "teams": teams, "longer": longer}).collect()}
    assert found == {("people", "team", "teams", "team", 1, 1 / 3), ("people", "name", "teams", "title", 2, 2 / 3)}


def test_links_between_tables_of_many_columns(spark):
    wide = spark.createDataFrame([tuple(range(k, k + 70)) for k in (0, 100)], ", ".join(f"c{k} int" for k in range(70)))
    keys = spark.createDataFrame([(0,), (100,), (69,), (169,)], "id int")
    found = {tuple(r) for r in discovery.table_links({"wide": wide, "keys": keys}).collect()}
    assert found == {("wide", "c0", "keys", "id", 2, 0.5), ("wide", "c69", "keys", "id", 2, 0.5)}


@pytest.mark.parametrize("seed", range(4))
def test_few_rows_are_set_aside(spark, seed):
    """Every conflict is gone, free rows stay, and at most twice the least number of rows go."""
    chance = random.Random(seed)
    rows = [(k, chance.choice([None, 1, 2, 3]), chance.choice("abbbb"), chance.choice([None, 1, 2, 3, 4, 5]), chance.choice([None, 8, 8, 8])) for k in range(16)]
    df = spark.createDataFrame(rows, "k int, x int, y string, place int, block int")
    judged = repair.set_aside(df, [(["x"], ["y"]), (["place"], ["block"])], ["k"])
    assert judged.columns == [*df.columns, "aside"]
    gone = {r.k for r in judged.collect() if r.aside}
    conflicts = {(a[0], b[0]) for a, b in combinations(rows, 2) if (a[1] == b[1] and a[2] != b[2]) or (a[3] == b[3] and a[4] != b[4])}
    assert judged.count() == len(rows) and all(a in gone or b in gone for a, b in conflicts)
    assert gone <= {k for pair in conflicts for k in pair}
    least = next(n for n in range(17) if any(all(a in own or b in own for a, b in conflicts) for own in map(set, combinations(range(16), n))))
    assert len(gone) <= 2 * least


def test_rows_are_sent_once_for_many_sets():
    """Sets that share a column with many values are tested together; only the others are grouped one by one."""
    rows = 1000
    sample = np.array([[k, k % 7, k % 5, k % 3, 0, 0] for k in range(rows)])
    sets = {1 | own: [5] for own in range(0, 32, 2)}
    assert discovery._dealing_columns(sets | {16: [5]}, sample, rows * 10_000) == {1: sets, 0: {16: [5]}}


def test_a_task_may_hold_no_rows_that_agree():
    """Rows without a partner are left out; a longer set then has none to look at."""
    rows = pa.RecordBatch.from_pydict({f"c{k}": [1, 2, 3] for k in range(3)})
    (found,) = discovery._failing({0b011: [2]}, 0b001)([rows])
    assert found.num_rows == 0


def test_a_search_reads_small_parts_first():
    assert discovery._parts(50_000) == [1]
    assert discovery._parts(772_680) == [7, 1]
    assert discovery._parts(46_000_000) == [460, 46, 4, 1]


def test_parts_and_frequent_values(spark, monkeypatch):
    """Nothing changes when only a part of the groups is tested first and frequent values rule columns out."""
    rows = made_up_rows(5, 200)
    df = spark.createDataFrame(rows, "b string, a int, row int, test string, value int, c0 int")
    search = lambda: [sorted(map(tuple, own(df).collect())) for own in (discovery.minimal_keys, discovery.minimal_dependencies)]
    whole = search()
    monkeypatch.setattr(discovery, "GROUP_ROWS", 60)
    monkeypatch.setattr(discovery, "LEAST_SETS", 1)
    monkeypatch.setattr(discovery, "FIRST_ROWS", 20)
    assert search() == whole


def test_rows_without_conflicts_are_judged_where_they_are(spark):
    rows = spark.range(200).selectExpr("id k", "cast(id % 50 as string) x", "if(id = 7, 'other', concat('y', id % 50)) y")
    judged = repair.set_aside(rows, [(["x"], ["y"])], ["k"])
    assert "hashpartitioning" not in judged._jdf.queryExecution().executedPlan().toString()
    assert [r.k for r in judged.where("aside").collect()] == [7]
    assert judged.count() == 200
