"""Finding keys, dependencies and links between tables in the data.

**Minimal dependencies and keys.** Two rows that agree on some columns and
differ in another show that the columns do not determine it. From all such
counterexamples known so far follow the smallest column sets that they leave
possible. All of these are tested together; each set that fails is a new
counterexample, and the search goes on with the sets it leaves. What passes is
minimal, because every smaller set has a counterexample. A key is a set that
determines the whole row.

Rows that agree on a set agree on each of its columns. So the rows are dealt out
by a few columns with many values, and every task tests all the sets that hold
its column, and the larger ones that take the place of a set that fails: a row is
sent once for a column, not once for a set. Sets without such a column are grouped
one by one. A few thousand rows give the first
counterexamples and a part of the groups gives most others, so that few passes
read the whole table.

**Links.** Every value is grouped once with the columns it occurs in. A column
refers to another one if all its values occur there.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are searched for counterexamples before the first pass.
FIRST_ROWS = 20_000
#: Rows that agree on a column by which rows are dealt out, at most; a task holds them together.
GROUP_ROWS = 1_000_000
#: Rows for one task, on average.
TASK_ROWS = 250_000
#: A column must serve so many sets that dealing out whole rows by it sends less than grouping each set.
LEAST_SETS = 4
#: Columns whose places fit one whole number.
_WORD = 62
_TESTS = "array<struct<test:int,own:array<int>,targets:array<int>>>"

#: Sets of columns, as bits, with the numbers of the columns that each may determine.
Tests = dict[int, list[int]]


def _codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """A 64-bit hash for each column: equal for equal values, with NULL as a value of its own."""
    return df.select(*[F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`")).alias(f"c{k}") for k, c in enumerate(columns)])


def _agreement(same: np.ndarray) -> int:
    return int.from_bytes(np.packbits(same, bitorder="little").tobytes(), "little")


def _agreements(rows: np.ndarray) -> set[int]:
    """On which columns (as bits) pairs of rows agree. Rows that share a value in some column are paired."""
    found: set[bytes] = set()
    for k in range(rows.shape[1]):
        for turn in range(1, rows.shape[1], 3):
            order = np.lexsort((*np.roll(rows, turn, axis=1).T, rows[:, k]))
            found |= set(map(bytes, np.packbits(rows[order[1:]] == rows[order[:-1]], axis=1, bitorder="little")))
    return {int.from_bytes(own, "little") for own in found}


def _without_subsets(sets: Iterable[int]) -> list[int]:
    """Only the largest of the sets."""
    kept: list[int] = []
    for own in sorted(set(sets), key=lambda s: -s.bit_count()):
        if not any(own & other == own for other in kept):
            kept.append(own)
    return kept


def smallest_left(refuted: Iterable[int], columns: int, start: int = 0) -> set[int]:
    """The smallest sets of columns (bits of ``columns``) that hold all of ``start`` and lie in no refuted set."""
    left = {start}
    for bad in _without_subsets(refuted):
        inside = {own for own in left if own & bad == own}
        left -= inside
        free = [1 << k for k in range(columns.bit_length()) if columns & ~bad & (1 << k)]
        for own in sorted({own | b for own in inside for b in free}, key=int.bit_count):
            if not any(other & own == other for other in left):
                left.add(own)
    return left


def _bits(own: int) -> list[int]:
    return [k for k in range(own.bit_length()) if own >> k & 1]


def _failing(tests: Tests, dealt_by: int, seen: Iterable[int] = ()):
    """A task's work: on which columns two of its rows agree that show that a test fails.

    Where one fails, the task goes on with the larger sets that are left, for it holds all rows that agree on them.
    """

    def split(rows: np.ndarray, group: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of each group by their code, without those that are alone with it."""
        own = group * len(codes) + codes[rows]
        order = np.argsort(own)
        own = own[order]
        new = np.ones(len(own) + 1, bool)  # with the end, as no row may be left
        new[1:-1] = own[1:] != own[:-1]
        kept = ~(new[:-1] & new[1:])
        return rows[order][kept], np.cumsum(new[:-1])[kept]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        distinct = [np.unique(c.to_numpy(), return_inverse=True) for c in table.columns]
        codes = np.stack([own.astype(np.int32) for _, own in distinct])
        # columns with many values first, which leave few rows for the next ones
        turn = sorted(range(len(codes)), key=lambda k: (not dealt_by >> k & 1, -len(distinct[k][0])))
        everyone = [(np.arange(table.num_rows), np.zeros(table.num_rows, np.int64))]
        found: set[int] = set()
        todo, begun = tests, {(own, t) for own in tests for t in tests[own]}
        while todo:
            failed = []
            path: list[int] = []
            left = list(everyone)
            for place, own in sorted(([n for n, k in enumerate(turn) if own >> k & 1], own) for own in todo):
                shared = next((n for n, (a, b) in enumerate(zip(path, place)) if a != b), min(len(path), len(place)))
                del left[shared + 1 :]
                for n in place[shared:]:
                    left.append(split(*left[-1], codes[turn[n]]))
                path = place
                rows, group = left[-1]
                together = np.flatnonzero(group[1:] == group[:-1])
                x, y = rows[together], rows[together + 1]
                for target in todo[own]:
                    differ = codes[target, x] != codes[target, y] if target < len(codes) else (codes[:, x] != codes[:, y]).any(axis=0)
                    if differ.any():
                        same = np.packbits(codes[:, x[differ]] == codes[:, y[differ]], axis=0, bitorder="little")
                        found |= {int.from_bytes(bytes(c), "little") for c in np.unique(same, axis=1).T}
                        failed.append((own, target))
            known, todo = found.union(seen), {}
            for own, t in failed:
                refuted = {same for same in known if own & same == own and not same >> t & 1}
                for larger in smallest_left(refuted, (1 << len(codes)) - 1 & ~(1 << t), own):
                    if (larger, t) not in begun:
                        begun.add((larger, t))
                        todo.setdefault(larger, []).append(t)
        size = (len(codes) + 7) // 8
        yield pa.RecordBatch.from_pydict({"same": pa.array([own.to_bytes(size, "little") for own in found], pa.binary())})

    return work


def _dealt_out(codes: DataFrame, tests: Tests, dealt_by: int, seen: set[int], rows: int, part: int) -> DataFrame:
    """Agreements that show failing tests, all of which hold the columns ``dealt_by``."""
    key = [F.col(f"c{k}") for k in _bits(dealt_by)]
    tasks = max(codes.sparkSession.sparkContext.defaultParallelism, rows // part // TASK_ROWS)
    some = codes.where(F.pmod(F.xxhash64(F.lit(part), *key), F.lit(part)) == 0) if part > 1 else codes
    return some.repartition(tasks, *key).mapInArrow(_failing(tests, dealt_by, seen), "same binary")


def _grouped(codes: DataFrame, tests: Tests, part: int) -> set[int]:
    """On which columns two rows agree that show a failing test, for every set that has one."""
    sets = list(tests)
    every = range(len(codes.columns))
    hashed = codes.select(F.array(*codes.columns).alias("row"))

    def tested(numbers: Iterable[int], *keep: str) -> DataFrame:
        targets = lambda own: list(every) if len(every) in tests[own] else tests[own]
        wanted = F.from_json(F.lit(json.dumps([{"test": n, "own": _bits(sets[n]), "targets": targets(sets[n])} for n in numbers])), _TESTS)
        code = lambda seed, places: F.xxhash64(F.lit(seed), F.transform(places, lambda k: F.get("row", k)))
        row = lambda t: F.struct(t["test"].alias("test"), code(0, t["own"]).alias("a"), code(1, t["own"]).alias("b"), code(0, t["targets"]).alias("value"))
        return hashed.select(*keep, F.inline(F.transform(wanted, row))).where(F.pmod("a", F.lit(part)) == 0)

    groups = tested(range(len(sets))).groupBy("test", "a", "b").agg((F.min("value") != F.max("value")).alias("differ"))
    failed = groups.where("differ").groupBy("test").agg(F.min(F.struct("a", "b")).alias("key")).collect()
    if not failed:
        return set()
    # one failing group for each set: two of its rows that differ
    keys = codes.sparkSession.createDataFrame([(r.test, r.key.a, r.key.b) for r in failed], "test int, a long, b long")
    pairs = tested([r.test for r in failed], "row").join(F.broadcast(keys), ["test", "a", "b"]).groupBy("test")
    found = pairs.agg(F.min_by("row", "value").alias("x"), F.max_by("row", "value").alias("y"))
    return {_agreement(np.array(r.x) == np.array(r.y)) for r in found.collect()}


def _dealing_columns(tests: Tests, sample: np.ndarray, rows: int) -> dict[int, Tests]:
    """The tests by one or two columns that they share and by which rows can be dealt out; the rest under 0."""

    def fits(own: int) -> bool:
        counts = np.unique(sample[:, _bits(own)], axis=0, return_counts=True)[1]
        return counts.max(initial=0) * rows <= GROUP_ROWS * len(sample)

    columns = [1 << k for k in range(sample.shape[1])]
    single = [c for c in columns if fits(c)]
    usable = single + [a | b for a, b in combinations([c for c in columns if c not in single], 2) if fits(a | b)]
    left, dealt = dict(tests), {}
    while left and usable:
        best = max(usable, key=lambda c: sum(own & c == c for own in left))
        served = {own: left[own] for own in left if own & best == best}
        if len(served) < LEAST_SETS:
            break
        dealt[best] = served
        left = {own: targets for own, targets in left.items() if own not in served}
    return dealt | ({0: left} if left else {})


def _counterexamples(codes: DataFrame, tests: Tests, seen: set[int], sample: np.ndarray, rows: int, part: int) -> tuple[set[int], set[int]]:
    """On which columns two rows agree that show failing tests, in one of ``part`` parts of the groups. Empty if none fails.

    Also the sets that may fail for more columns than is shown. For all others, larger sets need no test either.
    """
    dealt = _dealing_columns(tests, sample, rows)
    grouped = dealt.pop(0, {})
    found = _grouped(codes, grouped, part) if grouped else set()
    unsure = {own for own in grouped if any(own & same == own for same in found)}
    if dealt:
        shown = reduce(DataFrame.union, [_dealt_out(codes, own, by, seen, rows, part) for by, own in dealt.items()])
        found |= {int.from_bytes(r.same, "little") for r in shown.distinct().collect()}
    return found, unsure


def _parts(rows: int) -> list[int]:
    """Into how many parts the groups are split for one search after the other: each reads ten times more, the last one all."""
    parts, part = [], 10 * rows // GROUP_ROWS
    while part > 1:
        parts.append(part)
        part //= 10
    return [*parts, 1]


def _minimal_sets(df: DataFrame, columns: list[str], whole_rows: bool) -> dict[int, list[list[str]]]:
    """For each column's number, or for the whole row's, the minimal sets of other columns that determine it."""
    codes = _codes(df, columns)
    matrix = lambda some: np.array(some.collect(), np.int64).reshape(-1, len(columns))
    rows = df.count()
    sample = matrix(codes.sample(min(1.0, FIRST_ROWS / max(rows, 1)), seed=0))
    everything = (1 << len(columns)) - 1
    seen = _agreements(matrix(codes.limit(FIRST_ROWS))) - {everything}
    targets = [len(columns)] if whole_rows else range(len(columns))
    for part in _parts(rows):
        settled: dict[int, set[int]] = {t: set() for t in targets}
        while True:
            # two rows that agree on these columns differ in all others
            found = {t: smallest_left({own for own in seen if not own >> t & 1}, everything & ~(1 << t)) for t in targets}
            tests: Tests = {}
            for own, t in sorted((own, t) for t, sets in found.items() for own in sets):
                if not any(own & smaller == smaller for smaller in settled[t]):
                    tests.setdefault(own, []).append(t)
            shown, unsure = _counterexamples(codes, tests, seen, sample, rows, part) if tests else (set(), set())
            if not shown:
                break
            seen |= shown  # which leaves out the tests that failed
            for own, t in [(own, t) for own, some in tests.items() if own not in unsure for t in some]:
                settled[t].add(own)
    return {t: [[columns[k] for k in _bits(own)] for own in sets] for t, sets in found.items()}


def minimal_dependencies(df: DataFrame) -> DataFrame:
    """Every minimal set ``lhs`` of columns that determines another column ``rhs``.

    NULL is a value equal to itself; repeated rows change nothing. A column with one value has the empty lhs. Each
    column's values are compared by 64-bit hashes, which are unique for numbers and times. The number of sets can grow
    quickly with the number of columns. ``df`` is read once in each pass.
    """
    columns = sorted(df.columns)
    found = [(lhs, columns[rhs]) for rhs, sets in _minimal_sets(df, columns, False).items() for lhs in sets]
    return df.sparkSession.createDataFrame(found, "lhs array<string>, rhs string")


def minimal_keys(df: DataFrame) -> DataFrame:
    """Every minimal set of columns on which no two different rows agree, and whether one of them has a NULL."""
    (keys,) = _minimal_sets(df, sorted(df.columns), True).values()
    nulls = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{k}") for k, c in enumerate(df.columns)]).first()
    with_null = {c for c, n in zip(df.columns, nulls) if n}
    return df.sparkSession.createDataFrame([(key, not with_null.isdisjoint(key)) for key in keys], "key_columns array<string>, has_null boolean")


def table_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Pairs of columns in two tables where every value of the first occurs in the second, which is unique.

    Columns must have the same type. ``coverage`` is the share of the second table's rows that are referred to.
    """
    places = [(name, c, kind) for name, df in tables.items() for c, kind in df.dtypes]
    kinds = sorted({kind for _, _, kind in places})
    words = [f"in{k}" for k in range(0, len(places), _WORD)]
    # a column's place in sets of columns, which are kept as bits of whole numbers
    bits = {place[:2]: [F.lit(1 << n - k if 0 <= n - k < _WORD else 0).cast("long") for k in range(0, len(places), _WORD)] for n, place in enumerate(places)}

    def column(table: str, c: str, kind: str) -> Column:
        own = [bit.alias(word) for bit, word in zip(bits[table, c], words)]
        return F.struct(F.lit(kinds.index(kind)).alias("kind"), F.col(f"`{c}`").cast("string").alias("value"), *own)

    parts = [df.select(F.inline(F.array(*[column(name, c, kind) for c, kind in df.dtypes]))) for name, df in tables.items()]
    values = reduce(DataFrame.unionByName, parts).where("value is not null")
    sets = values.groupBy("kind", "value").agg(*[F.bit_or(word).alias(word) for word in words]).groupBy(*words).count()
    held = lambda place: reduce(or_, [F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(words, bits[place])])
    own = F.array(*[F.when(held((table, c)), F.struct(F.lit(table).alias("table"), F.lit(c).alias("name"))) for table, c, _ in places])
    together = sets.select("count", F.array_compact(own).alias("places")).checkpoint()  # one row for each set of columns that share values
    pairs = together.select("count", "places", F.explode("places").alias("own")).select("count", "own", F.explode("places").alias("key"))
    shared = pairs.groupBy("own", "key").agg(F.sum("count").alias("n"))
    sizes = shared.where("own = key").select("own", F.col("n").alias("n_values"))
    rows = reduce(DataFrame.unionByName, [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("key_table"), "rows") for name, df in tables.items()])
    unique = sizes.join(rows, F.col("own.table") == F.col("key_table")).where("n_values = rows").select(F.col("own").alias("key"), "rows")
    links = shared.where("own.table != key.table").join(sizes, "own").where("n = n_values").join(unique, "key")
    return links.select(
        F.col("own.table").alias("table_name"), F.col("own.name").alias("column_name"), F.col("key.table").alias("key_table"), F.col("key.name").alias("key_column"),
        "n_values", (F.col("n_values") / F.col("rows")).alias("coverage"),
    )
