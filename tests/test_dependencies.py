"""Key and dependency checks against brute force over the collected rows."""

import itertools
import os
from collections import defaultdict

import pytest

from tarmac.operators import dependencies as deps
from tarmac.operators.joins import join_spreading_nulls
from tarmac.plans import normalization
from tarmac.sources.datasets import LEGACY_MANIFEST, read_table


def determines(rows, lhs, rhs):
    seen = {}
    for r in rows:
        k = tuple(r[c] for c in lhs)
        if seen.setdefault(k, r[rhs]) != r[rhs]:
            return False
    return True


def violating_groups(rows, lhs, rhs):
    values = defaultdict(set)
    for r in rows:
        values[tuple(r[c] for c in lhs)].add(r[rhs])
    return sum(1 for v in values.values() if len(v) > 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def manifest(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    df = read_table(spark, path, LEGACY_MANIFEST)
    return path, df, [r.asDict() for r in df.collect()]


def test_fd_discovery(spark, manifest):
    path, df, rows = manifest
    got = {(r.lhs, r.rhs) for r in normalization.fd_discovery(spark, path).collect()}
    expected = {(a, b) for a, b in itertools.permutations(df.columns, 2) if determines(rows, [a], b)}
    assert got == expected


def test_attribute_closure(spark, manifest):
    path, df, rows = manifest
    got = {r.attr: r.determined for r in normalization.attribute_closure(spark, path).collect()}
    assert got == {c: determines(rows, ["PassengerID"], c) for c in df.columns if c != "PassengerID"}


def test_validate_dependencies(spark, manifest):
    path, df, rows = manifest
    for r in normalization.validate_dependencies(spark, path).collect():
        lhs = list(r.lhs)
        assert r.violating_groups == violating_groups(rows, lhs, r.attr)
        assert r.holds == (r.violating_groups == 0)
        pairs = {tuple(x[c] for c in lhs) + (x[r.attr],) for x in rows}
        assert r.redundant_rows == len(rows) - len(pairs)


def test_approx_fd_strength_within_five_percent(spark, manifest):
    path, df, rows = manifest
    for r in normalization.approx_fd_strength(spark, path).collect():
        decl = next(d for d in normalization.validate_dependencies(spark, path).collect() if d.decl_id == r.decl_id)
        lhs = list(decl.lhs)
        exact_lhs = len({tuple(x[c] for c in lhs) for x in rows})
        exact_pairs = len({tuple(x[c] for c in lhs) + (x[r.attr],) for x in rows})
        assert abs(r.est_lhs_values - exact_lhs) <= 0.05 * exact_lhs
        assert abs(r.est_pairs - exact_pairs) <= 0.05 * exact_pairs


def test_superkey_and_closure(spark, manifest):
    path, df, rows = manifest
    decls = normalization.Declarations.load(read_table(spark, path, "fd_declarations"), LEGACY_MANIFEST)
    unique = {r.decl_id: r.unique_in_data for r in normalization.superkey_check(spark, path).collect()}
    for d in decls.all:
        keys = [tuple(x[c] for c in d.lhs) for x in rows]
        assert unique[d.decl_id] == (len(set(keys)) == len(keys))
    closures = {r.decl_id: list(r.closure) for r in normalization.declared_closure(spark, path).collect()}
    for d in decls.all:
        closure = set(d.lhs)
        while True:
            grown = closure.union(*[set(f.rhs) for f in decls.fds if set(f.lhs) <= closure])
            if grown == closure:
                break
            closure = grown
        assert closures[d.decl_id] == sorted(closure)


def test_checks_on_made_up_table(spark):
    df = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "y"), (2, None, "z"), (2, None, "z"), (None, "b", "w"), (None, "c", "w")],
        "k int, v string, w string",
    )
    stats = {r.attr: r for r in deps.dependency_stats(df, ["k"], ["v", "w"]).collect()}
    assert stats["v"].holds is False and stats["v"].violating_groups == 1
    assert stats["w"].holds is False and stats["w"].violating_groups == 1
    assert {tuple(r) for r in deps.violations(df, ["k"], ["v", "w"]).collect()} == {("v", False, 1), ("w", False, 1)}
    assert {r.k for r in deps.null_key_rows(df, ["k"]).collect()} == {None}
    dup = {r.k: r.n for r in deps.duplicate_keys(df, ["k"]).collect()}
    assert dup == {1: 2, 2: 2, None: 2}


def test_shape_of_a_made_up_table(spark):
    df = spark.createDataFrame([(1, ["a"]), (1, ["a"]), (2, None)], "k int, v array<string>")
    assert [tuple(r) for r in deps.profile(df).collect()] == [("k", "int", 3, 2), ("v", "array<string>", 3, 2)]
    assert [tuple(r) for r in deps.non_atomic_columns({"t": df, "plain": df.select("k")}).collect()] == [("t", "v", 2)]


def test_null_keys_keep_their_rows_in_a_join(spark):
    facts = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (3, "c")], "k int, v string")
    names = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    got = join_spreading_nulls(facts, names, ["k"])
    assert got.columns == ["k", "v", "name"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [(1, "a", "one"), (None, "b", None), (None, "b", None), (3, "c", None)]))
