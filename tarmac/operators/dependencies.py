"""Keys, functional dependencies and normal forms, measured on the data.

Every check works on any DataFrame. NULL counts as a value equal to itself
and repeated rows count, which is what grouping does natively. Declarations
(keys and dependencies) are plain arguments: small metadata that shapes the
plan, never data that passes through the driver.

Plans:

* whether ``X -> a`` holds: group by X and compare ``min`` and ``max`` of
  ``struct(a)`` (wrapping in a struct makes NULL a comparable value); no
  distinct count is needed, and the grouping combines map-side;
* distinct (X, a) combinations: a distinct aggregate per group, which Spark
  plans as two partial aggregations, so a hot X value never reaches one task
  with all its rows;
* one job per determinant tests all of its dependents together.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


#: Rows searched for counterexamples before all rows are grouped; they change no result.
COUNTEREXAMPLE_ROWS = 20_000


@dataclass(frozen=True)
class Dependency:
    """A functional dependency ``lhs -> rhs`` (or a key, with empty ``rhs``)."""

    decl_id: int
    lhs: tuple[str, ...]
    rhs: tuple[str, ...] = field(default_factory=tuple)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _c(name: str) -> Column:
    return F.col(_quote(name))


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def is_complex(dtype) -> bool:
    return isinstance(dtype, (ArrayType, MapType, StructType))


# --- shape and first normal form -------------------------------------------------


def profile(df: DataFrame) -> DataFrame:
    """One row per column: column, type, n_rows (repeats counted), n_columns."""
    fields = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type")) for f in df.schema.fields]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.explode(F.array(*fields)).alias("f"), "n_rows"
    ).select("f.column", "f.type", "n_rows", F.lit(len(df.columns)).alias("n_columns"))


def any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [_c(k).isNull() for k in columns])


def null_key_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any key column."""
    return df.filter(any_null(key))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values (NULL a value) found in two or more rows, with their count n."""
    return (
        df.groupBy(*[_c(k) for k in key])
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def non_atomic_columns(tables: dict[str, DataFrame]) -> DataFrame | None:
    """Per table, the array, map and struct columns with their non-NULL count n."""
    parts = []
    for name, df in tables.items():
        complex_cols = [f.name for f in df.schema.fields if is_complex(f.dataType)]
        if not complex_cols:
            continue
        counts = df.agg(*[F.count(_c(c)).alias(f"n{i}") for i, c in enumerate(complex_cols)])
        rows = F.array(
            *[
                F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"))
                for i, c in enumerate(complex_cols)
            ]
        )
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    return _union_all(parts) if parts else None


NULL_KEY_REASON = "Primary key has null values."
DUPLICATE_KEY_REASON = "Found duplicate values in keys."
NON_ATOMIC_REASON = "Non-regular values found."


def check_1nf(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ok, the first failing reason, n_null_key_rows, n_duplicate_rows.

    All counts come from one aggregation; the reasons keep their precedence
    (NULL keys, then duplicate keys, then non-atomic columns).
    """
    non_atomic = any(is_complex(f.dataType) for f in df.schema.fields)
    stats = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(any_null(key), 1).otherwise(0)).alias("n_null"),
        F.count_distinct(F.struct(*[_c(k) for k in key])).alias("n_keys"),
    )
    n_null = F.coalesce(F.col("n_null"), F.lit(0)).cast("long")
    n_dup = (F.col("n_rows") - F.col("n_keys")).cast("long")
    reason = (
        F.when(n_null > 0, F.lit(NULL_KEY_REASON))
        .when(n_dup > 0, F.lit(DUPLICATE_KEY_REASON))
        .when(F.lit(non_atomic), F.lit(NON_ATOMIC_REASON))
    )
    return stats.select(
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        n_null.alias("n_null_key_rows"),
        n_dup.alias("n_duplicate_rows"),
    )


# --- dependencies on the data ------------------------------------------------------


def dependency_stats(df: DataFrame, lhs: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """For ``lhs -> a`` and every a in attrs: attr, holds, violating_groups, redundant_rows."""
    attrs = list(attrs)
    per_group = df.groupBy(*[_c(c) for c in lhs]).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_distinct(F.struct(_c(a))).alias(f"__d{i}") for i, a in enumerate(attrs)],
    )
    totals = per_group.agg(
        F.sum("__rows").alias("__n"),
        *[F.sum(F.when(F.col(f"__d{i}") > 1, 1).otherwise(0)).alias(f"__v{i}") for i in range(len(attrs))],
        *[F.sum(f"__d{i}").alias(f"__s{i}") for i in range(len(attrs))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("attr"),
                F.coalesce(F.col(f"__v{i}"), F.lit(0)).cast("long").alias("violating_groups"),
                (F.coalesce(F.col("__n"), F.lit(0)) - F.coalesce(F.col(f"__s{i}"), F.lit(0))).cast("long").alias("redundant_rows"),
            )
            for i, a in enumerate(attrs)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select(
        "r.attr", (F.col("r.violating_groups") == 0).alias("holds"), "r.violating_groups", "r.redundant_rows"
    )


def _differs_by_hash(a: str) -> Column:
    """True when a group surely holds two different values of ``a`` (NULL being a value).

    Different 64-bit hashes mean different values, and a group with both NULL
    and non-NULL rows differs too. The aggregates are fixed-width longs, so the
    grouping stays hash-based and ships eight bytes per column.
    """
    h = F.xxhash64(_c(a))
    n = F.count(_c(a))
    return (F.min(h) != F.max(h)) | ((n > 0) & (n < F.count(F.lit(1))))


def _differs_exactly(a: str) -> Column:
    """True when a group holds two different values of ``a``, compared exactly."""
    return F.min(F.struct(_c(a))) != F.max(F.struct(_c(a)))


def violations(df: DataFrame, lhs: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """For ``lhs -> a`` and every a in attrs: attr, holds and violating_groups.

    Comparing each group's least and greatest value takes one grouping;
    the distinct counts of ``dependency_stats`` would copy each row per column.
    """
    attrs = list(attrs)
    per_group = df.groupBy(*[_c(c) for c in lhs]).agg(*[_differs_exactly(a).alias(f"__x{i}") for i, a in enumerate(attrs)])
    totals = per_group.agg(*[F.count_if(f"__x{i}").alias(f"__v{i}") for i in range(len(attrs))])
    rows = F.array(*[F.struct(F.lit(a).alias("attr"), F.col(f"__v{i}").alias("violating_groups")) for i, a in enumerate(attrs)])
    return totals.select(F.explode(rows).alias("r")).select(
        "r.attr", (F.col("r.violating_groups") == 0).alias("holds"), "r.violating_groups"
    )


def _determined(df: DataFrame, lhs: Sequence[str], attrs: Sequence[str], differs) -> DataFrame:
    attrs = list(attrs)
    per_group = df.groupBy(*[_c(c) for c in lhs]).agg(
        *[differs(a).alias(f"__x{i}") for i, a in enumerate(attrs)]
    )
    verdict = per_group.agg(*[F.max(F.col(f"__x{i}").cast("int")).alias(f"__m{i}") for i in range(len(attrs))])
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("attr"), (F.coalesce(F.col(f"__m{i}"), F.lit(0)) == 0).alias("determined"))
            for i, a in enumerate(attrs)
        ]
    )
    return verdict.select(F.explode(rows).alias("r")).select("r.attr", "r.determined")


def determined_columns(df: DataFrame, lhs: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """For every a in attrs: attr and determined (no two rows agree on lhs and differ on a).

    NULL counts as a value equal to itself and repeated rows count.
    """
    return _determined(df, lhs, attrs, _differs_exactly)


Pairs = dict[tuple[str, ...], list[str]]


def _pairs_of(df: DataFrame, pairs: Pairs, differs) -> DataFrame | None:
    """lhs and attr of the pairs in which no group of ``df`` differs."""
    parts = [
        _determined(df, lhs, attrs, differs).filter("determined").select(F.array(*[F.lit(c) for c in lhs]).alias("lhs"), "attr")
        for lhs, attrs in pairs.items()
        if attrs
    ]
    return _union_all(parts) if parts else None


def _left(found: DataFrame | None) -> Pairs:
    """Pairs of column names, which shape the next pass."""
    pairs: Pairs = {}
    for r in found.collect() if found is not None else []:
        pairs.setdefault(tuple(r.lhs), []).append(r.attr)
    return pairs


def _value_codes(rows: pa.Table) -> dict[str, np.ndarray]:
    """Each column's values as numbers, equal for equal values and NULLs.

    Nested and floating-point columns are left out: Spark has its own idea of
    when their values are equal.
    """
    plain = [f.name for f in rows.schema if not pa.types.is_nested(f.type) and not pa.types.is_floating(f.type)]
    encoded = {c: rows.column(c).combine_chunks().dictionary_encode(null_encoding="encode") for c in plain}
    return {c: x.indices.to_numpy().astype(np.int64) for c, x in encoded.items() if len(x)}


def _without_counterexample(codes: dict[str, np.ndarray], lhs: Sequence[str], attrs: Sequence[str]) -> list[str]:
    """The attrs on which no two of the rows differ that agree on lhs."""
    if not set(lhs) <= set(codes):
        return list(attrs)
    groups, key = np.unique(np.stack([codes[c] for c in lhs]), axis=1, return_inverse=True)
    key = key.reshape(-1) * len(key)
    return [a for a in attrs if a not in codes or len(np.unique(key + codes[a])) == groups.shape[1]]


def determined_pairs(df: DataFrame, lhs_columns: Sequence[Sequence[str]], attrs_of) -> DataFrame:
    """Every (lhs, attr) with attr in ``attrs_of(lhs)`` that lhs determines in the data.

    Two rows that differ rule a pair out for certain, wherever they are found.
    So the first ``COUNTEREXAMPLE_ROWS`` rows are tried first, which rules out
    most pairs without a scan. All rows are then grouped for the pairs left, by
    hashes, and the few that still hold are checked on the values themselves.
    """
    codes = _value_codes(df.limit(COUNTEREXAMPLE_ROWS).toArrow())
    pairs = {tuple(lhs): _without_counterexample(codes, lhs, attrs_of(lhs)) for lhs in lhs_columns}
    found = _pairs_of(df, _left(_pairs_of(df, pairs, _differs_by_hash)), _differs_exactly)
    return found if found is not None else df.sparkSession.createDataFrame([], "lhs array<string>, attr string")


def validate_dependencies(df: DataFrame, fds: Sequence[Dependency]) -> DataFrame:
    """decl_id, lhs, attr, holds, violating_groups, redundant_rows for each declared pair."""
    parts = [
        dependency_stats(df, fd.lhs, fd.rhs).select(
            F.lit(fd.decl_id).cast("int").alias("decl_id"),
            F.array(*[F.lit(c) for c in fd.lhs]).alias("lhs"),
            "*",
        )
        for fd in fds
        if fd.rhs
    ]
    return _union_all(parts)


def attribute_closure(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every other column, with whether ``columns`` determine it in the data."""
    others = [c for c in df.columns if c not in set(columns)]
    found = determined_pairs(df, [list(columns)], lambda lhs: others).select("attr", F.lit(True).alias("__d"))
    every = df.sparkSession.createDataFrame([(c,) for c in others], "attr string")
    return every.join(found, "attr", "left").select("attr", F.coalesce("__d", F.lit(False)).alias("determined"))


def discover_dependencies(df: DataFrame) -> DataFrame:
    """Every single-column dependency ``lhs -> rhs`` that holds in the rows."""
    found = determined_pairs(df, [[c] for c in df.columns], lambda lhs: [c for c in df.columns if c not in lhs])
    return found.select(F.col("lhs")[0].alias("lhs"), F.col("attr").alias("rhs"))


def superkey_check(df: DataFrame, column_sets: Sequence[Dependency], keys: Sequence[Sequence[str]]) -> DataFrame:
    """decl_id, contains_key (holds a whole declared key), unique_in_data."""
    parts = []
    for d in column_sets:
        contains = any(set(k) <= set(d.lhs) for k in keys)
        unique = (
            df.groupBy(*[_c(c) for c in d.lhs])
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.max("n"), F.lit(0)).alias("m"))
            .select(
                F.lit(d.decl_id).cast("int").alias("decl_id"),
                F.lit(contains).alias("contains_key"),
                (F.col("m") <= 1).alias("unique_in_data"),
            )
        )
        parts.append(unique)
    return _union_all(parts)


# --- second and third normal forms ------------------------------------------------


def prime_columns(keys: Sequence[Sequence[str]]) -> set[str]:
    return {c for k in keys for c in k}


def is_partial(lhs: Sequence[str], keys: Sequence[Sequence[str]]) -> bool:
    """lhs is a proper subset of some declared key."""
    return any(set(lhs) < set(k) for k in keys)


def contains_key(lhs: Sequence[str], keys: Sequence[Sequence[str]]) -> bool:
    return any(set(k) <= set(lhs) for k in keys)


def second_nf_pairs(fds: Sequence[Dependency], keys) -> list[tuple[Dependency, str]]:
    primes = prime_columns(keys)
    return [(fd, a) for fd in fds if is_partial(fd.lhs, keys) for a in fd.rhs if a not in primes]


def third_nf_pairs(fds: Sequence[Dependency], keys) -> list[tuple[Dependency, str, str]]:
    primes = prime_columns(keys)
    return [
        (fd, a, "partial" if is_partial(fd.lhs, keys) else "transitive")
        for fd in fds
        if not contains_key(fd.lhs, keys)
        for a in fd.rhs
        if a not in primes
    ]


def _evidence(df: DataFrame, pairs: Sequence[tuple], with_kind: bool) -> DataFrame | None:
    by_fd: dict[Dependency, list] = {}
    for p in pairs:
        by_fd.setdefault(p[0], []).append(p)
    parts = []
    for fd, items in by_fd.items():
        attrs = [p[1] for p in items]
        stats = violations(df, fd.lhs, attrs)
        cols = [
            F.lit(fd.decl_id).cast("int").alias("decl_id"),
            F.array(*[F.lit(c) for c in fd.lhs]).alias("lhs"),
            "attr",
        ]
        if with_kind:
            kind = F.create_map(*[x for p in items for x in (F.lit(p[1]), F.lit(p[2]))])
            cols.append(kind[F.col("attr")].alias("kind"))
        parts.append(stats.select(*cols, "holds", "violating_groups"))
    return _union_all(parts) if parts else None


def check_2nf(df: DataFrame, keys, fds: Sequence[Dependency]) -> DataFrame | None:
    """Partial dependencies of non-prime columns, with evidence; None when 2NF holds."""
    return _evidence(df, second_nf_pairs(fds, keys), with_kind=False)


def check_3nf(df: DataFrame, keys, fds: Sequence[Dependency]) -> DataFrame | None:
    """Non-prime dependencies on a non-key, labelled partial or transitive."""
    return _evidence(df, third_nf_pairs(fds, keys), with_kind=True)


# --- decomposition ----------------------------------------------------------------


def merge_by_determinant(fds: Sequence[Dependency]) -> list[tuple[tuple[str, ...], list[str]]]:
    """Dependencies sharing a determinant become one, dependents in first-seen order."""
    merged: dict[tuple[str, ...], list[str]] = {}
    for fd in fds:
        deps = merged.setdefault(tuple(fd.lhs), [])
        deps.extend(a for a in fd.rhs if a not in deps and a not in fd.lhs)
    return list(merged.items())


def first_row_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str], order: Sequence[str]) -> DataFrame:
    """For each non-NULL key, the values of its first row in ``order`` (NULLs last).

    ``min_by`` over a struct keeps the whole first row and combines map-side,
    unlike ``dropDuplicates``, which keeps an arbitrary row.
    """
    rank = F.struct(*[x for c in order for x in (_c(c).isNull(), _c(c))])
    kept = df.filter(~any_null(key))
    picked = kept.groupBy(*[_c(k) for k in key]).agg(
        F.min_by(F.struct(*[_c(v) for v in values]), rank).alias("__first")
    )
    return picked.select(*[_c(k) for k in key], *[F.col("__first").getField(v).alias(v) for v in values])


def decompose(
    df: DataFrame,
    keys: Sequence[Sequence[str]],
    fds: Sequence[Dependency],
    order: Sequence[str],
    names: dict[str, str] | None = None,
    link_name: str = "links",
    declared: Sequence[Dependency] | None = None,
) -> dict[str, tuple[list[str], DataFrame]]:
    """Split a table not in 3NF into one table per determinant plus a link table.

    ``names`` gives the table of a determinant (columns joined by ``_``),
    which else is the determinant itself. ``declared`` has all dependencies
    that third normal form is tested with, if ``fds`` are only some of them.

    Returns ``{name: (key columns, table)}``. A table already in third normal
    form comes back unchanged under the name ``input``.
    """
    if not third_nf_pairs(declared or fds, keys):
        return {"input": (list(keys[0]) if keys else [], df)}
    out: dict[str, tuple[list[str], DataFrame]] = {}
    covered: set[str] = set()
    for lhs, deps in merge_by_determinant(fds):
        covered |= set(lhs) | set(deps)
        name = "_".join(lhs)
        out[(names or {}).get(name, name)] = (list(lhs), first_row_per_key(df, lhs, deps, order))
    key_cols = [c for k in keys for c in k]
    link_cols = list(dict.fromkeys(key_cols + [c for c in df.columns if c not in covered]))
    out[link_name] = (key_cols, df.select(*[_c(c) for c in link_cols]).distinct())
    return out
