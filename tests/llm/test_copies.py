"""Exact, near and partial copies against brute force."""

import re
from collections import defaultdict

import numpy as np

from tarmac.llm import components, exact_dedup, golomb, line_dedup, repeated_text, similarity_join
from tests.llm.conftest import words


def test_golomb_code_round_trip():
    chance = np.random.default_rng(1)
    for n, high in ((0, 9), (1, 1), (5, 6), (1000, 2**63), (3000, 4000)):
        numbers = np.unique(chance.integers(0, high, n, dtype=np.uint64))
        assert (golomb.decode(len(numbers), *golomb.encode(numbers)) == numbers).all()


def test_exact_groups(docs, texts, nothing):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    expected = {k: (own[0], len(own), k == own[0]) for own in groups.values() for k in own}
    got = exact_dedup.duplicate_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == expected
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(own[0] for own in groups.values())
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_repeated_ids_keep_one_row(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    got = exact_dedup.duplicate_groups(rows).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(1, True), (3, False), (3, False), (3, True)]
    assert {r.keep_id for r in got if r.group_size == 3} == {1}


def test_near_copies(docs, texts, nothing):
    sets = []
    for text in texts:
        own = words(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in range(len(texts))}
    assert similarity_join.one_of_each(docs).count() == len(set(root))
    assert similarity_join.near_duplicates(nothing).count() == 0


def test_one_text_of_each_set_is_compared(spark, monkeypatch):
    compared = []
    whole = similarity_join.linked_classes
    monkeypatch.setattr(similarity_join, "linked_classes", lambda docs: compared.append(docs.count()) or whole(docs))
    docs = spark.range(40).selectExpr("id doc_id", "concat('one two three four five six ', id % 2) text").repartition(8)
    assert {(r.doc_id % 2, r.component_id) for r in similarity_join.near_duplicates(docs).collect()} == {(0, 0), (1, 1)}
    assert compared == [2]


def test_chunks_of_a_block_lose_no_link(docs):
    whole = {tuple(r) for r in similarity_join.linked_classes(docs).collect()}
    assert {tuple(r) for r in similarity_join.linked_classes(docs, chunk_shingles=50).collect()} == whole


def test_slices_are_not_gathered_in_one_group(spark):
    rows = spark.range(64).selectExpr("concat('some words that all texts share and number ', id) text").repartition(16)
    sent = rows.mapInArrow(similarity_join._send(8), similarity_join._PACKED).where("owner < 0").select("deal", "slice").collect()
    assert len(sent) == len({r.slice for r in sent}) == len({r.deal for r in sent}) > 8


def test_components_beyond_one_task(spark):
    chance = np.random.default_rng(3)
    links = [tuple(x) for x in chance.integers(0, 300, (200, 2)).tolist()]
    df = spark.createDataFrame(links, "a long, b long").repartition(4)
    assert {tuple(r) for r in components.connected(df, one_task_links=20).collect()} == {tuple(r) for r in components.connected(df).collect()}


def test_repeated_passages(docs, texts, nothing):
    seen, expected = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), [data[i : i + 50] for i in range(len(data) - 49)]
        for i, string in enumerate(own):
            if string in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(own)
        expected[k] = (len(data), sum(gone), bytes(x for x, g in zip(data, gone) if not g))
    got = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == expected
    assert repeated_text.without_repeats(nothing).count() == 0


def test_small_parts_and_whole_copies_change_nothing(spark, docs, monkeypatch):
    twice = docs.unionByName(docs.withColumn("doc_id", docs.doc_id + 10_000)).unionByName(docs.limit(20))
    usual = sorted(map(tuple, repeated_text.without_repeats(twice).collect()))
    monkeypatch.setattr(repeated_text, "PART_BYTES", 2_000)
    monkeypatch.setattr(repeated_text, "OWNED_BYTES", 4_000)
    assert sorted(map(tuple, repeated_text.without_repeats(twice).collect())) == usual
    later = [r for r in usual if r[0] >= 10_000]
    assert later and all(r[2:] == ((r[1], 1, b"") if r[1] >= repeated_text.LENGTH else (0, 0, r[4])) for r in later)


def _without_earlier_runs(texts):
    """A plain search: for every line the runs of two lines and more that start there, looked up among all earlier ones.

    Of the lines found, those stay that make up a run with fewer than twelve letters.
    """
    seen, out = set(), {}
    for k, text in enumerate(texts):
        lines, gone = (text or "").split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 2, min(start + 8, len(lines)) + 1):
                run = tuple(lines[start:stop])
                if run in seen and "".join(run).strip():
                    gone.update(range(start, stop))
                seen.add(run)
        runs = "".join("x" if n in gone else " " for n in range(len(lines)))
        for run in re.finditer("x+", runs):
            if sum(c.isalpha() for line in lines[run.start() : run.end()] for c in line) < 12:
                gone -= set(range(*run.span()))
        out[k] = "".join(x + "\n" * (n < len(lines) - 1) for n, x in enumerate(lines) if n not in gone)
    return out


def test_repeated_lines(spark, nothing):
    shared = "\n".join(f"shared line {k}" for k in range(60))
    texts = [shared, "own start\n" + shared, None, "", "a\nb", shared + "\nown end", "same\nsame\nsame\nsame", "\n\n\n", "\n\n\nb\n", "b\n", "é\na\nb"]
    texts += ["eleven char\nb", "é\neleven char\nb", "eleven chars\nb", "é\neleven chars\nb\n", "again and again\n" * 4, "\n\n\nlonger than that\n", "longer than that\n"]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = _without_earlier_runs(texts)
    assert {r.doc_id: r.text for r in got} == expected
    assert len(expected[1]) < len(shared) / 2  # an inserted line doesn't hide the copy
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_short_repeated_runs_of_lines(spark):
    # made-up texts: runs of 1 to 6 lines, each planted in three of them between lines of their own
    runs = {n: [[f"run {n} {k} line {i}" for i in range(n)] for k in range(10)] for n in range(1, 7)}
    texts = []
    for copy in range(3):
        for n, own in runs.items():
            texts += ["\n".join([f"before {copy} {n} {k}", *run, f"after {copy} {n} {k}"]) for k, run in enumerate(own)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(rows).collect()}
    assert {k: r.text for k, r in got.items()} == _without_earlier_runs(texts)
    planted = [n for n in runs for _ in range(10)]
    assert [got[k].n_removed for k in range(len(texts))] == [0] * 60 + [n if n > 1 else 0 for n in planted] * 2


def test_ordinary_lines_stay(spark):
    """Made-up code and data: brackets and columns of numbers repeat within and across texts."""
    code = "int {0}(int x) {{\n  if (x > {1}) {{\n    return {1};\n  }}\n}}\n"
    texts = [code.format("first", 1) + code.format("second", 2), code.format("third", 3), "0\n0\n0\n0\n1", "7 8\n9 9\n" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(rows).collect()} == dict(enumerate(texts))
