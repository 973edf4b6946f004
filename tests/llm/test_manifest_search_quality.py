"""The manifest, the ranked search and the quality rules against plain Python."""

import hashlib
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tarmac.llm import lexical_search, merkle, quality_rules
from tests.llm.conftest import words

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x20\x09-\x0D]+"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k : k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    for nodes in levels[:-1]:
        start = at // 2 * 2
        yield "".join(nodes[start:at]), "".join(nodes[at + 1 : start + 2])
        at //= 2


def check_proofs(rows, got):
    """``rows``: (group, order, leaf), unique in group and order."""
    groups = defaultdict(list)
    for group, _, leaf in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        groups[group].append(leaf)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree(leaves) for g, leaves in groups.items()}
    top = tree([trees[g][-1][0] for g in names])
    expected = {
        leaf: ([*siblings(trees[g], k), *siblings(top, names.index(g))], trees[g][-1][0], top[-1][0]) for g in names for k, leaf in enumerate(groups[g])
    }
    assert {r.digest: ([tuple(s) for s in r.steps], r.subroot, r.root) for r in got} == expected


def test_proofs_of_uneven_groups(spark):
    sizes = {None: 1, "": 3, "é": 700, "z": 256, "Z": 257}
    rows = [(g, k, sha(str(g), str(k))) for g, n in sizes.items() for k in range(n)]
    df = spark.createDataFrame(rows, "rank string, item long, digest string").repartition(5)  # names that the operator uses too
    found = merkle.proofs(df, "rank", "item", "digest")
    assert found.columns == ["rank", "item", "digest", "steps", "subroot", "root"]
    check_proofs(rows, found.collect())
    assert found.where(merkle.folded(F.col("digest"), F.col("steps")) != F.col("root")).count() == 0


def test_proofs_of_one_row_and_none(spark, nothing):
    one = spark.createDataFrame([("a", 1, "x")], "g string, k long, leaf string")
    assert [(r.steps, r.subroot, r.root) for r in merkle.proofs(one, "g", "k", "leaf").collect()] == [([], "x", "x")]
    assert merkle.proofs(nothing, "lang", "doc_id", "text").count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", None, "y")], "g string, k long, leaf string")
    assert [r.root for r in merkle.proofs(rows, "g", "k", "leaf").collect()] == [sha(sha("y", "x"), sha("x"))] * 3


def test_written_fields_tell_null_from_text(spark):
    df = spark.createDataFrame([(None,), ("",), ("é",), ("-",)], "v string")
    assert [r[0] for r in df.select(merkle.field(F.col("v"))).collect()] == ["-", "0:", "2:é", "1:-"]


def ranking(documents, query, k):
    counted = [(n, own) for n, own in ((n, Counter(words(text, TERM))) for n, text in documents) if own]
    total, size = len(counted), sum(own.total() for _, own in counted)
    holders, asked, scores = Counter(t for _, own in counted for t in own), Counter(words(query, TERM)), []
    for n, own in counted:
        m = 75 + 25 * own.total() * total // size
        score = sum(
            times * math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            for t, times in asked.items() if t in own
        )
        if score > 0:
            scores.append((-score, n))
    return [(n, -score) for score, n in sorted(scores)[:k]]


def test_ranked_search(spark, docs, texts, nothing, monkeypatch):
    asked = [None, "", "token1 W5 w5 tail", "line 1 wort3 ÜND one", "zzz", "a b c d e f x"]
    queries = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    expected = {(q, n): own for q, text in enumerate(asked) for n, own in enumerate(ranking(list(enumerate(texts)), text, 5), 1)}

    def found():
        rows = lexical_search.best_matches(docs, queries, k=5)
        assert rows.columns == ["item_id", "rank", "doc_id", "score"]
        return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows.collect()}

    assert found() == expected
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 2)
    monkeypatch.setattr(lexical_search, "_PIECE_BYTES", 7)
    assert found() == expected
    assert lexical_search.best_matches(nothing, queries).count() == 0
    assert lexical_search.best_matches(docs, nothing, query_id="doc_id").count() == 0


def repeated(own):
    windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
    count = Counter(windows)
    return len({k + i for k, window in enumerate(windows) if count[window] > 1 for i in range(5)})


def test_counts_of_texts(docs, texts):
    odd = quality_rules.measured(docs, {"doc_id": "doc_id"})
    expected = {}
    for k, text in enumerate(texts):
        own, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        symbols, capitals = (len(re.findall(p, text or "")) for p in (r"[#*$%&|<>]", "[A-Z]"))
        expected[k] = (len(own), sum(map(len, own)), symbols, capitals, len(lines), len(lines) - len(set(lines)), repeated(own))
    assert {r[0]: tuple(r[1:]) for r in odd.collect()} == expected


def test_binomial_chance(spark):
    cases = [(0, 100), (1, 100), (5, 300), (40, 3000), (7, 20)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.chance_of_at_most(F.col("k"), F.col("n"), 0.02).alias("p"))
    for k, n, p in rows.collect():
        exact = sum(math.comb(n, j) * 0.02**j * 0.98 ** (n - j) for j in range(k + 1)) if k <= 0.02 * n else 1.0
        assert math.isclose(p, exact, rel_tol=1e-9)


def test_cutoffs_drop_bad_texts_and_spare_small_strata(spark, nothing):
    """Made-up texts: one in four is full of symbols. The small stratum has too few labels to prove a cutoff."""
    def text(k):
        own = [f"wort{(k * 31 + i * i) % 997}" for i in range(30)]
        return " ".join(f"{w}$$$" if k % 4 == 0 else w for w in own)

    rows = [(k, text(k), "xx" if k % 40 else None) for k in range(2400)] + [(9000, None, "xx"), (9001, "too short", "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    quality = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(2300)] + [(2301, None)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality_rules.judged(docs, quality).collect()}
    assert kept == {k: k < 9000 and (k % 4 > 0 or k % 40 == 0) for k, *_ in rows}
    unlabelled = quality_rules.judged(docs, quality.limit(0)).where("kept").count()
    assert unlabelled == 2400
    assert quality_rules.judged(nothing, quality).count() == 0
