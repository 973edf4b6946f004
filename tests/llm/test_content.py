"""Language, benchmark passages, personal data, URLs, pages and packing."""

import os
import re
import time

import numpy as np
from tokenizers import Tokenizer

from tarmac.llm import decontamination, language, main_text, packing, personal_data, url_rules
from tarmac.llm.tables import tokenizer_dir
from tests.llm.conftest import words


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_of_odd_texts(spark, docs, nothing):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(labelled), ["doc_id"]).collect()}
    assert [got[k] for k in (0, 1, 2)] == ["und"] * 3
    assert got[3] in ("en", "de")
    assert language.in_known_language(nothing).count() == 0


def test_texts_in_no_known_language_go(spark):
    texts = ["the cat and the dog sat on the mat " * 5, "der Hund und die Katze " * 5, "漢字" * 50, "漢字", "12 34 " * 30, "", None]
    rows = [(k, text, "en" if k % 7 == 0 else "de" if k % 7 == 1 else None) for k, text in enumerate(texts * 9)]

    def kept(labels):
        docs = spark.createDataFrame([(k, text, lang if labels else None) for k, text, lang in rows], "doc_id long, text string, lang string")
        return {r.doc_id % 7 for r in language.in_known_language(docs).collect()}

    assert kept(labels=True) == {0, 1, 3}
    assert kept(labels=False) == {0, 1, 2, 3}


def test_benchmark_passages(spark, docs, texts, nothing):
    items = [(1, " ".join((texts[13] or "").split()[2:20])), (2, "One, TWO"), (3, None), (4, "..."), (5, "never seen"), (6, "one two")]
    table = spark.createDataFrame(items, "item_id long, text string")
    pattern = decontamination.WORD_PATTERN
    windows = []
    for item, text in items:
        own = words(text, pattern)
        windows += [(str(item), own[k : k + 10]) for k in range(max(1, len(own) - 9))] if own else []
    expected = {}
    for k, text in enumerate(texts):
        own, hit, found = words(text, pattern), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at] == window[0] and own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
        expected[k] = (len(own), len(hit), sorted(found))
    got = decontamination.passages_in(docs, table).collect()
    assert {r.doc_id: (r.n_words, sum(b - a for a, b in r.spans), r["items"]) for r in got} == expected
    clean = decontamination.without_benchmark(docs, table).collect()
    assert sorted(r.doc_id for r in clean) == [k for k, (_, n, _) in expected.items() if not n]
    assert decontamination.passages_in(docs, table.limit(0)).where("size(items) > 0").count() == 0
    assert decontamination.passages_in(nothing, table).count() == 0


def _plain_spans(text):
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", _card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (pattern, check) in enumerate(checks.values()) for m in re.finditer(pattern, text) if check(m[0])]
    return sorted(found)


def _card(text):
    digits = [int(c) for c in reversed(re.sub("[^0-9]", "", text))]
    return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0


def test_certain_personal_data(spark, nothing):
    # made-up addresses and numbers
    texts = [None, "", "a@b.co_x@d.e a@b@c.d x@y. é😀 a@b.de", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111 1111 1111 1 4111-1111-1111-1111"]
    texts += ["+1 (743) 555-3824 +1 2 +12345678901234567 +1((((", "x" * 20_000 + "@", "a@" + "b." * 10_000 + "c"]
    chance = np.random.default_rng(5)
    texts += ["".join(chance.choice(list("ab@.1 23-+()4é_"), 50)) for _ in range(500)]
    got = personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(s) for s in r.certain] for r in got} == {k: _plain_spans(text or "") for k, text in enumerate(texts)}
    assert all(set(r.certain) <= set(r.spans) for r in got)
    assert personal_data.find(nothing).count() == 0


def test_many_addresses_in_one_text(spark):
    # a made-up log: its time must grow with its length
    text = "".join(f"{k % 256}.1.2.{k % 250} é\n" for k in range(200_000))
    (found,) = personal_data.find(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(s) for s in found.certain] == _plain_spans(text)


def test_looser_forms_are_added(spark):
    """Made-up texts: announced numbers and addresses are personal data, order numbers of another shape are not."""
    true = [f"Please call our phone: (743) 555-{k:04d} today" for k in range(80)]
    true += [f"write an e-mail to anna{k} [at] example [dot] org soon" for k in range(80)]
    false = [f"order 123 055-{k:04d} was sent" for k in range(80)]
    rows = spark.createDataFrame(list(enumerate(true + false)), "doc_id long, text string")
    got = {r.doc_id: [(personal_data.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in personal_data.find(rows).collect()}
    for k, text in enumerate(true + false):
        if k >= len(true):
            assert got[k] == []
        elif k < 80:
            assert got[k] == [("phone", text.index("("), text.index(" today"))]
        else:
            assert got[k] == [("email", text.index("anna"), text.index(" soon"))]


def test_labelers_that_agree_are_trusted():
    share, rates = personal_data.reliabilities({0b111: 300, 0b011: 40, 0b000: 600, 0b100: 60})
    assert personal_data.posterior(0b111, share, rates) > 0.95 > 0.05 > personal_data.posterior(0b000, share, rates)


def test_url_rules(spark):
    urls = ["http://Example.NET/en/x?q", "https://a.b.example.net/de/", "ftp://net", "http://net/", "x.net/", None, "https://w.org/fr/", "http://notexample.com/de/", "http://m.example.com/de/1#a"]
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    rows = spark.createDataFrame([(k % 9, u) for k, u in enumerate(urls * 30)], "page_id long, url string")
    got = {(r.page_id, r["rule"], r.verdict) for r in url_rules.judge(rows, rules).collect()}
    assert got == {
        (0, "example.net/en/", "allow"), (1, "net/", "block"), (2, None, "allow"), (3, "net/", "block"), (4, None, "allow"), (5, None, "allow"),
        (6, "org/fr/", "allow"), (7, None, "allow"), (8, "example.com/de/", "block"),
    }


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><script>"</p>"</script></head><body><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>
    <article><h1>A &amp; B</h1><p>First  para<b>graph</b> of the text.<p>Yes.<aside>Read also this long other text of ours.</aside><p>Last one here.
    <div class="comments"><p>I think that this is a good article, thank you very much.</p></div></article><footer>&copy; us</footer>"""
    assert main_text.main_text(page) == "A & B First paragraph of the text. Yes. Last one here."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""
    long = "This paragraph has quite a few words and stands in a page without any telling names at all. " * 2
    assert main_text.main_text(f"<div><a href=1>Home</a></div><div>{long}</div><div><a href=2>Next</a></div>") == long.strip()


def test_names_do_not_hide_the_main_text():
    """Made-up pages whose names or elements look like boilerplate and are not."""
    words = " ".join(f"word{k}" for k in range(25))
    title = '<article><h1 class="{}">A headline of some words</h1><p>' + words + "</p></article>"
    for name in ("entry-title", "post-title", "page-head"):
        assert main_text.main_text(title.format(name)) == f"A headline of some words {words}"
    assert main_text.main_text(f'<html class="no-comments"><body class="single no-comments"><div><p>{words}</p></div></body></html>') == words
    assert main_text.main_text(f"<article><p>Press <button>Start</button> now, {words}</p></article>") == f"Press Start now, {words}"
    assert main_text.main_text(f"<article><p>{words}</p></article><div><button>Subscribe</button></div>") == words
    assert main_text.main_text(f'<title>Site</title><article><p>{words}</p></article><form class="x"><p>{words}</p></form>') == words


def test_a_subject_is_no_boilerplate():
    """Made-up pages: the same word names a subject in one section and a list of links in another."""
    words = " ".join(f"word{k}" for k in range(25))
    article = f'<article><p>{words}</p><section id="{{}}"><h2>Related work</h2><p>Others did this too.</p></section></article>'
    for name in ("related-work", "social-history", "search_theory"):
        assert main_text.main_text(article.format(name)) == f"{words} Related work Others did this too."
    for name in ("related-posts", "related", "social-links", "post-comments", "comment-12", "user-comment", "cookie-notice"):
        assert main_text.main_text(article.format(name)) == words


def test_long_pages_take_time_in_proportion():
    """A made-up page of 5 MB with content, boilerplate and blocks between them."""
    part = "<article><p>" + "some words of a paragraph " * 6 + "</p></article><p>Between.</p><p>And more.</p><nav><a href=x>link</a></nav>"
    start = time.process_time()
    text = main_text.main_text("<body>" + part * (5_000_000 // len(part)) + "</body>")
    assert len(text) > 2_000_000
    assert time.process_time() - start < 60


def test_pages_without_text(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "<p></p>", "c")]
    pages = spark.createDataFrame(rows, "page_id int, html string, _html string")
    assert sorted(map(tuple, main_text.extracted(pages, ["page_id"]).collect())) == [(1, ""), (2, ""), (3, "")]
    assert main_text.extracted(pages.limit(0), ["page_id"]).count() == 0


def test_minimum_cut_against_all_labellings():
    chance = np.random.default_rng(7)
    for _ in range(60):
        scores = chance.integers(-5, 6, 6).tolist()
        edges = {(a, b): float(chance.integers(0, 4)) for a in range(6) for b in range(a + 1, 6) if chance.random() < 0.5}

        def cost(labels):
            own = sum(max(0, s) if not x else max(0, -s) for s, x in zip(scores, labels))
            return own + sum(c for (a, b), c in edges.items() if labels[a] != labels[b])

        best = min(cost([k >> i & 1 for i in range(6)]) for k in range(64))
        assert cost(main_text.minimum_cut(scores, edges)) == best


def test_texts_with_added_tokens():
    vocabulary = os.path.join(tokenizer_dir(), packing.VOCABULARY)
    plain = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as file:
        own = packing.WordTokens(file.read())
    texts = ["a <|endoftext|> b", "x<|startoftext|>Y é", "a <|ENDOFTEXT|> b", "<|endoftext|>", "end of text", "漢<|endoftext|>字 \n"]
    assert own.encode([t.encode() for t in texts]) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_packed_pieces_are_the_tokenizers(spark, docs, texts, nothing):
    vocabulary = os.path.join(tokenizer_dir(), packing.VOCABULARY)
    plain = Tokenizer.from_file(vocabulary)
    expected = {}
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(k, n // 2048): ids[n : n + 2048].tobytes() for n in range(0, len(ids), 2048)}
    cut = packing.pieces(docs, vocabulary)
    assert {(r.doc_id, r.piece): bytes(r.ids) for r in cut.collect()} == expected
    packed = packing.pack(cut.drop("ids"), island_pieces=15).collect()
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert len(packed) == len(expected) and max(ends.values()) <= 2048
    assert packing.packed_documents(nothing, vocabulary).count() == 0


def test_sequences_hold_the_tokens(spark, docs):
    vocabulary = os.path.join(tokenizer_dir(), packing.VOCABULARY)
    expected = {(r.doc_id, r.piece): bytes(r.ids) for r in packing.pieces(docs, vocabulary).collect()}
    packed = packing.packed_documents(docs, vocabulary, island_pieces=15).collect()
    assert {(r.doc_id, r.piece): bytes(r.ids) for r in packed} == expected and len(packed) == len(expected)
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert (r.offset, 4 * r.length) == (ends.get(r.sequence_id, 0), len(r.ids))
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= packing.SEQUENCE_TOKENS
