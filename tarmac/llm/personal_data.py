"""Personal data found by weak supervision: labelers vote, and their agreement trains a classifier.

Strict patterns give the certain spans. Looser patterns propose more, such as
phone numbers without a country code. For every proposal three labelers vote:
its shape, a list of known names (mail providers and domain ends, dialling
prefixes) and the words before it. Expectation-maximisation over the counts of
all votes estimates how reliable each labeler is without any labelled data;
its soft labels train the final classifier, which also sees the span's form.
Everything runs as column expressions; only the counts, one row for each
combination of votes and form, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.tables import documents, saved, utf8

KINDS = ("email", "ip", "card", "phone")
# The strict patterns. Possessive repeats and a start at a run's edge (or where the last match ended, \G)
# find the same spans as plain greedy ones, in time proportional to the text.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What else may be personal data.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?[(\[] ?dot ?[)\]] ?|\.)[A-Za-z]{2,12}+",
    "phone": r"(?<![0-9+.-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9]|[ .-][0-9])",
}
#: Known names: mail domain ends, and prefixes that no dialling plan gives out are left out.
KNOWN = {"email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$", "phone": r"^\(?[2-9][0-9][0-9]\)?[ -]?[2-9]"}
#: Words that announce personal data, in the 24 characters before it (none from before the last proposal).
CONTEXT = {"email": r"(?i)e-?mail|contact|write|kontakt|correo|courriel", "phone": r"(?i)phone|tel\b|call|fax|mobil|m[óo]vil|t[ée]l[ée]"}
CONTEXT_CHARS = 24
#: Matches whose positions are summed together.
BLOCK = 64
_SPAN = "struct<start:int,end:int,kind:int,own:string,before:string>"
LABELERS = 3
ROUNDS = 50


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Start, end and text of every match, in code points, and the last characters between it and the match before.

    An array that grows is copied at every step. So positions are summed within
    blocks of matches first and then over the blocks, which keeps both short.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(gap, own):
        return F.struct(F.length(gap).alias("gap"), own.alias("own"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"))

    def add(done, s):
        start = F.coalesce(F.get(done, F.size(done) - 1)["end"], F.lit(0)) + s["gap"]
        end = start + F.length(s["own"])
        return F.concat(done, F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), s["own"].alias("own"), s["before"].alias("before"))))

    def in_blocks(steps):
        firsts = F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK))
        return F.transform(firsts, lambda k: F.aggregate(F.slice(steps, k, F.lit(BLOCK)), none, add))

    def moved(block, by):
        return F.transform(block, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))

    def in_text(blocks):
        ends = F.aggregate(blocks, F.array(F.lit(0)), lambda done, b: F.concat(done, F.array(F.get(done, F.size(done) - 1) + F.element_at(b, -1)["end"])))
        return F.flatten(F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), moved))

    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, step)
    return _let(steps, lambda own: F.when(F.size(own) > 0, _let(in_blocks(own), in_text)).otherwise(none))


def _luhn(card: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(card, "[^0-9]", "")), "")

    def worth(digit, place):
        twice = digit.cast("int") * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda total, n: total + n) % 10 == 0


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: What a strict match must also fulfil.
VALID = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: s["own"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda s: _luhn(s["own"]),
    "phone": lambda s: F.length(F.regexp_replace(s["own"], "[^0-9]", "")).between(10, 15),
}


def certain_spans(text: Column) -> Column:
    """All strict matches, by start and kind."""
    sign = {"email": "@", "phone": "+"}
    none = F.array().cast(f"array<{_SPAN}>")
    by_kind = []
    for k, kind in enumerate(KINDS):
        found = F.filter(_spans(text, STRICT[kind], k), VALID[kind])
        maybe = F.contains(text, F.lit(sign[kind])) if kind in sign else text.rlike(r"[0-9]\.[0-9]" if kind == "ip" else r"[0-9][ -]?[0-9][ -]?[0-9]")
        by_kind.append(F.when(maybe, found).otherwise(none))
    spans = F.transform(F.concat(*by_kind), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return F.array_sort(spans)


def proposals(text: Column, certain: Column) -> Column:
    """Loose matches apart from the certain spans, with their votes (a bit for each labeler) and form."""
    parts = []
    for kind, pattern in LOOSE.items():
        k = KINDS.index(kind)
        apart = F.filter(_spans(text, pattern, k), lambda s: ~F.exists(certain, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"])))

        def judged(s):
            own, before = s["own"], s["before"]
            shape = own.rlike(r"^\(") if kind == "phone" else own.rlike(r"[(\[] ?dot")
            votes = shape.cast("int") + 2 * own.rlike(KNOWN[kind]).cast("int") + 4 * before.rlike(CONTEXT[kind]).cast("int")
            form = F.least(F.lit(3), F.length(F.regexp_replace(own, "[A-Za-z0-9]", "")))
            return F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"), votes.alias("votes"), form.alias("form"))

        parts.append(F.transform(apart, judged))
    maybe = text.rlike(r"[0-9]{3}[ -][0-9]{4}|[(\[] ?at ?[)\]]")
    return F.when(maybe, F.concat(*parts)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int,votes:int,form:int>>"))


def reliabilities(counts: dict[int, float]) -> tuple[float, list[tuple[float, float]]]:
    """How common true spans are, and each labeler's rate of votes for true and for false ones.

    ``counts``: spans by their votes. The start assumes that labelers are
    right more often than not; one pseudo-count keeps rates off 0 and 1.
    """
    share, rates = 0.5, [(0.7, 0.3)] * LABELERS
    for _ in range(ROUNDS):
        true = {votes: n * posterior(votes, share, rates) for votes, n in counts.items()}
        all_true, total = sum(true.values()), sum(counts.values())
        share = (all_true + 1) / (total + 2)
        rates = [
            (
                (sum(n for v, n in true.items() if v >> k & 1) + 1) / (all_true + 2),
                (sum(counts[v] - n for v, n in true.items() if v >> k & 1) + 1) / (total - all_true + 2),
            )
            for k in range(LABELERS)
        ]
    return share, rates


def posterior(votes: int, share: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(share / (1 - share))
    for k, (true, false) in enumerate(rates):
        odds += math.log(true / false) if votes >> k & 1 else math.log((1 - true) / (1 - false))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def train(counts: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """Accepted (kind, votes, form), from rows of kind, votes, form and their number of spans."""
    accepted = []
    for kind in sorted({k for k, *_ in counts}):
        by_votes: dict[int, float] = defaultdict(float)
        for _, votes, _, n in (c for c in counts if c[0] == kind):
            by_votes[votes] += n
        share, rates = reliabilities(by_votes)
        true, false = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)
        for _, votes, form, n in (c for c in counts if c[0] == kind):
            true[form] += n * posterior(votes, share, rates)
            false[form] += n * (1 - posterior(votes, share, rates))
        all_true, all_false = sum(true.values()), sum(false.values())
        for _, votes, form, _ in (c for c in counts if c[0] == kind):
            p = posterior(votes, share, rates)
            odds = math.log(max(p, 1e-9) / max(1 - p, 1e-9)) + math.log(true[form] / all_true * all_false / false[form])
            if odds > 0 and votes.bit_count() * 2 > LABELERS:  # most labelers must agree too
                accepted.append((kind, votes, form))
    return accepted


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, the ``certain`` spans and ``spans`` with those that the classifier adds.

    Spans have start, kind (its place in KINDS) and end (exclusive), in code
    points. A null or empty text has none; rows that repeat get a row each.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), utf8(F.col(text)).alias("text"))
    certain = rows.select("doc_id", "text", certain_spans(F.col("text")).alias("certain"))
    found = saved(certain.select("doc_id", "certain", proposals(F.col("text"), F.col("certain")).alias("more")), "spans")
    counts = found.select(F.explode("more").alias("s")).groupBy("s.kind", "s.votes", "s.form").count().collect()
    accepted = train([tuple(r) for r in counts])
    keys = F.array(*[F.lit((kind * 8 + votes) * 8 + form) for kind, votes, form in accepted]).cast("array<int>")
    added = F.filter("more", lambda s: F.array_contains(keys, (s["kind"] * 8 + s["votes"]) * 8 + s["form"]))
    added = F.transform(added, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return found.select("doc_id", "certain", F.array_sort(F.concat("certain", added)).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: the number of certain spans by kind, and all spans as text."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    kinds = F.transform("certain", lambda s: F.get(names, s["kind"]))
    numbers = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    numbers = [(F.size("certain") - rest).cast("long").alias(f"n_{kind}") for rest, kind in zip(numbers, KINDS)]
    return find(documents(spark, data_dir)).select("doc_id", *numbers, F.sha2(listed("certain"), 256).alias("base_sha256"), listed("spans").alias("spans"))
