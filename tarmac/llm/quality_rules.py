"""Quality rules whose cutoffs are chosen so that few good documents can be lost.

Plain counts describe every text: symbols, capitals, word length, repeated
lines and repeated word windows. Half of the labelled documents teach how much
each level of a count speaks for a bad text; the sum over all counts is a
document's score. The other half, the holdout, decides per stratum (such as a
language) from which score on texts are dropped: a cutoff qualifies only if an
exact binomial test shows that it drops at most ``risk`` of the good documents.
The allowed error is divided among the strata; within one, cutoffs are tested
from the highest down and none after the first failure, which needs no further
correction. A stratum without a qualified cutoff, for example one with few
labels, loses nothing.

Everything runs as column expressions. Only the weights, one number for each
level of each count, reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.expressions import computed_once
from tarmac.llm.tables import documents, labels, saved, utf8

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
#: Texts of fewer words, or with more of their words in repeated windows (per 100), are dropped at once.
LEAST_WORDS = 10
MOST_REPEATED = 20
#: The share of good documents that a stratum may lose, and the chance that it loses more.
RISK = 0.02
ERROR = 0.05
#: Scores (natural logarithm of the odds for a bad text) that are tried as cutoffs.
CUTOFFS = tuple(range(0, 21, 2))
#: Each signal's levels start at these values.
LEVELS = {
    "symbols": (1, 5, 20, 50, 100),  # per 100 words
    "capitals": (5, 10, 20, 40, 70),  # per 100 characters in words
    "word_length": (30, 40, 50, 60, 80, 120),  # characters in 10 words
    "dup_lines": (1, 10, 30, 60),  # per 100 lines
    "repeat_words": (1, 5, 10, 20),  # per 100 words
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """How many words lie in windows of ``width`` words that the text has twice or more."""

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - width
        own = F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(*[F.get(hashes, k + i) for i in range(width)]))
        return F.when(last >= 0, own).otherwise(F.array().cast("array<bigint>"))

    def covered(own: Column) -> Column:
        placed = F.sort_array(F.transform(own, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        twice = computed_once(placed, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(F.filter(twice, lambda x: x.isNotNull()), lambda x: x["k"]))
        return computed_once(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(width), F.coalesce(F.get(s, k + 1) - at, F.lit(width)))), F.lit(0), lambda n, x: n + x
        ))

    counted = lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(covered(own))
    return computed_once(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: computed_once(windows(hashes), counted))


def counts_of(text: Column) -> dict[str, Column]:
    """The counts of one text; null has no words."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    both = computed_once(lines, lambda own: F.struct(F.size(own).alias("all"), (F.size(own) - F.size(F.array_distinct(own))).alias("again")))
    by_word = computed_once(words, lambda own: F.struct(F.size(own).alias("all"), repeated_window_words(own).alias("again")))
    return {
        "_words": by_word, "_lines": both, "word_chars": F.length(F.regexp_replace(text, BLANKS, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)), "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
    }


def measured(docs: DataFrame, keep: dict[str, str], text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its counts, and the columns ``keep`` names (new name: column)."""
    found = docs.select(*[F.col(old).alias(new) for new, old in keep.items()], *[c.alias(k) for k, c in counts_of(utf8(F.col(text))).items()])
    parts = {"n_words": "_words.all", "n_repeat_words": "_words.again", "n_lines": "_lines.all", "n_dup_lines": "_lines.again"}
    return found.select(*keep, *[F.col(parts.get(c, c)).cast("long").alias(c) for c in COUNTS])


def _levels() -> dict[str, Column]:
    """Each signal's level: how many of its lower ends the text reaches."""
    share = lambda part, whole, times=100: F.col(part) * times / F.greatest(F.lit(1), whole)
    values = {
        "symbols": share("n_symbols", "n_words"), "capitals": share("n_capitals", "word_chars"), "word_length": share("word_chars", "n_words", 10),
        "dup_lines": share("n_dup_lines", "n_lines"), "repeat_words": share("n_repeat_words", "n_words"),
    }
    return {name: sum((values[name] >= low).cast("int") for low in lows) for name, lows in LEVELS.items()}


def learned_weights(labelled: DataFrame) -> dict[str, list[float]]:
    """For each signal and level the logarithm of how much likelier bad documents are to be there than good ones."""
    levels = F.array(*[F.struct(F.lit(name).alias("signal"), level.alias("level")) for name, level in _levels().items()])
    counts = labelled.select("good", F.inline(levels)).groupBy("signal", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    seen = defaultdict(lambda: (0, 0), {(r["signal"], r["level"]): (r["good"], r["bad"]) for r in counts.collect()})
    weights = {}
    for name, lows in LEVELS.items():
        own = [seen[name, level] for level in range(len(lows) + 1)]
        good, bad = (sum(x) + len(own) for x in zip(*own))
        weights[name] = [math.log((b + 1) / bad) - math.log((g + 1) / good) for g, b in own]
    return weights


def score(weights: dict[str, list[float]]) -> Column:
    return sum(F.get(F.array(*map(F.lit, weights[name])), level) for name, level in _levels().items())


def chance_of_at_most(k: Column, n: Column, rate: float) -> Column:
    """The chance that at most k of n rows are hit when each is hit at this rate (binomial); 1 where k exceeds rate * n.

    The last term's logarithm grows step by step, and the sum of all terms is kept relative to it.
    """
    start = F.struct((n * math.log1p(-rate)).alias("log"), F.lit(1.0).alias("sum"))

    def add(done: Column, j: Column) -> Column:
        ratio = (n - j + 1) * rate / (j * (1 - rate))
        return F.struct((done["log"] + F.log(ratio)).alias("log"), (done["sum"] / ratio + 1).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k <= rate * n, F.aggregate(steps, start, add, lambda done: F.exp(done["log"] + F.log(done["sum"])))).otherwise(1.0)


def safe_cutoffs(holdout: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum`` and ``cutoff``: of the cutoffs proven to lose at most ``risk`` of the good documents, the one that drops most bad ones.

    ``holdout`` has ``stratum``, ``good`` and ``score``. Strata without a proven cutoff are missing.
    """
    tried = F.array(*[
        F.struct(F.lit(float(c)).alias("cutoff"), F.count_if(F.col("good") & (F.col("score") >= c)).alias("lost"), F.count_if(~F.col("good") & (F.col("score") >= c)).alias("caught"))
        for c in CUTOFFS
    ])
    strata = saved(holdout.groupBy("stratum").agg(F.count_if("good").alias("n"), tried.alias("tried")), "holdout")
    tests = max(1, strata.count())  # a lower cutoff loses at least as many, so those that pass are the highest ones
    proven = strata.select("stratum", "n", F.inline("tried")).where((F.col("caught") > 0) & (chance_of_at_most(F.col("lost"), F.col("n"), risk) <= error / tests))
    return proven.groupBy("stratum").agg(F.max_by("cutoff", F.struct("caught", "cutoff")).alias("cutoff"))


def judged(docs: DataFrame, quality: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``stratum``, all counts, ``score``, ``base_failed`` and ``kept``.

    ``quality`` has doc_id and quality (1 good, 0 bad; null rows are not used). Null and empty texts have no words
    and fail the base rule. A null stratum is one of its own. Without labels only the base rule drops texts.
    """
    rows = saved(measured(docs, {"doc_id": doc_id, "stratum": stratum}, text), "counts")
    rows = rows.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    labelled = rows.where("not base_failed").join(quality.where("quality is not null").select("doc_id", (F.col("quality") > 0).alias("good")), "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 2 == 1
    own_score = score(learned_weights(labelled.where(~held_out)))
    cutoffs = safe_cutoffs(labelled.where(held_out).withColumn("score", own_score))
    found = rows.withColumn("score", own_score).join(cutoffs.withColumnRenamed("stratum", "_of"), F.col("stratum").eqNullSafe(F.col("_of")), "left")
    return found.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") < F.col("cutoff"), F.lit(True))).drop("_of", "cutoff")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document and whether it is kept."""
    found = judged(documents(spark, data_dir), labels(spark, data_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
