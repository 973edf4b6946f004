"""Language identification with n-gram filters that answer for all languages at once.

Training counts character n-grams per language over all labelled texts. Each
language keeps the n-grams that make up at least a fixed share of its text, a
set whose size that share bounds whatever the corpus size. All sets go into
one bit-sliced Bloom filter: a slot holds one bit per language, so ANDing the
few slots of an n-gram returns every language that contains it. A text is
scored by counting, per language, its n-grams found there, less the ones
expected by false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import LOWER, mix, text_chunks
from tarmac.llm.tables import aliased, documents, restored

GRAM_BYTES = 4
#: An n-gram belongs to a language when it is at least this share of the language's n-grams,
#: so a language has at most 1 / MIN_SHARE of them ...
MIN_SHARE = 1e-5
#: ... and its share there is at least 1 / MAX_LAG of its largest share in any language.
MAX_LAG = 3.0
HASHES = 3
SLOTS_PER_GRAM = 12
UNKNOWN = "und"
#: A shorter text may lack every learned n-gram by chance.
JUDGED_BYTES = 100
_GRAMS = "lang string, gram long, n long"


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram inside the texts as an integer, with the number of its text."""
    if len(data) < GRAM_BYTES:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    folded = LOWER[data]
    grams = np.ndarray(len(data) - GRAM_BYTES + 1, "<u4", folded, strides=(1,)).copy()
    counts = np.maximum(0, np.diff(offsets) - GRAM_BYTES + 1)
    keep = np.ones(len(grams), bool)
    for k in range(1, GRAM_BYTES):  # drop those that run into the next text
        cut = offsets[1:] - k
        keep[cut[(cut >= 0) & (cut < len(grams))]] = False
    return grams[keep], np.repeat(np.arange(len(counts)), counts)


def _count_grams(batches):
    """Per task: n-grams with their counts by language, merged before anything is sent."""
    for batch in batches:
        names, codes = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        parts: list[list] = [[] for _ in names]
        for row, offsets, data in text_chunks(batch.column("text")):
            grams, text = _grams(data, offsets)
            code = codes[row + text]
            for k in range(len(names)):
                parts[k].append(np.unique(grams[code == k], return_counts=True))
        for name, part in zip(names, parts):
            grams, inverse = np.unique(np.concatenate([g for g, _ in part]), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([n for _, n in part]), len(grams))
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(grams), pa.string()), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)}
            )


class LanguageFilter:
    """The trained filter: one row of language bits per slot."""

    def __init__(self, grams: pd.DataFrame, priors: dict[str, int]):
        self.languages = sorted(priors)
        self.fallback = max(self.languages, key=lambda x: (priors[x], x)) if priors else UNKNOWN
        largest = int(grams.groupby("lang").size().max()) if len(grams) else 1
        self.slots = 1 << max(10, (largest * SLOTS_PER_GRAM - 1).bit_length())
        member = np.zeros((self.slots, len(self.languages)), bool)
        code = {name: k for k, name in enumerate(self.languages)}
        owner = grams["lang"].map(code).to_numpy(dtype=np.int64)
        for slot in self._slots(grams["gram"].to_numpy(dtype=np.int64)):
            member[slot, owner] = True
        self.false_rate = member.mean(axis=0) ** HASHES if self.languages else np.zeros(0)
        self.bits = np.packbits(member, axis=1)

    def _slots(self, grams: np.ndarray):
        mixed = mix(grams.astype(np.uint64))
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        for k in range(HASHES):
            yield ((mixed + np.uint64(k) * step) & np.uint64(self.slots - 1)).astype(np.int64)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For every n-gram the packed bits of all languages that contain it."""
        masks = None
        for slot in self._slots(grams):
            masks = self.bits[slot] if masks is None else masks & self.bits[slot]
        return masks

    def scores(self, grams: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Share of each text's n-grams that each language contains, less false positives."""
        total = np.bincount(text, minlength=texts).astype(float)
        masks, out = self.containing(grams), np.zeros((texts, len(self.languages)))
        for k in range(len(self.languages)):
            hit = (masks[:, k >> 3] >> (7 - (k & 7))) & 1
            seen = np.bincount(text, hit, texts)
            rate = self.false_rate[k]
            out[:, k] = np.maximum(0, seen - rate * total) / np.maximum(1, total) / max(1e-9, 1 - rate)
        return out


def train(labelled: DataFrame) -> LanguageFilter:
    """Learn from the columns ``text`` and ``lang``; rows without either are left out."""
    rows = labelled.select(F.col("lang").cast("string").alias("lang"), "text").where("lang is not null and text is not null")
    priors = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("n")).collect()}
    if not priors:
        return LanguageFilter(pd.DataFrame({"lang": [], "gram": []}), {})
    totals = F.create_map(*[F.lit(x) for name, n in priors.items() for x in (name, float(max(1, n)))])
    shares = rows.mapInArrow(_count_grams, _GRAMS).groupBy("gram", "lang").agg((F.sum("n") / totals[F.col("lang")]).alias("share"))
    by_gram = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("all"))
    kept = by_gram.where(F.col("most") >= MIN_SHARE).select("gram", "most", F.inline("all")).where((F.col("share") >= MIN_SHARE) & (F.col("share") * MAX_LAG >= F.col("most")))
    return LanguageFilter(kept.select("lang", "gram").toPandas(), priors)


def identify(docs: DataFrame, model: LanguageFilter, keep: list[str | Column], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the columns in ``keep``.

    ``keep`` has names other than these two. A text that is null or has no letter is ``und`` with score 0. A text with
    letters always gets a learned language; ties go to the language with more
    training text, then by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, F.col(text).alias("_text"))
    names = source.columns[:-1]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])

    def predict(batches):
        filters = shared.value
        languages = np.array([*filters.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            best, score = np.full(len(texts), len(languages) - 1), np.zeros(len(texts))
            for row, offsets, data in text_chunks(texts):
                if len(languages) == 1:
                    continue
                grams, text = _grams(data, offsets)
                found = filters.scores(grams, text, len(offsets) - 1)
                top = found.argmax(axis=1)
                none = found.max(axis=1) <= 0
                top[none] = filters.languages.index(filters.fallback)
                best[row : row + len(top)] = top
                ranked = np.sort(found, axis=1)
                rival = ranked[:, -2] if ranked.shape[1] > 1 else 0
                score[row : row + len(top)] = np.where(none, 0, ranked[:, -1] / np.maximum(1e-9, ranked[:, -1] + rival))
            for k, text in enumerate(texts.to_pylist()):
                if text is None or not _has_letter(text):
                    best[k], score[k] = len(languages) - 1, 0.0
            columns = [batch.column(k) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages[best], pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    return source.mapInArrow(predict, f"{schema}lang_pred string, score double")


def in_known_language(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text has a language.

    Texts without any letter go, and those of at least ``JUDGED_BYTES`` in
    which no learned language has more n-grams than by chance. Where no row
    has a label nothing is learned, and every text with a letter stays.
    """
    plain, columns = aliased(docs)
    labelled = plain.where(~held_out(columns[doc_id])).select(F.col(columns[text]).alias("text"), F.col(columns[lang]).alias("lang"))
    model = train(labelled)
    if not model.languages:
        return restored(plain.where(F.col(columns[text]).rlike(r"\p{L}")), columns)
    found = identify(plain, model, list(columns.values()), columns[text])
    told = (F.col("score") > 0) | (F.octet_length(columns[text]) < JUDGED_BYTES)
    return restored(found.where((F.col("lang_pred") != UNKNOWN) & told), columns)


def _has_letter(text: str) -> bool:
    return text[:64].isalpha() or any(map(str.isalpha, text))


def held_out(doc_id) -> Column:
    """A fixed third of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that aren't held out."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out("doc_id")))
    return identify(docs, model, ["doc_id", held_out("doc_id").alias("held_out")])
