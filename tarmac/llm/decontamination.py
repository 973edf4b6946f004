"""Benchmark passages in a corpus, found by Wu-Manber multi-pattern search.

Every window of ten consecutive words of a test item is a pattern; a shorter
item is one pattern. Texts and patterns are reduced to lower-case words with
single spaces around them, so a byte match is a match of whole words. For the
patterns' first ``m`` bytes a shift table over hashed blocks says how far a
search position may jump; where it may not, the block's bucket lists the
patterns that end so, and their bytes are compared. A megabyte of text is
searched at many positions at once.

Patterns are sent to the tasks in blocks of bounded size, one search of the
corpus for each block, so the test set may be of any size.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import LOWER, byte_set, text_chunks
from tarmac.llm.rowstore import RowStore
from tarmac.llm.tables import aliased, benchmark, documents, restored, utf8

WINDOW_WORDS = 10
#: Patterns that one search of the corpus looks for (they take at most a few hundred bytes each).
PATTERNS_PER_SEARCH = 1 << 20
#: Search positions are this many bytes apart when a chunk's search starts.
LANE_BYTES = 512
_BLOCK_BYTES = (2, 4, 8)

_PLAIN = LOWER.copy()
_PLAIN[byte_set([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])] = 0x20
_PLAIN_BYTES = _PLAIN.tobytes()
#: The same words for Spark: runs of letters, digits and all characters beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, lower-cased, each with one space before it, and one at the end."""
    words = text.translate(_PLAIN_BYTES).split(b" ")
    joined = b" ".join(filter(None, words))
    return b" " + joined + b" " if joined else b""


class PatternSearch:
    """Wu-Manber tables for patterns whose lengths are alike enough to share a window."""

    def __init__(self, patterns: list[tuple[int, bytes]]):
        """``patterns``: numbers and bytes, all at least two bytes long."""
        self.size = min(len(p) for _, p in patterns)
        self.block = max(b for b in _BLOCK_BYTES if b <= self.size)
        # a block must be rare among the patterns' blocks to allow a jump
        self.bits = min(27, max(12, (128 * len(patterns)).bit_length()))
        prefixes = np.frombuffer(b"".join(p[: self.size] for _, p in patterns), np.uint8).reshape(-1, self.size)
        reach = self.size - self.block
        self.shift = np.full(1 << self.bits, reach + 1, np.min_scalar_type(reach + 1))
        for k in range(reach + 1):
            np.minimum.at(self.shift, self._slots(self._blocks(prefixes, k)), self.shift.dtype.type(reach - k))
        ends = self._slots(self._blocks(prefixes, reach))
        order = np.argsort(ends, kind="stable")
        self.numbers = np.array([n for n, _ in patterns])[order]
        self.texts = [patterns[k][1] for k in order]
        self.starts = self._blocks(prefixes, 0)[order]
        self.bounds = np.searchsorted(ends[order], np.arange((1 << self.bits) + 1)).astype(np.int32)

    def _blocks(self, rows: np.ndarray, at: int) -> np.ndarray:
        return np.ascontiguousarray(rows[:, at : at + self.block]).view(f"<u{self.block}")[:, 0].astype(np.uint64)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of every occurrence."""
        count = len(data) - self.size + 1
        if count <= 0:
            return (np.zeros(0, np.int64),) * 3
        blocks = np.ndarray(len(data) - self.block + 1, f"<u{self.block}", data, strides=(1,))
        at = np.arange(0, count, LANE_BYTES)
        stop, reach = np.minimum(at + LANE_BYTES, count), self.size - self.block
        found: list[tuple[int, int, int]] = []
        while len(at):
            slots = self._slots(blocks[at + reach].astype(np.uint64))
            jump = self.shift[slots]
            here = np.flatnonzero(jump == 0)
            if len(here):
                self._compare(data, blocks, at[here], slots[here], found)
            at = at + np.maximum(jump, 1).astype(np.int64)
            alive = at < stop
            if not alive.all():
                at, stop = at[alive], stop[alive]
        return tuple(np.array(x, np.int64) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def _compare(self, data, blocks, at, slots, found) -> None:
        first, sizes = self.bounds[slots], self.bounds[slots + 1] - self.bounds[slots]
        place = np.repeat(np.arange(len(at)), sizes)
        pattern = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[place]
        alike = blocks[at[place]].astype(np.uint64) == self.starts[pattern]
        for start, k in zip(at[place[alike]].tolist(), pattern[alike].tolist()):
            text = self.texts[k]
            if data.startswith(text, start):
                found.append((start, start + len(text), int(self.numbers[k])))


def searches(patterns: list[bytes]) -> list[PatternSearch]:
    """Tables by length class, so that a few short patterns don't shorten the jumps for all."""
    by_class: dict[int, list[tuple[int, bytes]]] = {}
    for number, pattern in enumerate(patterns):
        by_class.setdefault(min(6, len(pattern).bit_length()), []).append((number, pattern))
    return [PatternSearch(group) for group in by_class.values()]


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", words: int = WINDOW_WORDS) -> DataFrame:
    """``pattern`` (words with single spaces around them) and the sorted ``items`` that contain it."""
    lower = F.translate(utf8(F.col(text)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = items.select(F.col(item_id).cast("string").alias("item"), F.regexp_extract_all(lower, F.lit(WORD_PATTERN), 0).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - words + 1))
    windows = F.transform(starts, lambda k: F.concat(F.lit(" "), F.array_join(F.slice("words", k, words), " "), F.lit(" ")))
    rows = found.where("size(words) > 0 and item is not null").select("item", F.explode(windows).alias("pattern"))
    return rows.groupBy("pattern").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _search(tables, names, keys: list[str]):
    """Adds to the key columns per text: number of words, hit spans as word numbers, and items."""

    def run(batches):
        for batch in batches:
            texts = batch.column(len(keys))
            words, spans, items = [], [], []
            for _, offsets, data in text_chunks(texts):
                raw = data.tobytes()
                plain = [plain_words(raw[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                joined = b"".join(plain)
                bounds = np.cumsum([0, *map(len, plain)])
                hits = [t.find(joined) for t in tables.value]
                start, end, number = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64),) * 3
                owner = np.searchsorted(bounds, start, "right") - 1
                by_text: dict[int, list] = {}
                for a, b, k, n in zip(start.tolist(), end.tolist(), owner.tolist(), number.tolist()):
                    by_text.setdefault(k, []).append((a - int(bounds[k]), b - int(bounds[k]), n))
                for k, text in enumerate(plain):
                    words.append(max(0, text.count(b" ") - 1))
                    own = by_text.get(k, ())
                    spans.append(_word_spans(text, own))
                    items.append(sorted({item for n in {n for *_, n in own} for item in names.value[n]}))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keys)], pa.array(words, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(items, pa.list_(pa.string()))],
                [*keys, "n_words", "spans", "items"],
            )

    return run


def _word_spans(text: bytes, hits) -> list[list[int]]:
    """The union of the hits as [first word, word after the last)."""
    merged: list[list[int]] = []
    for a, b, _ in sorted(hits):
        if merged and a < merged[-1][1] - 1:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    out, word, at = [], 0, 0
    for a, b in merged:
        word += text.count(b" ", at, a)
        inside = text.count(b" ", a, b - 1)
        out.append([word, word + inside])
        word, at = word + inside, b - 1
    return out


def passages_in(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, hit ``spans`` (word numbers) and ``items`` found in it.

    Null and empty texts have no words; null, empty and wordless items are
    never found. Rows that repeat an id get one row each.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    windows = item_windows(items)
    blocks = max(1, -(-windows.count() // PATTERNS_PER_SEARCH))
    if blocks == 1:
        return _searched(source, windows, ["doc_id"])
    store = RowStore(source)
    parts = [_searched(store.rows, windows.where(F.pmod(F.xxhash64("pattern"), F.lit(blocks)) == k), ["part", "row", "doc_id"]) for k in range(blocks)]
    found = reduce(DataFrame.unionByName, parts).groupBy("part", "row")
    return found.agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), _union(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("part", "row")


def _searched(docs: DataFrame, windows: DataFrame, keys: list[str]) -> DataFrame:
    """One search for the windows, which are at most PATTERNS_PER_SEARCH or a hash's share of them."""
    context, own = docs.sparkSession.sparkContext, windows.collect()
    tables = context.broadcast(searches([r["pattern"].encode() for r in own]))
    names = context.broadcast([r["items"] for r in own])
    source = docs.select(*keys, "text")
    schema = ", ".join(f"{k} {source.schema[k].dataType.simpleString()}" for k in keys)
    return source.mapInArrow(_search(tables, names, keys), f"{schema}, n_words bigint, spans array<array<bigint>>, items array<string>")


def _union(spans):
    """Overlapping spans joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.array(last[0], F.greatest(last[1], span[1]))
        apart = (F.size(done) == 0) | (span[0] >= F.try_element_at(done, F.lit(-1))[1])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<array<bigint>>"), add)


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with all their columns."""
    plain, columns = aliased(docs)
    store = RowStore(plain)
    keyed = store.rows.select(F.struct("part", "row").alias("address"), F.col(columns["text"]).alias("text"))
    hit = passages_in(keyed, items, "address", "text").where(F.size("items") > 0)
    return restored(store.without(hit.select("doc_id.*")), columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = passages_in(documents(spark, data_dir), benchmark(spark, data_dir))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
