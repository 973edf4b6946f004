"""Passages that an earlier document has too, found by prefix-free parsing.

Of every 50 bytes the part with the smallest rolling hash is a trigger. The
triggers cut all texts into phrases: runs of 50-byte strings with the same
trigger. Equal strings have equal triggers, so they lie in phrases of the same
trigger, and a passage that is repeated as a whole is parsed into the same
phrases again.

The dictionary of distinct phrases, with the first document of each, therefore
settles most of a repetitive corpus. Only where phrases differ around the same
trigger, at the ends of repeated passages, are their suffixes put in order:
equal 50-byte strings then lie side by side, and the parse tells which
document has them first. Phrases whose trigger occurs in one document only
never leave their part. Whole copies of an earlier text are settled before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exchange
from tarmac.llm.arrays import RangeHash, mix, text_chunks
from tarmac.llm.rowstore import RowStore
from tarmac.llm.tables import buckets, documents, saved, utf8

LENGTH = 50
TRIGGER_BYTES = 20
#: 50-byte strings in a phrase at most, and the bytes of the longest phrase.
_STRINGS = LENGTH - TRIGGER_BYTES + 1
_LONGEST = LENGTH + _STRINGS - 1
_TRIGGER_BITS = 48
#: Text of a part, and phrases sent to one owner of triggers: a task holds several times as much in memory.
PART_BYTES, OWNED_BYTES = 16 << 20, 64 << 20
#: Phrases whose suffixes are sorted together (more only if they share one trigger).
_SORTED_PHRASES = 8_000
_NO_ID = np.iinfo(np.int64).max
_PHRASES = "deal int, part int, triggers binary, phrases binary, first binary, last binary, sizes binary, texts binary"
_FOUND = "part int, phrases binary, first binary, strings binary"


class Parse:
    """The phrases of a run of texts: ``start`` of the first and ``stop`` after the last 50-byte string."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        hashes = RangeHash(data)
        count = max(0, len(data) - LENGTH + 1)
        inside = np.diff(offsets) - LENGTH + 1
        strings = np.zeros(count + 1, np.int8)
        whole = np.flatnonzero(inside > 0)
        strings[offsets[whole]] += 1
        strings[offsets[whole] + inside[whole]] -= 1
        valid = np.cumsum(strings[:count]).astype(bool)
        triggers = hashes.windows(TRIGGER_BYTES)
        least = (triggers & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(triggers), dtype=np.uint64)
        width = 1
        while width < _STRINGS:  # the smallest of 1, 2, 4, ... neighbours, and at last of all in a string
            step = min(width, _STRINGS - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[:count]
        new = np.ones(count + 1, bool)
        new[1:count] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
        text_starts = offsets[:-1][offsets[:-1] < count]
        new[text_starts] = True
        edges = np.flatnonzero(new)
        runs = np.flatnonzero(valid[edges[:-1]]) if count else np.zeros(0, np.int64)
        self.start, self.stop = edges[runs], edges[runs + 1] if len(runs) else edges[:0]
        # the smallest of many hashes are small: mixed, they are dealt out evenly
        self.trigger = mix(triggers[place[self.start]]) >> np.uint64(64 - _TRIGGER_BITS)
        self.phrase = hashes.ranges(self.start, self.stop + LENGTH - 1)
        self.text = np.searchsorted(offsets, self.start, "right") - 1


def _parses(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, Parse, np.ndarray]]:
    """First row, offsets, bytes, parse, and each phrase's document, for runs of a part's rows."""
    ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
    for row, offsets, data in text_chunks(rows.column("text")):
        parse = Parse(data, offsets)
        yield row, offsets, data, parse, ids[row + parse.text]


def _triggers(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A part's sorted distinct triggers, and which of them occur in several of its documents."""
    found = [(p.trigger, ids) for *_, p, ids in _parses(rows)]
    triggers, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    order = np.argsort(triggers, kind="stable")
    triggers, ids = triggers[order], ids[order]
    firsts = np.flatnonzero(np.concatenate([[True], triggers[1:] != triggers[:-1]])[: len(triggers)])
    if not len(firsts):
        return triggers, np.zeros(0, bool)
    return triggers[firsts], np.minimum.reduceat(ids, firsts) != np.maximum.reduceat(ids, firsts)


def _send(owners: int):
    def run(rows: pa.Table) -> pa.Table:
        return exchange.messages(rows.column("part")[0].as_py(), *_triggers(rows), owners, _TRIGGER_BITS)

    return run


def _dictionary(dealt: int):
    """A part's distinct phrases with repeated triggers, for the owners of the triggers."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        repeated = exchange.answered(answers)
        known = _triggers(rows)[0][repeated] if repeated.any() else np.zeros(0, np.uint64)
        runs: list[np.ndarray] = []
        found: list[tuple[np.ndarray, ...]] = []
        for _, _, data, parse, ids in _parses(rows) if len(known) else ():
            at = np.minimum(np.searchsorted(known, parse.trigger), len(known) - 1)
            own = np.flatnonzero(known[at] == parse.trigger)
            place = (len(runs) << 40) | parse.start[own]
            found.append((parse.trigger[own], parse.phrase[own], ids[own], parse.stop[own] + LENGTH - 1 - parse.start[own], place))
            runs.append(data)
        out = []
        if sum(len(x[0]) for x in found):
            trigger, phrase, doc, size, place = (np.concatenate(x) for x in zip(*found))
            found.clear()
            order = np.lexsort((phrase, trigger))
            firsts = np.flatnonzero(np.concatenate([[True], phrase[order][1:] != phrase[order][:-1]]))
            first, last = np.minimum.reduceat(doc[order], firsts), np.maximum.reduceat(doc[order], firsts)
            order = order[firsts]
            trigger = trigger[order]
            owner = (trigger * np.uint64(dealt) >> np.uint64(_TRIGGER_BITS)).astype(np.int64)
            bounds = np.searchsorted(owner, np.arange(dealt + 1))
            part = rows.column("part")[0].as_py()
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                a, b = bounds[k], bounds[k + 1]
                own = order[a:b]
                columns = (trigger[a:b], phrase[own], first[a:b], last[a:b], size[own].astype(np.uint8), _bytes_at(runs, place[own], size[own]))
                out.append((k, part, *(np.ascontiguousarray(c).tobytes() for c in columns)))
        columns = list(zip(*out)) or [()] * 8
        kinds = [pa.int32()] * 2 + [pa.binary()] * 6
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=[x.split()[0] for x in _PHRASES.split(", ")])

    return run


def _bytes_at(runs: list[np.ndarray], places: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The phrases at these places (number of the run, then 40 bits for the byte), filled up with zeros."""
    texts = np.zeros((len(places), _LONGEST), np.uint8)
    run, start = places >> 40, places & ((1 << 40) - 1)
    for k in np.unique(run).tolist():
        own = np.flatnonzero(run == k)
        at = np.minimum(start[own][:, None] + np.arange(_LONGEST), len(runs[k]) - 1)
        texts[own] = runs[k][at]
    texts[np.arange(_LONGEST) >= sizes[:, None]] = 0
    return texts


def earlier_strings(trigger: np.ndarray, first: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For distinct phrases, sorted by trigger: a bit for each 50-byte string that an earlier document has.

    ``first``: each phrase's first document. Only phrases that share a trigger
    can share strings.
    """
    strings = np.zeros(len(trigger), np.uint32)
    alike = np.zeros(len(trigger), bool)
    alike[1:] = trigger[1:] == trigger[:-1]
    alike[:-1] |= alike[1:]
    own, start = np.flatnonzero(alike), 0
    while start < len(own):  # some thousand phrases at a time, whole triggers
        last = trigger[own[min(start + _SORTED_PHRASES, len(own)) - 1]]
        stop = int(np.searchsorted(trigger[own], last, "right"))
        some = own[start:stop]
        strings[some] = _in_order(first[some], sizes[some], texts[some])
        start = stop
    return strings


def _in_order(first: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The suffixes of these phrases sorted by their first 50 bytes, which puts equal strings side by side."""
    strings = np.zeros(len(first), np.uint32)
    counts = sizes.astype(np.int64) - LENGTH + 1
    phrase = np.repeat(np.arange(len(first)), counts)
    at = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    words = np.zeros((len(phrase), -(-LENGTH // 8) * 8), np.uint8)
    words[:, :LENGTH] = np.lib.stride_tricks.sliding_window_view(texts, LENGTH, axis=1)[phrase, at]
    words = words.view(">u8")
    order = np.lexsort([words[:, k] for k in range(words.shape[1] - 1, -1, -1)])
    words, phrase, at = words[order], phrase[order], at[order]
    firsts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]).any(axis=1)]))
    earliest = np.repeat(np.minimum.reduceat(first[phrase], firsts), np.diff(np.append(firsts, len(phrase))))
    found = earliest < first[phrase]
    np.bitwise_or.at(strings, phrase[found], np.uint32(1) << at[found].astype(np.uint32))
    return strings


def _own(messages: pa.Table) -> pa.Table:
    """For each part the phrases of which something goes: their first document, and the strings that go even there."""
    kinds = {"triggers": np.uint64, "phrases": np.uint64, "first": np.int64, "last": np.int64, "sizes": np.uint8, "texts": np.uint8}
    trigger, phrase, first, last, size, text = (
        np.concatenate([np.frombuffer(x, kind) for x in messages.column(name).to_pylist()]) for name, kind in kinds.items()
    )
    sender = np.repeat(np.arange(messages.num_rows), [len(x) // 8 for x in messages.column("phrases").to_pylist()])
    order = np.lexsort((phrase, trigger))
    firsts = np.flatnonzero(np.concatenate([[True], phrase[order][1:] != phrase[order][:-1]]))
    earliest = np.minimum.reduceat(first[order], firsts)
    distinct = order[firsts]
    strings = earlier_strings(trigger[distinct], earliest, size[distinct], text.reshape(-1, _LONGEST)[distinct])
    number = np.empty(len(order), np.int64)
    number[order] = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(order))))
    told = np.flatnonzero((earliest[number] < last) | (strings[number] > 0))
    bounds, out = np.searchsorted(sender[told], np.arange(messages.num_rows + 1)), []
    for k, part in enumerate(messages.column("part").to_pylist()):
        own = told[bounds[k] : bounds[k + 1]]
        if len(own):
            out.append((part, phrase[own].tobytes(), earliest[number[own]].tobytes(), strings[number[own]].tobytes()))
    columns = list(zip(*out)) or [()] * 4
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, [pa.int32()] + [pa.binary()] * 3)], names=[x.split()[0] for x in _FOUND.split(", ")])


def _without(rows: pa.Table, found: pa.Table) -> pa.Table:
    """A part's texts without the strings found in earlier documents."""
    if not rows.num_rows:
        return pa.table([pa.array([], k) for k in (rows.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    phrases, first, strings = (np.frombuffer(b"".join(found.column(k).to_pylist()), kind) for k, kind in ((1, np.uint64), (2, np.int64), (3, np.uint32)))
    order = np.argsort(phrases)
    phrases, first, strings = phrases[order], first[order], strings[order]
    sizes, removed, spans, kept = [], [], [], []
    for _, offsets, data, parse, ids in _parses(rows):
        cover = np.zeros(len(data) + 1, np.int32)
        if len(phrases) and len(parse.phrase):
            at = np.minimum(np.searchsorted(phrases, parse.phrase), len(phrases) - 1)
            known = phrases[at] == parse.phrase
            later = np.flatnonzero(known & (first[at] < ids))
            np.add.at(cover, parse.start[later], 1)
            np.add.at(cover, parse.stop[later] + LENGTH - 1, -1)
            some = np.flatnonzero(known & (first[at] == ids) & (strings[at] > 0))
            for k in range(_STRINGS):
                own = parse.start[some[(strings[at[some]] >> np.uint32(k)) & np.uint32(1) == 1]] + k
                np.add.at(cover, own, 1)
                np.add.at(cover, own + LENGTH, -1)
        gone = np.cumsum(cover[:-1]) > 0
        edge = gone.copy()
        edge[1:] &= ~gone[:-1]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        edge[starts] = gone[starts]
        totals = [np.concatenate([[0], np.cumsum(x)]) for x in (gone, edge)]
        left = data[~gone].tobytes()
        bounds = offsets - totals[0][offsets]
        sizes.append(np.diff(offsets))
        removed.append(np.diff(totals[0][offsets]))
        spans.append(np.diff(totals[1][offsets]))
        kept += [left[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    out = rows.select(["doc_id"])
    for name, values in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", spans)):
        out = out.append_column(name, pa.array(np.concatenate(values), pa.int64()))
    return out.append_column("kept", pa.array(kept, pa.binary()))


def _later_copies(rows: DataFrame) -> DataFrame:
    """Address, ``doc_id`` and ``n_bytes`` of texts that a document with a smaller id has as a whole: all of them goes."""
    size = F.octet_length("text").cast("long")
    keyed = rows.where(size >= LENGTH).select("part", "row", "doc_id", size.alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest"))
    number = F.coalesce("doc_id", F.lit(_NO_ID))
    first = keyed.groupBy("digest").agg(F.min(number).alias("first"), F.max(number).alias("last")).where("first < last").select("digest", "first")
    return keyed.join(first, "digest").where(number > F.col("first")).select("part", "row", "doc_id", "n_bytes")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and the ``kept`` bytes.

    A byte goes if a 50-byte string around it also starts in a document with a
    smaller id. Ids are whole numbers; a null one counts as the largest. Rows
    that repeat an id take nothing from each other. A null text is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), utf8(F.col(text)).alias("text"))
    read = texts.groupBy(F.spark_partition_id()).agg(F.sum(F.octet_length("text")).alias("size"))
    size, largest = (n or 0 for n in read.agg(F.sum("size"), F.max("size")).first())
    store = RowStore(texts, max(1, -(-largest // PART_BYTES)))
    copies = saved(_later_copies(store.rows), "copies")
    rows = store.without(copies)
    # where all texts are repeated, every phrase is sent
    dealt = max(buckets(spark, 4), size // _STRINGS * 2 * _LONGEST // OWNED_BYTES)
    parts = rows.select("part", "doc_id", "text").groupBy("part")
    answers = exchange.answers(parts.applyInArrow(_send(exchange.owners(2 * size // _STRINGS)), exchange.MESSAGE))
    phrases = parts.cogroup(answers.groupBy("part")).applyInArrow(_dictionary(dealt), _PHRASES)
    found = phrases.groupBy("deal").applyInArrow(_own, _FOUND)
    left = parts.cogroup(found.groupBy("part")).applyInArrow(_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return left.unionByName(copies.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    found = without_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
