"""Packing tokenised documents into training sequences with a grouping genetic algorithm.

Every document becomes its token ids and one end id, cut into pieces of at
most a sequence's length. Pieces are dealt to islands of bounded size. Each
island evolves a few packings: a child takes over one parent, whole
well-filled sequences of the other are injected, sequences that now hold a
piece twice are taken apart, and displaced pieces go where they fit best.
Between epochs the patterns of the best sequences migrate to other islands,
full sequences are final, and the pieces of the others meet in fewer islands.
"""

from __future__ import annotations

import json
import os
import random
import re
import unicodedata
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.arrays import text_chunks
from tarmac.llm.rowstore import RowStore
from tarmac.llm.tables import documents, saved, tokenizer_dir

SEQUENCE_TOKENS = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
ISLAND_PIECES = 20_000
POPULATION = 4
GENERATIONS = 24
ELITES = 64
_REMEMBERED_WORDS = 300_000
_PIECE = "piece int, start bigint, length bigint, ids binary"


class WordTokens:
    """Token ids of white-space separated words, for a vocabulary whose tokens never cross white space.

    Words are remembered, as most of a text is words seen before. New words in
    plain Latin script are encoded many at a time by the same merges in a
    faster encoder; all others by the tokenizer itself, and so are whole texts
    that contain one of its added tokens, such as an end mark.
    """

    _MARK = b"\x02"
    _PLAIN = regex.compile(r"[\x21-\x7E¡-¬®-ɏ]+")
    _PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(map(re.escape, added)) or rb"(?!)")
        model = json.loads(definition)["model"]
        suffix, vocabulary = model["end_of_word_suffix"], model["vocab"]
        symbols = _byte_symbols()

        def raw(token: str) -> bytes:
            ends = token.endswith(suffix)
            return bytes(symbols[c] for c in (token[: -len(suffix)] if ends else token)) + self._MARK * ends

        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # a word's last byte joins the end mark before anything else; then merges follow their order
        order = [c + suffix for c in symbols] + list(symbols) + [a + b for a, b in pairs]
        self.encoder = tiktoken.Encoding("words", pat_str="[^\x02]+\x02", mergeable_ranks={raw(t): k for k, t in enumerate(order)}, special_tokens={})
        self.ids = np.array([vocabulary[t] for t in order], np.uint32)
        self.last = np.array([t.endswith(suffix) for t in order])
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        plain, parts = [], []
        for word in words:
            text = word.decode()
            if self._PLAIN.fullmatch(text):
                own = self._PARTS.findall(unicodedata.normalize("NFC", text).lower())
                plain.append((word, len(own)))
                parts += own
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                self.known[word] = np.array(ids, "<u4").tobytes()
        if plain:
            ranks = np.array(self.encoder.encode_ordinary("\x02".join(parts) + "\x02"))
            ends = np.flatnonzero(self.last[ranks]) + 1
            data, at = self.ids[ranks].astype("<u4").tobytes(), 0
            for (word, _), end in zip(plain, (4 * ends[np.cumsum([n for _, n in plain]) - 1]).tolist()):
                self.known[word] = data[at:end]
                at = end

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        words = [text.split() for text in texts]
        known = self.known
        new = {w for own in words for w in own if w not in known}
        if new:
            self._learn(list(new))
            known = self.known
            if missing := [w for w in {w for own in words for w in own} if w not in known]:
                self._learn(missing)
        return [self._whole(text) if self.added.search(text) else b"".join(map(known.__getitem__, own)) for text, own in zip(texts, words)]

    def _whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


_LOADED: dict[int, WordTokens] = {}


def pieces(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit numbers).

    ``vocabulary`` is a tokenizer file on the driver. A null or empty text is
    the end id alone.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches):
        key = hash(shared.value)
        if key not in _LOADED:
            _LOADED[key] = WordTokens(shared.value)
        for batch in batches:
            for row, offsets, data in text_chunks(batch.column(1)):
                raw = data.tobytes()
                encoded = _LOADED[key].encode([raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
                cut = [(k, n, ids[4 * n : 4 * (n + length)]) for k, ids in enumerate(x + end for x in encoded) for n in range(0, len(ids) // 4, length)]
                owner, start, ids = zip(*cut)
                start = np.array(start)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(np.array(owner) + row)), pa.array((start // length).astype(np.int32)), pa.array(start),
                        pa.array(np.array([len(x) // 4 for x in ids])), pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {_PIECE}")


class Packing:
    """Pieces in sequences of one capacity, with the sequences found by their free space."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.sequences: dict[int, list[int]] = {}
        self.free: dict[int, int] = {}
        self.place: dict[int, int] = {}
        self.by_space: dict[int, set[int]] = {}
        self.spaces = 0  # bit s: a sequence has s tokens free
        self.next = 0

    def copy(self) -> "Packing":
        new = Packing(self.lengths, self.capacity)
        new.sequences = {k: v.copy() for k, v in self.sequences.items()}
        new.free, new.place = self.free.copy(), self.place.copy()
        new.by_space = {k: v.copy() for k, v in self.by_space.items()}
        new.spaces, new.next = self.spaces, self.next
        return new

    def _index(self, sequence: int, space: int) -> None:
        self.free[sequence] = space
        self.by_space.setdefault(space, set()).add(sequence)
        self.spaces |= 1 << space

    def _unindex(self, sequence: int) -> int:
        space = self.free.pop(sequence)
        alike = self.by_space[space]
        alike.remove(sequence)
        if not alike:
            self.spaces &= ~(1 << space)
        return space

    def add(self, pieces: list[int]) -> None:
        """A new sequence."""
        self.sequences[self.next] = list(pieces)
        for piece in pieces:
            self.place[piece] = self.next
        self._index(self.next, self.capacity - sum(self.lengths[p] for p in pieces))
        self.next += 1

    def remove(self, sequence: int) -> list[int]:
        self._unindex(sequence)
        return self.sequences.pop(sequence)

    def best_fit(self, pieces: list[int]) -> None:
        """Longest first, each into the sequence that it fills best."""
        for piece in sorted(pieces, key=lambda p: (-self.lengths[p], p)):
            length = self.lengths[piece]
            fitting = self.spaces >> length
            if not fitting:
                self.add([piece])
                continue
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = next(iter(self.by_space[space]))
            self._unindex(sequence)
            self.sequences[sequence].append(piece)
            self.place[piece] = sequence
            self._index(sequence, space - length)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better; then uneven filling, which leaves room to use."""
        return -len(self.sequences), sum(s * s * len(x) for s, x in self.by_space.items())

    def inject(self, sequences: list[list[int]]) -> None:
        """Take over whole sequences; what shared a sequence with their pieces is placed anew."""
        taken = {p for s in sequences for p in s}
        displaced = [p for k in {self.place[p] for p in taken} for p in self.remove(k) if p not in taken]
        for sequence in sequences:
            self.add(sequence)
        self.best_fit(displaced)


def evolve(lengths: list[int], capacity: int, elites: list[list[int]], seed: int) -> Packing:
    """The best packing of an island's pieces; ``elites`` are length patterns of full sequences elsewhere."""
    chance = random.Random(seed)
    population = []
    for k in range(POPULATION):
        new = Packing(lengths, capacity)
        if k:  # different parents: some pieces are placed before the others
            new.best_fit(chance.sample(range(len(lengths)), len(lengths) * k // (2 * POPULATION)))
        new.best_fit([p for p in range(len(lengths)) if p not in new.place])
        population.append(new)
    by_length: dict[int, list[int]] = {}
    for piece, length in enumerate(lengths):
        by_length.setdefault(length, []).append(piece)
    migrants = []
    for pattern in elites:
        if all(len(by_length.get(n, ())) >= pattern.count(n) for n in set(pattern)):
            migrants.append([by_length[n].pop() for n in pattern])
    least = -(-sum(lengths) // capacity)
    if migrants:
        population[-1].inject(migrants)
    for _ in range(GENERATIONS):
        population.sort(key=Packing.fitness, reverse=True)
        if len(population[0].sequences) <= least:
            break
        first, second = chance.sample(population, 2)
        child = first.copy()
        full = sorted(second.sequences, key=lambda k: (second.free[k], k))[: max(1, len(second.sequences) // 2)]
        child.inject([second.sequences[k] for k in chance.sample(full, max(1, len(full) // 8))])
        open_sequences = sorted(child.free, key=lambda k: (-child.free[k], k))[: 2 + len(child.free) // 50]
        child.best_fit([p for k in open_sequences for p in child.remove(k)])
        if child.fitness() > population[-1].fitness():
            population[-1] = child
    return max(population, key=Packing.fitness)


def _island(capacity: int, epoch: int, elites: list[list[int]]):
    def run(rows: pa.Table) -> pa.Table:
        island = rows.column("island")[0].as_py()
        lengths = rows.column("length").to_pylist()
        best = evolve(lengths, capacity, elites, island)
        sequence, offset, free = [0] * len(lengths), [0] * len(lengths), [0] * len(lengths)
        for number, own in enumerate(best.sequences.values()):
            at, space = 0, capacity - sum(lengths[p] for p in own)
            for piece in own:
                sequence[piece], offset[piece], free[piece] = (epoch << 56) | (island << 24) | number, at, space
                at += lengths[piece]
        out = rows.drop_columns(["island"])
        for name, values in (("sequence_id", sequence), ("offset", offset), ("free", free)):
            out = out.append_column(name, pa.array(values, pa.int64()))
        return out

    return run


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``capacity``.

    Sequences have no gaps. Rows may repeat; each is packed.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema.fields)
    placed = f"{schema}, sequence_id bigint, offset bigint, free bigint"
    left, done, epoch, islands = items, [], 0, None
    elites: list[list[int]] = []
    while True:
        count = left.count()
        fewer = max(1, -(-count // island_pieces))
        last = fewer == 1 or (islands is not None and fewer >= islands)
        islands = fewer
        dealt = left.withColumn("island", F.pmod(F.monotonically_increasing_id(), F.lit(islands)).cast("int"))
        packed = saved(dealt.groupBy("island").applyInArrow(_island(capacity, epoch, elites), placed), "packed")
        if last:
            return reduce(DataFrame.unionByName, [*done, packed]).drop("free")
        full = F.col("free") == 0
        done.append(packed.where(full))
        left = packed.where(~full).drop("sequence_id", "offset", "free")
        patterns = packed.where(full).groupBy("sequence_id").agg(F.collect_list("length").alias("pattern")).where("size(pattern) > 1")
        elites = [r["pattern"] for r in patterns.orderBy(F.xxhash64("sequence_id")).limit(ELITES).collect()]
        epoch += 1


def _by_part(rows: pa.Table) -> pa.Table:
    """Where the pieces of a part go, in the order of its rows."""
    rows = rows.sort_by("row")
    lists = [pa.array([rows.column(name).to_numpy()], pa.list_(pa.int64())) for name in ("sequence_id", "offset")]
    return pa.table([rows.column("part")[:1], *lists], names=["part", "_sequences", "_offsets"])


def packed_documents(docs: DataFrame, vocabulary: str, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """Every piece of every document with its ``ids``, and the ``sequence_id`` and ``offset`` where it goes.

    The pieces of a sequence in the order of their offsets are its tokens.
    Only lengths are moved to be packed; the ids stay where they were stored.
    """
    stored = RowStore(pieces(docs, vocabulary)).rows
    placed = pack(stored.select("part", "row", "length"), island_pieces=island_pieces)
    places = placed.groupBy("part").applyInArrow(_by_part, "part int, _sequences array<long>, _offsets array<long>")
    at = F.col("row").cast("int")
    return stored.join(places, "part").select(
        "doc_id", "piece", "start", "length", "ids", F.get("_sequences", at).alias("sequence_id"), F.get("_offsets", at).alias("offset")
    )


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences; ``ids_crc32`` is the checksum of a piece's ids."""
    packed = packed_documents(documents(spark, data_dir), os.path.join(tokenizer_dir(), VOCABULARY))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
