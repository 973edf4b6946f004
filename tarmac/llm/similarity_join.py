"""Near-duplicate texts: a Jaccard join on word shingles with adaptive multi-match prefixes.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of at least 0.8. Sorted by frequency, two such sets must share a shingle among
their first ones, the prefix; with a prefix longer by k shingles they must
share k + 1. Each document lengthens its prefix as long as the estimated cost
of its candidates falls.

The join works in stages that move little data and bound every task. They get one text of each set; its copies
only share its result:

1. Slices of the corpus send their hashed shingles to the owners of hash
   ranges, who tell which occur in other documents too. A shingle that is
   frequent inside a slice is settled there and sent once.
2. A set stays a suspect only if at least 80 % of its shingles occur
   elsewhere; nothing else can link it. Equal sets are one class. Suspects that share a prefix shingle
   form blocks. Common shingles stand last in the order of prefixes, so a passage that many texts
   share doesn't draw them into one block.
3. Each block is joined in one task with adaptive prefixes. Candidates that
   are connected already aren't compared. A block that is too large is cut
   into chunks, and every pair of chunks is joined, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import BLANKS, LOWER, RangeHash, mix, slices, text_chunks, word_ranges
from tarmac.llm.components import LINK, connected
from tarmac.llm.rowstore import RowStore
from tarmac.llm.tables import aliased, buckets, documents, restored, saved

SHINGLE_WORDS = 5
#: Similarity of at least SIMILAR / 100.
SIMILAR = 80
#: Shingles of a chunk of a large block; a task holds two chunks.
CHUNK_SHINGLES = 2_000_000
_PACKED = "deal long, slice long, owner int, classes binary, sizes binary, places binary, shingles binary"
_REPEATED = 0xFFFF
#: Shingles are counted by so many hash slots, dealt to so many tasks; the table of all slots' ranks takes a byte each.
_SLOTS, _SLOT_RANGES = 1 << 20, 16
#: What a task sends at a time; a document's place among them takes 16 bits.
_SENT_BYTES, _DOCUMENTS = 12 << 20, 0x8000


def _least_shared(size):
    """How many shingles a set must share with any set that is similar enough."""
    return -(-size * SIMILAR // 100)


def _shingle_sets(column) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets of hashed shingles, each sorted, one after the other; and their sizes."""
    sets, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, offsets, data in text_chunks(column):
        data = LOWER[data]
        starts, ends = word_ranges(data, offsets, BLANKS)
        words = RangeHash(data).ranges(starts, ends)
        count = np.diff(np.searchsorted(starts, offsets))
        shingles = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE_WORDS):
            # a shorter text is one shingle of all its words
            shingles[: len(words) - k] += words[k:] * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % 2**64)
        firsts = np.cumsum(count) - count
        for text in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)).tolist():
            own = words[firsts[text] : firsts[text] + count[text]]
            shingles[firsts[text]] = sum(int(w) * 0x9E3779B97F4A7C15 ** (k + 1) for k, w in enumerate(own)) % 2**64 ^ len(own)
        kept = np.where(count > 0, np.maximum(1, count - SHINGLE_WORDS + 1), 0)
        for text, (first, n) in enumerate(zip(firsts.tolist(), kept.tolist())):
            own = mix(shingles[first : first + n])
            own.sort()
            if n > 1:
                own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            kept[text] = len(own)
            sets.append(own)
        sizes.append(kept)
    return np.concatenate(sets), np.concatenate(sizes)


def _classes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit number for every set: equal for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def with_classes(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The key columns with ``n_shingles`` and ``set_class``, which equal sets share."""
    source = docs.select(*keys, "text")
    schema = ", ".join(f"{k} {source.schema[k].dataType.simpleString()}" for k in keys)

    def run(batches):
        for batch in batches:
            shingles, sizes = _shingle_sets(batch.column(len(keys)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keys)], pa.array(sizes), pa.array(_classes(shingles, sizes))], [*keys, "n_shingles", "set_class"]
            )

    return source.mapInArrow(run, f"{schema}, n_shingles bigint, set_class bigint")


def _rows(out: list[tuple]) -> pa.Table:
    names = [x.split()[0] for x in _PACKED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.int32()] + [pa.binary()] * 4
    return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names=names)


def _send(owners: int):
    """Hashed shingles of a slice of the corpus, to the owners of their ranges.

    What several documents of the slice share is known to be repeated: it goes
    straight to where the slice's sets are gathered, and once to its owner.
    ``deal`` is the owner, or for the slice's own message a number that no
    other slice has, so no group holds more than one slice.
    """

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in slices(batch.column(0), _SENT_BYTES, _DOCUMENTS):
                shingles, sizes = _shingle_sets(texts)
                classes, first = np.unique(_classes(shingles, sizes), return_index=True)
                first.sort()  # one document of each class
                chosen = np.zeros(len(sizes), bool)
                chosen[first] = True
                classes, shingles, sizes = _classes(shingles, sizes)[first], shingles[np.repeat(chosen, sizes)], sizes[first]
                # owner, the hash's low half and the document's place in one number each, made in place
                packed = shingles >> np.uint64(32)
                packed *= np.uint64(owners)
                packed >>= np.uint64(32)
                packed <<= np.uint64(32)
                shingles &= np.uint64(0xFFFFFFFF)
                packed |= shingles
                del shingles
                packed <<= np.uint64(16)
                packed |= np.repeat(np.arange(len(first), dtype=np.uint64), sizes)
                packed.sort()
                hashed, places = packed >> np.uint64(16), packed.astype(np.uint16)
                del packed
                as_before = np.concatenate([[False], hashed[1:] == hashed[:-1]])[: len(hashed)]
                repeated = as_before.copy()
                repeated[:-1] |= as_before[1:]
                out = [(owners + number, number, -1, classes.tobytes(), sizes.tobytes(), places[repeated].tobytes(), hashed[repeated].tobytes())]
                places[repeated] = _REPEATED
                hashed, places = hashed[~as_before], places[~as_before]
                bounds = np.searchsorted(hashed, np.arange(owners + 1, dtype=np.uint64) << np.uint64(32))
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    own = slice(bounds[k], bounds[k + 1])
                    out.append((k, number, k, None, None, places[own].tobytes(), hashed[own].astype(np.uint32).tobytes()))
                yield from _rows(out).to_batches()
                number += 1

    return run


def _own(owners: int):
    """An owner returns the shingles that occur in several slices to these slices."""

    def run(messages: pa.Table) -> pa.Table:
        if messages.column("deal")[0].as_py() >= owners:
            return messages
        places, shingles = (
            [np.frombuffer(x, kind) for x in messages.column(name).to_pylist()] for name, kind in (("places", np.uint16), ("shingles", np.uint32))
        )
        ends = np.cumsum([len(x) for x in places])
        places, shingles = np.concatenate(places), np.concatenate(shingles)
        order = np.argsort(shingles, kind="stable")
        as_before = np.concatenate([[False], shingles[order][1:] == shingles[order][:-1]])
        as_before[:-1] |= as_before[1:]
        repeated = np.zeros(len(order), bool)
        repeated[order] = as_before
        repeated &= places != _REPEATED
        out = []
        for number, owner, start, end in zip(messages.column("slice").to_pylist(), messages.column("owner").to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()):
            own = repeated[start:end]
            if own.any():
                out.append((owners + number, number, owner, None, None, places[start:end][own].tobytes(), shingles[start:end][own].tobytes()))
        return _rows(out)

    return run


def _gather(messages: pa.Table) -> pa.Table:
    """The sets of a slice of which enough occurs elsewhere, with their repeated shingles."""
    places, shingles, classes, sizes = [], [], None, None
    for m in messages.to_pylist():
        places.append(np.frombuffer(m["places"], np.uint16))
        if m["owner"] < 0:
            classes, sizes = np.frombuffer(m["classes"], np.int64), np.frombuffer(m["sizes"], np.int64)
            shingles.append(np.frombuffer(m["shingles"], np.uint64))
        else:
            shingles.append(np.frombuffer(m["shingles"], np.uint32) | np.uint64(m["owner"] << 32))
    places, shingles = np.concatenate(places), np.concatenate(shingles)
    counts = np.bincount(places, minlength=len(classes))
    enough = counts >= _least_shared(sizes)
    enough &= sizes > 0
    own = enough[places]
    places, shingles = places[own], shingles[own]
    shingles = shingles[np.lexsort((shingles, places))]
    ends = np.cumsum(counts[enough]).tolist()
    sets = [shingles[a:b].tobytes() for a, b in zip([0, *ends], ends)]
    return pa.table(
        [pa.array(classes[enough]), pa.array(sizes[enough]), pa.array(counts[enough]), pa.array(sets, pa.binary())],
        names=["set_class", "size", "repeated", "shingles"],
    )


def _hubs(shingles: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links from every class to the first one with the same shingle; and that one for each shingle."""
    order = np.argsort(shingles, kind="stable")
    shingles, classes = shingles[order], classes[order]
    first = np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)]
    hub = classes[first][np.cumsum(first) - 1]
    links = np.unique(np.stack([classes, hub])[:, classes != hub], axis=1)
    return links[0], links[1], shingles[first], classes[first]


def _slot_counts(batches):
    """How many of a task's shingles fall into each slot."""
    counts = np.zeros(_SLOTS, np.uint32)
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64)
        counts += np.bincount((shingles % _SLOTS).astype(np.int64), minlength=_SLOTS).astype(np.uint32)
    if counts.any():
        parts = [x.tobytes() for x in np.split(counts, _SLOT_RANGES)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_SLOT_RANGES), pa.int32()), pa.array(parts, pa.binary())], ["slots", "counts"])


def _slot_ranks(rows: pa.Table) -> pa.Table:
    """The logarithm of each slot's total count, in eighths."""
    total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.float64) for x in rows.column("counts"))
    ranks = np.minimum(255, 8 * np.log2(total + 1)).astype(np.uint8)
    return pa.table({"slots": rows.column("slots")[:1], "ranks": pa.array([ranks.tobytes()], pa.binary())})


def _commonness(suspects: DataFrame) -> np.ndarray:
    """A rank for every slot: the more common its shingles, the higher. It takes a megabyte for any corpus."""
    counts = suspects.select("shingles").mapInArrow(_slot_counts, "slots int, counts binary")
    ranks = np.zeros((_SLOT_RANGES, _SLOTS // _SLOT_RANGES), np.uint8)
    for row in counts.groupBy("slots").applyInArrow(_slot_ranks, "slots int, ranks binary").collect():
        ranks[row["slots"]] = np.frombuffer(row["ranks"], np.uint8)
    return ranks.reshape(-1)


def _prefixes(dealt: int, ranks):
    """Links between suspects of one task that share a prefix shingle; one class for each shingle goes on."""

    def run(batches):
        for batch in batches:
            classes, shingles = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for key, size, repeated, own in zip(*(c.to_pylist() for c in batch.columns)):
                # the shingles that occur nowhere else come first in its order, then the others by rank and hash
                length = size - _least_shared(size) + 1 - (size - repeated)
                own = np.frombuffer(own, np.uint64)
                shingles.append(own[np.argsort(ranks.value[own % _SLOTS], kind="stable")[:length]])
                classes.append(np.full(len(shingles[-1]), key))
            a, b, rest, hubs = _hubs(np.concatenate(shingles), np.concatenate(classes))
            target = (mix(rest) % np.uint64(dealt)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            bounds = np.searchsorted(target[order], np.arange(dealt + 1))
            deals = np.flatnonzero(np.diff(bounds)).tolist()
            parts = [order[bounds[k] : bounds[k + 1]] for k in deals]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([-1, *deals], pa.int32()),
                    pa.array([a.tobytes(), *(rest[p].tobytes() for p in parts)], pa.binary()),
                    pa.array([b.tobytes(), *(hubs[p].tobytes() for p in parts)], pa.binary()),
                ],
                ["deal", "x", "y"],
            )

    return run


def _unpacked(batches):
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.int64) for k in (1, 2))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _shared_prefixes(rows: pa.Table) -> pa.Table:
    shingles = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.uint64)
    classes = np.frombuffer(b"".join(rows.column("y").to_pylist()), np.int64)
    a, b, _, _ = _hubs(shingles, classes)
    return pa.table({"a": a, "b": b})


def join_block(sets: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the sets' components; ``sizes`` also count shingles that no other set has.

    The set with number r looks for partners with its own prefix length: it is
    longer by k shingles than needed, and a partner must share k + 1 of them.
    The k taken has the least estimated cost: postings read, and for each
    candidate a comparison; at most 1 / (k + 1) of the postings are candidates.
    """
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, codes, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((codes, frequency[codes], owner))
    codes = codes[order]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    needed = _least_shared(sizes)
    # how far a prefix must be lengthened to reach each shingle; those of one set only come before all others
    reach = np.arange(len(codes)) - np.repeat(starts + lengths - needed, lengths)
    by_code = np.argsort(codes, kind="stable")
    posted, posted_reach = owner[by_code], reach[by_code]
    first = np.searchsorted(codes[by_code], np.arange(len(frequency) + 1))
    root, marked, links = list(range(len(sets))), np.zeros(len(frequency), bool), []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for r in range(len(sets)):
        own = codes[starts[r] : ends[r]]
        base = int(lengths[r] - needed[r])
        read = np.cumsum(frequency[own])[base:]
        more = np.arange(len(read)) + 1
        match = int(more[np.argmin(read * (1 + lengths[r] / more))])
        prefix = own[: base + match]
        spans = [slice(first[c], first[c + 1]) for c in prefix.tolist()]
        found = np.concatenate([posted[s] for s in spans])
        found = found[np.concatenate([posted_reach[s] for s in spans]) < match]
        shared = np.bincount(found, minlength=len(sets))
        near = np.flatnonzero(shared >= match)
        near = near[(near != r) & (sizes[near] >= needed[r]) & (needed[near] <= sizes[r])]
        mine = find(r)
        near = [s for s in near.tolist() if find(s) != mine]
        if not near:
            continue
        marked[own] = True
        common = np.add.reduceat(marked[np.concatenate([codes[starts[s] : ends[s]] for s in near])].astype(np.int64), np.cumsum([0, *lengths[near[:-1]]]))
        marked[own] = False
        for s in np.array(near)[100 * common >= SIMILAR * (sizes[r] + sizes[near] - common)].tolist():
            other = find(s)
            if other != mine:
                root[max(other, mine)] = mine = min(other, mine)
                links.append((r, s))
    return links


def _join(rows: pa.Table) -> pa.Table:
    """The links inside each block of a task."""
    blocks = rows.column("block").to_numpy()
    classes, sizes, sets = rows.column("set_class").to_numpy(), rows.column("size").to_numpy(), rows.column("shingles")
    order = np.argsort(blocks, kind="stable")
    links = [np.zeros((2, 0), np.int64)]
    for own in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        if len(own) > 1:
            found = join_block([np.frombuffer(sets[k].as_py(), np.uint64) for k in own.tolist()], sizes[own])
            if found:
                links.append(classes[own][np.array(found).T])
    a, b = np.concatenate(links, axis=1)
    return pa.table({"a": a, "b": b})


def linked_classes(docs: DataFrame, chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """``node`` and ``root``: classes of sets with the smallest class that links lead to."""
    spark = docs.sparkSession
    dealt = min(0x7FFF, buckets(spark, 2))
    packed = docs.select("text").mapInArrow(_send(dealt), _PACKED).groupBy("deal").applyInArrow(_own(dealt), _PACKED)
    suspects = saved(packed.groupBy("slice").applyInArrow(_gather, "set_class long, size long, repeated long, shingles binary"), "suspects")
    ranks = spark.sparkContext.broadcast(_commonness(suspects))
    sent = saved(suspects.mapInArrow(_prefixes(dealt, ranks), "deal int, x binary, y binary"), "prefixes")
    near = sent.where("deal < 0").mapInArrow(_unpacked, LINK)
    far = sent.where("deal >= 0").groupBy("deal").applyInArrow(_shared_prefixes, LINK)
    blocks = connected(near.unionByName(far))
    roots = blocks.select(F.col("root").alias("node"), "root").distinct()
    # where each set goes is settled on narrow rows; the sets themselves move to their tasks only
    sized = suspects.select("set_class", "repeated").join(blocks.unionByName(roots).withColumnsRenamed({"node": "set_class", "root": "block"}), "set_class")
    weights = sized.groupBy("block").agg(F.ceil(F.sum("repeated") / chunk_shingles).cast("int").alias("chunks"))
    placed = sized.select("set_class", "block").distinct().join(weights, "block")
    cut = suspects.join(placed, "set_class").withColumn("chunk", F.pmod(F.xxhash64("set_class"), F.col("chunks")).cast("int"))
    # every pair of chunks meets once; the usual block is one chunk and shares its task with others
    pair = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.struct(F.least(k, "chunk").alias("i"), F.greatest(k, "chunk").alias("j")))
    tiles = cut.select("block", "set_class", "size", "shingles", "chunks", F.explode(pair).alias("tile"))
    deal = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("block"), F.lit(dealt))).otherwise(F.xxhash64("block", "tile"))
    return connected(tiles.withColumn("deal", deal).groupBy("deal").applyInArrow(_join, LINK))


def _components(store: RowStore, doc_id: str, text: str) -> DataFrame:
    """The address and ``id`` of every stored row, ``n_shingles`` and ``component``; texts without words have none.

    Of equal sets only one text is compared with others, so copies cost no more than their class.
    """
    keys = ["part", "row", "id"]
    rows = store.rows.select("part", "row", F.col(doc_id).alias("id"), F.col(text).alias("text"))
    rows = saved(with_classes(rows, keys), "classes")
    firsts = rows.where("n_shingles > 0").groupBy("set_class").agg(F.min(F.struct("part", "row")).alias("first"))
    links = linked_classes(store.at(firsts.select("first.*")).select(F.col(text).alias("text")))
    rows = rows.join(links.withColumnRenamed("node", "set_class"), "set_class", "left")
    return rows.select(*keys, "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_class")).alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Rows without words (null, empty, blanks) link with nothing. Rows with
    equal sets link; a null id gets the smallest other id of its component.
    """
    store = RowStore(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    rows = _components(store, "doc_id", "text").withColumnRenamed("id", "doc_id")
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest id stays."""
    plain, columns = aliased(docs)
    store = RowStore(plain)
    rows = _components(store, columns[doc_id], columns[text]).where("component is not null")
    address = F.struct(F.col("id").isNull(), "id", "part", "row")
    first = rows.groupBy("component").agg(F.min(address).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = rows.join(first, "component").where("first.part != part or first.row != row")
    return restored(store.without(dropped), columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(documents(spark, data_dir))
