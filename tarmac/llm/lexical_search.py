"""Ranked search for texts by their words.

A first pass stores for every document how many terms it has and how often each
query term occurs. From the totals of the whole corpus follow the weight of a
term and the normaliser of a document, a whole number that grows with its
length. Each task then indexes its documents in blocks: documents with the same
normaliser form a stratum, and a term's postings in a stratum are ordered by how
often the document has it, so an impact is computed once for each such run. The
first run bounds what the stratum can add to a score. A query visits the strata
from the highest bound down and stops where none can reach its best ``k``.

Queries are taken in groups of bounded number, one pass over the corpus each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.arrays import LOWER, byte_set
from tarmac.llm.tables import benchmark, documents, saved, utf8

BEST = 20
QUERIES_PER_PASS = 1 << 14
#: Postings that one task indexes at a time.
BLOCK_POSTINGS = 1 << 21
_PIECE_BYTES = 1 << 22

#: Terms are runs of letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PLAIN = LOWER.copy()
_PLAIN[byte_set([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])] = 0x20
_PLAIN_BYTES = _PLAIN.tobytes()


def _pieces(data: bytes) -> Iterator[bytes]:
    """The text in pieces that end between words, so that a huge text never becomes one list of words."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def _count_terms(vocabulary):
    """Adds to the key column: how many terms the text has, and the number and count of each query term in it."""

    def run(batches):
        known = vocabulary.value
        for batch in batches:
            sizes, starts, terms, counts = [], [0], [], []
            for text in batch.column(1):
                size, own = 0, Counter()
                for piece in _pieces((text.as_py() or "").encode().translate(_PLAIN_BYTES)):
                    words = piece.split()
                    size += len(words)
                    own.update(filter(known.__contains__, words))
                sizes.append(size)
                terms.extend(map(known.__getitem__, own))
                counts.extend(own.values())
                starts.append(len(terms))
            offsets = pa.array(starts, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return run


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Query:
    """``gains``: a term's weight times how often the query has it."""

    number: int
    terms: np.ndarray
    gains: np.ndarray


class StratifiedIndex:
    """The postings of some documents by term, stratum and count."""

    def __init__(self, normalisers: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``sizes``: how many of the postings, ``terms`` and ``counts``, each document has."""
        strata, stratum = np.unique(normalisers, return_inverse=True)
        self.documents, self.strata = len(normalisers), len(strata)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((-counts, stratum[owner], terms))
        self.owner, terms, counts = owner[order], terms[order], counts[order]
        own = stratum[self.owner]
        first = np.ones(len(order), bool)
        first[1:] = (terms[1:] != terms[:-1]) | (own[1:] != own[:-1])
        run = first.copy()
        run[1:] |= counts[1:] != counts[:-1]
        runs = np.flatnonzero(run)
        impacts = 1_000_000_000 * counts[runs] // (1000 * counts[runs] + 12 * strata[own[runs]])
        self.impacts = np.repeat(impacts, np.diff(np.append(runs, len(order))))
        # a list is one term's postings in one stratum
        starts = np.flatnonzero(first)
        self.list_bounds = np.append(starts, len(order))
        self.list_terms, self.list_stratum, self.list_best = terms[starts], own[starts], self.impacts[starts]

    def best(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents with a score above 0, and their scores; of equal ones the first."""
        low, high = (np.searchsorted(self.list_terms, query.terms, side) for side in ("left", "right"))
        lists, gains = _spread(low, high), np.repeat(query.gains, high - low)
        stratum = self.list_stratum[lists]
        bounds = np.bincount(stratum, self.list_best[lists] * gains, self.strata)
        visits = np.argsort(-bounds, kind="stable")
        turn = np.empty(self.strata, np.int64)
        turn[visits] = np.arange(self.strata)
        order = np.argsort(turn[stratum], kind="stable")
        lists, gains, turns = lists[order], gains[order], turn[stratum][order]
        found, scores, done, wave = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 1
        while done < self.strata:
            least = scores[-1] if len(scores) == k else 1
            if bounds[visits[done]] < least:
                break
            a, b = np.searchsorted(turns, [done, done + wave])
            starts, ends = self.list_bounds[lists[a:b]], self.list_bounds[lists[a:b] + 1]
            at = _spread(starts, ends)
            # every score is below 2**53, so sums of doubles are exact
            own = np.bincount(self.owner[at], self.impacts[at] * np.repeat(gains[a:b], ends - starts), self.documents)
            new = np.flatnonzero(own >= least)
            found, scores = np.append(found, new), np.append(scores, own[new].astype(np.int64))
            order = np.lexsort((found, -scores))[:k]
            found, scores = found[order], scores[order]
            done, wave = done + wave, wave * 2
        return found, scores


def _search(queries, k: int):
    """Each block's best documents for every query."""

    def blocks(batches):
        held, postings = [], 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                held.append(part)
                postings += len(part.column("terms").flatten())
                if postings >= BLOCK_POSTINGS:
                    yield pa.Table.from_batches(held)
                    held, postings = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        for table in blocks(batches):
            table = table.sort_by("doc_id").combine_chunks()  # of equal scores the least id comes first
            lists = table.column("terms").combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            counts = table.column("counts").combine_chunks().flatten().to_numpy()
            index = StratifiedIndex(table.column("m").to_numpy(), sizes, lists.flatten().to_numpy(), counts)
            numbers, found, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for query in queries.value:
                own, gained = index.best(query, k)
                numbers += [query.number] * len(own)
                found.append(own)
                scores.append(gained)
            ids = table.column("doc_id").combine_chunks().take(pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), ids, pa.array(np.concatenate(scores), pa.int64())], ["query", "doc_id", "score"])

    return run


def _ranked(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each block's best. ``queries`` (query, words) are at most QUERIES_PER_PASS."""
    context = docs.sparkSession.sparkContext
    wanted = [(r["query"], Counter(r["words"])) for r in queries.collect()]
    names = sorted(set().union(*[words for _, words in wanted]))
    numbers = {name: number for number, name in enumerate(names)}
    vocabulary = context.broadcast({name.encode(): number for name, number in numbers.items()})
    key = docs.schema["doc_id"].dataType.simpleString()
    counted = saved(docs.mapInArrow(_count_terms(vocabulary), f"doc_id {key}, n long, terms array<int>, counts array<long>"), "terms").where("n > 0")
    total, size = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = {name: math.floor(1000 * math.log((2 * total + 2) / (2 * holders.get(number, 0) + 1))) for name, number in numbers.items()}
    prepared = context.broadcast([
        Query(number, np.array([numbers[w] for w in words], np.int64), np.array([weights[w] * n for w, n in words.items()], np.int64))
        for number, words in wanted
    ])
    normalised = counted.where("size(terms) > 0").select("doc_id", F.expr(f"75 + (25 * n * {total}) div {size}").alias("m"), "terms", "counts")
    return normalised.mapInArrow(_search(prepared, k), f"query long, doc_id {key}, score long")


def best_matches(docs: DataFrame, queries: DataFrame, k: int = BEST, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """For every query text its ``k`` best documents: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    Null and empty texts have no terms: such documents are never found, and such queries find nothing. Queries that
    are equal in id and text are one; those that only share an id are ranked apart. Equal scores go by ``doc_id``.
    """
    lower = F.translate(utf8(F.col(text)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = queries.select(F.col(query_id).alias("id"), F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)).alias("words")).distinct().where("size(words) > 0")
    asked = saved(asked.withColumn("query", F.monotonically_increasing_id()), "queries")
    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = [_ranked(source, asked.select("query", "words").where(F.pmod(F.xxhash64("query"), F.lit(passes)) == n), k) for n in range(passes)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "id"), "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that rank highest for every benchmark item."""
    return best_matches(documents(spark, data_dir), benchmark(spark, data_dir))
