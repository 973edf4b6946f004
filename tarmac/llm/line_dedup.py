"""Repeated runs of lines, found by their pairs of neighbouring lines.

A run of two or more lines that stands at two places has all its pairs of
neighbouring lines there, whatever surrounds it. So the pairs show every
repeated run, however short. Each part of the corpus sends the hashes of its
pairs and learns which are repeated; only those are compared byte by byte. The
first occurrence stays and the lines of the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exchange
from tarmac.llm.arrays import BLANKS, RangeHash, text_chunks
from tarmac.llm.rowstore import RowStore
from tarmac.llm.tables import documents, utf8

#: Documents have about one line in so many bytes; it only sets how many tasks share the exchange of hashes.
_LINE_BYTES = 64
#: A removed run has at least so many letters. Closing brackets, columns of numbers and the like repeat by nature and stay.
LEAST_LETTERS = 12
_NEWLINE = ord("\n")


def _pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """For runs of a part's rows their bytes, and each pair's place among the rows, first line, start, end and hash.

    Whether another line follows a pair doesn't matter. Pairs of blank lines are left out.
    """
    for row, offsets, data in text_chunks(rows.column("text")):
        breaks = np.flatnonzero(data == _NEWLINE)
        text = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
        start = np.concatenate([offsets[:-1], breaks + 1])
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        line = np.arange(len(text)) - np.searchsorted(text, text)
        last = np.append(text[1:] != text[:-1], True)
        end = np.where(last, offsets[text + 1], np.append(start[1:], 0) - 1)
        filled = np.concatenate([[0], np.cumsum(~BLANKS[data])])
        own = np.flatnonzero(~last)
        own = own[filled[end[own + 1]] > filled[start[own]]]
        yield data, row + text[own], line[own], start[own], end[own + 1], RangeHash(data).ranges(start[own], end[own + 1])


def _hashes(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A part's sorted distinct hashes of pairs, and how often each occurs."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(found[-1] for found in _pairs(rows))]), return_counts=True)


def _send(owners: int):
    def run(rows: pa.Table) -> pa.Table:
        hashes, counts = _hashes(rows)
        return exchange.messages(rows.column("part")[0].as_py(), hashes, counts > 1, owners)

    return run


def _places(rows: pa.Table, known: np.ndarray) -> dict[tuple[int, bytes], list[tuple]]:
    """Hash and bytes of a part's pairs with these sorted hashes, and where each stands: no id, id, row and line."""
    out: dict[tuple[int, bytes], list[tuple]] = {}
    if not len(known):
        return out
    ids, numbers = rows.column("doc_id").to_pylist(), rows.column("row").to_pylist()
    for data, row, line, start, end, hashed in _pairs(rows):
        own = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashed), len(known) - 1)] == hashed)
        raw = data.tobytes()
        for k, n, a, b, h in zip(*(x[own].tolist() for x in (row, line, start, end, hashed.view(np.int64)))):
            out.setdefault((h, raw[a:b]), []).append((ids[k] is None, ids[k], numbers[k], n))
    return out


def _candidates(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """A part's distinct pairs whose hash is repeated, each with its first place there and its number of places."""
    kinds = (pa.int64(), pa.binary(), pa.int32(), rows.schema.field("doc_id").type, pa.int64(), pa.int32(), pa.int64())
    out = []
    if rows.num_rows:
        part = rows.column("part")[0].as_py()
        for (hashed, content), places in _places(rows, _hashes(rows)[0][exchange.answered(answers)]).items():
            _, doc_id, row, line = min(places)
            out.append((hashed, content, part, doc_id, row, line, len(places)))
    columns = list(zip(*out)) or [()] * len(kinds)
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["hash", "content", "part", "doc_id", "row", "line", "n"])


def _removed(rows: pa.Table, repeated: pa.Table) -> pa.Table:
    """A part's texts without the pairs that stand at an earlier place too."""
    stays = dict(zip(zip(repeated.column("row").to_pylist(), repeated.column("line").to_pylist()), repeated.column("stays").to_pylist()))
    gone: dict[int, set[int]] = {}
    for places in _places(rows, np.unique(repeated.column("hash").to_numpy().view(np.uint64))).values():
        first = min(places)
        if first[2:] in stays:
            for place in places:
                if place is not first or not stays[first[2:]]:
                    gone.setdefault(place[2], set()).update((place[3], place[3] + 1))
    texts, lines, removed, runs = [], [], [], []
    for row, text in zip(rows.column("row").to_pylist(), rows.column("text").to_pylist()):
        own = _telling(_lines(text), gone[row]) if row in gone else ()
        texts.append("".join(x for k, x in enumerate(_lines(text)) if k not in own) if own else text)
        lines.append(text.count("\n") + 1 if text else 0)
        removed.append(len(own))
        runs.append(sum(k - 1 not in own for k in own))
    out = rows.select(["doc_id"]).append_column("text", pa.array(texts, pa.string()))
    for name, values in (("n_lines", lines), ("n_removed", removed), ("n_chunks", runs)):
        out = out.append_column(name, pa.array(values, pa.int64()))
    return out


def _lines(text: str) -> list[str]:
    """The lines with their ends; together they are the text."""
    *ended, last = text.split("\n")
    return [*(x + "\n" for x in ended), last]


def _telling(lines: list[str], own: set[int]) -> set[int]:
    """The lines of those runs in ``own`` that have enough letters."""
    kept, run = set(), []
    for k in sorted(own):
        if run and run[-1] != k - 1:
            run = []
        run.append(k)
        if k + 1 not in own and sum(map(str.isalpha, "".join(lines[run[0] : k + 1]))) >= LEAST_LETTERS:
            kept.update(run)
    return kept


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, the ``text`` that is left, ``n_lines``, and how many lines (``n_removed``) in how many runs (``n_chunks``) went.

    A line goes if it and a neighbouring line stand together at an earlier
    place too and their run has LEAST_LETTERS letters. Earlier is the row with the
    smaller id, and in a row what comes first; a null id comes last. A null
    text is empty.
    """
    store = RowStore(docs.select(F.col(doc_id).alias("doc_id"), utf8(F.col(text)).alias("text")))
    kind = store.rows.schema["doc_id"].dataType.simpleString()
    size = store.rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = store.rows.groupBy("part")
    answers = exchange.answers(parts.applyInArrow(_send(exchange.owners(size // _LINE_BYTES)), exchange.MESSAGE))
    found = parts.cogroup(answers.groupBy("part")).applyInArrow(
        _candidates, f"hash long, content binary, part int, doc_id {kind}, row long, line int, n long"
    )
    address = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "part", "row", "line")
    places = F.collect_list(F.struct("part", "row", "line"))
    equal = found.groupBy("hash", "content").agg(F.min(address).alias("first"), places.alias("places"), F.sum("n").alias("n")).where("n > 1")
    stays = F.struct("part", "row", "line") == F.struct("first.part", "first.row", "first.line")
    repeated = equal.select("hash", "first", F.inline("places")).select("hash", "part", "row", "line", stays.alias("stays"))
    schema = f"doc_id {kind}, text string, n_lines long, n_removed long, n_chunks long"
    return parts.cogroup(repeated.groupBy("part")).applyInArrow(_removed, schema)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    return without_repeated_lines(documents(spark, data_dir))
