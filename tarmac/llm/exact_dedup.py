"""Exact duplicates by an exchange of compressed fingerprints.

Each part of the corpus sends its sorted distinct 64-bit fingerprints,
Golomb-coded, to the owners of their ranges. An owner answers every part with
a bitmap of the fingerprints that occur elsewhere too. Only the texts behind
set bits, the suspects, are then grouped by their bytes. Copies inside a task
are merged before the shuffle, so a text that fills a third of the corpus
sends one row per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import exchange
from tarmac.llm.rowstore import RowStore
from tarmac.llm.tables import aliased, documents, restored, utf8


def normalised(text: str | Column) -> Column:
    """A text with every run of blanks as one space; null is the empty text."""
    return F.regexp_replace(utf8(F.col(text) if isinstance(text, str) else text), r"[\x20\x09-\x0D]+", " ")


def _fingerprints(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints, each row's place among them, and how many rows have each."""
    digests = b"".join(rows.column("_sha").to_pylist())
    first = np.frombuffer(digests, ">u8")[::4].astype(np.uint64)
    return np.unique(first, return_inverse=True, return_counts=True)


def _send(owners: int):
    def run(rows: pa.Table) -> pa.Table:
        prints, _, counts = _fingerprints(rows)
        return exchange.messages(rows.column("part")[0].as_py(), prints, counts > 1, owners)

    return run


def _suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Addresses of a part's rows whose fingerprint was answered as repeated."""
    if not rows.num_rows:
        return pa.table({"part": pa.array([], pa.int32()), "row": pa.array([], pa.int64())})
    _, place, _ = _fingerprints(rows)
    return rows.select(["part", "row"]).filter(pa.array(exchange.answered(answers)[place]))


def _grouped(docs: DataFrame, doc_id: str, text: str) -> tuple[RowStore, DataFrame]:
    """The stored documents, and for every text that occurs more than once its first row and its number of rows."""
    store = RowStore(docs.withColumn("_sha", F.unhex(F.sha2(normalised(text), 256))))
    hashes = store.rows.select("part", "row", "_sha")
    sent = hashes.groupBy("part").applyInArrow(_send(exchange.owners(hashes.count())), exchange.MESSAGE)
    answers = exchange.answers(sent)
    suspects = hashes.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_suspects, "part int, row long")
    first = F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), "part", "row"))
    equal = store.at(suspects).groupBy("_sha", normalised(text).alias("_bytes")).agg(first.alias("_first"), F.count(F.lit(1)).alias("_size"))
    return store, equal.where("_size > 1").drop("_bytes")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row the group of equal texts that it belongs to.

    Texts are equal when their bytes are, after each run of blanks became one
    space; null counts as empty. Of equal texts the row with the smallest id
    stays; a null id comes last, and of rows that repeat an id one stays.
    """
    store, groups = _grouped(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "doc_id", "text")
    rows = store.rows.select("doc_id", "part", "row", "_sha").join(groups, "_sha", "left")
    stays = F.col("_first").isNull() | ((F.col("_first.part") == F.col("part")) & (F.col("_first.row") == F.col("row")))
    return rows.select(
        "doc_id",
        F.when(F.col("_first").isNull(), F.col("doc_id")).otherwise(F.col("_first.id")).alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        stays.alias("kept"),
        F.lower(F.hex("_sha")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    plain, columns = aliased(docs)
    store, groups = _grouped(plain, columns[doc_id], columns[text])
    rows = store.rows.select("part", "row", "_sha").join(groups, "_sha")
    dropped = rows.where("_first.part != part or _first.row != row")
    return restored(store.without(dropped), columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of equal texts among all documents."""
    return duplicate_groups(documents(spark, data_dir))
