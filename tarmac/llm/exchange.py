"""Which hashes occur in several parts of a corpus, without sending the hashes whole.

Each part sends its sorted distinct hashes, Golomb-coded, to the owners of
their ranges. An owner merges them and answers every part with a bitmap: the
hashes that occur more than once in the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm import golomb

MESSAGE = "part int, owner int, n int, width int, quotients binary, remainders binary, repeated binary"
ANSWER = "part int, owner int, n int, repeated binary"


def owners(hashes: int) -> int:
    """How many owners to deal hashes to: they and what each receives grow with the root of the corpus."""
    return 1 << max(0, round(math.log2(max(1.0, math.sqrt(hashes / 4096)))))


def messages(part: int, hashes: np.ndarray, repeated: np.ndarray, owners: int, bits: int = 64) -> pa.Table:
    """A part's sorted distinct hashes below 2**bits; ``repeated`` says which the part alone shows to be repeated."""
    shift = np.uint64(bits - int(math.log2(owners)))
    owner = (hashes >> shift).astype(np.int64) if owners > 1 else np.zeros(len(hashes), np.int64)
    bounds, out = np.searchsorted(owner, np.arange(owners + 1)), []
    for k in np.flatnonzero(np.diff(bounds)).tolist():
        own = slice(bounds[k], bounds[k + 1])
        start = np.uint64(k) << shift if k else np.uint64(0)
        out.append((part, k, int(bounds[k + 1] - bounds[k]), *golomb.encode(hashes[own] - start), np.packbits(repeated[own]).tobytes()))
    kinds = [pa.int32()] * 4 + [pa.binary()] * 3
    columns = list(zip(*out)) or [()] * len(kinds)
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=[x.split()[0] for x in MESSAGE.split(", ")])


def _own(received: pa.Table) -> pa.Table:
    rows = received.to_pylist()
    hashes = [golomb.decode(m["n"], m["width"], m["quotients"], m["remainders"]) for m in rows]
    _, inverse, senders = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    own = np.concatenate([np.unpackbits(np.frombuffer(m["repeated"], np.uint8), count=m["n"]) for m in rows])
    repeated = np.bincount(inverse, own, len(senders)) + senders > 1
    cuts = np.cumsum([m["n"] for m in rows])[:-1]
    bitmaps = [np.packbits(x).tobytes() for x in np.split(repeated[inverse], cuts)]
    return received.select(["part", "owner", "n"]).append_column("repeated", pa.array(bitmaps, pa.binary()))


def answers(sent: DataFrame) -> DataFrame:
    """The owners' answers to all messages."""
    return sent.groupBy("owner").applyInArrow(_own, ANSWER)


def answered(received: pa.Table) -> np.ndarray:
    """The answers to one part together: for each of its sorted distinct hashes whether it is repeated."""
    rows = sorted(received.to_pylist(), key=lambda a: a["owner"])
    bitmaps = [np.unpackbits(np.frombuffer(a["repeated"], np.uint8), count=a["n"]) for a in rows]
    return np.concatenate(bitmaps).astype(bool) if bitmaps else np.zeros(0, bool)
