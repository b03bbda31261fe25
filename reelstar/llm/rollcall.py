"""Finding strings that stand in more than one place, without moving the text to them.

Documents are dealt into chunks of a few megabytes.  A chunk names its strings by hashes and asks about
them: each name goes to the shard that its first bits choose, a shard sees who else asked for the same
name, and one bit per name comes back.  A chunk asks for a name once however often it holds it, so a
string that fills a third of all documents weighs no more in its shard than a few others.

Later steps read a chunk again and need the same names in the same order; that holds because names are
sorted, whatever order a chunk's rows arrive in.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20
ASKED = "round int, shard long, chunk long, n int, names binary, marks binary, ranks binary"
REPLY = "round int, shard long, chunk long, n int, shared binary, beaten binary"


def deal(documents: DataFrame) -> tuple[DataFrame, int]:
    """``chunk``, ``doc_id`` and ``text`` with each chunk's rows in one partition, and the bits that number the chunks."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, math.ceil(math.log2(max(1, size / CHUNK_BYTES))))
    chunk = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - bits).alias("chunk")
    return documents.select(chunk, "doc_id", "text").repartition("chunk"), bits


def packed(values: np.ndarray) -> bytes:
    """Unsigned numbers byte plane by byte plane: small ones leave planes of zeros, which shuffles compress away."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(planes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(planes.as_buffer(), np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0]


def ask(chunk: int, bits: int, turn: int, names: np.ndarray, marks: np.ndarray | None = None, ranks: np.ndarray | None = None) -> pa.RecordBatch:
    """Questions about sorted distinct ``names``.  ``marks`` tell apart different strings of one name; of all that
    ask for a string, those with the lowest of ``ranks`` are not beaten."""
    none = np.zeros(len(names), np.uint64)
    marks, ranks = none if marks is None else marks, none if ranks is None else ranks
    cuts = np.searchsorted(names, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)).tolist() + [len(names)]
    full = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    rows = [
        (turn, s, chunk, b - a, packed(np.diff(names[a:b], prepend=np.uint64(0))), packed(marks[a:b]), packed(ranks[a:b]))
        for s, a, b in full
    ]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in ASKED.split(", ")])


def _answered(table):
    counts = table["n"].to_numpy()
    names, marks, ranks = (
        np.concatenate([np.cumsum(x, dtype=np.uint64) if sums else x for x in map(unpacked, table[c])])
        for c, sums in (("names", True), ("marks", False), ("ranks", False))
    )
    order = np.argsort(names)
    same = names[order][1:] == names[order][:-1]
    if (same & (marks[order][1:] != marks[order][:-1])).any():
        order = np.lexsort((marks, names))
        same = (names[order][1:] == names[order][:-1]) & (marks[order][1:] == marks[order][:-1])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    size = np.diff(np.append(first, len(order)))
    shared, beaten = np.zeros(len(order), bool), np.zeros(len(order), bool)
    shared[order] = np.repeat(size > 1, size)
    beaten[order] = ranks[order] > np.repeat(np.minimum.reduceat(ranks[order], first), size)
    ends = np.cumsum(counts)[:-1]
    bits = [pa.array([np.packbits(x).tobytes() for x in np.split(y, ends)], pa.binary()) for y in (shared, beaten)]
    return pa.Table.from_arrays([*(table[c] for c in ("round", "shard", "chunk", "n")), *bits], [f.split()[0] for f in REPLY.split(", ")])


def answers(asked: DataFrame) -> DataFrame:
    """Each shard's replies: for every name, whether another chunk asked for it too, and whether one with a lower rank did."""
    return asked.groupBy("round", "shard").applyInArrow(_answered, REPLY)


def heard(replies: pa.Table, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's replies of one round, in the order of its sorted names."""
    rows = sorted((r for r in replies.to_pylist() if r["round"] == turn), key=lambda r: r["shard"])
    read = lambda k: np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(r[k], np.uint8), count=r["n"]).astype(bool) for r in rows)])
    return read("shared"), read("beaten")


def per_chunk(dealt: DataFrame, replies: DataFrame | None, function: Callable, schema: str) -> DataFrame:
    """Run ``function(rows, replies)`` over every chunk; it returns one Arrow table."""
    if replies is None:
        return dealt.groupBy("chunk").applyInArrow(lambda rows: function(rows, None), schema)
    return dealt.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(lambda rows, told: function(rows, told), schema)
