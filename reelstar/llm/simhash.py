"""Near-duplicate documents by SimHash: all pairs of fingerprints within a few bits, exactly.

Distinct fingerprints are sorted into tiles by the population counts of their two halves.  Two
fingerprints differ in at least as many bits as those counts differ, so only tiles whose counts are
within the radius meet; each such pair of tiles is compared in full with exclusive-or and bit counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.blocks import IN_WORD, Block, map_blocks, words_of
from reelstar.llm.components import spanning_links
from reelstar.llm.expressions import row_key
from reelstar.operators.graph import link_components
from reelstar.session import checkpoint_root

LOWER = np.where((np.arange(256) > 64) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
SEED = 42
TILE = 16384


def fingerprints_of(block: Block, shingle: int) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is set if over half of the shingles' hashes set it."""
    spaced = np.insert(LOWER[block.data], block.offsets[1:], 32)
    inside = IN_WORD[spaced]
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # each word and the one space behind it
    joined = np.where(inside, spaced, 32).astype(np.uint8)[keep]
    border = np.concatenate([[0], np.cumsum(keep)])[block.offsets + np.arange(len(block.offsets))]
    words = words_of(Block(block.rows, joined, border))
    counts = np.maximum(words.counts - shingle + 1, np.minimum(words.counts, 1))
    row = np.repeat(np.arange(len(counts)), counts)
    first = words.first[row] + np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    last = np.minimum(first + shingle, words.first[row + 1]) - 1
    content = joined.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(content[a:b], SEED) for a, b in zip(words.starts[first].tolist(), words.ends[last].tolist())), np.uint64, len(row)
    )
    result, full = np.zeros(len(counts), np.uint64), np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[full], axis=0, dtype=np.int32)
        result[full] = np.packbits(2 * ones > counts[full, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return result


def simhash(documents: DataFrame, shingle: int = 4, keep: str = "doc_id") -> DataFrame:
    """``keep`` and ``bits``, the fingerprint as a signed long, of every whole text; zero for one without words."""

    def marked(block: Block) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([block.rows[keep], pa.array(fingerprints_of(block, shingle).view(np.int64))], [keep, "bits"])

    return map_blocks(documents.select(keep, "text"), marked, "bits long", (keep,))


def close_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``bits`` within ``radius`` of each other, directly or by steps."""
    upper, lower = (F.bit_count(F.shiftrightunsigned("bits", 32)), F.bit_count(F.col("bits").bitwiseAND(0xFFFFFFFF)))
    cells = fingerprints.select(upper.alias("u"), lower.alias("v"), "bits")
    parts = cells.groupBy("u", "v").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))  # 33 x 33 rows at most
    dealt = cells.join(F.broadcast(parts), ["u", "v"]).withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))

    def packed(keys, table):
        tile = pa.array([table["bits"].to_numpy().tobytes()], pa.binary())
        return pa.Table.from_arrays([*(pa.array([k.as_py()], k.type) for k in keys), tile], ["u", "v", "part", "tile"])

    tiles = dealt.select("u", "v", "part", "bits").groupBy("u", "v", "part").applyInArrow(packed, "u int, v int, part long, tile binary").checkpoint()
    steps = [(i, j) for i in range(radius + 1) for j in range(-radius, radius + 1) if i + abs(j) <= radius and (i, j) >= (0, 0)]
    near = F.explode(F.array(*(F.struct((F.col("u") + i).alias("u"), (F.col("v") + j).alias("v")) for i, j in steps)))
    asking = tiles.select(F.col("u").alias("u0"), F.col("v").alias("v0"), F.col("part").alias("part0"), F.col("tile").alias("other"), near.alias("near"))
    asking = asking.select("u0", "v0", "part0", "other", "near.*").join(F.broadcast(parts), ["u", "v"])
    asking = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = asking.join(tiles, ["u", "v", "part"]).where("u <> u0 or v <> v0 or part >= part0").select("other", "tile")

    def compared(batches):
        for batch in batches:
            for one, two in zip(batch["other"], batch["tile"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for low in range(0, len(a), 32):
                    i, j = np.nonzero(np.bitwise_count(a[low : low + 32, None] ^ b) <= radius)
                    left, right = np.concatenate([left, i + low]), np.concatenate([right, j + len(a)])
                    if len(left) > 1 << 20 or low + 32 >= len(a):
                        left, right = spanning_links(left, right, len(a) + len(b))
                both = np.concatenate([a, b]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[left]), pa.array(both[right])], ["a", "b"])

    return pairs.mapInArrow(compared, "a long, b long").where("a <> b")


def near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` in hex and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is the
    smallest ``doc_id`` that links reach.  Texts without words share the zero fingerprint.  A null
    ``doc_id`` keeps its row but never names a component unless all of the component's ids are null.
    """
    checkpoint_root(documents.sparkSession)
    marked = simhash(documents, shingle).checkpoint()
    groups = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    joined = groups.join(link_components(close_links(groups.select("bits"), radius)), F.col("bits") == F.col("node"), "left")
    rooted = joined.select("bits", "first_id", F.coalesce("root", "bits").alias("root")).checkpoint()
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest ``doc_id``, with all its columns."""
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key().alias("key"))
    found = near_duplicates(documents.select(name.alias("doc_id"), "text"), shingle, radius)
    stay = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.key").distinct()
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    return rows.join(stay, "key").dropDuplicates(["key"]).select("row.*")
