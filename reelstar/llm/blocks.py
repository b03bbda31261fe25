"""Whole texts as flat byte arrays, a bounded block of documents at a time.

Operators that scan every byte or word of a corpus run numpy over these blocks inside Spark tasks, so
a task's memory is set by the block size and its longest single text, never by its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Words are runs of bytes other than these: space, tab, newline, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
IN_WORD = ~np.isin(np.arange(256), list(SPACES))

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1024

#: Odd multipliers of two independent polynomial hashes; together they name a string in 128 bits.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


@dataclass(frozen=True)
class Block:
    """Some rows and the UTF-8 bytes of their texts, back to back; text i is data[offsets[i]:offsets[i+1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Words:
    """Byte spans of all words of a block; those of text i are first[i]:first[i+1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def document(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(
    batches: Iterable[pa.RecordBatch], text: str = "text", lower: bool = False,
    size: int = BLOCK_BYTES, rows: int = BLOCK_ROWS,
) -> Iterator[Block]:
    """Cut Arrow batches into blocks of about ``size`` bytes of text and at most ``rows`` rows."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(batch.schema.get_field_index(text))
        before = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        part = before // size * len(column) + np.arange(len(column)) // rows
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(column)]
        for low, high in zip(cuts, cuts[1:]):
            texts = pc.fill_null(column.slice(low, high - low), "").cast(pa.large_string())
            texts = pc.utf8_lower(texts) if lower else texts
            _, places, content = texts.buffers()
            offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
            yield Block(batch.slice(low, high - low), data[offsets[0] : offsets[-1]], offsets - offsets[0])


def map_blocks(
    frame: DataFrame, function: Callable[[Block], pa.RecordBatch], schema: str, keep: tuple[str, ...] = (), **cut
) -> DataFrame:
    """Apply ``function`` to every block of ``frame``; it returns Arrow rows of the ``keep`` columns and ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, **cut):
            yield function(block)
        pa.default_memory_pool().release_unused()  # the worker stays, beside whatever stage runs next

    return frame.mapInArrow(run, StructType([*(frame.schema[k] for k in keep), *StructType.fromDDL(schema)]))


def words_of(block: Block) -> Words:
    """Spans of all words; a word never crosses from one text into the next."""
    inside = IN_WORD[block.data]
    border = np.zeros(len(inside) + 1, bool)
    border[block.offsets] = True
    outside = np.concatenate([[True], ~inside, [True]])
    starts = np.flatnonzero(inside & (outside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside & (outside[2:] | border[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    return _powers(base, max(2 * BLOCK_BYTES, 1 << int(size).bit_length()))[:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Strings up to this many bytes have polynomial hashes; modulo a power of two, these fail for some patterns of a thousand.
POLYNOMIAL = 256


def string_hashes(data: np.ndarray, starts: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string of ``width`` bytes, for many strings that overlap."""
    if width > POLYNOMIAL:
        return span_hashes(data, starts, starts + width, seed)
    base = BASES[seed]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(base, len(data)), out=sums[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(data) + 1)
    return mixed((sums[starts + width] - sums[starts]) * inverse[starts])


#: Spans up to this many bytes are hashed together, eight bytes at a time.
SHORT = 32
#: The lowest n bytes of eight.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the bytes stand; seeds give independent hashes."""
    sizes = ends - starts
    eights = np.ndarray(len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))  # from every byte on
    hashes = mixed(sizes.astype(np.uint64) + np.uint64(BASES[seed]))
    for done in range(0, SHORT, 8):
        left = np.flatnonzero((sizes > done) & (sizes <= SHORT))
        part = eights[starts[left] + done] & LOW_BYTES[np.minimum(sizes[left] - done, 8)]
        hashes[left] = mixed(hashes[left] ^ part)
    long = np.flatnonzero(sizes > SHORT)
    content, digest = memoryview(np.ascontiguousarray(data)), xxhash.xxh64_intdigest
    hashes[long] = np.fromiter((digest(content[a:b], seed) for a, b in zip(starts[long].tolist(), ends[long].tolist())), np.uint64, len(long))
    return hashes


def window_hashes(hashes: np.ndarray, document: np.ndarray, width: int, base: int = BASES[1]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words that lies in one document."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width if count else 0):
        total = total * np.uint64(base) + hashes[k : k + count]
    whole = document[:count] == document[len(document) - count :]
    return mixed(total[whole]), np.flatnonzero(whole)


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` places lie in one of the runs of ``width`` places at ``starts``."""
    change = np.bincount(starts, minlength=length + width + 1)
    change[width:] -= change[:-width].copy()
    return np.cumsum(change[:length]) > 0


#: Lower-case letters as they are, every byte of a non-ASCII character too, anything else zero.
LETTER_BYTES = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 0).astype(np.uint8)


def letters_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The letters of lower-cased texts with zeros between words and before each text, and each byte's row."""
    letters = np.insert(LETTER_BYTES[block.data], block.offsets[:-1], 0)
    return letters, np.repeat(np.arange(len(block.sizes)), block.sizes + 1)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places starts[i], starts[i] + 1, ... of every range, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)
