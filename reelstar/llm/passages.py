"""Removal of word passages that an earlier document already holds.

First every chunk of documents sketches its windows: a count-min row with one cell for about sixteenth
of a window, of which only the occupied cells are kept.  The merged sketches overestimate how often a
window occurs, never underestimate it, so windows with a lonely cell are done.  The others are then
grouped exactly, and each learns whether a document with a smaller id holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstar.llm.blocks import BASES, Block, Words, covered, ranges, span_hashes, text_blocks, window_hashes, words_of
from reelstar.llm.rollcall import ASKED, CHUNK_BYTES, answers, ask, deal, heard, per_chunk

#: Cells of the sketch for each byte of text, as a power of two; a word and its space take six bytes or so.
CELLS_PER_BYTE_BITS = 1
LAST = np.uint64(2**64 - 1)


def ranks_of(ids: pa.Array) -> np.ndarray:
    """Document ids as unsigned numbers of the same order; null ids come last."""
    known = np.asarray(ids.fill_null(0).to_numpy(), np.int64).view(np.uint64) ^ np.uint64(1 << 63)
    return np.where(ids.is_null().to_numpy(zero_copy_only=False), LAST, known)


def joined(block: Block, words: Words, kept: np.ndarray) -> list[bytes]:
    """The kept words of each text, joined by one space."""
    starts, sizes = words.starts[kept], (words.ends - words.starts)[kept]
    data = np.append(block.data, np.uint8(0))[ranges(starts, sizes + 1)]
    ends = np.cumsum(sizes + 1)
    data[ends - 1] = 32
    content, cuts = data.tobytes(), np.append(0, ends)[np.append(0, np.cumsum(kept))[words.first]].tolist()
    return [content[a : max(a, b - 1)] for a, b in zip(cuts, cuts[1:])]


@dataclass(frozen=True)
class Windows:
    """All windows of a chunk: 64-bit names, marks from hashes of their own that tell apart strings of one name, ranks of their documents,
    and for each block of texts its words and the first word of each of its windows."""

    names: np.ndarray
    marks: np.ndarray
    ranks: np.ndarray
    places: list[tuple[Block, Words, np.ndarray]]


def windows_of(rows: pa.Table, width: int) -> Windows:
    places, names, marks, ranks = [], [], [], []
    for block in text_blocks(rows.to_batches()):
        words = words_of(block)
        row, (named, marked) = words.document, (span_hashes(block.data, words.starts, words.ends, seed) for seed in (0, 1))
        name, first = window_hashes(named, row, width)
        places.append((block, words, first))
        names.append(name)
        marks.append(window_hashes(marked, row, width, BASES[0])[0] >> np.uint64(32))
        ranks.append(ranks_of(block.rows["doc_id"])[row[first]])
    return Windows(np.concatenate(names), np.concatenate(marks), np.concatenate(ranks), places)


def open_windows(windows: Windows, cells: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that aren't alone in their sketch cell, sorted by name and rank, and which of them lead their name."""
    _, cell, count = np.unique(cells, return_inverse=True, return_counts=True)
    maybe = np.flatnonzero((shared | (count > 1))[cell])
    order = maybe[np.lexsort((windows.ranks[maybe], windows.names[maybe]))]
    return order, np.diff(windows.names[order], prepend=~windows.names[order[:1]]) != 0


def remove_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.

    A word goes if it lies in a window of ``width`` words whose sequence also starts in a document with a
    smaller ``doc_id``.  Documents without an id come after all others; rows that share an id remove
    nothing from each other.
    """
    dealt, bits = deal(documents)
    spare = np.uint64(max(0, 64 - bits - CHUNK_BYTES.bit_length() - CELLS_PER_BYTE_BITS))
    cells = lambda windows: windows.names >> spare << spare

    def sketched(rows, _):
        return pa.Table.from_batches([ask(rows["chunk"][0].as_py(), bits, 1, np.unique(cells(windows_of(rows, width))))])

    def grouped(rows, told):
        windows = windows_of(rows, width)
        order, leads = open_windows(windows, cells(windows), heard(told, 1)[0])
        lead = order[leads]
        return pa.Table.from_batches([ask(rows["chunk"][0].as_py(), bits, 2, windows.names[lead], windows.marks[lead], windows.ranks[lead])])

    def removed(rows, told):
        windows = windows_of(rows, width)
        order, leads = open_windows(windows, cells(windows), heard(told, 1)[0])
        group = np.cumsum(leads) - 1
        later = heard(told, 2)[1][group] | (windows.ranks[order] > windows.ranks[order[leads]][group])
        goes = np.zeros(len(windows.names), bool)
        goes[order[later]] = True
        batches, low = [], 0
        for block, words, first in windows.places:
            gone = covered(len(words.starts), first[goes[low : low + len(first)]], width)
            low += len(first)
            counts = [words.counts, np.bincount(words.document[gone], minlength=len(block.sizes))]
            kept = pa.array(joined(block, words, ~gone), pa.binary()).cast(pa.string())
            batches.append(pa.RecordBatch.from_arrays([block.rows["doc_id"], *map(pa.array, counts), kept], ["doc_id", "n_words", "n_removed", "kept"]))
        return pa.Table.from_batches(batches)

    first_replies = answers(per_chunk(dealt, None, sketched, ASKED))
    second_replies = answers(per_chunk(dealt, first_replies, grouped, ASKED))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return per_chunk(dealt, first_replies.union(second_replies), removed, f"doc_id {kind}, n_words long, n_removed long, kept string")
