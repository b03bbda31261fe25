"""Removal of byte strings that stand in more than one place, exactly to the byte.

Asking about the string at every byte would move the corpus many times over.  Instead every string of
``length`` bytes is held by an anchor: the one of its substrings of ``length // 4`` bytes with the lowest
hash.  Equal strings have equal anchors at the same place within them, and neighbouring strings mostly
share theirs.  So names are compared at growing lengths, and what is unique drops out: first the anchors,
then the whole stretch of text that an anchor's strings cover, and only around anchors that recur in
different stretches the single strings, once for each different stretch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstar.llm.blocks import Block, covered, ranges, span_hashes, string_hashes, text_blocks
from reelstar.llm.rollcall import ASKED, answers, ask, deal, heard, per_chunk

#: The lower bits of a hash give way to the place in the text, so that the first of equal anchors counts.
PLACE_BITS = 24


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours, from running minima within blocks of ``width`` both ways."""
    count = len(values) - width + 1
    table = np.append(values, np.full(-len(values) % width, values.max())).reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


@dataclass(frozen=True)
class Stretches:
    """Runs of strings with one anchor, by block and start: a stretch's strings start at ``starts`` and the
    ``sizes`` - 1 places behind it."""

    block: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    names: np.ndarray
    marks: np.ndarray


def stretches_of(blocks: list[Block], length: int) -> Stretches:
    parts = []
    for number, block in enumerate(blocks):
        size, inner = len(block.data), length // 4
        if size < length:
            continue
        places = np.arange(size - inner + 1)
        hashes = string_hashes(block.data, places, inner)
        mask = np.uint64((1 << PLACE_BITS) - 1)
        lowest = sliding_minimum((hashes & ~mask) | (places.astype(np.uint64) & mask), length - inner + 1)
        strings = np.arange(len(lowest))
        anchor = strings + ((lowest & mask).astype(np.int64) - strings) % (1 << PLACE_BITS)
        row = np.repeat(np.arange(len(block.sizes)), block.sizes)
        whole = row[: len(strings)] == row[length - 1 :]
        strings, anchor = strings[whole], anchor[whole]
        begins = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(strings, prepend=-2) != 1))
        starts, sizes = strings[begins], np.diff(np.append(begins, len(strings)))
        ends = starts + sizes - 1 + length
        names, marks = (span_hashes(block.data, starts, ends, seed) for seed in (0, 1))
        parts.append((np.full(len(starts), number), starts, sizes, hashes[anchor[begins]], names, marks >> np.uint64(32)))
    empty = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 3
    return Stretches(*(np.concatenate(x) for x in zip(empty, *parts)))


def _again(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, the first place of each, each place's value, and how often each stands there."""
    return np.unique(values, return_index=True, return_inverse=True, return_counts=True)


def remove_repeated_spans(documents: DataFrame, length: int = 200) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of the UTF-8 text goes if a string of ``length`` bytes that covers it also starts anywhere else,
    in the same document or another; ``n_spans`` counts the runs of removed bytes and ``kept`` holds the
    other bytes, which may break a character.
    """
    dealt, bits = deal(documents)

    def chunk(rows: pa.Table) -> tuple[list[Block], Stretches]:
        blocks = list(text_blocks(rows.to_batches()))
        return blocks, stretches_of(blocks, length)

    def first_asked(rows, _):
        _, s = chunk(rows)
        number = rows["chunk"][0].as_py()
        names, first, _, _ = _again(s.names)
        ranks = np.full(len(names), number, np.uint64)
        return pa.Table.from_batches([ask(number, bits, 1, np.unique(s.anchors)), ask(number, bits, 2, names, s.marks[first], ranks)])

    def single_strings(blocks: list[Block], s: Stretches, told: pa.Table):
        """Which stretches recur whole; for the strings that must be asked about one by one, their stretch, start, name and mark."""
        _, _, anchor, anchors = _again(s.anchors)
        _, first, name, names = _again(s.names)
        shared, beaten = heard(told, 2)
        leads = np.zeros(len(s.names), bool)
        leads[first[~beaten]] = True
        stretch = np.flatnonzero((heard(told, 1)[0] | (anchors > 1))[anchor] & leads)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        for number, block in enumerate(blocks):
            own = stretch[s.block[stretch] == number]
            starts = ranges(s.starts[own], s.sizes[own])
            found.append((starts, *(string_hashes(block.data, starts, length, seed) for seed in (0, 1))))
        starts, strings, marks = (np.concatenate(x) for x in zip(*found))
        return (shared | (names > 1))[name], np.repeat(stretch, s.sizes[stretch]), starts, strings, marks >> np.uint64(32)

    def second_asked(rows, told):
        blocks, s = chunk(rows)
        _, _, _, strings, marks = single_strings(blocks, s, told)
        names, first, _, _ = _again(strings)
        return pa.Table.from_batches([ask(rows["chunk"][0].as_py(), bits, 3, names, marks[first])])

    def removed(rows, told):
        blocks, s = chunk(rows)
        whole, stretch, starts, strings, _ = single_strings(blocks, s, told)
        _, _, name, count = _again(strings)
        again = (heard(told, 3)[0] | (count > 1))[name]
        batches = []
        for number, block in enumerate(blocks):
            own = np.flatnonzero(whole & (s.block == number))
            single = starts[again & (s.block[stretch] == number)]
            gone = covered(len(block.data), np.concatenate([ranges(s.starts[own], s.sizes[own]), single]), length)
            before = np.concatenate([[0], np.cumsum(gone)])
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[block.offsets[:-1][block.sizes > 0]] = gone[block.offsets[:-1][block.sizes > 0]]
            counts = [block.sizes, np.diff(before[block.offsets]), np.diff(np.concatenate([[0], np.cumsum(begins)])[block.offsets])]
            content, cuts = block.data[~gone].tobytes(), (block.offsets - before[block.offsets]).tolist()
            kept = pa.array([content[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
            batches.append(pa.RecordBatch.from_arrays([block.rows["doc_id"], *map(pa.array, counts), kept], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]))
        return pa.Table.from_batches(batches)

    first_replies = answers(per_chunk(dealt, None, first_asked, ASKED))
    second_replies = answers(per_chunk(dealt, first_replies, second_asked, ASKED))
    kind = documents.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return per_chunk(dealt, first_replies.union(second_replies), removed, fields)
