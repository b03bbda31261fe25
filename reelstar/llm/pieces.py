"""Text to vocabulary pieces and back: unigram Viterbi over a double-array trie.

Pieces and scores come from a trained SentencePiece model file.  A space is written as the marker
``▁`` in its pieces, and every non-empty text gets one space in front.  Of all ways to cut a text into
pieces, the one with the highest sum of log scores wins.  A character without a piece becomes one
byte piece for each of its UTF-8 bytes, so decoding gives back every text exactly.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from reelstar.llm.blocks import Block, map_blocks, ranges, span_hashes

MARKER = "▁"
SPACE = 32
#: Length in bytes of the UTF-8 character that a byte begins; 0 for a byte within a character.
CHARACTER = np.select([np.arange(256) < 128, np.arange(256) < 192, np.arange(256) < 224, np.arange(256) < 240], [1, 0, 2, 3], 4)


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with its trie.

    From state s, byte c leads to ``base[s] + c`` if ``check`` holds s there; ``piece`` is the id of the
    piece that ends in a state, or -1.  Piece i is written as ``letters[places[i]:places[i + 1]]``.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    letters: np.ndarray
    places: np.ndarray
    byte_pieces: np.ndarray

    @property
    def is_byte(self) -> np.ndarray:
        return np.isin(np.arange(len(self.scores)), self.byte_pieces)


def load_pieces(path: str) -> PieceModel:
    """Read a SentencePiece model file.

    A vocabulary that was built by merges carries merge ranks instead of log probabilities; by Zipf's
    law the log probability falls with the logarithm of the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(count)], np.float64)
    if np.median(scores) < -100:
        scores = -np.log(np.clip(-scores, 0, count) + 2) - np.log(np.log(count))
    written, words, byte_pieces = [], {}, np.zeros(256, np.int64)
    for i in range(count):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            byte = int(text[3:5], 16)
            byte_pieces[byte] = i
            written.append(bytes([byte]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            written.append(b"")
        else:
            if MARKER in text.lstrip(MARKER):
                raise ValueError(f"piece {text!r} reaches across a space")
            written.append(text.replace(MARKER, " ").encode())
            words[written[-1]] = i
    places = np.concatenate([[0], np.cumsum([len(w) for w in written])])
    return PieceModel(*double_array(words), scores, np.frombuffer(b"".join(written), np.uint8), places, byte_pieces)


def double_array(words: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the trie of ``words`` into base and check arrays.

    A state's children go into a gap that fits them, searched for from where the last state with as many
    children found one.
    """
    tree: dict = {}
    for word, i in words.items():
        node = tree
        for c in word:
            node = node.setdefault(c, {})
        node[None] = i
    size = 256 * 8 + 4 * sum(map(len, words))
    base, check, piece = np.zeros(size, np.int64), np.full(size, -1, np.int64), np.full(size, -1, np.int64)
    taken, gaps, waiting = bytearray(size), {}, deque([(0, tree)])
    taken[0] = 1
    while waiting:
        state, node = waiting.popleft()
        piece[state] = node.pop(None, -1)
        if not node:
            continue
        letters = sorted(node)
        start = gaps.get(len(letters), 1)
        while any(taken[start + c] for c in letters):
            start += 1
        gaps[len(letters)] = base[state] = start
        for c in letters:
            taken[start + c], check[start + c] = 1, state
            waiting.append((start + c, node[c]))
    used = size - taken[::-1].index(1) + 256
    return base[:used], check[:used], piece[:used]


def _candidates(model: PieceModel, data: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length, piece and score of every piece found in ``data``, none reaching past its unit's ``end``."""
    place, state, length = np.arange(len(data)), np.zeros(len(data), np.int64), 0
    found, known = [], CHARACTER[data] == 0
    while len(place):
        target = model.base[state] + data[place + length]
        go = model.check[target] == state
        place, state, length = place[go], target[go], length + 1
        full = model.piece[state] >= 0
        found.append((place[full], np.full(full.sum(), length), model.piece[state[full]]))
        known[place[full][CHARACTER[data[place[full]]] == length]] = True
        go = place + length < end[place]
        place, state = place[go], state[go]
    lead = np.flatnonzero(~known)
    spare = ranges(lead, np.minimum(CHARACTER[data[lead]], end[lead] - lead))
    start, size, piece = (np.concatenate(x) for x in zip(*found, (spare, np.ones(len(spare), np.int64), model.byte_pieces[data[spare]])))
    score = model.scores[piece]
    score[len(score) - len(spare) :] = model.scores.min() - 10
    return start, size, piece, score


def best_pieces(model: PieceModel, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi over units that stand back to back in ``data``: the pieces of all units, and how many each has."""
    first = np.cumsum(sizes) - sizes
    unit = np.repeat(np.arange(len(sizes)), sizes)
    start, size, piece, score = _candidates(model, data, (first + sizes)[unit])
    slot = start + unit[start]  # a unit has one slot more than bytes: the one behind its last byte
    depth = start - first[unit[start]]
    key = depth * 64 + size if size.max(initial=0) < 64 else depth * (size.max() + 1) + size
    order = np.argsort(key.astype(np.uint16) if key.max(initial=0) < 65536 else key, kind="stable")
    best = np.full(len(data) + len(sizes), -np.inf)
    best[first + np.arange(len(sizes))] = 0
    back, chosen = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
    slot, size, piece, score = slot[order], size[order], piece[order], score[order]
    cuts = np.flatnonzero(np.diff(key[order], prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(order)]):
        reached = best[slot[low:high]] + score[low:high]
        target = slot[low:high] + size[low]
        better = reached > best[target]
        target = target[better]
        best[target], back[target], chosen[target] = reached[better], size[low], piece[low:high][better]
    here, left = first + sizes + np.arange(len(sizes)), np.flatnonzero(sizes)
    steps, counts = [], np.zeros(len(sizes), np.int64)
    while len(left):
        steps.append((left, chosen[here[left]]))
        here[left] -= back[here[left]]
        counts[left] += 1
        left = left[here[left] > first[left] + left]
    result, last = np.zeros(counts.sum(), np.int64), np.cumsum(counts) - 1
    for back_by, (units, pieces) in enumerate(steps):
        result[last[units] - back_by] = pieces
    return result, counts


def encode_block(model: PieceModel, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of all texts of a block, and how many each text has.

    No piece reaches from a word into the space behind it, so the best cut of a text is made of the best
    cuts of its units, each a run of spaces with the word that follows; equal units are cut once.
    """
    full = block.sizes > 0
    data = np.insert(block.data, block.offsets[:-1][full], SPACE)
    border = np.cumsum(np.concatenate([[0], block.sizes + full]))
    begins = (data == SPACE) & (np.concatenate([[0], data[:-1]]) != SPACE)
    begins[border[:-1][full]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    _, sample, unit = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    sizes = (ends - starts)[sample]
    pieces, counts = best_pieces(model, data[ranges(starts[sample], sizes)], sizes)
    ids = pieces[ranges((np.cumsum(counts) - counts)[unit], counts[unit])]
    total = np.concatenate([[0], np.cumsum(counts[unit])])
    return ids, np.diff(total[np.searchsorted(starts, border)])


def decode_ids(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The texts that the pieces stand for, ``counts`` of them each; bytes that form no character become ``�``."""
    size = np.diff(model.places)[ids]
    letters = model.letters[ranges(model.places[ids], size)].tobytes()
    ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return pa.array([letters[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())


def encode_texts(documents: DataFrame, model: PieceModel, keep: str = "doc_id", decoded: bool = False) -> DataFrame:
    """``keep`` and ``token_ids`` of every whole text; a null or empty text has none.

    With ``decoded`` the same pass also adds ``text``, decoded from the ids again.
    """

    def encoded(block: Block) -> pa.RecordBatch:
        ids, counts = encode_block(model, block)
        places = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        columns = {keep: block.rows[keep], "token_ids": pa.ListArray.from_arrays(places, pa.array(ids, pa.int32()))}
        if decoded:
            columns["text"] = decode_ids(model, ids, counts)
        return pa.RecordBatch.from_pydict(columns)

    return map_blocks(documents.select(keep, "text"), encoded, "token_ids array<int>" + ", text string" * decoded, (keep,))


def decode_texts(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``; null ids give an empty text, bytes that form no character ``�``."""

    def decoded(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                lists = part["token_ids"].fill_null([]) if part["token_ids"].null_count else part["token_ids"]
                texts = decode_ids(model, lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "text"])
        pa.default_memory_pool().release_unused()

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("text", StringType())]))
