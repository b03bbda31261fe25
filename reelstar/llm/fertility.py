"""Quality rules from how well a public vocabulary fits a text.

A tokeniser cuts ordinary text of a language into pieces of a typical length.  Shouting, symbol noise
and broken encodings need more pieces for the same characters, more byte fallback, and text that
repeats itself uses few different pieces.  Each language has its own bands for characters per token,
share of byte pieces and token entropy; they come from the quartiles over all its documents.  Entropy
grows with the length of a text, so it is compared over windows of equal numbers of tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.blocks import Block, covered, map_blocks, span_hashes, window_hashes, words_of, IN_WORD
from reelstar.llm.pieces import PieceModel, encode_block
from reelstar.session import checkpoint_root

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Lengths in tokens at which entropy is compared.  Ten words fill the shortest; a text is judged by all that it fills.
WINDOWS = (8, 32, 128, 512, 2048)
WINDOW_ENTROPIES = tuple(f"entropy_{w}" for w in WINDOWS)
#: Differences from the middle half that are never held against a text, by measure with a band.
HARMLESS = {"chars_per_token": 0.1, "byte_share": 0.02} | dict.fromkeys(WINDOW_ENTROPIES, 0.5)
REPEAT_WINDOW = 5
#: Bands of up to this many languages are sent to every executor, so that documents need not move; a band takes under a kilobyte.
MOST_BROADCAST = 10_000


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def repeated_lines(block: Block, has_word: np.ndarray) -> np.ndarray:
    """By text: lines that hold a word and equal an earlier line of the text."""
    stop = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1][block.sizes > 0], stop + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.minimum(np.append(starts[1:], len(block.data)), np.append(stop, len(block.data))[np.searchsorted(stop, starts)])
    filled = np.concatenate([[0], np.cumsum(has_word)])
    keep = filled[ends] > filled[starts]
    starts, ends = starts[keep], ends[keep]
    row = np.searchsorted(block.offsets, starts, side="right") - 1
    _, first = np.unique(np.stack([row.astype(np.uint64), span_hashes(block.data, starts, ends)]), axis=1, return_index=True)
    return np.bincount(row, minlength=len(block.sizes)) - np.bincount(row[first], minlength=len(block.sizes))


def repeated_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """By text: its words, and those in a five-word window that the text holds at least twice."""
    words = words_of(block)
    row = words.document
    names, first = window_hashes(span_hashes(block.data, words.starts, words.ends), row, REPEAT_WINDOW)
    order = np.lexsort((names, row[first]))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (names[order][1:] == names[order][:-1]) & (row[first][order][1:] == row[first][order][:-1])
    inside = covered(len(row), first[order[same[1:] | same[:-1]]], REPEAT_WINDOW)
    return words.counts, np.bincount(row[inside], minlength=len(block.sizes))


def window_entropy(ids: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """By text: mean entropy in bits of windows of ``width`` tokens that cover it all; NaN for a shorter text.

    The last window ends with the text, so it may overlap the one before it.
    """
    many = np.where(counts >= width, -(-counts // width), 0)
    text = np.repeat(np.arange(len(counts)), many)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * width
    starts = (np.cumsum(counts) - counts)[text] + np.minimum(place, counts[text] - width)
    windows = np.sort(ids.astype(np.int32)[starts[:, None] + np.arange(width)], axis=1)
    first = np.flatnonzero(np.diff(windows, axis=1, prepend=-1))
    n = np.diff(first, append=windows.size)
    weighted = np.bincount(text[first // width], n * np.log2(n), len(counts))
    return np.where(many > 0, np.log2(width) - weighted / np.maximum(many * width, 1), np.nan)


def token_measures(model: PieceModel, block: Block, characters: np.ndarray) -> np.ndarray:
    """Rows by number of tokens, ``MEASURES`` and ``WINDOW_ENTROPIES``; entropy is in bits."""
    ids, counts = encode_block(model, block)
    row, texts, total = np.repeat(np.arange(len(counts)), counts), len(counts), np.maximum(counts, 1)
    pairs, n = np.unique(row * len(model.scores) + ids, return_counts=True)
    weighted = np.bincount(pairs // len(model.scores), n * np.log2(n), texts)
    byte_share = np.bincount(row, model.is_byte[ids], texts) / total
    windows = [window_entropy(ids, counts, width) for width in WINDOWS]
    return np.stack([counts, characters / total, byte_share, np.log2(total) - weighted / total, *windows], axis=1)


def measure_texts(documents: DataFrame, model: PieceModel, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, ``COUNTS``, ``n_tokens``, ``MEASURES`` and ``WINDOW_ENTROPIES`` of every whole text.

    All are zero for an empty text, but the entropy of windows longer than a text is null.
    """
    tokens = ("n_tokens", *MEASURES, *WINDOW_ENTROPIES)

    def measured(block: Block) -> pa.RecordBatch:
        character, inside = (block.data & 0xC0) != 0x80, IN_WORD[block.data]
        n_words, repeats = repeated_words(block)
        counts = [
            n_words, _sums(character & inside, block.offsets), _sums(SYMBOLS[block.data], block.offsets),
            repeated_lines(block, inside), repeats,
        ]
        measures = token_measures(model, block, _sums(character, block.offsets))
        return pa.RecordBatch.from_arrays(
            [*(block.rows[k] for k in keep), *(pa.array(c, pa.int64()) for c in counts), *(pa.array(m, from_pandas=True) for m in measures.T.copy())],
            [*keep, *COUNTS, *tokens],
        )

    fields = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{m} double" for m in tokens)])
    return map_blocks(documents.select(*keep, "text"), measured, fields, keep)


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def apply_fertility_rules(documents: DataFrame, model: PieceModel, width: float = 2.5) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``kept`` and the measures.

    ``kept`` is false where the basic checks fail, or where a measure lies more than ``width`` quartile
    distances outside the middle half of its language's documents that pass them.  Measures of short texts
    vary more, so below the usual length the distance grows as the root of that length over the text's.
    Long texts differ from each other as usual ones do, so it never shrinks.  ``token_entropy`` is that of
    the whole text and has no band; entropy is judged at each of ``WINDOWS`` that the text fills, among the
    documents that fill it too.  Documents with a null ``lang`` share one set of bands.
    """
    checkpoint_root(documents.sparkSession)
    measured = measure_texts(documents, model, ("doc_id", "lang")).withColumn("base_failed", base_failed()).checkpoint()
    group = F.coalesce("lang", F.lit(""))
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 10000).alias(f"{m}_band") for m in ("n_tokens", *HARMLESS)]
    bands = measured.where(~F.col("base_failed")).groupBy(group.alias("band_of")).agg(*quartiles)
    spread = width * F.greatest(F.lit(1.0), F.sqrt(F.col("n_tokens_band")[1] / F.greatest("n_tokens", F.lit(1))))
    fits = F.lit(True)
    for m, harmless in HARMLESS.items():
        low, high = F.col(f"{m}_band")[0], F.col(f"{m}_band")[2]
        slack = F.greatest(spread * (high - low), F.lit(harmless))
        fits = fits & F.coalesce(F.col(m).between(low - slack, high + slack), F.lit(True))
    bands = bands.checkpoint()
    bands = F.broadcast(bands) if bands.count() <= MOST_BROADCAST else bands
    judged = measured.join(bands, group == F.col("band_of"), "left")
    kept = ~F.col("base_failed") & fits
    return judged.select("doc_id", *COUNTS, "base_failed", kept.alias("kept"), F.col("n_tokens").cast("long"), *MEASURES)
