"""Removal of lines that nearly repeat an earlier line, as an exact set-similarity join.

Equal lines are brought together first, so that a line found everywhere is compared once.  Each different
line becomes the sorted set of its words, rarest first.  Two sets of which four fifths agree must share a
word among their first few (the prefix), have similar sizes, hold the shared word at similar places, and
differ in few bits of a 128-bit summary.  Pairs that pass these filters are verified by their Jaccard
similarity on the whole sets.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.expressions import SPACES, bound, has_word, row_key, split_words
from reelstar.session import run_folder

#: Word frequencies are counted in this many hash buckets; a bucket's count orders its words.
BUCKETS = 1 << 18
NAME_BITS = 54
#: Line ids that every executor can hold to look lines up; they take some 16 bytes each.
MOST_BROADCAST = 2_000_000
#: Lowest and highest word hashes, so many of each, under which a line meets the first line that has them.
ENDS = 2
#: Room for rounding where sizes are compared with fractions.
SLACK = 1e-9


def _lines(documents: DataFrame) -> DataFrame:
    """For lines with a word: ``key`` (of the document's row), ``id`` (of the line's text), ``spot`` and ``line``.

    Spots sort in reading order: by ``doc_id``, documents without one last, then by line number.
    """
    split = documents.select("doc_id", row_key().alias("key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    spot = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "line_no").alias("spot")
    return split.where(has_word(F.col("line"))).select("key", F.xxhash64("line").alias("id"), spot, "line")


def _words(line: Column) -> Column:
    """Lower-cased words of a line, and perhaps empty ones.

    Splitting at single spaces takes less time than a pattern, which only lines with other white space need.
    """
    other = reduce(or_, (line.contains(space) for space in SPACES if space not in " \n"))
    return F.when(other, split_words(line)).otherwise(F.split(F.lower(line), " "))


def _rarity(documents: DataFrame) -> Column:
    """A constant array with the logarithm of each bucket's word count, in eighths of a bit, less 128.

    The JVM keeps one object for each number from -128 to 127, so that such an array stays in a processor's cache.
    """
    bucket = F.xxhash64("word").bitwiseAND(BUCKETS - 1).alias("bucket")
    words = documents.select(F.explode(split_words(F.col("text"))).alias("word"))
    levels = [-128] * BUCKETS
    for number, count in words.groupBy(bucket).count().collect():  # as many rows as buckets at most
        levels[number] = int(8 * math.log2(1 + count)) - 128
    return F.split(F.lit(" ".join(map(str, levels))), " ").cast("array<long>")


def _tokens(names: Column, rarity: Column) -> Column:
    """Distinct words, given by their hashes, as numbers that sort by rarity, then by hash."""
    ranked = lambda h: F.shiftleft(F.get(rarity, h.bitwiseAND(BUCKETS - 1)), NAME_BITS).bitwiseOR(F.shiftrightunsigned(h, 64 - NAME_BITS))
    return F.sort_array(F.transform(names, ranked))


def _names(line: Column) -> Column:
    """64-bit hashes of the different words of a line."""
    hashes = F.transform(_words(line), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _heads(lines: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """For each different line, what the search needs of it: ``id``, first ``spot``, number of ``copies``, number ``n`` of words, summary, ``prefix`` and ``ends``.

    A word flips one of the 128 bits of the summary, ``low`` and ``high``.  The prefix holds 32-bit hashes; words that
    share one only add a pair to verify.  The ends are the lowest and the highest hashes of all words, which near
    copies of a line mostly share.
    """
    flags = F.array(*(F.lit(bit - (bit >> 63 << 64)).cast("long") for bit in (1 << k for k in range(64))))
    flipped = lambda names: F.aggregate(names, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(F.get(flags, h.bitwiseAND(63))))
    short = lambda t: (t.bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int")
    names, n = F.col("names"), F.size("names")
    head = F.struct(
        n.alias("n"),
        flipped(F.filter(names, lambda h: h < 0)).alias("low"),
        flipped(F.filter(names, lambda h: h >= 0)).alias("high"),
        F.transform(F.slice(_tokens(names, rarity), F.lit(1), n - F.ceil(n * similarity).cast("int") + 1), short).alias("prefix"),
        F.array_union(F.slice(names, 1, ENDS), F.slice(names, F.greatest(n - ENDS + 1, F.lit(1)), F.lit(ENDS))).alias("ends"),
    )
    # sorted in a step of its own, which Spark compiles; within a function over an array it would not
    named = lines.select("id", "spot", F.sort_array(_names(F.col("line"))).alias("names"))
    read = named.select("id", F.struct("spot", head.alias("head")).alias("first"))
    return read.groupBy("id").agg(F.min("first").alias("first"), F.count("*").alias("copies")).select("id", "first.spot", "copies", "first.head.*")


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Whether sizes and summaries of the lines ``a`` and ``b`` allow the given similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    low, high = (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in ("low", "high"))
    return (F.least(n, m) >= similarity * F.greatest(n, m) - SLACK) & (low + high <= (n + m) * (1 - similarity) / (1 + similarity) + SLACK)


def _leading_pairs(heads: DataFrame, similarity: float) -> DataFrame:
    """Pairs of the first line ``x`` with one of its ends and each later line ``y`` that shares it."""
    line = F.struct("spot", "id", "n", "low", "high").alias("line")
    leads = heads.select(F.explode("ends").alias("end"), line)
    first = leads.groupBy("end").agg(F.min("line").alias("first"))
    pairs = leads.join(first, "end").where((F.col("first.id") != F.col("line.id")) & _may_match("line", "first", similarity))
    return pairs.select(F.col("first.id").alias("x"), F.col("line.id").alias("y")).distinct()


def _pairs(heads: DataFrame, late: DataFrame, similarity: float) -> DataFrame:
    """All pairs of a line ``x`` and a later line ``y`` that pass the filters, where ``y`` is not known to be ``late``."""
    known = heads.join(late.withColumn("late", F.lit(True)), "id", "left")
    rows = known.select(
        "id", "spot.doc_id", "spot.line_no", "n", "low", "high", F.col("late").isNull().alias("open"), F.posexplode("prefix").alias("place", "token")
    )
    a, b = rows.alias("a"), rows.alias("b")
    n, m = F.col("a.n"), F.col("b.n")
    at = lambda r: F.struct(F.col(f"{r}.doc_id").isNull(), F.col(f"{r}.doc_id"), F.col(f"{r}.line_no"), F.col(f"{r}.id"))
    in_order = at("a") < at("b")
    near = (
        (F.col("a.token") == F.col("b.token"))
        & (F.least(n - F.col("a.place"), m - F.col("b.place")) >= similarity / (1 + similarity) * (n + m) - SLACK)  # words that similar sets share
        & _may_match("a", "b", similarity)
        & (F.col("a.id") < F.col("b.id"))
        & F.when(in_order, F.col("b.open")).otherwise(F.col("a.open"))  # needs the same columns of both sides, so rows are shuffled once
    )
    pair = [F.when(in_order, F.col(f"{r}.id")).otherwise(F.col(f"{q}.id")).alias(c) for r, q, c in ("abx", "bay")]
    return a.join(b, near).select(*pair).distinct()


def _verified(pairs: DataFrame, lines: DataFrame, folder: str, similarity: float) -> DataFrame:
    """``id`` of the later line ``y`` of each pair whose whole word sets are similar.

    Pairs are stored first, which shows how many lines are in question.  Up to ``MOST_BROADCAST`` of them are
    looked up where the documents are read; only beyond that all texts are shuffled to find them.
    """
    pairs = _stored(pairs, f"{folder}/pairs")
    asked = _looked_up(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct(), f"{folder}/asked")
    texts = lines.join(asked, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"))
    words = _stored(texts.select("id", _names(F.col("line")).alias("words")), f"{folder}/words")
    x, y = (words.select(F.col("id").alias(c), F.col("words").alias(f"words_{c}")) for c in "xy")
    common = F.size(F.array_intersect("words_x", "words_y"))
    similar = common >= similarity * (F.size("words_x") + F.size("words_y") - common) - SLACK
    return _stored(pairs.join(x, "x").join(y, "y").where(similar).select(F.col("y").alias("id")).distinct(), f"{folder}/late")


def _looked_up(ids: DataFrame, path: str, most: int = MOST_BROADCAST) -> DataFrame:
    """The rows, stored, and sent to every executor if they are at most so many."""
    ids = _stored(ids, path)
    return F.broadcast(ids) if ids.count() <= most else ids


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``key`` of each document row with repeated lines, and their numbers from 0 as ``removed``.

    A line is repeated if an earlier line, in this or another document, has at least the given similarity;
    lines are judged as they stand in the input.  Lines without a word are never repeated.  Exact repeats of
    a document's row count as that one row.

    One similar line is enough, so each line first meets only the first line with the same lowest or highest word hash.
    That settles nearly all of a large group of near copies, whose lines then need not meet each other.
    """
    folder = run_folder(documents.sparkSession, "lines")
    lines = _lines(documents)
    heads = _stored(_heads(lines, _rarity(documents), similarity), f"{folder}/heads")
    sure = _verified(_leading_pairs(heads, similarity), lines, f"{folder}/leading", similarity)
    late = sure.union(_verified(_pairs(heads, sure, similarity), lines, f"{folder}/all", similarity)).distinct()
    verdicts = heads.select("id", "copies", F.col("spot").alias("first")).join(late.withColumn("late", F.lit(True)), "id", "left")
    repeated = _looked_up(verdicts.where("late or copies > 1").drop("copies"), f"{folder}/repeated", MOST_BROADCAST // 4)  # spots take room too
    judged = lines.select("key", "id", "spot").join(repeated, "id").where((F.col("spot") > F.col("first")) | F.col("late"))
    return judged.groupBy("key").agg(F.sort_array(F.collect_set("spot.line_no")).alias("removed"))


def line_report(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_lines``, ``n_removed`` and the ``removed`` line numbers."""
    lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    rows = documents.select("doc_id", row_key().alias("key"), F.when(F.col("text").isNull(), 0).otherwise(lines).alias("n_lines"))
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    joined = rows.join(repeated_lines(documents), "key", "left")
    return joined.select("doc_id", "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, all columns as they were, with repeated lines taken out of ``text``."""
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    joined = rows.join(repeated_lines(documents), "key", "left")
    stay = lambda parts: F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("removed"))
    cleaned = bound(F.split("row.text", "\n"), lambda parts: F.array_join(F.transform(stay(parts), lambda i: F.get(parts, i)), "\n"))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(cleaned)
    return joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
