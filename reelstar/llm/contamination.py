"""Test items that stand inside training documents.

A document may be a thousand times longer than an item, so the similarity of the two says little; what
counts is how much of the item the document contains.  Items are partitioned by size.  A size decides how
many MinHash values (the lowest hashes of its word shingles) an item needs, so that any document with the
wanted share of it must hold one of them.  Documents found that way are verified on all shingles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.llm.expressions import bound, has_word, row_key, words_in

#: Items that meet the documents at once; their values and shingles take a few megabytes on each executor.
ITEMS_AT_ONCE = 5000


def shingles(text: Column, *widths: int) -> Column:
    """Distinct hashes of every so many words in a row, for each of ``widths``; none for a text with fewer words."""
    hashed = lambda words, width: lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width)))
    places = lambda words, width: F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    found = lambda words: F.concat(*(F.transform(places(words, width), hashed(words, width)) for width in widths))
    return F.array_distinct(bound(words_in(text), found))


def contained_items(documents: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``key``, ``doc_id``, ``item_id`` and ``containment`` for every item of whose shingles a document has ``share``.

    An item of fewer than ``width`` words is a single shingle, so it is found where all its words stand in a row.
    Items without a word are found nowhere; equal rows count once.
    """
    worded = items.where(has_word(F.col("text"))).withColumn("width", F.least(F.size(words_in(F.col("text"))), F.lit(width)))
    widths = sorted(row.width for row in worded.select("width").distinct().collect())  # ``width`` numbers at most
    if not widths:
        widths = [width]
    wanted = F.coalesce(*(F.when(F.col("width") == w, shingles(F.col("text"), w)) for w in widths))
    sized = worded.select("item_id", wanted.alias("wanted")).distinct()
    needed = F.size("wanted") - F.ceil(F.size("wanted") * share).cast("int") + 1
    values = sized.select("item_id", "wanted", F.explode(F.slice(F.sort_array("wanted"), F.lit(1), needed)).alias("value"))
    parts = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    read = documents.select("doc_id", row_key().alias("key"), shingles(F.col("text"), *widths).alias("held"))
    asked = read.select("doc_id", "key", "held", F.explode("held").alias("value"))
    common = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    found = None
    for part in range(parts):
        some = values.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        hits = asked.join(F.broadcast(some), "value").select("key", "doc_id", "item_id", common.alias("containment"))
        found = hits if found is None else found.union(hits)
    return found.where(F.col("containment") >= share - 1e-9).distinct()


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no item."""
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    return rows.join(contained_items(documents, items).select("key").distinct(), "key", "left_anti").select("row.*")
