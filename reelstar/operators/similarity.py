"""Near-duplicate search over short texts with MinHash and banded locality-sensitive hashing.

A text's features are its set of character 3-grams.  Each text gets
``bands * rows`` MinHash values (minimum of a seeded hash over its 3-grams);
texts whose signatures agree on all ``rows`` values of some band become
candidate pairs.  For Jaccard similarity ``s`` a pair is a candidate with
probability ``1 - (1 - s^rows)^bands``: with the defaults (20 bands of 5) that
is above 99.9% at ``s = 0.8`` and about 5% at ``s = 0.3``, so candidates stay
near-linear in the number of texts.  Texts that share a common word still meet
often, so each carries the size and a 64-bit summary of its 3-gram set, and
pairs whose sizes or summaries rule the threshold out are dropped where they
meet.  The similarity of the rest is computed exactly from the 3-gram sets, and
only pairs at or above the threshold are kept.

All steps are built-in expressions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.session import run_folder

#: Room for rounding where sizes are compared with fractions.
SLACK = 1e-9


def shingles(text: Column, k: int = 3) -> Column:
    """Distinct k-character substrings of a text (empty for texts shorter than k)."""
    n = F.length(text) - k + 1
    return F.when(
        n >= 1,
        F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda i: F.substring(text, i, k))),
    ).otherwise(F.array().cast("array<string>"))


def band_buckets(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id``, ``n``, ``bits``, ``band`` and ``bucket`` of every text, from ``rows`` MinHash values per band.

    Each shingle becomes a row and each MinHash value a plain minimum, so partial minima are formed before the shuffle.
    """
    shingle = texts.select("id", "n", "bits", F.explode("grams").alias("gram"))
    least = shingle.groupBy("id", "n", "bits").agg(*(F.min(F.xxhash64("gram", F.lit(i))).alias(f"h{i}") for i in range(bands * rows)))
    buckets = F.array(*(F.xxhash64(*(f"h{i}" for i in range(b * rows, (b + 1) * rows))) for b in range(bands)))
    return least.select("id", "n", "bits", F.posexplode(buckets).alias("band", "bucket"))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-element arrays."""
    inter = F.size(F.array_intersect(a, b))
    return (inter / (F.size(a) + F.size(b) - inter)).cast("double")


def summary(grams: Column) -> Column:
    """64 bits of a set, each flipped by the elements that hash to it; every element that only one of two sets has changes one bit."""
    flag = lambda g: F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(g).bitwiseAND(63).cast("int"))
    return F.aggregate(grams, F.lit(0).cast("long"), lambda bits, g: bits.bitwiseXOR(flag(g)))


def candidate_pairs(texts: DataFrame, threshold: float, bands: int, rows: int) -> DataFrame:
    """Distinct pairs ``(a, b)`` with ``a < b`` that share a bucket and may reach the threshold by size and summary."""
    keyed = band_buckets(texts, bands, rows)
    side = lambda name: keyed.select("band", "bucket", F.col("id").alias(name), F.struct("n", "bits").alias(f"of_{name}"))
    n, m = F.col("of_a.n"), F.col("of_b.n")
    differ = F.bit_count(F.col("of_a.bits").bitwiseXOR(F.col("of_b.bits")))
    near = (F.least(n, m) >= threshold * F.greatest(n, m) - SLACK) & (differ <= (n + m) * (1 - threshold) / (1 + threshold) + SLACK)
    return side("a").join(side("b").hint("merge"), ["band", "bucket"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def similar_pairs(items: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                  bands: int = 20, rows: int = 5, k: int = 3) -> DataFrame:
    """Pairs ``(a, b, similarity)`` with ``a < b`` whose k-gram Jaccard similarity is at least ``threshold``.

    ``items`` holds one row per item id.  Items without any k-gram are skipped.  The k-gram sets are stored
    once for all reads.  They are joined by sorting: they look small by their file size, but a copy of all of
    them would fill the driver and every executor.
    """
    feats = items.select(F.col(id_col).alias("id"), shingles(F.col(text_col), k).alias("grams")).where(
        F.size("grams") > 0
    ).select("id", "grams", F.size("grams").alias("n"), summary(F.col("grams")).alias("bits"))
    folder = run_folder(items.sparkSession, "similar")
    feats.write.parquet(folder)
    feats = items.sparkSession.read.schema(feats.schema).parquet(folder)
    grams = feats.select("id", "grams").hint("merge")
    scored = (
        candidate_pairs(feats, threshold, bands, rows)
        .join(grams.select(F.col("id").alias("a"), F.col("grams").alias("ga")), "a")
        .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("gb")), "b")
        .select("a", "b", jaccard(F.col("ga"), F.col("gb")).alias("similarity"))
    )
    return scored.where(F.col("similarity") >= threshold)
