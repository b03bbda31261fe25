"""Groups of spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Every word gets an end mark and is written in all its rotations.  Rotated so that the edited letter stands
last, two variants differ in that last letter only, so both begin with the same letters; a word that lacks
the letter is that beginning itself.  Sorting the rotations brings such words together.  A group holds at most one
word per letter of the alphabet and the word without it, so no group grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstar.session import checkpoint_root

LETTERS = "A-Za-zÀ-ÿ"
END = "$"


def _lower(word: Column) -> Column:
    """Lower-case A to Z only; words without other letters take the quick way."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def running_words(documents: DataFrame, shortest: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` Latin letters, A to Z in lower case.

    A null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).select("doc_id", _lower(F.col("word")).alias("word"))


def _rotations(words: DataFrame) -> DataFrame:
    """Each rotation's ``start`` without the letter that may be edited, and whether one was left out.

    ``counts`` is false where the letter repeats the one before it: taking out either gives the same word,
    which must count once.
    """
    i = F.col("i")
    head, letter = F.substring("word", F.lit(1), i), F.substring("word", i + 1, F.lit(1))
    whole = F.struct(F.concat(F.substring("word", i + 1, F.length("word")), F.lit(END), head).alias("start"), F.lit(False).alias("cut"), F.lit(False).alias("counts"))
    first = (i == 0) | (letter != F.substring("word", i, F.lit(1)))
    cut = F.struct(F.concat(F.substring("word", i + 2, F.length("word")), F.lit(END), head).alias("start"), F.lit(True).alias("cut"), first.alias("counts"))
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("i"))
    both = F.when(i < F.length("word"), F.array(whole, cut)).otherwise(F.array(whole))
    return placed.select("word", "n", F.inline(both))


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and ``near``, the most frequent near word as (``less``, ``word``) with ``less`` = -n."""
    group = Window.partitionBy("start")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), "word")
    scanned = _rotations(words).select(
        "word", "n", "cut", "counts",
        F.count_if("cut").over(group).alias("cuts"),
        F.count_if("counts").over(group).alias("shorter"),
        F.count_if(~F.col("cut")).over(group).alias("wholes"),
        F.first(entry).over(ranked).alias("best"),
        F.nth_value(entry, 2).over(ranked).alias("next"),
    )
    near = F.when(F.col("cut"), F.col("cuts") - 1 + F.when(F.col("counts"), F.col("wholes")).otherwise(0)).otherwise(F.col("shorter"))
    other = F.when(F.col("best.word") == F.col("word"), F.col("next")).otherwise(F.col("best"))
    return scanned.groupBy("word", "n").agg(F.sum(near).alias("n_near"), F.min(other).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a form.  Each round doubles the steps taken, until no root has a form."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        above = found.select(F.col("word").alias("root"), F.col("root").alias("above"))
        if not found.join(above, "root", "left_semi").take(1):
            return found
        found = found.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root")).checkpoint()


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has a row with ``word``, made of letters, for every occurrence.  Words of at least ``shortest`` letters that
    occur ``least`` times count.  ``form`` is the most frequent near word (of equal ones the first in
    code-point order) if it is at least ``ratio`` times as frequent, else null; ``root`` is where forms end.
    Null words are left out.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, or they could lead in a circle")
    checkpoint_root(words.sparkSession)
    counted = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    near = near_words(counted.where(F.col("n") >= least).checkpoint())
    frequent = -F.col("near.less") >= ratio * F.col("n")
    found = near.select(
        "word", F.when(frequent, F.col("near.word")).alias("form"), "n", F.col("n_near").cast("long"),
        F.when(frequent, -F.col("near.less")).alias("form_n"),
    ).checkpoint()
    joined = found.join(_roots(found.where("form is not null")), "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
