"""Column expressions over texts, for operators that stay within Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """Lower-cased words of a text, and an empty one where it starts or ends with white space."""
    return F.split(F.lower(text), "[ \t\n\x0b\f\r]+")


def words_in(text: Column) -> Column:
    """Lower-cased words of a text; one empty word if it has none."""
    return split_words(F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES)))


def has_word(text: Column) -> Column:
    return F.ltrim(text, F.lit(SPACES)) != ""  # stops at the first word; trimming both ends reads the whole text


def row_key() -> Column:
    """A key for a document's row; only exact repeats share it.  Null ids and texts have keys too."""
    return F.xxhash64(F.lit(1), "doc_id", "text")
