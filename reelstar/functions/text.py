"""Text helpers: list columns and Unicode normal forms.

List columns (``country``, ``languages``, ``known_for_movies``) are plain
strings holding ``,``-separated items; they are split with built-in
expressions.  Unicode normalisation has no Spark built-in, so it runs as a
small vectorised pandas UDF over Arrow batches.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_list(text: Column) -> Column:
    """Items of a ``,``-separated list: split, trim spaces, drop empty items."""
    pieces = F.transform(F.split(text, ","), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


def list_items(column: str) -> Column:
    """Distinct items of a ``,``-separated list in code-point order, without outer white space; none for NULL."""
    pieces = F.transform(F.split(F.coalesce(F.col(column), F.lit("")), ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != "")))


def _normalizer(form: str, strip_marks: bool, fold_dashes: bool):
    """A pandas UDF applying one Unicode normal form, if any, and folding.

    The UDF is built inside this function so that it is shipped to Python
    workers by value and needs nothing but the standard library there.
    """

    @F.pandas_udf(T.StringType())
    def normalize(values: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        space = _re.compile(r"\s+")
        # Dash and hyphen characters U+2010-U+2015 and the minus sign U+2212, folded to '-'.
        dashes = dict.fromkeys([0x2010, 0x2011, 0x2012, 0x2013, 0x2014, 0x2015, 0x2212], "-")

        def one(s):
            text = _ud.normalize(form, s) if form else s
            if strip_marks:
                text = "".join(ch for ch in text if not _ud.combining(ch))
            if fold_dashes:
                text = text.translate(dashes)
            return space.sub(" ", text.strip()).casefold()

        return values.map(one, na_action="ignore")

    return normalize


def person_name_key(names: Column) -> Column:
    """Name matching key: NFKD, combining marks removed, case-folded, outer spaces removed, inner runs one space."""
    return _normalizer("NFKD", True, False)(names)


def label_key(labels: Column) -> Column:
    """Label matching key: NFKC, dashes as '-', outer spaces removed, inner runs one space, case-folded."""
    return _normalizer("NFKC", False, True)(labels)


def collapse_spaces(text: Column) -> Column:
    """Case-fold, trim and collapse runs of any white space to one space."""
    return _normalizer("", False, False)(text)
