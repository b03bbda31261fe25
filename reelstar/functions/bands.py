"""Value bands and code labels as plain column expressions.

``band`` is a searched CASE: the first band whose inclusive range holds the
value wins, and anything else (NULL included) gets the default.  ``label`` is a
simple CASE from code to text with no default, so an unmatched code is NULL.
Both compile to ``CASE WHEN`` inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Bound = int | Decimal | None


def band(value: Column, bands: Iterable[tuple[Bound, Bound, str]], default: str = "unknown") -> Column:
    """First matching inclusive ``(low, high, label)`` band; ``None`` leaves a side open."""
    expr = None
    for low, high, name in bands:
        if low is not None and high is not None:
            cond = value.between(F.lit(low), F.lit(high))
        elif low is not None:
            cond = value >= F.lit(low)
        elif high is not None:
            cond = value <= F.lit(high)
        else:
            cond = value.isNotNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def label(code: Column, mapping: Mapping[object, str]) -> Column:
    """Simple CASE from code to text; NULL when no code matches."""
    expr = None
    for key, text in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr if expr is not None else F.lit(None).cast("string")


# Running time in minutes: 0-30 short, 31-90 medium, above 90 long.
DURATION_BANDS = ((0, 30, "short"), (31, 90, "medium"), (91, None, "long"))

# Worldwide gross income: 0-500,000 poor, 500,001-5,000,000 good, above 5,000,000 great.
INCOME_BANDS = ((0, 500000, "poor"), (500001, 5000000, "good"), (5000001, None, "great"))

# Years between birth year and the as-of year: up to 30 young, 31-65 middle-aged, above 65 senior.
AGE_BANDS = ((None, 30, "young"), (31, 65, "middle-aged"), (66, None, "senior"))

# Mean rating on a 0-10 scale, one decimal: 0-2.5 bad, 2.6-5.0 average, 5.1-7.5 good, 7.6-10 great.
RATING_BANDS = (
    (Decimal("0"), Decimal("2.5"), "bad"),
    (Decimal("2.6"), Decimal("5.0"), "average"),
    (Decimal("5.1"), Decimal("7.5"), "good"),
    (Decimal("7.6"), Decimal("10"), "great"),
)


def duration_score(duration: Column | str) -> Column:
    """Duration band of an integer number of minutes; NULL and negative values are unknown."""
    return band(_col(duration).cast("bigint"), DURATION_BANDS)


def income_score(income: Column | str) -> Column:
    """Income band of an integer gross income; NULL and negative values are unknown."""
    return band(_col(income).cast("bigint"), INCOME_BANDS)


def rating_score(rating: Column | str) -> Column:
    """Rating band of a ``decimal(3,1)`` rating; below 0, above 10 and NULL are unknown."""
    return band(_col(rating).cast("decimal(3,1)"), RATING_BANDS)


def age_years(date_of_birth: Column | str, as_of: Column | str | None = None) -> Column:
    """Year of ``as_of`` minus year of birth; birthdays are ignored on purpose."""
    ref = F.current_date() if as_of is None else _date(as_of)
    return F.year(ref) - F.year(_col(date_of_birth))


def age_category(date_of_birth: Column | str, as_of: Column | str | None = None) -> Column:
    """Age band by year difference; a future birth is young and a NULL birth unknown."""
    return band(age_years(date_of_birth, as_of), AGE_BANDS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(c: Column | str) -> Column:
    return F.to_date(F.lit(c)) if isinstance(c, str) else c
