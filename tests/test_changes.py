"""Facts over type-2 versions against a plain search, and star changes that turn one star into the next."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest

from reelstar.operators.intervals import in_force

START = datetime(2026, 1, 1)


@pytest.mark.parametrize("rows", [10_000, 7])
def test_versions_in_force_equal_a_plain_search(spark, monkeypatch, rows):
    """Made-up events: one key holds most of them, and is cut into slices where few rows are a slice."""
    monkeypatch.setattr("reelstar.operators.intervals.SLICE_ROWS", rows)
    at = lambda hours: None if hours is None else START + timedelta(hours=hours)
    events = [(i, "busy" if i % 4 else f"k{i % 8}", at(i * 7 % 300)) for i in range(200)]
    cuts = [None, *range(-50, 400, 9), None]
    versions = [("busy", n, at(a), at(b)) for n, (a, b) in enumerate(zip(cuts, cuts[1:])) if n % 5] + [("k0", 0, None, None), ("k4", 1, at(100), at(100)), ("none", 2, None, None)]
    expected = {(i, n) for i, k, t in events for key, n, a, b in versions if k == key and (a is None or a <= t) and (b is None or b > t)}
    found = in_force(
        spark.createDataFrame(events, "id long, key string, at timestamp_ntz"),
        spark.createDataFrame(versions, "key string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz"), "key", "at",
    ).collect()
    assert len(found) == len(expected) > 100 and {(r.id, r.version) for r in found} == expected


def _grouped(rows, key: str) -> dict:
    found: dict = {}
    for r in rows:
        found.setdefault(r[key], []).append(r)
    return found
