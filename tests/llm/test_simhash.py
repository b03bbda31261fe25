"""SimHash groups against a plain comparison of all pairs."""

from __future__ import annotations

import xxhash

from reelstar.llm import simhash
from tests.llm.corpus import WORD, table, texts


def fingerprint(text: str | None) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_a_plain_comparison(spark):
    rows = [(i, t) for i, t in texts() if i is not None]
    bits = [fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            root[i] = min(root[j] for j in range(len(rows)) if (bits[i] ^ bits[j]).bit_count() <= 4)
            root[i] = root[root[i]]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    expected = sorted((rows[i][0], f"{bits[i]:016x}", smallest[root[i]]) for i in range(len(rows)))
    assert sorted(tuple(r) for r in simhash.near_duplicates(table(spark, rows)).collect()) == expected


def test_one_document_of_each_group_stays(spark):
    found = simhash.near_duplicates(table(spark))
    groups = found.select("component_id").distinct().count()
    stay = simhash.drop_near_duplicates(table(spark))
    assert stay.columns == table(spark).columns
    assert groups <= stay.count() <= groups + 2  # documents without an id form groups of their own
