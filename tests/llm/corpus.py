"""Small corpora for the tests, made up from invented words, with the odd rows that real tables hold."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int, score double, line string, bits int"


def sentences(seed: int, count: int, words: int = 12, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(letters) for _ in range(draw.randint(2, 7)))
    return [" ".join(word() for _ in range(words)) + "." for _ in range(count)]


def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, repeated lines, odd characters, a long text and empty ones."""
    pool = sentences(1, 40, 20)
    plain = [(10 + i, "\n".join(pool[i : i + 3])) for i in range(0, 30, 3)]
    near = [(100 + i, plain[0][1].replace(pool[1].split()[i], "changed")) for i in range(4)]
    long = " ".join(sentences(2, 1500))
    odd = [
        (1, None), (2, ""), (3, " \t\n \r"), (4, "one"), (5, "Été  漢字 ☃\n\n\x0b𐍈 ▁mark"), (6, "a " * 300), (7, "x" * 3000),
        (8, "aaaa\naaaa\nAAAA"), (None, pool[0]), (None, None), (50, "other"), (50, "row of the same id " * 4),
    ]
    return [*plain, *near, (200, plain[0][1]), (201, plain[0][1]), (201, plain[0][1]), (300, long), (301, pool[5] + " " + long), *odd]


def table(spark, rows=None):
    rows = texts() if rows is None else rows
    full = [(i, t, "aa", "web", None if t is None else len(t), "k", 1, 0.5, "l", 3) for i, t in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def bag(rows) -> list:
    return sorted((tuple(r) for r in rows), key=repr)
