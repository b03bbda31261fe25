"""Licence notices in texts: known phrases and identifier tags, and how far their terms restrict reuse.

An Aho-Corasick automaton finds all phrases in one pass over a text's words.  Behind an identifier tag
stands a licence expression such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``; it is brought into postfix order
by a shunting yard and evaluated: of alternatives the freest counts, of joint terms the strictest, and an
exception frees a licence by one grade.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstar.llm.blocks import Block, map_blocks

#: Grades of restriction, from free to reserved.
FREE, PERMISSIVE, WEAK, SHARED, LIMITED, RESERVED = 0.1, 0.25, 0.4, 0.6, 0.8, 1.0

#: Notice phrases as lower-case words, with the label and grade of what they announce.
PHRASES = {
    "public domain": ("public-domain", FREE),
    "cc0": ("cc0", FREE),
    "unlicense": ("unlicense", FREE),
    "mit license": ("mit", PERMISSIVE),
    "mit licence": ("mit", PERMISSIVE),
    "permission is hereby granted free of charge": ("mit", PERMISSIVE),
    "apache license": ("apache", PERMISSIVE),
    "apache licence": ("apache", PERMISSIVE),
    "bsd license": ("bsd", PERMISSIVE),
    "bsd licence": ("bsd", PERMISSIVE),
    "redistribution and use in source and binary forms": ("bsd", PERMISSIVE),
    "isc license": ("isc", PERMISSIVE),
    "cc by": ("cc-by", PERMISSIVE),
    "creative commons attribution": ("cc-by", PERMISSIVE),
    "mozilla public license": ("mpl", WEAK),
    "eclipse public license": ("epl", WEAK),
    "lesser general public license": ("lgpl", WEAK),
    "general public license": ("gpl", SHARED),
    "affero general public license": ("agpl", SHARED),
    "cc by sa": ("cc-by-sa", SHARED),
    "creative commons attribution sharealike": ("cc-by-sa", SHARED),
    "cc by nc": ("cc-by-nc", LIMITED),
    "cc by nd": ("cc-by-nd", LIMITED),
    "cc by nc sa": ("cc-by-nc-sa", LIMITED),
    "cc by nc nd": ("cc-by-nc-nd", LIMITED),
    "creative commons attribution noncommercial": ("cc-by-nc", LIMITED),
    "for non commercial use only": ("non-commercial", LIMITED),
    "all rights reserved": ("reserved", RESERVED),
}
#: Words of the tag before a licence expression.
TAGS = ("spdx license identifier", "license expression")
#: Grades by how an identifier in a licence expression begins, the longest beginning first where they overlap.
IDENTIFIERS = {
    "cc0": FREE, "unlicense": FREE, "0bsd": FREE, "mit": PERMISSIVE, "apache": PERMISSIVE, "bsd": PERMISSIVE,
    "isc": PERMISSIVE, "zlib": PERMISSIVE, "python": PERMISSIVE, "mpl": WEAK, "epl": WEAK, "lgpl": WEAK, "gpl": SHARED,
    "agpl": SHARED, "cc-by-nc": LIMITED, "cc-by-nd": LIMITED, "cc-by-sa": SHARED, "cc-by": PERMISSIVE,
}

#: Bytes of words in lower case, other ASCII characters as spaces.
PLAIN = bytes(c if c > 127 or 48 <= c < 58 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[ \t:]*([()]|[A-Za-z0-9.+-]+)")
BINDS = {"or": 1, "and": 2, "with": 3}
NOTICES = "n_words long, notices array<struct<source: string, label: string, start: long>>, score double"


def postfix(text: str, place: int = 0) -> list[str]:
    """The licence expression at ``place``, operators behind their operands; empty if there is none or it is broken.

    It ends with the line, or where a word no longer fits, so comment marks or prose may follow it.
    """
    output, waiting, operand = [], [], True  # whether an operand comes next
    while match := TOKEN.match(text, place):
        token, place = match[1].lower(), match.end()
        if operand == (token in BINDS or token == ")") or (token == ")" and "(" not in waiting):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif token in BINDS:
            while waiting and BINDS.get(waiting[-1], 0) >= BINDS[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand = True
        else:
            output.append(token)
            operand = False
    return [] if operand or "(" in waiting else output + waiting[::-1]


def identifier_grade(identifier: str) -> float:
    """How far a licence restricts reuse; terms that nobody listed count as reserved."""
    known = [start for start in IDENTIFIERS if identifier.startswith(start)]
    return IDENTIFIERS[max(known, key=len)] if known else RESERVED


def evaluate(expression: list[str]) -> tuple[float, list[str]]:
    """Grade and licences of a postfix expression."""
    grades = sorted({FREE, PERMISSIVE, WEAK, SHARED, LIMITED, RESERVED})
    stack: list[tuple[float, list[str]]] = []
    for token in expression:
        if token not in BINDS:
            stack.append((identifier_grade(token), [token]))
            continue
        (right, more), (left, names) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((grades[max(0, grades.index(left) - 1)], names))
        else:
            stack.append(((min if token == "or" else max)(left, right), names + more))
    return stack[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*PHRASES, *TAGS):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def find_notices(data: bytes) -> tuple[int, list[tuple[str, str, int]], float]:
    """Number of words of a UTF-8 text, its notices as (phrase or ``tag``, label, first word), and its grade."""
    words = data.translate(PLAIN).split()
    line = f" {b' '.join(words).decode()} "
    notices, spans, tags, grade, place, last = [], [], [], 0.0, 0, -2
    for end, phrase in _automaton().iter(line):
        last += line.count(" ", place, end + 1)
        place, start = end + 1, last - phrase.count(" ")
        if phrase in PHRASES:
            notices.append((phrase, PHRASES[phrase][0], start))
            spans.append((start, -last, PHRASES[phrase][1]))
        else:
            tags.append((start, last))
    reach = -1
    for _, last, strict in sorted(spans):  # a phrase within a longer one says nothing about the terms
        if -last > reach:
            grade, reach = max(grade, strict), -last
    if tags:
        text = data.decode()
        ends = [m.end() for m in WORD.finditer(text)]
        for start, last in tags:
            if expression := postfix(text, ends[last]):
                strict, names = evaluate(expression)
                grade = max(grade, strict)
                notices += [("tag", name, start) for name in names]
    return len(words), notices, grade


def licence_notices(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``notices`` and ``score`` of every whole text.

    Words are runs of digits, letters and non-ASCII characters.  A notice has its ``source`` (the phrase, or
    ``tag``), ``label`` and first word, from 0.  ``score`` runs from 0, no notice, to 1, all rights reserved;
    the strictest notice counts.  A null text is like an empty one.
    """

    def scanned(block: Block) -> pa.RecordBatch:
        content, cuts = block.data.tobytes(), block.offsets.tolist()
        counts, notices, scores = zip(*(find_notices(content[a:b]) for a, b in zip(cuts, cuts[1:])))
        notice = pa.list_(pa.struct([("source", pa.string()), ("label", pa.string()), ("start", pa.int64())]))
        rows = [[dict(zip(("source", "label", "start"), n)) for n in found] for found in notices]
        return pa.RecordBatch.from_arrays(
            [block.rows["doc_id"], pa.array(counts, pa.int64()), pa.array(rows, notice), pa.array(scores, pa.float64())],
            ["doc_id", "n_words", "notices", "score"],
        )

    return map_blocks(documents.select("doc_id", "text"), scanned, NOTICES, ("doc_id",))
