"""Licence notices against a plain search, and licence expressions by hand."""

from __future__ import annotations

import re

import pytest

from reelstar.llm import licences
from reelstar.llm.licences import FREE, LIMITED, PERMISSIVE, PHRASES, RESERVED, SHARED, WEAK
from tests.llm.corpus import table, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Notices made up for the test.
NOTICES = [
    (700, "All rights reserved. All Rights\nReserved! all-rights-reserved CC BY CC-BY 4.0 cc by"),
    (701, "Licensed under the GNU Lesser General Public License"),
    (702, "cc byway, call rights reserved, ccby"),
    (703, "Été CC BY-NC-SA 漢字 general public license " * 300),
    (704, "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause */\ncode"),
]


def test_phrases_equal_a_plain_search(spark):
    rows = [*texts(), *NOTICES]
    found = {(r.doc_id, r.n_words): r for r in licences.licence_notices(table(spark, rows)).collect()}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        expected = sorted(
            (k, phrase, label) for phrase, (label, _) in PHRASES.items() for k in range(len(words)) if words[k : k + phrase.count(" ") + 1] == phrase.split(" ")
        )
        row = found[i, len(words)]
        assert sorted((n.start, n.source, n.label) for n in row.notices if n.source != "tag") == expected
        assert (row.score > 0) == bool(row.notices)
    scores = {i: r.score for (i, _), r in found.items()}
    assert [scores[i] for i in (700, 701, 702, 703, 704)] == [RESERVED, WEAK, 0, LIMITED, PERMISSIVE]


@pytest.mark.parametrize("text, grade, names", [
    ("MIT", PERMISSIVE, ["mit"]),
    (": MIT OR GPL-3.0-or-later", PERMISSIVE, ["mit", "gpl-3.0-or-later"]),
    ("MIT AND GPL-3.0-or-later", SHARED, ["mit", "gpl-3.0-or-later"]),
    ("GPL-2.0-only WITH Classpath-exception-2.0", WEAK, ["gpl-2.0-only"]),
    ("MIT or Apache-2.0 and LicenseRef-own", PERMISSIVE, ["mit", "apache-2.0", "licenseref-own"]),
    ("(MIT or Apache-2.0) and LicenseRef-own", RESERVED, ["mit", "apache-2.0", "licenseref-own"]),
    ("CC0-1.0) and more", FREE, ["cc0-1.0"]),
    ("MPL-2.0 see the file", WEAK, ["mpl-2.0"]),
])
def test_expressions(text, grade, names):
    assert licences.evaluate(licences.postfix(text)) == (grade, names)


@pytest.mark.parametrize("text", ["", "and MIT", "(MIT", "MIT or", "()", "\nMIT", "with"])
def test_broken_expressions_say_nothing(text):
    assert licences.postfix(text) == []


def test_an_empty_table_gives_no_rows(spark):
    assert licences.licence_notices(table(spark, [])).count() == 0
