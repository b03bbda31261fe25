"""Records with quoted line breaks against a plain reading of whole files, wherever the files are cut."""

from __future__ import annotations

import os
import random
from datetime import datetime

import pytest

from reelstar.plans import etl
from reelstar.sources.delimited import load_file, read_records
from reelstar.sources.records import chunk_records
from reelstar.sources.warehouse import publish, read_published, retire
from tests.test_golden import FILES

CHUNKS = "file_name string, chunk_no long, content string, arrived_at timestamp_ntz"


def plain_records(text: str) -> list[str]:
    """The records of a text, character by character."""
    found, start, quotes = [], 0, 0
    for i, c in enumerate(text):
        quotes += c == '"'
        if c == "\n" and quotes % 2 == 0:
            found.append(text[start:i])
            start = i + 1
    return found + [text[start:]] * (start < len(text))


#: Texts made up for the test: broken lines in quotes, empty records, open quotes, no line feed at the end, marks.
TEXTS = [
    'a;"b\nc";d\n\n"";"x""\n\n""y"\r\nlast', "\n\n\n", "", "one", 'open;"never\nclosed\n', '"\n"\n"\n"', 'x\x1a0"\x1a1\n"\x1a\n\x1ay',
    "".join(random.Random(6).choices('ab;"\n', weights=[5, 5, 2, 2, 3], k=400)),
]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cutting_a_text_elsewhere_changes_nothing(spark, seed):
    draw, chunks = random.Random(seed), []
    for name, text in enumerate(TEXTS):
        cuts = sorted(draw.choices(range(len(text) + 1), k=draw.choice([0, 1, 9])))
        parts = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        chunks += [(str(name), i + 1, part, datetime(2027, 1, 1)) for i, part in enumerate(parts)]
    draw.shuffle(chunks)
    found = chunk_records(spark.createDataFrame(chunks, CHUNKS)).collect()
    expected = {(str(n), i + 1, r) for n, text in enumerate(TEXTS) for i, r in enumerate(plain_records(text))}
    assert len(found) == len(expected) and {(r.file_name, r.line_no, r.line) for r in found} == expected


def test_a_file_split_within_a_quoted_field_loads(spark, scratch):
    path = f"{scratch}/namess.csv"
    rows = [(f"n{i}", "An\nn\n" * (i % 5) + '"Lee"') for i in range(300)]
    with open(path, "w") as file:
        file.writelines('{};"{}";170;;\n'.format(i, name.replace('"', '""')) for i, name in rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        assert read_records(spark, path, "names").rdd.getNumPartitions() > 1
        loaded, bad = load_file(spark, path, "names")
        assert {(r.name_id, r.name) for r in loaded.collect()} == set(rows) and bad.count() == 0
        records = read_records(spark, path, "names").collect()
        assert sorted((r.line_no, r.line.split(";")[0]) for r in records) == [(i + 1, f"n{i}") for i in range(300)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_null_tokens_replace_the_usual_one(spark, scratch):
    with open(f"{scratch}/genree.csv", "w") as file:
        file.write('m1;\\N\nm2;NULL\nm3;"-"\nm4;-\nm5;\n')
    found = lambda tokens: {r.line_no: r.reason for r in load_file(spark, f"{scratch}/genree.csv", "genre", "quarantine", tokens)[1].collect()}
    assert found(None) == {1: "required", 5: "required"}
    assert found(("NULL", "-")) == dict.fromkeys([2, 3, 4, 5], "required")
    assert found(()) == {5: "required"}


def test_the_whole_job_runs_from_six_files(spark, scratch):
    for name, text in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as file:
            file.write(text.replace("Alpha", '"Al\npha"'))
    counts = {r.table_name: r.row_count for r in etl.run_etl(spark, scratch, "files_case", "2025-01-01").collect()}
    assert counts == {"dim_movie": 7, "dim_person": 8, "dim_date": 4, "dim_time": 7, "fact_movie": 19}
    assert "Al\npha" in {r.title for r in etl.published_star(spark, "files_case")["dim_movie"].collect()}


def test_a_stopped_write_leaves_the_earlier_table(spark):
    publish(spark.range(3), "stop_case", "numbers")
    with pytest.raises(Exception):
        publish(spark.range(5).selectExpr("id", "raise_error('stopped') as x"), "stop_case", "numbers")
    assert read_published(spark, "stop_case", "numbers").count() == spark.table("stop_case.numbers").count() == 3
    retire(spark, "stop_case", ["numbers", "missing"])
    assert not spark.catalog.tableExists("stop_case.numbers")
