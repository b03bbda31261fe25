"""Delivered-line parsing against a plain Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelstar.sources import landing
from reelstar.sources.tables import BY_KIND


def split_outside_quotes(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def decode(raw: str):
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        return raw[1:-1].replace('""', '"')
    if raw in ("", "\\N"):
        return None
    return raw


def typed(text, kind):
    if text is None:
        return None, True
    if kind == "bigint":
        if re.fullmatch(r"-?[0-9]+", text) and -(2 ** 63) <= int(text) < 2 ** 63:
            return int(text), True
        return None, False
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            try:
                return dt.date.fromisoformat(text), True
            except ValueError:
                return None, False
        return None, False
    if kind.startswith("decimal"):
        if re.fullmatch(r"-?[0-9]{1,2}(\.[0-9])?", text):
            return Decimal(text).quantize(Decimal("0.1")), True
        return None, False
    return text, True


def judge(line: str, kind: str):
    spec = BY_KIND[kind]
    if line.endswith("\r"):
        line = line[:-1]
    raw = split_outside_quotes(line)
    if len(raw) != len(spec.file_order):
        return "field_count", None
    texts = [decode(r) for r in raw]
    values, ok = [], True
    for name, text in zip(spec.file_order, texts):
        v, good = typed(text, spec.column(name).type)
        values.append(v)
        ok = ok and good
    if not ok:
        return "type", None
    for name, text in zip(spec.file_order, texts):
        if spec.column(name).required and text is None:
            return "required", None
    for name, text in zip(spec.file_order, texts):
        limit = spec.column(name).max_length
        if limit is not None and text is not None and len(text) > limit:
            return "length", None
    return None, tuple(values)


# Made-up delivered lines for the test: quoting, NULL tokens, bad numbers, dates and lengths.
EDGE_LINES = [
    ("movie/a.csv", 'tt1;"x;y";2001;2001-02-03;90;US;;"English, French";NULL'),
    ("movie/a.csv", 'tt2;"a ""b"" c";2001;2001-02-30;90;;;;'),
    ("movie/a.csv", "tt3;;2001;2001-02-03;90;;;;"),
    ("movie/a.csv", 'tt4;"";2001;2001-02-03;90;;;;\r'),
    ("movie/a.csv", "tt5;T;2001;2001-02-03;90;;99999999999999999999;;"),
    ("movie/a.csv", "tt6;T;2001;2001-02-03; 42;;;;"),
    ("movie/a.csv", "tt7;" + "t" * 257 + ";2001;2001-02-03;90;;;;"),
    ("movie/a.csv", "tt8;T;2001;2001-02-03;90;;;"),
    ("ratings/r.csv", "tt1;7.5;10;8"),
    ("ratings/r.csv", "tt1;7.55;10;8"),
    ("ratings/r.csv", 'tt1;"7.5";1e6;8'),
    ("genre/g.csv", "tt1;Drama"),
    ("genre/g.csv", "tt1;" + "g" * 51),
    ("names/n.csv", "nm1;" + "n" * 49 + ";;;"),
    ("names/n.csv", "nm2;Name;\\N;\\N;\\N"),
    ("other/x.csv", "whatever"),
]


@pytest.fixture()
def edge_lines(spark):
    rows = [(f, i + 1, line, dt.datetime(2026, 12, 1)) for i, (f, line) in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, arrived_at timestamp_ntz")


def _check(spark, lines_df):
    rows = lines_df.dropDuplicates(["file_name", "line_no"]).collect()
    want_reject, want_rows = {}, {}
    for r in rows:
        kind = r.file_name.split("/", 1)[0]
        if kind not in BY_KIND:
            want_reject[(r.file_name, r.line_no)] = "unknown_file"
            continue
        reason, values = judge(r.line, kind)
        if reason:
            want_reject[(r.file_name, r.line_no)] = reason
        else:
            want_rows.setdefault(kind, set()).add((r.file_name, r.line_no, *values))
    got_reject = {(r.file_name, r.line_no): r.reason for r in landing.rejects(lines_df).collect()}
    assert got_reject == want_reject
    for kind in BY_KIND:
        got = {tuple(r) for r in landing.load_kind(lines_df, kind).collect()}
        assert got == want_rows.get(kind, set()), kind


def test_edge_lines(spark, edge_lines):
    _check(spark, edge_lines)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivered_lines(spark, tables, scale):
    _check(spark, spark.read.parquet(f"{tables(scale)}/landing_lines.parquet"))


def test_file_report_partitions_lines(spark, tables):
    lines = spark.read.parquet(f"{tables('odd')}/landing_lines.parquet")
    report = landing.file_report(lines).collect()
    distinct = lines.dropDuplicates(["file_name", "line_no"]).count()
    assert sum(r.lines for r in report) == distinct
    assert all(r.loaded + r.rejected == r.lines for r in report)


def test_very_many_quotes_and_a_leading_separator(spark):
    # made-up lines: one field of doubled quotes, and lines whose first field is empty
    from reelstar.sources.landing import split_fields

    quoted = '"' + '""' * 50_000 + '"'
    df = spark.createDataFrame([(quoted + ";b",), (";Drama",), (";tt1;Drama",), ("",)], "line string")
    found = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert found == [[quoted, "b"], ["", "Drama"], ["", "tt1", "Drama"], [""]]
