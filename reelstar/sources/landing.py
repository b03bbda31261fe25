"""Loading delivered files from their raw lines, with a quarantine for bad lines.

A delivery is a set of headerless ``;``-separated files, one folder per kind
(``movie/``, ``names/``, ``ratings/``, ``director_mapping/``, ``genre/``,
``role_mapping/``).  Lines arrive as rows ``(file_name, line_no, line,
arrived_at)``; copies of one ``(file_name, line_no)`` count once.

Parsing rules, all evaluated as Spark SQL expressions (no Python per line):

* one trailing carriage return is dropped;
* the line splits on ``;`` outside double quotes (a quote toggles quoting, so
  ``""`` inside a quoted field stays inside);
* a field that starts and ends with ``"`` loses them, and ``""`` becomes ``"``;
* an unquoted empty field or ``\\N`` is NULL; a quoted empty field is ``''``;
  the texts ``NULL`` and ``null`` stay text; nothing is trimmed;
* bigint is an optional ``-`` and digits within 64 bits; a date is a real
  ``yyyy-MM-dd`` date; decimal(3,1) is an optional ``-``, one or two digits
  and optionally ``.`` and one digit.

A line is judged by the first failed check, in this order: ``field_count``,
``type``, ``required``, ``length``; lines of an unknown kind are
``unknown_file``.  Valid lines become typed staging rows; every other line
goes to the quarantine with its reason, so loads and rejects partition the
delivered lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.sources.tables import BY_KIND, STAGING, TableSpec

# One field behind its ``;``: runs of plain characters, quoted runs, or an unterminated quote to the end.
# Possessive repeats never go back, so a line with very many quotes needs no deep stack.
FIELD_PATTERN = r';((?:[^;"]++|"[^"]*+(?:"|\z))*+)'
BIGINT_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"^-?[0-9]{1,2}(\.[0-9])?\z"

REASONS = ("field_count", "type", "required", "length")
KINDS = tuple(s.kind for s in STAGING)


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``; delivered copies are identical."""
    return landing.dropDuplicates(["file_name", "line_no"])


def kind_of(file_name: Column) -> Column:
    """The text of a file name before its first ``/``."""
    return F.substring_index(file_name, "/", 1)


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Raw fields of a line (quotes still on), split on ``;`` outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column, null_tokens: tuple[str, ...] | None = None) -> Column:
    """Text value of one raw field: unquoted, ``""`` decoded, NULL if missing.

    An unquoted empty field is missing, and so is an unquoted ``\\N``.  ``null_tokens`` replace the latter
    rule: then a field is missing if its text equals one of them, quoted or not.
    """
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    text = F.when(quoted, inner).when(raw != F.lit(""), raw)
    missing = raw == F.lit("\\N") if null_tokens is None else F.coalesce(text.isin(*null_tokens), F.lit(False))
    return F.when(~missing, text)


def _typed(text: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, parses) for a non-NULL text value."""
    if type_name == "bigint":
        value = F.when(text.rlike(BIGINT_PATTERN), text.try_cast("bigint"))
    elif type_name == "date":
        value = F.when(text.rlike(DATE_PATTERN), F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")))
    elif type_name.startswith("decimal"):
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(type_name))
    else:
        return text, F.lit(True)
    return value, value.isNotNull()


def _first_failure(spec: TableSpec, fields: Column) -> Column:
    """The first rule that a line of one kind breaks, or NULL for a valid line."""
    types, required, lengths = F.lit(True), F.lit(True), F.lit(True)
    for i, name in enumerate(spec.file_order):
        col, text = spec.column(name), F.get(fields, i)
        if col.type != "string":
            types = types & (text.isNull() | _typed(text, col.type)[1])
        if col.required:
            required = required & text.isNotNull()
        if col.max_length is not None:
            lengths = lengths & (text.isNull() | (F.length(text) <= col.max_length))
    return (
        F.when(F.size(fields) != len(spec.file_order), F.lit("field_count"))
        .when(~types, F.lit("type"))
        .when(~required, F.lit("required"))
        .when(~lengths, F.lit("length"))
    )


def judge_lines(landing: DataFrame, null_tokens: tuple[str, ...] | None = None) -> DataFrame:
    """Every distinct delivered line with its ``kind``, decoded ``fields`` and ``reason`` (NULL when it loads).

    Lines of all kinds are split and checked in one pass over the delivery.
    ``null_tokens`` replace the usual token for NULL, see :func:`field_value`.
    """
    return judge_distinct(distinct_lines(landing), null_tokens)


def judge_distinct(lines: DataFrame, null_tokens: tuple[str, ...] | None = None) -> DataFrame:
    """:func:`judge_lines` for lines known to be there once each."""
    lines = lines.withColumn("kind", kind_of(F.col("file_name"))).withColumn(
        "fields", F.transform(split_fields(_strip_cr(F.col("line"))), lambda raw: field_value(raw, null_tokens))
    )
    reason = F.when(~F.coalesce(F.col("kind").isin(*KINDS) & F.col("file_name").contains("/"), F.lit(False)), F.lit("unknown_file"))
    for spec in STAGING:
        reason = reason.when(F.col("kind") == spec.kind, _first_failure(spec, F.col("fields")))
    return lines.select("file_name", "line_no", "kind", "line", "arrived_at", "fields", reason.alias("reason"))


def typed_rows(judged: DataFrame, kind: str, with_arrival: bool = False) -> DataFrame:
    """Valid rows of one kind from judged lines: file position and typed columns in file order."""
    spec = BY_KIND[kind]
    values = [_typed(F.get("fields", i), spec.column(name).type)[0].alias(name) for i, name in enumerate(spec.file_order)]
    extra = ["arrived_at"] if with_arrival else []
    valid = judged.where((F.col("kind") == kind) & F.col("reason").isNull())
    return valid.select("file_name", "line_no", *values, *extra)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Judged lines that do not load, with the first rule each breaks."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason", "line")


def load_kind(landing: DataFrame, kind: str, with_arrival: bool = False) -> DataFrame:
    """Valid typed rows of one kind, with ``file_name`` and ``line_no``, columns in file order."""
    return typed_rows(judge_lines(landing.where(F.col("file_name").startswith(f"{kind}/"))), kind, with_arrival)


def rejects(landing: DataFrame) -> DataFrame:
    """Quarantine: every delivered line that does not load, with the first rule it breaks."""
    return rejected_lines(judge_lines(landing))


def judged_report(judged: DataFrame) -> DataFrame:
    """Per delivered file: arrival time, distinct lines, loaded, rejected, repeated lines."""
    texts = judged.groupBy("file_name", "kind", "line").agg(
        F.max("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad")
    )
    report = texts.groupBy("file_name", "kind").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.sum("n").alias("lines"),
        F.sum(F.col("n") - F.col("bad")).alias("loaded"),
        F.sum("bad").alias("rejected"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
    )
    return report.select("file_name", "kind", "arrived_at", "lines", "loaded", "rejected", "repeated_lines")


def file_report(landing: DataFrame) -> DataFrame:
    """The load report of delivered lines, one row per file."""
    return judged_report(judge_lines(landing))


def staging_rows(landing: DataFrame, kind: str) -> DataFrame:
    """Valid rows of one kind in staging-table column order, without file position."""
    return load_kind(landing, kind).select(*BY_KIND[kind].column_names)
