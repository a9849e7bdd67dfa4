"""The diagnosis code list: a CSV file with a preamble, read from its text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.text_csv import clean_name, split_fields, unquote

PREAMBLE_LINES = 6


def header_names(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> list[str]:
    """Cleaned header names of a code list (line ``preamble + 1``); one row reaches the driver."""
    row = lines.filter(F.col("line_no") == preamble + 1).select("line").first()
    if row is None:
        raise ValueError("code list has no header line")
    return [clean_name(unquote_text(f)) for f in _split_text(row.line)]


def _split_text(line: str) -> list[str]:
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    out.append("".join(cur))
    return out


def unquote_text(s: str) -> str:
    t = s.strip()
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        return t[1:-1].replace('""', '"')
    return s


def code_records(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """All records of the code list as a table with cleaned header names."""
    names = header_names(lines, preamble)
    body = lines.filter(F.col("line_no") > preamble + 1).select("line_no", split_fields("line").alias("_f"))
    cols = [unquote(F.get(F.col("_f"), i)).alias(n) for i, n in enumerate(names)]
    return body.select("line_no", *cols)


def code_dictionary(lines: DataFrame, prefix: str = "C", min_length: int = 4,
                    preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Codes starting with ``prefix`` with at least ``min_length`` characters, and descriptions."""
    rec = code_records(lines, preamble)
    code, desc = rec.columns[1], rec.columns[2]
    return (rec.filter(F.col(code).startswith(prefix) & (F.length(code) >= min_length))
            .select(F.col(code).alias("code"), F.col(desc).alias("description")))


def all_codes(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """Every code of the list, categories and subcodes, as the column ``code``."""
    records = code_records(lines, preamble)
    return records.select(F.col(records.columns[1]).alias("code"))
