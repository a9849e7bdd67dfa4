"""CSV files with headers, read as records of declared types.

Columns go by their names in each file's header, so files may order them differently. Quoted
fields may hold line breaks, and yet a large file is read by many tasks: a line with an odd
number of quotes opens or closes such a field, and only the lines between two of these are
put together.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.sources.text_csv import read_text_folder

#: An empty field is null, but "" is an empty text: the parser tells them apart by a text that
#: stands for null and that no file is taken to hold.
_OPTIONS = {"escape": '"', "multiLine": "true", "nullValue": "\x00null\x00", "columnNameOfCorruptRecord": "_bad",
            "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd[' ']['T']HH:mm:ss[.SSSSSS][XXX]", "timeZone": "UTC"}


def _open(text: Column) -> Column:
    """Whether a quote is left open at the end of ``text``."""
    return (F.length(text) - F.length(F.translate(text, '"', ""))) % 2 == 1


def split_records(lines: DataFrame) -> DataFrame:
    """Records ``(file, line_no, text)`` of numbered lines; ``line_no`` is that of the first line.

    A quote that is never closed ends with its line. Only the numbers of lines with an open quote
    are sorted, not their text.
    """
    order = Window.partitionBy("file").orderBy("line_no")
    ends = lines.where(_open(F.col("line"))).select("file", "line_no", F.lead("line_no").over(order).alias("last"), F.row_number().over(order).alias("k"))
    parts, n_parts = stored_with_count(ends.where("k % 2 = 1 and last is not null").select(
        "file", F.col("line_no").alias("first"), F.explode(F.sequence("line_no", "last")).alias("line_no")))
    marked = lines.join(bounded_broadcast(parts, n_parts), ["file", "line_no"], "left")
    joined = marked.where("first is not null").groupBy("file", F.col("first").alias("line_no")).agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("text"))
    return marked.where("first is null").select("file", "line_no", F.col("line").alias("text")).unionByName(joined)


def _fields(header: str, schema: T.StructType) -> Column:
    """The typed fields of ``text``, below ``header``, and the reason why they don't fit, if any."""
    names = next(csv.reader([header]))
    if unclear := [f.name for f in schema if names.count(f.name) != 1]:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        return F.struct(*nothing, F.lit(f"not one column each in the header: {', '.join(unclear)}").alias("reason"))
    kinds = {f.name: f.dataType.simpleString() for f in schema}
    parsed = lambda kind: F.from_csv("text", ", ".join([*(f"c{i} {kind(n)}" for i, n in enumerate(names)), "_bad string"]), _OPTIONS)
    typed, plain = parsed(lambda n: kinds.get(n, "string")), parsed(lambda n: "string")

    def checked(row: Column) -> Column:
        field = lambda of, name: of[f"c{names.index(name)}"]
        wrong = lambda text: F.array_compact(F.array(*[
            F.when(field(row, n).isNull() & field(text, n).isNotNull(), F.concat(F.lit(f"{n} is no {kinds[n]}: "), field(text, n))) for n in kinds]))
        why = F.transform(F.array(plain), lambda text: F.when(text["_bad"].isNotNull(), F.lit("wrong number of fields")).otherwise(
            F.array_join(wrong(text), "; ")))[0]
        reason = F.when(_open(F.col("text")), F.lit("a quote is not closed")).when(row["_bad"].isNotNull(), why)
        return F.struct(*[field(row, n).alias(n) for n in kinds], reason.alias("reason"))

    return F.transform(F.array(typed), checked)[0]


def read_records(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The records of all CSV files below ``folder``: those that fit ``schema``, and the others.

    The first have the columns of ``schema``; other columns of the files are left out. A record
    with any field that doesn't fit is among the others whole, with ``file``, ``line_no``, ``text``
    and ``reason``. Texts keep their white space, quotes and line breaks. Blank lines are skipped.
    The plan grows with the number of different headers, not with that of files.
    """
    records = split_records(read_text_folder(spark, folder, line_separator="\n"))
    records = records.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where("text <> ''")
    headers, n_files = stored_with_count(records.where("line_no = 1").select("file", F.ltrim("text", F.lit("\ufeff")).alias("header")))
    rows = records.where("line_no > 1").join(bounded_broadcast(headers, n_files), "file")
    fields = F.lit(None)
    for header in sorted(r.header for r in headers.select("header").distinct().collect()):
        fields = F.when(F.col("header") == header, _fields(header, schema)).otherwise(fields)
    if not n_files:
        return spark.createDataFrame([], schema), rows.select("file", "line_no", "text", F.lit("").alias("reason"))
    # inlined from an array, so that each record is parsed once however many columns are read
    rows = rows.select("file", "line_no", "text", F.inline(F.array(fields)))
    return (rows.where("reason is null").select(*schema.names), rows.where("reason is not null").select("file", "line_no", "text", "reason"))
