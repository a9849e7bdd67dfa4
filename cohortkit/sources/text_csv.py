"""CSV files held as text lines: field splitting, header cleaning and folder scans.

Spark's CSV reader cannot skip preamble lines, and a multi-file CSV scan aligns
columns by position, which silently swaps values when files order their columns
differently. Reading files as ``(file, line_no, line)`` rows and splitting fields
with column expressions avoids both, and keeps the work in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.session import run_folder

# A comma outside double quotes: followed by an even number of quote characters.
_FIELD_SEP = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: str | Column) -> Column:
    """Split a CSV line into its fields (an array of strings, quotes still in place)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, _FIELD_SEP, -1)


def unquote(field: Column) -> Column:
    """A field's text without its enclosing double quotes ("" inside becomes ")."""
    inner = F.regexp_extract(field, r'^\s*"(.*)"\s*$', 1)
    return F.when(field.rlike(r'^\s*".*"\s*$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def clean_name(name: str) -> str:
    """Header name lower-cased, each white-space character replaced by '_'."""
    return re.sub(r"\s", "_", name.lower())


def read_text_folder(spark: SparkSession, path: str, line_separator: str | None = None) -> DataFrame:
    """Read every file below ``path`` as ``(file, line_no, line)``, lines numbered from 1.

    A large file is read as several splits, each by its own task, so the lines are stored
    once under the session's output root, each with its split and its place there. Line
    numbers then follow from that stored table alone: the lines of each split are counted
    (one row per split), and a window over those few rows gives each split the number of
    lines before it. No setting that divides files differently on a later read can lose or
    double a line. Lines end at any usual line end, or at ``line_separator`` only. Quoted fields
    that span lines are put together by ``csv_records``.
    """
    stored = run_folder(spark, "text_lines")
    # a split's lines are consecutive in monotonically_increasing_id
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep=line_separator).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line"))
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    splits = lines.groupBy("file", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # one row per split: stored, counted and broadcast under the row bound, so lines
    # are numbered where they are read, with no shuffle of the text
    splits, n_splits = stored_with_count(splits)
    line_no = F.col("_before") + (F.col("_seq") - F.col("_first")) + 1
    return (lines.join(bounded_broadcast(splits, n_splits), ["file", "_block"])
            .select("file", line_no.cast("int").alias("line_no"), "line"))
