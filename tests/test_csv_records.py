"""CSV files with headers: odd texts survive, columns go by name, records that don't fit are set aside."""

import csv
import datetime as dt

import pytest
from pyspark.sql import types as T

from cohortkit.sources import csv_records

SCHEMA = T.StructType().add("id", "integer").add("name", "string").add("day", "date").add("at", "timestamp")
# made up for the test: white space, quotes, commas and line breaks of all kinds
NAMES = ["007", " a ", "x,y", 'say "hi"', "one\ntwo", "one\r\ntwo\n\n\"three\"\n", "", None, "é\t", "\n", '"']


def _write(path, header, rows, end):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
    path.write_bytes((end.join([",".join(header), *(",".join(map(quoted, row)) for row in rows)]) + end).encode())


@pytest.mark.parametrize("split_bytes", ["64", "128m"])
def test_records_equal_what_was_written(spark, tmp_path, split_bytes):
    day, at = dt.date(2001, 2, 3), dt.datetime(2001, 2, 3, 4, 5, 6, 123456)
    _write(tmp_path / "a.csv", ["id", "name", "day", "at"], [(i, n, day, at) for i, n in enumerate(NAMES)], "\n")
    _write(tmp_path / "b.csv", ["more", "at", "day", "name", "id"], [("z", at, day, n, 100 + i) for i, n in enumerate(NAMES)], "\r\n")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        fitting, rejected = csv_records.read_records(spark, f"file:{tmp_path}", SCHEMA)
        assert {tuple(r) for r in fitting.collect()} == {(k + i, n, day, at) for k in (0, 100) for i, n in enumerate(NAMES)}
        assert rejected.count() == 0 and fitting.count() == 2 * len(NAMES)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)


def test_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    lines = ["id,name,day,at", "1,a,2001-02-03,", "x,b,2001-02-03,", "3,c,soon,never", "4,d", "5,e,,,", "", "6,,,", '7,"f,,']  # deliberately damaged
    (tmp_path / "a.csv").write_text("\n".join(lines))
    (tmp_path / "b.csv").write_text("id,name\n8,g\n")
    fitting, rejected = csv_records.read_records(spark, f"file:{tmp_path}", SCHEMA)
    assert {r.id for r in fitting.collect()} == {1, 6}
    found = {r.text: r.reason for r in rejected.collect()}
    assert found == {
        lines[2]: "id is no int: x", lines[3]: "day is no date: soon; at is no timestamp: never", lines[4]: "wrong number of fields",
        lines[5]: "wrong number of fields", lines[8]: "a quote is not closed", "8,g": "not one column each in the header: day, at"}
