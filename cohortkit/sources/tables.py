"""Declared schemas of the input tables and readers that apply them.

Reading with a declared schema (never inference) keeps types stable across files
and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, DT, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                      T.DateType(), T.TimestampType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "person": _schema(("chi", S), ("dob", DT), ("sex", I), ("hb", S)),
    "admission": _schema(("chi", S), ("cis", I), ("episode", I), ("doa", DT),
                         ("adm_code_id", L), ("dodis", DT), ("locn", I), ("loaded_at", TS)),
    "adm_diag": _schema(("codes_id", L), ("pos", I), ("codes", S)),
    "death": _schema(("chi", S), ("dod", DT), ("death_code_id", L)),
    "death_diag": _schema(("codes_id", L), ("pos", I), ("codes", S)),
    "population": _schema(("hb", S), ("age", I), ("sex", I), ("year", I), ("n", D)),
    "code_dict_lines": _schema(("line_no", I), ("line", S)),
    "wait_files": _schema(("file", S), ("line_no", I), ("line", S)),
    "weather": _schema(("id", S), ("year", I), ("month", I), ("element", S),
                       *[(f"d{i}", S) for i in range(1, 8)]),
    "tb_counts": _schema(("area", S), ("year", I),
                         *[(f"{s}{a}", L) for s in "mf"
                           for a in ("014", "1524", "2534", "3544", "4554", "5564", "65")]),
    "flight": _schema(("flight_key", L), ("year", I), ("month", I), ("day", I), ("carrier", S),
                      ("flight", I), ("origin", S), ("dest", S), ("dep_delay", D),
                      ("arr_delay", D)),
}

ADMISSION_COLUMNS = [f.name for f in SCHEMAS["admission"].fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).admission``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
