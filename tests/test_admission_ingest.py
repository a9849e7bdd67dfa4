"""Ingest of the admission feed: invalid rows set apart, and a job that goes on in its folder."""

from datetime import date, datetime

from cohortkit import jobs
from cohortkit.sources.tables import SCHEMAS


def _admission(code_id, dodis, loaded_day):
    return {"chi": "0101900001", "cis": 1, "episode": 1, "doa": date(2001, 5, 10), "dodis": dodis, "adm_code_id": code_id,
            "locn": 1, "loaded_at": datetime(2002, 1, loaded_day)}


def _write(spark, path, rows, mode):
    schema = SCHEMAS["admission"]
    data = [tuple(r[name] for name in schema.fieldNames()) for r in rows]
    spark.createDataFrame(data, schema).write.mode(mode).parquet(path)


def test_invalid_rows_are_quarantined_and_a_second_run_adds_new_versions(spark, tmp_path):
    # made-up admissions; the second is discharged before it begins
    table, folder = str(tmp_path / "admission.parquet"), str(tmp_path / "run")
    _write(spark, table, [_admission(1, date(2001, 5, 12), 1), _admission(2, date(2001, 5, 9), 1), _admission(3, None, 1)], "errorifexists")
    first = jobs.admission_current(spark, str(tmp_path), folder).collect()
    assert sorted((r.adm_code_id, r.dodis) for r in first) == [(1, date(2001, 5, 12)), (3, None)]
    assert [r.adm_code_id for r in spark.read.parquet(folder + "/quarantine").collect()] == [2]

    _write(spark, table, [_admission(3, date(2001, 5, 11), 2), _admission(4, date(2001, 5, 10), 2)], "append")
    second = jobs.admission_current(spark, str(tmp_path), folder).collect()
    assert sorted((r.adm_code_id, r.dodis) for r in second) == \
        [(1, date(2001, 5, 12)), (3, date(2001, 5, 11)), (4, date(2001, 5, 10))]
