"""Streams over files landing in a folder: order, batching and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.plans import cohort
from cohortkit.sources import appended
from cohortkit.sources.tables import SCHEMAS, Tables
from cohortkit.streaming import feeds

D = dt.date


def admission_rows():
    rows = []
    for i in range(1, 41):
        base = dt.datetime(2010, 1, 1) + dt.timedelta(days=i)
        rows.append((f"c{i % 7}", 1 + i % 3, 1, D(2010, 1, 1), i, D(2010, 1, 3), 1, base))
        if i % 4 == 0:  # a revision loaded later with another discharge date
            rows.append((f"c{i % 7}", 1 + i % 3, 1, D(2010, 1, 1), i, D(2010, 1, 5), 2,
                         base + dt.timedelta(days=400)))
        if i % 5 == 0:  # an exact copy
            rows.append(rows[-1])
    return rows


def land(spark, folder, rows, name):
    spark.createDataFrame(rows, SCHEMAS["admission"]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_current_matches_batch_whatever_the_order(spark, tmp_path):
    rows = admission_rows()
    landing = str(tmp_path / "landing")
    # newest versions land first, older ones later: an older row must never win
    newest_first = sorted(rows, key=lambda r: r[7], reverse=True)
    for k in range(4):
        land(spark, landing, newest_first[k::4], f"part{k}")
    table = str(tmp_path / "table")
    stream = (spark.readStream.schema(SCHEMAS["admission"]).option("maxFilesPerTrigger", 1)
              .parquet(landing + "/*"))
    feeds.run_admission_current(spark, stream, table, str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in feeds.current_admissions(spark, table).collect())
    expected = sorted(tuple(r) for r in cohort.current_admissions(
        spark.createDataFrame(rows, SCHEMAS["admission"])).select(*SCHEMAS["admission"].fieldNames()).collect())
    assert got == expected
    # every batch is there; those written again after a stop change nothing
    appended.append_rows(spark.createDataFrame(newest_first[5:25], SCHEMAS["admission"]), table)
    assert sorted(tuple(r) for r in feeds.current_admissions(spark, table).collect()) == expected


def test_stream_restart_does_not_reapply(spark, tmp_path):
    rows = admission_rows()
    landing = str(tmp_path / "landing")
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    land(spark, landing, rows[:30], "a")

    def stream():
        return spark.readStream.schema(SCHEMAS["admission"]).parquet(landing + "/*")

    feeds.run_admission_current(spark, stream(), table, ck)
    assert spark.read.parquet(table).count() == 30
    # restart on the same checkpoint with nothing new: no further rows
    feeds.run_admission_current(spark, stream(), table, ck)
    assert spark.read.parquet(table).count() == 30
    land(spark, landing, rows[30:], "b")
    feeds.run_admission_current(spark, stream(), table, ck)
    got = sorted(tuple(r) for r in feeds.current_admissions(spark, table).collect())
    expected = sorted(tuple(r) for r in cohort.current_admissions(
        spark.createDataFrame(rows, SCHEMAS["admission"])).select(*SCHEMAS["admission"].fieldNames()).collect())
    assert got == expected


def test_versions_are_added_once(spark, tmp_path):
    path, schema = str(tmp_path / "versions"), "k long, v long, payload string"
    read = lambda: {r.k: (r.v, r.payload) for r in appended.current_rows(spark, path, rows.schema, "k", "v").collect()}
    rows = spark.createDataFrame([(k, 1, f"a{k}") for k in range(20)], schema)
    appended.append_new_versions(rows.limit(0), path, "k", "v")
    assert read() == {}
    appended.append_new_versions(rows, path, "k", "v")
    # one key gets a newer version, another an older one (no effect), and a new key arrives
    second = spark.createDataFrame([(7, 2, "b7"), (7, 2, "b7"), (8, 0, "old8"), (500, 1, "new500"), (3, 1, "a3")], schema)
    for _ in range(2):
        appended.append_new_versions(second, path, "k", "v")
        assert read() == {k: (1, f"a{k}") for k in range(20)} | {7: (2, "b7"), 500: (1, "new500")}
        assert appended.appended_rows(spark, path, rows.schema).count() == 23


def test_the_last_complete_result_counts(spark, tmp_path):
    path = str(tmp_path / "result")
    rows = spark.range(3)
    assert appended.last_result(spark, path, rows.schema).count() == 0
    for batch, df in ((9, rows), (10, rows.limit(2)), (10, rows.limit(2))):
        appended.write_result(df, path, batch)
    # the folder of a batch whose write was broken off, made up for the test
    os.makedirs(f"{path}/000000000011-broken")
    assert appended.last_result(spark, path, rows.schema).count() == 2
    appended.write_result(rows.limit(0), path, 12)
    assert appended.last_result(spark, path, rows.schema).count() == 0


def test_late_arrival_counts(spark, tmp_path):
    rows = admission_rows()
    landing = str(tmp_path / "landing")
    land(spark, landing, rows, "a")
    folder = str(tmp_path / "late")
    feeds.run_late_arrivals(spark, spark.readStream.schema(SCHEMAS["admission"]).parquet(landing + "/*"),
                            folder, str(tmp_path / "ck"))
    got = feeds.late_arrivals(spark, folder)
    assert got.agg(F.sum("n_rows")).first()[0] == len(rows)
    late = sum(1 for r in rows if (r[7].date() - r[5]).days > 90)
    assert got.agg(F.sum("n_late")).first()[0] == late


def test_stream_rates_match_batch_over_several_batches(spark, tmp_path, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    landing = str(tmp_path / "landing")
    # newest loads land first, so later batches bring older versions that must not win
    adm = t.admission.withColumn("_part", F.dense_rank().over(Window.orderBy(F.col("loaded_at").desc())) % 3)
    for k in range(3):
        (adm.filter(F.col("_part") == k).drop("_part").coalesce(1)
         .write.parquet(f"{landing}/part{k}"))
    stream = (spark.readStream.schema(SCHEMAS["admission"]).option("maxFilesPerTrigger", 1)
              .parquet(landing + "/*"))
    static = {"adm_diag": t.adm_diag, "death": t.death, "death_diag": t.death_diag,
              "person": t.person, "population": t.population}
    folder = str(tmp_path / "rates")
    feeds.run_incidence_rates(spark, stream, static, folder, str(tmp_path / "ck"))
    got = feeds.incidence_rates(spark, folder)
    assert len(os.listdir(folder + "/rates")) == 3  # one result for each batch
    want = jobs.incidence_rates(spark, root)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_streams_read_folder_tables_and_resume(spark, sf001, tmp_path):
    """A table of part files gives the batch result, and a later part is picked up once."""
    rows = spark.read.parquet(f"{sf001}/admission.parquet")
    parts = [rows.where(F.pmod(F.xxhash64("adm_code_id"), F.lit(4)) == k) for k in range(4)]
    root, folder = str(tmp_path / "root"), str(tmp_path / "stream")
    for part in parts[:3]:
        part.coalesce(1).write.mode("append").parquet(f"{root}/admission.parquet")
    want = lambda: jobs.admission_current(spark, root).count()
    first = jobs.stream_admission_current(spark, root, folder).count()
    assert first == want() > 0
    parts[3].coalesce(1).write.mode("append").parquet(f"{root}/admission.parquet")
    again = jobs.stream_admission_current(spark, root, folder)
    assert again.count() == want() == jobs.admission_current(spark, sf001).count() > first
    assert again.select("adm_code_id").distinct().count() == again.count()


@pytest.mark.parametrize("order", ["deaths first", "admissions first", "mixed"])
def test_stream_fatality_equals_the_batch_result(spark, tmp_path, data_dir, order):
    """Files land one by one, and the stream stops and starts again after each of them."""
    root, landing, folder = os.path.join(data_dir, "odd"), str(tmp_path / "landing"), str(tmp_path / "stream")
    t = Tables(spark, root)
    # older versions of admissions land last, so that they must not win
    newest_first = F.ntile(2).over(Window.orderBy(F.col("loaded_at").desc()))
    parts = [("admission", t.admission.withColumn("_n", newest_first).where(f"_n = {k}").drop("_n")) for k in (1, 2)]
    deaths = [("death", t.death.where(F.pmod(F.hash("chi"), F.lit(2)) == k)) for k in (0, 1)]
    files = {"deaths first": deaths + parts, "admissions first": parts + deaths, "mixed": [deaths[0], parts[0], deaths[1], parts[1]]}[order]
    for name in ("admission", "death"):
        os.makedirs(f"{landing}/{name}.parquet")
    static, want = {"adm_diag": t.adm_diag, "person": t.person}, jobs.case_fatality_by_group(spark, root)
    for k, (name, rows) in enumerate(files):
        rows.coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
        feeds.run_case_fatality(spark, feeds.table_stream(spark, landing, "admission"), feeds.table_stream(spark, landing, "death"),
                                static, folder, folder + "/checkpoint")
        assert (feeds.case_fatality(spark, folder).count() > 0) == any(name == "admission" for name, _ in files[:k + 1])
    assert sorted(map(tuple, feeds.case_fatality(spark, folder).collect())) == sorted(map(tuple, want.collect()))


def test_a_later_version_takes_a_death_back(spark, tmp_path):
    landing, folder = str(tmp_path / "landing"), str(tmp_path / "stream")
    os.makedirs(f"{landing}/admission.parquet")
    add = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name]).write.mode("append").parquet(f"{landing}/{name}.parquet")
    static = {"adm_diag": spark.createDataFrame([(1, 1, "C92.0")], SCHEMAS["adm_diag"]),
              "person": spark.createDataFrame([("p", D(2000, 1, 1), 0, "Fife")], SCHEMAS["person"])}
    add("death", [("p", D(2010, 2, 1), 1)])
    found = []
    for day, dodis in ((1, D(2010, 1, 20)), (2, D(2009, 12, 1))):
        add("admission", [("p", 1, 1, D(2009, 11, 1), 1, dodis, 1, dt.datetime(2011, 1, day))])
        feeds.run_case_fatality(spark, feeds.table_stream(spark, landing, "admission"), feeds.table_stream(spark, landing, "death"), static, folder, folder + "/checkpoint")
        found += [tuple(r) for r in feeds.case_fatality(spark, folder).collect()]
    assert found == [("Fife", 0, 1, 1, 100.0), ("Fife", 0, 0, 1, 0.0)]
