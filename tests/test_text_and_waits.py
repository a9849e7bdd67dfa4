"""CSV held as lines: the code list and waiting-time extracts, including odd files."""

from pyspark.sql import functions as F

from cohortkit.functions.columns import format_p_value, parse_number
from cohortkit.plans import codelist, waits
from cohortkit.sources.tables import SCHEMAS


def test_code_dictionary_skips_preamble_and_cleans_header(spark):
    lines = ["Made-up code list,,", "x,,", "x,,", "x,,", "x,,", ",,",
             "CODE,DESCRIPTION,Modifier\t5",
             'C92,"Leukaemia, myeloid",',
             'C92.1,"Chronic, ""quoted"" text",A',
             "C9,too short,",
             "D10.1,not a C code,"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), SCHEMAS["code_dict_lines"])
    assert codelist.header_names(df) == ["code", "description", "modifier_5"]
    got = [(r.code, r.description) for r in codelist.code_dictionary(df).collect()]
    assert sorted(got) == [("C92.1", 'Chronic, "quoted" text')]


def test_tidy_waits_aligns_by_header_name(spark):
    # two made-up extracts: regions swapped, padded cells, a missing cell and an NA cell
    rows = [
        ("s1/yr2001.csv", 1, "age_sex,Fife ,Lothian"),
        ("s1/yr2001.csv", 2, "20 to 29_f,100 (52 to 149),97 (41 to 150)"),
        ("s2/yr2002.csv", 1, "age_sex,Lothian,Fife,Tayside"),
        ("s2/yr2002.csv", 2, '30 to 39_m," 1,200  ( 43 to 152 ) ",NA,'),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["wait_files"])
    got = {(r.site, r.year, r.region): (r.age, r.sex, r.q50, r.q25, r.q75)
           for r in waits.tidy_waits(df).collect()}
    assert got[("s1", 2001, "Fife")] == ("20 to 29", "f", 100.0, 52.0, 149.0)
    assert got[("s1", 2001, "Lothian")] == ("20 to 29", "f", 97.0, 41.0, 150.0)
    assert got[("s2", 2002, "Lothian")] == ("30 to 39", "m", 1200.0, 43.0, 152.0)
    assert got[("s2", 2002, "Fife")] == ("30 to 39", "m", None, None, None)
    assert got[("s2", 2002, "Tayside")] == ("30 to 39", "m", None, None, None)
    assert len(got) == 5


def test_publish_wide_round_trips_tidy_waits(spark):
    rows = [("s1/yr2001.csv", 1, "age_sex,Fife,Lothian"),
            ("s1/yr2001.csv", 2, "20 to 29_f,100 (52 to 149),97.5 (41 to 150)")]
    tidy = waits.tidy_waits(spark.createDataFrame(rows, SCHEMAS["wait_files"]))
    wide = waits.publish_wide(tidy).first()
    assert (wide.Fife, wide.Lothian, wide.Tayside) == ("100 (52 to 149)", "97.5 (41 to 150)", "NA")


def test_parse_number_and_p_value_format(spark):
    df = spark.createDataFrame([(" 12.3C",), ("-4.0mm",), ("NA",), ("",), (None,), ("1,234",)], "t string")
    assert [r.v for r in df.select(parse_number("t").alias("v")).collect()] == [12.3, -4.0, None, None, None, 1234.0]
    p = spark.createDataFrame([(0.05,), (0.1234,), (0.0004,), (0.0007,), (1.0,)], "p double")
    assert [r.s for r in p.select(format_p_value(F.col("p")).alias("s")).collect()] == \
        ["0.05", "0.123", "<0.001", "0.001", "1"]


def test_read_text_folder_numbers_lines_across_splits(spark, tmp_path):
    from cohortkit.sources.text_csv import read_text_folder
    # made-up extract files: a long one that is read as many splits, a short one and an empty line
    big = [f"row {i},{i * 7}" for i in range(1, 3001)]
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "big.csv").write_text("\n".join(["h1,h2"] + big) + "\n")
    (tmp_path / "a" / "small.csv").write_text("x,y\n\n1,2\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_text_folder(spark, str(tmp_path / "a"))
        rows = df.collect()
        n_splits = spark.read.text(str(tmp_path / "a")).rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert n_splits > 5
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert sorted(by_file["big.csv"]) == list(enumerate(["h1,h2"] + big, 1))
    assert sorted(by_file["small.csv"]) == [(1, "x,y"), (2, ""), (3, "1,2")]


def test_load_wait_folder_keeps_every_line_when_splits_change(spark, tmp_path):
    from cohortkit import jobs
    from cohortkit.sources.text_csv import read_text_folder
    # made-up extracts: one long enough to be read as many splits
    for site, n in (("s1", 2000), ("s2", 1)):
        (tmp_path / site).mkdir()
        (tmp_path / site / "yr2001.csv").write_text("age_sex,Fife\n" + "".join(f"{k} to 99_f,{k} (1 to 2)\n" for k in range(n)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        lines = read_text_folder(spark, str(tmp_path))
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
        assert lines.count() == 2003
        rows = jobs.load_wait_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.site, r.year, r.region, r.q50) for r in rows) == \
        [("s1", 2001, "Fife", float(k)) for k in range(2000)] + [("s2", 2001, "Fife", 0.0)]
