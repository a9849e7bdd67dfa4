"""A hand-sized cohort that exercises the boundaries of the case definition.

Everyone is born on 2000-01-01 minus ten years (1990-01-01). p1 and p3 live in Fife
(sex 0), p2 and p4 in Lothian (sex 1). All ids and codes are made up for the test.
"""

import datetime as dt
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import cohort, cohort_models, definitions
from cohortkit.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    person = spark.createDataFrame([
        ("p1", D(1990, 1, 1), 0, "Fife"), ("p2", D(1990, 1, 1), 1, "Lothian"),
        ("p3", D(1990, 1, 1), 0, "Fife"), ("p4", D(1990, 1, 1), 1, "Lothian"),
        ("p4", D(1990, 1, 1), 1, "Lothian"),  # an exact repeat registration
    ], SCHEMAS["person"])
    admission = spark.createDataFrame([
        ("p1", 1, 1, D(2000, 1, 1), 1, D(2000, 1, 2), 1, TS),
        ("p1", 1, 2, D(2000, 1, 3), 2, D(2000, 1, 5), 1, TS),
        ("p1", 2, 1, D(1999, 6, 1), 3, D(1999, 6, 2), 1, TS),
        ("p2", 1, 1, D(2000, 3, 1), 4, D(2000, 3, 2), 1, TS),
        ("p3", 1, 1, D(2002, 7, 1), 5, D(2002, 7, 2), 1, TS),
        ("p4", 1, 1, D(2002, 7, 2), 6, D(2002, 7, 3), 1, TS),
        # an older version of episode 6 with another discharge date
        ("p4", 1, 1, D(2002, 7, 2), 6, D(2002, 7, 9), 1, dt.datetime(2019, 1, 1)),
    ], SCHEMAS["admission"])
    adm_diag = spark.createDataFrame([
        (1, 1, "C92.6"), (2, 4, "c92.0 "), (3, 1, "C92.1"), (4, 5, "C92.0"), (5, 1, "C92.9"),
        (6, 1, " C92.9"),
    ], SCHEMAS["adm_diag"])
    death = spark.createDataFrame([
        ("p1", D(2000, 2, 4), 1), ("p2", D(2001, 1, 1), 2), ("p3", D(2002, 8, 2), 3),
    ], SCHEMAS["death"])
    death_diag = spark.createDataFrame([(1, 1, "C50.1"), (2, 1, "C92.5"), (3, 1, "C92.9")],
                                       SCHEMAS["death_diag"])
    pop = [(hb, a, s, y, n) for hb, n in (("Fife", 55000.0), ("Lothian", 80000.0))
           for a in range(0, 31) for s in (0, 1) for y in range(1995, 2017)]
    population = spark.createDataFrame(pop, SCHEMAS["population"])
    return dict(person=person, admission=admission, adm_diag=adm_diag, death=death,
                death_diag=death_diag, population=population)


def test_incident_events(spark, tables):
    ev = cohort.cohort_events(tables["admission"], tables["adm_diag"], tables["death"],
                              tables["death_diag"], cohort.case_definition(spark))
    got = {r.chi: r.do_event for r in ev.collect()}
    assert got == {"p1": D(2000, 1, 5), "p2": D(2001, 1, 1), "p3": D(2002, 7, 2), "p4": D(2002, 7, 3)}


def test_incidence_rates(spark, tables):
    t = tables
    rates = cohort.rates_from_tables(t["admission"], t["adm_diag"], t["death"], t["death_diag"],
                                     t["person"], t["population"], cohort.case_definition(spark))
    got = {(r.hb, r.age, r.sex, r.year): (r.events, round(r.rate, 6)) for r in rates.collect()}
    assert got == {("Fife", 10, "Male", 2000): (1, 1.818182), ("Fife", 12, "Male", 2002): (1, 1.818182),
                   ("Lothian", 11, "Female", 2001): (1, 1.25)}


def test_case_fatality(spark, tables):
    t = tables
    ep = cohort.matching_episodes(cohort.current_admissions(t["admission"]), t["adm_diag"],
                                  cohort.case_definition(spark))
    flags = cohort.fatality_flags(cohort.index_admissions(ep), t["death"])
    row = cohort.case_fatality(flags).first()
    assert (row.death_30_day, row.admission, row.case_fatality) == (1, 3, 33.3)
    groups = cohort.case_fatality_by_group(flags, cohort.person_attributes(t["person"], ("sex", "hb")))
    got = {(r.hb, r.sex): (r.death_30_day, r.admission, r.case_fatality) for r in groups.collect()}
    assert got == {("Fife", 0): (1, 2, 50.0), ("Lothian", 1): (0, 1, 0.0)}
    total = cohort.case_fatality_by_group(flags, cohort.person_attributes(t["person"], ("sex", "hb")),
                                          denominator="total")
    assert {r.hb: r.case_fatality for r in total.collect()}["Fife"] == 33.3


def test_leave_one_code_out_moves_event(spark, tables):
    t = tables
    ev = cohort.cohort_events(t["admission"], t["adm_diag"], t["death"], t["death_diag"],
                              cohort.leave_one_out_definitions(spark))
    got = {(r.scenario, r.chi): r.do_event for r in ev.collect()}
    assert got[("drp_C92.0", "p1")] == D(1999, 6, 2)
    assert got[("drp_C92.1", "p1")] == D(2000, 1, 5)
    assert ("drp_C92.5", "p2") not in got


def test_scenario_sweep_equals_separate_runs(spark, tables):
    t = tables
    sweep = cohort.rates_from_tables(t["admission"], t["adm_diag"], t["death"], t["death_diag"],
                                     t["person"], t["population"], cohort.leave_one_out_definitions(spark))
    for dropped in cohort.WANTED_CODES:
        codes = [c for c in cohort.WANTED_CODES if c != dropped]
        one = cohort.rates_from_tables(t["admission"], t["adm_diag"], t["death"], t["death_diag"],
                                       t["person"], t["population"], cohort.case_definition(spark, codes))
        a = sorted(tuple(r) for r in sweep.filter(F.col("scenario") == "drp_" + dropped)
                   .drop("scenario").collect())
        b = sorted(tuple(r) for r in one.collect())
        assert a == b


def test_pool_boards_recomputes_rate(spark, tables):
    t = tables
    rates = cohort.rates_from_tables(t["admission"], t["adm_diag"], t["death"], t["death_diag"],
                                     t["person"], t["population"], cohort.case_definition(spark))
    pooled = cohort_models.pool_boards(rates, "Lothian")
    labels = {r.hb for r in pooled.collect()}
    assert labels == {"Lothian", "Rest of Scotland"}


def test_cohort_jobs_agree_above_the_broadcast_bound(spark, data_dir):
    # with a bound of 0 rows every cohort-sized table is joined by shuffle instead of
    # broadcast; the results must not change
    import os

    from cohortkit import jobs
    from cohortkit.operators.joins import BROADCAST_ROWS_CONF

    root = os.path.join(data_dir, "odd")
    names = ["incidence_rates", "case_fatality_by_group", "match_deaths", "matched_death_numbers",
             "delay_centered", "case_fatality"]
    want = {n: sorted(tuple(r) for r in getattr(jobs, n)(spark, root).collect()) for n in names}
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    try:
        for n in names:
            df = getattr(jobs, n)(spark, root)
            assert sorted(tuple(r) for r in df.collect()) == want[n], n
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)


def test_person_cut_gives_the_same_attributes_with_a_hot_person(spark):
    # made-up persons: "hot" holds a third of all rows; "mixed" disagrees on sex,
    # "blank" has no board, "other" is not in the cohort
    rows = [("hot", D(2001, 1, 1), 0, "Fife")] * 60
    rows += [("mixed", D(2002, 2, 2), 0, "Lothian"), ("mixed", D(2002, 2, 2), 1, "Lothian"),
             ("blank", D(2003, 3, 3), 1, None)]
    rows += [(f"p{i}", D(2000, 1, 1 + i % 28), i % 2, "Fife") for i in range(117)]
    rows += [("other", D(1999, 9, 9), 1, "Fife")]
    person = spark.createDataFrame(rows, "chi string, dob date, sex int, hb string")
    cohort_rows = [("hot",), ("mixed",), ("blank",)] + [(f"p{i}",) for i in range(0, 117, 3)]
    members = spark.createDataFrame(cohort_rows, "chi string")
    everyone = cohort.person_attributes(person).join(members, "chi", "left_semi")
    for bound in ("0", "1000"):
        spark.conf.set("cohortkit.broadcast.rows", bound)
        try:
            cut = cohort.person_attributes(cohort.for_persons(person, members, len(cohort_rows)))
            assert sorted(tuple(r) for r in cut.collect()) == sorted(tuple(r) for r in everyone.collect())
        finally:
            spark.conf.unset("cohortkit.broadcast.rows")
    got = {r.chi for r in everyone.collect()}
    assert "hot" in got and "mixed" not in got and "blank" not in got and "other" not in got


def test_every_part_of_a_definition_counts(spark, tables):
    base = definitions.StudyDefinition("base")
    changes = {"follow_up_days": 31, "max_age": 13, "min_year": 2001, "positions": (1,), "codes": ("C92.9",), "first_episodes": True}
    studies = [base, *(replace(base, name=field, **{field: value}) for field, value in changes.items()), replace(base, name="none", codes=("C00.0",))]
    found = {r.definition: r for r in definitions.compare_definitions(spark, SimpleNamespace(**tables), studies, "Lothian").collect()}
    assert {n: (r.admissions, r.deaths, r.events, r.gained, r.lost) for n, r in found.items()} == {
        "base": (3, 1, 3, 0, 0), "follow_up_days": (3, 2, 3, 0, 0), "max_age": (3, 1, 4, 1, 0), "min_year": (3, 1, 2, 0, 1),
        "positions": (3, 0, 3, 0, 0), "codes": (2, 0, 1, 0, 2), "first_episodes": (3, 0, 3, 0, 0), "none": (0, 0, 0, 0, 3)}
    years = 13 * 2 * 22  # ages, sexes and years within the limits
    assert found["base"].rate_board == pytest.approx(1e5 / (80_000 * years)) and found["base"].rate_rest == pytest.approx(2e5 / (55_000 * years))
    assert found["base"].rate_ratio == pytest.approx(55 / 160) and found["none"].rate_rest == 0 and found["none"].rate_ratio is None
