"""Survival, standardised rates, categories and orphans on small tables made up for the tests."""

import datetime as dt
import random

import pytest

from cohortkit.plans import cohort, records, survival
from cohortkit.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime(2015, 6, 1)


def kaplan_meier(times):
    """(day, at risk, deaths, survival) of plain (day, died) pairs."""
    rows, alive = [], 1.0
    for day in sorted({day for day, died in times if died}):
        risk = sum(other >= day for other, _ in times)
        deaths = sum(other == day and died for other, died in times)
        alive *= 1 - deaths / risk
        rows.append((day, risk, deaths, alive))
    return rows


def test_survival_equals_plain_product_limit(spark):
    draw = random.Random(1)
    groups = {"A": [(draw.randrange(40), draw.random() < 0.5) for _ in range(300)], "B": [(5, True), (5, False), (5, True), (9, True)],
              "C": [(3, False)], "D": [(0, True), (0, True)], "E": [(2, True), (7, False)]}
    times = spark.createDataFrame([(hb, *t) for hb, ts in groups.items() for t in ts], "hb string, day int, died boolean")
    found = survival.survival_curve(times).orderBy("hb", "day").collect()
    want = [(hb, *row) for hb in sorted(groups) for row in kaplan_meier(groups[hb])]
    assert [tuple(r)[:4] for r in found] == [row[:4] for row in want]
    assert [r.survival for r in found] == pytest.approx([row[4] for row in want], abs=1e-12)


def test_follow_up_ends_at_death_or_the_last_day(spark):
    index = spark.createDataFrame([("dead", D(2015, 1, 1)), ("late", D(2015, 1, 1)), ("alive", D(2015, 12, 30)), ("open", None),
                                   ("early", D(2015, 1, 5)), ("after", D(2016, 2, 1))], "chi string, dodis date")
    death = spark.createDataFrame([("dead", D(2015, 1, 9), 1), ("dead", D(2015, 1, 8), 2), ("late", D(2016, 1, 2), 3), ("early", D(2015, 1, 1), 4)], SCHEMAS["death"])
    found = {r.chi: (r.day, r.died) for r in survival.follow_up(index, death).collect()}
    assert found == {"dead": (7, True), "late": (365, False), "alive": (2, False), "early": (0, True), "after": (0, False)}


def strata(spark, rows):
    return spark.createDataFrame(rows, "hb string, age int, sex string, year int, n double, events long")


def test_standardised_rates(spark):
    # one mix of ages in both boards: nothing to correct
    same = strata(spark, [(hb, age, "Male", 2000, n * size, e) for hb, size, events in (("A", 1.0, (1, 4)), ("B", 3.0, (0, 2)))
                          for age, n, e in ((1, 1000.0, events[0]), (2, 3000.0, events[1]))])
    for r in cohort.standardised_rates(same).collect():
        assert r.rate == pytest.approx(r.crude_rate) and r.std_error > 0
    # ages weigh 1/4 and 3/4: 1000 + 3000 against 1000 + 3000 persons in all
    other = strata(spark, [("A", 1, "Male", 2000, 500.0, 1), ("A", 2, "Male", 2000, 500.0, 2), ("B", 1, "Male", 2000, 500.0, 0), ("B", 2, "Male", 2000, 2500.0, 0)])
    found = {r.hb: r for r in cohort.standardised_rates(other).collect()}
    assert found["A"].rate == pytest.approx(100_000 * (0.25 * 1 / 500 + 0.75 * 2 / 500)) and found["A"].crude_rate == pytest.approx(300)
    assert found["A"].std_error == pytest.approx(100_000 * (0.25**2 * 1 / 500**2 + 0.75**2 * 2 / 500**2) ** 0.5)
    assert (found["B"].events, found["B"].rate, found["B"].std_error) == (0, 0, 0)


def test_codes_are_matched_by_their_beginning(spark):
    codes = spark.createDataFrame([("C50",), ("C50.1",), ("C92",), ("D10",), ("C50",)], "code string")
    definition = cohort.category_definitions(codes)
    diag = spark.createDataFrame([(1, 1, " c50.9"), (1, 2, "C50"), (2, 1, "C5"), (3, 5, "C92.1"), (4, 1, "C921"), (5, 1, None), (6, 1, "D10")], SCHEMAS["adm_diag"])
    found = cohort.matching_code_ids(diag, definition, cohort.ADMISSION_POSITIONS)
    assert sorted(map(tuple, found.collect())) == [("C50", 1), ("C92", 4)]
    mixed = spark.createDataFrame([("all", "C"), ("all", "C92.1"), ("one", "C92.1")], "category string, code_prefix string")
    assert sorted(map(tuple, cohort.matching_code_ids(diag, mixed).collect())) == [("all", i) for i in (1, 2, 3, 4)] + [("one", 3)]


def test_orphans_count_every_version_that_names_the_person(spark):
    version = lambda chi, code_id, day: (chi, 1, 1, D(2015, 1, 1), code_id, None, 1, TS + dt.timedelta(days=day))
    admission = spark.createDataFrame([
        version("x", 1, 0), version("x", 1, 1), version("x", 1, 1),  # three rows of an unknown person
        version("x", 2, 0), version("known", 2, 1),                  # put right by a later version
        version("known", 3, 0), version("y", 3, 1)], SCHEMAS["admission"])
    death = spark.createDataFrame([("z", D(2015, 1, 1), 1), ("z", D(2015, 1, 1), 1), ("known", D(2015, 1, 1), 1)], SCHEMAS["death"])
    person = spark.createDataFrame([("known", D(2010, 1, 1), 0, "Fife")], SCHEMAS["person"])
    found = records.orphan_records(admission, death, person)
    assert sorted(map(tuple, found.collect())) == [("admission", 1, "x", 3), ("admission", 3, "y", 1), ("death", 1, "z", 2)]


def test_index_admission_takes_the_lower_episode_id_among_ties(spark):
    rows = [("p", 2, 1, D(2014, 1, 1), 1, D(2014, 1, 2), 1, TS), ("p", 1, 2, D(2015, 1, 1), 2, None, 1, TS), ("p", 1, 1, D(2015, 1, 9), 4, D(2015, 1, 10), 1, TS),
            ("p", 1, 1, D(2015, 2, 1), 3, None, 1, TS)]
    found = cohort.index_admissions(spark.createDataFrame(rows, SCHEMAS["admission"])).collect()
    assert [(r.adm_code_id, r.dodis) for r in found] == [(3, None)]


def test_episodes_that_share_a_day_are_one_time_in_hospital(spark):
    day = lambda n: D(2010, 1, 1) + dt.timedelta(days=n)
    spans = [(0, 9), (2, 3), (9, 12), (13, 13), (40, 41), (41, None), (50, 45), (43, 43)]  # the fourth begins a day after the third ends
    rows = [("p", i, 1, day(a), i, None if b is None else day(b), 1, TS) for i, (a, b) in enumerate(spans)]
    found = records.times_in_hospital(spark.createDataFrame(rows, SCHEMAS["admission"])).orderBy("start").collect()
    assert [(r.start, r.discharge) for r in found] == [(day(a), day(b)) for a, b in ((0, 12), (13, 13), (40, 41), (43, 43))]
    person = spark.createDataFrame([("p", D(2000, 1, 1), 0, "Fife")], SCHEMAS["person"])
    result = records.readmissions(spark.createDataFrame(rows, SCHEMAS["admission"]), person, end=day(71)).collect()
    assert [tuple(r) for r in result] == [("Fife", 2010, 3, 3, 100.0)]
