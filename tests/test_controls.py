"""Matched controls against a plain search, on persons made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from cohortkit.plans import controls
from cohortkit.sources.tables import SCHEMAS

D = dt.date
PERSON = "chi string, dob date, sex int, hb string"


def eligible(case, event, persons, events, deaths):
    dob, sex, hb = persons[case]
    return {p for p, (born, s, b) in persons.items()
            if p != case and (s, b, born.year) == (sex, hb, dob.year) and born <= event
            and not (p in deaths and deaths[p] < event) and not (p in events and events[p] <= event)}


def draw(spark, persons, events, deaths, cases, **options):
    table = spark.createDataFrame([(p, *values) for p, values in persons.items()], PERSON)
    event_rows = spark.createDataFrame(list(events.items()), "chi string, do_event date")
    death_rows = spark.createDataFrame([(p, day, 1) for p, day in deaths.items()], SCHEMAS["death"])
    case_rows = spark.createDataFrame([(p, events[p], *persons[p]) for p in cases], "chi string, do_event date, dob date, sex int, hb string")
    return controls.matched_controls(case_rows, controls.person_registry(table, event_rows, death_rows), **options)


@pytest.mark.parametrize("group_persons", [1, 5, 32])
def test_controls_are_eligible_different_and_as_many_as_asked(spark, monkeypatch, group_persons):
    monkeypatch.setattr(controls, "GROUP_PERSONS", group_persons)
    pick = random.Random(group_persons)
    day = lambda low, high: D(low, 1, 1) + dt.timedelta(days=pick.randrange(365 * (high - low)))
    persons = {f"p{i}": (day(2000, 2003), pick.randrange(2), pick.choice(["Fife", "Tayside"])) for i in range(400)}
    persons |= {"alone": (D(1999, 5, 5), 0, "Fife"), "pair1": (D(1998, 5, 5), 1, "Fife"), "pair2": (D(1998, 6, 5), 1, "Fife")}
    someone = sorted(persons)
    events = {p: max(persons[p][0], day(2000, 2006)) for p in pick.sample(someone, 60)} | {"alone": D(2001, 1, 1), "pair1": D(1998, 5, 20), "pair2": D(1998, 6, 5)}
    deaths = {p: day(2000, 2006) for p in pick.sample(someone, 150)}
    cases = pick.sample(sorted(events), 40) + ["alone", "pair1", "pair2"]
    cases = sorted(set(cases))
    rows = draw(spark, persons, events, deaths, cases).collect()
    found = defaultdict(list)
    for r in rows:
        assert r.do_event == events[r.case_chi]
        found[r.case_chi].append((r.control_no, r.control_chi))
    for case in cases:
        able = eligible(case, events[case], persons, events, deaths)
        chosen = {p for _, p in found[case]}
        assert chosen <= able and len(chosen) == len(found[case]) == min(4, len(able))
        assert sorted(n for n, _ in found[case]) == list(range(1, len(chosen) + 1))
    again = draw(spark, persons, events, deaths, cases).repartition(3).collect()
    assert sorted(rows) == sorted(again) and sorted(rows) != sorted(draw(spark, persons, events, deaths, cases, seed=1).collect())


@pytest.mark.parametrize("group_persons", [2, 32])
def test_everybody_eligible_is_equally_likely(spark, monkeypatch, group_persons):
    """The same nine persons live in 600 boards, and one in each becomes a case: 600 draws at once."""
    monkeypatch.setattr(controls, "GROUP_PERSONS", group_persons)
    persons = {f"{board}-{i}": (D(2000, 1, 1 + i), 0, str(board)) for board in range(600) for i in range(9)}
    events = {f"{board}-3": D(2000, 1, 7) for board in range(600)}  # persons 7 and 8 are not born yet
    deaths = {f"{board}-0": D(2000, 1, 6) for board in range(600)}
    rows = draw(spark, persons, events, deaths, sorted(events), per_case=2).collect()
    counts = Counter(r.control_chi.split("-")[1] for r in rows)
    assert set(counts) == set("12456") and sum(counts.values()) == 1200
    assert sum((n - 240) ** 2 / 240 for n in counts.values()) < 20  # chi-squared, 4 degrees of freedom: p under 0.001
    pairs = Counter(frozenset(r.control_chi.split("-")[1] for r in rows if r.case_chi == case) for case in list(events)[:200])
    assert len(pairs) == 10


def test_no_cases_no_controls(spark):
    persons = {"a": (D(2000, 1, 1), 0, "Fife")}
    assert draw(spark, persons, {}, {}, []).count() == 0
