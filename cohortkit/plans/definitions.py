"""A whole study under several case definitions at once.

A definition says which codes count, where, and within which limits. All definitions run as
one Spark plan keyed by their name, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import stored_with_count
from cohortkit.plans import cohort

KEY = "definition"


@dataclass(frozen=True)
class StudyDefinition:
    """What makes a case, and how long deaths are looked for after the index admission."""

    name: str
    codes: tuple[str, ...] = tuple(cohort.WANTED_CODES)
    positions: tuple[int, ...] = cohort.ADMISSION_POSITIONS
    first_episodes: bool = False
    max_age: int = cohort.MAX_AGE
    min_year: int = cohort.MIN_YEAR
    follow_up_days: int = 30


def default_definitions(base: StudyDefinition = StudyDefinition("base")) -> list[StudyDefinition]:
    """``base``, then definitions that each change one thing: fewer positions, only the first
    episodes of stays, and each code left out in turn."""
    fewer = [replace(base, name="drp_" + code, codes=tuple(c for c in base.codes if c != code)) for code in base.codes]
    return [base, replace(base, name="positions_1_2", positions=(1, 2)), replace(base, name="first_episodes", first_episodes=True), *fewer]


def _setting(definitions: Sequence[StudyDefinition], field: str) -> Column:
    """The value of ``field`` in each row's definition."""
    return F.create_map(*[F.lit(v) for d in definitions for v in (d.name, getattr(d, field))])[F.col(KEY)]


def compare_definitions(spark: SparkSession, tables, definitions: Sequence[StudyDefinition], board: str) -> DataFrame:
    """Headline figures of the study, one row for each of ``definitions``, also without cases.

    ``tables`` has the tables as attributes. Returns the index admissions and those followed by
    death within the follow-up, the incident cases (``events``), their rate per 100,000
    person-years in ``board`` and in all other boards, the ratio of the two, and the persons who
    are cases here but not under the first definition (``gained``) and the reverse (``lost``). A
    rate without person-years is null.
    """
    names = [d.name for d in definitions]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"definitions need names of their own: {names}")
    setting = lambda field: _setting(definitions, field)
    by_code = spark.createDataFrame([(d.name, c) for d in definitions for c in sorted(set(d.codes))], f"{KEY} string, code string")
    by_place = spark.createDataFrame([(d.name, c, p) for d in definitions for c in sorted(set(d.codes)) for p in sorted(set(d.positions))],
                                     f"{KEY} string, code string, pos int")

    episodes = cohort.matching_episodes(tables.admission, tables.adm_diag, by_place, positions=None)
    episodes = episodes.where(~setting("first_episodes") | (F.col("episode") == 1))
    index, n_index = stored_with_count(cohort.index_admissions(episodes, [KEY]).select(KEY, "chi", "dodis"))
    flags = cohort.fatality_flags(index, tables.death, [KEY], within_days=setting("follow_up_days"), n_index=n_index)
    fatality = cohort.case_fatality(flags, [KEY]).select(KEY, F.col("admission").alias("admissions"), F.col("death_30_day").alias("deaths"))

    events = cohort.incident_events(index, cohort.matching_deaths(tables.death, tables.death_diag, by_code), [KEY])
    events, n_events = stored_with_count(events.select(KEY, "chi", "do_event"))
    persons = cohort.person_attributes(cohort.for_persons(tables.person, events, n_events))
    cases = cohort.cases_within_limits(events, persons, [KEY], max_age=setting("max_age"), min_year=setting("min_year"))
    cases = cases.join(tables.population.select("hb", "age", "sex", "year"), ["hb", "age", "sex", "year"], "left_semi")
    in_board, in_first = F.col("hb") == board, F.max(F.col(KEY) == names[0]).over(Window.partitionBy("chi"))
    cases = cases.withColumn("in_first", in_first).groupBy(KEY).agg(
        F.count("*").alias("events"), F.count_if(in_board).alias("in_board"), F.count_if("in_first").alias("shared"))

    at_risk = (tables.population.withColumn(KEY, F.explode(F.array(*map(F.lit, names))))
               .where((F.col("age") <= setting("max_age")) & (F.col("year") >= setting("min_year")))
               .groupBy(KEY).agg(F.sum(F.when(in_board, F.col("n"))).alias("n_board"), F.sum(F.when(~in_board, F.col("n"))).alias("n_rest")))

    rows = spark.createDataFrame([(n,) for n in names], f"{KEY} string")
    for figures in (fatality, cases, at_risk):  # one row for each definition
        rows = rows.join(figures, KEY, "left")
    rows = rows.fillna(0, ["admissions", "deaths", "events", "in_board", "shared"])
    rate = lambda n, person_years: F.try_divide(F.lit(cohort.RATE_PER) * n, F.col(person_years))
    first_events = F.max(F.when(F.col(KEY) == names[0], F.col("events"))).over(Window.partitionBy())
    return (rows.withColumns({"rate_board": rate(F.col("in_board"), "n_board"), "rate_rest": rate(F.col("events") - F.col("in_board"), "n_rest"),
                              "gained": F.col("events") - F.col("shared"), "lost": first_events - F.col("shared")})
            .select(KEY, "admissions", "deaths", "events", "rate_board", "rate_rest",
                    F.try_divide("rate_board", "rate_rest").alias("rate_ratio"), "gained", "lost"))
