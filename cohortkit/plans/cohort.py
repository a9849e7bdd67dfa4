"""Cohorts from linked admission and death records: cases, incident events and rates.

The case definition is a small table of wanted codes, optionally keyed by a
scenario column. Every function below carries the definition's key columns
(``keys``) through its groupings, so a sensitivity sweep over many definitions is
one Spark plan keyed by scenario rather than a loop of separate runs.

Plan shape at scale: code tables are filtered and reduced to distinct ids before
they meet the admissions (a join on the episode id); the first stay per person is
a window on ``chi`` with a group limit below the shuffle; the rates join is
against the fixed-size population grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import SEX_LABELS, age_at, clean_code, label_levels
from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.operators.rows import first_per_group, latest_per_key

# Case definition of childhood leukaemia: ICD-10 codes C92.0-C92.5, C92.7 and C92.9.
WANTED_CODES = ["C92.0", "C92.1", "C92.2", "C92.3", "C92.4", "C92.5", "C92.7", "C92.9"]
ADMISSION_POSITIONS = (1, 2, 3, 4)
MAX_AGE = 12
MIN_YEAR = 1995
RATE_PER = 100000.0


# ---------------------------------------------------------------- case definitions

def case_definition(spark: SparkSession, codes: Sequence[str] = WANTED_CODES) -> DataFrame:
    """A one-column table ``code`` of wanted codes (canonical form)."""
    return spark.createDataFrame([(c,) for c in codes], "code string")


def leave_one_out_definitions(spark: SparkSession, codes: Sequence[str] = WANTED_CODES,
                              prefix: str = "drp_", full: str | None = None) -> DataFrame:
    """One scenario per code: ``scenario = prefix + code`` with the other codes wanted.

    ``full`` adds a scenario of that name with all codes.
    """
    rows = [(prefix + d, c) for d in codes for c in codes if c != d] + [(full, c) for c in codes if full]
    return spark.createDataFrame(rows, "scenario string, code string")


def category_definitions(codes: DataFrame, prefix: str = "C", length: int = 3) -> DataFrame:
    """One definition per category of a code list: the codes of ``length`` characters that start
    with ``prefix``. A category wants every code that starts with it (``code_prefix``)."""
    return (codes.where(F.col("code").startswith(prefix) & (F.length("code") == length))
            .select(F.col("code").alias("category"), F.col("code").alias("code_prefix")).distinct())


def definition_keys(definition: DataFrame) -> list[str]:
    """The scenario key columns of a case definition (all but ``code``, ``code_prefix`` and ``pos``)."""
    return [c for c in definition.columns if c not in ("code", "code_prefix", "pos")]


# ---------------------------------------------------------------- cleaned inputs

def current_admissions(admission: DataFrame) -> DataFrame:
    """Current version of each episode: the row with the latest ``loaded_at`` per ``adm_code_id``."""
    return latest_per_key(admission, "adm_code_id", "loaded_at")


def person_attributes(person: DataFrame, require: Sequence[str] = ("dob", "sex", "hb")) -> DataFrame:
    """One row per ``chi`` whose ``require``d columns each hold exactly one non-null value.

    Persons with none or with two different values in any required column are left out.
    Min and max per column stand in for a distinct count: one partial aggregation.
    """
    aggs = []
    for c in require:
        aggs += [F.min(c).alias(c), F.max(c).alias(f"_{c}_max")]
    out = person.groupBy("chi").agg(*aggs)
    for c in require:
        out = out.filter(F.col(c).isNotNull() & (F.col(c) == F.col(f"_{c}_max")))
    return out.select("chi", *require)


def person_board(person: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """``chi, hb`` with the person's single non-null board, else ``unknown``."""
    return (person.groupBy("chi")
            .agg(F.min("hb").alias("_lo"), F.max("hb").alias("_hi"))
            .select("chi", F.when(F.col("_lo").isNotNull() & (F.col("_lo") == F.col("_hi")),
                                  F.col("_lo")).otherwise(F.lit(unknown)).alias("hb")))


def earliest_deaths(death: DataFrame) -> DataFrame:
    """One row per ``chi`` with the earliest ``dod`` over all of that person's death rows."""
    return death.groupBy("chi").agg(F.min("dod").alias("dod"))


def for_persons(table: DataFrame, persons: DataFrame, n_rows: int) -> DataFrame:
    """Rows of ``table`` whose ``chi`` occurs in ``persons``, a table of at most ``n_rows`` rows.

    Per-person summaries (attributes, earliest death) depend only on that person's own
    rows, so a large table can be cut to a cohort's persons before it is aggregated.
    Under the broadcast bound the cut happens in the scan tasks, and only cohort rows
    reach a shuffle.
    """
    return table.join(bounded_broadcast(persons.select("chi").distinct(), n_rows), "chi", "left_semi")


# ---------------------------------------------------------------- matching

def matching_code_ids(diag: DataFrame, definition: DataFrame,
                      positions: Sequence[int] | None = None) -> DataFrame:
    """Distinct ``(keys..., codes_id)`` having a wanted code, trimmed and upper-cased.

    ``positions`` limits the diagnosis positions searched (None: any). A definition lists
    whole codes (``code``), with the positions where each counts (``pos``) if they differ between
    definitions, or beginnings of codes (``code_prefix``). It is a code list, so it is broadcast; the result is reduced to distinct ids before it meets any other table.
    Beginnings are matched by equality too, once for each length that occurs among them, so
    the plan is the same for one definition and for hundreds.
    """
    keys = definition_keys(definition)
    d = diag
    if positions is not None:
        d = d.filter(F.col("pos").isin(list(positions)))
    by = ["code", "pos"] if "pos" in definition.columns else ["code"]
    d = d.select("codes_id", "pos", clean_code("codes").alias("code")).filter(F.col("code").isNotNull())
    if "code_prefix" in definition.columns:
        by = "code_prefix"
        lengths = definition.agg(F.collect_set(F.length(by))).scalar()
        d = (d.select("codes_id", "code", F.explode(lengths).alias("_length"))
              .select("codes_id", F.substring("code", F.lit(1), F.col("_length")).alias(by)))
    return d.join(F.broadcast(definition), by).select(*keys, "codes_id").distinct()


def matching_episodes(admission: DataFrame, adm_diag: DataFrame, definition: DataFrame,
                      positions: Sequence[int] | None = ADMISSION_POSITIONS) -> DataFrame:
    """Current episodes with a wanted code at the given positions, with the definition keys.

    ``admission`` may hold several loaded versions per episode. It is first cut to the
    episodes having a wanted code (a semi-join on the episode id keeps or drops all
    versions of an episode together), and only then reduced to the newest version, so
    the version window sorts the few matching rows rather than the whole table. The
    matching ids are stored once and counted; under a fixed bound they are broadcast,
    so the cut happens in the admission scan tasks, before any shuffle.
    """
    ids, n_ids = stored_with_count(
        matching_code_ids(adm_diag, definition, positions).withColumnRenamed("codes_id", "adm_code_id"))
    ids = bounded_broadcast(ids, n_ids)
    wanted = admission.join(ids.select("adm_code_id"), "adm_code_id", "left_semi")
    return current_admissions(wanted).join(ids, "adm_code_id")


def episodes_to_stays(episodes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First matching episode of each stay: per ``(chi, cis)`` the lowest episode, then id."""
    return first_per_group(episodes, [*keys, "chi", "cis"], ["episode", "adm_code_id"])


def index_admissions(episodes: DataFrame, keys: Sequence[str] = (),
                     order: Sequence[str] = ("cis", "episode", "adm_code_id")) -> DataFrame:
    """Index admission of each person: lowest stay number, then its first matching episode.

    One window on ``chi`` gives the same result as reducing episodes to stays first,
    because a stay's episodes share its ``cis``. "First" is by stay number, not date.
    """
    return first_per_group(episodes, [*keys, "chi"], list(order))


def matching_deaths(death: DataFrame, death_diag: DataFrame, definition: DataFrame) -> DataFrame:
    """``(keys..., chi, dod)``: persons with a wanted code on any of their death records
    (any position), with their earliest ``dod``. Death code ids are only ever joined to
    ``death_diag``: they share no number space with episode ids.
    """
    keys = definition_keys(definition)
    ids, n_ids = stored_with_count(
        matching_code_ids(death_diag, definition).withColumnRenamed("codes_id", "death_code_id"))
    people, n_people = stored_with_count(
        death.select("chi", "death_code_id").join(bounded_broadcast(ids, n_ids), "death_code_id")
        .select(*keys, "chi").distinct())
    return people.join(earliest_deaths(for_persons(death, people, n_people)), "chi")


def incident_events(index_adm: DataFrame, deaths: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per case: ``adm_date`` (index discharge), ``death_date``, ``do_event`` and ``source``.

    ``do_event`` is the earlier non-null candidate; persons with no non-null candidate
    are dropped. ``source`` is 'admission' when the admission date is known and not
    later than the death date, else 'death'.
    """
    a = index_adm.select(*keys, "chi", F.col("dodis").alias("adm_date"),
                         F.lit(None).cast("date").alias("death_date"))
    d = deaths.select(*keys, "chi", F.lit(None).cast("date").alias("adm_date"),
                      F.col("dod").alias("death_date"))
    ev = (a.unionByName(d).groupBy(*keys, "chi")
           .agg(F.min("adm_date").alias("adm_date"), F.min("death_date").alias("death_date")))
    return (ev.withColumn("do_event", F.least("adm_date", "death_date"))
              .filter(F.col("do_event").isNotNull())
              .withColumn("source", F.when(F.col("adm_date").isNotNull()
                                           & (F.col("death_date").isNull()
                                              | (F.col("adm_date") <= F.col("death_date"))),
                                           F.lit("admission")).otherwise(F.lit("death"))))


def cohort_events(admission: DataFrame, adm_diag: DataFrame, death: DataFrame,
                  death_diag: DataFrame, definition: DataFrame,
                  positions: Sequence[int] | None = ADMISSION_POSITIONS) -> DataFrame:
    """Incident events from the raw tables under a case definition (see ``incident_events``)."""
    keys = definition_keys(definition)
    episodes = matching_episodes(admission, adm_diag, definition, positions)
    return incident_events(index_admissions(episodes, keys),
                           matching_deaths(death, death_diag, definition), keys)


# ---------------------------------------------------------------- counts and rates

def stratified_counts_from_tables(events: DataFrame, person: DataFrame, keys: Sequence[str] = (),
                                  **limits) -> DataFrame:
    """``stratified_counts`` with person attributes taken from the raw person table.

    The events (one row per case) are stored and counted, and the person table is cut
    to the cases' persons before its per-person aggregation.
    """
    events, n_events = stored_with_count(events.select(*keys, "chi", "do_event"))
    persons = person_attributes(for_persons(person, events, n_events))
    return stratified_counts(events, persons, keys, **limits)


def cases_within_limits(events: DataFrame, persons: DataFrame, keys: Sequence[str] = (),
                        max_age: int = MAX_AGE, min_year: int = MIN_YEAR,
                        age_method: str = "round") -> DataFrame:
    """Events of persons within the age and year limits, with ``dob, sex, hb, age, year``.

    ``persons`` holds unambiguous ``chi, dob, sex, hb`` (``person_attributes``). The limits
    apply after the first event was chosen, so a recurrence is never counted as a new case.
    """
    j = events.select(*keys, "chi", "do_event").join(persons, "chi")
    return (j.withColumn("age", age_at("do_event", "dob", age_method))
             .withColumn("year", F.year("do_event"))
             .filter((F.col("age") <= max_age) & (F.col("year") >= min_year)))


def stratified_counts(events: DataFrame, persons: DataFrame, keys: Sequence[str] = (), **limits) -> DataFrame:
    """Incident cases per ``(hb, age, sex, year)`` of the event (see ``cases_within_limits``)."""
    return (cases_within_limits(events, persons, keys, **limits)
            .groupBy(*keys, "hb", "age", "sex", "year").agg(F.count(F.lit(1)).alias("events")))


def incidence_rates(counts: DataFrame, population: DataFrame, keys: Sequence[str] = (),
                    include_zero: bool = False, max_age: int = MAX_AGE,
                    min_year: int = MIN_YEAR, per: float = RATE_PER) -> DataFrame:
    """Events per ``per`` population by ``hb, age, sex, year``; sex labelled Male/Female.

    By default strata without events are absent (inner join). ``include_zero`` keeps
    every population stratum within the age and year limits with zero events.
    """
    strata = ["hb", "age", "sex", "year"]
    pop = population.select(*strata, "n")
    if include_zero:
        pop = pop.filter((F.col("age") <= max_age) & (F.col("year") >= min_year))
        if keys:
            # each stratum once per scenario: the scenario keys (one per case
            # definition) arrive as a scalar subquery and are exploded
            scen = counts.agg(F.array_sort(F.collect_set(F.struct(*keys)))).scalar()
            pop = pop.withColumn("_scen", F.explode(scen)).select("*", "_scen.*").drop("_scen")
        out = pop.join(counts, [*keys, *strata], "left").fillna(0, subset=["events"])
    else:
        out = counts.join(pop, strata)
    return out.select(*keys, "hb", "age", label_levels("sex", SEX_LABELS).alias("sex"), "year",
                      "n", F.col("events").cast("long").alias("events"),
                      (F.lit(per) * F.col("events") / F.col("n")).alias("rate"))


def board_incidence(rates_with_zeros: DataFrame, keys: Sequence[str] = (), per: float = RATE_PER,
                    z: float = 1.96) -> DataFrame:
    """Pooled incidence per board: events and person-years at risk, summed over every
    stratum of the age and year window (the rows of ``incidence_rates`` with
    ``include_zero=True``), the rate per ``per`` person-years and its limits.

    The limits use Byar's approximation to the exact Poisson interval of the event
    count, scaled by the person-years; with no events the lower limit is 0.
    """
    g = (rates_with_zeros.groupBy(*keys, "hb")
         .agg(F.sum("events").cast("long").alias("events"), F.sum("n").alias("person_years")))
    o = F.col("events").cast("double")
    o1 = o + 1
    lo = F.when(o > 0, o * F.pow(1 - 1 / (9 * o) - z / (3 * F.sqrt(o)), 3)).otherwise(0.0)
    hi = o1 * F.pow(1 - 1 / (9 * o1) + z / (3 * F.sqrt(o1)), 3)
    scale = F.lit(per) / F.col("person_years")
    return g.select(*keys, "hb", "events", "person_years", (o * scale).alias("rate"),
                    (lo * scale).alias("lci"), (hi * scale).alias("uci"))


def category_incidence(counts: DataFrame, population: DataFrame, definition: DataFrame, max_age: int = MAX_AGE,
                       min_year: int = MIN_YEAR, per: float = RATE_PER) -> DataFrame:
    """Pooled incidence of every category by health board, also where it has no events.

    ``counts`` are the ``stratified_counts`` of the categories; those without a population
    row are left out. ``person_years`` sums the population within the age and year limits.
    """
    strata = ["hb", "age", "sex", "year"]
    pop = population.where((F.col("age") <= max_age) & (F.col("year") >= min_year))
    boards = pop.groupBy("hb").agg(F.sum("n").alias("person_years"))
    grid = definition.select("category").distinct().select("category", F.explode(
        boards.agg(F.collect_list(F.struct("hb", "person_years"))).scalar()).alias("_board")).select("category", "_board.*")
    events = counts.join(pop.select(*strata), strata).groupBy("category", "hb").agg(F.sum("events").alias("events"))
    return grid.join(events, ["category", "hb"], "left").fillna(0, ["events"]).select(
        "category", "hb", F.col("events").cast("long"), "person_years", (F.lit(per) * F.col("events") / F.col("person_years")).alias("rate"))


def standardised_rates(rates_with_zeros: DataFrame, per: float = RATE_PER) -> DataFrame:
    """Directly standardised incidence per health board and year, with its standard error.

    Takes the rows of ``incidence_rates`` with ``include_zero=True``. The standard is the
    population itself: an age and sex weighs as much as its share of all persons at risk.
    So boards and years compare as if all had the same mix of ages and sexes.
    """
    n, events = F.col("n"), F.col("events")
    total = rates_with_zeros.agg(F.sum("n")).scalar()
    shares = rates_with_zeros.groupBy("age", "sex").agg((F.sum("n") / total).alias("share"))
    rows = rates_with_zeros.join(shares, ["age", "sex"])
    share = F.col("share")
    g = rows.groupBy("hb", "year").agg(
        F.sum("events").cast("long").alias("events"), F.sum("n").alias("person_years"),
        (F.lit(per) * F.sum(share * events / n)).alias("rate"),
        (F.lit(per) * F.sqrt(F.sum(share * share * events / (n * n)))).alias("std_error"))
    return g.select("hb", "year", "events", "person_years", (F.lit(per) * events / F.col("person_years")).alias("crude_rate"), "rate", "std_error")


def rates_from_tables(admission: DataFrame, adm_diag: DataFrame, death: DataFrame,
                      death_diag: DataFrame, person: DataFrame, population: DataFrame,
                      definition: DataFrame, positions: Sequence[int] | None = ADMISSION_POSITIONS,
                      include_zero: bool = False) -> DataFrame:
    """The whole incidence pipeline from raw tables to the rates table."""
    keys = definition_keys(definition)
    events = cohort_events(admission, adm_diag, death, death_diag, definition, positions)
    counts = stratified_counts_from_tables(events, person, keys)
    return incidence_rates(counts, population, keys, include_zero=include_zero)


def event_source_share(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """How cases were found: persons per ``source`` and their share of all cases."""
    g = events.groupBy(*keys, "source").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy(*keys))
    return g.withColumn("share", F.col("events") / total)


# ---------------------------------------------------------------- case fatality

def fatality_flags(index_adm: DataFrame, death: DataFrame, keys: Sequence[str] = (),
                   within_days: int = 30, min_days: int | None = None,
                   n_index: int | None = None) -> DataFrame:
    """Index admissions with ``death_30_day``: 1 when the earliest death from any cause
    falls at most ``within_days`` after discharge (no lower bound unless ``min_days``).

    The index admissions are stored and counted (unless ``n_index`` says they already
    are), and deaths are cut to their persons before the earliest death is taken.
    """
    idx = index_adm.select(*keys, "chi", "dodis")
    if n_index is None:
        idx, n_index = stored_with_count(idx)
    d = idx.join(earliest_deaths(for_persons(death, idx, n_index)), "chi", "left")
    gap = F.datediff("dod", "dodis")
    cond = F.col("dod").isNotNull() & F.col("dodis").isNotNull() & (gap <= within_days)
    if min_days is not None:
        cond = cond & (gap >= min_days)
    return d.withColumn("death_30_day", F.when(cond, 1).otherwise(0))


def case_fatality(flags: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Overall 30-day case fatality: deaths, index admissions and the percentage."""
    g = flags.groupBy(*keys).agg(F.sum("death_30_day").cast("long").alias("death_30_day"),
                                 F.count(F.lit(1)).alias("admission"))
    return g.withColumn("case_fatality",
                        F.bround(F.lit(100.0) * F.col("death_30_day") / F.col("admission"), 1))


def case_fatality_by_group(flags: DataFrame, persons: DataFrame, keys: Sequence[str] = (),
                           by: Sequence[str] = ("hb", "sex"), denominator: str = "group") -> DataFrame:
    """30-day case fatality by ``by`` (default board and sex) of unambiguous persons.

    ``denominator="total"`` divides by all index admissions of the table rather than
    the group's, reproducing a known slip of the original analysis.
    """
    j = flags.join(persons.select("chi", *by), "chi")
    g = j.groupBy(*keys, *by).agg(F.sum("death_30_day").cast("long").alias("death_30_day"),
                                  F.count(F.lit(1)).alias("admission"))
    denom = F.col("admission")
    if denominator == "total":
        denom = F.sum("admission").over(Window.partitionBy(*keys))
    return g.withColumn("case_fatality",
                        F.bround(F.lit(100.0) * F.col("death_30_day") / denom, 1))


def fatality_groups_from_tables(admission: DataFrame, adm_diag: DataFrame, death: DataFrame,
                                person: DataFrame, definition: DataFrame,
                                positions: Sequence[int] | None = ADMISSION_POSITIONS) -> DataFrame:
    """Board-and-sex fatality table from raw tables under a case definition."""
    keys = definition_keys(definition)
    episodes = matching_episodes(admission, adm_diag, definition, positions)
    idx, n_index = stored_with_count(index_admissions(episodes, keys).select(*keys, "chi", "dodis"))
    flags = fatality_flags(idx, death, keys, n_index=n_index)
    persons = person_attributes(for_persons(person, idx, n_index), ("sex", "hb"))
    return case_fatality_by_group(flags, persons, keys)

