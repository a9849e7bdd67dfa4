"""Named jobs: one ``(spark, root) -> DataFrame`` function per analysis.

``root`` is a folder of Parquet tables (``person.parquet``, ``admission.parquet``, ...).
Each job reads only the tables it needs, with declared schemas, and returns a lazy
DataFrame. Jobs whose product is a stored table write it to a fresh folder under
the session's output root (``cohortkit.session.output_root``) and return the rows
read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit import session
from cohortkit.operators.joins import stored_with_count
from cohortkit.plans import cohort, cohort_models, records, survival
from cohortkit.sources import sinks
from cohortkit.sources.tables import SCHEMAS, Tables


def _stored(spark: SparkSession, name: str, df: DataFrame, key=None, partition_by=None) -> DataFrame:
    """Write ``df`` as the table ``name`` in a fresh run folder and read it back."""
    path = sinks.write_parquet(df, session.run_folder(spark, name), key=key, partition_by=partition_by)
    return spark.read.parquet(path)


def _definition(spark: SparkSession) -> DataFrame:
    return cohort.case_definition(spark)


def _current(t: Tables) -> DataFrame:
    return cohort.current_admissions(t.admission)


def _episodes(spark, t: Tables, positions=cohort.ADMISSION_POSITIONS) -> DataFrame:
    return cohort.matching_episodes(t.admission, t.adm_diag, _definition(spark), positions)


def _events(spark, t: Tables, positions=cohort.ADMISSION_POSITIONS) -> DataFrame:
    return cohort.cohort_events(t.admission, t.adm_diag, t.death, t.death_diag,
                                _definition(spark), positions)


def _rates(spark, t: Tables, positions=cohort.ADMISSION_POSITIONS, include_zero=False) -> DataFrame:
    return cohort.rates_from_tables(t.admission, t.adm_diag, t.death, t.death_diag, t.person,
                                    t.population, _definition(spark), positions,
                                    include_zero=include_zero)


def _fatality_groups(spark, t: Tables) -> DataFrame:
    return cohort.fatality_groups_from_tables(t.admission, t.adm_diag, t.death, t.person,
                                              _definition(spark))


# ---------------------------------------------------------------- ingest and registries

def admission_current(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Merge the admission feed into a table keyed by episode id (newest load wins);
    rows discharged before admission go to a quarantine table.

    With the ``folder`` of an earlier run, the feed is merged into that run's table; rows
    that it has already change nothing."""
    from cohortkit.sources.appended import append_new_versions, current_rows
    t = Tables(spark, root)
    valid, quarantine = records.split_invalid_admissions(t.admission)
    folder = folder or session.run_folder(spark, "admission_current")
    sinks.write_parquet(quarantine, f"{folder}/quarantine/run={session.new_run_id()}")
    append_new_versions(valid, folder + "/versions", "adm_code_id", "loaded_at")
    return current_rows(spark, folder + "/versions", SCHEMAS["admission"], "adm_code_id", "loaded_at") \
        .select("adm_code_id", "chi", "cis", "episode", "doa", "dodis", "locn", "loaded_at")


def death_registry(spark: SparkSession, root: str) -> DataFrame:
    """One death per person (earliest date, its id, number of registrations), stored keyed by chi."""
    return _stored(spark, "death_registry", records.death_registry(Tables(spark, root).death),
                   key=["chi"])


def code_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Cancer subcodes and descriptions from the code-list CSV held as text lines."""
    from cohortkit.plans import codelist
    return codelist.code_dictionary(Tables(spark, root).code_dict_lines)


def find_codes(spark: SparkSession, root: str, search: str = "C92") -> DataFrame:
    """Stored diagnosis codes containing ``search``, with their row counts."""
    return records.find_codes(Tables(spark, root).adm_diag, search)


# ---------------------------------------------------------------- cohort

def match_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Current episodes with a wanted code in diagnosis positions 1-4."""
    return _episodes(spark, Tables(spark, root)).select("adm_code_id", "chi", "cis", "episode",
                                                        "doa", "dodis")


def match_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Persons with a wanted code on their death record, with their earliest death date."""
    t = Tables(spark, root)
    return cohort.matching_deaths(t.death, t.death_diag, _definition(spark)).select("chi", "dod")


def episodes_to_stays(spark: SparkSession, root: str) -> DataFrame:
    """First matching episode of each hospital stay."""
    return cohort.episodes_to_stays(_episodes(spark, Tables(spark, root))) \
        .select("chi", "cis", "episode", "doa", "dodis")


def index_admission(spark: SparkSession, root: str) -> DataFrame:
    """Each person's index admission: first matching stay, its first matching episode."""
    return cohort.index_admissions(_episodes(spark, Tables(spark, root))) \
        .select("chi", "cis", "doa", "dodis")


def index_first_episode_only(spark: SparkSession, root: str) -> DataFrame:
    """Index admission counting only the first episode of each stay."""
    ep = _episodes(spark, Tables(spark, root)).filter(F.col("episode") == 1)
    return cohort.index_admissions(ep, order=("cis", "dodis", "adm_code_id")) \
        .select("chi", "cis", "doa", "dodis")


def incident_events(spark: SparkSession, root: str) -> DataFrame:
    """Each case's incident date: earlier of index discharge and matching death."""
    return _events(spark, Tables(spark, root)).select("chi", "do_event")


def event_source_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of cases whose event date came from the index admission or from a death."""
    return cohort.event_source_share(_events(spark, Tables(spark, root)))


def stratified_counts(spark: SparkSession, root: str) -> DataFrame:
    """Incident childhood cases by board, age, sex and year."""
    t = Tables(spark, root)
    return cohort.stratified_counts_from_tables(_events(spark, t), t.person)


def incidence_rates(spark: SparkSession, root: str) -> DataFrame:
    """Incidence of childhood leukaemia per 100,000 by board, age, sex and year (stored)."""
    return _stored(spark, "incidence_rates", _rates(spark, Tables(spark, root)))


def incidence_rates_with_zeros(spark: SparkSession, root: str) -> DataFrame:
    """Incidence rates over every population stratum within the limits, zeros shown."""
    return _rates(spark, Tables(spark, root), include_zero=True)


def incidence_positions_1_2(spark: SparkSession, root: str) -> DataFrame:
    """Incidence rates when admissions match only through diagnosis positions 1 and 2."""
    return _rates(spark, Tables(spark, root), positions=(1, 2))


def incidence_by_board(spark: SparkSession, root: str) -> DataFrame:
    """Pooled incidence per board over the age and year window, with 95% limits."""
    return cohort.board_incidence(_rates(spark, Tables(spark, root), include_zero=True))


def standardised_rates(spark: SparkSession, root: str) -> DataFrame:
    """Age- and sex-standardised incidence per health board and year."""
    return cohort.standardised_rates(_rates(spark, Tables(spark, root), include_zero=True))


def incidence_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Incidence of every cancer category of the code list by health board."""
    from cohortkit.plans import codelist
    t = Tables(spark, root)
    definition = cohort.category_definitions(codelist.all_codes(t.code_dict_lines))
    events = cohort.cohort_events(t.admission, t.adm_diag, t.death, t.death_diag, definition)
    counts = cohort.stratified_counts_from_tables(events, t.person, ["category"])
    return cohort.category_incidence(counts, t.population, definition)


def compare_case_definitions(spark: SparkSession, root: str, definitions=None, board: str = "Lothian") -> DataFrame:
    """The study's headline figures under several case definitions (``plans.definitions``)."""
    from cohortkit.plans import definitions as studies
    return studies.compare_definitions(spark, Tables(spark, root), definitions or studies.default_definitions(), board)


def survival_after_admission(spark: SparkSession, root: str, end: dt.date = survival.FOLLOW_UP_END) -> DataFrame:
    """Survival curve after the index admission by health board, followed up to ``end``."""
    t = Tables(spark, root)
    return survival.survival_after_admission(cohort.index_admissions(_episodes(spark, t)), t.death, t.person, end)


def matched_controls(spark: SparkSession, root: str, per_case: int = 4, seed: int = 42) -> DataFrame:
    """Controls for every childhood case, alike in board, sex and birth year."""
    from cohortkit.plans import controls
    t = Tables(spark, root)
    events, n_events = stored_with_count(_events(spark, t).select("chi", "do_event"))
    persons = cohort.person_attributes(t.person)
    of_cases = cohort.person_attributes(cohort.for_persons(t.person, events, n_events))
    cases = cohort.cases_within_limits(events, of_cases)
    return controls.matched_controls(cases, controls.person_registry(persons, events, t.death), per_case, seed)


def case_fatality(spark: SparkSession, root: str) -> DataFrame:
    """Overall 30-day case fatality after the index admission."""
    t = Tables(spark, root)
    flags = cohort.fatality_flags(cohort.index_admissions(_episodes(spark, t)), t.death)
    return cohort.case_fatality(flags)


def case_fatality_by_group(spark: SparkSession, root: str) -> DataFrame:
    """30-day case fatality by health board and sex."""
    return _fatality_groups(spark, Tables(spark, root))


# ---------------------------------------------------------------- models

def rate_model(spark: SparkSession, root: str) -> DataFrame:
    """Poisson rate model: events ~ decade + board, offset log population."""
    return cohort_models.fit_rate_model(_rates(spark, Tables(spark, root))).coefficients(spark)


def rate_ratio_table(spark: SparkSession, root: str) -> DataFrame:
    """Rate ratios with 95% limits and formatted p-values."""
    return cohort_models.rate_ratio_table(rate_model(spark, root))


def predicted_rates(spark: SparkSession, root: str) -> DataFrame:
    """Modelled incidence per 100,000 with limits on the full observed strata grid."""
    rates = _rates(spark, Tables(spark, root)).persist()
    fit = cohort_models.fit_rate_model(rates)
    return cohort_models.predicted_rates(rates, fit)


def region_vs_rest(spark: SparkSession, root: str, board: str = "Lothian") -> DataFrame:
    """Rate model refitted with ``board`` against all other boards pooled."""
    pooled = cohort_models.pool_boards(_rates(spark, Tables(spark, root)), board)
    return cohort_models.fit_rate_model(pooled).coefficients(spark)


def region_vs_rest_excluding(spark: SparkSession, root: str, board: str = "Lothian",
                             exclude: str = "Fife") -> DataFrame:
    """As ``region_vs_rest`` with a further board left out entirely."""
    pooled = cohort_models.pool_boards(_rates(spark, Tables(spark, root)), board, exclude=exclude)
    return cohort_models.fit_rate_model(pooled).coefficients(spark)


def case_fatality_model(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model of 30-day death on board and sex, fitted to grouped counts."""
    groups = _fatality_groups(spark, Tables(spark, root))
    return cohort_models.fit_fatality_model(groups).coefficients(spark)


def case_fatality_fitted(spark: SparkSession, root: str) -> DataFrame:
    """Observed and modelled 30-day fatality per board and sex."""
    groups = _fatality_groups(spark, Tables(spark, root)).persist()
    fit = cohort_models.fit_fatality_model(groups)
    return cohort_models.case_fatality_fitted(groups, fit)


def case_fatality_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per board-and-sex group: the fatality model's fitted values, leverage and residuals."""
    groups = _fatality_groups(spark, Tables(spark, root)).persist()
    fit = cohort_models.fit_fatality_model(groups)
    return cohort_models.case_fatality_rows(groups, fit)


def _loo_models(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    definitions = cohort.leave_one_out_definitions(spark)
    groups = cohort.fatality_groups_from_tables(t.admission, t.adm_diag, t.death, t.person, definitions)
    fit = cohort_models.fit_fatality_model(groups, keys=["scenario"])
    return cohort_models.scenario_coefficients(spark, fit)


def leave_one_code_out_models(spark: SparkSession, root: str) -> DataFrame:
    """Fatality model rerun with each wanted code left out; stored by ``code_dropped``."""
    return _stored(spark, "leave_one_code_out_models", _loo_models(spark, root),
                   partition_by=["code_dropped"]) \
        .select("code_dropped", "term", "estimate", "std_error", "statistic", "p_value")


def leave_one_code_out_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate-ratio table rerun with each wanted code left out."""
    t = Tables(spark, root)
    definitions = cohort.leave_one_out_definitions(spark)
    rates = cohort.rates_from_tables(t.admission, t.adm_diag, t.death, t.death_diag, t.person,
                                     t.population, definitions)
    fit = cohort_models.fit_rate_model(rates, keys=["scenario"])
    coefs = cohort_models.scenario_coefficients(spark, fit)
    return cohort_models.rate_ratio_table(coefs, keys=["code_dropped"])


def model_quality(spark: SparkSession, root: str) -> DataFrame:
    """Deviance, AIC, convergence and separation of the rate and fatality models, with all
    wanted codes and with each left out."""
    t = Tables(spark, root)
    definitions = cohort.leave_one_out_definitions(spark, full="none")
    rates = cohort.rates_from_tables(t.admission, t.adm_diag, t.death, t.death_diag, t.person, t.population, definitions)
    groups = cohort.fatality_groups_from_tables(t.admission, t.adm_diag, t.death, t.person, definitions)
    return cohort_models.model_quality(rates, groups)


def bootstrap_rate_ratios(spark: SparkSession, root: str, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Incidence rate ratios with model-based limits and limits from resampled persons."""
    from cohortkit.plans import bootstrap
    t = Tables(spark, root)
    return bootstrap.bootstrap_rate_ratios(_rates(spark, t), t.person.select("chi").distinct().count(), resamples, seed)


def coefficient_spread(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of each fatality-model coefficient across the left-out-code scenarios."""
    return cohort_models.coefficient_spread(_loo_models(spark, root))


# ---------------------------------------------------------------- records and validation

def admissions_by_board_year(spark: SparkSession, root: str) -> DataFrame:
    """Episodes, stays and persons per board and admission year."""
    t = Tables(spark, root)
    return records.admissions_by_board_year(_current(t), t.person)


def readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day readmission by health board and year of discharge."""
    t = Tables(spark, root)
    return records.readmissions(_current(t), t.person)


def nowcast_admissions(spark: SparkSession, root: str, as_of: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """Admissions per month as known on ``as_of``, and as many as are expected in the end."""
    from cohortkit.plans import nowcast
    return nowcast.nowcast_admissions(Tables(spark, root).admission, as_of)


def approx_distinct_persons(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct persons admitted per board and year."""
    t = Tables(spark, root)
    return records.approx_distinct_persons(_current(t), t.person)


def stay_length_summary(spark: SparkSession, root: str) -> DataFrame:
    """Length-of-stay summary statistics per board."""
    t = Tables(spark, root)
    return records.stay_length_summary(_current(t), t.person)


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate length-of-stay percentiles per board."""
    t = Tables(spark, root)
    return records.approx_stay_quantiles(_current(t), t.person)


def longest_stays(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k current episodes with the longest stays."""
    return records.longest_stays(_current(Tables(spark, root)), k)


def death_cause_counts(spark: SparkSession, root: str) -> DataFrame:
    """Persons per main recorded cause of death."""
    t = Tables(spark, root)
    return records.death_cause_counts(t.death, t.death_diag)


def matched_death_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive case numbers for deaths with a wanted code."""
    t = Tables(spark, root)
    return records.matched_death_numbers(t.death, t.death_diag, _definition(spark))


def person_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Person ids whose registrations disagree or lack sex or board."""
    return records.person_conflicts(Tables(spark, root).person)


def board_sex_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Persons by board and sex."""
    return records.board_sex_crosstab(Tables(spark, root).person)


def linked_person_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per person with registration, hospital use, diagnoses and death (stored by ``chi``)."""
    from cohortkit.plans import linkage
    t = Tables(spark, root)
    linked = linkage.linked_person_records(t.person, t.admission, t.adm_diag, t.death, t.death_diag)
    return _stored(spark, "linked_person_records", linked, key=["chi"])


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Admissions and deaths with no person row, stored apart as a quarantine."""
    t = Tables(spark, root)
    return _stored(spark, "orphan_records", records.orphan_records(t.admission, t.death, t.person))


def diag_code_quality(spark: SparkSession, root: str) -> DataFrame:
    """Non-canonical diagnosis codes by table and kind of fault."""
    t = Tables(spark, root)
    return records.diag_code_quality(t.adm_diag, t.death_diag)


def code_position_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wanted-code rows and records by table and diagnosis position."""
    t = Tables(spark, root)
    return records.code_position_counts(t.adm_diag, t.death_diag, _definition(spark))


def episode_code_list(spark: SparkSession, root: str) -> DataFrame:
    """One line per episode listing its cleaned diagnosis codes."""
    return records.episode_code_list(Tables(spark, root).adm_diag)


def diag_positions_renumbered(spark: SparkSession, root: str) -> DataFrame:
    """Filled diagnosis positions renumbered consecutively per episode."""
    return records.diag_positions_renumbered(Tables(spark, root).adm_diag)


# ---------------------------------------------------------------- sampling

def resample_admissions(spark: SparkSession, root: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """Bootstrap input: ``n`` current episodes drawn with replacement (default: as many as exist)."""
    from cohortkit.operators import sampling
    t = Tables(spark, root)
    cur = _current(t).select("adm_code_id", "chi", "doa", "dodis")
    drawn = sampling.resample(cur, n, seed, ["adm_code_id"], keys=t.admission.select("adm_code_id").distinct())
    return drawn.select("draw", "adm_code_id", "chi", "doa", "dodis")


def assign_person_groups(spark: SparkSession, root: str, weights=None, seed: int = 42) -> DataFrame:
    """Each person assigned at random to a labelled group with the given weights."""
    from cohortkit.operators import sampling
    weights = weights or {"a": 0.5, "b": 0.3, "c": 0.2}
    persons = Tables(spark, root).person.select("chi").distinct()
    return sampling.assign_groups(persons, weights, seed, ["chi"])


def expand_population(spark: SparkSession, root: str, max_age: int = cohort.MAX_AGE,
                      min_year: int = cohort.MIN_YEAR) -> DataFrame:
    """One row per person at risk (k = 1..floor(n)) of each population stratum within the limits."""
    from cohortkit.operators import sampling
    pop = Tables(spark, root).population.filter((F.col("age") <= max_age) & (F.col("year") >= min_year))
    return sampling.expand_by_count(pop, "n", "k").select("hb", "age", "sex", "year", "k")


def sample_persons(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A simple random sample of exactly min(n, persons) distinct persons with their dob."""
    from cohortkit.operators import sampling
    person = Tables(spark, root).person
    chosen = sampling.sample_filter(person.select("chi").distinct(), seed, ["chi"], n=n)
    return person.where(chosen).groupBy("chi").agg(F.min("dob").alias("dob"))


def sample_admissions_frac(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """round(fraction * count) current episodes, without repeats.

    The episodes are chosen by id, so only their versions are compared."""
    from cohortkit.operators import sampling
    admission = Tables(spark, root).admission
    chosen = sampling.sample_filter(admission.select("adm_code_id").distinct(), seed, ["adm_code_id"], fraction=fraction)
    return cohort.current_admissions(admission.where(chosen)) \
        .select("adm_code_id", "chi", "cis", "episode", "doa", "dodis", "locn", "loaded_at")


# ---------------------------------------------------------------- bundle

def cohort_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Save cleaned cohort inputs as one bundle of named tables, replaced as a whole."""
    from cohortkit.sources.bundle import save_bundle
    t = Tables(spark, root)
    members = {
        "admission": _current(t),
        "adm_diag": t.adm_diag.dropDuplicates(),
        "death_diag": t.death_diag.dropDuplicates(),
        "death": records.death_registry(t.death),
        "person": t.person.dropDuplicates(),
        "population": t.population,
    }
    _, counts = save_bundle(spark, session.output_root(spark) + "/cohort_snapshot", members)
    return counts


# ---------------------------------------------------------------- waiting times

def _tidy(spark, root):
    from cohortkit.plans import waits
    return waits.tidy_waits(Tables(spark, root).wait_files)


def tidy_waits(spark: SparkSession, root: str) -> DataFrame:
    """The folder of wide waiting-time extracts as one long numeric table (stored)."""
    return _stored(spark, "tidy_waits", _tidy(spark, root)) \
        .select("site", "year", "age", "sex", "region", "q50", "q25", "q75")


def load_wait_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Published CSV extracts, ``folder/<site>/yr<year>.csv``, as one long numeric table (stored)."""
    from cohortkit.plans import waits
    from cohortkit.sources.text_csv import read_text_folder
    lines = read_text_folder(spark, folder).withColumn("file", F.regexp_extract("file", "([^/]*/[^/]*)$", 1))
    return _stored(spark, "load_wait_folder", waits.tidy_waits(lines))


def load_csv_folder(spark: SparkSession, folder: str, table: str = "admission") -> DataFrame:
    """CSV files with headers, loaded as ``table`` with its declared column types (stored).

    Records that don't fit are stored apart, as ``rejected`` beside the table."""
    from cohortkit.sources import csv_records
    run = session.run_folder(spark, "load_csv_folder")
    fitting, rejected = csv_records.read_records(spark, folder, SCHEMAS[table])
    sinks.write_parquet(rejected, f"{run}/rejected")
    return spark.read.schema(SCHEMAS[table]).parquet(sinks.write_parquet(fitting, f"{run}/{table}"))


def wait_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each extract's shape, header and first row."""
    from cohortkit.plans import waits
    return waits.wait_file_profile(Tables(spark, root).wait_files)


def waits_sum_by_region_sex(spark: SparkSession, root: str) -> DataFrame:
    """Sums of the waiting-time quantiles by region and sex."""
    from cohortkit.plans import waits
    return waits.sum_by_region_sex(_tidy(spark, root))


def waits_median_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Medians of the waiting-time quantiles by year, region and sex."""
    from cohortkit.plans import waits
    return waits.median_by_year(_tidy(spark, root))


def waits_model(spark: SparkSession, root: str) -> DataFrame:
    """Poisson model of median wait on age band, sex and region."""
    from cohortkit.plans import waits
    return waits.fit_waits_model(_tidy(spark, root)).coefficients(spark)


def waits_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Model-level summary of the pooled waits model."""
    from cohortkit.plans import waits
    tidy = _tidy(spark, root).persist()
    return waits.waits_model_fit(spark, tidy, waits.fit_waits_model(tidy))


def waits_model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per-row diagnostics of the pooled waits model."""
    from cohortkit.plans import waits
    tidy = _tidy(spark, root).persist()
    return waits.waits_model_rows(tidy, waits.fit_waits_model(tidy))


def waits_model_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The waits model fitted per year, non-intercept terms stacked."""
    from cohortkit.plans import waits
    return waits.waits_model_by_year(spark, _tidy(spark, root))


def waits_expected_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Expected wait of every cell from its year's model, with diagnostics."""
    from cohortkit.plans import waits
    return waits.waits_expected_by_year(_tidy(spark, root).persist())


def publish_wide(spark: SparkSession, root: str) -> DataFrame:
    """Tidy waits packed back into wide CSV files, one folder per site and year."""
    from cohortkit.plans import waits
    wide = waits.publish_wide(_tidy(spark, root)).persist()
    sinks.write_csv(wide.repartition("site", "year"), session.run_folder(spark, "publish_wide"), partition_by=["site", "year"])
    return wide


# ---------------------------------------------------------------- teaching extracts

def tidy_weather(spark: SparkSession, root: str) -> DataFrame:
    """Station readings with days as rows and elements as columns."""
    from cohortkit.plans import reshaping
    return reshaping.tidy_weather(Tables(spark, root).weather)


def tidy_packed_headers(spark: SparkSession, root: str) -> DataFrame:
    """Notification counts unpivoted to area, year, sex, age band and count."""
    from cohortkit.plans import reshaping
    return reshaping.tidy_packed_headers(Tables(spark, root).tb_counts)


def delayed_days(spark: SparkSession, root: str, threshold: float = 30.0) -> DataFrame:
    """Days on which flights arrived more than ``threshold`` minutes late on average."""
    from cohortkit.plans import flights
    return flights.delayed_days(Tables(spark, root).flight, threshold)


def delay_trimmed_mean(spark: SparkSession, root: str, trim: float = 0.1) -> DataFrame:
    """Trimmed mean departure delay per carrier."""
    from cohortkit.plans import flights
    return flights.delay_trimmed_mean(Tables(spark, root).flight, trim)


def delay_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box statistics of arrival delay per carrier and origin."""
    from cohortkit.plans import flights
    return flights.delay_box_stats(Tables(spark, root).flight)


def delay_rescaled(spark: SparkSession, root: str) -> DataFrame:
    """Both delay columns min-max scaled over the whole table."""
    from cohortkit.plans import flights
    return flights.delay_rescaled(Tables(spark, root).flight)


def delay_centered(spark: SparkSession, root: str) -> DataFrame:
    """Delays centred on their carrier means."""
    from cohortkit.plans import flights
    return flights.delay_centered(Tables(spark, root).flight)


def flight_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary of every numeric flight column."""
    from cohortkit.plans import flights
    return flights.flight_column_summary(Tables(spark, root).flight)


def delay_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of arrival on departure delay per carrier."""
    from cohortkit.plans import flights
    return flights.delay_linear_model(spark, Tables(spark, root).flight)


# ---------------------------------------------------------------- streams

# Each stream keeps its table and checkpoint in ``folder``. Called again with the same
# folder it goes on where it stopped; without one it starts anew in a fresh folder.

def stream_admission_current(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The admission feed streamed into the table of versions until caught up; the current ones."""
    from cohortkit.streaming import feeds
    folder = folder or session.run_folder(spark, "stream_admission_current")
    feeds.run_admission_current(spark, feeds.table_stream(spark, root, "admission"),
                                folder + "/versions", folder + "/checkpoint")
    return feeds.current_admissions(spark, folder + "/versions") \
        .select("adm_code_id", "chi", "cis", "episode", "doa", "dodis", "locn", "loaded_at")


def stream_late_arrivals(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Arrival-day latency counts of the admission feed, maintained as a stream."""
    from cohortkit.streaming import feeds
    folder = folder or session.run_folder(spark, "stream_late_arrivals")
    feeds.run_late_arrivals(spark, feeds.table_stream(spark, root, "admission"),
                            folder + "/table", folder + "/checkpoint")
    return feeds.late_arrivals(spark, folder + "/table")


def stream_incidence_rates(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The incidence rate table kept current while admission versions stream in."""
    from cohortkit.streaming import feeds
    t = Tables(spark, root)
    folder = folder or session.run_folder(spark, "stream_incidence_rates")
    static = {"adm_diag": t.adm_diag, "death": t.death, "death_diag": t.death_diag,
              "person": t.person, "population": t.population}
    feeds.run_incidence_rates(spark, feeds.table_stream(spark, root, "admission"),
                              static, folder, folder + "/checkpoint")
    return feeds.incidence_rates(spark, folder)


def stream_case_fatality(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """30-day fatality by board and sex, kept current while admissions and deaths stream in."""
    from cohortkit.streaming import feeds
    t = Tables(spark, root)
    folder = folder or session.run_folder(spark, "stream_case_fatality")
    feeds.run_case_fatality(spark, feeds.table_stream(spark, root, "admission"), feeds.table_stream(spark, root, "death"),
                            {"adm_diag": t.adm_diag, "person": t.person}, folder, folder + "/checkpoint")
    return feeds.case_fatality(spark, folder)


def stream_tidy_waits(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Waiting-time extract files tidied as they land, each file's rows added once."""
    from cohortkit.streaming import feeds
    folder = folder or session.run_folder(spark, "stream_tidy_waits")
    feeds.run_tidy_waits(spark, feeds.table_stream(spark, root, "wait_files"),
                         folder + "/table", folder + "/checkpoint")
    return feeds.tidy_waits(spark, folder + "/table")
