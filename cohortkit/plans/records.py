"""Record-level tables around the cohort: registries, activity counts and validation.

These are the checks and summaries a data team runs on linked records before and
beside the cohort analysis: one death per person, current admission versions,
activity per board and year, conflicting registrations, orphaned records and
malformed diagnosis codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.columns import clean_code, code_fault
from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.operators.numbering import conditional_row_number
from cohortkit.operators.quantiles import exact_quantiles
from cohortkit.operators.rows import latest_per_key
from cohortkit.plans.cohort import matching_code_ids, person_board


# ---------------------------------------------------------------- admissions

def split_invalid_admissions(admission: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``): a discharge before admission is invalid."""
    bad = F.col("dodis").isNotNull() & (F.col("dodis") < F.col("doa"))
    quarantine = admission.filter(bad).withColumn("reason", F.lit("dodis_before_doa"))
    return admission.filter(~bad), quarantine


def length_of_stay(current: DataFrame) -> DataFrame:
    """Current episodes with a known discharge and ``los`` = days from admission to discharge."""
    return (current.filter(F.col("dodis").isNotNull())
            .withColumn("los", F.datediff("dodis", "doa")))


def admissions_by_board_year(current: DataFrame, person: DataFrame) -> DataFrame:
    """Episodes, stays and persons per board (of the person) and admission year.

    Distinct counts are done as a chain of partial aggregations (stay, then
    person, then board-year) instead of several distinct aggregates at once.
    """
    j = (current.select("chi", "cis", F.year("doa").alias("year"))
         .join(person_board(person), "chi", "left")
         .withColumn("hb", F.coalesce("hb", F.lit("Unknown"))))
    stays = j.groupBy("hb", "year", "chi", "cis").agg(F.count(F.lit(1)).alias("episodes"))
    persons = stays.groupBy("hb", "year", "chi").agg(F.sum("episodes").alias("episodes"),
                                                     F.count(F.lit(1)).alias("stays"))
    return (persons.groupBy("hb", "year")
            .agg(F.sum("episodes").cast("long").alias("episodes"),
                 F.sum("stays").cast("long").alias("stays"),
                 F.count(F.lit(1)).alias("persons")))


def times_in_hospital(current: DataFrame) -> DataFrame:
    """Continuous times in hospital: ``chi, start, discharge``, episodes that share a day joined.

    An episode covers both its first and its last day. Stay numbers play no part, as episodes
    of one stay can lie years apart. Episodes without a discharge or with one before
    admission are left out.
    """
    ep = current.where("dodis >= doa").select("chi", "doa", "dodis")
    before = Window.partitionBy("chi").orderBy("doa", "dodis").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("chi").orderBy("doa", "dodis").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.coalesce(F.col("doa") > F.max("dodis").over(before), F.lit(True))
    return (ep.withColumn("_begins", begins).withColumn("_time", F.count_if("_begins").over(so_far))
            .groupBy("chi", "_time").agg(F.min("doa").alias("start"), F.max("dodis").alias("discharge")).drop("_time"))


def readmissions(current: DataFrame, person: DataFrame, days: int = 30, end: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """Discharges per board and year, and those followed by a readmission within ``days``.

    Discharges less than ``days`` before ``end``, where the records stop, are not counted.
    """
    following = F.lead("start").over(Window.partitionBy("chi").orderBy("start"))
    t = times_in_hospital(current).withColumn("_back", F.coalesce(F.datediff(following, "discharge") <= days, F.lit(False)))
    t = (t.where(F.col("discharge") <= F.lit(end - dt.timedelta(days=days))).join(person_board(person), "chi", "left")
         .groupBy(F.coalesce("hb", F.lit("Unknown")).alias("hb"), F.year("discharge").alias("year"))
         .agg(F.count(F.lit(1)).alias("discharges"), F.count_if("_back").alias("readmissions")))
    return t.withColumn("percent", 100.0 * F.col("readmissions") / F.col("discharges"))


def approx_distinct_persons(current: DataFrame, person: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons per board and admission year (HyperLogLog++)."""
    j = (current.select("chi", F.year("doa").alias("year"))
         .join(person_board(person), "chi", "left")
         .withColumn("hb", F.coalesce("hb", F.lit("Unknown"))))
    return j.groupBy("hb", "year").agg(F.approx_count_distinct("chi", rsd).alias("persons"))


def stay_length_summary(current: DataFrame, person: DataFrame) -> DataFrame:
    """n, min, quartiles (linear interpolation), mean and max of length of stay per board."""
    los = length_of_stay(current).join(person_board(person), "chi", "left") \
        .withColumn("hb", F.coalesce("hb", F.lit("Unknown")))
    q = exact_quantiles(los, ["hb"], "los", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    s = los.groupBy("hb").agg(F.count(F.lit(1)).alias("n"), F.min("los").alias("min"),
                              F.avg("los").alias("mean"), F.max("los").alias("max"))
    return s.join(q, "hb").select("hb", "n", "min", "q1", "median", "mean", "q3", "max")


def approx_stay_quantiles(current: DataFrame, person: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 of length of stay per board from a quantile sketch (rank error 1/accuracy)."""
    los = length_of_stay(current).join(person_board(person), "chi", "left") \
        .withColumn("hb", F.coalesce("hb", F.lit("Unknown")))
    p = F.percentile_approx("los", [0.5, 0.9, 0.99], accuracy)
    return (los.groupBy("hb").agg(p.alias("_p"))
            .select("hb", *[F.col("_p")[i].cast("int").alias(n)
                            for i, n in enumerate(["p50", "p90", "p99"])]))


def longest_stays(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` current episodes with the longest stays (ties: smaller id first), ranked 1..k."""
    los = length_of_stay(current).select("adm_code_id", "chi", "doa", "dodis", "los")
    top = los.orderBy(F.col("los").desc(), F.col("adm_code_id").asc()).limit(k)
    w = Window.orderBy(F.col("los").desc(), F.col("adm_code_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "*")


# ---------------------------------------------------------------- deaths

def death_registry(death: DataFrame) -> DataFrame:
    """One death per person: earliest ``dod``, the smallest id carrying it, and the row count."""
    g = death.groupBy("chi").agg(F.min(F.struct("dod", "death_code_id")).alias("_first"),
                                 F.count(F.lit(1)).alias("n_records"))
    return g.select("chi", F.col("_first.dod").alias("dod"),
                    F.col("_first.death_code_id").alias("death_code_id"), "n_records")


def death_cause_counts(death: DataFrame, death_diag: DataFrame) -> DataFrame:
    """Persons per main cause of death (position 1 code, cleaned; smallest if several)."""
    reg = death_registry(death)
    main = (death_diag.filter(F.col("pos") == 1)
            .groupBy("codes_id").agg(F.min(clean_code("codes")).alias("cause"))
            .withColumnRenamed("codes_id", "death_code_id"))
    return (reg.join(main, "death_code_id", "left")
            .groupBy("cause").agg(F.count(F.lit(1)).alias("deaths")))


def matched_death_numbers(death: DataFrame, death_diag: DataFrame, definition: DataFrame) -> DataFrame:
    """Every person in ``death`` with earliest ``dod``, ``matched`` flag and consecutive
    ``case_no`` (by dod, then chi) for the matched ones."""
    ids, n_ids = stored_with_count(
        matching_code_ids(death_diag, definition).withColumnRenamed("codes_id", "death_code_id"))
    hits = (death.select("chi", "death_code_id").join(bounded_broadcast(ids, n_ids), "death_code_id")
            .select("chi").distinct().withColumn("matched", F.lit(True)))
    people = (death.groupBy("chi").agg(F.min("dod").alias("dod"))
              .join(hits, "chi", "left").fillna(False, subset=["matched"]))
    return conditional_row_number(people, F.col("matched"), ["dod", "chi"], "case_no") \
        .select("chi", "dod", "matched", "case_no")


# ---------------------------------------------------------------- persons

def person_conflicts(person: DataFrame) -> DataFrame:
    """Persons whose registrations disagree on dob, sex or board, or lack sex or board."""
    g = person.groupBy("chi").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("dob").alias("_dob_lo"), F.max("dob").alias("_dob_hi"),
        F.array_sort(F.collect_set("hb")).alias("hb_values"),
        F.array_sort(F.collect_set("sex")).alias("sex_values"))
    conflict = ((F.col("_dob_lo") != F.col("_dob_hi")) | (F.size("hb_values") != 1)
                | (F.size("sex_values") != 1))
    return g.filter(conflict).select("chi", "n_rows", "hb_values", "sex_values")


def board_sex_crosstab(person: DataFrame) -> DataFrame:
    """Persons by board (rows) and sex (male, female columns), zeros shown."""
    d = person.select("chi", "hb", "sex").filter(F.col("hb").isNotNull() & F.col("sex").isNotNull()) \
        .distinct()
    return (d.groupBy("hb").agg(F.count(F.when(F.col("sex") == 0, 1)).alias("male"),
                                F.count(F.when(F.col("sex") == 1, 1)).alias("female")))


def orphan_records(admission: DataFrame, death: DataFrame, person: DataFrame) -> DataFrame:
    """Admissions and deaths whose ``chi`` has no person row, with their number of rows.

    ``admission`` holds every loaded version. The current one decides whether an episode is
    an orphan; ``n_rows`` counts all versions that name the same person.
    """
    known = person.select("chi").distinct()
    versions = admission.groupBy("adm_code_id", "chi").agg(F.count(F.lit(1)).alias("n_rows"), F.max("loaded_at").alias("loaded_at"))
    adm = (latest_per_key(versions, "adm_code_id", "loaded_at").join(known, "chi", "left_anti")
           .select(F.lit("admission").alias("source"), F.col("adm_code_id").alias("record_id"), "chi", "n_rows"))
    dth = (death.join(known, "chi", "left_anti")
           .groupBy(F.lit("death").alias("source"), F.col("death_code_id").alias("record_id"), "chi")
           .agg(F.count(F.lit(1)).alias("n_rows")))
    return adm.unionByName(dth)


# ---------------------------------------------------------------- diagnosis codes

def find_codes(adm_diag: DataFrame, search: str = "C92") -> DataFrame:
    """Distinct stored codes containing ``search`` (case-sensitive), with row counts."""
    return (adm_diag.filter(F.col("codes").contains(search))
            .groupBy("codes").agg(F.count(F.lit(1)).alias("n_rows")))


def diag_code_quality(adm_diag: DataFrame, death_diag: DataFrame) -> DataFrame:
    """Non-canonical codes by table and kind of fault: rows and distinct stored values."""
    both = (adm_diag.select(F.lit("adm_diag").alias("source"), "codes")
            .unionByName(death_diag.select(F.lit("death_diag").alias("source"), "codes")))
    f = both.filter(F.col("codes").isNotNull()).withColumn("fault", code_fault("codes")) \
        .filter(F.col("fault").isNotNull())
    return f.groupBy("source", "fault").agg(F.count(F.lit(1)).alias("n_rows"),
                                            F.countDistinct("codes").alias("n_distinct"))


def episode_code_list(adm_diag: DataFrame, sep: str = ", ") -> DataFrame:
    """One line per episode: its distinct cleaned codes, sorted and joined, and their number."""
    g = adm_diag.groupBy("codes_id").agg(F.array_sort(F.collect_set(clean_code("codes"))).alias("_c"))
    return g.select("codes_id", F.array_join("_c", sep).alias("codes"),
                    F.size("_c").cast("int").alias("n_codes"))


def diag_positions_renumbered(adm_diag: DataFrame) -> DataFrame:
    """Filled, de-duplicated positions of each episode renumbered 1, 2, ... by pos then code."""
    d = adm_diag.filter(F.col("codes").isNotNull()).dropDuplicates(["codes_id", "pos", "codes"])
    w = Window.partitionBy("codes_id").orderBy("pos", "codes")
    return d.withColumn("rank_pos", F.row_number().over(w).cast("int")) \
        .select("codes_id", "pos", "codes", "rank_pos")


def code_position_counts(adm_diag: DataFrame, death_diag: DataFrame, definition: DataFrame) -> DataFrame:
    """Rows carrying a wanted code per source table and diagnosis position.

    ``n_rows`` counts code rows (repeats included), ``n_records`` the distinct episode
    or death code ids they belong to, and ``share`` is the position's part of the
    table's wanted-code rows: where to cut the searched positions of a case definition.
    """
    wanted = F.broadcast(definition.select("code").distinct())
    parts = []
    for source, diag in (("adm_diag", adm_diag), ("death_diag", death_diag)):
        parts.append(diag.select(F.lit(source).alias("source"), "pos", "codes_id",
                                 clean_code("codes").alias("code")))
    rows = parts[0].unionByName(parts[1]).join(wanted, "code")
    per_id = rows.groupBy("source", "pos", "codes_id").agg(F.count(F.lit(1)).alias("_n"))
    g = per_id.groupBy("source", "pos").agg(F.sum("_n").cast("long").alias("n_rows"),
                                            F.count(F.lit(1)).alias("n_records"))
    return g.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source")))
