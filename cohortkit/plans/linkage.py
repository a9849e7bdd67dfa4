"""One row per person that links registration, hospital use, diagnoses and death."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.columns import clean_code


def linked_person_records(person: DataFrame, admission: DataFrame, adm_diag: DataFrame,
                          death: DataFrame, death_diag: DataFrame) -> DataFrame:
    """All persons with what is known of them in the other four tables.

    Two grouped passes take the place of a chain of joins. The first puts the rows of a code
    id together: its admission versions or deaths, and its diagnoses. The second groups
    what they say about a person, together with the registrations. Rows are shuffled as they
    are and grouped afterwards: most groups have few rows, so grouping before the shuffle would
    sort and spill whole tables to merge little.

    Where registrations disagree on a value it is null. Without linked rows counts are 0,
    dates null and lists empty.
    """
    facts = _linked_facts(admission, adm_diag, death, death_diag).unionByName(
        person.select("chi", F.lit(True).alias("registered"), "dob", "sex", "hb"), allowMissingColumns=True)
    agreed = lambda c: F.when(F.min(c) == F.max(c), F.min(c)).alias(c)
    codes = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
    linked = facts.repartition("chi").groupBy("chi").agg(
        F.max("registered").alias("registered"), agreed("dob"), agreed("sex"), agreed("hb"),
        F.size(F.collect_set("cis")).cast("long").alias("n_stays"), F.count("doa").alias("n_episodes"),
        F.min("doa").alias("first_doa"), F.max("dodis").alias("last_dodis"), codes("codes"),
        F.min("dod").alias("dod"), codes("death_codes"))
    return linked.where("registered").drop("registered")


def _linked_facts(admission: DataFrame, adm_diag: DataFrame, death: DataFrame, death_diag: DataFrame) -> DataFrame:
    """Rows that each tell one thing of a ``chi``: an episode or a death, with its codes.

    Admission and death ids are separate number spaces, told apart by ``dead``.
    """
    def codes(diag: DataFrame, dead: bool) -> DataFrame:
        code = clean_code("codes")
        return diag.select(F.lit(dead).alias("dead"), F.col("codes_id").alias("id"), F.when(code != "", code).alias("code")).where("code is not null")

    episodes = admission.select(F.lit(False).alias("dead"), F.col("adm_code_id").alias("id"), F.col("loaded_at"),
                                F.struct("chi", "cis", "doa", "dodis").alias("episode"))
    deaths = death.select(F.lit(True).alias("dead"), F.col("death_code_id").alias("id"), F.struct("chi", "dod").alias("death"))
    rows = episodes.unionByName(deaths, allowMissingColumns=True).unionByName(
        codes(adm_diag, False).unionByName(codes(death_diag, True)), allowMissingColumns=True)
    ids = rows.repartition("dead", "id").groupBy("dead", "id").agg(F.max_by("episode", "loaded_at").alias("episode"), F.collect_set("death").alias("deaths"),
                                         F.collect_set("code").alias("found"))

    no_codes, no_date, no_number = F.lit(None).cast("array<string>"), F.lit(None).cast("date"), F.lit(None).cast("int")

    def fact(chi: Column, cis=no_number, doa=no_date, dodis=no_date, codes=no_codes, dod=no_date, death_codes=no_codes) -> Column:
        return F.struct(chi.alias("chi"), cis.alias("cis"), doa.alias("doa"), dodis.alias("dodis"), codes.alias("codes"),
                        dod.alias("dod"), death_codes.alias("death_codes"))

    episode = F.col("episode")
    of_episode = F.array(fact(episode["chi"], episode["cis"], episode["doa"], episode["dodis"], codes=F.col("found")))
    of_deaths = F.transform("deaths", lambda d: fact(d["chi"], dod=d["dod"], death_codes=F.col("found")))
    return ids.select(F.explode(F.when(F.col("dead"), of_deaths).when(episode.isNotNull(), of_episode)).alias("fact")).select("fact.*")
