"""Controls for cases, drawn from the persons at risk when each case arose.

Who may serve changes with the date of the case, so the eligible persons of all cases are
never listed. Persons alike in board, sex and birth year are dealt at random into small
groups. A case looks through one group, chosen at random, and goes on to further ones only
while it lacks controls. As the groups are random, everybody eligible is equally likely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import bounded_broadcast, stored_with_count

#: Persons in a group on average, and how many times as many groups a case sees in each further round.
GROUP_PERSONS = 32
WIDER = 4

ALIKE = ["hb", "sex", "birth_year"]


def person_registry(persons: DataFrame, events: DataFrame, death: DataFrame) -> DataFrame:
    """Persons with ``out_from``: the first day on which they can't be controls any more (null: none).

    That is the day of their own incident event or the day after their death. ``persons`` has one
    row per ``chi`` with ``dob, sex, hb``.
    """
    ends = death.select("chi", F.date_add("dod", 1).alias("day")).unionByName(events.select("chi", F.col("do_event").alias("day")))
    return persons.join(ends.groupBy("chi").agg(F.min("day").alias("out_from")), "chi", "left")


def matched_controls(cases: DataFrame, registry: DataFrame, per_case: int = 4, seed: int = 42) -> DataFrame:
    """``per_case`` different controls for each case, or all eligible persons if there are fewer.

    ``cases`` has ``chi, do_event, dob, sex, hb``, one row per case; ``registry`` is that of
    ``person_registry``. Eligible is every other person with the same board, sex and calendar
    year of birth who on the case's date was born, alive and no case yet. A person may serve
    several cases. The same seed and tables give the same rows, however they are partitioned.

    Each round joins the cases still open with the groups that they look through: a table of
    the cases' size, which is broadcast when it is small, so that other persons are left out
    within the scan. The groups grow in number from round to round, so even a case for which
    hardly anyone is eligible takes few rounds.
    """
    persons, _ = stored_with_count(registry.select("chi", "dob", "out_from", "hb", "sex", F.year("dob").alias("birth_year")))
    sizes, n_sizes = stored_with_count(persons.groupBy(ALIKE).agg(F.ceil(F.count(F.lit(1)) / GROUP_PERSONS).alias("groups")))
    sizes = bounded_broadcast(sizes, n_sizes)  # boards x sexes x birth years
    at_random = lambda *columns: F.xxhash64(F.lit(seed), *columns)
    people = persons.join(sizes, ALIKE).select(
        "chi", "dob", "out_from", *ALIKE, F.pmod(at_random("chi"), F.col("groups")).alias("group"))
    waiting, n_waiting = stored_with_count(
        cases.select(F.col("chi").alias("case_chi"), "do_event", "hb", "sex", F.year("dob").alias("birth_year")).join(sizes, ALIKE)
        .withColumn("start", F.pmod(at_random(F.lit("case"), "case_chi"), F.col("groups"))).withColumn("found", F.lit(0)))

    drawn, seen, width = [], 0, 1
    while n_waiting or not drawn:
        step = F.explode(F.sequence(F.lit(seen).cast("long"), F.least(F.lit(seen + width), F.col("groups")) - 1))
        wanted = waiting.withColumn("step", step).withColumn("group", F.pmod(F.col("start") + F.col("step"), F.col("groups")))
        eligible = (people.join(bounded_broadcast(wanted, n_waiting * width), [*ALIKE, "group"])
                    .where("chi <> case_chi and dob <= do_event and (out_from is null or do_event < out_from)"))
        order = Window.partitionBy("case_chi").orderBy(at_random("case_chi", "chi"), "chi")
        chosen, _ = stored_with_count(
            eligible.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_case)
            .where(F.col("found") + F.col("place") <= per_case)
            .select("case_chi", (F.col("found") + F.col("place")).alias("control_no"), F.col("chi").alias("control_chi"), "do_event"))
        drawn.append(chosen)
        seen += width
        width *= WIDER
        more = chosen.groupBy("case_chi").agg(F.max("control_no").alias("now"))
        waiting, n_waiting = stored_with_count(
            waiting.join(more, "case_chi", "left").withColumn("found", F.coalesce("now", "found")).drop("now")
            .where((F.col("found") < per_case) & (F.col("groups") > seen)))
    return reduce(DataFrame.unionByName, drawn)
