"""How the tables of the person records are put together."""

from cohortkit import jobs
from cohortkit.plans.linkage import linked_person_records
from cohortkit.sources.tables import Tables


def test_rows_are_grouped_after_the_shuffle_only(spark, sf001):
    """Grouping large tables before it would sort and spill them to merge little."""
    t = Tables(spark, sf001)
    linked = linked_person_records(t.person, t.admission, t.adm_diag, t.death, t.death_diag)
    plan = linked._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [after for line, after in zip(plan, plan[1:]) if "Exchange" in line]
    assert below and not any("Aggregate" in line for line in below)
    assert jobs.linked_person_records(spark, sf001).count() == t.person.select("chi").distinct().count()
