"""cohortkit: linked-record cohorts, messy-table tidying and grouped models on Spark.

Every public function takes and returns Spark DataFrames (or Columns). The
package is organised as:

* ``sources``   - declared table schemas, CSV held as text lines, table bundles and sinks
* ``functions`` - column expressions (code cleaning, number parsing, ages, labels)
* ``operators`` - reusable table operators (latest version per key, global numbering,
                  exact quantiles, reshaping, seeded sampling, GLM fitting)
* ``plans``     - the analyses built from them (cohorts, rates, case fatality,
                  waiting times, flights, weather, validation)
* ``streaming`` - incremental versions of the admission and waiting-time jobs
* ``jobs``      - one ``(spark, root)`` entry point per named job
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
