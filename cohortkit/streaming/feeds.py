"""Incremental jobs on arriving data, written with Structured Streaming.

Each job reads its source as a file stream (new files in a folder are new data) and
appends every micro-batch to a plain Parquet folder. Current rows are chosen when the folder
is read (``sources.appended``). The stream's checkpoint tells a restarted job where to go
on; a batch that it repeats after a stop adds only copies, so nothing counts twice.

* ``run_admission_current`` - keeps episode versions; the newest ``loaded_at`` wins, so the
  result does not depend on arrival order or batch sizes.
* ``run_late_arrivals``     - streaming aggregation per arrival day (state kept by Spark).
* ``run_incidence_rates``   - keeps the episodes that carry a wanted code and, after each
  batch, recomputes the rates from them; a late version that moves a person's event moves
  the count with it.
* ``run_case_fatality``     - takes admissions and deaths, whichever is ahead, and
  recomputes the fatality by board and sex after each batch.
* ``run_tidy_waits``        - tidies each arriving file; a file seen again adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.joins import bounded_broadcast, stored_with_count
from cohortkit.operators.rows import first_per_group
from cohortkit.plans import cohort, waits
from cohortkit.sources.appended import append_rows, appended_rows, current_rows, last_result, write_result
from cohortkit.sources.tables import SCHEMAS

LATE_DAYS = 90

RATES_SCHEMA = T.StructType([
    T.StructField("hb", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("n", T.DoubleType()), T.StructField("events", T.LongType()),
    T.StructField("rate", T.DoubleType())])

LATE_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_late", T.LongType()), T.StructField("max_delay_days", T.IntegerType()),
    T.StructField("_epoch", T.LongType())])

FATALITY_SCHEMA = T.StructType([
    T.StructField("hb", T.StringType()), T.StructField("sex", T.IntegerType()),
    T.StructField("death_30_day", T.LongType()), T.StructField("admission", T.LongType()),
    T.StructField("case_fatality", T.DoubleType())])

TIDY_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("age", T.StringType()), T.StructField("sex", T.StringType()),
    T.StructField("region", T.StringType()), T.StructField("q50", T.DoubleType()),
    T.StructField("q25", T.DoubleType()), T.StructField("q75", T.DoubleType()),
    T.StructField("_epoch", T.LongType())])


def file_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern or f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<root>/<table>.parquet``, a single file or a folder that part files land in."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return file_stream(spark, path.toString(), table, "*.parquet", max_files_per_trigger)
    return file_stream(spark, root, table, f"{table}.parquet", max_files_per_trigger)


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True, mode: str = "append"):
    q = (stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint))
    q = q.trigger(availableNow=True) if available_now else q
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- admissions

def current_admissions(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of each episode among the rows streamed to ``path``."""
    return current_rows(spark, path, SCHEMAS["admission"], "adm_code_id", "loaded_at")


def run_admission_current(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True):
    """Append each batch of admission versions, to be read by ``current_admissions``."""
    return _run(stream, lambda batch, _: append_rows(batch, table_path), checkpoint, available_now)


def late_arrival_counts(stream: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per UTC arrival day: rows, late rows and the largest delay (days after discharge,
    or after admission when the discharge is unknown)."""
    load_date = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    d = stream.select(load_date.alias("load_date"),
                      F.datediff(load_date, F.coalesce("dodis", "doa")).alias("_delay"))
    return d.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("_delay") > late_days, 1).otherwise(0)).cast("long").alias("n_late"),
        F.max("_delay").cast("int").alias("max_delay_days"))


def run_late_arrivals(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True):
    """Maintain the arrival-day latency table; Spark keeps the running totals as state."""
    def handle(batch: DataFrame, epoch: int) -> None:
        append_rows(batch.withColumn("_epoch", F.lit(epoch).cast("long")), table_path)

    return _run(late_arrival_counts(stream), handle, checkpoint, available_now, mode="update")


def late_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The latest totals of each arrival day."""
    return current_rows(spark, path, LATE_SCHEMA, "load_date", "_epoch").drop("_epoch")


def _wanted_ids(adm_diag: DataFrame, definition: DataFrame) -> DataFrame:
    """Ids of the episodes with a wanted code, stored once for all batches of a run."""
    ids, n_ids = stored_with_count(cohort.matching_code_ids(adm_diag, definition, cohort.ADMISSION_POSITIONS)
                                   .withColumnRenamed("codes_id", "adm_code_id"))
    return bounded_broadcast(ids, n_ids)


def run_incidence_rates(spark: SparkSession, stream: DataFrame, static: dict[str, DataFrame],
                        folder: str, checkpoint: str, available_now: bool = True):
    """Keep the rates table current while admission versions arrive.

    ``static`` holds ``adm_diag``, ``death``, ``death_diag``, ``person`` and ``population``.
    Whether an episode carries a wanted code depends on its id alone (codes are keyed
    by episode id), so only the versions of wanted episodes are kept. The wanted ids,
    matching deaths and person attributes are stored once per run, so a batch costs its own
    size plus the cohort, never a pass over all admissions or diagnosis codes.
    """
    definition = cohort.case_definition(spark)
    ids = _wanted_ids(static["adm_diag"], definition)
    deaths, _ = stored_with_count(cohort.matching_deaths(static["death"], static["death_diag"], definition))
    persons, _ = stored_with_count(cohort.person_attributes(static["person"]))

    def handle(batch: DataFrame, epoch: int) -> None:
        append_rows(batch.join(ids, "adm_code_id", "left_semi"), folder + "/wanted")
        events = cohort.incident_events(cohort.index_admissions(current_admissions(spark, folder + "/wanted")), deaths)
        counts = cohort.stratified_counts(events, persons)
        write_result(cohort.incidence_rates(counts, static["population"]), folder + "/rates", epoch)

    return _run(stream, handle, checkpoint, available_now)


def incidence_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rates after the last batch of ``run_incidence_rates``."""
    return last_result(spark, folder + "/rates", RATES_SCHEMA)


def run_case_fatality(spark: SparkSession, admissions: DataFrame, deaths: DataFrame, static: dict[str, DataFrame],
                      folder: str, checkpoint: str, available_now: bool = True):
    """Keep 30-day fatality by board and sex current while admissions and deaths arrive.

    ``static`` holds ``adm_diag`` and ``person``. Both streams feed one query, so that a batch
    may hold rows of either or both, and a single checkpoint covers them. The result is
    computed anew from the rows so far: a death may come before its admission, and a later
    version of an admission can take a death back.
    """
    ids = _wanted_ids(static["adm_diag"], cohort.case_definition(spark))
    persons, _ = stored_with_count(cohort.person_attributes(static["person"], ("sex", "hb")))
    arriving = admissions.select(F.struct(*SCHEMAS["admission"].fieldNames()).alias("admission")).unionByName(
        deaths.select(F.struct(*SCHEMAS["death"].fieldNames()).alias("death")), allowMissingColumns=True)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        append_rows(batch.where("admission is not null").select("admission.*").join(ids, "adm_code_id", "left_semi"), folder + "/wanted")
        append_rows(batch.where("death is not null").select("death.*"), folder + "/deaths")
        batch.unpersist()
        index = cohort.index_admissions(current_admissions(spark, folder + "/wanted"))
        flags = cohort.fatality_flags(index, appended_rows(spark, folder + "/deaths", SCHEMAS["death"]))
        write_result(cohort.case_fatality_by_group(flags, persons), folder + "/fatality", epoch)

    return _run(arriving, handle, checkpoint, available_now)


def case_fatality(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the last batch of ``run_case_fatality``."""
    return last_result(spark, folder + "/fatality", FATALITY_SCHEMA)


# ---------------------------------------------------------------- waiting-time files

def run_tidy_waits(spark: SparkSession, stream: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True):
    """Tidy each batch of whole files and append their rows."""
    def handle(batch: DataFrame, epoch: int) -> None:
        append_rows(waits.tidy_waits(batch).withColumn("_epoch", F.lit(epoch).cast("long")), table_path)

    return _run(stream, handle, checkpoint, available_now)


def tidy_waits(spark: SparkSession, path: str) -> DataFrame:
    """The tidy rows; of a file that came more than once, those that came first."""
    return first_per_group(appended_rows(spark, path, TIDY_SCHEMA), waits.TIDY_KEYS, ["_epoch"]).drop("_epoch")
