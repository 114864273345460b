"""Streaming loads of wait-time submissions.

Submissions arrive as Parquet files in any order and in any batch sizes. Each
row is checked with the load's wait-row rules against the static loaded
dimensions. A micro-batch is merged into the stored versions by ``record_id``:
its best version of a record (earliest ``submitted_at``) is added when it comes
before all that earlier batches stored, and then replaces the best of them.
Every micro-batch's output is written to tables partitioned by batch id, and
only earlier batches are read for it, so a replayed batch overwrites exactly
its own partition: after any number of stops and restarts the tables hold each
batch once.

* ``versions``: every version that was best when it arrived; the earliest per
  record id is the loaded wait table.
* ``quarantine``: rejected rows with the first rule they break.
* ``deltas``: per province and fiscal year, sums of added versions less those
  they replace, so province-year figures stay current when an earlier version
  of a record arrives late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstats import schema as S
from wardstats.functions.exact import mean_1dp
from wardstats.operators.quality import late_flag
from wardstats.operators.rollup import SUMS, contributions, merged_sums, with_hospitals, with_periods
from wardstats.plans.load import REASON, Warehouse, failing, keep_first, passing, with_reason

WAIT_SCHEMA = S.SCHEMAS[S.WAIT_TIMES]
WAIT_COLUMNS = list(WAIT_SCHEMA.fieldNames())
# Order deciding which version of a record wins: earliest submission first,
# then the remaining columns, NULLs last (the same order as the batch load).
KEEP_ORDER = ["submitted_at"] + [c for c in WAIT_COLUMNS if c not in ("record_id", "submitted_at")]


def submission_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Wait-time submissions as a stream; ``path`` is a Parquet file or a folder of them that may grow.

    Only names that end in ``.parquet`` are read, so files can arrive under another name first.
    """
    reader = spark.readStream.schema(WAIT_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads single files only through a pattern.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]").select(*WAIT_COLUMNS)


def _of_records(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """The versions of those records that ``rows`` holds; a missing record id counts as one of its own."""
    ids = rows.select(F.col("record_id").alias("_id"))
    return versions.join(ids, F.col("record_id").eqNullSafe(F.col("_id")), "left_semi")


def _preceding(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The best version of each record in ``batch``, if it comes before all versions in ``stored``."""
    order = [F.col(c).asc_nulls_last() for c in KEEP_ORDER]
    first = Window.partitionBy("record_id").orderBy(*order, "_new")
    both = stored.withColumn("_new", F.lit(False)).unionByName(batch.withColumn("_new", F.lit(True)))
    return both.withColumn("_rn", F.row_number().over(first)).where("_rn = 1 AND _new").select(*WAIT_COLUMNS)


@dataclass(frozen=True)
class SubmissionLoader:
    """Incremental loader of wait-time submissions into tables under ``state_dir``."""

    dims: Warehouse
    state_dir: str

    @property
    def spark(self) -> SparkSession:
        return self.dims.spark

    def _path(self, name: str) -> str:
        return f"{self.state_dir.rstrip('/')}/{name}"

    def _write_batch(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(self._path(name)))

    def _commit(self, submissions: DataFrame, batch_id: int) -> None:
        checked = with_reason(submissions, S.WAIT_TIMES, self.dims)
        self._write_batch(failing(checked), "quarantine", batch_id)
        # The first batch finds nothing stored.
        stored = self._versions().where(F.col("batch_id") < batch_id).select(*WAIT_COLUMNS) if batch_id else None
        if stored is None:
            best = keep_first(passing(checked), S.WAIT_TIMES)
        else:
            best = _preceding(passing(checked), _of_records(stored, submissions))
        self._write_batch(best, "versions", batch_id)
        added = self._versions().where(F.col("batch_id") == batch_id).select(*WAIT_COLUMNS)
        self._write_batch(self._changes(added, stored), "deltas", batch_id)

    def _changes(self, added: DataFrame, stored: DataFrame | None) -> DataFrame:
        """Sums per province and fiscal year of the added versions, less those of the stored ones that they replace."""
        sums = contributions(self.dims, "hospital_id", "period_id", rows=added)
        if stored is not None:
            replaced = keep_first(_of_records(stored, added), S.WAIT_TIMES)
            less = contributions(self.dims, "hospital_id", "period_id", rows=replaced)
            sums = sums.unionByName(less.withColumns({c: -F.col(c) for c in SUMS}))
        placed = with_periods(with_hospitals(sums, self.dims, "province_code"), self.dims, "fiscal_year")
        return placed.groupBy("province_code", "fiscal_year").agg(*merged_sums()).withColumnRenamed("rows", "records")

    def start(self, submissions: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Starts (or resumes) the stream; progress lives in ``state_dir/checkpoint``."""
        writer = submissions.writeStream.foreachBatch(self._commit).option("checkpointLocation", self._path("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self._path(name))

    def _versions(self) -> DataFrame:
        return self._read("versions", WAIT_SCHEMA)

    def loaded(self) -> DataFrame:
        """The loaded wait rows: the earliest version of each record id."""
        return keep_first(self._versions().select(*WAIT_COLUMNS), S.WAIT_TIMES)

    def quarantined(self) -> DataFrame:
        schema = T.StructType(list(WAIT_SCHEMA.fields) + [T.StructField(REASON, T.StringType())])
        return self._read("quarantine", schema).drop("batch_id")

    def province_year(self) -> DataFrame:
        """Current per province and fiscal year figures: rows, patients, mean wait and compliance."""
        schema = T.StructType([
            T.StructField("province_code", T.StringType()), T.StructField("fiscal_year", T.ShortType()),
            *[T.StructField(c, T.LongType()) for c in ("records", "patients", "p90_s", "p90_n", "pct_s", "pct_n")],
        ])
        deltas = self._read("deltas", schema)
        g = deltas.groupBy("province_code", "fiscal_year").agg(
            *[F.sum(c).alias(c) for c in ("records", "patients", "p90_s", "p90_n", "pct_s", "pct_n")]
        ).where(F.col("records") > 0)
        return g.select(
            "province_code", F.col("fiscal_year").cast("int").alias("fiscal_year"), "records",
            F.col("patients").alias("total_patients"),
            mean_1dp("p90_s", "p90_n").alias("avg_p90_wait_days"),
            mean_1dp("pct_s", "pct_n").alias("avg_benchmark_pct"),
        )


def run_to_end(loader: SubmissionLoader, submissions: DataFrame) -> None:
    """Processes every submission available now, resuming from earlier progress."""
    query = loader.start(submissions, available_now=True)
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Monitoring the submission stream
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class SubmissionMonitor:
    """Monthly arrivals, distinct records and late arrivals of the raw submission stream.

    Arrival and late counts are plain streaming sums per month. Distinct record
    ids per month use the stream's own deduplication state of (month, record id)
    pairs, so each pair is counted once however often it is resubmitted.
    Neither drops rows for lateness.
    """

    periods: DataFrame
    state_dir: str
    late_days: int = 365

    def _path(self, name: str) -> str:
        return f"{self.state_dir.rstrip('/')}/{name}"

    def start(self, submissions: DataFrame) -> list[StreamingQuery]:
        years = F.broadcast(self.periods.groupBy("period_id").agg(F.min("fiscal_year").alias("fiscal_year")))
        rows = submissions.join(years, "period_id", "left").withColumn(
            "month", F.trunc(F.to_date("submitted_at"), "month")
        )
        late = F.coalesce(late_flag(F.col("submitted_at"), F.col("fiscal_year"), self.late_days), F.lit(False))
        arrivals = rows.groupBy("month").agg(
            F.count(F.lit(1)).alias("submissions"), F.sum(late.cast("long")).alias("late_submissions")
        )
        distinct = rows.select("month", "record_id").dropDuplicates(["month", "record_id"]).groupBy("month").agg(
            F.count(F.lit(1)).alias("distinct_records")
        )
        queries = []
        for name, df in (("arrivals", arrivals), ("distinct", distinct)):
            def overwrite(batch: DataFrame, batch_id: int, target: str = self._path(name)) -> None:
                batch.write.mode("overwrite").parquet(target)

            queries.append(
                df.writeStream.outputMode("complete").foreachBatch(overwrite)
                .option("checkpointLocation", self._path(f"checkpoint_{name}"))
                .trigger(availableNow=True).start()
            )
        return queries

    def result(self, spark: SparkSession) -> DataFrame:
        arrivals = spark.read.parquet(self._path("arrivals"))
        distinct = spark.read.parquet(self._path("distinct"))
        return arrivals.join(distinct, "month", "left").select(
            "month", "submissions", F.coalesce("distinct_records", F.lit(0)).alias("distinct_records"),
            F.coalesce("late_submissions", F.lit(0)).alias("late_submissions"),
        ).orderBy("month")
