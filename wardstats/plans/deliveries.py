"""Appending deliveries of wait-time submissions to a stored table that keeps what it holds."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.plans.load import Warehouse, failing, insert_ignoring_conflicts, passing, with_reason

COUNTS = "rows_read bigint, rows_quarantined bigint, rows_ignored bigint, rows_inserted bigint, rows_total bigint"


class WaitTable:
    """A stored wait table under ``location``, with a quarantine beside it; ``dims`` holds the loaded dimensions.

    Rows are stored in buckets of record ids. Finding out which of a delivery's records are new therefore shuffles
    the delivery only, never what the table holds. ``buckets`` counts for a new table; give a large one so many that
    a task can sort the ids of one bucket. A table keeps its number of buckets.
    """

    def __init__(self, dims: Warehouse, location: str, buckets: int = 16):
        self.dims, self.spark = dims, dims.spark
        self.path, self.quarantine = f"{location}/{S.WAIT_TIMES}", f"{location}/quarantine"
        # Written once, so that the table can be opened again from any session.
        self.spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("ignore").parquet(f"{location}/layout")
        stored = self.spark.read.parquet(f"{location}/layout").first()["buckets"]
        self.name = f"wait_table_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl()}) USING parquet "
            f"CLUSTERED BY (record_id) INTO {stored} BUCKETS LOCATION '{self.path}'")
        self.held = self.rows().count()

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, delivery: DataFrame, name: str) -> tuple[int, int, int, int, int]:
        """Insert the valid rows whose record is new and return the delivery's counts, as in ``COUNTS``.

        Failing rows go to the quarantine with their reason, under the delivery's name. Offering a delivery again
        inserts nothing.
        """
        checked = with_reason(delivery, S.WAIT_TIMES, self.dims)
        rejects = f"{self.quarantine}/delivery={name}"
        failing(checked).write.mode("overwrite").parquet(rejects)
        insert_ignoring_conflicts(self.rows(), passing(checked), S.WAIT_TIMES).write.insertInto(self.name)
        before, self.held = self.held, self.rows().count()
        read, rejected, inserted = delivery.count(), self.spark.read.parquet(rejects).count(), self.held - before
        return read, rejected, read - rejected - inserted, inserted, self.held


def append_yearly_submissions(dims: Warehouse, submissions: DataFrame, location: str) -> DataFrame:
    """Append ``submissions`` year by year of their receipt; one row per delivery with its counts.

    The submissions are first laid out by year, so that each delivery reads only its own.
    """
    table, staged = WaitTable(dims, location), f"{location}/deliveries"
    submissions.withColumn("delivery_year", F.year("submitted_at")).write.mode("overwrite").partitionBy("delivery_year").parquet(staged)
    deliveries = table.spark.read.schema(f"{_ddl()}, delivery_year int").parquet(staged)
    years = sorted(r[0] for r in submissions.select(F.year("submitted_at")).distinct().collect())
    counts = [(y, *table.append(deliveries.where(F.col("delivery_year") == y).drop("delivery_year"), str(y))) for y in years]
    return table.spark.createDataFrame(counts, f"delivery_year int, {COUNTS}")


def _ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SCHEMAS[S.WAIT_TIMES].fields)
