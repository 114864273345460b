"""A stored wait table that is kept equal to a folder of submission files.

Files join the folder and faulty ones are withdrawn from it. A sync validates new files only, decides again only which
submission stands for the records that they and withdrawn files concern, and rewrites only the fiscal periods whose rows
change. Every sync writes folders of its own and publishes them last, so an interrupted one leaves the table as it was.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.plans.load import IDS_PER_ROW, WAIT_CLUSTER, WAIT_PARTITION, Warehouse, numbered, passing, with_reason

log = logging.getLogger(__name__)

# Missing ids share a number with a real one: both are then compared, each with its own kind.
ID = "coalesce(record_id, 0L) AS id"
REPORT = "fiscal_year int, rows_added bigint, rows_removed bigint, rows_total bigint"
STATE = "version int, folder string, periods map<int, string>"


@dataclass(frozen=True)
class _State:
    """The last published sync: its number, its folder, and the folder that holds each period's rows."""

    version: int
    folder: str | None
    periods: dict[int, str]


class SubmissionFolder:
    """The wait table of a submission folder, stored under ``location``; ``dims`` holds the loaded dimensions.

    A file is known by its name (``source_file``) and never changes; corrected rows come in a file of a new name.
    """

    def __init__(self, dims: Warehouse, location: str):
        self.dims, self.spark, self.location = dims, dims.spark, location

    def _state(self) -> _State:
        try:
            last = self.spark.read.schema(STATE).parquet(f"{self.location}/published").orderBy(F.col("version").desc()).first()
        except AnalysisException:
            last = None
        return _State(0, None, {}) if last is None else _State(last["version"], last["folder"], last["periods"])

    def _read(self, paths: list[str], schema=S.SCHEMAS[S.WAIT_TIMES]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rows(self) -> DataFrame:
        """The stored wait rows."""
        return self._read(sorted(self._state().periods.values()))

    def files(self) -> DataFrame:
        """The names of the files that the table was made from."""
        state = self._state()
        return self._read([f"{state.folder}/files"] if state.folder else [], "source_file string")

    def sync(self, submissions: DataFrame | None) -> DataFrame:
        """Brings the table to the present files and returns the rows added, removed and stored per fiscal year.

        ``submissions`` holds the raw rows of all files in the folder; of files known already only the names are read.
        None stands for a folder that didn't arrive: it is reported in the log, and the table stays. The table equals
        a full load of the present files. A row counts as the same while its record and its time of submission stay.
        """
        state = self._state()
        if submissions is None:
            log.warning("no extract of %s; its stored table stays", S.WAIT_TIMES)
            return self._report(self._no_rows(), self._no_rows())
        folder = f"{self.location}/{uuid.uuid4().hex}"
        submissions.select("source_file").distinct().write.parquet(f"{folder}/files")
        present, known = self.spark.read.parquet(f"{folder}/files"), self.files()
        new, gone = present.join(known, "source_file", "left_anti"), known.join(present, "source_file", "left_anti")
        if new.isEmpty() and gone.isEmpty():
            return self._report(self._no_rows(), self._no_rows())

        stored = self.rows()
        spare = self._read([f"{state.folder}/spare"] if state.folder else [])
        held = stored.withColumn("_stored", F.lit(True)).unionByName(spare.withColumn("_stored", F.lit(False)))
        held = held.join(gone.withColumn("_gone", F.lit(True)), "source_file", "left").na.fill({"_gone": False})
        fresh = passing(with_reason(submissions.join(new, "source_file", "left_semi"), S.WAIT_TIMES, self.dims))
        fresh = fresh.withColumns({"_stored": F.lit(False), "_gone": F.lit(False)})

        # Only records with several submissions or a withdrawn one are decided; to find them, ids suffice.
        ids = held.selectExpr(ID, "0 AS fresh", "_stored AND _gone AS withdrawn").union(
            fresh.selectExpr(ID, "1", "false"))
        open_ids = ids.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("fresh").alias("fresh"), F.max("withdrawn").alias("withdrawn"))
        open_ids.where("withdrawn OR n > 1 AND fresh > 0").select("id").write.parquet(f"{folder}/undecided")
        undecided = self.spark.read.parquet(f"{folder}/undecided")
        if undecided.count() <= self.dims.broadcast_rows * IDS_PER_ROW:
            undecided = F.broadcast(undecided)

        def of_undecided(rows: DataFrame, how: str = "left_semi") -> DataFrame:
            return rows.selectExpr("*", ID).join(undecided, "id", how).drop("id")

        # Submissions of these records, in the order in which a load prefers them; withdrawn ones come last.
        offered = of_undecided(held).unionByName(of_undecided(fresh))
        record, submitted = Window.partitionBy("record_id"), F.col("submitted_at")
        decided = numbered(offered, S.WAIT_TIMES, (F.col("_gone").asc(),), (F.col("_stored").desc(),))
        decided = decided.withColumn("_chosen", (F.col("_rn") == 1) & ~F.col("_gone")).withColumns({
            "_before": F.max(F.when(F.col("_stored"), submitted)).over(record),
            "_after": F.max(F.when(F.col("_chosen"), submitted)).over(record),
        })
        decided.write.parquet(f"{folder}/decided")
        decided = self.spark.read.parquet(f"{folder}/decided")
        single = of_undecided(fresh, "left_anti").select(*S.WAIT_COLUMNS)
        others = of_undecided(spare, "left_anti").join(gone, "source_file", "left_anti")
        passed_over = decided.where("NOT _chosen AND NOT _gone").select(*S.WAIT_COLUMNS)
        others.unionByName(passed_over).write.parquet(f"{folder}/spare")

        differing = single.select(WAIT_PARTITION).union(decided.where("_chosen <> _stored").select(WAIT_PARTITION)).distinct()
        changed = [r[0] for r in differing.collect()]  # at most one for each fiscal period
        kept = of_undecided(stored.where(F.col(WAIT_PARTITION).isin(changed)), "left_anti")
        chosen = decided.where(F.col("_chosen") & F.col(WAIT_PARTITION).isin(changed)).select(*S.WAIT_COLUMNS)
        (
            kept.unionByName(single).unionByName(chosen).withColumn("period", F.col(WAIT_PARTITION))
            .sortWithinPartitions("period", *WAIT_CLUSTER).write.partitionBy("period").parquet(f"{folder}/waits")
        )
        filled = {r[0] for r in self._read([f"{folder}/waits"], "record_id long, period int").select("period").distinct().collect()}
        periods = {p: path for p, path in state.periods.items() if p not in changed}
        periods |= {p: f"{folder}/waits/period={p}" for p in filled}
        added = decided.where("_chosen AND NOT coalesce(_before = submitted_at, false)").select(*S.WAIT_COLUMNS)
        removed = decided.where("_stored AND NOT coalesce(_after = submitted_at, false)")
        report = self._report(single.unionByName(added), removed, periods)
        report.write.parquet(f"{folder}/report")
        published = self.spark.createDataFrame([(state.version + 1, folder, periods)], STATE)
        published.coalesce(1).write.mode("append").parquet(f"{self.location}/published")
        return self.spark.read.parquet(f"{folder}/report")

    def _no_rows(self) -> DataFrame:
        return self._read([])

    def _report(self, added: DataFrame, removed: DataFrame, periods: dict[int, str] | None = None) -> DataFrame:
        total = self.rows() if periods is None else self._read(sorted(periods.values()))
        counts = self.dims.periods.select(WAIT_PARTITION, F.col("fiscal_year").cast("int").alias("fiscal_year"))
        for name, rows in (("rows_added", added), ("rows_removed", removed), ("rows_total", total)):
            counts = counts.join(rows.groupBy(WAIT_PARTITION).agg(F.count(F.lit(1)).alias(name)), WAIT_PARTITION, "left")
        return counts.drop(WAIT_PARTITION).na.fill(0)
