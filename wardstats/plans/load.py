"""Loading the raw extracts into the warehouse.

The load validates every row against the schema's row rules and references,
writes failing rows with their reason to a quarantine table, keeps one row per
primary key among the passing rows, and writes the five loaded tables. It is a
pure function of the extracts, so loading the same extracts twice writes the
same tables.

Analyses read the loaded tables through :class:`Warehouse`. ``open_warehouse``
loads an extract folder once into the shared storage folder, keyed by a
fingerprint of the extract files and of the loader itself, and reuses the
result for every later query on the same extracts.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats import schema as S
from wardstats.session import broadcast_max_rows, shared_dir
from wardstats.sources.extracts import Extracts, extract_fingerprint, read_extracts

REASON = "reason"

# The loaded fact table is laid out by fiscal period (partition pruning for
# period filters) and clustered by hospital and procedure inside each file.
WAIT_PARTITION = "period_id"
WAIT_CLUSTER = ("hospital_id", "procedure_id")

# So many bare ids take about the memory of one dimension row when they are broadcast.
IDS_PER_ROW = 4


@dataclass(frozen=True)
class Warehouse:
    """The five loaded tables, with their exact row counts when known.

    Row counts come from the load report; they decide which tables may be
    broadcast to a join. Without counts nothing is broadcast explicitly and
    Spark's own size estimates and adaptive execution decide.
    """

    periods: DataFrame
    procedures: DataFrame
    hospitals: DataFrame
    wait_times: DataFrame
    financials: DataFrame
    row_counts: dict[str, int] = field(default_factory=dict)
    broadcast_rows: int = 2_000_000
    location: str | None = None

    def table(self, name: str) -> DataFrame:
        return {
            S.PERIODS: self.periods,
            S.PROCEDURES: self.procedures,
            S.HOSPITALS: self.hospitals,
            S.WAIT_TIMES: self.wait_times,
            S.FINANCIALS: self.financials,
        }[name]

    def is_small(self, name: str) -> bool:
        rows = self.row_counts.get(name)
        return rows is not None and rows <= self.broadcast_rows

    def side(self, name: str, *columns: str | Column) -> DataFrame:
        """A projection of a table for the build side of a join, broadcast when its size allows."""
        df = self.table(name)
        df = df.select(*columns) if columns else df
        return F.broadcast(df) if self.is_small(name) else df

    @property
    def spark(self) -> SparkSession:
        return self.wait_times.sparkSession

    def register(self) -> None:
        """Publishes the loaded tables as temporary views under their table names, for SQL clients."""
        for name in S.TABLE_NAMES:
            self.table(name).createOrReplaceTempView(name)


# ---------------------------------------------------------------------------
# Validation and deduplication as DataFrame transforms
# ---------------------------------------------------------------------------


def with_reason(
    df: DataFrame, table: str, loaded: Warehouse | None = None, missing: frozenset[str] = frozenset()
) -> DataFrame:
    """Adds ``reason``: the first row rule or reference the row breaks, NULL when it passes.

    References are checked against the loaded dimension ids of ``loaded``, except those to ``missing`` dimensions.
    A NULL value never breaks a rule or a reference.
    """
    checks: list[tuple[Column, str]] = [(r.violation(), r.reason) for r in S.rules_for(table)]
    markers = []
    for ref in S.references_for(table):
        if loaded is None:
            raise ValueError(f"{table} references {ref.dimension}; pass the loaded dimensions")
        if ref.dimension in missing:
            continue
        marker = f"_known_{ref.column}"
        id_col = S.PRIMARY_KEYS[ref.dimension][0]
        ids = loaded.side(ref.dimension, F.col(id_col).alias(ref.column), F.lit(True).alias(marker))
        df = df.join(ids, ref.column, "left")
        markers.append(marker)
        checks.append((F.col(ref.column).isNotNull() & F.col(marker).isNull(), ref.reason))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    columns = S.SCHEMAS[table].fieldNames()
    return df.select(*columns, reason.alias(REASON))


def numbered(df: DataFrame, table: str, ahead: tuple[Column, ...] = (), ties: tuple[Column, ...] = ()) -> DataFrame:
    """Adds ``_rn``, which numbers the rows of each primary key by the table's keep order, then by all columns.

    ``ahead`` goes before this order, ``ties`` after it.

    The trailing columns only make the choice deterministic; rows that tie on
    the keep order are verbatim copies in well-formed extracts.
    """
    key = S.PRIMARY_KEYS[table]
    order = list(S.KEEP_ORDER.get(table, ())) + [
        c for c in S.SCHEMAS[table].fieldNames() if c not in key and c not in S.KEEP_ORDER.get(table, ())
    ]
    w = Window.partitionBy(*key).orderBy(*ahead, *[F.col(c).asc_nulls_last() for c in order], *ties)
    return df.withColumn("_rn", F.row_number().over(w))


def keep_first(df: DataFrame, table: str) -> DataFrame:
    """One row per primary key: the one that :func:`numbered` puts first."""
    return numbered(df, table).where(F.col("_rn") == 1).drop("_rn")


def keep_first_of_repeated(df: DataFrame, repeated: DataFrame, table: str) -> DataFrame:
    """As :func:`keep_first`, but only rows whose key is in ``repeated`` or incomplete are shuffled and compared.

    ``repeated`` holds at least the keys that occur more than once in ``df``, few enough to be broadcast.
    """
    key = list(S.PRIMARY_KEYS[table])
    complete = _all_not_null(key)
    single = df.where(complete).join(F.broadcast(repeated), key, "left_anti")
    several = df.where(complete).join(F.broadcast(repeated), key, "left_semi").unionByName(df.where(~complete))
    return single.select(*df.columns).unionByName(keep_first(several.select(*df.columns), table))


def insert_ignoring_conflicts(target: DataFrame, batch: DataFrame, table: str) -> DataFrame:
    """The rows of ``batch`` that an insert-or-ignore would add to ``target``.

    A batch row is skipped when its primary key or any unique key already
    exists in ``target``; within the batch the first row per primary key wins
    (the table's keep order), and then the first per unique key, so a row
    dropped for one key never blocks a later row on another. Appending the
    result keeps every key unique.
    """
    keys = [S.PRIMARY_KEYS[table]] + ([S.UNIQUE_KEYS[table]] if table in S.UNIQUE_KEYS else [])
    fresh = batch
    for key in keys:
        fresh = fresh.join(target.select(*key).where(_all_not_null(key)), list(key), "left_anti")
    fresh = keep_first(fresh, table)
    for key in keys[1:]:
        order = [F.col(c).asc_nulls_last() for c in (*S.KEEP_ORDER.get(table, ()), *S.PRIMARY_KEYS[table])]
        w = Window.partitionBy(*key).orderBy(*order)
        fresh = fresh.withColumn("_rn", F.row_number().over(w)).where(
            (F.col("_rn") == 1) | ~_all_not_null(key)).drop("_rn")
    return fresh.select(*S.SCHEMAS[table].fieldNames())


def _all_not_null(cols: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def passing(checked: DataFrame) -> DataFrame:
    return checked.where(F.col(REASON).isNull()).drop(REASON)


def failing(checked: DataFrame) -> DataFrame:
    return checked.where(F.col(REASON).isNotNull())


def clean(extracts: Extracts) -> tuple[Warehouse, dict[str, DataFrame]]:
    """The loaded tables and quarantines as lazy DataFrames, without writing anything.

    Useful for small inputs and tests; :func:`load_warehouse` is the job that
    writes the same tables.
    """
    loaded: dict[str, DataFrame] = {}
    quarantine: dict[str, DataFrame] = {}
    for name in S.DIMENSIONS:
        checked = with_reason(extracts.table(name), name)
        quarantine[name] = failing(checked)
        loaded[name] = keep_first(passing(checked), name)
    dims = Warehouse(loaded[S.PERIODS], loaded[S.PROCEDURES], loaded[S.HOSPITALS],
                     extracts.wait_times, extracts.financials)
    for name in S.FACTS:
        checked = with_reason(extracts.table(name), name, dims, extracts.missing)
        quarantine[name] = failing(checked)
        loaded[name] = keep_first(passing(checked), name)
    wh = Warehouse(*(loaded[n] for n in S.TABLE_NAMES))
    return wh, quarantine


# ---------------------------------------------------------------------------
# The load job
# ---------------------------------------------------------------------------


def _write(df: DataFrame, path: str, name: str) -> None:
    if name == S.WAIT_TIMES:
        # No shuffle for the layout: each task sorts its rows by
        # period, hospital and procedure and writes one file per period.
        (df.sortWithinPartitions(WAIT_PARTITION, *WAIT_CLUSTER)
           .write.mode("overwrite").partitionBy(WAIT_PARTITION).parquet(path))
    else:
        df.write.mode("overwrite").parquet(path)


def read_loaded_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    schema = S.SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{location}/{name}").select(*schema.fieldNames())


def read_quarantine(spark: SparkSession, location: str, name: str) -> DataFrame:
    schema = T.StructType([*S.SCHEMAS[name].fields, T.StructField(REASON, T.StringType())])
    return spark.read.schema(schema).parquet(f"{location}/quarantine/{name}").select(*schema.fieldNames())


def _load_table(
    spark: SparkSession, extracts: Extracts, location: str, name: str, dims: Warehouse | None = None
) -> tuple[DataFrame, tuple[int, int, int]]:
    """Writes one table and its quarantine; returns the loaded table and how many rows were read, quarantined and loaded."""
    limit = broadcast_max_rows(spark)
    raw = extracts.table(name)
    checked = with_reason(raw, name, dims, extracts.missing)
    # With hospitals broadcast, checking is a scan and is simply repeated for the
    # second output; when the check had to shuffle, the checked rows are kept on
    # executor disks instead (recomputed from the extract if an executor is lost).
    reuse = dims is not None and not dims.is_small(S.HOSPITALS)
    if reuse:
        checked = checked.persist(StorageLevel.DISK_ONLY)
    _write(failing(checked), f"{location}/quarantine/{name}", "quarantine")
    if name == S.WAIT_TIMES:
        # Few records are submitted more than once. Finding them takes their ids only, so whole rows of the
        # others needn't be shuffled.
        key = S.PRIMARY_KEYS[name]
        raw.groupBy(*key).count().where("count > 1").select(*key).write.mode("overwrite").parquet(f"{location}/repeated/{name}")
        repeated = spark.read.parquet(f"{location}/repeated/{name}")
        few = repeated.count() <= limit * IDS_PER_ROW
        first = keep_first_of_repeated(passing(checked), repeated, name) if few else keep_first(passing(checked), name)
    else:
        first = keep_first(passing(checked), name)
    _write(first, f"{location}/{name}", name)
    if reuse:
        checked.unpersist()
    loaded = read_loaded_table(spark, location, name)
    return loaded, (raw.count(), read_quarantine(spark, location, name).count(), loaded.count())


def _load_dimensions(
    spark: SparkSession, extracts: Extracts, location: str
) -> tuple[Warehouse, dict[str, tuple[int, int, int]]]:
    """Writes the dimensions side by side; the facts of the returned warehouse are those delivered."""
    with ThreadPoolExecutor(len(S.DIMENSIONS)) as pool:
        done = dict(zip(S.DIMENSIONS, pool.map(lambda name: _load_table(spark, extracts, location, name), S.DIMENSIONS)))
    counts = {name: rows for name, (_, rows) in done.items()}
    dims = Warehouse(*(done[n][0] for n in (S.PERIODS, S.PROCEDURES, S.HOSPITALS)), extracts.wait_times, extracts.financials,
                     {n: loaded for n, (_, _, loaded) in counts.items()}, broadcast_max_rows(spark))
    return dims, counts


def load_warehouse(spark: SparkSession, extracts: Extracts, location: str) -> DataFrame:
    """Validates, deduplicates and writes the five tables under ``location``.

    Dimensions are written first and read back, so facts are checked against
    the loaded dimension rows. Each table and its quarantine replace earlier
    contents. The load report is written last and marks a complete load.
    Returns the report: table_name, rows_read, rows_quarantined, rows_skipped,
    rows_loaded. A table whose extract is missing is written empty, its rows_read
    is NULL, and references to it aren't checked.
    """
    dims, counts = _load_dimensions(spark, extracts, location)
    for name in S.FACTS:
        _, counts[name] = _load_table(spark, extracts, location, name, dims)
    rows = [(n, None if n in extracts.missing else r, q, r - q - k, k) for n, (r, q, k) in counts.items()]
    report = spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_quarantined bigint, rows_skipped bigint, rows_loaded bigint"
    )
    report.coalesce(1).write.mode("overwrite").parquet(f"{location}/load_report")
    return spark.read.parquet(f"{location}/load_report")


def read_warehouse(spark: SparkSession, location: str, row_counts: dict[str, int] | None = None) -> Warehouse:
    tables = [read_loaded_table(spark, location, name) for name in S.TABLE_NAMES]
    return Warehouse(*tables, dict(row_counts or {}), broadcast_max_rows(spark), location)


# Raise this whenever the schema or the loader changes what a load writes, so that older loads aren't reused.
LOADER_VERSION = 3


def warehouse_location(spark: SparkSession, extract_dir: str, fmt: str = "parquet") -> str:
    """The folder that holds all loads of the extract files as they are now."""
    fingerprint = extract_fingerprint(spark, extract_dir, fmt)
    return f"{shared_dir(spark)}/wardstats/warehouse/{LOADER_VERSION}-{fingerprint}"


_OPEN: dict[tuple[str, str], Warehouse] = {}
# One load at a time per process, so that concurrent jobs on one session don't load the same extract twice.
_LOADING = threading.Lock()


def _load(spark: SparkSession, extract_dir: str, fmt: str, base: str) -> tuple[str, DataFrame]:
    """Load into a new folder and publish it when it is complete; until then, earlier loads stay current."""
    location = f"{base}/{uuid.uuid4().hex}"
    report = load_warehouse(spark, read_extracts(spark, extract_dir, fmt), location)
    published = spark.createDataFrame([(location, time.time())], "location string, published double")
    published.coalesce(1).write.mode("append").parquet(f"{base}/published")
    return location, report


def run_load(spark: SparkSession, extract_dir: str, fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Loads an extract folder into its warehouse location, replacing any earlier load."""
    with _LOADING:
        base = warehouse_location(spark, extract_dir, fmt)
        location, report = _load(spark, extract_dir, fmt, base)
        _OPEN.pop((spark.sparkContext.applicationId, base), None)
    return location, report


def open_warehouse(spark: SparkSession, extract_dir: str, fmt: str = "parquet") -> Warehouse:
    """The loaded warehouse of an extract folder, loading it first if no complete load of its present files exists."""
    base = warehouse_location(spark, extract_dir, fmt)
    key = (spark.sparkContext.applicationId, base)
    with _LOADING:
        if key not in _OPEN:
            _OPEN[key] = _open_or_load(spark, extract_dir, fmt, base)
        return _OPEN[key]


def _published(spark: SparkSession, base: str) -> Warehouse | None:
    """The latest complete load under ``base``, if there is one."""
    try:
        location = spark.read.parquet(f"{base}/published").orderBy(F.col("published").desc()).first()["location"]
        report = spark.read.parquet(f"{location}/load_report")
    except AnalysisException:
        return None
    return read_warehouse(spark, location, {r["table_name"]: r["rows_loaded"] for r in report.collect()})


def _open_or_load(spark: SparkSession, extract_dir: str, fmt: str, base: str) -> Warehouse:
    found = _published(spark, base)
    if found is None:
        location, report = _load(spark, extract_dir, fmt, base)
        found = read_warehouse(spark, location, {r["table_name"]: r["rows_loaded"] for r in report.collect()})
    return found


def open_dimensions(spark: SparkSession, extract_dir: str, base: str) -> Warehouse:
    """The loaded dimensions of an extract folder, for streams that load the facts themselves.

    ``base`` is the extract's :func:`warehouse_location`. A complete load there is reused; without one only the
    dimensions are loaded, by the same rules, and the facts of the returned warehouse are those delivered.
    """
    app = spark.sparkContext.applicationId
    full, alone = (app, base), (app, f"{base}/dimensions")
    with _LOADING:
        if full not in _OPEN and alone not in _OPEN:
            found = _published(spark, base)
            if found is not None:
                _OPEN[full] = found
            else:
                _OPEN[alone], _ = _load_dimensions(spark, read_extracts(spark, extract_dir), f"{alone[1]}/{uuid.uuid4().hex}")
        return _OPEN.get(full) or _OPEN[alone]


def warehouse_dir(spark: SparkSession, extract_dir: str, fmt: str = "parquet") -> str:
    """The folder holding the loaded tables of an extract folder (loading it if needed)."""
    return open_warehouse(spark, extract_dir, fmt).location
