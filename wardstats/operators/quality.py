"""Data-quality checks and profiles of the raw extracts, and audits of the loaded facts.

Profiles describe the extracts exactly as delivered (repeats included); they
run before or beside the load to show what it will reject or merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats import schema as S
from wardstats.functions.exact import tenths
from wardstats.operators.quantiles import column_quantiles
from wardstats.plans.load import Warehouse, read_quarantine
from wardstats.sources.extracts import Extracts


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def content_hash(df: DataFrame) -> Column:
    """A hash of a row's columns that tells NULLs apart, to compare rows of one key without shuffling them whole."""
    return F.xxhash64(*df.columns, *[F.isnull(c) for c in df.columns])


def table_shapes(extracts: Extracts) -> DataFrame:
    """Row and column count of each raw table."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in extracts.items()
    ])


def column_info(extracts: Extracts) -> DataFrame:
    """Each raw column's position, Spark type and non-NULL count."""
    frames = []
    for name, df in extracts.items():
        counts = df.agg(*[F.count(c).alias(f"_{i}") for i, c in enumerate(df.columns)])
        entries = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"_{i}").alias("non_null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
        frames.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    return _union(frames)


def null_counts(extracts: Extracts, tables: tuple[str, ...] = (S.WAIT_TIMES, S.HOSPITALS)) -> DataFrame:
    """NULLs per column of the raw wait-time and hospital tables (blank text is not NULL)."""
    frames = []
    for name in tables:
        df = extracts.table(name)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
        frames.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*entries))))
    return _union(frames)


NUMERIC_WAIT_COLUMNS = (
    "record_id", "hospital_id", "procedure_id", "period_id", "patient_count",
    "p50_wait_days", "p90_wait_days", "pct_within_benchmark",
)
DESCRIBE_QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe_numeric(extracts: Extracts) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each numeric wait column.

    One-decimal columns are handled as integer tenths so every figure is exact
    until the final conversion to double. Quartiles come from a distributed
    histogram refinement, so id columns with one value per row are fine too.
    """
    df = extracts.wait_times
    spark = df.sparkSession
    scale = {c: 10 if isinstance(df.schema[c].dataType, T.DecimalType) else 1 for c in NUMERIC_WAIT_COLUMNS}
    columns = {c: (tenths(c) if scale[c] == 10 else F.col(c).cast("long")) for c in NUMERIC_WAIT_COLUMNS}
    stats = column_quantiles(df, columns, DESCRIBE_QUANTILES)
    rows = []
    for c in NUMERIC_WAIT_COLUMNS:
        st, k = stats[c], scale[c]
        n = st["n"]
        mean = float(st["sum"]) / n / k if n else None
        std = None
        if n and n >= 2:
            var = (n * int(st["sumsq"]) - int(st["sum"]) ** 2) / (n * (n - 1))
            std = max(var, 0) ** 0.5 / k
        rows.append((
            c, n, mean, std,
            None if st["min"] is None else float(st["min"]) / k,
            None if st["q25"] is None else st["q25"] / k,
            None if st["q50"] is None else st["q50"] / k,
            None if st["q75"] is None else st["q75"] / k,
            None if st["max"] is None else float(st["max"]) / k,
        ))
    return spark.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double",
    )


def duplicate_key_counts(extracts: Extracts) -> DataFrame:
    """Rows beyond the first per wait record id and per hospital id, and ids with conflicting rows."""
    frames = []
    for name, key in ((S.WAIT_TIMES, "record_id"), (S.HOSPITALS, "hospital_id")):
        df = extracts.table(name)
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(content_hash(df)).alias("_versions"),
        )
        frames.append(
            per_key.agg(
                F.sum(F.col("_rows") - 1).alias("extra_rows"),
                F.count_if(F.col("_versions") > 1).alias("conflicting_values"),
            ).select(
                F.lit(f"{name}.{key}").alias("key_name"),
                F.coalesce("extra_rows", F.lit(0)).cast("long").alias("extra_rows"),
                "conflicting_values",
            )
        )
    return _union(frames)


def check_row_rules(extracts: Extracts) -> DataFrame:
    """Violations of each schema row rule over every raw row; zero-violation rules included."""
    frames = []
    for name, df in extracts.items():
        rules = S.rules_for(name)
        if not rules:
            continue
        counts = df.agg(*[F.count_if(r.violation()).alias(f"_{i}") for i, r in enumerate(rules)])
        entries = [F.struct(F.lit(r.name).alias("rule"), F.col(f"_{i}").alias("violations"))
                   for i, r in enumerate(rules)]
        frames.append(counts.select(F.inline(F.array(*entries))))
    return _union(frames)


def check_keys(extracts: Extracts) -> DataFrame:
    """Primary and unique key values that occur on more than one raw row."""
    keys = []
    for table in S.TABLE_NAMES:
        keys.append((table, S.PRIMARY_KEYS[table]))
        if table in S.UNIQUE_KEYS:
            keys.append((table, S.UNIQUE_KEYS[table]))
    order = [S.PERIODS, S.PROCEDURES, S.HOSPITALS, S.WAIT_TIMES, S.FINANCIALS]
    keys.sort(key=lambda k: order.index(k[0]))
    frames = []
    for table, cols in keys:
        df = extracts.table(table)
        key_name = f"{table}.{'+'.join(cols)}"
        text = F.concat_ws(",", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 else F.col(cols[0]).cast(
            "string"
        )
        g = df.groupBy(*cols).agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(content_hash(df)).alias("distinct_rows"),
        ).where(F.col("occurrences") > 1)
        frames.append(g.select(F.lit(key_name).alias("key_name"), text.alias("key_value"), "occurrences",
                               "distinct_rows"))
    return _union(frames)


def check_foreign_keys(extracts: Extracts) -> DataFrame:
    """Fact rows whose hospital, procedure or period is absent from the raw dimension."""
    frames = []
    for ref in S.REFERENCES:
        fact = extracts.table(ref.table).select(F.col(ref.column).alias("_v")).where(F.col("_v").isNotNull())
        dim_id = S.PRIMARY_KEYS[ref.dimension][0]
        ids = extracts.table(ref.dimension).select(F.col(dim_id).alias("_v")).distinct()
        orphans = fact.join(ids, "_v", "left_anti")
        frames.append(
            orphans.agg(
                F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_v").alias("orphan_values")
            ).select(F.lit(ref.name).alias("reference"), "orphan_rows", "orphan_values")
        )
    return _union(frames)


def quarantine_wait_rows(spark: SparkSession, location: str) -> DataFrame:
    """Every raw wait row the load rejected, with the first rule it breaks."""
    return read_quarantine(spark, location, S.WAIT_TIMES).select("record_id", "submitted_at", "source_file", "reason")


MEASURES = ("patient_count", "p50_wait_days", "p90_wait_days", "pct_within_benchmark", "data_completeness")


def record_revisions(extracts: Extracts) -> DataFrame:
    """Record ids submitted with differing content, and whether the measures changed."""
    submitted = extracts.wait_times
    measures = F.struct(*MEASURES)
    g = submitted.groupBy("record_id").agg(
        F.count_distinct(content_hash(submitted)).alias("versions"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
        F.min_by(measures, "submitted_at").alias("_first"),
        F.max_by(measures, "submitted_at").alias("_last"),
    ).where(F.col("versions") >= 2)
    same = None
    for m in MEASURES:
        c = F.col(f"_first.{m}").eqNullSafe(F.col(f"_last.{m}"))
        same = c if same is None else same & c
    return g.select("record_id", "versions", "first_submitted_at", "last_submitted_at",
                    (~same).alias("measures_changed"))


def duplicate_cell_submissions(wh: Warehouse) -> DataFrame:
    """Hospital, procedure and year cells held by more than one loaded wait row."""
    return (
        wh.wait_times.groupBy("hospital_id", "procedure_id", "period_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("p90_wait_days").alias("min_p90"),
            F.max("p90_wait_days").alias("max_p90"),
            F.sum("patient_count").alias("total_patients"),
        )
        .where(F.col("records") >= 2)
    )


def fiscal_year_close(fiscal_year: Column) -> Column:
    """April 1, 00:00 of the following year, zone-free."""
    return F.make_timestamp_ntz(fiscal_year.cast("int") + 1, F.lit(4), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def late_flag(submitted_at: Column, fiscal_year: Column, days: int) -> Column:
    return submitted_at > fiscal_year_close(fiscal_year) + F.make_dt_interval(F.lit(days))


def late_submissions(extracts: Extracts, days: int = 365) -> DataFrame:
    """Distinct raw wait rows received more than ``days`` days after their fiscal year closed."""
    periods = F.broadcast(extracts.periods.groupBy("period_id").agg(F.min("fiscal_year").alias("fiscal_year")))
    rows = extracts.wait_times.join(periods, "period_id")
    late = rows.where(late_flag(F.col("submitted_at"), F.col("fiscal_year"), days)).distinct()
    return late.select(
        "record_id", "hospital_id", "procedure_id", "period_id", "submitted_at",
        F.extract(F.lit("DAY"), F.col("submitted_at") - fiscal_year_close(F.col("fiscal_year"))).cast("int").alias("days_late"),
    )
