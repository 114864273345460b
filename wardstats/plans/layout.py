"""Physical layout and housekeeping of the loaded tables: clustering, subsets,
CSV export, statistics and stored sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats import schema as S
from wardstats.plans.load import WAIT_CLUSTER, WAIT_PARTITION, Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_clustered(wait_times: DataFrame, path: str) -> DataFrame:
    """Writes wait rows partitioned by period and clustered by hospital and procedure; returns them read back.

    A filter on ``period_id`` reads only that period's folder. Each file there holds a range of hospitals
    and procedures, so Parquet statistics skip the files of others. Rewriting replaces the earlier copy.
    """
    (
        wait_times.repartitionByRange(WAIT_PARTITION, *WAIT_CLUSTER)
        .sortWithinPartitions(WAIT_PARTITION, *WAIT_CLUSTER)
        .write.mode("overwrite")
        .partitionBy(WAIT_PARTITION)
        .parquet(path)
    )
    schema = S.SCHEMAS[S.WAIT_TIMES]
    return wait_times.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _write_subset(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    schema = S.SCHEMAS[S.WAIT_TIMES]
    return rows.sparkSession.read.schema(schema).parquet(path).select(*schema.fieldNames())


def subset_covid_waits(wh: Warehouse, path: str) -> DataFrame:
    """Writes the wait rows of COVID fiscal years as their own table; returns it read back."""
    covid = wh.side(S.PERIODS, "period_id", "is_covid_period").where(F.col("is_covid_period")).select("period_id")
    return _write_subset(wh.wait_times.join(covid, "period_id", "left_semi"), path)


def subset_rural_waits(wh: Warehouse, path: str) -> DataFrame:
    """Writes the wait rows of hospitals located in rural areas as their own table; returns it read back."""
    rural = wh.side(S.HOSPITALS, "hospital_id", "urban_rural").where(F.col("urban_rural") == "Rural")
    return _write_subset(wh.wait_times.join(rural.select("hospital_id"), "hospital_id", "left_semi"), path)


def csv_text(df: DataFrame) -> DataFrame:
    """Columns rendered for CSV: booleans as True/False, decimals in plain notation, times ISO-like."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.BooleanType):
            c = F.when(c, "True").when(~c, "False")
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        else:
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_tables_csv(wh: Warehouse, out_dir: str) -> DataFrame:
    """Writes each loaded table to ``out_dir/<table>`` as header CSV; NULL is an empty field.

    Returns one row per table with the rows written, counted from the written files.
    """
    spark = wh.spark
    frames = []
    for name in S.TABLE_NAMES:
        path = f"{out_dir.rstrip('/')}/{name}"
        (
            csv_text(wh.table(name)).write.mode("overwrite")
            .option("header", True)
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("escape", '"')
            # Text is stored untrimmed; the CSV writer would otherwise strip blanks.
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        frames.append(written.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(name).alias("table_name"), "rows_written"))
    return _union(frames)


def _as_text(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_statistics(name: str, df: DataFrame) -> DataFrame:
    """Row count, NULLs, exact distinct count and extremes (as text) of every column of one loaded table.

    Each column is read by itself and summed by value before the shuffle, so columns with few values move next to
    nothing. A primary key's values are distinct and aren't shuffled at all.
    """
    per_column = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if S.PRIMARY_KEYS[name] == (field.name,):
            values = df.select(c, F.lit(1).cast("long").alias("_rows"))
        else:
            values = df.groupBy(c).agg(F.count(F.lit(1)).alias("_rows"))
        totals = values.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(c.isNull(), F.col("_rows"))), F.lit(0)).alias("null_count"),
            F.count(c).alias("distinct_count"),
            F.min(c).alias("_min"),
            F.max(c).alias("_max"),
        )
        per_column.append(totals.select(
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
            "row_count", "null_count", "distinct_count",
            _as_text(T.StructField("_min", field.dataType)).alias("min_value"),
            _as_text(T.StructField("_max", field.dataType)).alias("max_value"),
        ))
    return _union(per_column)


def table_statistics(wh: Warehouse, path: str) -> DataFrame:
    """Column statistics of every loaded table, stored with the tables at ``path``; returns them read back."""
    stats = _union([column_statistics(name, wh.table(name)) for name in S.TABLE_NAMES])
    stats.write.mode("overwrite").parquet(path)
    return wh.spark.read.parquet(path)


def table_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Stored size of each warehouse table under ``location``, largest first.

    Sizes come from a listing of the tables' data files; the files are not read.
    """
    paths = [f"{location.rstrip('/')}/{name}" for name in S.TABLE_NAMES]
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(paths)
        .select("path", "length")
    )
    table = F.regexp_extract("path", r"/(" + "|".join(S.TABLE_NAMES) + r")/", 1)
    return (
        files.groupBy(table.alias("table_name"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("total_bytes"))
        .select(
            "table_name", "files", "total_bytes",
            F.format_number(F.col("total_bytes") / 1024, 1).alias("total_kib"),
        )
        .orderBy(F.col("total_bytes").desc(), "table_name")
    )
