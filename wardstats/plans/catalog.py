"""Publishing the loaded tables in the session catalog, with comments and optimizer statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats import schema as S
from wardstats.plans.load import WAIT_PARTITION

DATABASE = "wardstats"


def _comment(text: str | None) -> str:
    return f" COMMENT '{text}'" if text else ""


def _create_table(full: str, name: str, location: str) -> str:
    comments = S.COMMENTS.get(name, {})
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}{_comment(comments.get(f.name))}" for f in S.SCHEMAS[name].fields)
    layout = f" PARTITIONED BY ({WAIT_PARTITION})" if name == S.WAIT_TIMES else ""
    return f"CREATE TABLE {full} ({columns}) USING parquet{layout}{_comment(comments.get(None))} LOCATION '{location}'"


def publish_tables(spark: SparkSession, location: str, database: str = DATABASE, analyze: bool = True) -> DataFrame:
    """Creates (or replaces) external catalog tables over the loaded files under ``location``.

    SQL clients can then query ``<database>.<table>``; the partitions of the
    wait table are registered so period filters prune them. With ``analyze``,
    row and column statistics are computed and stored in the catalog, where
    the optimizer reads them. Replacing a table drops only its catalog entry,
    never the files. Returns each table's catalog name and row count.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    counts = []
    for name in S.TABLE_NAMES:
        full = f"{database}.{name}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(_create_table(full, name, f"{location.rstrip('/')}/{name}"))
        if name == S.WAIT_TIMES:
            spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        if analyze:
            spark.sql(f"ANALYZE TABLE {full} COMPUTE STATISTICS FOR ALL COLUMNS")
        counts.append(spark.table(full).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(full).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def data_dictionary(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Every column of the published tables with its type and comments, as the catalog holds them."""
    rows = []
    for name in S.TABLE_NAMES:
        about = spark.catalog.getTable(f"{database}.{name}").description or None
        for column in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, column.name, column.dataType, about, column.description or None))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, table_comment string, column_comment string")
