"""The wait table stored for lookups by hospital, by procedure or by fiscal year.

An index would point each of them at its rows. Here rows lie in folders by period, by a group of procedures and by a
group of hospitals. A lookup knows the group of its value, so Spark lists and opens only the folders of that group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats import schema as S

# Ids are handed out in sequence, so their remainders split them evenly. A lookup by hospital reads an eighth of
# the rows and one by procedure a quarter; more groups would read less and make more and smaller files.
GROUPS = {"hospital_id": ("hospital_group", 8), "procedure_id": ("procedure_group", 4)}
FOLDERS = ("period_id", *(folder for folder, _ in GROUPS.values()))


def _folder_of(column: str, value: Column) -> tuple[str, Column]:
    """The folder column that tells where a value of ``column`` lies, and the folder's value."""
    if column not in GROUPS:
        return column, value
    folder, groups = GROUPS[column]
    return folder, F.pmod(value, F.lit(groups)).cast("int")


def write_lookup_table(wait_times: DataFrame, path: str) -> None:
    """Stores ``wait_times`` at ``path`` for :func:`lookup`, replacing an earlier copy.

    Rows are ranged by folder and hospital, so a large folder is written by many tasks, and each of its files holds a
    range of hospitals whose other files Parquet's statistics let a lookup skip too.
    """
    grouped = wait_times.withColumns(dict(_folder_of(c, F.col(c)) for c in GROUPS))
    order = [*FOLDERS, "hospital_id", "procedure_id"]
    grouped.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(*FOLDERS).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    groups = ", ".join(f"{folder} int" for folder, _ in GROUPS.values())
    waits = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SCHEMAS[S.WAIT_TIMES].fields)
    return spark.read.schema(f"{waits}, {groups}").parquet(path)


def lookup(spark: SparkSession, path: str, column: str, value: int) -> DataFrame:
    """All stored wait rows whose ``column`` (``hospital_id``, ``procedure_id`` or ``period_id``) is ``value``."""
    if column not in ("period_id", *GROUPS):
        raise ValueError(f"the table isn't laid out for lookups by {column}")
    folder, place = _folder_of(column, F.lit(value))
    return _stored(spark, path).where((F.col(column) == value) & (F.col(folder) == place)).select(*S.WAIT_COLUMNS)


def lookup_costs(spark: SparkSession, path: str) -> DataFrame:
    """For every value that can be looked up, the rows it has and the rows of all folders that its lookup opens."""
    stored = _stored(spark, path)
    folders = stored.groupBy(*FOLDERS).agg(F.count(F.lit(1)).alias("rows"))

    def costs(column: str) -> DataFrame:
        values = stored.groupBy(F.col(column).cast("long").alias("value")).agg(F.count(F.lit(1)).alias("rows_found"))
        folder, place = _folder_of(column, F.col("value"))
        opened = folders.groupBy(F.col(folder).alias("place")).agg(F.sum("rows").alias("rows_read"))
        found = values.withColumn("place", place).join(F.broadcast(opened), "place")
        return found.select(F.lit(column).alias("column_name"), "value", "rows_found", "rows_read")

    return reduce(DataFrame.unionByName, map(costs, ("hospital_id", "procedure_id", "period_id")))
