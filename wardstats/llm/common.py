"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstats.session import shared_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, one file or a folder of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so that a lost
    executor costs a reread and not a recomputation."""
    shared_dir(df.sparkSession)  # names a folder where the session has none
    return df.checkpoint(eager=True)
