"""From raw documents to training shards, in five stages.

Toxic documents go, one of each group of near duplicates stays, documents with benchmark passages go, sources
are brought to their weights in the mix, and the mix is dealt into shards. Each stage reads what the one
before has written. ``labels`` and ``benchmark`` lie beside ``documents`` in the same folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.common import read_table
from wardstats.llm.decontamination import drop_contaminated
from wardstats.llm.jobs import ROW_OVERHEAD, SHARDS, TOXIC_FROM, text_bytes, toxicity_model
from wardstats.llm.mixing import mix_sources
from wardstats.llm.near_duplicates import keep_one_per_group
from wardstats.llm.sharding import shard_rows
from wardstats.llm.toxicity import score_toxicity
from wardstats.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_group(docs).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs).select(*docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with ``shard`` and ``slot``; documents lie in shards by a hash, so the mix stays shuffled."""
    return shard_rows(docs, SHARDS, text_bytes() + ROW_OVERHEAD, F.xxhash64("text", "doc_id"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source weights", balance_sources),
    ("shards", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results stay under the shared checkpoint folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
