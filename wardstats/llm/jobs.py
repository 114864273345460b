"""The corpus operators applied to the tables of a folder: ``documents``, ``labels`` and ``benchmark``.

Every job takes a session and the folder and covers whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.llm.bpe import add_token_ids, decoded, read_vocabulary
from wardstats.llm.common import read_table
from wardstats.llm.decontamination import add_benchmark_matches
from wardstats.llm.license_scan import scan_licenses
from wardstats.llm.mixing import mix_sources
from wardstats.llm.near_duplicates import near_duplicate_groups
from wardstats.llm.phrases import collocations
from wardstats.llm.sharding import shard_rows
from wardstats.llm.token_counts import add_token_counts, read_pieces
from wardstats.llm.toxicity import MAX_LABELLED, ToxicityModel, fit_toxicity, score_toxicity

TOXIC_FROM = 0.7
SHARDS = 24
ROW_OVERHEAD = 8  # bytes that a stored row takes besides its text


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels that aren't held out; of very many, about ``MAX_LABELLED`` are chosen by hash.

    The chosen labels are few enough to be sent to the documents, whose texts are then never shuffled.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    share = MAX_LABELLED / max(MAX_LABELLED, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def text_bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest document of its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its licences: places of telling phrases and recognised notices."""
    found = scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    phrases = F.array_distinct("phrases.label")
    every = F.array_distinct(F.concat("phrases.label", "spans.label"))
    covered = F.coalesce(F.array_max("spans.covered"), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        F.array_join(F.array_sort(phrases), ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(covered, F.lit(1.0))).alias("score"),
        "spans",
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the probability that it is toxic, and its toxic passages."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens and pre-tokens per document, under the vocabulary in ``TOKENIZER_DIR``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return add_token_counts(docs, read_pieces()).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that it holds, with the passage's place and similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return add_benchmark_matches(docs, read_table(spark, folder, "benchmark")).select("doc_id", F.inline("matches"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents repeated to balance their sources, in random order."""
    return mix_sources(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document; shards have nearly equal bytes, copies lie side by side."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (text_bytes() + ROW_OVERHEAD).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("copies"),
    )
    return shard_rows(docs, SHARDS, F.col("size"), F.col("copies")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The number and digest of each document's tokens, and the digest of the text that they decode to.

    Tokens follow the word-level vocabulary in ``TOKENIZER_DIR``.
    """
    vocabulary = read_vocabulary()
    docs = add_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoded("token_ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
