"""The corpus operators applied to stored tables, as ``f(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe, fingerprints, language_model, lines, mixing, permutation, phrases, quality, resampling, simhash, token_shards, topk,
)
from tidemark.llm.storage import pass_texts_in_small_batches
from tidemark.session import new_workspace
from tidemark.sources.tables import read_table

#: Documents below this probability of being good are rejected.
GOOD_ENOUGH = 0.5
RANK_FILE = "byte_bpe_50k.tiktoken"


def vocabulary(spark: SparkSession) -> bpe.Vocabulary:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    pass_texts_in_small_batches(spark)
    return read_table(spark, tables_dir, "documents")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(documents(spark, tables_dir), words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as byte-level training shards; where each sequence lies."""
    target = new_workspace(spark, "token-shards")
    target = target if "://" in target else target.replace("file:", "file://", 1) if target.startswith("file:") else f"file://{target}"
    return token_shards.write_shards(documents(spark, tables_dir), target, token_shards.byte_ids(F.col("text")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle."""
    return permutation.sharded(documents(spark, tables_dir), shards=8)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return topk.top_matches(read_table(spark, tables_dir, "embeddings"), F.pmod("vec_id", F.lit(20)) == 0, k=20, scale=64)


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of its neighbour."""
    return fingerprints.edit_report(documents(spark, tables_dir))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines its source repeats, and how many went."""
    docs = documents(spark, tables_dir)
    return lines.without_boilerplate(docs, dropped_col="lines_dropped").select("doc_id", "text", "lines_dropped")


def _wanted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled documents; a toxic one counts as bad however well it is written."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")).alias("quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, and whether it is kept."""
    rated = quality.with_quality(documents(spark, tables_dir), _wanted(spark, tables_dir))
    return rated.select("doc_id", "quality", (F.col("quality") >= GOOD_ENOUGH).alias("keep"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; one in seven is held out from training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return language_model.scored(documents(spark, tables_dir), held_out)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = documents(spark, tables_dir).select(
        "doc_id", bpe.round_trip(vocabulary(spark), F.col("text")).alias("coded"))
    return coded.select("doc_id", F.size("coded.token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("coded.token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def _mix(docs: DataFrame, **options: str) -> DataFrame:
    words = F.size(F.split(F.btrim("text", F.lit(" \t\n\r\f\v")), r"\s+"))
    form = F.when(words >= 1000, "long").otherwise("short")
    return mixing.mixed(docs, {"domain": form, "language": F.col("lang"), "source": F.col("source")},
                        F.when(F.col("text") != "", words), **options)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix, tempered over text forms, languages and sources."""
    return _mix(documents(spark, tables_dir)).select("doc_id", "lang", "source", "epoch")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in every language."""
    return phrases.collocations(documents(spark, tables_dir))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn by their likeness to the benchmark texts, and every document's score."""
    return resampling.resampled(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents the quality classifier accepts."""
    pass_texts_in_small_batches(spark)
    rated = quality.with_quality(docs, _wanted(spark, tables_dir), name="quality of the text")
    return rated.where(F.col("quality of the text") >= GOOD_ENOUGH).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without boilerplate lines, with ``n_chars`` brought up to date."""
    return lines.without_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    pass_texts_in_small_batches(spark)
    return simhash.without_near_duplicates(docs, words=3, max_bits=2).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the training mix; a document of a later epoch is repeated."""
    return _mix(docs, epoch_col="epoch of the mix").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, ready for training."""
    pass_texts_in_small_batches(spark)
    return bpe.encoded(docs, vocabulary(spark)).select("doc_id", "lang", "source", "token_ids")
