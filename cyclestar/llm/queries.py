"""The text operators applied to whole tables of a data folder, one result row per document or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclestar.config import fresh_location
from cyclestar.llm.decontamination import benchmark_matches
from cyclestar.llm.exact_duplicates import exact_duplicates
from cyclestar.llm.gathering import broadcast_if_small
from cyclestar.llm.languages import identify_languages, learn_languages
from cyclestar.llm.licences import find_licences, learn_licences
from cyclestar.llm.mixing import cycled_weights, plan_mix
from cyclestar.llm.near_duplicates import near_duplicates
from cyclestar.llm.packing import pack_documents
from cyclestar.llm.repeated_passages import remove_repeated_passages
from cyclestar.llm.toxicity import learn_toxicity, score_toxicity
from cyclestar.llm.wavelet import read_documents, write_token_shards


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their distinct two-word shingles."""
    return near_duplicates(documents(spark, data_dir), shingle_words=2, percent=80)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of what is left."""
    cut = remove_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as wavelet-matrix shards and describe them as read back."""
    path = fresh_location(spark, "token-shards")
    write_token_shards(documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_documents(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of identical texts and whether it is the one that stays."""
    return exact_duplicates(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into 2048-token sequences."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labelled documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out())
    model = learn_toxicity(docs.join(broadcast_if_small(labels), "doc_id"))
    scores = score_toxicity(docs.withColumn("held_out", F.coalesce(held_out(), F.lit(False))), model)
    return scores.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's main language, learned from the documents that are not held out."""
    docs = documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        F.col("language").alias("lang_pred"), F.col("language_share").alias("score"), "languages")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the number of edits."""
    return benchmark_matches(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph that names a licence, with its family."""
    docs = documents(spark, data_dir)
    return find_licences(docs, learn_licences(docs))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 5, 2 and 1 in turn."""
    docs = documents(spark, data_dir)
    plan = plan_mix(docs, cycled_weights(docs, (5, 2, 1)))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
