"""The corpus operators applied to whole tables: one function per job, taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disputelens.llm import (
    filter_audit,
    impact_search,
    language_id,
    markov_model,
    mixing,
    near_duplicates,
    packing,
    passages,
    token_files,
    vector_packing,
    vectors,
)
from disputelens.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and return each document's place and checksum."""
    folder = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens: each piece's place and checksum."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates; the smallest id of a class is kept."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from four fifths of the labelled ones.

    The fifth whose id has a checksum divisible by five is held out to measure accuracy.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.guess_language(F.col("text"), model).alias("guess"))
            .select("doc_id", "held_out", "guess.lang_pred", "guess.score"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on: the flattest source mix that reads no source more than twice."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "epoch", "block", "place")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has as well, exactly or nearly."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links to nearly equal ones of the same label, and its group."""
    return vectors.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return impact_search.search(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; a seventh, chosen by a checksum of the id, is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = markov_model.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("trained_on")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per source, in each of their 120 orders, good and toxic documents apart."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = filter_audit.failure_masks(_table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    return filter_audit.filter_interactions(masks, "ABCDE", {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def limited_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences of at most 64 segments: each piece's place and checksum."""
    packed = vector_packing.pack_examples(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
