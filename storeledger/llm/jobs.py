"""Runnable corpus jobs: each takes (spark, data_dir) and returns a DataFrame over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm import (
    class_lm, decontaminate, exact_dedup, line_dedup, main_text, pieces, simhash, substring_dedup, suffix_dedup, toxicity, whitening,
)
from storeledger.llm.text import fold, read_corpus

TOXIC_FROM = 0.7


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays?"""
    return exact_dedup.exact_copies(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic? A third of the documents is held out from training."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", fold("doc_id", 3) == 1)
    model = toxicity.fit(docs.where(~F.col("held_out")), read_corpus(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents say nearly the same, by 64-bit fingerprints of three-word shingles?"""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents"), shingle=3, radius=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well does a class-based bigram model, learned from six sevenths of the corpus, predict each document?"""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 7) == 2
    scored = class_lm.score(docs, class_lm.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, with its next best segmentations and a decoding check."""
    return pieces.round_trip(read_corpus(spark, data_dir, "documents"), pieces.load_vocabulary(vocabulary_file()))


def vocabulary_file() -> str:
    """The SentencePiece model that jobs use: piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, exactly or with up to a fifth of the characters edited?"""
    return decontaminate.leaked_items(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the corpus, with up to a tenth of its characters edited?"""
    return line_dedup.repeated_lines(read_corpus(spark, data_dir, "documents"))


def without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 200-byte strings that also start elsewhere in the corpus?"""
    out = suffix_dedup.without_repeats(read_corpus(spark, data_dir, "documents"), length=200)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 35-word passages that also start elsewhere in the corpus?"""
    out = substring_dedup.without_repeats(read_corpus(spark, data_dir, "documents"), words=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each embedding lie on the 32 main components, scaled to equal variance?"""
    return whitening.whitened(read_corpus(spark, data_dir, "embeddings"), components=32)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What does each web page's article say, without menus, adverts and other furniture?"""
    return main_text.main_texts(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
