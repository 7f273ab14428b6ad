"""The corpus operators with production parameters over a folder of tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refpay.llm import bpe, fingerprints, language, mixing, near_duplicates, ngram_model, passages, sharding, suffix_dedup, toxicity, vector_search
from refpay.llm.text import in_small_batches

SHARDS = [f"shard-{n:02d}" for n in range(64)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    in_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The documents' split into folds, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare it with that and with the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Say how many words the training mix takes from each document to meet its source's target."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a lexicon learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    lexicon = toxicity.learn(docs, _table(spark, folder, "labels").select("doc_id", "toxic"), _fold(5) != 0)
    return toxicity.score(docs, lexicon).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def tokenize(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document with a word BPE file, by default the one in TOKENIZER_DIR."""
    return bpe.encode_digests(_table(spark, folder, "documents"), read_tokenizer(tokenizer))


def read_tokenizer(path: str | None = None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a network trained on two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    net = language.train_on(docs, _fold(3) != 1)
    return language.identify(docs.drop("lang"), net).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten best matches among all vectors for every hundredth one."""
    return vector_search.top_k(vector_search.quantise(_table(spark, folder, "embeddings")), F.col("vec_id") % 100 == 0)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document on one of 64 output shards by its id."""
    return sharding.place(_table(spark, folder, "documents").select("doc_id"), F.col("doc_id"), SHARDS)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs and keep the first of each group."""
    return near_duplicates.find_groups(_table(spark, folder, "documents"), words=2, percent=80)


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model of nine tenths of the documents, beside plain word frequencies."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = ngram_model.train(docs.where(_fold(10) != 0))
    scored = ngram_model.score(docs, model).withColumns({"held_out": _fold(10) == 0, "train_tokens": F.lit(model.tokens).cast("long")})
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Take every string of 400 bytes that occurs more than once out of the documents."""
    cut = suffix_dedup.cut_repeats(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def cut_borrowed_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Take out of every document the passages of 13 words or more that an earlier one has."""
    cut = passages.cut_borrowed(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
