"""Turn raw documents into token ids for training: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
each stage's result as Parquet in the session's shared folder and reads it again
for the next, so that a stage is computed once and a lost executor costs only its
own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refpay.llm import bpe, language, mixing, near_duplicates, suffix_dedup
from refpay.llm.queries import read_tokenizer
from refpay.llm.rows import numbered
from refpay.llm.text import in_small_batches
from refpay.session import scratch_store_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and texts without a letter, and fill in a null ``lang`` with the language that the text resembles.

    If no document has a ``lang``, there is nothing to learn from, and it stays null.
    """
    in_small_batches(spark)
    net = language.train_on(docs, F.col("doc_id").isNotNull())
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, net).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicates, documents that share four fifths of their runs of five words, keep the one of least id.

    Ids may be missing or repeated, so rows are told apart by numbers of their own.
    Null and blank texts are nobody's copies and stay.
    """
    in_small_batches(spark)
    rows = numbered(docs)
    groups = near_duplicates.find_groups(rows.select(F.col("number").alias("doc_id"), "row.text"), words=5, percent=80)
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", "row.doc_id"), "number")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "number"))
    first = members.groupBy("component_id").agg(least["number"].alias("first"), F.count("*").alias("n")).where("n > 1")
    others = members.join(first, "component_id").where("number != first").select("number")
    return rows.join(others, "number", "left_anti").select("row.*")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages that occur more than once, of 50 words or 400 bytes, out of the texts, and count the characters anew; null texts stay null."""
    in_small_batches(spark)
    return suffix_dedup.without_repeats(docs, words=50).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents in part, once or twice, until each source has its share of the mix; those without words, null texts among them, are left out."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as token ids, and decode them again for reading; a null text counts as empty."""
    in_small_batches(spark)
    return bpe.encode(docs, read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated-strings", cut_repeated_strings),
    ("mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns doc_id, ids and decoded of the training mix."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_store_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
