"""Prepare a text corpus for training a language model, stage by stage.

Documents without a known language go, one of each group of near duplicates
stays, personal data is replaced by surrogates, the sources are mixed to their
target weights, and the mixed texts are encoded.  Each stage takes the table
that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from price_trends.config import shared_work_dir
from price_trends.llm import bpe, jobs, language, mixture, simhash, surrogates
from price_trends.sources.files import hadoop_fs


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the classifier does not accept."""
    told = language.identify(docs, language.train(docs))
    return told.where("accepted").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates and count characters anew."""
    replaced = surrogates.replace_personal_data(docs, jobs.surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    _, plan = mixture.mix(docs, ["doc_id"])
    return mixture.take(docs, plan, ["doc_id"])


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and decode it again for inspection."""
    return bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), jobs.word_tokenizer()).select(
        "doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder of Parquet tables.

    The tables between them are written to the shared checkpoint folder, and each
    is removed once the next one is complete.  The last of them stays, as the result
    reads it.  Texts that are null or empty have no known language and go in the
    first stage; an empty table gives an empty result.
    """
    docs, before = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        path = shared_work_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            _, folder, files = hadoop_fs(spark, before)
            files.delete(folder, True)
        before = path
    return STAGES[-1][1](spark, docs, sf_dir)
