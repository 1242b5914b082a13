"""The corpus operators applied to a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``; the folder holds ``documents`` (doc_id,
text, lang, source, n_chars), ``labels`` (doc_id, quality), ``conversations``
(conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from price_trends.llm import (
    binary_codes,
    bpe,
    chat,
    language,
    line_quality,
    mixture,
    packing,
    repair,
    simhash,
    surrogates,
    vector_tree,
)

QUALITY_THRESHOLD = 0.3
# The id that ends every packed document.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def surrogate_key() -> str:
    """The secret that surrogates depend on, from ``SURROGATE_KEY``.

    Where it is not set, every call draws a new one: nobody can then trace
    surrogates back, but they differ from run to run.
    """
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data, and how many."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, surrogate_key(), count="n_replaced")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine similarity of 0.95 or more."""
    return binary_codes.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), similarity=0.95)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_tree.nearest_vectors(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four folds in five."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = line_quality.train(line_quality.training_rows(docs, labels))
    return line_quality.score_documents(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources at cyclic weights takes of every document."""
    rows, _ = mixture.mix(_table(spark, tables_dir, "documents"), ["doc_id"])
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, word_tokenizer()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of all documents: three-word shingles, two differing bits."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labels of two folds in three."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of what reads back from the text."""
    done = chat.format_conversations(turns)
    told = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.withColumn("loss", chat.loss_text()).select(
        "conv_id", F.size("parsed").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "escaped")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens; one row per piece, with a digest of its ids."""
    packed = packing.pack_texts(_table(spark, tables_dir, "documents"), word_tokenizer(), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations and return a digest of their repaired turns."""
    told = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair.repair_conversations(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(told.cast("binary"), 256).alias("repaired_sha256"))
