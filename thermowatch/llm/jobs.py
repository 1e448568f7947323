"""The operators applied to a folder of tables: ``documents``, ``labels`` and ``embeddings``.

Each job takes a session and the folder, reads whole tables and returns one
row per document or vector, with digests in place of bulky results.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.llm import bpe, centroids, filter_audit, language, mixing, near_duplicates, pseudonyms
from thermowatch.llm import quality_model, quality_rules, sharding, token_counts, vector_join
from thermowatch.llm.samples import fold
from thermowatch.llm.tables import saved

#: Session setting with the key of pseudonyms.  Spark hides settings named "secret" in its logs.
KEY_SETTING = "spark.thermowatch.pseudonymSecret"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """The key set for this session, or a new random one that links values within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of equal label: cosine 0.98 or more."""
    return vector_join.link_vectors(table(spark, folder, "embeddings"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode it again; digests of ids and text stand for the results."""
    tokenizer = bpe.tokenizer_file()
    encoded = bpe.encode_column(table(spark, folder, "documents").select("doc_id", "text"), tokenizer).drop("text")
    decoded = bpe.decode_column(encoded, tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = quality_model.fit_quality(docs, labels.where(fold("doc_id", 5) != 0))
    scored = quality_model.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard once one more exists."""
    placed = sharding.shard_records(table(spark, folder, "documents").select("doc_id", "text"), [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that large sources weigh less than their size, in random order."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = table(spark, folder, "documents")
    model = language.fit_languages(docs.where(fold("doc_id", 3) != 1))
    predicted = language.predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 75 % of their 5-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the base rules and of rules learned from the labels, for every document."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    counted = quality_rules.with_statistics(docs.select("doc_id", "text")).drop("text")
    counted = saved(counted, "statistics")
    rules = quality_rules.learn_rules(counted.join(labels.select("doc_id", "quality"), "doc_id"))
    return quality_rules.apply_rules(counted, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document, with piece probabilities learned from all of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = token_counts.learn_vocabulary(docs, bpe.tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(docs, vocabulary).drop("text")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in one of 40 clusters after five rounds of exact k-means."""
    return centroids.cluster_vectors(table(spark, folder, "embeddings"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order they could run in, per language."""
    return filter_audit.audit_filters(spark, f"{folder}/documents.parquet", table(spark, folder, "labels"))
