"""Prepare a document corpus for model training, in five stages.

Documents have the columns ``doc_id``, ``text``, ``lang``, ``source`` and
``n_chars``.  Each stage works on what the one before kept; the last returns
token ids.  Results between stages are written to the shared checkpoint folder,
so a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermowatch.llm import bpe, jobs, language, mixing, near_duplicates, pseudonyms
from thermowatch.llm.tables import saved, small


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language predicted from the text; texts without a letter go.

    If no document names its language, none can be learned and ``lang`` stays as it is.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = language.predict_language(docs, model)
    return predicted.where(F.col("lang_pred") != language.UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(
        docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    dropped = saved(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"), "dropped")
    return docs.join(small(dropped, dropped.count()), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format and length of the text by its new length."""
    hidden = pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that large sources weigh less, and shuffle them."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; ``lossless`` says whether they decode to the very text."""
    tokenizer = bpe.tokenizer_file()
    decoded = bpe.decode_column(bpe.encode_column(docs.select("doc_id", "source", "text"), tokenizer), tokenizer)
    return decoded.select("doc_id", "source", "n_tokens", "token_ids",
                          F.coalesce("text", F.lit("")).eqNullSafe(F.col("decoded")).alias("lossless"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
