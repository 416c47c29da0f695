"""Corpus operators as jobs over the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm import language, mixing, piece_codec, quality_model, quality_rules, simhash, substring_dedup, token_edits, toxicity
from courierlens.llm.common import id_remainder, training_texts
from courierlens.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the adaptive quality rules for every document."""
    return quality_rules.quality_verdicts(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document: 3-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(documents(spark, folder), shingle=3, max_bits=3).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in 400-byte strings that occur again, and what is left."""
    return substring_dedup.without_repeats(documents(spark, folder), length=400).select(
        "row.doc_id",
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.coalesce(F.octet_length("row.text") - F.octet_length("kept"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


# Labelled texts that a model is trained on, at most; for toxicity, of either class.
TRAINING_ROWS = 5_000


def _held_out(modulus: int, remainder: int) -> Column:
    """Whether a document is kept from training; documents without an id never train."""
    return F.coalesce(id_remainder(modulus) == remainder, F.lit(False))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every text; a fifth of the ids is held out from training."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~_held_out(5, 0))
    share = labels.agg(F.avg("toxic")).first()[0]
    model = toxicity.fit(training_texts(docs, labels, "toxic", TRAINING_ROWS, values=(0, 1)), share)
    return toxicity.toxicity(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text; a quarter of the ids is held out from training."""
    docs = documents(spark, folder)
    labels = language.language_labels(docs).where(~_held_out(4, 2))
    model = language.fit(training_texts(docs, labels, "lang", TRAINING_ROWS))
    return language.identify(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document to mix the sources 3 : 1 : 2 to one and a half times the corpus."""
    return mixing.mix_plan(documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every text; a quarter of the ids is held out from training."""
    docs = documents(spark, folder)
    labels = read_table(spark, folder, "labels").where(~_held_out(4, 2))
    model = quality_model.fit_texts(training_texts(docs, labels, "quality", TRAINING_ROWS))
    return quality_model.quality(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every text under the SentencePiece model in ``$TOKENIZER_DIR``, and the text they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.digests(piece_codec.encode_documents(documents(spark, folder), model_file))


def count_tokens_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the stored texts while their edits are applied one after the other."""
    return token_edits.count_after_each_edit(read_table(spark, folder, "edited_texts"), read_table(spark, folder, "token_ranks"))
