"""From raw documents to token ids: filter, remove duplicates, mix, encode.

Each stage works on everything the stage before kept, read back from Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierlens.llm import mixing, piece_codec, quality_rules, simhash, substring_dedup
from courierlens.llm.common import stored
from courierlens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the adaptive quality rules."""
    return quality_rules.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group: 3-word shingles, at most 3 differing bits."""
    return simhash.one_per_group(docs, shingle=3, max_bits=3)


# A repeated passage is removed from 50 words on.  Strings of 150 bytes find it: nearly all
# passages of that many words are longer.
PASSAGE_WORDS = 50
PASSAGE_BYTES = 150


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that occur more than once.

    A cut inside a character drops the rest of that character.
    """
    parts = substring_dedup.without_repeats(docs, length=PASSAGE_BYTES, least_words=PASSAGE_WORDS)
    changed = F.size("spans") > 0
    broken = F.lit("\ufffd")  # stands for bytes that are no whole character
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    whole = F.when(F.contains(F.col("row.text"), broken), valid).otherwise(F.replace(valid, broken, F.lit("")))
    text = F.when(changed, whole).otherwise(F.col("row.text"))
    kept = parts.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns), changed.alias("cut_row"))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", F.when(F.col("cut_row"), length).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode_documents(docs, model_file).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
