"""Shared pieces of the corpus operators: text blocks, tables in the shared folder, label splits."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courierlens.sources.paths import run_folder

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and
# carriage return; bytes.split() without arguments cuts UTF-8 text at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text bytes that one step of a task holds in Python at a time.
BLOCK_BYTES = 4 * 1024 * 1024


def texts_of(docs: DataFrame, *labels: str) -> DataFrame:
    """Only ``doc_id``, ``text`` and the named text columns; no other column can clash."""
    return docs.select("doc_id", *(F.col(c).cast("string").alias(c) for c in ("text", *labels)))


def text_blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of about ``limit`` text bytes (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def map_texts(texts: DataFrame, columns: str, measure: Callable[[list[str | None]], list], keep: str = "doc_id bigint") -> DataFrame:
    """One output row per row of ``texts``: the kept columns, then what ``measure`` finds.

    ``measure`` gets a list of texts and returns one sequence of values per output
    column.  ``keep`` declares the columns of ``texts`` that are passed on.
    """
    kept = StructType.fromDDL(keep).names
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values = measure(block.column("text").to_pylist())
            found = [pa.array(column, field.type) for column, field in zip(values, schema)]
            yield pa.RecordBatch.from_arrays([block.column(c) for c in kept] + found, names=kept + schema.names)

    return texts.select(*kept, "text").mapInArrow(run, f"{keep}, {columns}")


def stored(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from these files, whichever executors are lost.
    """
    path = f"{run_folder(spark, 'llm')}/{name}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def id_remainder(modulus: int, id_col: str = "doc_id") -> Column:
    """crc32 of the id written as text, modulo ``modulus``; NULL for a NULL id."""
    return F.crc32(F.col(id_col).cast("string")) % F.lit(modulus)


# Characters of a text that are used for training, from its beginning; scoring has no such bound.
TRAINING_CHARACTERS = 250_000


def training_texts(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, values: tuple = ()
) -> list[tuple[str | None, object]]:
    """Texts with labels for training on the driver: at most ``rows``, chosen by a hash of the id.

    ``labels`` has doc_id and the label column; a repeated id takes its greatest label.
    With ``values``, up to ``rows`` texts of each of these labels are chosen, so that a
    rare label isn't crowded out.  Of rows with the same id, the one with the smallest
    text hash is used.  The chosen ids go to the texts, so only chosen texts are moved.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
    )
    parts = [known.where(F.col("label") == value) for value in values] or [known]
    chosen = reduce(DataFrame.union, [part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for part in parts])
    begun = texts_of(docs).select("doc_id", F.left("text", F.lit(TRAINING_CHARACTERS)).alias("text"))
    found = (
        begun.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label")
        .agg(F.min(F.struct(F.xxhash64("text"), "text")).alias("first"))
        .select("first.text", "label", "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    return [(row["text"], row["label"]) for row in found.select("text", "label").collect()]
