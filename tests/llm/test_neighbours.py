"""The lookup of the row that follows by key."""

import pytest
from pyspark.sql import functions as F

from courierlens.llm import neighbours, winnowing


def _expected(rows):
    keyed = sorted(r for r in rows if r[0] is not None)
    return {(k, v): then[1] for (k, v), then in zip(keyed, keyed[1:] + keyed[:1])} | {r: None for r in rows if r[0] is None}


@pytest.mark.parametrize("block_rows", [1, 7, 1_000])
def test_every_row_meets_the_next_one(spark, monkeypatch, block_rows):
    monkeypatch.setattr(neighbours, "MOST_RANGES", 10)
    keys = [None, None, -(2**62), 2**62, *range(-20, 300, 3), *range(10_000, 10_050)]
    rows = [(key, f"text {at}") for at, key in enumerate(keys)]
    table = spark.createDataFrame(rows, "id bigint, text string")
    found = neighbours.with_next(table, "id", ["text"], block_rows=block_rows).collect()
    assert len(found) == len(rows)
    assert {(r["id"], r["text"]): r["next"] and r["next"]["text"] for r in found} == _expected(rows)


def test_few_rows_and_none(spark):
    one = spark.createDataFrame([(5, "a")], "id bigint, text string")
    assert neighbours.with_next(one, "id", ["text"]).first()["next"]["text"] == "a"
    assert neighbours.with_next(one.limit(0), "id", ["text"]).count() == 0
    without = one.select(F.lit(None).cast("bigint").alias("id"), "text")
    assert neighbours.with_next(without, "id", ["text"]).first()["next"] is None


def test_a_far_key_leaves_the_blocks_even(spark):
    keys = spark.range(20_000).union(spark.createDataFrame([(2**60,)], "id bigint"))
    cuts = keys.agg(F.percentile_approx("id", [i / 20 for i in range(21)])).first()[0]
    blocks = keys.groupBy(neighbours._block(F.col("id"), sorted(set(cuts)), 1)).count()
    assert blocks.agg(F.max("count")).first()[0] < 1_500


def test_fingerprints_of_neighbours(spark):
    texts = ["the quick brown fox jumps over the lazy dog", "the quick brown fox jumps over it", "", None, "the quick brown fox jumps over it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    found = neighbours.with_next(docs, "id", ["fingerprint", "hashes"], winnowing.with_fingerprint)
    near = found.select("id", "fingerprint", winnowing.overlap(F.col("hashes"), F.col("next.hashes")).alias("near"))
    rows = {r["id"]: r for r in near.collect()}
    assert 0 < rows[0]["near"] < 1 and rows[1]["near"] == 0 and rows[2]["near"] == 1
    assert rows[1]["fingerprint"] == rows[4]["fingerprint"] != rows[0]["fingerprint"]
