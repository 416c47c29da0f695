"""Merkle manifest against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from courierlens.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, position int, digest string"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in row[:5]))


def _climb(layer: list[str]) -> list[list[str]]:
    layers = [layer]
    while len(layers[-1]) > 1:
        layers.append([_hash(*layers[-1][i : i + 2]) for i in range(0, len(layers[-1]), 2)])
    return layers


def _siblings(layers: list[list[str]], index: int) -> list[str]:
    found = []
    for layer in layers[:-1]:
        found += layer[index ^ 1 : (index ^ 1) + 1]
        index //= 2
    return found


# With two levels to a block, a small tree already spans several blocks and layers.
@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_a_plain_version(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i * 3, "s", ["en", "de", None, "日本"][min(i % 9, 3)], i, "é" * (i % 5), 7, "x") for i in range(60)]
    rows += [(None, None, "en", None, None, 7, "x"), (999, "s", "lone", 1, "", 7, "x"), rows[5], rows[5]]
    table = spark.createDataFrame(rows, SCHEMA)
    arrived = F.struct("doc_id", "source", "lang", F.when(F.col("doc_id") == 30, -1).otherwise(F.col("n_chars")).alias("n_chars"), "text")
    found = manifest.prove_rows(table.withColumn("arrived", arrived), "arrived").collect()

    trees = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    climbed = {lang: _climb([_leaf(row) for row in trees[lang]]) for lang in langs}
    top = _climb([climbed[lang][-1][0] for lang in langs])
    expected = [
        (row[0] if row[0] is not None else -1, _leaf(row), climbed[lang][-1][0], top[-1][0], _siblings(climbed[lang], i) + _siblings(top, place), row[0] != 30)
        for place, lang in enumerate(langs)
        for i, row in enumerate(trees[lang])
    ]
    got = [(r.doc_id if r.doc_id is not None else -1, r.leaf, r.subroot, r.root, r.proof, r.verified) for r in found]
    assert sorted(got) == sorted(expected)


def test_empty_table_has_no_proofs(spark):
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
