"""Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Every row is hashed to a leaf.  The leaves of one language, ordered by id, form a tree
whose parents hash runs of ``FAN_OUT`` children; the roots of the languages are the
leaves of one more tree.  Whoever holds the root can tell from a row and its proof (the
siblings on the way up) whether the row is unchanged, without the other rows.

Parents keep a copy of their hash state from before each child.  To check a row that has
arrived elsewhere, the matching state resumes with the new digest and the siblings to
its right; what lies to the left isn't hashed again.

Trees are cut into blocks of ``FAN_OUT ** LEVELS`` nodes, which are numbered by sorted
ranges.  A task climbs one block at a time, so neither a large language nor the whole
dataset meets in one place.

NULL fields are hashed as such, rows without an id come first, and a NULL language is a
tree of its own.  Repeated rows have equal leaves but proofs of their own.  Texts of any
length are hashed by Spark and never leave the scan.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courierlens.llm.common import stored
from courierlens.operators.lookup import lookup_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 2
# Levels that one task climbs at a time: blocks of 4,096 nodes.
LEVELS = 12

_TEXTS = pa.list_(pa.string())
NODE = pa.schema({"tree": pa.string(), "position": pa.int64(), "nodes": pa.int64(), "digest": pa.string()})
ABOVE = pa.schema(
    {
        "tree": pa.string(), "position": pa.int64(), "subroot": pa.string(), "root": pa.string(),
        "path": pa.list_(pa.struct({"before": _TEXTS, "after": _TEXTS})),
    }
)
PROOF = pa.schema(
    {
        "doc_id": pa.int64(), "leaf": pa.string(), "subroot": pa.string(), "root": pa.string(),
        "proof": _TEXTS, "folded_root": pa.string(),
    }
)


def row_digest(field: Callable[[str], Column] = F.col) -> Column:
    """SHA-256 of a row: each field as its UTF-8 length, a colon and its text, or ``-`` for NULL."""
    parts = []
    for name in FIELDS:
        text = field(name).cast("string")
        size = F.octet_length(text).cast("string")
        parts.append(F.coalesce(F.concat(size, F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's position in its tree, and the tree's number of nodes.

    Rows are sorted into ranges once; a range then needs only the number of nodes that
    its trees have in the ranges before.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(rows.sparkSession, ranged.withColumn("place", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("range", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = "sum(n) over (partition by tree order by range rows between unbounded preceding and 1 preceding)"
    parts = parts.select(
        "tree", "range", F.expr(f"coalesce({before}, 0) - first").alias("shift"),
        F.expr("sum(n) over (partition by tree)").alias("nodes"),
    )
    return lookup_join(placed, parts, ["tree", "range"], "inner").withColumn("position", F.col("place") + F.col("shift"))


def _height(nodes: int) -> int:
    """Levels above a row of nodes, at most those of one block."""
    levels = 0
    while nodes > 1 and levels < LEVELS:
        nodes, levels = -(-nodes // FAN_OUT), levels + 1
    return levels


class _Block:
    """Some neighbouring nodes of a tree and what lies above them, up to one node."""

    def __init__(self, digests: list[str], height: int):
        self.layers = [digests]
        self.states = []
        for _ in range(height):
            before, parents = [], []
            for start in range(0, len(self.layers[-1]), FAN_OUT):
                state = sha256()
                for child in self.layers[-1][start : start + FAN_OUT]:
                    before.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.states.append(before)
            self.layers.append(parents)

    def path(self, index: int) -> list[dict[str, list[str]]]:
        """Siblings before and after the node, level by level."""
        steps = []
        for layer in self.layers[:-1]:
            start = index - index % FAN_OUT
            steps.append({"before": layer[start:index], "after": layer[index + 1 : start + FAN_OUT]})
            index //= FAN_OUT
        return steps

    def fold(self, index: int, digest: str) -> str:
        """The block's top node if this digest stood in the node's place."""
        for before, layer in zip(self.states, self.layers):
            right = layer[index + 1 : index - index % FAN_OUT + FAN_OUT]
            digest = _resume(before[index], digest, right)
            index //= FAN_OUT
        return digest


def _resume(state, digest: str, right: list[str]) -> str:
    state = state.copy()
    state.update("".join([digest, *right]).encode())
    return state.hexdigest()


def _block_of(nodes: pa.Table) -> tuple[pa.Table, _Block]:
    nodes = nodes.sort_by("position")
    return nodes, _Block(nodes["digest"].to_pylist(), _height(nodes["nodes"][0].as_py()))


def _top(nodes: pa.Table) -> pa.Table:
    """The node above a block, at the block's place in the layer above."""
    first, block = _block_of(nodes)
    row = {
        "tree": first["tree"][0].as_py(),
        "position": first["position"][0].as_py() // FAN_OUT**LEVELS,
        "nodes": -(-first["nodes"][0].as_py() // FAN_OUT**LEVELS),
        "digest": block.layers[-1][0],
    }
    return pa.Table.from_pylist([row], NODE)


def _extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Paths of a block's nodes: to the top of the block, then on from there."""
    nodes, block = _block_of(nodes)
    top = above.to_pylist()[0]
    rows = [
        {**top, "position": position, "path": block.path(index) + top["path"]}
        for index, position in enumerate(nodes["position"].to_pylist())
    ]
    return pa.Table.from_pylist(rows, ABOVE)


def _prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's leaves, and the root that each arrived digest leads to."""
    nodes, block = _block_of(nodes)
    top = above.to_pylist()[0]
    upper = [step["before"] + step["after"] for step in top["path"]]
    states = [(sha256("".join(step["before"]).encode()), step["after"]) for step in top["path"]]
    proofs, folded = [], []
    for index, arrived in enumerate(nodes["arrived"].to_pylist()):
        steps = [step["before"] + step["after"] for step in block.path(index)] + upper
        proofs.append([digest for step in steps for digest in step])
        digest = block.fold(index, arrived)
        for state, right in states:
            digest = _resume(state, digest, right)
        folded.append(digest)
    rows = len(folded)
    columns = [nodes["doc_id"], nodes["digest"], [top["subroot"]] * rows, [top["root"]] * rows, proofs, folded]
    return pa.table(columns, schema=PROOF)


def _blocks(nodes: DataFrame, size: int = FAN_OUT**LEVELS):
    return nodes.groupBy("tree", F.floor(F.col("position") / size).alias("block"))


def _above(nodes: DataFrame, last: bool = False) -> DataFrame:
    """Subroot, root and path of each node, found from the top down.

    ``last`` says that the trees of the languages have been joined to one.
    """
    if not nodes.where("nodes > 1").isEmpty():
        tops = stored(nodes.sparkSession, _blocks(nodes).applyInArrow(_top, from_arrow_schema(NODE)), "tops")
        return _blocks(nodes).cogroup(_blocks(_above(tops, last), 1)).applyInArrow(_extend, from_arrow_schema(ABOVE))
    none = F.array().cast(from_arrow_schema(ABOVE)["path"].dataType)
    if last:
        return nodes.select("tree", "position", F.col("digest").alias("subroot"), F.col("digest").alias("root"), none.alias("path"))
    roots = nodes.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    roots = _numbered(roots, ["key"], "subroots").select("key", "tree", "position", "nodes", "digest")
    above = _above(roots.select("tree", "position", "nodes", "digest"), last=True).select("position", "root", "path")
    return roots.join(above, "position").select(
        F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("position"), F.col("digest").alias("subroot"), "root", "path"
    )


def prove_rows(rows: DataFrame, arrived: str | None = None) -> DataFrame:
    """Leaf, subroot, root and proof of every row, and the check of the row as it arrived.

    ``arrived`` names a struct column that holds the fields of the same row as they were
    received elsewhere; without it each row is checked against itself.  ``folded_root``
    is the root that the arrived row leads to, and ``verified`` says whether it is the
    manifest's.
    """
    leaf = row_digest()
    received = row_digest(lambda name: F.col(f"{arrived}.{name}")) if arrived else leaf
    key = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = rows.select(key.alias("tree"), F.col("doc_id").cast("bigint").alias("doc_id"), leaf.alias("digest"), received.alias("arrived"))
    leaves = _numbered(leaves, ["doc_id", "digest"], "leaves")
    tops = stored(rows.sparkSession, _blocks(leaves).applyInArrow(_top, from_arrow_schema(NODE)), "tops")
    above = stored(rows.sparkSession, _above(tops), "paths")
    proofs = _blocks(leaves).cogroup(_blocks(above, 1)).applyInArrow(_prove, from_arrow_schema(PROOF))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
