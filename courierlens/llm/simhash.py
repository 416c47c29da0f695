"""Near-duplicate documents by SimHash, linked with a binary-trie self-join.

A 64-bit fingerprint sums up the word shingles of a text: similar texts differ in
few bits.  Two fingerprints that differ in at most ``max_bits`` bits agree on at
least one of ``max_bits + 1`` parts, so each fingerprint goes to one bucket per part
and every bucket is searched on its own.  Inside a bucket the sorted fingerprints
are a binary trie.  Pairs of nodes are walked together from the root, the differing
bits add up, and a pair is dropped as soon as they exceed the budget, or when all
its leaves are linked already.

A bucket returns a spanning forest of its links, never all pairs of a group.
Buckets beyond ``MAX_BUCKET`` are split again on the bits that are still free.

NULL and empty texts have no words: their fingerprint is zero, which links like any
other.  Rows that repeat an id get equal components if their texts are equal or near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courierlens.llm.common import map_texts, stored, texts_of
from courierlens.llm.components import connected_components

BITS = 64
HASH_SEED = 42

# Distinct fingerprints that one bucket may hold before it is split again.
MAX_BUCKET = 50_000

# Pairs of trie nodes that a task walks at a time.
MAX_NODE_PAIRS = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs = [b" ".join(words)]
    else:
        runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, HASH_SEED) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint of every document's whole text."""
    return map_texts(
        texts_of(docs), "fingerprint bigint", lambda texts: [[fingerprint(text, shingle) for text in texts]]
    )


def _parts(free_bits: list[int], count: int) -> list[int]:
    """Cut the free bits into exactly ``count`` parts of near equal size, each as a signed mask."""
    cuts = [len(free_bits) * i // count for i in range(count + 1)]
    masks = [sum(1 << bit for bit in free_bits[start:end]) for start, end in zip(cuts, cuts[1:])]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def buckets(prints: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Each distinct fingerprint once for every bucket (mask, value) that it belongs to."""
    count = max_bits + 1
    masks = _parts(list(range(BITS)), count)
    rows = prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    done = []
    while True:
        rows = rows.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        # A bucket that keeps too few free bits for another split is small by itself.
        open_masks = [m for m in masks if BITS - (m % (1 << BITS)).bit_count() > 2 * count]
        large = (
            rows.where(F.col("mask").isin(open_masks)).groupBy("mask", "value").count()
            .where(F.col("count") > max_bucket).select("mask", "value").checkpoint()
        )
        if large.isEmpty():
            break
        done.append(rows.join(large, ["mask", "value"], "left_anti").select("mask", "value", "fingerprint"))
        deeper = {
            m: [m | part for part in _parts([b for b in range(BITS) if not m >> b & 1], count)] for m in open_masks
        }
        choices = F.create_map(*(F.lit(x) if isinstance(x, int) else F.array(*map(F.lit, x)) for kv in deeper.items() for x in kv))
        rows = rows.join(large, ["mask", "value"], "left_semi").select(
            "fingerprint", F.explode(choices[F.col("mask")]).alias("mask")
        )
        masks = [m for found in deeper.values() for m in found]
    for table in done:
        rows = rows.unionByName(table)
    return rows


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of linked positions; a group's label is its smallest position."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := labels[labels], labels):
            labels = shorter


def trie_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket within ``max_bits`` bits of each other.

    ``bucket`` numbers the buckets, ``prints`` are unsigned; both are sorted by (bucket,
    fingerprint), and a fingerprint occurs once in a bucket.  Returns (fingerprint,
    smallest fingerprint of its group) for every fingerprint but the smallest.
    """
    n = len(prints)
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    ends = np.append(starts[1:], n)
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    labels = np.arange(n)
    changes = np.arange(n)
    zeros: dict[int, np.ndarray] = {}
    # A pair of nodes: two ranges of leaves, the bits in which their paths differ, and
    # how many bits of the path are still to come.
    stack = [(BITS, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > MAX_NODE_PAIRS:
            stack.append((depth, pairs[:, MAX_NODE_PAIRS:]))
            pairs = pairs[:, :MAX_NODE_PAIRS]
        a0, a1, b0, b1, _ = pairs
        linked = (labels[a0] == labels[b0]) & (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1])
        pairs = pairs[:, ~linked]
        a0, a1, b0, b1, differing = pairs
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any() or depth == 0:
            if depth:
                left, right = a0[leaves], b0[leaves]
                near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
                left, right = left[near], right[near]
            else:
                left, right = a0, b0
            if (labels[left] != labels[right]).any():
                labels = _merge(labels, left, right)
                changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
            pairs = pairs[:, ~leaves]
        if not depth or not pairs.shape[1]:
            continue
        depth -= 1
        if depth not in zeros:
            bit = (prints >> np.uint64(depth)) & np.uint64(1)
            zeros[depth] = np.concatenate([[0], np.cumsum(bit == 0)])
        below = zeros[depth]
        a0, a1, b0, b1, differing = pairs
        am, bm = a0 + below[a1] - below[a0], b0 + below[b1] - below[b0]
        own = a0 == b0
        across = np.concatenate([np.stack([a0, am, bm, b1, differing + 1]), np.stack([am, a1, b0, bm, differing + 1])[:, ~own]], axis=1)
        along = np.concatenate([np.stack([a0, am, b0, bm, differing]), np.stack([am, a1, bm, b1, differing])], axis=1)
        for children in (across, along):
            a0, a1, b0, b1, differing = children
            alive = (a1 > a0) & (b1 > b0) & (differing <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
            if alive.any():
                stack.append((depth, children[:, alive]))
    moved = labels != np.arange(n)
    return prints[moved], prints[labels[moved]]


def near_links(prints: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``max_bits`` bits of each other."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(i).to_numpy() for i in range(3)])
            held = np.concatenate([held, new], axis=1)
            if held.shape[1] < max_bucket:
                continue
            # Rows come sorted by bucket: all but the last bucket are complete.
            last = np.flatnonzero((held[0] != held[0, -1]) | (held[1] != held[1, -1]))
            if len(last):
                yield linked(held[:, : last[-1] + 1])
                held = held[:, last[-1] + 1 :]
        if held.shape[1]:
            yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        prints = rows[2].view(np.uint64)
        change = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
        bucket = np.concatenate([[0], np.cumsum(change)])
        order = np.lexsort((prints, bucket))
        a, b = trie_links(bucket[order], prints[order], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    dealt = buckets(prints, max_bits, max_bucket).select("mask", "value", "fingerprint")
    return (
        dealt.repartition("mask", "value").sortWithinPartitions("mask", "value").mapInArrow(search, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (bigint) and component_id, the smallest doc_id that links reach.

    ``shingle`` words make a shingle; fingerprints link at ``max_bits`` bits or fewer.
    """
    spark = docs.sparkSession
    rows = stored(spark, fingerprints(docs, shingle), "fingerprints")
    distinct = stored(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    members = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    linked = distinct.join(members, distinct["fingerprint"] == members["node"]).select("fingerprint", "root", "first_id")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(firsts, "root").select("fingerprint", "component_id")
    # A stored table, so that the join below can split a fingerprint with very many copies.
    labelled = stored(
        spark,
        distinct.join(components, "fingerprint", "left").select(
            "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
        ),
        "labelled",
    )
    return rows.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Of rows that share this id, the one with the smallest text hash stays.  Rows
    without an id can't be told apart from their group and are all kept.
    """
    kept = (
        near_duplicates(docs, shingle, max_bits).where("doc_id = component_id")
        .select(F.col("doc_id").alias("kept_id")).distinct()
    )
    with_id = docs.where("doc_id IS NOT NULL")
    found = with_id.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("tie")).join(
        kept, F.col("doc_id") == F.col("kept_id"), "left_semi"
    )
    order = Window.partitionBy("doc_id").orderBy("tie")
    first = found.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
    return first.unionByName(docs.where("doc_id IS NULL"))
