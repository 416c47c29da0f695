"""Remove byte strings that occur more than once in a corpus, by sorting suffixes.

A byte goes when it lies in a ``length``-byte string that also starts at another
place, in the same document or another.  Sorting every suffix of the corpus would
move ``length`` bytes for each byte of text, so work is spent only where it matters:

1. Every string of ``length`` bytes gets an anchor: the place in it whose next
   ``length / 2`` bytes hash lowest, the rightmost of ties.  Equal strings have equal
   anchors at the same offset.  Neighbouring strings share anchors and form runs.
2. Anchors that occur once are settled, and so are runs with an identical twin.
3. What is left are runs that match others in part, near the ends of a repeated
   passage.  Their suffixes are range-partitioned by the leading bytes of the anchor
   at splitters that Spark samples, and each task sorts its suffixes by multikey
   quicksort, eight bytes at a time, until equal strings stand together.  A group of
   equal leading bytes that reaches the end of a batch waits for the next one.

Anchors with more than ``MAX_GROUP`` different runs (a passage in very many documents)
are settled by counting the hashes of their single strings, which spreads evenly.

NULL texts count as empty and texts shorter than ``length`` lose nothing.  Equal
rows repeat each other's text, so all of it goes; rows are told apart by id and text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.common import map_texts, stored, text_blocks, texts_of

MAX_GROUP = 2_000

# Strings of one text that are hashed at a time, and bytes of runs sorted at a time.
CHUNK = 1 << 19
SORT_BYTES = 4 * 1024 * 1024

_PLACE_BITS = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15

RUNS = "starts array<int>, sizes array<int>, leads array<int>, anchors array<bigint>, contents array<bigint>"


@cache
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of bytes, powers of an odd base modulo 2**64, and their inverses."""
    values = np.random.default_rng(400).integers(0, 2**64, 256, dtype=np.uint64)
    powers = np.full((2, size + 1), [[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
    powers[:, 0] = 1
    return values, *np.cumprod(powers, axis=1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours: running minima from both ends of each block."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    values, powers, _ = _tables(CHUNK + 4096 if len(data) <= CHUNK + 4096 else len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    return sums


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = len(sums) - 1
    inverses = _tables(CHUNK + 4096 if size <= CHUNK + 4096 else size)[2]
    return _mixed((sums[ends] - sums[starts]) * inverses[starts])


def anchor_runs(text: str | None, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: first start, number of strings, distance
    from there to the anchor, hash of the anchor's bytes, hash of all bytes of the run."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    gram = length // 2
    found = []
    for at in range(0, len(data) - length + 1, CHUNK):
        part = data[at : at + CHUNK + length - 1]
        sums = _prefix_hashes(part)
        grams = np.arange(len(part) - gram + 1)
        hashes = _span_hashes(sums, grams, grams + gram)
        ranked = (hashes & ~_PLACE_BITS) | (_PLACE_BITS - grams.astype(np.uint64))
        places = (_PLACE_BITS - (_sliding_min(ranked, length - gram + 1) & _PLACE_BITS)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        ends = np.append(starts[1:], len(places))
        anchors = places[starts]
        found.append(
            (at + starts, ends - starts, anchors - starts, hashes[anchors], _span_hashes(sums, starts, ends + length - 1))
        )
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    starts, sizes, leads, anchors, contents = (np.concatenate(column) for column in zip(*found))
    return *(c.astype(np.int32) for c in (starts, sizes, leads)), anchors.view(np.int64), contents.view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a hash of the text that tells rows with one id apart."""
    return texts_of(docs).withColumn("print", F.xxhash64("text"))


def _settle(runs: DataFrame, name: str) -> DataFrame:
    """Runs whose anchor occurs again; ``mixed``: not all runs of the anchor are identical.

    The repeated anchors are stored first: Spark can split the runs of a very common
    anchor over many tasks only if the other side of the join is a plain table.
    """
    again = (
        runs.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    )
    return runs.join(stored(runs.sparkSession, again, name), "anchor")


def equal_strings(data: np.ndarray, places: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``length``-byte strings at ``places`` equal another of their group.

    Multikey quicksort for many groups at once: all groups move on to the next eight
    bytes together, only those in which these bytes differ are sorted and split, and
    a string that stands alone drops out.
    """
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    order = np.argsort(groups, kind="stable")
    place, group = places[order], groups[order]
    head = np.concatenate([[True], group[1:] != group[:-1]])
    for at in [*range(0, length - 7, 8), length - 8]:
        alone = head & np.append(head[1:], True)
        if alone.any():
            order, place, head = order[~alone], place[~alone], head[~alone]
        if not len(order):
            break
        word = words[place + at]
        starts = np.flatnonzero(head)
        number = np.cumsum(head) - 1
        differs = np.logical_or.reduceat(word != word[starts][number], starts)[number]
        if differs.any():
            some = np.flatnonzero(differs)
            ranked = some[np.lexsort((word[some], number[some]))]
            order[some], place[some], word[some] = order[ranked], place[ranked], word[ranked]
            head[1:] |= differs[1:] & (word[1:] != word[:-1])
    alone = head & np.append(head[1:], True)
    equal = np.zeros(len(places), bool)
    equal[order[~alone]] = True
    return equal


PIECES = (
    "doc_id bigint, print bigint, start int, size int, lead int, anchor bigint, copies bigint, "
    "leading binary, piece binary, strings array<bigint>"
)
RANGES = "doc_id bigint, print bigint, start int, size int"


def _cut_pieces(length: int):
    """Bytes of the runs that need sorting, or the hashes of their strings for crowded anchors."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for row in block.to_pylist():
                data = (row["text"] or "").encode()
                for run in row["runs"]:
                    start, size, lead = run["start"], run["size"], run["lead"]
                    piece, strings, leading = data[start : start + size + length - 1], None, None
                    if run["crowded"]:
                        sums = _prefix_hashes(np.frombuffer(piece, np.uint8))
                        at = np.arange(size)
                        piece, strings = None, _span_hashes(sums, at, at + length).view(np.int64)
                    else:
                        leading = piece[lead : lead + 16]
                    rows.append((row["doc_id"], row["print"], start, size, lead, run["anchor"], run["copies"], leading, piece, strings))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
                names = ["doc_id", "print", "start", "size", "lead", "anchor", "copies", "leading", "piece", "strings"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return cut


def _sort_pieces(length: int):
    """Ranges of repeated strings in runs that come sorted by leading bytes and anchor."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        pieces = table.column("piece").to_pylist()
        sizes = table.column("size").to_numpy()
        leads = table.column("lead").to_numpy()
        lone = table.column("copies").to_numpy() == 1
        anchors = np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1]
        begins = np.cumsum([0, *map(len, pieces[:-1])])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        # Strings can be equal only at the same offset from equal anchors.
        groups = anchors[owner] * (length + 1) + leads[owner] - inside
        equal = equal_strings(data, begins[owner] + inside, groups, length) & lone[owner]
        joined = equal[1:] & equal[:-1] & (owner[1:] == owner[:-1])
        first = np.flatnonzero(equal & ~np.concatenate([[False], joined]))
        last = np.flatnonzero(equal & ~np.append(joined, False))
        own = owner[first]
        columns = [table.column(c).combine_chunks().take(pa.array(own)) for c in ("doc_id", "print")]
        starts = table.column("start").to_numpy()[own] + inside[first]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(starts.astype(np.int32)), pa.array((last - first + 1).astype(np.int32))],
            names=["doc_id", "print", "start", "size"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < SORT_BYTES:
                continue
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            complete = np.flatnonzero(anchors != anchors[-1])
            if len(complete):
                end = int(complete[-1]) + 1
                yield ranges(table.slice(0, end))
                held = table.slice(end).to_batches()
        if held:
            yield ranges(pa.Table.from_batches(held))

    return run


def repeated_ranges(docs: DataFrame, length: int = 400, max_group: int = MAX_GROUP) -> DataFrame:
    """Starts of repeated ``length``-byte strings: doc_id, print, start, size (starts in a row)."""
    spark = docs.sparkSession
    keyed = _keyed(docs)
    listed = stored(
        spark,
        map_texts(keyed, RUNS, lambda texts: list(zip(*(anchor_runs(t, length) for t in texts))), "doc_id bigint, print bigint"),
        "runs",
    )
    runs = listed.select(
        "doc_id", "print", F.inline(F.arrays_zip("starts", "sizes", "leads", "anchors", "contents"))
    ).toDF("doc_id", "print", "start", "size", "lead", "anchor", "content")
    again = stored(spark, _settle(runs, "repeated_anchors"), "repeated_runs")
    whole = again.where("NOT mixed").select("doc_id", "print", "start", "size")

    mixed = again.where("mixed")
    kinds = stored(
        spark,
        mixed.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("doc_id", "print", "start", "size", "lead"))
        ),
        "different_runs",
    )
    # All but the runs that occur once.  Looked up by place: no place is common, but a passage may be.
    lone = kinds.where("copies = 1").select(
        F.col("doc_id").alias("lone_id"), F.col("print").alias("lone_print"), F.col("start").alias("lone_start")
    )
    twins = mixed.join(
        lone,
        F.col("doc_id").eqNullSafe(F.col("lone_id")) & (F.col("print") == F.col("lone_print")) & (F.col("start") == F.col("lone_start")),
        "left_anti",
    )

    crowded = kinds.groupBy("anchor").count().where(F.col("count") > max_group).select("anchor", F.lit(True).alias("crowded"))
    wanted = (
        kinds.join(crowded, "anchor", "left")
        .select("doc_id", "print", F.struct("start", "size", "lead", "anchor", "copies", F.coalesce("crowded", F.lit(False)).alias("crowded")).alias("run"))
        .groupBy(F.col("doc_id").alias("run_id"), F.col("print").alias("run_print")).agg(F.collect_list("run").alias("runs"))
    )
    with_runs = keyed.where("octet_length(text) >= %d" % length).join(
        wanted, F.col("doc_id").eqNullSafe(F.col("run_id")) & (F.col("print") == F.col("run_print"))
    ).select("doc_id", "print", "text", "runs")
    pieces = stored(spark, with_runs.mapInArrow(_cut_pieces(length), PIECES), "pieces")
    sorted_pieces = (
        pieces.where("piece IS NOT NULL").repartitionByRange("leading", "anchor").sortWithinPartitions("leading", "anchor")
    )
    ends = sorted_pieces.mapInArrow(_sort_pieces(length), RANGES)
    single = pieces.where("piece IS NULL").select(
        "doc_id", "print", "start", "copies", "anchor", F.posexplode("strings").alias("place", "string")
    )
    crowded_strings = _settle(
        single.select(
            "doc_id", "print", (F.col("start") + F.col("place")).alias("start"), F.lit(1).alias("size"), "copies",
            F.xxhash64("anchor", "string").alias("anchor"), F.col("string").alias("content"),
        ),
        "repeated_strings",
    ).where("copies = 1")
    ranges = [t.select("doc_id", "print", "start", "size") for t in (whole, twins, ends, crowded_strings)]
    return ranges[0].unionByName(ranges[1]).unionByName(ranges[2]).unionByName(ranges[3])


def cut(
    text: str | None, starts: list[int], sizes: list[int], length: int, least_words: int = 0
) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the removed spans (start, end) in bytes; spans of fewer words stay."""
    data = (text or "").encode()
    spans: list[list[int]] = []
    for start, size in sorted(zip(starts, sizes)):
        end = start + size + length - 1
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    if least_words:
        spans = [[start, end] for start, end in spans if len(data[start:end].split()) >= least_words]
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), spans


def without_repeats(docs: DataFrame, length: int = 400, max_group: int = MAX_GROUP, least_words: int = 0) -> DataFrame:
    """Every row of ``docs`` as ``row``, with ``kept`` (binary) and the removed ``spans`` in bytes.

    A span is a longest run of bytes covered by repeated strings.  With ``least_words``
    only spans of so many words go, so that short common lines stay.
    """
    found = repeated_ranges(docs, length, max_group).groupBy(
        F.col("doc_id").alias("range_id"), F.col("print").alias("range_print")
    ).agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col("text").cast("string").alias("text"), "doc_id", F.xxhash64(F.col("text").cast("string")).alias("print")
    ).join(found, F.col("doc_id").eqNullSafe(F.col("range_id")) & (F.col("print") == F.col("range_print")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            columns = (block.column(c).to_pylist() for c in ("text", "starts", "sizes"))
            parts = [cut(text, starts or [], sizes or [], length, least_words) for text, starts, sizes in zip(*columns)]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in parts]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("row"),
                    pa.array([kept for kept, _ in parts], pa.binary()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["row", "kept", "spans"],
            )

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "text", "starts", "sizes").mapInArrow(
        run, f"row {row_type}, kept binary, spans array<struct<start:int,end:int>>"
    )
