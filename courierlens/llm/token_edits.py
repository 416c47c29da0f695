"""Token counts that follow edits without encoding the whole text again.

A byte-level BPE never merges across the pre-tokens that its split pattern cuts: words
with the space before them, numbers, runs of punctuation or space.  For each document
a segment tree keeps, for its pre-tokens in order, how many characters and tokens each
subtree holds.  An edit finds its place by walking down the tree.  Only the text around
it is cut anew: from a pre-token before the edit until the new cuts fall on old ones
again.  Only those pre-tokens are encoded, and only the sums above them change.

NULL and empty texts have no tokens.  Edits apply one after the other, positions in
characters of the text so far; positions and lengths beyond its end stop there.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.common import text_blocks

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPLIT = regex.compile(SPLIT_PATTERN)

# Cuts before every space that follows another character.
SPACE_SPLIT = regex.compile(r" *[^ ]+| +")

CACHE_ENTRIES = 400_000

# Tokens of a vocabulary table, at most; it is sent to every executor.
MAX_VOCABULARY = 2_000_000

# Pre-tokens in one leaf of the tree.
LEAF = 64


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Ranks of a byte-level BPE: one base64 token and its rank on each line."""
    with open(rank_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merged_parts(data: bytes, ranks: dict[bytes, int]) -> int:
    """Parts left when neighbours that form a token are joined, lowest rank and then leftmost first.

    Unlike an encoder with a fixed vocabulary this needs no rank for single bytes, and a
    whole word that is a token counts as one only if joins lead there.
    """
    size = len(data)
    ends = list(range(1, size + 1))
    before = list(range(-1, size))
    joins: list[tuple[int, int, int]] = []

    def offer(start: int, end: int) -> None:
        rank = ranks.get(data[start:end])
        if rank is not None:
            heapq.heappush(joins, (rank, start, end))

    for start in range(size - 1):
        offer(start, start + 2)
    left = size
    while joins:
        _, start, end = heapq.heappop(joins)
        middle = ends[start]
        # One of the two parts may have been joined to another since; 0 marks a joined part.
        if not middle or middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        before[end] = start
        left -= 1
        if start:
            offer(before[start], end)
        if end < size:
            offer(start, ends[end])
    return left


class TokenCounter:
    """Counts the tokens of single pre-tokens and remembers them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("counter", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def count(self, part: str) -> int:
        return len(self.encoding.encode_ordinary(part))

    def __call__(self, part: str) -> int:
        found = self.known.get(part)
        if found is None:
            if len(self.known) >= CACHE_ENTRIES:
                self.known.clear()
            found = self.known[part] = self.count(part)
        return found


class JoinCounter(TokenCounter):
    """Counts by joining neighbours, for vocabularies that an encoder doesn't take."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known = {}

    def count(self, part: str) -> int:
        return merged_parts(part.encode(), self.ranks)


class PreTokenTree:
    """Pre-tokens of a text in leaves, with characters and tokens summed up over a binary tree."""

    def __init__(self, text: str, count: Callable[[str], int], split: regex.Pattern = _SPLIT):
        self.text = text
        self.count = count
        self.split = split
        self.encoded = 0
        parts = split.findall(text)
        self.leaves = [parts[at : at + LEAF] for at in range(0, len(parts), LEAF)] or [[]]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.chars = [0] * (2 * self.width)
        self.tokens = [0] * (2 * self.width)
        for at in range(len(self.leaves)):
            self._sum_leaf(at)
        for node in range(self.width - 1, 0, -1):
            self._sum_children(node)

    def _sum_leaf(self, leaf: int) -> None:
        parts = self.leaves[leaf]
        self.chars[self.width + leaf] = sum(map(len, parts))
        self.tokens[self.width + leaf] = sum(map(self.count, parts))

    def _sum_children(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.tokens[1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where that leaf begins."""
        node, begin = 1, 0
        while node < self.width:
            node *= 2
            if place >= begin + self.chars[node] and self.chars[node + 1]:
                begin += self.chars[node]
                node += 1
        return node - self.width, begin

    def edit(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` on by ``inserted``."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        self.text = self.text[:start] + inserted + self.text[end:]
        longer = len(inserted) - (end - start)
        # The patterns look at most three characters ahead (for "'ll"), so pre-tokens
        # that end three characters before the edit stay.
        first, at = self._leaf_at(max(start - 3, 0))
        kept = 0
        while kept < len(self.leaves[first]) and at + len(self.leaves[first][kept]) <= start - 3:
            at += len(self.leaves[first][kept])
            kept += 1
        # Cut anew from there until a cut behind the edit falls on an old one: from
        # then on the text and so all cuts are the same.
        last, skipped, old = first, kept, at
        fresh = []
        reached = len(self.text) - longer
        for match in self.split.finditer(self.text, at):
            fresh.append(match.group())
            if match.end() >= start + len(inserted):
                while old < match.end() - longer:
                    while skipped == len(self.leaves[last]):
                        last, skipped = last + 1, 0
                    old += len(self.leaves[last][skipped])
                    skipped += 1
                if old == match.end() - longer:
                    reached = old
                    break
        while old < reached:
            while skipped == len(self.leaves[last]):
                last, skipped = last + 1, 0
            old += len(self.leaves[last][skipped])
            skipped += 1
        self.encoded += len(fresh)
        rest = self.leaves[last][skipped:]
        self.leaves[first : last + 1] = [self.leaves[first][:kept] + fresh + rest] + [[]] * (last - first)
        touched = {self.width + leaf for leaf in range(first, last + 1)}
        for node in touched:
            self._sum_leaf(node - self.width)
        while touched := {node // 2 for node in touched if node > 1}:
            for node in touched:
                self._sum_children(node)


# The counter of the ranks that the worker used last, with these ranks.
_last: list[tuple[dict[bytes, int], TokenCounter]] = []


def _counter(ranks: dict[bytes, int], kind: type[TokenCounter]) -> TokenCounter:
    if not _last or _last[0][0] is not ranks or type(_last[0][1]) is not kind:
        _last[:] = [(ranks, kind(ranks))]
    return _last[0][1]


def count_after_edits(edited: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token counts of each text before and after its edits.

    ``edited`` has doc_id, text and edits, an array of (start, removed, inserted).  The
    result has doc_id, n_pretokens and n_tokens before, n_tokens_after, and n_reencoded,
    the pre-tokens that the edits made necessary to encode.  ``rank_file`` defaults to
    the byte-level ranks in ``$TOKENIZER_DIR``.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = edited.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, TokenCounter)
        for block in text_blocks(batches):
            rows = []
            for text, edits in zip(block.column("text").to_pylist(), block.column("edits").to_pylist()):
                tree = PreTokenTree(text or "", count)
                before = (sum(map(len, tree.leaves)), tree.total)
                for edit in edits or []:
                    if edit:
                        tree.edit(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                rows.append((*before, tree.total, tree.encoded))
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *columns], names=["doc_id", "n_pretokens", "n_tokens", "n_tokens_after", "n_reencoded"]
            )

    return edited.select("doc_id", F.col("text").cast("string").alias("text"), "edits").mapInArrow(
        run, "doc_id bigint, n_pretokens bigint, n_tokens bigint, n_tokens_after bigint, n_reencoded bigint"
    )


def count_after_each_edit(edited: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Token counts of each text before its edits, after every single one, and at the end.

    ``edited`` has text_id, text and edits; ``vocabulary`` has token and rank.  Texts are cut
    before spaces only.  An edit that is NULL, or has a missing or negative start or length,
    changes nothing but gets its count; a missing insertion is empty.
    """
    tokens = vocabulary.select("token", "rank").limit(MAX_VOCABULARY + 1).collect()
    if len(tokens) > MAX_VOCABULARY:
        raise ValueError(f"a vocabulary of more than {MAX_VOCABULARY} tokens can't be sent to the executors")
    shared = edited.sparkSession.sparkContext.broadcast({row["token"].encode(): row["rank"] for row in tokens})

    def counts(text: str | None, edits: list[dict | None] | None, count: TokenCounter) -> tuple[int, list[int], int]:
        tree = PreTokenTree(text or "", count, SPACE_SPLIT)
        before, after_each = tree.total, []
        for edit in edits or []:
            if edit and all(edit[part] is not None and edit[part] >= 0 for part in ("start", "removed")):
                tree.edit(edit["start"], edit["removed"], edit["inserted"] or "")
            after_each.append(tree.total)
        return before, after_each, tree.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(shared.value, JoinCounter)
        for block in text_blocks(batches):
            rows = [counts(*row, count) for row in zip(block.column("text").to_pylist(), block.column("edits").to_pylist())]
            types = (pa.int64(), pa.list_(pa.int64()), pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(
                [block.column("text_id"), *columns], names=["text_id", "tokens_before", "tokens_after_each", "tokens_after"]
            )

    return edited.select("text_id", F.col("text").cast("string").alias("text"), "edits").mapInArrow(
        run, "text_id bigint, tokens_before bigint, tokens_after_each array<bigint>, tokens_after bigint"
    )
