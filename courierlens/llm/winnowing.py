"""Document fingerprints by winnowing, in DataFrame functions only.

Spaces and line breaks don't count.  The hash of every ``GRAM`` characters in a row is
taken, and of every ``WINDOW`` neighbouring hashes the smallest is marked, the rightmost
of ties.  So two texts that share ``GRAM + WINDOW - 1`` characters in a row always share
a mark, wherever the shared part stands and in any script, and each mark keeps its
position.

A text with fewer characters than ``GRAM`` has one hash of all of them.  NULL and empty
texts have no marks; they are like each other (1.0) and like no other text (0.0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 8
WINDOW = 8  # a power of two
SPACES = " \t\n\v\f\r"

# Every character takes four bytes in this encoding, so that a place in the text is
# found without reading what stands before it.
ENCODING = "UTF-32"
CHARACTER_BYTES = 4

# A mark is one number: the upper bits of the hash, then the place in bytes counted downwards,
# so that the smallest number is the smallest hash at its rightmost position.
POSITION_BITS = 30
_LAST = 2**POSITION_BITS - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def marks(text: Column) -> Column:
    """The marks of a text in the order of their windows, as array<bigint>."""

    def grams_of(characters: Column) -> Column:
        last = F.greatest(F.octet_length(characters) - (GRAM - 1) * CHARACTER_BYTES, F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), last, F.lit(CHARACTER_BYTES)),
            lambda at: F.xxhash64(F.substring(characters, at, F.lit(GRAM * CHARACTER_BYTES))).bitwiseOR(F.lit(_LAST)).bitwiseXOR(at),
        )

    def smallest(grams: Column, width: int = 1) -> Column:
        # The smallest of 2, 4 and more neighbours, each from two smallest of half as many.
        # Places beyond the end are NULL, which least() passes over.
        if width == WINDOW:
            return grams

        def wider(found: Column) -> Column:
            return F.zip_with(found, F.slice(found, F.lit(width + 1), F.size(found)), lambda one, other: F.least(one, other))

        return smallest(_let(grams, wider), 2 * width)

    def windows(grams: Column) -> Column:
        count = F.greatest(F.size(grams) - (WINDOW - 1), F.lit(1))
        return F.slice(smallest(grams), F.lit(1), count)

    def found(characters: Column) -> Column:
        some = F.octet_length(characters) > 0
        return F.when(some, _let(grams_of(characters), windows)).otherwise(F.array().cast("array<bigint>"))

    # Sets are built outside of the functions above, where Spark compiles them.
    return F.array_distinct(_let(F.encode(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), ENCODING), found))


def positions(found: Column) -> Column:
    """Positions of the marks, counted from 0 in characters other than spaces."""
    return F.transform(found, lambda mark: F.shiftright(_LAST - mark.bitwiseAND(F.lit(_LAST)), 2))


def hashes(found: Column) -> Column:
    """The different hashes among the marks, without their positions."""
    return F.array_distinct(F.transform(found, lambda mark: F.shiftright(mark, POSITION_BITS)))


def overlap(one: Column, other: Column) -> Column:
    """Shared part of two sets of hashes: 0 to 1, and 1 if both are empty."""
    shared = F.size(F.array_intersect(one, other))
    return F.coalesce(shared / F.nullif(F.size(one) + F.size(other) - shared, F.lit(0)), F.lit(1.0))


def likeness(one: Column, other: Column) -> Column:
    """Shared part of the marked hashes of two texts, wherever they stand: 0 to 1."""
    return overlap(hashes(one), hashes(other))


def digest(found: Column) -> Column:
    """A short text for all marks and their positions; equal texts have equal digests."""
    return F.lpad(F.lower(F.hex(F.xxhash64(found))), 16, "0")


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Adds the digest of a text's marks as ``fingerprint`` and its marked hashes as ``hashes``."""
    marked = docs.withColumn("marks", marks(F.col("text").cast("string")))
    return marked.withColumns({"fingerprint": digest(F.col("marks")), "hashes": hashes(F.col("marks"))}).drop("marks")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id, and the marks of every document's whole text."""
    return docs.select("doc_id", marks(F.col("text").cast("string")).alias("marks"))
