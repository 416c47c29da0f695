"""Lookup joins against a small dimension, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``dim`` onto ``fact`` by exact key.

    A dimension within ``max_rows`` rows is broadcast, so the fact side is
    never shuffled; a larger one falls back to the planner's shuffle join.
    The dimension key must be unique, or fact rows would be repeated.
    """
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return fact.join(side, on=on, how=how)
