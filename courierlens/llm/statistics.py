"""Statistics of whole texts: words, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from courierlens.llm.common import map_texts

SYMBOLS = "#*$%&|<>"
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
SENTENCE_MARKS = b".,;:!?"
REPEAT_WINDOW = 8

COLUMNS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_distinct_words bigint, n_upper bigint, n_digits bigint, n_marks bigint"
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words lying in a run of ``window`` words that the text holds twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    values = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = values[:n].copy()
    for shift in range(1, window):
        keys *= np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
        keys += values[shift : shift + n]
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += repeated
    edges[window:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of ``COLUMNS`` for one text; a missing text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    letters = b"".join(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text) - (len(data) - len(letters)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(set(words)),
        len(letters) - len(letters.translate(None, UPPER_CASE)),
        len(letters) - len(letters.translate(None, DIGITS)),
        len(letters) - len(letters.translate(None, SENTENCE_MARKS)),
    )


def measure_texts(texts: list[str | None]) -> list:
    return list(zip(*map(text_statistics, texts)))


def document_statistics(texts: DataFrame, keep: str = "doc_id bigint") -> DataFrame:
    """Every row of ``texts`` (doc_id, text, ...) with the statistics of its whole text."""
    return map_texts(texts, COLUMNS, measure_texts, keep)
