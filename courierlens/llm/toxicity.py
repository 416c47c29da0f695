"""Toxic texts found by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.  Both
hold the same frequent words; in front of them stand the words typical of one class
and, since languages with many endings make each whole word rare, typical beginnings.
Every text is cut into short windows, and each window is compressed with either
dictionary.  A window that gets shorter with the toxic dictionary holds toxic words.
The gains of a text's windows are turned into a score by thresholds that are
calibrated on labelled texts the dictionaries haven't seen.

NULL and empty texts have no gain and get the score of a text without toxic words.
Repeated rows score alike; a text's other columns play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from courierlens.llm.common import map_texts, texts_of

WINDOW_BYTES = 32

# Stands at the end of both dictionaries and in front of every window.  zstandard stores
# a block as it is when little can be saved, and a single toxic word saves little.
KNOWN = bytes(range(1, 32))


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries, and the weights of (1, greatest gain, three greatest, all) in the logit."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _beginnings(word: bytes) -> Iterable[bytes]:
    """The word, and its first 4 to 23 bytes where it goes on after them."""
    return (word[:size] for size in (*range(4, min(len(word), 24)), len(word)))


def _typical(counts: tuple[Counter, Counter], total: list[int], own: int) -> list[bytes]:
    """What is at least five times as frequent in class ``own`` as in the other, beyond
    chance (a log-likelihood ratio over 25); the surest and then the longest first."""
    ranked = []
    for word, n in counts[own].items():
        other = counts[1 - own][word]
        expected = (n + other) * total[own] / sum(total)
        if len(word) < 4 or n < 5 or n * (total[1 - own] + 1) < 5 * (other + 0.5) * total[own]:
            continue
        ratio = n * np.log(n / expected) + (other * np.log(other / (n + other - expected)) if other else 0)
        if 2 * ratio > 25:
            ranked.append((-ratio, -len(word), word))
    return [word for _, _, word in sorted(ranked)]


def _apart(words: list[bytes]) -> list[bytes]:
    """The words without those that begin an earlier one or begin with it."""
    taken: set[bytes] = set()
    begun: set[bytes] = set()
    for word in words:
        if word not in begun and taken.isdisjoint(_beginnings(word)):
            taken.add(word)
            begun.update(_beginnings(word))
    return [word for word in words if word in taken]


def typical_words(texts: Iterable[tuple[str | None, int]], shared: int = 300) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Beginnings and words typical of ordinary texts, of toxic texts, and the most frequent other words.

    A word counts once for each different word before it, so that copies of a text
    don't make its words typical.  A beginning counts as often as all its words.
    """
    pairs: tuple[set, set] = (set(), set())
    seen: dict[bytes, bytes] = {}
    for text, toxic in texts:
        words = [seen.setdefault(word, word) for word in (text or "").lower().encode().split()]
        pairs[toxic].update(zip([b"", *words], words))
    total = [len(found) for found in pairs]
    counts = tuple(Counter(word for _, word in found) for found in pairs)
    begun = (Counter(), Counter())
    for count, words in zip(begun, counts):
        for word, n in words.items():
            for start in _beginnings(word):
                count[start] += n
    typical = [list(dict.fromkeys(_apart(_typical(begun, total, own)) + _typical(counts, total, own))) for own in (0, 1)]
    frequent = sorted((counts[0] + counts[1]).items(), key=lambda item: (-item[1], item[0]))
    own = {word for words in typical for word in words}
    return typical[0], typical[1], [word for word, _ in frequent if word not in own][:shared]


@cache
def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    # A hash table much larger than the dictionary: colliding entries would make two
    # dictionaries find different matches for their common words.
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_LAZY, hash_log=15, chain_log=15, search_log=4, min_match=5,
        write_checksum=False, write_content_size=False, write_dict_id=False,
    )
    known = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=settings)


def window_gains(text: str | None, toxic: bytes, ordinary: bytes) -> tuple[float, float, float]:
    """Bytes by which the toxic dictionary shortens windows: the most, the mean of the
    three greatest, and the mean of all."""
    data = (text or "").lower().encode()
    if not data:
        return 0.0, 0.0, 0.0
    short, long = _compressor(toxic).compress, _compressor(ordinary).compress
    windows = [KNOWN + data[at : at + WINDOW_BYTES] for at in range(0, len(data), WINDOW_BYTES)]
    gains = [len(long(window)) - len(short(window)) for window in windows]
    best = sorted(gains, reverse=True)[:3]
    return float(best[0]), sum(best) / 3, sum(gains) / len(gains)


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression with an intercept, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1e-3] + [ridge] * features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit(texts: list[tuple[str | None, int]], share: float | None = None) -> CompressionModel:
    """Train on labelled texts (text, 1 if toxic): dictionaries on one half, thresholds on the other.

    ``share`` is the part of toxic texts to expect, if the labelled ones hold another part.
    """
    ordinary, toxic, shared = typical_words(texts[::2])
    toxic = toxic[:1000]
    ordinary = ordinary[: len(toxic)]
    # The end of a dictionary is the cheapest to refer to.
    both = b" " + b" ".join(shared[::-1]) + b" " + KNOWN
    # Each dictionary also has the ends of the other's words: an ordinary word with the
    # same ending gains nothing then, and only a match from the beginning does.
    dictionaries = [
        b" " + b" ".join((own + [word[3:] for word in other])[::-1]) + both
        for own, other in ((toxic, ordinary), (ordinary, toxic))
    ]
    rest = texts[1::2]
    gains = np.array([window_gains(text, *dictionaries) for text, _ in rest]).reshape(-1, 3)
    labels = np.array([label for _, label in rest], float)
    weights = _logistic(gains, labels)
    if share and share < 1 and 0 < labels.sum() < len(labels):
        weights[0] += np.log(share / (1 - share)) - np.log(labels.sum() / (len(labels) - labels.sum()))
    return CompressionModel(*dictionaries, tuple(weights))


def toxicity(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """doc_id and a toxicity ``score`` from 0 to 1 for the whole text of every document."""

    def score(texts: list[str | None]) -> list:
        gains = np.array([window_gains(text, model.toxic, model.ordinary) for text in texts])
        logit = model.weights[0] + gains @ np.array(model.weights[1:])
        return [1 / (1 + np.exp(-np.clip(logit, -500, 500)))]

    return map_texts(texts_of(docs), "score double", score)
