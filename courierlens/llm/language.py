"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit one binary classifier over
character n-grams says whether the text's language has this bit set, so a classifier
separates one set of languages from the rest.  A text's outputs are compared with all
codewords: every bit adds the hinge loss of its output, weighted by how reliable the
bit was in training, and the codeword with the least loss wins.  Even if one bit is
wrong the right codeword stays nearest.  Texts for which two codewords are almost
equally near are flagged as ambiguous.

NULL texts and texts without a letter are ``und`` with score 0.  Ties go to the
language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.common import map_texts, texts_of

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")

# n-grams of one to three bytes are hashed into this many counters.
BUCKETS = 1 << 15


@dataclass(frozen=True)
class CodeModel:
    languages: tuple[str, ...]
    codewords: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # BUCKETS x bits
    reliability: np.ndarray  # bits


def codewords(count: int) -> np.ndarray:
    """Codewords of -1 and 1 for ``count`` languages, far apart from each other.

    Up to seven languages get every way to split them in two; more get the rows of a
    Hadamard matrix, of which any two differ in half their bits.
    """
    if count < 2:
        return np.ones((count, 1))
    if count <= 7:
        splits = np.arange(1, 2 ** (count - 1))
        return np.where(splits[None] >> np.arange(count)[:, None] & 1, 1.0, -1.0)
    matrix = np.ones((1, 1))
    while len(matrix) < count:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    used = matrix[:count, 1:]
    return used[:, np.abs(used.sum(axis=0)) < count]


def ngram_buckets(data: bytes) -> np.ndarray:
    """Counters of all byte n-grams of a lower-case text with a space at both ends."""
    letters = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    twos = letters[:-1] * np.uint32(257) + letters[1:]
    threes = twos[:-1] * np.uint32(65_599) + letters[2:]
    return np.concatenate([twos * np.uint32(2_654_435_761) >> np.uint32(17), threes * np.uint32(2_654_435_761) >> np.uint32(17)])


def ngram_profile(text: str | None) -> np.ndarray:
    """Share of a text's n-grams in each counter."""
    found = ngram_buckets((text or "").lower().encode())
    return np.bincount(found, minlength=BUCKETS) / max(1, len(found))


def fit(texts: list[tuple[str | None, str]]) -> CodeModel:
    """Learn from texts with languages.

    A bit's weights are the log ratios of the n-gram shares in the languages that have
    the bit and in those that don't, each language counting alike however frequent.
    """
    texts = [(text, language) for text, language in texts if text and LETTER.search(text)]
    languages = tuple(sorted({language for _, language in texts}))
    code = codewords(len(languages))
    place = {language: i for i, language in enumerate(languages)}
    shares = np.zeros((len(languages), BUCKETS))
    for text, language in texts:
        shares[place[language]] += ngram_profile(text)
    shares = (shares + 1e-4) / (shares + 1e-4).sum(axis=1, keepdims=True) if languages else shares
    weights = np.zeros((BUCKETS, code.shape[1]))
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        has = code[:, bit] > 0
        weights[:, bit] = np.log(shares[has].mean(axis=0) / shares[~has].mean(axis=0))
    model = CodeModel(languages, code, weights.astype(np.float32), np.ones(code.shape[1]))
    if len(languages) < 2:
        return model
    # Scale each output so that its typical size is 1, and centre it between its classes.
    outputs = bit_outputs([text for text, _ in texts], model)
    truth = code[[place[language] for _, language in texts]]
    means = [np.array([outputs[truth[:, b] == side, b].mean() for b in range(code.shape[1])]) for side in (-1, 1)]
    spread = np.maximum((means[1] - means[0]) / 2, 1e-6)
    scaled = (model.weights - (means[0] + means[1]) / 2) / spread
    right = (np.sign((outputs - (means[0] + means[1]) / 2) / spread) == truth).mean(axis=0)
    return CodeModel(languages, code, scaled.astype(np.float32), np.log((right + 0.01) / (1.01 - right)).clip(0.1))


def bit_outputs(texts: list[str | None], model: CodeModel) -> np.ndarray:
    """Mean n-gram weight of every text for every bit."""
    found = [ngram_buckets((text or "").lower().encode()) for text in texts]
    return np.array([model.weights[grams].mean(axis=0) if len(grams) else np.zeros(model.weights.shape[1]) for grams in found])


def decode(outputs: np.ndarray, model: CodeModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword of each row, its probability, and whether another one is as near.

    The loss of a bit is the hinge loss of its output against the codeword's bit.
    """
    losses = np.maximum(0, 1 - outputs[:, None, :] * model.codewords[None]) @ model.reliability / model.reliability.sum()
    best = losses.argmin(axis=1)
    likely = np.exp(-8 * (losses - losses.min(axis=1, keepdims=True)))
    score = 1 / likely.sum(axis=1)
    return best, score, score < 0.6


def identify(docs: DataFrame, model: CodeModel) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous for the whole text of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[str | None]) -> list:
        model = shared.value
        known = [bool(text and model.languages and LETTER.search(text)) for text in texts]
        if not any(known):
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        best, score, near = decode(bit_outputs(texts, model), model)
        return [
            [model.languages[i] if k else UNDETERMINED for i, k in zip(best, known)],
            np.where(known, score, 0.0),
            near | ~np.array(known),
        ]

    return map_texts(texts_of(docs), "lang_pred string, score double, ambiguous boolean", predict)


def language_labels(docs: DataFrame) -> DataFrame:
    """doc_id and language of the documents that have both."""
    return docs.select("doc_id", F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL")
