"""SentencePiece BPE encoding and decoding of whole texts.

Byte-pair encoding merges neighbouring pieces, best score first.  The same result is
found without a merge queue: a list of vocabulary pieces is the encoding exactly if
every two neighbours stay as they are when their joined text is merged anew.  So the
encoder walks through the text with the longest piece that an Aho-Corasick automaton
finds at each place, checks it against the piece before, falls back to shorter pieces,
and steps back where none fits.  Places that turned out to lead nowhere are marked and
never tried again.

No piece continues after a word into the next space, so words are encoded by
themselves and remembered.  NULL and empty texts have no ids.  Characters outside the
vocabulary become byte pieces.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierlens.llm.common import text_blocks, texts_of

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏḀ-ỿ"

# Words, and pairs of pieces, that a Python process remembers at a time.
CACHE_ENTRIES = 400_000


@dataclass(frozen=True)
class Vocabulary:
    """Normal pieces with id and score, ids of the 256 byte pieces, and text of control pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    size: int


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file; only BPE models with byte pieces and untouched text are supported."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    trainer, normalizer = model.trainer_spec, model.normalizer_spec
    kinds = model.SentencePiece
    normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    supported = (
        trainer.model_type == trainer.BPE and trainer.byte_fallback and not trainer.treat_whitespace_as_suffix
        and not normalizer.precompiled_charsmap and normalizer.add_dummy_prefix
        and normalizer.escape_whitespaces and not normalizer.remove_extra_whitespaces
        and not any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
        and not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in normal)
    )
    if not supported:
        raise ValueError(f"{model_file}: not a BPE model with byte pieces, unchanged text and pieces within words")
    bytes_ = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
    return Vocabulary(normal, tuple(bytes_[b] for b in range(256)), len(model.pieces))


def make_room(known: dict) -> None:
    """Forget the older half of a full cache."""
    if len(known) >= CACHE_ENTRIES:
        for old in list(known)[: CACHE_ENTRIES // 2]:
            del known[old]


class PieceCodec:
    """Encodes and decodes with one vocabulary; keeps its caches between texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self.vocabulary.pieces:
            automaton.add_word(piece, len(piece))
        automaton.make_automaton()
        return automaton

    @cached_property
    def longest(self) -> int:
        """More than the longest piece."""
        return 1 + max(map(len, self.vocabulary.pieces))

    @cached_property
    def word_pattern(self) -> re.Pattern:
        """Parts of a text that are encoded by themselves, as no piece reaches across their ends.

        A part ends before a space, around control characters outside the vocabulary,
        and after the letters of a word if no piece joins them to what follows.
        """
        pieces = self.vocabulary.pieces
        known = set().union(*pieces)
        breaks = re.escape("".join(c for c in map(chr, range(32)) if c not in known) or SPACE)
        if any(re.search(f"[{LETTERS}][^{LETTERS}]", piece) for piece in pieces):
            return re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+|[{breaks}]")
        other = f"[^{SPACE}{breaks}{LETTERS}]"
        return re.compile(f"{SPACE}*{other}*[{LETTERS}]+|{SPACE}*{other}+|{SPACE}+|[{breaks}]")

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        """Text of every id; control pieces have none."""
        table = [b""] * self.vocabulary.size
        for piece, (number, _) in self.vocabulary.pieces.items():
            table[number] = piece.replace(SPACE, " ").encode()
        for byte, number in enumerate(self.vocabulary.byte_ids):
            table[number] = bytes([byte])
        return table

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text, best score first, leftmost of ties."""
        parts, pieces = list(text), self.vocabulary.pieces
        while len(parts) > 1:
            scores = [pieces[a + b][1] if a + b in pieces else None for a, b in zip(parts, parts[1:])]
            known = [score for score in scores if score is not None]
            if not known:
                break
            at = scores.index(max(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether two neighbours stay as they are when their text is merged anew."""
        make_room(self.pairs)
        found = self.merged(before + piece) == ([before, piece] if before else [piece])
        self.pairs[before, piece] = found
        return found

    def split(self, word: str) -> list[str]:
        """The pieces of a word, by backtracking from the longest match at each place."""
        known, prefix, most, checked = self.vocabulary.pieces, self.automaton.longest_prefix, self.longest, self.pairs.get
        failed = bytearray(len(word) + 1)
        pieces: list[str] = []
        before, at, length = "", 0, most
        while at < len(word):
            if length == most:
                length = prefix(word[at : at + most]) or 1
            while length:
                piece = word[at : at + length]
                # A single character outside the vocabulary is written as bytes.
                if (piece in known or length == 1) and not failed[at + length]:
                    fits = checked((before, piece))
                    if self.fits(before, piece) if fits is None else fits:
                        break
                length -= 1
            if length:
                pieces.append(piece)
                before, at, length = piece, at + length, most
            else:
                failed[at] = 1
                length = len(pieces.pop())
                at -= length
                length -= 1
                before = pieces[-1] if pieces else ""
        return pieces

    def word_ids(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(word):
            known = self.vocabulary.pieces.get(piece)
            ids.extend([known[0]] if known else [self.vocabulary.byte_ids[b] for b in piece.encode()])
        make_room(self.words)
        found = self.words[word] = array("i", ids).tobytes()
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.empty(0, np.int32)
        known, make = self.words.get, self.word_ids
        words = self.word_pattern.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join([known(word) or make(word) for word in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts in front."""
        text = b"".join(map(self.piece_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_codecs: dict[int, PieceCodec] = {}


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ids (array<int>) and decoded text of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))

    def run(batches):
        vocabulary = shared.value
        codec = _codecs.get(id(vocabulary))
        if codec is None:
            _codecs.clear()
            codec = _codecs[id(vocabulary)] = PieceCodec(vocabulary)
        for block in text_blocks(batches, 1 << 20):
            ids = [codec.encode(text) for text in block.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(map(codec.decode, ids), pa.string()),
                ],
                names=["doc_id", "ids", "decoded"],
            )

    return texts_of(docs).mapInArrow(run, "doc_id bigint, ids array<int>, decoded string")


def digests(encoded: DataFrame) -> DataFrame:
    """Number of ids, and SHA-256 of the comma-joined ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
