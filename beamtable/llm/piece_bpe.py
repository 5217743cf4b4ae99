"""Encoding and decoding with a sentencepiece BPE vocabulary by a table of last tokens.

The encoding of every prefix of a text ends in one certain token.  An automaton finds the vocabulary's
strings that end at a position; the one that fits the last token of the prefix before it is the last
token there, so a single pass over the text fills the table and the ids are read off it backwards.
Two tokens fit when merging their joined characters leaves exactly these two, which is found once per
pair.  No merge queue is kept, and time grows with a text's length only, however long a word is.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
#: Encoded words, and pairs of tokens known to fit or not, that a worker remembers at most before it
#: starts afresh; longer words are encoded anew each time.
REMEMBERED_WORDS, REMEMBERED_PAIRS, REMEMBERED_LENGTH = 300_000, 400_000, 40
_SPACE = "▁"  # stands for a space inside the model
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
#: What the library writes for an id that stands for no text.
_UNKNOWN = " ⁇ ".encode()

# The library writes one replacement character for each byte that is part of no character.
codecs.register_error("beamtable-each-byte", lambda error: ("�", error.start + 1))


class PieceCodec:
    """Encodes texts to little-endian 32-bit ids and decodes them, as the sentencepiece library does."""

    def __init__(self, model: bytes) -> None:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        special = {i for i in range(len(pieces)) if library.is_control(i) or library.is_unknown(i)}
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(len(pieces)) if library.is_byte(i)}
        self.unknown = np.array([library.unk_id()], "<i4").tobytes()
        text_ids = [i for i in range(len(pieces)) if i not in special and not library.is_byte(i)]
        self.ids = {pieces[i]: np.array([i], "<i4").tobytes() for i in text_ids}
        by_score = sorted(text_ids, key=lambda i: -library.get_score(i))
        self.ranks = {pieces[i]: rank for rank, i in enumerate(by_score)}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        automaton = ahocorasick.Automaton()
        for piece in self.ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        self.matches = automaton.iter
        self.crosses_words = any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in self.ids)

        self.texts = [piece.replace(_SPACE, " ").encode() for piece in pieces]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        for i in special:
            self.texts[i] = _UNKNOWN if library.is_unknown(i) else b""
        self.special, self.byte_ids = special, set(self.bytes.values())
        self.known: dict[str, bytes] = {}
        self.fitting: dict[str, dict[str, bool]] = {}
        self.pairs = 0

    def merge(self, text: str) -> list[str]:
        """Tokens of a short string by definition: the best merge first, the leftmost among equals."""
        parts, never = list(text), len(self.ranks)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
            if (best := min(ranks)) == never:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: str, token: str) -> bool:
        """Whether ``token`` can follow ``before`` (or begin a word, if that is empty) in an encoding."""
        known = self.fitting.setdefault(before, {})
        if (answer := known.get(token)) is None:
            answer = known[token] = self.merge(before + token) == ([before, token] if before else [token])
            self.pairs += 1
        return answer

    def last_tokens(self, word: str) -> list[str]:
        """The last token of the encoding of every prefix of ``word``."""
        if not self.characters.issuperset(word):
            return self.last_tokens_around_gaps(word)
        last, fitting = [""] * len(word), self.fitting
        for end, token in self.matches(word):
            if not last[end]:
                start = end - len(token)
                before = last[start] if start >= 0 else ""
                try:
                    fits = fitting[before][token]
                except KeyError:
                    fits = self.fits(before, token)
                if fits:
                    last[end] = token
        return last

    def last_tokens_around_gaps(self, word: str) -> list[str]:
        """As :meth:`last_tokens`, where a character outside the vocabulary is a token of its own."""
        last = ["" if character in self.characters else character for character in word]
        for end, token in self.matches(word):
            start = end - len(token)
            if not last[end] and self.fits(last[start] if start >= 0 else "", token):
                last[end] = token
        return last

    def encode_word(self, word: str) -> bytes:
        last, ids, found, end = self.last_tokens(word), self.ids, [], len(word)
        while end:
            token = last[end - 1]
            end -= len(token)
            found.append(ids[token] if token in ids else self.spell(token))
        found.reverse()
        return b"".join(found)

    def spell(self, character: str) -> bytes:
        """Ids of a character that the vocabulary lacks: its bytes, or the unknown id."""
        if not self.bytes:
            return self.unknown
        return np.array([self.bytes[b] for b in character.encode()], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text without begin or end ids."""
        if not text:
            return b""
        text = _SPACE + text.replace(" ", _SPACE)
        words = [text] if self.crosses_words else _WORD.findall(text)
        known, ids = self.known, []
        for word in words:
            found = known.get(word)
            if found is None:
                found = self.encode_word(word)
                if len(word) <= REMEMBERED_LENGTH:
                    known[word] = found
            ids.append(found)
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if self.pairs > REMEMBERED_PAIRS:
            self.fitting.clear()
            self.pairs = 0
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the space that encoding puts before it."""
        numbers = np.frombuffer(ids, "<i4").tolist()
        text = b"".join(map(self.texts.__getitem__, numbers)).decode("utf-8", "beamtable-each-byte")
        first = next((i for i in numbers if self.texts[i]), None)
        added = text.startswith(" ") and first not in self.byte_ids and first not in self.special
        return text[1:] if added else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _read_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _id_lists(packed: list[bytes]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in packed], dtype="int64")])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode(text: Column, model_path: str | None = None) -> Column:
    """Ids of ``text`` as an array of integers, without begin or end ids; NULL counts as empty.

    Strings that look like special tokens are ordinary text.  ``model_path`` names a sentencepiece BPE
    model that leaves its texts as they are, by default ``MODEL_FILE`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  The driver reads it and sends it to the tasks.
    """
    model = _read_model(model_path)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            yield _id_lists([codec.encode(text.as_py()) for text in texts])

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, model_path: str | None = None) -> Column:
    """The text that an array of ids stands for; NULL gives an empty text.

    Bytes that make up no character become replacement characters, ids of special tokens nothing.
    """
    model = _read_model(model_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for lists in batches:
            yield pa.array([codec.decode(np.array(row.as_py(), "<i4").tobytes()) for row in lists], pa.string())

    return decoded(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, model_path: str | None = None) -> Column:
    """``ids`` as from :func:`encode` and ``decoded`` as from :func:`decode` of them, in one pass."""
    model = _read_model(model_path)

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        for texts in batches:
            packed = [codec.encode(text.as_py()) for text in texts]
            decoded = pa.array([codec.decode(ids) for ids in packed], pa.string())
            yield pa.StructArray.from_arrays([_id_lists(packed), decoded], names=["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))
