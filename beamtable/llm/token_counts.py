"""Token counts for a sentencepiece BPE vocabulary without encoding most words.

When no piece of the vocabulary holds a space after another character, merges never cross into the
next word, so a text's count is the sum over its words with the spaces before them.  Words that the
vocabulary encodes as one token are found once per model; in texts they are only looked up.  The
library merges the other words, each one once while a worker remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
#: Merged words that a worker remembers at most before it starts afresh.
REMEMBERED_WORDS = 400_000
_SPACE = "▁"  # stands for a space inside the model
_WORD = re.compile(" +[^ ]*")


class WordCounts(dict):
    """Tokens per word, where a word's first space is left out of its key."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(re.search(f"[^{_SPACE}]{_SPACE}", p) for p in pieces):
            raise ValueError("this vocabulary has pieces that go on into the next word")
        alone = [p[1:] for p in pieces if p.startswith(_SPACE) and _SPACE not in p[1:]]
        tokens = self.library.encode(alone, num_threads=1)
        self.single = {word: 1 for word, ids in zip(alone, tokens, strict=True) if len(ids) == 1} | {"": 1}
        super().__init__(self.single)

    def count(self, text: str) -> int:
        """Tokens of a whole text, as the library encodes it without added tokens."""
        if not text:
            return 0
        text = text.replace(_SPACE, " ")
        if "  " in text or text[0] == " ":
            keys = [w[1:] for w in _WORD.findall(" " + text)]
        else:
            keys = text.split(" ")
        missing = [w for w in set(keys) if w not in self]
        if missing:
            self.update(zip(missing, map(len, self.library.encode(missing, num_threads=1)), strict=True))
        total = sum(map(self.__getitem__, keys))
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.update(self.single)
        return total


@lru_cache(maxsize=2)
def _word_counts(model: bytes) -> WordCounts:
    return WordCounts(model)


def token_count(text: Column, model_path: str | None = None) -> Column:
    """Number of tokens in ``text`` without begin, end or other added tokens; NULL counts as empty.

    ``model_path`` names a sentencepiece BPE model; by default ``MODEL_FILE`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  The driver reads it and sends it to the tasks.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = _word_counts(model)
        for texts in batches:
            yield texts.map(counts.count).astype("int64")

    return count(F.coalesce(text, F.lit("")))
