"""Byte-level BPE encoding and decoding with a queue of merges in order of rank.

A text is split into pre-tokens by a pattern, and each one is merged by itself.  Positions of
possible merges wait in one bucket per rank; a hierarchy of bitmaps tells which buckets are in use,
so the next rank is found by a few find-first-set steps however long the pre-token is.  Merges
change neighbours without searching the queue: entries that no longer hold are skipped when their
turn comes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging: contractions, letters, numbers, other signs, white space.
#: Runs are possessive and plain letters come first, which only saves time.
SPLIT_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?(?:[a-zA-Z]++(?!\p{L})|\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"
)
#: Merged pre-tokens, and letters in each of them on average, that a worker remembers at most before
#: it starts afresh.  A million take about 400 MB, for as long as the worker lives.
REMEMBERED_TOKENS, REMEMBERED_LENGTH = 900_000, 44
# Ranks fall into groups of 2**_GROUP; one bitmap marks groups in use, one per group its ranks.
_GROUP = 8
_IN_GROUP = (1 << _GROUP) - 1


class BytePairCodec:
    """Encodes texts to ids packed as little-endian unsigned 32-bit numbers, and decodes them."""

    def __init__(self, rank_file: bytes, remember: int = REMEMBERED_TOKENS) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: the lowest rank merges first, the leftmost among equals."""
        rank_of = self.ranks.get
        if (whole := rank_of(piece)) is not None:
            return [whole]
        n = len(piece)
        ends = list(range(1, n + 1))  # of the token that starts at each position
        before = list(range(-1, n))
        waiting = [rank_of(piece[i : i + 2], -1) for i in range(n)]  # rank of the merge with the next token
        waiting[-1] = -1
        buckets: dict[int, list[int]] = {}
        groups: dict[int, int] = {}
        used_groups = 0
        changed = [i for i in range(n) if waiting[i] >= 0]
        open_merges = len(changed)
        while open_merges:
            for i in changed:
                rank = waiting[i]
                if bucket := buckets.get(rank):
                    heappush(bucket, i)
                else:
                    buckets[rank] = [i]
                    group = rank >> _GROUP
                    groups[group] = groups.get(group, 0) | 1 << (rank & _IN_GROUP)
                    used_groups |= 1 << group
            while True:
                group = (used_groups & -used_groups).bit_length() - 1
                in_use = groups[group]
                lowest = in_use & -in_use
                rank = group << _GROUP | lowest.bit_length() - 1
                bucket = buckets[rank]
                i = heappop(bucket)
                if not bucket:
                    groups[group] = in_use ^ lowest
                    if in_use == lowest:
                        used_groups ^= 1 << group
                if waiting[i] == rank:
                    break
            gone = ends[i]
            end = ends[i] = ends[gone]
            open_merges -= 1 + (waiting[gone] >= 0)
            waiting[gone] = waiting[i] = -1
            changed = []
            before[end] = i
            if end < n and (new := rank_of(piece[i : ends[end]], -1)) >= 0:
                waiting[i] = new
                open_merges += 1
                changed.append(i)
            if (left := before[i]) >= 0:
                new, old = rank_of(piece[left:end], -1), waiting[left]
                if new != old:
                    waiting[left] = new
                    open_merges += (new >= 0) - (old >= 0)
                    if new >= 0:
                        changed.append(left)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : ends[i]]])
            i = ends[i]
        return ids

    def encode(self, text: str) -> bytes:
        known, out = self.known, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = np.array(self.merge(piece.encode()), "<u4").tobytes()
                self.known_chars += len(piece)
                if len(known) >= self.remember or self.known_chars > self.remember * REMEMBERED_LENGTH:
                    known.clear()
                    self.known_chars = len(piece)
                known[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, remember: int = REMEMBERED_TOKENS) -> BytePairCodec:
    return BytePairCodec(rank_file, remember)


def _read_ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(text: Column, rank_path: str | None = None, remember: int = REMEMBERED_TOKENS) -> Column:
    """Token ids of ``text`` as binary, four bytes per id, lowest byte first; NULL counts as empty.

    Strings that look like special tokens are ordinary text.  ``rank_path`` names a file of tokens
    in base64 with their ranks, by default ``RANK_FILE`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.  The driver reads it and sends it to the tasks.  ``remember``
    bounds the merged pre-tokens that each worker keeps; choose few where later steps need the memory.
    """
    ranks = _read_ranks(rank_path)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks, remember)
        for texts in batches:
            yield texts.map(codec.encode)

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, rank_path: str | None = None) -> Column:
    """The bytes that ids from :func:`encode` stand for; NULL gives no bytes."""
    ranks = _read_ranks(rank_path)

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(ranks)
        for packed in batches:
            yield packed.map(codec.decode)

    return decoded(F.coalesce(ids, F.lit(b"")))


def round_trip(text: Column, rank_path: str | None = None) -> Column:
    """``ids`` as from :func:`encode` and ``decoded`` as from :func:`decode` of them, in one pass."""
    ranks = _read_ranks(rank_path)

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks)
        for texts in batches:
            ids = texts.map(codec.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(codec.decode)})

    return both(F.coalesce(text, F.lit("")))
