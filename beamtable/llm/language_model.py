"""Stupid-backoff scores of documents, computed from counts of words and word pairs.

A word after another one scores the share of the first word's occurrences that the second follows.  A
pair found nowhere else falls back to ``BACKOFF`` times the word's share of all words.  A document's own
words are left out of all counts it is scored with: otherwise every pair would have been seen, and
random words would look certain.

Documents are dealt into groups of bounded size.  A group sends each of its distinct words and pairs once,
as a 64-bit hash with a count, to the task that adds up this range of hashes over all groups.  The totals
come back in the order they were asked for, so they travel without their hashes.  No table has to fit one
machine, and a frequent pair costs one number per group, not one row per document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
#: What a word counts that no other document has.
UNSEEN_WORD = 0.5
#: Bytes of text scored together in one task; larger groups repeat fewer counts but need more memory.
GROUP_BYTES = 16 << 20
#: Words whose pairs are looked up at a time; a longer text is looked up as a whole.
BLOCK_WORDS = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _Grams:
    """The words of some texts in order, and the sorted hashes of their distinct words and pairs.

    Only the words are held for all texts at once.  Pairs are hashed again where they are needed, for a
    few texts at a time, since several numbers for every word would outweigh the texts themselves.
    """

    def __init__(self, texts: pa.ChunkedArray):
        places: defaultdict[bytes, int] = defaultdict(count().__next__)
        found = [np.zeros(0, np.int32)]
        for text in texts:
            words = (text.as_py() or "").encode().split()  # at ASCII white space
            found.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
        self.sizes = np.array([len(words) for words in found[1:]], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.word = np.concatenate(found)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))

    def blocks(self) -> Iterator[tuple[int, int]]:
        """First and last text (exclusive) of runs of whole texts with about ``BLOCK_WORDS`` words."""
        first = 0
        while first < len(self.sizes):
            start = self.ends[first] - self.sizes[first]
            last = max(int(np.searchsorted(self.ends, start + BLOCK_WORDS, "right")), first + 1)
            yield first, last
            first = last

    def block(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text and word at each position of some texts, the positions that follow another word, and their pairs."""
        doc = np.repeat(np.arange(last - first), self.sizes[first:last])
        word = self.word[self.ends[first] - self.sizes[first] : self.ends[last - 1]]
        later = np.flatnonzero(doc[1:] == doc[:-1]) + 1
        return doc, word, later, self.hashes[word[later - 1]] * _MIX + self.hashes[word[later]]

    def pairs(self) -> np.ndarray:
        """The hashes of all pairs, sorted."""
        found = np.empty(len(self.word) - np.count_nonzero(self.sizes), np.uint64)
        end = 0
        for first, last in self.blocks():
            pairs = self.block(first, last)[3]
            found[end : end + len(pairs)] = pairs
            end += len(pairs)
        found.sort()
        return found

    def asked(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each distinct pair and word in ascending order, and how often it occurs.

        All words together count under the hash 0.
        """
        pairs = self.pairs()
        starts = _run_starts(pairs)
        keys = np.concatenate([pairs[starts], self.hashes, np.zeros(1, np.uint64)])
        together = np.diff(starts, append=len(pairs))
        del pairs, starts
        counts = np.concatenate([together, np.bincount(self.word, minlength=len(self.hashes)), [len(self.word)]])
        order = np.argsort(keys)
        return keys[order], counts[order]

    def log_scores(self, totals: np.ndarray) -> np.ndarray:
        """The score of every text, from the totals of all hashes in the order of ``asked``."""
        pairs = self.pairs()
        keys = np.concatenate([pairs[_run_starts(pairs)], self.hashes, np.zeros(1, np.uint64)])
        del pairs
        keys.sort()
        word_totals, all_words = totals[np.searchsorted(keys, self.hashes)], totals[0]
        scores = np.zeros(len(self.sizes))
        for first, last in self.blocks():
            doc, word, later, pair = self.block(first, last)
            elsewhere = word_totals[word] - _own(doc, word)
            others = np.maximum(all_words - self.sizes[first:last], 1)[doc]
            parts = np.log(np.maximum(elsewhere, UNSEEN_WORD) * BACKOFF) - np.log(others)
            at = np.searchsorted(keys, pair)
            together = totals[at] - _own(doc[later], at)
            seen = together > 0
            at = later[seen]
            parts[at] = np.log(together[seen]) - np.log(elsewhere[at - 1])
            scores[first:last] = np.bincount(doc, parts, last - first)
        return scores


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value begins in sorted ``values``."""
    return np.flatnonzero(np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]))


def _own(doc: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """How often each position's word or pair occurs in its own text."""
    _, at, n = np.unique((doc << 40) + gram, return_inverse=True, return_counts=True)
    return n[at]


def _add_up(asked: pa.Table) -> pa.Table:
    """Replace each count by the sum over all groups of documents that have its key."""
    keys, counts = (asked[name].combine_chunks() for name in ("__keys", "__counts"))
    _, at = np.unique(keys.flatten().to_numpy(), return_inverse=True)
    sums = np.bincount(at, counts.flatten().to_numpy()).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(keys.value_lengths().to_numpy())])
    totals = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sums[at]))
    return pa.table({"__group": asked["__group"], "__range": asked["__range"], "__totals": totals})


def score_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``log_score`` and ``mean_log_score`` of every document.

    Scores are natural logarithms, summed over a text's words and divided by their number.  Texts
    without words have 0 words and NULL scores.  Every row is a document of its own, whether its key is
    missing or repeated; a repeated text is ordinary for the corpus, since its copies count.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    dealt = docs.select(
        F.pmod(F.xxhash64(key, text), F.lit(groups)).alias("__group"), F.col(key).alias("__key"), F.col(text).alias("__text")
    )
    # As many ranges of hashes as groups, so that both kinds of tasks stay equally large.
    bounds = np.array([(i << 64) // groups for i in range(1, groups)], np.uint64)

    def ask(group: pa.Table) -> pa.Table:
        keys, counts = _Grams(group["__text"]).asked()
        offsets = pa.array(np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]), pa.int32())
        return pa.table({
            "__group": pa.array([group["__group"][0].as_py()] * groups, pa.int64()),
            "__range": pa.array(range(groups), pa.int64()),
            "__keys": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
            "__counts": pa.ListArray.from_arrays(offsets, pa.array(counts)),
        })

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        grams = _Grams(group["__text"])
        totals = answers.sort_by("__range")["__totals"].combine_chunks().flatten().to_numpy()
        log_score = pa.array(grams.log_scores(totals), mask=grams.sizes == 0)
        return pa.table({"__key": group["__key"], "n_words": pa.array(grams.sizes), "log_score": log_score})

    asked = dealt.groupBy("__group").applyInArrow(ask, "__group long, __range long, __keys array<long>, __counts array<long>")
    answers = asked.groupBy("__range").applyInArrow(_add_up, "__group long, __range long, __totals array<long>")
    schema = dealt.select("__key", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast("double").alias("log_score")).schema
    scored = dealt.groupBy("__group").cogroup(answers.groupBy("__group")).applyInArrow(score, schema)
    return scored.select(
        F.col("__key").alias(key), "n_words", "log_score", (F.col("log_score") / F.col("n_words")).alias("mean_log_score")
    )
