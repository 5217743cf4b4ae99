"""Texts rearranged so that a language model learns to fill in a missing middle.

A text is cut at two random places into prefix, middle and suffix, and the middle moves to the end.
Cuts fall between units: characters, words or lines.  An indexable skip list finds them: its lowest
lane has one node per unit, every lane above it one node for ``STRIDE`` nodes below, and each node
carries its width in units and in code points.  Going down from the top and adding up the widths of
the nodes passed over leads to the wanted unit and to its place in the text at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What may stay whole when a text is cut; every pattern covers a whole text.  Characters need none.
UNITS = {"characters": None, "words": r"\S+\s*|\s+", "lines": r"[^\n]*\n|[^\n]+"}
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane that one node of the lane above it spans.
STRIDE = 32


class SkipList:
    """Places of units in a text, found by their rank."""

    def __init__(self, widths: np.ndarray) -> None:
        """``widths`` holds the code points of each unit in order."""
        self.lanes = [(np.ones(len(widths), np.int64), widths)]
        while len(self.lanes[-1][0]) > STRIDE:
            starts = np.arange(0, len(self.lanes[-1][0]), STRIDE)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """Code points before the unit number ``rank``, counted from 0; all of them after the last."""
        node = passed = points = 0
        for units, widths in reversed(self.lanes):
            node *= STRIDE
            while node < len(units) and passed + units[node] <= rank:
                passed += int(units[node])
                points += int(widths[node])
                node += 1
        return points


def _widths(text: str, pattern: str | None) -> np.ndarray:
    if pattern is None:
        return np.ones(len(text), np.int64)
    return np.fromiter((len(unit) for unit in re.findall(pattern, text)), np.int64)


def rearrange(text: str, first: int, second: int, plain: bool, suffix_first: bool, unit: str) -> tuple:
    """Units, form, prefix and middle length in code points, and the rearranged text."""
    widths = _widths(text, UNITS[unit])
    n = len(widths)
    if plain or not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    units = SkipList(widths)
    start, stop = (units.offset(rank) for rank in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:start], MIDDLE + text[start:stop], SUFFIX + text[stop:]
    parts = (suffix, prefix, middle) if suffix_first else (prefix, suffix, middle)
    return n, "spm" if suffix_first else "psm", start, stop - start, "".join(parts)


def fill_in_middle(
    text: Column, key: Column, seed: int = 1, unit: str = "characters", share: int = 90, suffix_first: int = 20
) -> Column:
    """``text`` rearranged, as a struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), each part after
    its marker, or ``plain`` for an unchanged text with NULL lengths.  ``share`` percent of the texts
    are rearranged, ``suffix_first`` percent of them as ``spm``.  Empty texts and texts that hold a
    marker themselves stay plain; NULL counts as empty.  ``n`` counts units.

    Cuts and form depend on ``seed`` and ``key`` only, so a rerun gives the same texts.  Rows that
    share a key are cut alike for their length, and a NULL key counts as an empty string.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {list(UNITS)}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]

    @F.pandas_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearranged(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, *drawn in batches:
            rows = [
                rearrange(text, h1, h2, h3 % 100 >= share, h4 % 100 < suffix_first, unit)
                for text, h1, h2, h3, h4 in zip(texts, *drawn, strict=True)
            ]
            frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return rearranged(F.coalesce(text, F.lit("")), *numbers)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from; NULL gives NULL."""

    def after(marker: str, part: Column) -> Column:
        return F.substring_index(part, marker, -1)

    middle = after(MIDDLE, output)
    rest = F.substring_index(output, MIDDLE, 1)
    psm = F.concat(after(PREFIX, F.substring_index(rest, SUFFIX, 1)), middle, after(SUFFIX, rest))
    spm = F.concat(after(PREFIX, rest), middle, after(SUFFIX, F.substring_index(rest, PREFIX, 1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
