"""Document fingerprints from closed syncmers over words.

Every window of ``WINDOW`` words is looked at by itself: it becomes an anchor when the smallest
hash of its inner runs of ``INNER`` words belongs to the first or the last of them.  That rule
needs no neighbours, so the same passage gives the same anchors wherever it stands, and an edit
disturbs only the anchors that touch it.

Texts are compared by the positions of their anchors: an anchor counts together with the distance
to the next one, and the second, third, ... time it stands in a text as often.  A passage matches
wherever it has moved to, but matches a text that repeats it only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamtable.llm.text import SPACE, block_totals, join_totals

WINDOW = 5
INNER = 2
#: Longer words are cut into pieces, so texts without spaces have anchors too.
PIECE_CHARS = 12


def _piece_hashes(text: Column) -> Column:
    """One hash per word of ``text``; long words count as several."""
    spaced = F.when(
        text.rlike(r"[^\x20\x09-\x0D]{%d}" % (PIECE_CHARS + 1)),
        F.regexp_replace(text, r"([^\x20\x09-\x0D]{%d})" % PIECE_CHARS, "$1 "),
    ).otherwise(text)
    return F.transform(F.filter(F.split(spaced, SPACE), lambda w: w != ""), lambda w: F.xxhash64(w))


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fingerprint several text columns; ``columns`` maps each to the prefix of its results.

    For prefix ``p`` adds ``p_positions``, the index of the first word of every anchor, and
    ``p_anchors``, one hash per anchor in text order, made from its words, the distance to the next
    anchor and, where that has occurred before, how often.  Texts with words in which no window is
    an anchor, as all of fewer than ``WINDOW`` words, have one anchor, the hash of the whole text's
    words; empty and NULL texts have none.  Equal texts have equal anchors.  Existing columns of
    these names are replaced.
    """
    prefixes = list(columns.values())
    df = docs.withColumns({f"__h_{p}": _piece_hashes(F.coalesce(F.col(c), F.lit(""))) for c, p in columns.items()})
    df = df.withColumns({f"__s_{p}": _inner_hashes(f"__h_{p}") for p in prefixes})
    df = df.withColumns({f"{p}_positions": _closed(f"__s_{p}") for p in prefixes})
    df = df.withColumns({f"__a_{p}": _anchors(f"__h_{p}", f"{p}_positions") for p in prefixes})
    df = df.withColumns({f"__r_{p}": _sorted_if_repeated(f"__a_{p}") for p in prefixes})
    df = df.withColumns({f"__b_{p}": _run_blocks(f"__r_{p}") for p in prefixes})
    df = df.withColumns({f"__n_{p}": F.when(F.col(f"__b_{p}").isNotNull(), join_totals(F.col(f"__b_{p}"))) for p in prefixes})
    df = df.withColumns({f"__f_{p}": _run_starts(f"__r_{p}") for p in prefixes})
    df = df.withColumns({f"{p}_anchors": F.coalesce(_numbered(p), F.col(f"__a_{p}")) for p in prefixes})
    return df.drop(*[f"__{part}_{p}" for part in "hsarbnf" for p in prefixes])


def _sorted_if_repeated(anchors: str) -> Column:
    """Anchors with their places, equal ones side by side; NULL if all differ, as in most texts."""
    placed = F.transform(anchors, lambda a, i: F.struct(a.alias("anchor"), i.alias("at")))
    return F.when(F.size(F.array_distinct(anchors)) < F.size(anchors), F.array_sort(placed))


def _new(runs: str, x: Column, i: Column) -> Column:
    """Whether ``x``, element ``i`` of the sorted anchors, differs from the one before it."""
    return (i == 0) | (x["anchor"] != F.get(runs, i - 1)["anchor"])


def _run_blocks(runs: str) -> Column:
    flags = F.transform(runs, lambda x, i: F.when(_new(runs, x, i), 1).otherwise(0).cast("bigint"))
    return F.when(F.col(runs).isNotNull(), block_totals(flags))


def _run_starts(runs: str) -> Column:
    return F.array_compact(F.transform(runs, lambda x, i: F.when(_new(runs, x, i), i)))


def _numbered(prefix: str) -> Column:
    """Anchors in text order, later copies hashed with the number of copies before them."""
    def number(x: Column, i: Column) -> Column:
        copies = i - F.get(f"__f_{prefix}", (F.get(f"__n_{prefix}", i) - 1).cast("int"))
        return F.struct(x["at"].alias("at"), F.when(copies == 0, x["anchor"]).otherwise(F.xxhash64(x["anchor"], copies)).alias("anchor"))

    return F.transform(F.array_sort(F.transform(f"__r_{prefix}", number)), lambda x: x["anchor"])


def _inner_hashes(hashes: str) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, INNER)]))


def _closed(inner: str) -> Column:
    """Start positions of the windows whose smallest inner hash lies at an edge."""
    last = WINDOW - INNER
    starts = F.slice(inner, 1, F.greatest(F.size(inner) - (WINDOW - 1), F.lit(0)))
    marked = F.transform(
        starts,
        lambda h, i: F.when(
            F.least(h, F.get(inner, i + last)) <= F.least(*[F.get(inner, i + k) for k in range(1, last)]), i
        ),
    )
    return F.array_compact(marked)


def _anchors(hashes: str, positions: str) -> Column:
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(F.col(hashes)))).otherwise(F.array().cast("array<bigint>"))

    def anchor(at: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(hashes, at + k) for k in range(WINDOW)], F.get(positions, i + 1) - at)

    return F.when(F.size(positions) > 0, F.transform(positions, anchor)).otherwise(whole)


def fingerprint_text(anchors: Column) -> Column:
    """Anchors as one string of 8 hexadecimal digits each, in text order."""
    return F.array_join(F.transform(anchors, lambda a: F.right(F.lpad(F.hex(a), 16, "0"), F.lit(8))), "")


def likeness(left: Column, right: Column) -> Column:
    """Shared anchors over all anchors of two texts, 0 to 1; two texts without anchors are alike."""
    shared = F.size(F.array_intersect(left, right))
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, 1.0).otherwise(shared / F.greatest(union, F.lit(1)))
