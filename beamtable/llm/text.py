"""Column expressions over texts shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: what separates words.  Any other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"

# Running totals are folded in blocks of this many elements, so that appending to an
# array never copies more than one block.
_BLOCK = 512


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for an empty text."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words in ``text``; NULL counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def row_hash(*columns: str) -> Column:
    """A 64-bit hash of the values of a row, never NULL; it tells which of them are NULL."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _fold_totals(values: Column) -> Column:
    return F.aggregate(
        values,
        F.array().cast("array<bigint>"),
        lambda done, x: F.array_append(done, F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + x),
    )


def block_totals(values: Column) -> Column:
    """Running totals of an array of numbers, restarting in every block of elements."""
    blocks = F.ceil(F.size(values) / F.lit(_BLOCK)).cast("int")
    return F.when(F.size(values) <= 0, F.array().cast("array<array<bigint>>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0))),
            lambda b: _fold_totals(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))),
        )
    )


def join_totals(blocks: Column) -> Column:
    """Running totals over all elements, from the result of :func:`block_totals`."""
    before = _fold_totals(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1)))
    shifts = F.arrays_zip(blocks.alias("block"), F.concat(F.array(F.lit(0).cast("bigint")), before).alias("before"))
    return F.flatten(
        F.transform(
            F.filter(shifts, lambda s: s["block"].isNotNull()),
            lambda s: F.transform(s["block"], lambda x: x + s["before"]),
        )
    )
