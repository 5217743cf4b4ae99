"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

A document's fingerprint has a bit set where over half of the hashes of its word shingles have it
set; documents whose fingerprints differ in at most ``radius`` bits are linked.  Candidates come
from splitting the fingerprint into ``radius + 2`` blocks: two linked fingerprints agree on two of
them at least, so every pair of blocks serves as a key once.  Within a key, fingerprints are laid
out as 64 bit planes and compared with those 1, 2, 3, ... rows on: one pass of bitwise adders
updates the distances of 64 pairs per machine word and stops once all exceed the radius.

Equal fingerprints are one node from the start, and a key hands on a star per connected group
instead of its pairs, so large groups of copies never turn into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamtable.llm.checkpoints import checkpoint
from beamtable.llm.components import connected_components
from beamtable.llm.text import row_hash

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints of one key that a task compares together; larger keys are cut into tiles.
TILE = 8192
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ONE = np.uint64(1)


def text_fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number; 0 without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(tokens)) - 1
    spans = zip(starts[: len(tokens) - width].tolist(), ends[width:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of ``text`` as a signed 64-bit number; A-Z count as a-z, NULL as empty."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((text_fingerprint(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Fingerprints as 64 rows of bits, 64 fingerprints to a word, the first in the lowest bit."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    words = -(-len(values) // 64)
    lanes = np.zeros((64, words * 64), np.uint8)
    lanes[:, : len(values)] = bits.T
    return np.packbits(lanes, axis=1, bitorder="little").view("<u8").astype(np.uint64)


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Planes in which every lane holds the fingerprint that stands ``by`` rows on."""
    whole, part = divmod(by, 64)
    moved = np.zeros_like(planes)
    moved[..., : planes.shape[-1] - whole] = planes[..., whole:]
    if part:
        up = np.zeros_like(planes)
        up[..., :-1] = moved[..., 1:]
        moved = (moved >> np.uint64(part)) | (up << np.uint64(64 - part))
    return moved


def within_radius(planes: np.ndarray, by: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Bits of ``wanted`` whose lane differs in at most ``radius`` bits from the one ``by`` rows on.

    Distances are counted in ``radius.bit_length()`` planes that start so high that the first
    difference beyond the radius carries out of the top plane.
    """
    other = _shifted(planes, by)
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counter = [np.full(wanted.shape, _ALL if start >> k & 1 else 0, np.uint64) for k in range(width)]
    near = wanted.copy()
    for at in range(64):
        carry = planes[at] ^ other[at]
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        near &= ~carry
        if at % 8 == 7 and not near.any():
            break
    return near


def _stars(keys: np.ndarray, values: np.ndarray, nodes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each key; rows are sorted by key."""
    root = np.arange(len(keys))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    size, place = np.repeat(sizes, sizes), np.arange(len(keys)) - np.repeat(first, sizes)

    packed, planes, by = np.arange(len(keys)), None, 1
    while True:
        if by % 16 == 0:  # a key whose rows are all connected has nothing left to find
            whole = np.logical_and.reduceat(root == np.repeat(first, sizes), first)
            size[np.repeat(whole, sizes)] = 0
        open_keys = size[packed] > by
        if planes is None or open_keys.sum() * 2 < len(packed):  # lay out anew the keys that have pairs left
            packed = packed[open_keys]
            planes = bit_planes(values[packed])
        left = np.flatnonzero(place[packed] + by < size[packed])
        if not len(left):
            break
        mask = np.zeros(planes.shape[1] * 64, np.uint8)
        mask[left] = 1
        wanted = np.packbits(mask, bitorder="little").view("<u8").astype(np.uint64)
        near = within_radius(planes, by, wanted, radius)
        hits = np.flatnonzero(np.unpackbits(near.astype("<u8").view(np.uint8), bitorder="little"))
        a, b = packed[hits], packed[hits + by]
        new = root[a] != root[b]
        for x, y in zip(a[new].tolist(), b[new].tolist(), strict=True):
            while root[x] != x:
                root[x] = x = root[root[x]]
            while root[y] != y:
                root[y] = y = root[root[y]]
            root[max(x, y)] = min(x, y)
        if new.any():
            while (root[root] != root).any():
                root = root[root]
        by += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return nodes[linked], nodes[root[linked]]


def _compare(radius: int):
    """Links among rows (key, fingerprint, node) that arrive sorted by key, several keys at a time."""
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns, strict=True)]
            ready = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if ready:  # the last key may go on in the next batch
                yield links(*[h[:ready] for h in held])
                held = [h[ready:] for h in held]
        if len(held[0]):
            yield links(*held)

    def links(keys: np.ndarray, values: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        src, dst = _stars(keys, values.view(np.uint64), nodes, radius)
        return pa.record_batch([pa.array(src), pa.array(dst)], schema=schema)

    return run


def link_fingerprints(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``src``, ``dst``) that connect fingerprints within ``radius`` bits of each other.

    ``nodes`` has distinct ``fingerprint`` values and a ``node`` number each.  Connected groups
    come out whole, though not every pair in them as a link.
    """
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(1 << b for b in range(edges[k], edges[k + 1])) for k in range(blocks)]
    pairs = [(m := masks[a] | masks[b]) - (1 << 64 if m >> 63 else 0) for a, b in combinations(range(blocks), 2)]
    keyed = nodes.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in pairs])).alias("pair", "part"),
        "fingerprint", "node",
    ).withColumn("key", F.xxhash64("pair", "part"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / F.lit(TILE)).cast("int")
    shared = keyed.join(sizes, "key").withColumn("tiles", tiles)
    # A key of several tiles is compared once per pair of tiles; every tile meets every other.
    own = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    shared = shared.withColumn("tile", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    group = F.when(F.col("tiles") == 1, F.col("key")).otherwise(
        F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other"))
    )
    dealt = shared.select(group.alias("key"), "fingerprint", "node").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(_compare(radius), "src long, dst long").distinct()


def _fingerprint_groups(prints: DataFrame, radius: int) -> DataFrame:
    """``fingerprint`` and ``group``, the smallest fingerprint linked to it, for all of ``prints``."""
    nodes = checkpoint(prints.select("fingerprint").distinct().withColumn("node", F.col("fingerprint")))
    groups = connected_components(link_fingerprints(nodes, radius))
    return nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("group"))


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key reachable over links of at most ``radius`` differing bits,
    the document's own included.  Texts without words have fingerprint 0 and link like any other.
    Documents with a NULL key are compared too; a group in which no document has a key has a NULL
    ``component_id``.
    """
    prints = checkpoint(docs.select(F.col(key).cast("bigint").alias("__key"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    least = prints.groupBy("fingerprint").agg(F.min("__key").alias("__least"))
    groups = checkpoint(_fingerprint_groups(prints, radius).join(least, "fingerprint"))
    named = groups.groupBy("group").agg(F.min("__least").alias("component_id"))
    named = groups.join(named, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("__key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """One document of each group that :func:`near_duplicates` finds, the one with the smallest key.

    A row that is there several times stays once.  Documents with a NULL key stay only where no
    document of their group has a key, so no group loses its text.  Different texts under one key
    are different documents.
    """
    row = row_hash(*docs.columns)
    prints = checkpoint(docs.select(F.col(key).alias("__key"), row.alias("__kept"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    first = F.min(F.struct(F.col("__key").isNull().alias("none"), "__key", "__kept")).alias("first")
    firsts = prints.groupBy("fingerprint").agg(first)
    groups = _fingerprint_groups(prints, radius).join(firsts, "fingerprint")
    kept = groups.groupBy("group").agg(F.min("first").alias("first")).select("first.__kept")
    rows = docs.withColumn("__row", row)
    return rows.join(kept, F.col("__row") == F.col("__kept"), "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
