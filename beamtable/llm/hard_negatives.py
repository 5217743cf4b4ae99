"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Rows are dealt into trees of bounded size (see ``cover_tree``), built once and kept in the checkpoint
folder.  Every block of anchors meets every tree in a group of its own, which returns a few rows per
anchor; the best of them over all trees are the result.  The first round finds each anchor's
positives, the second its negatives within the window that each positive's score sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamtable.llm.checkpoints import checkpoint
from beamtable.llm.cover_tree import CoverTree, to_matrix

#: Rows per tree and anchors per block, on average.
TREE_ROWS, BLOCK_ANCHORS = 4096, 2048
#: Vectors are rounded down to whole multiples of 1 / SCALE, so that scores are exact on every machine.
SCALE = 256


def usable_rows(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and integer ``vector`` of the rows that can take part, one per id."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & real).select(
        F.col(key).cast("bigint").alias("id"), F.struct(F.col(label).cast("bigint").alias("label"), whole.alias("vector")).alias("row")
    )
    return usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def _build_tree(rows: pd.DataFrame) -> pd.DataFrame:
    built = CoverTree.build(rows["id"].to_numpy(), rows["label"].to_numpy(), to_matrix(rows["vector"]))
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "data": [built.dumps()]})


def _groups(count: int, size: int) -> int:
    return max(1, -(-count // size))


def _positives(wanted: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(trees: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for tree in map(CoverTree.loads, trees["data"]):
            for anchor, label, vector in zip(anchors["id"], anchors["label"], anchors["vector"]):
                allowed = (tree.labels == label) & (tree.ids != anchor)
                best = tree.query(np.asarray(vector, np.int64)).best(wanted, allowed)
                found += [(anchor, identity, score) for score, identity in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(wanted: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(trees: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        for tree in map(CoverTree.loads, trees["data"]):
            for anchor, label, vector, scores in zip(
                anchors["id"], anchors["label"], anchors["vector"], anchors["positive_scores"]
            ):
                query, others = tree.query(np.asarray(vector, np.int64)), tree.labels != label
                for positive in map(int, set(scores)):
                    window = -(-low * positive // 100), high * positive // 100
                    if window[0] <= window[1]:
                        best = query.best(wanted, others, *window)
                        found += [(anchor, positive, identity, score) for score, identity in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_score", "negative_id", "negative_score"])

    return search


def _best(found: DataFrame, group: list[str], score: str, identity: str, wanted: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), identity)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Callable[[Column], Column], key: str = "vec_id", vector: str = "embedding",
    label: str = "label", positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    ``is_anchor`` tells from a row's id whether it is an anchor.  A score is the inner product of the
    rounded vectors.  An anchor's positives are the ``positives`` best other rows of its label; each
    one's negatives are the ``negatives`` best rows of other labels that score from ``low_percent`` to
    ``high_percent`` percent of it.  Ties go to the smaller id.  Anchors without positives or negatives
    have no row.

    Rows take no part that lack an id, a label or a vector, or have a missing or infinite component.
    Of rows that share an id, the one with the smallest label counts, then the smallest vector.  A
    shorter vector is filled up with zeros.
    """
    usable = checkpoint(usable_rows(rows, key, vector, label))
    n_trees = _groups(usable.count(), TREE_ROWS)
    dealt = usable.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(n_trees)).cast("int"))
    trees = checkpoint(dealt.groupBy("tree").applyInPandas(_build_tree, "tree int, data binary"))
    anchors = usable.where(is_anchor(F.col("id")))
    n_blocks = _groups(anchors.count(), BLOCK_ANCHORS)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))

    def search(queries: DataFrame, function, schema: str) -> DataFrame:
        """``function`` applied to every tree with every block of anchors."""
        left = trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        right = queries.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))
        return left.groupBy("tree", "block").cogroup(right.groupBy("tree", "block")).applyInPandas(function, schema)

    near = search(anchors, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = checkpoint(_best(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("positive_scores"))
    far = search(
        anchors.join(windows, "id"), _negatives(negatives, low_percent, high_percent),
        "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    far = _best(far, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
