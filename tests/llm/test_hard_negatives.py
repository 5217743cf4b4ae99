"""Hard negatives against a search through all rows, and the tree's searches on their own."""

from __future__ import annotations

import numpy as np
import pytest

from beamtable.llm import hard_negatives
from beamtable.llm.cover_tree import CoverTree, to_matrix

SCHEMA = "vec_id bigint, embedding array<float>, label int, tree string"


def every_pair(rows, step):
    """The definition, one anchor after another over all rows."""
    whole = {i: (label, np.floor(256 * np.array(vector, float)).astype(int)) for i, vector, label in rows}
    found = set()
    for anchor in (i for i in whole if i % step == 0):
        label, vector = whole[anchor]
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:3]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("tree_rows", [4096, 90])
def test_equals_a_search_through_all_rows(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", tree_rows // 10)
    source = np.random.default_rng(4)
    centres = source.normal(size=(4, 6))
    rows = []
    for i in range(600):
        label = int(source.integers(4))
        vector = centres[label] * 0.5 + centres[0] * 0.5 + source.normal(size=6) * 0.2
        rows.append((i, [float(np.float32(x)) for x in vector], label))
    rows += [(i, rows[3][1], i % 3) for i in range(600, 900)]  # many copies of one vector
    rows += [(i, [0.0] * 6, 1) for i in range(900, 905)]
    nan, inf = float("nan"), float("inf")
    odd = [(950, None, 1), (1000, [1.0] * 6, None), (None, [1.0] * 6, 1), (1050, [1.0, None] * 3, 1), (1100, [nan] * 6, 1), (1150, [inf] * 6, 1)]
    table = [(*row, "extra") for row in rows + odd + rows[:40]]  # with repeated rows
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(table, SCHEMA), lambda i: i % 50 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == every_pair(rows, 50)
    assert found


def test_no_rows_and_rows_of_one_label(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, lambda i: i % 50 == 0).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, None) for i in range(60)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(same, lambda i: i % 50 == 0).collect() == []


def test_windows_hold_the_best_scores_within_them():
    source = np.random.default_rng(9)
    vectors = source.integers(-300, 300, size=(3000, 5))
    ids, labels = np.arange(3000), source.integers(0, 3, 3000)
    tree = CoverTree.loads(CoverTree.build(ids, labels, vectors).dumps())
    for query in source.integers(-300, 300, size=(40, 5)):
        scores = vectors @ query
        low, high = sorted(source.integers(scores.min(), scores.max(), 2).tolist())
        fits = [(int(s), int(i)) for s, i, label in zip(scores, ids, labels) if low <= s <= high and label == 1]
        expected = sorted(fits, key=lambda row: (-row[0], row[1]))[:4]
        assert tree.query(query).best(4, tree.labels == 1, low, high) == expected


def test_shorter_vectors_are_filled_with_zeros():
    assert to_matrix([[1, 2, 3], [4]]).tolist() == [[1, 2, 3], [4, 0, 0]]
