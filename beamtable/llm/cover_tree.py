"""A cover tree over integer vectors that finds the largest inner products within a window exactly.

Vectors get one more coordinate that brings them all to the same length, which makes the largest
inner product the nearest neighbour on a sphere.  Each node stands for the vectors within a covering
radius of its centre, and radii shrink from level to level.  A radius bounds the inner products in
its node from both sides, so a search goes down the most promising nodes first, skips those outside
the window and computes the vectors of the leaves it reaches exactly.
"""

from __future__ import annotations

import io

import numpy as np

#: Vectors that a node holds without being split, and nodes that one is split into at most; centres
#: beyond that come on the next level.
LEAF, CHILDREN = 128, 32
#: Covering radius of a level as a part of the one above it.
SHRINK = 0.5


def to_matrix(rows) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled up with zeros."""
    rows = [np.asarray(row, np.int64) for row in rows]
    width = max((len(row) for row in rows), default=0)
    if all(len(row) == width for row in rows):
        return np.array(rows, np.int64).reshape(len(rows), width)
    return np.stack([np.pad(row, (0, width - len(row))) for row in rows])


class CoverTree:
    """``ids``, ``labels`` and ``vectors`` in leaf order, and per node its centre, radius, children and leaf rows."""

    _PARTS = ("ids", "labels", "vectors", "length", "centres", "radii", "child", "children", "start", "stop")

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        tree = cls()
        points = vectors.astype(np.float64)
        squares = np.einsum("ij,ij->i", points, points)
        tree.length = np.sqrt(squares.max(initial=0.0))
        points = np.column_stack([points, np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))])
        order, nodes = [], []
        waiting = [(np.arange(len(ids)), 0)] if len(ids) else []
        placed = 0
        for members, centre in waiting:  # grows while it runs: nodes come level by level
            away = np.linalg.norm(points[members] - points[centre], axis=1)
            radius = away.max()
            if len(members) <= LEAF or radius == 0:
                nodes.append((centre, radius, 0, 0, placed, placed + len(members)))
                order.append(members)
                placed += len(members)
                continue
            centres, owner = [centre], np.zeros(len(members), np.int64)
            while len(centres) < CHILDREN and away.max() > radius * SHRINK:
                centres.append(members[away.argmax()])
                distance = np.linalg.norm(points[members] - points[centres[-1]], axis=1)
                nearer = distance < away
                away[nearer], owner[nearer] = distance[nearer], len(centres) - 1
            nodes.append((centre, radius, len(waiting), len(centres), 0, 0))
            waiting += [(members[owner == i], c) for i, c in enumerate(centres)]
        columns = np.array(nodes, np.float64).reshape(-1, 6).T
        tree.centres, tree.radii = points[columns[0].astype(np.int64)], columns[1]
        tree.child, tree.children, tree.start, tree.stop = columns[2:].astype(np.int64)
        rows = np.concatenate(order) if order else np.zeros(0, np.int64)
        tree.ids, tree.labels, tree.vectors = ids[rows], labels[rows], vectors[rows]
        tree.points = tree.vectors.astype(np.float64)
        return tree

    def dumps(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **{name: getattr(self, name) for name in self._PARTS})
        return out.getvalue()

    @classmethod
    def loads(cls, data: bytes) -> CoverTree:
        tree, parts = cls(), np.load(io.BytesIO(data))
        for name in cls._PARTS:
            setattr(tree, name, parts[name])
        tree.points = tree.vectors.astype(np.float64)
        return tree

    def query(self, vector: np.ndarray) -> Query:
        return Query(self, vector)


class Query:
    """Searches of one vector in a tree; bounds and exact products are computed once for all of them."""

    def __init__(self, tree: CoverTree, vector: np.ndarray) -> None:
        self.tree = tree
        self.width = min(len(vector), tree.vectors.shape[1])  # what one of both lacks counts as zero
        self.vector = vector[: self.width].astype(np.float64)
        longest = float(np.linalg.norm(self.vector)) * float(tree.length)
        if longest == 0:
            self.upper = self.lower = np.zeros(len(tree.radii))
        else:
            # Angles between the query and the centres, and how far a node's vectors spread around its centre.
            angle = np.arccos(np.clip(tree.centres[:, : self.width] @ self.vector / longest, -1, 1))
            spread = 2 * np.arcsin(np.clip(tree.radii / (2 * tree.length), 0, 1))
            slack = 1e-6 * longest + 1e-6  # beyond rounding errors
            self.upper = longest * np.cos(np.maximum(angle - spread, 0)) + slack
            self.lower = longest * np.cos(np.minimum(angle + spread, np.pi)) - slack
        if longest < 2**53:
            self.rows = tree.points  # products of whole numbers are exact in this range, and much faster
        else:
            self.rows, self.vector = tree.vectors, vector[: self.width]
        self.scores = np.zeros(len(tree.ids), np.int64)
        self.known = np.zeros(len(tree.radii), bool)

    def leaves(self, low: float, high: float) -> np.ndarray:
        """Leaves that may hold scores from ``low`` to ``high``, reached through nodes that may."""
        tree, found = self.tree, []
        level = np.arange(min(1, len(tree.radii)))
        while len(level):
            level = level[(self.upper[level] >= low) & (self.lower[level] <= high)]
            inner = tree.children[level] > 0
            found.append(level[~inner])
            level = _ranges(tree.child[level[inner]], tree.children[level[inner]])
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def best(self, k: int, allowed: np.ndarray, low: int | None = None, high: int | None = None) -> list[tuple[int, int]]:
        """``(score, id)`` of the ``k`` best allowed rows with ``low <= score <= high``; ties go to smaller ids."""
        tree = self.tree
        top = float("inf") if high is None else high
        bottom = -float("inf") if low is None else low
        leaves = self.leaves(bottom, top)
        bounds = np.minimum(self.upper[leaves], top)
        order = np.argsort(-bounds, kind="stable")
        leaves, bounds = leaves[order], bounds[order]
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done, step = 0, 4
        while done < len(leaves) and not (len(scores) == k and bounds[done] < scores[-1]):
            batch = leaves[done : done + step]
            done, step = done + step, step * 2
            new = batch[~self.known[batch]]
            if len(new):
                rows = _ranges(tree.start[new], tree.stop[new] - tree.start[new])
                self.scores[rows] = self.rows[rows, : self.width] @ self.vector
                self.known[new] = True
            rows = _ranges(tree.start[batch], tree.stop[batch] - tree.start[batch])
            least = scores[-1] if len(scores) == k else bottom
            rows = rows[(self.scores[rows] >= max(bottom, least)) & (self.scores[rows] <= top) & allowed[rows]]
            scores, ids = np.append(scores, self.scores[rows]), np.append(ids, tree.ids[rows])
            first = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[first], ids[first]
        return list(zip(scores.tolist(), ids.tolist()))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
