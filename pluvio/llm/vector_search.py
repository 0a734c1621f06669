"""Exact top-k search by inner product with two cover trees.

Queries and candidates are both indexed: a node of a tree covers its vectors with
a ball around one of them.  Pairs of nodes are compared from the roots down, and
a pair is dropped when no candidate in its ball can beat the k-th score that
every query in the other ball already has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pluvio.session import stored_table

LEAF = 256
QUERY_BLOCK, CANDIDATE_BLOCK = 2_048, 16_384


@dataclass
class Node:
    """Rows ``start`` to ``end`` of the tree's vectors, all within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """A cover tree over the rows of ``vectors``; ``order`` gives their original places.

    Each level halves the covering radius: centres are picked farthest first until
    every vector is within half the parent's radius, and vectors go to their
    nearest centre.  Equal vectors end in one leaf of radius zero.
    """

    def __init__(self, vectors: np.ndarray, most_children: int = 16):
        self.order = np.arange(len(vectors))
        self._most = most_children
        self.root = self._build(vectors.astype(np.float64), 0, len(vectors))
        self.vectors = vectors[self.order].astype(np.float64)

    def _build(self, vectors: np.ndarray, start: int, end: int) -> Node:
        rows = self.order[start:end]
        own = vectors[rows]
        distance = np.linalg.norm(own - own[0], axis=1)
        radius = float(distance.max())
        node = Node(start, end, own[0], radius)
        if len(rows) <= LEAF or radius == 0:
            return node
        nearest, child, centres = distance, np.zeros(len(rows), int), 1
        while nearest.max() > radius / 2 and centres < self._most:
            further = np.linalg.norm(own - own[nearest.argmax()], axis=1)
            closer = further < nearest
            child[closer], nearest = centres, np.minimum(nearest, further)
            centres += 1
        by_child = np.argsort(child, kind="stable")
        self.order[start:end] = rows[by_child]
        bounds = start + np.searchsorted(child[by_child], np.arange(centres + 1))
        node.children = [self._build(vectors, a, b) for a, b in zip(bounds.tolist(), bounds[1:].tolist()) if b > a]
        return node


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) of each query among ``vectors``, ties to smaller ids.

    Vectors hold whole numbers and a query's own id is no candidate.  Missing
    partners have the smallest integer as score and id.
    """
    none = np.iinfo(np.int64).min
    left, right = CoverTree(queries), CoverTree(vectors)
    own_ids, other_ids = query_ids[left.order], ids[right.order]
    scores = np.full((len(queries), k), none)
    found = np.full((len(queries), k), none)

    def best_possible(q: Node, c: Node) -> float:
        return float(q.centre @ c.centre) + q.radius * float(np.linalg.norm(c.centre)) + c.radius * (float(np.linalg.norm(q.centre)) + q.radius)

    def visit(q: Node, c: Node) -> None:
        # Rounding in the bound must not cost an equal score.
        if best_possible(q, c) * (1 + 1e-9) + 1 < scores[q.start : q.end, -1].min():
            return
        if q.children and (q.end - q.start >= c.end - c.start or not c.children):
            for child in q.children:
                visit(child, c)
        elif c.children:
            for child in sorted(c.children, key=lambda n: -best_possible(q, n)):
                visit(q, child)
        else:
            compare(slice(q.start, q.end), slice(c.start, c.end))

    def compare(q: slice, c: slice) -> None:
        product = np.rint(left.vectors[q] @ right.vectors[c].T).astype(np.int64)
        product[own_ids[q][:, None] == other_ids[c]] = none
        touched = np.flatnonzero((product >= np.maximum(scores[q, -1:], none + 1)).any(axis=1))
        at = touched + q.start
        every = np.concatenate([scores[at], product[touched]], axis=1)
        names = np.concatenate([found[at], np.broadcast_to(other_ids[c], (len(at), c.stop - c.start))], axis=1)
        top = np.lexsort((names, -every.astype(np.float64)), axis=1)[:, :k]
        scores[at], found[at] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)

    visit(left.root, right.root)
    back = np.argsort(left.order)
    return scores[back], found[back]


def _blocks(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` packed into about ``size`` a row: block number, ids and vectors."""
    blocks = max(1, -(-rows.count() // size))
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias(name)).agg(F.collect_list(F.struct("id", "vector")).alias(f"{name}_rows"))
    return packed, blocks


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query: query_id, rank, id and score.

    Both tables have ``id`` (integer) and ``vector`` (array of integers of equal
    length), neither of them null, and each id once.  Scores are exact up to 2^53 on
    either side of zero; beyond that they are rounded.  A candidate with the query's id
    is left out; ties go to the smaller id.  Blocks of queries meet blocks of candidates, each pair in its own task's
    memory, and only k rows of each query leave a pair.
    """
    many, many_blocks = _blocks(candidates, CANDIDATE_BLOCK, "c")
    few, _ = _blocks(queries, QUERY_BLOCK, "q")
    pairs = few.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(many_blocks - 1)))).join(many, "c")

    def unpack(rows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        ids, vectors = rows.values.flatten()
        return ids.to_numpy(), vectors.flatten().to_numpy().reshape(len(ids), -1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_rows, c_rows in zip(batch.column(0), batch.column(1)):
                query_ids, query_vectors = unpack(q_rows)
                scores, ids = search(query_vectors, query_ids, *reversed(unpack(c_rows)), k)
                full = scores > np.iinfo(np.int64).min
                of = np.broadcast_to(query_ids[:, None], scores.shape)
                yield pa.RecordBatch.from_pydict({"query_id": of[full], "id": ids[full], "score": scores[full]})

    best = pairs.select("q_rows", "c_rows").repartition(max(1, many_blocks)).mapInArrow(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
