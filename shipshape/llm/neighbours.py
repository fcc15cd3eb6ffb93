"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree splits the space at hyperplanes halfway between two random vectors of a
bounded sample, which holds a vector once however often the table repeats it. A query
descends all trees with one priority queue: the branch whose hyperplane is least far on
the wrong side comes next, whichever tree it belongs to, until enough sampled vectors
lie in the leaves reached. Every vector of the table that falls into one of these leaves
is then compared exactly.

Tasks search the trees for the queries. These go in blocks of a fixed size to all partitions
of the vectors; a partition returns only its best candidates of each query, so vectors are
never shuffled and the memory of a task doesn't depend on the size of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


#: Sampled vectors to reach for each neighbour asked for, so that small tables are searched well.
LEAST = 600


@dataclass
class Tree:
    """A binary tree: node ``i`` splits at ``normals[i] . x = offsets[i]``.

    ``children`` holds the node on either side, or the complement (``~leaf``) of a leaf.
    """

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector."""
        at = np.full(len(vectors), 0 if len(self.offsets) else ~0)
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.offsets[node]
            at[inner] = self.children[node, side.astype(int)]
        return ~at


def grow(sample: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """A tree whose leaves hold at most ``leaf`` of the distinct vectors, or ones that no plane parts well."""
    normals, offsets, children, sizes = [], [], [], []
    waiting = [(np.arange(len(sample)), None)]
    while waiting:
        rows, above = waiting.pop()
        split = None
        for _ in range(5 if len(rows) > leaf else 0):
            a, b = sample[rng.choice(rows, 2, replace=False)]
            normal = b - a
            offset = normal @ (a + b) / 2
            side = sample[rows] @ normal > offset
            if 0.05 * len(rows) < side.sum() < 0.95 * len(rows):
                split = normal, offset, side
                break
        if split:
            name = len(offsets)
            normals.append(split[0])
            offsets.append(split[1])
            children.append([0, 0])
            waiting += [(rows[~split[2]], (name, 0)), (rows[split[2]], (name, 1))]
        else:
            name = ~len(sizes)
            sizes.append(len(rows))
        if above:
            children[above[0]][above[1]] = name
    width = sample.shape[1]
    return Tree(np.array(normals, dtype=np.float32).reshape(-1, width), np.array(offsets, dtype=np.float32),
                np.array(children, dtype=np.int64).reshape(-1, 2), np.array(sizes))


def reached_leaves(forest: list[Tree], query: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """(tree, leaf) pairs nearest to ``query``, until they hold ``enough`` sampled vectors."""
    queue = [(0.0, t, 0 if len(tree.offsets) else ~0) for t, tree in enumerate(forest)]
    heapq.heapify(queue)
    found, held = [], 0
    while queue and held < enough:
        far, t, node = heapq.heappop(queue)
        tree = forest[t]
        while node >= 0:
            normal = tree.normals[node]
            gap = float(normal @ query - tree.offsets[node]) / max(float(np.sqrt(normal @ normal)), 1e-30)
            heapq.heappush(queue, (max(far, abs(gap)), t, int(tree.children[node, int(gap <= 0)])))
            node = int(tree.children[node, int(gap > 0)])
        found.append((t, ~node))
        held += int(tree.sizes[~node])
    return found


def _usable(vector: Column) -> Column:
    # Neither null nor zero, and all components finite numbers.
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(-1, width)


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest rows of each query, equal scores by smaller id."""
    order = np.lexsort((vec_id, score, query))
    query, vec_id, score = query[order], vec_id[order], score[order]
    starts = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.array([], dtype=int)
    place = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query))))
    return query[place < k], vec_id[place < k], score[place < k]


def _with_leaves(queries: DataFrame, forest: Broadcast, enough: int) -> DataFrame:
    """``queries`` with the leaves that each reaches, numbered through all trees."""
    def reach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = _first_leaves(forest.value)
        for batch in batches:
            rows = _matrix(batch.column(1), forest.value[0].normals.shape[1])
            leaves = [[int(first[t]) + leaf for t, leaf in reached_leaves(forest.value, row, enough)] for row in rows]
            yield pa.record_batch([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                  names=["vec_id", "embedding", "leaves"])

    return queries.mapInArrow(reach, T.StructType([*queries.schema.fields, T.StructField(
        "leaves", T.ArrayType(T.IntegerType()))]))


def _first_leaves(forest: list[Tree]) -> np.ndarray:
    return np.cumsum([0] + [len(tree.sizes) for tree in forest])


def _search_block(vectors: DataFrame, forest: Broadcast, block: pd.DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of each query of ``block`` in each partition of ``vectors``."""
    # Equal queries are searched once.
    distinct, one, same = np.unique(np.array(block["embedding"].tolist(), dtype=np.float64), axis=0,
                                    return_index=True, return_inverse=True)
    reached = [np.asarray(block["leaves"].iloc[i], dtype=np.int64) for i in one]
    leaf = np.concatenate(reached)
    order = np.argsort(leaf, kind="stable")
    asking = np.repeat(np.arange(len(one), dtype=np.int32), [len(x) for x in reached])[order]
    # The queries that reached leaf i are asking[bounds[i]:bounds[i + 1]].
    bounds = np.searchsorted(leaf[order], np.arange(_first_leaves(forest.value)[-1] + 1))
    width = distinct.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(
        (distinct, asking, bounds, block["vec_id"].to_numpy(), same.reshape(-1)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, asking, bounds, names, points_of = shared.value
        first = _first_leaves(forest.value)
        best = np.array([], dtype=np.int64), np.array([], dtype=np.int64), np.array([])
        for batch in batches:
            vec_id, rows = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
            # Of equal vectors only the smallest ids can be among the nearest.
            _, group = np.unique(rows, axis=0, return_inverse=True)
            vec_id, at = _first_of_equals(group.reshape(-1), vec_id, k + 1)
            rows = rows[at]
            leaves = np.array([tree.leaves(rows.astype(np.float32)) for tree in forest.value]) + first[:-1, None]
            # Few enough rows at a time for a table of who meets whom.
            step = max(2_000_000 // len(points), 1)
            for low in range(0, len(rows), step):
                met = np.zeros((min(step, len(rows) - low), len(points)), dtype=bool)
                for r, places in enumerate(leaves[:, low:low + step].T):
                    for place in places:
                        met[r, asking[bounds[place]:bounds[place + 1]]] = True
                r, q = np.nonzero(met)
                for part in range(0, len(r), 100_000):
                    some, query = r[part:part + 100_000] + low, q[part:part + 100_000]
                    score = np.sqrt(((points[query] - rows[some]) ** 2).sum(axis=1))
                    # One more than asked for, as a query's own row may be among them.
                    best = _best(*(np.concatenate(x) for x in zip(best, (query, vec_id[some], score), strict=True)),
                                 k + 1)
        for low in range(0, len(names), 1000):
            some = names[low:low + 1000]
            left, right = (np.searchsorted(best[0], points_of[low:low + 1000], side=s) for s in ("left", "right"))
            query = np.repeat(some, right - left)
            at = np.concatenate([np.arange(a, b) for a, b in zip(left, right, strict=True)]).astype(np.int64)
            other = best[1][at] != query
            yield pa.record_batch([query[other], best[1][at][other], best[2][at][other]],
                                  names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(search, "query_id long, vec_id long, score double")


def _first_of_equals(group: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and rows of the ``k`` smallest ids in each group of equal vectors."""
    order = np.lexsort((vec_id, group))
    starts = np.flatnonzero(np.append(True, group[order][1:] != group[order][:-1]))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    kept = order[place < k]
    return vec_id[kept], kept


def nearest(vectors: DataFrame, queries: Column, k: int = 10, trees: int = 12, leaf: int = 32,
            sample_rows: int = 20_000, searched: float = 0.08, block: int = 4_000, seed: int = 3) -> DataFrame:
    """The ``k`` nearest other vectors, by Euclidean distance, of each row where ``queries`` holds.

    ``vectors`` has vec_id and embedding (equally long arrays). The trees grow on at
    most about ``sample_rows`` distinct vectors chosen by a hash; every vector is
    searched. ``searched`` is the share of the sample that the leaves reached by a
    query hold, which trades time for recall. Returns query_id, rank (from 1), vec_id
    and score, the distance in double precision, ties by smaller vec_id. Vectors that
    are null, zero or hold null or non-finite components take no part; rows that repeat
    a query's vec_id are no candidates of it, and a null vec_id is left out.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding"), F.coalesce(queries, F.lit(False))
                            .alias("_asked")).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    count, asked = usable.agg(F.approx_count_distinct(F.xxhash64("embedding")),
                              F.count(F.when(F.col("_asked"), 1))).first()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    part = lambda salt, of: F.pmod(F.xxhash64(F.lit(salt), of), F.lit(1 << 30)) / float(1 << 30)
    # Copies of one vector would fill leaves that cannot be split and use up the search.
    sample = usable.where(part(seed, "embedding") < sample_rows / count).select("embedding").distinct().toPandas()
    points = np.unique(np.array(sample["embedding"].tolist() or [[0.0]], dtype=np.float32), axis=0)
    rng = np.random.default_rng(seed)
    forest = spark.sparkContext.broadcast([grow(points, leaf, rng) for _ in range(trees)])
    enough = max(int(searched * len(points) * trees), LEAST * k)
    blocks = -(-asked // block)
    found = None
    for b in range(blocks):
        inside = (part(seed + 1, "vec_id") >= b / blocks) & (part(seed + 1, "vec_id") < (b + 1) / blocks)
        rows = _with_leaves(usable.where(F.col("_asked") & inside).select("vec_id", "embedding"), forest, enough) \
            .toPandas()
        if len(rows):
            some = _search_block(usable.select("vec_id", "embedding"), forest, rows, k)
            found = some if found is None else found.union(some)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
