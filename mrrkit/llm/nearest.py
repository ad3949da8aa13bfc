"""Exact search for the vectors with the highest inner products.

The vectors are dealt into shards, and each shard is a KD-tree: nodes split at
the median of their widest dimension and know their tight bounding box.  The
highest inner product that a box can hold bounds all its vectors, so a query
visits leaves best bound first and stops when no box can beat the worst score it
keeps.  That score goes along from shard to shard, so later trees are pruned by
what earlier ones held.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.texts import column

TOP = 20
#: Every how many ids one is a query.
QUERY_STRIDE = 20
SCALE = 64
#: About how many vectors a shard and a leaf have, and how many queries go through the shards together.
SHARD_VECTORS, LEAF_VECTORS, BLOCK_QUERIES = 8192, 256, 512


class KDTree:
    """Vectors in an order where each node's are consecutive; node i has children 2i+1 and 2i+2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_VECTORS):
        order = np.lexsort((ids,))
        self.ids, self.vectors = ids[order], vectors[order]
        self.spans: dict[int, tuple[int, int]] = {}
        boxes, stack = {}, [(0, 0, len(ids))]
        while stack:
            node, a, b = stack.pop()
            part = self.vectors[a:b]
            low, high = part.min(0), part.max(0)
            self.spans[node], boxes[node] = (a, b), (low, high)
            wide = int(np.argmax(high - low))
            if b - a <= leaf or low[wide] == high[wide]:
                continue
            middle = (b - a) // 2
            split = np.argpartition(part[:, wide], middle)
            self.ids[a:b], self.vectors[a:b] = self.ids[a:b][split], part[split]
            stack += [(2 * node + 1, a, a + middle), (2 * node + 2, a + middle, b)]
        self.nodes = sorted(boxes)
        self.row = {node: i for i, node in enumerate(self.nodes)}
        self.low, self.high = (np.array([boxes[n][i] for n in self.nodes]) for i in (0, 1))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have within each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, best: "Best") -> None:
        """Add this tree's vectors to the best of a query; the query's own id is left out."""
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heappop(queue)
            # An equal score may still win by its smaller id.
            if -bound < best.worst:
                return
            if 2 * node + 1 in self.row:
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[self.row[child]] >= best.worst:
                        heappush(queue, (-bounds[self.row[child]], child))
                continue
            a, b = self.spans[node]
            scores = self.vectors[a:b] @ query
            keep = (scores >= best.worst) & (self.ids[a:b] != query_id)
            if keep.any():
                best.add(scores[keep], self.ids[a:b][keep])


class Best:
    """The highest scores so far, ties to smaller ids; ``worst`` is what a further one must reach."""

    def __init__(self, top: int):
        self.top, self.worst = top, -np.inf
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.top:
            self.worst = self.scores[-1]


def _by_width(batch: pa.RecordBatch, id_at: int, vector_at: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A batch's ids and vectors, as one matrix for each number of components."""
    ids, vectors = batch.column(id_at).to_numpy(zero_copy_only=False), batch.column(vector_at)
    widths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
        yield ids[rows].astype(np.int64), values.astype(np.float64).reshape(len(rows), int(width))


def _trees(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """One tree for about ``size`` vectors with as many components."""

    def grown(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tree = KDTree(*map(np.concatenate, zip(*parts, strict=True)))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["tree"])

    waiting = defaultdict(list)
    for batch in batches:
        for ids, vectors in _by_width(batch, 0, 1):
            parts = waiting[vectors.shape[1]]
            parts.append((ids, vectors))
            if sum(len(i) for i, _ in parts) >= size:
                yield grown(waiting.pop(vectors.shape[1]))
    yield from map(grown, waiting.values())


def _search(batches: Iterator[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Take each block of queries through the trees that follow it in a sorted partition."""

    def results(groups: list[tuple[np.ndarray, np.ndarray, list[Best]]]) -> Iterator[pa.RecordBatch]:
        for ids, _, best in groups:
            sizes = [len(b.ids) for b in best]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, sizes), pa.int64()),
                pa.array(np.concatenate([np.arange(1, n + 1) for n in sizes]), pa.int32()),
                pa.array(np.concatenate([b.ids for b in best]), pa.int64()),
                pa.array(np.concatenate([b.scores for b in best]).astype(np.int64), pa.int64()),
            ], ["query_id", "rank", "vec_id", "score"])

    current, groups = None, []
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        is_tree = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_tree[1:] != is_tree[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
            if a == b:
                continue
            if blocks[a] != current:
                yield from results(groups)
                current, groups = blocks[a], []
            if not is_tree[a]:
                found = _by_width(batch.slice(a, b - a), 1, 2)
                groups += [(ids, vectors, [Best(top) for _ in ids]) for ids, vectors in found]
                continue
            for packed in batch.column(3).slice(a, b - a):
                tree = pickle.loads(packed.as_py())
                for ids, vectors, best in groups:
                    if vectors.shape[1] == tree.vectors.shape[1]:
                        for query_id, query, bounds, kept in zip(ids, vectors, tree.bounds(vectors), best, strict=True):
                            tree.search(int(query_id), query, bounds, kept)
    yield from results(groups)


def highest_products(
    vectors: DataFrame, queries: DataFrame, top: int = TOP, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``top`` vectors of highest inner product.

    Vectors hold whole numbers, so that scores are exact (below 2^53), and equal scores
    rank by smaller id.  A query is not held against vectors with its own id, nor
    against those with another number of components.  Repeated rows all count.  Rows
    without an id or a vector, or with an empty one, take no part.
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.select(
            column(vec_id).cast("long").alias("id"), column(vector).cast("array<double>").alias("vector")
        ).where(F.col("id").isNotNull() & (F.size("vector") > 0))

    asked = usable(queries)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    trees = usable(vectors).mapInArrow(lambda batches: _trees(batches, SHARD_VECTORS), "tree binary")
    nothing = {"id": F.lit(None).cast("long"), "vector": F.lit(None).cast("array<double>")}
    sent = trees.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), *[v.alias(k) for k, v in nothing.items()], "tree"
    )
    rows = asked.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector",
        F.lit(None).cast("binary").alias("tree"),
    )
    return (
        rows.unionByName(sent).repartition(blocks, "block")
        .sortWithinPartitions("block", F.col("tree").isNotNull())
        .mapInArrow(lambda batches: _search(batches, top), "query_id long, rank int, vec_id long, score long")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every 20th one, by scaled whole components."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = (
        spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(F.coalesce(finite, F.lit(False)))
        .select("vec_id", whole.alias("embedding"))
    )
    return highest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STRIDE == 0))
