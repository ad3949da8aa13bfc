"""K-means over whole-number vectors that remembers enough to skip most distances.

Each vector keeps its nearest and second-nearest centroid, an upper bound of the
distance to the first and a lower bound of the distance to all others.  While the
bounds stay apart, a round costs a vector nothing.  Otherwise the search starts from
the closer of the two remembered centroids and looks at that one's neighbours in
order of distance.  A centroid can only matter within a ball around the start, whose
radius is the distance to the start plus that to the second-nearest found so far; it
shrinks with every find.  The distances that decide are whole numbers, so ties
and results are exact.

Vectors lie in blocks with their bounds.  Each round reads the blocks, writes them
anew with the sums of every cluster beside them, and the sums of all blocks, whose number
does not depend on the vectors, give the next centroids.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.llm.vectors import in_blocks, matrix, packed, unpacked, whole_vectors
from mrrkit.sources.sinks import cut_lineage, remove_folder, shared_folder

CLUSTERS, ROUNDS, WIDTH, SCALE, SEED = 40, 5, 64, 256, 2
#: Bounds are doubles; this much of their size covers all rounding.
SLACK = 1e-9


class Centroids:
    """Centroids with, for each, all others by distance."""

    def __init__(self, values: np.ndarray):
        self.values = values
        apart = np.sqrt(((values[:, None] - values[None]) ** 2).sum(2).astype(np.float64))
        np.fill_diagonal(apart, -1)
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.order, 1)

    def squared(self, x: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroid of its number."""
        off = x - self.values[number]
        return np.einsum("ij,ij->i", off, off)


class Bounds:
    """What each vector of a block remembers: nearest, second-nearest, and two distances."""

    FIELDS = (("nearest", np.int32), ("second", np.int32), ("upper", np.float64), ("lower", np.float64))

    def __init__(self, *arrays: np.ndarray):
        self.nearest, self.second, self.upper, self.lower = arrays

    @classmethod
    def unknown(cls, rows: int, count: int) -> Bounds:
        second = min(1, count - 1)
        return cls(np.zeros(rows, np.int32), np.full(rows, second, np.int32), np.full(rows, np.inf), np.zeros(rows))

    def moved(self, before: np.ndarray, after: np.ndarray) -> None:
        """Widen the bounds by how far centroids moved."""
        far = np.sqrt(((after - before) ** 2).sum(1).astype(np.float64))
        others = np.array([np.delete(far, i).max(initial=0) for i in range(len(far))])
        self.upper = (self.upper + far[self.nearest]) * (1 + SLACK)
        self.lower = (self.lower - others[self.nearest]) * (1 - SLACK)

    def search(self, x: np.ndarray, centroids: Centroids) -> None:
        """Find the nearest centroid of every vector, ties to the smaller number."""
        if len(centroids.values) == 1:
            return
        half = centroids.apart[:, 0] / 2

        def open_rows(rows: np.ndarray) -> np.ndarray:
            least = np.maximum(self.lower[rows], half[self.nearest[rows]])
            return rows[self.upper[rows] * (1 + SLACK) >= least]

        rows = open_rows(np.arange(len(x)))
        self.upper[rows] = np.sqrt(centroids.squared(x[rows], self.nearest[rows]))
        rows = open_rows(rows)
        if not len(rows):
            return
        x, first, second = x[rows], self.nearest[rows].copy(), self.second[rows].copy()
        near, next_ = centroids.squared(x, first), centroids.squared(x, second)
        swap = (next_ < near) | ((next_ == near) & (second < first))
        first[swap], second[swap] = second[swap], first[swap]
        near[swap], next_[swap] = next_[swap], near[swap]
        start, known, anchor = first.copy(), second.copy(), np.sqrt(near)
        alive = np.arange(len(rows))
        for step in range(centroids.order.shape[1]):
            radius = (anchor[alive] + np.sqrt(next_[alive])) * (1 + SLACK)
            alive = alive[centroids.apart[start[alive], step] <= radius]
            if not len(alive):
                break
            number = centroids.order[start[alive], step].astype(np.int32)
            fresh = number != known[alive]
            at, number = alive[fresh], number[fresh]
            found = centroids.squared(x[at], number)
            wins = (found < near[at]) | ((found == near[at]) & (number < first[at]))
            closer = ~wins & (found < next_[at])
            won = at[wins]
            second[won], next_[won] = first[won], near[won]
            first[won], near[won] = number[wins], found[wins]
            second[at[closer]], next_[at[closer]] = number[closer], found[closer]
        self.nearest[rows], self.second[rows] = first, second
        self.upper[rows], self.lower[rows] = np.sqrt(near), np.sqrt(next_)


def _first_blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in in_blocks(batches):
        x = matrix(batch.column(1))
        bounds = Bounds.unknown(len(x), len(centroids))
        bounds.search(x, Centroids(centroids))
        yield _block(pa.array([batch.column(0)], pa.list_(batch.column(0).type)), x, bounds, len(centroids))


def _next_blocks(
    batches: Iterator[pa.RecordBatch], before: np.ndarray, after: np.ndarray
) -> Iterator[pa.RecordBatch]:
    centroids = Centroids(after)
    for batch in batches:
        for row in range(batch.num_rows):
            ids, x, bounds = _opened(batch.slice(row, 1), after.shape[1])
            bounds.moved(before, after)
            bounds.search(x, centroids)
            yield _block(ids, x, bounds, len(after))


def _opened(row: pa.RecordBatch, width: int) -> tuple[pa.Array, np.ndarray, Bounds]:
    ids = row.column("ids")
    state = [np.frombuffer(row.column(name)[0].as_py(), kind).copy() for name, kind in Bounds.FIELDS]
    return ids, unpacked(row.column("vectors")[0].as_py(), len(state[0]), width), Bounds(*state)


def _block(ids: pa.Array, x: np.ndarray, bounds: Bounds, count: int) -> pa.RecordBatch:
    """A block as one row, with each cluster's sums and number of vectors."""
    sums = np.zeros((count, x.shape[1] + 1), np.int64)
    for number in np.unique(bounds.nearest):
        members = x[bounds.nearest == number]
        sums[number] = [*members.sum(0), len(members)]
    state = [pa.array([getattr(bounds, name).astype(kind).tobytes()]) for name, kind in Bounds.FIELDS]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([packed(x)]), *state, pa.array([sums.ravel()], pa.list_(pa.int64()))],
        ["ids", "vectors", *(name for name, _ in Bounds.FIELDS), "sums"],
    )


def _moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's mean, rounded down; one without vectors stays."""
    total = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        total.flat[row["pos"]] = row["total"]
    sums, counts = total[:, :-1], total[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def _members(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, x, bounds = _opened(batch.slice(row, 1), centroids.shape[1])
            squared = Centroids(centroids).squared(x, bounds.nearest)
            yield pa.RecordBatch.from_arrays(
                [ids.flatten(), pa.array(bounds.nearest, pa.int32()), pa.array(squared)], ["vec_id", "cluster", "distance"]
            )


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to its nearest centroid after ``rounds`` moves of the centroids.

    ``vectors`` has (vec_id, x) from :func:`~mrrkit.llm.vectors.whole_vectors`, all as wide as the
    starting ``centroids``, with components below 2^28 in size so that distances fit a long.
    Returns (vec_id, cluster, distance), the distance squared, and the final centroids.  Repeated
    rows all count; a row without an id is assigned like any other.
    """
    spark = vectors.sparkSession
    base = f"{shared_folder(spark)}/mrrkit_cuts/clusters-{uuid.uuid4().hex}"
    id_type = vectors.schema["vec_id"].dataType
    schema = T.StructType(
        [T.StructField("ids", T.ArrayType(id_type)), T.StructField("vectors", T.BinaryType())]
        + [T.StructField(name, T.BinaryType()) for name, _ in Bounds.FIELDS]
        + [T.StructField("sums", T.ArrayType(T.LongType()))]
    )
    blocks = vectors.mapInArrow(lambda batches, c=centroids: _first_blocks(batches, c), schema)
    blocks = cut_lineage(blocks, f"{base}/round-0")
    for step in range(1, rounds + 1):
        moved = _moved_centroids(blocks, centroids)
        blocks = cut_lineage(
            blocks.mapInArrow(lambda batches, a=centroids, b=moved: _next_blocks(batches, a, b), schema),
            f"{base}/round-{step}",
        )
        remove_folder(spark, f"{base}/round-{step - 1}")
        centroids = moved
    fields = T.StructType([
        T.StructField("vec_id", id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType()),
    ])
    assigned = cut_lineage(blocks.mapInArrow(lambda batches: _members(batches, centroids), fields), f"{base}/assigned")
    remove_folder(spark, f"{base}/round-{rounds}")
    return assigned, centroids


def drawn_centroids(vectors: DataFrame, count: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 with the seed; equal ids go by vector, rows without one come last."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(draw.alias("draw"), "x").orderBy(F.col("draw").asc_nulls_last(), "x").limit(count).collect()
    return np.array([row["x"] for row in rows], np.int64)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's cluster among 40, its squared distance, and the clusters' inertia and centroids."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), SCALE, WIDTH)
    start = drawn_centroids(vectors)
    facts = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(start):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).join(
            spark.createDataFrame([], facts), "cluster").select("vec_id", "cluster", "distance", *facts.split()[2::2])
    assigned, centroids = cluster_vectors(vectors, start)
    inertia = {r["cluster"]: r["sum"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    rows = [
        (number, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for number, total in inertia.items()
    ]
    return assigned.join(F.broadcast(spark.createDataFrame(rows, facts)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
