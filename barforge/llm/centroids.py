"""Centroid clustering in whole numbers, with a tournament of bisecting planes.

Two centroids a and b are told apart by the plane halfway between them: a vector x is
nearer to b exactly when x . 2(b - a) exceeds |b|^2 - |a|^2. Normals and thresholds of all
pairs are whole numbers worked out once a round, so k - 1 sign tests find a vector's
centroid without rounding, and only the winner's distance is computed.
"""

import hashlib
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Steps and distances are longs; what lies beyond is held at these limits.
STEP_LIMIT, LONG_MAX = 2 ** 62, 2 ** 63 - 1
TOTALS = "cluster int, n long, inertia decimal(38,0), sums array<decimal(38,0)>"


class Bisectors:
    """Finds each vector's nearest centroid; equally near ones go to the smaller number."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, object)
        self.peak = max(abs(x) for c in centroids for x in c)
        norms = (self.centroids ** 2).sum(axis=1)
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = norms[None] - norms[:, None]
        if self._fits(self.peak):
            self.centroids, self.normals, self.thresholds = (
                a.astype(np.int64) for a in (self.centroids, self.normals, self.thresholds))

    def _fits(self, peak: int) -> bool:
        """Whether no product of such steps can leave 64 bits."""
        return 4 * self.centroids.shape[1] * peak * peak < STEP_LIMIT

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid number, squared distance) of each row; Python's own integers take over for huge steps."""
        if not self._fits(max(self.peak, int(vectors.max(initial=0)), -int(vectors.min(initial=0)))):
            vectors = vectors.astype(object)
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = (self.normals[winner, rival] * vectors).sum(axis=1) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        return winner, ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def _steps(vectors: pa.Array, size: int, scale: int) -> np.ndarray:
    """Whole steps of 1/scale below each component, one row a vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(values * scale), -STEP_LIMIT, STEP_LIMIT).astype(np.int64)


def _totals(vectors: DataFrame, centroids: list[list[int]], scale: int) -> dict[int, tuple[int, int, list[int]]]:
    """{cluster: (vectors, summed distance, summed steps)}; each task hands on one row a cluster."""
    size = len(centroids[0])

    def each(batches):
        planes, found = Bisectors(centroids), {}
        for batch in batches:
            steps = _steps(batch.column("embedding"), size, scale)
            winner, distance = planes.assign(steps)
            exact = object if np.abs(steps).max(initial=0) > 2 ** 40 else np.int64
            for c in np.unique(winner):
                mine = winner == c
                n, inertia, sums = found.get(c, (0, 0, 0))
                found[c] = (n + int(mine.sum()), inertia + sum(distance[mine].tolist()),
                            sums + steps[mine].astype(exact).sum(axis=0).astype(object))
        yield pa.RecordBatch.from_arrays([
            pa.array([int(c) for c in found], pa.int32()), pa.array([v[0] for v in found.values()], pa.int64()),
            pa.array([Decimal(v[1]) for v in found.values()], pa.decimal128(38, 0)),
            pa.array([[Decimal(int(x)) for x in v[2]] for v in found.values()], pa.list_(pa.decimal128(38, 0)))],
            names=["cluster", "n", "inertia", "sums"])

    rows = vectors.select("embedding").mapInArrow(each, TOTALS).groupBy("cluster").agg(
        F.sum("n").alias("n"), F.sum("inertia").alias("inertia"),
        F.array(*[F.sum(F.col("sums")[i]) for i in range(size)]).alias("sums")).collect()
    return {r.cluster: (r.n, int(r.inertia), [int(x) for x in r.sums]) for r in rows}


def cluster(vectors: DataFrame, k: int, rounds: int, scale: int = 64, size: int = 64, seed: int = 1) -> DataFrame:
    """Group vectors (vec_id, embedding) around k centroids.

    Returns vec_id, cluster, distance (squared, in steps of 1/scale), cluster_inertia, inertia
    and centroid_sha256. The first centroids are the vectors whose ids hash lowest with `seed`.
    Each round moves a centroid to the floor of its vectors' mean; an empty one stays. Vectors
    of another size, null ones and those with null or non-finite components are left out.
    Repeated rows count each, rows without an id never start a centroid unless there are too few
    others, and with fewer than k vectors there are fewer centroids. Other columns play no part.
    """
    usable = vectors.select("vec_id", "embedding").where(
        (F.size("embedding") == size)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "embedding").limit(k).collect()
    centroids = _steps(pa.array([r.embedding for r in first], pa.list_(pa.float64())), size, scale).tolist()
    for _ in range(rounds if centroids else 0):
        for c, (n, _, sums) in _totals(usable, centroids, scale).items():
            centroids[c] = [x // n for x in sums]
    inertia = {c: v[1] for c, v in _totals(usable, centroids, scale).items()} if centroids else {}
    every = min(sum(inertia.values()), LONG_MAX)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def each(batches):
        planes = Bisectors(centroids)
        for batch in batches:
            winner, distance = planes.assign(_steps(batch.column("embedding"), size, scale))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array(winner, pa.int32()),
                pa.array(np.minimum(distance, LONG_MAX).astype(np.int64)),
                pa.array([min(inertia[c], LONG_MAX) for c in winner.tolist()], pa.int64()),
                pa.array(np.full(len(winner), every, np.int64)), pa.array([digests[c] for c in winner.tolist()], pa.string())],
                names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(
        each, "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in one of 16 clusters after three rounds."""
    return cluster(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), k=16, rounds=3)
