"""Exact top-k search by inner product with two cover trees.

Queries and data are cut into blocks, and every pair of blocks is one task: it indexes
both sides in a tree whose nodes know their centre and covering radius. The search walks
both trees together. No product between two nodes can exceed what their centres and radii
allow, so a pair whose limit is below the worst k-th score of its queries is skipped whole.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DATA_BLOCK = 20_000
QUERY_BLOCK = 4_000
DATA_LEAF, QUERY_LEAF = 128, 16
FAN_OUT = 16


@dataclass
class Node:
    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: list


def cover_tree(points: np.ndarray, leaf: int, rows: np.ndarray | None = None) -> Node:
    """Cover points by far-apart centres, each owning the points nearest to it, down to leaves."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    center = own[0]
    distance = np.linalg.norm(own - center, axis=1)
    node = Node(rows, center, float(distance.max()), [])
    if len(rows) > leaf and node.radius > 0:
        owner = np.zeros(len(rows), int)
        for child in range(1, FAN_OUT):
            far = int(distance.argmax())
            if distance[far] <= node.radius / 2:
                break
            to_far = np.linalg.norm(own - own[far], axis=1)
            closer = to_far < distance
            owner[closer], distance[closer] = child, to_far[closer]
        node.children = [cover_tree(points, leaf, rows[owner == c]) for c in np.unique(owner)]
    return node


class Search:
    """Best k scores of every query over one block of data, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        top = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
        self.exact = np.float64 if top < 2 ** 53 else np.int64
        self.best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        self.worst = np.full(len(query_ids), -np.inf)

    def run(self) -> "Search":
        if len(self.queries) and len(self.data):
            self._visit(cover_tree(self.queries, QUERY_LEAF), [cover_tree(self.data, DATA_LEAF)])
        return self

    def _limits(self, q: Node, nodes: list[Node]) -> np.ndarray:
        centers, radii = np.stack([n.center for n in nodes]), np.array([n.radius for n in nodes])
        limit = (centers @ q.center + np.linalg.norm(q.center) * radii
                 + np.linalg.norm(centers, axis=1) * q.radius + radii * q.radius)
        return limit + 1 + np.abs(limit) * 1e-9

    def _visit(self, q: Node, nodes: list[Node]) -> None:
        """Meet a query node with data nodes: both sides open up, then leaves go by promise."""
        limits = self._limits(q, nodes)
        if q.children:
            open_ = [x for n, limit in zip(nodes, limits) if limit >= self.worst[q.rows].min() for x in n.children or [n]]
            for child in q.children if open_ else ():
                self._visit(child, open_)
            return
        for i in np.argsort(-limits, kind="stable"):
            if limits[i] < self.worst[q.rows].min():
                break
            if nodes[i].children:
                self._visit(q, nodes[i].children)
            else:
                self._compare(q.rows, nodes[i].rows)

    def _compare(self, q: np.ndarray, d: np.ndarray) -> None:
        scores = self.queries[q].astype(self.exact) @ self.data[d].astype(self.exact).T
        near = (scores >= self.worst[q][:, None]) & (self.ids[d] != self.query_ids[q][:, None])
        for row in np.flatnonzero(near.any(axis=1)):
            at = np.flatnonzero(near[row])
            at = at[np.lexsort((self.ids[d[at]], -scores[row, at]))[:self.k]]
            query = q[row]
            found = self.best[query] + [(-int(s), int(i)) for s, i in zip(scores[row, at], self.ids[d[at]])]
            self.best[query] = sorted(found)[:self.k]
            if len(self.best[query]) == self.k:
                self.worst[query] = -self.best[query][-1][0]


def top_k(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest inner products, from rank 1.

    Both tables hold (vec_id, v), v an array of integers. Ties go to the smaller vec_id, and
    rows with the query's own vec_id don't count; of queries with one vec_id the smallest
    vector is asked, and repeated data rows count each. Null ids or vectors take no part, and
    vectors meet only those of equal length. Products are exact up to 63 bits.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where("vec_id is not null and v is not null and size(v) > 0")

    queries = usable(queries).groupBy("vec_id").agg(F.min("v").alias("v"))
    data = usable(data)
    data_blocks, query_blocks = data.count() // DATA_BLOCK + 1, queries.count() // QUERY_BLOCK + 1

    def spread(rows: DataFrame, own: str, n_own: int, other: str, n_other: int, asked: bool) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id", "v"), F.lit(n_own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))
                .select(F.size("v").alias("n"), F.col("d").cast("long"), F.col("q").cast("long"), "vec_id", "v",
                        F.lit(asked).alias("asked")))

    cells = (spread(data, "d", data_blocks, "q", query_blocks, False)
             .union(spread(queries, "q", query_blocks, "d", data_blocks, True)))

    def each(cell: pd.DataFrame) -> pd.DataFrame:
        asked = cell["asked"].to_numpy()
        points, ids = np.stack(cell["v"].to_numpy()).astype(np.float64), cell["vec_id"].to_numpy()
        if not asked.any() or asked.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = Search(points[asked], ids[asked], points[~asked], ids[~asked], k).run()
        rows = [(q, i, -s) for q, best in zip(found.query_ids, found.best) for s, i in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    best = cells.groupBy("n", "d", "q").applyInPandas(each, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in steps of 1/256."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    vectors = rows.select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
