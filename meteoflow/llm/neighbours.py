"""Nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own, and a cell of the index is a pair of centroids. A
query visits cells in order of the summed distances of its halves to their centroids, until they
hold enough vectors, and these are ranked by their true distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.workspace import run_folder

#: Vectors of a cell, and queries that visit it, meet in blocks of so many.
ENTRY_BLOCK, QUERY_BLOCK = 4096, 512
#: Vectors of the sample whose neighbours tell how far a search must go.
TRIALS = 200


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of `points`, at most `k` of them."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(7).permutation(len(points))[:k]]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


@dataclass
class MultiIndex:
    """The centroids of both halves; cell i * len(second) + j is the pair (i, j)."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return squared_distances(vectors[:, :half], self.first), squared_distances(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        a, b = self.distances(vectors)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def visit(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        """Cells by summed distance, until they hold `enough` vectors; `a` and `b` are a query's distances."""
        by_a, by_b = a.argsort(), b.argsort()
        heap, queued, found, held = [(a[by_a[0]] + b[by_b[0]], 0, 0)], {(0, 0)}, [], 0
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i] * len(b) + by_b[j])
            if sizes[cell]:
                found.append(cell)
                held += int(sizes[cell])
            for pair in ((i + 1, j), (i, j + 1)):
                if pair[0] < len(a) and pair[1] < len(b) and pair not in queued:
                    queued.add(pair)
                    heapq.heappush(heap, (a[by_a[pair[0]]] + b[by_b[pair[1]]], *pair))
        return found

    def needed_share(self, points: np.ndarray, k: int, recall: float) -> float:
        """The share of `points` to visit so that `recall` of the true `k` nearest ones are among them."""
        cells = self.cells(points)
        sizes = np.bincount(cells, minlength=len(self.first) * len(self.second))
        shares = []
        for point, a, b in zip(points[:TRIALS], *self.distances(points[:TRIALS])):
            near = squared_distances(point[None], points)[0].argsort()[1 : k + 1]
            order = self.visit(a, b, sizes, len(points))
            passed = np.zeros(len(sizes))
            passed[order] = np.cumsum(sizes[order])
            shares += (passed[cells[near]] / len(points)).tolist()
        return float(np.quantile(shares, recall)) if shares else 1.0


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the rows that take part, one for each id.

    Left out are null ids and vectors, all-zero vectors, those with null or non-finite components
    and those of another length than most. Of several rows of an id, the smallest vector stays.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    rows = rows.where(F.col("id").isNotNull() & usable)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(table: DataFrame, *, every: int = 100, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding",
                       centroids: int = 32, sample: int = 20_000, recall: float = 0.95) -> DataFrame:
    """The `k` nearest vectors, by Euclidean distance, of each one whose id is divisible by `every`.

    Returns query_id, rank (from 1), the neighbour under `id_column`, and score, the distance. Ties
    go to the smaller id, and a query is no neighbour of its own. `centroids` are fitted for each half
    on about `sample` vectors; every vector is indexed. A query visits cells that hold the share of
    all vectors with which searches in the sample find `recall` of the neighbours: little where
    vectors form groups, much where they lie evenly. See usable_vectors for the rows that take part.
    """
    spark = table.sparkSession
    work = run_folder(spark, "neighbours")
    usable_vectors(table, id_column, vector_column).write.parquet(f"{work}/vectors")
    vectors = spark.read.parquet(f"{work}/vectors")
    total = vectors.count()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if total == 0:
        return spark.createDataFrame([], schema)
    chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(max(1.0, sample / total * (1 << 20))))
    points = _matrix((chosen if sample < total else vectors).select("vector").toArrow()["vector"])
    if not len(points):
        points = _matrix(vectors.limit(1).select("vector").toArrow()["vector"])
    half = points.shape[1] // 2
    index = MultiIndex(k_means(points[:, :half], centroids), k_means(points[:, half:], centroids))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.append_column("cell", pa.array(index.cells(_matrix(batch["vector"])), pa.int64()))

    entries = vectors.mapInArrow(placed, "id long, vector array<double>, cell long")
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in entries.groupBy("cell").count().collect():  # one row a cell
        sizes[row["cell"]] = row["count"]
    enough = int(index.needed_share(points, k, recall) * total) + k + 1

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                visits = [index.visit(a, b, sizes, enough) for a, b in zip(*index.distances(_matrix(batch["vector"])))]
                yield batch.append_column("cells", pa.array(visits, pa.list_(pa.int64())))

    # Both sides of the cogroup need keys of one type.
    blocks = F.element_at(F.lit((sizes // ENTRY_BLOCK + 1).tolist()), (F.col("cell") + 1).cast("int")).cast("long")
    queries = vectors.where(F.col("id") % every == 0)
    query_blocks = queries.count() // QUERY_BLOCK + 1
    probes = (queries.mapInArrow(probed, "id long, vector array<double>, cells array<long>")
              .withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks))).select("id", "vector", "q", F.explode("cells").alias("cell"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("e")))
    probes.write.parquet(f"{work}/probes")
    # Cells that no query of a block visits are not copied to it.
    visited = spark.read.parquet(f"{work}/probes").select("cell", "e", "q").distinct()
    dealt = entries.withColumn("e", F.pmod(F.xxhash64("id"), blocks)).join(visited, ["cell", "e"])

    def ranked(asked: pa.Table, held: pa.Table) -> pa.Table:
        names, found = ["query_id", "id", "score"], ([], [], [])
        if len(asked) and len(held):
            ids, points = held["id"].to_numpy(), _matrix(held["vector"])
            for query, vector in zip(asked["id"].to_numpy(), _matrix(asked["vector"])):
                distance = np.sqrt(((points - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids, distance))[: k + 1]
                best = best[ids[best] != query][:k]
                for column, values in zip(found, (np.full(len(best), query), ids[best], distance[best])):
                    column.append(values)
        kinds = (np.int64, np.int64, np.float64)
        return pa.table([np.concatenate([np.empty(0, kind), *c]).astype(kind) for c, kind in zip(found, kinds)], names=names)

    keys = ["cell", "e", "q"]
    near = spark.read.parquet(f"{work}/probes").groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(ranked, "query_id long, id long, score double")
    rank = F.expr("row_number() over (partition by query_id order by score, id)")
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
