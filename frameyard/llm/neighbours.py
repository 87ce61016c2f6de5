"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from frameyard.session import staged


#: Entries are compared in blocks of about this many: several cells together, or parts of a large one.
BLOCK = 2048


def usable(vectors: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose vector is not null or zero, has only finite components, and has `size` of them (default: as many as most have); and these vectors."""
    rows = [(i, v) for i, v in enumerate(vectors.to_pylist()) if v and None not in v]
    if size is None:
        size = max(Counter(len(v) for _, v in rows).items(), key=lambda n: n[::-1], default=(0, 0))[0]
    rows = [(i, v) for i, v in rows if len(v) == size]
    if not rows:
        return np.zeros(0, int), np.zeros((0, size))
    at, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    good = np.isfinite(matrix).all(1) & (matrix != 0).any(1)
    return at[good], matrix[good]


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of `a` and `b`."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def cluster(points: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """`k` centroids of the points, or fewer if they are fewer."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(seed).permutation(len(distinct))[:k]]
    for _ in range(rounds):
        nearest = squared(points, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def nearest_cells(first: np.ndarray, second: np.ndarray, population: np.ndarray, wanted: float) -> list[int]:
    """Cells by summed distance of their two centroids until they hold `wanted` entries.

    `first` and `second`: a query's distances to the centroids of each half. A
    heap holds the frontier of the pairs, so only the cells visited cost anything.
    """
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(by_first[i]) * len(second) + int(by_second[j])
        if population[cell]:
            cells.append(cell)
            held += population[cell]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[by_first[a]] + second[by_second[b]], a, b))
    return cells


def blocks_of(population: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each cell, neighbours filling one up to a block together, and the number of parts of each group."""
    groups, sizes = np.zeros(len(population), int), [0]
    for cell, n in enumerate(population):
        if sizes[-1] and sizes[-1] + n > BLOCK:
            sizes.append(0)
        groups[cell] = len(sizes) - 1
        sizes[-1] += n
    return groups, np.maximum(np.array(sizes) // BLOCK, 1)


def search(vectors: DataFrame, is_query: Column, k: int = 10, centroids: int = 64, sample: int = 20_000, share: float = 0.45) -> DataFrame:
    """The `k` nearest rows of each query row among all other rows, by Euclidean distance.

    `vectors` has vec_id and embedding. Both halves of the vectors are quantised
    apart, on about `sample` rows, and every row is indexed under its pair of
    centroids. A query visits pairs by summed distance until they hold `share` of all
    rows, and at least 20 `k`, and ranks every entry of the visited pairs by exact
    distance. The default share finds over nine tenths of the true neighbours even
    where vectors form no clusters; clustered ones need a few hundredths.

    Returns query_id, rank, vec_id, score, nearest first, ties to the smaller
    vec_id. Vectors that are null, zero, of another length than most of the
    sample, or hold a null or non-finite component take no part. A cell of any size is compared in
    blocks, so a third of all rows in one cell is shared among many tasks.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    chance = F.pmod(F.xxhash64("vec_id", F.lit("codebook")), F.lit(1 << 30)) / float(1 << 30)
    _, points = usable(vectors.where(chance < sample / max(total, 1)).select("embedding").toArrow()["embedding"])
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(points):
        return spark.createDataFrame([], empty)
    size, half = points.shape[1], (points.shape[1] + 1) // 2
    books = [cluster(points[:, :half], centroids), cluster(points[:, half:], centroids) if size > half else np.zeros((1, 0))]
    shared = spark.sparkContext.broadcast(books)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = shared.value
        for batch in batches:
            rows, points = usable(batch.column(1), size)
            if len(rows):
                cells = squared(points[:, :half], one).argmin(1) * len(two) + squared(points[:, half:], two).argmin(1)
                kept = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(2), pa.array(points.tolist(), pa.list_(pa.float64())), pa.array(cells)], ["vec_id", "is_query", "point", "cell"])

    entries = staged(vectors.select("vec_id", "embedding", is_query.alias("is_query")).mapInArrow(index, "vec_id long, is_query boolean, point array<double>, cell long"), "multi-index")
    population = np.zeros(len(books[0]) * len(books[1]), int)
    for r in entries.groupBy("cell").count().collect():  # one row per pair of centroids
        population[r.cell] = r["count"]
    wanted, (groups, parts) = max(20 * k, share * population.sum()), blocks_of(population)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = shared.value
        for batch in batches:
            points = np.array(batch.column(1).to_pylist(), float).reshape(-1, size)
            for i, (a, b) in enumerate(zip(squared(points[:, :half], one), squared(points[:, half:], two))):
                cells = np.sort(nearest_cells(a, b, population, wanted + 1))
                visited, first = np.unique(groups[cells], return_index=True)
                rows = [(g, part, c.tolist()) for g, c in zip(visited.tolist(), np.split(cells, first[1:])) for part in range(parts[g])]
                own = pa.array([i] * len(rows))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([True] * len(rows)), batch.column(0).take(own), batch.column(1).take(own)], ["group", "part", "cells", "is_query", "vec_id", "point"])

    schema = "group long, part long, cells array<long>, is_query boolean, vec_id long, point array<double>"
    probes = entries.where("is_query").select("vec_id", "point").mapInArrow(probe, schema)
    homes = spark.createDataFrame([(c, int(g), int(parts[g])) for c, g in enumerate(groups) if population[c]], "cell long, group long, parts long")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    stored = entries.join(F.broadcast(homes), "cell").select("group", part, F.array("cell").alias("cells"), F.lit(False).alias("is_query"), "vec_id", "point")

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries of a block come before the queries that visit it."""
        here, ids, points, homes = None, [], [], []
        for batch in batches:
            groups, places, cells, asks, names = (batch.column(i).to_pylist() for i in range(5))
            own = np.array(batch.column(5).to_pylist(), float).reshape(-1, size)
            out = []
            for i, at in enumerate(zip(groups, places)):
                if at != here:
                    here, ids, points, homes = at, [], [], []
                if not asks[i]:
                    ids.append(names[i])
                    points.append(own[i])
                    homes.append(cells[i][0])
                elif len(ids):
                    if isinstance(points, list):
                        points, ids, homes = np.array(points), np.array(ids), np.array(homes)
                    near = np.flatnonzero(np.isin(homes, cells[i]) & (ids != names[i]))
                    far = np.sqrt(((points[near] - own[i]) ** 2).sum(1))
                    best = np.lexsort((ids[near], far))[:k]
                    out += [(names[i], int(ids[near[j]]), float(far[j])) for j in best]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    met = stored.unionByName(probes).repartition("group", "part").sortWithinPartitions("group", "part", "is_query")
    ranked = met.mapInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
