"""Nearest vectors by inner product through a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from drivesense.llm.storage import start_run, stored

#: The tree is fitted on this many vectors at most, chosen by a hash of their ids; all vectors are indexed.
SAMPLE_ROWS = 20_000
#: Children of a node, vectors aimed at per leaf, and sample vectors that a leaf needs.
BRANCHES, LEAF_ROWS, LEAST_SAMPLE = 16, 1000, 8
#: Queries compared with all vectors to find how many leaves a search must visit, and the recall they must reach.
CALIBRATION_QUERIES, TARGET_RECALL = 200, 0.96
#: Vectors and queries of one leaf that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 4000, 2000


class VectorTree:
    """Centroids of a k-means tree. Node 0 is the root; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, leaf_rows: float):
        self.centroids, self.children = [sample.mean(axis=0)], [[]]
        random = np.random.Generator(np.random.PCG64(5))
        todo = [(0, np.arange(len(sample)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= max(leaf_rows, LEAST_SAMPLE):
                continue
            centroids, nearest = _k_means(sample[rows], min(BRANCHES, int(np.ceil(len(rows) / leaf_rows))), random)
            if len(centroids) < 2:
                continue
            for k, centroid in enumerate(centroids):
                self.children[node].append(len(self.centroids))
                todo.append((len(self.centroids), rows[nearest == k]))
                self.centroids.append(centroid)
                self.children.append([])
        self.centroids = np.array(self.centroids)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, going to the nearest child from the root on."""
        leaves = np.zeros(len(vectors), dtype=np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node] or not len(rows):
                leaves[rows] = node
                continue
            nearest = _nearest(vectors[rows], self.centroids[self.children[node]])
            todo += [(child, rows[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaves

    def best_bins(self, products: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search, given a query's product with every centroid."""
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-float(products[child]), child))


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - (centroids ** 2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(vectors: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centroids = np.unique(vectors[random.permutation(len(vectors))[:k]], axis=0)
    for _ in range(8):
        nearest = _nearest(vectors, centroids)
        used = np.unique(nearest)
        centroids = np.array([vectors[nearest == j].mean(axis=0) for j in used])
    nearest = _nearest(vectors, centroids)
    used, nearest = np.unique(nearest, return_inverse=True)
    return centroids[used], nearest


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def floor_scores(queries: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """A score that each query's k nearest vectors reach for certain, as so many of the sample do."""
    if len(sample) <= k + 1:
        return np.full(len(queries), -np.inf)
    parts = [np.partition(queries[low:low + 256] @ sample.T, -k - 1, axis=1)[:, -k - 1] for low in range(0, len(queries), 256)]
    return np.concatenate(parts) - 1e-6 if parts else np.zeros(0)


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     floors: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest of a block of vectors for each query, if they reach its floor.

    A query's own id is left out, and ties go to smaller ids. Matrix products
    only choose the vectors. Their scores are summed again in one order, so
    that equal vectors get equal scores in every block.
    """
    found = []
    for low in range(0, len(queries), 64):
        products = queries[low:low + 64] @ vectors.T
        rows, columns = np.nonzero(products >= floors[low:low + 64, None])
        other = ids[columns] != query_ids[low + rows]
        rows, columns = rows[other], columns[other]
        order = np.lexsort([ids[columns], -np.round(products[rows, columns], 9), rows])
        rows, columns = rows[order], columns[order]
        best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        rows, columns = low + rows[best], columns[best]
        found.append((query_ids[rows], ids[columns], (vectors[columns] * queries[rows]).sum(axis=1)))
    parts = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for every row where ``is_query`` holds.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. The tree is fitted on a bounded sample, and every vector
    goes to a leaf. A search visits leaves best bin first; how many is found by
    comparing some queries with all vectors and widening until TARGET_RECALL of
    their true neighbours are met. The sample also gives each search a score that
    its results must reach, so blocks return little else.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` in double
    precision, nearest first, ties to the smaller vec_id; fewer than k rows if
    there are fewer candidates. Rows with a null vec_id, and vectors that are
    null, empty, zero, hold null or non-finite parts or have another length than
    most, take no part. Repeated rows count once. No rows give no rows.
    """
    folder = start_run(embeddings.sparkSession, "vector_search")
    parts = F.col("embedding").cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = (embeddings.withColumn("is_query", F.coalesce(is_query, F.lit(False))).where(F.col("vec_id").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("vector"), "is_query"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    rows = rows.where(F.size("vector") == (lengths[0]["length"] if lengths else 0))
    total = lengths[0]["count"] if lengths else 0
    turn = F.xxhash64("vec_id")
    chosen = rows.orderBy(turn, "vec_id").select("vec_id", "vector").limit(SAMPLE_ROWS).collect()
    sample = np.array(list({r.vec_id: r.vector for r in chosen}.values()))
    out = "query_id long, vec_id long, score double"
    if not len(sample):
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = VectorTree(sample, LEAF_ROWS * len(sample) / total)

    def place(batches):
        for batch in batches:
            if len(batch):
                leaves = pa.array(tree.leaves_of(_matrix(batch.column(1))), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["vec_id", "vector", "is_query", "leaf"])

    placed = stored(rows.mapInArrow(place, "vec_id long, vector array<double>, is_query boolean, leaf int"), folder, "leaves")
    queries = placed.where("is_query").select(F.col("vec_id").alias("query_id"), "vector")
    visits = _calibrated_visits(tree, sample, placed, queries, k)

    # Leaves are bounded by the sample, so what is known of each is small.
    sizes = {row.leaf: row.n for row in placed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).collect()}

    def search(products: np.ndarray, floor: float) -> list[tuple[int, float]]:
        """The leaves to visit, and the score that counts there; none does before k vectors were met."""
        met, leaves = 0, []
        for leaf in tree.best_bins(products):
            if len(leaves) >= visits and met > k:
                break
            leaves.append((leaf, floor if met > k else -np.inf))
            met += sizes.get(leaf, 0)
        return leaves

    def visit(batches):
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(1))
                floors = floor_scores(vectors, sample, k)
                leaves = [search(p, floor) for p, floor in zip(vectors @ tree.centroids.T, floors.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, *(pa.array([[x[j] for x in found] for found in leaves], pa.list_(kind)) for j, kind in enumerate((pa.int32(), pa.float64())))],
                    ["query_id", "vector", "leaves", "floors"])

    searches = stored(queries.mapInArrow(visit, "query_id long, vector array<double>, leaves array<int>, floors array<double>")
                      .select("query_id", "vector", F.explode(F.arrays_zip("leaves", "floors")).alias("visit"))
                      .select("query_id", "vector", F.col("visit.leaves").alias("leaf"), F.col("visit.floors").alias("floor")), folder, "searches")
    n_blocks = {}
    for name, frame, most in (("v", placed, BLOCK_VECTORS), ("q", searches, BLOCK_QUERIES)):
        blocks = [1] * len(tree.centroids)
        for row in frame.groupBy("leaf").count().collect():
            blocks[row.leaf] = -(-row["count"] // most)
        n_blocks[name] = F.get(F.lit(blocks), F.col("leaf"))
    every = lambda name: F.explode(F.sequence(F.lit(0), n_blocks[name] - 1)).alias(name)
    own = lambda name, key: F.pmod(F.xxhash64(key), n_blocks[name]).cast("int").alias(name)
    vectors = placed.select("vec_id", "vector", "leaf", own("v", "vec_id"), every("q"))
    searches = searches.select("query_id", "vector", "floor", "leaf", own("q", "query_id"), every("v"))

    def meet(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        vectors, queries = vectors.drop_duplicates("vec_id"), queries.drop_duplicates("query_id")
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"]),
                                queries["query_id"].to_numpy(), np.stack(queries["vector"]), queries["floor"].to_numpy(), k)

    keys = ["leaf", "v", "q"]
    found = vectors.groupBy(*keys).cogroup(searches.groupBy(*keys)).applyInPandas(meet, out)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _calibrated_visits(tree: VectorTree, sample: np.ndarray, placed: DataFrame, queries: DataFrame, k: int) -> int:
    """The leaves a search must visit to meet TARGET_RECALL of the true neighbours of some queries."""
    chosen = queries.orderBy(F.xxhash64("query_id", F.lit("calibration")), "query_id").limit(CALIBRATION_QUERIES).collect()
    if not chosen:
        return 1
    ids, vectors = np.array([r.query_id for r in chosen]), np.array([r.vector for r in chosen])

    floors = floor_scores(vectors, sample, k)

    def compare(batches):
        for batch in batches:
            if len(batch):
                own = batch.column(0).to_numpy()
                found = nearest_in_block(own, _matrix(batch.column(1)), ids, vectors, floors, k)
                leaf = dict(zip(own.tolist(), batch.column(3).to_pylist(), strict=True))
                found["leaf"] = [leaf[x] for x in found["vec_id"].tolist()]
                yield pa.RecordBatch.from_pandas(found.astype({"query_id": "int64", "vec_id": "int64", "score": "float64", "leaf": "int32"}), preserve_index=False)

    nearest = _best(placed.mapInArrow(compare, "query_id long, vec_id long, score double, leaf int"), k)
    turns = {q: {leaf: n for n, leaf in enumerate(tree.best_bins(p), 1)} for q, p in zip(ids.tolist(), vectors @ tree.centroids.T, strict=True)}
    needed = sorted(turns[row.query_id][row.leaf] for row in nearest.select("query_id", "leaf").collect())
    return needed[int(np.ceil(TARGET_RECALL * len(needed))) - 1] if needed else 1
