"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves the space again and again by random hyperplanes. A query
walks all trees through one priority queue, nearest leaves first, until they
hold enough vectors. Those are its candidates: each is compared with it once,
by exact distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.text import save


@dataclass
class Forest:
    """Complete binary trees as heaps: ``planes[tree, node]`` and ``cuts[tree, node]``; leaves are numbered from 0."""

    planes: np.ndarray
    cuts: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, ``[vector, tree]``."""
        out = np.zeros((len(vectors), len(self.planes)), np.int64)
        for t, (planes, cuts) in enumerate(zip(self.planes, self.cuts, strict=True)):
            for _ in range(self.depth):
                node = out[:, t]
                out[:, t] = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, planes[node]) > cuts[node])
        return out - (2**self.depth - 1)

    def search(self, vector: np.ndarray, sizes: np.ndarray, most: float) -> np.ndarray:
        """The leaves ``tree * 2**depth + leaf`` visited until they hold ``most`` vectors, by ``sizes[tree, leaf]``.

        They come in order of the largest distance to a plane crossed on the way.
        """
        side, inner = (self.planes @ vector - self.cuts).tolist(), 2**self.depth - 1
        queue, found, held = [(0.0, tree, 0) for tree in range(len(self.planes))], [], 0
        while queue and held < most:
            crossed, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append(tree * (inner + 1) + node - inner)
                held += sizes[tree, node - inner]
                continue
            apart = side[tree][node]
            near = 2 * node + 1 + (apart > 0)
            heapq.heappush(queue, (crossed, tree, near))
            heapq.heappush(queue, (max(crossed, abs(apart)), tree, 4 * node + 3 - near))
        return np.array(found, np.int32)


def grow_forest(sample: np.ndarray, trees: int, depth: int, seed: int = 0) -> Forest:
    """Trees that cut a sample at the median of its projections on the line between two of its vectors."""
    rng = np.random.default_rng(seed)
    planes, cuts = np.zeros((trees, 2**depth - 1, sample.shape[1])), np.zeros((trees, 2**depth - 1))
    for t in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(2**depth - 1):
            own = rows.pop(node)
            pair = sample[rng.choice(own, 2, replace=False)] if len(own) > 1 else rng.normal(size=(2, sample.shape[1]))
            plane = pair[0] - pair[1]
            planes[t, node] = plane / max(np.linalg.norm(plane), 1e-12)
            along = sample[own] @ planes[t, node]
            cuts[t, node] = np.median(along) if len(own) else 0.0
            rows[2 * node + 1], rows[2 * node + 2] = own[along <= cuts[t, node]], own[along > cuts[t, node]]
    return Forest(planes, cuts, depth)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Block:
    """Some of the vectors, with the places of those in each leaf of each tree."""

    nodes: np.ndarray
    vectors: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, vectors: np.ndarray, leaves: np.ndarray, per_tree: int) -> Block:
        keys = (leaves.astype(np.int64) + np.arange(leaves.shape[1]) * per_tree).T.ravel()
        order = np.argsort(keys, kind="stable")
        bounds = np.searchsorted(keys[order], np.arange(leaves.shape[1] * per_tree + 1))
        return cls(nodes, vectors, (order % max(len(nodes), 1)).astype(np.int32), bounds)

    def nearest(self, vector: np.ndarray, leaves: np.ndarray | None, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest nodes in these leaves, or in all, with their distances."""
        nodes, vectors = self.nodes, self.vectors
        if leaves is not None:
            seen = np.zeros(len(nodes), bool)
            for leaf in leaves:
                seen[self.places[self.bounds[leaf]:self.bounds[leaf + 1]]] = True
            nodes, vectors = nodes[seen], vectors[seen]
        apart = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
        if len(apart) > 4 * k:
            near = np.flatnonzero(apart <= np.partition(apart, k - 1)[k - 1])
            nodes, apart = nodes[near], apart[near]
        best = np.lexsort((nodes, apart))[:k]
        return nodes[best], apart[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, candidates: int | None = None, exact: bool = False,
                       trees: int = 32, most_depth: int = 8, sample_rows: int = 20_000, block_rows: int = 200_000,
                       id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` nearest vectors found for every row that ``is_query`` marks.

    The score is the Euclidean distance in double precision on the original
    vectors; ties go to the smaller id and a row is no neighbour of itself. The
    trees are grown on at most ``sample_rows`` vectors; every vector is indexed.

    A query visits leaves until they hold ``candidates`` vectors, where one
    found in several trees counts in each but is compared once. By default that
    is 0.7 times as many as there are vectors: enough for a recall of 0.9 where
    they have no clusters at all, for which about half of them are compared.
    Clustered vectors need far fewer, whatever their number. ``exact`` compares
    every query with every vector instead.

    Vectors that are null, zero, or have null or non-finite components take no
    part; those of each length are searched among their own. Equal vectors are
    indexed and searched once, with their ``k + 1`` smallest ids, so repeats
    cost nothing. Ids are whole numbers; a repeated row counts once. Other
    columns are not read; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("query"))
    rows = rows.filter(usable(F.col("vector"))).withColumn("key", F.xxhash64("vector")).dropDuplicates(["id"])
    first = Window.partitionBy("key", "vector").orderBy("id")
    few = rows.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    nodes = save(few.groupBy("key", "vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    queries = save(rows.filter("query").join(nodes.select("key", "vector", "node"), ["key", "vector"]).select(
        F.col("id").alias("query_id"), "node"), "queries")

    met = None
    for size, count in nodes.groupBy(F.size("vector")).count().collect():
        own = nodes.filter(F.size("vector") == size).select("node", "vector")
        asked = own.join(queries.select("node").distinct(), "node", "left_semi")
        wanted = float("inf") if exact else max(candidates or 0.7 * count, 2_500, trees * (k + 1))
        part = _search(own, asked, count, k + 1, wanted, trees, most_depth, sample_rows, math.ceil(count / block_rows))
        met = part if met is None else met.unionAll(part)
    if met is None:
        met = nodes.select(F.col("node").alias("query"), "node", F.lit(0.0).alias("score"))

    ids = nodes.select("node", F.explode("ids").alias("id"))
    found = met.join(ids, "node").withColumn(
        "place", F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))).filter(F.col("place") <= k + 1)
    mine = queries.join(found.select(F.col("query").alias("node"), "id", "score"), "node").filter("id <> query_id")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return mine.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def _search(nodes: DataFrame, asked: DataFrame, count: int, k: int, wanted: float, trees: int, most_depth: int, sample_rows: int,
            blocks: int) -> DataFrame:
    """``query, node, score`` of the ``k`` nearest candidates that each block of the nodes has for each query.

    A task holds one block of vectors and lets the queries pass by, so neither
    the number of queries nor that of candidates needs memory.
    """
    context = nodes.sparkSession.sparkContext
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("vector").toArrow()
    depth = min(most_depth, max(int(math.log2(max(sample.num_rows, 1) / 8)), 0))
    forest = context.broadcast(grow_forest(_matrix(sample["vector"]), trees, depth))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                leaves = forest.value.leaves(_matrix(batch.column("vector"))).astype("<u2")
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in leaves], pa.binary())],
                                                 names=["node", "vector", "leaves"])

    def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros((trees, 2**depth), np.int64)
        for batch in batches:
            leaves = np.frombuffer(b"".join(batch.column("leaves").to_pylist()), "<u2").reshape(-1, trees)
            for tree in range(trees):
                sizes[tree] += np.bincount(leaves[:, tree], minlength=2**depth)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sizes.size)), pa.array(sizes.ravel())], names=["leaf", "size"])

    kind = nodes.schema["vector"].dataType.simpleString()
    index = save(nodes.mapInArrow(place, f"node long, vector {kind}, leaves binary"), "index")
    held = np.zeros(trees * 2**depth, np.int64)
    for leaf, size in index.select("leaves").mapInArrow(count_leaves, "leaf long, size long").groupBy("leaf").sum("size").collect():
        held[leaf] = size
    held = held.reshape(trees, -1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b"" if wanted == float("inf") else forest.value.search(v, held, wanted).astype("<i4").tobytes()
                     for v in _matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=["node", "vector", "leaves"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, now = None, [], None
        for batch in batches:
            numbers, is_asked = batch.column("block").to_numpy(), batch.column("asked").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | np.diff(is_asked)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                own = batch.slice(start, end - start)
                if not own.num_rows:
                    continue
                if numbers[start] != now:
                    now, parts, block = numbers[start], [], None
                if not is_asked[start]:
                    leaves = np.frombuffer(b"".join(own.column("leaves").to_pylist()), "<u2").reshape(-1, trees)
                    parts.append((own.column("node").to_numpy(), _matrix(own.column("vector")), leaves))
                    continue
                if block is None:
                    if not parts:
                        continue
                    block, parts = Block.of(*map(np.concatenate, zip(*parts, strict=True)), 2**depth), []
                out = []
                for node, vector, leaves in zip(own.column("node").to_pylist(), _matrix(own.column("vector")),
                                                own.column("leaves").to_pylist(), strict=True):
                    near, apart = block.nearest(vector, np.frombuffer(leaves, "<i4") if leaves else None, k)
                    out.append((np.full(len(near), node), near, apart))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)],
                                                 names=["query", "node", "score"])

    inside = index.select((F.abs(F.xxhash64("node")) % blocks).alias("block"), F.lit(False).alias("asked"), "*")
    probes = asked.mapInArrow(visit, f"node long, vector {kind}, leaves binary").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asked"), "*")
    return inside.unionAll(probes).repartition("block").sortWithinPartitions("block", "asked").mapInArrow(
        rank, "query long, node long, score double")
