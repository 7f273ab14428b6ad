"""Exact top-k search by inner product with a KD-tree on every shard of the vectors.

A shard's vectors are split at the median of their widest component again and
again. Each node of the tree knows the tight box around its vectors, which
bounds the product of any of them with a query. A query visits the nodes best
bound first and stops when no bound reaches its k-th best score so far. That
score is carried on: each query searches one shard first and takes its k-th
score along to all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refpay.session import scratch_store_path

SHARD_ROWS = 8_192
LEAF_ROWS = 128
QUERY_BLOCK = 4_096
SCALE = 1_024

_TREE = "shard long, ids binary, vectors binary, nodes binary, boxes binary"
_FOUND = "query_id long, vec_id long, score long"
_LEAST, _MOST = -(2**63), 2**63 - 1


def quantise(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector array<double>) with floor(scale * x) for each component x.

    Rows without an id, with a null vector, or with a component that is null or
    not finite take no part. Components beyond 64 bits are held at the ends of
    that range.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return embeddings.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros, which add nothing to a product."""
    width = max(map(len, vectors), default=0)
    return np.stack([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in vectors])


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    """The shard's tree: vectors in leaf order; per node its first and last row and its left child (0 for leaves)."""
    points, order = _matrix(rows["vector"]), np.arange(len(rows))
    nodes, boxes, at = [[0, len(rows), 0]], [], 0
    while at < len(nodes):
        start, end, _ = nodes[at]
        own = points[order[start:end]]
        low, high = own.min(axis=0), own.max(axis=0)
        boxes.append((low, high))
        if end - start > LEAF_ROWS and (high > low).any():
            middle = (end - start) // 2
            split = np.argpartition(own[:, np.argmax(high - low)], middle)
            order[start:end] = order[start:end][split]
            nodes[at][2] = len(nodes)
            nodes += [[start, start + middle, 0], [start + middle, end, 0]]
        at += 1
    packed = [rows["vec_id"].to_numpy(np.int64)[order], points[order], np.array(nodes, np.int64), np.array(boxes)]
    return pd.DataFrame([[rows["shard"].iloc[0], *(a.tobytes() for a in packed)]], columns=["shard", "ids", "vectors", "nodes", "boxes"])


def _products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products, held to the range of a 64-bit integer."""
    if len(query) * float(np.abs(points).max(initial=0)) * float(np.abs(query).max(initial=0)) < 2**53:
        return (points @ query).astype(np.int64)
    whole = [int(q) for q in query]
    return np.array([min(max(sum(int(p) * q for p, q in zip(row, whole)), _LEAST), _MOST) for row in points], np.int64)


def _search(ids, points, nodes, boxes, query_id: int, query: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
    """The best k of a shard as (score, -vec_id), leaving out what scores below ``least``."""
    # In floating point a bound may be rounded down, so it gets a margin.
    bounds = np.where(query >= 0, boxes[:, 1], boxes[:, 0]) @ query
    bounds += 1e-9 * (np.maximum(np.abs(boxes[:, 0]), np.abs(boxes[:, 1])) @ np.abs(query))
    best: list[tuple[int, int]] = []
    waiting = [(-bounds[0], 0)]
    while waiting:
        bound, at = heapq.heappop(waiting)
        if -bound < (max(least, best[0][0]) if len(best) == k else least):
            break
        start, end, child = nodes[at]
        if child:
            for c in (child, child + 1):
                heapq.heappush(waiting, (-bounds[c], c))
            continue
        scores = _products(points[start:end], query)
        floor = max(least, best[0][0]) if len(best) == k else least
        for n in np.flatnonzero(scores >= floor):
            item = int(scores[n]), -int(ids[start + n])
            if -item[1] == query_id:
                continue
            if len(best) < k:
                heapq.heappush(best, item)
            elif item > best[0]:
                heapq.heapreplace(best, item)
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For every row of (vec_id, vector) where ``is_query`` holds, the k rows of highest inner product.

    A row never finds itself or rows of its own id. Ties go to the smaller id;
    queries with fewer than k candidates get all. Returns query_id, rank (from
    1), vec_id and score. Vectors of different length are compared as if the
    shorter ended in zeros; products beyond 64 bits are held at the ends of
    that range. The trees are written once, and blocks of queries meet them one
    at a time, so a task holds one tree and one block.
    """
    spark = vectors.sparkSession
    path = scratch_store_path(spark, "vector-trees")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("vec_id", F.lit("shard")), F.lit(shards))
    vectors.withColumn("shard", shard).groupBy("shard").applyInPandas(_tree, _TREE).write.parquet(path)
    trees = spark.read.parquet(path)

    queries = vectors.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))

    def search(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (batch.slice(n, 1) for batch in pairs for n in range(len(batch))):
            row = pair.to_pylist()[0]
            ids, nodes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["nodes"], np.int64).reshape(-1, 3)
            width = len(row["vectors"]) // 8 // len(ids)
            points = np.frombuffer(row["vectors"]).reshape(len(ids), width)
            boxes = np.frombuffer(row["boxes"]).reshape(len(nodes), 2, width)
            found = []
            for q in row["queries"]:
                query = np.zeros(width)
                query[: len(q["vector"])] = q["vector"][:width]
                least = _LEAST if q["least"] is None else q["least"]
                found += [(q["vec_id"], -minus, score) for score, minus in _search(ids, points, nodes, boxes, q["vec_id"], query, k, least)]
            columns = list(zip(*found)) or [[]] * 3
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def packed(queries: DataFrame) -> DataFrame:
        return queries.withColumn("block", block).groupBy("block").agg(F.collect_list(F.struct("vec_id", "vector", "least")).alias("queries"))

    home = F.pmod(F.col("block"), F.lit(shards))
    unbounded = packed(queries.withColumn("least", F.lit(None).cast("long")))
    first = trees.join(unbounded, F.col("shard") == home).mapInArrow(search, _FOUND).checkpoint()
    least = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    bounded = packed(queries.join(least, queries["vec_id"] == least["query_id"], "left").select("vec_id", "vector", "least"))
    # Tasks read the blocks for themselves: a copy per shard would have to be shuffled, or broadcast through the driver.
    others = trees.join(bounded.hint("shuffle_replicate_nl"), F.col("shard") != home).mapInArrow(search, _FOUND)
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.unionByName(others).withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
