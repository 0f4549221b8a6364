"""Exact search of the k vectors with the highest inner product, by columnar branch-and-bound.

Vectors lie in blocks in vertical layout.  A query's scores grow by one
group of dimensions at a time; after each, the Cauchy-Schwarz bound on the
dimensions that remain drops every candidate that can no longer reach the
k-th best score, and the rest are compacted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_library

FOUND_SCHEMA = "query_id long, vec_id long, score long"


def search_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, step: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the candidates that may be among the k best of a block.

    columns: dimensions x candidates; rest[g]: each candidate's length over
    the dimensions from group g on.  All values are whole numbers.
    """
    alive, scores = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for group, first in enumerate(range(0, len(query), step)):
        scores = scores + query[first:first + step] @ columns[first:first + step, alive]
        after = query[first + step:]
        reach = np.sqrt(after @ after) * rest[group + 1, alive] * (1 + 1e-9)
        if len(alive) > k:
            least = np.partition(scores - reach, -k)[-k]
            keep = scores + reach >= least - 1e-6
            alive, scores = alive[keep], scores[keep]
    return alive, scores


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, block: int = 8192, step: int = 16) -> DataFrame:
    """The k best candidates (query_id, rank, vec_id, score) of each query row among all other rows.

    A component x counts as floor(scale * x); the score is the inner product
    of those whole numbers, exact below 2**53, ties to the smaller vec_id.
    Null vectors, those with null or non-finite components and rows without
    a vec_id take no part;
    missing trailing components count as 0.  Rows with a query's own vec_id
    are no candidates; repeated candidates count each for itself and
    repeated queries once; further columns are ignored.  Queries and
    candidates meet block by block, so that no task holds more than two
    blocks.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = vectors.select(
        F.col("vec_id").cast("long"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("double")).alias("vector")) \
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    counts = whole.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    n_blocks, q_blocks = -(-counts.n // block) or 1, -(-counts.q // block) or 1
    spread = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    candidates = whole.select(spread(n_blocks).alias("c"), others.alias("q"), "vec_id", "vector")
    queries = whole.where("is_query").dropDuplicates(["vec_id"]).select(blocks.alias("c"), spread(q_blocks).alias("q"), "vec_id", "vector")

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        asked_vectors, ids = asked.column("vector").to_pylist(), given.column("vec_id").to_numpy()
        given_vectors = given.column("vector").to_pylist()
        size = max([1, *map(len, asked_vectors), *map(len, given_vectors)])
        columns = np.zeros((size, len(ids)))
        for at, vector in enumerate(given_vectors):
            columns[:len(vector), at] = vector
        squares = np.add.reduceat(columns ** 2, np.arange(0, size, step), axis=0)
        rest = np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros(len(ids))]))
        out = []
        for query_id, vector in zip(asked.column("vec_id").to_pylist(), asked_vectors):
            own = int((ids == query_id).sum())
            at, scores = search_block(np.pad(np.array(vector, float), (0, size - len(vector))), columns, rest, step, k + own)
            at, scores = at[ids[at] != query_id], scores[ids[at] != query_id]
            best = np.lexsort((ids[at], -scores))[:k]
            out += [(query_id, int(ids[at[b]]), int(scores[b])) for b in best]
        return pa.table([pa.array([r[j] for r in out], pa.int64()) for j in range(3)], ["query_id", "vec_id", "score"])

    ship_library()
    found = queries.groupBy("c", "q").cogroup(candidates.groupBy("c", "q")).applyInArrow(search, FOUND_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
