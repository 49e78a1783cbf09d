"""Exact top-k search by inner product with pivot tables.

Every vector's distances to a fixed number of pivots are computed once. For a
query and a candidate, the largest difference of their distances to a pivot is a
lower bound of their own distance, and with the vectors' lengths an upper bound
of their inner product. Candidates are evaluated in the order of this bound until
none left can enter the query's k best.

Queries and candidates meet in blocks of bounded size; each pair of blocks is one
task's work, and the blocks' results are merged by rank.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickflow.llm.storage import stored, table

PIVOTS = 32
BLOCK_QUERIES = 1024
BLOCK_CANDIDATES = 16_384
_STEP = 512


def scaled_components(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of each component as a double; null if the vector or a component is null, NaN or infinite."""
    vector = embedding.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x * scale).cast("double")))


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best candidates of each query by score, then id: query ids, candidate ids, scores.

    Vectors hold whole numbers, so scores and squared distances are exact; the
    bounds get a slack for the rounding of roots.
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    to_pivots, squares = _pivot_distances(vectors, pivots).astype(np.float32), (vectors**2).sum(1)
    found = []
    for query, query_id, distances in zip(queries, query_ids, _pivot_distances(queries, pivots).astype(np.float32)):
        apart = np.abs(to_pivots - distances).max(1).astype(float)
        apart = np.maximum(apart * (1 - 1e-5) - 1, 0)
        bounds = (squares + query @ query - apart**2) / 2 + 1
        bounds[ids == query_id] = -np.inf
        by_bound = np.argsort(-bounds, kind="stable")
        scores, members = np.empty(0), np.empty(0, np.int64)
        for start in range(0, len(ids), _STEP):
            rows = by_bound[start : start + _STEP]
            if bounds[rows[0]] == -np.inf or len(scores) == k and bounds[rows[0]] < scores[-1]:
                break
            rows = rows[bounds[rows] > -np.inf]
            scores = np.concatenate([scores, vectors[rows] @ query])
            members = np.concatenate([members, ids[rows]])
            best = np.lexsort((members, -scores))[:k]
            scores, members = scores[best], members[best]
        found.append((np.full(len(members), query_id), members, scores))
    return tuple(np.concatenate(column) for column in zip(*found))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, n_pivots: int = PIVOTS) -> DataFrame:
    """The k other rows with the highest inner product for every query row: query_id, rank, vec_id, score.

    `vectors` has vec_id and `vector`, whole numbers of one dimension as doubles;
    rows with a null in either take no part. Ties go to the smaller vec_id. Rows
    that repeat a query's vec_id count as the query's own. Other columns are ignored.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows)
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    pivots = np.array([row["vector"] for row in rows.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect()])
    query_blocks, blocks = max(1, -(-asking // BLOCK_QUERIES)), max(1, -(-n // BLOCK_CANDIDATES))
    spread = F.xxhash64("vec_id", F.lit(1))
    all_of = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = rows.where("asks").select(
        "vec_id", "vector", F.pmod(spread, F.lit(query_blocks)).cast("int").alias("query_block"), all_of(blocks).alias("block"))
    candidates = rows.select(
        "vec_id", "vector", F.pmod(spread, F.lit(blocks)).cast("int").alias("block"), all_of(query_blocks).alias("query_block"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        columns = best_in_block(
            np.stack(queries["vector"]), queries["vec_id"].to_numpy(), np.stack(candidates["vector"]), candidates["vec_id"].to_numpy(), pivots, k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    keys = ["query_block", "block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, in whole 1024ths."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", scaled_components(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 100 == 0)
