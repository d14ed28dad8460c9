"""Nearest neighbours through a permutation index.

Every vector is described by the order in which it meets its nearest pivots and
posted in those pivots' inverted files. Vectors near each other see the pivots
in a similar order, so a query ranks the vectors posted with its own pivots by
how much the orders differ (Spearman's footrule) and compares only the best of
them exactly.

The index and the queries are both cut into blocks; each pair of blocks is one
small task, whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as rows in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def pivot_places(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """The ``depth`` nearest pivots of each vector, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :depth]


def search_block(queries: pa.Table, rows: pa.Table, pivots: np.ndarray, depth: int, part: float, k: int) -> pa.Table:
    """The ``k`` best rows of one index block for each query of one query block."""
    vectors, wanted = matrix(rows["vector"]), matrix(queries["vector"])
    ids = rows["vec_id"].to_numpy()
    norms = np.sqrt((vectors**2).sum(axis=1))
    # Of long vectors the inner product is large even at a wide angle. One more coordinate
    # that fills all vectors up to the same length makes the order by angle the same as by product.
    longest = norms.max()
    filled = np.column_stack([vectors, np.sqrt(np.maximum(longest**2 - norms**2, 0))]) / longest
    asked = np.column_stack([wanted, np.zeros(len(wanted))]) / np.sqrt((wanted**2).sum(axis=1))[:, None]
    pivots = np.column_stack([pivots, np.zeros(len(pivots))])
    places = pivot_places(filled, pivots, depth)
    # The inverted files: for each pivot the rows that list it, and where.
    order = np.argsort(places.ravel(), kind="stable")
    posted, at = np.divmod(order, depth)
    starts = np.searchsorted(places.ravel()[order], np.arange(len(pivots) + 1))
    found = min(len(ids), max(4 * k, int(part * len(ids))))
    distinct = len(np.unique(ids))
    out: list[list[np.ndarray]] = [[], [], []]
    for query, own, list_of in zip(queries["vec_id"].to_pylist(), wanted, pivot_places(asked, pivots, depth), strict=True):
        files = [slice(starts[p], starts[p + 1]) for p in list_of]
        # The footrule is depth * (depth + 1) - 2 * the sum of (depth - the later place) over common pivots.
        near = np.concatenate([depth - np.maximum(at[f], i) for i, f in enumerate(files)])
        near = np.bincount(np.concatenate([posted[f] for f in files]), weights=near, minlength=len(ids))
        size = found
        best = np.argpartition(-near, size - 1)[:size]
        # Several vectors of one id count once, so they may leave too few ids.
        while distinct < len(ids) and size < len(ids) and len(np.unique(ids[best])) < min(4 * k, distinct):
            size = min(2 * size, len(ids))
            best = np.argpartition(-near, size - 1)[:size]
        best = best[ids[best] != query]
        scores = (vectors[best] * own).sum(axis=1)
        order = np.lexsort((ids[best], -scores))
        if distinct < len(ids):
            order = order[np.sort(np.unique(ids[best][order], return_index=True)[1])]
        best, scores = best[order[:k]], scores[order[:k]]
        for column, value in zip(out, (np.full(len(best), query), ids[best], scores), strict=True):
            column.append(value)
    return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), out, strict=True)})


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, pivots: int = 256, depth: int = 48, part: float = 0.25, block: int = 8192
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both are (vec_id, vector). Returns (query_id, rank, vec_id, score), ties to
    the smaller vec_id; rows with the query's id are left out, and of several
    rows with one id the best counts. Vectors that are
    NULL or zero, hold NULL or non-finite numbers, have no id, or have another
    length than most take no part; no usable vectors give no rows.

    ``pivots`` rows, chosen by a hash of their id, describe all vectors by their
    ``depth`` nearest of them. ``part`` of each index block, the best by
    footrule, is compared exactly: more of it finds more of the true neighbours.
    """
    work = WorkTables(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        numbers = F.transform("vector", lambda x: x.cast("double"))
        good = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
        return df.select(F.col("vec_id").cast("bigint"), numbers.alias("vector")).where(good & F.col("vec_id").isNotNull())

    rows = work.save(usable(vectors).distinct())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    rows = rows.where(F.size("vector") == length.n)
    # Of equal vectors only the k + 1 smallest ids can be in an answer. Filtered row numbers
    # are cut to that many in each task first, so a vector with very many copies stays small.
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = work.save(rows.withColumn("_copy", copies).where(F.col("_copy") <= k + 1).drop("_copy"))
    chosen = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toArrow()["vector"])
    chosen /= np.sqrt((chosen**2).sum(axis=1))[:, None]
    depth = min(depth, len(chosen))

    asked = work.save(usable(queries).where(F.size("vector") == length.n).dropDuplicates(["vec_id"]))
    index_blocks, query_blocks = (-(-df.count() // size) or 1 for df, size in ((rows, block), (asked, 512)))
    number = lambda blocks: F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
    left = asked.select("*", number(query_blocks).alias("q"), every(index_blocks).alias("b"))
    right = rows.select("*", number(index_blocks).alias("b"), every(query_blocks).alias("q"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return search_block(queries, rows, chosen, depth, part, k)

    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(search, "query_id long, vec_id long, score double")
    # All rows of an id lie in one block, which gives the best of them.
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = Catalogue(spark, root).raw("embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
