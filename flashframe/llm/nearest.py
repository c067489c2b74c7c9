"""Exact top-k search by inner product: a Voronoi join of queries and stored vectors.

Stored vectors belong to the cell of their nearest pivot. A small summary of each cell (how far its
vectors lie from the pivot, and the few that lie closest) bounds what it can offer a query. A
query goes only to cells that can still improve on its k best scores so far, and is answered
there by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashframe.llm.tables import stored
from flashframe.llm.vectors import matrix, usable
from flashframe.sources.tables import read_table

#: Vectors, and queries, that one task compares at a time.
TILE = 8192


def _whole(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return np.floor(256 * matrix(vectors, width))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def _assign(pivots: np.ndarray):
    def assign(vectors: pa.Array) -> pa.Array:
        x = _whole(vectors, pivots.shape[1])
        away = _distances(x, pivots)
        cell = away.argmin(1)
        fields = [pa.array(cell), pa.array(away[np.arange(len(x)), cell]), pa.array(np.sqrt((x * x).sum(1)))]
        return pa.StructArray.from_arrays(fields, ["cell", "away", "norm"])

    return assign


def _needed_cells(pivots: np.ndarray, cells: np.ndarray, near: np.ndarray, near_ids: np.ndarray, k: int):
    """Cells (rows of ``cells``: number, least and greatest distance, greatest norm) each query must see."""

    def needed(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        q = _whole(vectors, pivots.shape[1])
        seen = np.where(ids.to_numpy()[:, None] == near_ids, -np.inf, q @ near.T)
        least = np.sort(seen, axis=1)[:, -k] if seen.shape[1] >= k else np.full(len(q), -np.inf)
        number, low, high, norm = cells.T
        centres = pivots[number.astype(int)]
        away, own = _distances(q, centres), np.sqrt((q * q).sum(1))[:, None]
        gap = np.maximum(0, np.maximum(away - high, low - away))
        most = np.minimum((own**2 + norm**2 - gap**2) / 2, q @ centres.T + own * high)
        wanted = most + 1e-6 * (1 + own * norm) >= least[:, None]
        return pa.array([number[w].astype(int).tolist() for w in wanted], pa.list_(pa.int64()))

    return needed


def _answer(width: int, k: int):
    def answer(group: pa.Table) -> pa.Table:
        asks = np.array(group["asks"].to_pylist(), bool)
        ids, x = group["vec_id"].to_numpy(), _whole(group["vector"], width)
        order = np.argsort(ids[~asks], kind="stable")
        own, rows = ids[~asks][order], x[~asks][order]
        found: list[tuple[int, int, int]] = []
        queries = np.flatnonzero(asks)
        for at in range(0, len(queries) if len(own) else 0, 256):
            block = queries[at : at + 256]
            scores = np.where(ids[block][:, None] == own, -np.inf, x[block] @ rows.T)
            kth = np.partition(scores, max(0, len(own) - k), axis=1)[:, max(0, len(own) - k)]
            for query, line, least in zip(ids[block], scores, kth):
                good = np.flatnonzero((line >= least) & (line > -np.inf))
                best = good[np.argsort(-line[good], kind="stable")[:k]]
                found += [(int(query), int(own[i]), int(line[i])) for i in best]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return answer


def nearest(vectors: DataFrame, queries: Column, k: int = 5, pivots: int = 64) -> DataFrame:
    """For each row of ``vectors`` (``vec_id, embedding``) that ``queries`` selects, the ``k`` others of highest score.

    Components become ``floor(256 * x)`` and the score is the inner product of these whole
    numbers. Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller
    ``vec_id``, and fewer rows come back where there are fewer than ``k``. Rows with a null id, and vectors that are
    null, empty or hold null or non-finite components take no part; shorter vectors count
    as ending in zeros. Rows that share an id never find each other and are one query. Other
    columns are not carried. ``pivots`` rows, chosen by hash, shape the cells but not the result.
    """
    empty = "query_id bigint, rank int, vec_id bigint, score bigint"
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], empty)
    chosen = rows.orderBy(F.xxhash64("vec_id", "vector")).limit(pivots).select("vector").toArrow()
    centres = _whole(chosen["vector"], width)
    assign = F.arrow_udf(_assign(centres), "cell bigint, away double, norm double")
    placed = stored(rows.withColumn("at", assign("vector")).select("vec_id", "vector", "asks", "at.*"), "cells")

    cells = placed.groupBy("cell").agg(F.min("away"), F.max("away"), F.max("norm"), F.count("*").alias("rows")).toPandas()
    closest = F.row_number().over(Window.partitionBy("cell").orderBy("away", "vec_id"))
    near = placed.withColumn("nth", closest).where(F.col("nth") <= k + 1).select("vec_id", "vector").toArrow()
    summary = cells.to_numpy(dtype=float)[:, :4]
    needed = F.arrow_udf(
        _needed_cells(centres, summary, _whole(near["vector"], width), near["vec_id"].to_numpy(), k), "array<bigint>"
    )
    once = placed.where("asks").select("vec_id", "vector").distinct()  # a row delivered twice is one query
    asked = stored(once.select("vec_id", "vector", F.explode(needed("vec_id", "vector")).alias("cell")), "asked")

    # A cell's vectors and its queries are both cut into tiles; each pair of tiles is one group.
    tiles = {int(c): -(-int(n) // TILE) for c, n in zip(cells["cell"], cells["rows"])}
    counts = {r["cell"]: -(-r["count"] // TILE) for r in asked.groupBy("cell").count().collect()}
    of = lambda sizes: F.element_at(F.create_map(*[F.lit(x) for c, n in sizes.items() for x in (c, n)]), F.col("cell"))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), n.cast("bigint") - 1))
    if not counts:
        return spark.createDataFrame([], empty)
    offered = placed.where(F.col("cell").isin(list(counts))).select(
        "vec_id", "vector", F.lit(False).alias("asks"), "cell", deal(of(tiles)).alias("i"), each(of(counts)).alias("j")
    )
    asking = asked.select(
        "vec_id", "vector", F.lit(True).alias("asks"), "cell", each(of(tiles)).alias("i"), deal(of(counts)).alias("j")
    )
    answers = offered.unionByName(asking).groupBy("cell", "i", "j").applyInArrow(
        _answer(width, k), "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = answers.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest stored embeddings of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
