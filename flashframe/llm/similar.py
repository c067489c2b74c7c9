"""Pairs of similar vectors within a label, by a dual traversal of cover trees.

Vectors are nested in levels of balls whose radii halve. Two trees are walked together from the
top: a pair of balls too far apart is left out with all that it holds, a pair so close that
every two members are similar is counted as a whole, and only the rest is opened.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.components import joined_roots
from flashframe.llm.tables import stored
from flashframe.llm.vectors import matrix, usable
from flashframe.operators.components import components
from flashframe.sources.tables import read_table

#: Vectors of a tree; larger cells are cut into trees that are compared pair by pair.
TILE = 2048
RADII = (1.0, 0.5, 0.25, 0.125)


def _unit(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    x = matrix(vectors, width)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _balls(x: np.ndarray, rows: np.ndarray, radius: float) -> list[np.ndarray]:
    """Splits ``rows`` into balls: each begins with its centre and holds rows within ``radius`` of it."""
    balls = []
    while len(rows):
        near = x[rows[:64]] @ x[rows].T >= 1 - radius**2 / 2
        free = np.ones(len(rows), bool)
        for i, line in enumerate(near):
            if free[i]:
                line = line & free
                line[i] = True
                free &= ~line
                balls.append(np.r_[rows[i], rows[line & (np.arange(len(rows)) != i)]])
        rows = rows[free]
    return balls


class _Level:
    """Balls of one level: members one after the other, each ball's centre, reach and children."""

    def __init__(self, x: np.ndarray, balls: list[np.ndarray]) -> None:
        self.sizes = np.array([len(b) for b in balls])
        self.starts = np.r_[0, np.cumsum(self.sizes)[:-1]]
        self.members = np.concatenate(balls)
        self.centres = self.members[self.starts]
        off = x[self.members] - x[np.repeat(self.centres, self.sizes)]
        self.reach = np.maximum.reduceat(np.sqrt((off * off).sum(1)), self.starts)


def _tree(x: np.ndarray, rows: np.ndarray) -> tuple[list[_Level], list[np.ndarray]]:
    """Levels from the largest radius to single vectors, and where each ball's children begin."""
    balls = _balls(x, rows, RADII[0])
    levels, children = [_Level(x, balls)], []
    for radius in (*RADII[1:], 0.0):
        parts = [[b] if len(b) == 1 else _balls(x, b, radius) if radius else list(b[:, None]) for b in balls]
        children.append(np.r_[0, np.cumsum([len(p) for p in parts])])
        balls = [ball for p in parts for ball in p]
        levels.append(_Level(x, balls))
    return levels, children


def _opened(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the ball pairs ``a, b``."""
    n, m = left[a + 1] - left[a], right[b + 1] - right[b]
    pair = np.repeat(np.arange(len(a)), n * m)
    nth = np.arange(len(pair)) - np.repeat(np.cumsum(n * m) - n * m, n * m)
    return left[a][pair] + nth // m[pair], right[b][pair] + nth % m[pair]


def similar_pairs(x: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float):
    """Yields ``(a, b)``: arrays of rows, each of ``a`` similar to the one of ``b`` at its place, or
    to every row of ``b`` if ``b`` comes as a tuple of one array. Every unordered pair comes once;
    ``left`` and ``right`` are the same rows or have none in common."""
    far, same = np.sqrt(2 - 2 * cosine), left is right
    one, one_children = _tree(x, left)
    two, two_children = (one, one_children) if same else _tree(x, right)
    # The top balls meet as blocks of a matrix, and only pairs that may hold links are walked down.
    for at in range(0, len(one[0].sizes), 256):
        apart = np.sqrt(np.maximum(0, 2 - 2 * x[one[0].centres[at : at + 256]] @ x[two[0].centres].T))
        a, b = np.nonzero(apart - one[0].reach[at : at + 256, None] - two[0].reach <= far + 1e-6)
        met = (at + a <= b) | (not same)
        yield from _descent(x, (one, one_children), (two, two_children), at + a[met], b[met], cosine)


def _descent(x: np.ndarray, left: tuple, right: tuple, a: np.ndarray, b: np.ndarray, cosine: float):
    """The similar pairs, as :func:`similar_pairs` yields them, below the pairs ``a, b`` of top balls of two trees."""
    (one, one_children), (two, two_children) = left, right
    far, same, todo = np.sqrt(2 - 2 * cosine), left[0] is right[0], [(0, a, b)]
    while todo:
        level, a, b = todo.pop()
        if len(a) > 50_000:
            todo += [(level, a[:50_000], b[:50_000]), (level, a[50_000:], b[50_000:])]
            continue
        p, q = one[level], two[level]
        u, v = x[p.centres[a]], x[q.centres[b]]
        if level == len(one) - 1:
            close = (np.einsum("ij,ij->i", u, v) >= cosine) & ((p.centres[a] != q.centres[b]) | (not same))
            yield p.centres[a[close]], q.centres[b[close]]
            continue
        apart = np.sqrt(((u - v) ** 2).sum(1))
        reach = p.reach[a] + q.reach[b]
        sure = (apart + reach < far - 1e-9) & (p.sizes[a] * q.sizes[b] > 1) & ((a != b) | (not same))
        for i, j in zip(a[sure], b[sure]):
            inner = lambda t, k: t.members[t.starts[k] : t.starts[k] + t.sizes[k]]
            yield inner(p, i), (inner(q, j),)
        keep = ~sure & (apart - reach <= far + 1e-9)
        a, b = _opened(a[keep], b[keep], one_children[level], two_children[level])
        if same:
            a, b = a[a <= b], b[a <= b]
        if len(a):
            todo.append((level + 1, a, b))


def _links(width: int, cosine: float):
    def links(group: pa.Table) -> pa.Table:
        key, copies = group["key"].to_numpy(), group["copies"].to_numpy()
        home, tile = np.array(group["home"].to_pylist(), bool), group["tile"].to_numpy()
        x = _unit(group["vector"], width)
        count, root = np.zeros(len(x), np.int64), np.arange(len(x))
        own, visiting = np.flatnonzero(home), np.flatnonzero(~home)
        low, high = group["first"][0].as_py(), group["last"][0].as_py()
        # Visitors meet the cell's own vectors, never each other.
        if low == high:
            sides = [(own, own), (own, visiting)]
        else:
            at = lambda rows, t: rows[tile[rows] == t]
            sides = [(at(own, low), at(own, high)), (at(own, low), at(visiting, high)), (at(own, high), at(visiting, low))]
        for left, right in sides:
            if not len(left) or not len(right):
                continue
            for a, b in similar_pairs(x, left, right, cosine):
                if isinstance(b, tuple):
                    b = b[0]
                    count[a] += copies[b].sum()
                    count[b] += copies[a].sum()
                    a, b = np.r_[a, np.full(len(b), a[0])], np.r_[np.full(len(a), b[0]), b]
                else:
                    np.add.at(count, a, copies[b])
                    np.add.at(count, b, copies[a])
                new = root[a] != root[b]
                if new.any():
                    root = joined_roots(len(x), np.r_[a[new], np.arange(len(x))], np.r_[b[new], root])
        found = np.flatnonzero((count > 0) | (root != np.arange(len(x))))
        return pa.table({"a": key[found], "b": key[root[found]], "links": count[found]})

    return links


def _visits(pivots: np.ndarray, reach: np.ndarray | None, far: float):
    """A vector's cell first, then the other cells that may hold a vector similar to it. A pair meets
    in the later of its two cells."""

    def visits(vectors: pa.Array) -> pa.Array:
        x = _unit(vectors, pivots.shape[1])
        away = np.sqrt(np.maximum(0, 2 - 2 * x @ pivots.T))
        home = away.argmin(1)
        if reach is None:
            fields = [pa.array(home), pa.array(away.min(1))]
            return pa.StructArray.from_arrays(fields, ["cell", "away"])
        later = (np.arange(len(pivots)) > home[:, None]) & (away <= reach + far + 1e-6)
        return pa.array([[h, *np.flatnonzero(line)] for h, line in zip(home, later)], pa.list_(pa.int64()))

    return visits


def similar(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links ``vectors`` (``vec_id, embedding, label``) of equal label whose cosine is at least ``cosine``.

    Returns one row per row: ``vec_id, n_links`` (other rows linked directly), ``component_id``
    (the smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (``vec_id = component_id``). Rows with a null label, and vectors that are null, empty, zero or
    hold null or non-finite components link with nothing; shorter vectors count as ending in
    zeros. Repeated rows link with each other. Other columns are not carried.
    """
    spark = vectors.sparkSession
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    good = usable(F.col("embedding")) & F.col("label").isNotNull() & (length > 0)
    key = F.when(F.coalesce(good, F.lit(False)), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", F.col("label").alias("group"), F.col("embedding").alias("vector"), key.alias("key"))
    texts = rows.where("key IS NOT NULL").groupBy("key", "group", "vector")
    distinct = stored(texts.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")), "vectors")
    width, largest = distinct.groupBy("group").agg(F.max(F.size("vector")).alias("w"), F.count("*").alias("n")).agg(F.max("w"), F.max("n")).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not width:
        return alone
    # Cells of about four trees in the largest group; their number is bounded, the trees' is not.
    wanted = min(256, 1 + largest // (4 * TILE))
    pivots = _unit(distinct.orderBy("key").limit(wanted).select("vector").toArrow()["vector"], width)
    far = float(np.sqrt(2 - 2 * cosine))
    place = F.arrow_udf(_visits(pivots, None, far), "cell bigint, away double")
    reach = np.zeros(len(pivots))
    for r in distinct.select(place("vector").alias("p")).groupBy("p.cell").agg(F.max("p.away").alias("reach")).collect():
        reach[r["cell"]] = r["reach"]
    cells = F.arrow_udf(_visits(pivots, reach, far), "array<bigint>")
    met = distinct.withColumn("cells", cells("vector")).select(
        "key", "group", "vector", "copies", F.posexplode("cells").alias("nth", "cell")
    )
    met = stored(met.withColumn("home", F.col("nth") == 0).drop("nth"), "visits")
    sizes = met.groupBy(F.col("group").alias("g"), F.col("cell").alias("c")).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = met.join(sizes, (F.col("group") == F.col("g")) & (F.col("cell") == F.col("c")))
    dealt = dealt.withColumn("tile", F.pmod(F.col("key"), F.col("tiles"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    )
    dealt = dealt.select(
        "key", "vector", "copies", "home", "tile", "group", "cell",
        F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("last"),
    )
    found = stored(
        dealt.groupBy("group", "cell", "first", "last").applyInArrow(_links(width, cosine), "a bigint, b bigint, links bigint"),
        "links",
    )
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    joined = components(found.select("a", "b"))
    named = (
        distinct.join(joined, distinct["key"] == joined["node"], "left")
        .select("key", "copies", "first", F.coalesce("component", "key").alias("component"))
        .join(counts, F.col("key") == F.col("a"), "left")
    )
    names = named.groupBy(F.col("component").alias("of")).agg(F.min("first").alias("smallest"))
    named = named.join(names, F.col("component") == F.col("of")).select(
        F.col("key").alias("k"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), "smallest"
    )
    component = F.coalesce("smallest", "vec_id")
    return rows.join(named, F.col("key") == F.col("k"), "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links among all stored embeddings."""
    return similar(read_table(spark, tables_dir, "embeddings"))
