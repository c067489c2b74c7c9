"""Ranked lexical search: the best documents for every query, exactly, over an index of the corpus.

The index is cut into parts of some thousand documents, in the order of their ids. For one query, a part is
searched best first. An interval of its documents cannot score more than the sum of its terms'
highest impacts there, which range-maximum tables give at once. The most promising interval is split at the
document of its highest impact, until no interval can still reach the best documents found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flashframe.llm.tables import stored
from flashframe.sources.tables import read_table

#: Bytes of text in a part of the index.
PART_BYTES = 2**24
#: Queries that are sent to the tasks at a time.
BLOCK = 1000
#: Intervals that are split at a time, at most.
SPLITS = 256

#: ASCII letters in lower case, digits and all other characters beyond ASCII make terms; the rest are blanks.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))

_PART = "ids array<bigint>, lengths array<int>, terms array<binary>, counts array<int>, docs array<int>, times array<int>"
_PART_TYPE = pa.schema(
    [("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("terms", pa.list_(pa.binary()))]
    + [(c, pa.list_(pa.int32())) for c in ("counts", "docs", "times")]
)


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_TERMS).split()


def _parts(size: int):
    def part(held: list[tuple]) -> pa.RecordBatch:
        held.sort(key=lambda d: (d[0] is None, d[0] or 0))
        names: dict[bytes, int] = {}
        found = [[names.setdefault(t, len(names)) for t in words] for _, words in held]
        term = np.array([t for own in found for t in own], np.int32)
        docs = np.repeat(np.arange(len(held), dtype=np.int32), [len(own) for own in found])
        times = np.array([n for _, words in held for n in words.values()], np.int32)
        order = np.argsort(term, kind="stable")  # a term's documents stay in order
        lengths = [sum(words.values()) for _, words in held]
        row = [[d[0] for d in held], lengths, list(names), np.bincount(term, minlength=len(names)), docs[order], times[order]]
        return pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(row, _PART_TYPE)], schema=_PART_TYPE)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, read = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary())):
                held.append((doc_id.as_py(), Counter(terms(text.as_py()))))
                read += len(text.as_py() or b"")
                if read >= size:
                    yield part(held)
                    held, read = [], 0
        if held:
            yield part(held)

    return build


def index(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """The index of ``docs`` (``doc_id, text``), one row per part: documents with their lengths in terms,
    terms with the number of documents that hold them, and those documents with the term's occurrences."""
    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_parts(part_bytes), _PART)
    return stored(parts, "index", rows_per_file=1)


class Part:
    """A part of the index, prepared for the queries' terms ``wanted``; ``count`` and ``total`` are the
    corpus' documents with a term and all their terms."""

    def __init__(self, row: dict[str, np.ndarray], wanted: pa.Array, count: int, total: int) -> None:
        self.ids, self.size = row["ids"], len(row["ids"])
        ends = np.cumsum(row["counts"], dtype=np.int64)
        place = pa.compute.index_in(row["terms"], wanted)  # of the part's terms among the wanted
        used = np.flatnonzero(place.is_valid())
        sizes = row["counts"][used].astype(np.int64)
        first = np.cumsum(sizes) - sizes
        take = np.repeat(ends[used] - sizes - first, sizes) + np.arange(sizes.sum())
        self.docs, times = row["docs"][take], row["times"][take].astype(np.int64)
        weight = 25 + 75 * row["lengths"].astype(np.int64) * count // max(total, 1)
        self.impact = 10**9 * times // (1000 * times + 8 * weight[self.docs])
        #: Of each wanted term, the first of its places in ``docs`` and how many these are.
        self.first, self.count = np.zeros((2, len(wanted)), np.int64)
        at = place.take(pa.array(used)).to_numpy()
        self.first[at], self.count[at] = first, sizes
        # peaks[h][i] is the place of the highest impact among the 2**h places from i on.
        self.peaks = [np.arange(len(take), dtype=np.int32)]
        while 2 ** len(self.peaks) <= sizes.max(initial=0):
            left, right = self.peaks[-1], self.peaks[-1][2 ** (len(self.peaks) - 1) :]
            padded = np.concatenate([right, left[len(right) :]])
            self.peaks.append(np.where(self.impact[padded] > self.impact[left], padded, left))
        self.peaks = np.stack(self.peaks)

    def best(self, query: np.ndarray, weights: np.ndarray, found: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``found`` and of this part's documents, as ``(-score, id)`` in order. ``query`` holds places among the wanted terms."""
        held = self.count[query] > 0
        query, weights = query[held], weights[held]
        if not len(query):
            return found
        # before[t, d]: the place of the query's term t at document d or after it.
        before = np.zeros((len(query), self.size + 1), np.int32)
        sizes, first = self.count[query], self.first[query]
        places = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        before[np.repeat(np.arange(len(query)), sizes), self.docs[places] + 1] = 1
        before = (np.cumsum(before, axis=1, dtype=np.int32) + first[:, None]).T.copy()

        def bounded(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            """Rows of bound, splitting document, low, high for intervals that hold any term."""
            start, stop = before[low], before[high]
            some = stop > start
            level = np.frexp(np.maximum(stop - start, 1))[1] - 1
            start = np.where(some, start, 0)
            a, b = self.peaks[level, start], self.peaks[level, np.where(some, stop - (1 << level), 0)]
            peak = np.where(self.impact[b] > self.impact[a], b, a)
            gain = np.where(some, self.impact[peak] * weights, 0)
            most = np.take_along_axis(peak, gain.argmax(1)[:, None], 1)[:, 0]
            rows = np.stack([gain.sum(1), self.docs[most], low, high])
            return rows[:, rows[0] > 0]

        open_ = bounded(np.array([0]), np.array([self.size]))
        splits = 1
        while open_.shape[1]:
            if len(found) == k:
                least, last = -found[-1][0], found[-1][1]
                open_ = open_[:, (open_[0] > least) | ((open_[0] == least) & (self.ids[open_[2]] < last))]
            order = np.argsort(-open_[0], kind="stable")
            now, open_ = open_[:, order[:splits]], open_[:, order[splits:]]
            _, doc, low, high = now
            at = before[doc]
            score = np.where(before[doc + 1] > at, self.impact[np.minimum(at, len(self.impact) - 1)] * weights, 0).sum(1)
            found = sorted([*found, *zip((-score).tolist(), self.ids[doc].tolist())])[:k]
            open_ = np.concatenate([open_, bounded(np.r_[low, doc + 1], np.r_[doc, high])], axis=1)
            splits = min(2 * splits, SPLITS)
        return [f for f in found if f[0] < 0]


def _search(queries: list[tuple[int, dict[bytes, int]]], weight: dict[bytes, int], count: int, total: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = {t: i for i, t in enumerate(weight)}
        wanted = pa.array(weight, pa.binary())
        asked = [
            (item, np.array([names[t] for t in own if t in names], int), np.array([n * weight[t] for t, n in own.items() if t in names], int))
            for item, own in queries
        ]
        found = {item: [] for item, _, _ in asked}
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].values for c in batch.schema.names}
                ids = row["ids"].fill_null(NO_ID)
                row = {c: v if c == "terms" else v.to_numpy() for c, v in row.items() if c != "ids"} | {"ids": ids.to_numpy()}
                part = Part(row, wanted, count, total)
                for item, own, weights in asked:
                    found[item] = part.best(own, weights, found[item], k)
        rows = [(item, None if d == NO_ID else d, -s) for item, best in found.items() for s, d in best]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return run


#: Stands for a missing id, which comes after all others.
NO_ID = 2**63 - 1


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, block: int = BLOCK, part_bytes: int = PART_BYTES) -> DataFrame:
    """The ``k`` documents of highest score above 0 for every query, ties to the smaller id.

    ``docs`` holds ``doc_id`` (whole numbers) and ``text``, ``queries`` ``item_id`` and ``text``. Returns ``item_id, rank``
    (from 1), ``doc_id, score``. A term weighs more the fewer documents hold it; its occurrences in a document add
    less and less, and less in long documents. Equal rows of ``queries`` are one query; equal rows of ``docs``
    are documents of their own, and those without an id come last among equals. Null texts match nothing.
    Queries go to the tasks in blocks of about ``block``, so their number is not limited.
    """
    spark = docs.sparkSession
    parts = index(docs, part_bytes)
    count, total = parts.select(
        F.size(F.filter("lengths", lambda n: n > 0)).alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("l")
    ).agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("l"), F.lit(0))).first()
    asked = queries.select("item_id", "text").distinct()
    blocks = max(1, math.ceil(asked.count() / block))
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))), "queries")
    out = None
    for b in range(blocks):
        items = asked.where(F.col("block") == b).select("item_id", "text").collect()
        own = [(i, dict(Counter(terms((r.text or "").encode())))) for i, r in enumerate(items)]
        words = spark.createDataFrame([(bytearray(t),) for t in {t for _, q in own for t in q}], "term binary")
        held = parts.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("t.terms", "t.counts")
        # The words of one block of queries are few.
        held = held.join(F.broadcast(words), F.col("terms") == F.col("term")).groupBy("term").agg(F.sum("counts").alias("df"))
        weight = {bytes(r.term): math.floor(1000 * math.log((2 * count + 2) / (2 * r.df + 1))) for r in held.collect()}
        best = parts.mapInArrow(_search(own, weight, count, total, k), "item bigint, doc_id bigint, score bigint")
        place = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        named = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], f"item bigint, item_id {dict(queries.dtypes)['item_id']}")
        top = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
        top = top.join(F.broadcast(named), "item").select("item_id", "rank", "doc_id", "score")
        out = top if out is None else out.union(top)
    return out


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
