"""Packing tokenised documents into sequences of fixed length with little padding.

Documents longer than a sequence are cut into whole sequences and a rest. The rests are packed
by *shortest-pack-first over the length histogram*: lengths are placed from the longest to the
shortest, each into the packs with the most room left, and only counts of packs are updated.
That plan has a few thousand rows however many documents there are. Documents find their
place in it by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.numbering import numbered_within
from flashframe.llm.tables import stored
from flashframe.llm.vocabulary import Vocabulary, vocabulary_file
from flashframe.sources.tables import read_table

PIECE = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def plan_packs(histogram: dict[int, int], width: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first_rank, count, first_sequence, offset)``.

    The ``count`` pieces of ``length`` from ``first_rank`` on go to as many consecutive
    sequences from ``first_sequence`` on, each at ``offset``. Packs with equal room form
    ranges, so the work depends on the number of different lengths, not of pieces.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    open_packs: list[tuple[int, int, int]] = []  # (-room, first sequence, count)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if open_packs and -open_packs[0][0] >= length:
                room, first, packs = heapq.heappop(open_packs)
                room = -room
            else:
                room, first, packs = width, sequences, left
                sequences += left
            taken = min(left, packs)
            plan.append((length, rank, taken, first, width - room))
            if room > length:
                heapq.heappush(open_packs, (length - room, first, taken))
            if packs > taken:
                heapq.heappush(open_packs, (-room, first + taken, packs - taken))
            rank, left = rank + taken, left - taken
    return plan


def _cutter(vocabulary: bytes, width: int, end_id: int) -> Callable:
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = Vocabulary(vocabulary).encoder()
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens")]))
        for texts in batches:
            pieces = []
            for text in texts:
                ids = np.array([*encode(text.as_py() or ""), end_id], dtype="<u4")
                cuts = range(0, len(ids), width)
                pieces.append([(at, len(p := ids[at : at + width]), zlib.crc32(p), len(ids)) for at in cuts])
            yield pa.array(pieces, kind)

    return cut


def packed(docs: DataFrame, vocabulary: bytes, width: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs the tokens of ``docs`` (``doc_id, text``) into sequences of at most ``width``.

    Returns one row per piece of a document: ``doc_id, start, length`` (the span of its tokens,
    each ending with ``end_id``), ``ids_crc32`` (of the span's ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset``, where the piece begins in its
    sequence. Pieces fill a sequence from 0 without gaps; what is left at its end is padding.
    A null or empty text is the single token ``end_id``. Repeated rows are packed as often as
    they occur, a null ``doc_id`` stays null, other columns are not carried, and an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    cut = F.arrow_udf(_cutter(vocabulary, width, end_id), PIECE)
    pieces = stored(docs.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*"), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_packs(histogram, width),
        "of_length bigint, first_rank bigint, packs bigint, first_sequence bigint, offset bigint",
    )
    ranked = numbered_within(pieces, ["length"], ["doc_id", "start", "ids_crc32"], "rank")
    here = (F.col("length") == F.col("of_length")) & F.col("rank").between(
        F.col("first_rank"), F.col("first_rank") + F.col("packs") - 1
    )
    return ranked.join(F.broadcast(plan), here).select(
        *pieces.columns,
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every stored document packed into sequences of 2,048 tokens of the byte-level tokenizer."""
    return packed(read_table(spark, tables_dir, "documents"), vocabulary_file(tokenizer))
