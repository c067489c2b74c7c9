"""Sharding by a k-d tree over document metadata, with shards of near-equal bytes.

The corpus is split in two at the weighted median of its widest metadata dimension, each half
again, until there are as many leaves as shards. Documents of like language, source and size so
lie together, and every shard gets its share of the bytes. Copies of a text have one position,
whatever languages and sources they come from.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.numbering import numbered_within
from flashframe.llm.tables import stored
from flashframe.sources.tables import read_table

#: Bits of a position on a dimension; then those of the text's hash and the id's, which part equals.
PLACE, TEXT, ROW = 12, 24, 12
DIGIT = 12


def _dimensions() -> dict[str, Column]:
    """Positions of a document on each metadata dimension, from 0 to 2^12 - 1. Languages and
    sources are placed by hash, which keeps the documents of each together."""
    spread = lambda c: F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit(""))), 64 - PLACE)
    return {"size": (F.log2(F.col("size").cast("double")) * 2**7).cast("long"), "lang": spread("lang"), "source": spread("source")}


def _copies_together(rows: DataFrame) -> DataFrame:
    """``rows`` with the copies of each text (``same``) moved to the least position that any of them has."""
    moved = ["on_lang", "on_source"]  # copies are of one size
    least = [F.min(c).alias(f"least_{c}") for c in moved]
    apart = F.lit(False)
    for c in moved:
        apart |= F.min(c) < F.max(c)
    spread = rows.groupBy(F.col("same").alias("of")).agg(*least, apart.alias("apart")).where("apart")
    joined = rows.join(spread, F.col("same") == F.col("of"), "left")
    return joined.withColumns({c: F.coalesce(f"least_{c}", c) for c in moved}).select(*rows.columns)


def _weighted_cuts(rows: DataFrame, shares: dict[int, float], slack: float) -> dict[int, int]:
    """For each node, the ``key`` below which lies the given share of its bytes.

    The weighted median is found digit by digit: one aggregation sums the bytes for each value
    of the next digit, among the rows that agree with all digits before it. A node is done as
    soon as its cut is off by no more than ``slack`` of its bytes, so copies of a text are
    parted only where they weigh more than that.
    """
    found: dict[int, int] = dict.fromkeys(shares, 0)  # digits so far
    cuts: dict[int, int] = {}
    missing: dict[int, float] = {}
    allowed: dict[int, float] = {}
    for shift in range(PLACE + TEXT + ROW - DIGIT, -1, -DIGIT):
        inside = F.lit(False)
        for node in shares.keys() - cuts.keys():
            inside |= (F.col("node") == node) & (F.shiftright("key", shift + DIGIT) == found[node])
        sums: dict[int, list[tuple[int, int]]] = defaultdict(list)
        digit = F.shiftright("key", shift).alias("digit")
        for r in rows.where(inside).groupBy("node", digit).agg(F.sum("size").alias("bytes")).collect():
            sums[r["node"]].append((r["digit"], r["bytes"]))
        for node, parts in sums.items():
            if node not in missing:
                total = sum(size for _, size in parts)
                missing[node], allowed[node] = total * shares[node], total * slack
            for at, size in sorted(parts):
                if size > missing[node]:
                    break
                missing[node] -= size
            over = size - missing[node]
            if over <= allowed[node] or (shift == 0 and over < missing[node]):
                cuts[node] = (at + 1) << shift
            elif missing[node] <= allowed[node] or shift == 0:
                cuts[node] = at << shift
            found[node] = at
        if len(cuts) == len(shares):
            break
    return cuts


def sharded(docs: DataFrame, shards: int = 8, slack: float = 0.002) -> DataFrame:
    """Puts ``docs`` (``doc_id, text, lang, source``) into shards ``0 .. shards - 1`` of near-equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the text's UTF-8 bytes
    plus 1, its checksum, the law that the shards keep (``bytes``), the shard, and the
    document's number in it, from 0 without gaps. ``grown_shard`` is null, as that law does not say where
    documents go when a shard is added. Copies of a text share a shard unless together they
    weigh more than ``slack`` of the part that is being split. A null text weighs 1 byte and has
    no checksum; a null language or source is a value like any other. Other columns are not
    carried, and an empty table gives no rows.
    """
    narrow = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("same"),
        "lang",
        "source",
    )
    places = _dimensions()
    on = narrow.withColumns({f"on_{d}": c for d, c in places.items()}).drop("lang", "source")
    tie = F.shiftrightunsigned("same", 64 - TEXT) * 2**ROW + F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - ROW)
    together = _copies_together(stored(on, "shard-places")).withColumn("tie", tie).drop("same")
    rows = stored(together, "shard-keys").withColumn("node", F.lit(0))
    leaves = {0: shards}  # a node is named by the first shard it becomes; with how many it becomes
    while any(count > 1 for count in leaves.values()):
        widths = [(F.max(f"on_{d}") - F.min(f"on_{d}")).alias(d) for d in places]
        widest = {r["node"]: max(places, key=lambda d: r[d]) for r in rows.groupBy("node").agg(*widths).collect()}
        split = {node: (count // 2, count) for node, count in leaves.items() if count > 1}
        place = F.lit(0).cast("long")
        for node in split:
            place = F.when(F.col("node") == node, F.col(f"on_{widest.get(node, 'size')}")).otherwise(place)
        rows = rows.withColumn("key", place * 2 ** (TEXT + ROW) + F.col("tie"))
        cuts = _weighted_cuts(rows, {node: left / count for node, (left, count) in split.items()}, slack)
        side = F.col("node")
        for node, (left, _) in split.items():
            half = F.when(F.col("key") < cuts.get(node, 0), node).otherwise(node + left)
            side = F.when(F.col("node") == node, half).otherwise(side)
        rows = rows.withColumn("node", side)
        for node, (left, count) in split.items():
            leaves |= {node: left, node + left: count - left}
    placed = rows.select("doc_id", "size", "text_crc32", F.col("node").cast("int").alias("shard"))
    slotted = numbered_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot")
    return slotted.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document in one of eight shards of near-equal bytes."""
    return sharded(read_table(spark, tables_dir, "documents"))
