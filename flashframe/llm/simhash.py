"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has a bit set where over half of the text's shingle hashes have it. Fingerprints
that differ in at most three of 64 bits agree in two of five blocks at least, so they meet in one
of ten buckets. There, bits are stored vertically (one plane for each bit position), and
bitwise counters add up the differences of 64 pairs in each machine word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.components import joined_roots
from flashframe.llm.tables import stored
from flashframe.operators.components import components
from flashframe.scratch import task_count
from flashframe.sources.tables import read_table

BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]  # first bit, bits
RADIUS = 3
#: Fingerprints compared at once; larger buckets are compared tile by tile.
TILE = 8192


def _fingerprints(shingle_words: int):
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            line = b" ".join(words)
            ends = np.cumsum([len(w) + 1 for w in words]) - 1
            starts = [0, *(ends[:-1] + 1).tolist()]
            stops = ends.tolist()[shingle_words - 1 :] or [len(line)]
            hashes = [xxhash.xxh64_intdigest(line[s:e], 42) for s, e in zip(starts, stops)] if words else []
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            set_bits = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
            found.append(np.packbits(set_bits, bitorder="little").view("<i8")[0])
        return pa.array(found, pa.int64())

    return fingerprints


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a whole text as a long.

    A-Z are lower-cased, words are cut at ASCII white space, and every run of ``shingle_words``
    words is hashed as often as it occurs (XXH64, seed 42). A shorter text is one shingle; a
    null text or one without words has fingerprint 0.
    """
    return F.arrow_udf(_fingerprints(shingle_words), "bigint")(text)


def _planes(fingerprints: np.ndarray) -> np.ndarray:
    """The fingerprints' bits stored vertically: 64 planes of one bit for each fingerprint,
    with room for reading two words past the end."""
    words = -(-len(fingerprints) // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[: len(fingerprints)] = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    return np.pad(planes, ((0, 0), (0, 2)))


def close_pairs(planes: np.ndarray, count: int, shift: int, radius: int = RADIUS) -> np.ndarray:
    """Positions ``i < count`` whose fingerprint is within ``radius`` (at most 3) bits of that at ``i + shift``.

    For each plane, a word holds whether 64 pairs differ there. Carry-save counters (ones, twos
    and a full mark for four or more) add these up, and words in which every pair is already
    too far apart are left out of the planes that follow.
    """
    words = np.arange(-(-count // 64))
    skip, by = divmod(shift, 64)
    ones, twos, over = (np.zeros(len(words), np.uint64) for _ in range(3))
    for plane in range(64):
        row = planes[plane]
        other = row[words + skip]
        if by:
            other = (other >> np.uint64(by)) | (row[words + skip + 1] << np.uint64(64 - by))
        differs = row[words] ^ other
        carry = ones & differs
        ones ^= differs
        over |= twos & carry
        twos ^= carry
        if plane % 8 == 7:
            alive = over != np.uint64(2**64 - 1)
            words, ones, twos, over = words[alive], ones[alive], twos[alive], over[alive]
            if not len(words):
                break
    far = {3: over, 2: over | (ones & twos), 1: over | twos, 0: over | twos | ones}[radius]
    lanes, bits = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    found = words[lanes] * 64 + bits
    return found[found < count]


def _bucket_links(fingerprints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the close fingerprints within each group as they are connected."""
    _, place, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((fingerprints, place, -sizes[place]))  # the largest groups come first
    f, place = fingerprints[order], place[order]
    size = sizes[place]
    planes, root = _planes(f), np.arange(len(f))
    for shift in range(1, int(size[0]) if len(f) else 0):
        count = min(int(np.searchsorted(-size, -shift)), len(f) - shift)  # groups of more than `shift` rows
        near = close_pairs(planes, count, shift, radius)
        near = near[place[near] == place[near + shift]]
        near = near[root[near] != root[near + shift]]
        if len(near):
            root = joined_roots(len(f), np.r_[near, np.arange(len(f))], np.r_[near + shift, root])
    joined = np.flatnonzero(root != np.arange(len(f)))
    return f[joined], f[root[joined]]


def _compare(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(f: list, g: list) -> pa.RecordBatch:
        a, b = _bucket_links(np.concatenate(f), np.concatenate(g), radius)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; whole buckets are compared, a few thousand rows at a time."""
        f, g, rows = [], [], 0
        for batch in batches:
            bucket, own = batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()
            cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if rows + cut >= TILE and (cut or bucket[0] != g[-1][-1]):
                yield links([*f, own[:cut]], [*g, bucket[:cut]])
                f, g, rows, own, bucket = [], [], 0, own[cut:], bucket[cut:]
            if len(own):
                f, g, rows = [*f, own], [*g, bucket], rows + len(own)
        if f:
            yield links(f, g)

    return compare


def near_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` (at most 3) bits.

    Not every close pair is a link, but its two ends are always connected by links. A
    bucket of more than a few thousand fingerprints is dealt into tiles, and each pair of tiles is compared
    by a task of its own.
    """
    bits = lambda first, count: F.shiftrightunsigned("fingerprint", first).bitwiseAND(2**count - 1)
    keys = [
        F.xxhash64(F.lit(i), bits(*BLOCKS[x]), bits(*BLOCKS[y])) for i, (x, y) in enumerate(combinations(range(5), 2))
    ]
    rows = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    large = rows.groupBy(F.col("key").alias("of")).count().where(F.col("count") > TILE)
    tiles = F.ceil(2 * F.col("count") / TILE).cast("int")
    dealt = rows.join(large, rows["key"] == large["of"], "left").withColumn("tiles", F.coalesce(tiles, F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int"))
    pair = lambda other: F.xxhash64("key", F.least("tile", other), F.greatest("tile", other))
    others = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), pair)
    bucket = F.explode(F.when(F.col("tiles") == 1, F.array("key")).otherwise(others))
    met = dealt.select("fingerprint", bucket.alias("bucket"))
    parts = task_count(fingerprints.sparkSession)
    return met.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_compare(radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = RADIUS) -> DataFrame:
    """Groups ``docs`` (``doc_id, text``) whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` of the group. Null and empty texts share fingerprint 0 and so a group; a null
    ``doc_id`` keeps its row and never names a group with other ids; repeated rows stay
    repeated. Other columns are not carried, and an empty table gives no rows.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    joined = components(near_links(first.select("fingerprint"), radius))
    grouped = first.join(joined, first["fingerprint"] == joined["node"], "left").select(
        first["fingerprint"], "first", F.coalesce("component", "fingerprint").alias("group")
    )
    names = grouped.groupBy(F.col("group").alias("of")).agg(F.min("first").alias("component_id"))
    named = grouped.join(names, grouped["group"] == names["of"]).select(F.col("fingerprint").alias("value"), "component_id")
    return marked.join(named, marked["fingerprint"] == named["value"]).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group of ``docs``, that of lowest ``doc_id``, with its columns unchanged.

    Rows are one document if they share both id and text; other texts under the same id are documents of
    their own. Documents without an id come last in their group.
    """
    name = F.struct(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")
    )
    named = docs.select(F.struct("*").alias("document"), name.alias("name"))
    groups = near_duplicates(named.select(F.col("name").alias("doc_id"), "document.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("name"))
    return named.join(first, "name", "left_semi").dropDuplicates(["name"]).select("document.*")
