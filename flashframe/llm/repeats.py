"""Removing passages that occurred earlier in the corpus, byte by byte, with suffix sorting.

A window of 100 bytes is removed if the same bytes also start earlier. Windows that may repeat
are found by *anchors*: the 20 bytes of lowest hash in a window, which equal windows share. Only the
surroundings of anchors that occur twice are sorted. Each task sorts the suffixes of one
bucket of anchors at a time: it ranks the suffixes at two of every three positions (a difference
cover) once, and these ranks settle the order of all others however long they agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.tables import stored
from flashframe.scratch import task_count
from flashframe.sources.tables import read_table

WINDOW, ANCHOR = 100, 20
REACH = WINDOW - ANCHOR + 1  # anchors that begin in a window
#: An anchor with more occurrences is dealt by the text that each eight neighbouring windows share, and
#: where as many share that too, by whole windows.
FREQUENT, NEIGHBOURS = 50_000, 8
#: Windows of frequent anchors that a task remembers at once.
REMEMBERED = 2**18
#: Text that is sorted at once, give or take a bucket.
SORTED_BYTES = 2_000_000
#: Windows whose anchors are looked for at once; their places fit in 24 bits.
STRETCH = 2**22
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def document_key(doc_id: Column | str = "doc_id", text: Column | str = "text") -> Column:
    """Tells documents apart. Rows of equal id and text are one document, delivered repeatedly."""
    return F.xxhash64(doc_id, text)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(0, count - 1), base, np.uint64)], dtype=np.uint64)


def anchored_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: its hash, and the run as one number that
    :func:`_run` reads."""
    anchors, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin in range(0, len(text) - WINDOW + 1, STRETCH):
        signs = np.frombuffer(text, np.uint8)[begin : begin + STRETCH + WINDOW - 1].astype(np.uint64) + np.uint64(1)
        sums = np.r_[np.uint64(0), np.cumsum(signs * _powers(BASE, len(signs)), dtype=np.uint64)]
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * _powers(INVERSE, len(signs) - ANCHOR + 1)
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        # The least hash of ever wider stretches; its place in the low bits lets the first of equals win.
        least, width = hashes & np.uint64(~(2**24 - 1) & (2**64 - 1)) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < REACH:
            step = min(width, REACH - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        places = (least & np.uint64(2**24 - 1)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        anchors.append(hashes[places[starts]].view(np.int64))
        runs.append((begin + starts << 16) + (places[starts] - starts << 8) + np.diff(np.r_[starts, len(places)]))
    return np.concatenate(anchors), np.concatenate(runs)


def _run(run: int) -> tuple[int, int, int]:
    """A run's first window, how far into it the anchor begins, and its number of windows."""
    return run >> 16, run >> 8 & 255, run & 255


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes that begin there.

    The suffixes at positions 1 and 2 modulo 3 are ranked first, by doubling the length that
    their ranks cover until none are tied. Any other suffix is one byte before a ranked one, and
    any two suffixes are at most two bytes before two ranked ones, which is all that merging needs.
    """
    size = len(text)
    signs = np.r_[text.astype(np.int64) + 1, np.zeros(8, np.int64)]
    tied = np.flatnonzero(np.arange(size) % 3)
    rank = np.zeros(size + 3, np.int64)
    rank[tied], value, step = 1, np.zeros(len(tied), np.int64), 6
    for i in range(step):
        value = value << 9 | signs[tied + i]
    while len(tied):
        order = np.argsort(value)
        tied, value = tied[order], value[order]
        before, place = rank[tied], np.arange(len(tied))
        new = np.r_[True, value[1:] != value[:-1]]
        parted = np.r_[True, before[1:] != before[:-1]]
        first = lambda heads: np.maximum.accumulate(np.where(heads, place, 0))
        rank[tied] = before + first(new) - first(parted)
        tied = tied[~(new & np.r_[new[1:], True])]
        value = rank[tied] << 32 | rank[np.minimum(tied + step, size)]
        step *= 2
    one, two, rest = (np.arange(r, size, 3) for r in (1, 2, 0))
    by_one = lambda p: signs[p] << 32 | rank[p + 1]
    by_two = lambda p: signs[p] << 41 | signs[p + 1] << 32 | rank[p + 2]
    ranked = np.r_[one, two]
    ranked, one, two = (p[np.argsort(rank[p])] for p in (ranked, one, two))
    rest = rest[np.argsort(by_one(rest))]
    at = np.arange(len(rest)) + np.searchsorted(by_one(one), by_one(rest)) + np.searchsorted(by_two(two), by_two(rest))
    order = np.full(size, -1)
    order[at] = rest
    order[order < 0] = ranked
    return order


def later_windows(text: np.ndarray, starts: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Which of the windows at ``starts`` equal one of lower ``age``."""
    age_at = np.full(len(text), -1)
    age_at[starts] = age
    order = suffix_order(text)
    order = order[age_at[order] >= 0]
    words = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(8, np.uint8)], 8)
    words = np.ascontiguousarray(words).view("<u8")[:, 0]
    same = np.ones(max(0, len(order) - 1), bool)
    for i in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        same &= words[order[1:] + i] == words[order[:-1] + i]
    heads = np.flatnonzero(np.r_[True, ~same])
    oldest = np.repeat(np.minimum.reduceat(age_at[order], heads), np.diff(np.r_[heads, len(order)]))
    later = np.zeros(len(text), bool)
    later[order] = age_at[order] > oldest
    return later[starts]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            found = [anchored_windows(t.as_py().encode()) for t in part["text"]]
            anchors, runs = (np.concatenate(c) for c in zip(*found))
            keys = np.repeat(part["key"].to_numpy(), [len(a) for a, _ in found])
            yield pa.RecordBatch.from_pydict({"anchor": anchors, "key": keys, "run": runs})


def _bucket(shared: bytes) -> int:
    return int.from_bytes(xxhash.xxh64_digest(shared), "big", signed=True)


def _pieces(text: bytes, run: int, frequent: bool) -> Iterator[tuple[int, int, int]]:
    """Bucket, first window and number of windows of a run's parts. Equal windows get equal buckets."""
    start, ahead, left = _run(run)
    place = start + ahead
    if not frequent:
        yield _bucket(text[place : place + ANCHOR]), start, left
        return
    while left:
        lead = (place - start) // NEIGHBOURS * NEIGHBOURS
        count = min(left, place - start - lead + 1)
        shared = text[place - lead : place - lead + WINDOW - NEIGHBOURS + 1]
        yield _bucket(shared), start, count
        start, left = start + count, left - count


def _shared_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pieces around frequent anchors go to each bucket."""
    for batch in batches:
        buckets = []
        for text, spots in zip(batch["text"], batch["spots"]):
            raw = text.as_py().encode()
            buckets += [b for s in spots.as_py() if s["frequent"] for b, _, _ in _pieces(raw, s["run"], True)]
        found, pieces = np.unique(np.array(buckets, np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"shared": found, "pieces": pieces})


def _stretches(text: bytes, start: int, count: int, seen: set[bytes]) -> Iterator[tuple[int, int, bool]]:
    """First window, number of windows, and whether they are in ``seen``, to which the others are added."""
    known = []
    for at in range(start, start + count):
        window = text[at : at + WINDOW]
        known.append(window in seen)
        seen.add(window)
    for old, stretch in groupby(known):
        count = len(list(stretch))
        yield start, count, old
        start += count


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around repeated anchors. What a batch held before, in an earlier place, comes without its bytes."""
    for batch in batches:
        columns: tuple[list, ...] = ([], [], [], [], [], [])
        first: dict[tuple[int, bytes], tuple[int, int]] = {}
        seen: set[bytes] = set()
        for i in np.lexsort((batch["key"].to_numpy(), batch["doc_id"].to_numpy())).tolist():
            doc_id, key, text, spots = (batch[c][i].as_py() for c in ("doc_id", "key", "text", "spots"))
            text = text.encode()
            for spot in sorted(spots, key=lambda s: s["run"]):
                for bucket, start, count in _pieces(text, spot["run"], spot["frequent"]):
                    part = (bucket, text[start : start + count + WINDOW - 1])
                    if first.get(part) == (key, start):
                        continue  # the same document, delivered again
                    stretches = [(start, count, part in first)]
                    if spot["frequent"] and part not in first:
                        if len(seen) > REMEMBERED:
                            seen.clear()
                        stretches = _stretches(text, start, count, seen)
                    first.setdefault(part, (key, start))
                    for begin, windows, old in stretches:
                        row = (bucket, doc_id, key, begin, windows, None if old else text[begin : begin + windows + WINDOW - 1])
                        for column, value in zip(columns, row):
                            column.append(value)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["bucket", "doc_id", "key", "start", "count", "part"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _to_sort(rows: pa.Table, own: np.ndarray, spans: list[tuple]) -> tuple[np.ndarray, list[bytes]]:
    """The pieces, oldest first, that differ from all others in their bucket but are not alone in it.

    A piece equal to an older one is a later copy as a whole and is added to ``spans``, unless it is the
    same place of a document that was delivered repeatedly.
    """
    doc_ids, keys, starts, counts, buckets = (rows[c].to_numpy() for c in ("doc_id", "key", "start", "count", "bucket"))
    own = own[np.lexsort((starts[own], keys[own], doc_ids[own]))]
    parts = rows["part"].take(pa.array(own)).to_pylist()
    first: dict[tuple[int, bytes], tuple[int, int]] = {}
    new, later = np.ones(len(own), bool), np.zeros(len(own), bool)
    places = zip(keys[own].tolist(), starts[own].tolist())
    for i, (piece, place) in enumerate(zip(zip(buckets[own].tolist(), parts), places)):
        new[i] = piece not in first
        later[i] = first.setdefault(piece, place) != place
    copies, own = own[later], own[new]
    spans.append((keys[copies], starts[copies], (starts + counts)[copies]))
    _, place, pieces = np.unique(buckets[own], return_inverse=True, return_counts=True)
    several = pieces[place] > 1
    return own[several], [parts[i] for i in np.flatnonzero(new)[several].tolist()]


def _later_spans(rows: pa.Table) -> pa.RecordBatch:
    """The bytes of later copies among pieces of text: ``key, start, stop``."""
    keys, starts, counts = (rows[c].to_numpy() for c in ("key", "start", "count"))
    told = rows["part"].is_null().to_numpy()
    spans = [(keys[told], starts[told], (starts + counts)[told])]
    own, parts = _to_sort(rows, np.flatnonzero(~told), spans)
    if len(own):
        begins = np.cumsum([0, *map(len, parts)])[:-1]
        piece = np.repeat(np.arange(len(own)), counts[own])
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(counts[own]) - counts[own], counts[own])
        later = later_windows(np.frombuffer(b"".join(parts), np.uint8), begins[piece] + nth, np.arange(len(piece)))
        # Runs of later windows within a piece become spans.
        edge = np.r_[True, piece[1:] != piece[:-1]]
        opens = np.flatnonzero(later & (edge | ~np.r_[False, later[:-1]]))
        closes = np.flatnonzero(later & (np.r_[edge[1:], True] | ~np.r_[later[1:], False]))
        first = starts[own][piece]
        spans.append((keys[own][piece[opens]], (first + nth)[opens], (first + nth)[closes] + 1))
    key, start, stop = (np.concatenate(c) for c in zip(*spans))
    return pa.RecordBatch.from_pydict({"key": key, "start": start, "stop": stop + WINDOW - 1})


def _sorted_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by bucket; whole buckets are sorted, about ``SORTED_BYTES`` of text at a time."""
    kept: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        sizes = np.cumsum(pc.binary_length(batch["part"]).fill_null(0).to_numpy(zero_copy_only=False))
        ends = np.r_[buckets[1:] != buckets[:-1], False]
        begin = 0
        if kept and len(buckets) and buckets[0] != kept[-1]["bucket"][-1].as_py() and size >= SORTED_BYTES:
            yield _later_spans(pa.Table.from_batches(kept))
            kept, size = [], 0
        for end in (np.flatnonzero(ends) + 1).tolist():
            if size + sizes[end - 1] - (sizes[begin - 1] if begin else 0) >= SORTED_BYTES:
                yield _later_spans(pa.Table.from_batches([*kept, batch.slice(begin, end - begin)]))
                kept, size, begin = [], 0, end
        if begin < len(buckets):
            kept.append(batch.slice(begin))
            size += sizes[-1] - (sizes[begin - 1] if begin else 0)
    if kept:
        yield _later_spans(pa.Table.from_batches(kept))


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, key, text`` of ``docs``, dealt by ``key``."""
    last = F.lit(2**63 - 1)
    rows = docs.select(F.coalesce("doc_id", last).alias("doc_id"), document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition(task_count(docs.sparkSession), "key")


def _copies(docs: DataFrame) -> DataFrame:
    """Keys (``copied``) and ``bytes`` of documents whose whole text is that of an earlier one."""
    text = F.struct(F.xxhash64("text"), F.crc32(F.col("text").cast("binary")), F.octet_length("text").alias("bytes"))
    age = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), document_key().alias("key"))
    rows = docs.select(text.alias("same"), age.alias("age")).where(F.octet_length("text") >= WINDOW).distinct()
    oldest = rows.groupBy(F.col("same").alias("first_same")).agg(F.min("age").alias("first"), F.count("*").alias("n")).where("n > 1")
    return rows.join(oldest, F.col("same") == F.col("first_same")).where("age > first").select(F.col("age.key").alias("copied"), "same.bytes")


def _dealt_pieces(near: DataFrame) -> DataFrame:
    """The text around the ``spots`` of ``near``, with the bucket in which each piece meets its equals.

    Where a passage begins or ends, the text that neighbouring windows share can be the same in most documents while
    the bytes beside it differ. Pieces of such a text are cut into single windows, each with a bucket of its own.
    Windows that a task has just sent are told to be copies, so a common one comes to its bucket about once a batch.
    """
    frequent = near.where(F.exists("spots", lambda s: s["frequent"])).mapInArrow(_shared_texts, "shared bigint, pieces bigint")
    crowded = frequent.groupBy("shared").agg(F.sum("pieces").alias("pieces")).where(F.col("pieces") > FREQUENT).select("shared")
    pieces = near.mapInArrow(
        _surroundings, "bucket bigint, doc_id bigint, key bigint, start bigint, count bigint, part binary"
    )
    cut = F.col("shared").isNotNull() & F.col("part").isNotNull()
    nth = F.explode(F.when(cut, F.sequence(F.lit(0).cast("bigint"), F.col("count") - 1)).otherwise(F.array(F.lit(0).cast("bigint"))))
    rows = pieces.join(F.broadcast(crowded), F.col("bucket") == F.col("shared"), "left").withColumn("cut", cut).withColumn("nth", nth)
    window = F.substring("part", F.col("nth").cast("int") + 1, F.lit(WINDOW))
    # Pieces known to be later copies need no sorting and go anywhere.
    bucket = F.when(F.col("part").isNull(), F.xxhash64("key", "start")).when(F.col("cut"), F.xxhash64(window)).otherwise(F.col("bucket"))
    return rows.select(
        bucket.alias("bucket"),
        "doc_id",
        "key",
        (F.col("start") + F.col("nth")).alias("start"),
        F.when(F.col("cut"), 1).otherwise(F.col("count")).alias("count"),
        F.when(F.col("cut"), window).otherwise(F.col("part")).alias("part"),
    )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes of ``docs`` (``doc_id, text``) covered by a 100-byte window that also starts earlier.

    Earlier means a smaller ``doc_id`` (null last), or the same document and an earlier start.
    Returns ``of`` (a :func:`document_key`) and ``spans``, an array of ``start, stop``, which may overlap, for
    documents that have any. Every window of every text is judged on the text as given.
    """
    # Copies of whole documents go as they are; only what differs from all earlier texts is searched.
    copies = stored(_copies(docs), "copies")
    texts = keyed_documents(docs)
    # An outer join, as an anti join would move below the shuffle of the texts, which then could not be shared.
    marked = texts.join(copies.select("copied").hint("shuffle_hash"), F.col("key") == F.col("copied"), "left")
    different = marked.where("copied IS NULL").select("doc_id", "key", "text")
    anchors = different.mapInArrow(_anchors, "anchor bigint, key bigint, run bigint")
    counts = anchors.groupBy(F.col("anchor").alias("same")).count().where("count > 1")
    found = anchors.join(counts, F.col("anchor") == F.col("same"))
    spot = F.struct("run", (F.col("count") > FREQUENT).alias("frequent"))
    spots = found.groupBy(F.col("key").alias("of")).agg(F.collect_set(spot).alias("spots"))
    near = texts.join(spots, F.col("key") == F.col("of")).select("doc_id", "key", "text", "spots")
    dealt = _dealt_pieces(near).repartition(task_count(docs.sparkSession), "bucket")
    spans = dealt.sortWithinPartitions("bucket").mapInArrow(_sorted_buckets, "key bigint, start bigint, stop bigint")
    whole = copies.select("copied", F.lit(0).cast("bigint"), F.col("bytes").cast("bigint"))
    return spans.union(whole).groupBy(F.col("key").alias("of")).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def _kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cuts in zip(texts, spans):
        raw = (text.as_py() or "").encode()
        depth = np.zeros(len(raw) + 1, np.int64)
        if cuts.is_valid:
            np.add.at(depth, cuts.values.field("start").to_numpy(), 1)
            np.add.at(depth, cuts.values.field("stop").to_numpy(), -1)
        gone = np.cumsum(depth)[:-1] > 0
        begins = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])) if len(gone) else 0
        rows.append((len(raw), int(gone.sum()), begins, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 4
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def without_spans(text: Column | str, spans: Column | str) -> Column:
    """``n_bytes, n_removed, n_spans`` and the bytes ``kept`` of a text after its ``spans`` are cut out."""
    return F.arrow_udf(_kept, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")(text, spans)


def stripped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every stored document once repeated passages are removed, as counts and a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = keyed_documents(docs).join(repeated_spans(docs), F.col("key") == F.col("of"), "left")
    cut = rows.select(F.when(F.col("doc_id") < 2**63 - 1, F.col("doc_id")).alias("doc_id"), without_spans("text", "spans").alias("cut"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, other columns, whatever their names, and all rows unchanged.
    A character that a cut goes through is dropped; a null text stays null."""
    rows = docs.select(F.struct("*").alias("document"), document_key().alias("key"))
    rows = rows.join(repeated_spans(docs), F.col("key") == F.col("of"), "left")
    readable = lambda kept: pa.array([k.as_py().decode("utf-8", "ignore") for k in kept], pa.string())
    text = F.col("document.text")
    kept = F.arrow_udf(readable, "string")(without_spans(text, F.col("spans"))["kept"])
    cut = F.when(F.col("spans").isNull(), text).otherwise(kept)
    return rows.select(*[(cut if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns])
