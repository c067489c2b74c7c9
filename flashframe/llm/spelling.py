"""Spelling variants: words one letter apart, grouped below the most frequent spelling.

Words one edit apart have letter counts whose squared distance is at most two. Words are blocked
by how many letters of each of eight classes they have, which refines blocks of equal length: a word can
only be near words of its own block and of the blocks one letter more or one exchange away.
Matrix products of the letter counts of two blocks give all squared distances at once, and
only pairs within two are compared letter by letter.
"""

from __future__ import annotations

import copy
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.tables import stored
from flashframe.scratch import task_count
from flashframe.sources.tables import read_table

CLASSES = 8  # of letters, by their code points
#: Words of a block that are compared in one task; larger blocks are dealt to several.
TILE = 8192
#: Large blocks that are sent to all tasks; more of them meet the words in a shuffle.
BROADCAST = 100_000
#: Different words that a task counts before it hands them on.
COUNTED = 500_000

_LETTERS = "".join(map(chr, [*range(97, 123), *range(0xC0, 0x100)]))
#: Of the characters up to U+00FF: letters stay, A-Z in lower case, and all others are blanks.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c) in _LETTERS else 32 for c in range(256))


def words_of(text: str | None) -> Counter[bytes]:
    """The words of a text in Latin-1 with their occurrences; characters beyond end a word."""
    return Counter((text or "").encode("latin-1", "replace").translate(_WORDS).split())


def with_slip(word: bytes, doc: int, every: int = 31) -> bytes:
    """``word`` without one letter if a checksum of it and of ``doc``, that of the document, is divisible by ``every``."""
    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), doc)
    if check % every:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1 :]


def _counted(slips: bool, letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            names = pa.array([w.decode("latin-1") for w in counts], pa.string())
            out = pa.RecordBatch.from_arrays([names, pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in words_of(text.as_py()).items():
                    word = with_slip(word, start) if slips else word
                    if len(word) >= letters:
                        counts[word] += n
                if len(counts) > COUNTED:
                    yield flush()
        yield flush()

    return run


def word_counts(docs: DataFrame, slips: bool = False, letters: int = 7, least: int = 2) -> DataFrame:
    """``word, n``: words of at least ``letters`` letters that ``docs`` (``doc_id, text``) hold ``least`` times or more.

    With ``slips``, about one in 31 words of each document first loses a letter, which tests how well variants are found.
    """
    counted = docs.select("doc_id", "text").mapInArrow(_counted(slips, letters), "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _blocks() -> tuple[F.Column, F.Column]:
    """A word's block, and the blocks whose words it meets as a visitor; numbers add up by letter classes."""
    held = [F.length("word") - F.length(F.translate("word", "".join(c for c in _LETTERS if ord(c) % CLASSES == i), "")) for i in range(CLASSES)]
    size = [2 ** (5 * i) for i in range(CLASSES)]
    own = sum((h.cast("long") * s for h, s in zip(held, size)), F.lit(0).cast("long"))
    longer = [F.col("block") + s for s in size]
    changed = [F.when(F.col("held")[i] > 0, F.col("block") - size[i] + size[j]) for i, j in combinations(range(CLASSES), 2)]
    return F.struct(own.alias("block"), F.array(*held).alias("held")), F.array(F.col("block"), *longer, *changed)


def one_edit_apart(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether words differ by one letter put in, left out or replaced. ``a`` and ``b`` hold their letters in
    rows, padded with zeros; ``b``'s words are as long as ``a``'s or one letter longer."""
    rows, width = np.arange(len(a)), a.shape[1]
    differ = a != b
    first = np.where(differ.any(1), differ.argmax(1), width)
    column = np.arange(width)
    later = column > first[:, None]
    replaced = (size_a == size_b) & (first < width) & ~(differ & later).any(1)
    shifted = np.concatenate([b[:, 1:], np.zeros((len(b), 1), b.dtype)], axis=1)
    put_in = (size_a + 1 == size_b) & ~((a != shifted) & (column >= first[:, None])).any(1)
    return replaced | put_in


class _Words:
    """Rows ``word, n`` with the words' letters one after the other and how often each word has each letter."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.rows = rows.select(["word", "n"])
        self.letters = np.frombuffer("".join(rows["word"].to_pylist()).encode("latin-1"), np.uint8)
        self.sizes = pc.utf8_length(rows["word"]).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Letters whose codes agree in six bits share a column; that never parts words one edit apart.
        cells = np.repeat(np.arange(len(rows)) * 64, self.sizes) + (self.letters & 63)
        self.counts = np.bincount(cells, minlength=64 * len(rows)).reshape(-1, 64).astype(np.float32)
        self.squares = np.einsum("ij,ij->i", self.counts, self.counts)

    def part(self, start: int, stop: int) -> _Words:
        part = copy.copy(self)
        part.rows = self.rows.slice(start, stop - start)
        for name in ("sizes", "starts", "counts", "squares"):
            setattr(part, name, getattr(self, name)[start:stop])
        return part

    def spelt(self, which: np.ndarray, width: int) -> np.ndarray:
        """The letters of some words in rows, padded with zeros."""
        column = np.arange(width)
        at = np.minimum(self.starts[which][:, None] + column, len(self.letters) - 1)
        return np.where(column < self.sizes[which][:, None], self.letters[at], 0)

    def near(self, others: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of words here and among ``others``, as long or a letter longer, that are one edit apart."""
        distances = self.squares[:, None] + others.squares - 2 * (self.counts @ others.counts.T)
        a, b = np.nonzero(distances <= 2)
        if len(a):
            width = int(others.sizes[b].max()) + 1
            same = one_edit_apart(self.spelt(a, width), others.spelt(b, width), self.sizes[a], others.sizes[b])
            a, b = a[same], b[same]
        return a, b


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among rows that are sorted by bucket, the bucket's own words first."""
    bucket, own = None, []
    for batch in batches:
        words, keys = _Words(batch), batch["bucket"].to_numpy()
        visits = batch["visits"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (visits[1:] != visits[:-1])) + 1
        visitors, hosts = [], []
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]):
            if start < stop and keys[start] != bucket:
                bucket, own = keys[start], []
            if start < stop and not visits[start]:
                own.append(words.part(start, stop))
                continue
            for host in own:
                for at in range(start, stop, TILE):
                    a, b = words.part(at, min(at + TILE, stop)).near(host)
                    if len(a):
                        visitors.append(a + at)
                        hosts.append(host.rows.take(pa.array(b)))
        if hosts:
            found = words.rows.take(pa.array(np.concatenate(visitors)))
            others = pa.Table.from_batches(hosts).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([*found.columns, *others.columns], names=["word", "n", "other", "m"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word, other`` one edit apart, with their counts ``n, m``, each in both directions."""
    own, met = _blocks()
    placed = words.withColumn("b", own).select("word", "n", "b.*")
    # A large block's words are dealt to several tasks, and its visitors go to all of these.
    large = placed.groupBy("block").count().where(F.col("count") > TILE)
    large = large.select(F.col("block").alias("of"), F.ceil(F.col("count") / TILE).alias("tiles"))
    rows = placed.select("word", "n", F.lit(False).alias("visits"), "block").union(
        placed.select("word", "n", F.lit(True), F.explode(met).alias("block")).where("block IS NOT NULL")
    )
    large = stored(large, "large-blocks")
    if large.count() <= BROADCAST:
        large = F.broadcast(large)
    dealt = rows.join(large, rows["block"] == large["of"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    tiles = F.when(F.col("visits"), F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("word"), "tiles"))
    )
    dealt = dealt.select("word", "n", "visits", "block", F.explode(tiles).alias("tile"))
    dealt = dealt.select("word", "n", "visits", F.xxhash64("block", "tile").alias("bucket"))
    parts = task_count(words.sparkSession)
    pairs = dealt.repartition(parts, "bucket").sortWithinPartitions("bucket", "visits")
    pairs = pairs.mapInArrow(_near, "word string, n bigint, other string, m bigint")
    return pairs


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """The usual spelling of each of ``words`` (``word, n``, words in lower case and each once).

    Returns ``word``, its ``form`` (the most frequent word one edit apart, the first in order on ties, if it occurs at least
    ``times`` as often; else null), the ``root`` that forms lead to from word to word, the word itself if it has no
    form, and ``n, n_near`` (words one edit apart), ``form_n``. An empty table gives none.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = stored(near_words(words), "near-words")
    # Pairs within a block are found from both sides, the others from one.
    both = pairs.union(pairs.select("other", "m", "word", "n")).groupBy("word", "n", "other", "m").count().drop("count")
    best = F.min_by(F.struct("other", "m"), F.struct(-F.col("m"), F.col("other")))
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    rated = words.join(near, "word", "left")
    usual = F.col("best.m") >= times * F.col("n")
    rated = stored(
        rated.select(
            "word",
            F.when(usual, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.m")).alias("form_n"),
        ),
        "forms",
    )
    forms = rated.where("form IS NOT NULL").select("word", "form")
    # Each form is many times as frequent as the word before it, so chains are short.
    roots, step = forms.select("word", F.col("form").alias("root")), forms.toDF("at", "next")
    while True:
        moved = roots.join(step, F.col("root") == F.col("at"), "left")
        moved = stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "roots")
        roots = moved.select("word", "root")
        if moved.where("on").isEmpty():
            break
    return rated.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among the stored documents' words, of which some have lost a letter."""
    return variants(word_counts(read_table(spark, tables_dir, "documents"), slips=True))
