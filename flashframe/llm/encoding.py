"""Byte-level BPE encoding and decoding of whole corpora.

Most words of a corpus are few different ones. Their ids are compiled once into a lexicon that
every process of a machine maps into memory; only words outside it are merged, exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.lexicon import Lexicon, compile_lexicon
from flashframe.llm.tables import shared_file
from flashframe.llm.vocabulary import Vocabulary, splitter, vocabulary_file
from flashframe.sources.tables import read_table

#: Different words that a process remembers before it starts afresh.
REMEMBERED = 200_000
#: Bytes of the longest word in a lexicon, and letters of the longest that a process remembers.
LONGEST = 64
#: Characters that are counted, or encoded and decoded again, at a time.
AT_ONCE = 2**20


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = splitter()
    counts: Counter[str] = Counter()
    flush = lambda: pa.RecordBatch.from_pydict(
        {"word": pa.array(counts.keys(), pa.string()), "times": pa.array(counts.values(), pa.int64())}
    )
    read = 0
    for batch in batches:
        for text in batch["text"]:
            own = text.as_py() or ""
            counts.update(find(own))
            read += len(own)
            if len(counts) > REMEMBERED or read > 64 * AT_ONCE:
                yield flush()
                counts.clear()
                read = 0
    yield flush()


def frequent_words(docs: DataFrame, words: int) -> list[str]:
    """Words that occur at least once in ``words`` bytes of all texts of ``docs``, so at most ``words``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counted = docs.select("text").mapInArrow(_word_counts, "word string, times bigint")
    total = counted.where(F.octet_length("word") <= LONGEST).groupBy("word").agg(F.sum("times").alias("times"))
    return [r["word"] for r in total.where(F.col("times") >= size / words).select("word").collect()]


class Encoder:
    """Encodes texts with a lexicon and, for words it lacks, the vocabulary's merges."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon) -> None:
        self.lexicon, self.merge, self.ids = lexicon, vocabulary.encoder(), {}
        self.find = splitter()
        self.special = {t: np.array([i], "<i4").tobytes() for t, i in vocabulary.special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _packed(self, word: str) -> bytes:
        packed = self.lexicon.find(word.encode()) or np.array(self.merge(word), "<i4").tobytes()
        if len(word) <= LONGEST:
            self.ids[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit numbers."""
        if len(self.ids) > REMEMBERED:
            self.ids = {}
        known, out = self.ids.get, []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            else:
                out += [known(word) or self._packed(word) for word in self.find(part)]
        return b"".join(out)


def encoding(text: Column, vocabulary: bytes, lexicon: str) -> Column:
    """Token ids (``array<int>``) of a whole text; null counts as empty. ``lexicon`` is the name of a shared file."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(vocabulary), Lexicon(SparkFiles.get(lexicon)))
        for texts in batches:
            packed = [encoder.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return F.arrow_udf(encode, "array<int>")(text)


class _Spelling:
    """Spells ids out as bytes, one after the other, so that those of a document are one stretch."""

    def __init__(self, spelt: list[bytes]) -> None:
        self.table, self.sizes = pa.array(spelt, pa.large_binary()), np.array([len(t) for t in spelt])

    def joined(self, ids: np.ndarray, stops: np.ndarray) -> pa.Array:
        """The bytes of the documents whose ids end at ``stops``, of which the first is 0."""
        ends = pa.py_buffer(np.r_[0, np.cumsum(self.sizes[ids])][stops].astype(np.int64))
        return pa.Array.from_buffers(pa.large_binary(), len(stops) - 1, [None, ends, self.table.take(pa.array(ids)).buffers()[2]])


def _tokens(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes of every id, and an empty string for all others at the end."""
    known = vocabulary.bytes_of
    return [*(known.get(i, b"") for i in range(max(known) + 1)), b""]


def decoding(ids: Column, vocabulary: bytes) -> Column:
    """The text of token ids, special tokens included. Bytes that are no valid UTF-8 become U+FFFD,
    ids outside the vocabulary nothing, and null stays null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _Spelling(_tokens(Vocabulary(vocabulary)))
        unknown = len(tokens.sizes) - 1
        for lists in batches:
            ids = lists.flatten().fill_null(-1).to_numpy()
            ids = np.where((ids < 0) | (ids > unknown), unknown, ids)
            joined = tokens.joined(ids, np.r_[0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())])
            try:
                texts = joined.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.as_py().decode("utf-8", "replace") for t in joined], pa.string())
            yield pc.if_else(lists.is_valid(), texts, pa.scalar(None, pa.string()))

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column, vocabulary: bytes, lexicon: str) -> Column:
    """A whole text encoded and decoded again, as ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by commas) and
    ``decoded_sha256``. Neither ids nor decoded texts leave the task, which holds those of a few texts at a time."""

    def digests(encoder: Encoder, tokens: _Spelling, numbers: _Spelling, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        packed = [encoder.encode(t) for t in texts]
        ids = np.frombuffer(b"".join(packed), "<i4")
        stops = np.cumsum([0, *(len(p) // 4 for p in packed)])
        for own, written, back in zip(packed, numbers.joined(ids, stops), tokens.joined(ids, stops)):
            decoded = back.as_py().decode("utf-8", "replace").encode()
            yield len(own) // 4, sha256(written.as_py()[:-1]).hexdigest(), sha256(decoded).hexdigest()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Vocabulary(vocabulary)
        spelt = _tokens(known)
        tools = Encoder(known, Lexicon(SparkFiles.get(lexicon))), _Spelling(spelt), _Spelling([b"%d," % i for i in range(len(spelt))])
        for texts in batches:
            rows, held, size = [], [], 0
            for text in texts:
                held.append(text.as_py() or "")
                size += len(held[-1])
                if size >= AT_ONCE:
                    rows += digests(*tools, held)
                    held, size = [], 0
            rows += digests(*tools, held)
            columns = zip(*rows) if rows else ([], [], [])
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(run, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")(text)


def shared_lexicon(docs: DataFrame, vocabulary: bytes, words: int = 2**20) -> str:
    """Puts a lexicon of the :func:`frequent_words` of ``docs`` on every machine and returns its name."""
    merge = Vocabulary(vocabulary).encoder()
    special = set(Vocabulary(vocabulary).special)
    entries = {w.encode(): merge(w) for w in frequent_words(docs, words) if w not in special}
    return shared_file(docs.sparkSession, "lexicon", compile_lexicon(entries))


def encoded(docs: DataFrame, vocabulary: bytes, words: int = 2**20) -> DataFrame:
    """Adds ``ids``, the tokens of ``text``, to ``docs``, replacing a column of that name.

    The lexicon holds the :func:`frequent_words` of all texts; it changes the speed, not the ids.
    Null and empty texts have no ids, repeated rows stay, and an empty table gives none.
    """
    return docs.withColumn("ids", encoding(F.col("text"), vocabulary, shared_lexicon(docs, vocabulary, words)))


def document_round_trips(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every stored document encoded and decoded again, as counts and digests."""
    vocabulary = vocabulary_file(tokenizer)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    digests = round_trip(F.col("text"), vocabulary, shared_lexicon(docs, vocabulary))
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")
