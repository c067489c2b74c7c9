"""Language of texts: a sparse multinomial logistic regression on character n-grams.

Runs of one to three characters are hashed to 16,384 features, weighted by TF-IDF. The weights are learned by
follow-the-regularised-leader with an elastic-net penalty, which leaves most of them at 0, and a
temperature fitted on rows of its own turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.sources.tables import read_table

BITS = 14
FEATURES = 2**BITS


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a whole text and how often each occurs."""
    signs = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    rolled, grams = np.zeros(len(signs), np.uint32), []
    for n in range(3):
        rolled = rolled[: len(signs) - n] * np.uint32(0x01000193) + signs[n:] + np.uint32(1)
        grams.append((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS))
        if len(signs) == n + 1:
            break
    counts = np.bincount(np.concatenate(grams), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _tf_idf(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[found]
    return values / max(np.sqrt(values @ values), 1e-12)


def _chances(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max())
    return odds / odds.sum()


class LanguageModel:
    """Weights by feature and language; ``predict`` names a text's language and how likely it is."""

    def __init__(self, languages: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float) -> None:
        self.languages, self.idf, self.weights, self.temperature = languages, idf, weights, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 1.0
        found, counts = ngram_counts(text)
        chances = _chances(_tf_idf(found, counts, self.idf) @ self.weights[found] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, l1: float = 0.2, l2: float = 0.1, rate: float = 1.0, passes: int = 3
) -> np.ndarray:
    """FTRL-proximal weights for rows of ``(features, values, class)``: sparse through ``l1``, small through ``l2``."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            found, values, label = rows[i]
            w = weights(z[found], n[found])
            wrong = _chances(values @ w)
            wrong[label] -= 1
            slope = values[:, None] * wrong
            steps = n[found] + slope**2
            z[found] += slope - (np.sqrt(steps) - np.sqrt(n[found])) / rate * w
            n[found] = steps
    return weights(z, n)


def _fitted_temperature(rows: list[tuple[np.ndarray, np.ndarray, int]], weights: np.ndarray) -> float:
    """The temperature under which the classes of ``rows`` are likeliest."""
    logits = [(values @ weights[found], label) for found, values, label in rows]
    loss = lambda t: -sum(np.log(_chances(x / t)[label] + 1e-12) for x, label in logits)
    return float(min(np.geomspace(0.05, 10, 60), key=loss)) if rows else 1.0


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of a task's texts each feature occurs; feature -1 counts the texts."""
    texts, counts = 0, np.zeros(FEATURES, np.int64)
    for batch in batches:
        for text in batch["text"]:
            if value := text.as_py():
                counts[ngram_counts(value)[0]] += 1
                texts += 1
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"feature": np.r_[-1, found], "texts": np.r_[texts, counts[found]]})


def _features(texts: pa.Array) -> pa.Array:
    rows = [dict(zip(("found", "counts"), ngram_counts(t.as_py()))) for t in texts]
    return pa.array(rows, pa.struct([("found", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))


def fit_language_model(labelled: DataFrame, rows_per_language: int = 1000) -> LanguageModel:
    """Learns from ``labelled`` (``text, lang``). Rows with a null or empty value are left out.

    Document frequencies come from all rows. Weights are learned from about ``rows_per_language``
    different texts of each language, those that hash lowest, and every fifth of these is kept for the
    temperature. Without rows every prediction is ``und``.
    """
    known = labelled.select("text", "lang").where("length(text) > 0 AND lang IS NOT NULL")
    counted = known.select("text").mapInArrow(_document_counts, "feature bigint, texts bigint")
    in_texts = {r["feature"]: r["texts"] for r in counted.groupBy("feature").agg(F.sum("texts").alias("texts")).collect()}
    texts = in_texts.pop(-1, 0)
    idf = np.full(FEATURES, np.log(texts + 1.0))
    idf[list(in_texts)] = np.log((texts + 1) / np.array(list(in_texts.values()), float))
    # The share to draw is known before any text moves, and copies count once.
    hashed = known.withColumn("hash", F.xxhash64("text"))
    shares = hashed.groupBy("lang").agg((rows_per_language / F.approx_count_distinct("hash")).alias("share"))
    low = hashed.join(F.broadcast(shares), "lang").where(F.pmod("hash", F.lit(2**40)) < F.col("share") * 2**40)
    features = F.arrow_udf(_features, "found array<int>, counts array<int>")
    sample = low.groupBy("lang", "hash").agg(F.first("text").alias("text")).select("lang", "hash", features("text").alias("f"))
    drawn = sample.toArrow().sort_by([("lang", "ascending"), ("hash", "ascending")])
    languages = sorted(set(drawn["lang"].to_pylist()))
    rows = []
    for lang, f in zip(drawn["lang"].to_pylist(), drawn["f"]):
        found = f["found"].values.to_numpy()
        rows.append((found, _tf_idf(found, f["counts"].values.to_numpy(), idf), languages.index(lang)))
    kept = [i % 5 == 4 for i in range(len(rows))]
    weights = follow_the_leader([r for r, k in zip(rows, kept) if not k], len(languages))
    return LanguageModel(languages, idf, weights, _fitted_temperature([r for r, k in zip(rows, kept) if k], weights))


def language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (0 to 1) of a whole text; ``und`` if it is null or has no letter."""

    def predict(texts: pa.Array) -> pa.Array:
        named = [model.predict(t.as_py()) for t in texts]
        lang, score = pa.array([n for n, _ in named], pa.string()), pa.array([s for _, s in named], pa.float64())
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def held_out() -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    return F.coalesce(part == 2, F.lit(False))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every stored document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    named = docs.select("doc_id", language(F.col("text"), model).alias("named"))
    return named.select("doc_id", held_out().alias("held_out"), F.col("named.lang").alias("lang_pred"), F.col("named.score").alias("score"))


def documents_in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of ``docs`` that are written in a known language, with their columns unchanged, whatever their names.
    Those without letters, or with no language likelier than all others together, go."""
    model = fit_language_model(read_table(spark, tables_dir, "documents").where(~held_out()))
    named = docs.select(F.struct("*").alias("document"), language(F.col("text"), model).alias("named"))
    return named.where("named.lang <> 'und' AND named.score >= 0.5").select("document.*")
