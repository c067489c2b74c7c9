"""Text quality from a sparse ensemble of rules over simple statistics.

Shallow decision trees propose rules (the conditions along their paths), a logistic regression
with an L1 penalty keeps and weighs the few that matter, and the result is compiled to one Spark
column: scoring a corpus runs no Python and no model object.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.llm.tables import stored
from flashframe.sources.tables import read_table

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether it is at most the threshold, threshold)


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for a null or empty one."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    share = lambda signs: (F.length(text) - F.length(F.translate(text, signs, ""))) / length
    words, lines = F.split(text, " "), F.split(text, "\n")
    count = F.size(words)
    return {
        "length": F.log1p(F.length(text).cast("double")),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": share("0123456789"),
        "stops": share(".,;:?"),
        "marks": share("!#$%&*+<=>@^_|~{}[]\\/"),
        "word_length": length / count,
        "new_words": F.size(F.array_distinct(words)) / count,
        "new_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.log1p(length / F.size(lines)),
    }


def _measured(text: Column) -> Column:
    return F.array(*[c.cast("double") for c in statistics(text).values()])


def _with_statistics(df: DataFrame) -> DataFrame:
    return df.withColumn("_stats", _measured(F.col("text")))


def _paths(node, above: Rule = ()) -> list[Rule]:
    """The conditions that lead to each node below a tree's root."""
    found = [above] if above else []
    if node.subtreeDepth() > 0:
        split = node.split()
        feature, threshold = split.featureIndex(), split.threshold()
        found += _paths(node.leftChild(), (*above, (feature, True, threshold)))
        found += _paths(node.rightChild(), (*above, (feature, False, threshold)))
    return found


def _holds(rule: Rule) -> Column:
    holds = F.lit(True)
    for statistic, at_most, threshold in rule:
        value = F.col("_stats")[statistic]
        holds &= (value <= threshold) if at_most else (value > threshold)
    return holds


class RuleEnsemble:
    """Weighted rules; ``score`` is the chance of label 1 as a column over ``_stats``."""

    def __init__(self, base: float, weights: dict[Rule, float]) -> None:
        self.base, self.weights = base, weights

    def score(self) -> Column:
        total = F.lit(self.base)
        for rule, weight in self.weights.items():
            total += F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Fits the ensemble to ``labelled`` (``text, label`` with labels 0 and 1).

    At most ``sample_rows`` rows are used, those whose texts hash lowest. With one label only, or
    none, the score is a constant near it (0.5 without labels).
    """
    rows = _with_statistics(labelled.where("label IN (0, 1)"))
    rows = rows.select("_stats", F.col("label").cast("double").alias("label"), F.xxhash64("text").alias("order"))
    stats = stored(rows.orderBy("order", "label").limit(sample_rows).drop("order"), "quality-sample")
    rows, good = stats.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, rows):
        return RuleEnsemble(math.log((good + 1) / (rows - good + 1)), {})
    stats = stats.withColumn("features", array_to_vector("_stats"))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=1).fit(stats)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))})
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (rows - good + 1)), {})
    holding = F.array(*[_holds(rule).cast("double") for rule in rules])
    held = stats.select("label", array_to_vector(holding).alias("features"))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, standardization=False).fit(held)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def scored(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) to ``docs``,
    replacing columns of these names. Null and empty texts are scored like any other."""
    rated = _with_statistics(docs).withColumn("score", model.score()).drop("_stats")
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of all ids, by checksum."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    return F.coalesce(part == 1, F.lit(False))


def _learned(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> RuleEnsemble:
    """Learns from at most ``sample_rows`` labels. They are drawn by a hash of their ids before their
    texts are looked up, so the join broadcasts a bounded table and moves no text."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    drawn = known.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    return fit_rules(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label"), sample_rows)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every stored document, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = _learned(docs, read_table(spark, tables_dir, "labels"))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of ``docs`` whose predicted quality is 1, with their columns unchanged, whatever their names."""
    model = _learned(docs, read_table(spark, tables_dir, "labels"))
    # Spark moves no filter below explode, so every text is measured once and not for each rule again.
    measured = docs.select(F.struct("*").alias("document"), F.explode(F.array(_measured(F.col("text")))).alias("_stats"))
    return measured.where(model.score() >= 0.5).select("document.*")
