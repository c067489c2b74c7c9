"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those it keeps, except
for the last, which packs them. Results between stages are Parquet tables in the session's shared
checkpoint folder, so a stage never repeats the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flashframe.llm import language, packing, quality, repeats, simhash
from flashframe.llm.tables import stored
from flashframe.llm.vocabulary import vocabulary_file
from flashframe.sources.tables import read_table


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of ``docs`` packed into sequences of 2,048."""
    return packing.packed(docs, vocabulary_file())


STAGES = [
    ("quality", quality.good_documents),
    ("language", language.documents_in_a_language),
    ("near duplicates", simhash.one_of_each_group),
    ("repeated passages", repeats.without_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
