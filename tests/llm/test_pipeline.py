"""The stages of the corpus pipeline on documents made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from flashframe.llm import language, quality, repeats, simhash

#: Columns named like those that the stages use themselves.
FIELDS = "doc_id bigint, text string, lang string, source string, of int, spans int, _stats int, _named int, document int, `a.b` int"
PASSAGE = "This passage of more than one hundred characters was made up for the test and stands in two of the documents, word for word."


def sentence(dice, words=40):
    return " ".join("".join(dice.choice(["ta", "lo", "mi", "ser", "un"]) for _ in range(dice.randrange(1, 5))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good documents, junk of quality 0, rows that share an id, rows without one, copies and a null text."""
    dice = random.Random(8)
    texts = [(i, sentence(dice)) for i in range(120)]
    texts += [(200 + i, "$$$ BUY!! NOW!! %d ###" % i) for i in range(60)]
    texts += [(1, sentence(dice)), (None, sentence(dice)), (None, sentence(dice)), (300, texts[5][1]), (301, None)]
    texts += [(302, PASSAGE + sentence(dice)), (303, PASSAGE + sentence(dice))]
    rows = [(i, t, "xx" if i is None or i < 200 else "yy", "s", 1, 2, 3, 4, 5, 6) for i, t in texts]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, FIELDS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in range(100)] + [(200 + i, 0) for i in range(50)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def test_each_stage_keeps_columns_and_clean_documents(spark, docs, tables):
    good = quality.good_documents(spark, docs, tables)
    named = language.documents_in_a_language(spark, docs, tables)
    single = simhash.one_of_each_group(spark, docs, tables)
    stripped = repeats.without_repeats(spark, docs, tables)
    for stage in (good, named, single, stripped):
        assert stage.dtypes == docs.dtypes
        assert {tuple(r[4:]) for r in stage.collect()} == {(1, 2, 3, 4, 5, 6)}
    rows = docs.collect()
    ids = lambda df: Counter(r.doc_id for r in df.collect())
    junk = {200 + i for i in range(60)}
    assert not junk & set(ids(good)) and set(range(120)) <= set(ids(good))
    assert ids(named) == Counter(r.doc_id for r in rows if r.text)
    # Other texts under a shared id, or without an id, are documents of their own.
    assert ids(single)[1] == ids(single)[None] == 2 and 300 not in ids(single) and ids(single)[5] == 1
    texts = {r.doc_id: r.text for r in stripped.collect()}
    assert texts[302].startswith(PASSAGE) and not texts[303].startswith(PASSAGE[:60]) and texts[301] is None
    assert ids(stripped) == Counter(r.doc_id for r in rows) and texts[300] == ""


def test_stages_of_an_empty_table(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0


def test_texts_are_measured_once(spark, docs, tables):
    plan = quality.good_documents(spark, docs, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 4


def test_pipeline_packs_what_all_stages_keep(spark, tables):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(range(120)) | {302, 303, None} <= packed | {None} and not packed & {300, *range(200, 260)}
