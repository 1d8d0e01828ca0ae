"""The stages of the corpus pipeline on small made-up tables, and the whole pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ruletag.llm.quality_rules import apply_rules

SCHEMA = "doc_id long, text string, source string, lang string, rule string, n_lines int, kept int"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(5000)}x" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rng = random.Random(14)
    question = "how many of the red apples does the farmer keep when the shop takes half of them on the first day"
    line, near = prose(rng, 60), prose(rng, 400)
    texts = {
        0: prose(rng, 100),
        1: "too short",
        2: None,
        3: "",
        4: f"{line}\n{prose(rng, 80)}",
        5: f"{prose(rng, 80)}\n{line}",
        6: line,
        7: near,
        8: near + " again",
        9: f"{prose(rng, 60)} {question} {prose(rng, 60)}",
        10: "the same three words " * 40,
    }
    rows = [(i, t, "web" if i % 2 else None, "en", "mine", 7, 9) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = {name: stage(spark, docs, folder).cache() for name, stage in corpus_pipeline.STAGES[:4]}
    everything = ids(docs)
    assert ids(stages["quality rules"]) == everything - {1, 2, 3, 10} == ids(apply_rules(docs, []).where("kept"))
    assert ids(stages["line dedup"]) == everything - {6, 8}
    texts = {r.doc_id: r.text for r in docs.collect()}
    lined = {r.doc_id: r.text for r in stages["line dedup"].collect()}
    assert lined[5] == texts[5].split("\n")[0] and all(lined[i] == texts[i] for i in lined.keys() - {5})
    assert ids(stages["SimHash near-dedup"]) == everything - {3, 8}
    assert ids(stages["benchmark decontamination"]) == everything - {9}
    for stage in stages.values():
        assert stage.columns == docs.columns and {tuple(r) for r in stage.select("rule", "n_lines", "kept").collect()} == {("mine", 7, 9)}


def test_stages_keep_lengths_up_to_date_and_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("n_chars", F.length("text"))
    for r in corpus_pipeline.line_dedup(spark, docs, folder).collect():
        assert r.n_chars == (None if r.text is None else len(r.text))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []


def test_pipeline_keeps_clean_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} <= {0, 4, 5, 7} and rows
    assert {r.rule for r in rows} == {"mine"}
