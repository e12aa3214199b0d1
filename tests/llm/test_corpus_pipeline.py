"""All stages of the corpus pipeline, on documents made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from jobflow.llm.jaccard_join import keep_one_of_each

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, page = prose(60), prose(200)
    texts = {i: prose(rng.randint(30, 120)) for i in range(200)}
    texts |= {i: texts[i] + " vile scum " * 8 for i in range(0, 200, 4)}
    texts |= {300: f"{prose(50)} {item} {prose(50)}", 301: page, 302: page, 303: page + " and more", 304: f"{prose(40)} write to someone@example.com now", 305: None, 306: ""}
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    return texts, labels, [(1, item)]


def run(spark, folder: str, texts: dict, labels: list, items: list) -> dict:
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs
    return kept


def test_every_stage_takes_effect(spark, tmp_path, tables):
    texts, *others = tables
    kept = run(spark, str(tmp_path), texts, *others)
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    toxic = set(range(0, 200, 4))
    assert len(toxic & ids["toxicity"]) < 10 and len(ids["toxicity"] - toxic) > 140
    assert {301, 302, 303} & ids["near_copies"] == {301}
    assert ids["near_copies"] - ids["decontamination"] == {300}
    assert all(df.columns == DOCUMENTS.replace(" string", "").replace(" long", "").split(", ") for df in [*kept.values()][:4])
    masked = {r.doc_id: r.text for r in kept["personal_data"].collect()}
    assert "someone@example.com" not in masked[304] and masked.keys() == ids["decontamination"]
    lengths = kept["packing"].groupBy("sequence_id").sum("length").collect()
    assert ids["packing"] == ids["personal_data"] and max(r[1] for r in lengths) <= 2048


def test_empty_tables(spark, tmp_path):
    assert all(df.isEmpty() for df in run(spark, str(tmp_path), {}, [], []).values())


def test_rows_that_share_an_id_count_apart(spark, tmp_path):
    rng = np.random.default_rng(2)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 40))) for _ in range(4)]
    rows = [(1, texts[0], "x"), (1, texts[1], "x"), (None, texts[1], "y"), (None, texts[2], "y"), (5, texts[2], "y"), (7, texts[3], "z"), (7, texts[3], "z")]
    given = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    given.write.parquet(os.path.join(tmp_path, "rows"))
    # The same from rows in memory and from files.
    for df in (given, spark.read.parquet(os.path.join(tmp_path, "rows"))):
        found = sorted(map(tuple, keep_one_of_each(df).collect()), key=str)
        assert found == sorted([(1, texts[0], "x"), (1, texts[1], "x"), (5, texts[2], "y"), (7, texts[3], "z")], key=str)
