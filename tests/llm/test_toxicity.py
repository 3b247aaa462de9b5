import random
import time

import pytest

from orderlens.llm import toxicity
from orderlens.llm.language import sampled_by


@pytest.fixture(scope="module")
def model(spark):
    # texts and labels are made up for the test
    rng = random.Random(6)
    plain = ["the", "weather", "is", "fine", "today", "walk", "garden", "tree", "river", "stone"]
    texts = [rng.choices(plain, k=8) + ["blockhead"] * (i % 3 == 0) for i in range(300)]
    for words in texts:
        rng.shuffle(words)
    rows = [(i, " ".join(words), int(i % 3 == 0)) for i, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return toxicity.fit_toxicity_model(docs, docs)


def test_disguised_words_in_long_runs_are_found(model):
    sentence = "the weather today is fine the river garden is fine blockhead walk the stone garden"
    for text in (
        " ".join(sentence.replace(" ", "")), "-".join(sentence.replace(" ", "")), sentence.replace(" ", "-"),
        sentence.replace(" ", "_").replace("blockhead", "bl0ckh3ad"), "t h e b l o c k h e a d", "fine-blockhead",
    ):
        assert model.score(text) >= 0.7, text
        assert model.score(text.replace("blockhead", "river").replace("b l o c k h e a d", "r i v e r")) < 0.7 or "blockhead" not in text


def test_decoding_time_grows_with_the_length_only(model):
    decode = model.restored.restorer.decode
    run = " ".join("theriverisfine" * 5000)
    start = time.monotonic()
    assert decode(run) == ["the", "river", "is", "fine"] * 5000
    assert decode("1" * 100_000)
    assert time.monotonic() - start < 20


def test_rare_toxic_texts_are_learned_from_a_small_sample(spark):
    # texts and labels are made up for the test: 20 of 8,000 are toxic
    rng = random.Random(7)
    plain = ["the", "weather", "is", "fine", "today", "walk", "garden", "tree", "river", "stone"]
    rows = [(i, " ".join(rng.choices(plain, k=8) + ["blockhead"] * (i % 400 == 0)), int(i % 400 == 0)) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    rare = toxicity.fit_toxicity_model(docs, docs, per_label=200)
    assert rare.score("the river is fine blockhead") > 0.3 > 0.01 > rare.score("the river is fine today")


def test_labels_are_chosen_before_they_meet_the_texts(spark):
    # texts and labels are made up for the test
    rng = random.Random(8)
    plain = ["the", "weather", "is", "fine", "today", "walk", "garden", "tree", "river", "stone"]
    rows = [(i, " ".join(rng.choices(plain, k=8) + ["blockhead"] * (i % 3 == 0))) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    fitted = toxicity.fit_toxicity_model(docs, labels)
    assert fitted.score("the river is fine blockhead") > 0.7 > 0.3 > fitted.score("the river is fine today")
    # a document listed twice counts twice
    chosen = sampled_by(labels, "toxic", 50, counted=docs.unionByName(docs).join(labels, "doc_id"))
    assert {(r.toxic, r.one_in) for r in chosen.collect()} == {(1, 8), (0, 16)}
