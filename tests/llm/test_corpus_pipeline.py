import random

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars int"
CLASHING = "n_words string, places string, removed string, spans string, personal string, ids string, clean_text string"


def sentence(rng, words=12):
    return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 8))) for _ in range(words))


def run_until(spark, docs, last, folder):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name == last:
            return docs


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "a clean text", None), (2, "12 34 !", None), (3, None, None), (4, "текст", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_one_of_many_near_copies_goes_through_all_stages(spark, tmp_path):
    # texts are made up for the test
    rng = random.Random(4)
    lines = [sentence(rng) for _ in range(40)]
    copies = [(i, "\n".join([*lines, f"copy {chr(97 + i)}"]), "en", "host", 1) for i in range(25)]
    clean = [(100 + i, "\n".join(sentence(rng) for _ in range(10)), "en", "host", 1) for i in range(30)]
    docs = spark.createDataFrame([(*r, *"tuvwxyz") for r in [*copies, *clean]], f"{DOCS}, {CLASHING}")
    left = run_until(spark, docs, "personal_data", tmp_path)
    assert left.columns == docs.columns
    found = {r.doc_id: r for r in left.collect()}
    assert len([i for i in found if i < 25]) == 1
    assert {i: found[i].text for i in found if i >= 100} == {r[0]: r[1] for r in clean}
    assert all(tuple(r)[5:] == tuple("tuvwxyz") and r.n_chars == len(r.text) for r in found.values())


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 3])
def test_tables_without_texts(spark, rows, tmp_path):
    assert run_until(spark, spark.createDataFrame(rows, DOCS), "packing", tmp_path).count() == 0
