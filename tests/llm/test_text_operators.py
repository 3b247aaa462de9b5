"""Every operator on small built tables with nulls, empty and very long texts, repeated rows and further columns."""

import collections
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import disclosure, language, lexicon, line_quality, neighbours, packing, secret_scan, token_counts, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, ids string"
ODD = ["a", "the", " ", "  ", "\n", "\t", "'s", "don't", "é", "漢字", "12", "<|endoftext|>", "\x85", "!!", "😀", "½", "\r\n", "\x00", "ing", "<s>", "▁"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", None, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    return [None, "", "x" * 5000, "word " * 30_000, *made, made[0]]


def test_lexicon_encodes_and_decodes_as_the_library(spark, tokenizer_dir, odd_texts):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    exact = Tokenizer.from_file(path)
    encoded = lexicon.encode_texts(table(spark, odd_texts).withColumnRenamed("ids", "other"), path, lexicon_words=3)
    rows = encoded.select("doc_id", "ids", lexicon.decode_ids(F.col("ids"), path).alias("back")).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        ids = exact.encode(odd_texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.back) == (ids, exact.decode(ids, skip_special_tokens=False))


def test_transducer_shares_suffixes_and_knows_only_its_words():
    words = {w.encode(): [len(w), i] for i, w in enumerate(["nation", "ration", "station", "rations", "a", "nat"])}
    built = lexicon.Transducer.compile(words)
    asked = [*words, b"", b"na", b"stations", b"zz"]
    assert [None if x is None else x.tolist() for x in built.lookup(asked)] == [*words.values(), None, None, None, None]
    assert len(built.final) < 18


def test_transducer_stores_small_numbers():
    rng = random.Random(5)
    words = {"".join(rng.choices("abcdefgh", k=rng.randint(1, 9))).encode(): [i, i + 1] for i in range(3000)}
    built = lexicon.Transducer.compile(words)
    assert all(getattr(built, part).itemsize <= 4 for part in built.PARTS)
    assert [x.tolist() for x in built.lookup(list(words))] == list(words.values())
    assert built.lookup([w + b"\xff" for w in words]) == [None] * len(words)


def test_packing_places_every_token_once(spark, tokenizer_dir, odd_texts):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    exact = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(table(spark, odd_texts), path)).collect()
    texts, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert dict(texts) == {i: [*exact.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(odd_texts)}
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == np.cumsum([0, *(p[1] for p in places)])[:-1].tolist() and sum(p[1] for p in places) <= 2048
    assert packing.pack(packing.token_pieces(table(spark, []), path)).count() == 0


def test_best_two_fit_replaces_the_smallest_piece():
    bins = packing.best_two_fit({60: 1, 30: 1, 25: 1, 14: 1}, 100)
    assert ({60: 1, 25: 1, 14: 1}, 1) in bins
    counts = dict(collections.Counter(random.Random(1).choices(range(1, 101), k=5000)))
    bins = packing.best_two_fit(counts, 100)
    packed = collections.Counter()
    for used, times in bins:
        assert sum(n * k for n, k in used.items()) <= 100
        packed.update({n: k * times for n, k in used.items()})
    assert packed == counts and sum(t for _, t in bins) <= 1.01 * sum(n * k for n, k in counts.items()) / 100 + 1


def test_token_counts_of_every_prefix(spark, tokenizer_dir, odd_texts):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = table(spark, odd_texts).select("doc_id", token_counts.count_tokens(F.col("text"), path).alias("n")).collect()
    assert all(r.n == len(model.encode(odd_texts[r.doc_id] or "")) for r in rows)
    short = [t for t in odd_texts if t is None or len(t) < 60][:60]
    stored = token_counts.with_prefix_counts(table(spark, short), path)
    stored = stored.withColumn("fits", token_counts.characters_within(F.col("prefix_tokens"), F.lit(5)))
    for r in stored.collect():
        text = short[r.doc_id] or ""
        counts = [len(model.encode(text[:n])) for n in range(len(text) + 1)]
        assert r.prefix_tokens == counts and r.fits == max(n for n, c in enumerate(counts) if c <= 5)


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["tho", "ing", "wer", "and"], "bb": ["ción", "ado", "lla", "que"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(20)), lang, None, "x") for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    rows += [(900, None, "aa", None, "x"), (901, "12 !", "bb", None, "x"), (902, "thoing " * 200_000, None, None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.fit_language_model(docs.where("doc_id < 100"))
    found = {r.doc_id: r.l for r in docs.select("doc_id", language.language_of(F.col("text"), model).alias("l")).collect()}
    assert all(found[r[0]].lang == r[2] for r in rows[100:200])
    assert (found[900].lang, found[901].lang, found[902].lang) == ("und", "und", "aa")
    assert language.fit_language_model(docs.where("false")).predict("abc") == ("und", 0.0)


def test_toxicity_sees_through_disguises(spark):
    # texts and labels are made up for the test
    rng = random.Random(6)
    plain = ["the", "weather", "is", "fine", "today", "walk", "garden", "tree", "river", "stone"]
    rows = [(i, " ".join(rng.choices(plain, k=8) + ["blockhead"] * (i % 3 == 0)), i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    model = toxicity.fit_toxicity_model(docs, docs)
    for text in ("you blockhead", "you bl0ckh3ad today", "b l o c k h e a d", "blooockhead!"):
        assert model.score(text) >= 0.7, text
    assert max(model.score(t) for t in (None, "", "the river is fine", "12 34 56")) < 0.5
    assert toxicity.fit_toxicity_model(docs, docs.where("false")).score("blockhead") == 0.0


def test_boilerplate_is_removed_and_depleted_documents_rejected(spark):
    body = lambda i: " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60))
    notice = " ".join(f"notice{chr(97 + k)}" * 2 for k in range(26)) + " " + body(698)
    rows = [(i, f"{notice}\n{body(i)}", "en", "host", "x") for i in range(40)]
    rows += [(50, notice, "en", "host", "x"), (51, None, "en", None, "x"), (52, "", "en", "host", "x"), (53, body(700), "en", None, "x")]
    rows += [(100 + i, body(699), "en", "host", "x") for i in range(60)]
    found = {r.doc_id: r for r in line_quality.line_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(found[i].kept for i in range(40))
    # one document keeps the notice
    assert sum(found[i].clean_text == body(i) for i in range(40)) == 39
    assert not found[50].base_failed and not found[50].kept
    assert [found[i].kept for i in (51, 52, 53)] == [False, False, True]
    assert all(found[100 + i].kept and found[100 + i].clean_text == body(699) for i in range(60))


def test_personal_data_and_disclosing_terms(spark):
    # addresses, numbers and the name are made up for the test
    rows = [(i, f"{'abcdefgh'[i]}{'ijklmnop'[i]}one two Zebulon writes from zeb@mail.example.com on day{'qrstuvwx'[i]}", None, None, "x") for i in range(8)]
    rows += [(10 + i, f"plain text number {i} writes from home", None, None, "x") for i in range(20)]
    rows += [(40, "card 4539 1488 0343 6467 or 4539 1488 0343 6468, ip 10.0.0.256 and 10.0.0.25, +1 (202) 555-0143", None, None, "x"), (41, None, None, None, "x")]
    found = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, DOCS)).collect()}
    assert "Zebulon" not in found[0].clean_text and "[EMAIL]" in found[0].clean_text and "writes" in found[0].clean_text
    assert found[10].clean_text == rows[8][1] and found[41].clean_text is None
    assert found[40].clean_text == "card [CARD] or 4539 1488 0343 6468, ip 10.0.0.256 and [IP], [PHONE]"


def test_secrets_by_form_and_entropy(spark):
    # all credentials are made up for the test
    texts = ["x password = hunter22 y", "key q7Zp2LmX9vTb4RkW8sYd end", "id 123e4567-e89b-12d3-a456-426614174000", None, "", "z" * 50_000,
             "zzzzzzzzzzzzzzzzzzzzzzzz1", "token: abc"]
    found = [r.redacted for r in secret_scan.scan_secrets(table(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["x [ASSIGN] y", "key [ENTROPY] end", *texts[2:]]


def test_neighbours_of_odd_vectors(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 6)).round(3).tolist()
    values[40:140] = [values[0]] * 100
    values += [None, [], [0.0] * 6, [float("nan")] * 6, [None] * 6, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(values)], "vec_id bigint, embedding array<float>, node string")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=5).collect():
        found[r.query_id].append((r.rank, r.vec_id))
    x = np.array(values[:300], np.float32).astype(float)
    assert sorted(found) == list(range(0, 300, 20))
    for q, near in found.items():
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-round(float(x[i] @ x[q]), 12), i))[:5]
        assert [v for _, v in sorted(near)] == order
    assert neighbours.nearest_neighbours(rows.where("false"), F.lit(True)).count() == 0
