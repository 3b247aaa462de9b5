import collections
import random
import re

from orderlens.llm import term_fingerprint
from orderlens.llm.term_fingerprint import TermBand

DOCS = "doc_id bigint, text string, code int, whole string"


def terms(text):
    return set(re.findall(r"[^\W\d_]+", (text or "").lower()))


def test_fingerprints_follow_the_terms_within_the_band(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "12 !", "Été çà", texts[0], *[texts[1]] * 400]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], DOCS)
    band = TermBand(min_share=0.01, max_share=0.1, subsets=64)
    lexicon = term_fingerprint.lexicon(docs, band)

    # copies of a text count once, however many there are
    distinct = {t or "" for t in texts}
    counts = collections.Counter(t for text in distinct for t in terms(text))
    within = {t for t, n in counts.items() if 0.01 * len(distinct) <= n <= 0.1 * len(distinct)}
    codes = {r.term: r.code for r in lexicon.collect()}
    hashed = dict(spark.createDataFrame([(t,) for t in counts], "t string").selectExpr("t", "xxhash64(t)").collect())
    assert set(codes) == {hashed[t] for t in within}

    found = {r.doc_id: r.fingerprint for r in term_fingerprint.fingerprints(docs, lexicon, band).collect()}
    assert sorted(found) == list(range(len(texts)))
    held = [frozenset(codes[hashed[t]] for t in terms(text) & within) for text in texts]
    for i, own in enumerate(held):
        subsets = sorted({c >> term_fingerprint.TERM_BITS for c in own}) or [64]
        assert [e >> term_fingerprint.HASH_BITS for e in found[i]] == subsets
    # a subset's hash is equal exactly where its terms are
    seen = {}
    for i, own in enumerate(held):
        for entry in found[i] if own else []:
            part = frozenset(c for c in own if c >> term_fingerprint.TERM_BITS == entry >> term_fingerprint.HASH_BITS)
            assert seen.setdefault(entry, part) == part
    assert found[0] == found[304] and found[300] == found[301] != found[302]


def test_likeness_and_text_form(spark):
    entries = lambda *pairs: [subset << term_fingerprint.HASH_BITS | value for subset, value in pairs]
    rows = [(entries((1, 5), (2, 6), (4, 1)), entries((1, 5), (2, 7), (9, 1))), (entries((256, 3)), entries((256, 3)))]
    prints = spark.createDataFrame(rows, "a array<int>, b array<int>")
    found = prints.select(term_fingerprint.likeness(prints.a, prints.b), term_fingerprint.fingerprint_text(prints.a)).collect()
    assert [tuple(r) for r in found] == [(0.25, "001000500200060040001"), (1.0, "1000003")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert term_fingerprint.fingerprints(docs, term_fingerprint.lexicon(docs)).count() == 0
