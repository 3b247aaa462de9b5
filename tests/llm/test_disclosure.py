import random
import re

from orderlens.llm import disclosure
from orderlens.llm.text import spans_text


def test_copies_of_a_text_do_not_hide_its_disclosing_term(spark):
    # the address and the name are made up for the test
    texts = [f"{'abcd'[i]}{'efgh'[i]}one Zebulon writes from zeb@mail.example.com on day{'qrst'[i]}" for i in range(4)]
    texts += [f"plain text number {i} writes from home" for i in range(40)] + texts[:1] * 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.clean_text for r in disclosure.sanitise(docs).collect()}
    assert len(found) == len(texts)
    assert not any("Zebulon" in text for text in found.values())
    assert found[10] == texts[10]


def test_short_names_disclose_too_and_columns_of_the_input_stay(spark):
    # the address and the name are made up for the test
    texts = [f"{'abcd'[i]}{'efgh'[i]}one Kim writes from kim@mail.example.com on day{'qrst'[i]}" for i in range(4)]
    texts += [f"plain text number {i} writes from home" for i in range(40)]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], "doc_id bigint, text string, removed string, generalised string")
    found = disclosure.sanitise(docs).collect()
    assert not any("Kim" in r.clean_text for r in found) and {(r.removed, r.generalised) for r in found} == {("a", "b")}
    assert disclosure.sanitise(docs.where("false")).count() == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)

    def luhn(m):
        d = [int(c) for c in digits(m)][::-1]
        return 12 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, p, keep) in enumerate(kinds) for m in re.finditer(p, text) if keep(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_personal_spans_equal_a_plain_search(spark):
    # all numbers and addresses are made up for the test
    rng = random.Random(9)
    parts = ["4539 1488 0343 6467", "4539148803436467", "10.0.0.25", "1.2.3.4.5", "300.1.1.1", "a.b@c-d.example.com", "@", ".", "-", " ", "+", "+1 (202) 555-0143", "7", "12", "x", "😀", "("]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = docs.select("doc_id", spans_text(disclosure.personal_spans(docs.text)).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}
