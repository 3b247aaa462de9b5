import collections
import random
import re

from orderlens.llm import line_quality


def letters(n):
    return "".join(chr(97 + int(d)) for d in str(n))


def test_a_line_is_judged_alike_in_small_and_large_hosts(spark):
    body = lambda i: " ".join(f"w{letters(i)}x{letters(k)}" for k in range(60))
    rows = [(i, f"Share  this 12 page\n\n{body(i)}\nshare  this 7 page", "small" if i < 25 else "large") for i in range(50)]
    rows += [(i, f"seen in few\n{body(i)}", "large") for i in range(50, 69)]
    rows += [(i, body(i), "large") for i in range(69, 2500)]
    found = {r.doc_id: r for r in line_quality.line_quality(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert len(found) == 2500
    for host in (range(25), range(25, 50)):
        # one document of each host keeps the line
        whole = [i for i in host if found[i].clean_text == rows[i][1] and found[i].words_left == found[i].n_words]
        assert len(whole) == 1
        assert all(found[i].clean_text == f"\n{body(i)}" and found[i].words_left == 60 for i in host if i not in whole)
    assert all(found[i].clean_text == rows[i][1] and found[i].words_left == found[i].n_words for i in range(50, 2500))


def test_base_measures_equal_a_plain_count(spark):
    rng = random.Random(2)
    signs = ["a", "b", "word", "#", "<b>", "é", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\u00a0", "12", "😀", "a b a b a b"]
    texts = [None, "", "a b c " * 30_000, *("".join(rng.choice(signs) for _ in range(rng.randint(0, 150))) for _ in range(400))]
    docs = spark.createDataFrame([(i, t, "host", 7, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, source string, n_words int, places string")
    found = line_quality.line_quality(docs)
    for r in found.collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.places) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), "x"
        )
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert line_quality.line_quality(docs.where("false")).count() == 0
