import collections
import random

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm import alignment
from orderlens.llm.pair_hash import PairHash

ODD = ["a", "the", " ", "  ", "\n", "\t", "'s", "don't", "é", "漢字", "12", "<|endoftext|>", "\x85", "!!", "😀", "½", "\r\n", "\x00", "ing", "<s>", "<0x41>", " the weather", " Überraschung"]


def test_pair_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 48, 50_000))
    hashed = PairHash.build(keys)
    assert sorted(hashed.verified(keys).tolist()) == list(range(len(keys)))
    assert (hashed.verified(np.setdiff1d(np.arange(5000), keys)) == -1).all()
    assert PairHash.build(np.zeros(0, np.int64)).verified(np.array([4])).tolist() == [-1]


def aligned_by_brute_force(texts, byte_path, piece_path):
    """Groups and links of whole texts from the byte ranges of all tokens."""
    a_model, b_model = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    a_model.encode_special_tokens = True
    found = []
    for text in texts:
        if not text or "▁" in text:
            found.append(None)
            continue
        encoded = a_model.encode(" " + text, add_special_tokens=False)
        # a token's characters are byte stand-ins, one for each byte
        a = list(zip(encoded.ids, map(len, encoded.tokens), strict=True))
        b = [(i, 1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode())) for i in b_model.encode(text)]
        spans = []
        for tokens in (a, b):
            ends = np.cumsum([n for _, n in tokens]).tolist()
            spans.append([(i, e - n, e) for (i, n), e in zip(tokens, ends, strict=True)])
        assert spans[0][-1][2] == spans[1][-1][2] == len((" " + text).encode())
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
        found.append((len(a), len(b), groups, links))
    counts = collections.Counter(link for f in found if f for link in f[3])
    best = collections.defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [
        (len_a, len_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), ";".join(groups))
        for len_a, len_b, groups, links in ((0, 0, [], []) if f is None else f for f in found)
    ]


def test_alignment_equals_brute_force(spark, tokenizer_dir):
    rng = random.Random(3)
    texts = [None, "", " ", "  ", "a ▁ b", "x" * 3000, "word " * 700, *("".join(rng.choice(ODD) for _ in range(rng.randint(1, 12))) for _ in range(500))]
    texts.append(texts[-1])
    paths = f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int").repartition(20)
    rows = sorted(alignment.align_tokens(docs, *paths).collect(), key=lambda r: r.doc_id)
    assert [tuple(r.aligned) for r in rows] == aligned_by_brute_force(texts, *paths)
    assert alignment.align_tokens(docs.where("false"), *paths).count() == 0


def test_forgotten_parts_are_found_again(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_PARTS", 5)
    monkeypatch.setattr(alignment, "PORTION", 10)
    aligner = alignment.Aligner(f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model")
    texts = ["one two three four", "one five", "two six seven", "one two three four"]
    found = [[aligner.groups[r] for r in rows] for rows, _, _ in aligner.portions(pa.array(texts))]
    assert found[0] == found[-1]
