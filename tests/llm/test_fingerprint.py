import xxhash

from orderlens.llm import simhash


def test_fingerprint_counts_every_shingle_of_a_long_text(monkeypatch):
    monkeypatch.setattr(simhash, "_BLOCK", 8)
    for length in (5, 10, 11, 12, 40, 61, 100):
        for start in range(20):
            words = [f"w{start}x{i}" for i in range(length)]
            hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), simhash.SEED) for i in range(length - 2)]
            plain = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
            assert simhash.fingerprint(" ".join(words), 3) & (2**64 - 1) == plain
