import random

from orderlens.llm import simhash

DOCS = "doc_id bigint, text string, source string, fingerprint string"


def classes_by_brute_force(values, max_bits):
    parent = {v: v for v in values}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                parent[find(b)] = find(a)
    groups = {}
    for v in values:
        groups.setdefault(find(v), set()).add(v)
    return {frozenset(g) for g in groups.values()}


def test_links_connect_exactly_what_is_within_two_bits(spark):
    rng = random.Random(5)
    signed = lambda v: v - 2**64 if v >> 63 else v
    values = set()
    for _ in range(12):
        base = rng.getrandbits(64)
        values.add(signed(base))
        for _ in range(rng.choice([1, 3, 40])):
            near = base
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4])):
                near ^= 1 << bit
            values.add(signed(near))
    # one crowded neighbourhood around few bits of both segments
    base = rng.getrandbits(64)
    for _ in range(120):
        values.add(signed(base ^ sum(1 << b for b in rng.sample([0, 1, 5, 31, 32, 40, 41, 63], 4))))
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 2 for a, b in links)
    parent = {v: {v} for v in values}
    for a, b in links:
        if parent[a] is not parent[b]:
            parent[a] |= parent[b]
            for v in parent[b]:
                parent[v] = parent[a]
    assert {frozenset(g) for g in parent.values()} == classes_by_brute_force(sorted(values), 2)


def test_components_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(70_000))
    rows = [(5, "One two  three\tfour", None, "x"), (3, "one two three four", "s", "x"), (9, None, None, None), (8, "", "s", None),
            (8, "", "s", None), (1, long, "s", "x"), (2, long + " more", "s", "x"), (4, "alone", None, None)]
    found = simhash.simhash_components(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 3), (8, 8), (8, 8), (9, 8)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "fingerprint"]
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 8]


def test_empty_table(spark):
    assert simhash.simhash_components(spark.createDataFrame([], DOCS)).count() == 0


def test_links_are_found_without_gathering_a_side_of_a_join(spark):
    prints = spark.createDataFrame([(v,) for v in range(50)], "fingerprint bigint")
    plan = simhash.linked_fingerprints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_repeated_documents_are_left_out_by_a_table_of_known_size(spark, tmp_path):
    rows = [(i, f"text number {i % 40}", "s", None) for i in range(50)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "docs"))
    kept = simhash.without_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert "ExistingRDD" not in kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 40
