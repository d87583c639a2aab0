"""SimHash components and weighted samples against brute force over all pairs."""

import collections
import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from registrar.llm import components, fingerprints, simhash


def plain_simhash(text: str) -> int:
    found = text.encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [None, "", " \t", "One", "one", "one two", "É é"]
    for _ in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(300)]
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.randrange(300)] = "changed"
    rows = [(3 * i + 1, t, 0) for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, print int")).collect()
    prints = {i: plain_simhash(t or "") for i, t, _ in rows}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    least = {i: i for i in prints}
    for _ in rows:  # spreads the smallest id along the links
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in found} == least
    assert len(set(least.values())) < len(prints)


def test_trie_join_matches_all_pairs_in_dense_groups():
    rng = np.random.default_rng(1)
    keys = np.full(400, 0x123456789ABCDEF0, np.uint64)
    for _ in range(4):
        keys ^= np.uint64(1) << rng.integers(0, 64, 400).astype(np.uint64)
    keys = np.unique(keys)
    near = np.bitwise_count(keys[:, None] ^ keys) <= 3
    least = np.arange(len(keys))
    while (after := np.where(near, least, len(keys)).min(axis=1)).tolist() != least.tolist():
        least = after
    assert simhash.trie_join(keys, 0, 3).tolist() == least.tolist()


def test_hot_trie_nodes_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 3)
    rows = spark.createDataFrame([(1 << k,) for k in range(40)] + [(0,)], "print long")
    links = simhash.close_fingerprints(rows, 3)
    assert {r["component"] for r in components.connected_components(links).collect()} == {0}


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, 5), (3, 2), (2, 3), (2, 1), (None, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**{i: 10 for i in range(11, 41)}, 2: 1, 3: 1}


def test_likeness_estimates_generalised_jaccard(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(60):
        one = [f"{rng.choice('abcdefghij') * rng.randint(2, 9)}{i}" for _ in range(200)]  # words of its own, so errors are independent
        other = one[: 3 * i] + [f"{i}x{k}" for k in range(200 - 3 * i)]
        pairs.append((i, " ".join(one), "\n".join(other)))
    weights = lambda text: collections.Counter(c for w in text.split() for c in [w] * len(w))
    exact = {i: sum((weights(a) & weights(b)).values()) / sum((weights(a) | weights(b)).values()) for i, a, b in pairs}
    docs = spark.createDataFrame(pairs, "id int, one string, other string")
    of = lambda c: fingerprints.fingerprints(docs.select("id", F.col(c).alias("text")), ["id"], slots=48).withColumnRenamed("fingerprint", c)
    found = {r["id"]: r["like"] for r in of("one").join(of("other"), "id").select("id", fingerprints.likeness(F.col("one"), F.col("other")).alias("like")).collect()}
    errors = np.array([found[i] - exact[i] for i in exact])
    assert abs(errors.mean()) < 0.03 and errors.std() < 0.1


def test_likeness_of_long_texts_with_skewed_word_counts(spark):
    rng = np.random.default_rng(1)
    rows, exact = [], []
    for i in range(12):
        one, other = (collections.Counter((rng.zipf(1.2, 30_000) % 50_000).tolist()) for _ in range(2))
        exact.append((one & other).total() / (one | other).total())
        rows += [(i, k, " ".join(f"{i:02}x{w:05}" for w in words.elements())) for k, words in enumerate((one, other))]
    found = fingerprints.fingerprints(spark.createDataFrame(rows, "id int, k int, text string"), ["id", "k"], slots=48)
    prints = {(r["id"], r["k"]): np.array(r["fingerprint"]) for r in found.collect()}
    likeness = [np.mean(prints[i, 0] == prints[i, 1]) for i in range(12)]
    assert abs(np.mean(likeness) - np.mean(exact)) < 0.06


def test_next_document_across_ranges(spark):
    rows = [(i * i, f"t{i}") for i in range(50)] + [(None, None)]
    placed = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"), parts=7).collect()
    own = sorted((r for r in placed if not r["guest"]), key=lambda r: (r["id"] is None, -(r["id"] or 0)))
    assert len(own) == 51
    for this, following in zip(own, own[1:] + own[:1], strict=True):
        fellows = [r for r in own if r["part"] == this["part"]]
        after = fellows[fellows.index(this) + 1 :] or [r for r in placed if r["guest"] and r["part"] == this["part"]]
        assert after[0]["id"] == following["id"]
