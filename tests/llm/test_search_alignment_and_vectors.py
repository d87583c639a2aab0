"""Lexical search, tokenizer alignment and near-duplicate vectors against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from registrar.llm import embedding_duplicates, jobs, lexical_search, token_alignment
from registrar.llm.bpe import byte_symbols

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n, total, found = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts), set()
    for item, text in items:
        scores = []
        for doc, count in counts:
            damp, score = 10 + 90 * count.total() * n // max(1, total), 0
            for term in set(terms(text)) & count.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                score += weight * (10**9 * count[term] // (1000 * count[term] + 8 * damp))
            scores.append((-score, doc))
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:10], 1)}
    return found


def test_search_finds_the_best_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 40)
    monkeypatch.setattr(lexical_search, "QUERIES", 4)
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 400]))) for _ in range(300)]
    texts += [None, "", "-- ..", "É é É_é", "Σας σας", texts[5], texts[5], "W7 w7 w7,W7"]
    docs = list(enumerate(texts))
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(9)] + [(9, None), (10, "absent"), (11, "É W7"), (12, texts[5])]
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert set(map(tuple, found.collect())) == plain_search(docs, items)


def test_search_of_empty_tables(spark):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in (([(1, "a b")], "doc_id long, text string"), ([(1, "a")], "item_id long, text string")))
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []


def test_alignment_equals_a_plain_one(spark, tmp_path):
    place = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{place}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{place}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    symbols = {s: byte for byte, s in byte_symbols().items()}
    bytes_a = lambda i: bytes(symbols[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    texts = ["The cat's whiskers twitched, unbelievably.", "  two  spaces\n\n  and lines ", "<|endoftext|> <s> <0x41>", "a▁b", "naïve 中文 🙂", "ciónñ ciónñ xqzzt", None, "", " ", "aaaa" * 50,
             "The cat's whiskers twitched, unbelievably."]
    links, want = {}, {}
    for doc, text in enumerate(texts):
        spans = []
        for ids, bytes_of in ((a.encode(f" {text}", add_special_tokens=False).ids, bytes_a), (b.encode(text or ""), bytes_b)):
            ends = np.cumsum([len(bytes_of(i)) for i in ids]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
            if not text or b"".join(map(bytes_of, ids)) != f" {text}".encode():
                text = None
        if not text:
            links[doc], want[doc] = [], (0, 0, 0, "")
            continue
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        links[doc] = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        want[doc] = (len(spans[0]), len(spans[1]), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest())
    count, most = Counter(x for found in links.values() for x in found), Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.tokenizer_alignment(spark, str(tmp_path)).collect():
        own = links[row["doc_id"]]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["groups_sha256"]) == want[row["doc_id"]], texts[row["doc_id"]]
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (len(own), sum(count[x] == most[x[1]] for x in own), sum(count[x] for x in own))


@pytest.mark.parametrize("spread", [0.02, 0.05, 0.09])
def test_vector_links_equal_all_pairs(spark, spread):
    """Tight groups are counted by their middle, looser ones by comparison."""
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(6, 24))
    vectors = [m / np.linalg.norm(m) + spread * rng.normal(size=24) for m in middles for _ in range(30)] + list(rng.normal(size=(100, 24)))
    vectors = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 3 + [(2 * vectors[0]).tolist()]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    near = (units @ units.T >= 0.93) & (label[:, None] == label)
    least = np.arange(len(rows))
    for _ in rows:
        least = np.where(near, least, len(rows)).min(axis=1)
    odd = [(900, None, 0), (901, [0.0] * 24, 0), (902, [None] * 24, 0), (903, [math.nan] * 24, 0), (904, vectors[0], None), (905, [], 0), (906, vectors[0][:5], 0)]
    found = embedding_duplicates.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    want = {(i, int(n) - 1, int(c), i == c) for i, (n, c) in enumerate(zip(near.sum(axis=1), least))} | {(i, 0, i, True) for i, _, _ in odd}
    assert set(map(tuple, found)) == want


def test_no_vectors(spark):
    assert embedding_duplicates.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).collect() == []


def test_alignment_holds_no_whole_batch_of_results(monkeypatch):
    monkeypatch.setattr(token_alignment, "AT_ONCE", 10)
    batches = [pa.array(["abcdef"] * 5), pa.array([None, "x" * 30]), pa.array([], pa.string())]
    pieces = list(token_alignment.in_pieces(pa.array, iter(batches)))
    assert [p.to_pylist() for p in pieces] == [["abcdef"] * 2, ["abcdef"] * 2, ["abcdef"], ["", "x" * 30]]
