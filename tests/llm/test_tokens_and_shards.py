"""Token ids against the tokenizers library; shards by an exact round trip."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrar.llm import bpe, jobs, token_shards

TEXTS = [None, "", "  ", "The cats' it's DON'T we'll", "aaaa aaaaaaaaaaaaa", "İstanbul ΣΑΣ", "a\x1cb c\x85d\x00", "½ ² 一二三 ٣٤ 🙂🙂x ﬁ",
         "<|endoftext|>hi<|startoftext|> <|endoftext", "é é", "x" * 3000, "http://a.b/c?d=1&e=2 $$$ ***"]


def test_ids_and_decoded_text_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    parts = ["th", "an", "ción", "sch", "eau", "ing", "o", "q", "'s", "7", "-", "ß"]
    texts = TEXTS + [" ".join("".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(50)) for _ in range(40)]
    model, library = bpe.Tokenizer(path), Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("ids", model.encode_column(F.col("text")))
    for row in docs.withColumn("decoded", model.decode_column(F.col("ids"))).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids, row["text"]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_every_slot_is_taken_once():
    for count in (1, 2, 3, 5, 64, 1000, 4097):
        found = token_shards.slots(np.arange(count), count, "key")
        assert sorted(found.tolist()) == list(range(count))
    assert token_shards.slots(np.arange(100), 100, "a").tolist() != token_shards.slots(np.arange(100), 100, "b").tolist()


def test_shards_hold_every_text_once(spark, tmp_path):
    rng = random.Random(1)
    texts = {i: "".join(rng.choices("abcé ", k=rng.choice([0, 3, 40, 700]))) for i in range(200)}
    docs = spark.createDataFrame([(i, t.encode()) for i, t in texts.items()] + [(None, None)], "doc_id long, ids binary")
    docs.repartition(3).write.parquet(f"{tmp_path}/docs")
    rows = token_shards.write_shards(spark.read.parquet(f"{tmp_path}/docs"), f"file:{tmp_path}", length=64, per_shard=50).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    holders = {}
    for row in rows:
        with open(row["file"].removeprefix("file:"), "rb") as shard:
            shard.seek(row["position"])
            piece = shard.read(64)
        assert row["position"] == row["slot"] % 50 * 64 and len(piece) == 64
        for doc in row["doc_ids"]:
            holders.setdefault(doc, []).append(piece)
    for doc, text in texts.items():
        joined = b"".join(holders[doc])
        assert len(text.encode()) > 64 or text.encode() + b"\0" in joined or len(holders[doc]) > 1
        assert sum(map(len, holders[doc])) >= len(text.encode()) + 1
    # Every letter is written exactly once.
    written = b"".join(open(f, "rb").read() for f in {r["file"].removeprefix("file:") for r in rows})
    assert sorted(written.replace(b"\0", b"")) == sorted("".join(texts.values()).encode())


def test_training_shards_hold_the_token_ids_of_every_document(spark, tmp_path):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*TEXTS, "nul\0 inside", "many words " * 1000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.training_shards(spark, str(tmp_path), f"file:{tmp_path}").collect()
    assert len(rows) == 2
    written = b""
    for row in sorted(rows, key=lambda r: r["doc_ids"][0]):
        with open(row["file"].removeprefix("file:"), "rb") as shard:
            shard.seek(row["position"])
            written += shard.read(4096)
    ids, end = np.frombuffer(written, "<u2"), library.get_vocab_size()
    found = [part[part != end].tolist() for part in np.split(ids, np.flatnonzero(ids == end) + 1)]
    assert found[: len(texts)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert not any(found[len(texts) :])
