"""Ranked search for the words of many queries, with bit-sliced Bloom signatures.

Documents lie in shards.  A shard keeps a table of bits with a column for each document: every term sets a few
bits of its document's column, and terms that a document repeats set more of them for each level of repetition.
A row of the table, a slice, is a bitmap over the documents.  The slices of a term, taken together, mark all documents
that hold it and some that don't, so the weighted sum over a query's terms is never below a document's score.

The best bounds are scored exactly first.  That gives a score that the best documents must reach, and all
documents whose bound reaches it are scored exactly as well.  No document is left out that isn't provably worse.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.tables import partitions_for, stored

#: ASCII other than letters and digits parts terms; only A-Z are lower-cased.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: A term sets bits for each of these numbers of occurrences that it reaches.
LEVELS = np.array([1, 2, 3, 5, 8, 13, 21, 34])
#: Bits that a term sets on each level, and rows of a table for each bit set by its fullest document.
HASHES, ROOM = 3, 3
#: Limits of a shard and of a block of queries.
SHARD_TEXT, SHARD_DOCS, QUERIES = 8_000_000, 4096, 256
#: Blocks of queries that a worker keeps at hand.
BLOCKS_KEPT = 100


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def hashes_of(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))


def slices_of(hashes: np.ndarray, level: np.ndarray | int, rows: int) -> np.ndarray:
    """Rows of the bit table that stand for each hash on its level; ``rows`` is a power of two."""
    step = hashes >> np.uint64(32) | np.uint64(1)
    turn = np.arange(1, HASHES + 1, dtype=np.uint64) + np.asarray(level, np.uint64)[..., None] * np.uint64(HASHES)
    return ((hashes[:, None] + turn * step[:, None]) & np.uint64(rows - 1)).astype(np.int64)


def shard(ids: list[int], texts: list[str | None]) -> tuple[list[dict], list[bytes], np.ndarray]:
    """Bit tables of a shard, one for documents of similar size, and its terms with how many documents hold each."""
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    found = [terms_of(text) for text in texts]
    lengths = np.array([len(f) for f in found])
    terms = np.fromiter(map(number.__getitem__, chain.from_iterable(found)), np.int64, lengths.sum())
    keys, times = np.unique(np.repeat(np.arange(len(ids)), lengths) << 32 | terms, return_counts=True)
    doc, term, hashes = keys >> 32, keys & 0xFFFFFFFF, hashes_of(list(number))
    reached = np.searchsorted(LEVELS, times, side="right")
    size = np.ceil(np.log2(np.maximum(1, np.bincount(doc, reached, len(ids))))).astype(int)
    tables = []
    for group in np.unique(size[lengths > 0]):
        own = np.flatnonzero((size == group) & (lengths > 0))
        place = np.full(len(ids), -1)
        place[own] = np.arange(len(own))
        rows = 1 << int(group + math.ceil(math.log2(HASHES * ROOM)))
        bits = np.zeros((rows, len(own)), bool)
        for level in range(len(LEVELS)):
            here = (place[doc] >= 0) & (reached > level)
            bits[slices_of(hashes[term[here]], level, rows), place[doc[here]][:, None]] = True
        tables.append({"docs": [ids[i] for i in own], "lengths": lengths[own], "rows": rows, "bits": np.packbits(bits, axis=1).tobytes()})
    return tables, list(number), np.bincount(term, minlength=len(number))


def build_index(docs: DataFrame) -> DataFrame:
    """Shards of ``docs`` (id, text): rows with a bit table, and one with the terms for each shard."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0

        def rows() -> pa.RecordBatch:
            tables, terms, counts = shard(ids, texts)
            tables.append({"terms": pa.array(terms, pa.binary()).cast(pa.string()), "counts": counts})
            return pa.RecordBatch.from_arrays([pa.array([t.get(field.name) for t in tables], field.type) for field in schema], schema=schema)

        for batch in batches:
            for i, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids.append(i)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > SHARD_TEXT or len(ids) == SHARD_DOCS:
                    yield rows()
                    ids, texts, size = [], [], 0
        if ids:
            yield rows()

    schema = pa.schema([("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("rows", pa.int64()), ("bits", pa.binary()),
                        ("terms", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
    return docs.mapInArrow(build, "docs array<long>, lengths array<long>, rows long, bits binary, terms array<string>, counts array<long>")


def damping(length: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What a document's length adds below the line of a term's share: 10, and 90 for one of usual length."""
    return 10 + np.array([90 * int(n) * docs // total for n in length], np.int64)


def upper_bounds(table: dict, terms: np.ndarray, weights: np.ndarray, docs: int, total: int) -> np.ndarray:
    """A number not below the score of each query (rows) in each document (columns) of a bit table.

    ``terms`` are hashes; ``weights`` has a row for each query and a column for each term.
    """
    count = len(table["docs"])
    bits = np.frombuffer(table["bits"], np.uint8).reshape(table["rows"], -1)
    damp = damping(table["lengths"], docs, total).astype(float)
    share = lambda times: 1e9 * times / (1000 * times + 8 * damp)
    bounds, below = np.zeros((len(weights), count), np.float32), 0.0
    for level in range(len(LEVELS)):
        marked = np.bitwise_and.reduce(bits[slices_of(terms, level, table["rows"])], axis=1)
        some = np.flatnonzero(marked.any(axis=1))
        most = share(float(LEVELS[level + 1] - 1)) if level + 1 < len(LEVELS) else 1e6
        there = np.unpackbits(marked[some], axis=1, count=count).astype(np.float32)
        bounds += (weights[:, some] @ there) * (most - below).astype(np.float32)
        below = most
    return bounds * np.float32(1.0001)  # room for rounding


class Block:
    """A block of queries, ready to meet bit tables; keeps the ``best`` bounds of each query so far."""

    def __init__(self, queries: list[dict], best: int):
        number = {t: i for i, t in enumerate({t: 0 for q in queries for t in q["terms"]})}
        self.hashes, self.weights = hashes_of([t.encode() for t in number]), np.zeros((len(queries), len(number)), np.float32)
        for i, q in enumerate(queries):
            self.weights[i, [number[t] for t in q["terms"]]] = q["weights"]
        self.ids, self.least = np.array([q["query"] for q in queries]), np.array([q["least"] for q in queries], float)
        self.best, self.bounds, self.docs = best, np.zeros((len(queries), 0), np.float32), np.zeros((len(queries), 0), np.int64)
        self.rest = np.zeros(len(queries), np.float32)

    def add(self, bounds: np.ndarray, docs: np.ndarray) -> None:
        bounds = np.concatenate([self.bounds, bounds], axis=1)
        docs = np.concatenate([self.docs, np.broadcast_to(docs, (len(bounds), len(docs)))], axis=1)
        order = np.argpartition(-bounds, self.best, axis=1) if bounds.shape[1] > self.best else np.arange(bounds.shape[1])[None].repeat(len(bounds), axis=0)
        bounds, docs = np.take_along_axis(bounds, order, 1), np.take_along_axis(docs, order, 1)
        self.rest = np.maximum(self.rest, bounds[:, self.best :].max(axis=1, initial=0))
        self.bounds, self.docs = bounds[:, : self.best], docs[:, : self.best]

    def rows(self) -> pa.RecordBatch:
        """The best documents of each query, and a row without a document for the highest bound among the others."""
        query, place = np.nonzero(self.bounds)
        ids, docs = np.r_[self.ids[query], self.ids], pa.array(self.docs[query, place]).cast(pa.int64())
        return candidate_rows(ids, pa.concat_arrays([docs, pa.nulls(len(self.ids), pa.int64())]), np.r_[self.bounds[query, place], self.rest])


def candidate_rows(queries: np.ndarray, docs: pa.Array, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(queries), docs, pa.array(bounds.astype(float))], ["query", "doc", "bound"])


def candidates(pairs: DataFrame, docs: int, total: int, best: int = 0) -> DataFrame:
    """Documents whose bound reaches the ``least`` score of a query: query, doc and bound.

    ``pairs`` has a bit table and a block of queries in each row.  With ``best``, each task returns only that many
    documents for each query, and a row with a null document for the highest bound that it left out.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Block] = {}
        for batch in batches:
            for row in range(len(batch)):
                number = batch["block"][row].as_py()
                if number not in blocks:
                    if len(blocks) == BLOCKS_KEPT:
                        yield from [b.rows() for b in blocks.values()] if best else []
                        blocks.clear()
                    blocks[number] = Block(batch["queries"][row].as_py(), best)
                block = blocks[number]
                table = {name: batch[name][row].as_py() for name in ("docs", "lengths", "rows", "bits")}
                bounds, ids = upper_bounds(table, block.hashes, block.weights, docs, total), np.array(table["docs"])
                if best:
                    block.add(bounds, ids)
                else:
                    query, doc = np.nonzero((bounds >= block.least[:, None]) & (bounds > 0))
                    yield candidate_rows(block.ids[query], pa.array(ids[doc]), bounds[query, doc])
        yield from [b.rows() for b in blocks.values()] if best else []

    return pairs.select("docs", "lengths", "rows", "bits", "block", "queries").mapInArrow(bound, "query long, doc long, bound double")


def exact_scores(texts: DataFrame, wanted: DataFrame, queries: DataFrame, docs: int, total: int) -> DataFrame:
    """Scores above 0 of the ``wanted`` pairs (query, doc) from the whole texts: query, doc and score."""

    def score(text: pa.Array, asked: pa.Array) -> pa.Array:
        out = []
        for value, queries in zip(text, asked):
            terms = terms_of(value.as_py())
            times, damp, scores = Counter(terms), int(damping([len(terms)], docs, total)[0]), []
            for q in queries.as_py():
                found = ((w, times.get(t.encode(), 0)) for t, w in zip(q["terms"], q["weights"]))
                scores.append({"query": q["query"], "score": sum(w * (10**9 * tf // (1000 * tf + 8 * damp)) for w, tf in found if tf)})
            out.append(scores)
        return pa.array(out, pa.list_(pa.struct([("query", pa.int64()), ("score", pa.int64())])))

    few = texts.join(wanted.select(F.col("doc").alias("id")).distinct(), "id", "left_semi")
    asked = wanted.join(queries, "query").groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct("query", "terms", "weights")).alias("asked"))
    scored = few.join(asked, "id").select("id", F.explode(F.arrow_udf(score, "array<struct<query: long, score: long>>")(F.col("text"), F.col("asked"))).alias("found"))
    return scored.select("found.query", F.col("id").alias("doc"), "found.score").where("score > 0")


def terms_column(text: Column) -> Column:
    """Distinct terms of a text."""
    find = lambda texts: pa.array([[t.decode() for t in dict.fromkeys(terms_of(x.as_py()))] for x in texts], pa.list_(pa.string()))
    return F.arrow_udf(find, "array<string>")(text)


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", query_id: str = "item_id", text_col: str = "text", count: int = 10) -> DataFrame:
    """The ``count`` documents with the highest scores above 0 for each query.

    Terms are runs of ASCII letters and digits and of any other characters beyond ASCII.  A query's terms count once
    each; rare ones weigh more, and their occurrences count for less the longer the document is.  Returns ``query_id``
    under its own name, ``rank`` from 1, ``doc_id`` likewise, and ``score``; equal scores are ranked by id.  Null texts
    have no terms, documents with a null id aren't found, and rows that repeat an id are ranked each by itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text_col).alias("text"))
    index, _ = stored(build_index(texts), "signatures")
    terms_in = F.aggregate("lengths", F.lit(0).cast("long"), lambda sum_, x: sum_ + x)
    n, total = index.where("docs is not null").agg(F.coalesce(F.sum(F.size("docs")), F.lit(0)), F.coalesce(F.sum(terms_in), F.lit(0))).first()
    asked, _ = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_id).alias("name"), terms_column(F.col(text_col)).alias("terms")), "queries")
    words = asked.select("query", F.explode("terms").alias("term"))
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.counts").alias("n"))
    held = held.join(words.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * F.col("df") + 1))).cast("long")
    profiles, _ = stored(words.join(held, "term").withColumn("weight", weight).groupBy("query").agg(
        F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights")), "profiles")
    blocks = max(1, -(-profiles.count() // QUERIES))
    tables = index.where("docs is not null").repartition(partitions_for(spark, n, 5000))

    def bounded(asked: DataFrame, best: int = 0) -> DataFrame:
        block = F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")
        return candidates(tables.crossJoin(asked.groupBy(block).agg(F.collect_list(F.struct("query", "terms", "weights", "least")).alias("queries"))), n, total, best)

    top = lambda by: Window.partitionBy("query").orderBy(F.desc(by), "doc")
    first, _ = stored(bounded(profiles.withColumn("least", F.lit(0)), best=8 * count), "bounds")
    tried, _ = stored(first.where("doc is not null").withColumn("place", F.row_number().over(top("bound"))).where(F.col("place") <= 10 * count), "tried")
    reached = exact_scores(texts, tried, profiles, n, total).withColumn("place", F.row_number().over(top("score"))).where(F.col("place") == count)
    left_out = first.where("doc is null").groupBy("query").agg(F.max("bound").alias("left_out"))
    known, _ = stored(profiles.join(left_out, "query", "left").join(reached.select("query", F.col("score").alias("least")), "query", "left").withColumn(
        "least", F.coalesce("least", F.lit(0))), "least")
    wanted = first.join(known.select("query", "least"), "query").where("doc is not null and bound >= least").select("query", "doc")
    # Where a task left out a document that might be good enough, all bounds of the query are looked at again.
    again = known.where("left_out > 0 and left_out >= least")
    wanted, _ = stored(wanted.unionByName(bounded(again).select("query", "doc")).distinct(), "candidates")
    ranked = exact_scores(texts, wanted, profiles, n, total).withColumn("rank", F.row_number().over(top("score"))).where(F.col("rank") <= count)
    return ranked.join(asked.select("query", "name"), "query").select(F.col("name").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")
