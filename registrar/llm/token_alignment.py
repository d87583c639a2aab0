"""Alignment of two tokenizers over a corpus, with a fast path for tokens they share.

Both tokenizers cut the same bytes.  Places where tokens of both end divide a text into groups, and each pair
of tokens that overlap is a link.  How often a pair is linked in the whole corpus tells which token of one
vocabulary stands for which of the other.

Most links join two tokens of the same bytes.  An array prepared from the vocabularies names that partner of each
id, so these links are counted in vectors as long as the vocabulary.  Only the other pairs are shuffled.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.bpe import byte_symbols
from registrar.llm.tables import stored

#: How the byte-level tokenizer splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Where a text can be cut without changing its tokens.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Characters of text that a worker aligns at once, and parts of texts that it remembers.
AT_ONCE, PARTS_KEPT = 1_000_000, 250_000


class ByteTokenizer:
    """Byte-level BPE from a ``tokenizers`` JSON file whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        back = {symbol: byte for byte, symbol in byte_symbols().items()}
        ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row, and how many each text has; their bytes are always those of the text."""
        ids = [self.encoding.encode_ordinary(" " + t) for t in texts]
        counts = np.array([len(i) for i in ids], np.int64)
        return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts


class PieceTokenizer:
    """A sentencepiece model, which puts a space before each text itself.

    No piece reaches across a space between two other characters, so what lies between such spaces is encoded
    once, however often it returns.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self.model.vocab_size())
        self.is_byte = np.array([self.model.is_byte(i) for i in pieces])
        self.tokens = [bytes([int(p[3:5], 16)]) if byte else b"" if self.model.is_control(i) else p.replace("▁", " ").encode()
                       for i, byte in enumerate(self.is_byte) for p in [self.model.id_to_piece(i)]]
        if any(b" " in token.lstrip(b" ") for token in self.tokens):
            raise ValueError(f"{path} has pieces that reach across a space")

        self.forget()

    def forget(self) -> None:
        self.parts: dict[str, int] = {}
        self.ids, self.starts, self.exact = array("i"), array("q", [0]), array("b")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one row, and how many each text has: none if the ids don't give back its bytes."""
        if len(self.parts) > PARTS_KEPT or len(self.ids) > 8 * PARTS_KEPT:
            self.forget()
        split = [CUT.split(text) for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.parts))
        self.parts.update(zip(new, range(len(self.parts), len(self.parts) + len(new))))
        for part, ids in zip(new, self.model.encode(new, num_threads=1)):
            self.ids.extend(ids)
            self.starts.append(len(self.ids))
            self.exact.append(b"".join([self.tokens[i] for i in ids]) == b" " + part.encode())
        many = np.array([len(s) for s in split])
        part = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(split)), np.int64, many.sum())
        text = np.repeat(np.arange(len(texts)), many)
        good = np.bincount(text, np.array(self.exact)[part] == 0, len(texts)) == 0
        part, text = part[good[text]], text[good[text]]
        starts = np.array(self.starts)
        first, size = starts[part], starts[part + 1] - starts[part]
        before = np.cumsum(size) - size
        return np.array(self.ids)[np.repeat(first - before, size) + np.arange(size.sum())].astype(np.int64), np.bincount(text, size, len(texts)).astype(np.int64)


def same_bytes(a: list[bytes], b: list[bytes], spare: np.ndarray) -> np.ndarray:
    """For each id of ``a``, the id of ``b`` with the same bytes, or -1; ``spare`` ids are taken if there is no other."""
    ids = {b[i]: int(i) for i in np.argsort(~spare, kind="stable") if b[i]}
    return np.array([ids.get(token, -1) for token in a])


def packed(ids: np.ndarray, ends: np.ndarray, size: int) -> pa.BinaryArray:
    """Rows of ids as bytes, two for each id if the vocabulary's ``size`` allows; far cheaper to store than lists."""
    data = ids.astype(np.uint16 if size <= 1 << 16 else np.uint32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def unpacked(rows: pa.BinaryArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``packed`` rows, and where each row begins and ends among them."""
    kind = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
    ends = np.frombuffer(rows.buffers()[1], np.int32, len(rows) + 1, 4 * rows.offset).astype(np.int64)
    data = np.frombuffer(rows.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return np.frombuffer(data.tobytes(), kind), (ends - ends[0]) // kind.itemsize


class Aligner:
    """Tables of both vocabularies, and the alignment of whole lists of texts."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in (a, b)]
        self.partner = same_bytes(a.tokens, b.tokens, b.is_byte)
        # Each id as text before a comma, or before the mark that ends its side of a group.
        self.names = [np.array([f"{i}{mark}" for mark in "," + end for i in range(len(side.tokens))], object) for side, end in ((a, "|"), (b, ";"))]

    def align(self, texts: list[str]) -> pa.StructArray:
        (a, count_a), (b, count_b) = self.a.encode(texts), self.b.encode(texts)
        a, count_a = a[np.repeat(count_b > 0, count_a)], np.where(count_b > 0, count_a, 0)
        counts = count_a, count_b
        doc = np.repeat(np.arange(len(texts)), counts[0])
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        last_a, last_b = np.isin(ends_a, ends_b, assume_unique=True), np.isin(ends_b, ends_a, assume_unique=True)
        # The tokens of both sides in the order in which a group lists them.
        at_a, at_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + np.r_[0, at_b][group_a]] = self.names[0][a + last_a * len(self.a.tokens)]
        names[np.arange(len(b)) + at_a[group_b]] = self.names[1][b + last_b * len(self.b.tokens)]
        names, bounds = names.tolist(), np.r_[0, np.cumsum(counts[0] + counts[1])].tolist()
        groups = ["".join(names[i:j])[:-1] for i, j in zip(bounds, bounds[1:])]
        # Between two neighbouring ends of either side lies one pair of overlapping tokens.
        ends = np.sort(np.concatenate([ends_a, ends_b[~last_b]]), kind="stable")
        from_a, from_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        owner, link_a, link_b = doc[from_a], a[from_a], b[from_b]
        same = self.partner[link_a] == link_b
        per_doc = lambda owners: np.bincount(owners, minlength=len(texts))
        starts = lambda owners: np.r_[0, np.cumsum(per_doc(owners))]
        pairs, times = np.unique((owner << 40 | link_a * len(self.b.tokens) + link_b)[~same], return_counts=True)
        other = pa.StructArray.from_arrays([pa.array(pairs & ((1 << 40) - 1)), pa.array(times)], ["pair", "times"])
        return pa.StructArray.from_arrays(
            [*map(pa.array, counts), pa.array(per_doc(doc[last_a])), pa.array(per_doc(owner)), pa.array(groups, pa.string()),
             packed(link_a[same], starts(owner[same]), len(self.a.tokens)),
             pa.ListArray.from_arrays(pa.array(starts(pairs >> 40).astype(np.int32)), other)],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "same", "other"])


def in_pieces(align: Callable[[list[str]], pa.StructArray], batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Results for all texts in order, a piece at a time: they are several times as long as the texts, so no whole batch is held."""
    for batch in batches:
        texts, size = [], 0
        for value in batch:
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size > AT_ONCE:
                yield align(texts)
                texts, size = [], 0
        if texts:
            yield align(texts)


def aligned_column(text: Column, a_path: str, b_path: str) -> Column:
    """Numbers of tokens, groups and links of a text, its groups as text, and its links.

    ``same`` holds the first tokenizer's id of each link between equal bytes (packed), ``other`` the remaining pairs
    (first id times the second vocabulary's size plus second id) with how often the text links them.
    """

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_pieces(Aligner(ByteTokenizer(a_path), PieceTokenizer(b_path)).align, batches)

    kind = ("struct<n_a: long, n_b: long, n_groups: long, n_links: long, groups: string, same: binary, "
            "other: array<struct<pair: long, times: long>>>")
    return F.arrow_udf(align, kind, F.ArrowUDFType.SCALAR_ITER)(text)


def counted(table: DataFrame, size: int) -> np.ndarray:
    """How often each id stands in the column ``same``: a vector for each task, then their sum."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(unpacked(batch["same"], size)[0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["id", "times"])

    totals = np.zeros(size, np.int64)
    for row in table.select("same").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).collect():
        totals[row["id"]] = row["times"]  # no more rows than ids in the vocabulary
    return totals


def align(docs: DataFrame, a_path: str, b_path: str, text_col: str = "text", keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Align a byte-level tokenizer with a sentencepiece model over the texts of ``docs``.

    Returns a row for each row of ``docs``: ``row`` (its columns but the text, as a struct), ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is the most frequent in the corpus for its second id, ties included),
    ``count_sum`` (corpus-wide counts of the pairs, summed over the links) and ``groups``, such as ``a1,a2|b1;a3|b2,b3``.
    ``keep`` turns the groups into what is to be kept of them, such as a digest.  A text that is null or empty, or
    that a tokenizer doesn't give back byte for byte (with a space before it), has no tokens: its numbers are 0.
    """
    spark = docs.sparkSession
    a, b = ByteTokenizer(a_path), PieceTokenizer(b_path)
    partner, width = same_bytes(a.tokens, b.tokens, b.is_byte), len(b.tokens)
    row = F.struct(*(F.col(c) for c in docs.columns if c != text_col))
    found = docs.select(row.alias("row"), F.monotonically_increasing_id().alias("number"), aligned_column(F.col(text_col), a_path, b_path).alias("found"))
    table, _ = stored(found.select("row", "number", "found.*").withColumn("groups", keep(F.col("groups"))), "aligned")

    same = counted(table, len(a.tokens))
    pairs, _ = stored(table.select(F.explode("other").alias("o")).groupBy("o.pair").agg(F.sum("o.times").alias("count")), "pairs")
    most = np.zeros(width, np.int64)
    np.maximum.at(most, partner[partner >= 0], same[partner >= 0])
    for row in pairs.groupBy((F.col("pair") % width).alias("b")).agg(F.max("count").alias("most")).collect():
        most[row["b"]] = max(most[row["b"]], row["most"])  # again no more rows than ids
    best = (same == most[partner]) & (partner >= 0)
    tops = spark.createDataFrame(pa.table({"b": np.arange(width), "most": most}))

    def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            ids, ends = unpacked(rows, len(same))
            sums = [np.r_[0, np.cumsum(values[ids])][ends] for values in (same, best.astype(np.int64))]
            yield pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["count_sum", "n_best"])

    plain = F.arrow_udf(look_up, "struct<count_sum: long, n_best: long>", F.ArrowUDFType.SCALAR_ITER)(F.col("same"))
    judged = pairs.withColumn("b", F.col("pair") % width).join(F.broadcast(tops), "b").select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    mixed = table.select("number", F.explode("other").alias("o")).select("number", "o.*").join(judged, "pair").groupBy("number").agg(
        F.sum(F.col("times") * F.col("count")).alias("more"), F.sum(F.col("times") * F.col("best")).alias("more_best"))
    return table.withColumn("plain", plain).drop("same", "other").join(mixed, "number", "left").select(
        "row", "n_a", "n_b", "n_groups", "n_links", (F.col("plain.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("plain.count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")
