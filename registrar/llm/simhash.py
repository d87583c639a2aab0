"""Near-duplicate documents by SimHash: fingerprints a few bits apart are linked.

Every hash of a word shingle votes on each of 64 bits.  Fingerprints are then joined with
themselves by walking a binary trie in pairs of nodes: a pair adds up the bits in which its
two paths differ and is given up once these exceed the limit.

The walk is dealt out over ``max_bits + 1`` tries, each of which has another block of the
fingerprint on top.  Two fingerprints within the limit agree in a whole block at least once,
so each node below a top block is a task of its own and no pair is lost.  A node with very
many fingerprints is cut into chunks, and each pair of chunks becomes a task.  A task returns a
spanning star of each group it finds, not all its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.tables import partitions_for, stored

SEED = 42
#: Most fingerprints of one chunk of a trie node, and most node pairs that are walked at once.
CHUNK, FRONT = 20_000, 500_000


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """64-bit SimHash (as a signed long) of a text's word shingles, repeats included.

    Only A-Z are lower-cased; words lie between ASCII white space.  A text with fewer words
    than a shingle has one shingle of all its words; a null text or one without words has
    the fingerprint 0.
    """

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([simhash(t.as_py() or "", shingle_words) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(fingerprints, "long", F.ArrowUDFType.SCALAR_ITER)(text)


def simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 200):  # up to 255 votes fit a byte
        bits = np.unpackbits(hashes[at : at + 200].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """Fingerprint and component of every document.

    Returns a row for each row of ``docs``: the id (under ``id_col``), ``fingerprint`` (long)
    and ``component_id``, the smallest id that links of at most ``max_bits`` differing bits
    reach, itself included.  Rows may repeat and ids may be null; a component in which all ids
    are null has a null one.
    """
    prints, _ = stored(docs.select(F.col(id_col).alias("id"),
                                   fingerprint_column(F.col(text_col), shingle_words).alias("print")), "fingerprints")
    groups, _ = stored(prints.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    component = connected_components(close_fingerprints(groups.select("print"), max_bits))
    groups = groups.join(component, groups["print"] == component["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "component").select("print", "component_id")
    return prints.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints at most ``max_bits`` apart."""
    spark, blocks = prints.sparkSession, max_bits + 1
    width = 64 // blocks  # a last block of more bits stays below the top
    tops = F.explode(F.array(*[
        F.struct(F.lit(k).alias("trie"), F.shiftrightunsigned("print", 64 - width * (k + 1)).bitwiseAND((1 << width) - 1).alias("top"))
        for k in range(blocks)])).alias("node")
    nodes = prints.select("print", tops).select("print", "node.*")
    full = nodes.groupBy("trie", "top").count().where(F.col("count") > CHUNK).select(
        "trie", "top", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    chunk, chunks = F.pmod(F.xxhash64("print"), F.coalesce("chunks", F.lit(1))).cast("int"), F.coalesce("chunks", F.lit(1))
    tasks = nodes.join(full, ["trie", "top"], "left").select(
        "trie", "top", "print", chunk.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other")).select(
        "trie", "top", "print", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    parts = partitions_for(spark, prints.count() * blocks, 2_000_000)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        table = pa.Table.from_batches(held)
        trie, one, two = (table[c].to_numpy() for c in ("trie", "one", "two"))
        prints = table["print"].to_numpy().view(np.uint64)
        order = np.lexsort((two, one, trie))
        cuts = np.flatnonzero(np.any([np.diff(x[order]) != 0 for x in (trie, one, two)], axis=0)) + 1
        for part in np.split(order, cuts):
            turn = int(trie[part[0]]) * width
            keys = prints[part]
            keys = np.sort((keys << np.uint64(turn)) | (keys >> np.uint64(64 - turn)) if turn else keys)
            root = trie_join(keys, width, max_bits)
            linked = np.flatnonzero(root != np.arange(len(keys)))
            back = (keys >> np.uint64(turn)) | (keys << np.uint64(64 - turn)) if turn else keys
            yield pa.RecordBatch.from_arrays([pa.array(back[linked].view(np.int64)), pa.array(back[root[linked]].view(np.int64))], ["a", "b"])

    return tasks.repartition(parts, "trie", "top", "one", "two").mapInArrow(walk, "a long, b long")


def trie_join(keys: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Root of each of the sorted distinct ``keys`` in the forest that links those at most ``max_bits`` apart.

    Only keys with the same first ``depth`` bits are compared.  A trie node is a range of the keys.
    """
    parent = np.arange(len(keys))
    starts = np.flatnonzero(np.r_[True, np.diff(keys >> np.uint64(64 - depth)) != 0])
    ends = np.r_[starts[1:], len(keys)]
    many = ends - starts > 1
    zero = np.zeros(many.sum(), np.int64)
    # Columns: the two nodes' ranges and the bits in which their paths differ so far.
    todo = [(depth, np.stack([starts[many], ends[many], starts[many], ends[many], zero]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONT:
            todo += [(depth, pairs[:, :FRONT]), (depth, pairs[:, FRONT:])]
            continue
        a, a_end, b, b_end, off = pairs
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            x, y = a[single], b[single]
            near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
            unite(parent, x[near], y[near])
            a, a_end, b, b_end, off = pairs[:, ~single]
        if not len(a):
            continue
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((1 << (64 - depth)) - 1) if depth else np.uint64(0)
        a_mid = np.clip(np.searchsorted(keys, (keys[a] & above) | bit), a, a_end)
        b_mid = np.clip(np.searchsorted(keys, (keys[b] & above) | bit), b, b_end)
        same = a == b
        children = np.concatenate([
            np.stack([a, a_mid, b, b_mid, off]), np.stack([a_mid, a_end, b_mid, b_end, off]),
            np.stack([a, a_mid, b_mid, b_end, off + 1]), np.stack([a_mid, a_end, b, b_mid, off + 1])[:, ~same]], axis=1)
        a, a_end, b, b_end, off = children
        todo.append((depth + 1, children[:, (a < a_end) & (b < b_end) & (off <= max_bits) & ((a != b) | (a_end - a > 1))]))
    return roots(parent, np.arange(len(keys)))


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if (up == nodes).all():
            return nodes
        nodes = up


def unite(parent: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Join the trees of each x and y; the smaller root stays one."""
    while len(x):
        x, y = roots(parent, x), roots(parent, y)
        apart = x != y
        x, y = x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
