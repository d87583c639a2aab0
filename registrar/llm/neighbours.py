"""Approximate nearest neighbours by inner product, with a navigable graph for each shard.

Distinct vectors are dealt over as few shards as memory allows, as a graph's search takes hardly longer when it grows.  Each shard builds a hierarchical
navigable small-world graph and stores it as flat arrays: for each layer, the neighbours of each
node.  A search starts at the top layer's entry, walks down, and follows the best nodes found so far on
the lowest layer.  Every query meets every shard, and the shards' results are merged.

The largest inner product is made a nearest neighbour by one more component, which gives all
vectors of a shard the same length.  Whole batches of vectors are inserted or searched at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.tables import stored

#: Most vectors of a shard; fewer vectors are shared among the cluster's cores, but no shard gets less than SMALL for that.
SHARD, SMALL = 16_384, 4096
#: Queries that travel together, and vectors inserted or searched at once.
QUERIES, BLOCK = 4096, 512
LINKS, LAYER_SHARE = 24, 16


class Graph:
    """Graph over ``vectors`` of equal length; ``layers`` hold each node's neighbours, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry

    @classmethod
    def build(cls, vectors: np.ndarray, width: int = 64, seed: int = 1) -> "Graph":
        count = len(vectors)
        height = (np.log(np.maximum(np.random.default_rng(seed).random(count), 1e-12)) / -np.log(LAYER_SHARE)).astype(int)
        height[0] = top = height.max(initial=0)  # the first node is the entry
        graph = cls(vectors, [np.full((count, LINKS), -1, np.int32) for _ in range(top + 1)], 0)
        at = 1
        while at < count:
            end = min(count, at + min(at, BLOCK))  # a batch is never larger than the graph it joins
            graph.insert(np.arange(at, end), height, width)
            at = end
        return graph

    def insert(self, nodes: np.ndarray, height: np.ndarray, width: int) -> None:
        near = np.full((len(nodes), 1), self.entry)
        for layer in reversed(range(len(self.layers))):
            joins = height[nodes] >= layer
            near, _ = self.walk(layer, self.vectors[nodes], near, width if joins.any() else 1)
            if joins.any():
                own = nodes[joins]
                likes = self.vectors[own] @ self.vectors[own].T  # those of the batch can be neighbours too
                np.fill_diagonal(likes, -np.inf)
                fellows = own[np.argsort(-likes, axis=1)[:, :LINKS]]
                self.layers[layer][own] = self.choose(own, np.concatenate([near[joins], fellows], axis=1))
                self.link_back(layer, own)

    def link_back(self, layer: int, nodes: np.ndarray) -> None:
        links = self.layers[layer]
        source, target = np.repeat(nodes, LINKS), links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((-np.einsum("ij,ij->i", self.vectors[source], self.vectors[target]), target))
        source, target = source[order], target[order]
        found, first, many = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, many)
        new = np.full((len(found), LINKS), -1)
        keep = rank < LINKS
        new[np.repeat(np.arange(len(found)), many)[keep], rank[keep]] = source[keep]
        links[found] = self.choose(found, np.concatenate([links[found], new], axis=1))

    def choose(self, nodes: np.ndarray, options: np.ndarray) -> np.ndarray:
        """Up to LINKS neighbours for each node: near ones, but none that is nearer to one chosen before."""
        options = np.where(options == nodes[:, None], -1, options)
        options = np.sort(options, axis=1)
        options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
        likes = np.where(options >= 0, np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[options]), -np.inf)
        order = np.argsort(-likes, axis=1)
        options, likes = np.take_along_axis(options, order, 1), np.take_along_axis(likes, order, 1)
        found = self.vectors[options]
        among = found @ found.transpose(0, 2, 1)
        taken = np.zeros(options.shape, bool)
        for k in range(options.shape[1]):
            hidden = ((among[:, k] > likes[:, k, None]) & taken).any(axis=1)
            taken[:, k] = (options[:, k] >= 0) & ~hidden & (taken.sum(axis=1) < LINKS)
        # Free places go to the nearest of the rest, which keeps dense regions connected.
        order = np.argsort(~taken + 2 * (options < 0), axis=1, kind="stable")[:, :LINKS]
        chosen = np.full((len(nodes), LINKS), -1, np.int32)
        chosen[:, : order.shape[1]] = np.take_along_axis(options, order, 1)
        return chosen

    def walk(self, layer: int, queries: np.ndarray, start: np.ndarray, width: int, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` best nodes found for each query, best first (-1 where fewer), and their products."""
        rows, links = np.arange(len(queries))[:, None], self.layers[layer]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for no node
        seen[:, -1] = True

        def likes(nodes: np.ndarray) -> np.ndarray:
            fresh = ~seen[rows, nodes]
            seen[rows, nodes] = True
            return np.where(fresh, np.einsum("ij,ikj->ik", queries, self.vectors[nodes]), -np.inf)

        best, value = start, likes(start)
        spent = np.zeros(best.shape, bool)
        while True:
            order = np.argsort(-value, axis=1)[:, :width]
            best, value, spent = (np.take_along_axis(x, order, 1) for x in (best, value, spent))
            open_ = np.where(spent | (value == -np.inf), -np.inf, value)
            turn = np.argsort(-open_, axis=1)[:, :at_once]
            going = np.take_along_axis(open_, turn, 1) > -np.inf
            if not going.any():
                return np.where(value > -np.inf, best, -1), value
            spent[rows, turn] = True
            nodes = np.where(going[:, :, None], links[np.take_along_axis(best, turn, 1)], -1).reshape(len(queries), -1)
            nodes = np.sort(nodes, axis=1)
            nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
            best, value = np.concatenate([best, nodes], axis=1), np.concatenate([value, likes(nodes)], axis=1)
            spent = np.concatenate([spent, np.zeros(nodes.shape, bool)], axis=1)

    def search(self, queries: np.ndarray, count: int, width: int) -> np.ndarray:
        near = np.full((len(queries), 1), self.entry)
        for layer in reversed(range(1, len(self.layers))):
            near, _ = self.walk(layer, queries, near, 4)
        return self.walk(0, queries, near, max(width, count))[0][:, :count]


def evened(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component, so that all have the length of the longest."""
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    return np.c_[vectors, np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))].astype(np.float32)


def nearest(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 20,
            width: int = 256) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query.

    Both inputs have an id (long) and a vector.  A query never finds the row with its own id, and meets only
    vectors of its own length.  Vectors that are null or zero, or hold a null or a value that isn't
    finite, take no part.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in
    double precision; equal scores are ranked by id.  ``width`` is how many nodes a search keeps in view.
    """
    spark = rows.sparkSession
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & usable)
    # Equal vectors are one node, which needs no more ids than a query can return.
    first = clean(rows).distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= count + 1)
    nodes, _ = stored(first.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    total = nodes.count()
    shards = max(1, -(-total // SHARD), min(spark.sparkContext.defaultParallelism, -(-total // SMALL)))
    dealt = nodes.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shards)).alias("shard"), "vector", "ids")

    def build(part: pa.Table) -> pa.Table:
        vectors = np.array(part["vector"].to_pylist(), float)
        graph = Graph.build(evened(vectors))
        return pa.table({"dim": part["dim"][:1], "shard": part["shard"][:1], "vectors": pa.array([vectors.tobytes()]), "ids": pa.array([part["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "layers": pa.array([[x.tobytes() for x in graph.layers]])})

    index, _ = stored(dealt.groupBy("dim", "shard").applyInArrow(build, "dim int, shard long, vectors binary, ids array<array<long>>, layers array<binary>"), "graphs")
    asked = clean(queries).distinct().select("id", "vector", F.size("vector").alias("dim"))
    blocks = max(1, -(-asked.count() // QUERIES))
    asked = asked.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    pairs = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(index, ["dim", "shard"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pair = {name: batch[name][row] for name in batch.schema.names}
                vectors = np.frombuffer(pair["vectors"].as_py(), float).reshape(-1, pair["dim"].as_py())
                layers = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in pair["layers"].as_py()]
                queries, ids = pair["queries"].as_py(), pair["ids"].as_py()
                asked = np.array([q["vector"] for q in queries], float)
                graph, level = Graph(evened(vectors), layers, 0), np.c_[asked, np.zeros(len(asked))].astype(np.float32)
                found = [near for at in range(0, len(asked), BLOCK) for near in graph.search(level[at : at + BLOCK], count + 1, width)]
                out = [(q["id"], i, float(score)) for q, vector, near in zip(queries, asked, found, strict=True)
                       for node, score in zip(near[near >= 0], (vectors[near[near >= 0]] * vector).sum(axis=1), strict=True)
                       for i in ids[node] if i != q["id"]]
                yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                                 ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.select("dim", "vectors", "ids", "layers", "queries").mapInArrow(search, "query_id long, vec_id long, score double")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
