"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a key of random hashes, one after the other: which of some random
directions lies nearest to it.  Vectors are sorted by that key, so close ones tend to stand side by side,
and each is compared with its neighbours in the order: the vectors of its own tile and the next.
Every pass draws other directions.  The pairs that prove close enough in any pass are united.

How many vectors each one is linked to is then counted exactly within the united groups.  Vectors
within half the largest angle of their group's mean are all linked with each other and need no
comparison, however many they are; only the others are compared one by one, in blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.components import connected_components
from registrar.llm.tables import partitions_for, stored

TILE = 256
#: Hashes in a key, and directions that each hash chooses from (either way round).
HASHES, DIRECTIONS = 12, 16
#: A pair just close enough is missed with at most this chance.
MISS = 0.002
#: Chance that such a pair keeps together for each halving of the sorted order (measured for a cosine of 0.93).
TOGETHER = 0.9


def passes_for(rows: int) -> int:
    """Number of passes for kinds of up to ``rows`` vectors; it grows slowly, as windows become a smaller part of them."""
    meet = TOGETHER ** max(1.0, math.log2(max(2, rows) / TILE))
    return max(4, math.ceil(math.log(MISS) / math.log(1 - meet)))


def keys_of(vectors: np.ndarray, turn: int) -> np.ndarray:
    """Sort key of each vector in pass ``turn``: its hashes, the first on top."""
    drawn = np.random.default_rng([turn, vectors.shape[1]]).normal(size=(vectors.shape[1], HASHES * DIRECTIONS))
    along = (vectors @ drawn).reshape(len(vectors), HASHES, DIRECTIONS)
    nearest = np.abs(along).argmax(axis=2)
    ahead = np.take_along_axis(along, nearest[:, :, None], 2)[:, :, 0] > 0
    return (2 * nearest + ahead) @ (2 * DIRECTIONS) ** np.arange(HASHES)[::-1]


def united(ids: np.ndarray, units: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie each vector to the smallest id it reaches by close pairs of this block."""
    near = units @ units.T >= least
    some = np.flatnonzero(near.sum(axis=1) > 1)
    ids, near = ids[some], near[np.ix_(some, some)]
    low, before = ids, None
    while before is None or (low != before).any():
        before, low = low, np.where(near, low, np.iinfo(np.int64).max).min(axis=1) if len(ids) else low
    return ids[low < ids], low[low < ids]


def unit_rows(lists: pa.ListArray, start: int, end: int) -> np.ndarray:
    """Rows ``start`` to ``end`` of a list column, all of one size, scaled to length 1."""
    values = lists.slice(start, end - start).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(end - start, -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def close_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that unite the close vectors of ``nodes`` (node, kind, vector); kinds don't mix."""
    count, largest = nodes.groupBy("kind").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    passes = passes_for(largest)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                units = unit_rows(part["vector"], 0, len(part))
                for turn in range(passes):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(part), turn, np.int32)), part["kind"], pa.array(keys_of(units, turn)), part["node"], part["vector"]],
                        ["turn", "kind", "key", "node", "vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids_left, units_left = None, None, None  # the end of the previous batch belongs to the next window
        for batch in batches:
            runs = pa.table({"turn": batch["turn"], "kind": batch["kind"]}).to_pylist()
            starts = [0, *(i for i in range(1, len(runs)) if runs[i] != runs[i - 1]), len(runs)]
            ids, found = batch["node"].to_numpy(), []
            for start, end in zip(starts, starts[1:]) if runs else ():
                own, units = ids[start:end], unit_rows(batch["vector"], start, end)
                if runs[start] == last:
                    own, units = np.concatenate([ids_left, own]), np.concatenate([units_left, units])
                for at in range(0, max(1, len(own) - TILE), TILE):
                    found.append(united(own[at : at + 2 * TILE], units[at : at + 2 * TILE], least))
                last, ids_left, units_left = runs[start], own[-TILE:], units[-TILE:]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    order = ["turn", "kind", "key", "node"]
    parts = partitions_for(nodes.sparkSession, count * passes, 200_000)
    sorted_rows = nodes.select("node", "kind", "vector").mapInArrow(keyed, nodes.select(
        F.lit(0).alias("turn"), "kind", F.lit(0).cast("long").alias("key"), "node", "vector").schema).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return sorted_rows.mapInArrow(compare, "a long, b long").distinct()


def links_within(members: DataFrame, least: float) -> DataFrame:
    """How many vectors each member of a group is linked to, copies of itself left out.

    ``members`` has component, node, copies and vector.  Returns node and links.
    """
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    unit = members.withColumn("unit", F.transform("vector", lambda x: x / largest)).withColumn("long", length(F.col("unit"))).withColumn(
        "unit", F.transform("unit", lambda x: x / F.col("long"))).drop("vector", "long")
    means = unit.groupBy("component").agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("mean"))
    half = math.cos(math.acos(least) / 2) + 1e-9  # pairs on the very edge are compared instead
    along = F.aggregate(F.zip_with("unit", "mean", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    marked, _ = stored(unit.join(means, "component").withColumn("core", along >= half * length(F.col("mean"))).drop("mean"), "members")
    sums = marked.groupBy("component").agg(F.sum(F.when(F.col("core"), F.col("copies")).otherwise(0)).alias("core_copies"),
                                           F.count_if(~F.col("core")).alias("others"), F.count("*").alias("all"))
    known = marked.where("core").join(sums, "component").select("node", (F.col("core_copies") - F.col("copies")).alias("links"))

    def blocks(rows: DataFrame, total: str, size: int, name: str) -> DataFrame:
        # Dealt by block as well, or one task would gather every block of a large component.
        dealt = rows.withColumn(name, F.pmod(F.xxhash64("node"), F.ceil(F.col(total) / size))).repartition("component", name)
        return dealt.groupBy("component", name).agg(F.collect_list(F.struct("node", "copies", "core", "unit")).alias(name + "_rows"))

    mixed = marked.join(sums.where("others > 0"), "component")
    pairs = blocks(mixed.where("not core"), "others", 1024, "other").join(blocks(mixed, "all", 4096, "every"), "component")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                sides = []
                for side in ("other_rows", "every_rows"):
                    rows = batch[side][row].values
                    sides.append([rows.field(k).to_numpy(zero_copy_only=False) for k in range(3)] + [unit_rows(rows.field(3), 0, len(rows))])
                (node, copies, _, units), (nodes, weights, core, all_units) = sides
                near = (units @ all_units.T >= least) & (node[:, None] != nodes)
                ids, links = np.r_[node, nodes[core]], np.r_[near @ weights, copies @ near[:, core]]
                yield pa.RecordBatch.from_arrays([pa.array(ids[links > 0]), pa.array(links[links > 0])], ["node", "links"])

    compared = pairs.select("other_rows", "every_rows").mapInArrow(count, "node long, links long")
    return known.unionByName(compared).groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label", least: float = 0.93) -> DataFrame:
    """Links between vectors of the same group with a cosine of ``least`` or more, in double precision.

    Returns a row for each row of ``rows``: ``id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable by links, its own included) and ``kept``, true where that is its own id.  A row links with
    nothing if its id or group is null, or if its vector is null, zero or empty or holds a null or a value that isn't
    finite.  Vectors of different sizes aren't linked.  Rows with equal vectors are compared once.
    """
    vector = F.col("vector")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))
    kind = F.concat_ws(":", F.size("vector"), F.col("group").cast("string"))
    facts = rows.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector")).select(
        "id", "vector", kind.alias("kind"), (usable & F.col("id").isNotNull() & F.col("group").isNotNull()).alias("usable"))
    print_ = [F.when(F.col("usable"), F.xxhash64(F.lit(seed), "kind", "vector")).alias(f"print{seed}") for seed in (1, 2)]
    facts = facts.select("id", "kind", "vector", "usable", *print_)
    nodes, _ = stored(facts.where("usable").groupBy("print1", "print2").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("kind").alias("kind"), F.first("vector").alias("vector")), "vectors")
    tied = connected_components(close_links(nodes, least))
    tied = tied.unionByName(tied.select(F.col("component").alias("node"), "component").distinct())
    members, _ = stored(nodes.join(tied, "node").select("component", "node", "copies", "vector"), "linked")
    found = nodes.drop("vector", "kind").join(members.select("node", "component").join(links_within(members, least), "node", "left"), "node", "left").where(
        "component is not null or copies > 1").select(
        "print1", "print2", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return facts.select("id", "print1", "print2").join(found, ["print1", "print2"], "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
