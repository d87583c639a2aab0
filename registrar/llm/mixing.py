"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words according to its weight.  A document of a source is then
taken as often as the share asks for on average: a whole number of times, and once more with
the chance that is left over.  The cube method draws these chances so that the words and the number
of documents taken stay as expected: it moves the chances of three documents at a time
along the direction that changes neither total, until all but two are settled.  The documents
left by the parts of a large source are balanced among each other again, and only the last
two of each source are landed at random.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
PART = 5000


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share of the sum of ``sizes`` for each source, none above ``most`` times its size.

    What a source can't take is shared among the others by weight again.
    """
    left, shares, open_ = float(sum(sizes)), [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        each = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * each >= most * sizes[i]]
        for i in full or open_:
            shares[i] = most * sizes[i] if full else weights[i] * each
        left -= sum(shares[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return shares


def balance(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Chances moved to 0 or 1 with their sum and their sum of sizes kept; up to two stay open.

    ``land`` settles these two as well.
    """
    chance, size = chances.tolist(), sizes.tolist()
    draws = rng.random(len(chance) + 3).tolist()
    moving, following = [], iter(np.flatnonzero((chances > 0) & (chances < 1)).tolist())
    while True:
        moving += [i for _, i in zip(range(3 - len(moving)), following)]
        if len(moving) < 3:
            break
        a, b, c = moving
        way = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min(((1 - chance[i]) / w if w > 0 else -chance[i] / w) for i, w in zip(moving, way, strict=True) if w)
        down = min((chance[i] / w if w > 0 else (chance[i] - 1) / w) for i, w in zip(moving, way, strict=True) if w)
        step = up if draws.pop() * (up + down) < down else -down
        for i, w in zip(moving, way, strict=True):
            moved = chance[i] + step * w
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        moving = [i for i in moving if 0 < chance[i] < 1]
    if land:
        for i in moving:
            chance[i] = float(draws.pop() < chance[i])
    return np.array(chance)


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
        most: float = 3.0, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row of ``docs``: ``row`` (its columns as a struct), ``size`` (null counts
    as 0), ``source_size`` (sum of its source's sizes), ``target`` (sizes that the source should give)
    and ``copies``, at most ``most`` rounded up.  Sources in the order of their code points, a null
    source last, take the ``weights`` in turn; a source without any size has the target 0, and a document of
    size 0 is taken as often as others of its source.  The same rows give the same mix.  The totals of
    all sources, a row for each, pass through the driver.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size")).withColumn(
        "source", F.col(f"row.{source_col}").cast("string"))
    totals = sorted(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect(),
                    key=lambda r: (r["source"] is None, r["source"] or ""))
    shares = targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], most)
    plan = spark.createDataFrame(
        [(i, r["source"], r["size"], share, share / r["size"] if r["size"] else 0.0, -(-r["docs"] // PART))
         for i, (r, share) in enumerate(zip(totals, shares, strict=True))],
        "number int, source string, source_size long, target double, rate double, parts int")
    named = rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).select(
        "row", "size", "source_size", "target", "number", "parts", F.floor("rate").cast("int").alias("copies"),
        (F.col("rate") - F.floor("rate")).alias("chance"))

    def settle(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        number, piece = (k.as_py() for k in key)
        ids = pa.array([x.as_py() for x in part["id"]], pa.string())
        # The largest come first, so that the last ones left open are small.
        part = part.take(pc.sort_indices(pa.table({"id": ids, "size": part["size"]}), sort_keys=[("size", "descending"), ("id", "ascending")]))
        rng = np.random.default_rng([seed, number, zlib.crc32(str(piece).encode())])
        chance = balance(part["chance"].to_numpy(), part["size"].to_numpy().astype(float), rng, land=part["parts"][0].as_py() == 1)
        copies = part["copies"].to_numpy() + (chance == 1)
        return (part.set_column(part.schema.get_field_index("chance"), "chance", pa.array(np.where(chance == 1, 0.0, chance)))
                .set_column(part.schema.get_field_index("copies"), "copies", pa.array(copies.astype(np.int32))))

    def balanced(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("id", F.coalesce(F.col(f"row.{id_col}").cast("string"), F.lit("")))
        piece = F.pmod(F.xxhash64("id", "parts"), F.col("parts")).alias("piece")
        return keyed.groupBy("number", piece).applyInArrow(settle, keyed.schema).drop("id")

    done, most_parts = balanced(named), max([r["docs"] for r in totals], default=0) // PART + 1
    while most_parts > 1:  # the parts of a source left two documents each
        done, most_parts = stored(done, "mix")[0], 2 * most_parts // PART + 1
        open_ = done.where("chance > 0").withColumn("parts", F.ceil(2 * F.col("parts") / PART).cast("int"))
        done = done.where("chance = 0").unionByName(balanced(open_))
    return done.select("row", "size", "source_size", "target", "copies")
