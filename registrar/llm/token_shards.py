"""Token ids written in training order, as binary shards of fixed-stride sequences.

The ids of all documents, each followed by an end id, are cut into sequences of one length.  A keyed
permutation gives every sequence a slot in the training order: a Feistel network over the next
power of four, walked on until it falls among the slots there are.  Sequences then move to the
shard that holds their range of slots.  A shard is a plain file with nothing but ids, so slot ``s``
starts at byte ``s % per_shard * stride`` of shard ``s // per_shard``: training reads in sequence and
resumes anywhere.
"""

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyarrow import fs

#: Bytes that a task gathers before it sends sequences on.
GATHERED = 16 << 20


def slots(indices: np.ndarray, count: int, key: str, turns: int = 6) -> np.ndarray:
    """Slot below ``count`` of each index below ``count``; every slot is taken once."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    keys = np.frombuffer(hashlib.shake_128(key.encode()).digest(8 * turns), "<u8")
    found = indices.astype(np.uint64)
    walking = np.arange(len(found))
    while len(walking):
        left, right = found[walking] >> half, found[walking] & low
        for secret in keys:
            mixed = (right ^ secret) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        found[walking] = (left << half) | right
        walking = walking[found[walking] >= count]
    return found.astype(np.int64)


def write_shards(docs: DataFrame, folder: str, id_col: str = "doc_id", ids_col: str = "ids", length: int = 2048, width: int = 1,
                 end_id: int = 0, key: str = "1", per_shard: int = 16384) -> DataFrame:
    """Write the sequences to ``folder`` and list them.

    ``ids_col`` holds token ids as little-endian bytes, ``width`` for each; null counts as none.  Each run
    makes a new folder for its shards under ``folder``, which all executors must reach.  The end of
    each input partition is filled up with ``end_id``.  Returns ``slot``, ``file``, ``position`` (first byte),
    and ``doc_ids`` of each sequence, in the order of the text.

    The input is read twice and must come in the same partitions both times, as a stored table does;
    otherwise the job fails before it writes anything wrong.
    """
    spark, stride = docs.sparkSession, length * width
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(ids_col), F.lit(b"")).alias("ids"))
    sizes = sorted((r["part"], r["size"]) for r in rows.groupBy(F.spark_partition_id().alias("part")).agg(
        F.sum(F.octet_length("ids") + width).alias("size")).collect())
    counts = np.array([-(-size // stride) for _, size in sizes], np.int64)
    begins = dict(zip([p for p, _ in sizes], zip((np.cumsum(counts) - counts).tolist(), [s for _, s in sizes], strict=True), strict=True))
    total, target = int(counts.sum()), f"{folder}/{uuid.uuid4().hex}"
    end = end_id.to_bytes(width, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        at, expected = begins.get(part, (0, 0))
        held, ends, owners, seen = bytearray(), [], [], 0

        def sequences(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal at, held, ends, owners
            if last:
                held += end * (-len(held) % stride // width)
            n = len(held) // stride
            slot = slots(np.arange(at, at + n), total, key)
            data = np.frombuffer(bytes(held[: n * stride]), np.uint8).reshape(n, stride)
            stops = np.array(ends)
            first = np.searchsorted(stops, np.arange(n) * stride, side="right")
            final = np.searchsorted(stops, np.arange(1, n + 1) * stride, side="left") + 1
            order = np.argsort(slot)
            for group in np.split(order, np.flatnonzero(np.diff(slot[order] // per_shard)) + 1) if n else ():
                ids = [owners[first[i] : final[i]] for i in group]
                packed = pa.compress(data[group].tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([int(slot[group[0]]) // per_shard]), pa.array([slot[group].tolist()]), pa.array([ids], pa.list_(pa.list_(pa.int64()))),
                                                  pa.array([packed])], ["shard", "slots", "doc_ids", "data"])
            at, held = at + n, held[n * stride :]
            open_ = [i for i, stop in enumerate(ends) if stop > n * stride]
            ends, owners = [ends[i] - n * stride for i in open_], [owners[i] for i in open_]

        for batch in batches:
            for doc, ids in zip(batch["id"].to_pylist(), batch["ids"], strict=True):
                held += ids.as_py() + end
                seen += len(ids.as_py()) + width
                ends.append(len(held))
                owners.append(doc)
                if len(held) > GATHERED:
                    yield from sequences(last=False)
        if seen != expected:
            raise RuntimeError(f"partition {part} held {expected} bytes at first and {seen} now; store the table before writing shards")
        yield from sequences(last=True)

    def write(part: pa.Table) -> pa.Table:
        shard = part["shard"][0].as_py()
        size = min(per_shard, total - shard * per_shard)
        data = np.zeros((size, stride), np.uint8)
        for slot, packed in zip(part["slots"], part["data"], strict=True):
            places = np.array(slot.as_py()) - shard * per_shard
            data[places] = np.frombuffer(pa.decompress(packed.as_buffer(), len(places) * stride, codec="zstd"), np.uint8).reshape(-1, stride)
        file = f"{target}/{shard:08d}.bin"
        store, path = fs.FileSystem.from_uri(file)
        store.create_dir(path.rpartition("/")[0])
        own = f"{path}.{uuid.uuid4().hex}"  # a task may run twice; either file is whole
        with store.open_output_stream(own) as out:
            out.write(data)
        store.move(own, path)
        slot = np.concatenate([np.array(s.as_py()) for s in part["slots"]])
        return pa.table({"slot": slot, "file": pa.array([file] * len(slot)), "position": (slot - shard * per_shard) * stride,
                         "doc_ids": pa.array([ids for row in part["doc_ids"].to_pylist() for ids in row], pa.list_(pa.int64()))})

    moved = rows.mapInArrow(cut, "shard long, slots array<long>, doc_ids array<array<long>>, data binary")
    return moved.groupBy("shard").applyInArrow(write, "slot long, file string, position long, doc_ids array<long>")
