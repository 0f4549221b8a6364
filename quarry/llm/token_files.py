"""Token-id files: fixed-size blocks of ids as compressed bit or byte planes, with an index.

A file set is a Parquet dataset, so that Spark's writers commit it whole and
any store that Spark reaches can hold it.  Each row is a segment of whole
documents in ascending ``doc_id`` order: their ids and lengths, the index of
the segment's blocks, and the blocks.  A block's ids are transposed into
planes (all first bytes, all second bytes, ... or all first bits, ...), and
each plane is compressed on its own: the high planes hold almost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import pack, unpack
from quarry.llm.tokens import TextEncoder
from quarry.session import ship_library

SEGMENT_SCHEMA = ("shard int, segment int, before long, first_id long, planes string, doc_ids array<long>, "
                  "n_tokens array<long>, block_bytes array<long>, blocks binary")
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack_block(ids: np.ndarray, planes: str = "byte") -> bytes:
    """One block of uint32 ids as compressed planes."""
    if planes == "byte":
        return pack(ids.astype("<u4"), level=3)
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    rows = np.packbits(bits.T, axis=1, bitorder="little")
    return len(ids).to_bytes(8, "little") + zstandard.ZstdCompressor(level=3).compress(rows.tobytes())


def unpack_block(block: bytes, planes: str = "byte") -> np.ndarray:
    """The ids of one block."""
    if planes == "byte":
        return unpack(block, "<u4")
    n = int.from_bytes(block[:8], "little")
    raw = zstandard.ZstdDecompressor().decompress(block[8:], max_output_size=32 * ((n + 7) // 8) or 1)
    rows = np.frombuffer(raw, np.uint8).reshape(32, -1)
    bits = np.unpackbits(rows, axis=1, bitorder="little", count=n).T
    return np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int, folder: str | None = None,
                      planes: str = "byte", block_ids: int = 1 << 16, segment_ids: int = 1 << 18) -> None:
    """Encode every text and write its ids, closed by ``end_id``, in ascending ``doc_id`` order.

    A null text counts as empty and leaves its end id alone; repeated ids
    are all kept, in any order among themselves; further columns are
    ignored; an empty table gives an empty file set.  A segment is closed
    once it holds ``segment_ids`` ids, so a longer document has its own.
    """
    def encode(batches):
        encoder, shard, segment, before = TextEncoder(vocabulary, folder), TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, held = [], [], 0

        def close():
            nonlocal segment, before, held
            ids = np.concatenate(parts)
            blocks = [pack_block(ids[k:k + block_ids], planes) for k in range(0, len(ids), block_ids)]
            row = {"shard": shard, "segment": segment, "before": before, "first_id": doc_ids[0], "planes": planes,
                   "doc_ids": list(doc_ids), "n_tokens": [len(p) for p in parts],
                   "block_bytes": [len(b) for b in blocks], "blocks": b"".join(blocks)}
            segment, before, held = segment + 1, before + len(ids), 0
            doc_ids.clear()
            parts.clear()
            return pa.RecordBatch.from_pylist([row], segment_arrow)

        for batch in batches:
            ids, bounds = encoder(batch.column("text"), end_id)
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                doc_ids.append(doc_id)
                parts.append(ids[bounds[k]:bounds[k + 1]])
                held += len(parts[-1])
                if held >= segment_ids:
                    yield close()
        if doc_ids:
            yield close()

    segment_arrow = pa.schema([("shard", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()),
                               ("first_id", pa.int64()), ("planes", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                               ("n_tokens", pa.list_(pa.int64())), ("block_bytes", pa.list_(pa.int64())),
                               ("blocks", pa.binary())])
    ship_library()
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids (little-endian uint32) and ``start``, the number of ids in the files before it.

    Shards follow each other by their first document; only one count for
    each shard is summed up across them.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    shards = segments.groupBy("shard").agg(
        F.min("first_id").alias("first_id"),
        F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    earlier = Window.orderBy("first_id", "shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("shard_start"))

    def decode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(name)[row] for name in batch.schema.names}
                blocks, at, found = memoryview(segment["blocks"].as_buffer()), 0, [np.zeros(0, "<u4")]
                for length in segment["block_bytes"].as_py():
                    found.append(unpack_block(bytes(blocks[at:at + length]), segment["planes"].as_py()))
                    at += length
                ids = np.concatenate(found)
                lengths = segment["n_tokens"].values.to_numpy()
                ends = np.cumsum(lengths)
                buffers = [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
                yield pa.RecordBatch.from_arrays(
                    [segment["doc_ids"].values, pa.array(segment["start"].as_py() + ends - lengths), pa.array(lengths),
                     pa.Array.from_buffers(pa.binary(), len(lengths), buffers)],
                    ["doc_id", "start", "n_tokens", "ids"])

    ship_library()
    return (segments.join(offsets, "shard")
            .select((F.col("before") + F.col("shard_start")).alias("start"), "planes", "doc_ids", "n_tokens",
                    "block_bytes", "blocks")
            .mapInArrow(decode, DOCUMENT_SCHEMA))
