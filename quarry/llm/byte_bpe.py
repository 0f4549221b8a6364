"""Byte-level BPE encoding of documents in chunks, and decoding.

Long texts are cut into overlapping chunks that tasks pre-tokenise side by
side.  Two neighbours' pre-tokens agree from the first boundary that both
find in their overlap; there the chunks are stitched, and the pieces between
the stitches are encoded.  Where the overlap holds no common boundary, as
within one enormous word, the chunks become one piece.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import vocabulary_path
from quarry.session import cut_lineage, ship_library

#: Splits a text into the pre-tokens that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(vocabulary: str, folder: str | None) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with a base64 token and a rank on each line."""
    with open(vocabulary_path(vocabulary, folder), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def stitch_points(text: str, first: int, last: int) -> list[int]:
    """Ends of pre-tokens of ``text`` in [first, last) that stand between a word and a blank."""
    import regex

    ends = (m.end() for m in regex.finditer(SPLIT, text))
    return [e - first for e in ends if first <= e < min(last, len(text)) and e and text[e] in " \n" and not text[e - 1].isspace()]


def long_text_pieces(docs: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Pieces (row, piece, text) of long texts that can be encoded on their own, in the order of ``piece``."""
    def pre_tokenise(batches):
        for batch in batches:
            texts = batch.column("part").to_pylist()
            heads = pa.array([stitch_points(t, 0, overlap) for t in texts], pa.list_(pa.int32()))
            tails = pa.array([stitch_points(t, chunk, chunk + overlap) for t in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, heads, tails], ["row", "k", "part", "heads", "tails"])

    n = F.char_length("text")
    chunks = (docs.select("row", "text", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))).alias("k"))
              .select("row", "k", F.col("text").substr(F.col("k") * chunk + 1, F.lit(chunk + overlap)).alias("part"))
              .repartition("row", "k")
              .mapInArrow(pre_tokenise, "row long, k int, part string, heads array<int>, tails array<int>"))
    order = Window.partitionBy("row").orderBy("k")
    cut = F.array_min(F.array_intersect("heads", F.lag("tails").over(order)))
    joined = chunks.select("row", "k", "part", F.when(F.col("k") == 0, 0).otherwise(cut).alias("cut")) \
        .withColumn("piece", F.count("cut").over(order))
    own = joined.select("row", "k", "piece", F.col("part").substr(F.coalesce("cut", F.lit(0)) + 1, F.lit(chunk) - F.coalesce("cut", F.lit(0))).alias("text"))
    head = joined.where("cut > 0").select("row", "k", F.col("piece") - 1, F.col("part").substr(F.lit(1), F.col("cut")))
    return (own.union(head).groupBy("row", "piece")
            .agg(F.array_sort(F.collect_list(F.struct("k", "text"))).alias("parts"))
            .select("row", "piece", F.array_join("parts.text", "").alias("text")))


def encode_documents(docs: DataFrame, vocabulary: str, folder: str | None = None, chunk: int = 1 << 16,
                     overlap: int = 1 << 12) -> DataFrame:
    """doc_id and ``ids`` (little-endian uint32) of every text, equal to those of the undivided text.

    Texts of at most ``chunk`` characters are one piece and are encoded
    where they are read.  A null text counts as empty and has no ids;
    repeated rows are encoded each for itself; further columns are ignored.
    """
    def encode(batches):
        import tiktoken

        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(vocabulary, folder), special_tokens={})
        for batch in batches:
            ids = [np.asarray(coder.encode_ordinary(t or ""), "<u4").tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.binary())], ["row", "piece", "ids"])

    ship_library()
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    is_long = F.char_length("text") > chunk
    short = rows.where(F.coalesce(~is_long, F.lit(True))).select("doc_id", F.lit(0).alias("piece"), "text") \
        .mapInArrow(encode, "row long, piece int, ids binary").select(F.col("row").alias("doc_id"), "ids")
    # written, as a lost part that is computed anew could number its rows differently
    numbered = cut_lineage(rows.where(is_long).withColumn("row", F.monotonically_increasing_id()))
    pieces = long_text_pieces(numbered, chunk, overlap).select("row", F.col("piece").cast("int"), "text") \
        .mapInArrow(encode, "row long, piece int, ids binary")
    whole = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts")) \
        .select("row", F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"))
    return short.union(numbered.select("doc_id", "row").join(whole, "row").select("doc_id", "ids"))


def decode_documents(encoded: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: the tokens' bytes, one after another."""
    def decode(batches):
        tokens = {rank: token for token, rank in read_ranks(vocabulary, folder).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    ship_library()
    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
