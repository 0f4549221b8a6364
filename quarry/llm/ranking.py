"""Ranked word search over all documents, by sequential reads of impact-sorted lists (NRA).

An index holds, for each part of the documents, the words and how often each
document has them.  A search sorts the lists of its words by what an entry
adds to a score and reads them all in step, from the highest entries down.
What was read bounds each document's score from below, the next entries
bound it from above.  Reading ends when the best documents, their ties and
their final scores are settled.  Each task keeps the best of the parts that
it has read, which ends its later reads sooner.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import as_rows, cut_words, pack, pack_strings, slices, text_bytes, unpack, unpack_strings
from quarry.llm.katz import pack_ids, unpack_ids
from quarry.llm.tokens import ragged
from quarry.session import new_work_dir, ship_library

#: ASCII characters other than letters and digits; all others make words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of text in one part of the index.
PART_BYTES = 1 << 24
#: Bytes of query texts that are answered in one pass over the index.
BLOCK_BYTES = 1 << 20
#: Entries that are read from each list at first; every further read takes as many as all before.
FIRST_READ = 128

INDEX_SCHEMA = "n_docs long, n_words long, terms binary, spread binary, docs binary, times binary, sizes binary, ids binary"
FOUND_SCHEMA = "query int, item_id long, doc_id long, score long"


def index_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write the index of all texts to ``path``: a row for each part of the documents, made where they are read."""
    names = [column.split()[0] for column in INDEX_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 6]

    def build(batches):
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for first, last in slices(offsets, PART_BYTES):
                words, bounds, _ = cut_words(batch.column("text").slice(first, last - first), SEPARATORS)
                words, sizes = words.dictionary_encode(), np.diff(bounds)
                doc = np.repeat(np.arange(last - first), sizes)
                entries, times = np.unique(words.indices.to_numpy().astype(np.int64) * (last - first) + doc, return_counts=True)
                term, doc = np.divmod(entries, last - first)
                spread = np.bincount(term, minlength=len(words.dictionary))
                yield as_rows([(int(np.count_nonzero(sizes)), int(sizes.sum()), pack_strings(words.dictionary), *(pack(a.astype("<u4")) for a in (spread, doc, times)),
                                pack(sizes.astype("<u8")), pack_ids(batch.column("doc_id").slice(first, last - first)))], names, types)

    ship_library()
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(build, INDEX_SCHEMA) \
        .write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def documents_holding(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """How many documents hold each of the ``terms``."""
    def count(batches):
        for batch in batches:
            for own, spread in zip(*(batch.column(k).to_pylist() for k in range(2))):
                at = pc.index_in(unpack_strings(own), terms)
                known = at.is_valid().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([at.drop_null().cast(pa.int64()), pa.array(unpack(spread, "<u4")[known].astype(np.int64))], ["term", "n"])

    held = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "spread").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    return held


def settle(begins: np.ndarray, ends: np.ndarray, weights: np.ndarray, docs: np.ndarray, gains: np.ndarray,
           n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of one part that can be among the best k, and their final scores.

    List j is docs[begins[j]:ends[j]] with falling ``gains``, each times
    weights[j].  Documents below ``floor`` are of no interest.
    """
    lower, at, step = np.zeros(n_docs, np.int64), begins.copy(), FIRST_READ
    while True:
        taken = np.minimum(step, ends - at)
        read = ragged(at, taken)
        np.add.at(lower, docs[read], np.repeat(weights, taken) * gains[read])
        at, step = at + taken, int((at + taken - begins).max(initial=1))
        left = at < ends
        following = np.zeros(len(at), np.int64)  # the most that each list can still add
        following[left] = weights[left] * gains[at[left]]
        least = max(floor, 1, int(np.partition(lower, n_docs - k)[n_docs - k]) if n_docs >= k else 0)
        reach = following.sum()
        close = np.flatnonzero(lower + reach >= least)
        if reach and len(close):
            # a document's upper bound leaves out the lists in which it was read
            known = np.zeros(n_docs, np.int64)
            read = ragged(begins[left], (at - begins)[left])
            np.add.at(known, docs[read], np.repeat(following[left], (at - begins)[left]))
            missing = reach - known[close]
            if np.any((missing > 0) & (lower[close] + missing >= least)):
                continue
        best = np.flatnonzero(lower >= least)
        return best, lower[best]


def search_block(index: DataFrame, queries: list[Row], k: int) -> DataFrame:
    """(query, item_id, doc_id, score): the best k documents of every task for each of the queries; query: its position."""
    words, bounds, _ = cut_words(pa.array([q.text for q in queries], pa.large_string()), SEPARATORS)
    words, items = words.dictionary_encode(), [q.item_id for q in queries]
    terms = words.dictionary
    total = index.agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).first()
    n_docs, n_words = total.docs or 0, total.words or 1
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in documents_holding(index, terms).tolist()], np.int64)
    asked = [np.unique(words.indices.to_numpy()[bounds[q]:bounds[q + 1]], return_counts=True) for q in range(len(queries))]

    def search(batches):
        best = {}
        for batch in batches:
            for _, _, own, spread, docs, times, sizes, ids in zip(*(column.to_pylist() for column in batch.columns)):
                at = pc.index_in(terms, unpack_strings(own))
                known, at = at.is_valid().to_numpy(zero_copy_only=False), at.fill_null(0).to_numpy().astype(np.int64)
                spread, docs, times = (unpack(a, "<u4").astype(np.int64) for a in (spread, docs, times))
                lengths = np.where(known, np.append(spread, 0)[at], 0)
                read = ragged(np.append(0, np.cumsum(spread))[at], lengths)
                docs, times, length = docs[read], times[read], 25 + 75 * unpack(sizes, "<i8") * n_docs // n_words
                gains = 10 ** 9 * times // (1000 * times + 8 * length[docs])
                order = np.argsort((np.repeat(np.arange(len(terms)), lengths) << 20) - gains)  # a gain is below 2 ** 20
                docs, gains, ends = docs[order], gains[order], np.cumsum(lengths)
                ids = unpack_ids(ids).to_pylist()
                for query, (own, repeats) in enumerate(asked):
                    own, repeats = own[lengths[own] > 0], repeats[lengths[own] > 0]
                    if len(own):
                        held = best.get(query, [])
                        found, scores = settle(ends[own] - lengths[own], ends[own], weights[own] * repeats, docs, gains,
                                               len(ids), k, held[-1][0] if len(held) == k else 0)
                        held = held + [(score, ids[d]) for score, d in zip(scores.tolist(), found.tolist())]
                        best[query] = sorted(held, key=lambda row: (-row[0], row[1] is None, row[1] or 0))[:k]
        rows = [(query, items[query], doc_id, score) for query, held in best.items() for score, doc_id in held]
        yield as_rows(rows, ["query", "item_id", "doc_id", "score"], [pa.int32(), *[pa.int64()] * 3])

    return index.mapInArrow(search, FOUND_SCHEMA)


def blocks_of(queries: DataFrame) -> Iterator[list[Row]]:
    """The rows of ``queries`` (item_id, text) in blocks of about BLOCK_BYTES of text; one is in memory at a time."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.text or "") + 64
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores above 0 for the text of each query, ranked from 1; fewer where fewer score.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read
    as a-z.  With N documents that hold words, L words in all, and df
    documents that hold a word, the word weighs
    floor(1000 ln((2N + 2) / (2df + 1))).  A document of n words that has it
    tf times gets that weight times floor(10^9 tf / (1000 tf + 8 m)), where
    m = 25 + floor(75 n N / L), for every time that the query has the word.

    Columns: item_id, rank, doc_id, score.  Equal scores go by ascending
    doc_id, null last.  Null texts hold no words; repeated documents are
    ranked and repeated queries answered each for itself; further columns
    are ignored.  Each block of queries is one pass over the index.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "word-search")
    index = index_documents(docs, f"{path}/index")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    schema = "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/found")
    for block in blocks_of(queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))):
        search_block(index, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
            .select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(f"{path}/found")
    return spark.read.schema(schema).parquet(f"{path}/found")
