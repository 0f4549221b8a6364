"""Removal of byte strings that documents share with earlier ones, by suffix arrays of shards.

Every string of ``length`` bytes goes to the shard of its smallest inner
hash, the same in each document that holds it; neighbouring strings with the
same smallest hash travel as one stretch of text.  Stretches whose hash only
one document has are left out: first by a bitmap of a bounded size, which
may let some pass, then exactly in their shard.  Equal stretches are told by
a hash of their text; that and the text itself only travel where a second
bitmap says that different stretches share their smallest hash.  A shard keeps one copy
of equal stretches, sorts the suffixes of the rest by induced sorting, and
reads off the common prefixes which strings start in an earlier document too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import as_rows, byte_values, in_parts, mix, pack, pack_sorted, parcels, powers, press, slices, text_bytes, unpack, unpack_sorted, unpress
from quarry.llm.suffixes import permuted_common_prefixes, suffix_array
from quarry.llm.tokens import ragged
from quarry.session import new_work_dir, save_table, ship_library

#: Each of the two bitmaps has at most 2**MOST_BITS bits, 32 MB.
MOST_BITS = 28
#: Bits that tell hashes apart where they are counted, so that only few of those that one document has get into a bitmap.
COUNTED_BITS = 44
#: Texts are cut into stretches in parts of so many bytes (or one longer text), which bounds a task's memory.
MOST_BYTES = 1 << 23


class Stretches:
    """Cuts texts into stretches of strings that share their smallest inner hash."""

    def __init__(self, length: int, most: int = 1 << 18):
        self.length, self.inner, self.most = length, length // 2, most
        self.values = byte_values(lower=False)
        self.up, self.down = powers(most + 1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each stretch: hash, hash of its whole text, document (position in the batch), start in ``data``, strings."""
        found = [*([np.zeros(0, np.uint64)] for _ in range(2)), *([np.zeros(0, np.int64)] for _ in range(3))]
        width = self.length - self.inner + 1
        for first, last in slices(offsets, self.most):
            part, base = data[offsets[first]:offsets[last]], int(offsets[first])
            if len(part) < self.length:
                continue
            if len(part) >= len(self.up):
                self.up, self.down = powers(len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.values[part] * self.up[:len(part)], out=sums[1:])
            least = mix((sums[self.inner:] - sums[:-self.inner]) * self.down[:len(part) - self.inner + 1])
            done = 1
            while done < width:  # smallest of the next ``width`` hashes, by doubling
                step = min(done, width - done)
                least = np.minimum(least[:len(least) - step], least[step:])
                done += step
            ends = offsets[first + 1:last + 1] - base
            document = np.repeat(np.arange(first, last), np.diff(offsets[first:last + 1]))[:len(least)]
            valid = np.arange(len(least)) + self.length <= ends[document - first]
            new = np.concatenate([[True], (least[1:] != least[:-1]) | (document[1:] != document[:-1])])
            starts = np.flatnonzero(new & valid)
            stops = np.append(starts[1:], len(least))
            # strings over a document's end don't count
            stops = np.minimum(stops, ends[document[starts] - first] - self.length + 1)
            content = mix((sums[stops + self.length - 1] - sums[starts]) * self.down[starts])
            for out, own in zip(found, (least[starts], content, document[starts], starts + base, stops - starts)):
                out.append(own)
        return tuple(np.concatenate(x) for x in found)


def shared_cells(docs: DataFrame, length: int, bits: int, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bitmaps of the upper ``bits`` of stretch hashes: those that several documents have, and of these the ones with different texts."""
    drop, rest = np.uint64(64 - COUNTED_BITS), np.uint64(COUNTED_BITS - bits)

    def merge(cells: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct cells, how often each occurs, and the least and greatest value that it has in each column."""
        order = np.argsort(cells)
        starts = heads(cells[order])
        ends = [f.reduceat(column[order], starts) if len(starts) else column for column in columns for f in (np.minimum, np.maximum)]
        return cells[order][starts], np.diff(np.append(starts, len(cells))), *ends

    def send(batches):
        cut = Stretches(length)
        for batch in (part for whole in batches for part in in_parts(whole, MOST_BYTES)):
            hashes, content, document, _, _ = cut(*text_bytes(batch.column("text")))
            cells, _, first, last, text, other = merge(hashes >> drop, document, content)
            flags = ((first != last) + 2 * (text != other)).astype(np.uint8)
            yield as_rows([(k, pack_sorted(cells[at]), text[at].tobytes(), pack(flags[at])) for k, at in parcels(cells, n_shards)],
                          ["shard", "cells", "content", "flags"], [pa.int32(), *[pa.binary()] * 3])

    def meet(group: pa.Table) -> pa.Table:
        cells = np.concatenate([unpack_sorted(b) for b in group.column("cells").to_pylist()])
        flags = np.concatenate([unpack(b, "u1") for b in group.column("flags").to_pylist()])
        content = np.frombuffer(b"".join(group.column("content").to_pylist()), np.uint64)
        cells, counts, _, twice, _, differ, text, other = merge(cells, flags & 1, flags & 2, content)
        twice, differ = (twice > 0) | (counts > 1), (differ > 0) | (text != other)
        return pa.table([pa.array([pack_sorted(np.unique(cells[at] >> rest))], pa.binary()) for at in (twice, twice & differ)], ["several", "different"])

    bitmaps = np.zeros(1 << (bits - 3), np.uint8), np.zeros(1 << (bits - 3), np.uint8)
    rows = docs.select("text").mapInArrow(send, "shard int, cells binary, content binary, flags binary") \
        .groupBy("shard").applyInArrow(meet, "several binary, different binary")
    for row in save_table(rows, new_work_dir(docs.sparkSession, "shared-cells")).toLocalIterator():  # a part of the shards at a time
        for bitmap, own in zip(bitmaps, row):
            cells = unpack_sorted(own)
            np.bitwise_or.at(bitmap, (cells >> np.uint64(3)).astype(np.int64), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8))
    return bitmaps


def heads(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])


def earlier_strings(hashes: np.ndarray, content: np.ndarray, ids: np.ndarray, strings: np.ndarray, has_text: np.ndarray, data: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings also start in a document with a smaller id: (stretch, string within it) of each.

    data: the texts, one after another, of stretches where ``has_text`` holds; all that share a hash but not their text have one.
    """
    def spread(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(np.append(starts, len(ranked))))

    ranked = np.lexsort((ids, content, hashes))
    by_hash, by_text = heads(hashes[ranked]), heads(content[ranked])
    if not len(ranked):
        return ranked, ranked
    first = spread(ranked[by_text], by_text)  # of equal stretches the one of the earliest document
    copies = ranked[ids[first] < ids[ranked]]
    found = [np.repeat(copies, strings[copies])], [ragged(np.zeros(len(copies), np.int64), strings[copies])]
    # only different stretches with one hash, of several documents, are left to compare
    several = np.minimum.reduceat(ids[ranked], by_hash) < np.maximum.reduceat(ids[ranked], by_hash)
    several &= np.add.reduceat(np.isin(np.arange(len(ranked)), by_text), by_hash) > 1
    open_ = spread(several, by_hash)
    kept, sizes = np.sort(ranked[open_ & (ranked == first)]), strings + length - 1
    if len(kept):
        places = np.cumsum(sizes * has_text) - sizes * has_text
        # 0 stands between stretches, so that no string reaches into the next
        begin = np.cumsum(sizes[kept] + 1) - sizes[kept] - 1
        joined = np.zeros(int(begin[-1] + sizes[kept[-1]] + 1), np.int16)
        joined[ragged(begin, sizes[kept])] = data[ragged(places[kept], sizes[kept])].astype(np.int16) + 1
        order = suffix_array(joined)
        common = permuted_common_prefixes(joined, order, length)[order]
        stretch, inside = np.repeat(kept, strings[kept]), ragged(np.zeros(len(kept), np.int64), strings[kept])
        owner = np.full(len(joined), -1)
        owner[np.repeat(begin, strings[kept]) + inside] = np.arange(len(stretch))
        group, whole = np.cumsum(common < length), owner[order] >= 0
        group, string = group[whole], owner[order][whole]
        edges = heads(group)
        least = np.repeat(np.minimum.reduceat(ids[stretch[string]], edges), np.diff(np.append(edges, len(group))))
        late = np.sort(string[least < ids[stretch[string]]])
        found[0].append(stretch[late])
        found[1].append(inside[late])
        # a document that holds an equal stretch again loses the same strings of it
        again = open_ & (ranked != first) & (ids[first] == ids[ranked])
        begin, end = (np.searchsorted(stretch[late], first[again], side=side) for side in ("left", "right"))
        found[0].append(np.repeat(ranked[again], end - begin))
        found[1].append(inside[late][ragged(begin, end - begin)])
    return np.concatenate(found[0]), np.concatenate(found[1])


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(row, start, end): byte ranges of ``docs`` (row, doc_id, text) covered by strings of earlier documents; they may touch."""
    n_shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a shard is sorted in memory
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(MOST_BITS, max(20, int(size).bit_length()))
    bitmaps = docs.sparkSession.sparkContext.broadcast(shared_cells(docs, length, bits, n_shards))
    names = ["shard", "hashes", "content", "rows", "ids", "document", "starts", "strings", "has_text", "texts"]

    def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        cells = hashes >> np.uint64(64 - bits)
        return bitmap[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 > 0

    def send(batches):
        cut, (several, different) = Stretches(length), bitmaps.value
        for batch in (part for whole in batches for part in in_parts(whole, MOST_BYTES)):
            data, offsets = text_bytes(batch.column("text"))
            hashes, content, document, starts, strings = cut(data, offsets)
            at = np.flatnonzero(marked(several, hashes))
            at = at[np.argsort(hashes[at])]
            rows, ids = (batch.column(c).to_numpy() for c in ("row", "doc_id"))
            out = []
            for shard, own in parcels(hashes[at], n_shards):
                own = at[own]
                has_text = marked(different, hashes[own])
                texts = press(data[ragged(starts[own][has_text], strings[own][has_text] + length - 1)])
                documents, place = np.unique(document[own], return_inverse=True)
                out.append((shard, pack_sorted(hashes[own]), content[own][has_text].tobytes(), pack(rows[documents]), pack(ids[documents]),
                            pack(place.astype("<u4")), pack(starts[own] - offsets[document[own]]), pack(strings[own]), pack(has_text), texts))
            yield as_rows(out, names, [pa.int32(), *[pa.binary()] * 9])

    def find(group: pa.Table) -> pa.Table:
        opened = lambda c, kind="<i8": [unpack(b, kind) for b in group.column(c).to_pylist()]
        hashes = np.concatenate([unpack_sorted(b) for b in group.column("hashes").to_pylist()])
        places = opened("document", "<u4")
        rows, ids = (np.concatenate([own[place] for own, place in zip(opened(c), places)]) for c in ("rows", "ids"))
        starts, strings, has_text = map(np.concatenate, (opened("starts"), opened("strings"), opened("has_text", "?")))
        content = hashes.copy()  # where all stretches with one hash are equal, that tells them from others
        content[has_text] = np.frombuffer(b"".join(group.column("content").to_pylist()), np.uint64)
        data = np.frombuffer(b"".join(unpress(b.as_py()) for b in group.column("texts")), np.uint8)
        stretch, inside = earlier_strings(hashes, content, ids, strings, has_text, data, length)
        order = np.lexsort((inside, stretch))
        stretch, inside = stretch[order], inside[order]
        new = np.concatenate([[True], (np.diff(stretch) != 0) | (np.diff(inside) != 1)])[:len(stretch)]
        first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(stretch)) - 1 if len(stretch) else np.zeros(0, np.int64)
        return pa.table([pa.array(rows[stretch[first]]), pa.array(starts[stretch[first]] + inside[first]),
                         pa.array(starts[stretch[first]] + inside[last] + length)], ["row", "start", "end"])

    return docs.select("row", "doc_id", "text").mapInArrow(send, "shard int, " + ", ".join(f"{c} binary" for c in names[1:])).groupBy("shard") \
        .applyInArrow(find, "row long, start long, end long")


def row_key(doc_id: Column, text: Column) -> Column:
    """What rows are told apart by: equal ones share it."""
    return F.xxhash64(doc_id.cast("long"), F.coalesce(text.cast("string"), F.lit("")))


def cut_characters(text: Column, spans: Column) -> Column:
    """``text`` without the bytes of ``spans``; characters that a span cuts in half go too."""
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for own, gone in zip(texts.to_pylist(), ranges.to_pylist()):
            if gone:
                data = own.encode()
                edges = [0, *(x for s in gone for x in (s["start"], s["end"])), len(data)]
                own = "".join(data[a:b].decode(errors="ignore") for a, b in zip(edges[::2], edges[1::2]))
            out.append(own)
        return pa.array(out, pa.string())

    ship_library()
    return F.arrow_udf(cut, "string")(text, spans)


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Columns: doc_id, kept (the remaining UTF-8 bytes), n_bytes, n_removed,
    spans (start and end of each removed run) and row (see ``row_key``).  Strings are judged on
    the texts as given.  A null text counts as empty; rows that repeat a
    doc_id don't match each other, and equal ones lose the same bytes; rows
    without a doc_id count as last; further columns are ignored.
    """
    ship_library()
    last = (1 << 63) - 1
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .select(row_key(F.col("id"), F.col("text")).alias("row"), "id", F.coalesce("id", F.lit(last)).alias("doc_id"), "text")
    # written first, so that the stretches' shuffle files are gone when whole texts are shuffled
    spans = save_table(repeated_spans(rows, length), new_work_dir(docs.sparkSession, "repeated-strings")).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches):
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, merged = text.encode(), []
                for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                out.append((b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), len(data), merged))
            kept, sizes, merged = zip(*out) if out else ((), (), ())
            removed = [n - len(k) for k, n in zip(kept, sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), batch.column("row")],
                ["doc_id", "kept", "n_bytes", "n_removed", "spans", "row"])

    return rows.join(spans, "row", "left").select("id", "text", "spans", "row") \
        .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, row long")
