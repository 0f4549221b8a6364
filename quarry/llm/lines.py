"""Removal of lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their lower-cased words.  Equal lines are one node.
For the others, few edits leave most pairs of neighbouring words as they
are: with k edits at most 2k of a line's pairs are lost, so two near lines
have one in common among the 2k + 1 pairs that come first in any fixed order.
Each line is listed under those, the rarest first, and lines of a list are
compared.  A link counts only once the edit distance confirms it, and one
occurrence of each connected group is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import BASE, WordHasher, as_rows, mix, pack, pack_sorted, parcels, powers, slices, unpack, unpack_sorted
from quarry.llm.components import connected_components
from quarry.session import new_work_dir, save_table, ship_library

#: Pairs of words are ranked by how often all documents have them, counted in 2**CELL_BITS cells that
#: rare pairs share, and added up in so many parts.
CELL_BITS, CELL_PARTS = 20, 16
#: Each line of a list is compared with its first one and so many before it; members of longer lists meet later.
WINDOW = 7
#: Members of a long list that are compared with all others in one piece.
PART = 1024


def line_keys(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line's sequence of words."""
    up, down = powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) * down[bounds[:-1]])


def split_lines(hasher: WordHasher, texts: pa.Array, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each line with ``least_words`` words or more its text's position and its number there; all words and their offsets."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words, bounds = hasher(lists.flatten())
    text, keep = np.repeat(np.arange(len(counts)), counts), np.diff(bounds) >= least_words
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = np.repeat(keep, np.diff(bounds))
    return text[keep], number[keep], words[inside], np.concatenate([[0], np.cumsum(np.diff(bounds)[keep])])


def text_mark(text: Column) -> Column:
    """A text's hash in the upper half of a long: with a line's number below it, rows that share a doc_id stay apart."""
    return F.shiftleft(F.xxhash64(text.cast("string")).bitwiseAND(F.lit(0x7FFFFFFF)), 32)


def hash_lines(docs: DataFrame, least_words: int) -> DataFrame:
    """Every line with at least ``least_words`` words: doc_id, place (the text's mark plus the line's number) and key."""
    def split(batches):
        hasher = WordHasher()
        for batch in batches:
            text, number, words, bounds = split_lines(hasher, batch.column("text"), least_words)
            place = batch.column("mark").to_numpy()[text] + number
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), pa.array(place),
                                              pa.array(line_keys(words, bounds).view(np.int64))], ["doc_id", "line", "key"])

    return docs.select("doc_id", "text", text_mark(F.col("text")).alias("mark")).mapInArrow(split, "doc_id long, line long, key long")


def most_edits(n: np.ndarray, similarity: float) -> np.ndarray:
    """How many edits a line of n words can be away from a near one, which may be longer."""
    return np.floor((1 - similarity) * np.floor(n / similarity + 0.001)).astype(np.int64)


def neighbours(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every ``width`` (1 or 2) neighbouring words of a line, and the line's position."""
    line = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.arange(len(words)) + width <= bounds[line + 1])
    return mix(words[at] * np.uint64(3) + words[at + width - 1]), line[at]


def neighbour_counts(docs: DataFrame, width: int, least_words: int) -> np.ndarray:
    """How often all documents have the neighbouring words of each cell, a range of their hashes; at most 65,535."""
    def count(batches):
        hasher, total = WordHasher(), np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            _, _, words, bounds = split_lines(hasher, batch.column("text"), least_words)
            total += np.bincount((neighbours(words, bounds, width)[0] >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(total))
        total = np.minimum(total, 0xFFFF).astype("<u2").reshape(CELL_PARTS, -1)
        yield as_rows([(k, pack(part)) for k, part in enumerate(total)], ["part", "counts"], [pa.int32(), pa.binary()])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros((1 << CELL_BITS) // CELL_PARTS, np.int64)
        for counts in group.column("counts"):
            total += unpack(counts.as_py(), "<u2")
        return pa.table([group.column("part")[:1], pa.array([pack(np.minimum(total, 0xFFFF).astype("<u2"))], pa.binary())], ["part", "counts"])

    rows = docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part") \
        .applyInArrow(add, "part int, counts binary").collect()  # 2 MB in all, whatever the input
    return np.concatenate([np.zeros(0, "<u2"), *(unpack(row.counts, "<u2") for row in sorted(rows, key=lambda row: row.part))])


def list_names(words: np.ndarray, bounds: np.ndarray, width: int, similarity: float,
               counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists that each line belongs to, and the line's position: two near lines have a list in common."""
    found, line = neighbours(words, bounds, width)
    rank = counts[(found >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64)
    value = rank << np.uint64(48) | found & np.uint64((1 << 48) - 1)
    order = np.lexsort((value, line))
    value, line, place = value[order], line[order], np.arange(len(order))
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (line[1:] != line[:-1])])[:len(order)]
    again = place - np.maximum.accumulate(np.where(new, place, 0))  # a repeated pair counts as another one
    first = np.searchsorted(line, np.arange(len(bounds) - 1))
    keep = place - first[line] <= width * most_edits(np.diff(bounds), similarity)[line]
    return mix(value[keep] + again[keep].astype(np.uint64) * np.uint64(BASE)), line[keep]


def parities(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each line (none empty) 64 bits; one is set where an odd number of words fall on it, so an edit turns two at most."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (mix(words) & np.uint64(63)), bounds[:-1]) if len(words) else np.zeros(0, np.uint64)


def near_lines(docs: DataFrame, least_words: int, similarity: float) -> DataFrame:
    """Lines that share a list, as pairs of keys (a, b), and the members of long lists (list, a, bits, n), b being null.

    Pairs whose lengths or parities rule out a near copy are left out.
    """
    n_shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = 2 if similarity >= 0.8 else 1  # with more edits no pair of words need be left
    counts = neighbour_counts(docs, width, least_words)

    def send(batches):
        hasher = WordHasher()
        for batch in batches:
            _, _, every, offsets = split_lines(hasher, batch.column("text"), max(least_words, 1))
            for first, last in slices(offsets, 1 << 20):
                words, bounds = every[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
                keys, at = np.unique(line_keys(words, bounds), return_index=True)
                sizes, bits = np.diff(bounds), parities(words, bounds)
                once = np.zeros(len(sizes), bool)
                once[at] = most_edits(sizes[at], similarity) > 0
                lists, line = list_names(words[np.repeat(once, sizes)], np.concatenate([[0], np.cumsum(sizes[once])]), width, similarity, counts)
                order = np.argsort(lists)
                lists, line = lists[order], np.flatnonzero(once)[line[order]]
                key = line_keys(words, bounds)[line]
                yield as_rows([(k, pack_sorted(lists[at]), key[at].tobytes(), bits[line[at]].tobytes(), pack(sizes[line[at]].astype("<u4")))
                               for k, at in parcels(lists, n_shards)],
                              ["shard", "lists", "keys", "bits", "sizes"], [pa.int32(), *[pa.binary()] * 4])

    def link(group: pa.Table) -> pa.Table:
        lists = np.concatenate([unpack_sorted(b) for b in group.column("lists").to_pylist()])
        keys, bits = (np.frombuffer(b"".join(group.column(c).to_pylist()), np.uint64) for c in ("keys", "bits"))
        sizes = np.concatenate([unpack(b, "<u4") for b in group.column("sizes").to_pylist()]).astype(np.int64)
        order = np.lexsort((keys, lists))
        order = order[np.concatenate([[True], (lists[order][1:] != lists[order][:-1]) | (keys[order][1:] != keys[order][:-1])])]
        lists, keys, bits, sizes = lists[order], keys[order], bits[order], sizes[order]
        place = np.arange(len(lists))
        head = np.maximum.accumulate(np.where(np.concatenate([[True], lists[1:] != lists[:-1]]), place, 0))
        found = []
        for other in [head, *(place - back for back in range(1, WINDOW + 1))]:
            b = np.flatnonzero((other >= head) & (other < place))
            a = other[b]
            most = np.floor((1 - similarity) * np.maximum(sizes[a], sizes[b]))
            near = (np.abs(sizes[a] - sizes[b]) <= most) & (np.bitwise_count(bits[a] ^ bits[b]) <= 2 * most)
            found.append(np.stack([keys[a[near]], keys[b[near]]], axis=1).view(np.int64))
        pairs = np.unique(np.concatenate(found), axis=0)
        long = np.bincount(head, minlength=len(head))[head] > WINDOW + 2
        members = pa.table({"list": lists[long].view(np.int64), "a": keys[long].view(np.int64), "b": pa.nulls(int(long.sum()), pa.int64()),
                            "bits": bits[long].view(np.int64), "n": sizes[long]})
        blank = pa.nulls(len(pairs), pa.int64())
        return pa.concat_tables([members, pa.table({"list": blank, "a": pairs[:, 0], "b": pairs[:, 1], "bits": blank, "n": blank})])

    return docs.select("text").mapInArrow(send, "shard int, lists binary, keys binary, bits binary, sizes binary") \
        .groupBy("shard").applyInArrow(link, "list long, a long, b long, bits long, n long")


def as_characters(texts: DataFrame) -> DataFrame:
    """Lines (key, line) with a character for each word, so that an edit distance counts whole words."""
    def encode(batches):
        hasher = WordHasher()
        for batch in batches:
            words, bounds = hasher(batch.column("line"))
            codes = (np.uint64(0x10000) + words % np.uint64(0xF0000)).astype("<u4")
            found = [codes[a:b].tobytes().decode("utf-32-le") for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.string())], ["key", "words"])

    return texts.select("key", "line").mapInArrow(encode, "key long, words string")


def repeated_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.85) -> DataFrame:
    """Lines to remove: (doc_id, mark, lines), the numbers (from 0) of those whose group occurs earlier.

    Earlier means in a document with a smaller id or higher up in the same
    one; texts that share an id follow each other by their marks.  Lines are near copies when the edit distance of their words is at
    most ``1 - similarity`` of the longer one's number of words; lines under
    ``least_words`` words only repeat exactly.  Blank lines never do.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "lines")

    def saved(df: DataFrame, name: str) -> DataFrame:
        return save_table(df, f"{path}/{name}")

    lines = saved(hash_lines(docs, 1), "lines")
    # a very common line is one row from here on
    distinct = saved(lines.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.count("*").alias("n")), "distinct")

    near = saved(near_lines(docs, least_words, similarity), "near")
    # read once for both comparisons, as whole documents travel for it
    asked = near.select(F.col("a").alias("key")).union(near.select("b").where("b is not null")).distinct()
    places = distinct.join(asked, "key").groupBy("at.doc_id").agg(F.collect_list(F.struct("at.line", "key")).alias("asked"))
    texts = docs.select("doc_id", "text", text_mark(F.col("text")).alias("mark")).join(places, "doc_id") \
        .select(F.split("text", "\n").alias("all"), "mark", F.explode("asked").alias("one")) \
        .where(F.shiftright("one.line", 32) == F.shiftright("mark", 32)) \
        .select("one.key", F.get("all", (F.col("one.line") - F.col("mark")).cast("int")).alias("line")).dropDuplicates(["key"])
    texts = saved(as_characters(texts), "words")

    def check(pairs: DataFrame, step: int) -> DataFrame:
        """The links among ``pairs``."""
        most = F.floor((1 - similarity) * F.greatest(F.length("x"), F.length("y"))).cast("int")
        within = F.expr("levenshtein(x, y, most)").between(0, F.col("most"))  # -1 beyond ``most``
        compared = pairs.join(texts.select(F.col("key").alias("a"), F.col("words").alias("x")), "a") \
            .join(texts.select(F.col("key").alias("b"), F.col("words").alias("y")), "b")
        return saved(compared.withColumn("most", most)
                     .where(F.abs(F.length("x") - F.length("y")) <= F.col("most")).where(within).select("a", "b"), f"links-{step}")

    links = check(saved(near.where("b is not null").select("a", "b").distinct(), "pairs"), 0)
    groups = saved(connected_components(links).withColumnRenamed("node", "key"), "groups")

    # members of a long list that are still in different groups meet after all
    members = near.where("b is null").select("list", F.col("a").alias("key"), "bits", "n").join(groups, "key", "left") \
        .select("list", "key", "bits", "n", F.coalesce("component", "key").alias("group"))
    mixed = members.groupBy("list").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.ceil(F.count("*") / PART).alias("parts")) \
        .where("x <> y").select("list", "parts")
    rest = saved(members.join(mixed, "list"), "rest")
    # each part of a list meets the whole list, in a group of its own that Spark can put anywhere
    parts = rest.withColumn("part", F.pmod(F.xxhash64("key"), "parts")).alias("o")
    whole = rest.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("p")
    edits = F.floor((1 - similarity) * F.greatest("o.n", "p.n"))
    more = saved(parts.join(whole, ["list", "part"]).where("o.key < p.key and o.group <> p.group") \
        .where((F.abs(F.col("o.n") - F.col("p.n")) <= edits) & (F.bit_count(F.col("o.bits").bitwiseXOR(F.col("p.bits"))) <= 2 * edits)) \
        .select(F.col("o.key").alias("a"), F.col("p.key").alias("b")).distinct(), "more")
    groups = connected_components(links.union(check(more, 1))).withColumnRenamed("node", "key")
    repeated = saved(distinct.select("key", "at", "n").join(groups, "key", "left").where("n > 1 or component is not null")
                     .select("key", "at", F.coalesce("component", "key").alias("group")), "repeated")
    # written, so that Spark can split a large group where it is joined
    first = saved(repeated.groupBy("group").agg(F.min("at").alias("kept")), "first")
    decided = saved(repeated.join(first, "group").select("key", "kept"), "decided")
    return lines.select("doc_id", "line", "key").join(decided, "key").where(F.struct("doc_id", "line") != F.col("kept")) \
        .groupBy("doc_id", F.shiftleft(F.shiftright("line", 32), 32).alias("mark")) \
        .agg(F.array_sort(F.collect_list(F.col("line").bitwiseAND(F.lit(0xFFFFFFFF)))).alias("lines"))


def remove_repeated_lines(docs: DataFrame, least_words: int = 5, similarity: float = 0.85) -> DataFrame:
    """``docs`` with each group of equal or nearly equal lines left in one place only.

    All columns and rows stay; ``text`` loses the repeated lines with their
    line ends, and a last column ``lines_removed`` counts them.  Lines under
    ``least_words`` words are removed only where they equal an earlier one,
    and blank lines always stay.  Null and empty texts stay as they are, as
    do rows without a doc_id.  Rows with one doc_id and equal texts count as
    one document, each losing the same lines; those with different texts
    count as documents of their own.
    """
    ship_library()
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    gone = repeated_lines(plain, least_words, similarity).toDF("__id", "__mark", "__lines")
    kept = F.array_join(F.filter(F.transform(F.split("text", "\n"), lambda line, k: F.when(~F.array_contains("__lines", k.cast("long")), line)),
                                 lambda line: line.isNotNull()), "\n")
    return docs.join(gone, (docs["doc_id"] == gone["__id"]) & (text_mark(docs["text"]) == gone["__mark"]), "left") \
        .withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(kept)) \
        .withColumn("lines_removed", F.coalesce(F.size("__lines"), F.lit(0)).cast("long")).drop("__id", "__mark", "__lines")
