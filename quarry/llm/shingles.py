"""Join of documents whose word-shingle sets overlap, and their connected groups.

A T-occurrence search over inverted lists: a document of n shingles needs a
partner that holds at least T = ceil(similarity * n) of them, so the two
meet in the lists of its n - T + 1 rarest shingles, whatever the order among
equally rare ones.  Only these short lists are merged.  The long lists of
frequent shingles are not read.  Each set also has a parity sketch: bit k
tells whether an odd number of its shingles hash to k, so two sketches never
differ in more bits than the sets differ in shingles.  Pairs whose sketches
differ too much are left out within the join; the overlap of the others is
found by binary search of one sorted set in the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import WordHasher, as_rows, in_parts, mix, pack, pack_sorted, parcels, slices, text_bytes, unpack, unpack_sorted
from quarry.llm.components import connected_components
from quarry.session import new_work_dir, save_table, ship_library

#: Shingles in more documents than this are ranked by how many hold them ...
FREQUENT = 20
#: ... but at most so many, the most frequent ones; the others count as equally rare.
MOST_RANKED = 1 << 20
#: Bits that tell shingles apart where they are counted; a clash only changes the order of lists.
COUNTED_BITS = 40
#: Documents of a longer merged list are first linked to its first document alone.
LONG_LIST = 16
#: Columns of 64 bits that hold a set's parity sketch.
SKETCH = ("b0", "b1", "b2", "b3")
#: Bytes of text whose shingles are hashed together, so that a task's memory stays small.
HASHED_BYTES = 1 << 20
#: Bytes of text whose shingles are counted or listed together.
LISTED_BYTES = 1 << 23


def shingle_sets(hasher: WordHasher, texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, ascending; a text with fewer words is one shingle, without words none."""
    sets = []
    for first, last in slices(text_bytes(texts)[1], HASHED_BYTES):
        words, bounds = hasher(texts.slice(first, last - first))
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(width):
            rolled = mix(rolled + words[k:k + n])
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= width:
                sets.append(np.unique(rolled[a:b - width + 1]))
            else:
                whole = np.full(min(b - a, 1), b - a, np.uint64)
                for word in words[a:b]:
                    whole = mix(whole * np.uint64(31) + word)
                sets.append(whole)
    return sets


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a row of len(SKETCH) numbers; a bit is 1 where an odd number of shingles fall on it."""
    n_bits = 64 * len(SKETCH)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bit = (mix(np.concatenate([np.zeros(0, np.uint64), *sets])) % np.uint64(n_bits)).astype(np.int64)
    odd = np.bincount(owner * n_bits + bit, minlength=len(sets) * n_bits) % 2
    return np.packbits(odd.astype(bool).reshape(-1, n_bits), axis=1).view(np.int64).reshape(-1, len(SKETCH))


def may_link(one: str, other: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets (struct columns or aliases) allow a similarity of ``percent`` hundredths."""
    m, n = F.col(f"{one}.n"), F.col(f"{other}.n")
    differ = sum(F.bit_count(F.col(f"{one}.{b}").bitwiseXOR(F.col(f"{other}.{b}"))) for b in SKETCH)
    return (F.least(m, n) * 100 >= F.greatest(m, n) * percent) & (differ * (100 + percent) <= (m + n) * (100 - percent))


def frequent_shingles(docs: DataFrame, width: int, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles (their upper COUNTED_BITS, ascending) and how many documents hold each."""
    drop = np.uint64(64 - COUNTED_BITS)

    def count(batches):
        hasher = WordHasher()
        for batch in (part for whole in batches for part in in_parts(whole, LISTED_BYTES)):
            every = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(hasher, batch.column("text"), width)])
            keys, counts = np.unique(every >> drop, return_counts=True)
            yield as_rows([(k, pack_sorted(keys[at]), pack(counts[at].astype("<u4"))) for k, at in parcels(keys, n_shards)],
                          ["shard", "keys", "counts"], [pa.int32(), pa.binary(), pa.binary()])

    def add_up(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(b) for b in group.column("keys").to_pylist()])
        counts = np.concatenate([unpack(b, "<u4") for b in group.column("counts").to_pylist()]).astype(np.int64)
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        sums = np.add.reduceat(counts, starts) if len(starts) else counts
        often = sums > FREQUENT
        return pa.table([pa.array(keys[starts][often].view(np.int64)), pa.array(sums[often])], ["shingle", "n"])

    rows = docs.select("text").mapInArrow(count, "shard int, keys binary, counts binary") \
        .groupBy("shard").applyInArrow(add_up, "shingle long, n long") \
        .orderBy(F.desc("n"), "shingle").limit(MOST_RANKED).toArrow()
    keys, counts = rows.column("shingle").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def shared_lists(firsts: DataFrame, width: int, percent: int, n_shards: int) -> DataFrame:
    """Members (list, doc_id) of the inverted lists that two documents or more share with their rarest shingles."""
    keys, counts = frequent_shingles(firsts, width, n_shards)
    drop = np.uint64(64 - COUNTED_BITS)

    def post(batches):
        hasher = WordHasher()
        for batch in (part for whole in batches for part in in_parts(whole, LISTED_BYTES)):
            sets, ids = shingle_sets(hasher, batch.column("text"), width), batch.column("doc_id").to_numpy()
            posted = []
            for own in sets:
                at = np.minimum(np.searchsorted(keys, own >> drop), max(len(keys) - 1, 0))
                rank = np.where(keys[at] == own >> drop, counts[at], 0) if len(keys) else np.zeros(len(own), np.int64)
                needed = -(-percent * len(own) // 100)
                posted.append(own[np.argsort(rank, kind="stable")[:len(own) - needed + 1]] if len(own) else own)
            lengths = np.array([len(p) for p in posted], np.int64)
            every = np.concatenate([np.zeros(0, np.uint64), *posted])
            order = np.argsort(every)
            every, doc = every[order], np.repeat(ids, lengths)[order]
            yield as_rows([(k, pack_sorted(every[at]), pack(doc[at])) for k, at in parcels(every, n_shards)],
                          ["shard", "shingles", "docs"], [pa.int32(), pa.binary(), pa.binary()])

    def merge(group: pa.Table) -> pa.Table:
        shingles = np.concatenate([unpack_sorted(b) for b in group.column("shingles").to_pylist()])
        doc = np.concatenate([unpack(b, "<i8") for b in group.column("docs").to_pylist()])
        order = np.argsort(shingles)
        shingles, doc = shingles[order], doc[order]
        same = shingles[1:] == shingles[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        return pa.table([pa.array(shingles[shared].view(np.int64)), pa.array(doc[shared])], ["list", "doc_id"])

    return firsts.select("doc_id", "text").mapInArrow(post, "shard int, shingles binary, docs binary") \
        .groupBy("shard").applyInArrow(merge, "list long, doc_id long")


def close_set(hashes: np.ndarray) -> bytes:
    """The upper five bytes of each hash of an ascending set; enough to tell the shingles of two documents apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def open_set(data: pa.Buffer) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8")[:, 0]


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets overlap enough, by binary search of one set in the other."""
    def probe(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = open_set(x.as_buffer()), open_set(y.as_buffer())
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b").join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b") \
        .select("a", "b", "x", "y").mapInArrow(probe, "a long, b long")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    One row for each document: doc_id, n_shingles (distinct shingles of
    ``width`` lower-cased words) and component_id, the smallest doc_id that
    it reaches by links, itself included.  Null, empty and blank texts have
    no shingles and stay alone; rows that repeat a doc_id each get a row and
    share the group; further columns are ignored.

    Documents with equal sets are one candidate.  Pairs of a long inverted
    list are only compared where links to its first document leave them in
    different groups.
    """
    spark = docs.sparkSession
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "shingles")
    ship_library()

    def sizes(batches):
        hasher = WordHasher()
        for batch in (part for whole in batches for part in in_parts(whole)):
            sets = shingle_sets(hasher, batch.column("text"), width)
            of = lambda salt: pa.array([int(mix(s + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), of(1), of(2), *map(pa.array, parity_sketches(sets).T.copy())],
                ["doc_id", "n_shingles", "k1", "k2", *SKETCH])

    def as_sets(batches):
        hasher = WordHasher()
        for batch in (part for whole in batches for part in in_parts(whole)):
            sets = shingle_sets(hasher, batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(close_set, sets), pa.binary())], ["doc_id", "shingles"])

    def saved(df: DataFrame, name: str) -> DataFrame:
        return save_table(df, f"{path}/{name}")

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sized = saved(plain.mapInArrow(sizes, "doc_id long, n_shingles long, k1 long, k2 long, " + ", ".join(f"{b} long" for b in SKETCH)), "sizes")
    # written, so that Spark can split a large group of copies where it is joined
    classes = saved(sized.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "k1", "k2")
                    .agg(F.min("doc_id").alias("first"), *(F.first(b).alias(b) for b in SKETCH)), "classes")
    members = saved(shared_lists(plain.where("doc_id is not null"), width, percent, n_shards)
                    .join(classes.select(F.col("first").alias("doc_id"), F.col("n_shingles").alias("n"), *SKETCH), "doc_id"), "lists")

    def check(pairs: DataFrame, step: int) -> DataFrame:
        """The links among ``pairs``; only documents of a pair have their sets built."""
        pairs = saved(pairs, f"pairs-{step}")
        # written, so that its size is known before the texts are joined with it
        wanted = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), f"wanted-{step}")
        sets = plain.join(wanted, "doc_id", "left_semi").mapInArrow(as_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"])
        return saved(linked(pairs, sets, percent), f"links-{step}")

    # short lists give all their pairs; long ones link each document to the first alone
    lists = members.groupBy("list").agg(F.count("*").alias("length"), F.min(F.struct("doc_id", "n", *SKETCH)).alias("head")).where("length > 1")
    short, long = (lists.where(F.col("length") <= LONG_LIST).select("list"), lists.where(F.col("length") > LONG_LIST))
    ends = F.col("o.doc_id").alias("a"), F.col("p.doc_id").alias("b")
    close = members.join(short, "list").alias("o").join(members.alias("p"), "list") \
        .where(F.col("o.doc_id") < F.col("p.doc_id")).where(may_link("o", "p", percent)).select(*ends)
    stars = members.alias("p").join(long.select("list", F.col("head").alias("o")), "list") \
        .where(F.col("o.doc_id") < F.col("p.doc_id")).where(may_link("o", "p", percent)).select(*ends)
    links = check(close.union(stars).distinct(), 0)
    groups = saved(connected_components(links), "groups-0")

    # members of a long list that are still in different groups meet after all
    grouped = members.join(long.select("list"), "list").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("group", F.coalesce("component", "doc_id")).drop("component")
    mixed = grouped.groupBy("list").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("list")
    rest = saved(grouped.join(mixed, "list"), "mixed")
    more = rest.alias("o").join(rest.alias("p"), "list").where("o.doc_id < p.doc_id and o.group <> p.group") \
        .where(may_link("o", "p", percent)).select(*ends).distinct()
    groups = saved(connected_components(links.union(check(more, 1))), "groups-1")

    found = classes.join(groups, F.col("first") == F.col("node"), "left") \
        .select("n_shingles", "k1", "k2", F.coalesce("component", "first").alias("found"))
    return sized.select("doc_id", "n_shingles", "k1", "k2").join(found, ["n_shingles", "k1", "k2"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
