"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, taken modulo two primes, give the hash
of any span in constant time.  They answer whether two spans are equal, find
by binary search how far two texts agree, and hash every window of a text at
once; a fingerprint keeps the smallest window hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_library

#: Two primes below 2**31, so that products of residues fit 64 bits, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


def power_table(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 ... base**(n - 1) modulo prime, by doubling."""
    table = np.ones(max(n, 1), np.int64)
    done = 1
    while done < n:
        more = min(done, n - done)
        table[done:done + more] = table[:more] * pow(base, done, prime) % prime
        done += more
    return table


class PrefixHasher:
    """Prefix arrays of texts; the power tables grow with the longest text seen."""

    def __init__(self):
        self.up = [np.ones(1, np.int64)] * 2
        self.down = [np.ones(1, np.int64)] * 2

    def prefixes(self, points: np.ndarray) -> list[np.ndarray]:
        """For each prime, the hash of every prefix: sum of (point + 1) * base**position."""
        if len(self.up[0]) < len(points) + 1:
            n = max(2 * len(self.up[0]), len(points) + 1)
            self.up = [power_table(b, p, n) for b, p in zip(BASES, PRIMES)]
            self.down = [power_table(pow(b, -1, p), p, n) for b, p in zip(BASES, PRIMES)]
        sums = []
        for up, prime in zip(self.up, PRIMES):
            own = np.zeros(len(points) + 1, np.int64)
            np.cumsum((points + 1) * up[:len(points)] % prime, out=own[1:])
            sums.append(own % prime)
        return sums

    def span(self, sums: list[np.ndarray], start: int | np.ndarray, end: int | np.ndarray) -> np.ndarray:
        """Hash of text[start:end], equal for equal spans anywhere; the two residues side by side."""
        a, b = ((own[end] - own[start]) % p * down[start] % p for own, p, down in zip(sums, PRIMES, self.down))
        return a << 31 | b

    def common_extension(self, a: list[np.ndarray], b: list[np.ndarray], i: int = 0, j: int = 0) -> int:
        """How many characters text a from i and text b from j have in common, by binary search."""
        low, high = 0, min(len(a[0]) - 1 - i, len(b[0]) - 1 - j)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(a, i, i + middle) == self.span(b, j, j + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self, text: str, window: int = 24, keep: int = 64) -> str:
        """Length, whole hash and the ``keep`` smallest distinct window hashes, in hexadecimal.

        A text shorter than a window is one window; an empty text has none.
        """
        points = code_points(text)
        sums, n = self.prefixes(points), len(points)
        width = min(window, n)
        starts = np.arange(n - width + 1 if n else 0)
        # an odd factor and a shift spread the hashes of similar windows
        own = self.span(sums, starts, starts + width).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        own ^= own >> np.uint64(29)
        share = 4 * keep
        while True:
            least = own if share >= len(own) else own[own <= np.uint64(int((share / len(own)) * ((1 << 64) - 1)))]
            found = np.unique(least)
            if len(found) >= keep or share >= len(own):
                return f"{n:x}:{int(self.span(sums, 0, n)):016x}:" + found[:keep].astype(">u8").tobytes().hex()
            share *= 4


def likeness(a: Column, b: Column, keep: int = 64) -> Column:
    """Estimated share of the two texts that they have in common, 0 to 1; 1 for equal texts.

    The smallest hashes of both together are a sample of all windows.  With
    j the part of it that both texts hold, the share is 2j / (1 + j).
    """
    hashes = lambda f: F.regexp_extract_all(F.element_at(F.split(f, ":"), 3), F.lit("(.{16})"))
    both = F.slice(F.array_sort(F.array_union(hashes(a), hashes(b))), 1, keep)
    common = F.size(F.array_intersect(both, F.array_intersect(hashes(a), hashes(b))))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.try_divide(2 * common, F.size(both) + common), F.lit(0.0)))


def with_next(docs: DataFrame) -> DataFrame:
    """Rows grouped for ``over_neighbours``: each task's documents in id order, and the one after them.

    The ids alone are cut into ranges first; each range then gets its own
    rows and a copy of the first document of the next range (the last range:
    of the whole table), so that texts are shuffled once.
    """
    spark = docs.sparkSession
    own_id = F.col("doc_id").cast("long")
    rows = docs.select(own_id.alias("id"), F.coalesce(own_id, F.lit((1 << 63) - 1)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.stat.approxQuantile("id", [k / parts for k in range(1, parts)], 0.1 / parts)
    cuts = sorted({int(c) for c in cuts})
    bucket = lambda c: F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= c)) if cuts else F.lit(0)
    firsts = rows.groupBy(bucket(F.col("doc_id")).alias("bucket")).agg(F.min("doc_id").alias("first")).orderBy("bucket").collect()
    before = {row.first: firsts[k - 1].bucket for k, row in enumerate(firsts)}
    copies = spark.createDataFrame(list(before.items()) or [(None, None)], "doc_id long, bucket int")
    own = rows.select(bucket(F.col("doc_id")).alias("bucket"), F.lit(False).alias("copy"), "doc_id", "id", "text")
    following = rows.join(F.broadcast(copies), "doc_id").select("bucket", F.lit(True), "doc_id", "id", "text")
    return own.union(following).repartition(parts, "bucket").sortWithinPartitions("bucket", "copy", "doc_id", "text").drop("doc_id")


def fingerprint_edits(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprints of every text and of ``edit(text, text of the next document)``.

    The next document is the one with the next higher doc_id, after the last
    the first.  Columns: doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, next_fingerprint.  A null text counts as empty;
    repeated ids follow each other by their text; rows without an id come
    last; an empty table gives no rows; further columns are ignored.
    """
    def over_neighbours(batches):
        hasher, held = PrefixHasher(), None
        for batch in batches:
            out = []
            for bucket, copy, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = hasher.fingerprint(text)
                if held and held[0] == bucket and not held[1]:
                    edited = edit(held[3], text)
                    out.append((held[2], len(held[3]), edited, held[4], hasher.fingerprint(edited), own))
                held = (bucket, copy, doc_id, text, own)
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 4]
    ship_library()
    return with_next(docs).mapInArrow(over_neighbours, "doc_id long, n_chars long, edited string, fingerprint string, "
                                                       "edited_fingerprint string, next_fingerprint string")
