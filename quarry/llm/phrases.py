"""Phrases whose words occur together more often than apart, by language.

Occurrences of all phrases are counted first: each task merges its own and
sends them, as sorted and packed strings, to shards that add them up.  The
counts that can matter are kept as a table.  It is then read in two orders,
by the beginnings and by the ends of phrases, and merge-joined in step with
the counts of those parts.  The same two streams give the counts of all
longer phrases that extend a shorter one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.arrays import as_rows, cut_words, mix, pack, pack_strings, slices, text_bytes, unpack, unpack_strings
from quarry.session import new_work_dir, ship_library

BLANKS = b" \t"
#: Characters that end a piece of text; no phrase reaches beyond one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Bytes of text whose phrases are merged before they travel, and of text for each shard that counts them.
SLICE_BYTES, SHARD_BYTES = 1 << 22, 1 << 22
#: Groups in which the best phrases of a language are found before they are ranked together.
SPREAD = 256
#: Counts of up to 15 digits give products that only decimals hold.
EXACT_SCORE = """(1000000BD * (cast(a AS decimal(15, 0)) * cast(a AS decimal(15, 0))))
                 div (cast(l AS decimal(15, 0)) * cast(r AS decimal(15, 0)))"""


def phrases_of(texts: pa.Array, languages: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct phrases of up to ``longest`` words, each with a tab and its language; their counts and 64-bit hashes.

    Those of one length are sorted.  An empty phrase counts all words of a language.
    """
    words, bounds, starts = cut_words(texts, BLANKS + BREAKS)
    data, offsets = text_bytes(texts)
    is_break = np.zeros(256, bool)
    is_break[list(BREAKS)] = True
    piece = np.searchsorted(np.union1d(np.flatnonzero(is_break[data]), offsets[1:] - 0.5), starts[:-1])
    words, languages = words.dictionary_encode(), languages.dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    terms = words.dictionary.take(order)
    rank = np.empty(len(terms), np.int64)
    rank[order.to_numpy()] = np.arange(len(terms))
    word = rank[words.indices.to_numpy()]
    language = np.repeat(languages.indices.to_numpy(), np.diff(bounds)).astype(np.int64)
    hash_of = mix(np.fromiter((zlib.crc32(t) for t in terms.cast(pa.large_binary()).to_pylist()), np.uint64, len(terms)) + np.uint64(1))

    named_by = languages.dictionary.cast(pa.large_string())
    joined = lambda parts, between: pc.binary_join_element_wise(*parts, pa.scalar(between, pa.large_string()))
    total = np.bincount(language, minlength=len(named_by))
    named = [joined([pa.array([""] * len(named_by), pa.large_string()), named_by], "\t")]
    counts, hashes = [total], [np.zeros(len(total), np.uint64)]
    at, group, hashed = np.arange(len(word)), language, np.zeros(len(word), np.uint64)
    for length in range(1, longest + 1):
        if length > 1:
            inside = at + length - 1 < len(word)
            inside[inside] = piece[at[inside]] == piece[at[inside] + length - 1]
            at, group, hashed = at[inside], group[inside], hashed[inside]
        last = word[at + length - 1]
        keys, first, group, n = np.unique(group * len(terms) + last, return_index=True, return_inverse=True, return_counts=True)
        hashed = mix(hashed * np.uint64(3) + hash_of[last])
        phrases = joined([terms.take(pa.array(word[at[first] + k])) for k in range(length)], " ")
        named.append(joined([phrases, named_by.take(pa.array(language[at[first]]))], "\t"))
        counts.append(n)
        hashes.append(hashed[first])
    return pa.concat_arrays(named), np.concatenate(counts), np.concatenate(hashes)


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """(lang, phrase, n_words, n) for all phrases of up to ``longest`` words that occur ``least`` times or more.

    The row without words counts all words of its language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SHARD_BYTES)
    names, types = ["shard", "phrases", "counts"], [pa.int32(), pa.binary(), pa.binary()]

    def count(batches):
        for batch in batches:
            for first, last in slices(text_bytes(batch.column(0))[1], SLICE_BYTES):
                part = batch.slice(first, last - first)
                phrases, counts, hashes = phrases_of(part.column(0), part.column(1), longest)
                shard = (hashes % np.uint64(n_shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                phrases, counts = phrases.take(pa.array(order)), counts[order].astype("<u8")
                ends = np.searchsorted(shard[order], np.arange(n_shards + 1))
                for k in np.flatnonzero(np.diff(ends)).tolist():
                    own = slice(ends[k], ends[k + 1])
                    yield as_rows([(k, pack_strings(phrases[own]), pack(counts[own]))], names, types)

    def add_up(group: pa.Table) -> pa.Table:
        phrases = pa.concat_arrays([unpack_strings(b) for b in group.column("phrases").to_pylist()]).dictionary_encode()
        counts, totals = np.concatenate([unpack(b, "<i8") for b in group.column("counts").to_pylist()]), np.zeros(len(phrases.dictionary), np.int64)
        np.add.at(totals, phrases.indices.to_numpy(), counts)
        kept = pa.array(np.flatnonzero(totals >= least))
        return pa.table([phrases.dictionary.take(kept).cast(pa.string()), pa.array(totals).take(kept)], ["named", "n"])

    ship_library()
    counted = docs.select("text", "lang").mapInArrow(count, "shard int, phrases binary, counts binary") \
        .groupBy("shard").applyInArrow(add_up, "named string, n long")
    phrase = F.substring_index("named", "\t", 1)
    return counted.select(F.expr("substr(named, instr(named, '\t') + 1)").alias("lang"), phrase.alias("phrase"),
                          F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " "))).alias("n_words"), "n")


def score_phrases(counts: DataFrame, share: int) -> DataFrame:
    """(lang, phrase, a, l, r, score) of the phrases of two words or more in a table that ``count_phrases`` gave.

    A phrase is left out if one that is longer by a word holds it and occurs
    ``share`` % as often; any still longer one would be less frequent.
    """
    phrases = counts.where("n_words > 1").withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "lang", "phrase", "n_words", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - n_words)").alias("rest"))
    part = lambda name, n: counts.where("n_words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n)).hint("merge")
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .withColumn("score", F.expr(EXACT_SCORE))
              .groupBy("lang", "phrase").agg(F.min("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (cuts.where("n_words > 2 AND k = n_words - 1").select("lang", F.col("first").alias("phrase"), "a")
              .union(cuts.where("n_words > 2 AND k = 1").select("lang", "rest", "a"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    return scored.join(longer.hint("merge"), ["lang", "phrase"], "left") \
        .where(F.expr(f"longer IS NULL OR 100 * longer < {share} * a")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def top_phrases(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words belong together most.

    Words are what blanks, tabs and the marks ``.,;:!?`` and line ends
    leave, A-Z read as a-z; phrases have 2 to ``longest`` words, cross no
    mark and occur ``least`` times or more.  For each cut into two parts
    that occur l and r times the score is floor(1,000,000 a a / (l r)) for a
    phrase that occurs a times; its lowest counts, at the earliest cut.

    Columns: lang, rank (from 1, by score, then a, then the phrase's bytes),
    phrase, a, l, r, n (all words of the language) and score.  Null texts
    are empty, a null language is ``und``; repeated rows count each for
    itself; further columns are ignored.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    count_phrases(texts, longest, least).write.parquet(path)
    counts = spark.read.schema("lang string, phrase string, n_words int, n long").parquet(path)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order)
    best = score_phrases(counts, share).withColumn("rank", F.row_number().over(group)).where(F.col("rank") <= most) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(counts.where("n_words = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
