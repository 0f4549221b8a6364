"""Language-model scores of documents from a bigram model with Katz backoff.

Words and pairs of words are counted over all training documents, and every
word is a context of its own.  Good-Turing discounts lower the counts up to
five, and each context's backoff weight hands the mass that this frees to
its unseen successors, so that every context's probabilities sum to one.

The counts lie in tables partitioned by a hash of the word or pair.  Texts
never travel: each batch of documents sends its words and pairs, as sorted
and packed arrays, to the partitions that hold their counts, and gets back
one sum for each document.  What concerns frequent words (at least one token
in 65,536, so at most as many words) would crowd single partitions: every
task knows their counts and weights, and their pairs are spread.  The pairs
of the 256 most frequent ones are looked up where the text lies.

A text's score is the sum of all its words' own scores and backoff weights,
as if no pair had occurred in training, and of a correction for each that has.
""" 

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import WordHasher, as_rows, in_parts, mix, pack, pack_repeated, pack_sorted, parcels, unpack, unpack_repeated, unpack_sorted
from quarry.session import new_work_dir, remove_table, save_table, ship_library

#: Every task knows the words from this share of all tokens.
FREQUENT = 2.0 ** -16
HEAD = 256
#: Shards of the tables at least, and documents scored at once at most, so that either fits a task's memory.
LEAST_SHARDS, MOST_DOCS = 64, 2000
#: Bytes of text whose words and pairs are counted together.
COUNTED_BYTES = 1 << 23
#: Highest count that is discounted.
LAST = 5
#: Stands for the end of a text among the word hashes.
END = np.uint64(1)
PAIRS, WORDS, OWN = 0, 1, 2

COUNT_SCHEMA = "shard int, keys binary, counts binary"
PAIR_SCHEMA = "shard int, first binary, second binary, counts binary, seconds binary"
SCORE_SCHEMA = "kind int, shard int, keys binary, counts binary, scores binary"


def gather(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, with their summed counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def discounts(of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors of counts 0 to LAST (0: unused); of_counts[r]: how many types occur r times.

    Where the counts of counts are too few or uneven for that, each count
    up to LAST loses one half.
    """
    r, n = np.arange(1, LAST + 1), of_counts.astype(float)
    common = (LAST + 1) * n[LAST + 1] / n[1] if n[1] else 1.0
    with np.errstate(divide="ignore", invalid="ignore"):
        factors = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
    if not np.all(np.isfinite(factors)) or np.any(factors <= 0) or np.any(factors > 1):
        factors = (r - 0.5) / r
    return np.concatenate([[1.0], factors])


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= LAST, factors[np.minimum(counts, LAST)], 1.0)


@dataclass
class Model:
    """What every task needs: totals, and the numbers of the frequent words."""

    tokens: int  # N
    types: int  # V
    words: np.ndarray  # frequent words' hashes, ascending
    counts: np.ndarray  # k + 1 stands for words[k]; 0, here and below, for all others
    word_factors: np.ndarray
    total: float  # what word counts are divided by
    unknown: float  # probability of all unseen words
    pair_factors: np.ndarray = None
    backoff: np.ndarray = None  # log10 weight of each frequent context's unseen successors
    scale: np.ndarray = None  # log10 factor of its seen ones, 0 unless every successor is seen
    head: np.ndarray = None  # pairs of the most frequent words, ascending
    head_scores: np.ndarray = None

    def places(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, hashes), max(len(self.words) - 1, 0))
        return np.where(self.words[at] == hashes, at + 1, 0) if len(self.words) else np.zeros(len(hashes), np.int64)

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words with these counts, whatever comes before."""
        return np.where(counts > 0, discounted(counts, self.word_factors) / self.total, self.unknown)

    def route(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """What decides a pair's shard: one of its words, or the whole pair where that word is frequent."""
        return np.where(self.places(words) > 0, pairs, words)


def weights(used: np.ndarray, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 backoff weight and scale of contexts whose seen successors have the mass ``used``, and ``reached`` alone."""
    full = 1 - reached < 1e-9  # no successor is left to back off to
    left = np.where(full, 1, np.maximum(1 - used, 1e-12))
    return np.log10(left / np.where(full, 1, 1 - reached)), np.where(full & (used > 0), -np.log10(np.where(used > 0, used, 1)), 0.0)


def tokens_of(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an END after each text, and the n + 1 offsets."""
    hashes, bounds = hasher(texts)
    n = np.arange(len(bounds))
    return np.insert(hashes, bounds[1:], END), bounds + n


def before(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The token before each one; a text's first follows an end."""
    out = np.roll(hashes, 1)
    out[bounds[:-1]] = END
    return out


def pairs_of(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each two words in their order."""
    return mix(first * np.uint64(3) + second)


def opened(blob: bytes, column: str) -> np.ndarray:
    """A packed column of a table of pairs, whose rows are ordered by first words, as these shrink most."""
    return {"first": unpack_sorted, "second": unpack_repeated}.get(column, lambda b: unpack(b, "<u8"))(blob)


def joined(group: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(opened(b, column) for b in group.column(column).to_pylist())])


def count_words(docs: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Count the words of all documents into a table with a row for each shard."""
    def count(batches):
        hasher = WordHasher()
        for batch in (part for whole in batches for part in in_parts(whole, COUNTED_BYTES)):
            keys, counts = np.unique(tokens_of(hasher, batch.column("text"))[0], return_counts=True)
            yield as_rows([(k, pack_sorted(keys[at]), pack(counts[at].astype("<u8"))) for k, at in parcels(keys, n_shards)], names, types)

    def add_up(group: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack_sorted(b) for b in group.column("keys").to_pylist()])
        keys, counts = gather(keys, joined(group, "counts"))
        return pa.Table.from_batches([as_rows([(group.column("shard")[0].as_py(), pack_sorted(keys), pack(counts))], names, types)])

    names, types = ["shard", "keys", "counts"], [pa.int32(), pa.binary(), pa.binary()]
    return save_table(docs.select("text").mapInArrow(count, COUNT_SCHEMA).groupBy("shard").applyInArrow(add_up, COUNT_SCHEMA), path)


def count_pairs(docs: DataFrame, words: DataFrame, model: Model, n_shards: int, path: str) -> DataFrame:
    """Count the pairs of all documents, by shards of their second word, whose own count is added (seconds)."""
    names, types = ["shard", "first", "second", "counts", "seconds"], [pa.int32(), *[pa.binary()] * 4]

    def count(batches):
        hasher = WordHasher()
        for batch in (part for whole in batches for part in in_parts(whole, COUNTED_BYTES)):
            second, bounds = tokens_of(hasher, batch.column("text"))
            first = before(second, bounds)
            pairs, at, counts = np.unique(pairs_of(first, second), return_index=True, return_counts=True)
            order = np.argsort(first[at])
            first, second, pairs, counts = first[at][order], second[at][order], pairs[order], counts[order]
            yield as_rows([(k, pack_sorted(first[at]), pack_repeated(second[at]), pack(counts[at].astype("<u8")), None)
                           for k, at in parcels(model.route(second, pairs), n_shards)], names, types)

    def add_up(group: pa.Table, table: pa.Table) -> pa.Table:
        if not len(group):
            return pa.Table.from_batches([as_rows([], names, types)])
        first, second, counts = (joined(group, c) for c in ("first", "second", "counts"))
        pairs = pairs_of(first, second)
        _, at = np.unique(pairs, return_index=True)
        order = np.argsort(first[at])
        first, second, counts = first[at][order], second[at][order], gather(pairs, counts)[1][order]
        place, own = model.places(second), np.zeros(len(second), np.uint64)
        own[place > 0] = model.counts[place[place > 0]]
        if len(table):
            keys, known = unpack_sorted(table.column("keys")[0].as_py()), joined(table, "counts")
            own[place == 0] = known[np.searchsorted(keys, second[place == 0])]
        return pa.Table.from_batches([as_rows([(group.column("shard")[0].as_py(), pack_sorted(first), pack_repeated(second), pack(counts), pack(own))], names, types)])

    return save_table(docs.select("text").mapInArrow(count, PAIR_SCHEMA).groupBy("shard").cogroup(words.groupBy("shard"))
                      .applyInArrow(add_up, PAIR_SCHEMA), path)


def of_counts(table: DataFrame) -> tuple[np.ndarray, int, int]:
    """How many keys occur 0 to LAST + 1 times, the sum of all counts, and the number of keys."""
    def tally(batches):
        for batch in batches:
            for blob in batch.column("counts").to_pylist():
                counts = unpack(blob, "<u8").astype(np.int64)
                low = np.bincount(np.minimum(counts, LAST + 2), minlength=LAST + 3)
                for r, n in [*enumerate(low[:LAST + 2]), (-1, counts.sum()), (-2, len(counts))]:
                    yield as_rows([(int(r), int(n))], ["r", "n"], [pa.int64(), pa.int64()])

    found = {row.r: row.n for row in table.select("counts").mapInArrow(tally, "r long, n long").groupBy("r").agg(F.sum("n").alias("n")).collect()}
    return np.array([found.get(r, 0) for r in range(LAST + 2)]), found.get(-1, 0), found.get(-2, 0)


def word_model(table: DataFrame) -> Model:
    """Totals and frequent words from the table of word counts."""
    low, tokens, types = of_counts(table)
    factors = discounts(low)
    freed = float(sum(low[r] * r * (1 - factors[r]) for r in range(1, LAST + 1)))
    total, unknown = (tokens, freed) if freed > 0 else (tokens + 1, 1)
    least = max(1, tokens * FREQUENT)

    def frequent(batches):
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist()):
                keys, counts = unpack_sorted(keys), unpack(counts, "<u8").astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[counts >= least].view(np.int64)), pa.array(counts[counts >= least])], ["word", "n"])

    rows = table.select("keys", "counts").mapInArrow(frequent, "word long, n long").toArrow()  # at most 1 / FREQUENT
    words, counts = gather(rows.column("word").to_numpy().view(np.uint64), rows.column("n").to_numpy())
    return Model(tokens, types, words, np.concatenate([[0], counts]), factors, float(total), unknown / total)


def add_backoff(model: Model, pairs: DataFrame) -> None:
    """Discounts of pairs and the weights of frequent contexts, from the table of pair counts."""
    model.pair_factors = discounts(of_counts(pairs)[0])
    n = len(model.counts)

    def sums(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                first, counts, seconds = (opened(batch.column(c)[row].as_py(), c) for c in ("first", "counts", "seconds"))
                place, counts = model.places(first), counts.astype(np.int64)
                seen, alone = (np.bincount(place, weights=w, minlength=n)
                               for w in (discounted(counts, model.pair_factors), model.alone(seconds.astype(np.int64))))
                own = np.flatnonzero(seen[1:]) + 1
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(seen[own]), pa.array(alone[own])], ["place", "seen", "alone"])

    rows = pairs.select("first", "counts", "seconds").mapInArrow(sums, "place long, seen double, alone double") \
        .groupBy("place").agg(F.sum("seen").alias("seen"), F.sum("alone").alias("alone")).toArrow()  # at most 1 / FREQUENT
    place, used, reached = rows.column("place").to_numpy(), np.zeros(n), np.zeros(n)
    used[place], reached[place] = rows.column("seen").to_numpy() / model.counts[place], rows.column("alone").to_numpy()
    model.backoff, model.scale = weights(used, reached)


def score_pairs(pairs: DataFrame, model: Model, n_shards: int, path: str) -> DataFrame:
    """By shards of the first word: each pair's correction, and the backoff weights of contexts that aren't frequent."""
    names, types = ["shard", "first", "second", "counts", "seconds"], [pa.int32(), *[pa.binary()] * 4]

    def send(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                own = [opened(batch.column(c)[row].as_py(), c) for c in names[1:]]
                yield as_rows([(k, pack_sorted(own[0][at]), pack_repeated(own[1][at]), *(pack(x[at]) for x in own[2:]))
                               for k, at in parcels(model.route(own[0], pairs_of(*own[:2])), n_shards)], names, types)

    def score(group: pa.Table) -> pa.Table:
        first, second, counts, seconds = (joined(group, c) for c in names[1:])
        counts, alone = counts.astype(np.int64), model.alone(seconds.astype(np.int64))
        seen, place = discounted(counts, model.pair_factors), model.places(first)
        contexts, at = np.unique(first, return_inverse=True)
        total, used, reached = (np.bincount(at, weights=w) for w in (counts, seen, alone))
        backoff, scale = weights(used / total, reached)  # a context's pairs are all here unless it is frequent
        often = place > 0
        total, backoff_of, scale = (np.where(often, known[place], own[at]) for known, own in
                                    ((model.counts, total), (model.backoff, backoff), (model.scale, scale)))
        scores = np.log10(seen / total) + scale - backoff_of - np.log10(alone)
        keys, rare = pairs_of(first, second), model.places(contexts) == 0
        order, shard = np.argsort(keys), group.column("shard")[0].as_py()
        return pa.Table.from_batches([as_rows(
            [(PAIRS, shard, pack_sorted(keys[order]), None, scores[order].tobytes()),
             (WORDS, shard, pack_sorted(contexts[rare]), None, backoff[rare].tobytes())],
            ["kind", "shard", "keys", "counts", "scores"], [pa.int32(), pa.int32(), *[pa.binary()] * 3])])

    return save_table(pairs.mapInArrow(send, PAIR_SCHEMA).groupBy("shard").applyInArrow(score, SCORE_SCHEMA), path)


def add_head(model: Model, scores: DataFrame) -> None:
    """The corrections of all pairs of the most frequent words."""
    top = model.words[np.argsort(-model.counts[1:], kind="stable")[:HEAD]]
    head = np.unique(pairs_of(np.repeat(top, len(top)), np.tile(top, len(top))))

    def find(batches):
        for batch in batches:
            for keys, own in zip(batch.column("keys").to_pylist(), batch.column("scores").to_pylist()):
                keys = unpack_sorted(keys)
                at = np.flatnonzero(np.isin(keys, head))
                yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)), pa.array(np.frombuffer(own, "<f8")[at])], ["pair", "score"])

    rows = scores.where(F.col("kind") == PAIRS).select("keys", "scores").mapInArrow(find, "pair long, score double").toArrow()  # at most HEAD ** 2
    model.head, model.head_scores = head, np.zeros(len(head))
    model.head_scores[np.searchsorted(head, rows.column("pair").to_numpy().view(np.uint64))] = rows.column("score").to_numpy()


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``texts``, and the table of its word counts, backoff weights and pairs' corrections."""
    n_shards = max(LEAST_SHARDS, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    path = new_work_dir(texts.sparkSession, "backoff-model")
    ship_library()
    words = count_words(texts, n_shards, f"{path}/words")
    model = word_model(words)
    pairs = count_pairs(texts, words, model, n_shards, f"{path}/pairs")
    add_backoff(model, pairs)
    scores = score_pairs(pairs, model, n_shards, f"{path}/scores")
    remove_table(texts.sparkSession, f"{path}/pairs")  # as large as the scores, and read no more
    add_head(model, scores)
    return model, scores.union(words.select(F.lit(WORDS), "shard", "keys", "counts", F.lit(None).cast("binary")))


def score_documents(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every text with a model of those where ``is_training`` holds.

    Columns: doc_id, n_tokens (words and one end), n_known (tokens that
    occur in training), train_tokens, add_one (log10 probability by add-one
    word counts) and score (log10 probability by the backoff model).  A null
    or empty text is its end alone; repeated rows are scored each for
    itself; without training texts every token counts as unknown; further
    columns are ignored.
    """
    n_shards = max(LEAST_SHARDS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    model, tables = fit(docs.where(is_training).select(F.col("text").cast("string")))
    names = ["kind", "shard", "batch", "keys", "docs", "n"]
    types = [pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.int64()]
    base = np.log10(model.tokens + model.types + 1.0)

    def ask(batches):
        """Of each batch what is known here, and for each shard its keys with their documents."""
        hasher = WordHasher()
        pieces = (batch.slice(k, MOST_DOCS) for batch in batches for k in range(0, batch.num_rows, MOST_DOCS))
        for number, batch in enumerate(pieces):
            ids, n = batch.column("doc_id").cast(pa.int64()), batch.num_rows
            hashes, bounds = tokens_of(hasher, batch.column("text"))
            place, doc = model.places(hashes), np.repeat(np.arange(n), np.diff(bounds))
            first, rare = before(hashes, bounds), place == 0
            both = pairs_of(first, hashes)
            at = np.minimum(np.searchsorted(model.head, both), max(len(model.head) - 1, 0))
            here = model.head[at] == both if len(model.head) else np.zeros(len(both), bool)
            # each token of a text is followed by one, its end by the first
            score = np.bincount(doc, np.where(rare, 0, np.log10(model.alone(model.counts[place])) + model.backoff[place]), n)
            score += np.bincount(doc[here], model.head_scores[at[here]], n)
            add_one = np.bincount(doc, np.where(rare, 0, np.log10(model.counts[place] + 1.0)) - base, n)
            known = np.bincount(doc[~rare], minlength=n)
            name = f"{TaskContext.get().partitionId()}-{number}"
            own = np.concatenate([score, add_one, known, np.diff(bounds)]).astype("<f8")
            rows = [(OWN, (TaskContext.get().partitionId() + number) % n_shards, name, own.tobytes(), pack_ids(ids), n)]
            for kind, keys, of, route in ((PAIRS, both[~here], doc[~here], model.route(first[~here], both[~here])),
                                          (WORDS, hashes[rare], doc[rare], hashes[rare])):
                order = np.argsort(keys)
                keys, of = keys[order], of[order].astype("<u4")
                rows += [(kind, k, name, pack_sorted(keys[at]), pack(of[at]), n) for k, at in parcels(route[order], n_shards)]
            yield as_rows(rows, names, types)

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        """One shard's sums for the documents of each batch."""
        rows = []
        counted, scored = (np.zeros(1, np.uint64), np.zeros(1, np.int64)), (np.zeros(1, np.uint64), np.zeros(1))
        for keys, counts, scores in zip(*(table.column(c).to_pylist() for c in ("keys", "counts", "scores"))):
            keys = unpack_sorted(keys)
            if len(keys) and counts is not None:
                counted = keys, unpack(counts, "<u8").astype(np.int64)
            elif len(keys):
                scored = keys, np.frombuffer(scores, "<f8")

        def look_up(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(known[0], keys), len(known[0]) - 1)
            return np.where(known[0][at] == keys, known[1][at], 0)

        for row in range(len(asked)):
            kind, _, name, keys, of, n = (asked.column(c)[row].as_py() for c in names)
            if kind == OWN:
                rows.append((name, keys, of, n))
                continue
            keys, of = unpack_sorted(keys), unpack(of, "<u4").astype(np.int64)
            sums = [np.bincount(of, look_up(scored, keys), n)]
            if kind == WORDS:
                found = look_up(counted, keys)
                sums = [sums[0] + np.bincount(of, np.log10(model.alone(found)), n), np.bincount(of, np.log10(found + 1.0), n),
                        np.bincount(of[found > 0], minlength=n)]
            rows.append((name, pack(np.concatenate(sums).astype("<f8")), None, n))
        return pa.Table.from_batches([as_rows(rows, ["batch", "sums", "ids", "n"], [pa.string(), pa.binary(), pa.binary(), pa.int64()])])

    def finish(group: pa.Table) -> pa.Table:
        n = group.column("n")[0].as_py()
        total, ids = np.zeros((4, n)), None
        for sums, own in zip(group.column("sums").to_pylist(), group.column("ids").to_pylist()):
            if own is not None:
                ids, values = unpack_ids(own), np.frombuffer(sums, "<f8")
            else:
                values = unpack(sums, "<f8")
            values = values.reshape(-1, n) if n else np.zeros((4, 0))
            total[:len(values)] += values
        whole = lambda k: pa.array(np.rint(total[k]).astype(np.int64))
        return pa.table([ids, whole(3), whole(2), pa.array(np.full(n, model.tokens)), pa.array(total[1]), pa.array(total[0])],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "add_one", "score"])

    asked = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(ask, "kind int, shard int, batch string, keys binary, docs binary, n long")
    answers = asked.groupBy("kind", "shard").cogroup(tables.groupBy("kind", "shard")) \
        .applyInArrow(answer, "batch string, sums binary, ids binary, n long")
    return answers.groupBy("batch").applyInArrow(
        finish, "doc_id long, n_tokens long, n_known long, train_tokens long, add_one double, score double")


def pack_ids(ids: pa.Array) -> bytes:
    """An id column, nulls included, as bytes."""
    batch = pa.RecordBatch.from_arrays([ids], ["ids"])
    with pa.BufferOutputStream() as sink:
        with pa.ipc.new_stream(sink, batch.schema) as out:
            out.write_batch(batch)
        return sink.getvalue().to_pybytes()


def unpack_ids(blob: bytes) -> pa.Array:
    return pa.ipc.open_stream(blob).read_all().column(0).combine_chunks()
