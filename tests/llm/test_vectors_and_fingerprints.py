"""Top-k search against brute force; prefix hashes against the texts themselves."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F
from quarry.llm import fingerprints, queries, top_k


def best_by_hand(vectors: dict, every: int, k: int) -> dict:
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in whole if i % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
        out[q] = [(rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    return out


def test_top_k_equals_brute_force(spark):
    random.seed(5)
    vectors = {i: [random.gauss(0, 1) for _ in range(20)] for i in range(400)}
    vectors |= {i: vectors[10] for i in range(200, 260)}  # many equal scores
    vectors |= {7: None, 8: [1.0, None], 9: [math.nan] * 20, 20: [math.inf] * 20, 21: [], 30: [0.5] * 7}
    docs = spark.createDataFrame([(i, v, 1) for i, v in vectors.items()] + [(None, [9.0] * 20, 1)], "vec_id long, embedding array<float>, q int")
    for block in (37, 8192):
        found = {}
        for r in top_k.top_k(docs, F.col("vec_id") % 10 == 0, 5, block=block, step=6).orderBy("rank").collect():
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        assert found == best_by_hand(vectors, 10, 5)
    assert top_k.top_k(docs.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0
    assert top_k.top_k(docs.where("vec_id in (10, 11)"), F.col("vec_id") % 10 == 0, 5).count() == 1


def test_span_hashes_and_common_extension():
    hasher, text = fingerprints.PrefixHasher(), "abracadabra é漢 abracadabra"
    sums = hasher.prefixes(fingerprints.code_points(text))
    spans = {(i, j): int(hasher.span(sums, i, j)) for i in range(len(text)) for j in range(i + 1, len(text) + 1)}
    for a, h in spans.items():
        for b, g in spans.items():
            assert (h == g) == (text[slice(*a)] == text[slice(*b)])
    other = hasher.prefixes(fingerprints.code_points("xxabracadaver"))
    assert hasher.common_extension(sums, other, 0, 2) == 8
    assert hasher.common_extension(sums, other, 0, 0) == 0


def test_fingerprints_of_edits(spark):
    random.seed(2)
    text = lambda n: "".join(random.choices("abcdefgh ", k=n))
    texts = {1: text(900), 2: text(400), 5: None, 6: "", 9: "a", 12: text(3000), 13: "z" * 5000}
    docs = spark.createDataFrame([(i, t, "b", 0) for i, t in texts.items()], "doc_id long, text string, bucket string, copy int")
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs.repartition(3), queries.half_replaced).collect()}
    order = sorted(texts)
    for k, doc_id in enumerate(order):
        own, following = texts[doc_id] or "", texts[order[(k + 1) % len(order)]] or ""
        half = len(own) // 2
        assert found[doc_id].edited == own[:len(own) - half] + following[:half]
        assert found[doc_id].n_chars == len(own)
        assert found[doc_id].fingerprint == fingerprints.PrefixHasher().fingerprint(own)
    near = spark.createDataFrame([(fingerprints.PrefixHasher().fingerprint(a), fingerprints.PrefixHasher().fingerprint(b))
                                  for a, b in ((texts[1], texts[1]), (texts[12], texts[12][:1500]), (texts[1], texts[2]), ("", "x"))], "a string, b string")
    same, half, none, empty = [r[0] for r in near.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and 0.45 < half < 0.85 and none < 0.05 and empty == 0
    assert fingerprints.fingerprint_edits(docs.limit(0), queries.half_replaced).count() == 0
    some = spark.createDataFrame([(None, "ab"), (1, "cd"), (2, "ef"), (3, "gh")], "doc_id long, text string")
    assert {r.doc_id: r.edited for r in fingerprints.fingerprint_edits(some, queries.half_replaced).collect()} == {1: "ce", 2: "eg", 3: "ga", None: "ac"}
    twice = docs.where("doc_id = 1")
    assert fingerprints.fingerprint_edits(twice.union(twice), queries.half_replaced).count() == 2
