"""Phrases, ranked search and token counts against brute-force versions on small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from quarry.llm import phrases, ranking, token_counts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, rank string, n long, score string, item_id long"
VOCABULARY = "word_bpe_49k.json"


def invented_rows(seed: int = 5) -> list[tuple]:
    """Texts of few words with marks, odd blanks, nulls, ties, a long text and repeated rows; no language for some."""
    random.seed(seed)
    parts = ["the", "The", "sea", "old", "man", "été", "漢字", "a\x00b", "x-y", ", ", ". ", "\n", "\t", "\r", " ", "  ", "\xa0", "12"]
    text = lambda n: "".join(random.choice(parts) + random.choice(["", " ", " "]) for _ in range(n))
    rows = [(k, text(random.randint(0, 80)), random.choice(["en", "de", "a\tb\nc", "und", None]), "r", 1, "s", 7) for k in range(120)]
    rows += [(200, None, "en", *rows[0][3:]), (201, "", None, *rows[0][3:]), (202, text(6000), "en", *rows[0][3:]), (None, "the old man", "en", *rows[0][3:])]
    return rows + rows[:5]


def expected_phrases(rows: list[tuple], least: int, most: int, longest: int) -> list[tuple]:
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, *own[k:k + n]) for n in range(1, longest + 1) for k in range(len(own) - n + 1))
    often = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    inside = lambda p, q: any(q[k:k + len(p) - 1] == p[1:] for k in range(1, len(q) - len(p) + 2))
    found = defaultdict(list)
    for p, a in often.items():
        if any(q[0] == p[0] and len(q) > len(p) and 100 * b >= 50 * a and inside(p, q) for q, b in often.items()):
            continue
        parts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, k = min((10 ** 6 * a * a // (left * right), k) for k, (left, right) in enumerate(parts))
        found[p[0]].append((-score, -a, " ".join(p[1:]).encode(), *parts[k]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, words[lang], -score) for lang, own in found.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:most], 1))


@pytest.mark.parametrize("longest, most", [(3, 2000), (4, 7)])
def test_phrases_equal_brute_force(spark, longest, most):
    rows = invented_rows()
    found = phrases.top_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), longest=longest, least=5, most=most).collect()
    expected = expected_phrases(rows, 5, most, longest)
    assert sorted(map(tuple, found)) == expected and len(expected) > 20


def test_phrase_scores_are_exact(spark):
    a, left, right = 123456789012345, 223456789012347, 323456789012341
    counts = spark.createDataFrame([("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)], "lang string, phrase string, n_words int, n long")
    assert [r.score for r in phrases.score_phrases(counts, 50).collect()] == [10 ** 6 * a * a // (left * right)]


def expected_ranks(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(doc_id, Counter(word.findall((text or "").translate(LOWER)))) for doc_id, text, *_ in rows]
    held = [(doc_id, own, sum(own.values())) for doc_id, own in held if own]
    n_docs, n_words = len(held), sum(n for *_, n in held)
    df = Counter(w for _, own, _ in held for w in own)
    out = []
    for item_id, text, *_ in queries:
        scores = []
        for doc_id, own, n in held:
            m = 100 - 75 + 75 * n * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10 ** 9 * own[w] // (1000 * own[w] + 8 * m))
                        for w in word.findall((text or "").translate(LOWER)) if w in own)
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k, first, part, block", [(10, 128, 1 << 24, 1 << 20), (3, 1, 300, 50)])
def test_ranks_equal_brute_force(spark, monkeypatch, k, first, part, block):
    monkeypatch.setattr(ranking, "FIRST_READ", first)
    monkeypatch.setattr(ranking, "PART_BYTES", part)
    monkeypatch.setattr(ranking, "BLOCK_BYTES", block)
    rows = invented_rows()
    queries = [(1, "The old SEA", "x"), (2, None, "x"), (3, "", "x"), (4, "nowhere", "x"), (5, "été été 漢字 12, man", "x"), (6, "the " * 40 + "x", "x"), (6, "the " * 40 + "x", "x")]
    found = ranking.rank_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id long, text string, doc_id string"), k)
    assert sorted(map(tuple, found.collect())) == expected_ranks(rows, queries, k)


def test_token_counts_equal_the_library(spark):
    random.seed(1)
    parts = ["the", "Word", "supercalifragilistic", ",", ". ", "'s", "'S", "é", "É", "é", "漢字", "12", "•", "<|endoftext|>", "<|ENDOFTEXT|>", "!?",
             "\x1c", "\xa0", "\x00", "İ", "ſ", "×", "ß", "́", "©®™°", " ", "  ", "\n", "\t"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 300))) for _ in range(200)] + [None, "", " ", "•©®™° x", "a" * 5000, "one two. " * 900]
    rows = [(k, text, "l", "r", k, "s", 1) for k, text in enumerate(texts)] + [(3, texts[3], "l", "r", 0, "s", 1), (None, "x", "l", "r", 0, "s", 1)]
    tokenizer = token_counts.open_tokenizer(VOCABULARY, None)
    size = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), VOCABULARY).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, found), key=key) == sorted(((doc_id, len((text or "").encode()), size(text)) for doc_id, text, *_ in rows), key=key)


def test_nothing_from_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.top_phrases(none).count() == ranking.rank_documents(none, none.select("item_id", "text")).count() == 0
    assert token_counts.count_tokens(none, VOCABULARY).count() == 0
    some = spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    assert ranking.rank_documents(none, some).count() == 0
