"""De-duplication, language model and classifier against brute-force versions on small invented corpora."""

from __future__ import annotations

import math
import random
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quarry.llm import components, katz, lines, shingles, substrings, suffixes, toxicity
from quarry.session import remove_table, save_table

SCHEMA = "doc_id long, text string, row string, n long, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int = 4) -> dict[int, str | None]:
    """Invented texts with exact and near copies, shared passages, periodic text and empty rows."""
    random.seed(seed)
    vocabulary = ["".join(random.choices("abcdeé漢", k=random.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    texts: dict[int, str | None] = {k: text(random.randint(1, 120)) for k in range(40)}
    passage = text(40)
    for k in range(40, 60):
        texts[k] = text(15) + "\n" + passage + "\n" + text(random.randint(5, 20))
    base = text(100).split()
    for k in range(60, 110):  # many near copies of one text
        own = list(base)
        for _ in range(random.randint(0, 4)):
            own[random.randrange(len(own))] = random.choice(vocabulary)
        texts[k] = " ".join(own)
    return texts | {110: None, 111: "", 112: " \n", 113: "ab" * 300, 114: "x" + "ab" * 100, 115: texts[3], 116: texts[3].upper(), 117: "A b", 118: "a  B"}


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "r", 1, "k") for k, t in texts.items()], SCHEMA).repartition(4)


@pytest.mark.parametrize("symbols", [1, 2, 5])
def test_suffix_array(symbols):
    random.seed(symbols)
    for n in (0, 1, 2, 3, 17, 60, 200):
        text = [random.randrange(symbols) for _ in range(n)]
        assert suffixes.suffix_array(np.array(text, np.int64), symbols).tolist() == sorted(range(n), key=lambda k: text[k:])


def test_repeated_strings_equal_brute_force(spark):
    texts, length, seen, expected = corpus(), 20, set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        strings = [data[k:k + length] for k in range(len(data) - length + 1)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(length)}
        seen.update(strings)
        expected[doc_id] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = substrings.remove_repeated_strings(frame(spark, texts), length).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(r.n_removed == sum(s.end - s.start for s in r.spans) for r in found)
    empty = frame(spark, texts).limit(0)
    assert substrings.remove_repeated_strings(empty).count() == 0


def test_similar_groups_equal_brute_force(spark):
    texts = corpus()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = {k: WORD.findall((t or "").translate(lower)) for k, t in texts.items()}
    sets = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()) for k, w in words.items()}
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group):
            break
    found = shingles.similar_groups(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), group[k]) for k in texts}
    assert shingles.similar_groups(frame(spark, texts).limit(0)).count() == 0


def test_connected_components(spark):
    random.seed(9)
    pairs = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 300), (300, 250)]
    random.shuffle(pairs)
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)} | {200: 200, 250: 200, 300: 200}


def test_repeated_lines(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank today"
    near = line.replace("lazy", "lazi")
    texts = {1: f"{line}\nown words of the first document here", 2: f"short\n{line.upper()}\nshort", 3: f"{near}\nsomething else is written in this line",
             4: None, 5: "", 6: f"{line}\n{line}", 7: "Short\n\nshorter\n \n"}
    docs = frame(spark, texts)
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert {k: r.text for k, r in found.items()} == texts | {2: "short", 3: "something else is written in this line", 6: "", 7: "\nshorter\n \n"}
    assert found[6].lines_removed == found[2].lines_removed == 2 and found[7].lines_removed == 1 and found[1].lines_removed == 0 and found[1].key == "k"
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_rows_that_share_an_id(spark):
    line = "the quick brown fox jumps over the lazy dog near the river bank today"
    texts = [(1, f"first\nsecond\n{line}"), (1, "a text of its own"), (2, f"{line} again\nleft"), (3, "same line"), (3, "same line"), (None, line)]
    found = lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((k or 0, t.replace(f"{line} again\n", "")) for k, t in texts)


def edit_distance(x: list[str], y: list[str]) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def groups_of_near(found: list[list[str]]) -> list[int]:
    """For each line the first one that it reaches by links of at most 15 edits in 100 words."""
    group = list(range(len(found)))
    for a, x in enumerate(found):
        for b in range(a):
            most = math.floor((1 - 0.85) * max(len(x), len(found[b])))
            if group[a] != group[b] and abs(len(x) - len(found[b])) <= most and edit_distance(x, found[b]) <= most:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_lines_equal_brute_force(spark):
    """Invented lines of 6 to 40 words, each followed by one with as many edits as a near copy may have, or one more."""
    random.seed(12)
    vocabulary = [f"w{k}" for k in range(400)]
    found = []
    for k in range(240):
        line = random.choices(vocabulary, k=6 + k % 35)
        near = list(line)
        for _ in range(math.floor((1 - 0.85) * len(line)) + (k % 6 == 0)):
            at = random.randrange(len(near))
            near[at:at + 1] = random.choice([[], ["new"], [near[at], random.choice(vocabulary)]])
        found += [line, near]
    group = groups_of_near(found)
    texts = {k: " ".join(line) for k, line in enumerate(found)}
    left = {r.doc_id for r in lines.remove_repeated_lines(frame(spark, texts)).where("lines_removed = 0").collect()}
    assert left == {k for k in texts if group[k] == k}


def test_near_lines_of_few_words(spark, monkeypatch):
    """Invented lines over five words: every pair of words is in many lines, and each has a near copy somewhere."""
    monkeypatch.setattr(lines, "PART", 16)
    random.seed(5)
    found = [random.choices("abcde", k=random.randint(10, 13)) for _ in range(200)]
    found += [[*line[:4], random.choice("abcde"), *line[5:]] for line in found]
    group = groups_of_near(found)
    texts = {k: " ".join(line) for k, line in enumerate(found)}
    left = {r.doc_id for r in lines.remove_repeated_lines(frame(spark, texts)).where("lines_removed = 0").collect()}
    assert left == {k for k in texts if group[k] == k}


@pytest.mark.parametrize("frequent", [2.0 ** -16, 2.0 ** -8])
def test_backoff_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(katz, "FREQUENT", frequent)  # where counts lie must not change a score
    monkeypatch.setattr(katz, "HEAD", 4)
    texts = corpus()
    docs = frame(spark, texts)
    training = F.col("doc_id") % 5 != 0
    found = {r.doc_id: r for r in katz.score_documents(docs, training).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = {k: [*WORD.findall((t or "").translate(lower)), "\n"] for k, t in texts.items()}
    counts: dict[str, int] = {}
    for k in (k for k in texts if k % 5):
        for w in words[k]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for k, own in words.items():
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(found[k].add_one, sum(math.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in own), rel_tol=1e-9)
    # every word is a context of its own, and after each the probabilities of all words sum to one
    pairs: dict[tuple[str, str], int] = {}
    for k in (k for k in texts if k % 5):
        for pair in zip(["\n", *words[k]], words[k]):
            pairs[pair] = pairs.get(pair, 0) + 1
    def lowered(table):
        factors = katz.discounts(np.array([sum(c == r for c in table.values()) for r in range(katz.LAST + 2)]))
        return {key: c * (factors[c] if c <= katz.LAST else 1) for key, c in table.items()}
    alone = {w: c / n for w, c in lowered(counts).items()}
    unknown, after = 1 - sum(alone.values()), {w: {} for w in counts}
    for (first, second), c in lowered(pairs).items():
        after[first][second] = c / counts[first]
    weight = {w: (1 - sum(own.values())) / (1 - sum(alone[x] for x in own)) for w, own in after.items()}
    chance = lambda a, b: after.get(a, {}).get(b) or weight.get(a, 1) * alone.get(b, unknown)
    assert all(math.isclose(sum(chance(a, b) for b in [*alone, None]), 1, rel_tol=1e-9) for a in after)
    for k, own in words.items():
        assert math.isclose(found[k].score, sum(math.log10(chance(a, b)) for a, b in zip(["\n", *own], own)), rel_tol=1e-6)
    assert katz.score_documents(docs.limit(0), training).count() == 0
    assert katz.score_documents(docs, F.lit(False)).count() == len(texts)


def test_classifier_on_held_out_texts(spark, monkeypatch):
    """Invented words stand for toxic ones; each occurs in many inflected forms."""
    random.seed(1)
    vocabulary = ["".join(random.choices("abcdefgh", k=random.randint(2, 9))) for _ in range(2000)]
    def text(toxic):
        words = random.choices(vocabulary, k=random.randint(20, 200))
        for _ in range(3 * toxic):
            words.insert(random.randrange(len(words)), random.choice(["zoxq", "wuvz"]) + random.choice(vocabulary))
        return " ".join(words)
    labels = np.array([k % 4 == 0 for k in range(600)]).astype(int)
    texts = [text(y) for y in labels]
    model = toxicity.train(pa.array(texts[:400]), labels[:400], ["xx"] * 400)
    docs = spark.createDataFrame([*enumerate(texts[400:]), (900, None), (901, "")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score_with(model)("text").alias("score")).collect()}
    right = sum((found[k] >= toxicity.CUT) == bool(y) for k, y in enumerate(labels[400:]))
    assert right >= 190 and 0 <= found[900] == found[901] < toxicity.CUT
    monkeypatch.setattr(toxicity, "SCORED_BYTES", 50)  # whatever is scored together, a text's score is its own
    apart = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.score_with(model)("text").alias("score")).collect()}
    assert apart == pytest.approx(found, abs=1e-5)
    one = toxicity.train_on_labels(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert docs.select(toxicity.score_with(one)("text").alias("s")).where("s < 0.7").count() == 202
    one = toxicity.train_on_labels(docs, docs.select("doc_id", F.lit(1).alias("toxic")))  # nothing to tell apart
    assert docs.select(toxicity.score_with(one)("text").alias("s")).where("s < 0.7").count() == 202
    assert docs.limit(0).select(toxicity.score_with(one)("text")).count() == 0


def test_neighbouring_words_are_counted_in_all_documents(spark):
    docs = spark.createDataFrame([(k, "red green blue") for k in range(40)], "doc_id long, text string").repartition(3)
    counts = lines.neighbour_counts(docs, width=2, least_words=1)
    assert sorted(counts[counts > 0]) == [40, 40]


def test_saved_tables_leave_no_shuffle_files(spark, scratch):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled() -> set[Path]:
        return {file for folder in folders for file in Path(folder).rglob("shuffle_*")}

    before = shuffled()
    saved = save_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), f"{scratch}/saved")
    assert not shuffled() - before
    assert saved.count() == 7


def test_stretches_are_gone_when_texts_are_shuffled(spark):
    plan = substrings.remove_repeated_strings(frame(spark, corpus()))._jdf.queryExecution().toString()
    assert "FlatMapGroupsInArrow" not in plan


def test_only_different_stretches_send_their_text(spark):
    """Invented texts: two equal ones, and two that differ after a shared beginning."""
    random.seed(2)
    same, shared, *ends = ("".join(random.choices("abcdefgh ", k=400)) for _ in range(4))
    frames = (spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(2)
              for texts in ([same, same], [shared + ends[0], shared + ends[1]]))
    equal, mixed = (tuple(np.unpackbits(b).sum() for b in substrings.shared_cells(docs, 50, 20, 4)) for docs in frames)
    assert equal[0] > 10 and equal[1] == 0
    assert mixed[0] > 10 and 0 < mixed[1] < 4


def test_hashes_of_single_documents_are_not_marked(spark):
    """Invented texts without a common string; their hashes crowd a small bitmap."""
    random.seed(3)
    docs = spark.createDataFrame([(k, "".join(random.choices("abcdefgh ", k=2000))) for k in range(40)], "doc_id long, text string")
    several, different = substrings.shared_cells(docs, 50, 14, 4)
    assert not several.any() and not different.any()


def test_shingles_are_listed_in_parts(spark, monkeypatch):
    docs = frame(spark, corpus()).where("doc_id is not null")
    found = {tuple(r) for r in shingles.shared_lists(docs, 5, 80, 4).collect()}
    monkeypatch.setattr(shingles, "LISTED_BYTES", 500)
    assert found and found == {tuple(r) for r in shingles.shared_lists(docs, 5, 80, 4).collect()}


def test_backoff_model_keeps_no_table_of_pair_counts(spark):
    model, tables = katz.fit(frame(spark, corpus()).select("text"))
    folder = Path(tables.inputFiles()[0].removeprefix("file://")).parent.parent
    assert {p.name for p in folder.iterdir()} == {"words", "scores"}
    with pytest.raises(ValueError):
        remove_table(spark, f"{folder}/words/part")


def peak_bytes(job) -> int:
    """The most memory that ``job`` holds at once."""
    import tracemalloc

    tracemalloc.start()
    job()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_shingles_of_many_texts_are_hashed_in_parts(monkeypatch):
    texts = pa.array([" ".join(f"w{(k * j) % 997}" for j in range(300)) for k in range(3000)] + [None, "", "one two"])
    found = shingles.shingle_sets(shingles.WordHasher(), texts, 5)
    held = sum(s.nbytes for s in found)
    assert peak_bytes(lambda: shingles.shingle_sets(shingles.WordHasher(), texts, 5)) < held + 40_000_000
    monkeypatch.setattr(shingles, "HASHED_BYTES", 1000)
    assert all(np.array_equal(a, b) for a, b in zip(found, shingles.shingle_sets(shingles.WordHasher(), texts, 5), strict=True))


def test_training_texts_are_scored_in_parts():
    """Invented words; every other text counts as toxic."""
    texts = pa.array([" ".join(f"{'bad' if k % 2 else 'good'}{(k * j) % 997}" for j in range(600)) for k in range(2000)])
    labels = np.arange(2000) % 2
    assert peak_bytes(lambda: toxicity.train(texts, labels, ["xx"] * 2000, epochs=1, steps=10)) < 130_000_000
