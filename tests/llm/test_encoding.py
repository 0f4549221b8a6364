"""Token files, packing and byte-level BPE against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from quarry.llm import byte_bpe, packing, token_files
from quarry.llm.tokens import vocabulary_path

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"
SCHEMA = "doc_id long, text string, ids string, start string, piece string, row string"


def sample_texts() -> list[str | None]:
    """Invented texts: odd white space, marks, accents, digits, special-token look-alikes, one long word."""
    random.seed(7)
    parts = ["the", " ", " ", "  ", "\n", "\t ", "Word", ",", ". ", "'s", "é", "é", "漢字", "12", "•", "<|endoftext|>", "!?", "\x1c", " "]
    texts = ["".join(random.choices(parts, k=random.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", texts[0], "a" * 3000, "one two. " * 900, *texts]


@pytest.fixture(scope="module")
def rows():
    return [(7 * k % 66, text, None, "x", "y", "z") for k, text in enumerate(sample_texts())]


@pytest.fixture(scope="module")
def expected(rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path(WORDS))
    tokenizer.encode_special_tokens = True
    return {doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids for doc_id, text, *_ in rows}


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_round_trip(spark, scratch, rows, expected, planes):
    path = f"{scratch}/{planes}"
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    token_files.write_token_files(docs, path, WORDS, 2, planes=planes, block_ids=100, segment_ids=700)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id in sorted(expected):
        ids = [*expected[doc_id], 2]
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)
    assert len(found) == len(rows)


def test_every_id_is_packed_once(spark, rows, expected):
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), WORDS, 1, window=128).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        own = texts.setdefault(p.doc_id, [])
        assert p.start == len(own) and p.length == len(p.ids) // 4
        own += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert texts == {doc_id: [*ids, 1] for doc_id, ids in expected.items()}
    padding = 0
    for places in sequences.values():
        ends = [0, *(o + n for o, n in sorted(places))]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 128
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 128 - ends[-1]
    assert padding == 0
    short = sum(sum(n for _, n in places) < 128 for places in sequences.values())
    assert short <= 3 * 7  # a task ends with at most one sequence for each power of two


def test_packer_takes_the_level_with_the_least_sum_of_squares():
    random.seed(3)
    packer, window = packing.SquaresPacker(20, most_open=10_000), 20
    for k in range(400):
        size = random.randint(1, 19)
        before = packer.levels.copy()
        options = []
        for level in [0, *np.flatnonzero(before)]:
            if level + size <= window:
                after = before.copy()
                after[level] -= level > 0
                after[level + size] += level + size < window
                options.append(int((after ** 2).sum()))
        packer.place((k, 0, np.zeros(size, np.uint32), size))
        assert int((packer.levels ** 2).sum()) == min(options)


@pytest.mark.parametrize("chunk, overlap", [(50, 20), (64, 64), (1 << 16, 1 << 12)])
def test_chunked_encoding_equals_whole_text(spark, rows, chunk, overlap):
    import tiktoken

    coder = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(BYTES, None), special_tokens={})
    docs = spark.createDataFrame(rows, SCHEMA)
    encoded = byte_bpe.encode_documents(docs, BYTES, chunk=chunk, overlap=overlap)
    found = {r.doc_id: r for r in byte_bpe.decode_documents(encoded, BYTES).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == coder.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded) == (text or "").encode()


def test_repeated_and_missing_rows(spark, scratch):
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert byte_bpe.encode_documents(twice, BYTES, chunk=1, overlap=1).count() == 3
    assert packing.pack_documents(twice, WORDS, 1).count() >= 3
    token_files.write_token_files(twice, f"{scratch}/twice", WORDS, 2)
    assert token_files.read_token_files(spark, f"{scratch}/twice").count() == 3
    none = twice.limit(0)
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none, BYTES), BYTES).count() == 0
    assert packing.pack_documents(none, WORDS, 1).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", WORDS, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_table_queries(spark, sf0001):
    from quarry.llm import queries
    from tokenizers import Tokenizer

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORDS))
    tokenizer.encode_special_tokens = True
    start = 0
    for r in queries.token_file_index(spark, sf0001).orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
