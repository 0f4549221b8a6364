"""Numbers of subword tokens of whole texts, without encoding most of their words.

Many words are one token.  Which strings of a vocabulary encode alone as one
token is proved once, by encoding each of them; pre-tokens among these count
one without further work.  Only the rest goes through the vocabulary's
merges, each distinct one once for a part of the texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import SPACES, cut_words, slices, text_bytes
from quarry.llm.tokens import MARKS, vocabulary_path
from quarry.session import ship_library

#: Bytes of text whose pre-tokens are looked up together, so that a task's memory stays small.
MOST_BYTES = 1 << 23
#: Words that are merged in one string.
JOINED = 5000
#: Merged words that a task remembers.
MOST_SEEN = 1 << 18
LETTER, DIGIT, OTHER, UNCLEAR = range(4)


def open_tokenizer(vocabulary: str, folder: str | None):
    """The tokenizer of a vocabulary file, with strings of special tokens read as those tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary_path(vocabulary, folder))


def prove_whole_tokens(vocabulary: str, folder: str | None = None) -> pa.Array:
    """The vocabulary strings that come back as one token when they are encoded alone.

    A string that the tokenizer changes or splits gives other ids and is
    left out.  There are at most as many as the vocabulary has strings.
    """
    from tokenizers import decoders

    tokenizer, to_text = open_tokenizer(vocabulary, folder), decoders.ByteLevel()
    ending = tokenizer.model.end_of_word_suffix
    if not ending:
        raise ValueError(f"{vocabulary} doesn't mark the ends of words, so its tokens may hold white space")
    texts = {to_text.decode([token.removesuffix(ending)]): number
             for token, number in tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(ending)}
    encoded = tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
    return pa.array([text for (text, number), found in zip(texts.items(), encoded)
                     if found.ids == [number] and not any(c.isspace() for c in text)], pa.large_string())


def kinds_of_bytes(special: list[str]) -> np.ndarray:
    """What each byte is to the pre-tokeniser; words with an UNCLEAR one are left to the library.

    Clear are ASCII letters, digits and other characters, and the letters of
    two bytes up to U+024F.  Apostrophes start pre-tokens of their own, and
    the strings of special tokens are none at all.
    """
    kinds = np.full(256, UNCLEAR, np.uint8)
    kinds[:128] = OTHER
    kinds[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = LETTER
    kinds[48:58] = DIGIT
    kinds[ord("'")] = UNCLEAR
    for text in special:
        signs = [b for b in text.encode() if kinds[b] in (OTHER, UNCLEAR)]
        if not signs:
            raise ValueError(f"the special token {text} looks like a word")
        kinds[signs] = UNCLEAR
    return kinds


class TokenCounter:
    """Counts the tokens of a column of texts; ``whole`` are the strings proved to be one token."""

    def __init__(self, vocabulary: str, whole: pa.Array, folder: str | None = None):
        self.tokenizer, self.whole = open_tokenizer(vocabulary, folder), whole
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds, self.seen = kinds_of_bytes(self.special), {}

    def __call__(self, column: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null counts as empty."""
        _, offsets = text_bytes(column)
        counts = [np.zeros(0, np.int64)]
        for first, last in slices(offsets, MOST_BYTES):
            pieces, bounds = self.pre_tokens(column.slice(first, last - first))
            pieces = pieces.dictionary_encode()
            sizes = np.append(self.of_distinct(pieces.dictionary), 0)[pieces.indices.to_numpy()]
            counts.append(np.diff(np.append(0, np.cumsum(sizes))[bounds]))
        return np.concatenate(counts)

    def pre_tokens(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokens of all texts, unclear words as a whole, and the n + 1 offsets of each text's."""
        words, bounds, _ = cut_words(column, bytes(SPACES), lower=False)
        starts, data = np.frombuffer(words.buffers()[1], np.int64), np.frombuffer(words.buffers()[2], np.uint8)
        kinds = self.kinds[data]
        # of U+00C0 to U+024F two are no letters, and one isn't when in lower case
        signs = (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)) | (data[:-1] == 0xC4) & (data[1:] == 0xB0)
        unclear = np.append(0, np.cumsum(kinds == UNCLEAR)) + np.append([0, 0], np.cumsum(signs))[:len(data) + 1]
        cut = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT))[:len(data)]
        cut &= np.repeat(unclear[starts[1:]] == unclear[starts[:-1]], np.diff(starts))
        cut[starts[:-1]] = True
        places = np.append(np.flatnonzero(cut), len(data))
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), words.buffers()[2])
        return pieces, np.searchsorted(places, starts[bounds])

    def of_distinct(self, pieces: pa.Array) -> np.ndarray:
        """Tokens of each of these strings, which hold no ASCII white space."""
        plain = pc.if_else(pc.string_is_ascii(pieces), pc.ascii_lower(pieces), pieces)
        for text in self.special:  # in other letters than written, it would become a special token
            plain = pc.if_else(pc.match_substring(plain, text), pieces, plain)
        plain = plain.dictionary_encode()
        counts, merge = np.ones(len(plain.dictionary), np.int64), self.tokenizer.model.tokenize
        rest = np.flatnonzero(pc.invert(pc.is_in(plain.dictionary, self.whole)).to_numpy(zero_copy_only=False))
        for first in range(0, len(rest), JOINED):
            at = rest[first:first + JOINED]
            words = plain.dictionary.take(pa.array(at)).to_pylist()
            new = [w for w in words if w not in self.seen]
            self.seen.update((w, len(merge(w))) for w in new if w.isascii() and w.isalnum())  # one pre-token as it stands
            if new := [w for w in new if w not in self.seen]:
                self.seen.update(zip(new, self.merged(new)))
            counts[at] = [self.seen[w] for w in words]
            if len(self.seen) > MOST_SEEN:
                self.seen.clear()
        return counts[plain.indices.to_numpy()]

    def merged(self, pieces: list[str]) -> list[int] | np.ndarray:
        """Tokens of each string by the vocabulary's merges, many strings at once with a mark after each."""
        ids_of = lambda text: self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        mark = next((m for m in MARKS if not any(m in p for p in pieces)), None)
        if mark is None or len(own := ids_of(mark)) != 1:
            return [len(ids_of(p)) for p in pieces]
        ends = np.flatnonzero(np.array(ids_of(f" {mark} ".join(pieces) + f" {mark}")) == own[0])
        return np.diff(ends, prepend=-1) - 1


def count_tokens(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, as the tokenizers library would encode it.

    The vocabulary must mark the ends of words and split them into letters,
    single digits and the rest.  No tokens are added, and strings of special
    tokens inside a text count as those tokens.  Every text is counted where
    it is read, without a shuffle.  A null text counts as empty and has no
    tokens; repeated rows are counted each for itself; further columns are
    ignored.
    """
    whole = prove_whole_tokens(vocabulary, folder)

    def count(batches):
        counter = TokenCounter(vocabulary, whole, folder)
        for batch in batches:
            sizes = np.diff(text_bytes(batch.column(1))[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(counter(batch.column(1)))], ["doc_id", "n_bytes", "n_tokens"])

    ship_library()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
