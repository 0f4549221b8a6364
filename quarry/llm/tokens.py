"""Subword ids of whole texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A character that has one id of its own and stands between words that are encoded together.
MARKS = "•©®™°"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names in this process."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... of each run, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class TextEncoder:
    """Encodes a column of texts word by word, each distinct word once.

    The vocabulary's pre-tokens never span white space, so a text's ids are
    those of its words in order.  ASCII punctuation between a letter and
    white space is a pre-token of its own and is split off first.
    """

    def __init__(self, name: str, folder: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary_path(name, folder))
        self.tokenizer.encode_special_tokens = True

    def __call__(self, column: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """uint32 ids of all texts, each closed by ``end_id``, and their n + 1 offsets; null counts as empty."""
        texts = pc.fill_null(column.cast(pa.large_string()), "")
        texts = pc.replace_substring_regex(texts, r"(\pL)([!-/:-@\[-`{-~]+)([ \n])", r"\1 \2\3")
        lists = pc.ascii_split_whitespace(texts)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
        words = lists.flatten()
        words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words).dictionary_encode()
        ids, starts = self.distinct(words.dictionary.to_pylist())
        at = words.indices.to_numpy()
        lengths = np.diff(starts)[at] if len(at) else np.zeros(0, np.int64)
        flat = ids[ragged(starts[at], lengths)]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[bounds]
        if end_id is None:
            return flat, offsets
        out = np.full(len(flat) + len(column), end_id, np.uint32)
        out[ragged(offsets[:-1] + np.arange(len(column)), np.diff(offsets))] = flat
        return out, offsets + np.arange(len(offsets))

    def distinct(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that hold no white space, and their n + 1 offsets."""
        # one text at a time: the library's result for a text takes many times the memory of its ids
        encode = lambda texts: [np.array(self.tokenizer.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint32) for t in texts]
        mark = next((m for m in MARKS if not any(m in w for w in words)), None)
        if mark is None or len(own := encode([mark])[0]) != 1:
            found = encode(words)
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])
        many = 5000
        joined = [f" {mark} ".join(words[k:k + many]) + f" {mark}" for k in range(0, len(words), many)]
        flat = np.concatenate([np.zeros(0, np.uint32), *encode(joined)])
        marks = np.flatnonzero(flat == own[0])
        return np.delete(flat, marks), np.concatenate([[0], marks - np.arange(len(marks))])
