"""Packing of documents into training sequences of a fixed number of ids.

Sum-of-squares online packing: with N(h) partly filled sequences at fill
level h, a piece goes to the level where the sum of N(h) squared becomes
least.  Levels that many sequences share are left first, so that hardly any
sequence stays partly filled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import TextEncoder
from quarry.session import ship_library

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class SquaresPacker:
    """Places pieces into sequences of ``window`` ids; ``place`` and ``finish`` return the pieces of closed ones.

    A piece is (doc_id, start, ids, doc_tokens); a placed one also has its
    sequence and offset.  Beyond ``most_open`` partly filled sequences, as
    after many pieces that no other fits beside, all are closed as at the end.
    """

    def __init__(self, window: int, first_sequence: int = 0, most_open: int = 4096):
        self.window, self.next, self.most_open, self.n_open = window, first_sequence, most_open, 0
        self.levels = np.zeros(window + 1, np.int64)
        self.open = defaultdict(list)

    def place(self, piece: tuple) -> list[tuple]:
        size = len(piece[2])
        if size == self.window:
            return self.close([piece])
        room = self.levels[:self.window - size + 1]
        # what the sum of squares gains when a sequence moves from each level up by ``size``
        change = np.where(room > 0, 2 * (self.levels[size:] - room + 1), np.iinfo(np.int64).max)
        change[-1] -= room[-1] > 0  # a full sequence no longer counts
        change[0] = 2 * self.levels[size] + 1  # a new sequence
        level = int(np.argmin(change))
        held = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        self.n_open += level == 0
        held.append(piece)
        if level + size == self.window:
            self.n_open -= 1
            return self.close(held)
        self.levels[level + size] += 1
        self.open[level + size].append(held)
        return self.finish() if self.n_open > self.most_open else []

    def close(self, pieces: list[tuple]) -> list[tuple]:
        offsets = np.cumsum([0, *(len(p[2]) for p in pieces)])
        self.next += 1
        return [(*p, self.next - 1, int(o)) for p, o in zip(pieces, offsets)]

    def finish(self) -> list[tuple]:
        """Close the partly filled sequences: cut their pieces into full ones and a rest in powers of two."""
        rest = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        left, out, held, room = sum(len(p[2]) for p in rest), [], [], 0
        for doc_id, start, ids, doc_tokens in rest:
            while len(ids):
                if not room:
                    room = self.window if left >= self.window else 1 << (left.bit_length() - 1)
                    left -= room
                take = min(room, len(ids))
                held.append((doc_id, start, ids[:take], doc_tokens))
                ids, start, room = ids[take:], start + take, room - take
                if not room:
                    out += self.close(held)
                    held = []
        self.levels[:] = 0
        self.open.clear()
        self.n_open = 0
        return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048,
                   folder: str | None = None) -> DataFrame:
    """Encode every text, close it with ``end_id`` and pack all ids into sequences of at most ``window``.

    One row for each piece: its document, ``start`` there, ids
    (little-endian uint32), and its ``offset`` in its sequence.  Each task
    packs the documents it reads, without a shuffle.  Documents longer than
    a window are cut into full windows and a rest.  Sequences are full but
    for a few at each task's end, which hold a power of two of ids.  A null
    text counts as empty and leaves its end id alone; repeated ids are
    packed each for itself; further columns are ignored.
    """
    def pack_partition(batches):
        encoder = TextEncoder(vocabulary, folder)
        packer = SquaresPacker(window, TaskContext.get().partitionId() << 36)
        for batch in batches:
            ids, bounds = encoder(batch.column("text"), end_id)
            done, held = [], 0
            for k, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                own = ids[bounds[k]:bounds[k + 1]]
                for start in range(0, len(own), window):
                    closed = packer.place((doc_id, start, own[start:start + window], len(own)))
                    done += closed
                    held += sum(len(p[2]) for p in closed)
                if held > 1 << 21:
                    yield as_batch(done)
                    done, held = [], 0
            yield as_batch(done)
        yield as_batch(packer.finish())

    ship_library()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pack_partition, PIECE_SCHEMA)


def as_batch(pieces: list[tuple]) -> pa.RecordBatch:
    """Rows of PIECE_SCHEMA."""
    column = lambda k: pa.array([p[k] for p in pieces], pa.int64())
    lengths = np.array([len(p[2]) for p in pieces], np.int64)
    data = np.concatenate([np.zeros(0, "<u4"), *(p[2] for p in pieces)]).astype("<u4")
    ids = pa.Array.from_buffers(pa.binary(), len(pieces), [
        None, pa.py_buffer(np.append(0, 4 * np.cumsum(lengths)).astype(np.int32)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [column(0), column(1), pa.array(lengths), ids, column(3), column(4), column(5)],
        ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
