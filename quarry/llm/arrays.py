"""Array helpers that operators use inside tasks: text as bytes, words, packed integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

#: The six ASCII white-space bytes that separate words.
SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)
#: Odd multiplier of the polynomial hashes modulo 2**64.
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, one after another, and their n + 1 offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, bounds, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int):
    """Ranges (first, last) of consecutive texts with at most ``most`` bytes together, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def in_parts(batch: pa.RecordBatch, most: int = 1 << 21):
    """The rows of ``batch`` in parts with at most ``most`` bytes in the column text, so that arrays made of one stay small."""
    for first, last in slices(text_bytes(batch.column("text"))[1], most):
        yield batch.slice(first, last - first)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BASE and of its inverse modulo 2**64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    if n:
        up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def byte_values(lower: bool) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


class WordHasher:
    """Hashes the white-space separated words of texts, A-Z read as a-z."""

    def __init__(self, most: int = 1 << 18, prefixes: tuple[int, ...] = ()):
        """most: bytes of text that are hashed at once; prefixes: numbers of bytes, each word's beginnings of those lengths are hashed too."""
        self.most, self.prefixes = most, prefixes
        self.values = byte_values(lower=True)
        self.up, self.down = powers(most + 1)
        self.space = np.zeros(256, bool)
        self.space[list(SPACES)] = True

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash for each word, and the n + 1 offsets of each text's words.

        With ``prefixes``, a row for each word: its own hash, then those of its beginnings.
        """
        data, offsets = text_bytes(column)
        found, counts = [np.zeros((1 + len(self.prefixes), 0), np.uint64)], [np.zeros(1, np.int64)]
        for first, last in slices(offsets, self.most):
            part = data[offsets[first]:offsets[last]]
            bounds = offsets[first:last + 1] - offsets[first]
            solid = ~self.space[part]
            edge = np.zeros(len(part) + 1, bool)
            edge[bounds] = True
            starts = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1]])[:len(part)] | solid & edge[:-1])
            ends = np.flatnonzero(solid & np.concatenate([~solid[1:], [True]])[:len(part)] | solid & edge[1:]) + 1
            if len(part) >= len(self.up):
                self.up, self.down = powers(len(part) + 1)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(self.values[part] * self.up[:len(part)], out=sums[1:])
            stops = [ends, *(np.minimum(starts + k, ends) for k in self.prefixes)]
            found.append(np.stack([mix((sums[stop] - sums[starts]) * self.down[starts]) for stop in stops]))
            counts.append(np.diff(np.searchsorted(starts, bounds)))
        hashes = np.concatenate(found, axis=1)
        return hashes.T if self.prefixes else hashes[0], np.cumsum(np.concatenate(counts))


def cut_words(column: pa.Array, separators: bytes, lower: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The longest runs of bytes that are no ``separators`` (ASCII) in each text.

    Returns the words as strings, with ``lower`` A-Z as a-z; the n + 1
    offsets of each text's words; and where in the texts' bytes each word
    begins, with one more entry for their end.
    """
    data, offsets = text_bytes(column)
    solid = np.ones(256, bool)
    solid[list(separators)] = False
    solid = solid[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.append(False, solid), np.append(solid, False)
    starts = np.flatnonzero(after[:-1] & (~before[:-1] | edge[:-1]))
    ends = np.flatnonzero(solid & (~after[1:] | edge[1:])) + 1
    kept = data[solid]
    if lower:
        kept = np.where((kept >= 65) & (kept <= 90), kept + 32, kept).astype(np.uint8)
    bounds = np.append(0, np.cumsum(ends - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(kept))
    return words, np.searchsorted(starts, offsets), np.append(starts, len(data))


def pack(values: np.ndarray, level: int = 1) -> bytes:
    """Byte planes of an integer array, each compressed with zstandard; small or sorted deltas shrink most."""
    values = np.ascontiguousarray(values)
    size = values.dtype.itemsize
    planes = values.view(np.uint8).reshape(-1, size).T
    press = zstandard.ZstdCompressor(level=level)
    parts = [press.compress(plane.tobytes()) for plane in planes]
    head = np.array([len(values), size, *map(len, parts)], "<u8")
    return head.tobytes() + b"".join(parts)


def unpack(blob: bytes, kind: str) -> np.ndarray:
    """The array that ``pack`` was given, of the numpy type ``kind``."""
    n, size = (int(x) for x in np.frombuffer(blob, "<u8", 2))
    lengths = np.frombuffer(blob, "<u8", size, 16).astype(np.int64)
    at, opened = 16 + 8 * size, zstandard.ZstdDecompressor()
    out = np.empty((n, size), np.uint8)
    for k, length in enumerate(lengths):
        if n:
            out[:, k] = np.frombuffer(opened.decompress(blob[at:at + length], max_output_size=n), np.uint8)
        at += int(length)
    return out.reshape(-1).view(kind) if n else np.zeros(0, kind)


def pack_sorted(values: np.ndarray) -> bytes:
    """Pack an ascending uint64 array by its differences."""
    return pack(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(unpack(blob, "<u8"), dtype=np.uint64)


def pack_repeated(values: np.ndarray) -> bytes:
    """Pack a uint64 array in which values recur: the distinct ones, and where each entry stands among them."""
    distinct, at = np.unique(values, return_inverse=True)
    head = pack_sorted(distinct)
    return np.array([len(head)], "<u8").tobytes() + head + pack(at.astype("<u4"))


def unpack_repeated(blob: bytes) -> np.ndarray:
    middle = 8 + int(np.frombuffer(blob, "<u8", 1)[0])
    return unpack_sorted(blob[8:middle])[unpack(blob[middle:], "<u4")]


def press(data: np.ndarray) -> bytes:
    """Bytes compressed with zstandard, as frames that know their size."""
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(data))


def unpress(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob)


def pack_strings(strings: pa.Array) -> bytes:
    """Lengths and bytes of a large_string array, compressed; sorted strings shrink most."""
    data, bounds = text_bytes(strings)
    lengths = pack(np.diff(bounds).astype("<u4"))
    return np.array([len(lengths), len(data)], "<u8").tobytes() + lengths + zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(data))


def unpack_strings(blob: bytes) -> pa.Array:
    middle, size = (int(x) for x in np.frombuffer(blob, "<u8", 2))
    bounds = np.append(0, np.cumsum(unpack(blob[16:16 + middle], "<u4"), dtype=np.int64))
    data = zstandard.ZstdDecompressor().decompress(blob[16 + middle:], max_output_size=size) if size else b""
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))


def parcels(keys: np.ndarray, n_shards: int) -> list[tuple[int, np.ndarray]]:
    """For each shard with keys its number and the positions of its keys; ascending ``keys`` stay so."""
    shard = (mix(keys) % np.uint64(n_shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    ends = np.searchsorted(shard[order], np.arange(n_shards + 1))
    return [(k, order[ends[k]:ends[k + 1]]) for k in range(n_shards) if ends[k] < ends[k + 1]]


def as_rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)
