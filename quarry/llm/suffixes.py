"""Suffix arrays by induced sorting, with whole-array steps in place of single moves."""

from __future__ import annotations

import numpy as np


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last is larger than the end that follows it."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = np.searchsorted(differs, np.arange(len(text)))
    smaller = np.append(text[differs] < text[differs + 1], False)
    return smaller[following]


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray, symbols: int) -> np.ndarray:
    """All suffixes in order, from the leftmost smaller ones in theirs.

    One pass over the symbols puts each larger suffix behind the one that
    follows it in the text, a second pass back does so for the smaller ones.
    A symbol's suffixes move together; repeated symbols take a wave each.
    """
    n = len(text)
    starts = [leftmost[at] for at in by_symbol(text[leftmost], symbols)]
    larger = [[] for _ in range(symbols)]
    if n and not smaller[n - 1]:
        larger[text[n - 1]].append(np.array([n - 1]))

    def spread(found: np.ndarray, wanted: bool, into: list, symbol: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[smaller[before] == wanted]
        own = text[before]
        rest = before[own != symbol]
        if len(rest):
            order = np.argsort(text[rest], kind="stable")
            rest = rest[order]
            cuts = np.flatnonzero(np.diff(text[rest])) + 1
            for part in np.split(rest, cuts):
                into[text[part[0]]].append(part)
        return before[own == symbol]

    for symbol in range(symbols):
        wave = np.concatenate([np.zeros(0, np.int64), *larger[symbol]])
        larger[symbol] = [wave]
        while len(wave):
            wave = spread(wave, False, larger, symbol)
            larger[symbol].append(wave)
        spread(starts[symbol], False, larger, symbol)
    small, out = [[] for _ in range(symbols)], []
    for symbol in reversed(range(symbols)):
        wave = np.concatenate([np.zeros(0, np.int64), *small[symbol]])
        small[symbol] = [wave]
        while len(wave):
            wave = spread(wave, True, small, symbol)
            small[symbol].append(wave)
        own = np.concatenate(larger[symbol])
        spread(own[::-1], True, small, symbol)
        out += [np.concatenate(small[symbol]), own[::-1]]
    return np.concatenate(out)[::-1] if out else np.zeros(0, np.int64)


def by_symbol(values: np.ndarray, symbols: int) -> list[np.ndarray]:
    """Positions of each symbol, in order."""
    order = np.argsort(values, kind="stable")
    return np.split(order, np.searchsorted(values[order], np.arange(1, symbols)))


def rank_suffixes(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, ranked by twice as many names each time."""
    rank, step = names.astype(np.int64), 1
    while True:
        later = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        key = rank * (len(rank) + int(rank.max(initial=0)) + 2) + later
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])[:len(key)]
        rank = np.empty(len(key), np.int64)
        rank[order] = new
        if not len(key) or new[-1] == len(key) - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray, symbols: int = 257) -> np.ndarray:
    """Starts of all suffixes of ``text`` (whole numbers below ``symbols``) in ascending order."""
    text = text.astype(np.int64)
    smaller = suffix_types(text) if len(text) else np.zeros(0, bool)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # the first induction orders the stretches between leftmost smaller suffixes; equal ones share a name
        order = induce(text, smaller, leftmost, symbols)
        is_start = np.zeros(len(text), bool)
        is_start[leftmost] = True
        order = order[is_start[order]]
        ends = np.append(leftmost[1:] + 1, len(text))[np.searchsorted(leftmost, order)]
        lengths = ends - order
        same = lengths[1:] == lengths[:-1]
        at, k = np.flatnonzero(same), 0
        while len(at):
            at = at[k < lengths[at]]
            differs = text[order[at] + k] != text[order[at + 1] + k]
            same[at[differs]] = False
            at, k = at[~differs], k + 1
        # the last stretch ends with the text and is like no other
        last = order == leftmost[-1]
        same &= ~(last[1:] | last[:-1])
        names = np.empty(len(text), np.int64)
        names[order] = np.concatenate([[0], np.cumsum(~same)])
        leftmost = leftmost[rank_suffixes(names[leftmost])]
    return induce(text, smaller, leftmost, symbols)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position of the text, how many symbols (up to ``most``) its suffix shares with the one ordered before it."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    common, at = np.zeros(len(text), np.int64), np.flatnonzero(before >= 0)
    for k in range(most):
        at = at[np.maximum(at, before[at]) + k < len(text)]
        at = at[text[at + k] == text[before[at] + k]]
        common[at] += 1
    return common
