"""Suffix sorting by induction with queues on disk.

The suffixes that begin a rise after a fall are named by what stands between them, the
string of names is sorted by the same induction, and from the order of these suffixes that of
all others follows: scanning the sorted ones, each places the suffix one symbol longer into
the queue of that symbol.  A queue keeps the order in which suffixes arrive, so taking the
queues by symbol is taking the least suffix first.  Entries carry the length of the prefix
they share with their neighbour; it follows from the least such length between their sources.
"""

from __future__ import annotations

import os
from tempfile import TemporaryDirectory

import numpy as np

from cellwright.llm.text import prefix_hashes, span_hashes

Entries = tuple[np.ndarray, np.ndarray]
NONE: Entries = (np.zeros(0, np.int64), np.zeros(0, np.int16))
#: Sources handled at once, and entries that all queues together hold in memory.
BATCH, IN_MEMORY = 1 << 16, 1 << 23


class SymbolQueues:
    """First-in, first-out queues of (suffix, shared prefix), one for each symbol, written to disk when long."""

    def __init__(self, folder: str) -> None:
        self.folder, self.held, self.size, self.on_disk = folder, {}, 0, set()

    def put(self, symbol: int, entries: Entries) -> None:
        self.held.setdefault(symbol, []).append(entries)
        self.size += len(entries[0])
        if self.size > IN_MEMORY:
            for key, parts in self.held.items():
                for kind in (0, 1):
                    with open(f"{self.folder}/{key}.{kind}", "ab") as file:
                        np.concatenate([part[kind] for part in parts]).tofile(file)
                self.on_disk.add(key)
            self.held, self.size = {}, 0

    def take(self, symbol: int) -> Entries:
        """All entries of a symbol, which leave its queue."""
        parts = self.held.pop(symbol, [])
        self.size -= sum(len(part[0]) for part in parts)
        if symbol in self.on_disk:
            paths = [f"{self.folder}/{symbol}.{kind}" for kind in (0, 1)]
            parts.insert(0, (np.fromfile(paths[0], np.int64), np.fromfile(paths[1], np.int16)))
            for path in paths:
                os.remove(path)
            self.on_disk.discard(symbol)
        if not parts:
            return NONE
        return parts[0] if len(parts) == 1 else tuple(np.concatenate(column) for column in zip(*parts, strict=True))


class _Inducer:
    """Places the predecessors of sources, given in order, into queues."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, symbols: int, width: int, queues: SymbolQueues) -> None:
        self.text, self.wanted, self.width, self.queues = text, wanted, width, queues
        self.since = np.full(symbols, -1, np.int16)  # least shared prefix of the sources after the symbol's last entry

    def place(self, sources: Entries, own: int) -> Entries:
        """Queue the predecessors; those that begin with ``own`` are returned instead."""
        same = []
        for at in range(0, len(sources[0]), BATCH):
            same.append(self._place(sources[0][at:at + BATCH], sources[1][at:at + BATCH], own))
        return tuple(np.concatenate(column) for column in zip(NONE, *same, strict=True))

    def _place(self, suffixes: np.ndarray, shared: np.ndarray, own: int) -> Entries:
        before = suffixes - 1
        index = np.flatnonzero((before >= 0) & self.wanted[before])
        symbols = self.text[before[index]]
        order = np.argsort(symbols, kind="stable")
        index, symbols = index[order], symbols[order]
        heads = np.flatnonzero(np.diff(symbols, prepend=-1))
        tails = np.append(heads[1:], len(symbols))[:len(heads)] - 1
        carried = np.zeros(len(index), np.int16)
        if self.width and len(index):
            within = least_between(shared, index[:-1] + 1, index[1:])
            carried[1:] = np.minimum(within + 1, self.width)
            first = np.minimum(np.minimum.accumulate(shared)[index[heads]], self.since[symbols[heads]])
            carried[heads] = np.minimum(first + 1, self.width)
        if self.width:
            self.since = np.minimum(self.since, shared.min())
            after = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.int16(self.width))
            self.since[symbols[heads]] = after[index[tails] + 1]
        same, before = NONE, before[index]
        for symbol, a, b in zip(symbols[heads].tolist(), heads.tolist(), (tails + 1).tolist(), strict=True):
            if symbol == own:
                same = before[a:b], carried[a:b]
            else:
                self.queues.put(symbol, (before[a:b], carried[a:b]))
        return same


def least_between(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least of ``values[begin..end]``, both included; ranges that run backwards give any value."""
    table, step = [values], 1
    while 2 * step <= len(values):
        table.append(np.minimum(table[-1][:-step], table[-1][step:]))
        step *= 2
    level = np.frexp(np.maximum(ends - begins + 1, 1).astype(np.float64))[1] - 1
    out = np.zeros(len(begins), values.dtype)
    for k in np.flatnonzero(np.bincount(level)):
        rows = np.flatnonzero((level == k) & (ends >= begins))
        out[rows] = np.minimum(table[k][begins[rows]], table[k][ends[rows] - (1 << int(k)) + 1])
    return out


class SuffixSorter:
    """Sorts the suffixes of integers that end with their only 0, by their first ``width`` symbols if that is given."""

    def __init__(self, text: np.ndarray, width: int, folder: str) -> None:
        self.text, self.width, self.folder = text, width, folder
        n = len(text)
        self.symbols = int(text.max()) + 1
        step = np.sign(np.diff(text.astype(np.int64), append=-1))
        turn = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
        self.falls = step[turn] < 0
        self.falls[-1] = False
        self.run = np.minimum(turn - np.arange(n) + 1, max(width, 1)).astype(np.int16)
        self.starts = np.flatnonzero(~self.falls[1:] & self.falls[:-1]) + 1

    def _induce(self, starts: np.ndarray, shared: np.ndarray, width: int):
        """Yield for each symbol, last first, its falling and then its rising suffixes, both in order.

        ``starts`` are the suffixes to begin with, in order at least within each symbol.
        """
        by_symbol = np.argsort(self.text[starts], kind="stable")
        starts, shared = starts[by_symbol], shared[by_symbol]
        bounds = np.searchsorted(self.text[starts], np.arange(self.symbols + 1))
        with TemporaryDirectory(dir=self.folder) as a, TemporaryDirectory(dir=self.folder) as b, TemporaryDirectory(dir=self.folder) as c:
            queues, done = SymbolQueues(a), SymbolQueues(b)
            inducer = _Inducer(self.text, self.falls, self.symbols, width, queues)
            for symbol in range(self.symbols):
                last, entries = None, queues.take(symbol)
                while len(entries[0]):
                    done.put(symbol, entries)
                    last, entries = entries[0][-1], inducer.place(entries, symbol)
                rising = starts[bounds[symbol]:bounds[symbol + 1]], shared[bounds[symbol]:bounds[symbol + 1]].copy()
                if len(rising[0]):
                    rising[1][0] = 0 if last is None else min(self.run[last], self.run[rising[0][0]])
                    inducer.place(rising, -1)
            queues = SymbolQueues(c)
            inducer = _Inducer(self.text, ~self.falls, self.symbols, width, queues)
            for symbol in reversed(range(self.symbols)):
                parts, entries = [NONE], queues.take(symbol)
                while len(entries[0]):
                    parts.append(entries)
                    entries = inducer.place(entries, symbol)
                rising = tuple(np.concatenate(column) for column in zip(*parts, strict=True))
                falling = done.take(symbol)
                meet = np.int16(0)
                if len(falling[0]):
                    if len(rising[0]):
                        meet = min(self.run[falling[0][-1]], self.run[rising[0][-1]])
                    inducer.place((falling[0][::-1], np.append(meet, falling[1][:0:-1]).astype(np.int16)), -1)
                # the rising ones came last first, each with what it shares with the one after it
                yield falling, (rising[0][::-1], np.append(meet, rising[1][:0:-1]).astype(np.int16)[:len(rising[0])])

    def _sorted_starts(self) -> np.ndarray:
        """The suffixes to begin with, in order."""
        n, starts = len(self.text), self.starts
        if len(starts) < 2:
            return starts
        found = [rising[0] for _, rising in self._induce(starts, np.zeros(len(starts), np.int16), 0)]
        is_start = np.zeros(n, bool)
        is_start[starts] = True
        found = np.concatenate([np.array([n - 1]), *(part[part < n - 1] for part in found[::-1])])
        found = found[is_start[found]]
        number = np.zeros(n, np.int64)
        number[starts] = np.arange(len(starts))
        ends = np.append(starts[1:], n - 1)[number[found]] + 1
        hashes = span_hashes(prefix_hashes(self.text), found, ends)
        names = np.zeros(len(starts), np.int64)
        lengths = ends - found
        names[number[found]] = np.cumsum(np.append(0, (hashes[1:] != hashes[:-1]) | (lengths[1:] != lengths[:-1])))
        distinct = int(names.max()) + 1
        if distinct < len(names) and distinct * 64 <= len(names):
            inner = SuffixSorter(names, 0, self.folder)
            parts = [np.concatenate([falling[0], rising[0]]) for falling, rising in inner.sorted_suffixes()]
            return starts[np.concatenate(parts[::-1])]
        covered = 1
        while distinct < len(names) and (not self.width or covered < self.width):
            later = np.append(names[covered:], np.full(min(covered, len(names)), -1))[:len(names)]
            _, names = np.unique(names * (len(names) + 1) + later + 1, return_inverse=True)
            distinct, covered = int(names.max()) + 1, 2 * covered
        return starts[np.argsort(names, kind="stable")]

    def _shared(self, suffixes: np.ndarray) -> np.ndarray:
        """Prefix that each suffix shares with the one before it, up to ``width``."""
        running, n = prefix_hashes(self.text), len(self.text)
        a, b = suffixes[:-1], suffixes[1:]
        room = np.minimum(n - np.maximum(a, b), self.width)
        low = np.zeros(len(a), np.int64)
        step = 1 << int(self.width).bit_length()
        while step:
            longer = low + step
            fits = np.flatnonzero(longer <= room)
            same = span_hashes(running, a[fits], a[fits] + longer[fits]) == span_hashes(running, b[fits], b[fits] + longer[fits])
            low[fits[same]] += step
            step //= 2
        return np.append(0, low).astype(np.int16)[:len(suffixes)]

    def sorted_suffixes(self):
        """Yield for each symbol, last first, the two ordered halves of its suffixes.

        Each suffix comes with the length of the prefix it shares with the one before it among
        those of its symbol, up to ``width``.
        """
        starts = self._sorted_starts()
        shared = self._shared(starts) if self.width else np.zeros(len(starts), np.int16)
        for symbol, (falling, rising) in zip(reversed(range(self.symbols)), self._induce(starts, shared, self.width), strict=True):
            if symbol == 0:
                rising = np.array([len(self.text) - 1]), np.zeros(1, np.int16)
            yield falling, rising


def repeated_starts(strings: list[bytes], width: int, folder: str) -> np.ndarray:
    """Mark, in the strings joined each with one byte after it, where a ``width``-byte string starts that starts elsewhere too.

    Matches never run over the end of a string.
    """
    # numpy orders 16-bit numbers several times faster than longer ones
    joined = np.frombuffer(b"\0".join([*strings, b"\0"]), np.uint8).astype(np.int16) + 2
    joined[np.cumsum([len(s) + 1 for s in strings]) - 1] = 1
    joined[-1] = 0
    marked = np.zeros(len(joined), bool)
    for falling, rising in SuffixSorter(joined, width, folder).sorted_suffixes():
        suffixes, shared = (np.concatenate(column) for column in zip(falling, rising, strict=True))
        again = np.flatnonzero(shared >= width)
        marked[suffixes[again]] = marked[suffixes[again - 1]] = True
    lengths = np.array([len(s) + 1 for s in strings], dtype=np.int64)
    room = np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum()) - 1
    return marked[:-1] & (room >= width)
