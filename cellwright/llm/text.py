"""Words and hashes of a text as numpy arrays over its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: the blank and the control characters from tab to carriage return.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _table(members: object) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Every byte that is not a blank: words as readers see them, punctuation included.
NON_BLANK = ~_table(BLANKS)
#: ASCII digits and letters and every byte of a non-ASCII character: words without punctuation.
LETTERS_AND_DIGITS = _table([*b"0123456789", *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def as_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text; null has none."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case and all others as they are."""
    return _LOWER[data]


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the maximal runs of bytes marked in ``word_bytes``."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers, at least, of the hash multiplier and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        up, down = np.full(size, _MULTIPLIER), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of ``data``; ``span_hashes`` reads any substring's hash from it."""
    up, _ = powers(len(data) + 1)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=running[1:])
    return running


def span_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each substring, equal for equal bytes wherever they stand."""
    _, down = powers(len(running))
    return mix((running[ends] - running[starts]) * down[starts])


def word_hashes(data: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """One hash per word, in the order of the text."""
    starts, ends = word_spans(data, word_bytes)
    return span_hashes(prefix_hashes(data), starts, ends)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` consecutive words; none if there are fewer words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for i in range(1, n):
        total = total * _MULTIPLIER + words[i:i + count]
    return mix(total)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles, A-Z in lower case.

    A text of fewer words, but not none, has its whole word sequence as one shingle.
    """
    words = word_hashes(lower_ascii(as_bytes(text)), NON_BLANK)
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else words
