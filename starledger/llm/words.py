"""Words of many texts at once: where they stand and a 64-bit hash of each, with numpy.

A word is a maximal run of word bytes. The hash of a word is a polynomial over its
bytes (A-Z folded to a-z), taken from prefix sums, so that no Python object is made
per word. Texts are handled in blocks that end between words, which bounds the
working memory whatever the length of a text.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 18
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    with np.errstate(over="ignore"):
        done, step = 1, np.uint64(base)
        while done < n:
            size = min(done, n - done)
            out[done:done + size] = out[:size] * step
            step, done = step * step, done + size
    return out


def byte_classes(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Words of letters, digits and everything outside ASCII.
ALPHANUMERIC = byte_classes(lambda b: chr(b).isalnum() if b < 128 else True)
#: Words between white space: space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = byte_classes(lambda b: b not in (32, 9, 10, 11, 12, 13))

FOLDED = np.arange(1, 257, dtype=np.uint64)
FOLDED[65:91] = FOLDED[97:123]
PLAIN = np.arange(1, 257, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class WordScanner:
    """Finds and hashes the words of texts laid end to end in one byte buffer."""

    def __init__(self, classes: np.ndarray):
        self.classes = classes
        self.up = self.down = np.ones(0, np.uint64)

    def scan(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and first bytes of all words, and for each text the number of its first word
        (one more entry at the end). ``bounds`` are the texts' first bytes, as in ``text_buffer``."""
        hashes, starts = [], []
        at, cuts = 0, np.unique(bounds)
        while at < len(raw):
            end = self._end(raw, at, cuts)
            h, s = self._block(raw[at:end], cuts[np.searchsorted(cuts, at):np.searchsorted(cuts, end)] - at)
            hashes.append(h)
            starts.append(s + at)
            at = end
        hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        return hashes, starts, np.searchsorted(starts, bounds)

    def _end(self, raw: np.ndarray, at: int, cuts: np.ndarray) -> int:
        size = BLOCK
        while at + size < len(raw):
            gaps = np.flatnonzero(~self.classes[raw[at + size // 2:at + size]])
            if len(gaps):
                return at + size // 2 + int(gaps[-1]) + 1
            text_end = cuts[np.searchsorted(cuts, at + size, side="right") - 1]
            if text_end > at:
                return int(text_end)
            size *= 2
        return len(raw)

    def _block(self, raw: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inside = self.classes[raw]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        before[cuts] = False
        starts = np.flatnonzero(inside & ~before)
        if not len(starts):
            return np.zeros(0, np.uint64), starts
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        after[cuts[cuts > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return self._hash(raw, starts, ends), starts

    def _hash(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
        if len(self.up) <= len(raw):
            self.up = _powers(BASE, len(raw) + 1)
            self.down = _powers(pow(BASE, -1, 1 << 64), len(raw) + 1)
        with np.errstate(over="ignore"):
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(values[raw] * self.up[:len(raw)], out=sums[1:])
            return mix((sums[ends] - sums[starts]) * self.down[starts])

    def hash_spans(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of given spans, in order, letter case regarded."""
        out, at = [], 0
        while at < len(starts):
            end = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
            low = starts[at]
            out.append(self._hash(raw[low:ends[end - 1]], starts[at:end] - low, ends[at:end] - low, PLAIN))
            at = end
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def hash_words(text: str, classes: np.ndarray) -> np.ndarray:
    raw = np.frombuffer(text.encode(), np.uint8)
    return WordScanner(classes).scan(raw, np.array([0, len(raw)]))[0]


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of ``size`` consecutive words, one for each place (texts' ends not regarded)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    with np.errstate(over="ignore"):
        for k in range(1, size):
            out = out * np.uint64(BASE) + hashes[k:k + n]
    return mix(out)
