"""Word and shingle hashes of whole Arrow batches of text, computed with numpy.

Words are maximal runs of bytes other than ASCII white space (0x09-0x0D, 0x20).
ASCII letters hash alike in either case. Work proceeds in slices of a megabyte,
which takes some thirty times as much memory for hashes and positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# For work that keeps a lot for each text, as a worker process doesn't give all its memory back.
SMALL_SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix64(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]


class _Powers:
    """Powers of an odd base modulo 2**64, extended as longer slices turn up."""

    def __init__(self, base: np.uint64):
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            factors = np.full(max(n, 1 << 16), self.base, dtype=np.uint64)
            factors[0] = 1
            self.table = np.cumprod(factors, dtype=np.uint64)
        return self.table[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    n, start = len(column), column.offset
    _, offsets, data = column.buffers()
    if n == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64)[start:start + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def prefix_hashes(data: np.ndarray, fold_case: bool) -> np.ndarray:
    """Running polynomial hash: entry i covers the first i bytes."""
    codes = (_BYTE_CODE_FOLDED if fold_case else _BYTE_CODE)[data]
    codes *= _POWERS.upto(len(data))
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes, out=running[1:])
    return running


def range_hashes(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges [start, end); equal strings give equal values anywhere."""
    raw = (running[ends] - running[starts]) * _INVERSES.upto(len(running))[starts]
    return mix64(raw + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words of each row."""
    padded = np.zeros(len(data) + 1, dtype=bool)
    padded[:-1] = _IS_WORD[data]
    begins = padded[:-1].copy()
    begins[1:] &= ~padded[:-2]
    ends = padded[:-1] & ~padded[1:]
    # A row's first byte begins a word and its last byte ends one, whatever stands next to it.
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = padded[first]
    ends[last] = padded[last]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    return starts, np.flatnonzero(ends) + 1, counts


_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[[ord(mark) for mark in ".,;:!?"]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[ord(letter) for letter in ascii_letters]] = True


def split_closing_marks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Makes a mark that closes a word, as in "word.", a word of its own."""
    splits = _CLOSING[data[ends - 1]] & (ends - starts > 1)
    splits[splits] = _LETTER[data[ends[splits] - 2]]
    places = np.flatnonzero(splits) + 1
    marks = ends[splits] - 1
    return np.insert(starts, places, marks), np.insert(ends, places - 1, marks)


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True
) -> np.ndarray:
    """The 64-bit hash of every word."""
    return stem_hashes(data, starts, ends, (), fold_case)[0]


def stem_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...], fold_case: bool = True
) -> np.ndarray:
    """A row with the hash of every word, and one with that of its first bytes for each length."""
    out = np.empty((1 + len(lengths), len(starts)), dtype=np.uint64)
    at = 0
    while at < len(starts):
        # Slices hold whole words.
        low = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        first, last = starts[at:upto] - low, ends[at:upto] - low
        running = prefix_hashes(data[low:ends[upto - 1]], fold_case)
        out[0, at:upto] = range_hashes(running, first, last)
        for row, length in enumerate(lengths, 1):
            out[row, at:upto] = range_hashes(running, first, np.minimum(first + length, last))
        at = upto
    return out


def shingle_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of a row, and how many each row has.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    ends = np.cumsum(counts)
    n_shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.repeat(ends - counts, n_shingles)
    steps = np.arange(len(firsts)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    firsts = firsts + steps
    lasts = np.repeat(ends, n_shingles)
    out = np.zeros(len(firsts), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        present = firsts + k < lasts
        out = out * _BASE + np.where(present, padded[firsts + k], np.uint64(0))
    return mix64(out), n_shingles


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a string column that hold about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    totals = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        upto = int(np.searchsorted(totals, (totals[at - 1] if at else 0) + limit, side="right"))
        upto = max(at + 1, upto)
        yield at, upto
        at = upto
