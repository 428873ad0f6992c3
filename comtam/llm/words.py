"""Words and word shingles of whole texts as 64-bit hashes, a batch at a time.

A word is a run of bytes that are neither a space nor one of the control
characters tab to carriage return; A-Z count as a-z. The work is done on the
UTF-8 bytes of an Arrow column with array operations, so no Python object is
made for a word. Long columns are cut into pieces of whole texts first, which
bounds the memory to a multiple of the larger of ``PIECE_BYTES`` and one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_LENGTH = np.uint64(0xD1342543DE82EF95)
_NEXT_WORD = np.uint64(0xA0761D6478BD642F)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=np.int8)
_IN_WORD[[32, *range(9, 14)]] = 0
_IN_BARE_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)], dtype=np.int8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    if base not in _tables or len(_tables[base]) < n:
        table = np.full(max(n, PIECE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _tables[base] = np.multiply.accumulate(table)
    return _tables[base][:n]


def utf8_pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of whole texts, of ``size`` bytes or one
    text; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of consecutive texts starts and ends. With ``bare``,
    ASCII punctuation separates words as white space does."""
    return runs_within(data, offsets, _IN_BARE_WORD if bare else _IN_WORD)


def runs_within(data: np.ndarray, offsets: np.ndarray, belongs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of bytes for which ``belongs`` is 1 starts and ends."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = belongs[data]
    change = np.diff(inside)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = np.unique(offsets[1:-1])  # the end of a text ends its last word
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each word that stands between ``starts`` and ``ends``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    value = (sums[ends] - sums[starts]) * _powers(_UNBASE, len(data) + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64) * _LENGTH)


def word_hashes(data: np.ndarray, offsets: np.ndarray, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, offset of each text's first word)."""
    starts, ends = word_spans(data, offsets, bare)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of ``size`` words, offsets by text), in text order and
    with repeats. A text of fewer words gives its whole sequence as one
    shingle; a text without words gives none."""
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    first = np.arange(out[-1]) - np.repeat(out[:-1] - offsets[:-1], made)
    left = np.repeat(offsets[1:], made) - first
    value = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        there = left > k
        value = np.where(there, mix(value * _NEXT_WORD + words[np.minimum(first + k, len(words) - 1)] + np.uint64(k)), value)
    return value, out


def shingle_sets(column: pa.Array, bare: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, shingles, offsets): each text's distinct shingles, ascending."""
    for first, data, offsets in utf8_pieces(column):
        shingles, at = shingle_hashes(*word_hashes(data, offsets, bare))
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        order = np.argsort(shingles, kind="stable")
        order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
        shingles, text = shingles[order], text[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
        yield first, shingles[new], np.searchsorted(text[new], np.arange(len(at)))
