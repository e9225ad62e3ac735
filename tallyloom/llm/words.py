"""Whole texts as arrays of 64-bit word hashes.

Words are the longest runs of bytes other than space and ``\\t\\n\\v\\f\\r``.
Texts stay UTF-8 throughout: every separator is one ASCII byte, so byte
positions never fall inside a character.  All steps are NumPy passes over the
bytes of an Arrow column; no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
# Bytes hashed at a time, for which a task needs about a hundred times the memory; a longer text is one piece of its own.
CHUNK_BYTES = 1 << 18

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[np.frombuffer(SEPARATORS, dtype=np.uint8)] = False
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
# Odd, hence invertible modulo 2**64.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}
# Capitals, other letters and digits count as one of their kind in a word's shape.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("a"):ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")
_RUNS = np.isin(np.arange(256), [ord("A"), ord("a"), ord("0")])


class Words(NamedTuple):
    """Words of some texts: text ``i`` owns words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray   # uint64 per word
    offsets: np.ndarray  # int64, one more than texts
    starts: np.ndarray   # byte position of each word in ``data``
    ends: np.ndarray
    data: np.ndarray     # uint8, the texts' bytes back to back


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, size: int) -> np.ndarray:
    """``base ** 0 .. base ** (size - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1024), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:size]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every range, by prefix sums."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    inverse = _power(pow(base, -1, 2**64), len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and text offsets; a null is an empty text."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words(column: pa.Array, lower: bool = False, letters: np.ndarray = _IS_WORD) -> Iterator[tuple[int, Words]]:
    """Cut the column into pieces of about ``CHUNK_BYTES``: (first row, its words).

    With ``lower``, A-Z count as a-z; no other letter is folded.  ``letters``
    says of each byte whether words are made of it.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        piece = data[offsets[row]:offsets[stop]]
        bounds = offsets[row:stop + 1] - offsets[row]
        yield row, _words_of(piece, bounds, lower, letters)
        row = stop


def _words_of(data: np.ndarray, bounds: np.ndarray, lower: bool, letters: np.ndarray) -> Words:
    inside = letters[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    # A text's first and last byte also bound a word.
    filled = bounds[1:] > bounds[:-1]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[first] = inside[first]
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    table = _BYTE_VALUE_LOWER if lower else _BYTE_VALUE
    hashes = _range_hashes(table[data], starts, ends, _BYTE_BASE) if len(starts) else np.empty(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data)


def shape_hashes(found: Words) -> np.ndarray:
    """Hash of each word's shape: its text with runs of capitals, other letters and digits as one sign each."""
    shapes = _SHAPE[found.data]
    kept = np.ones(len(shapes), dtype=bool)
    kept[1:] = (shapes[1:] != shapes[:-1]) | ~_RUNS[shapes[1:]]
    kept[found.starts] = True
    places = np.concatenate(([0], np.cumsum(kept)))
    if not len(found.starts):
        return np.empty(0, np.uint64)
    return mix(_range_hashes(_BYTE_VALUE[shapes[kept]], places[found.starts], places[found.ends], _BYTE_BASE) + np.uint64(1))


def window_hashes(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive words inside one text, and texts' offsets into them.

    Window ``j`` of text ``i`` starts at the text's ``j``-th word.
    """
    counts = np.maximum(np.diff(found.offsets) - width + 1, 0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    starts = np.repeat(found.offsets[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    if not len(starts):
        return np.empty(0, np.uint64), offsets
    return hash_ranges(found.hashes, starts, starts + width), offsets


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word sequences ``hashes[start:end]``; equal sequences have equal hashes."""
    return _range_hashes(hashes, starts, ends, _WORD_BASE)


def sequence_hashes(found: Words) -> np.ndarray:
    """Hash of each text's whole word sequence."""
    if not len(found.hashes):
        return np.zeros(len(found.offsets) - 1, np.uint64)
    return hash_ranges(found.hashes, found.offsets[:-1], found.offsets[1:])
