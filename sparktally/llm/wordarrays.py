"""Words of whole Arrow text columns as numpy arrays.

The operators that run numpy inside tasks share one way to read text: a text
column is cut into slices of whole rows, and all words of a slice are found and
hashed at once from its UTF-8 bytes.  Memory is bounded by the slice size or by
the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SEGMENT_BYTES = 1 << 20

# Odd constants of the polynomial word hash and its 64-bit mixing steps.
BASE = 0x9E6C63D0876A9A47
STEP = 0xD6E8FEB86659FD93
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def separator_table(*ranges: tuple[int, int]) -> np.ndarray:
    """Marks the byte values inside the inclusive ``ranges`` as separators."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


WHITE_SPACE = separator_table((0x09, 0x0D), (0x20, 0x20))
# Everything in ASCII but digits and lower-case letters.
NOT_ALPHANUMERIC = separator_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Slice(NamedTuple):
    first: int           # row of the column at which the slice begins
    data: np.ndarray     # UTF-8 bytes of all its texts, one after the other
    offsets: np.ndarray  # where each text begins, and the end of the last


class Words(NamedTuple):
    hashes: np.ndarray   # uint64
    rows: np.ndarray     # row of each word within the slice
    starts: np.ndarray   # byte offsets within the slice
    ends: np.ndarray


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of rows of at most ``max_bytes``, or one row. Null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:count]


def words_of(part: Slice, separators: np.ndarray, lower: bool = False) -> Words:
    """All words (maximal runs of bytes that are no separators) of a slice, hashed.

    A word's hash depends on its bytes alone.  With ``lower``, A-Z count as a-z.
    """
    data = LOWER[part.data] if lower else part.data
    inside = ~separators[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    begins = part.offsets[:-1][np.diff(part.offsets) > 0]
    starts_here[begins] |= inside[begins]  # a text also ends the words of the one before it
    ends_here[begins[1:] - 1] |= inside[begins[1:] - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    inverse = pow(BASE, -1, 1 << 64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT_BYTES, side="right")))
        low, high = starts[at], ends[upto - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, high - low), out=sums[1:])
        first = starts[at:upto] - low
        hashes[at:upto] = (sums[ends[at:upto] - low] - sums[first]) * _powers_of(inverse, high - low)[first]
        at = upto
    rows = np.searchsorted(part.offsets, starts, side="right") - 1
    return Words(mix(hashes), rows, starts, ends)


def window_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of one text, and the index of its first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(rows[:count] == rows[size - 1:])
    total = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * np.uint64(pow(STEP, k + 1, 1 << 64))
    return mix(total[first]), first


def repeated_places(hashes: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that lie in a run of ``size`` words that occurs more than once in their text."""
    windows, first = window_hashes(hashes, rows, size)
    order = np.argsort(windows)
    order = order[np.argsort(rows[first[order]], kind="stable")]
    same = (windows[order[1:]] == windows[order[:-1]]) & (rows[first[order[1:]]] == rows[first[order[:-1]]])
    often = np.zeros(len(windows), dtype=bool)
    often[order[1:]] |= same
    often[order[:-1]] |= same
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, first[often], 1)
    np.add.at(change, first[often] + size, -1)
    return np.cumsum(change)[:-1] > 0


def repeated_words(hashes: np.ndarray, rows: np.ndarray, size: int, texts: int) -> np.ndarray:
    """For each of ``texts`` texts, how many words lie in a run of ``size`` words that occurs more than once in it."""
    return np.bincount(rows[repeated_places(hashes, rows, size)], minlength=texts)
