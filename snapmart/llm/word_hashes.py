"""64-bit hashes of the words of many texts at once, in numpy.

Texts arrive as an Arrow string column. They are cut into blocks of a few MB, so
memory stays bounded whatever the size of a batch; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value spread over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows; null texts have no bytes."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, where each word starts in data, and the words before each text.

    Words are runs of bytes that are no separators; they end with their text.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    apart = separators[data]
    before = np.empty(len(data), bool)
    before[0] = True
    before[1:] = apart[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(before & ~apart)
    words_before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, words_before
    # A word's hash is a polynomial of its bytes: sums over the whole block, then moved to position 0.
    values = _BYTE_VALUES[LOWER[data]]
    values[apart] = 0
    sums = np.add.reduceat(values * _powers(_FACTOR, len(data)), starts)
    return mixed(sums * _powers(_INVERSE, len(data))[starts]), starts, words_before


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; those for one block are kept."""
    kept = _known_powers.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, BLOCK_BYTES), base)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if len(kept) <= 4 * BLOCK_BYTES:
            _known_powers[int(base)] = kept
    return kept[:n]


def hashed_words_in_parts(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, part_bytes: int = 4 * BLOCK_BYTES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Same as hashed_words, but long data is hashed in parts that end at separators, so memory stays small beside it."""
    found, at = [], 0
    while at < len(data):
        end = min(at + part_bytes, len(data))
        while end < len(data):
            gaps = np.flatnonzero(separators[data[end : end + part_bytes]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + part_bytes, len(data))
        inner = offsets[(offsets > at) & (offsets < end)] - at
        hashes, starts, _ = hashed_words(data[at:end], np.concatenate(([0], inner, [end - at])), separators)
        found.append((hashes, starts + at))
        at = end
    hashes = np.concatenate([*(h for h, _ in found), np.zeros(0, np.uint64)])
    starts = np.concatenate([*(s for _, s in found), np.zeros(0, np.int64)])
    return hashes, starts, np.searchsorted(starts, offsets)
