"""Words and byte windows of whole text columns, as NumPy arrays.

The text operators look at every word, or every byte window, of every text.
Python objects per word would dominate their cost, so the UTF-8 bytes of an
Arrow column are handled as one array: word borders come from a 256-entry byte
table, and the hash of any stretch of bytes from two prefix sums. The hash is a
polynomial modulo 2**64 with an odd base, so the value of a stretch depends on
its bytes alone, in every process and on every machine.

Columns are worked through in chunks of about ``CHUNK_BYTES`` (a longer text is
a chunk of its own), which bounds memory whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _ascii_word_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[128:] = True
    for low, high in ((48, 57), (65, 90), (97, 122)):
        table[low : high + 1] = True
    return table


#: Bytes of words: ASCII letters and digits, and every byte of other characters.
WORD = _ascii_word_table()
#: Bytes that ASCII white space does not separate.
NOT_SPACE = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_of_character() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable characters of Latin-1 stand for themselves, and the other bytes, in
    order, are the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


class Chunk:
    """Some consecutive texts: ``data`` holds their bytes, ``bounds`` where each begins and the end."""

    def __init__(self, first_row: int, data: np.ndarray, bounds: np.ndarray):
        self.first_row, self.data, self.bounds = first_row, data, bounds
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each run of ``table`` bytes, and where each text's runs begin in them."""
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = table[self.data]
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A text that ends in a word touches the next one's first word.
        inner = self.bounds[1:-1]
        joined = inner[inside[inner] & inside[inner + 1]]
        starts[joined] = True
        ends[joined] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each stretch."""
        up, down = _Powers.of(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])


def chunks(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = CHUNK_BYTES, text: bool = True) -> Iterator[Chunk]:
    """The texts of a string column in order, nulls as empty texts; without ``text``, of a binary one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string() if text else pa.large_binary()), "" if text else b"")
    if lower:
        column = pc.utf8_lower(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def shingles(hashes: np.ndarray, firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive words of each text, and where each text's begin.

    ``hashes`` and ``firsts`` are word hashes and each text's first word. A
    text of fewer words has one shingle of all of them, an empty text none.
    """
    counts = np.diff(firsts)
    kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(out[-1]) + np.repeat(firsts[:-1] - out[:-1], kept)
    last = np.repeat(firsts[1:], kept)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        here = at + k
        word = np.where(here < last, hashes[np.minimum(here, max(len(hashes) - 1, 0))], np.uint64(k)) if len(hashes) else total
        total = total * np.uint64(_BASE) + word
    return mix(total), out
