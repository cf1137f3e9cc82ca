"""Vectorised 64-bit hashes of words, shingles and longer runs of text.

Tasks get texts as Arrow arrays and hash a whole batch with numpy, without a
Python object per word. A run of values ``v[s:e]`` is hashed by a polynomial
over the integers modulo 2**64 whose prefix sums give every run's hash in a
few array operations. Byte values come from a fixed random table, so two
different words collide with a probability of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_SEGMENT = 1 << 20  # bytes hashed at once

_ASCII_SPACE = [0x20, *range(0x09, 0x0E)]
_ASCII_MARKS = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]

_VALUE = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
_VALUE[ord("A"): ord("Z") + 1] = _VALUE[ord("a"): ord("z") + 1]
#: The same values, but ASCII punctuation at the end of a word doesn't count.
_LETTERS = _VALUE.copy()
_LETTERS[_ASCII_MARKS] = 0


def _in_word(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


#: Words are runs of bytes that are not ASCII white space.
SPACED = _in_word(_ASCII_SPACE)
#: Words end at ASCII punctuation, control characters and white space.
BARE = _in_word([*range(0x21), 0x7F, *_ASCII_MARKS])


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                steps = np.full(max(n, _SEGMENT), base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all 64 bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[s:e]`` for each pair of ascending, disjoint bounds."""
    out = np.empty(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(values) + _SEGMENT, _SEGMENT)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        lo, hi = starts[a], ends[b - 1]
        up, down = _POWERS.get(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(values[lo:hi] * up[: hi - lo], dtype=np.uint64, out=sums[1:])
        out[a:b] = (sums[ends[a:b] - lo] - sums[starts[a:b] - lo]) * down[starts[a:b] - lo]
    return mixed(out)


class Words:
    """Every word of a batch of texts.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) run over
    all texts; text ``i`` owns the words ``bounds[i]:bounds[i + 1]`` and the
    bytes ``texts[i]:texts[i + 1]``. A null text counts as empty. With
    ``loose`` words are equal whatever ASCII punctuation ends them.
    """

    def __init__(self, column: pa.Array, alphabet: np.ndarray = SPACED, loose: bool = False) -> None:
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        self.texts = offsets - offsets[0]
        self.data = data = data[offsets[0]: offsets[-1]]
        inside = alphabet[data]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = self.texts[(self.texts > 0) & (self.texts < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.bounds = np.searchsorted(self.starts, self.texts)
        self.hashes = run_hashes(_Lazy(data, _LETTERS if loose else _VALUE), self.starts, self.ends)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words and each text's bounds in them.

        A text with fewer words has one shingle, its whole word sequence; a
        text without words has none. Repeats are kept.
        """
        words = np.diff(self.bounds)
        counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        first = np.repeat(self.bounds[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
        length = np.repeat(np.minimum(words, width), counts)
        value = length.astype(np.uint64)
        for j in range(width):
            if width > 1 and len(length) and length.min() <= j:
                part = j < length
                value[part] = value[part] * np.uint64(_BASE) + self.hashes[first[part] + j]
            else:
                value = value * np.uint64(_BASE) + self.hashes[first + j]
        return mixed(value), bounds


class _Lazy:
    """Byte values looked up segment by segment, to hold few 8-byte copies."""

    def __init__(self, data: np.ndarray, values: np.ndarray) -> None:
        self.data, self.values = data, values

    def __len__(self) -> int:
        return len(self.data)

    def __getitem__(self, part: slice) -> np.ndarray:
        return self.values[self.data[part]]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each;
    a longer text forms a run of its own."""
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes.astype(np.int64)) // most_bytes
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    for a, b in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(a, b - a)
