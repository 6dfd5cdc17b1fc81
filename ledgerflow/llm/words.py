"""Words of many texts at once, as NumPy arrays over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Each word gets a 64-bit hash of its bytes, so later
steps compare words and word sequences as integers.  Hashes depend on the
content alone and agree between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = b"\t\n\x0b\x0c\r "
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be compared or masked."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of an array of texts.

    ``data``: the texts' bytes; ``offsets``: where each text begins there (one
    more than texts); ``starts`` and ``ends``: each word's bytes; ``bounds``:
    where each text's words begin among all words.  ``lower`` turns A-Z into
    a-z; other ``separators`` give other units, such as lines.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, separators: bytes = _SPACE):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first = int(offsets[0]) if len(offsets) else 0
        size = int(offsets[-1]) - first if len(offsets) else 0
        self.offsets = offsets - first if len(offsets) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8, size, first) if size else np.zeros(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        table = np.ones(256, bool)
        table[list(separators)] = False
        inside = table[self.data]
        before, after = np.zeros(size, bool), np.zeros(size, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.offsets[:-1][self.offsets[:-1] < size]] = False
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.bounds)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of a text's bytes, or of its words, are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[self.offsets if len(flags) == len(self.data) else self.bounds])

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(self):
            start = self.starts[at]
            stop = max(at + 1, int(np.searchsorted(self.ends, start + _CHUNK, "right")))
            data = self.data[start:self.ends[stop - 1]]
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
            begin, end = self.starts[at:stop] - start, self.ends[at:stop] - start
            out[at:stop] = mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(data))[begin]
                               + (end - begin).astype(np.uint64))
            at = stop
        return out


def run_hashes(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each ``begin`` up to ``end``, whatever their number."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)))]) if len(hashes) else np.zeros(1, np.uint64)
    return mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(hashes) + 1)[begin] + (end - begin).astype(np.uint64))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values; entry i begins at value i."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    if length == 1:
        return hashes
    half = length // 2
    halves = sequence_hashes(hashes, half)
    n = len(hashes) - length + 1
    out = mix(halves[:n] * _BASE + halves[half:half + n])
    return mix(out * _BASE + hashes[length - 1:]) if length % 2 else out


def within_text(words: Words, length: int) -> np.ndarray:
    """For each start of ``length`` consecutive words: whether they all lie in one text."""
    n = max(0, len(words) - length + 1)
    return np.arange(n) + length <= np.repeat(words.bounds[1:], words.counts)[:n]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice's texts fill few megabytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < len(batch):
            before = total[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(total, before + most_bytes, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def by_slices(build: Callable[[pa.Array], pa.Array], result: str, text: Column) -> Column:
    """A column computed from a text column, a few hundred texts at a time.

    Several such columns of one selection share a worker.
    """
    def run(texts: pa.Array) -> pa.Array:
        parts = [build(texts.slice(at, 500)) for at in range(0, len(texts), 500)]
        return pa.concat_arrays(parts) if parts else build(texts)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, result)(text.cast("string"))
