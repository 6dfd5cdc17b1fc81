"""Sets of word shingles: sizes and sketches to rule pairs out, and exact overlaps to confirm them.

Shingles are ordered by their hashes.  This global order is cut into
fragments: a pair's overlap is counted in each fragment by itself and summed
per pair, so long documents never meet whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import Words, by_slices, mix, sequence_hashes

FRAGMENT_BITS = 3
SKETCH_BITS = 1024
SPREAD = 64     # parts over which the partners of one document are dealt


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a shorter text is one shingle, one without words has none."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    runs = sequence_hashes(hashes, size)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        if end - begin >= size:
            yield np.unique(runs[begin:end - size + 1])
        elif end > begin:
            yield mix(sequence_hashes(hashes[begin:end], int(end - begin)) + np.uint64(end - begin))
        else:
            yield np.zeros(0, np.uint64)


def lists_of(parts: list[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit values as one column of lists."""
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    flat = np.concatenate([part.view(np.int64) for part in parts] or [np.zeros(0, np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether the shingles under each of 1,024 hash values are odd in number."""
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


SKETCH = [f"sketch_{i}" for i in range(SKETCH_BITS // 64)]  # single columns: Java compiles long conditions on arrays too late
SUMMARY = ["n", "mark", "second_mark", *SKETCH]
SUMMARY_TYPE = ", ".join(f"{name} long" for name in SUMMARY)


def summary_columns(sets: list[np.ndarray]) -> list[pa.Array]:
    """The columns of ``SUMMARY``: the size, two marks that equal sets share, and a sketch."""
    marks = [np.array([f(s) for s in sets], np.uint64).view(np.int64)
             for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mix(s).sum(dtype=np.uint64))]
    sketches = np.array([_sketch(s) for s in sets], np.int64).reshape(len(sets), len(SKETCH))
    return [pa.array(np.array([len(s) for s in sets], np.int64)), *map(pa.array, marks), *map(pa.array, np.ascontiguousarray(sketches.T))]


def may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a pair leave the similarity possible; no similar pair fails.

    Sketches differ in one bit at most for each shingle that only one of the sets holds.
    """
    differ = sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH)
    return ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))))


def shingle_fragments(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n``, ``fragment`` and its ``shingles``, for ``doc_id``, ``n`` and ``text``."""
    def build(texts: pa.Array) -> pa.ListArray:
        parts = []
        for shingles in shingle_sets(texts, size):
            cuts = np.searchsorted(shingles >> np.uint64(64 - FRAGMENT_BITS), np.arange(1, 1 << FRAGMENT_BITS))
            parts += np.split(shingles, cuts)
        ends = np.arange(len(texts) + 1, dtype=np.int32) << FRAGMENT_BITS
        return pa.ListArray.from_arrays(pa.array(ends), lists_of(parts))

    return texts.select("doc_id", "n", F.posexplode(by_slices(build, "array<array<long>>", F.col("text"))).alias("fragment", "shingles"))


def similar_pairs(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar enough, by overlaps summed over fragments.

    A document that is ``b`` of very many pairs is copied to several parts, over which its partners are dealt.
    """
    pairs = pairs.select("a", "b", F.pmod(F.xxhash64("a"), F.lit(SPREAD)).alias("part"))
    left = fragments.select(F.col("doc_id").alias("a"), "fragment", F.col("shingles").alias("left"), F.col("n").alias("n_a"))
    right = fragments.select(F.col("doc_id").alias("b"), "fragment", F.col("shingles").alias("right"), F.col("n").alias("n_b"))
    right = pairs.select("b", "part").distinct().join(right, "b")
    partial = (pairs.join(left, "a").join(right, ["b", "part", "fragment"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("left", "right")).alias("shared")))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return total.filter(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")
