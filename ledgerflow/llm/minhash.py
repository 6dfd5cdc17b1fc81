"""Near duplicates by MinHash signatures, joined through their coordinates.

A set's signature holds its smallest shingle under each of 64 orders; two sets
of similarity s agree in a coordinate with chance s.  Documents are posted
under pairs of coordinate and value, and pairs that meet count their agreeing
coordinates: those below a match threshold go, the others are confirmed on
their full sets.

Pairs above the threshold agree in ``MATCHES`` coordinates or more, hence also
somewhere in the first ``SIGNATURE - MATCHES + 1``: only this prefix is posted.
Lists whose documents already lie in one group are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.near_duplicates import groups_of_sets
from ledgerflow.llm.shingles import SUMMARY, SUMMARY_TYPE, lists_of, shingle_sets, summary_columns
from ledgerflow.llm.words import by_slices, mix
from ledgerflow.sources.tables import read_table

SIGNATURE = 64
# For a similarity of 0.85 or more, chance leaves fewer matches, or fewer in the prefix, once in about 10^11 pairs.
MATCHES = 30
PREFIX_MATCHES = 10
PREFIX = SIGNATURE - MATCHES + 1
DIGITS = [f"digits_{i}" for i in range(SIGNATURE // 16)]

_ORDERS = np.random.default_rng(12).integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST_BITS = 0x1111111111111111


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set: its smallest value under each order; sets without shingles get zeros."""
    out = np.zeros((len(sets), SIGNATURE), np.uint64)
    full = [i for i, s in enumerate(sets) if len(s)]
    if full:
        flat = np.concatenate([sets[i] for i in full])
        begins = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for k, order in enumerate(_ORDERS):
            out[full, k] = np.minimum.reduceat(flat * order, begins)
    return out


def _digits(values: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, 16 coordinates to a 64-bit number; a row for each of ``DIGITS``."""
    digits = (mix(values) >> np.uint64(60)).reshape(len(values), -1, 16)
    return np.ascontiguousarray(np.bitwise_or.reduce(digits << np.arange(0, 64, 4, dtype=np.uint64), axis=2).T).view(np.int64)


def _signature_summary(text: Column, size: int) -> Column:
    def build(texts: pa.Array) -> pa.StructArray:
        sets = list(shingle_sets(texts, size))
        values = signatures(sets)
        keys = mix(values[:, :PREFIX] + np.arange(PREFIX, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return pa.StructArray.from_arrays(
            [*summary_columns(sets), lists_of([row if len(s) else row[:0] for row, s in zip(keys, sets)]), *map(pa.array, _digits(values))],
            [*SUMMARY, "keys", *DIGITS])

    return by_slices(build, f"{SUMMARY_TYPE}, keys array<long>, " + ", ".join(f"{name} long" for name in DIGITS), text)


def enough_matches() -> Column:
    """Whether a pair agrees in ``MATCHES`` coordinates, by four bits of each; no pair that does fails."""
    def unequal(name: str) -> Column:
        bits = F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))
        halves = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(halves.bitwiseOR(F.shiftrightunsigned(halves, 2)).bitwiseAND(F.lit(_LOWEST_BITS)))

    return sum(map(unequal, DIGITS)) <= SIGNATURE - MATCHES


def minhash_groups(docs: DataFrame, percent: int = 85, size: int = 3) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are at least ``percent`` % alike, 85 or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reached) and ``kept``: whether that is the document itself.
    Null texts and texts without words have no shingles and stay alone; rows of
    one text link; an empty table gives no rows; other columns are ignored.
    A ``doc_id`` must not stand for different texts.
    """
    if percent < 85:
        raise ValueError("the match threshold is set for similarities of 85 % and more")
    groups = groups_of_sets(docs, _signature_summary(F.col("text"), size), F.lit(PREFIX_MATCHES), size, percent, enough_matches(), *DIGITS)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def run_minhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the near-duplicate documents of a folder by their signatures."""
    return minhash_groups(read_table(spark, source_dir, "documents"))
