"""Groups of near-duplicate documents: a similarity join on sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  Shingles are ordered by their hashes, and this global order is cut
into fragments: a candidate pair's overlap is counted in each fragment by
itself and summed per pair, so long documents never meet whole.

Candidates share several of the first 48 shingles of the order, 12 for a
similarity of three quarters: chance decides otherwise once in 10^11 pairs at
most.  Sets of fewer shingles are looked up whole, which leaves no chance.  As
several must be shared, each set can leave out its most common ones, and a
phrase that very many texts hold brings no candidates.  ``exact=True`` looks up
as many shingles as the threshold demands for every set.

Equal sets count once, and large groups of copies are never paired off (see
``posting_lists``).  Sketches of 1,024 bits a set rule out most pairs that are
not similar enough.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.posting_lists import linked_groups, posted
from ledgerflow.llm.shingles import (
    SKETCH, SUMMARY, SUMMARY_TYPE, lists_of, may_be_similar, shingle_fragments, shingle_sets, similar_pairs, summary_columns)
from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import by_slices
from ledgerflow.sources.tables import read_table

FIRST = 48          # shingles of a set that are looked up


def _first_shingles(text: Column, size: int, percent: int, most: int | None) -> Column:
    """A set's summary and, as ``keys``, its first shingles in the global order."""
    def build(texts: pa.Array) -> pa.StructArray:
        sets = list(shingle_sets(texts, size))
        n = np.array([len(s) for s in sets], np.int64)
        needed = np.minimum(n, most) if most else n - -(-percent * n // 100) + 1
        return pa.StructArray.from_arrays([*summary_columns(sets), lists_of([s[:k] for s, k in zip(sets, needed)])],
                                          [*SUMMARY, "keys"])

    return by_slices(build, f"{SUMMARY_TYPE}, keys array<long>", text)


def _surely_shared(percent: int) -> int:
    """How many of their first shingles two similar sets share, but for one pair in 10^11."""
    similar, chance, shared = percent / 100, 0.0, 0
    while shared < FIRST:
        chance += comb(FIRST, shared) * similar ** shared * (1 - similar) ** (FIRST - shared)
        if chance > 1e-11:
            break
        shared += 1
    return max(1, shared)


def _least_shared(percent: int) -> Column:
    """The looked-up shingles that a set has in common with any similar one, by their number ``n_keys``.

    A set looked up whole shares ``percent`` of itself; a larger partner may
    have some of these beyond its own first shingles.
    """
    n = F.col("n_keys")
    whole = F.least(F.ceil(n * percent / 100), FIRST - F.floor(n * (100 - percent) / percent))
    return F.when(n < FIRST, F.greatest(whole, F.lit(1))).otherwise(_surely_shared(percent))


def groups_of_sets(docs: DataFrame, summary: Column, least_shared: Column, size: int, percent: int,
                   may_link: Column | None = None, *extra: str) -> DataFrame:
    """Group documents whose shingle sets link, through the ``keys`` of their summaries.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``.  ``extra`` columns
    of the summary are there for ``may_link``, which can rule out more pairs
    than sizes and sketches do.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = stored(texts.select("doc_id", summary.alias("s")).select("doc_id", "s.*"), "shingle-sets")
    same = ["n", "mark", "second_mark"]
    alike = stored(sets.filter("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in (*SKETCH, "keys", *extra))), "different-sets")

    keyed = alike.select("doc_id", "n", *SKETCH, "keys", *extra)
    entries = posted(keyed, least_shared)
    sizes = entries.groupBy("doc_id").agg(F.first("n").alias("n"))
    # of rows that repeat a doc_id with other texts, the one that gave the set is taken
    chosen = texts.join(sizes, "doc_id").groupBy("doc_id", "n").agg(F.min("text").alias("text"))
    fragments = stored(shingle_fragments(chosen, size), "fragments")
    possible = may_be_similar(percent) if may_link is None else may_be_similar(percent) & may_link
    groups = linked_groups(entries, possible, lambda pairs: similar_pairs(pairs, fragments, percent))

    alike = alike.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return (sets.join(alike, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(docs: DataFrame, percent: int = 75, size: int = 5, exact: bool = False) -> DataFrame:
    """Group documents that link, directly or through others.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` of the group.  Null texts and texts without words have no
    shingles and stay alone; rows of one text link; an empty table gives no
    rows; other columns are ignored.  ``exact`` leaves nothing to chance and
    looks up a quarter of all shingles for it.  A ``doc_id`` must not stand for
    different texts.
    """
    return groups_of_sets(docs, _first_shingles(F.col("text"), size, percent, None if exact else FIRST),
                          F.lit(1) if exact else _least_shared(percent), size, percent)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with all its columns.

    Of rows that repeat both ``doc_id`` and text one stays.  Rows without a
    ``doc_id`` belong to no group and all stay.
    """
    named = docs.filter("doc_id is not null")
    kept = near_duplicate_groups(named).filter("doc_id = component_id").select("doc_id").distinct()
    return (named.join(kept, named["doc_id"] == kept["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
            .union(docs.filter("doc_id is null")))


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the near-duplicate documents of a folder."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))
