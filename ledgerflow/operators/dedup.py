"""Removing repeated extract lines.

Extracts repeat lines verbatim.  Every job states which copies count once:
identical rows (all columns compared, NULLs equal) or rows equal in a key
that the extract promises to identify copies (posting ``id``).  Both are
one shuffle on hashed keys with map-side pre-aggregation, so a line that
repeats many times collapses before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows count once (all columns, NULLs equal)."""
    return df.dropDuplicates()


def distinct_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for extracts whose rows with one key are copies."""
    return df.dropDuplicates(keys)


def distinct_postings(postings: DataFrame) -> DataFrame:
    """One row per posting ``id`` (lines with one id are copies)."""
    return postings.dropDuplicates(["id"])
