"""Join helpers.

``broadcast_if_small`` broadcasts a side only after checking its row count
against a bound; above the bound the plan stays a shuffle join, where AQE
may still pick a broadcast from runtime sizes and splits skewed partitions.
The check should probe a cheap frame with at least as many rows (the raw
lookup table, not a de-duplicated or aggregated copy).  Sides that are
derived by aggregation are not hinted at all: AQE sees their real size
after the shuffle that produces them and broadcasts them when small.

``join_period`` looks up what was valid on a row's day.  A few accounts take
part in a large share of all postings; their rows are dealt over several
parts, each with its own copy of the account's periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.legs import posting_legs
from ledgerflow.sources.values import literal_rows

# Rows a dimension may hold to be copied to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Posting legs of one account that may meet in one task.
LEGS_TOGETHER = 500_000


def row_count_at_most(df: DataFrame, bound: int) -> bool:
    """True when ``df`` has at most ``bound`` rows.

    A plain count adds up partial sums (for a stored table, row counts from
    file footers), so no rows travel to one task.
    """
    return df.count() <= bound


def broadcast_if_small(df: DataFrame, bound: int = DEFAULT_BROADCAST_ROWS,
                       size_of: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only for a side proven to hold at most ``bound`` rows.

    ``size_of`` may name a cheaper frame with at least as many rows (for
    example the rows before de-duplication), so the check needs no shuffle.
    """
    probe = df if size_of is None else size_of
    return F.broadcast(df) if row_count_at_most(probe, bound) else df


def busy_accounts(postings: DataFrame, together: int = LEGS_TOGETHER) -> DataFrame:
    """``account_rk`` of accounts with more than ``together`` legs, and the ``parts`` to deal these over.

    There is at most one such account per ``together`` legs, so the list is small.
    """
    counts = posting_legs(postings, keep=[]).groupBy("account_rk").agg(F.count("*").alias("legs")).where(F.col("legs") > together)
    rows = counts.select("account_rk", F.ceil(F.col("legs") / together).cast("long")).collect()
    return literal_rows(postings.sparkSession, [tuple(r) for r in rows], T.StructType(
        [T.StructField("account_rk", T.LongType()), T.StructField("parts", T.LongType())]))


def join_period(rows: DataFrame, periods: DataFrame, account: str, busy: DataFrame) -> DataFrame:
    """Each row with the columns of ``periods`` for its ``account`` on its ``oper_date``, or NULLs.

    ``periods`` has ``account_rk``, ``valid_from`` and ``valid_to`` without
    overlaps; ``busy`` comes from :func:`busy_accounts`.  Rows are dealt by ``id``.
    """
    found = [c for c in periods.columns if c not in ("account_rk", "valid_from", "valid_to")]
    left = (rows.join(F.broadcast(busy.withColumnRenamed("account_rk", account)), account, "left")
            .withColumn("_part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0).cast("long"))).alias("l"))
    right = (periods.join(F.broadcast(busy), "account_rk", "left")
             .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("parts") - 1, F.lit(0).cast("long"))))).alias("r"))
    valid = F.col("l.oper_date").between(F.col("r.valid_from"), F.col("r.valid_to"))
    return (left.join(right, (F.col(f"l.{account}") == F.col("r.account_rk")) & (F.col("l._part") == F.col("r._part")) & valid, "left")
            .select(*(f"l.{c}" for c in rows.columns), *(f"r.{c}" for c in found)))
