"""Postings as legs.

A posting row carries a credit leg and a debit leg.  ``posting_legs``
turns each row into two rows with one scan (``inline`` of a two-element
array) instead of reading the postings twice and unioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CREDIT = "credit"
DEBIT = "debit"


def posting_legs(postings: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per leg: ``keep`` columns, ``leg``, ``account_rk``, ``amount``."""
    keep = keep if keep is not None else ["id", "oper_date"]
    legs = F.array(
        F.struct(F.lit(CREDIT).alias("leg"),
                 F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").alias("amount")),
        F.struct(F.lit(DEBIT).alias("leg"),
                 F.col("debet_account_rk").alias("account_rk"),
                 F.col("debet_amount").alias("amount")),
    )
    return postings.select(*keep, F.inline(legs))
