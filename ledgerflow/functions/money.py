"""Money as exact decimals.

Extracts store amounts and rates as floating point.  Sums of doubles depend
on the order rows arrive in, so every amount is cast to a decimal once, the
arithmetic stays exact, and the result is cast to the report type once,
after summing.

* ``AMOUNT`` holds any extract amount with up to 8 decimals.
* ``RATE``   holds an exchange rate with up to 8 decimals.
* ``REPORT`` is the type of every stored mart and report value.

``AMOUNT * RATE`` is ``decimal(38,12)``: exact for the inputs above.  With
ANSI casts (Spark's default) a value beyond a type's range raises an error
instead of losing digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(23, 8)
RATE = DecimalType(18, 8)
REPORT = DecimalType(23, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount(c: Column | str) -> Column:
    """A stored amount as an exact decimal."""
    return _col(c).cast(AMOUNT)


def rate(c: Column | str) -> Column:
    return _col(c).cast(RATE)


def report_value(c: Column | str) -> Column:
    """Round once to the stored report type."""
    return _col(c).cast(REPORT)


def zero() -> Column:
    return F.lit(0).cast(AMOUNT)
