"""Daily account turnover and the queries built on posting legs.

Every posting row gives a credit leg and a debit leg.  The turnover mart
sums them per account and day, in the account's own currency and in
roubles.

Plan shape (the same for all jobs here):

1. postings filtered by date at the Parquet scan, one row per ``id``;
2. legs unpivoted in the same stage (``inline``), then summed per
   (day, account) with map-side partial aggregation.  A correspondent
   account that appears on a large share of postings collapses to one row
   per day and task before any shuffle, so it cannot skew the joins;
3. the pre-aggregated rows join the account versions (shuffle on
   ``account_rk``) and the rate table (broadcast after a size check).
   All legs of one (day, account) meet the same versions and rates, so
   summing before the join gives exactly the per-leg result;
4. the final aggregate reuses the join's partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import as_date, day_range, to_pydate, valid_on
from ledgerflow.functions.money import AMOUNT, RATE, REPORT, amount
from ledgerflow.operators.dedup import distinct_postings, distinct_rows
from ledgerflow.operators.joins import broadcast_if_small, busy_accounts, join_period
from ledgerflow.operators.legs import CREDIT, DEBIT, posting_legs
from ledgerflow.operators.temporal import account_periods, account_versions_on_dates
from ledgerflow.session import source_warehouse
from ledgerflow.sinks.logs import log_message
from ledgerflow.sinks.periods import read_periods, replace_periods
from ledgerflow.sources.tables import SourceTables

# Currency codes of the local currency (roubles): current and pre-1998.
LOCAL_CODES = ("643", "810")

PERIOD_START = "2018-01-01"
PERIOD_END = "2018-03-31"

TURNOVER_SCHEMA = T.StructType([
    T.StructField("on_date", T.DateType()),
    T.StructField("account_rk", T.LongType()),
    T.StructField("credit_amount", REPORT),
    T.StructField("credit_amount_rub", REPORT),
    T.StructField("debet_amount", REPORT),
    T.StructField("debet_amount_rub", REPORT),
])

TURNOVER_TABLE = "dm_account_turnover_f"
MESSAGE_LOG = "lg_messages"


def is_local(code_col) -> F.Column:
    """True for a local-currency code; false for any other code or NULL."""
    return F.coalesce(code_col.isin(*LOCAL_CODES), F.lit(False))


def daily_leg_sums(postings: DataFrame, first_day, last_day, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (on_date, account_rk) and ``by`` columns: sums of credit and debit leg amounts.

    A side without legs or with only NULL amounts sums to NULL.
    """
    p = postings.where(F.col("oper_date").between(as_date(first_day), as_date(last_day)))
    legs = posting_legs(distinct_postings(p), keep=["oper_date", *by])
    amt = amount("amount")
    return legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk", *by).agg(
        F.sum(F.when(F.col("leg") == CREDIT, amt)).cast(AMOUNT).alias("credit_sum"),
        F.sum(F.when(F.col("leg") == DEBIT, amt)).cast(AMOUNT).alias("debit_sum"))


def rates_in_period(rates: DataFrame, first_day, last_day) -> DataFrame:
    """Distinct rate rows whose interval touches the period, broadcast when small."""
    touching = rates.where((F.col("data_actual_date") <= as_date(last_day))
                           & (F.col("data_actual_end_date") >= as_date(first_day)))
    r = distinct_rows(touching).select("id", "data_actual_date", "data_actual_end_date",
                                       "currency_rk", "reduced_cource")
    return broadcast_if_small(r, size_of=touching)


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     first_day=PERIOD_START, last_day=PERIOD_END,
                     literal: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Turnover per (on_date, account_rk) for every day of a date range.

    A leg counts for each account version valid on its day whose start lies
    in that day's month, and for each rate row of the version's currency
    valid on the day (relational join semantics).  Rouble amounts use the
    rate, or 1 when no rate row matches or the rate is NULL.  With
    ``literal=True`` a missing, NULL or unit rate makes the rouble amount
    NULL instead.  ``by`` names columns of the postings that split the rows further.
    """
    daily = daily_leg_sums(postings, first_day, last_day, by).alias("d")
    versions = distinct_rows(accounts).where((F.col("data_actual_date") <= as_date(last_day))
                              & (F.col("data_actual_end_date") >= as_date(first_day)))
    v = versions.select("account_rk", "currency_rk", "data_actual_date",
                        "data_actual_end_date").alias("v")
    day = F.col("d.on_date")
    joined = daily.join(
        v,
        (F.col("d.account_rk") == F.col("v.account_rk"))
        & valid_on(day, "v.data_actual_date", "v.data_actual_end_date")
        & (F.trunc(F.col("v.data_actual_date"), "MM") == F.trunc(day, "MM")),
        "inner")
    r = rates_in_period(rates, first_day, last_day).alias("r")
    with_rate = joined.join(
        r,
        (F.col("r.currency_rk") == F.col("v.currency_rk"))
        & valid_on(day, "r.data_actual_date", "r.data_actual_end_date"),
        "left")
    raw_rate = F.col("r.reduced_cource").cast(RATE)
    if literal:
        factor = F.when(raw_rate != F.lit(1).cast(RATE), raw_rate)
    else:
        factor = F.coalesce(raw_rate, F.lit(1).cast(RATE))
    terms = with_rate.select(
        day.alias("on_date"), F.col("d.account_rk").alias("account_rk"), *(F.col(f"d.{c}") for c in by),
        F.col("d.credit_sum").alias("c"), (F.col("d.credit_sum") * factor).alias("c_rub"),
        F.col("d.debit_sum").alias("b"), (F.col("d.debit_sum") * factor).alias("b_rub"))
    return terms.groupBy("on_date", "account_rk", *by).agg(
        F.sum("c").cast(REPORT).alias("credit_amount"),
        F.sum("c_rub").cast(REPORT).alias("credit_amount_rub"),
        F.sum("b").cast(REPORT).alias("debet_amount"),
        F.sum("b_rub").cast(REPORT).alias("debet_amount_rub"))


def store_account_turnover(spark: SparkSession, turnover: DataFrame, warehouse: str,
                           first_day, last_day, source: str = "account_turnover") -> DataFrame:
    """Replace the requested days of the stored mart and log start and end.

    Days of the range that yield no rows are emptied; other days are not
    touched.  Returns the stored rows of the range.
    """
    days = day_range(first_day, last_day)
    log = f"{warehouse}/{MESSAGE_LOG}"
    table = f"{warehouse}/{TURNOVER_TABLE}"
    log_message(spark, log, source, f"start: turnover {days[0]} to {days[-1]}")
    rows = replace_periods(turnover, table, "on_date", days)
    log_message(spark, log, source, f"end: turnover {days[0]} to {days[-1]}, {rows} rows")
    return read_periods(spark, table, TURNOVER_SCHEMA, "on_date", days)


def run_account_turnover(spark: SparkSession, source_dir: str, first_day=PERIOD_START,
                         last_day=PERIOD_END, warehouse: str | None = None) -> DataFrame:
    """Compute, store and return the turnover mart for a date range."""
    t = SourceTables(spark, source_dir)
    turnover = account_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d,
                                first_day, last_day)
    wh = warehouse or source_warehouse(spark, source_dir)
    return store_account_turnover(spark, turnover, wh, first_day, last_day)


def run_account_turnover_literal(spark: SparkSession, source_dir: str,
                                 first_day=PERIOD_START, last_day=PERIOD_END) -> DataFrame:
    """Turnover with the as-written rouble rule (unit or missing rate blanks it)."""
    t = SourceTables(spark, source_dir)
    return account_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d,
                            first_day, last_day, literal=True)


def rate_by_currency_day(rates: DataFrame, keys: DataFrame) -> DataFrame:
    """Per distinct (currency_rk, on_date) of ``keys``: the non-NULL rate valid
    that day with the highest id, or no row."""
    rated = rates.where(F.col("reduced_cource").isNotNull())
    r = distinct_rows(rated).select("id", "data_actual_date", "data_actual_end_date",
                                    "currency_rk", "reduced_cource")
    r = broadcast_if_small(r, size_of=rated).alias("r")
    k = keys.select("currency_rk", "on_date").dropDuplicates().alias("k")
    matched = k.join(r, (F.col("k.currency_rk") == F.col("r.currency_rk"))
                     & valid_on(F.col("k.on_date"), "r.data_actual_date",
                                "r.data_actual_end_date"), "inner")
    return matched.groupBy(F.col("k.currency_rk").alias("currency_rk"),
                           F.col("k.on_date").alias("on_date")).agg(
        F.max_by(F.col("r.reduced_cource"), F.col("r.id")).cast(RATE).alias("rate"))


def daily_rates(rates: DataFrame, first_day: dt.date | None, last_day: dt.date | None) -> DataFrame:
    """``rate_by_currency_day`` for every day of a range on which a currency has a rate."""
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    start, end = F.col("data_actual_date"), F.col("data_actual_end_date")
    rated = rates.where(F.col("reduced_cource").isNotNull() & (start <= end) & (start <= last) & (end >= first))
    days = rated.select("currency_rk", "id", "reduced_cource", F.explode(F.sequence(F.greatest(start, first), F.least(end, last))).alias("on_date"))
    return days.groupBy("currency_rk", "on_date").agg(F.max_by("reduced_cource", "id").cast(RATE).alias("rate"))


def valued_postings(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Every distinct posting with both amounts in roubles and the ledger accounts of both sides.

    An account's version on the posting's day gives the currency.  The factor
    is 1 for local currency, the day's rate otherwise, and NULL when the
    version is missing, in conflict or has no rate.
    """
    # few ids repeat: collecting them before the shuffle would only fill memory with nearly all postings
    p, busy = distinct_postings(postings.repartition("id")), busy_accounts(postings)
    periods = account_periods(accounts).where(~F.col("conflict"))
    day_rates = broadcast_if_small(daily_rates(rates, *postings.agg(F.min("oper_date"), F.max("oper_date")).first()))
    for side in ("credit", "debet"):
        p = join_period(p, periods.select(
            "account_rk", "valid_from", "valid_to", F.substring("account_number", 1, 5).alias(f"{side}_ledger"),
            is_local(F.col("currency_code")).alias("_local"), F.col("currency_rk").alias("_currency")), f"{side}_account_rk", busy)
        day_rate = day_rates.select(F.col("on_date").alias("oper_date"), F.col("currency_rk").alias("_currency"), "rate")
        factor = F.when(F.col("_local"), F.lit(1).cast(RATE)).otherwise(F.col("rate"))
        p = (p.join(day_rate, ["oper_date", "_currency"], "left")
             .withColumn(f"{side}_amount_rub", (amount(f"{side}_amount") * factor).cast(REPORT)).drop("_local", "_currency", "rate"))
    return p


def postings_in_rub(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Both legs of every distinct posting valued in roubles."""
    return valued_postings(postings, accounts, rates).select(
        "id", "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount_rub", "debet_amount_rub")


def run_postings_in_rub(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return postings_in_rub(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d)


def unmatched_posting_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs whose account has no version valid on the posting date.

    ``known`` tells whether the account has any version at all.  The check
    runs on distinct (day, account) pairs, so each pair is tested once
    however many legs share it.
    """
    legs = posting_legs(distinct_postings(postings), keep=["id", "oper_date"])
    pairs = legs.select("oper_date", "account_rk").dropDuplicates().alias("k")
    acc = accounts.select("account_rk", "data_actual_date", "data_actual_end_date").alias("a")
    matched = pairs.join(acc, (F.col("k.account_rk") == F.col("a.account_rk"))
                         & valid_on(F.col("k.oper_date"), "a.data_actual_date",
                                    "a.data_actual_end_date"), "left_semi")
    unmatched = pairs.join(matched, ["oper_date", "account_rk"], "left_anti")
    known_ids = accounts.select("account_rk").dropDuplicates().withColumn("known", F.lit(True))
    flagged = unmatched.join(known_ids, "account_rk", "left").select(
        "oper_date", "account_rk", F.coalesce("known", F.lit(False)).alias("known"))
    # The unmatched pairs are derived (usually few): AQE broadcasts them
    # from their runtime size, else the join splits skewed partitions.
    out = legs.join(flagged, ["oper_date", "account_rk"], "inner")
    return out.select("id", "leg", "oper_date", "account_rk",
                      F.col("amount").cast("double").alias("amount"), "known")


def run_unmatched_posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return unmatched_posting_legs(t.ft_posting_f, t.md_account_d)


def missing_rate_legs(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Foreign-currency legs without a rate on their day, per (day, currency).

    A version's currency is foreign unless its code is a local one (a NULL
    code is foreign).  Legs without a version or with a conflicting one are
    left out.
    """
    legs = posting_legs(distinct_postings(postings), keep=["oper_date"])
    per_pair = legs.groupBy(F.col("oper_date").alias("on_date"), "account_rk").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(amount("amount")).alias("amount_sum"))
    versions = account_versions_on_dates(per_pair.select("on_date", "account_rk"),
                                         accounts, "on_date")
    foreign = versions.where(~F.col("conflict") & ~is_local(F.col("currency_code")))
    day_rates = rate_by_currency_day(rates, foreign.select("currency_rk", "on_date"))
    no_rate = (foreign.join(day_rates, ["currency_rk", "on_date"], "left_anti")
               .select("on_date", "account_rk", "currency_rk"))
    hit = per_pair.join(no_rate, ["on_date", "account_rk"], "inner")
    return hit.groupBy(F.col("on_date").alias("oper_date"), "currency_rk").agg(
        F.sum("legs").cast("long").alias("legs"),
        F.sum("amount_sum").cast(REPORT).alias("amount_total"))


def run_missing_rate_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return missing_rate_legs(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d)


def ledger_turnover_rollup(turnover: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rouble turnover rolled up by ledger account, ledger group and total.

    Each turnover row takes the account number of the account's version on
    its day; rows without a version or with a conflicting one are left out.
    """
    keys = turnover.select("on_date", "account_rk").dropDuplicates()
    versions = account_versions_on_dates(keys, accounts, "on_date").where(~F.col("conflict"))
    rows = turnover.join(versions.select("on_date", "account_rk", "account_number"),
                         ["on_date", "account_rk"], "inner")
    rows = rows.select("account_rk", "credit_amount_rub", "debet_amount_rub",
                       F.substring("account_number", 1, 3).alias("ledger1"),
                       F.substring("account_number", 1, 5).alias("ledger"))
    rolled = rows.rollup("ledger1", "ledger").agg(
        F.grouping_id().alias("_g"),
        F.sum("credit_amount_rub").cast(REPORT).alias("credit_rub"),
        F.sum("debet_amount_rub").cast(REPORT).alias("debet_rub"),
        F.count_distinct("account_rk").alias("accounts"))
    level = (F.when(F.col("_g") == 0, "ledger").when(F.col("_g") == 1, "ledger1")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "ledger1", "ledger", "credit_rub",
                         "debet_rub", "accounts")


def run_ledger_turnover_rollup(spark: SparkSession, source_dir: str,
                               first_day="2018-01-01", last_day="2018-01-31") -> DataFrame:
    t = SourceTables(spark, source_dir)
    turnover = account_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d,
                                first_day, last_day)
    return ledger_turnover_rollup(turnover, t.md_account_d)


def monthly_turnover_pivot(turnover: DataFrame, months: list[tuple[str, dt.date]]) -> DataFrame:
    """One row per account with its rouble credit turnover per month side by side.

    ``months`` lists (column suffix, month start).  A conditional sum per
    month keeps it one aggregation over the turnover rows.
    """
    month = F.trunc("on_date", "MM")
    return turnover.groupBy("account_rk").agg(*[
        F.sum(F.when(month == F.lit(start), F.col("credit_amount_rub"))).cast(REPORT)
        .alias(f"credit_rub_{suffix}") for suffix, start in months])


def run_monthly_turnover_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    turnover = account_turnover(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d,
                                "2018-01-01", "2018-03-31")
    months = [("jan", to_pydate("2018-01-01")), ("feb", to_pydate("2018-02-01")),
              ("mar", to_pydate("2018-03-01"))]
    return monthly_turnover_pivot(turnover, months)


def turnover_sql(first_day: str, last_day: str, literal: bool = False) -> str:
    """Reference SQL (DuckDB) of the turnover mart over the raw tables: legs
    are joined one by one, exactly as the mart is defined."""
    rub = "amt * NULLIF(rate, 1)" if literal else "amt * COALESCE(rate, 1)"
    return f"""
WITH p AS (
  SELECT DISTINCT * FROM ft_posting_f
  WHERE oper_date BETWEEN DATE '{first_day}' AND DATE '{last_day}'),
legs AS (
  SELECT oper_date AS d, credit_account_rk AS account_rk, 'C' AS side, credit_amount AS amount FROM p
  UNION ALL
  SELECT oper_date, debet_account_rk, 'D', debet_amount FROM p),
a AS (SELECT DISTINCT * FROM md_account_d),
r AS (SELECT DISTINCT * FROM md_exchange_rate_d),
j AS (
  SELECT l.d, l.account_rk, l.side, CAST(l.amount AS DECIMAL(20,4)) AS amt,
         CAST(r.reduced_cource AS DECIMAL(18,8)) AS rate
  FROM legs l
  JOIN a ON a.account_rk = l.account_rk
        AND a.data_actual_date <= l.d AND l.d <= a.data_actual_end_date
        AND date_trunc('month', a.data_actual_date) = date_trunc('month', l.d)
  LEFT JOIN r ON r.currency_rk = a.currency_rk
        AND r.data_actual_date <= l.d AND l.d <= r.data_actual_end_date)
SELECT d AS on_date, account_rk,
  CAST(SUM(CASE WHEN side = 'C' THEN amt END) AS DECIMAL(23,8)) AS credit_amount,
  CAST(SUM(CASE WHEN side = 'C' THEN {rub} END) AS DECIMAL(23,8)) AS credit_amount_rub,
  CAST(SUM(CASE WHEN side = 'D' THEN amt END) AS DECIMAL(23,8)) AS debet_amount,
  CAST(SUM(CASE WHEN side = 'D' THEN {rub} END) AS DECIMAL(23,8)) AS debet_amount_rub
FROM j GROUP BY d, account_rk
"""


# Reference SQL of the quarter's turnover mart.
ACCOUNT_TURNOVER_SQL = turnover_sql(PERIOD_START, PERIOD_END)

# Reference SQL of the as-written variant: a unit, NULL or missing rate
# blanks the rouble amount.
ACCOUNT_TURNOVER_LITERAL_SQL = turnover_sql(PERIOD_START, PERIOD_END, literal=True)


# Shared SQL pieces: an account's version on a day is the valid row with the
# latest start; several distinct rows at that start are a conflict (n > 1).
_LATEST_VERSION = """
av AS (SELECT DISTINCT * FROM md_account_d),
valid AS (
  SELECT k.d, av.* FROM keys k JOIN av ON av.account_rk = k.account_rk
   AND av.data_actual_date <= k.d AND k.d <= av.data_actual_end_date),
latest AS (
  SELECT d, account_rk, count(*) AS n, min(currency_rk) AS currency_rk,
         min(currency_code) AS currency_code, min(account_number) AS account_number
  FROM valid WHERE (d, account_rk, data_actual_date) IN
    (SELECT d, account_rk, max(data_actual_date) FROM valid GROUP BY d, account_rk)
  GROUP BY d, account_rk),
r AS (SELECT DISTINCT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL)"""

_POSTING_LEGS = """
p AS (SELECT DISTINCT * FROM ft_posting_f),
legs AS (
  SELECT id, 'credit' AS leg, oper_date AS d, credit_account_rk AS account_rk, credit_amount AS amount FROM p
  UNION ALL
  SELECT id, 'debit', oper_date, debet_account_rk, debet_amount FROM p),
keys AS (SELECT DISTINCT d, account_rk FROM legs)"""

POSTINGS_IN_RUB_SQL = f"""
WITH {_POSTING_LEGS}, {_LATEST_VERSION},
f AS (
  SELECT d, account_rk,
    CASE WHEN n > 1 THEN NULL
         WHEN coalesce(currency_code IN ('643', '810'), false) THEN CAST(1 AS DECIMAL(18,8))
         ELSE (SELECT CAST(arg_max(reduced_cource, id) AS DECIMAL(18,8)) FROM r
               WHERE r.currency_rk = latest.currency_rk
                 AND r.data_actual_date <= latest.d AND latest.d <= r.data_actual_end_date) END AS factor
  FROM latest)
SELECT p.id, p.oper_date, p.credit_account_rk, p.debet_account_rk,
  CAST(CAST(p.credit_amount AS DECIMAL(20,4)) * fc.factor AS DECIMAL(23,8)) AS credit_amount_rub,
  CAST(CAST(p.debet_amount AS DECIMAL(20,4)) * fd.factor AS DECIMAL(23,8)) AS debet_amount_rub
FROM p
LEFT JOIN f fc ON fc.d = p.oper_date AND fc.account_rk = p.credit_account_rk
LEFT JOIN f fd ON fd.d = p.oper_date AND fd.account_rk = p.debet_account_rk
"""

UNMATCHED_POSTING_LEGS_SQL = f"""
WITH {_POSTING_LEGS}
SELECT id, leg, d AS oper_date, account_rk, amount,
  EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = legs.account_rk) AS known
FROM legs
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = legs.account_rk
                  AND a.data_actual_date <= legs.d AND legs.d <= a.data_actual_end_date)
"""

MISSING_RATE_LEGS_SQL = f"""
WITH {_POSTING_LEGS}, {_LATEST_VERSION}
SELECT legs.d AS oper_date, l.currency_rk, count(*) AS legs,
  CAST(sum(CAST(legs.amount AS DECIMAL(20,4))) AS DECIMAL(23,8)) AS amount_total
FROM legs JOIN latest l ON l.d = legs.d AND l.account_rk = legs.account_rk
WHERE l.n = 1 AND NOT coalesce(l.currency_code IN ('643', '810'), false)
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.currency_rk = l.currency_rk
                  AND r.data_actual_date <= legs.d AND legs.d <= r.data_actual_end_date)
GROUP BY legs.d, l.currency_rk
"""

LEDGER_TURNOVER_ROLLUP_SQL = f"""
WITH tv AS ({turnover_sql("2018-01-01", "2018-01-31")}),
keys AS (SELECT DISTINCT on_date AS d, account_rk FROM tv), {_LATEST_VERSION},
x AS (
  SELECT tv.account_rk, tv.credit_amount_rub, tv.debet_amount_rub,
         substr(l.account_number, 1, 3) AS ledger1, substr(l.account_number, 1, 5) AS ledger
  FROM tv JOIN latest l ON l.d = tv.on_date AND l.account_rk = tv.account_rk WHERE l.n = 1)
SELECT CASE grouping(ledger1, ledger) WHEN 0 THEN 'ledger' WHEN 1 THEN 'ledger1' ELSE 'total' END AS level,
  ledger1, ledger, CAST(sum(credit_amount_rub) AS DECIMAL(23,8)) AS credit_rub,
  CAST(sum(debet_amount_rub) AS DECIMAL(23,8)) AS debet_rub, count(DISTINCT account_rk) AS accounts
FROM x GROUP BY ROLLUP (ledger1, ledger)
"""

MONTHLY_TURNOVER_PIVOT_SQL = f"""
WITH tv AS ({turnover_sql("2018-01-01", "2018-03-31")})
SELECT account_rk,
  CAST(sum(credit_amount_rub) FILTER (WHERE month(on_date) = 1) AS DECIMAL(23,8)) AS credit_rub_jan,
  CAST(sum(credit_amount_rub) FILTER (WHERE month(on_date) = 2) AS DECIMAL(23,8)) AS credit_rub_feb,
  CAST(sum(credit_amount_rub) FILTER (WHERE month(on_date) = 3) AS DECIMAL(23,8)) AS credit_rub_mar
FROM tv GROUP BY account_rk
"""
