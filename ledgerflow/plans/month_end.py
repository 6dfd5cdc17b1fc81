"""Reports for the accountants' month end: money flows between ledger accounts,
revaluation of foreign currency, and Form 101 against the balance snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerflow.functions.dates import to_pydate
from ledgerflow.functions.money import AMOUNT, RATE, REPORT, zero
from ledgerflow.operators.temporal import account_versions_on_dates
from ledgerflow.plans.balances import usable_balances
from ledgerflow.plans.dimensions import rate_calendar
from ledgerflow.plans.form101 import QUARTER_DATES, form101, form101_from_rows, form101_rows, form101_sql
from ledgerflow.plans.turnover import TURNOVER_SCHEMA, is_local, valued_postings
from ledgerflow.sources.tables import SourceTables
from ledgerflow.sources.values import empty_frame

TOTAL = DecimalType(38, 8)


def _opening(day: dt.date) -> dt.date:
    """The last day of the month before."""
    return day.replace(day=1) - dt.timedelta(days=1)


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month: which ledger accounts were debited against which were credited, in roubles.

    Every distinct posting counts in exactly one row; a side whose account has
    no version on the posting's day, or several, has a NULL ledger account.
    ``unvalued`` counts postings with an amount that has no rate.
    """
    missing = [F.col(f"{side}_amount").isNotNull() & F.col(f"{side}_amount_rub").isNull() for side in ("debet", "credit")]
    return (valued_postings(postings, accounts, rates)
            .groupBy(F.trunc("oper_date", "MM").alias("month_start"), "debet_ledger", "credit_ledger")
            .agg(F.count("*").alias("postings"), F.sum("debet_amount_rub").cast(TOTAL).alias("debet_rub"),
                 F.sum("credit_amount_rub").cast(TOTAL).alias("credit_rub"), F.count_if(missing[0] | missing[1]).alias("unvalued")))


def run_ledger_correspondence(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ledger_correspondence(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d)


def currency_revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame, month_ends=QUARTER_DATES) -> DataFrame:
    """Gain or loss in roubles when each currency's opening position is valued at the month-end rate.

    The position is assets less liabilities over accounts with a usable balance
    and one foreign-currency version on the eve of the month.  Rates are the
    last ones known on a day; without one the result is NULL.
    """
    spark = balances.sparkSession
    ends = sorted(map(to_pydate, month_ends))
    months = spark.createDataFrame([(_opening(d), d) for d in ends], "on_date date, month_end date")
    held = usable_balances(balances, map(_opening, ends))
    versions = account_versions_on_dates(held.select("on_date", "account_rk"), accounts).filter(
        ~F.col("conflict") & F.col("char_type").isin("A", "P") & ~is_local(F.col("currency_code")))

    def side(letter: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("char_type") == letter, F.col("balance"))), zero()).cast(AMOUNT)

    positions = (held.join(versions, ["on_date", "account_rk"]).groupBy("on_date", "currency_rk")
                 .agg(side("A").alias("assets"), side("P").alias("liabilities")).join(F.broadcast(months), "on_date"))
    known = rate_calendar(rates, _opening(ends[0]), ends[-1]).select("currency_rk", "on_date", "rate")
    for name, day in (("open_rate", "on_date"), ("close_rate", "month_end")):
        positions = positions.join(known.select("currency_rk", F.col("on_date").alias(day), F.col("rate").alias(name)), ["currency_rk", day], "left")
    gain = (F.col("assets") - F.col("liabilities")).cast(AMOUNT) * (F.col("close_rate") - F.col("open_rate")).cast(RATE)
    return positions.select("month_end", "currency_rk", "assets", "liabilities", "open_rate", "close_rate", gain.cast(REPORT).alias("revaluation_rub"))


def run_currency_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return currency_revaluation(t.ft_balance_f, t.md_account_d, t.md_exchange_rate_d)


def ledger_balance_by_chapter(ledger: DataFrame, accounts: DataFrame, currencies: DataFrame, balances: DataFrame, rates: DataFrame,
                              postings: DataFrame, report_dates=QUARTER_DATES) -> DataFrame:
    """Form 101's closing totals per month and chapter beside the balances reported for that day.

    The snapshot of a month end is summed by the report's own rules, as if the
    month opened with it.  ``unreported_accounts`` are accounts of the chapter
    without a balance in it.  Without any snapshot of the day its total and
    the difference are NULL.
    """
    days = sorted(map(to_pydate, report_dates))
    snapshots = balances.where(F.col("on_date").isin(days))
    taken = [r[0] for r in snapshots.select("on_date").distinct().collect()]
    as_opening = snapshots.withColumn("on_date", F.date_sub(F.trunc("on_date", "MM"), 1))
    rows = form101_rows(ledger, accounts, currencies, as_opening, rates, empty_frame(balances.sparkSession, TURNOVER_SCHEMA), days)

    group = ["from_date", "chapter"]
    closing = (form101(ledger, accounts, currencies, balances, rates, postings, days)
               .select(*group, F.col("balance_out_total").alias("closing")))
    reported = (form101_from_rows(rows).filter(F.col("characteristic").isin("A", "P"))
                .select(*group, F.col("balance_in_total").alias("snapshot")))
    unreported = (rows.groupBy(F.trunc("report_date", "MM").alias("from_date"), "chapter", "account_rk")
                  .agg((F.count("b") == 0).alias("unreported")).filter("unreported").select(*group, "unreported"))
    both = closing.unionByName(reported, True).unionByName(unreported, True).groupBy(*group).agg(
        F.sum("closing").cast(TOTAL).alias("closing_total"), F.coalesce(F.sum("snapshot"), zero()).cast(TOTAL).alias("sum"),
        F.count("unreported").alias("unreported_accounts"))
    snapshot = F.when(F.last_day("from_date").isin(taken), F.col("sum"))
    return both.select(*group, "closing_total", snapshot.alias("snapshot_total"),
                       (snapshot - F.col("closing_total")).cast(TOTAL).alias("difference"), "unreported_accounts")


def run_ledger_balance_by_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return ledger_balance_by_chapter(t.md_ledger_account_s, t.md_account_d, t.md_currency_d, t.ft_balance_f, t.md_exchange_rate_d, t.ft_posting_f)


# Reference SQL (DuckDB).  An account's version on a day is its valid row with the latest start, if there is one such row.
_VERSION = """
av AS (SELECT DISTINCT * FROM md_account_d),
version AS (
  SELECT d, account_rk, min(account_number) AS account_number, upper(trim(min(char_type))) AS side,
         min(currency_rk) AS currency_rk, min(currency_code) AS code
  FROM (SELECT k.d, av.*, rank() OVER (PARTITION BY k.d, av.account_rk ORDER BY data_actual_date DESC) AS place
        FROM keys k JOIN av ON av.account_rk = k.account_rk AND k.d BETWEEN data_actual_date AND data_actual_end_date)
  WHERE place = 1 GROUP BY d, account_rk HAVING count(*) = 1)"""

LEDGER_CORRESPONDENCE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ft_posting_f),
keys AS (SELECT oper_date AS d, credit_account_rk AS account_rk FROM p UNION SELECT oper_date, debet_account_rk FROM p), {_VERSION},
f AS (
  SELECT v.*, CASE WHEN coalesce(code IN ('643', '810'), false) THEN 1 ELSE (
    SELECT CAST(arg_max(reduced_cource, id) AS DECIMAL(18,8)) FROM md_exchange_rate_d r WHERE reduced_cource IS NOT NULL
      AND r.currency_rk = v.currency_rk AND v.d BETWEEN r.data_actual_date AND r.data_actual_end_date) END AS factor
  FROM version v),
valued AS (
  SELECT p.*, d.account_number AS debit_number, c.account_number AS credit_number,
    CAST(CAST(debet_amount AS DECIMAL(20,4)) * d.factor AS DECIMAL(23,8)) AS debit,
    CAST(CAST(credit_amount AS DECIMAL(20,4)) * c.factor AS DECIMAL(23,8)) AS credit
  FROM p LEFT JOIN f d ON d.d = oper_date AND d.account_rk = debet_account_rk
  LEFT JOIN f c ON c.d = oper_date AND c.account_rk = credit_account_rk)
SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month_start, substr(debit_number, 1, 5) AS debet_ledger,
  substr(credit_number, 1, 5) AS credit_ledger, count(*) AS postings, CAST(sum(debit) AS DECIMAL(38,8)) AS debet_rub,
  CAST(sum(credit) AS DECIMAL(38,8)) AS credit_rub,
  count(*) FILTER (WHERE (debet_amount IS NOT NULL AND debit IS NULL) OR (credit_amount IS NOT NULL AND credit IS NULL)) AS unvalued
FROM valued GROUP BY 1, 2, 3
"""

CURRENCY_REVALUATION_SQL = f"""
WITH months AS (SELECT d AS month_end, CAST(date_trunc('month', d) AS DATE) - 1 AS opened
                FROM (VALUES (DATE '2018-01-31'), (DATE '2018-02-28'), (DATE '2018-03-31')) t(d)),
keys AS (SELECT on_date AS d, account_rk, CAST(max(balance_out) AS DECIMAL(20,4)) AS balance
         FROM (SELECT DISTINCT * FROM ft_balance_f) GROUP BY ALL HAVING count(*) = 1 AND count(balance_out) = 1), {_VERSION},
known AS (
  SELECT currency_rk, day, CAST(arg_max(reduced_cource, (data_actual_date, id)) AS DECIMAL(18,8)) AS rate
  FROM md_exchange_rate_d JOIN (SELECT month_end AS day FROM months UNION SELECT opened FROM months) ON data_actual_date <= day
  WHERE reduced_cource IS NOT NULL GROUP BY ALL),
position AS (
  SELECT month_end, opened, currency_rk, coalesce(sum(balance) FILTER (WHERE side = 'A'), 0) AS assets,
    coalesce(sum(balance) FILTER (WHERE side = 'P'), 0) AS liabilities
  FROM months JOIN keys ON keys.d = opened JOIN version USING (d, account_rk)
  WHERE side IN ('A', 'P') AND NOT coalesce(code IN ('643', '810'), false) GROUP BY ALL)
SELECT month_end, p.currency_rk, CAST(assets AS DECIMAL(23,8)) AS assets, CAST(liabilities AS DECIMAL(23,8)) AS liabilities,
  o.rate AS open_rate, c.rate AS close_rate, CAST(CAST(assets - liabilities AS DECIMAL(20,4)) * (c.rate - o.rate) AS DECIMAL(23,8)) AS revaluation_rub
FROM position p LEFT JOIN known o ON o.currency_rk = p.currency_rk AND o.day = opened
LEFT JOIN known c ON c.currency_rk = p.currency_rk AND c.day = month_end
"""

LEDGER_BALANCE_BY_CHAPTER_SQL = "\nUNION ALL\n".join(f"""
SELECT * EXCLUDE unreported, snapshot_total - closing_total AS difference, unreported FROM (
  SELECT from_date, f.chapter, closing_total,
    CASE WHEN EXISTS (SELECT 1 FROM ft_balance_f WHERE on_date = DATE '{d}') THEN CAST(coalesce(total, 0) AS DECIMAL(38,8)) END AS snapshot_total, unreported
  FROM (SELECT from_date, chapter, CAST(sum(balance_out_total) AS DECIMAL(38,8)) AS closing_total FROM ({form101_sql(d)}) GROUP BY ALL) f
  JOIN (
    SELECT chapter, count(DISTINCT a.account_rk) FILTER (WHERE NOT a.account_rk IN (
        SELECT account_rk FROM ft_balance_f WHERE on_date = DATE '{d}' AND balance_out IS NOT NULL)) AS unreported,
      sum(CAST(b.balance_out AS DECIMAL(20,4)) * CASE WHEN currency_code IN ('643', '810') THEN 1 ELSE coalesce(CAST(reduced_cource AS DECIMAL(18,8)), 1) END)
        FILTER (WHERE upper(trim(char_type)) IN ('A', 'P')) AS total
    FROM (SELECT DISTINCT * EXCLUDE currency_code, currency_code AS own_code FROM md_account_d) a
    JOIN (SELECT DISTINCT * FROM md_ledger_account_s) s ON substr(account_number, 1, 5) = CAST(ledger_account AS VARCHAR)
      AND DATE '{d}' BETWEEN start_date AND end_date
    JOIN (SELECT DISTINCT * FROM md_currency_d) c ON c.currency_rk = a.currency_rk AND DATE '{d}' BETWEEN c.data_actual_date AND c.data_actual_end_date
    LEFT JOIN (SELECT DISTINCT * FROM md_exchange_rate_d) r ON r.currency_rk = a.currency_rk
      AND DATE '{d}' BETWEEN r.data_actual_date AND r.data_actual_end_date
    LEFT JOIN (SELECT DISTINCT * FROM ft_balance_f WHERE on_date = DATE '{d}') b ON b.account_rk = a.account_rk
    WHERE DATE '{d}' BETWEEN a.data_actual_date AND a.data_actual_end_date
    GROUP BY chapter) x ON x.chapter IS NOT DISTINCT FROM f.chapter)""" for d in QUARTER_DATES)
