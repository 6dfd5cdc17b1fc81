"""Form 101: the monthly trial balance by ledger account and account side.

For a report date ``D`` (a month end, month start ``M0``) every account
version valid on ``D`` is joined with its ledger account (the account
number's first five characters), its currency version, the closing balance
of the day before ``M0``, the rate valid on ``D`` and its turnover of the
month.  The report sums opening balance, debit and credit turnover and the
closing balance, split into local currency (``_rub``), foreign currency
valued in roubles (``_val``) and their total.

Several report dates run as one plan: each dimension row is tagged with the
report dates it is valid on (``explode`` over a short array of dates, no
cross join), and every join and the grouping carry the report date.

Scale: the account versions, balances and turnover are the large inputs;
they meet on ``account_rk`` (one shuffle each, the turnover pre-aggregated
per account and month).  Ledger, currency and rate tables are broadcast
after a size check.  The report itself is bounded by the chart of accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.dates import to_pydate
from ledgerflow.functions.money import AMOUNT, RATE, REPORT, amount
from ledgerflow.operators.dedup import distinct_rows
from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.plans.turnover import LOCAL_CODES, MESSAGE_LOG, account_turnover, turnover_sql
from ledgerflow.session import source_warehouse
from ledgerflow.sinks.logs import log_message
from ledgerflow.sinks.periods import read_periods, replace_periods
from ledgerflow.sources.tables import SourceTables

REPORT_DATE = "2018-01-31"
QUARTER_DATES = ("2018-01-31", "2018-02-28", "2018-03-31")
REPORT_TABLE = "dm_f101_round_f"

# Product of a balance and a rate, kept exact before summing.
VALUED = T.DecimalType(32, 12)

MEASURES = ["balance_in", "turn_deb", "turn_cre", "balance_out"]
PARTS = ["rub", "val", "total"]
VALUE_COLUMNS = [f"{m}_{p}" for m in MEASURES for p in PARTS]
KEY_COLUMNS = ["chapter", "ledger_account", "characteristic"]
REPORT_COLUMNS = ["from_date", "to_date", *KEY_COLUMNS] + [
    c for v in VALUE_COLUMNS for c in (v, f"r_{v}")]

REPORT_SCHEMA = T.StructType(
    [T.StructField("from_date", T.DateType()), T.StructField("to_date", T.DateType())]
    + [T.StructField(k, T.StringType()) for k in KEY_COLUMNS]
    + [T.StructField(c, REPORT) for c in REPORT_COLUMNS[5:]])


def _dated(df: DataFrame, dates: list[dt.date], start: str, end: str) -> DataFrame:
    """Each row once per report date its interval holds (``report_date``)."""
    arr = F.array(*[F.lit(d) for d in dates])
    held = F.filter(arr, lambda d: (F.col(start) <= d) & (d <= F.col(end)))
    return df.withColumn("report_date", F.explode(held))


def form101_rows(ledger: DataFrame, accounts: DataFrame, currencies: DataFrame,
                 balances: DataFrame, rates: DataFrame, turnover: DataFrame,
                 dates: list[dt.date], per_account: bool = True) -> DataFrame:
    """Joined report rows before grouping.

    Columns: report_date, account_rk, chapter, ledger_account, char_type (as
    stored), currency_code, b (opening balance), r (rate), deb, cre (rouble
    turnover).  With ``per_account`` the month's turnover is summed per
    account first; otherwise every turnover row joins on its own, as the
    literal report does.  Missing values stay NULL here.
    """
    acc = _dated(distinct_rows(accounts), dates, "data_actual_date", "data_actual_end_date")
    acc = acc.select("report_date", "account_rk", "account_number", "char_type",
                     "currency_rk", F.substring("account_number", 1, 5).alias("ledger_account"),
                     F.date_sub(F.trunc("report_date", "MM"), 1).alias("opening_date"),
                     F.trunc("report_date", "MM").alias("month_start"))

    led = _dated(distinct_rows(ledger), dates, "start_date", "end_date")
    led = broadcast_if_small(led.select(
        "report_date", "chapter", F.col("ledger_account").cast("string").alias("ledger_account")),
        size_of=ledger.withColumn("_d", F.explode(F.array(*[F.lit(d) for d in dates]))))

    cur = _dated(distinct_rows(currencies), dates, "data_actual_date", "data_actual_end_date")
    cur = broadcast_if_small(cur.select("report_date", "currency_rk", "currency_code"),
                             size_of=currencies.withColumn(
                                 "_d", F.explode(F.array(*[F.lit(d) for d in dates]))))

    opening_dates = sorted({d.replace(day=1) - dt.timedelta(days=1) for d in dates})
    bal = distinct_rows(balances)
    bal = bal.where(F.col("on_date").isin(opening_dates)).select(
        F.col("on_date").alias("opening_date"), "account_rk",
        amount("balance_out").alias("b"))

    rt = _dated(distinct_rows(rates), dates, "data_actual_date", "data_actual_end_date")
    rt = broadcast_if_small(rt.select("report_date", "currency_rk",
                                      F.col("reduced_cource").cast(RATE).alias("r")),
                            size_of=rates.withColumn(
                                "_d", F.explode(F.array(*[F.lit(d) for d in dates]))))

    month_starts = sorted({d.replace(day=1) for d in dates})
    tv = turnover.where(F.trunc("on_date", "MM").isin(month_starts)).select(
        F.trunc("on_date", "MM").alias("month_start"), "account_rk",
        "debet_amount_rub", "credit_amount_rub")
    if per_account:
        tv = tv.groupBy("month_start", "account_rk").agg(
            F.sum("debet_amount_rub").cast(AMOUNT).alias("deb"),
            F.sum("credit_amount_rub").cast(AMOUNT).alias("cre"))
    else:
        tv = tv.select("month_start", "account_rk",
                       F.col("debet_amount_rub").alias("deb"),
                       F.col("credit_amount_rub").alias("cre"))

    rows = (acc.join(led, ["report_date", "ledger_account"], "inner")
            .join(cur, ["report_date", "currency_rk"], "inner")
            .join(bal, ["opening_date", "account_rk"], "left")
            .join(rt, ["report_date", "currency_rk"], "left")
            .join(tv, ["month_start", "account_rk"], "left"))
    return rows.select("report_date", "account_rk", "chapter", "ledger_account", "char_type",
                       "currency_code", "b", "r", "deb", "cre")


def _report(grouped_cols: dict[str, F.Column], rows: DataFrame,
            characteristic: F.Column) -> DataFrame:
    keyed = rows.withColumn("characteristic", characteristic)
    agg = keyed.groupBy("report_date", "chapter", "ledger_account", "characteristic").agg(
        *[c.alias(name) for name, c in grouped_cols.items()])
    return agg


def _finish(agg: DataFrame) -> DataFrame:
    cols = [F.trunc("report_date", "MM").alias("from_date"),
            F.col("report_date").alias("to_date"), *KEY_COLUMNS]
    for v in VALUE_COLUMNS:
        cols.append(F.col(v).cast(REPORT).alias(v))
        cols.append(F.lit(None).cast(REPORT).alias(f"r_{v}"))
    return agg.select(*cols)


def form101_from_rows(rows: DataFrame) -> DataFrame:
    """The report with missing terms as 0 and the side read case-insensitively."""
    local = F.coalesce(F.col("currency_code").isin(*LOCAL_CODES), F.lit(False))
    side = F.upper(F.trim("char_type"))
    b = F.coalesce("b", F.lit(0).cast(AMOUNT))
    r = F.coalesce("r", F.lit(1).cast(RATE))
    bv = (b * r).cast(VALUED)
    deb = F.coalesce("deb", F.lit(0).cast(AMOUNT))
    cre = F.coalesce("cre", F.lit(0).cast(AMOUNT))
    zero = F.lit(0).cast(AMOUNT)

    def out(base):
        return (F.when(side == "A", base + deb - cre)
                .when(side == "P", base + cre - deb).otherwise(zero))

    sums = {
        "balance_in_rub": F.sum(F.when(local, b).otherwise(zero)),
        "balance_in_val": F.sum(F.when(~local, bv).otherwise(zero)),
        "turn_deb_rub": F.sum(F.when(local, deb).otherwise(zero)),
        "turn_deb_val": F.sum(F.when(~local, deb).otherwise(zero)),
        "turn_cre_rub": F.sum(F.when(local, cre).otherwise(zero)),
        "turn_cre_val": F.sum(F.when(~local, cre).otherwise(zero)),
        "balance_out_rub": F.sum(F.when(local, out(b)).otherwise(zero)),
        "balance_out_val": F.sum(F.when(~local, out(bv)).otherwise(zero)),
    }
    agg = _report(sums, rows, side)
    for m in MEASURES:
        agg = agg.withColumn(f"{m}_total", F.col(f"{m}_rub") + F.col(f"{m}_val"))
    return _finish(agg)


def form101_literal_from_rows(rows: DataFrame) -> DataFrame:
    """The report as the formulas are written: NULL terms are skipped, a NULL
    currency code is neither local nor foreign, and only ``'a'`` / ``'p'``
    sides roll the balance forward."""
    code = F.col("currency_code")
    is_in = code.isin(*LOCAL_CODES)
    not_in = ~code.isin(*LOCAL_CODES)
    b, r, deb, cre = F.col("b"), F.col("r"), F.col("deb"), F.col("cre")
    bv = (b * r).cast(VALUED)
    ch = F.col("char_type")
    zero = F.lit(0).cast(AMOUNT)
    sums = {
        "balance_in_rub": F.sum(F.when(is_in, b).otherwise(zero)),
        "balance_in_val": F.sum(F.when(not_in, bv).otherwise(zero)),
        "balance_in_total": F.sum(F.when(is_in, b).otherwise(bv)),
        "turn_deb_rub": F.sum(F.when(is_in, deb).otherwise(zero)),
        "turn_deb_val": F.sum(F.when(not_in, deb).otherwise(zero)),
        "turn_deb_total": F.sum(deb),
        "turn_cre_rub": F.sum(F.when(is_in, cre).otherwise(zero)),
        "turn_cre_val": F.sum(F.when(not_in, cre).otherwise(zero)),
        "turn_cre_total": F.sum(cre),
        "balance_out_rub": F.sum(
            F.when(is_in & (ch == "a"), b - cre + deb)
            .when(is_in & (ch == "p"), b + cre - deb).otherwise(zero)),
        "balance_out_val": F.sum(
            F.when(not_in & (ch == "a"), bv - cre + deb)
            .when(not_in & (ch == "p"), bv + cre - deb).otherwise(zero)),
    }
    agg = _report(sums, rows, ch)
    agg = agg.withColumn("balance_out_total", F.col("balance_out_rub") + F.col("balance_out_val"))
    return _finish(agg)


def form101(ledger: DataFrame, accounts: DataFrame, currencies: DataFrame,
            balances: DataFrame, rates: DataFrame, postings: DataFrame,
            report_dates=(REPORT_DATE,), literal: bool = False) -> DataFrame:
    """Form 101 for each report date (a month end), from the raw tables.

    The month's turnover is the daily turnover mart's logic over that
    month's postings (the as-written variant for ``literal=True``).
    """
    dates = sorted(to_pydate(d) for d in report_dates)
    first = min(d.replace(day=1) for d in dates)
    turnover = account_turnover(postings, accounts, rates, first, max(dates), literal=literal)
    rows = form101_rows(ledger, accounts, currencies, balances, rates, turnover, dates,
                        per_account=not literal)
    return form101_literal_from_rows(rows) if literal else form101_from_rows(rows)


def _inputs(spark: SparkSession, source_dir: str) -> tuple:
    t = SourceTables(spark, source_dir)
    return (t.md_ledger_account_s, t.md_account_d, t.md_currency_d, t.ft_balance_f,
            t.md_exchange_rate_d, t.ft_posting_f)


def store_report(spark: SparkSession, report: DataFrame, warehouse: str,
                 report_dates, source: str = "form101") -> DataFrame:
    """Replace the reported months in the stored report table; log start and end."""
    months = sorted({to_pydate(d).replace(day=1) for d in report_dates})
    log = f"{warehouse}/{MESSAGE_LOG}"
    table = f"{warehouse}/{REPORT_TABLE}"
    log_message(spark, log, source, f"start: form 101 for {', '.join(map(str, months))}")
    rows = replace_periods(report, table, "from_date", months)
    log_message(spark, log, source, f"end: form 101 inserted {rows} rows")
    return read_periods(spark, table, REPORT_SCHEMA, "from_date", months)


def run_form101(spark: SparkSession, source_dir: str, report_date=REPORT_DATE,
                warehouse: str | None = None) -> DataFrame:
    """Compute Form 101 for one month, store it and return the stored month."""
    report = form101(*_inputs(spark, source_dir), report_dates=(report_date,))
    wh = warehouse or source_warehouse(spark, source_dir)
    return store_report(spark, report, wh, (report_date,))


def run_form101_literal(spark: SparkSession, source_dir: str,
                        report_date=REPORT_DATE) -> DataFrame:
    return form101(*_inputs(spark, source_dir), report_dates=(report_date,), literal=True)


def run_form101_months(spark: SparkSession, source_dir: str, report_dates=QUARTER_DATES,
                       warehouse: str | None = None) -> DataFrame:
    """Form 101 for several months in one job, each month stored in its place."""
    report = form101(*_inputs(spark, source_dir), report_dates=report_dates)
    wh = warehouse or source_warehouse(spark, source_dir)
    stored = store_report(spark, report, wh, report_dates, source="form101_months")
    return stored.select("from_date", "to_date", *KEY_COLUMNS, "balance_in_total",
                         "turn_deb_total", "turn_cre_total", "balance_out_total")


def in_thousands(report: DataFrame) -> DataFrame:
    """Fill the rounded columns: each value in whole thousands, halves away from zero.

    Every column is rounded once, from its own value, so rounded parts need
    not add up to their rounded total.
    """
    return report.withColumns({
        f"r_{c}": F.round(F.col(c) / F.lit(1000), 0).cast(REPORT_SCHEMA[f"r_{c}"].dataType) for c in VALUE_COLUMNS})


def run_form101_rounded(spark: SparkSession, source_dir: str, report_dates=QUARTER_DATES) -> DataFrame:
    """Form 101 of several months with its rounded columns filled."""
    return in_thousands(form101(*_inputs(spark, source_dir), report_dates=report_dates)).select(*REPORT_COLUMNS)


def form101_checks(report: DataFrame) -> DataFrame:
    """The report's identities per row, compared exactly.

    Totals equal local plus foreign parts; the closing total equals the
    opening total plus signed turnover for sides ``A`` and ``P`` (NULL for
    other sides).
    """
    c = F.col
    roll = (F.when(c("characteristic") == "A",
                   c("balance_out_total") == c("balance_in_total") + c("turn_deb_total")
                   - c("turn_cre_total"))
            .when(c("characteristic") == "P",
                  c("balance_out_total") == c("balance_in_total") + c("turn_cre_total")
                  - c("turn_deb_total")))
    return report.select(
        *KEY_COLUMNS,
        (c("balance_in_total") == c("balance_in_rub") + c("balance_in_val")).alias("in_total_ok"),
        ((c("turn_deb_total") == c("turn_deb_rub") + c("turn_deb_val"))
         & (c("turn_cre_total") == c("turn_cre_rub") + c("turn_cre_val"))).alias("turn_total_ok"),
        (c("balance_out_total") == c("balance_out_rub") + c("balance_out_val")).alias("out_total_ok"),
        roll.alias("roll_ok"))


def run_form101_checks(spark: SparkSession, source_dir: str,
                       report_date=REPORT_DATE) -> DataFrame:
    return form101_checks(form101(*_inputs(spark, source_dir), report_dates=(report_date,)))


def form101_sql(report_date: str, literal: bool = False) -> str:
    """Reference SQL (DuckDB) of Form 101 for one month end over the raw tables."""
    d = to_pydate(report_date)
    m0 = d.replace(day=1)
    opening = m0 - dt.timedelta(days=1)
    tv = turnover_sql(m0.isoformat(), d.isoformat(), literal)
    if literal:
        tv_join = f"""LEFT JOIN tv ON tv.account_rk = a.account_rk"""
        b, r, deb, cre = "b.bal", "rt.rate", "tv.debet_amount_rub", "tv.credit_amount_rub"
        side = "a.char_type"
    else:
        tv_join = f"""LEFT JOIN (SELECT account_rk, SUM(debet_amount_rub) AS debet_amount_rub,
                   SUM(credit_amount_rub) AS credit_amount_rub FROM tv GROUP BY account_rk) tv
              ON tv.account_rk = a.account_rk"""
        b, r = "COALESCE(b.bal, 0)", "COALESCE(rt.rate, 1)"
        deb, cre = "COALESCE(tv.debet_amount_rub, 0)", "COALESCE(tv.credit_amount_rub, 0)"
        side = "upper(trim(a.char_type))"
    rows = f"""
WITH tv AS ({tv}),
a AS (SELECT DISTINCT * FROM md_account_d
      WHERE data_actual_date <= DATE '{d}' AND DATE '{d}' <= data_actual_end_date),
s AS (SELECT DISTINCT * FROM md_ledger_account_s
      WHERE start_date <= DATE '{d}' AND DATE '{d}' <= end_date),
c AS (SELECT DISTINCT * FROM md_currency_d
      WHERE data_actual_date <= DATE '{d}' AND DATE '{d}' <= data_actual_end_date),
b AS (SELECT account_rk, CAST(balance_out AS DECIMAL(20,4)) AS bal
      FROM (SELECT DISTINCT * FROM ft_balance_f) WHERE on_date = DATE '{opening}'),
rt AS (SELECT currency_rk, CAST(reduced_cource AS DECIMAL(18,8)) AS rate
       FROM (SELECT DISTINCT * FROM md_exchange_rate_d)
       WHERE data_actual_date <= DATE '{d}' AND DATE '{d}' <= data_actual_end_date),
j AS (
  SELECT s.chapter, substr(a.account_number, 1, 5) AS ledger_account, {side} AS characteristic,
         a.char_type, c.currency_code AS code, {b} AS b, {r} AS r,
         CAST({deb} AS DECIMAL(38,8)) AS deb, CAST({cre} AS DECIMAL(38,8)) AS cre
  FROM a
  JOIN s ON substr(a.account_number, 1, 5) = CAST(s.ledger_account AS VARCHAR)
  JOIN c ON c.currency_rk = a.currency_rk
  LEFT JOIN b ON b.account_rk = a.account_rk
  LEFT JOIN rt ON rt.currency_rk = a.currency_rk
  {tv_join})"""
    if literal:
        agg = """
  SUM(CASE WHEN code IN ('643','810') THEN b ELSE 0 END) AS balance_in_rub,
  SUM(CASE WHEN code NOT IN ('643','810') THEN b * r ELSE 0 END) AS balance_in_val,
  SUM(CASE WHEN code IN ('643','810') THEN b ELSE b * r END) AS balance_in_total,
  SUM(CASE WHEN code IN ('643','810') THEN deb ELSE 0 END) AS turn_deb_rub,
  SUM(CASE WHEN code NOT IN ('643','810') THEN deb ELSE 0 END) AS turn_deb_val,
  SUM(deb) AS turn_deb_total,
  SUM(CASE WHEN code IN ('643','810') THEN cre ELSE 0 END) AS turn_cre_rub,
  SUM(CASE WHEN code NOT IN ('643','810') THEN cre ELSE 0 END) AS turn_cre_val,
  SUM(cre) AS turn_cre_total,
  SUM(CASE WHEN code IN ('643','810') AND char_type = 'a' THEN b - cre + deb
           WHEN code IN ('643','810') AND char_type = 'p' THEN b + cre - deb ELSE 0 END) AS balance_out_rub,
  SUM(CASE WHEN code NOT IN ('643','810') AND char_type = 'a' THEN b * r - cre + deb
           WHEN code NOT IN ('643','810') AND char_type = 'p' THEN b * r + cre - deb ELSE 0 END) AS balance_out_val"""
        total_out = "balance_out_rub + balance_out_val"
        totals = {"balance_in_total": "balance_in_total", "turn_deb_total": "turn_deb_total",
                  "turn_cre_total": "turn_cre_total", "balance_out_total": total_out}
    else:
        agg = """
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN b ELSE 0 END) AS balance_in_rub,
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN 0 ELSE b * r END) AS balance_in_val,
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN deb ELSE 0 END) AS turn_deb_rub,
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN 0 ELSE deb END) AS turn_deb_val,
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN cre ELSE 0 END) AS turn_cre_rub,
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN 0 ELSE cre END) AS turn_cre_val,
  SUM(CASE WHEN NOT coalesce(code IN ('643','810'), false) THEN 0
           WHEN characteristic = 'A' THEN b + deb - cre
           WHEN characteristic = 'P' THEN b + cre - deb ELSE 0 END) AS balance_out_rub,
  SUM(CASE WHEN coalesce(code IN ('643','810'), false) THEN 0
           WHEN characteristic = 'A' THEN b * r + deb - cre
           WHEN characteristic = 'P' THEN b * r + cre - deb ELSE 0 END) AS balance_out_val"""
        totals = {f"{m}_total": f"{m}_rub + {m}_val" for m in MEASURES}
    select = []
    for m in MEASURES:
        for p in PARTS:
            name = f"{m}_{p}"
            expr = totals[name] if p == "total" else name
            select.append(f"CAST({expr} AS DECIMAL(23,8)) AS {name}")
            select.append(f"CAST(NULL AS DECIMAL(23,8)) AS r_{name}")
    return f"""{rows},
g AS (SELECT chapter, ledger_account, characteristic,{agg}
      FROM j GROUP BY chapter, ledger_account, characteristic)
SELECT DATE '{m0}' AS from_date, DATE '{d}' AS to_date, chapter, ledger_account, characteristic,
  {", ".join(select)}
FROM g"""


# Reference SQL of the January report, default and as written.
FORM101_SQL = form101_sql(REPORT_DATE)
FORM101_LITERAL_SQL = form101_sql(REPORT_DATE, literal=True)

# Reference SQL of the quarter: the three monthly reports united.
FORM101_MONTHS_SQL = "\nUNION ALL\n".join(
    f"""SELECT from_date, to_date, chapter, ledger_account, characteristic, balance_in_total,
  turn_deb_total, turn_cre_total, balance_out_total FROM ({form101_sql(d)})"""
    for d in QUARTER_DATES)

# Reference SQL of the identity checks over the January report.
FORM101_CHECKS_SQL = f"""
SELECT chapter, ledger_account, characteristic,
  balance_in_total = balance_in_rub + balance_in_val AS in_total_ok,
  (turn_deb_total = turn_deb_rub + turn_deb_val) AND (turn_cre_total = turn_cre_rub + turn_cre_val) AS turn_total_ok,
  balance_out_total = balance_out_rub + balance_out_val AS out_total_ok,
  CASE WHEN characteristic = 'A' THEN balance_out_total = balance_in_total + turn_deb_total - turn_cre_total
       WHEN characteristic = 'P' THEN balance_out_total = balance_in_total + turn_cre_total - turn_deb_total
  END AS roll_ok
FROM ({FORM101_SQL})"""

# Reference SQL of the rounded reports; a product with 0.001 stays exact where a quotient would not.
FORM101_ROUNDED_SQL = "\nUNION ALL\n".join(
    "SELECT * REPLACE (" + ", ".join(
        f"CAST(round({c} * CAST(0.001 AS DECIMAL(4,3)), 0) AS DECIMAL(23,8)) AS r_{c}" for c in VALUE_COLUMNS)
    + f") FROM ({form101_sql(d)})" for d in QUARTER_DATES)
