"""Next-month turnover forecast per account.

Each account's rouble credit and debit turnover is summed per month of the
history (months without turnover count as 0); a least-squares line through
the monthly totals (built-in ``regr_slope`` / ``regr_intercept``) is
extended one month ahead and floored at 0.  With a single month of history
the forecast is that month's total.  The work is one aggregation per
(account, month) and one per account, both map-side combined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_range, to_pydate, valid_on
from ledgerflow.functions.money import RATE, REPORT
from ledgerflow.plans.turnover import PERIOD_END, PERIOD_START, daily_leg_sums, rates_in_period
from ledgerflow.sources.tables import SourceTables


def rouble_history(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                   first_day=PERIOD_START, last_day=PERIOD_END) -> DataFrame:
    """Rouble turnover per day and account, by the latest version and rate valid on the day.

    Unlike the daily mart, which counts an account only in the month its
    version starts, this holds every day of every known account.
    """
    daily = daily_leg_sums(postings, first_day, last_day).alias("d")
    day = F.col("d.on_date")
    dated = (daily.join(accounts.alias("v"), (F.col("d.account_rk") == F.col("v.account_rk"))
                        & valid_on(day, "v.data_actual_date", "v.data_actual_end_date"))
             .join(rates_in_period(rates, first_day, last_day).alias("r"),
                   (F.col("r.currency_rk") == F.col("v.currency_rk"))
                   & valid_on(day, "r.data_actual_date", "r.data_actual_end_date"), "left"))
    rate = F.max_by(F.coalesce(F.col("r.reduced_cource").cast(RATE), F.lit(1).cast(RATE)),
                    F.struct("v.data_actual_date", "v.currency_rk", "r.data_actual_date", "r.id"))
    return dated.groupBy("d.on_date", "d.account_rk", "d.credit_sum", "d.debit_sum").agg(rate.alias("rate")).select(
        "on_date", "account_rk",
        (F.col("credit_sum") * F.col("rate")).cast(REPORT).alias("credit_amount_rub"),
        (F.col("debit_sum") * F.col("rate")).cast(REPORT).alias("debet_amount_rub"))


def turnover_forecast(turnover: DataFrame, first_day=PERIOD_START, last_day=PERIOD_END) -> DataFrame:
    """Forecast of each account's rouble turnover for the month after the history."""
    months = [start for start, _ in month_range(first_day, last_day)]
    index = {m: i for i, m in enumerate(months)}
    nxt = (months[-1].replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    monthly = turnover.groupBy("account_rk", F.trunc("on_date", "MM").alias("month")).agg(
        F.coalesce(F.sum("credit_amount_rub"), F.lit(0)).cast("double").alias("c"),
        F.coalesce(F.sum("debet_amount_rub"), F.lit(0)).cast("double").alias("d"))
    grid = (turnover.select("account_rk").distinct()
            .withColumn("month", F.explode(F.array(*[F.lit(m) for m in months]))))
    series = grid.join(monthly, ["account_rk", "month"], "left").fillna(0.0, ["c", "d"])
    month_idx = F.element_at(F.create_map(*[x for m in months for x in (F.lit(m), F.lit(index[m]))]),
                             F.col("month")).cast("double")
    series = series.withColumn("x", month_idx)
    n = float(len(months))

    def predicted(col: str) -> F.Column:
        slope = F.coalesce(F.regr_slope(col, "x"), F.lit(0.0))
        intercept = F.coalesce(F.regr_intercept(col, "x"), F.avg(col))
        return F.greatest(F.lit(0.0), intercept + slope * F.lit(n))

    agg = series.groupBy("account_rk").agg(
        predicted("c").alias("credit_rub_forecast"), predicted("d").alias("debet_rub_forecast"),
        F.count_if((F.col("c") != 0) | (F.col("d") != 0)).alias("active_months"))
    return agg.select("account_rk", F.lit(nxt).alias("forecast_month"),
                      F.col("active_months").cast("long").alias("active_months"),
                      F.col("credit_rub_forecast").cast(REPORT).alias("credit_rub_forecast"),
                      F.col("debet_rub_forecast").cast(REPORT).alias("debet_rub_forecast"))


def run_turnover_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    turnover = rouble_history(t.ft_posting_f, t.md_account_d, t.md_exchange_rate_d)
    return turnover_forecast(turnover, to_pydate(PERIOD_START), to_pydate(PERIOD_END))
