"""Hand-computed cases and laws of the operators, on rows built here."""

import datetime as dt
import decimal
import math
import os

import pandas as pd
import pytest

from ledgerflow.functions.text import normal_form, strip_fraction
from ledgerflow.operators import joins
from ledgerflow.operators.joins import busy_accounts, join_period
from ledgerflow.plans import audit, categories, form101, turnover
from tests.helpers import data_dir, normalize

D = dt.date
DEC = decimal.Decimal
END = D(2050, 12, 31)

POSTINGS = ("id long, oper_date date, credit_account_rk long, debet_account_rk long, "
            "credit_amount double, debet_amount double")
ACCOUNTS = ("data_actual_date date, data_actual_end_date date, account_rk long, "
            "account_number string, char_type string, currency_rk long, currency_code string")
RATES = ("id long, data_actual_date date, data_actual_end_date date, currency_rk long, "
         "reduced_cource double, code_iso_num string")
CURRENCIES = ("currency_rk long, data_actual_date date, data_actual_end_date date, "
              "currency_code string, code_iso_char string")
LEDGER = "chapter string, ledger_account int, start_date date, end_date date"
BALANCES = "on_date date, account_rk long, currency_rk long, balance_out double"


def _form101_inputs(spark, char_type):
    """One foreign account opening at 100, rate 2 all month; day 1: debit 10
    and credit 5, day 2: debit 20 (account 99 is the unknown other side)."""
    ledger = spark.createDataFrame([("A", 30110, D(2017, 1, 1), END)], LEDGER)
    accounts = spark.createDataFrame(
        [(D(2018, 1, 1), END, 1, "30110840000000000001", char_type, 2, "840")], ACCOUNTS)
    currencies = spark.createDataFrame([(2, D(2017, 1, 1), END, "840", "USD")], CURRENCIES)
    balances = spark.createDataFrame([(D(2017, 12, 31), 1, 2, 100.0)], BALANCES)
    rates = spark.createDataFrame([(1, D(2018, 1, 1), D(2018, 1, 31), 2, 2.0, "840")], RATES)
    posts = spark.createDataFrame([
        (1, D(2018, 1, 10), 99, 1, 10.0, 10.0),
        (2, D(2018, 1, 10), 1, 99, 5.0, 5.0),
        (3, D(2018, 1, 11), 99, 1, 20.0, 20.0)], POSTINGS)
    return ledger, accounts, currencies, balances, rates, posts


@pytest.mark.parametrize("char_type,literal,expected", [
    ("A", False, (200, 60, 10, 250)),
    ("A", True, (400, 60, 10, 0)),
    ("a", True, (400, 60, 10, 210)),
])
def test_form101_hand_computed(spark, char_type, literal, expected):
    report = form101.form101(*_form101_inputs(spark, char_type), report_dates=("2018-01-31",),
                             literal=literal)
    row = report.collect()[0]
    got = (row["balance_in_val"], row["turn_deb_val"], row["turn_cre_val"], row["balance_out_val"])
    assert got == tuple(DEC(v) for v in expected)
    if not literal:
        assert row["balance_out_total"] == row["balance_out_rub"] + row["balance_out_val"]


def test_unit_and_missing_rate(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), END, 1, "40702810000000000001", "P", 3, "810"),
        (D(2018, 1, 1), END, 2, "40702978000000000002", "P", 4, "978")], ACCOUNTS)
    rates = spark.createDataFrame([(7, D(2018, 1, 1), D(2018, 1, 31), 3, 1.0, "810")], RATES)
    posts = spark.createDataFrame([
        (1, D(2018, 1, 5), 1, 9, 10.0, 10.0), (2, D(2018, 1, 5), 2, 9, 10.0, 10.0)], POSTINGS)
    for literal, want in ((False, DEC(10)), (True, None)):
        rows = {r["account_rk"]: r for r in turnover.account_turnover(
            posts, accounts, rates, "2018-01-01", "2018-01-31", literal=literal).collect()}
        assert rows[1]["credit_amount_rub"] == want
        assert rows[2]["credit_amount_rub"] == want
        assert rows[1]["credit_amount"] == DEC(10)


def _row(key, char_type):
    return ("01.01.2018", "31.12.2050", "1", key, char_type, "1", "810", None, None, None)


def test_lookup_counts_true_and_as_written(spark):
    athletes = spark.createDataFrame([(1, "Luge"), (2, "luge")], "athlete_id long, discipline string")
    lookup = spark.createDataFrame([(1, "luge", "winter"), (2, "rowing", "summer")],
                                   "row_id long, discipline string, season string")
    true = dict(map(tuple, categories.category_counts_in_lookup(athletes, lookup).collect()))
    written = dict(map(tuple, categories.category_counts_in_lookup(athletes, lookup, literal=True).collect()))
    assert true == {"luge": 2, "rowing": 0} and written == {"luge": 3, "rowing": 1}


def test_category_counts_null_group_and_case(spark):
    athletes = spark.createDataFrame([(1, "Judo"), (2, "judo"), (3, None), (4, " judo")],
                                     "athlete_id long, discipline string")
    rows = [tuple(r) for r in categories.category_counts(athletes).collect()]
    assert rows == [(None, 0), (" judo", 1), ("judo", 2)]
    literal = [tuple(r) for r in categories.category_counts_literal(athletes).collect()]
    assert sorted(literal, key=str) == sorted([(None, 0), (" judo", 1), ("judo", 1), ("judo", 1)], key=str)


def test_message_chunks_sizes_and_law(spark):
    msgs = spark.createDataFrame([
        (1, dt.datetime(2018, 1, 1), "s", 1, ""), (2, dt.datetime(2018, 1, 1), "s", None, "x" * 4000),
        (3, dt.datetime(2018, 1, 1), "s", 3, "я" * 4000 + "z"), (4, dt.datetime(2018, 1, 1), "s", 2, None)],
        "message_id long, logged_at timestamp_ntz, source string, message_type int, message string")
    chunks = audit.message_chunks(msgs).collect()
    per = {}
    for r in chunks:
        per.setdefault(r["message_id"], []).append(r)
    assert {k: len(v) for k, v in per.items()} == {2: 1, 3: 2}
    assert per[2][0]["message_type"] is None
    rejoined = "".join(r["message"] for r in sorted(per[3], key=lambda r: r["chunk_no"]))
    assert rejoined == "я" * 4000 + "z"


def test_text_cleanup(spark):
    df = spark.createDataFrame([("30102.0",), (None,), (".05",), ("1.0.0",)], "c string")
    assert [r[0] for r in df.select(strip_fraction("c")).collect()] == ["30102", None, ".05", "1.0"]
    names = spark.createDataFrame([("  Judo  ",), ("JU\tdo",), (" ",)], "c string")
    assert [r[0] for r in names.select(normal_form("c")).collect()] == ["judo", "ju do", ""]


def test_turnover_plan_scans_postings_once_without_python_or_cartesian(spark, capsys):
    folder = data_dir("sf0.001")
    df = turnover.run_account_turnover_literal(spark, folder)
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert plan.count("ft_posting_f.parquet") == 1


def test_rows_of_busy_accounts_are_dealt_over_parts_and_all_find_their_period(spark):
    rows = spark.createDataFrame([(n, D(2018, 1, 1 + n % 4), 1 if n < 30 else n, 2, 1.0, 1.0) for n in range(40)], POSTINGS)
    busy = busy_accounts(rows, together=10)
    assert sorted(map(tuple, busy.collect())) == [(1, 3), (2, 4)]
    periods = spark.createDataFrame([(1, D(2018, 1, 1), D(2018, 1, 2), "x"), (1, D(2018, 1, 3), D(2018, 1, 3), "y"), (35, D(2018, 1, 1), END, "z")],
                                    "account_rk long, valid_from date, valid_to date, found string")
    got = {r["id"]: r["found"] for r in join_period(rows, periods, "credit_account_rk", busy).collect()}
    assert got == {n: "xxy"[n % 4] if n < 30 and n % 4 < 3 else "z" if n == 35 else None for n in range(40)}


def test_daily_rates_take_the_highest_id_within_the_range(spark):
    rates = spark.createDataFrame([
        (1, D(2017, 1, 1), END, 35, 60.0, "840"), (2, D(2018, 1, 2), D(2018, 1, 2), 35, 61.0, "840"), (3, D(2018, 1, 1), D(2018, 1, 3), 35, None, "840"),
        (4, D(2018, 1, 3), None, 36, 70.0, "978"), (5, D(2018, 1, 3), D(2018, 1, 1), 36, 71.0, "978")], RATES)
    got = {(r["currency_rk"], r["on_date"].day): r["rate"] for r in turnover.daily_rates(rates, D(2018, 1, 1), D(2018, 1, 3)).collect()}
    assert got == {(35, 1): 60, (35, 2): 61, (35, 3): 60}
    assert turnover.daily_rates(rates, None, None).isEmpty()
