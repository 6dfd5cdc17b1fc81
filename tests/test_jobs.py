"""Stateful jobs: streams over several arrivals and restarts, reruns,
exports and CSV dialects."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from ledgerflow.plans import categories, csv_loading, loading, report_export, turnover
from ledgerflow.plans.form101 import REPORT_TABLE
from ledgerflow.schemas import BALANCES, LEDGER
from ledgerflow.sources.csv import read_csv_positional
from tests.helpers import data_dir, dates, spark_rows


def _table(spark, name, folder="odd"):
    return spark.read.parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


def _land(df, folder, name):
    """Drop one Parquet file named ``name`` into the landing folder."""
    tmp = os.path.join(folder, "_staging", name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.replace(part, os.path.join(folder, f"{name}.parquet"))


def test_load_detail_layer_rerun_leaves_tables_unchanged(spark, scratch_dir):
    folder = data_dir("odd")
    loading.run_load_detail_layer(spark, folder, warehouse=scratch_dir)
    tables = {s.name: loading.DetailTable(spark, f"{scratch_dir}/detail", s) for s in loading.EXTRACTS}
    before = {n: spark_rows(t.current()) for n, t in tables.items()}
    loading.run_load_detail_layer(spark, folder, warehouse=scratch_dir)
    assert {n: spark_rows(t.current()) for n, t in tables.items()} == before
    assert spark.read.parquet(f"{scratch_dir}/insert_log").count() == 2 * len(tables)


def test_turnover_rerun_replaces_only_requested_days(spark, scratch_dir):
    folder = data_dir("sf0.001")
    turnover.run_account_turnover(spark, folder, "2018-01-01", "2018-01-31", warehouse=scratch_dir)
    feb = turnover.run_account_turnover(spark, folder, "2018-02-01", "2018-02-28", warehouse=scratch_dir)
    again = turnover.run_account_turnover(spark, folder, "2018-01-01", "2018-01-31", warehouse=scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/{turnover.TURNOVER_TABLE}")
    assert stored.count() == again.count() + feb.count()
    log = spark.read.parquet(f"{scratch_dir}/{turnover.MESSAGE_LOG}")
    assert log.count() == 6 and log.where(F.col("message").contains("rows")).count() == 3


def test_roundtrip_file_format_patches_and_original_report(spark, scratch_dir):
    folder = data_dir("odd")
    corrected, log = report_export.form101_roundtrip(spark, folder, warehouse=scratch_dir)
    export = glob.glob(f"{scratch_dir}/exports/*.csv/part-*.csv")
    assert len(export) == 1
    with open(export[0], encoding="utf-8") as f:
        header, first = f.readline(), f.readline()
    assert header.startswith(",from_date,to_date,chapter") and first.startswith("0,")
    original = spark.read.parquet(f"{scratch_dir}/{REPORT_TABLE}")
    assert original.count() == corrected.count()
    assert {r["operation"] for r in log.collect()} == {"Reading", "Writing"}
    assert spark_rows(original.select(*corrected.columns)) != spark_rows(corrected)


def test_disciplines_export_writes_one_file(spark, scratch_dir):
    rows = categories.run_disciplines_export(spark, data_dir("odd"), warehouse=scratch_dir)
    files = [f for f in os.listdir(f"{scratch_dir}/exports/disciplines") if not f.startswith((".", "_"))]
    assert len(files) == 1 and rows.count() == _table(spark, "disciplines").count()


def test_csv_dialects_read_identically(spark, scratch_dir):
    # Made-up ledger rows for the test, with Cyrillic names and a blank field.
    header = ";".join(LEDGER.columns)
    values = ["A", "Балансовые", "1", "Раздел", "", "301", "Корсчета", "30102", "Счёт банка",
              "А", "1", "0", "0", "0", "0", "0", "0", "30101", "2017-01-01", "2050-12-31", "0",
              "", "", "", "", "", "", ""]
    text = header + "\n" + ";".join(values) + "\n"
    tables = []
    for end in ("\r", "\r\n", "\n"):
        for enc in ("utf-8", "cp866"):
            path = os.path.join(scratch_dir, f"{len(end)}-{end == chr(13)}-{enc}.csv")
            with open(path, "wb") as f:
                f.write(text.replace("\n", end).encode(enc))
            tables.append(read_csv_positional(spark, path, LEDGER.schema, encoding=enc))
    first = spark_rows(tables[0])
    assert len(first) == 1 and first[0][1] == "Балансовые" and first[0][4] is None
    assert all(spark_rows(t) == first for t in tables[1:])


def test_forecast_matches_a_least_squares_fit(spark):
    import datetime as dt

    import numpy as np

    from ledgerflow.plans.forecast import turnover_forecast
    # Made-up turnover rows: account 1 grows by 10 a month, account 2 is
    # active in February only.
    rows = [(dt.date(2018, 1, 5), 1, 100.0, 1.0), (dt.date(2018, 2, 7), 1, 110.0, 2.0),
            (dt.date(2018, 3, 9), 1, 120.0, 3.0), (dt.date(2018, 2, 2), 2, 50.0, None)]
    df = spark.createDataFrame(rows, "on_date date, account_rk long, credit_amount_rub double, "
                                     "debet_amount_rub double").selectExpr(
        "on_date", "account_rk", "CAST(credit_amount_rub AS DECIMAL(23,8)) AS credit_amount_rub",
        "CAST(debet_amount_rub AS DECIMAL(23,8)) AS debet_amount_rub")
    got = {r["account_rk"]: r for r in turnover_forecast(df, "2018-01-01", "2018-03-31").collect()}

    def fit(values):
        slope, intercept = np.polyfit([0.0, 1.0, 2.0], values, 1)
        return max(0.0, intercept + 3 * slope)

    assert float(got[1]["credit_rub_forecast"]) == pytest.approx(fit([100, 110, 120]))
    assert float(got[1]["debet_rub_forecast"]) == pytest.approx(fit([1, 2, 3]))
    assert float(got[2]["credit_rub_forecast"]) == pytest.approx(fit([0, 50, 0]))
    assert got[1]["forecast_month"] == dt.date(2018, 4, 1) and got[2]["active_months"] == 1


def test_forecast_counts_accounts_opened_before_the_history(spark):
    from ledgerflow.plans.forecast import rouble_history, turnover_forecast
    # Made-up rows: account 1 has one version, from 2017, and two rates are valid at once.
    posts = spark.sql("""SELECT id, date'2018-01-10' + INTERVAL 1 MONTH * CAST(id AS INT) AS oper_date, 1L AS credit_account_rk,
        2L AS debet_account_rk, 100D AS credit_amount, 100D AS debet_amount FROM range(3)""")
    accounts = spark.sql("""SELECT date'2017-05-01' AS data_actual_date, date'2050-12-31' AS data_actual_end_date,
        1L AS account_rk, 9L AS currency_rk""")
    rates = spark.sql("""SELECT id, date'2018-01-01' + CAST(id AS INT) AS data_actual_date, date'2050-12-31' AS data_actual_end_date,
        9L AS currency_rk, 1D + id AS reduced_cource FROM range(2)""")
    got = turnover_forecast(rouble_history(posts, accounts, rates), "2018-01-01", "2018-03-31").collect()
    assert [(r["account_rk"], r["active_months"], float(r["credit_rub_forecast"])) for r in got] == [(1, 3, pytest.approx(200))]


def test_sql_over_views_and_catalog_tables(spark, scratch_dir):
    from ledgerflow.sinks import catalog
    from ledgerflow.sources.sql import query_views
    athletes = _table(spark, "athletes")
    by_sql = query_views(spark, """
        WITH a AS (SELECT lower(discipline) AS discipline, discipline AS raw FROM athletes)
        SELECT discipline, count(raw) AS count FROM a GROUP BY discipline""", {"athletes": athletes})
    assert spark_rows(by_sql) == spark_rows(categories.category_counts(athletes))
    day = query_views(spark, "SELECT count(*) FROM postings WHERE oper_date = :d",
                      {"postings": _table(spark, "ft_posting_f")}, {"d": "2018-01-09"}).first()[0]
    assert day == _table(spark, "ft_posting_f").where("oper_date = '2018-01-09'").count()
    turnover.run_account_turnover(spark, data_dir("sf0.001"), "2018-01-01", "2018-01-31",
                                  warehouse=scratch_dir)
    catalog.create_database(spark, "dm")
    catalog.register_table(spark, "dm.dm_account_turnover_f", f"{scratch_dir}/{turnover.TURNOVER_TABLE}",
                           turnover.TURNOVER_SCHEMA, ("on_date",))
    stored = spark.read.parquet(f"{scratch_dir}/{turnover.TURNOVER_TABLE}")
    assert spark.table("dm.dm_account_turnover_f").count() == stored.count()
    catalog.create_like(spark, "dm.dm_account_turnover_f", "dm.turnover_copy", f"{scratch_dir}/copy")
    catalog.insert_columns(spark, "dm.turnover_copy", stored.limit(5), ["on_date", "account_rk"])
    copy = spark.table("dm.turnover_copy").collect()
    assert len(copy) == 5 and all(r["credit_amount"] is None for r in copy)


def test_an_extract_is_read_once_to_classify_its_rows(spark, scratch_dir):
    rows = [(day, 1, 2, 3.0) for day in dates("2018-01-01", "2018-01-01")] + [(None, 1, 2, 3.0), (None, None, 2, 3.0), (None, None, 2, 3.0)]
    rows += [(dates("2018-01-02")[0], 1, 2, amount) for amount in (4.0, 5.0)]
    spark.createDataFrame(rows, BALANCES.schema).write.parquet(f"{scratch_dir}/balances")
    classified = loading.classify(spark.read.parquet(f"{scratch_dir}/balances"), BALANCES)
    found = sorted((r.balance_out, r.k, r.reason or "") for r in classified.collect())
    assert found == [(3.0, 1, "null_required"), (3.0, 2, ""), (3.0, 2, "null_required"), (4.0, 1, "conflicting_key"), (5.0, 1, "conflicting_key")]
    assert classified._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1


def test_csv_lines_are_read_once_and_unreadable_ones_set_aside(spark, scratch_dir, monkeypatch):
    # Made-up balances; some dates and amounts are not values of their type.
    lines = ["on_date;account_rk;currency_rk;balance_out", "2018-01-01;1;2;3.0", "2018-01-01;1;2;3.0", "2018-01-02;1;2;4.0", "2018-01-02;1;2;5.0",
             ";1;2;3.0", ";;;", "01.01.2018;1;2;3.0", "01.01.2018;1;2;3.0", "2018-01-02;1;2;x", "total;;;"]
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/ft_balance_f.csv", "w") as file:
        file.write("\n".join(lines))
    checked, read = spark.sparkContext.accumulator(0), csv_loading.read_csv_checked
    seen = F.udf(lambda text: checked.add(1) or text).asNondeterministic()
    monkeypatch.setattr(csv_loading, "read_csv_checked", lambda *a, **b: read(*a, **b).withColumn("unreadable", seen("unreadable")))
    found = {r.table_name: tuple(r)[1:] for r in csv_loading.load_csv_extracts(spark, f"{scratch_dir}/in", f"{scratch_dir}/wh").collect()}
    assert found.pop("ft_balance_f") == (10, 4, 2, 1, 2, 1) and set(found.values()) == {(0,) * 6}
    assert checked.value == 10
    aside = spark.read.parquet(f"{scratch_dir}/wh/unreadable_lines/ft_balance_f")
    assert aside.columns == ["file", "line", "reason"] and aside.where("file like '%/ft_balance_f.csv'").count() == 4
    dated = '{"on_date":"01.01.2018","account_rk":"1","currency_rk":"2","balance_out":"3.0"}'
    assert sorted((r.line, r.reason) for r in aside.collect()) == sorted([
        (dated, "unreadable on_date"), (dated, "unreadable on_date"), ('{"on_date":"total"}', "unreadable on_date"),
        ('{"on_date":"2018-01-02","account_rk":"1","currency_rk":"2","balance_out":"x"}', "unreadable balance_out")])
    kept = spark.read.parquet(f"{scratch_dir}/wh/quarantine/ft_balance_f")
    assert kept.columns == [*BALANCES.columns, "k", "reason", "table_name"] and kept.groupBy("reason").count().count() == 2


def test_only_days_with_stored_rows_are_merged(spark, scratch_dir, monkeypatch):
    merged, upsert = [], loading.upsert_table
    monkeypatch.setattr(loading, "upsert_table", lambda *given: merged.append(1) or upsert(*given))
    table = loading.DetailTable(spark, scratch_dir, BALANCES)
    first, second = dates("2018-01-01", "2018-01-02")
    table.upsert(spark.createDataFrame([(first, 1, 2, 3.0), (first, 2, 2, 3.0)], BALANCES.schema))
    table.upsert(spark.createDataFrame([(second, 1, 2, 4.0)], BALANCES.schema))
    assert not merged
    table.upsert(spark.createDataFrame([(first, 1, 2, 5.0)], BALANCES.schema))
    assert merged and spark_rows(table.current()) == [(first, 1, 2, 5.0), (first, 2, 2, 3.0), (second, 1, 2, 4.0)]
