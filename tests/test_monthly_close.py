import pytest

from ledgerflow.plans import form101, monthly_close
from tests.helpers import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_close_matches_reference_sql_and_a_second_run_changes_nothing(spark, scratch_dir, folder):
    report = monthly_close.run_monthly_close(spark, data_dir(folder), warehouse=scratch_dir)
    assert_same_rows(report, data_dir(folder), monthly_close.MONTHLY_CLOSE_SQL)
    close = monthly_close.Close(spark, scratch_dir)
    names = [r.tableName for r in spark.sql(f"SHOW TABLES IN {close.database}").collect() if r.tableName != "step_log" and not r.isTemporary]
    before = {n: spark_rows(spark.table(close.name(n))) for n in names}
    assert len(names) == 9 and before[form101.REPORT_TABLE] == before[form101.REPORT_TABLE + "_copy"]
    monthly_close.run_monthly_close(spark, data_dir(folder), warehouse=scratch_dir)
    assert {n: spark_rows(spark.table(close.name(n))) for n in names} == before
    log = spark.sql(f"SELECT message, n_rows FROM {close.name('step_log')} ORDER BY logged_at").collect()
    assert len(log) == 12 and log[0].message == "load for 2018-01-31: start"
    n_rows = len(before[form101.REPORT_TABLE])
    assert log[5].message == f"report for 2018-01-31: end, {n_rows} rows" and log[5].n_rows == n_rows


def test_values_in_thousands_round_halves_away_from_zero(spark):
    values = ["2500", "-2500", "499.99", "-1499.99999999", None]
    columns = ", ".join(f"CAST(x AS DECIMAL(23,8)) AS {c}" for c in form101.VALUE_COLUMNS)
    rows = spark.createDataFrame([(v,) for v in values], "x string").selectExpr("x", *columns.split(", "))
    found = {r.x: r.r_turn_deb_val for r in form101.in_thousands(rows).collect()}
    assert found == {"2500": 3, "-2500": -3, "499.99": 0, "-1499.99999999": -1, None: None}
    assert_same_rows(form101.run_form101_rounded(spark, data_dir("sf0.001")), data_dir("sf0.001"), form101.FORM101_ROUNDED_SQL)
