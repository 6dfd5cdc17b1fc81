"""Shared folders and the approximate athlete counts."""

import os

import pandas as pd

from ledgerflow.plans.categories import approx_athletes_by_discipline
from ledgerflow.session import checkpoint_dir, fresh_folder, source_warehouse, warehouse_root
from tests.helpers import data_dir


def test_folders_follow_the_session_settings(spark):
    assert checkpoint_dir(spark)
    root = warehouse_root(spark)
    assert root == spark.conf.get("ledgerflow.warehouse.dir").rstrip("/")
    a = source_warehouse(spark, "/data/x/sf1")
    assert a == source_warehouse(spark, "/data/x/sf1") and a.startswith(root)
    assert a != source_warehouse(spark, "/data/y/sf1")
    assert fresh_folder(spark, "t") != fresh_folder(spark, "t")


def test_approx_athletes_within_five_percent(spark):
    athletes = spark.read.parquet(os.path.join(data_dir("odd"), "athletes.parquet"))
    est = {r["discipline"]: r["athletes"] for r in approx_athletes_by_discipline(athletes).collect()}
    pdf = athletes.select("athlete_id", "discipline").toPandas()
    norm = (pdf.discipline.str.lower().str.replace(r"\s+", " ", regex=True).str.strip())
    exact = pd.DataFrame({"d": norm, "id": pdf.athlete_id}).dropna()
    exact = exact[exact.d != ""].groupby("d")["id"].nunique()
    assert set(est) == set(exact.index)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


def test_jdbc_split_read_needs_bounds(spark):
    import pytest

    from ledgerflow.sources.jdbc import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none://unused", "ft_posting_f", partition_column="id")
