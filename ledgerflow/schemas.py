"""Declared schemas of the six bank extracts.

``TableSpec`` carries what the warehouse DDL declares: column types, the
primary key, the required (NOT NULL) columns, text length limits and the
extract's file encoding.  Parquet tables cannot enforce keys or lengths,
so the loading jobs check them before writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L, D, F = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.DoubleType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    encoding: str = "UTF-8"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


POSTINGS = TableSpec(
    "ft_posting_f",
    _schema(("id", L), ("oper_date", D), ("credit_account_rk", L), ("debet_account_rk", L),
            ("credit_amount", F), ("debet_amount", F)),
    keys=("id", "oper_date", "credit_account_rk", "debet_account_rk"),
    required=("id", "oper_date", "credit_account_rk", "debet_account_rk"))

BALANCES = TableSpec(
    "ft_balance_f",
    _schema(("on_date", D), ("account_rk", L), ("currency_rk", L), ("balance_out", F)),
    keys=("on_date", "account_rk"), required=("on_date", "account_rk"))

ACCOUNTS = TableSpec(
    "md_account_d",
    _schema(("data_actual_date", D), ("data_actual_end_date", D), ("account_rk", L),
            ("account_number", S), ("char_type", S), ("currency_rk", L), ("currency_code", S)),
    keys=("data_actual_date", "account_rk"),
    required=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    lengths={"account_number": 20, "char_type": 1, "currency_code": 3})

CURRENCIES = TableSpec(
    "md_currency_d",
    _schema(("currency_rk", L), ("data_actual_date", D), ("data_actual_end_date", D),
            ("currency_code", S), ("code_iso_char", S)),
    keys=("currency_rk", "data_actual_date"), required=("currency_rk", "data_actual_date"),
    lengths={"currency_code": 3, "code_iso_char": 3})

RATES = TableSpec(
    "md_exchange_rate_d",
    _schema(("id", L), ("data_actual_date", D), ("data_actual_end_date", D), ("currency_rk", L),
            ("reduced_cource", F), ("code_iso_num", S)),
    keys=("id", "data_actual_date", "currency_rk"),
    required=("id", "data_actual_date", "currency_rk"),
    lengths={"code_iso_num": 3})

LEDGER = TableSpec(
    "md_ledger_account_s",
    _schema(("chapter", S), ("chapter_name", S), ("section_number", I), ("section_name", S),
            ("subsection_name", S), ("ledger1_account", I), ("ledger1_account_name", S),
            ("ledger_account", I), ("ledger_account_name", S), ("characteristic", S),
            ("is_resident", I), ("is_reserve", I), ("is_reserved", I), ("is_loan", I),
            ("is_reserved_assets", I), ("is_overdue", I), ("is_interest", I),
            ("pair_account", S), ("start_date", D), ("end_date", D), ("is_rub_only", I),
            ("min_term", S), ("min_term_measure", S), ("max_term", S), ("max_term_measure", S),
            ("ledger_acc_full_name_translit", S), ("is_revaluation", S), ("is_correct", S)),
    keys=("ledger_account", "start_date"), required=("ledger_account", "start_date"),
    lengths={"pair_account": 5, "ledger_account_name": 153},
    encoding="cp866")

EXTRACTS: tuple[TableSpec, ...] = (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, LEDGER)
SPECS = {s.name: s for s in EXTRACTS}
