"""Column expressions shared by the jobs: dates, money and text."""

from ledgerflow.functions.dates import (
    as_date, format_iso_date, month_end, month_start, parse_date,
    prior_month_end, valid_on)
from ledgerflow.functions.money import (
    AMOUNT, RATE, REPORT, amount, rate, report_value)
from ledgerflow.functions.text import (
    file_stem, normal_form, strip_fraction)

__all__ = [
    "as_date", "format_iso_date", "month_end", "month_start", "parse_date",
    "prior_month_end", "valid_on", "AMOUNT", "RATE", "REPORT", "amount",
    "rate", "report_value", "file_stem", "normal_form", "strip_fraction",
]
