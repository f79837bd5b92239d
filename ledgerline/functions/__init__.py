"""Column expressions shared by every model: cleaning, time and money."""

from ledgerline.functions.columns import (
    EPOCH,
    ascii_lower,
    clean_email,
    is_paid,
    line_amount,
    money_sum,
    month_text,
    strip_spaces,
    ts_literal,
    whole_second,
)

__all__ = [
    "EPOCH",
    "ascii_lower",
    "clean_email",
    "is_paid",
    "line_amount",
    "money_sum",
    "month_text",
    "strip_spaces",
    "ts_literal",
    "whole_second",
]
