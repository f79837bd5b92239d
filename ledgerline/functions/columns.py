"""Column expressions used across staging, marts and loads.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Each helper keeps one semantic decision in one place.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The load cursor's starting value when none has been stored yet.
EPOCH = "1970-01-01 00:00:00"

# Letters mapped by the ASCII-only lower-casing of e-mails: A-Z to a-z.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Paid orders carry exactly this status; case and padding count.
PAID = "paid"

# Type of every money sum: exact, and wide enough for any total.
MONEY_SUM_TYPE = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove ASCII spaces (U+0020) at both ends; tabs and inner spaces stay."""
    return F.trim(_col(c))


def ascii_lower(c: Column | str) -> Column:
    """Map A-Z to a-z and leave every other character, such as É, alone."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def clean_email(c: Column | str) -> Column:
    """E-mail as staged: spaces stripped at both ends, then ASCII lower case."""
    return ascii_lower(strip_spaces(c))


def whole_second(c: Column | str) -> Column:
    """Drop the fraction of a second from a zoneless timestamp.

    Subtracting the fraction truncates (23:59:59.9 stays on the same day) and,
    unlike ``date_trunc``, never passes through a session time zone. Whole
    microseconds are subtracted, as intervals take several times as long.
    """
    c = _col(c)
    fraction = (F.extract(F.lit("SECOND"), c) % 1 * 1_000_000).cast("bigint")
    return F.timestamp_add("MICROSECOND", -fraction, c)


def month_text(c: Column | str) -> Column:
    """The 'yyyy-MM' month of a timestamp, used as the raw orders partition."""
    return F.date_format(_col(c), "yyyy-MM")


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A zoneless timestamp literal, built from text so no zone applies."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def is_paid(status: Column | str = "status") -> Column:
    """True only for the exact status 'paid'; null statuses are not paid."""
    return _col(status) == F.lit(PAID)


def line_amount(price: Column | str = "item_price", qty: Column | str = "qty") -> Column:
    """Exact line amount, item_price times qty, as a decimal."""
    return _col(price) * _col(qty)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum, widened to decimal(38,2)."""
    return F.sum(_col(c)).cast(MONEY_SUM_TYPE)
