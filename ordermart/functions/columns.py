"""Scalar column rules of the mart.

Each function takes and returns a ``Column`` and uses only built-in
expressions, so NULL in gives NULL out and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/four-digit-year with one or two digit day and month.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Placeholder the customer workbook writes into broken email cells.
ERROR_TOKEN = "#ERROR!"
# Line money is held at two places; totals of these fit comfortably in 38 digits.
MONEY_TYPE = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove surrounding U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def day_first_date(text: Column | str) -> Column:
    """Parse d/M/yyyy or dd/MM/yyyy after trimming; anything else is NULL."""
    t = strip_spaces(text)
    return F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def bad_date_text(text: Column | str) -> Column:
    """True when text is non-NULL but is not a valid day-first date
    (the empty string is bad)."""
    return _col(text).isNotNull() & day_first_date(text).isNull()


def plain_number(text: Column | str) -> Column:
    """Convert text that is a plain decimal number to double, else NULL
    (``abc``, ``N/A``, ``$12.00``, ``1,299.00`` and empty text give NULL)."""
    t = strip_spaces(text)
    return F.when(t.rlike(PLAIN_NUMBER_PATTERN), t.try_cast("double"))


def profit_cents(c: Column | str) -> Column:
    """Round half away from zero to two places from the value's shortest
    decimal form (12.345 -> 12.35, -1.005 -> -1.01), as double."""
    return F.round(_col(c).cast("double"), 2)


def money(c: Column | str) -> Column:
    """A line's two-place amount as an exact decimal."""
    return F.round(_col(c).cast("double"), 2).try_cast(MONEY_TYPE)


def money_total(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of two-place line amounts, rounded half
    away from zero to two places, returned as double. NULLs are skipped;
    a group with none gives NULL. Exact sums do not depend on partitioning."""
    return F.round(F.sum(money(c)), 2).cast("double")


def exact_total(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of two-place amounts as double, unrounded."""
    return F.sum(money(c)).cast("double")


def clean_email(c: Column | str) -> Column:
    """Trim, then delete every ``#ERROR!``; case is kept."""
    return F.replace(strip_spaces(c), F.lit(ERROR_TOKEN), F.lit(""))


def clean_phone(c: Column | str) -> Column:
    """Keep only ASCII digits; extension digits stay, ``n/a`` gives ''."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last.

    Strings compare by UTF-8 bytes, i.e. by code point. Taking ``min`` of
    such a struct picks a deterministic survivor with a partial
    (map-side) aggregate instead of a window over whole key groups.
    """
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
