"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from ordermart.functions.columns import (
    clean_email,
    clean_phone,
    day_first_date,
    bad_date_text,
    exact_total,
    money,
    money_total,
    nulls_last_key,
    plain_number,
    profit_cents,
    strip_spaces,
)

__all__ = [
    "clean_email",
    "clean_phone",
    "day_first_date",
    "bad_date_text",
    "exact_total",
    "money",
    "money_total",
    "nulls_last_key",
    "plain_number",
    "profit_cents",
    "strip_spaces",
]
