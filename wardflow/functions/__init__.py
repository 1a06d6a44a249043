"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from wardflow.functions.audit import is_table_read, request_param, table_accessed, user_email
from wardflow.functions.clinical import (
    canonical_department,
    length_of_stay,
    month_start,
    parse_pressure,
    risk_level,
)
from wardflow.functions.money import money, money_sum
from wardflow.functions.sketch import approx_distinct

__all__ = [
    "approx_distinct", "canonical_department", "is_table_read", "length_of_stay", "money", "money_sum",
    "month_start", "parse_pressure", "request_param", "risk_level", "table_accessed", "user_email",
]
