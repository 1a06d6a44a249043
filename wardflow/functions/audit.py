"""Audit-log fields: the caller's e-mail, the table a request touched, and table-read actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.schemas import TABLE_READ_ACTIONS


def user_email(identity: str = "user_identity") -> Column:
    """The caller's e-mail; NULL when the identity struct or its field is NULL."""
    return F.col(identity).getField("email")


def request_param(key: str, params: str = "request_params") -> Column:
    """A request parameter by key; NULL when the map is NULL or lacks the key."""
    return F.try_element_at(F.col(params), F.lit(key))


def table_accessed(params: str = "request_params") -> Column:
    return request_param("table_full_name", params)


def is_table_read(action: str = "action_name") -> Column:
    """True for the table-read actions, compared exactly (case-sensitive)."""
    return F.col(action).isin(*TABLE_READ_ACTIONS)
