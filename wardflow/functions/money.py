"""Money columns: amounts are summed as DECIMAL(18,2) so totals do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(c: str | Column) -> Column:
    """An amount as DECIMAL(18,2), rounded half-up to cents."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum of the non-NULL amounts as DECIMAL(18,2); NULL when there are none.

    Each amount is cast to cents before summing, which keeps the total exact and independent of
    how rows are spread over partitions. A total beyond 18 digits fails the job (ANSI cast).
    """
    return F.sum(money(c)).cast(MONEY)
