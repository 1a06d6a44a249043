"""Clinical column expressions: risk band, length of stay, department spelling, blood pressure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.schemas import DEPARTMENTS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_level(age: str | Column = "age", conditions: str | Column = "chronic_conditions") -> Column:
    """Risk band from age and the number of chronic conditions.

    HIGH when age > 65 and more than two conditions; MEDIUM when age > 50 or more than one
    condition; LOW otherwise. An unknown age gives NULL. An unknown condition list decides the
    band only where age alone settles it: MEDIUM for 50 < age <= 65, NULL otherwise.
    """
    age, conditions = _col(age), _col(conditions)
    n = F.size(conditions)
    known = (F.when(age.isNull(), F.lit(None).cast("string"))
             .when((age > 65) & (n > 2), F.lit("HIGH"))
             .when((age > 50) | (n > 1), F.lit("MEDIUM"))
             .otherwise(F.lit("LOW")))
    unknown_list = F.when((age > 50) & (age <= 65), F.lit("MEDIUM")).otherwise(F.lit(None).cast("string"))
    return F.when(conditions.isNull(), unknown_list).otherwise(known)


def length_of_stay(discharge: str | Column = "discharge_date",
                   admission: str | Column = "admission_date") -> Column:
    """Days from admission to discharge: 0 for a same-day stay, negative kept, NULL if either is NULL."""
    return F.datediff(_col(discharge), _col(admission))


def month_start(date: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(date), "month")


def folded(text: str | Column) -> Column:
    """Text without case and outer white space of any kind (spaces, tabs, line breaks, Unicode spaces)."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))


def canonical_department(raw: str | Column = "department") -> Column:
    """The department a raw spelling names, ignoring case and outer white space; NULL if none."""
    expr = F.lit(None).cast("string")
    for name in reversed(DEPARTMENTS):
        expr = F.when(folded(raw) == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr


# A readable blood pressure is exactly digits, a slash, digits.
PRESSURE_PATTERN = r"\A([0-9]+)/([0-9]+)\z"


def parse_pressure(text: str | Column = "blood_pressure") -> tuple[Column, Column, Column]:
    """(systolic, diastolic, valid) from 'S/D' text; both numbers NULL when the text is unreadable."""
    text = _col(text)
    valid = F.coalesce(text.rlike(PRESSURE_PATTERN), F.lit(False))
    systolic = F.when(valid, F.regexp_extract(text, PRESSURE_PATTERN, 1).try_cast("int"))
    diastolic = F.when(valid, F.regexp_extract(text, PRESSURE_PATTERN, 2).try_cast("int"))
    return systolic, diastolic, valid & systolic.isNotNull() & diastolic.isNotNull()
