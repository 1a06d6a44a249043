"""Run parameters shared by the jobs.

The reporting date decides which admissions count as "in the future" and which audit events are recent. It is
the ``as_of`` argument, else the session setting ``wardflow.as_of``, else the environment variable
``WARDFLOW_AS_OF``, else today.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession


def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> str:
    return (as_of or spark.conf.get("wardflow.as_of", None) or os.environ.get("WARDFLOW_AS_OF")
            or datetime.date.today().isoformat())
