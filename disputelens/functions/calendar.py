"""Quarter labels (``YYYY-Qn``) as consecutive integers, so a calendar
quarter's predecessor is simply ``index - 1`` (2024-Q1 follows 2023-Q4)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_index(c: Column) -> Column:
    """``year * 4 + quarter - 1``; null for a label not of the form ``YYYY-Qn``."""
    year = F.regexp_extract(c, r"^([0-9]{4})-Q([1-4])$", 1)
    q = F.regexp_extract(c, r"^([0-9]{4})-Q([1-4])$", 2)
    return F.when(q != "", year.cast("int") * 4 + q.cast("int") - 1)
