"""Build small filing tables for tests.  All names and numbers are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from disputelens.schema import FILING_COLUMNS, FILINGS

BASE = {
    "dispute_id": "DSP-0", "quarter": "2024-Q1", "source_file": "idr_2024_q1.csv",
    "received_at": dt.datetime(2024, 8, 1, 2, 0, tzinfo=dt.timezone.utc),
    "initiated_on": dt.date(2024, 1, 15), "provider_name": "Alpha Care",
    "provider_npi": "1000000001", "state": "TX", "specialty": "Radiology",
    "payer_name": "Payer A", "provider_won": True, "is_batched": False,
    "qpa": Decimal("100.00"), "provider_offer": Decimal("150.00"),
    "payer_offer": Decimal("110.00"), "idre_fee": Decimal("500.00"),
}

QUARTER_FILE = {f"{y}-Q{q}": f"idr_{y}_q{q}.csv" for y in (2023, 2024) for q in (1, 2, 3, 4)}


def row(**changes) -> tuple:
    values = dict(BASE)
    if "quarter" in changes and "source_file" not in changes:
        values["source_file"] = QUARTER_FILE.get(changes["quarter"], values["source_file"])
    values.update(changes)
    return tuple(values[c] for c in FILING_COLUMNS)


def filings(spark, rows):
    return spark.createDataFrame(list(rows), FILINGS)


def many(n: int, start: int = 0, **changes) -> list[tuple]:
    """``n`` distinct disputes sharing ``changes``."""
    return [row(dispute_id=f"DSP-{start + i:06d}", **changes) for i in range(n)]
