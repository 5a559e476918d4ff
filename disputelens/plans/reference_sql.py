"""Reference SQL for DuckDB, one file per query in ``sql/``.

Each statement restates what a job returns over the raw input tables
(registered as views under their table names), written independently of the
Spark plans: deduplication by ``row_number``, shares by window sums, and so
on.  Tests compare every job with its statement.  Shared building blocks
live in files starting with ``_`` and are prepended as common table
expressions; ``@providers(x)`` expands to the provider summary over ``x``
and ``@pricing_measures`` to the pricing aggregates.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Building blocks, in dependency order: name -> file.
BLOCKS = [
    ("current", "_current.sql"),
    ("providers", "_providers.sql"),
    ("states", "_states.sql"),
    ("specialties", "_specialties.sql"),
    ("payers", "_payers.sql"),
    ("scores", "_scores.sql"),
    ("pricing", "_pricing.sql"),
    ("spikes", "_spikes.sql"),
    ("expansion", "_expansion.sql"),
    ("targeting", "_targeting.sql"),
    ("bench", "_bench.sql"),
    ("checked", "_reasons.sql"),
]


def _read(file: str) -> str:
    text = (SQL_DIR / file).read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def _expand(text: str) -> str:
    text = text.replace("@pricing_measures", _read("_pricing_measures.sql"))
    providers = _read("_providers.sql")
    return re.sub(r"@providers\((\w+)\)",
                  lambda m: "(" + providers.replace("FROM current", f"FROM {m.group(1)}") + ")",
                  text)


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    body = _expand(_read(f"{name}.sql"))
    ctes = ",\n".join(f"{n} AS (\n{_read(f)}\n)" for n, f in BLOCKS)
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {ctes},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
