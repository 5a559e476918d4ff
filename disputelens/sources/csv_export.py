"""CSV exports of summaries and the risk report, and reading them back.

Files carry a header, separate fields by commas, quote fields holding a
comma, quote or line break with inner quotes doubled, write nulls as empty
unquoted fields and never trim text.  Rows are written in display order by
a sorted write: the part files, in name order, hold the rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from disputelens.operators.ranking import by_volume
from disputelens.operators.risk import REPORT_HEADINGS, report_order

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",  # only a missing value is null; quoted empty text stays text
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, headings: dict[str, str] | None = None) -> None:
    """Write the sorted ``df`` as CSV under a new ``path``, optionally renaming headers.

    An existing ``path`` is an error: an export never replaces files it did not make.
    """
    if headings:
        df = df.select(*[df[c].alias(headings.get(c, c)) for c in df.columns])
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the given column names and types (by position)."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def export_providers(providers: DataFrame, path: str) -> None:
    """Every provider-summary column under its stored name, largest first."""
    write_csv(by_volume(providers, "provider_name"), path)


def export_states(states: DataFrame, path: str) -> None:
    """Every state-summary column under its stored name, largest first."""
    write_csv(by_volume(states, "state"), path)


def export_state_providers(state_providers: DataFrame, state: str, folder: str) -> str:
    """Every provider of one state (not only the top twenty) as ``<state>_providers``."""
    path = f"{folder.rstrip('/')}/{state}_providers"
    write_csv(by_volume(state_providers.where(F.col("state") == state), "provider_name"), path)
    return path


def export_risk_flags(flags: DataFrame, path: str) -> None:
    """The flagged-provider report under its display headings, in rank order."""
    write_csv(flags.orderBy(*report_order()), path, REPORT_HEADINGS)
