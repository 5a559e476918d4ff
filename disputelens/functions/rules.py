"""Load rules for delivered dispute rows.

Each rule is a boolean column that is true when the row breaks it; a null
value never breaks a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered file names: idr_<year>_q<1-4>.csv, optionally with _supplement.
FILE_NAME_PATTERN = r"^idr_[0-9]{4}_q[1-4](_supplement)?\.csv\z"
# A well-formed provider number: exactly ten ASCII digits.
NPI_PATTERN = r"^[0-9]{10}\z"
# Labels of the rules, in the order they are reported.
RULE_ORDER = ("bad_file", "bad_npi", "bad_state", "negative_amount")
AMOUNT_COLUMNS = ("qpa", "provider_offer", "payer_offer", "idre_fee")


def valid_npi(c: Column) -> Column:
    """True for exactly ten ASCII digits (null for null)."""
    return c.rlike(NPI_PATTERN)


def bad_file() -> Column:
    return F.coalesce(~F.col("source_file").rlike(FILE_NAME_PATTERN), F.lit(False))


def bad_npi() -> Column:
    return F.coalesce(~valid_npi(F.col("provider_npi")), F.lit(False))


def bad_state(known: Column) -> Column:
    """``known`` is true when the state matched a listed code, null otherwise."""
    return F.col("state").isNotNull() & known.isNull()


def negative_amount() -> Column:
    return F.coalesce(F.greatest(*[F.col(c) < 0 for c in AMOUNT_COLUMNS]), F.lit(False))


def quarter_from_file(c: Column) -> Column:
    """``idr_2024_q3...`` gives ``2024-Q3``; null when the name does not start that way."""
    head = r"^idr_([0-9]{4})_q([1-4])"
    return F.when(c.rlike(head), F.concat(F.regexp_extract(c, head, 1), F.lit("-Q"),
                                          F.regexp_extract(c, head, 2)))
