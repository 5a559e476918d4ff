"""Provider search and the dispute filter applied before analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.functions import formatting as X
from disputelens.operators.ranking import top_n, volume_order


def contains_pattern(term: str) -> str:
    """A case-insensitive LIKE pattern for "name contains term".

    ``%`` and ``_`` in the term stay wildcards; a backslash is doubled so it
    matches itself instead of escaping the next character.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def search_providers(providers: DataFrame, term: str) -> DataFrame:
    """Provider-summary rows whose name contains ``term``, ignoring case."""
    if not term:
        return providers.where(F.lit(False))
    return providers.where(F.col("provider_name").ilike(contains_pattern(term)))


def search_preview(providers: DataFrame, term: str, n: int = 5) -> DataFrame:
    """Match count and the first ``n`` matches, largest first, names cut to 35 characters."""
    matches = search_providers(providers, term)
    count = matches.select(F.count(F.lit(1))).scalar()
    first = top_n(matches, volume_order("provider_name"), n)
    return first.select(count.alias("match_count"), F.col("rank").cast("int"),
                        X.short_name(F.col("provider_name")).alias("short_name"))


def search_by_npi(current: DataFrame, providers: DataFrame, npi: str) -> DataFrame:
    """Summary rows of every provider that filed at least one dispute under ``npi``."""
    names = (current.where((F.col("provider_npi") == npi) & F.col("provider_name").isNotNull())
             .select("provider_name"))
    return providers.join(names, "provider_name", "left_semi")


def search_by_pattern(providers: DataFrame, pattern: str) -> DataFrame:
    """Summary rows whose name matches a (Java) regular expression anywhere."""
    return providers.where(F.col("provider_name").rlike(pattern))


def filter_condition(quarters: Sequence[str] | None = None, specialties: Sequence[str] | None = None,
                     states: Sequence[str] | None = None, payers: Sequence[str] | None = None) -> Column:
    """True for disputes that pass: AND across the given lists, exact match within one.

    An absent list keeps everything; a null value never matches a list.
    """
    condition = F.lit(True)
    for column, values in (("quarter", quarters), ("specialty", specialties),
                           ("state", states), ("payer_name", payers)):
        if values is not None:
            condition &= F.col(column).isin(list(values))
    return condition


def filter_disputes(current: DataFrame, quarters: Sequence[str] | None = None,
                    specialties: Sequence[str] | None = None,
                    states: Sequence[str] | None = None,
                    payers: Sequence[str] | None = None) -> DataFrame:
    """Narrow disputes, or figures with the same columns, to those that pass ``filter_condition``."""
    return current.where(filter_condition(quarters, specialties, states, payers))
