"""Tie disputes to registered provider numbers, by number or else by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """A name without what varies between spellings: case, outer spaces and the length of runs of spaces."""
    return F.lower(F.upper(F.trim(F.regexp_replace(name, " +", " "))))


def match_registered(current: DataFrame, registry: DataFrame) -> DataFrame:
    """``(dispute_id, registered_npi, matched_by)`` of every current dispute.

    ``number``: the dispute's own number is registered.  ``name``: it isn't, but
    exactly one registered provider has the dispute's name.  ``ambiguous``: several
    have it, so none is chosen.  ``none``: nobody has it, or there is no name.
    """
    numbers = registry.select(F.col("npi").alias("own_npi"))
    names = (registry.groupBy(plain_name(F.col("provider_name")).alias("name"))
             .agg(F.count(F.lit(1)).alias("holders"), F.min("npi").alias("named_npi")))
    found = (current.select("dispute_id", "provider_npi", plain_name(F.col("provider_name")).alias("name"))
             .join(numbers, F.col("provider_npi") == F.col("own_npi"), "left").join(names, "name", "left"))
    matched_by = (F.when(F.col("own_npi").isNotNull(), "number").when(F.col("holders") == 1, "name")
                  .when(F.col("holders") > 1, "ambiguous").otherwise("none"))
    npi = F.when(matched_by == "number", F.col("own_npi")).when(matched_by == "name", F.col("named_npi"))
    return found.select("dispute_id", npi.alias("registered_npi"), matched_by.alias("matched_by"))
