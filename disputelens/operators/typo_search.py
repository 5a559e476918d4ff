"""Provider search that forgives typing errors, for many searches at once.

Comparing every term with every name grows with the product of both.  Instead each
name is cut into one piece more than the errors allowed, so at least one piece is
free of errors and stands in the term, shifted by a few letters at most.  An index
of the pieces, by the name's length and the piece's number, gives the few names to
compare letter by letter; no match is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = "array<struct<length: int, number: int, letters: string>>"


def searched_form(name: Column) -> Column:
    """A name as it is compared: lower case, no outer spaces, one space for every run of spaces."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def _piece(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a piece of a name; later pieces take what doesn't divide evenly."""
    short = F.floor(length / pieces).cast("int")
    longer = number - (pieces - length % pieces)  # earlier pieces that are one letter longer
    return number * short + F.greatest(longer, F.lit(0)), short + (longer >= 0).cast("int")


def _key(length: Column, number: Column, letters: Column) -> Column:
    return F.struct(length.alias("length"), number.alias("number"), letters.alias("letters"))


def name_pieces(name: Column, max_edits: int) -> Column:
    """The keys under which a name is indexed."""
    def piece(number: Column) -> Column:
        start, size = _piece(F.length(name), number, max_edits + 1)
        return _key(F.length(name), number, F.substring(name, start + 1, size))
    return F.transform(F.sequence(F.lit(0), F.lit(max_edits)), piece)


def term_pieces(term: Column, max_edits: int) -> Column:
    """The keys of every name that may be within ``max_edits`` of ``term``.

    Before the n-th piece lie at most n errors (from 0) if an earlier piece isn't the
    one without errors, and likewise behind it, which bounds where it can stand.
    """
    def places(length: Column, number: Column) -> Column:
        start, size = _piece(length, number, max_edits + 1)
        shift, behind = F.length(term) - length, max_edits - number
        first = F.greatest(start - number, start + shift - behind, F.lit(0))
        last = F.least(start + number, start + shift + behind, F.length(term) - size)
        found = F.transform(F.sequence(first, last), lambda at: _key(length, number, F.substring(term, at + 1, size)))
        return F.when(first <= last, found).otherwise(F.array().cast(PIECES))

    lengths = F.sequence(F.greatest(F.length(term) - max_edits, F.lit(0)), F.length(term) + max_edits)
    numbers = F.sequence(F.lit(0), F.lit(max_edits))
    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(numbers, lambda i: places(n, i))))))


def typo_tolerant_search(searches: DataFrame, names: DataFrame, max_edits: int = 2) -> DataFrame:
    """``(search_id, provider_name, edits)`` for every name within ``max_edits`` letters of the term.

    ``searches`` has ``search_id`` and ``term``, ``names`` the column
    ``provider_name``.  Letters inserted, left out or replaced count one each.  Every
    spelling of a name has its own row; a search without a match, or without a term,
    has one row of nulls.
    """
    asked = searches.select("search_id", searched_form(F.col("term")).alias("term"))
    filed = (names.where(F.col("provider_name").isNotNull()).select("provider_name").distinct()
             .withColumn("name", searched_form(F.col("provider_name"))))
    # Equal terms and equal names are compared once.
    index = filed.select("name").distinct().select("name", F.explode(name_pieces(F.col("name"), max_edits)).alias("piece"))
    terms = asked.where(F.col("term").isNotNull()).select("term").distinct()
    looked_up = terms.select("term", F.explode(term_pieces(F.col("term"), max_edits)).alias("piece"))
    edits = F.levenshtein("term", "name", max_edits)
    matches = (looked_up.join(index, "piece").select("term", "name", edits.alias("edits")).where("edits >= 0").distinct()
               .join(filed, "name").select("term", "provider_name", "edits"))
    return asked.join(matches, "term", "left").select("search_id", "provider_name", "edits")
