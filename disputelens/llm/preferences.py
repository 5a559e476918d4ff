"""Preference pairs: two versions of a conversation as one prompt and two completions.

The turns that both versions begin with are rendered once, as the prompt.  What
follows is rendered for the chosen and for the rejected version, with the
character spans to train on: the assistant's words and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
HEAD = "<|{}|>\n"  # a turn is its role's mark, its text and the end mark
END = "<|end|>\n"


def _render(turn: Column) -> Column:
    before, after = HEAD.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after), turn["text"], F.lit(END))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render), "")


def _trained_spans(turns: Column) -> Column:
    """Start and end character of every assistant text with its end mark, within the rendered turns."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_render(turn))
        first = state["at"] + F.length(turn["role"]) + len(HEAD) - 2
        span = F.array(F.struct(first.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame, pair_column: str = "pair_id") -> DataFrame:
    """``pair_id, shared_turns, prompt, chosen, rejected, chosen_spans, rejected_spans, differs`` per pair.

    ``turns`` has the pair's id, ``chosen`` (whether the turn is of the chosen
    version), ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    are ordered by number, then role and text, with null numbers first; a turn
    repeated in full counts once.  A null role reads ``unknown`` and a null text
    is empty.  A version without rows is empty; ``differs`` is false where both
    versions are the same.  Rows without an id or a version belong to no pair.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where(F.col(pair_column).isNotNull() & F.col("chosen").isNotNull())

    def version(wanted: bool) -> Column:
        # collect_set leaves out nulls, so each version gets only its own turns.
        return F.sort_array(F.collect_set(F.when(F.col("chosen") == wanted, turn)))

    pairs = rows.groupBy(F.col(pair_column).alias("pair_id")).agg(version(True).alias("a"), version(False).alias("b"))
    alike = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    first_change = F.array_position(alike, False)
    shared = F.when(first_change > 0, first_change - 1).otherwise(F.size("a")).cast("int")
    split = pairs.withColumn("shared_turns", shared)

    def rest(name: str) -> Column:
        return F.slice(F.col(name), F.col("shared_turns") + 1, F.greatest(F.size(name) - F.col("shared_turns"), F.lit(0)))

    split = split.select("pair_id", "shared_turns", F.slice("a", F.lit(1), F.col("shared_turns")).alias("p"),
                         rest("a").alias("a"), rest("b").alias("b"))
    return split.select("pair_id", "shared_turns", _joined(F.col("p")).alias("prompt"), _joined(F.col("a")).alias("chosen"),
                        _joined(F.col("b")).alias("rejected"), _trained_spans(F.col("a")).alias("chosen_spans"),
                        _trained_spans(F.col("b")).alias("rejected_spans"),
                        ((F.size("a") > 0) | (F.size("b") > 0)).alias("differs"))
