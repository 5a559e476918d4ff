"""Mix sources to target weights: flatten their token shares, then draw whole documents.

A source's weight is its token share raised to an exponent between 0 (all
sources equal) and 1 (natural shares), normalised.  The exponent is found by
repeated section: the flattest mix that repeats no source more often than
allowed, or the mix with a given entropy.  Each source then supplies as many
full epochs of its documents as its weight asks for and, for the rest, the
documents that come first in a hash order.  The copies are dealt in random
order into blocks of about equal size, each a small picture of the mix.

Everything is DataFrame expressions; documents are only ever compared with one
row per source, so no source has to fit in a task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.llm.tables import stored

SECTIONS = 32
PRECISION = 1e-7
RANGES = 52  # documents of a source are summed in ranges by the upper 12 bits of their key


def text_tokens(text: Column) -> Column:
    """Words of a text, and one token for its end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + F.lit(1)


def find_exponent(sources: DataFrame, budget: float, max_repeats: float | None = None,
                  entropy: float | None = None) -> float:
    """The exponent for ``sources`` of ``(source, tokens)``.

    With ``entropy`` (in nats), the exponent that gives it; otherwise the
    smallest at which no source is repeated more than ``max_repeats`` times.
    If no exponent between 0 and 1 will do, the nearest end is returned.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    low, high = 0.0, 1.0
    while total and high - low > PRECISION:
        step = (high - low) / SECTIONS
        tried = F.explode(F.array(*[F.lit(low + step * i) for i in range(SECTIONS + 1)]))
        share = F.col("tokens") / F.lit(float(total))
        power = F.pow(share, F.col("exponent"))
        sums = (sources.select("tokens", tried.alias("exponent")).groupBy("exponent")
                .agg(F.sum(power).alias("scale"), F.sum(power * F.log(share)).alias("logs"),
                     F.max(power / F.col("tokens")).alias("densest")).orderBy("exponent").collect())
        if entropy is not None:
            # Entropy falls as the exponent rises.
            good = [math.log(r.scale) - r.exponent * r.logs / r.scale <= entropy + 1e-12 for r in sums]
        else:
            good = [r.densest / r.scale * budget <= max_repeats * (1 + 1e-12) for r in sums]
        first = good.index(True) if True in good else SECTIONS
        if first == 0 or True not in good:
            return sums[first].exponent
        low, high = sums[first - 1].exponent, sums[first].exponent
    return high


def mixing_plan(docs: DataFrame, budget: int | None = None, max_repeats: float = 2.0,
                entropy: float | None = None, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source") -> DataFrame:
    """One row per source: ``source, tokens, weight, epochs, below, upto``.

    A document is in the last, partial epoch if its key is less than ``below``
    or at most ``upto``.  ``budget`` defaults to the tokens of all documents.
    """
    keyed = stored(docs.select(F.col(source_column).alias("source"), F.xxhash64(id_column).alias("key"),
                               text_tokens(F.col(text_column)).cast("bigint").alias("tokens")), "mixing-keys")
    ranges = stored(keyed.groupBy("source", F.shiftright("key", RANGES).alias("range"))
                    .agg(F.sum("tokens").alias("tokens")), "mixing-ranges")
    sources = ranges.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    budget = budget or sources.agg(F.sum("tokens")).first()[0] or 0
    exponent = F.lit(find_exponent(sources, budget, max_repeats, entropy))
    scale = sources.agg(F.sum(F.pow(F.col("tokens").cast("double"), exponent))).first()[0] or 1.0
    weighted = (sources.withColumn("weight", F.pow(F.col("tokens").cast("double"), exponent) / F.lit(scale))
                .withColumn("wanted", F.round(F.col("weight") * F.lit(budget)).cast("bigint"))
                .withColumn("epochs", F.floor(F.col("wanted") / F.col("tokens")).cast("bigint"))
                .withColumn("rest", F.col("wanted") - F.col("epochs") * F.col("tokens")))
    # The range in which a source's remaining tokens run out, then the document within that range.
    by_range = Window.partitionBy("source").orderBy("range")
    edge = (ranges.withColumn("before", F.sum("tokens").over(by_range) - F.col("tokens")).alias("r")
            .join(weighted.alias("w"), F.expr("r.source <=> w.source and w.rest >= r.before and w.rest < r.before + r.tokens"))
            .select("w.source", "w.tokens", "weight", "epochs", "range", (F.col("rest") - F.col("before")).alias("left")))
    inside = (keyed.alias("k").join(edge.alias("e"), F.expr("k.source <=> e.source and shiftright(k.key, 52) = e.range"))
              .select("k.source", "k.key", "e.left", F.sum("k.tokens").over(
                  Window.partitionBy("k.source").orderBy("k.key")).alias("so_far"))
              .where("so_far <= left").groupBy("source").agg(F.max("key").alias("upto")))
    return stored(edge.alias("e").join(inside.alias("i"), F.expr("e.source <=> i.source"), "left")
                  .select("e.source", "tokens", "weight", "epochs",
                          F.shiftleft("range", RANGES).alias("below"), "upto"), "mixing-plan")


def mix_sources(docs: DataFrame, budget: int | None = None, max_repeats: float = 2.0,
                entropy: float | None = None, blocks: int = 1_000, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix wants them, with ``epoch``, ``block`` and ``place``.

    Reading the rows by ``block`` and ``place`` gives the training order.  A
    null source is a source of its own; null text counts as empty; rows that
    repeat an id go together; an empty table stays empty.  Columns of ``docs``
    named like the three new ones are replaced.
    """
    plan = mixing_plan(docs, budget, max_repeats, entropy, id_column, text_column, source_column)
    kept = [c for c in docs.columns if c not in ("epoch", "block", "place")]
    # Packed into one column, so that no name of theirs can clash with one used here.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    own_id = F.col("row")[id_column]
    key = F.xxhash64(own_id)
    partial = (key < F.col("below")) | (key <= F.coalesce(F.col("upto"), F.lit(-(1 << 63))))
    copies = F.col("epochs") + F.when(partial, 1).otherwise(0)
    place = F.xxhash64(own_id, "epoch")
    return (rows.join(plan.drop("tokens", "weight"), F.col("row")[source_column].eqNullSafe(F.col("source")))
            .where(copies > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("bigint"), copies)))
            .select(*[F.col("row")[c].alias(c) for c in kept], "epoch", F.pmod(place, F.lit(blocks)).alias("block"), place.alias("place")))
