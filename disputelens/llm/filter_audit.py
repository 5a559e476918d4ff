"""How quality filters overlap: what each removes at every place of every order.

Documents are first reduced to mask cells: how many documents of a part fail
exactly the same filters.  A recursive query then extends every sequence of
filters by each filter not used yet, carrying the bits applied so far, and says
for each mask what that step does to it.  Its size depends on the number of
filters only, so documents are read once whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.llm.tables import stored

SPACE = r"[\x20\x09-\x0D]+"

STEPS_SQL = """
WITH RECURSIVE steps AS (
  SELECT '' AS prefix, 0 AS step, 0 AS applied, mask, false AS kept, false AS removed, false AS redundant, false AS alone
  FROM {masks}
  UNION ALL
  SELECT concat(prefix, letter), step + 1, applied | (1 << position), mask,
         (mask & (applied | (1 << position))) = 0,
         (mask & (1 << position)) <> 0 AND (mask & applied) = 0,
         (mask & (1 << position)) <> 0 AND (mask & applied) <> 0,
         mask = (1 << position)
  FROM steps LATERAL VIEW posexplode(split(:letters, '')) AS position, letter
  WHERE (applied & (1 << position)) = 0)
SELECT prefix, step, mask, kept, removed, redundant, alone FROM steps WHERE step > 0
"""


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text; each column is true where the text fails.

    A: under 50 words.  B: under 65% of the words are distinct.  C: over 5% of the
    characters are A-Z.  D: holds one of ``#$%&*|``.  Words are separated by ASCII
    white space and compared as written.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, part: str = "source", id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(doc_id, part, mask)`` per row: bit n is set if the row fails the n-th filter.

    The filters are those of ``text_failures`` and, last, E: a smaller id has
    the same text.  Null text counts as empty and a null part as the empty
    string.  A row without an id is never a copy, nor is a row that repeats both
    id and text of another.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    failed = text_failures(F.col("text"))
    mask = sum((F.when(c, 1 << n).otherwise(0) for n, c in enumerate(failed.values())), F.lit(0))
    # Written once: the texts aren't read again, and the digest stands for the text.
    rows = stored(rows.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")),
                  "failure-masks")
    # Joined by id as well, so that a text with very many copies is no hot key.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(first, ["digest", "doc_id"], "left")
            .select("doc_id", "part", (F.col("mask") + F.when(copy, 1 << len(failed)).otherwise(0)).alias("mask")))


def filter_interactions(masks: DataFrame, letters: str, marks: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per part, order of all filters and step, zeros included.

    ``masks`` holds a ``part`` and a ``mask`` per document, ``letters`` names the
    filters by bit.  Counts of documents: ``kept`` after the step, ``removed`` by
    it, ``redundant`` (fail its filter but were removed earlier) and
    ``unique_fails`` (fail no other filter); ``shapley`` adds up what the step's
    filter removes over all orders.  Each of ``marks`` adds a count of the removed
    documents for which it is true.  An empty table gives no rows.
    """
    marks = dict(marks or {})
    spark = masks.sparkSession
    cells = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(f"marked_{i}") for i, c in enumerate(marks.values())])
    all_masks = spark.range(1 << len(letters)).select(F.col("id").cast("int").alias("mask"))
    steps = spark.sql(STEPS_SQL, {"letters": letters}, masks=all_masks)

    def documents(condition: str, n: str = "n") -> Column:
        return F.sum(F.when(F.col(condition), F.col(n)).otherwise(0))

    figures = stored(cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix", "step").agg(
        documents("kept").alias("kept"), documents("removed").alias("removed"),
        documents("redundant").alias("redundant"), documents("alone").alias("unique_fails"),
        *[documents("removed", f"marked_{i}").alias(name) for i, name in enumerate(marks)]), "filter-steps")
    # A sequence of n filters begins (filters - n)! complete orders.
    begins = F.factorial(len(letters) - F.col("step"))
    letter = F.substring("prefix", -1, 1)
    shapley = figures.groupBy("part", letter.alias("letter")).agg(F.sum(F.col("removed") * begins).alias("shapley"))
    orders = (steps.where((F.col("step") == len(letters)) & (F.col("mask") == 0))
              .select(F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), "step")).alias("at"))
              .withColumn("prefix", F.expr("left(filter_order, at)")).drop("at"))
    return (figures.join(F.broadcast(orders), "prefix").withColumn("letter", letter)
            .join(shapley, ["part", "letter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *marks, "shapley"))
