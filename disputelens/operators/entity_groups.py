"""Related filing entities: provider names tied together by shared provider numbers.

The graph has a node per provider name and per well-formed provider number,
and an edge wherever a dispute carries both.  Its connected components are
found with the alternating large-star / small-star edge rewriting of
Kiveris et al. ("Connected Components in MapReduce and Beyond", SoCC 2014):
each round is two grouped minimums and two joins over the edge list, the
number of rounds grows with the logarithm of the component size rather than
its diameter, and no node's neighbourhood is ever collected into one row.
Lineage is cut each round with a reliable checkpoint in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.functions.rules import valid_npi
from disputelens.operators import risk
from disputelens.operators.summaries import roll_up
from disputelens.session import ensure_checkpoint_dir

# Node ids: names sort before numbers, so a component's smallest id is its
# smallest name in code-point order.
NAME_TAG = "0"
NPI_TAG = "1"


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("x").alias("a"), F.col("y").alias("b")).unionByName(
        edges.select(F.col("y").alias("a"), F.col("x").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(low, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("x"), F.col("m").alias("y")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("m"))
    to_min = (down.join(low, "a").where(F.col("b") != F.col("m"))
              .select(F.col("b").alias("x"), F.col("m").alias("y")))
    return to_min.unionByName(low.select(F.col("a").alias("x"), F.col("m").alias("y"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node id.

    ``edges`` has string columns ``x`` and ``y``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = (edges.where(F.col("x") != F.col("y"))
               .select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
               .distinct().checkpoint())
    size = current.count()
    changed = True
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint()
        nxt_size = nxt.count()
        # Both are sets: equal sizes and no new edge mean nothing changed.
        changed = (nxt_size != size
                   or nxt.join(current, ["x", "y"], "left_anti").limit(1).count() > 0)
        current, size = nxt, nxt_size
    # Converged: every edge joins a node to its component's smallest node.
    nodes = current.select("x").unionByName(current.select(F.col("y").alias("x"))).distinct()
    parent = current.groupBy("x").agg(F.min("y").alias("_m"))
    return (nodes.join(parent, "x", "left")
            .select(F.col("x").alias("node"),
                    F.least(F.col("x"), F.coalesce(F.col("_m"), F.col("x"))).alias("component")))


def related_entity_groups(current: DataFrame) -> DataFrame:
    """Per provider name: its group (lowest name), and how many names and numbers the group holds."""
    named = current.where(F.col("provider_name").isNotNull())
    name_id = F.concat(F.lit(NAME_TAG), F.col("provider_name"))
    edges = (named.where(valid_npi(F.col("provider_npi")))
             .select(name_id.alias("x"), F.concat(F.lit(NPI_TAG), F.col("provider_npi")).alias("y"))
             .distinct())
    comps = connected_components(edges)
    names = named.select(name_id.alias("node")).distinct()
    labelled = (names.join(comps, "node", "left")
                .select("node", F.coalesce("component", "node").alias("component")))
    npis = comps.where(F.col("node").startswith(NPI_TAG))
    sizes = (labelled.groupBy("component").agg(F.count(F.lit(1)).alias("group_names"))
             .join(npis.groupBy("component").agg(F.count(F.lit(1)).alias("group_npis")),
                   "component", "left"))
    return labelled.join(sizes, "component").select(
        F.expr("substring(node, 2)").alias("provider_name"),
        F.expr("substring(component, 2)").alias("group_id"),
        F.col("group_names").cast("bigint"),
        F.coalesce(F.col("group_npis"), F.lit(0)).cast("bigint").alias("group_npis"))


def group_risk_scores(counts: DataFrame, groups: DataFrame,
                      rules: risk.RiskRules = risk.RiskRules()) -> DataFrame:
    """The four risk rules applied to each group of related names as if it were one filer.

    ``counts`` are dispute counts per provider name and state (or finer),
    ``groups`` the result of ``related_entity_groups``.  ``hidden`` marks a
    flagged group none of whose names reaches the cut-off alone.
    """
    grouped = counts.join(groups.select("provider_name", "group_id", "group_names"), "provider_name")
    score, labels = risk.score_columns(rules)

    def scored(*keys: str) -> DataFrame:
        return roll_up(grouped, *keys, "state").groupBy(*keys).agg(
            F.sum("n").alias("total_disputes"),
            M.rate(F.sum("won"), F.sum("decided")).alias("win_rate"),
            M.rate(F.sum("batched"), F.sum("n")).alias("batch_rate"),
            F.count("state").alias("states_count"),
        ).withColumns({"risk_score": score, "indicators": labels})

    top = (scored("group_id", "provider_name").groupBy("group_id")
           .agg(F.max("risk_score").alias("top_name_score")))
    flagged = F.col("risk_score") >= rules.min_score
    return scored("group_id", "group_names").join(top, "group_id").select(
        "group_id", "group_names", "total_disputes", "win_rate", "batch_rate", "states_count",
        "risk_score", "indicators", flagged.alias("flagged"), "top_name_score",
        (flagged & (F.col("top_name_score") < rules.min_score)).alias("hidden"))
