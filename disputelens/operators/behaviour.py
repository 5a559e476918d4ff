"""The providers whose filing behaviour is most like a given one's, exact for every provider at once.

Providers with equal profiles are merged.  The profiles are then cut into cells of
similar ones.  A profile's nearest peers in its own cell bound how far away a nearer
one can be, so it is compared with the cells within that distance only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from disputelens.session import ensure_checkpoint_dir

PROFILE = ["total_disputes", "states_count", "win_rate", "batch_rate", "offer_pct"]
CELL = 500  # profiles per cell, about
SAMPLE = 50_000  # profiles that decide where cells are cut; the result doesn't depend on them
ROUNDING = 2e-6  # distances count to six decimals, so slightly greater ones may tie
BLOCK = 256


def standardised(profiles: DataFrame) -> DataFrame:
    """``provider_name`` and ``point``: each value's distance from the mean in standard deviations (0 if all are equal)."""
    known = profiles.dropna(subset=["provider_name", *PROFILE])
    values = {c: F.col(c).cast("double") for c in PROFILE}
    spread = known.agg(*[f(v).alias(f"{name}_{c}") for c, v in values.items()
                         for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))])
    # One row; a spread of rounding errors alone would not be one.
    return known.join(F.broadcast(spread)).select("provider_name", F.array(*[
        F.when(F.col(f"deviation_{c}") > 0, (v - F.col(f"mean_{c}")) / F.col(f"deviation_{c}")).otherwise(0.0)
        for c, v in values.items()]).alias("point"))


def _cuts(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value of every cut: each halves the sample where it spreads most."""
    dimensions, values = np.zeros(2**levels - 1, int), np.zeros(2**levels - 1)
    parts = {0: sample}
    for node in range(2**levels - 1):
        part = parts.pop(node)
        if len(part):
            dimensions[node] = np.ptp(part, axis=0).argmax()
            values[node] = np.median(part[:, dimensions[node]])
        above = part[:, dimensions[node]] > values[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~above], part[above]
    return dimensions, values


def nearest(points: DataFrame, k: int) -> DataFrame:
    """``(id, peer, distance)``: the ``k`` nearest points of each, itself included, and any that may tie with them.

    ``points`` has a unique ``id`` and an array ``point``, and is stored or checkpointed.
    """
    levels = max(0, int(np.ceil(np.log2(max(points.count(), 1) / CELL))))
    sample = points.orderBy(F.xxhash64("id")).limit(SAMPLE).select("point").toPandas().point
    dimensions, values = _cuts(np.array(sample.tolist()).reshape(-1, len(PROFILE)), levels)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, node = np.array(batch.point.tolist()), np.zeros(len(batch), int)
            for _ in range(levels):
                node = 2 * node + 1 + (at[np.arange(len(at)), dimensions[node]] > values[node])
            yield batch.assign(cell=node)

    cells = points.select("id", "point").mapInPandas(assign, "id bigint, point array<double>, cell bigint").checkpoint()
    sizes = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(len(PROFILE))]
    boxes = cells.groupBy("cell").agg(*sizes).toPandas()  # one row per cell
    numbers, low, high = (boxes[[c for c in boxes if c.startswith(p)]].to_numpy() for p in ("cell", "low", "high"))

    def ask(own: pd.DataFrame) -> pd.DataFrame:
        """Every cell that may hold one of the nearest points, for each point of a cell."""
        at, out = np.array(own.point.tolist()), []
        for i in range(0, len(at), BLOCK):
            some = at[i:i + BLOCK]
            apart = np.sqrt(((some[:, None] - at) ** 2).sum(-1))
            reach = np.partition(apart, k - 1, axis=1)[:, k - 1] if len(at) >= k else np.full(len(some), np.inf)
            outside = np.maximum(np.maximum(low - some[:, None], some[:, None] - high), 0)
            who, where = np.nonzero(np.sqrt((outside**2).sum(-1)) <= reach[:, None] + ROUNDING)
            out.append(own.iloc[i + who].assign(cell=numbers[where, 0]))
        return pd.concat(out)

    def compare(asking: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(own):
            there, ids = np.array(own.point.tolist()), own.id.to_numpy()
            for i in range(0, len(asking), BLOCK):
                some = asking.iloc[i:i + BLOCK]
                apart = np.sqrt(((np.array(some.point.tolist())[:, None] - there) ** 2).sum(-1))
                last = np.partition(apart, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                who, which = np.nonzero(apart <= last[:, None] + ROUNDING)
                found.append(pd.DataFrame({"id": some.id.to_numpy()[who], "peer": ids[which], "distance": apart[who, which]}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "peer": [], "distance": []})

    asked = cells.groupBy("cell").applyInPandas(ask, cells.schema)
    return asked.groupBy("cell").cogroup(cells.groupBy("cell")).applyInPandas(compare, "id bigint, peer bigint, distance double")


def behaviour_peers(profiles: DataFrame, k: int = 10) -> DataFrame:
    """``provider_name, place, peer_name, distance``: every provider's ``k`` nearest others, nearest first.

    ``profiles`` has ``provider_name`` and the columns ``PROFILE``; a provider with a
    null among them has no profile and takes no part.  Distances are Euclidean between
    standardised profiles, rounded to six decimals; ties go to the lowest name.
    """
    ensure_checkpoint_dir(profiles.sparkSession)
    providers = standardised(profiles).withColumn("id", F.xxhash64("point")).checkpoint()
    points = providers.groupBy("id").agg(F.first("point").alias("point"))
    # Of providers with one profile only the lowest names can be among anyone's k nearest others.
    by_name = Window.partitionBy("id").orderBy("provider_name")
    names = (providers.select("id", "provider_name").withColumn("nth", F.row_number().over(by_name)).where(F.col("nth") <= k + 1)
             .select(F.col("id").alias("peer"), F.col("provider_name").alias("peer_name")))
    found = nearest(points.checkpoint(), k + 1).join(names, "peer").select("id", "peer_name", F.round("distance", 6).alias("distance"))
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "peer_name"))
    found = found.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    others = providers.select("id", "provider_name").join(found, "id").where(F.col("peer_name") != F.col("provider_name"))
    place = F.row_number().over(Window.partitionBy("provider_name").orderBy("distance", "peer_name"))
    return (others.withColumn("place", place.cast("bigint")).where(F.col("place") <= k)
            .select("provider_name", "place", "peer_name", "distance"))
