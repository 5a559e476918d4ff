"""Provider investigation: timeline, footprint, payer mix, finances and benchmarks.

Each view covers every provider at once; the optional ``provider`` argument
narrows the disputes to one exact name before anything is aggregated.  To read
little for one provider, pass disputes from ``dedupe.current_disputes_where``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.operators.financial import pricing_measures
from disputelens.operators.patterns import PROVIDER
from disputelens.functions.calendar import quarter_index
from disputelens.schema import MONEY_SUM


def narrow(current: DataFrame, provider: str | None) -> DataFrame:
    return current if provider is None else current.where(F.col(PROVIDER) == provider)


def provider_timeline(current: DataFrame, provider: str | None = None) -> DataFrame:
    """Per provider and quarter: disputes, win and batch rates, growth over the previous quarter."""
    per = (narrow(current, provider).groupBy(PROVIDER, "quarter")
           .agg(M.rows().alias("disputes"), M.win_rate().alias("win_rate"),
                M.batch_rate().alias("batch_rate"))
           .withColumn("_qi", quarter_index(F.col("quarter"))))
    prev = F.sum("disputes").over(Window.partitionBy(PROVIDER).orderBy("_qi").rangeBetween(-1, -1))
    return per.withColumn("_prev", F.when(F.col("_qi").isNotNull(), prev)).select(
        PROVIDER, "quarter", "disputes", "win_rate", "batch_rate",
        M.rate(F.col("disputes") - F.col("_prev"), F.col("_prev")).alias("growth_pct"))


def provider_footprint(current: DataFrame, provider: str | None = None) -> DataFrame:
    """Per provider and state: disputes, share of the provider's volume, first and last quarter."""
    per = narrow(current, provider).groupBy(PROVIDER, "state").agg(
        M.rows().alias("disputes"), F.min("quarter").alias("first_quarter"),
        F.max("quarter").alias("last_quarter"))
    total = F.sum("disputes").over(Window.partitionBy(PROVIDER))
    return per.select(PROVIDER, "state", "disputes",
                      M.rate(F.col("disputes"), total).alias("share_pct"),
                      "first_quarter", "last_quarter")


def provider_payer_mix(current: DataFrame, provider: str | None = None) -> DataFrame:
    """Per provider and payer: disputes, share of the provider's volume, win rate there."""
    per = narrow(current, provider).groupBy(PROVIDER, "payer_name").agg(
        M.rows().alias("disputes"), M.win_rate().alias("win_rate"))
    total = F.sum("disputes").over(Window.partitionBy(PROVIDER))
    return per.select(PROVIDER, "payer_name", "disputes",
                      M.rate(F.col("disputes"), total).alias("share_pct"), "win_rate")


def provider_financials(current: DataFrame, provider: str | None = None) -> DataFrame:
    """Per provider: average price and offers, offers against the price, total fees."""
    return narrow(current, provider).groupBy(PROVIDER).agg(
        *pricing_measures(), F.sum("idre_fee").cast(MONEY_SUM).alias("total_fees"))


def benchmark_counts(current: DataFrame) -> DataFrame:
    """Per provider: the additive sums behind win rate, batch rate and offer level."""
    ok = M.priced("provider_offer")
    return current.groupBy(PROVIDER).agg(
        M.rows().alias("n"), M.wins().alias("won"), M.decided().alias("decided"),
        M.batched().alias("batched"),
        F.sum(F.when(ok, F.col("provider_offer"))).alias("offer_sum"),
        F.sum(F.when(ok, F.col("qpa"))).alias("qpa_sum"))


def _rates(prefix: str = "") -> list:
    return [
        M.rate(F.col("won"), F.col("decided")).alias(prefix + "win_rate"),
        M.rate(F.col("batched"), F.col("n")).alias(prefix + "batch_rate"),
        M.money_pct(F.col("offer_sum"), F.col("qpa_sum")).alias(prefix + "offer_pct"),
    ]


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("n", "won", "decided", "batched", "offer_sum", "qpa_sum")]
    return df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)


def industry_benchmark(current: DataFrame, provider: str | None = None) -> DataFrame:
    """Each provider's rates and offer level beside those over all disputes, with differences.

    The all-disputes values are re-summed from the per-provider counts (a
    small table) and attached as one scalar struct, not by a second pass
    over the disputes.
    """
    counts = benchmark_counts(current)
    overall = _summed(counts).select(F.struct(*_rates("all_")).alias("a")).scalar()
    own = narrow(counts, provider).select(PROVIDER, *_rates())
    return own.select(
        PROVIDER, "win_rate", "batch_rate", "offer_pct",
        overall["all_win_rate"].alias("all_win_rate"),
        overall["all_batch_rate"].alias("all_batch_rate"),
        overall["all_offer_pct"].alias("all_offer_pct"),
        M.diff("win_rate", overall["all_win_rate"]).alias("win_diff"),
        M.diff("batch_rate", overall["all_batch_rate"]).alias("batch_diff"),
        M.diff("offer_pct", overall["all_offer_pct"]).alias("offer_diff"))


def volume_percentiles(providers: DataFrame) -> DataFrame:
    """Per provider with a top specialty: peer count and percent rank of its volume.

    The rank comes from a histogram of volumes per specialty (one row per
    distinct volume), so no window ever holds a specialty's providers one by one.
    """
    peers = providers.where(F.col("top_specialty").isNotNull())
    hist = peers.groupBy("top_specialty", "total_disputes").agg(F.count(F.lit(1)).alias("_k"))
    below = F.coalesce(F.sum("_k").over(
        Window.partitionBy("top_specialty").orderBy("total_disputes")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = F.sum("_k").over(Window.partitionBy("top_specialty"))
    hist = hist.select(
        F.col("top_specialty").alias("_ts"), F.col("total_disputes").alias("_td"),
        size.alias("peer_providers"),
        F.when(size > 1, below / (size - 1)).otherwise(F.lit(0.0)).alias("volume_percentile"))
    return peers.join(hist, (F.col("top_specialty") == F.col("_ts"))
                      & (F.col("total_disputes") == F.col("_td"))).select(
        PROVIDER, "peer_providers", "volume_percentile")


def peer_benchmark(current: DataFrame, providers: DataFrame,
                   provider: str | None = None) -> DataFrame:
    """Each provider against the pooled disputes of providers sharing its top specialty.

    ``volume_percentile`` is the percent rank of its volume among those peers
    (ties share the lowest rank; 0 for a provider without peers).
    """
    counts = benchmark_counts(current).join(
        providers.select(F.col(PROVIDER).alias("_p"), "top_specialty"),
        F.col(PROVIDER).eqNullSafe(F.col("_p"))).drop("_p")
    peers = (_summed(counts.where(F.col("top_specialty").isNotNull()), "top_specialty")
             .select(F.col("top_specialty").alias("_ts"), *_rates("peer_")))
    ranked = volume_percentiles(providers).withColumnRenamed(PROVIDER, "_r")
    own = counts.select(PROVIDER, "top_specialty", *_rates())
    joined = (own.join(peers, F.col("top_specialty") == F.col("_ts"), "left")
              .join(ranked, F.col(PROVIDER).eqNullSafe(F.col("_r")), "left"))
    out = joined.select(
        PROVIDER, "top_specialty", F.col("peer_providers").cast("bigint"),
        "peer_win_rate", "peer_batch_rate", "peer_offer_pct",
        M.diff("win_rate", "peer_win_rate").alias("win_diff"),
        M.diff("batch_rate", "peer_batch_rate").alias("batch_diff"),
        M.diff("offer_pct", "peer_offer_pct").alias("offer_diff"),
        F.col("volume_percentile").cast("double"))
    return narrow(out, provider)


def provider_dossier(current: DataFrame, providers: DataFrame, scores: DataFrame,
                     provider: str | None = None) -> DataFrame:
    """One investigation report per provider: summary, score, finances, industry and peer benchmarks, and
    the quarter, state and payer views nested as sorted arrays of structs.

    Each nested array holds at most one entry per quarter, state or payer of
    that provider, so no group grows with the number of disputes.
    """
    cur = narrow(current, provider)

    def nest(df: DataFrame, name: str, first: str) -> DataFrame:
        fields = [first] + [c for c in df.columns if c not in (PROVIDER, first)]
        return df.groupBy(F.col(PROVIDER).alias("_k")).agg(
            F.array_sort(F.collect_list(F.struct(*fields))).alias(name))

    def keyed(df: DataFrame, *cols: str | Column) -> DataFrame:
        return df.select(F.col(PROVIDER).alias("_k"), *cols)

    parts = [
        keyed(scores, "risk_score", "indicators", "flagged"),
        keyed(provider_financials(cur), "mean_qpa", "mean_provider_offer", "mean_payer_offer",
              "provider_offer_pct_of_qpa", "payer_offer_pct_of_qpa", "total_fees"),
        keyed(industry_benchmark(current, provider), "all_win_rate", "all_batch_rate",
              "offer_pct", "all_offer_pct", "win_diff", "batch_diff", "offer_diff"),
        keyed(peer_benchmark(current, providers, provider), "peer_providers", "peer_win_rate",
              "peer_batch_rate", "peer_offer_pct", F.col("win_diff").alias("peer_win_diff"),
              F.col("batch_diff").alias("peer_batch_diff"),
              F.col("offer_diff").alias("peer_offer_diff"), "volume_percentile"),
        nest(provider_timeline(cur), "timeline", "quarter"),
        nest(provider_footprint(cur), "footprint", "state"),
        nest(provider_payer_mix(cur), "payer_mix", "payer_name"),
    ]
    out = narrow(providers, provider)
    for part in parts:
        out = out.join(part, F.col(PROVIDER).eqNullSafe(F.col("_k")), "left").drop("_k")
    return out
