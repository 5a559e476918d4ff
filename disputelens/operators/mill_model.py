"""A learned score for dispute mills: providers filing many low-merit disputes.

Closed case reviews give the labels: a provider number is a mill (1) when
any review substantiated a finding against it, otherwise 0.  The features
describe only how the number files disputes, aggregated per number on
Spark.  A logistic regression on standardised features is fitted with Spark
ML (distributed, one pass per optimiser iteration) and applied to every
well-formed provider number.  Numbers whose decimal digit sum is divisible by
five are held out of training so the score can be evaluated on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from disputelens.functions import measures as M
from disputelens.functions.rules import valid_npi

FEATURES = [
    "log_disputes", "win_rate", "batch_rate", "undecided_rate", "log_states", "log_payers",
    "log_names", "offer_ratio", "log_offer_ratio", "payer_offer_ratio", "top_payer_share",
    "growth", "mean_fee", "zero_qpa_rate",
]
HOLDOUT_MODULUS = 5


def digit_sum(c: Column) -> Column:
    return F.aggregate(F.split(c, ""), F.lit(0), lambda acc, d: acc + d.cast("int"))


def is_held_out(c: Column) -> Column:
    """Numbers reserved for judging the score, never used in training."""
    return digit_sum(c) % HOLDOUT_MODULUS == 0


def mill_labels(reviews: DataFrame) -> DataFrame:
    """Per reviewed number with a closed finding: 1 if any finding was substantiated."""
    return (reviews.where(F.col("finding").isNotNull())
            .groupBy("provider_npi")
            .agg(F.max((F.col("finding") == "substantiated").cast("int")).cast("double")
                 .alias("label")))


def filing_features(current: DataFrame) -> DataFrame:
    """Per well-formed provider number: how it files disputes.

    ``growth`` is the share filed in the latest four quarters of the data.
    """
    filed = current.where(valid_npi(F.col("provider_npi")))
    ok = M.priced("provider_offer")
    ok_payer = M.priced("payer_offer")
    latest = current.select(F.max("quarter")).scalar()
    year_before = F.concat((F.substring(latest, 1, 4).cast("int") - 1).cast("string"),
                           F.substring(latest, 5, 3))
    # Counted once per number, state, payer and name; everything else is derived from that.
    counts = filed.groupBy("provider_npi", "state", "payer_name", "provider_name").agg(
        M.rows().alias("n"), M.wins().alias("won"), M.decided().alias("decided"),
        M.batched().alias("batched"),
        F.sum(F.when(ok, F.col("provider_offer"))).alias("offer_sum"),
        F.sum(F.when(ok, F.col("qpa"))).alias("qpa_sum"),
        F.sum(F.when(ok_payer, F.col("payer_offer"))).alias("payer_sum"),
        F.sum(F.when(ok_payer, F.col("qpa"))).alias("payer_qpa_sum"),
        F.count_if(F.col("quarter") > year_before).alias("recent"),
        F.sum("idre_fee").alias("fee_sum"), F.count("idre_fee").alias("fees"),
        F.count_if(F.col("qpa") == 0).alias("zero_qpa"))
    base = counts.groupBy("provider_npi").agg(
        F.count_distinct("state").alias("states"),
        F.count_distinct("payer_name").alias("payers"),
        F.count_distinct("provider_name").alias("names"),
        *[F.sum(c).alias(c) for c in ("n", "won", "decided", "batched", "recent", "fees", "zero_qpa")],
        *[F.sum(c).cast("double").alias(c)
          for c in ("offer_sum", "qpa_sum", "payer_sum", "payer_qpa_sum", "fee_sum")])
    top_payer = (counts.groupBy("provider_npi", "payer_name").agg(F.sum("n").alias("k"))
                 .groupBy(F.col("provider_npi").alias("_npi")).agg(F.max("k").alias("top_k")))
    f = base.join(top_payer, F.col("provider_npi") == F.col("_npi"), "left")
    ratio = F.try_divide(F.col("offer_sum"), F.col("qpa_sum"))
    return f.select(
        "provider_npi",
        F.log1p("n").alias("log_disputes"),
        F.coalesce(F.try_divide(F.col("won"), F.col("decided")), F.lit(0.5)).alias("win_rate"),
        (F.col("batched") / F.col("n")).alias("batch_rate"),
        (1 - F.col("decided") / F.col("n")).alias("undecided_rate"),
        F.log1p("states").alias("log_states"),
        F.log1p("payers").alias("log_payers"),
        F.log1p("names").alias("log_names"),
        F.coalesce(ratio, F.lit(1.0)).alias("offer_ratio"),
        F.log(F.greatest(F.coalesce(ratio, F.lit(1.0)), F.lit(0.0)) + F.lit(1e-6)).alias("log_offer_ratio"),
        F.coalesce(F.try_divide(F.col("payer_sum"), F.col("payer_qpa_sum")), F.lit(1.0))
        .alias("payer_offer_ratio"),
        (F.coalesce(F.col("top_k"), F.lit(0)) / F.col("n")).alias("top_payer_share"),
        (F.col("recent") / F.col("n")).alias("growth"),
        F.coalesce(F.try_divide(F.col("fee_sum"), F.col("fees")), F.lit(0.0)).alias("mean_fee"),
        (F.col("zero_qpa") / F.col("n")).alias("zero_qpa_rate"))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    return (features.join(labels, "provider_npi")
            .where(~is_held_out(F.col("provider_npi"))))


def fit(features: DataFrame, labels: DataFrame, reg: float = 0.01) -> PipelineModel:
    """Fit the scaler and logistic regression on the labelled, not held-out numbers."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                           elasticNetParam=0.0, maxIter=200),
    ])
    return pipeline.fit(training_set(features, labels))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``mill_probability`` for every number in ``features``."""
    return model.transform(features).select(
        "provider_npi", vector_to_array("probability")[1].alias("mill_probability"))


def held_out_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve on the held-out labelled numbers."""
    held_out = (scores.join(labels, "provider_npi")
                .where(is_held_out(F.col("provider_npi")))
                .select(F.col("mill_probability").alias("rawPrediction"), "label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out)
