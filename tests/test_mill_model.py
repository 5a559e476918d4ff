"""The learned mill score ranks held-out reviewed providers well, and never trains on them."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from disputelens.operators import mill_model
from disputelens.plans import jobs
from disputelens.sources.tables import read_table
from tests.conftest import data_dir
from tests.filings import filings, row


def test_held_out_numbers_are_excluded_from_training(spark):
    labels = mill_model.mill_labels(read_table(spark, data_dir("sf0.01"), "case_reviews"))
    features = mill_model.filing_features(jobs.current(spark, data_dir("sf0.01")))
    train = mill_model.training_set(features, labels)
    sums = [sum(int(c) for c in r.provider_npi) for r in train.select("provider_npi").collect()]
    assert sums and all(s % 5 != 0 for s in sums)


def test_held_out_auc(spark):
    d = data_dir("sf0.1")
    scores = jobs.emerging_mill_model(spark, d)
    labels = mill_model.mill_labels(read_table(spark, d, "case_reviews"))
    held_out = (scores.join(labels, "provider_npi")
                .where(mill_model.is_held_out(F.col("provider_npi")))
                .groupBy("label").count().collect())
    assert all(r["count"] >= 10 for r in held_out) and len(held_out) == 2
    assert mill_model.held_out_auc(scores, labels) >= 0.75
    probs = scores.agg(F.min("mill_probability"), F.max("mill_probability")).collect()[0]
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_negative_offers_and_latest_year(spark):
    rows = [row(dispute_id="A", quarter="2023-Q4", provider_offer=Decimal("-50.00")),
            row(dispute_id="B", quarter="2024-Q1", provider_offer=Decimal("-50.00")),
            row(dispute_id="C", quarter="2024-Q4", provider_offer=Decimal("-50.00"))]
    got = mill_model.filing_features(filings(spark, rows)).first()
    assert got.log_offer_ratio == pytest.approx(math.log(1e-6))
    assert got.growth == pytest.approx(2 / 3) and got.mean_fee == 500.0
