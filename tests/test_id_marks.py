"""Only disputes that were delivered more than once are shuffled to find their current record."""

from disputelens.operators import dedupe, history, id_marks
from tests.filings import filings, many, row


def deliveries(spark):
    rows = many(200) + [row(dispute_id="twice", quarter="2024-Q1"), row(dispute_id="twice", quarter="2024-Q2", state="FL"),
                        row(dispute_id=None), row(dispute_id=None, state="FL")]
    return filings(spark, rows)


def test_disputes_delivered_once_are_told_apart(spark):
    df = deliveries(spark)
    repeated, single = id_marks.split(df, id_marks.marks_of_repeated(df))
    assert sorted(str(r.dispute_id) for r in repeated.collect()) == ["None", "None", "twice", "twice"]
    assert single.count() == 200 and single.columns == df.columns


def test_full_marks_only_let_more_rows_through(spark, monkeypatch):
    df = deliveries(spark)
    want = sorted(map(str, dedupe.latest_versions(df).collect()))
    versions = sorted(map(str, history.dispute_history(df).collect()))
    monkeypatch.setattr(id_marks, "WORDS", 1)
    repeated, _ = id_marks.split(df, id_marks.marks_of_repeated(df))
    assert repeated.count() > 4
    assert sorted(map(str, dedupe.current_disputes(df).collect())) == want
    assert sorted(map(str, history.dispute_history(df).collect())) == versions
    assert dedupe.current_disputes(df.limit(0)).count() == 0


def test_numbers_are_shuffled_before_they_are_counted(spark):
    rows = spark.range(10).selectExpr("cast(id AS string) AS dispute_id")
    plan = id_marks.marks_of_repeated(rows)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Exchange" in line or "HashAggregate" in line]
    assert "Exchange" in steps[-1]  # the first step after reading
