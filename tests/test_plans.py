"""Plan shape: no Python in the hot path, filters reach the scan, columns are pruned."""

from disputelens.operators import views
from disputelens.plans import jobs
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_summaries_and_scores(spark):
    for job in (jobs.summary_providers, jobs.risk_scores, jobs.payer_exposure,
                jobs.provider_timeline, jobs.extended_risk_scores):
        text = plan(job(spark, data_dir("sf0.001")))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "FlatMapGroupsInPandas" not in text


def test_state_filter_reaches_the_scan(spark):
    df = jobs.read_filings(spark, data_dir("sf0.001"))
    text = plan(views.state_slice(df, "TX").select("provider_name"))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,TX)]" in text
    assert "ReadSchema: struct<provider_name:string,state:string>" in text


def test_dedupe_combines_map_side(spark):
    text = plan(jobs.dedupe_disputes(spark, data_dir("sf0.001")))
    assert "partial_max" in text


def test_one_provider_is_found_at_the_scan(spark):
    text = plan(jobs.provider_timeline(spark, data_dir("sf0.001"), "Some Provider"))
    assert "EqualTo(provider_name,Some Provider)" in text
    text = plan(jobs.filtered_provider_summary(spark, data_dir("sf0.001"), quarters=["2024-Q1"], states=["TX"]))
    assert "PushedFilters: [In(quarter, [2024-Q1]), In(state, [TX])" in text or "EqualTo(state,TX)" in text
