"""Every job with a reference statement returns the statement's rows, on a
regular sample and on a small sample full of nulls, repeats and odd values."""

import pytest

from disputelens.plans import jobs, reference_sql
from tests.conftest import data_dir, duck
from tests.helpers import assert_same_rows, duck_rows, spark_rows

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections():
    cons = {name: duck(name) for name in DATASETS}
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, connections, name, dataset):
    job = getattr(jobs, name)
    got = spark_rows(job(spark, data_dir(dataset)))
    want = duck_rows(connections[dataset], reference_sql.statement(name))
    assert_same_rows(got, want, f"{name}@{dataset}")
