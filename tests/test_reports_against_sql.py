"""Every report with reference SQL equals that SQL, run by DuckDB, on two data sets.

The odd data set carries NULLs, repeated rows and repeated keys in every table.
"""

import os

import pytest

from cloudtally import jobs
from cloudtally.plans import reference_sql, reference_sql_names
from tests.compare import assert_same, duck

REPORTS = reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path, duck(path)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    df = getattr(jobs, name)(spark, path)
    assert_same(df, con, reference_sql(name))


def test_every_report_has_a_job():
    for name in REPORTS:
        assert callable(getattr(jobs, name))
