"""Every report that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from tarmac.plans import jobs, quality, reports, stages
from tarmac.plans.reference import available, reference_sql

from compare import assert_same, duck

NAMES = available()


def spark_report(name):
    for module in (reports, quality, jobs, stages):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, tables, name):
    path, con = tables
    assert_same(spark_report(name)(spark, path), con, reference_sql(name))
