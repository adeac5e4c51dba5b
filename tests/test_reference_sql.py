"""Every scoring job equals its reference SQL on the test tables, including the odd copy."""

from __future__ import annotations

import pytest

from compare import compare, duck
from rankwise.plans import scoring_jobs as SJ
from rankwise.plans.reference_sql import ORACLES
from table_folders import data_dir

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, scale, name):
    tables = data_dir(scale)
    result = getattr(SJ, name)(spark, tables)
    problem = compare(result, duck(tables), ORACLES[name])
    assert problem is None, f"{name} at {scale}: {problem}"
