"""Exact model-input jobs against their reference SQL."""

from __future__ import annotations

import pytest

from svcwatch.plans import model_jobs as mj
from svcwatch.plans import model_sql as sql
from tests.frames import assert_same_rows

CASES = [
    ("encode_categories_job", "ENCODE_CATEGORIES_SQL"),
    ("standardize_job", "STANDARDIZE_SQL"),
    ("balanced_weights_job", "BALANCED_WEIGHTS_SQL"),
]


@pytest.mark.parametrize("job,oracle", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, oracle):
    root = request.getfixturevalue(folder)
    assert_same_rows(getattr(mj, job)(spark, root), root, getattr(sql, oracle), tol=1e-9)
