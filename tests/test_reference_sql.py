"""Every job with a reference statement returns the statement's rows."""

import os

import pytest

from tests.compare import assert_same_rows
from tillroll.plans import jobs
from tillroll.plans.reference_sql import all_queries

STATEMENTS = all_queries()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, root), STATEMENTS[name], root)
