"""Check that corpus jobs with a SQL equivalent match the results from DuckDB."""

import pytest

from deedlake.llm import jobs
from deedlake.sql import load_sql
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    "job", [jobs.quality_rule_verdicts, jobs.near_duplicates, jobs.nearest_embeddings]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), load_sql("deedlake.llm", job.__name__), sample_dir
    )
