"""Check that every job with an exact result matches its reference SQL query."""

from functools import partial

import pytest

from tests.jobs import SQL_BY_JOB, assert_matches_sql, job_name
from tickloom.session import run_in_parallel


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_job_matches_reference_sql(spark, sample_dir, odd_dir, empty_dir, job):
    """Check the three datasets in parallel, since jobs this small leave most cores idle."""

    def check_dataset(data_dir):
        try:
            assert_matches_sql(job, job(spark, str(data_dir)), data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    run_in_parallel(
        spark,
        *[
            partial(check_dataset, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        ],
    )
