"""Check that every job expressible in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_sql, get_reference_sql
from trapline.cli import get_jobs

REFERENCE_QUERIES = {
    name: (job, get_reference_sql(job))
    for name, job in get_jobs().items()
    if get_reference_sql(job)
}


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir", "medium_dir"])
def test_job_matches_reference_sql(spark, together, empty_dir, folder, name):
    @together
    def check(folder, name):
        job, sql = REFERENCE_QUERIES[name]
        expected = run_sql(folder, sql)
        assert (
            expected.num_rows or folder == empty_dir
        ), "the comparison would prove nothing"
        assert_same_rows(job(spark, folder), expected)


def test_reference_query_count_does_not_regress():
    assert len(REFERENCE_QUERIES) >= 96
