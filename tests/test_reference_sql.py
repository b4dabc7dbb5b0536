"""Every job with reference SQL returns exactly the rows the SQL returns."""

import pytest

from tests.compare import diff, duck_rows, spark_rows
from travelfeat.plans import jobs
from travelfeat.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    want = duck_rows(sf001, SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = spark_rows(getattr(jobs, name)(spark, odd))
    want = duck_rows(odd, SQL[name])
    assert got == want, diff(got, want)
