"""Every job with oracle SQL returns exactly what the SQL states, on two table sets."""

import os

import pytest

from tests.cases import CASES
from tests.compare import diff, duck, duck_rows, same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_oracle_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    job, sql = CASES[name]
    df = job(spark, tables)
    got = spark_rows(df)
    want = duck_rows(duck(tables), sql, df.columns)
    assert same(got, want), diff(got, want)
