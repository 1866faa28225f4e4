"""Every job with reference SQL returns the rows the SQL states (DuckDB as the second engine)."""

import pytest

from compare import compare, duckdb_rows
from starhouse.plans import jobs
from starhouse.plans.oracles import oracle_queries

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, SQL[name])
    assert compare(df.columns, rows, cols, expected) == []
