"""Every query with a reference SQL text returns what DuckDB returns for that text."""

import pytest

from compare import diff, duck
from sqlferry.operators import access, runs
from sqlferry.plans import catalog


@pytest.mark.parametrize("tables", ["sf", "odd"])
def test_effective_access_at_another_time(spark, request, tables):
    import datetime as dt

    tables_dir = request.getfixturevalue(tables)
    at = dt.datetime(2026, 3, 15, 12, 0, tzinfo=dt.timezone.utc)
    sql = access.EFFECTIVE_ACCESS_SQL.replace("2026-07-01 00:00:00+00", "2026-03-15 12:00:00+00")
    problem = diff(catalog.effective_access(spark, tables_dir, at), duck(tables_dir), sql)
    assert problem is None, problem
