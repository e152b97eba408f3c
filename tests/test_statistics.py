"""Approximate statistics stay within their stated error bounds of a brute-force answer."""

from __future__ import annotations

import pytest

from salesmart.jobs import quality
from salesmart.jobs import oracle_sql as sql
from tests.compare import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_approx_distinct_customers_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.transaction_date: r.customers_estimate for r in quality.approx_distinct_customers_by_day(spark, data_dir).collect()}
    exact = dict(
        duck(data_dir)
        .execute(
            f"SELECT {sql.DAY_SQL.format(c='date')} AS d, count(DISTINCT customer_id) FROM transactions GROUP BY 1"
        )
        .fetchall()
    )
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n == 0:
            assert got[day] == 0
        else:
            assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_approx_quantiles_rank_error_at_most_one_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    con.execute(f"CREATE TEMP TABLE e AS WITH {sql.ENRICHED_CTE} SELECT * FROM enriched WHERE amount IS NOT NULL")
    rows = quality.approx_amount_quantiles_by_category(spark, data_dir).collect()
    expected_groups = con.execute("SELECT count(DISTINCT coalesce(category_name, '\\u0000null')) FROM e").fetchone()[0]
    assert len(rows) == expected_groups
    for r in rows:
        where = "category_name IS NULL" if r.category_name is None else "category_name = ?"
        params = [] if r.category_name is None else [r.category_name]
        n = con.execute(f"SELECT count(*) FROM e WHERE {where}", params).fetchone()[0]
        assert r.amounts == n
        for q, value in ((0.5, r.median_amount), (0.9, r.p90_amount)):
            at_most = con.execute(f"SELECT count(*) FROM e WHERE {where} AND amount <= ?", params + [value]).fetchone()[0]
            below = con.execute(f"SELECT count(*) FROM e WHERE {where} AND amount < ?", params + [value]).fetchone()[0]
            assert at_most >= (q - 0.01) * n - 1e-9
            assert below <= (q + 0.01) * n + 1e-9
