"""Estimating queries stay within their stated error of the exact answer (sf0.01)."""

import math

from hearth.plans import reports
from tests.compare import duck


def test_distinct_uploaders_within_five_percent(spark, sf001):
    got = {r.month: r.uploaders for r in reports.approx_distinct_uploaders_by_month(spark, sf001).collect()}
    exact = dict(
        duck(sf001).execute(
            "SELECT CAST(date_trunc('month', landing_date) AS DATE), count(DISTINCT tenant_id) "
            "FROM document_uploads GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_repair_cost_quantiles_within_one_percent(spark, sf001):
    from hearth.plans.silver_jobs import silver_frame

    silver = silver_frame(spark, sf001, "repair_history", "2025-01-06 09:00:00")
    costs = {}
    for r in silver.select("trade", "cost").collect():
        costs.setdefault(r.trade, [])
        if r.cost is not None:
            costs[r.trade].append(float(r.cost))
    got = {r.trade: r for r in reports.approx_repair_cost_quantiles(spark, sf001).collect()}
    assert got.keys() == costs.keys()
    for trade, values in costs.items():
        values.sort()
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            if not values:
                assert getattr(got[trade], name) is None
                continue
            exact = values[math.ceil(round(q * len(values), 9)) - 1]
            assert abs(getattr(got[trade], name) - exact) <= 0.01 * abs(exact), (trade, name)
