"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

from doorcount.operators.passages import count_hourly_visits
from doorcount.plans.jobs import JOBS
from doorcount.sources.tables import read_table


def test_arrival_lag_counts_exact_and_quantiles_close(spark, small):
    from datetime import date

    lag = {(r.door_name, r.open_date): r for r in JOBS["passage_arrival_lag"](spark, small).collect()}
    sensors = {r.door_name for r in read_table(spark, small, "sensors").collect()}
    delays = {}
    seen = set()
    for r in read_table(spark, small, "passages").collect():
        if r.door_name not in sensors or r.ts is None or r.passage_id in seen:
            continue
        d = r.ts.date()
        if not (date(2026, 1, 5) <= d <= date(2026, 3, 29)) or d.weekday() == 6 or not 8 <= r.ts.hour < 20:
            continue
        seen.add(r.passage_id)
        delays.setdefault((r.door_name, d), []).append(int((r.received_at - r.ts).total_seconds() // 1))
    assert set(lag) == set(delays)
    for key, vs in delays.items():
        row, vs = lag[key], sorted(vs)
        n = len(vs)
        assert row.n_passages == n and row.max_delay_s == vs[-1]
        assert row.n_over_1h == sum(v > 3600 for v in vs)
        for q, v in ((0.5, row.p50_delay_s), (0.9, row.p90_delay_s), (0.99, row.p99_delay_s)):
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1
