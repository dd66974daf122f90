"""The refitting loop agrees with a plain-Python fixed-point iteration."""

from __future__ import annotations

import math
import statistics

import pytest

from conftest import data_dir
from doorcount.plans.jobs import JOBS
from doorcount.plans.provider import curated_readings
from doorcount.sources.tables import read_table


def brute_force(readings, profile, weights, ratio=0.2, max_rounds=20):
    """Reference: per door, fit on unflagged readings and re-flag until stable."""
    def flag(v, mean, w):
        if v is None:
            return "breakdown"
        if mean is not None and v < ratio * mean * w:
            return "dysfunction"
        return None

    out = {}
    for door, rows in readings.items():
        flags = [flag(v, profile.get(door), weights.get(h, 1.0)) for h, v in rows]
        for rnd in range(1, max_rounds + 1):
            xs = [v / weights.get(h, 1.0) for (h, v), f in zip(rows, flags) if f is None]
            mean = sum(xs) / len(xs) if xs else None
            std = statistics.stdev(xs) if len(xs) > 1 else None
            new = [flag(v, mean, weights.get(h, 1.0)) for h, v in rows]
            changed = new != flags
            flags = new
            if not changed:
                break
        out[door] = (mean, std, len(xs), sum(f == "dysfunction" for f in flags), rnd, not changed)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refit_matches_brute_force(spark, scale):
    small = data_dir(scale)
    curated = curated_readings(spark, small).collect()
    readings = {}
    for r in sorted(curated, key=lambda r: (r.door_name, r.open_date, r.hour)):
        readings.setdefault(r.door_name, []).append((r.hour, r.visits_nb))
    profile = {r.door_name: r.avg_door_passes for r in read_table(spark, small, "sensors").collect()}
    weights = {}
    for d in read_table(spark, small, "dayparts").collect():
        for h in range(d.start_hour, d.end_hour):
            weights[h] = weights.get(h, 1.0) * d.weight
    want = brute_force(readings, profile, weights)
    got = {r.door_name: r for r in JOBS["refit_profile_until_stable"](spark, small).collect()}
    assert set(got) == set(want)
    for door, (mean, std, n, flagged, rounds, converged) in want.items():
        r = got[door]
        assert (r.n_readings, r.n_flagged, r.rounds, r.converged) == (n, flagged, rounds, converged)
        for a, b in ((r.avg_door_passes, mean), (r.std_door_passes, std)):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9)
