"""Chains of chosen events against following them one by one, with runs over many partitions."""

import datetime as dt

import numpy as np
import pytest
from audiolake.operators.emission import NONE, first_at, followers

T0 = dt.datetime(2026, 1, 1)


def test_followers():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 30):
        values = rng.integers(0, 9, (n, 2)).astype(float)
        limits = values + rng.integers(-2, 5, (n, 2))
        want = [next((j for j in range(i + 1, n) if (values[j] >= limits[i]).any()), NONE) for i in range(n)]
        assert followers(values, limits).tolist() == want
        starts = [next((j for j in range(n) if (values[j] >= t).any()), n) for t in limits]
        assert first_at(values, limits).tolist() == starts


def made_up_events(seed, runs, longest):
    """Made-up runs: most are short, one is most of the table; progress sometimes goes back."""
    rng = np.random.default_rng(seed)
    rows = []
    for run in range(runs):
        n = longest if run == 1 else int(rng.integers(1, 12))
        done = np.cumsum(rng.integers(0, 9, n)) - rng.integers(0, 40, n) * (rng.random(n) < 0.1)
        total = int(rng.choice([0, max(int(done.max()), 1), 3 * n + 1]))
        minutes = np.cumsum(rng.integers(0, 9, n))
        seeded = rng.random() < 0.7
        rows += [(len(rows) + i, run, "started" if seeded and i == 0 else "running", max(int(done[i]), 0), total,
                  T0 + dt.timedelta(minutes=int(minutes[i]))) for i in range(n)]
    return rows
