"""Effects of staff and money against a plain least-squares fit with a column for every level. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import financial, hospital, wait, warehouse
from wardstats.operators.staffing import staffing_effects


def _money(hid, period, nurses, doctors, spend):
    return (*financial(hid, period, spend=spend, nurses=nurses)[:6], doctors, 5, 2)


def _fit(rows):
    """rows: (hospital, period, pct, nurses, doctors, spend in millions)."""
    hospitals, periods = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.array([[*r[3:], *(float(r[0] == h) for h in hospitals), *(float(r[1] == p) for p in periods)] for r in rows])
    y = np.array([r[2] for r in rows])
    solution, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-11)
    error = np.sum((y - x @ solution) ** 2) / (len(rows) - rank)
    return solution[:3], np.sqrt(error * np.diag(np.linalg.pinv(x.T @ x, rcond=1e-13))[:3])


@pytest.mark.parametrize("same_doctors", [False, True])
def test_effects_match_a_plain_fit(spark, same_doctors):
    rng = random.Random(5)
    rows = []
    for hid in range(1, 13):
        for period in rng.sample(range(1, 9), rng.randint(1, 7)):
            doctors = 7 * hid if same_doctors else rng.randint(5, 60)
            rows.append((hid, period, rng.randint(300, 990) / 10, rng.randint(50, 400), doctors, rng.randint(10, 900)))
    waits = [wait(i, h, 1, p, pct=str(pct)) for i, (h, p, pct, *_) in enumerate(rows)]
    money = [_money(h, p, n, d, m * 1_000_000) for h, p, _, n, d, m in rows]
    wh = warehouse(spark, [hospital(h) for h in range(1, 13)], waits, money)
    got = {r["factor"]: r for r in staffing_effects(wh).collect()}
    effects, errors = _fit(rows)
    for i, name in enumerate(("nursing_fte", "physician_fte", "spend_millions")):
        assert got[name]["hospital_years"] == len(rows)
        if same_doctors and i == 1:  # constant within each hospital, so its level hides the effect
            assert got[name]["effect"] is None and got[name]["std_error"] is None
        else:
            assert got[name]["effect"] == pytest.approx(effects[i], rel=1e-7)
            assert got[name]["std_error"] == pytest.approx(errors[i], rel=1e-6)


def test_too_few_rows_determine_nothing(spark):
    for waits, money in ([], []), ([wait(1, 1, 1, 1)], [_money(1, 1, 5, 6, 7)]):
        got = staffing_effects(warehouse(spark, [hospital(1)], waits, money)).collect()
        assert [(r["effect"], r["std_error"], r["hospital_years"]) for r in got] == [(None, None, len(waits))] * 3
