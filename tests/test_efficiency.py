"""Efficiency scores against a comparison of every pair. All rows are made up."""

from __future__ import annotations

import random

import pytest

from tests.builders import financial, hospital, wait, warehouse
from wardstats.operators.efficiency import efficiency_scores


@pytest.mark.parametrize("models_at_once", [3, 1000])
def test_scores_equal_a_comparison_of_every_pair(spark, models_at_once):
    rng = random.Random(3)
    waits, money, units = [], [], {}
    for hid in range(1, 41):
        for period in (1, 2):
            patients, pct = rng.randint(0, 60), rng.choice([0, 255, 800, 1000])
            spend, nurses, doctors = rng.randint(1, 9) * 1000, rng.randint(1, 9), rng.randint(1, 9)
            waits.append(wait(len(waits), hid, 1, period, pct=str(pct / 10), patients=patients))
            waits.append(wait(len(waits), hid, 4, period, pct=None, patients=99))
            money.append((*financial(hid, period, spend=spend, nurses=nurses)[:6], doctors, 5, 2))
            units[hid, 2013 + period] = (patients * pct, spend, nurses, doctors)
    # Without staff, money or rated patients nothing can be compared.
    waits += [wait(900, 41, 1, 1), wait(901, 42, 1, 1), wait(902, 43, 1, 1, pct=None)]
    money += [financial(41, 1, nurses=0), financial(42, 1, spend=None), financial(43, 1)]
    wh = warehouse(spark, [hospital(h) for h in range(1, 44)], waits, money)
    got = {(r.hospital_id, r.fiscal_year): r for r in efficiency_scores(wh, models_at_once).collect()}
    assert set(got) == set(units)
    for (hid, year), own in units.items():
        needed = {h: max(m / o for m, o in zip(other[1:], own[1:]))
                  for (h, y), other in units.items() if y == year and other[0] >= own[0]}
        row = got[hid, year]
        assert row.patients_in_target == own[0] / 1000
        assert row.efficiency == min(needed.values()) == needed[row.model_hospital_id]


def test_no_rows_give_no_scores(spark):
    assert efficiency_scores(warehouse(spark, [hospital(1)], [])).collect() == []
