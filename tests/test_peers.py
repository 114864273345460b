"""Peers against a comparison of every pair. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import PROCEDURE_ROWS, hospital, wait, warehouse
from wardstats.operators.peers import peer_hospitals

PROCEDURES = [(i, f"P-{i}", *PROCEDURE_ROWS[0][2:]) for i in range(1, 9)]


@pytest.mark.parametrize("cell_rows, cells_searched", [(2000, 12), (10, 8)])
def test_peers_are_the_most_similar_hospitals(spark, cell_rows, cells_searched):
    rng, waits, profiles, pcts = random.Random(4), [], {}, {}
    for hid in range(1, 201):
        # The last hospitals share one procedure that few others have; some profiles are equal.
        kinds = [8] if hid > 197 else [1] if hid % 10 == 0 else rng.sample(range(1, 8), 3)
        profiles[hid], pcts[hid] = np.zeros(9), None if hid % 50 == 1 else rng.randint(0, 1000)
        for kind in kinds:
            profiles[hid][kind] = rng.randint(1, 50)
            pct = None if pcts[hid] is None else str(pcts[hid] / 10)
            waits.append(wait(len(waits), hid, kind, 1, pct=pct, patients=int(profiles[hid][kind])))
    waits.append(wait(9999, 201, 1, 1, patients=0))
    wh = warehouse(spark, [hospital(h) for h in range(1, 202)], waits, procedures=PROCEDURES)
    got = {}
    for row in peer_hospitals(wh, 5, cell_rows, cells_searched).collect():
        got.setdefault(row.hospital_id, {})[row.peer_id] = row
    true = total = 0
    for hid, own in profiles.items():
        alike = {h: own @ p / np.linalg.norm(own) / np.linalg.norm(p) for h, p in profiles.items() if h != hid and own @ p > 0}
        found = got.pop(hid, {})
        assert len(found) == min(5, len(alike))
        least = sorted(alike.values(), reverse=True)[: len(found)][-1]
        for peer, row in found.items():
            assert row.similarity == pytest.approx(alike[peer], abs=1e-12)
            if None in (pcts[hid], pcts[peer]):
                assert row.pct_gap is None
            else:
                assert row.pct_gap == pytest.approx((pcts[hid] - pcts[peer]) / 10)
            true, total = true + (alike[peer] >= least - 1e-12), total + 1
    assert not got and true >= (0.9 if cell_rows == 10 else 1.0) * total


def test_no_patients_give_no_peers(spark):
    assert peer_hospitals(warehouse(spark, [hospital(1)], [])).collect() == []
