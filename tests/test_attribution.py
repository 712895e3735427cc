"""Source credit against a direct solution of each site's chain."""

from decimal import Decimal

import numpy as np
import pytest

from siteledger.operators.attribution import data_driven_attribution
from siteledger.operators.sessions import sessionize

from visits import frame, random_log, visits_of


def solved(visits, site):
    """Removal effects by solving the chain once whole and once without each source."""
    paths = {}
    for visit in visits:
        if visit["site"] == site:
            path = paths.setdefault(visit["user"], [[], False])
            if not path[1]:
                path[0].append(("source", visit["source"]))
                path[1] = any(e["conversion_credit"] > 0 for e in visit["events"])
    counts = {}
    for states, converted in paths.values():
        walk = ["start", *states, "converted" if converted else "lost"]
        for move in zip(walk, walk[1:]):
            counts[move] = counts.get(move, 0) + 1
    inner = sorted({a for a, _ in counts}, key=str)

    def chance(removed=None):
        moves, wins = np.zeros((len(inner), len(inner))), np.zeros(len(inner))
        for (a, b), n in counts.items():
            share = n / sum(m for (x, _), m in counts.items() if x == a)
            if b == "converted":
                wins[inner.index(a)] += share
            elif b != "lost" and b != removed:
                moves[inner.index(a), inner.index(b)] += share
        return np.linalg.solve(np.eye(len(inner)) - moves, wins)[inner.index("start")]

    total = sum(converted for _, converted in paths.values())
    if not total:
        return {}
    effects = {s: 1 - chance(s) / chance() for s in inner if s != "start"}
    return {(site, s[1]): (sum(c and s in p for p, c in paths.values()), e, total * e / sum(effects.values()))
            for s, e in effects.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_credit_equals_a_direct_solution(spark, seed):
    rows = random_log(seed, users=25)
    if seed == 3:  # nobody converts on site 2
        rows = [r | {"conversion_credit": Decimal(0)} if r["property_id"] == 2 else r for r in rows]
    found = {(r[0], r[1]): r[2:] for r in data_driven_attribution(sessionize(frame(spark, rows))).collect()}
    visits = visits_of(rows)
    expected = solved(visits, 1) | solved(visits, 2)
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=1e-9)
