"""Forecasts from the most similar past times, against a plain search over all of them."""

import random
from math import sqrt

import pytest

from tickvol.operators import analogs


def plain_forecast(past, labels, now, requests, k):
    stocks = {s for s, _ in past} | {s for s, _ in now}

    def states(rows):
        out = {}
        for t in {t for _, t in rows}:
            here = {s: v for (s, u), v in rows.items() if u == t}
            mean = sum(here.values()) / len(here)
            out[t] = {s: here.get(s, mean) for s in stocks}
        return out

    known, asked, out = states(past), states(now), {}
    for name, s, t in requests:
        near = []
        if t in asked:
            near = sorted(
                (round(sqrt(sum((asked[t][x] - known[u][x]) ** 2 for x in stocks)), 12), u, label)
                for (r, u), label in labels.items() if r == s and u in known
            )[:k]
        out[name] = (sum(n[2] for n in near) / len(near) if near else None, len(near))
    return out


@pytest.mark.parametrize("cells", [1 << 20, 8])
def test_forecast_matches_a_plain_search(spark, monkeypatch, cells):
    monkeypatch.setattr(analogs, "BLOCK_CELLS", cells)  # 8: several blocks of requested times
    rng = random.Random(4)
    # Few different volatilities, so that many times are equally far away.
    past = {(s, t): rng.choice((0.0, 1.0, 2.0)) for s in range(5) for t in range(60) if rng.random() < 0.7}
    now = {(s, t): rng.choice((0.0, 1.0, 2.0)) for s in range(1, 6) for t in range(100, 109) if rng.random() < 0.7}
    labels = {(s, t): rng.random() for s in range(8) for t in range(70) if rng.random() < (0.05 if s == 4 else 0.6)}
    requests = [(f"{s}-{t}", s, t) for s in range(9) for t in range(98, 109)]

    def table(rows, value):
        return spark.createDataFrame([(*k, v) for k, v in rows.items()], f"stock_id int, time_id int, {value} double")

    tables = [table(past, "rv"), table(labels, "target"), table(now, "rv"),
              spark.createDataFrame(requests, "row_id string, stock_id int, time_id int")]
    found = {r.row_id: (r.target, r.n_neighbours) for r in analogs.analog_forecast(*tables, neighbours=4).collect()}
    expected = plain_forecast(past, labels, now, requests, 4)
    assert found.keys() == expected.keys()
    for name, (target, n) in expected.items():
        assert found[name] == (target if target is None else pytest.approx(target), n), name
    for i in range(3):
        emptied = [t.limit(0) if j == i else t for j, t in enumerate(tables)]
        assert {tuple(r)[1:] for r in analogs.analog_forecast(*emptied).collect()} == {(None, 0)}
