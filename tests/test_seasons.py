"""Seasonal prices and stranded nights against brute force."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from staylens.operators import seasons

NIGHT = "listing_id long, date date, available int, nightly_price double, minimum_nights long, maximum_nights long"
FIRST = dt.date(2026, 12, 20)


def day(n):
    return FIRST + dt.timedelta(n)


def factors(rows):
    """Price factors from a plain least-squares fit with a column per listing and per date."""
    rows = [(r[0], r[1], r[3]) for r in rows if r[3] is not None and r[3] > 0]
    listings, dates = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(listings) + len(dates)))
    for k, (listing, date, _) in enumerate(rows):
        x[k, listings.index(listing)] = x[k, len(listings) + dates.index(date)] = 1
    effects = np.linalg.lstsq(x, np.log([r[2] for r in rows]), rcond=None)[0][len(listings):]
    group = {d: d for d in dates}
    for _ in dates:
        for listing in listings:
            own = [d for a, d, _ in rows if a == listing]
            low = min(group[d] for d in own)
            group.update({d: low for d in dates if group[d] in {group[o] for o in own}})
    members = defaultdict(list)
    for d, e in zip(dates, effects):
        members[group[d]].append(e)
    return {d: math.exp(e - np.mean(members[group[d]])) for d, e in zip(dates, effects)}


def test_price_factors_equal_a_plain_fit(spark):
    rng = random.Random(3)
    rows = [(k, day(n), 1, rng.uniform(30, 300), 1, 9) for k in range(12) for n in range(20) if rng.random() < 0.3]
    # Two groups of dates that no listing links, a lone night, and prices that do not count.
    rows += [(50 + k, day(100 + n), 0, 40.0 * (k + 1) * (n + 1), 1, 9) for k in range(2) for n in range(3)] + [(60, day(200), 1, 77.0, 1, 9)]
    rows += [(61, day(1), 1, None, 1, 9), (61, day(2), 1, 0.0, 1, 9), (61, day(300), 1, -5.0, 1, 9)]
    rng.shuffle(rows)
    got = {r["date"]: r for r in seasons.seasonal_price_index(spark.createDataFrame(rows, NIGHT)).collect()}
    want = factors(rows)
    assert got.keys() == want.keys()
    for d, factor in want.items():
        prices = [r[3] for r in rows if r[1] == d and r[3] and r[3] > 0]
        assert got[d]["price_factor"] == pytest.approx(factor, rel=1e-9)
        assert (got[d]["nights"], got[d]["avg_price"]) == (len(prices), pytest.approx(sum(prices) / len(prices)))
    dearer = [(*r[:3], r[3] * 7 if r[0] == 3 and r[3] else r[3], *r[4:]) for r in rows]
    again = seasons.seasonal_price_index(spark.createDataFrame(dearer, NIGHT)).collect()
    assert {r["date"]: r["price_factor"] for r in again} == {d: pytest.approx(r["price_factor"], rel=1e-9) for d, r in got.items()}


def test_no_priced_nights_give_no_index(spark):
    assert seasons.seasonal_price_index(spark.createDataFrame([(1, day(0), 1, None, 1, 9)], NIGHT)).count() == 0


def stranded(rows):
    free = {(r[0], r[1]): r for r in rows if r[2] == 1}
    reached = set()
    for (listing, first), r in free.items():
        stay, n = [], 0
        while (listing, first + dt.timedelta(n)) in free and (r[5] is None or n < r[5]):
            stay.append((listing, first + dt.timedelta(n)))
            n += 1
            if n >= (r[4] or 1):
                reached.update(stay)
    result = {}
    for key, r in free.items():
        a, b, c = result.get(key[0], (0, 0, 0.0))
        lost = key not in reached
        result[key[0]] = (a + 1, b + lost, c + (r[3] or 0.0) * lost)
    return result
