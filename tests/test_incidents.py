"""Incidents and unusual days against plain Python; all calls are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from sirena.operators import incidents
from sirena.plans import geocode as geo

rng = random.Random(6)
FACT = geo.GEOCODED_SCHEMA


def fact(spark, rows):
    data = [(when, None, None, None, None, service, subtype, None, None, None, code, 2021, "f.csv") for when, code, service, subtype in rows]
    return geo.fact_from_geocoded(spark.createDataFrame(data, FACT))


def test_calls_close_in_time_are_one_incident(spark):
    start = dt.datetime(2021, 3, 1, 23, 0)
    rows = [(start + dt.timedelta(minutes=rng.randrange(600)), rng.choice(["010150", "170150"]), rng.choice([None, "s"]), rng.choice([None, "t"])) for _ in range(300)]
    rows += rows[:40] + [(None, "010150", "s", "t"), (dt.datetime(2021, 3, 2), "010150", "s", "t")]
    want, by_key = set(), defaultdict(list)
    for when, *key in rows:
        if when and when.time() != dt.time():
            by_key[tuple(key)].append(when)
    for key, times in by_key.items():
        times.sort()
        group = [times[0]]
        for when in [*times[1:], dt.datetime.max]:
            if when - group[-1] > dt.timedelta(minutes=10):
                want.add((*key, group[0], group[-1], len(group)))
                group = []
            group.append(when)
    found = [tuple(r) for r in incidents.group_calls(fact(spark, rows)).collect()]
    assert set(found) == want and len(found) == len(want)


def test_days_are_compared_with_the_same_weekday(spark):
    first = dt.datetime(2021, 1, 1, 8)
    rows = [(first + dt.timedelta(days=rng.choice([*range(40), *range(60, 70)])), rng.choice(["010150", "170150", "170151", "990001"]), "s", "t") for _ in range(500)]
    provinces = spark.createDataFrame([("01", "AZUAY"), ("17", "PICHINCHA")], "prov_code string, prov_name string")
    count = Counter((when.date(), code[:2]) for when, code, *_ in rows)
    days = {day for day, _ in count}
    found = {(r.dia, r.DPA_PROVIN): r for r in incidents.unusual_days(fact(spark, rows + [(None, "010150", "s", "t")]), provinces).collect()}
    assert set(found) == {(day, p) for day in days for p in ("01", "17", "99")}
    for (day, p), r in found.items():
        others = [count[d, p] for w in range(-4, 5) if w and (d := day + dt.timedelta(days=7 * w)) in days]
        mean = sum(others) / len(others) if others else None
        assert (r.llamadas, r.comparados, r.Provincia) == (count[day, p], len(others), {"01": "AZUAY", "17": "PICHINCHA"}.get(p))
        assert r.esperado == mean or math.isclose(r.esperado, mean)
        assert (r.puntuacion is None) == (not mean) and (not mean or math.isclose(r.puntuacion, (count[day, p] - mean) / math.sqrt(mean), abs_tol=1e-9))
