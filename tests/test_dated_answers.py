"""Dated answers against looking up every request's known reports one by one."""

from __future__ import annotations

import datetime as dt
import random

from pluvial.plans.dated_answers import answer_requests


def test_answers_equal_a_lookup_per_request(spark):
    """Made-up reports, re-sent with other places and probabilities, and requests between their arrivals."""
    rng = random.Random(5)
    start = dt.datetime(2021, 12, 20)
    places = ["Albury", "albury", "Perth", None]
    versions = {(s, start.date() + dt.timedelta(d), start + dt.timedelta(days=d + rng.choice([0, 1, 2, 9]), hours=rng.randrange(24)))
                : (rng.choice(places), rng.random()) for s in range(6) for d in range(0, 30) for _ in range(2) if rng.random() < 0.4}
    requests = [(i, rng.choice([*places, "Nowhere", "all"]), start + dt.timedelta(hours=rng.randrange(-48, 1100))) for i in range(300)]
    requests += [(1000 + i, "Perth", k[2]) for i, k in enumerate(versions)]  # asked at the moment of an arrival
    rows = [(*k, place, p + year - 2021, year) for k, (place, p) in versions.items() for year in (2021, 2022)]
    got = answer_requests(
        spark.createDataFrame(requests, "request_id long, city string, requested_at timestamp_ntz"),
        spark.createDataFrame(rows, "station_id long, Date date, received_at timestamp_ntz, Location string, probability double, year int"))
    got = {r.request_id: r for r in got.collect()}
    assert len(got) == len(requests)
    kinds = set()
    for i, city, asked in requests:
        known = {}
        for (s, day, at), (place, p) in sorted(versions.items(), key=lambda v: v[0][2]):
            if at <= asked and 0 <= (asked.date() - day).days <= 7:
                known[s, day] = place, p + asked.year - 2021
        own = {k: p for k, (place, p) in known.items() if place == city and city is not None}
        scope = own or {k: p for k, (place, p) in known.items() if place is not None}
        r = got[i]
        assert (r.scope, r.matched) == ((city, True) if own else ("all", False))
        kinds.add((bool(own), bool(scope)))
        if not scope:
            assert (r.forecast_date, r.n_stations, r.probability) == (None, 0, None)
            continue
        last = max(day for _, day in scope)
        used = [p for (_, day), p in scope.items() if day == last]
        assert (r.forecast_date, r.n_stations) == (last + dt.timedelta(1), len(used))
        assert abs(r.probability - sum(used) / len(used)) < 1e-9
    assert len(kinds) == 3
