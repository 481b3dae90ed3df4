"""Identities, profiles, funnels and traffic sources against plain Python on made-up events."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from eventloom.operators.journeys import conversion_funnel
from eventloom.operators.referrers import source_counts


def expected_people(texts):
    groups = []
    for text in texts:
        try:
            fields = json.loads(text)
        except ValueError:
            continue
        if not isinstance(fields, dict):
            continue
        ids = {(k, v) for k, v in fields.items() if isinstance(v, str) and v.strip()}
        if ids:
            near = [g for g in groups if g & ids]
            groups = [g for g in groups if not g & ids] + [set().union(ids, *near)]
    return sorted((*i, min(f"{k}={v}" for k, v in g), len(g)) for g in groups for i in g)


def expected_funnel(rows, steps, days):
    users, out = {}, {}
    for app, user, event, time in rows:
        users.setdefault((app, user), []).append((time, event))
    for (app, _), found in users.items():
        best = 0
        for start in (t for t, e in found if e == steps[0]):
            at, n = start, 1
            for step in steps[1:]:
                at = min((t for t, e in found if e == step and t > at), default=None)
                if at is None or at - start > dt.timedelta(days):
                    break
                n += 1
            best = max(best, n)
        for n in range(1, best + 1):
            out.setdefault(app, [0] * len(steps))[n - 1] += 1
    return sorted((app, n, s, u[n - 1], u[n - 1] / u[0]) for app, u in out.items() for n, s in enumerate(steps, 1))


def test_funnel(spark):
    rng = random.Random(5)
    begin = dt.datetime(2026, 3, 1)
    rows = [
        (rng.choice("AB"), rng.choice(["hot", f"u{i % 150}"]), rng.choice("abcx"), begin + dt.timedelta(hours=rng.randrange(1500) / rng.choice([1, 1, 50])))
        for i in range(1500)
    ]
    events = spark.createDataFrame(rows, "app_id string, distinct_id string, event string, time timestamp")
    for steps, days in ((["a", "b", "c"], 3), (["a", "a", "b", "a"], 10), (["c"], 1), (["z", "a"], 1)):
        got = conversion_funnel(events, steps, days)
        assert sorted(map(tuple, got.collect())) == expected_funnel(rows, steps, days), steps


def test_traffic_sources(spark):
    sources = [("find.com", "search", "Find"), ("news.find.com", "social", "Find News"), ("com", "social", "Any"), ("Up.org", "search", "Up")]
    cases = {
        None: ("direct", ""),
        5: ("direct", ""),
        "": ("direct", ""),
        "ftp://find.com": ("direct", ""),
        "http://:80/": ("direct", ""),
        "HTTPS://me@x:y@www.Find.com:80?q": ("search", "Find"),
        "http://a.news.find.com/": ("social", "Find News"),
        "http://notfind.com/": ("social", "Any"),
        "http://own.net/other": ("internal", ""),
        "http://sub.own.net/": ("external", ""),
        "http://up.org/": ("external", ""),
        "http://" + "a." * 3000 + "find.com": ("search", "Find"),
    }
    day = dt.date(2026, 1, 1)
    rows = [(day, "A", f"u{i % 3}", json.dumps({"$url": "http://OWN.net/x", "$referrer": r})) for i, r in enumerate(cases)] + [(day, "A", "u0", "broken")]
    events = spark.createDataFrame(rows, "event_date date, app_id string, distinct_id string, raw_properties string")
    found = {}
    for i, origin in enumerate([*cases.values(), ("direct", "")]):
        n, users = found.get(origin, (0, set()))
        found[origin] = n + 1, users | {"u0" if i == len(cases) else f"u{i % 3}"}
    got = source_counts(events, spark.createDataFrame(sources, "host string, kind string, source string"))
    assert {(r.kind, r.source): (r.events, r.users) for r in got.collect()} == {k: (n, len(u)) for k, (n, u) in found.items()}
    assert source_counts(events.limit(0), spark.createDataFrame([], "host string, kind string, source string")).where(F.col("events") > 0).count() == 0
