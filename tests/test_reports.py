"""Report operators against brute-force answers on small made-up tables."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from eventloom.operators import reports


def test_top_k_matches_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    # One project holds a third of the rows; ties are common; one group is null.
    for project, n in (("hot", 3000), ("a", 1500), ("b", 1500), (None, 300), ("tiny", 2)):
        for _ in range(n):
            rows.append((project, f"term{rnd.randint(0, 400 if project else 5)}"))
    counts = Counter(rows)
    df = spark.createDataFrame(
        [(p, t, v) for (p, t), v in counts.items()], "settings_project string, search_term string, views bigint"
    )
    got = sorted(
        (r.settings_project or "", r.rank, r.search_term, r.views)
        for r in reports.top_k(df, "settings_project", "search_term", "views", 10, buckets=8).collect()
    )
    want = []
    by_group = defaultdict(list)
    for (p, t), v in counts.items():
        by_group[p].append((t, v))
    for p, items in by_group.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        want += [(p or "", i + 1, t, v) for i, (t, v) in enumerate(items[:10])]
    assert got == sorted(want)


def test_exact_delay_quantiles_match_nearest_rank(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for day in range(3):
        for lib in ("js", "Android"):
            # Delays across many blocks of values, with negative ones and repeats.
            for _ in range(rnd.randint(1, 700)):
                delay = rnd.choice([rnd.randint(-5000, 0), rnd.randint(0, 3_000_000), 60000])
                t = base + dt.timedelta(days=day, hours=3)
                rows.append((dt.date(2026, 3, 1 + day), lib, t, t + dt.timedelta(milliseconds=delay)))
    rows.append((dt.date(2026, 3, 9), "iOS", base, base + dt.timedelta(milliseconds=5)))
    df = spark.createDataFrame(rows, "event_date date, lib string, time timestamp, _flush_time timestamp")
    got = {(r.event_date, r.lib): (r.rows, r.p50, r.p90, r.p99) for r in reports.delivery_delay_quantiles(df).collect()}

    groups = defaultdict(list)
    for d, lib, t, f in rows:
        groups[(d, lib)].append(round((f - t).total_seconds() * 1000))
    want = {}
    for key, ds in groups.items():
        ds.sort()
        n = len(ds)
        want[key] = (n, *[ds[math.ceil(n * q) - 1] for q in (0.5, 0.9, 0.99)])
    assert got == want
