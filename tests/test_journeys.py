"""Credit for conversions, gaps in collection and refreshed summaries against plain Python on made-up events."""

import datetime as dt
import os
import random
import statistics

from pyspark.sql import functions as F

from eventloom.operators.journeys import attribute_conversions
from eventloom.operators.reports import app_daily_activity, collection_gaps
from eventloom.operators.table import latest_values
from eventloom.plans.store import refresh_activity
from eventloom.sources import summaries
from eventloom.sources.event_table import superseded_files

START = dt.datetime(2026, 3, 1)


def expected_credit(sale, visits, days):
    _, app, user, time = sale
    near = [v for v in visits if v[:2] == (app, user) and dt.timedelta() <= time - v[2] <= dt.timedelta(days) and v[3] in ("search", "social", "external")]
    last = max((v[2] for v in near), default=None)
    kind, source = min((v[3:] for v in near if v[2] == last), default=("direct", ""))
    return (*sale, kind, source, last)


def test_the_last_visit_from_elsewhere_takes_the_credit(spark):
    rng = random.Random(5)
    moment = lambda: START + dt.timedelta(minutes=rng.choice([1, 45, 60, 61, 1440, 2880]) * rng.randrange(6), microseconds=rng.randrange(2))
    who = lambda: (rng.choice(["shop", "blog", ""]), rng.choice(["u", "U", "v"]))
    visits = [(*who(), moment(), *rng.choice([("search", "B"), ("search", "A"), ("social", "Z"), ("external", ""), ("direct", ""), ("internal", "")])) for _ in range(120)]
    sales = [(i, *who(), moment()) for i in range(150)] + [(900, "shop", "nobody", START)]
    visit_rows = spark.createDataFrame(visits * 2, "app_id string, distinct_id string, time timestamp, kind string, source string")
    sale_rows = spark.createDataFrame(sales, "n long, app_id string, distinct_id string, time timestamp")
    for days in (2, 0):
        got = sorted(map(tuple, attribute_conversions(sale_rows, visit_rows, days).collect()))
        assert got == sorted(expected_credit(s, visits, days) for s in sales)
    kinds = attribute_conversions(sale_rows, visit_rows.limit(0), 2).select("kind", "source", "visited_at").distinct().collect()
    assert list(map(tuple, kinds)) == [("direct", "", None)]


def test_days_with_far_fewer_events_than_usual(spark):
    rng = random.Random(2)
    day = lambda n: START.date() + dt.timedelta(n)
    counts = {("steady", n): rng.randrange(6, 12) for n in range(40)} | {("steady", 20): 2, ("steady", 30): 0}
    counts |= {("silent", n): 5 for n in range(3, 20)} | {("new", 38): 9, ("", 0): 1}
    rows = [(app, day(n)) for (app, n), c in counts.items() for _ in range(c)]
    want = []
    for app in {a for a, _ in counts}:
        first = min(n for a, n in counts if a == app)
        for n in range(first + 6, 40):
            usual = statistics.median(counts.get((app, m), 0) for m in range(n - 6, n))
            if counts.get((app, n), 0) < 0.5 * usual:
                want.append((app, day(n), counts.get((app, n), 0), usual))
    frame = spark.createDataFrame(rows, "app_id string, event_date date").repartition(5)
    assert sorted(map(tuple, collection_gaps(frame, 6, 0.5).collect())) == sorted(want)
    assert ("silent", day(20), 0, 5.0) in want and ("steady", day(30)) in {w[:2] for w in want}
    assert collection_gaps(frame.limit(0), 6, 0.5).collect() == []


def test_a_refresh_stores_only_days_that_change(spark, tmp_path):
    day = lambda n: START.date() + dt.timedelta(n)
    # track id, day, user, application, device, arrival
    rows = [(i, day(i % 4), f"u{i % 5}", "shop", f"d{i}", 10 + i) for i in range(20)]
    rows += [(50, day(1), "u", "old", "x", None)]
    rows += [(50, day(1), "u", "shop", "x", 100)]  # a later copy moves the only event of "old"
    rows += [(2, day(2), "u2", "shop", "d2", 101)]  # a mere repeat
    rows += [(60, day(9), "u", "shop", "", 102)]
    events = spark.createDataFrame(rows, "_track_id long, event_date date, distinct_id string, app_id string, device_id string, arrival_received_ms long")
    events = events.select(
        "*", F.lit("e").alias("event"), F.lit(START).alias("time"), F.date_format("event_date", "yyyyMM").cast("int").alias("event_month"),
        F.lit("m").alias("arrival_message_id"), F.lit(0).alias("arrival_event_pos"),
    )
    path = str(tmp_path / "summary")
    old = events.where("arrival_received_ms < 100 or arrival_received_ms is null")
    summaries.start_summary(app_daily_activity(latest_values(old)), path)

    columns = ["event_date", "app_id", "events", "users", "devices", "old_events", "old_users", "old_devices"]
    got = refresh_activity(events, 100, path).select(*columns).collect()
    assert sorted(map(tuple, got)) == [
        (day(1), "old", 0, 0, 0, 1, 1, 1),
        (day(1), "shop", 6, 6, 6, 5, 5, 5),
        (day(9), "shop", 1, 1, 0, 0, 0, 0),
    ]
    files = lambda: sorted(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))
    batches = {n: sum(f"event_date={day(n)}/batch" in d for d in {os.path.dirname(f) for f in files()}) for n in (0, 1, 2, 9)}
    assert batches == {0: 1, 1: 2, 2: 1, 9: 1}
    current = app_daily_activity(latest_values(events))
    assert sorted(map(tuple, summaries.read_days(spark, path, current.schema).collect())) == sorted(map(tuple, current.collect()))

    before = files()
    assert refresh_activity(events, 100, path).collect() == [] and refresh_activity(events, 999, path).collect() == []
    assert files() == before and superseded_files(spark, path) == []
