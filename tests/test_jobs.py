"""Jobs that store what they make, and lookups as of a time, on made-up rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventloom.operators.enrich import geolocate
from eventloom.operators.settings import load_settings, rule_errors
from eventloom.plans import pages, topic
from eventloom.sources import event_table
from helpers import spark_rows, tables

DAY = dt.datetime(2026, 3, 10, 12)
RANGE = "family int, start_hex string, end_hex string, country string, province string, city string"


def test_one_region_per_row_whatever_the_ranges(spark):
    ranges = [
        (4, "0A000000", "0AFFFFFF", "A", "wide", ""),
        (4, "0a000000", "0a0000ff", "B", "narrow", ""),
        (4, "0a000080", "0a0001ff", "C", "later", ""),
        (4, "0a000080", "0a0000ff", "D", "later and shorter", ""),
        (6, "2001" + "0" * 28, "2001" + "f" * 28, "E", "", ""),
        (6, "20010db8" + "0" * 24, "20010db8" + "f" * 24, "F", "", ""),
    ]
    want = {"10.1.0.0": "A", "10.0.0.1": "B", "10.0.1.5": "C", "10.0.0.200": "D", "2001::1": "E", "2001:db8::1": "F", "2001:0DB8:0::1": "F", "11.0.0.0": "", "x": "", None: ""}
    rows = spark.createDataFrame([(ip, i) for i in range(3) for ip in want], "client_ip string, n int")
    got = geolocate(rows, spark.createDataFrame(ranges, RANGE)).collect()
    assert len(got) == 3 * len(want)
    assert {r.client_ip: r.country for r in got} == want
    assert all(r.geo_hit == bool(r.country) for r in got)


def test_a_replacement_without_its_group_is_reported_and_left_out(spark):
    rules = ["/$3,/([a-z])/([0-9])", "${no},x", "end\\,x", "$,x", "/$2,[(]((a))", "\\$7,x", "${n}$1,(?<n>y)", "$1,(?:a)(?=b)\\(", "bad,("]
    content = json.dumps({"_global": {"uriPathRules": "\n".join(rules)}})
    snapshots = spark.createDataFrame([(DAY, content)], "snapshot_at timestamp, content string")
    kept = load_settings(snapshots).first()
    assert kept.path_rule_replacements == ["$", "/$2", "\\$7", "${n}$1"]
    errors = {r.rule: r.reason for r in rule_errors(snapshots).collect()}
    assert errors == {rules[0]: "bad_replacement", rules[1]: "bad_replacement", rules[2]: "bad_replacement", rules[7]: "bad_replacement", rules[8]: "bad_regex"}


def test_views_take_the_settings_of_their_time(spark, tmp_path):
    hours = lambda n: DAY + dt.timedelta(hours=n)
    shop = lambda name, **more: json.dumps({"shop": {"uriPathRules": f"/{name},/a", "searchwordKey": "q", **more}, "_global": {"uriPathRules": f"/other-{name},/a"}})
    snapshots = [
        (hours(0), shop("one")),
        (hours(2), "{broken"),
        (hours(3), ""),
        (hours(30), shop("two", excludedIp="10.0.0.1", excludedUa="[Bb]ot")),
        (hours(31), json.dumps({"shop": {}})),
        (hours(200), shop("last")),
    ]
    at = [-1, 0, 1, 2, 29.99, 30, 30.5, 31, 199, 200, 9999]
    views = [(i, p, "http://x/a?q=term", ip, ua, hours(h)) for i, (h, p, ip, ua) in enumerate(
        (h, p, ip, ua) for h in at for p in ("shop", "unknown", None) for ip, ua in (("10.0.0.1", "x"), ("10.0.0.2", "Robot"), ("10.0.0.2", None)))]
    spark.createDataFrame(snapshots, "snapshot_at timestamp, content string").write.parquet(str(tmp_path / "project_settings.parquet"))
    schema = "view_id long, project string, url string, client_ip string, user_agent string, viewed_at timestamp"
    spark.createDataFrame(views, schema).write.parquet(str(tmp_path / "page_views.parquet"))

    want = {}
    for view_id, project, _, ip, ua, time in views:
        usable = [(t, json.loads(c)) for t, c in snapshots if c not in ("", "{broken") and t <= time]
        snapshot, doc = usable[-1] if usable else (None, {})
        entry = project if project in doc else "_global" if "_global" in doc else None
        rules = doc.get(entry, {})
        if "excludedIp" in rules and (ip == "10.0.0.1" or ua == "Robot"):
            continue
        path = rules.get("uriPathRules", "/a,/a").split(",")[0]
        want[view_id] = (snapshot, entry, path, "term" if "searchwordKey" in rules else "")
    got = pages.reprocess_page_views(spark, str(tmp_path)).collect()
    assert {r.view_id: (r.snapshot_at, r.settings_project, r.page_path, r.search_term) for r in got} == want
    assert len(got) == len(want) < len(views)


def test_loads_store_events_rejects_and_counts(spark, tmp_path):
    source = spark.read.parquet(os.path.join(tables("sf0.001"), "topic_messages.parquet"))
    topic.load_messages(source, str(tmp_path))
    staged = topic.stage_messages(source)
    stored = event_table.read_events(spark, str(tmp_path / "events"))
    assert spark_rows(stored) == spark_rows(topic.loaded_events(staged).select(*stored.columns))
    found = spark.read.parquet(str(tmp_path / "rejects")).drop("batch")
    assert spark_rows(found) == spark_rows(topic.rejects(staged))
    counts = {(r.stage, r.reason): r["count"] for r in spark.read.parquet(str(tmp_path / "counters")).collect()}
    assert counts["consumed", ""] == source.count() and counts["written", ""] == stored.count()
    assert sum(n for (stage, _), n in counts.items() if stage not in ("consumed", "written")) == found.count()


def test_address_cache_keeps_entries_and_adds_hits(spark):
    source = tables("sf0.001")
    known = {r.client_ip: tuple(r)[1:] for r in spark.read.parquet(f"{source}/ip_regions.parquet").select("client_ip", "country", "province", "city").collect()}
    viewed = {r.client_ip for r in pages.geolocate_addresses(spark, source).where(F.col("country") != "").collect()}
    got = {r.client_ip: tuple(r)[1:] for r in pages.refresh_ip_region_cache(spark, source).collect()}
    assert set(got) == set(known) | viewed
    assert all(got[ip] == region for ip, region in known.items())
