"""Page-view jobs from small made-up tables to rows worked out by hand."""

import datetime as dt
import json

import pytest

from eventloom.plans import pages

from helpers import spark_rows

UTC = dt.timezone.utc
NINE, SIX_PM = dt.datetime(2026, 3, 10, 9, tzinfo=UTC), dt.datetime(2026, 3, 10, 18, tzinfo=UTC)
DAY_10, DAY_11 = dt.date(2026, 3, 10), dt.date(2026, 3, 11)  # six in the evening is the next day in Shanghai

VIEWS = [
    (1, "shop", "https://shop.example/item/17?q=tea&sid=4", "10.1.0.1", "Fox/9", NINE),
    (2, "shop", "https://shop.example/item/18?q=tea&sid=5", "10.1.0.2", "Fox/9", SIX_PM),
    (3, "shop", "https://shop.example/item/18?sid=6", "10.1.0.2", "Fox/9", SIX_PM),
    (4, "shop", "https://shop.example/", "10.1.0.1", "robot", NINE),
    (5, "shop", "https://shop.example/", "10.9.3.4", "robot", NINE),
    (6, "shop", "https://shop.example/", "10.9.3.4", "Fox/9", NINE),
    (7, "shop", "https://shop.example/", "10.9.3.5", None, NINE),
    (8, "news", "https://news.example/a?q=tea", "2001:db8::1", "Owl", NINE),
    (9, "news", None, None, "Owl", SIX_PM),
    (10, "news", "https://news.example/a", "2001:DB8:1::1", "Owl", NINE),
    (11, "news", "https://news.example/a", "172.16.0.1", "Owl", NINE),
    (12, "news", "https://news.example/a", "172.16.9.9", "Owl", NINE),
    (13, "news", "https://news.example/a", "nowhere", "Owl", NINE),
]
SHOP = {"excludedUa": "robot\n(open", "excludedIp": "10.9.*.*\nhere", "excludedUrlParams": "sid", "searchwordKey": "q", "uriPathRules": "/:id,/[0-9]+\nalone"}
FIRST, SECOND, THIRD = (dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 3))
TABLES = {
    "page_views": (VIEWS, "view_id long, project string, url string, client_ip string, user_agent string, viewed_at timestamp"),
    "project_settings": (
        [(FIRST, json.dumps({"old": {}, "shop": {}})), (SECOND, json.dumps({"shop": SHOP, "_global": {}})), (THIRD, "{cut off")],
        "snapshot_at timestamp, content string",
    ),
    "ip_ranges": (
        [
            (4, "0A010000", "0a010001", "HK", "-", "Kowloon East"),
            (4, "0a010002", "0A0100ff", "DE", "Hesse", "Bad Homburg"),
            (4, "0a090000", "0a09ffff", "FR", "-", "Lyon"),
            (6, "20010DB8" + "0" * 24, "20010db80000" + "f" * 20, "de", "HESSE", "-"),
        ],
        "family int, start_hex string, end_hex string, country string, province string, city string",
    ),
    "region_overrides": ([("hk", "cn", "hongkong", None)], "code string, country string, province string, city string"),
    "region_names": (
        [("cn", "China"), ("cn_hongkong", "Hong Kong"), ("de", "Germany"), ("de_hesse_bad homburg", "Homburg"), ("fr", "France"), ("fr__lyon", "Lyons")],
        "key string, name string",
    ),
    "ua_rules": (
        [(1, "agent_name", "(Fox)/", "$1"), (2, "agent_name", "Owl", "Owl"), (1, "os_name", "Fox", "Woods")],
        "priority int, field string, pattern string, replacement string",
    ),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def check(df, rows):
    expected = df.sparkSession.createDataFrame(rows, df.schema)
    assert spark_rows(df) == spark_rows(expected)


def test_settings(spark, source):
    check(pages.settings_in_force(spark, source), [
        (FIRST, "old", FIRST), (FIRST, "shop", FIRST),
        (SECOND, "shop", SECOND), (SECOND, "_global", SECOND),
        (THIRD, "shop", SECOND), (THIRD, "_global", SECOND),
    ])
    check(pages.settings_rule_errors(spark, source), [
        (THIRD, None, None, None, "bad_document"),
        (SECOND, "shop", "excludedUa", "(open", "bad_regex"),
        (SECOND, "shop", "excludedIp", "here", "bad_address"),
        (SECOND, "shop", "uriPathRules", "alone", "no_comma"),
    ])


def test_exclusions(spark, source):
    check(pages.excluded_traffic_report(spark, source), [("shop", "agent", 1, 1), ("shop", "both", 1, 1), ("shop", "address", 2, 2)])
    ids = lambda df: sorted(r.view_id for r in df.collect())
    assert ids(pages.exclude_agent_traffic(spark, source)) == [1, 2, 3, 6, 7, 8, 9, 10, 11, 12, 13]
    assert ids(pages.exclude_address_traffic(spark, source)) == [1, 2, 3, 4, 8, 9, 10, 11, 12, 13]


def test_page_reports(spark, source):
    paths = [("shop", "/item/:id", 3, 2), ("_global", "/a", 5, 5), ("_global", "/", 1, 0)]
    check(pages.page_path_view_counts(spark, source), paths)
    check(pages.approx_page_path_addresses(spark, source), [(*p[:3], float(p[3])) for p in paths])
    check(pages.page_key_view_counts(spark, source), [
        ("shop", "https://shop.example/item/:idq=tea", 2, NINE, SIX_PM),
        ("shop", "https://shop.example/item/:id", 1, SIX_PM, SIX_PM),
        ("_global", "https://news.example/a?q=tea", 1, NINE, NINE),
        ("_global", "https://news.example/a", 4, NINE, NINE),
        ("_global", None, 1, SIX_PM, SIX_PM),
    ])
    # only the shop names a search parameter
    check(pages.search_term_daily_counts(spark, source), [("shop", DAY_10, "tea", 1, 1), ("shop", DAY_11, "tea", 1, 1)])
    check(pages.top_search_terms(spark, source), [("shop", 1, "tea", 2)])


def test_regions(spark, source):
    by_address = {
        "10.1.0.1": [("HK", "-", "Kowloon East"), ("cn", "hongkong", "kowloon east"), ("China", "Hong Kong", "kowloon east")],
        "10.1.0.2": [("DE", "Hesse", "Bad Homburg"), ("de", "hesse", "bad homburg"), ("Germany", "hesse", "Homburg")],
        # without a province the city keeps its name
        "10.9.3.4": [("FR", "-", "Lyon"), ("fr", "", "lyon"), ("France", "", "lyon")],
        "10.9.3.5": [("FR", "-", "Lyon"), ("fr", "", "lyon"), ("France", "", "lyon")],
        "2001:db8::1": [("de", "HESSE", "-"), ("de", "hesse", ""), ("Germany", "hesse", "")],
    }
    region = lambda v, step: by_address.get(v[3], [("", "", "")] * 3)[step]
    check(pages.geolocate_addresses(spark, source), [(v[0], v[3], *region(v, 0)) for v in VIEWS])
    check(pages.normalize_regions(spark, source), [(v[0], *region(v, 1)) for v in VIEWS])
    check(pages.translate_regions(spark, source), [(v[0], *region(v, 2)) for v in VIEWS])
    check(pages.region_view_counts(spark, source), [
        ("China", "Hong Kong", "kowloon east", 2, 1), ("Germany", "hesse", "Homburg", 2, 1),
        ("France", "", "lyon", 3, 2), ("Germany", "hesse", "", 1, 1), ("", "", "", 5, 4),
    ])
    check(pages.geolocation_misses(spark, source), [(4, "172.16", 2, 2), (6, "2001:db8", 1, 1), (None, None, 2, 1)])


def test_agents(spark, source):
    check(pages.user_agent_family_counts(spark, source), [
        ("Fox", "Woods", None, 4, 3), ("Owl", None, None, 6, 5), (None, None, None, 3, 3),
    ])
