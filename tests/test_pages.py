"""Page-URL rules, settings parsing, address ranges and agent rules."""

import ipaddress
import random

import pytest
from pyspark.sql import functions as F

from eventloom.functions.addresses import _rule_range, parse_address
from eventloom.operators import enrich, settings as st
from eventloom.plans.pages import address_excluded, agent_excluded


def _one(spark, expr, **cols):
    names = list(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} {_ddl(cols[n])}" for n in names))
    return df.select(expr.alias("x")).collect()[0].x


def _ddl(v):
    return "array<string>" if isinstance(v, list) else "string"


def _arr(xs):
    return F.array(*[F.lit(x) for x in xs]).cast("array<string>")


def test_addresses_match_the_standard_library(spark):
    rng = random.Random(7)
    texts = ["10.1.255.255", "010.1.1.1", "256.1.1.1", "junk", "", "::", "::1", "2001:db8::1",
             "2001:DB8:0:0:0:0:0:1", "::ffff:1.2.3.4", "1::2::3", "fe80::1%eth0", "1:2:3:4:5:6:7:8:9"]
    for _ in range(200):
        n = rng.getrandbits(128)
        a = ipaddress.IPv6Address(n)
        texts += [str(a), a.exploded.upper()]
        texts.append(str(ipaddress.IPv4Address(rng.getrandbits(32))))
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", parse_address(F.col("s")).alias("a"))
    for r in df.collect():
        try:
            ip = ipaddress.ip_address(r.s) if "%" not in r.s else None
        except ValueError:
            ip = None
        if ip is None:
            assert r.a is None, r.s
        else:
            width = 8 if ip.version == 4 else 32
            assert (r.a.family, r.a.hex) == (ip.version, format(int(ip), f"0{width}x")), r.s


def test_rule_ranges():
    assert _rule_range("10.1.*.*") == {"family": 4, "start_hex": "0a010000", "end_hex": "0a01ffff"}
    assert _rule_range("192.0.2.77/30")["start_hex"] == "c000024c"
    assert _rule_range("192.0.2.77/30")["end_hex"] == "c000024f"
    assert _rule_range("2001:db8::1")["end_hex"] == "20010db8000000000000000000000001"
    for bad in ("junk", "10.*.1.*", "10.0.0.0/33", "10.0.0.0/255.0.0.0", " 10.0.0.1"):
        assert _rule_range(bad) is None


def test_settings_parse_and_fallback(spark):
    doc = (
        '{"_global": {"ExcludedUA": "bot\\n\\n(unclosed", "excludedIp": "10.1.*.*\\r\\njunk", '
        '"searchwordKey": "q,, wd", "uriPathRules": "/:id,/[0-9]+\\nno comma\\n/bad,([0-9"}, '
        '"shop": {"excludedIp": "192.0.2.77/30"}}'
    )
    import datetime as dt

    snaps = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), doc), (dt.datetime(2026, 1, 2), "{truncated")], "snapshot_at timestamp, content string"
    )
    settings = {r.project: r for r in st.load_settings(snaps).collect()}
    g = settings["_global"]
    assert g.excluded_ua == ["bot"] and g.excluded_ip == ["10.1.*.*", "junk"]
    assert g.searchword_keys == ["q", " wd"]
    assert (g.path_rule_replacements, g.path_rule_regexes) == (["/:id"], ["/[0-9]+"])
    assert settings["shop"].excluded_ua == []

    views = spark.createDataFrame(
        [(1, "shop", "10.1.0.1", "mybot/1"), (2, "other", "10.1.255.255", "MyBot/1"), (3, None, "10.2.0.0", "mybot"),
         (4, "shop", "192.0.2.79", "x"), (5, "other", "junk", None)],
        "view_id long, project string, client_ip string, user_agent string",
    ).withColumn("_addr", parse_address(F.col("client_ip")))
    attached = enrich.attach_settings(views, st.load_settings(snaps))
    got = {
        r.view_id: (r.settings_project, r.a, r.b)
        for r in attached.select("view_id", "settings_project", agent_excluded().alias("a"), address_excluded().alias("b")).collect()
    }
    assert got == {
        1: ("shop", False, False),
        2: ("_global", False, True),
        3: ("_global", True, False),
        4: ("shop", False, True),
        5: ("_global", False, False),
    }


def test_agent_rules_priority_ties_and_groups(spark):
    rules = spark.createDataFrame(
        [(20, "agent_name", "(Chrome)/([0-9]+)", "$1 v$2"), (20, "agent_name", "(Ch)rome", "$1!"),
         (10, "agent_name", "(Edg)/", "Edge"), (5, "agent_name", "([", "broken"), (90, "os_name", ".", "Unknown")],
        "priority int, field string, pattern string, replacement string",
    )
    agents = spark.createDataFrame([("Chrome/121 Safari",), ("Chrome/120 Edg/120",), ("zzz",)], "ua string")
    got = {r.ua: (r.agent_name, r.os_name) for r in enrich.classify_agents(agents, rules, "ua").collect()}
    assert got == {
        "Chrome/121 Safari": ("Ch!", "Unknown"),
        "Chrome/120 Edg/120": ("Edge", "Unknown"),
        "zzz": (None, "Unknown"),
    }
