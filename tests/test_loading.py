"""Topic-message loading rules, on small made-up messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from eventloom.operators import envelopes, events
from eventloom.operators.table import deduplicate, expire
from eventloom.plans.topic import counters, drop_stale, loaded_events, rejects, stage_messages
from eventloom.schemas import DEDUP_KEY, TOPIC_MESSAGES


def _messages(spark, values):
    ts = dt.datetime(2024, 2, 1)
    rows = [("t", 0, i, ts, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def _event(**kw):
    base = {"_track_id": 41, "time": 1706716800000, "_flush_time": 1706716802000, "type": "track",
            "event": "view", "distinct_id": "u7", "anonymous_id": "a7"}
    base.update(kw)
    return {k: v for k, v in base.items() if v is not ...}


def _env(payload, ms=1706716803000):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return f"{ms},,0,192.0.2.4,{text}"


def test_envelope_split_keeps_payload_commas_and_rejects_short(spark):
    df = envelopes.parse_envelopes(_messages(spark, ['1,,0,192.0.2.4,{"a":1,"b":2}', "1,2,3", None, "x,c,1,,[]"]))
    got = {r.message_id: r for r in df.collect()}
    assert got["t-0-0"].payload == '{"a":1,"b":2}' and got["t-0-0"].received_ms == 1
    assert got["t-0-0"].client_ip == "192.0.2.4" and got["t-0-0"].crc == ""
    assert got["t-0-1"].reject_reason == "short_envelope" and got["t-0-1"].payload is None
    assert got["t-0-2"].reject_reason == "short_envelope"
    assert got["t-0-3"].received_ms is None and got["t-0-3"].reject_reason is None


def test_array_elements_lone_objects_and_bad_json(spark):
    values = [
        _env([_event(), _event(_track_id=42), 2]),
        _env(_event()),
        _env('[{"_track_id":1'),  # truncated
        _env("[]"),
        _env('["{\\"event\\":\\"x\\"}", ' + json.dumps(_event()) + "]"),  # a string holding object text
        _env('{_track_id: 5, time: 1706716800000, event: "v", distinct_id: "u"}'),  # unquoted names
    ]
    staged = stage_messages(_messages(spark, values))
    loaded = {(r.arrival_message_id, r.arrival_event_pos) for r in loaded_events(staged).collect()}
    assert loaded == {("t-0-0", 0), ("t-0-0", 1), ("t-0-1", 0), ("t-0-4", 1), ("t-0-5", 0)}
    rej = {(r.message_id, r.event_pos, r.stage, r.reason) for r in rejects(staged).collect()}
    assert rej == {
        ("t-0-0", 2, "event", "not_object"),
        ("t-0-2", None, "payload", "bad_json"),
        ("t-0-4", 0, "event", "not_object"),
    }


def test_lenient_coercion(spark):
    ev = _event(
        properties={"$screen_width": "12.7", "$screen_height": 2400.9, "$wifi": "yes", "$is_first_day": 1,
                    "$lib_plugin_version": "p:1", "$timezone_offset": "-480", "$os": 5, "$model": {"a": 1}},
        identities={"$identity_anonymous_id": True, "k": 1},
        lib={"$lib": ["x"], "$app_version": None},
    )
    staged = stage_messages(_messages(spark, [_env(ev)]))
    r = loaded_events(staged).collect()[0]
    assert r.screen_width == 12 and r.screen_height == 2400 and r.timezone_offset == -480
    assert r.wifi is False and r.is_first_day is True
    assert r.lib_plugin_version == []  # a string is not an array; default []
    assert r.os == "5" and r.model == "" and r.lib == "" and r.app_version == ""
    assert r.identity_anonymous_id == "true"
    assert json.loads(r.raw_identities) == {"$identity_anonymous_id": True, "k": 1}
    assert list(json.loads(r.raw_properties)) == list(ev["properties"])  # key order kept


def test_boolean_and_integer_rules(spark):
    cases = [(True, 1), ("true", 1), (2, 1), (0, 0), ("1", 0), (1.5, 0), (None, None)]
    values = [_env(_event(_track_id=i, properties={"$wifi": v})) for i, (v, _) in enumerate(cases)]
    got = {r._track_id: r.wifi for r in loaded_events(stage_messages(_messages(spark, values))).collect()}
    assert [got[i] for i in range(len(cases))] == [True, True, True, False, False, False, False]


def test_event_params_last_string_value_wins(spark):
    params = [
        {"key": "town_name", "value": {"string_value": "a"}},
        {"key": "town_name", "value": {"string_value": "b"}},
        {"key": "town_name", "value": {"string_value": None}},
        {"key": "town_action", "value": {"string_value": 7}},
        "junk",
    ]
    values = [
        _env(_event(properties={"event_params": json.dumps(params)})),
        _env(_event(_track_id=2, properties={"event_params": "[not json"})),
        _env(_event(_track_id=3, properties={"event_params": params})),  # a real array
    ]
    rows = {r._track_id: r for r in loaded_events(stage_messages(_messages(spark, values))).collect()}
    assert rows[41].town_name == "b" and rows[41].town_action == ""
    assert rows[2].town_name == "" and rows[2].raw_event_params == "[not json"
    assert rows[3].town_name == "" and rows[3].raw_event_params == ""


def test_validity_reasons_in_order(spark):
    values = [
        _env(_event(distinct_id="\t")),
        _env(_event(event=...)),
        _env(_event(time=0)),
        _env(_event(distinct_id=None)),
        _env(_event(distinct_id=" ", event="")),
        _env(_event(time="soon")),
        _env(_event(distinct_id="　")),
    ]
    reasons = sorted((r.message_id, r.reason) for r in rejects(stage_messages(_messages(spark, values))).collect())
    assert [x[1] for x in reasons] == [
        "blank_distinct_id", "blank_event", "bad_time", "blank_distinct_id",
        "blank_distinct_id", "bad_time", "blank_distinct_id",
    ]


def test_conform_dates_and_defaults(spark):
    staged = stage_messages(_messages(spark, [_env(_event(_flush_time=...))]), tz="Asia/Shanghai")
    r = loaded_events(staged).collect()[0]
    assert r.event_date == dt.date(2024, 2, 1) and r.event_month == 202402
    assert r._flush_time == dt.datetime(1970, 1, 1)
    assert r.town_name == "" and r.screen_width == 0 and r.wifi is False


def test_results_do_not_depend_on_session_time_zone(spark):
    msgs = _messages(spark, [_env(_event(time=1706716800000 - 1))])
    before = loaded_events(stage_messages(msgs)).select("event_date").collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = loaded_events(stage_messages(msgs)).select("event_date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [(dt.date(2024, 1, 31),)]


def test_staleness_rules(spark):
    cases = {1: 60000, 2: 60001, 3: -5, 4: ..., 5: "zero"}
    values = []
    for tid, delay in cases.items():
        if delay is ...:
            values.append(_env(_event(_track_id=tid, _flush_time=...)))
        elif delay == "zero":
            values.append(_env(_event(_track_id=tid, _flush_time=0)))
        else:
            values.append(_env(_event(_track_id=tid, _flush_time=1706716800000 + delay)))
    values.append(_env(_event(_track_id=6, anonymous_id="", distinct_id=" ")))
    staged = stage_messages(_messages(spark, values))
    exploded = staged.select("message_id", "event_pos", "_track_id").where(F.col("stage").isNull() | (F.col("stage") == "event"))
    from eventloom.operators.payloads import explode_payload_events

    flat = events.flatten_events(explode_payload_events(envelopes.parse_envelopes(_messages(spark, values))))
    kept = {r._track_id: r.delay_ms for r in drop_stale(flat).collect()}
    assert kept == {1: 60000, 3: -5, 4: None}
    assert exploded.count() == 6


def test_counters_add_up(spark):
    values = [_env([_event(), 3]), "short", _env("{bad"), _env(_event(event=""))]
    msgs = _messages(spark, values)
    staged = stage_messages(msgs)
    got = {(r.stage, r.reason): r["count"] for r in counters(msgs, staged).collect()}
    assert got == {
        ("consumed", ""): 4, ("written", ""): 1, ("event", "not_object"): 1,
        ("envelope", "short_envelope"): 1, ("payload", "bad_json"): 1, ("event", "blank_event"): 1,
    }


def test_deduplicate_keeps_last_arrival_and_is_idempotent(spark):
    e1 = _event(app_version="1")
    e2 = _event(app_version="2")
    e3 = _event(time=1706716800001)
    msgs = _messages(spark, [_env(e1, ms=10), _env(e2, ms=20), _env(e3, ms=5), _env(e1, ms=10)])
    rows = loaded_events(stage_messages(msgs))
    once = deduplicate(rows)
    got = sorted((r.time.isoformat(), r.arrival_received_ms) for r in once.collect())
    assert [g[1] for g in got] == [20, 5]
    twice = deduplicate(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    assert deduplicate(rows.repartition(3)).count() == 2


def test_deduplicate_settles_equal_arrivals_alike_in_any_order(spark):
    rows = loaded_events(stage_messages(_messages(spark, [_env(_event(type=v), ms=10) for v in "132"])))
    same = rows.withColumn("arrival_message_id", F.lit(None).cast("string")).withColumn("arrival_received_ms", F.lit(None).cast("long"))
    up, down = (same.coalesce(1).sortWithinPartitions("type", ascending=a) for a in (True, False))
    for df in (up, down):
        [kept] = deduplicate(df).collect()
        assert kept.type == "3"
        assert kept.distinct_id == "u7" and kept.arrival_received_ms is None


def test_deduplicate_shuffles_each_column_once(spark):
    rows = loaded_events(stage_messages(_messages(spark, [_env(_event())])))
    aggregate = deduplicate(rows)._jdf.queryExecution().analyzed().child().child()
    winner = aggregate.schema().last().dataType().fieldNames()
    assert sorted([*DEDUP_KEY, *winner]) == sorted(rows.columns)


@pytest.mark.parametrize("as_of,kept", [(dt.date(2025, 2, 27), 1), (dt.date(2025, 2, 28), 0)])
def test_expiry_clamps_month_ends(spark, as_of, kept):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "event_date date")
    assert expire(df, as_of).count() == kept
