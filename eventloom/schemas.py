"""Declared schemas of the inputs and of the event table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Options for every JSON read of SDK payloads: field names without quotes are
# accepted, single-quoted strings are not.
JSON_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "false"}

TOPIC_MESSAGES = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("value", StringType()),
    ]
)

UPLOAD_REQUESTS = StructType(
    [
        StructField("request_id", StringType()),
        StructField("received_at", TimestampType()),
        StructField("method", StringType()),
        StructField("query_string", StringType()),
        StructField("content_type", StringType()),
        StructField("body", StringType()),
        StructField("remote_addr", StringType()),
        StructField("x_forwarded_for", StringType()),
        StructField("proxy_client_ip", StringType()),
        StructField("wl_proxy_client_ip", StringType()),
        StructField("user_agent", StringType()),
    ]
)

ARCHIVE_LINES = StructType(
    [StructField("line", StringType()), StructField("day", StringType())]
)

PAGE_VIEWS = StructType(
    [
        StructField("view_id", LongType()),
        StructField("project", StringType()),
        StructField("url", StringType()),
        StructField("client_ip", StringType()),
        StructField("user_agent", StringType()),
        StructField("viewed_at", TimestampType()),
    ]
)

PROJECT_SETTINGS = StructType(
    [StructField("snapshot_at", TimestampType()), StructField("content", StringType())]
)

# The event table: typed event columns in storage order.
EVENT_FIELDS = [
    ("_track_id", LongType()),
    ("time", TimestampType()),
    ("event_date", DateType()),
    ("type", StringType()),
    ("distinct_id", StringType()),
    ("anonymous_id", StringType()),
    ("event", StringType()),
    ("_flush_time", TimestampType()),
    ("identity_anonymous_id", StringType()),
    ("identity_android_id", StringType()),
    ("lib_method", StringType()),
    ("lib", StringType()),
    ("lib_version", StringType()),
    ("app_version", StringType()),
    ("lib_detail", StringType()),
    ("town_name", StringType()),
    ("town_action", StringType()),
    ("is_first_day", BooleanType()),
    ("os", StringType()),
    ("os_version", StringType()),
    ("manufacturer", StringType()),
    ("model", StringType()),
    ("brand", StringType()),
    ("screen_width", IntegerType()),
    ("screen_height", IntegerType()),
    ("timezone_offset", IntegerType()),
    ("app_id", StringType()),
    ("app_name", StringType()),
    ("wifi", BooleanType()),
    ("network_type", StringType()),
    ("lib_plugin_version", ArrayType(StringType())),
    ("device_id", StringType()),
    ("raw_identities", StringType()),
    ("raw_lib", StringType()),
    ("raw_properties", StringType()),
    ("raw_event_params", StringType()),
    ("event_month", IntegerType()),
]

# Which message brought a stored row, and where in the payload it sat.
ARRIVAL_FIELDS = [
    ("arrival_received_ms", LongType()),
    ("arrival_message_id", StringType()),
    ("arrival_event_pos", IntegerType()),
]

EVENT_TABLE = StructType(
    [StructField(n, t) for n, t in EVENT_FIELDS + ARRIVAL_FIELDS]
)
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
EVENT_TABLE_COLUMNS = EVENT_COLUMNS + [n for n, _ in ARRIVAL_FIELDS]

# The key under which the table keeps one row per event.
DEDUP_KEY = ["_track_id", "event_date", "event", "distinct_id", "time"]
# Arrival order: the greatest wins.
ARRIVAL_ORDER = ["arrival_received_ms", "arrival_message_id", "arrival_event_pos"]

# Columns sent to an external database: all event columns but event_date
# (derived there from time) and event_month.
EXPORT_COLUMNS = [n for n in EVENT_COLUMNS if n not in ("event_date", "event_month")]

DEFAULT_TZ = "Asia/Shanghai"
DEFAULT_PARAM_KEYS = ("town_name", "town_action")
