"""Event objects to typed event-table rows.

flatten -> promote parameters -> validate -> conform.  All steps are column
expressions over one JSON read per object, so they fuse into the scan's
whole-stage pipeline and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from ..functions.jsonvalues import as_bool, as_int, as_long, as_text, as_text_array, blank, is_string
from ..functions.times import MAX_EVENT_MS, local_date_of_millis, millis_to_timestamp, month_number
from ..schemas import DEFAULT_PARAM_KEYS, DEFAULT_TZ, EVENT_COLUMNS, JSON_OPTIONS

_TOP_SCALARS = ["_track_id", "time", "_flush_time", "type", "distinct_id", "anonymous_id", "event"]
_IDENTITY = ["identity_anonymous_id", "identity_android_id"]
_LIB = ["lib_method", "lib", "lib_version", "app_version", "lib_detail"]
# Device and app properties, with the coercion each column gets.
_PROPERTIES = [
    ("is_first_day", as_bool),
    ("os", as_text),
    ("os_version", as_text),
    ("manufacturer", as_text),
    ("model", as_text),
    ("brand", as_text),
    ("screen_width", as_int),
    ("screen_height", as_int),
    ("timezone_offset", as_int),
    ("app_id", as_text),
    ("app_name", as_text),
    ("wifi", as_bool),
    ("network_type", as_text),
    ("lib_plugin_version", as_text_array),
    ("device_id", as_text),
]

_EVENT_SCHEMA = StructType(
    [StructField(n, VariantType()) for n in _TOP_SCALARS]
    + [StructField(n, StringType()) for n in ("identities", "lib", "properties")]
)
_IDENTITY_SCHEMA = StructType([StructField("$" + n, VariantType()) for n in _IDENTITY])
_LIB_SCHEMA = StructType([StructField("$" + n, VariantType()) for n in _LIB])
_PROPERTIES_SCHEMA = StructType(
    [StructField("event_params", VariantType())]
    + [StructField("$" + n, VariantType()) for n, _ in _PROPERTIES]
)

FLAT_COLUMNS = (
    ["_track_id", "time", "_flush_time", "type", "distinct_id", "anonymous_id", "event"]
    + _IDENTITY
    + _LIB
    + [n for n, _ in _PROPERTIES]
    + ["raw_identities", "raw_lib", "raw_properties", "raw_event_params"]
)


def flatten_events(events: DataFrame, event_json: str = "event_json") -> DataFrame:
    """Replace the event JSON column by the typed columns, keeping the others.

    Three projections: read the object, read its identities, SDK and
    properties objects, then coerce.  Each JSON text is parsed once.
    """
    keep = [c for c in events.columns if c != event_json]
    top = events.select(*keep, F.from_json(F.col(event_json), _EVENT_SCHEMA, JSON_OPTIONS).alias("_ev"))
    ev = F.col("_ev")
    nested = top.select(
        *keep,
        *[ev[n].alias("_v" + n) for n in _TOP_SCALARS],
        ev["identities"].alias("raw_identities"),
        ev["lib"].alias("raw_lib"),
        ev["properties"].alias("raw_properties"),
        F.from_json(ev["identities"], _IDENTITY_SCHEMA, JSON_OPTIONS).alias("_ids"),
        F.from_json(ev["lib"], _LIB_SCHEMA, JSON_OPTIONS).alias("_lib"),
        F.from_json(ev["properties"], _PROPERTIES_SCHEMA, JSON_OPTIONS).alias("_props"),
    )
    params = F.col("_props")["event_params"]
    fields = [
        as_long("`_v_track_id`").alias("_track_id"),
        as_long("`_vtime`").alias("time"),
        as_long("`_v_flush_time`").alias("_flush_time"),
    ]
    fields += [as_text(f"`_v{n}`").alias(n) for n in ("type", "distinct_id", "anonymous_id", "event")]
    fields += [as_text(f"`_ids`.`${n}`").alias(n) for n in _IDENTITY]
    fields += [as_text(f"`_lib`.`${n}`").alias(n) for n in _LIB]
    fields += [fn(f"`_props`.`${n}`").alias(n) for n, fn in _PROPERTIES]
    fields += [
        F.col("raw_identities"),
        F.col("raw_lib"),
        F.col("raw_properties"),
        F.when(is_string(params), F.try_variant_get(params, "$", "string"))
        .otherwise(F.lit(""))
        .alias("raw_event_params"),
    ]
    return nested.select(*keep, *fields)


def promoted_params(raw_event_params: Column, keys: Sequence[str]) -> list[Column]:
    """For each key, the string_value of the last matching parameter, else null.

    Parameters are a JSON array of {key, value: {string_value}}.  Elements of
    other shapes, non-string values and unreadable text promote nothing.
    """
    items = F.from_json(raw_event_params, "array<variant>")
    out = []
    for k in keys:
        hits = F.filter(
            items,
            lambda e: is_string(F.variant_get(e, "$.key", "variant"))
            & (F.try_variant_get(e, "$.key", "string") == F.lit(k))
            & is_string(F.variant_get(e, "$.value.string_value", "variant")),
        )
        last = F.try_element_at(hits, F.lit(-1))
        out.append(F.try_variant_get(last, "$.value.string_value", "string").alias(k))
    return out


def promote_event_params(
    events: DataFrame, keys: Sequence[str] = DEFAULT_PARAM_KEYS
) -> DataFrame:
    """Add one column per chosen parameter key (replacing any of that name)."""
    keep = [c for c in events.columns if c not in keys]
    return events.select(*keep, *promoted_params(F.col("raw_event_params"), keys))


def event_reject_reason(distinct_id: Column, event: Column, time: Column) -> Column:
    """First failing validity check, or null for a valid event."""
    return (
        F.when(blank(distinct_id), F.lit("blank_distinct_id"))
        .when(blank(event), F.lit("blank_event"))
        .when(time.isNull() | (time <= 0) | (time > MAX_EVENT_MS), F.lit("bad_time"))
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Add reject_reason: blank_distinct_id, blank_event or bad_time."""
    return events.withColumn(
        "reject_reason", event_reject_reason(F.col("distinct_id"), F.col("event"), F.col("time"))
    )


def conform_events(events: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Fill defaults, convert epoch milliseconds and derive event_date and event_month.

    Input has the flattened and promoted columns; other columns pass through
    in front.  Output event columns follow the event-table order.
    """
    types = dict(events.dtypes)
    filled = {}
    for name in EVENT_COLUMNS:
        if name in ("time", "_flush_time", "event_date", "event_month"):
            continue
        c = F.col(name)
        t = types.get(name)
        if t is None:
            c = F.lit(None).cast("string")
            t = "string"
        if t == "string":
            filled[name] = F.coalesce(c, F.lit(""))
        elif t in ("bigint", "int"):
            filled[name] = F.coalesce(c, F.lit(0).cast(t))
        elif t == "boolean":
            filled[name] = F.coalesce(c, F.lit(False))
        else:
            filled[name] = F.coalesce(c, F.array().cast("array<string>"))
    time_ms = F.col("time")
    event_date = local_date_of_millis(time_ms, tz)
    filled["time"] = millis_to_timestamp(time_ms)
    filled["_flush_time"] = millis_to_timestamp(F.coalesce(F.col("_flush_time"), F.lit(0).cast("bigint")))
    filled["event_date"] = event_date
    filled["event_month"] = month_number(event_date)
    passthrough = [c for c in events.columns if c not in filled and c not in EVENT_COLUMNS]
    return events.select(*passthrough, *[filled[n].alias(n) for n in EVENT_COLUMNS])
