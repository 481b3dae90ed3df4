"""Loading the relay topic into the event table, with its rejects and counters.

``stage_messages`` is the whole load as one narrow plan: every topic message
becomes either event rows or reject rows (stage and reason), in one pass with
no shuffle.  Loads, quarantine and counters are views of that staged frame.
"""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..catalog import spread
from ..functions.jsonvalues import blank
from ..functions.times import local_date_of_millis
from ..operators import envelopes, events, payloads, people
from ..schemas import DEFAULT_PARAM_KEYS, DEFAULT_TZ, EVENT_COLUMNS
from ..sources import event_table

REJECT_COLUMNS = ["message_id", "event_pos", "stage", "reason", "value"]


def stage_payloads(
    rows: DataFrame,
    keys: Sequence[str] = DEFAULT_PARAM_KEYS,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Payload rows to event rows and reject rows.

    ``rows`` has message_id, value, received_ms, client_ip, payload, and
    stage/reason set where the row was already rejected upstream.  Output:
    message_id, value, received_ms, client_ip, event_pos, stage, reason, then
    the event-table columns; stage is null for loaded events.
    """
    read = rows.select(
        "message_id",
        "value",
        "received_ms",
        "client_ip",
        F.col("stage").alias("_stage"),
        F.col("reason").alias("_reason"),
        payloads.read_payload(F.col("payload")).alias("_read"),
    )
    early = F.array(
        F.struct(
            F.lit(None).cast("int").alias("event_pos"),
            F.lit(None).cast("string").alias("event_json"),
            F.col("_stage").alias("stage"),
            F.col("_reason").alias("reason"),
        )
    )
    elements = F.when(F.col("_stage").isNotNull(), early).otherwise(payloads.payload_elements(F.col("_read")))
    exploded = read.select("message_id", "value", "received_ms", "client_ip", F.inline(elements))
    flat = events.flatten_events(exploded)
    promoted = events.promote_event_params(flat, keys)
    invalid = events.event_reject_reason(F.col("distinct_id"), F.col("event"), F.col("time"))
    checked = promoted.select(
        *[c for c in promoted.columns if c not in ("stage", "reason")],
        F.coalesce(F.col("stage"), F.when(invalid.isNotNull(), F.lit("event"))).alias("stage"),
        F.coalesce(F.col("reason"), invalid).alias("reason"),
    )
    return barrier(events.conform_events(checked, tz))


def stage_messages(
    messages: DataFrame,
    keys: Sequence[str] = DEFAULT_PARAM_KEYS,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Every topic message as event rows and reject rows (see stage_payloads)."""
    env = envelopes.split_envelopes(spread(messages), ["value"])
    rows = env.select(
        "message_id",
        "value",
        "received_ms",
        "client_ip",
        "payload",
        F.when(F.col("reject_reason").isNotNull(), F.lit("envelope")).alias("stage"),
        F.col("reject_reason").alias("reason"),
    )
    return stage_payloads(rows, keys, tz)


def barrier(df: DataFrame) -> DataFrame:
    """Materialise computed columns before later filters.

    Catalyst pushes a filter below the projection that computes its column,
    inlining the expression; on a parsed-JSON column that repeats the parse.
    A generator over plain column references is not crossed by filters and
    costs one struct per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def loaded_events(staged: DataFrame) -> DataFrame:
    """Event-table rows of a staged load, arrival columns from the message."""
    return staged.where(F.col("stage").isNull()).select(
        *EVENT_COLUMNS,
        F.col("received_ms").alias("arrival_received_ms"),
        F.col("message_id").alias("arrival_message_id"),
        F.col("event_pos").alias("arrival_event_pos"),
    )


def rejects(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("stage").isNotNull()).select(*REJECT_COLUMNS)


def counters(messages: DataFrame, staged: DataFrame) -> DataFrame:
    """Messages consumed, events written and rejects by stage and reason."""
    consumed = messages.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("consumed").alias("stage"), F.lit("").alias("reason"), "count"
    )
    by_outcome = (
        staged.select(
            F.coalesce(F.col("stage"), F.lit("written")).alias("stage"),
            F.coalesce(F.col("reason"), F.lit("")).alias("reason"),
        )
        .groupBy("stage", "reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return consumed.unionByName(by_outcome).where(F.col("count") > 0)


def daily_users(rows: DataFrame) -> DataFrame:
    """Events and distinct users per event_date and event."""
    return rows.groupBy("event_date", "event").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("distinct_id").alias("users"),
    )


# ----------------------------------------------------------------- queries


def _messages(spark: SparkSession, tables: str) -> DataFrame:
    return spread(catalog.table(spark, tables, "topic_messages"))


def parse_envelopes(spark: SparkSession, tables: str) -> DataFrame:
    """Topic messages split into header fields and payload."""
    return envelopes.parse_envelopes(_messages(spark, tables))


def explode_payload_events(spark: SparkSession, tables: str) -> DataFrame:
    """One row per event object of every accepted envelope."""
    return payloads.explode_payload_events(envelopes.parse_envelopes(_messages(spark, tables)))


def _flat(spark: SparkSession, tables: str) -> DataFrame:
    exploded = payloads.explode_payload_events(envelopes.parse_envelopes(_messages(spark, tables)))
    return events.flatten_events(exploded)


def flatten_events(spark: SparkSession, tables: str) -> DataFrame:
    """Typed event columns of every event object in the topic."""
    return _flat(spark, tables).drop("received_ms", "client_ip")


def promote_event_params(spark: SparkSession, tables: str) -> DataFrame:
    """town_name and town_action parameters of every event object."""
    flat = _flat(spark, tables)
    return events.promote_event_params(flat).select("message_id", "event_pos", *DEFAULT_PARAM_KEYS)


def validate_events(spark: SparkSession, tables: str) -> DataFrame:
    """Validity verdict of every event object."""
    return events.validate_events(_flat(spark, tables)).select(
        "message_id", "event_pos", "reject_reason"
    )


def conform_events(spark: SparkSession, tables: str) -> DataFrame:
    """Valid events with defaults filled and dates derived."""
    checked = events.validate_events(events.promote_event_params(_flat(spark, tables)))
    valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason", "received_ms", "client_ip")
    return events.conform_events(valid)


def ingest_topic_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Loads the whole topic into an event table; returns its rows, which aren't deduplicated."""
    root = catalog.work_dir(spark, "topic-load")
    load_messages(catalog.table(spark, tables, "topic_messages"), root)
    return event_table.read_events(spark, f"{root}/events")


def load_messages(messages: DataFrame, root: str) -> None:
    """Append valid events to ``root``/events, rejects to ``root``/rejects and counts to ``root``/counters.

    Messages are parsed once for all three.
    """
    staged = stage_messages(messages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        event_table.write_events(loaded_events(staged), f"{root}/events")
        event_table.write_keyed(rejects(staged), f"{root}/rejects", 0)
        event_table.write_keyed(counters(messages, staged), f"{root}/counters", 0)
    finally:
        staged.unpersist()


def message_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Puts every rejected message, element or event into quarantine with stage and reason; returns them."""
    path = catalog.work_dir(spark, "rejects")
    found = rejects(stage_messages(catalog.table(spark, tables, "topic_messages")))
    event_table.write_keyed(found, path, 0)
    return spark.read.schema(found.schema).parquet(path).select(*REJECT_COLUMNS)


def ingest_counters(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of one load: consumed, written, and rejects by stage and reason."""
    messages = catalog.table(spark, tables, "topic_messages")
    return counters(messages, stage_messages(messages))


def daily_event_users(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicated events and distinct users per local day and event name."""
    from ..operators.table import latest_values

    return daily_users(latest_values(loaded_events(stage_messages(catalog.table(spark, tables, "topic_messages")))))


def stale_cause(max_delay_ms: int = 60000):
    both = F.col("time").isNotNull() & F.col("_flush_time").isNotNull()
    return (
        F.when(blank(F.col("anonymous_id")) & blank(F.col("distinct_id")), F.lit("no_identity"))
        .when(both & ((F.col("time") <= 0) | (F.col("_flush_time") <= 0)), F.lit("bad_time"))
        .when(both & ((F.col("_flush_time") - F.col("time")) > max_delay_ms), F.lit("late"))
    )


def drop_stale(flat: DataFrame, max_delay_ms: int = 60000) -> DataFrame:
    """Keep events that are neither late, impossible in time, nor anonymous.

    Run before defaults are filled: an absent time must pass, not read as 0.
    """
    both = F.col("time").isNotNull() & F.col("_flush_time").isNotNull()
    return flat.where(stale_cause(max_delay_ms).isNull()).withColumn(
        "delay_ms", F.when(both, F.col("_flush_time") - F.col("time"))
    )


def drop_stale_events(spark: SparkSession, tables: str) -> DataFrame:
    """Event objects the staleness filter keeps, with their delivery delay."""
    return drop_stale(_flat(spark, tables)).select("message_id", "event_pos", "delay_ms")


def stale_event_report(spark: SparkSession, tables: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Events the staleness filter would drop, per arrival day and cause."""
    flat = _flat(spark, tables)
    return (
        flat.select(
            local_date_of_millis(F.col("received_ms"), tz).alias("day"),
            stale_cause().alias("cause"),
        )
        .where(F.col("cause").isNotNull())
        .groupBy("day", "cause")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def build_user_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Current properties of every user, from the topic's profile updates, which loading rejects."""
    messages = _messages(spark, tables)
    # An update names its type; messages that can't hold the word are left out before their JSON is read.
    likely = messages.where(F.col("value").contains("profile_set") | F.col("value").contains("\\u"))
    accepted = envelopes.split_envelopes(likely, ["kafka_timestamp"]).where("reject_reason is null")
    exploded = payloads.explode_payloads(accepted.select("message_id", "kafka_timestamp", "payload"))
    return people.user_profiles(events.flatten_events(exploded.where("reason is null").drop("stage", "reason")))


# ------------------------------------------------ reference SQL (DuckDB)

ENVELOPE_FIELDS_SQL = r"""
SELECT topic || '-' || kafka_partition || '-' || kafka_offset AS message_id,
  CASE WHEN ok AND regexp_matches(m.a, '^[+-]?[0-9]+$') THEN TRY_CAST(m.a AS BIGINT) END AS received_ms,
  CASE WHEN ok THEN m.b END AS crc,
  CASE WHEN ok THEN m.c END AS gzip,
  CASE WHEN ok THEN m.d END AS client_ip,
  CASE WHEN ok THEN m.e END AS payload,
  CASE WHEN ok THEN NULL ELSE 'short_envelope' END AS reject_reason
FROM (SELECT *, regexp_extract(value, '^([^,]*),([^,]*),([^,]*),([^,]*),(.*)$', ['a','b','c','d','e'], 's') AS m,
             coalesce(regexp_matches(value, '^[^,]*,[^,]*,[^,]*,[^,]*,', 's'), false) AS ok
      FROM topic_messages)
"""
