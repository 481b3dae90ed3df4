"""Relay-topic envelopes: ``received_ms,crc,gzip,client_ip,<json payload>``.

The collector prefixes each decoded upload with its receive time, checksum,
gzip flag and client address; the loader splits the header off again.  The
header is kept (the client address drives exclusion and geolocation).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalues import blank


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """Stable identity of a topic message: topic-partition-offset."""
    return F.concat_ws("-", topic, partition.cast("string"), offset.cast("string"))


def envelope_parts(value: Column) -> Column:
    """The value split at its first four commas (at most five parts)."""
    return F.split(value, ",", 5)


def envelope_fields(value: Column, parts: Column) -> list[Column]:
    """Header fields, payload and reject reason from ``envelope_parts``.

    The payload keeps any further commas.  Fewer than four commas, or a null
    value, is 'short_envelope' with all fields null.
    """
    ok = value.isNotNull() & (F.size(parts) == F.lit(5))
    first = parts.getItem(0)

    def field(i):
        return F.when(ok, parts.getItem(i))

    return [
        F.when(ok & first.rlike(r"^[+-]?[0-9]+$"), first.try_cast("bigint")).alias("received_ms"),
        field(1).alias("crc"),
        field(2).alias("gzip"),
        field(3).alias("client_ip"),
        field(4).alias("payload"),
        F.when(~ok, F.lit("short_envelope")).alias("reject_reason"),
    ]


def split_envelopes(messages: DataFrame, keep: list[str]) -> DataFrame:
    """Add message_id and the envelope fields, keeping columns ``keep``."""
    parts = messages.select(
        *keep,
        message_id(F.col("topic"), F.col("kafka_partition"), F.col("kafka_offset")).alias("message_id"),
        F.col("value").alias("_value"),
        envelope_parts(F.col("value")).alias("_parts"),
    )
    return parts.select(
        *keep, "message_id", *envelope_fields(F.col("_value"), F.col("_parts"))
    )


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """One row per topic message with its header fields, payload and reject reason."""
    return split_envelopes(messages, [])


def build_envelopes(decoded: DataFrame) -> DataFrame:
    """Envelope text for each decoded upload whose payload is not blank.

    ``decoded`` has request_id, received_ms, crc, gzip, client_ip and payload
    (as decode_uploads gives them).  Absent crc is '' and absent gzip "0"; the
    receive time comes from the request, never the clock, so a replay yields
    the same envelopes.  The user agent is not carried.
    """
    return decoded.where(~blank(F.col("payload"))).select(
        "request_id",
        F.concat(
            F.coalesce(F.col("received_ms").cast("string"), F.lit("")),
            F.lit(","),
            F.coalesce(F.col("crc"), F.lit("")),
            F.lit(","),
            F.coalesce(F.col("gzip"), F.lit("0")),
            F.lit(","),
            F.coalesce(F.col("client_ip"), F.lit("")),
            F.lit(","),
            F.col("payload"),
        ).alias("value"),
    )
