"""Payloads to event rows.

A payload is one event object or an array of them.  Each array element that
is an object becomes an event row at its 0-based position; other elements
are rejected one by one, and unreadable JSON rejects the whole payload.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalues import is_object
from ..schemas import JSON_OPTIONS

_WS = "[ \t\r\n]*"


def _as_array_text(payload: Column) -> tuple[Column, Column]:
    first = F.regexp_extract(payload, "^" + _WS + "(.)", 1)
    lone = first == F.lit("{")
    text = F.when(lone, F.concat(F.lit("["), payload, F.lit("]"))).when(first == F.lit("["), payload)
    return text, lone


def read_payload(payload: Column) -> Column:
    """Struct(texts, kinds): the payload's elements as JSON text, null when
    the payload is not a readable object or array.

    Reading elements as text cannot tell an object from a string holding
    object text, so ``kinds`` (is-object flags) is read only for payloads
    where a string element could start with "{"; elsewhere it is null.
    """
    text, lone = _as_array_text(payload)
    texts = F.from_json(text, "array<string>", JSON_OPTIONS)
    ambiguous = payload.rlike(r"[\[,]" + _WS + r'"\{')
    kinds = F.when(
        ambiguous,
        F.transform(F.from_json(text, "array<variant>", JSON_OPTIONS), is_object),
    )
    return F.struct(texts.alias("texts"), lone.alias("lone"), kinds.alias("kinds"))


def payload_elements(read: Column) -> Column:
    """Array of struct(event_pos, event_json, stage, reason) from read_payload.

    An unreadable payload gives a single element with stage 'payload' and
    reason 'bad_json'; so does a lone object followed by more values.
    Elements that are not objects carry stage 'event' and reason 'not_object'.
    """
    texts, kinds = read["texts"], read["kinds"]
    bad = texts.isNull() | (read["lone"] & (F.size(texts) != F.lit(1)))

    def element(text, i):
        obj = F.coalesce(
            F.try_element_at(kinds, i + 1),
            F.coalesce(text.startswith("{"), F.lit(False)),
        )
        return F.struct(
            i.cast("int").alias("event_pos"),
            F.when(obj, text).alias("event_json"),
            F.when(~obj, F.lit("event")).alias("stage"),
            F.when(~obj, F.lit("not_object")).alias("reason"),
        )

    unreadable = F.array(
        F.struct(
            F.lit(None).cast("int").alias("event_pos"),
            F.lit(None).cast("string").alias("event_json"),
            F.lit("payload").alias("stage"),
            F.lit("bad_json").alias("reason"),
        )
    )
    return F.when(bad, unreadable).otherwise(F.transform(texts, element))


def explode_payloads(df: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per element (or per unreadable payload), other columns kept.

    Adds event_pos, event_json, stage and reason; stage and reason are null
    for rows that are events.  An empty array gives no row.  The payload is
    read once in a projection before the generator, which gets no
    common-subexpression elimination of its own.
    """
    keep = [c for c in df.columns if c != payload]
    read = df.select(*keep, read_payload(F.col(payload)).alias("_read"))
    return read.select(*keep, F.inline(payload_elements(F.col("_read"))))


def explode_payload_events(envelopes: DataFrame) -> DataFrame:
    """Event rows of accepted envelopes: message_id, event_pos, received_ms,
    client_ip, event_json."""
    staged = explode_payloads(
        envelopes.where(F.col("reject_reason").isNull()).select(
            "message_id", "received_ms", "client_ip", "payload"
        )
    )
    return staged.where(F.col("reason").isNull()).select(
        "message_id", "event_pos", "received_ms", "client_ip", "event_json"
    )
