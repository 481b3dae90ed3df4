"""Taking people's events out of archived payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalues import is_string, object_fields
from ..schemas import JSON_OPTIONS
from .payloads import payload_elements, read_payload

_USER = "struct<distinct_id:variant,anonymous_id:variant,identities:string>"


def _scalar(value: Column) -> Column:
    return F.when(~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), F.try_variant_get(value, "$", "string"))


def _names(event_json: Column, ids: Sequence[str]) -> Column:
    """Whether an event object names one of ``ids`` as its user, its anonymous user or any identity."""
    user = F.from_json(event_json, _USER, JSON_OPTIONS)
    own = F.filter(object_fields(user["identities"], "variant"), lambda f: is_string(f["value"]))
    named = F.exists(own, lambda f: F.try_variant_get(f["value"], "$", "string").isin(*ids))
    return F.coalesce(_scalar(user["distinct_id"]).isin(*ids), F.lit(False)) | F.coalesce(
        _scalar(user["anonymous_id"]).isin(*ids), F.lit(False)
    ) | F.coalesce(named, F.lit(False))


def _may_name(line: Column, ids: Sequence[str]) -> Column:
    """False only if a line can't name any of ``ids``, which spares reading its JSON.

    Text may hide an id behind escapes, and a number may be written in several ways.
    """
    if any(not i.strip("+-.0123456789eE") for i in ids):
        return F.lit(True)
    found = line.contains("\\")
    for i in ids:
        found = found | line.contains(i)
    return found


def erase_from_lines(lines: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Adds ``left``: the archive line without the events of the people ``ids``, or null if nothing is left of it.

    A line is ``address,payload``.  A lone event takes its line with it, and so
    do the events of an array if no other element stays.  Lines without a
    readable payload go if their text contains an id.  Others stay as they are.
    """
    line = F.col("line")
    holds_id = F.lit(False)
    for i in ids:
        holds_id = holds_id | line.contains(i)
    comma = F.instr(line, ",")
    payload = F.when(_may_name(line, ids) & (comma > 0), F.substring(line, comma + 1, 1 << 30))
    read = lines.withColumn("_payload", payload).withColumn("_read", read_payload(F.col("_payload")))
    elements = F.when(F.col("_payload").isNotNull(), payload_elements(F.col("_read")))
    marked = F.transform(
        elements, lambda e: F.struct(e["event_pos"].alias("pos"), e["event_json"].alias("json"), _names(e["event_json"], ids).alias("erased"), e["stage"].alias("stage"))
    )
    staged = read.withColumn("_elements", marked)
    texts = F.col("_read.texts")
    values = F.from_json(F.col("_payload"), "array<variant>", JSON_OPTIONS)

    def as_json(e: Column) -> Column:
        # Elements that are no objects were read as plain text, strings without their quotes.
        text = texts[e["pos"]]
        quoted = F.regexp_replace(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", "$1")
        literal = text.rlike(r"^(\[|-?[0-9.]+([eE][+-]?[0-9]+)?$|true$|false$)")
        return F.coalesce(e["json"], F.to_json(values[e["pos"]]), F.when(literal, text).otherwise(quoted), F.lit("null"))

    kept = F.filter("_elements", lambda e: ~e["erased"])
    shorter = F.concat(F.substring(line, 1, comma), F.lit("["), F.array_join(F.transform(kept, as_json), ","), F.lit("]"))
    unreadable = F.coalesce(F.exists("_elements", lambda e: e["stage"] == "payload"), comma == 0)
    left = (
        F.when(unreadable, F.when(~holds_id, line))
        .when(F.coalesce(F.exists("_elements", lambda e: e["erased"]), F.lit(False)), F.when(F.size(kept) > 0, shorter))
        .otherwise(line)
    )
    return staged.select(*lines.columns, left.alias("left"))
