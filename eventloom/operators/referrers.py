"""Where web visitors come from: search engines, social sites and other sites by referrer host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalues import string_field


def web_host(url: Column) -> Column:
    """Host of an http(s) address in lower case, without user name and port; null if there is none."""
    authority = F.regexp_replace(F.regexp_extract(url, "^(?i:https?)://([^/?#]*)", 1), "^.*@", "")
    host = F.lower(F.regexp_replace(authority, ":[0-9]*$", ""))
    return F.when(host != "", host)


def with_traffic_source(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``source`` of the site that led to each web event (raw_properties).

    ``sources`` (host, kind, source) lists known hosts, which stand for their
    subdomains too unless those have a row of their own.  Kinds besides theirs
    are direct (no referrer), internal (the same host) and external.
    """
    raw = F.col("raw_properties")
    hosts = events.withColumns({"_from": web_host(string_field(raw, "$referrer")), "_at": web_host(string_field(raw, "$url"))})
    # Each host is looked up once, by itself and by all of its endings after a dot.
    distinct = hosts.select("_from").where("_from is not null").distinct()
    parts = F.split("_from", "\\.", -1)
    endings = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    # No ending longer than the longest known host can match; a single value.
    longest = sources.agg(F.coalesce(F.max(F.length("host")), F.lit(0)).alias("longest"))
    known = (
        distinct.join(F.broadcast(longest))
        .select("_from", F.explode(F.filter(endings, lambda e: F.length(e) <= F.col("longest"))).alias("host"))
        .join(sources.select("host", "kind", "source"), "host")
        .groupBy("_from")
        .agg(F.max_by(F.struct("kind", "source"), F.length("host")).alias("_known"))
    )
    origin = F.col("_from")
    other = F.when(origin.isNull(), "direct").when(origin == F.col("_at"), "internal")
    kind = F.coalesce(other, F.col("_known.kind"), F.lit("external"))
    source = F.when(other.isNull(), F.col("_known.source"))
    return hosts.join(known, "_from", "left").select(*events.columns, kind.alias("kind"), F.coalesce(source, F.lit("")).alias("source"))


def source_counts(events: DataFrame, sources: DataFrame) -> DataFrame:
    """Web events and distinct users per day, application and traffic source."""
    return (
        with_traffic_source(events, sources)
        .groupBy("event_date", "app_id", "kind", "source")
        .agg(F.count("*").alias("events"), F.countDistinct("distinct_id").alias("users"))
    )
