"""Aggregations over the event table.

Distinct counts are exact (two-level aggregation planned by Spark) unless a
report is named approximate; approximate ones use mergeable HLL sketches and
t-digest-style percentiles so partial results combine before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsonvalues import is_string
from ..functions.times import local_date_of_millis
from ..schemas import DEDUP_KEY, DEFAULT_TZ

# HLL sketch size: 2^12 buckets, about 1.6% standard error; small sets stay in
# the sketch's exact list mode.
HLL_LG_K = 12
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10000


def _non_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def estimate_distinct(c: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K)).cast("double")


# Hash buckets per group for top-k: a group's items are ranked in this many
# tasks first, so one project with most of the terms is not one task.
TOP_K_BUCKETS = 64


def top_k(counts: DataFrame, group: str, item: str, weight: str, k: int, buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The k heaviest items per group, ties by smaller item, ranked 1..k.

    ``counts`` has one row per (group, item).  Items are first ranked within
    (group, hash bucket of item) and cut to k there; every global top-k item
    is in its bucket's top k, so the second ranking over at most
    k * buckets rows per group gives the exact answer.
    """
    order = [F.desc(weight), F.asc(item)]
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    local = Window.partitionBy(group, "_bucket").orderBy(*order)
    overall = Window.partitionBy(group).orderBy(*order)
    return (
        counts.withColumn("_bucket", bucket)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .withColumn("rank", F.row_number().over(overall).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", item, weight)
    )


def duplicate_report(rows: DataFrame) -> DataFrame:
    """Per month: stored rows, distinct event keys, later copies, exact repeats.

    One shuffle on the event key serves both the whole-row and the key
    grouping (the key is a subset of the row), then a tiny per-month roll-up.
    """
    per_row = (
        rows.repartition(*DEDUP_KEY)
        .groupBy(*rows.columns)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_key = per_row.groupBy("event_month", *DEDUP_KEY).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return (
        per_key.groupBy("event_month")
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("events"),
            F.sum("distinct_rows").alias("distinct_rows"),
        )
        .select(
            "event_month",
            "rows",
            "events",
            (F.col("rows") - F.col("events")).alias("duplicates"),
            (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        )
    )


def monthly_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_month", "app_id", "event").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("distinct_id").alias("users")
    )


def app_daily_activity(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "app_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("distinct_id").alias("users"),
        F.countDistinct(_non_empty(F.col("device_id"))).alias("devices"),
    )


def collection_gaps(events: DataFrame, days: int, share: float) -> DataFrame:
    """Days on which an application has fewer events than ``share`` times its usual number.

    Usual is the median of the ``days`` calendar days before; days with fewer
    before them aren't judged.  An application's calendar runs from its first day
    to the last of all ``events``, and a day without events counts as 0.
    """
    daily = events.groupBy("app_id", "event_date").agg(F.count("*").alias("events"))
    last = daily.agg(F.max("event_date").alias("last"))  # a single row
    spans = daily.groupBy("app_id").agg(F.min("event_date").alias("first")).join(F.broadcast(last))
    calendar = spans.select("app_id", F.explode(F.sequence("first", "last")).alias("event_date"))
    filled = calendar.join(daily, ["app_id", "event_date"], "left").fillna(0, ["events"])
    by_day = Window.partitionBy("app_id").orderBy("event_date")
    before = by_day.rowsBetween(-days, -1)
    return (
        filled.withColumns({"usual": F.percentile("events", 0.5).over(before), "_before": F.count("*").over(before)})
        .where((F.col("_before") == days) & (F.col("events") < share * F.col("usual")))
        .select("app_id", "event_date", "events", "usual")
    )


def app_version_daily_users(events: DataFrame) -> DataFrame:
    """Users per version and their share of the app's users that day."""
    per_version = events.groupBy("event_date", "app_id", "app_version").agg(
        F.countDistinct("distinct_id").alias("users")
    )
    per_app = events.groupBy("event_date", "app_id").agg(
        F.countDistinct("distinct_id").alias("app_users")
    )
    return per_version.join(per_app, ["event_date", "app_id"]).select(
        "event_date",
        "app_id",
        "app_version",
        "users",
        (F.col("users") / F.col("app_users")).alias("share"),
    )


def device_model_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("os", "manufacturer", "model").agg(
        F.countDistinct(_non_empty(F.col("device_id"))).alias("devices"),
        F.count(F.lit(1)).alias("events"),
    )


def town_action_counts(events: DataFrame) -> DataFrame:
    return (
        events.where((F.col("town_name") != "") | (F.col("town_action") != ""))
        .groupBy("town_name", "town_action")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("distinct_id").alias("users"))
    )


def first_day_users(events: DataFrame) -> DataFrame:
    return (
        events.groupBy("event_date", "app_id")
        .agg(
            F.countDistinct(F.when(F.col("is_first_day"), F.col("distinct_id"))).alias("first_day_users"),
            F.countDistinct("distinct_id").alias("users"),
            F.max(F.col("is_first_day").cast("int")).alias("_any"),
        )
        .where(F.col("_any") == 1)
        .drop("_any")
    )


def network_type_daily_share(events: DataFrame) -> DataFrame:
    counts = events.groupBy("event_date", "network_type", "wifi").agg(
        F.count(F.lit(1)).alias("events")
    )
    day = Window.partitionBy("event_date")
    return counts.withColumn("share", F.col("events") / F.sum("events").over(day))


# Host part of an absolute URL: after the scheme and any user info, up to
# the port, path, query or fragment.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def _url_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, URL_HOST_PATTERN, 1))


def referrer_host_counts(events: DataFrame) -> DataFrame:
    """Web events and users per day, application and referrer host.

    Only events carrying a page URL (``$url`` in their properties) count.
    A blank referrer is ``direct``; a referrer on the page's own host is
    ``internal``; anything else is ``external``.  The JSON fields are read
    in the JVM, so the report stays in whole-stage code; partial counts
    combine before the shuffle and distinct users are counted in two
    levels, so one busy host is spread over many tasks.
    """
    referrer = F.coalesce(F.get_json_object("raw_properties", "$['$referrer']"), F.lit(""))
    page = F.get_json_object("raw_properties", "$['$url']")
    host = _url_host(referrer)
    kind = (
        F.when(F.trim(referrer) == "", F.lit("direct"))
        .when((host != "") & (host == _url_host(page)), F.lit("internal"))
        .otherwise(F.lit("external"))
    )
    return (
        events.where(page.isNotNull())
        .select(
            "event_date",
            "app_id",
            "distinct_id",
            kind.alias("referrer_kind"),
            F.when(F.trim(referrer) == "", F.lit("")).otherwise(host).alias("referrer_host"),
        )
        .groupBy("event_date", "app_id", "referrer_kind", "referrer_host")
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("distinct_id").alias("users"))
    )


def sdk_version_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("lib", "lib_version", "lib_method").agg(
        F.countDistinct(_non_empty(F.col("device_id"))).alias("devices"),
        F.count(F.lit(1)).alias("events"),
        F.max("time").alias("last_seen"),
    )


def _delays(events: DataFrame) -> DataFrame:
    return events.where(F.unix_millis(F.col("_flush_time")) > 0).select(
        "event_date",
        "lib",
        (F.unix_millis(F.col("_flush_time")) - F.unix_millis(F.col("time"))).alias("delay"),
    )


# Exact quantiles look for a rank first among blocks of 2**bits delay values,
# then only inside the block that holds it, so no task sorts more than
# 2**bits distinct delays of one group.
DELAY_BLOCK_BITS = 16
DELAY_QUANTILES = [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]


def delivery_delay_quantiles(events: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 of the SDK delivery delay per day and SDK.

    Rows are counted per distinct delay, then per block of delays.  A
    running count over a group's blocks tells which block holds each rank
    and how many rows come before it; a second running count inside that
    block alone finds the delay.
    """
    keys = ["event_date", "lib"]
    unbounded = Window.unboundedPreceding
    counted = (
        _delays(events)
        .groupBy(*keys, "delay")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("block", F.shiftright(F.col("delay"), DELAY_BLOCK_BITS))
    )
    g = Window.partitionBy(*keys)
    blocks = (
        counted.groupBy(*keys, "block")
        .agg(F.sum("n").alias("bn"))
        .select(
            *keys,
            "block",
            "bn",
            (F.sum("bn").over(g.orderBy("block").rowsBetween(unbounded, 0)) - F.col("bn")).alias("before"),
            F.sum("bn").over(g).alias("rows"),
        )
    )
    wanted = F.array(
        *[F.struct(F.lit(name).alias("q"), F.ceil(F.col("rows") * F.lit(p)).alias("need")) for name, p in DELAY_QUANTILES]
    )
    targets = (
        blocks.select(*keys, "block", "bn", "before", "rows", F.inline(wanted))
        .where((F.col("need") > F.col("before")) & (F.col("need") <= F.col("before") + F.col("bn")))
        .select(
            *[F.col(k).alias("_t" + k) for k in keys],
            F.col("block").alias("_tblock"),
            "rows",
            "q",
            (F.col("need") - F.col("before")).alias("need"),
        )
    )
    same = F.col("block") == F.col("_tblock")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_t" + k))
    inside = Window.partitionBy(*keys, "q").orderBy("delay").rowsBetween(unbounded, 0)
    picked = (
        counted.join(targets, same)
        .withColumn("upto", F.sum("n").over(inside))
        .where(F.col("upto") >= F.col("need"))
        .groupBy(*keys, "rows", "q")
        .agg(F.min("delay").alias("delay"))
    )
    return picked.groupBy(*keys, "rows").agg(
        *[F.max(F.when(F.col("q") == name, F.col("delay"))).cast("bigint").alias(name) for name, _ in DELAY_QUANTILES]
    )


def approx_delivery_delay_quantiles(events: DataFrame) -> DataFrame:
    p = F.percentile_approx("delay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        _delays(events)
        .groupBy("event_date", "lib")
        .agg(F.count(F.lit(1)).alias("rows"), p.alias("_p"))
        .select(
            "event_date",
            "lib",
            "rows",
            F.col("_p")[0].cast("bigint").alias("p50"),
            F.col("_p")[1].cast("bigint").alias("p90"),
            F.col("_p")[2].cast("bigint").alias("p99"),
        )
    )


def late_arrival_report(rows: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    lag = F.datediff(local_date_of_millis(F.col("arrival_received_ms"), tz), F.col("event_date"))
    bucket = (
        F.when(lag < 0, "early")
        .when(lag == 0, "0")
        .when(lag == 1, "1")
        .when(lag <= 7, "2-7")
        .when(lag <= 30, "8-30")
        .when(lag > 30, "over 30")
    )
    return (
        rows.select("event_month", bucket.alias("bucket"))
        .groupBy("event_month", "bucket")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def event_param_keys(rows: DataFrame) -> DataFrame:
    """Keys of event parameter lists: events having them, string and other values."""
    items = rows.select(
        F.monotonically_increasing_id().alias("_row"),
        F.from_json(F.col("raw_event_params"), "array<variant>").alias("_items"),
    )
    elems = items.select("_row", F.explode("_items").alias("e"))
    keyed = elems.where(is_string(F.variant_get(F.col("e"), "$.key", "variant"))).select(
        "_row",
        F.try_variant_get(F.col("e"), "$.key", "string").alias("param_key"),
        is_string(F.variant_get(F.col("e"), "$.value.string_value", "variant")).alias("_str"),
    )
    return keyed.groupBy("param_key").agg(
        F.countDistinct("_row").alias("events"),
        F.count_if(F.col("_str")).alias("string_values"),
        F.count_if(~F.col("_str")).alias("other_values"),
    )


_KIND = (
    "CASE WHEN k = 'VOID' THEN 'null' WHEN k = 'STRING' THEN 'string' "
    "WHEN k = 'BOOLEAN' THEN 'boolean' WHEN k LIKE 'OBJECT%' THEN 'object' "
    "WHEN k LIKE 'ARRAY%' THEN 'array' ELSE 'number' END"
)


def property_key_inventory(rows: DataFrame) -> DataFrame:
    """Top-level property keys by JSON value type, counted in rows."""
    props = rows.select(F.map_entries(F.from_json("raw_properties", "map<string,variant>")).alias("all"))
    # of a repeated key the last value counts
    last = F.filter(
        "all", lambda e, i: ~F.exists(F.slice("all", i + 2, F.size("all")), lambda later: later["key"] == e["key"])
    )
    entries = props.select(F.inline(last)).withColumnRenamed("key", "property_key")
    typed = entries.select(
        "property_key", F.schema_of_variant(F.col("value")).alias("k")
    ).select("property_key", F.expr(_KIND).alias("value_type"))
    return typed.groupBy("property_key", "value_type").agg(F.count(F.lit(1)).alias("rows"))
