"""Reports and upkeep over the stored event table (``event_store``)."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..operators import journeys, people, referrers, reports
from ..operators.table import date_range, deduplicate, expire, latest_values
from ..schemas import DEDUP_KEY, EVENT_TABLE_COLUMNS
from ..sources import archive, event_table, summaries
from ..sources.topic import read_archive_text, write_archive
from .topic import loaded_events
from .uploads import replay_lines, stage_archive


def _store(spark: SparkSession, tables: str) -> DataFrame:
    return catalog.table(spark, tables, "event_store").select(*EVENT_TABLE_COLUMNS)


def _deduped(spark: SparkSession, tables: str) -> DataFrame:
    return latest_values(_store(spark, tables))


def deduplicate_events(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table with one row per event key, the last arrival winning."""
    return deduplicate(_store(spark, tables))


def duplicate_event_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: rows, distinct events, later copies and exact repeats."""
    return reports.duplicate_report(_store(spark, tables))


def monthly_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_event_counts(_deduped(spark, tables))


def app_daily_activity(spark: SparkSession, tables: str) -> DataFrame:
    return reports.app_daily_activity(_deduped(spark, tables))


def app_version_daily_users(spark: SparkSession, tables: str) -> DataFrame:
    return reports.app_version_daily_users(_deduped(spark, tables))


def device_model_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.device_model_counts(_deduped(spark, tables))


def town_action_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.town_action_counts(_deduped(spark, tables))


def first_day_users(spark: SparkSession, tables: str) -> DataFrame:
    return reports.first_day_users(_deduped(spark, tables))


def network_type_daily_share(spark: SparkSession, tables: str) -> DataFrame:
    return reports.network_type_daily_share(_deduped(spark, tables))


def sdk_version_counts(spark: SparkSession, tables: str) -> DataFrame:
    return reports.sdk_version_counts(_deduped(spark, tables))


def referrer_host_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Web events and users per day, application and referrer host and kind."""
    return reports.referrer_host_counts(_deduped(spark, tables))


def delivery_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.delivery_delay_quantiles(_deduped(spark, tables))


def approx_delivery_delay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return reports.approx_delivery_delay_quantiles(_deduped(spark, tables))


def late_arrival_report(spark: SparkSession, tables: str) -> DataFrame:
    return reports.late_arrival_report(_store(spark, tables))


def event_param_keys(spark: SparkSession, tables: str) -> DataFrame:
    return reports.event_param_keys(_store(spark, tables))


def property_key_inventory(spark: SparkSession, tables: str) -> DataFrame:
    return reports.property_key_inventory(_store(spark, tables))


def approx_daily_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per day and event, from mergeable sketches."""
    return (
        _store(spark, tables)
        .groupBy("event_date", "event")
        .agg(reports.estimate_distinct(F.col("distinct_id")).alias("users_estimate"))
    )


def approx_monthly_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated monthly users and devices per application."""
    device = F.when(F.col("device_id") != "", F.col("device_id"))
    return (
        _store(spark, tables)
        .groupBy("event_month", "app_id")
        .agg(
            reports.estimate_distinct(F.col("distinct_id")).alias("users_estimate"),
            F.coalesce(reports.estimate_distinct(device), F.lit(0.0)).alias("devices_estimate"),
        )
    )


def stitch_identities(spark: SparkSession, tables: str) -> DataFrame:
    """Every known identity and the person it belongs to, linked over events that name several."""
    return people.stitch_identities(_store(spark, tables))


def conversion_funnel(
    spark: SparkSession, tables: str, steps=("search", "add_to_cart", "checkout"), within_days: int = 30
) -> DataFrame:
    """Users of each application who go through the steps in order within the time limit."""
    return journeys.conversion_funnel(_deduped(spark, tables), steps, within_days)


def retention_cohorts(spark: SparkSession, tables: str) -> DataFrame:
    """Users of each application who return in the weeks after they were first seen."""
    return journeys.retention_cohorts(_deduped(spark, tables))


def referrer_source_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Web events and users per day, application and search engine, social site or other origin."""
    events = latest_values(catalog.table(spark, tables, "web_events"))
    return referrers.source_counts(events, catalog.table(spark, tables, "referrer_sources"))


def attribute_conversions(spark: SparkSession, tables: str, event: str = "checkout", within_days: int = 30) -> DataFrame:
    """Each conversion with the search engine, social site or other site that last brought the user in."""
    bought = _deduped(spark, tables).where(F.col("event") == event)
    web = latest_values(catalog.table(spark, tables, "web_events"))
    visits = referrers.with_traffic_source(web, catalog.table(spark, tables, "referrer_sources"))
    key = ["_track_id", "event_date", "distinct_id", "time", "app_id"]
    return journeys.attribute_conversions(bought.select(*key), visits, within_days)


def find_collection_gaps(spark: SparkSession, tables: str, days: int = 28, share: float = 0.5) -> DataFrame:
    """Days on which an application sent far fewer events than usual, days without any included."""
    return reports.collection_gaps(_deduped(spark, tables), days, share)


def refresh_daily_activity(spark: SparkSession, tables: str, since_ms: int = 1798128000000) -> DataFrame:
    """Bring a stored activity summary up to date with events that arrived since; returns the figures that changed."""
    events = _store(spark, tables)
    earlier = events.where(F.coalesce(F.col("arrival_received_ms") < since_ms, F.lit(True)))
    path = catalog.work_dir(spark, "daily-activity")
    summaries.start_summary(reports.app_daily_activity(latest_values(earlier)), path)
    return refresh_activity(events, since_ms, path)


def refresh_activity(events: DataFrame, since_ms: int, path: str) -> DataFrame:
    """Refresh the summary of ``reports.app_daily_activity`` at ``path`` after arrivals from ``since_ms`` on.

    Copies of an event share its date, so only dates of new arrivals can change:
    only these are read again, and only those that differ are stored again.
    Returns current and old figures of each changed date and application, 0 for
    a group that is missing.  Running it again changes nothing.
    """
    spark = events.sparkSession
    days = events.where(F.col("arrival_received_ms") >= since_ms).select("event_month", "event_date").distinct()
    touched = events.join(days, ["event_month", "event_date"], "left_semi")
    current = catalog.materialize(reports.app_daily_activity(latest_values(touched)))
    stored = summaries.read_days(spark, path, current.schema).join(days, "event_date", "left_semi")
    figures = ["events", "users", "devices"]
    both = current.join(stored.withColumnsRenamed({f: f"old_{f}" for f in figures}), ["event_date", "app_id"], "full")
    both = both.fillna(0, [*figures, *(f"old_{f}" for f in figures)])
    differs = F.struct(*figures) != F.struct(*(f"old_{f}" for f in figures))
    changes = catalog.materialize(both.where(differs))
    summaries.replace_days(current.join(changes, "event_date", "left_semi"), path)
    return changes


# ------------------------------------------------------- storage upkeep


def _latest_date(rows: DataFrame) -> dt.date:
    # One scalar: the newest event date, used as the upkeep day.
    return rows.agg(F.max("event_date")).first()[0]


def _stored_copy(spark: SparkSession, tables: str, name: str) -> str:
    """Write event_store into a fresh month-partitioned table to maintain."""
    path = catalog.work_dir(spark, name)
    event_table.write_events(_store(spark, tables), path)
    return path


def scan_event_dates(
    spark: SparkSession, tables: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Stored rows with event_date in [start, end] (open bounds by default)."""
    return date_range(_store(spark, tables), start, end)


def compact_event_months(spark: SparkSession, tables: str, months=None) -> DataFrame:
    """Compact the chosen months (all by default) of a stored copy and return them."""
    path = _stored_copy(spark, tables, "compact")
    event_table.compact_months(spark, path, months)
    out = event_table.read_events(spark, path)
    if months is not None:
        out = out.where(F.col("event_month").isin(list(months)))
    return out


def expire_events(spark: SparkSession, tables: str, as_of: dt.date | None = None, months: int = 12) -> DataFrame:
    """Expire a stored copy as of ``as_of`` (default: the newest event date)."""
    as_of = as_of or _latest_date(_store(spark, tables))
    path = _stored_copy(spark, tables, "expire")
    event_table.expire_months(spark, path, as_of, months)
    return event_table.read_events(spark, path)


def table_upkeep(spark: SparkSession, tables: str, as_of: dt.date | None = None, months: int = 12) -> DataFrame:
    """Nightly upkeep of a stored copy: deduplicate and expire in one rewrite."""
    as_of = as_of or _latest_date(_store(spark, tables))
    path = _stored_copy(spark, tables, "upkeep")
    event_table.upkeep(spark, path, as_of, months)
    return event_table.read_events(spark, path)


def erase_user_events(
    spark: SparkSession, tables: str, ids: Sequence[str] = ("5d0c9e2a-71b4-4f0e-9a3c-0b1e2d3f4a5b",)
) -> DataFrame:
    """Erase every event of the given people from a stored copy and return what is left."""
    path = _stored_copy(spark, tables, "erase")
    event_table.erase_people(spark, path, ids)
    return event_table.read_events(spark, path)


def erase_archived_events(
    spark: SparkSession, tables: str, ids: Sequence[str] = ("5d0c9e2a-71b4-4f0e-9a3c-0b1e2d3f4a5b",)
) -> DataFrame:
    """Erase the given people's events from a stored copy of the archive and return the lines that are left."""
    path = catalog.work_dir(spark, "erase-archive")
    write_archive(catalog.spread(catalog.table(spark, tables, "archive_lines")), path, 0)
    archive.erase_people(spark, path, ids)
    return read_archive_text(spark, path).select("day", "line")


def restore_lost_events(
    spark: SparkSession, tables: str, start_day: str | None = None, end_day: str | None = None
) -> DataFrame:
    """Append archived events that a stored copy of the table lacks, and return them."""
    path = _stored_copy(spark, tables, "restore")
    lines = replay_lines(catalog.spread(catalog.table(spark, tables, "archive_lines")), start_day, end_day)
    return event_table.read_files(spark, path, restore(spark, path, lines))


def restore(spark: SparkSession, path: str, lines: DataFrame) -> list[str]:
    """Append the valid events of archive lines whose key the table at ``path`` lacks; the names of the new files.

    Running it again appends nothing, as their keys are in the table then.
    """
    stored = event_table.read_events(spark, path).select(*DEDUP_KEY)
    return event_table.write_events(loaded_events(stage_archive(lines)).join(stored, DEDUP_KEY, "left_anti"), path)


def expired_rows(rows: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Rows kept by expiry, without touching storage."""
    return expire(rows, as_of, months)


# ------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the reports return, over the tables as
# views of the same names; tests compare the Spark jobs with them.

_COLS = (
    '_track_id, "time", event_date, "type", distinct_id, anonymous_id, event, _flush_time, '
    "identity_anonymous_id, identity_android_id, lib_method, lib, lib_version, app_version, "
    "lib_detail, town_name, town_action, is_first_day, os, os_version, manufacturer, model, brand, "
    "screen_width, screen_height, timezone_offset, app_id, app_name, wifi, network_type, "
    "lib_plugin_version, device_id, raw_identities, raw_lib, raw_properties, raw_event_params, "
    "event_month, arrival_received_ms, arrival_message_id, arrival_event_pos"
)

DEDUPLICATED_EVENTS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY _track_id, event_date, event, distinct_id, "time"
    ORDER BY arrival_received_ms DESC NULLS LAST, arrival_message_id DESC NULLS LAST,
             arrival_event_pos DESC NULLS LAST) AS rn
  FROM event_store) WHERE rn = 1
"""

_DEDUP = f"WITH d AS ({DEDUPLICATED_EVENTS_SQL})"

MONTHLY_EVENT_COUNTS_SQL = f"""{_DEDUP}
SELECT event_month, app_id, event, count(*) AS events, count(DISTINCT distinct_id) AS users
FROM d GROUP BY ALL"""

APP_DAILY_ACTIVITY_SQL = f"""{_DEDUP}
SELECT event_date, app_id, count(*) AS events, count(DISTINCT distinct_id) AS users,
       count(DISTINCT nullif(device_id, '')) AS devices
FROM d GROUP BY ALL"""

APP_VERSION_DAILY_USERS_SQL = f"""{_DEDUP}
SELECT event_date, app_id, app_version, count(DISTINCT distinct_id) AS users,
       count(DISTINCT distinct_id) / max(app_users) AS share
FROM d JOIN (SELECT event_date, app_id, count(DISTINCT distinct_id) AS app_users FROM d GROUP BY ALL)
USING (event_date, app_id) GROUP BY ALL"""

DEVICE_MODEL_COUNTS_SQL = f"""{_DEDUP}
SELECT os, manufacturer, model, count(DISTINCT nullif(device_id, '')) AS devices, count(*) AS events
FROM d GROUP BY ALL"""

TOWN_ACTION_COUNTS_SQL = f"""{_DEDUP}
SELECT town_name, town_action, count(*) AS events, count(DISTINCT distinct_id) AS users
FROM d WHERE town_name <> '' OR town_action <> '' GROUP BY ALL"""

FIRST_DAY_USERS_SQL = f"""{_DEDUP}
SELECT event_date, app_id, count(DISTINCT distinct_id) FILTER (WHERE is_first_day) AS first_day_users,
       count(DISTINCT distinct_id) AS users
FROM d GROUP BY ALL HAVING bool_or(is_first_day)"""

NETWORK_TYPE_DAILY_SHARE_SQL = f"""{_DEDUP}
SELECT event_date, network_type, wifi, events, events / sum(events) OVER (PARTITION BY event_date) AS share
FROM (SELECT event_date, network_type, wifi, count(*) AS events FROM d GROUP BY ALL)"""

SDK_VERSION_COUNTS_SQL = f"""{_DEDUP}
SELECT lib, lib_version, lib_method, count(DISTINCT nullif(device_id, '')) AS devices,
       count(*) AS events, max("time") AS last_seen
FROM d GROUP BY ALL"""

DELIVERY_DELAY_QUANTILES_SQL = f"""{_DEDUP},
x AS (SELECT event_date, lib, epoch_ms(_flush_time) - epoch_ms("time") AS delay,
             row_number() OVER (PARTITION BY event_date, lib ORDER BY epoch_ms(_flush_time) - epoch_ms("time")) AS r,
             count(*) OVER (PARTITION BY event_date, lib) AS n
      FROM d WHERE epoch_ms(_flush_time) > 0)
SELECT event_date, lib, max(n) AS "rows",
       min(delay) FILTER (WHERE r >= ceil(n * 0.5)) AS p50,
       min(delay) FILTER (WHERE r >= ceil(n * 0.9)) AS p90,
       min(delay) FILTER (WHERE r >= ceil(n * 0.99)) AS p99
FROM x GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = """
WITH l AS (SELECT event_month,
  CAST(make_timestamp(arrival_received_ms * 1000) + INTERVAL 8 HOUR AS DATE) - event_date AS lag
  FROM event_store)
SELECT event_month,
  CASE WHEN lag < 0 THEN 'early' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1'
       WHEN lag <= 7 THEN '2-7' WHEN lag <= 30 THEN '8-30' ELSE 'over 30' END AS bucket,
  count(*) AS "rows"
FROM l WHERE lag IS NOT NULL GROUP BY ALL"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_month, count(*) AS "rows",
  count(DISTINCT (_track_id, event_date, event, distinct_id, "time")) AS events,
  count(*) - count(DISTINCT (_track_id, event_date, event, distinct_id, "time")) AS duplicates,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_store e2 WHERE e2.event_month = e.event_month)) AS exact_repeats
FROM event_store e GROUP BY event_month"""

_HOST = r"lower(regexp_extract({}, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1))"

REFERRER_HOST_COUNTS_SQL = f"""{_DEDUP},
w AS (SELECT event_date, app_id, distinct_id,
             coalesce(json_extract_string(raw_properties, '$."$referrer"'), '') AS ref,
             json_extract_string(raw_properties, '$."$url"') AS page
      FROM d WHERE json_extract_string(raw_properties, '$."$url"') IS NOT NULL),
h AS (SELECT *, {_HOST.format("ref")} AS ref_host, {_HOST.format("page")} AS page_host FROM w)
SELECT event_date, app_id,
  CASE WHEN trim(ref) = '' THEN 'direct'
       WHEN ref_host <> '' AND ref_host = page_host THEN 'internal' ELSE 'external' END AS referrer_kind,
  CASE WHEN trim(ref) = '' THEN '' ELSE ref_host END AS referrer_host,
  count(*) AS events, count(DISTINCT distinct_id) AS users
FROM h GROUP BY ALL"""

RETENTION_COHORTS_SQL = f"""{_DEDUP},
w AS (SELECT DISTINCT app_id, distinct_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM d),
f AS (SELECT app_id, distinct_id, min(week) AS cohort_week FROM w GROUP BY ALL),
n AS (SELECT app_id, cohort_week, count(*) AS cohort_users FROM f GROUP BY ALL)
SELECT app_id, cohort_week, CAST((week - cohort_week) / 7 AS INT) AS week_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM w JOIN f USING (app_id, distinct_id) JOIN n USING (app_id, cohort_week)
GROUP BY app_id, cohort_week, week, cohort_users"""

CONVERSION_FUNNEL_SQL = f"""{_DEDUP},
a AS (SELECT app_id, distinct_id, "time" AS t FROM d WHERE event = 'search'),
b AS (SELECT a.app_id, a.distinct_id, a.t, d."time" AS u FROM a JOIN d USING (app_id, distinct_id)
      WHERE d.event = 'add_to_cart' AND d."time" > t AND d."time" <= t + INTERVAL 720 HOUR),
c AS (SELECT app_id, distinct_id FROM b JOIN d USING (app_id, distinct_id)
      WHERE d.event = 'checkout' AND d."time" > u AND d."time" <= t + INTERVAL 720 HOUR),
n AS (SELECT app_id, count(DISTINCT a.distinct_id) AS n1,
             count(DISTINCT a.distinct_id) FILTER (WHERE (app_id, a.distinct_id) IN (SELECT (app_id, distinct_id) FROM b)) AS n2,
             count(DISTINCT a.distinct_id) FILTER (WHERE (app_id, a.distinct_id) IN (SELECT (app_id, distinct_id) FROM c)) AS n3
      FROM a GROUP BY ALL)
SELECT app_id, 1 AS step, 'search' AS event, n1 AS users, 1.0 AS share FROM n
UNION ALL SELECT app_id, 2, 'add_to_cart', n2, n2 / n1 FROM n
UNION ALL SELECT app_id, 3, 'checkout', n3, n3 / n1 FROM n"""

COLLECTION_GAPS_SQL = f"""{_DEDUP},
n AS (SELECT app_id, event_date, count(*) AS events FROM d GROUP BY ALL),
c AS (SELECT app_id, CAST(unnest(generate_series(min(event_date), (SELECT max(event_date) FROM n), INTERVAL 1 DAY)) AS DATE) AS event_date
      FROM n GROUP BY app_id),
f AS (SELECT app_id, event_date, coalesce(events, 0) AS events FROM c LEFT JOIN n USING (app_id, event_date)),
j AS (SELECT *, median(events) OVER w AS usual, count(*) OVER w AS days FROM f
      WINDOW w AS (PARTITION BY app_id ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT app_id, event_date, events, usual FROM j WHERE days = 28 AND events < 0.5 * usual"""

_EARLIER = DEDUPLICATED_EVENTS_SQL.replace(
    "FROM event_store)", "FROM event_store WHERE coalesce(arrival_received_ms, 0) < 1798128000000)"
)

CHANGED_ACTIVITY_SQL = f"""{_DEDUP}, o AS ({_EARLIER}),
a AS (SELECT event_date, app_id, count(*) AS events, count(DISTINCT distinct_id) AS users,
             count(DISTINCT nullif(device_id, '')) AS devices FROM d GROUP BY ALL),
b AS (SELECT event_date, app_id, count(*) AS old_events, count(DISTINCT distinct_id) AS old_users,
             count(DISTINCT nullif(device_id, '')) AS old_devices FROM o GROUP BY ALL)
SELECT * FROM (
  SELECT event_date, app_id, coalesce(events, 0) AS events, coalesce(users, 0) AS users, coalesce(devices, 0) AS devices,
         coalesce(old_events, 0) AS old_events, coalesce(old_users, 0) AS old_users, coalesce(old_devices, 0) AS old_devices
  FROM a FULL JOIN b USING (event_date, app_id))
WHERE (events, users, devices) <> (old_events, old_users, old_devices)"""

SCAN_EVENT_DATES_SQL = f"SELECT {_COLS} FROM event_store"
