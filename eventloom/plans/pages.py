"""Page-view cleaning, traffic exclusion, enrichment and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import catalog
from ..catalog import spread
from ..functions.addresses import in_ranges, ipv4_prefix_text, ipv6_prefix_text, parse_address
from ..functions.times import local_date
from ..operators import enrich, reports, sessions, settings as st, urls
from ..operators.reports import estimate_distinct
from ..operators.table import latest_values
from ..schemas import ARRIVAL_ORDER, DEFAULT_TZ
from ..sources import event_table


def _views(spark: SparkSession, tables: str) -> DataFrame:
    return spread(catalog.table(spark, tables, "page_views"))


def _settings(spark: SparkSession, tables: str, as_of=None) -> DataFrame:
    return st.load_settings(catalog.table(spark, tables, "project_settings"), as_of)


def _attached(spark: SparkSession, tables: str) -> DataFrame:
    """Page views with their project's rules and their parsed address (_addr)."""
    views = _views(spark, tables).withColumn("_addr", parse_address(F.col("client_ip")))
    return enrich.attach_settings(views, _settings(spark, tables))


def agent_excluded():
    ua = F.col("user_agent")
    return ua.isNotNull() & F.exists(F.col("excluded_ua"), lambda p: F.regexp_like(ua, p))


def address_excluded():
    return in_ranges(F.col("_addr"), F.col("excluded_ranges"))


def _kept(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).where(~agent_excluded() & ~address_excluded())


VIEW_COLUMNS = ["view_id", "project", "url", "client_ip", "user_agent", "viewed_at"]


def _rules():
    return F.col("path_rule_replacements"), F.col("path_rule_regexes")


# ----------------------------------------------------------- settings


def load_project_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Rule lists per project from the latest readable settings snapshot."""
    return _settings(spark, tables)


def settings_rule_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Unreadable snapshots and unusable rule lines."""
    return st.rule_errors(catalog.table(spark, tables, "project_settings"))


def settings_in_force(spark: SparkSession, tables: str) -> DataFrame:
    """Projects in force after each reload and the snapshot they come from."""
    return st.reloads(catalog.table(spark, tables, "project_settings"))


def attach_project_settings(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select("view_id", "settings_project", *st.RULE_COLUMNS)


def exclude_agent_traffic(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).where(~agent_excluded()).select(*VIEW_COLUMNS)


def exclude_address_traffic(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).where(~address_excluded()).select(*VIEW_COLUMNS)


def excluded_traffic_report(spark: SparkSession, tables: str) -> DataFrame:
    """Excluded views per settings entry and cause (agent, address or both)."""
    a, b = agent_excluded(), address_excluded()
    cause = F.when(a & b, "both").when(a, "agent").when(b, "address")
    return (
        _attached(spark, tables)
        .select("settings_project", "client_ip", cause.alias("cause"))
        .where(F.col("cause").isNotNull())
        .groupBy("settings_project", "cause")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("client_ip").alias("addresses"))
    )


# ---------------------------------------------------------------- URLs


def mask_url_params(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select(
        "view_id", urls.mask_params(F.col("url"), F.col("excluded_url_params"), *_rules()).alias("masked_url")
    )


def strip_url_params(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select(
        "view_id", urls.strip_params(F.col("url"), F.col("excluded_url_params"), *_rules()).alias("page_key")
    )


def rewrite_paths(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select(
        "view_id", F.when(F.col("url").isNotNull(), urls.rewrite(F.col("url"), *_rules())).alias("rewritten_url")
    )


def extract_page_paths(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select("view_id", urls.page_path(F.col("url"), *_rules()).alias("page_path"))


def extract_search_terms(spark: SparkSession, tables: str) -> DataFrame:
    return _attached(spark, tables).select(
        "view_id", urls.search_term(F.col("url"), F.col("searchword_keys")).alias("search_term")
    )


def page_path_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Views and distinct addresses per project and cleaned page path."""
    return (
        _kept(spark, tables)
        .select("settings_project", "client_ip", urls.page_path(F.col("url"), *_rules()).alias("page_path"))
        .groupBy("settings_project", "page_path")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("client_ip").alias("addresses"))
    )


def session_page_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Views, visit entries, exits and single-view visits per project and page path.

    A visitor is one project, client address and user agent; a visit ends
    after thirty minutes without a view.  Excluded traffic is left out
    before visits are formed.
    """
    views = _kept(spark, tables).select(
        "settings_project",
        "project",
        "client_ip",
        "user_agent",
        "view_id",
        "viewed_at",
        urls.page_path(F.col("url"), *_rules()).alias("page_path"),
    )
    marked = sessions.mark_visit_bounds(views, ["project", "client_ip", "user_agent"])
    return sessions.visit_page_flows(marked, ["settings_project"], "page_path")


def approx_page_path_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Views and estimated distinct addresses per project and page path."""
    return (
        _kept(spark, tables)
        .select("settings_project", "client_ip", urls.page_path(F.col("url"), *_rules()).alias("page_path"))
        .groupBy("settings_project", "page_path")
        .agg(F.count(F.lit(1)).alias("views"), estimate_distinct(F.col("client_ip")).alias("addresses_estimate"))
    )


def page_key_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    key = urls.strip_params(F.col("url"), F.col("excluded_url_params"), *_rules())
    return (
        _kept(spark, tables)
        .select("settings_project", "viewed_at", key.alias("page_key"))
        .groupBy("settings_project", "page_key")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.min("viewed_at").alias("first_view"),
            F.max("viewed_at").alias("last_view"),
        )
    )


def _terms(spark: SparkSession, tables: str) -> DataFrame:
    term = urls.search_term(F.col("url"), F.col("searchword_keys"))
    return _kept(spark, tables).select(
        "settings_project", "client_ip", "viewed_at", term.alias("search_term")
    ).where(F.col("search_term") != "")


def top_search_terms(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Each project's k most viewed search terms (ties: smaller term first)."""
    counts = _terms(spark, tables).groupBy("settings_project", "search_term").agg(F.count(F.lit(1)).alias("views"))
    return reports.top_k(counts, "settings_project", "search_term", "views", k)


def search_term_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    return (
        _terms(spark, tables)
        .withColumn("day", local_date(F.col("viewed_at"), "Asia/Shanghai"))
        .groupBy("settings_project", "day", "search_term")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("client_ip").alias("addresses"))
    )


# ------------------------------------------------------ geo and agents


def _dims(spark: SparkSession, tables: str):
    return (
        catalog.table(spark, tables, "ip_ranges"),
        catalog.table(spark, tables, "region_overrides"),
        catalog.table(spark, tables, "region_names"),
    )


def geolocate_addresses(spark: SparkSession, tables: str) -> DataFrame:
    ranges, _, _ = _dims(spark, tables)
    return enrich.geolocate(_views(spark, tables), ranges).select("view_id", "client_ip", "country", "province", "city")


def normalize_regions(spark: SparkSession, tables: str) -> DataFrame:
    ranges, overrides, _ = _dims(spark, tables)
    located = enrich.geolocate(_views(spark, tables), ranges)
    return enrich.normalize_regions(located, overrides).select("view_id", "country", "province", "city")


def translate_regions(spark: SparkSession, tables: str) -> DataFrame:
    ranges, overrides, names = _dims(spark, tables)
    return enrich.regions(_views(spark, tables), ranges, overrides, names).select(
        "view_id", "country", "province", "city"
    )


def load_region_names(spark: SparkSession, tables: str) -> DataFrame:
    """Region key to localised name, as stored."""
    return catalog.table(spark, tables, "region_names").select("key", "name")


def region_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    ranges, overrides, names = _dims(spark, tables)
    return (
        enrich.regions(_views(spark, tables), ranges, overrides, names)
        .groupBy("country", "province", "city")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("client_ip").alias("addresses"))
    )


def geolocation_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Views the ranges do not cover, by address family and leading prefix."""
    ranges, _, _ = _dims(spark, tables)
    located = enrich.geolocate(_views(spark, tables), ranges).where(~F.col("geo_hit"))
    addr = parse_address(F.col("client_ip"))
    fam = addr["family"]
    prefix = F.when(fam == 4, ipv4_prefix_text(F.col("client_ip"))).when(fam == 6, ipv6_prefix_text(addr["hex"]))
    return (
        located.select(fam.alias("family"), prefix.alias("prefix"), "client_ip")
        .groupBy("family", "prefix")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("client_ip").alias("addresses"))
    )


def classify_user_agents(spark: SparkSession, tables: str) -> DataFrame:
    rules = catalog.table(spark, tables, "ua_rules")
    return enrich.classify_user_agents(_views(spark, tables), rules).select("view_id", *enrich.UA_FIELDS)


def user_agent_family_counts(spark: SparkSession, tables: str) -> DataFrame:
    rules = catalog.table(spark, tables, "ua_rules")
    return (
        enrich.classify_user_agents(_views(spark, tables), rules)
        .groupBy("agent_name", "os_name", "device_brand")
        .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("client_ip").alias("addresses"))
    )


def resolve_new_addresses(views: DataFrame, known: DataFrame, ranges, overrides, names) -> DataFrame:
    """Cache rows for addresses of ``views`` not yet in ``known`` that hit a range."""
    fresh = views.select("client_ip").where(F.col("client_ip").isNotNull()).distinct()
    fresh = fresh.join(known.select("client_ip"), "client_ip", "left_anti")
    resolved = enrich.regions(fresh, ranges, overrides, names)
    return resolved.where(F.col("geo_hit")).select("client_ip", "country", "province", "city")


def reprocess_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Past page views cleaned with the project settings that were in force when each was viewed."""
    snapshots = catalog.table(spark, tables, "project_settings")
    views = st.with_snapshot(_views(spark, tables), snapshots, "viewed_at")
    parsed = views.withColumn("_addr", parse_address(F.col("client_ip")))
    attached = enrich.attach_settings(parsed, st.all_settings(snapshots), version="snapshot_at")
    return attached.where(~agent_excluded() & ~address_excluded()).select(
        "view_id",
        "viewed_at",
        "snapshot_at",
        "settings_project",
        urls.page_path(F.col("url"), *_rules()).alias("page_path"),
        urls.strip_params(F.col("url"), F.col("excluded_url_params"), *_rules()).alias("page_key"),
        urls.search_term(F.col("url"), F.col("searchword_keys")).alias("search_term"),
    )


def refresh_ip_region_cache(spark: SparkSession, tables: str) -> DataFrame:
    """Stores the address cache and every new address of the page views; returns it as stored."""
    ranges, overrides, names = _dims(spark, tables)
    known = catalog.table(spark, tables, "ip_regions").select("client_ip", "country", "province", "city")
    new = resolve_new_addresses(_views(spark, tables), known, ranges, overrides, names)
    cache = catalog.work_dir(spark, "ip-regions")
    event_table.write_keyed(known, cache, -1)
    event_table.write_keyed(new, cache, 0)
    return spark.read.schema(known.schema).parquet(cache).select(*known.columns)


def dimensions(spark: SparkSession, tables: str) -> dict:
    """The dimension tables enrichment reads, as they are now."""
    return {
        "snapshots": catalog.table(spark, tables, "project_settings"),
        "ranges": catalog.table(spark, tables, "ip_ranges"),
        "overrides": catalog.table(spark, tables, "region_overrides"),
        "names": catalog.table(spark, tables, "region_names"),
        "cache": catalog.table(spark, tables, "ip_regions"),
        "ua_rules": catalog.table(spark, tables, "ua_rules"),
    }


def enrich_views(views: DataFrame, dims: dict, keep: Sequence[str] = ("view_id",), mark: bool = False) -> DataFrame:
    """Kept page views with page path, key, masked URL, search term, region and agent, after the columns in ``keep``.

    With ``mark``, excluded views stay too, and the column ``excluded`` tells them apart.
    """
    parsed = views.withColumn("_addr", parse_address(F.col("client_ip")))
    attached = enrich.attach_settings(parsed, st.load_settings(dims["snapshots"]))
    counts = ~agent_excluded() & ~address_excluded()
    kept = attached.withColumn("excluded", ~counts) if mark else attached.where(counts)
    cleaned = kept.select(
        *keep,
        *(["excluded"] if mark else []),
        "project",
        "url",
        "client_ip",
        "user_agent",
        "viewed_at",
        "settings_project",
        urls.page_path(F.col("url"), *_rules()).alias("page_path"),
        urls.strip_params(F.col("url"), F.col("excluded_url_params"), *_rules()).alias("page_key"),
        urls.mask_params(F.col("url"), F.col("excluded_url_params"), *_rules()).alias("masked_url"),
        urls.search_term(F.col("url"), F.col("searchword_keys")).alias("search_term"),
    )
    located = enrich.cached_regions(cleaned, dims["cache"], dims["ranges"], dims["overrides"], dims["names"])
    return enrich.classify_user_agents(located, dims["ua_rules"]).drop("user_agent")


def enrich_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Cleans and enriches every kept page view in one pass and stores it by view day; returns what is stored."""
    path = catalog.work_dir(spark, "enriched-views")
    rows = enrich_views(_views(spark, tables), dimensions(spark, tables))
    write_views(rows, path, 0)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


#: Columns of an uploaded page view that enrichment passes on: its key, its referrer and when it arrived.
UPLOADED = ["_track_id", "distinct_id", "referrer", *ARRIVAL_ORDER]


def collected_views(spark: SparkSession, path: str) -> DataFrame:
    """Page views that were collected from uploads into ``path``, each as it arrived last, without excluded ones."""
    rows = spark.read.parquet(path).drop("batch", "view_day")
    key = ["_track_id", "distinct_id", "viewed_at"]
    latest = latest_values(rows, key).where("not excluded")
    first = [*key, "project", "url", "referrer", "client_ip"]
    return latest.select(*first, *[c for c in rows.columns if c not in (*first, "excluded", *ARRIVAL_ORDER)])


def write_views(rows: DataFrame, path: str, batch_id: int, tz: str = DEFAULT_TZ) -> None:
    """Store enriched views in a folder per view day, once per batch."""
    day = F.date_format(local_date(F.col("viewed_at"), tz), "yyyyMMdd")
    event_table.write_keyed(rows.withColumn("view_day", day), path, batch_id, partition_by=("view_day",))


# ------------------------------------------------ reference SQL (DuckDB)

REGION_NAMES_SQL = "SELECT key, name FROM region_names"
