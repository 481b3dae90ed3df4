"""Lookups against dimension tables: settings, geolocation, region names,
user-agent rules.

Dimensions are joined, never looked up row by row in Python.  Spark broadcasts
a dimension if its measured size allows, and otherwise shuffles both sides on
the join key (AQE splits skewed keys).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import materialize
from ..functions.addresses import parse_address
from ..functions.jsonvalues import blank
from .settings import RULE_COLUMNS, compiles, with_rule_ranges

# ------------------------------------------------------------- settings


def attach_settings(
    df: DataFrame,
    settings: DataFrame,
    project_col: str = "project",
    default_project: str = "_global",
    version: str | None = None,
) -> DataFrame:
    """Add settings_project and the six rule lists of each row's project.

    A row whose project has no entry takes the default entry's whole record
    (never merged field by field); with no default entry its lists are empty.
    With ``version``, a column of both sides, rows take entries of their own version.
    """
    keys = ["project", version] if version else ["project"]
    settings = materialize(with_rule_ranges(settings, keys))
    which = [F.col(version).alias("_sv")] if version else []
    rules = F.struct(*RULE_COLUMNS, "excluded_ranges")
    own = (settings.select(F.col("project").alias("_sp"), rules.alias("_own"), *which))
    dflt = (
        settings.where(F.col("project") == F.lit(default_project)).select(
            F.col("project").alias("_dp"), rules.alias("_dflt"), *which
        )
    )
    same = F.col(version) == F.col("_sv") if version else F.lit(True)
    joined = (
        df.join(own, (df[project_col] == F.col("_sp")) & same, "left")
        .drop("_sv")
        .withColumn("_dk", F.lit(default_project))
        .join(dflt, (F.col("_dk") == F.col("_dp")) & same, "left")
    )
    chosen = F.when(F.col("_sp").isNotNull(), F.col("_own")).otherwise(F.col("_dflt"))
    return joined.select(
        *df.columns,
        F.coalesce(F.col("_sp"), F.col("_dp")).alias("settings_project"),
        *[F.coalesce(chosen[c], F.array().cast("array<string>")).alias(c) for c in RULE_COLUMNS],
        F.coalesce(
            chosen["excluded_ranges"],
            F.array().cast("array<struct<family:int,start_hex:string,end_hex:string>>"),
        ).alias("excluded_ranges"),
    )


# ---------------------------------------------------------- geolocation

# IPv4 ranges are bucketed by their first 16 bits; IPv6 ranges by their
# first 32 bits, or by 16 bits when they span more than _WIDE buckets.
_WIDE = 4096


def bucket_ranges(ranges: DataFrame) -> DataFrame:
    """One row per (range, bucket it covers): family, level, bucket, start, end, names."""
    start, end = F.lower(F.col("start_hex")), F.lower(F.col("end_hex"))
    fam = F.col("family")
    fine_width = F.when(fam == 4, 4).otherwise(8)
    lo_f = F.conv(F.substring(start, 1, fine_width), 16, 10).cast("bigint")
    hi_f = F.conv(F.substring(end, 1, fine_width), 16, 10).cast("bigint")
    wide = (fam == 6) & (hi_f - lo_f + 1 > _WIDE)
    width = F.when(wide, 4).otherwise(fine_width)
    lo = F.conv(F.substring(start, 1, width), 16, 10).cast("bigint")
    hi = F.conv(F.substring(end, 1, width), 16, 10).cast("bigint")
    return ranges.select(
        fam.alias("family"),
        F.when(wide, "coarse").otherwise("fine").alias("level"),
        width.alias("width"),
        start.alias("start_hex"),
        end.alias("end_hex"),
        "country",
        "province",
        "city",
        F.sequence(lo, hi).alias("_b"),
    ).select(
        "family",
        "level",
        "width",
        "start_hex",
        "end_hex",
        "country",
        "province",
        "city",
        F.explode("_b").alias("_bn"),
    ).select(
        "family",
        "level",
        F.expr("lpad(lower(hex(_bn)), width, '0')").alias("bucket"),
        "start_hex",
        "end_hex",
        "country",
        "province",
        "city",
    )


def geolocate(df: DataFrame, ranges: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """Add geo_hit, country, province and city of each row's address ('' on a miss).

    Each distinct address is resolved once.  Of overlapping ranges the one that
    starts last wins, and of those the one that ends first.
    """
    found = locate(df.select(F.col(ip_col).alias("_ip")).where("_ip is not null").distinct(), ranges)
    region = F.col("_region")
    return df.join(found, df[ip_col] == F.col("_ip"), "left").select(
        *df.columns,
        region.isNotNull().alias("geo_hit"),
        *[F.coalesce(region[c], F.lit("")).alias(c) for c in ("country", "province", "city")],
    )


def locate(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """(_ip, _region) of the distinct addresses that a range covers.

    A range join: equi-join on (family, bucket), then a between test on the
    fixed-width hex address; no nested-loop join.
    """
    buckets = materialize(bucket_ranges(ranges))
    address = F.col("_addr")
    keyed = addresses.withColumn("_addr", parse_address(F.col("_ip"))).where("_addr.family is not null")
    fine = F.struct(F.lit("fine").alias("level"), F.substring(address["hex"], F.lit(1), F.when(address["family"] == 4, 4).otherwise(8)).alias("bucket"))
    coarse = F.struct(F.lit("coarse").alias("level"), F.substring(address["hex"], 1, 4).alias("bucket"))
    levels = F.when(address["family"] == 6, F.array(fine, coarse)).otherwise(F.array(fine))
    keyed = keyed.select("_ip", address["family"].alias("family"), address["hex"].alias("_hex"), F.inline(levels))
    inside = keyed.join(buckets, ["family", "level", "bucket"]).where("_hex between start_hex and end_hex")
    ends_first = F.translate("end_hex", "0123456789abcdef", "fedcba9876543210")
    best = F.max_by(F.struct("country", "province", "city"), F.struct("start_hex", ends_first, "country", "province", "city"))
    return inside.groupBy("_ip").agg(best.alias("_region"))


def normalize_regions(df: DataFrame, overrides: DataFrame) -> DataFrame:
    """Lower-case names, blank the '-' marker, then apply country-code overrides."""

    def norm(c):
        low = F.lower(F.col(c))
        return F.when(low == F.lit("-"), F.lit("")).otherwise(low)

    base = df.withColumns({c: norm(c) for c in ("country", "province", "city")})
    ov = (
        overrides.select(
            F.lower(F.col("code")).alias("_code"),
            F.col("country").alias("_oc"),
            F.col("province").alias("_op"),
            F.col("city").alias("_oy"),
        )
    )
    joined = base.join(ov, (F.col("country") == F.col("_code")) & ~blank(F.col("country")), "left")
    hit = F.col("_code").isNotNull()
    return joined.select(
        *[c for c in df.columns if c not in ("country", "province", "city")],
        F.when(hit, F.coalesce(F.col("_oc"), F.col("country"))).otherwise(F.col("country")).alias("country"),
        F.when(hit, F.coalesce(F.col("_op"), F.col("province"))).otherwise(F.col("province")).alias("province"),
        F.when(hit, F.coalesce(F.col("_oy"), F.col("city"))).otherwise(F.col("city")).alias("city"),
    ).select(*df.columns)


def translate_regions(df: DataFrame, names: DataFrame) -> DataFrame:
    """Localise country, province and city by their untranslated keys."""
    n = (names.select("key", "name"))
    k_country = F.col("country")
    k_province = F.concat_ws("_", "country", "province")
    k_city = F.concat_ws("_", "country", "province", "city")
    keyed = df.withColumns({"_k1": k_country, "_k2": k_province, "_k3": k_city})
    j = keyed
    for tag in ("1", "2", "3"):
        j = j.join(
            n.select(F.col("key").alias(f"_key{tag}"), F.col("name").alias(f"_n{tag}")),
            F.col(f"_k{tag}") == F.col(f"_key{tag}"),
            "left",
        )
    has_province = ~blank(F.col("province"))
    return j.select(
        *[c for c in df.columns if c not in ("country", "province", "city")],
        F.coalesce(F.col("_n1"), F.col("country")).alias("country"),
        F.when(has_province, F.coalesce(F.col("_n2"), F.col("province"))).otherwise(F.col("province")).alias("province"),
        F.when(has_province, F.coalesce(F.col("_n3"), F.col("city"))).otherwise(F.col("city")).alias("city"),
    ).select(*df.columns)


def regions(df: DataFrame, ranges: DataFrame, overrides: DataFrame, names: DataFrame, ip_col: str = "client_ip") -> DataFrame:
    """geolocate -> normalize -> translate; adds geo_hit, country, province, city."""
    located = geolocate(df, ranges, ip_col)
    return translate_regions(normalize_regions(located, overrides), names)


def cached_regions(
    df: DataFrame,
    cache: DataFrame,
    ranges: DataFrame,
    overrides: DataFrame,
    names: DataFrame,
    ip_col: str = "client_ip",
) -> DataFrame:
    """Regions from the address cache when the address is in it, else resolved.

    Each distinct address is looked up once, and only those not in the cache are resolved.
    """
    names_of = ["country", "province", "city"]
    known = cache.select(F.col("client_ip").alias("_address"), *names_of)
    addresses = df.select(F.col(ip_col).alias("_address")).where("_address is not null").distinct()
    new = regions(addresses.join(known, "_address", "left_anti"), ranges, overrides, names, "_address").drop("geo_hit")
    table = addresses.join(known, "_address").unionByName(new).select("_address", F.struct(*names_of).alias("_region"))
    joined = df.join(table, df[ip_col] == F.col("_address"), "left")
    return joined.select(*df.columns, *[F.coalesce(F.col("_region")[f], F.lit("")).alias(f) for f in names_of])


# ---------------------------------------------------------- user agents

UA_FIELDS = ["agent_name", "agent_name_version", "device_name", "device_brand", "os_name", "os_name_version"]


def _expand(replacement: Column, ua: Column, pattern: Column) -> Column:
    """Replacement text with each $n set to group n of the first match.

    Only the group numbers the replacement mentions are extracted.
    """
    used = F.filter(
        F.sequence(F.lit(9), F.lit(0), F.lit(-1)),
        lambda n: F.instr(replacement, F.concat(F.lit("$"), n.cast("string"))) > 0,
    )
    return F.aggregate(
        used,
        replacement,
        lambda acc, n: F.replace(
            acc,
            F.concat(F.lit("$"), n.cast("string")),
            F.call_function("regexp_extract", ua, pattern, n),
        ),
    )


def classify_agents(agents: DataFrame, rules: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Six user-agent fields per row of ``agents`` (usually distinct agents).

    The rule table becomes one row of per-field arrays sorted by (priority,
    pattern); each agent tests them in that order and the first match wins.
    """
    valid = rules.where(compiles(F.col("pattern")))
    per_field = valid.groupBy("field").agg(
        F.array_sort(F.collect_list(F.struct("priority", "pattern", "replacement"))).alias("rules")
    )
    table = per_field.agg(F.map_from_entries(F.collect_list(F.struct("field", "rules"))).alias("_rules"))
    table = F.broadcast(table.withColumn("_one", F.lit(1)))
    ua = F.col(ua_col)
    joined = agents.withColumn("_one", F.lit(1)).join(table, "_one", "left")

    def field(name):
        cands = F.coalesce(F.col("_rules")[name], F.array())
        first = F.try_element_at(F.filter(cands, lambda r: F.regexp_like(ua, r["pattern"])), F.lit(1))
        return F.when(ua.isNotNull() & first.isNotNull(), _expand(first["replacement"], ua, first["pattern"])).alias(name)

    return joined.select(*agents.columns, *[field(n) for n in UA_FIELDS])


def classify_user_agents(df: DataFrame, rules: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Add the six user-agent fields; each distinct agent is classified once."""
    agents = df.select(F.col(ua_col).alias("_ua")).where(F.col("_ua").isNotNull()).distinct()
    classes = classify_agents(agents, rules, "_ua")
    # The distinct agents are derived, not a stored dimension: adaptive
    # execution measures them after the shuffle and broadcasts them when small.
    return df.join(classes, df[ua_col] == F.col("_ua"), "left").drop("_ua")
