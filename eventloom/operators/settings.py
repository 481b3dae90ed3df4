"""Per-project rule settings.

The settings document is a JSON object from project name to settings; the
entry ``_global`` (by default) is the fallback.  Rules are parsed once here
into ordered arrays, and unusable ones are reported instead of failing rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import materialize
from ..functions.addresses import rule_range
from ..functions.jsonvalues import blank

# Setting names as documented; matched in any letter case.
SETTING_NAMES = ["excludedIp", "excludedUa", "excludedUrlParams", "searchwordKey", "uriPathRules"]

RULE_COLUMNS = [
    "excluded_ip",
    "excluded_ua",
    "excluded_url_params",
    "searchword_keys",
    "path_rule_replacements",
    "path_rule_regexes",
]

_LINE_BREAK = r"\r\n|\r|\n"


def document(content: Column) -> Column:
    """Project -> settings-object text, or null when content is not a JSON object."""
    return F.from_json(content, "map<string,string>")


def setting(settings_text: Column, name: str) -> Column:
    """Text of a setting, its name matched in any case (the last spelling wins)."""
    m = F.from_json(settings_text, "map<string,string>")
    hits = F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == F.lit(name.lower())))
    return F.try_element_at(hits, F.lit(-1))


def lines(text: Column) -> Column:
    """Non-blank lines, split at \\n, \\r\\n or \\r, in order."""
    return F.coalesce(
        F.filter(F.split(text, _LINE_BREAK, -1), lambda s: ~blank(s)),
        F.array().cast("array<string>"),
    )


def compiles(pattern: Column) -> Column:
    """True when the text is a valid Java regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def fits(replacement: Column, regex: Column) -> Column:
    """True when the replacement names only groups that the regular expression has."""
    text = F.regexp_replace(replacement, r"\\.", "")
    plain = F.regexp_replace(regex, r"\\.|\[(?:\\.|[^\]\\])*\]", "")
    groups = F.regexp_count(plain, F.lit(r"\((?!\?)|\(\?<(?![=!])"))
    numbers = F.regexp_extract_all(text, F.lit(r"\$([0-9])"), F.lit(1))
    names = F.regexp_extract_all(text, F.lit(r"\$\{([A-Za-z][A-Za-z0-9]*)\}"), F.lit(1))
    return (
        ~text.contains("\\")
        & F.forall(numbers, lambda n: n.cast("int") <= groups)
        & F.forall(names, lambda n: regex.contains(F.concat(F.lit("(?<"), n, F.lit(">"))))
        & (F.regexp_count(text, F.lit(r"\$\{")) == F.size(names))
    )


def parse_rules(settings_text: Column) -> list[Column]:
    """The six ordered rule lists of one project's settings object."""
    ip = lines(setting(settings_text, "excludedIp"))
    ua = F.filter(lines(setting(settings_text, "excludedUa")), compiles)
    params = lines(setting(settings_text, "excludedUrlParams"))
    keys = F.coalesce(
        F.filter(F.split(setting(settings_text, "searchwordKey"), ",", -1), lambda s: s != F.lit("")),
        F.array().cast("array<string>"),
    )
    path_lines = F.filter(lines(setting(settings_text, "uriPathRules")), lambda s: s.contains(","))
    pairs = F.filter(
        F.transform(
            path_lines,
            lambda s: F.struct(
                F.substring_index(s, ",", 1).alias("replacement"),
                F.substring(s, F.instr(s, ",") + 1, 1 << 30).alias("regex"),
            ),
        ),
        lambda r: compiles(r["regex"]) & fits(r["replacement"], r["regex"]),
    )
    return [
        ip.alias("excluded_ip"),
        ua.alias("excluded_ua"),
        params.alias("excluded_url_params"),
        keys.alias("searchword_keys"),
        F.transform(pairs, lambda r: r["replacement"]).alias("path_rule_replacements"),
        F.transform(pairs, lambda r: r["regex"]).alias("path_rule_regexes"),
    ]


def in_force(snapshots: DataFrame, as_of=None) -> DataFrame:
    """The latest snapshot at or before as_of whose content is a JSON object,
    exploded to one row per project: project, settings_text, snapshot_at."""
    good = snapshots.select("snapshot_at", document(F.col("content")).alias("doc")).where(
        F.col("doc").isNotNull()
    )
    if as_of is not None:
        good = good.where(F.col("snapshot_at") <= F.lit(as_of))
    latest = good.agg(F.max_by(F.struct("snapshot_at", "doc"), F.col("snapshot_at")).alias("s"))
    return latest.select(
        F.col("s.snapshot_at").alias("snapshot_at"),
        F.explode(F.col("s.doc")).alias("project", "settings_text"),
    )


def load_settings(snapshots: DataFrame, as_of=None) -> DataFrame:
    """One row per project with parsed, validated rule lists."""
    return in_force(snapshots, as_of).select("project", *parse_rules(F.col("settings_text")))


def all_settings(snapshots: DataFrame) -> DataFrame:
    """Rule lists per project of every readable snapshot, with its snapshot_at."""
    docs = snapshots.select("snapshot_at", F.explode(document(F.col("content"))).alias("project", "settings_text"))
    return docs.select("snapshot_at", "project", *parse_rules(F.col("settings_text")))


def with_snapshot(rows: DataFrame, snapshots: DataFrame, time: str) -> DataFrame:
    """Adds snapshot_at of the settings document in force at each row's ``time``; null before the first.

    A document holds until the next readable one.  Both sides meet on the day,
    so a row is compared with the documents of one day only, however long the
    history is.
    """
    good = snapshots.where(document(F.col("content")).isNotNull()).select("snapshot_at").distinct()
    until = F.lead("snapshot_at").over(Window.orderBy("snapshot_at"))
    spans = materialize(good.select("snapshot_at", until.alias("_until")))
    last = spans.agg(F.to_date(F.max("snapshot_at"))).first()[0]
    if last is None:
        return rows.withColumn("snapshot_at", F.lit(None).cast("timestamp"))
    days = F.sequence(F.to_date("snapshot_at"), F.to_date(F.coalesce("_until", "snapshot_at")))
    spans = spans.withColumn("_day", F.explode(days))
    at = F.col(time)
    inside = (at >= F.col("snapshot_at")) & (F.col("_until").isNull() | (at < F.col("_until")))
    day = F.least(F.to_date(at), F.lit(last))
    return rows.join(spans, (day == F.col("_day")) & inside, "left").select(*rows.columns, "snapshot_at")


def reloads(snapshots: DataFrame) -> DataFrame:
    """Which snapshot is in force after each reload: one row per
    (snapshot_at, project) of the document in force then."""
    ordered = snapshots.select(
        "snapshot_at", F.when(document(F.col("content")).isNotNull(), F.col("snapshot_at")).alias("good_at")
    )
    w = Window.orderBy("snapshot_at").rowsBetween(Window.unboundedPreceding, 0)
    source = ordered.select(
        "snapshot_at", F.max("good_at").over(w).alias("source_snapshot")
    ).where(F.col("source_snapshot").isNotNull())
    docs = snapshots.select(
        F.col("snapshot_at").alias("source_snapshot"), F.explode(document(F.col("content"))).alias("project", "_s")
    ).drop("_s")
    return source.join(docs, "source_snapshot").select("snapshot_at", "project", "source_snapshot")


def rule_errors(snapshots: DataFrame) -> DataFrame:
    """Unusable snapshots and rule lines: bad_document, no_comma, bad_regex, bad_replacement, bad_address."""
    doc = document(F.col("content"))
    bad_docs = snapshots.where(doc.isNull()).select(
        "snapshot_at",
        F.lit(None).cast("string").alias("project"),
        F.lit(None).cast("string").alias("setting"),
        F.lit(None).cast("string").alias("rule"),
        F.lit("bad_document").alias("reason"),
    )
    projects = snapshots.where(doc.isNotNull()).select(
        "snapshot_at", F.explode(doc).alias("project", "settings_text")
    )

    def line_rows(name: str, reason_of) -> DataFrame:
        rows = projects.select(
            "snapshot_at", "project", F.explode(lines(setting(F.col("settings_text"), name))).alias("rule")
        )
        return rows.select(
            "snapshot_at", "project", F.lit(name).alias("setting"), "rule", reason_of(F.col("rule")).alias("reason")
        ).where(F.col("reason").isNotNull())

    path = line_rows(
        "uriPathRules",
        lambda r: F.when(~r.contains(","), F.lit("no_comma")).when(
            ~compiles(F.substring(r, F.instr(r, ",") + 1, 1 << 30)), F.lit("bad_regex")
        ).when(
            ~fits(F.substring_index(r, ",", 1), F.substring(r, F.instr(r, ",") + 1, 1 << 30)), F.lit("bad_replacement")
        ),
    )
    ua = line_rows("excludedUa", lambda r: F.when(~compiles(r), F.lit("bad_regex")))
    ip_lines = projects.select(
        "snapshot_at", "project", F.explode(lines(setting(F.col("settings_text"), "excludedIp"))).alias("rule")
    )
    ip = ip_lines.select(
        "snapshot_at",
        "project",
        F.lit("excludedIp").alias("setting"),
        "rule",
        F.when(rule_range(F.col("rule"))["family"].isNull(), F.lit("bad_address")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    return bad_docs.unionByName(path).unionByName(ua).unionByName(ip)


def with_rule_ranges(settings: DataFrame, keys: Sequence[str] = ("project",)) -> DataFrame:
    """Add excluded_ranges: the address ranges of the usable excluded_ip rules.

    Rules are exploded to rows (the settings table is small), converted
    once, and gathered back per project (or other ``keys``) in rule order.
    """
    rules = settings.select(*keys, F.posexplode("excluded_ip").alias("pos", "rule"))
    ranges = (
        rules.select(*keys, "pos", rule_range(F.col("rule")).alias("r"))
        .where(F.col("r.family").isNotNull())
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("pos", "r"))).alias("_rs"))
        .select(*keys, F.transform("_rs", lambda x: x["r"]).alias("excluded_ranges"))
    )
    empty = F.array().cast("array<struct<family:int,start_hex:string,end_hex:string>>")
    return settings.join(ranges, list(keys), "left").withColumn(
        "excluded_ranges", F.coalesce(F.col("excluded_ranges"), empty)
    )
