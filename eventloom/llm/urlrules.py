"""Filtering of pages by pattern rules on their URLs.

A rule is a pattern with these signs: ``||`` at its start stands for the start
of the host or of any parent domain in it, ``^`` for a character that is
neither letter nor digit, or either end, and ``*`` for anything.  With many
rules, testing each on each URL would take too long.  Every rule is therefore
filed under one word that any matching URL must contain, the one that is rarest
among the URLs, and a URL is tested only against the rules filed under its own
words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.catalog import table

#: Sites and sections by (pattern, verdict).
SITES = [
    ("||com/", "allow"),
    ("||example.com/en/", "block"),
    ("||www.example.com/en/", "allow"),
    ("||net/es/", "block"),
    ("||net/fr/", "block"),
]
#: Signs of junk for pages of no listed site.
JUNK = ["spam", "pills", "casino", "viagra", "porn", "xxx", "torrent", "warez", "jackpot", "payday"]


def rule_table(spark, sites: list[tuple[str, str]] = SITES, junk: list[str] = JUNK) -> DataFrame:
    """Rules as a table: pattern, verdict, name (null for signs of junk)."""
    rows = [(p, v, p.removeprefix("||")) for p, v in sites] + [(f"^{w}^", "block", None) for w in junk]
    each = [F.struct(F.lit(p).alias("pattern"), F.lit(v).alias("verdict"), F.lit(n).cast("string").alias("name")) for p, v, n in rows]
    return spark.range(1).select(F.inline(F.array(*each)))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A to Z in lower case, and path; both are empty for null and without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, "^[^/]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.substr(rest, F.length(host) + 1)


def _regex(pattern: Column) -> Column:
    """The pattern as a regular expression for host and path."""
    quoted = F.regexp_replace(pattern, r"([\\.\[\]{}()+?$])", r"\\$1")
    quoted = F.regexp_replace(quoted, r"^\|\|", "\u0001")
    quoted = F.regexp_replace(F.replace(quoted, F.lit("|"), F.lit("\\|")), r"\^", "(?:[^a-zA-Z0-9]|\\$|^)")
    quoted = F.replace(quoted, F.lit("*"), F.lit("(?s:.*)"))
    return F.replace(quoted, F.lit("\u0001"), F.lit("^(?:[^/]*\\.)?"))


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), ""))


def _literals(pattern: Column) -> Column:
    """Words that any match contains as whole words: those with a sign or a character of their own on both sides."""
    inner = F.regexp_replace(pattern, r"^\|\|", "^")
    return F.array_distinct(F.regexp_extract_all(F.lower(inner), F.lit(r"(?<=[^a-z0-9*])([a-z0-9]+)(?=[^a-z0-9*])"), 1))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``, in place of columns of these names.

    Of the rules that fit, named ones go before others, then longer patterns,
    then those that block.  ``rule`` is the name of the rule that decides, null
    if it has none or no rule fits; without one the verdict is ``default``.
    Null urls and those without ``://`` fit no rule.  Rules in whose matches no
    whole word is certain are tested on every URL.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = url_parts(F.col("url"))
    urls = pages.select("url").distinct().select("url", F.concat(host, path).alias("place")).where("place <> ''")
    filed = rules.distinct().select("pattern", "verdict", "name", _regex(F.col("pattern")).alias("regex"), F.explode_outer(_literals(F.col("pattern"))).alias("word"))
    words = urls.select("url", "place", F.explode(F.concat(_tokens(F.col("place")), F.array(F.lit("")))).alias("word"))
    common = words.join(filed.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    filed = (
        filed.join(common, "word", "left")
        .groupBy("pattern", "verdict", "name", "regex")
        .agg(F.coalesce(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")), F.lit("")).alias("word"))
    )
    order = F.struct(F.col("name").isNotNull(), F.length("pattern"), F.col("verdict") == "block", "pattern")
    decided = (
        words.join(filed, "word")
        .where(F.expr("place rlike regex"))
        .groupBy("url")
        .agg(F.max_by(F.struct("name", "verdict"), order).alias("by"))
    )
    return pages.join(decided, "url", "left").select(
        *[F.col(f"`{c}`") for c in pages.columns],
        host.alias("host"),
        path.alias("path"),
        F.col("by.name").alias("rule"),
        F.coalesce("by.verdict", F.lit(default)).alias("verdict"),
    )


def url_verdicts(spark, tables: str) -> DataFrame:
    """Whether each page may be used, by its URL, and the rule that says so."""
    judged = judge_urls(table(spark, tables, "pages").select("page_id", "url"), rule_table(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")
