"""IP addresses as fixed-width hexadecimal text.

An address becomes (family, hex): 8 lower-case hex digits for IPv4, 32 for
IPv6.  Fixed-width hex compares in numeric order, so range tests are plain
string comparisons and 128-bit values need no decimal arithmetic.

Dotted IPv4 is parsed by a JVM regular expression.  IPv6 spellings ('::'
compression, embedded IPv4, case) and CIDR masks go through the standard
library's ``ipaddress`` in an Arrow-batched pandas UDF; only values that
contain ':' (or rule lines, a small table) are sent to Python.
"""

import ipaddress

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Ship this module's UDF code with each task, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_hex(s: Column) -> Column:
    """8 hex digits of a dotted IPv4 address, null when it is not one."""
    parts = F.split(s, r"\.")
    hexed = F.concat(*[F.lpad(F.lower(F.hex(parts.getItem(i).cast("int"))), 2, "0") for i in range(4)])
    return F.when(s.rlike(IPV4_PATTERN), hexed)


def _v6(text):
    if text is None or "%" in text:
        return None
    try:
        return format(int(ipaddress.IPv6Address(text)), "032x")
    except ValueError:
        return None


@pandas_udf(StringType())
def _ipv6_hex(s: pd.Series) -> pd.Series:
    return s.map(_v6, na_action="ignore")


def ipv6_hex(s: Column) -> Column:
    """32 hex digits of an IPv6 address in any standard spelling, else null."""
    return _ipv6_hex(F.when(s.contains(":"), s))


def parse_address(s: Column) -> Column:
    """Struct(family, hex) of a literal address, or null when it is none."""
    v4 = ipv4_hex(s)
    v6 = ipv6_hex(F.when(v4.isNull(), s))
    return F.when(v4.isNotNull(), F.struct(F.lit(4).alias("family"), v4.alias("hex"))).when(
        v6.isNotNull(), F.struct(F.lit(6).alias("family"), v6.alias("hex"))
    )


def _network(rule):
    """ipaddress network of an exclusion rule, or None when unusable.

    a.*.*.*, a.b.*.* and a.b.c.* are /8, /16 and /24; an address is /32 or
    /128; anything else is CIDR with host bits masked off.
    """
    if rule is None:
        return None
    parts = rule.split(".")
    if len(parts) == 4 and parts[3] == "*":
        stars = [p == "*" for p in parts]
        n = stars.index(True)
        if all(stars[n:]) and n >= 1:
            rule = ".".join(parts[:n] + ["0"] * (4 - n)) + f"/{8 * n}"
    if "%" in rule or rule.strip() != rule:
        return None
    if "/" in rule and not rule.rsplit("/", 1)[1].isdigit():
        return None
    try:
        return ipaddress.ip_network(rule, strict=False)
    except ValueError:
        return None


def _rule_range(rule):
    net = _network(rule)
    if net is None:
        return None
    width = 8 if net.version == 4 else 32
    return {
        "family": net.version,
        "start_hex": format(int(net.network_address), f"0{width}x"),
        "end_hex": format(int(net.broadcast_address), f"0{width}x"),
    }


@pandas_udf(
    StructType(
        [
            StructField("family", IntegerType()),
            StructField("start_hex", StringType()),
            StructField("end_hex", StringType()),
        ]
    )
)
def rule_range(rules: pd.Series) -> pd.DataFrame:
    """Inclusive address range of each exclusion rule; family is null when
    the rule is unusable."""
    rows = [_rule_range(r) if isinstance(r, str) else None for r in rules]
    out = pd.DataFrame(
        {
            "family": pd.array([r["family"] if r else None for r in rows], dtype="Int32"),
            "start_hex": [r["start_hex"] if r else None for r in rows],
            "end_hex": [r["end_hex"] if r else None for r in rows],
        }
    )
    return out


def in_ranges(addr: Column, ranges: Column) -> Column:
    """True when the parsed address lies in any range of its family."""
    return F.coalesce(
        F.exists(
            ranges,
            lambda r: (r["family"] == addr["family"])
            & (addr["hex"] >= r["start_hex"])
            & (addr["hex"] <= r["end_hex"]),
        ),
        F.lit(False),
    )


def ipv4_prefix_text(s: Column) -> Column:
    """First two dotted numbers of an IPv4 address ('10.7')."""
    parts = F.split(s, r"\.")
    return F.concat_ws(".", parts.getItem(0), parts.getItem(1))


def ipv6_prefix_text(hex_: Column) -> Column:
    """First two groups of an IPv6 address in lower-case hex without leading zeros."""

    def grp(i):
        return F.regexp_replace(F.substring(hex_, i * 4 + 1, 4), "^0+(?=.)", "")

    return F.concat(grp(0), F.lit(":"), grp(1))
