"""Visits: page views of one visitor split by an inactivity gap.

A view opens a visit when the visitor's previous view is more than the gap
earlier (or there is none) and closes it when the next view is more than the
gap later (or there is none).  Views at the same instant are ordered by their
id.

Nothing here sorts a visitor's whole history in one task.  Time is cut into
buckets one gap wide, so only the first view of a bucket can open a visit
and only the last can close one: any other view has a neighbour in its own
bucket, less than a gap away.  Whether the first view opens a visit depends
only on the last view of the nearest earlier occupied bucket (one further
back than the bucket before is always more than a gap away), and likewise
for closing.  So the work is an aggregation per (visitor, bucket), which
Spark combines partially before its shuffle, a window over those small
per-bucket rows, and one equi-join back to the views, whose skewed keys
adaptive execution splits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Inactivity gap that ends a visit, in seconds.
VISIT_GAP_SECONDS = 30 * 60


def _same(keys: list[str], left: str, right: str) -> Column:
    """Equal buckets and visitors of two aliased sides, nulls equal."""
    cond = F.col(f"{left}._bucket") == F.col(f"{right}._bucket")
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def _point(micros: Column, view_id: Column) -> Column:
    """(time, id) as one decimal that orders like the pair.

    The id (a long) is shifted to be non-negative and placed in the low
    twenty digits, so min and max run in Spark's hash aggregation; a struct
    would force a sort-based aggregation.
    """
    shift = F.lit(str(2**63)).cast("decimal(20,0)")
    scale = F.lit(str(10**20)).cast("decimal(38,0)")
    shifted = view_id.cast("decimal(20,0)") + shift
    return (micros.cast("decimal(38,0)") * scale + shifted).cast("decimal(38,0)")


def mark_visit_bounds(
    views: DataFrame,
    visitor: list[str],
    time_col: str = "viewed_at",
    id_col: str = "view_id",
    gap_seconds: int = VISIT_GAP_SECONDS,
) -> DataFrame:
    """``views`` with boolean ``opens_visit`` and ``closes_visit`` columns.

    ``visitor`` names the columns that identify one visitor (nulls compare
    equal); ``id_col`` is an integral id.  Views without a time take part
    in no visit and get nulls.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(time_col))
    timed = views.withColumns(
        {
            "_ts": micros,
            "_bucket": micros - F.pmod(micros, F.lit(gap)),
            "_point": _point(micros, F.col(id_col)),
        }
    )
    stats = (
        timed.where(F.col("_ts").isNotNull())
        .groupBy(*visitor, "_bucket")
        .agg(
            F.min("_point").alias("_first"),
            F.max("_point").alias("_last"),
            F.min("_ts").alias("_first_ts"),
            F.max("_ts").alias("_last_ts"),
        )
    )
    # One row per visitor and occupied bucket: a visitor has at most the
    # table's time span divided by the gap of them, however many views it
    # has, so ordering a visitor's buckets in one task is bounded.
    order = Window.partitionBy(*visitor).orderBy("_bucket")
    neighbours = stats.select(
        *visitor,
        "_bucket",
        "_first",
        "_last",
        F.lag("_last_ts").over(order).alias("_prev_ts"),
        F.lead("_first_ts").over(order).alias("_next_ts"),
    )
    joined = timed.alias("v").join(neighbours.alias("n"), _same(visitor, "v", "n"), "left")
    ts = F.col("v._ts")
    here = F.col("v._point")
    opens = (here == F.col("n._first")) & (F.col("n._prev_ts").isNull() | (ts - F.col("n._prev_ts") > gap))
    closes = (here == F.col("n._last")) & (F.col("n._next_ts").isNull() | (F.col("n._next_ts") - ts > gap))
    # A view without a time has no bucket row; its flags stay null.
    kept = [F.col(f"v.{c}") for c in views.columns]
    return joined.select(
        *kept,
        F.when(ts.isNotNull(), opens).alias("opens_visit"),
        F.when(ts.isNotNull(), closes).alias("closes_visit"),
    )


def visit_page_flows(marked: DataFrame, group: list[str], page: str) -> DataFrame:
    """Per group and page: views, visits entered there, left there, and single-view visits."""
    return marked.groupBy(*group, page).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if(F.col("opens_visit")).alias("entries"),
        F.count_if(F.col("closes_visit")).alias("exits"),
        F.count_if(F.col("opens_visit") & F.col("closes_visit")).alias("bounces"),
    )
