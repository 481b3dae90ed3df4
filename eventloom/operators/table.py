"""Event-table semantics: one row per event key, retention, date-range reads."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ARRIVAL_ORDER, DEDUP_KEY


def deduplicate(rows: DataFrame) -> DataFrame:
    """Keep the last-arrived row of each event key; exact repeats count once.

    Arrival compares arrival_received_ms, then arrival_message_id, then
    arrival_event_pos (nulls lowest); if all are the same, the other columns
    decide.  One aggregate keeps the winning row per
    key; its partial step combines copies that meet in one task before the
    shuffle.  The winning row is variable-width, so Spark runs it as a
    sort-based aggregate, which spills instead of running out of memory.
    """
    # Structs compare field by field, so with the arrival first the largest one
    # is the winner, and every column is shuffled only once.
    others = [c for c in rows.columns if c not in DEDUP_KEY and c not in ARRIVAL_ORDER]
    winner = F.max(F.struct(*ARRIVAL_ORDER, *others)).alias("_w")
    return rows.groupBy(*DEDUP_KEY).agg(winner).select(*DEDUP_KEY, "_w.*").select(*rows.columns)


def latest_values(rows: DataFrame, key: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """The rows that ``deduplicate`` keeps, for reports that need few of their columns.

    Every column is an aggregate of its own, so Spark reads and shuffles only
    those that the report uses.  All follow the same order and keep the values
    of the same row.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    values = [F.max_by(c, arrival).alias(c) for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(*values).select(*rows.columns)


def retained(event_date, as_of: dt.date, months: int = 12):
    """True while event_date plus ``months`` calendar months is after as_of."""
    return F.add_months(event_date, months) > F.lit(as_of)


def expire(rows: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Rows still within retention on as_of (month ends clamp: 02-29 -> 02-28)."""
    return rows.where(retained(F.col("event_date"), as_of, months))


def month_of(d: dt.date) -> int:
    return d.year * 100 + d.month


def date_range(rows: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Rows with event_date in [start, end]; a None bound is open.

    The bounds are also stated on event_month, the partition column, so that
    only the months the range covers are listed and read.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_month") >= month_of(start)) & (F.col("event_date") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("event_month") <= month_of(end)) & (F.col("event_date") <= F.lit(end))
    return rows.where(cond)
