"""What users do over time: sequences of steps, visits that lead to a purchase, and coming back week after week.

A user is a distinct_id within an app_id.  Some ids are shared by very many
events, so no step sorts or gathers all events of one user in a task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_USER = ["app_id", "distinct_id"]
_HOUR = 3_600_000_000


def conversion_funnel(events: DataFrame, steps: Sequence[str], within_days: int) -> DataFrame:
    """Users per application who do all steps up to each one in order, in ``within_days`` times 24 hours.

    ``events`` (app_id, distinct_id, event, time) holds each event once.  For
    every event that ends a sequence of steps, the latest possible start of that
    sequence decides.  It is the latest start of any earlier event of the step
    before: one found within the same hour, the other among whole hours, of
    which a user has no more than the table spans.
    """
    if not steps:
        raise ValueError("a funnel has at least one step")
    at = F.unix_micros("time")
    rows = (
        events.where(F.col("event").isin(list(steps)))
        .select(*_USER, "event", at.alias("at"), F.floor(at / _HOUR).alias("hour"))
        .distinct()
        .withColumn("start", F.when(F.col("event") == steps[0], F.col("at")))
        .withColumn("reached", F.when(F.col("start").isNotNull(), 1))
    )
    earlier = Window.partitionBy(*_USER, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours_before = Window.partitionBy(*_USER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    for number, step in enumerate(steps[1:], 2):
        hours = rows.groupBy(*_USER, "hour").agg(F.max("start").alias("latest"))
        hours = hours.select(*_USER, "hour", F.max("latest").over(hours_before).alias("before"))
        start = F.greatest(F.max("start").over(earlier), F.col("before"))
        in_time = (F.col("event") == step) & (F.col("at") - F.col("next") <= within_days * 24 * _HOUR)
        rows = (
            rows.join(hours, [*_USER, "hour"])
            .withColumn("next", start)
            .select(*_USER, "event", "at", "hour", F.when(in_time, F.col("next")).alias("start"), "reached")
            .withColumn("reached", F.when(F.col("start").isNotNull(), number).otherwise(F.col("reached")))
        )
    users = rows.groupBy(*_USER).agg(F.max("reached").alias("reached")).where("reached is not null")
    counts = [F.count(F.when(F.col("reached") >= n, 1)) for n in range(1, len(steps) + 1)]
    lines = [F.struct(F.lit(n).alias("step"), F.lit(s).alias("event"), c.alias("users")) for n, (s, c) in enumerate(zip(steps, counts), 1)]
    table = users.groupBy("app_id").agg(F.array(*lines).alias("lines"))
    return table.select("app_id", F.col("lines")[0]["users"].alias("all"), F.inline("lines")).select(
        "app_id", "step", "event", "users", (F.col("users") / F.col("all")).alias("share")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each application who return, by the week they were first seen in and the weeks since.

    ``events`` has app_id, distinct_id and event_date.  Weeks begin on Monday.
    """
    week = F.date_trunc("week", "event_date").cast("date")
    weeks = events.groupBy(*_USER).agg(F.collect_set(week).alias("weeks"))  # no more than the table spans
    first = F.array_min("weeks")
    active = (
        weeks.select("app_id", first.alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy("app_id", "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort = Window.partitionBy("app_id", "cohort_week")
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_users"))).over(cohort)
    return active.select(
        "app_id", "cohort_week", "week_number", size.alias("cohort_users"), "active_users", (F.col("active_users") / size).alias("retention")
    )


#: Kinds of traffic source that can take the credit for a conversion.
CREDITED = ("search", "social", "external")


def attribute_conversions(conversions: DataFrame, visits: DataFrame, within_days: int) -> DataFrame:
    """Adds to each conversion the kind, source and time (visited_at) of the visit that last brought the user in.

    ``visits`` (app_id, distinct_id, time, kind, source) counts where the kind is
    one of ``CREDITED``, up to the instant of the conversion and at most
    ``within_days`` times 24 hours before it.  At one instant the smaller kind,
    then the smaller source counts.  Conversions without a visit are 'direct'.

    The latest visit is looked for within the conversion's hour first and then
    among whole hours, of which a user has no more than the table spans.
    """
    at = F.unix_micros("time")
    hour = F.floor(F.col("at") / _HOUR).alias("hour")
    latest = (
        visits.where(F.col("kind").isin(*CREDITED))
        .groupBy(*_USER, at.alias("at"))
        .agg(F.min(F.struct("kind", "source")).alias("origin"))
        .select(*_USER, "at", hour, F.struct("at", "origin").alias("visit"))
    )
    bought = conversions.withColumn("at", at).select(*_USER, "at", hour, F.struct(*conversions.columns).alias("row"))
    within = Window.partitionBy(*_USER, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*_USER).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    rows = bought.unionByName(latest, allowMissingColumns=True).withColumn("same_hour", F.max("visit").over(within))
    hours = rows.groupBy(*_USER, "hour").agg(F.max("visit").alias("visit"))
    hours = hours.select(*_USER, "hour", F.max("visit").over(before).alias("hours_before"))
    found = F.coalesce("same_hour", "hours_before")
    credited = rows.where("row is not null").join(hours, [*_USER, "hour"], "left").select(
        "row.*", F.when(F.col("at") - found["at"] <= within_days * 24 * _HOUR, found).alias("visit")
    )
    return credited.select(
        *conversions.columns,
        F.coalesce("visit.origin.kind", F.lit("direct")).alias("kind"),
        F.coalesce("visit.origin.source", F.lit("")).alias("source"),
        F.timestamp_micros("visit.at").alias("visited_at"),
    )
