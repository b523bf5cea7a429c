"""How many surgical cases are under way at once.

Every case's time is cut at full hours. Each hour then starts with the cases that
are under way already, so that hours are counted independently of one another and
no task has to follow the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecost.functions.expressions import MICROS_PER_HOUR, clock_micros, clock_time
from casecost.operators.cases import CASE_KEY

_HOUR = int(MICROS_PER_HOUR)


def busy_spans(surgeries: DataFrame) -> DataFrame:
    """When each case is under way: ``begins`` and ``ends`` in microseconds, without overlaps.

    Records of a case that overlap or touch are one span. Records without an end, of
    zero length or with an end before the start have none.
    """
    rows = surgeries.filter("started_at < ended_at").select(*CASE_KEY, clock_micros("started_at").alias("begins"), clock_micros("ended_at").alias("ends"))
    in_order = Window.partitionBy(*CASE_KEY).orderBy("begins", "ends")
    earlier = F.max("ends").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(earlier.isNull() | (F.col("begins") > earlier), 1).otherwise(0)
    numbered = rows.withColumn("fresh", fresh).withColumn("span", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*CASE_KEY, "span").agg(F.min("begins").alias("begins"), F.max("ends").alias("ends")).drop("span")


def operating_room_load(surgeries: DataFrame) -> DataFrame:
    """Per calendar day with a case under way: the most at once and since when, and hours of use.

    ``peak_at`` is the first moment with ``peak_cases`` cases, midnight if they are carried over.
    ``busy_hours`` is the time with at least one case, ``case_hours`` the sum over cases. A
    case that ends when another begins doesn't overlap it.
    """
    hours = F.explode(F.sequence(F.expr(f"begins div {_HOUR}"), F.expr(f"(ends - 1) div {_HOUR}")))
    cut = busy_spans(surgeries).select("begins", "ends", hours.alias("hour"))
    starts, stops = F.greatest("begins", F.col("hour") * _HOUR), F.least("ends", (F.col("hour") + 1) * _HOUR)
    changes = F.explode(F.array(F.struct(starts.alias("at"), F.lit(1).alias("more")), F.struct(stops.alias("at"), F.lit(-1).alias("more"))))
    moments = cut.select("hour", changes.alias("c")).groupBy("hour", "c.at").agg(F.sum("c.more").alias("more"))
    in_order = Window.partitionBy("hour").orderBy("at")
    levels = moments.select(
        "hour", "at",
        F.sum("more").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("cases"),
        (F.lead("at").over(in_order) - F.col("at")).alias("lasts"),
    ).filter("cases > 0")
    return (
        levels.groupBy(clock_time(F.col("hour") * _HOUR).cast("date").alias("day"))
        .agg(
            F.max("cases").alias("peak_cases"),
            clock_time(F.max_by("at", F.struct("cases", -F.col("at")))).alias("peak_at"),
            (F.sum("lasts") / MICROS_PER_HOUR).alias("busy_hours"),
            (F.sum(F.col("lasts") * F.col("cases")) / MICROS_PER_HOUR).alias("case_hours"),
        )
    )
