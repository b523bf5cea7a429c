"""Trend and mix analytics over billing, operating-room time and stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecost.functions.expressions import duration_days, duration_hours, line_amount
from casecost.params import MONEY_SUM

ORDER_KEY = ["order_no", "order_series"]


def daily_billing_totals(charges: DataFrame) -> DataFrame:
    """Billed lines, amount and reversal lines per execution day and service type."""
    return (
        charges.filter(F.col("executed_at").isNotNull())
        .groupBy(F.col("executed_at").cast("date").alias("day"), "service_type")
        .agg(
            F.count("*").alias("lines"),
            F.coalesce(F.sum(line_amount()), F.lit(0)).cast(MONEY_SUM).alias("amount"),
            F.count(F.when(F.col("quantity") < 0, True)).alias("reversal_lines"),
        )
    )


def _month(ts: str) -> F.Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def _lines_with_payer(charges: DataFrame, orders: DataFrame, payers: DataFrame) -> DataFrame:
    """Charge lines (non-null execution time) pre-aggregated per month, order
    and patient, with the payer name of the order (null when any step misses).

    Pre-aggregating first means the order join moves about one row per order
    and patient instead of every line.
    """
    per_order = (
        charges.filter(F.col("executed_at").isNotNull())
        .groupBy(_month("executed_at").alias("month"), *ORDER_KEY, "patient_id")
        .agg(F.count("*").alias("_lines"), F.sum(line_amount()).alias("_amount"))
    )
    names = payers.select("payer_id", F.col("name").alias("payer_name"))
    return (
        per_order.join(orders.select(*ORDER_KEY, "payer_id"), ORDER_KEY, "left")
        .join(names, "payer_id", "left")
    )


def payer_mix_by_month(charges: DataFrame, orders: DataFrame, payers: DataFrame) -> DataFrame:
    """Monthly lines, amount and distinct patients per paying plan of the line's order."""
    return (
        _lines_with_payer(charges, orders, payers)
        .groupBy("month", "payer_name")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"),
            F.count_distinct("patient_id").alias("patients"),
        )
    )


def approx_distinct_patients_by_payer_month(charges: DataFrame, orders: DataFrame, payers: DataFrame,
                                            lg_config_k: int = 14) -> DataFrame:
    """Monthly lines per plan with an approximate distinct patient count.

    Patients are counted with a mergeable HLL sketch (2^14 buckets, about
    0.8 % standard error). Small groups stay in the sketch's exact list mode,
    so counts below a few hundred come out exact.
    """
    return (
        _lines_with_payer(charges, orders, payers)
        .groupBy("month", "payer_name")
        .agg(
            F.sum("_lines").cast("bigint").alias("lines"),
            F.hll_sketch_agg("patient_id", lg_config_k).alias("_sketch"),
        )
        .select("month", "payer_name", "lines",
                F.hll_sketch_estimate("_sketch").cast("bigint").alias("patients_approx"))
    )


def payer_month_over_month(mix: DataFrame) -> DataFrame:
    """Each payer's monthly amount beside the calendar month before and the change.

    The previous month is matched by calendar (a payer absent that month has
    no previous amount), with a null payer name treated as one payer.
    """
    months = Window.partitionBy("payer_name").orderBy("month")
    adjacent = F.lag("month").over(months) == F.add_months("month", -1)
    joined = mix.withColumn("previous_amount", F.when(adjacent, F.lag("amount").over(months)))
    return joined.select(
        "month", "payer_name", "amount", "previous_amount",
        (F.col("amount") - F.col("previous_amount")).cast("decimal(25,7)").alias("change"),
    )


def approx_frequent_billed_codes(charges: DataFrame, share: float = 0.01) -> DataFrame:
    """Service codes billed on at least ``share`` of all charge lines.

    Counting per code is one aggregate whose map-side combine leaves at most
    one row per code and task, so the counts are exact at no extra cost. The
    table's line count is a scalar subquery (a partial count per task, one
    number in the end) that every task compares against.
    """
    per_code = charges.groupBy("service_type", "service_code").agg(F.count("*").alias("lines_approx"))
    total = charges.agg(F.count("*")).scalar()
    return per_code.filter(F.col("lines_approx") >= total * F.lit(share))


def revenue_per_hour_quantiles(profitability: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of revenue per hour per procedure,
    over timed cases (rounded hours above 0). ``accuracy`` bounds the rank
    error to 1/accuracy of each group's size."""
    timed = profitability.filter(F.col("rounded_hours") > 0)
    q = F.percentile_approx("revenue_per_hour", [0.5, 0.9], accuracy)
    return timed.groupBy("procedure").agg(F.count("*").alias("cases"), q.alias("_q")).select(
        "procedure", "cases", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def operating_room_hours_by_physician(monthly_header: DataFrame) -> DataFrame:
    """Monthly cases, hours (first start to last end) and open cases per physician.

    ``monthly_header`` is the case header computed with every month as its
    own period.
    """
    h = duration_hours("started_at", "ended_at")
    return monthly_header.groupBy("month", "physician").agg(
        F.count("*").alias("cases"),
        F.coalesce(F.sum(h), F.lit(0.0)).alias("hours"),
        F.count(F.when(F.col("ended_at").isNull(), True)).alias("open_cases"),
    )


def stay_episode_chains(admissions: DataFrame, link_hours: int = 24) -> DataFrame:
    """Link each patient's stays into care episodes.

    A stay joins an earlier one of the same patient when it starts no later
    than ``link_hours`` after that stay's end; links are transitive. This is
    interval merging over stays sorted by entry: a stay opens a new episode
    when it starts after the largest reach (end + link) of all earlier stays.

    A patient's stays are never put in one task. They are cut into chunks of
    one entry day; a window over the chunk summaries of a patient (at most
    one row per day of history) carries the reach and the episode count into
    each chunk, and a window inside each chunk finishes the job.
    """
    link = F.expr(f"INTERVAL {int(link_hours)} HOURS")
    adm, dis = F.col("admitted_at"), F.col("discharged_at")
    end = F.when(dis.isNotNull() & (dis >= adm), dis).otherwise(adm)
    stays = admissions.select(
        "admission_id", "patient_id", "admitted_at", end.alias("_end"),
        F.col("admitted_at").cast("date").alias("_chunk"),
    ).withColumn("_reach", F.col("_end") + link)

    # Order inside a chunk: entry time, then admission id.
    chunk_w = Window.partitionBy("patient_id", "_chunk").orderBy("admitted_at", "admission_id")
    before_in_chunk = chunk_w.rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.withColumn("_reach_before_in_chunk", F.max("_reach").over(before_in_chunk))

    # Reach carried in from earlier chunks of the same patient.
    chunks = stays.groupBy("patient_id", "_chunk").agg(F.max("_reach").alias("_chunk_reach"))
    pat_w = Window.partitionBy("patient_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_reach_in", F.max("_chunk_reach").over(pat_w))

    stays = stays.join(chunks.select("patient_id", "_chunk", "_reach_in"), ["patient_id", "_chunk"], "left")
    reach_before = F.greatest(F.col("_reach_before_in_chunk"), F.col("_reach_in"))
    new_episode = F.col("patient_id").isNull() | reach_before.isNull() | (F.col("admitted_at") > reach_before)
    stays = stays.withColumn("_starts", new_episode.cast("int"))

    # Episode number = starts so far: count per chunk, then carried across chunks.
    starts = stays.groupBy("patient_id", "_chunk").agg(F.sum("_starts").alias("_chunk_starts"))
    starts = starts.withColumn("_starts_in", F.coalesce(F.sum("_chunk_starts").over(pat_w), F.lit(0)))
    stays = stays.join(starts.select("patient_id", "_chunk", "_starts_in"), ["patient_id", "_chunk"], "left")
    upto_in_chunk = chunk_w.rowsBetween(Window.unboundedPreceding, 0)
    stays = stays.withColumn("_episode_no", F.col("_starts_in") + F.sum("_starts").over(upto_in_chunk))

    # A stay without a patient is its own episode.
    ep_key = F.when(F.col("patient_id").isNull(), -F.col("admission_id") - 1).otherwise(F.col("_episode_no"))
    stays = stays.withColumn("_ep", ep_key)
    episodes = stays.groupBy(F.col("patient_id").alias("_pid"), F.col("_ep").alias("_e")).agg(
        F.min("admission_id").alias("episode_id"),
        F.min("admitted_at").alias("episode_start"),
        F.max("_end").alias("episode_end"),
        F.count("*").alias("stays"),
    )
    on = (F.col("_ep") == F.col("_e")) & F.col("patient_id").eqNullSafe(F.col("_pid"))
    return stays.join(episodes, on).select(
        "admission_id", "patient_id", "episode_id", "episode_start", "episode_end", "stays"
    )


LATE_DAYS = (30, 90)


def late_posting_profile(charges: DataFrame, admissions: DataFrame, thresholds: tuple[int, ...] = LATE_DAYS) -> DataFrame:
    """Charge lines executed after their stay's discharge, per month of execution.

    Reports of a closed month miss these lines. For each month: lines and
    amount executed after discharge, and the same beyond each threshold in
    days. Charge lines drive the join onto stays, so a stay with very many
    lines is split over tasks.
    """
    stays = admissions.filter(F.col("discharged_at").isNotNull()).select("admission_id", "discharged_at")
    days = duration_days("discharged_at", "executed_at")
    late = (
        charges.filter(F.col("executed_at").isNotNull())
        .join(stays, "admission_id", "inner")
        .filter(F.col("executed_at") > F.col("discharged_at"))
        .select(_month("executed_at").alias("month"), days.alias("_days"), line_amount().alias("_amount"))
    )
    aggs = [F.count("*").alias("late_lines"),
            F.coalesce(F.sum("_amount"), F.lit(0)).cast(MONEY_SUM).alias("late_amount")]
    for n in thresholds:
        over = F.col("_days") > F.lit(n)
        aggs += [F.count(F.when(over, True)).alias(f"lines_over_{n}"),
                 F.coalesce(F.sum(F.when(over, F.col("_amount"))), F.lit(0)).cast(MONEY_SUM).alias(f"amount_over_{n}")]
    return late.groupBy("month").agg(*aggs)
