"""Accounts for every charge line in the monthly profitability reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import line_amount
from casecost.operators.billing import ORDER_KEY, SERVICE_KEY, labels_of
from casecost.params import EXTRA_BUCKETS, FIXED_BUCKETS

BUCKET_LABELS = (*FIXED_BUCKETS.values(), *EXTRA_BUCKETS.values())


def monthly_charge_reconciliation(charges: DataFrame, services: DataFrame, surgeries: DataFrame) -> DataFrame:
    """Lines and money per month and status: why the reports show a line once, twice or not at all.

    The first that applies: ``undated``, ``unpriced``, ``no_case`` (no surgery of its admission and
    order), ``other_month`` (none that started in the line's month), ``no_bucket``, ``once``,
    ``twice`` (by the buckets it falls into). Lines add up to all charge lines.

    Surgeries become one row for each order, so that lines are shuffled once, on the order.
    """
    started = F.struct("admission_id", F.trunc(F.col("started_at").cast("date"), "month").alias("month"))
    orders = surgeries.filter("order_no is not null and order_series is not null").groupBy(*ORDER_KEY).agg(
        F.collect_set("service_code").alias("codes"), F.collect_set(started).alias("cases")
    )
    month = F.trunc(F.col("executed_at").cast("date"), "month")
    lines = charges.join(labels_of(services), SERVICE_KEY, "left").withColumn("month", month).join(orders, ORDER_KEY, "left")

    def has_case(same: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.exists("cases", same), F.lit(False))

    stay = F.col("admission_id")
    surgical = F.coalesce(F.array_contains("codes", F.col("service_code")), F.lit(False)).cast("int")
    buckets = F.coalesce(F.col("label").isin(*BUCKET_LABELS), F.lit(False)).cast("int") + surgical
    status = (
        F.when(F.col("executed_at").isNull(), "undated")
        .when(F.col("quantity").isNull() | F.col("price").isNull(), "unpriced")
        .when(~has_case(lambda c: c["admission_id"] == stay), "no_case")
        .when(~has_case(lambda c: (c["admission_id"] == stay) & (c["month"] == F.col("month"))), "other_month")
        .when(buckets == 0, "no_bucket").when(buckets == 1, "once").otherwise("twice")
    )
    return lines.select("month", status.alias("status"), line_amount().alias("amount")).groupBy("month", "status").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,7)").alias("amount")
    )
